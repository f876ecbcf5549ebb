"""Orders that are still open at the end of each day, by the stage they wait in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.domain import is_commercial
from marketlens.operators.views import unique_rows

STAGES = ("awaiting_approval", "awaiting_handover", "in_transit")


def _changes(stage: str, start: Column, end: Column, overdue: Column) -> Column:
    """What an order adds to a stage on the day it enters, turns overdue and leaves.

    Days on which nothing changes, as in a stage that was skipped, cancel out.
    """
    def change(day: Column, orders: int, late: int) -> Column:
        return F.struct(day.alias("day"), F.lit(stage).alias("stage"), F.lit(orders).alias("orders"), F.lit(late).alias("late"))

    end = F.greatest(start, end)
    return F.array(change(start, 1, 0), change(end, -1, 0),
                   change(F.least(end, F.greatest(start, overdue)), 0, 1), change(end, 0, -1))


def daily_order_backlog(shop_orders: DataFrame) -> DataFrame:
    """Open and overdue orders per calendar day and stage, from the first purchase to the last.

    An order is open from its purchase until the customer has it, and its
    latest step tells the stage, even if an earlier step has no time. Orders
    said to be delivered at an unknown time are left out, as are those that
    aren't commercial or have no purchase time.

    Every order is reduced to the days on which its stage changes. These are
    added up per day first, so the running totals go over days, not orders.
    """
    day = {name: F.to_date(column) for name, column in {
        "bought": "order_purchase_timestamp", "approved": "order_approved_at", "shipped": "order_delivered_carrier_date",
        "delivered": "order_delivered_customer_date", "due": "order_estimated_delivery_date"}.items()}
    lost = F.col("order_status").eqNullSafe("delivered") & F.col("order_delivered_customer_date").isNull()
    orders = (unique_rows(shop_orders, "shop_orders", [
        "order_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date"])
        .filter(is_commercial() & F.col("order_purchase_timestamp").isNotNull() & ~lost)
        .select(*[F.coalesce(value, F.to_date(F.lit("9999-12-31"))).alias(name) for name, value in day.items()]))

    bought, approved, shipped, delivered, due = map(F.col, day)
    changes = F.concat(
        _changes("awaiting_approval", bought, F.least(approved, shipped, delivered), due),
        _changes("awaiting_handover", F.greatest(bought, approved), F.least(shipped, delivered), due),
        _changes("in_transit", F.greatest(bought, shipped), delivered, due))
    per_day = (orders.select("bought", F.explode(changes).alias("c")).groupBy("c.day", "c.stage")
               .agg(F.sum("c.orders").alias("orders"), F.sum("c.late").alias("late"),
                    F.min("bought").alias("first"), F.max("bought").alias("last")))

    days = (per_day.agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select(F.explode(F.sequence("first", "last")).alias("day"))
            .select("day", F.explode(F.array(*map(F.lit, STAGES))).alias("stage")))
    so_far = Window.partitionBy("stage").orderBy("day")  # one row per day
    return days.join(per_day, ["day", "stage"], "left").select(
        "day", "stage", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(out)
                          for name, out in (("orders", "open_orders"), ("late", "overdue_orders"))])
