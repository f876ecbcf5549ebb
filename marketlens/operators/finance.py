"""Payments against what was ordered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exact import mean, ratio
from marketlens.operators.views import unique_rows
from marketlens.sources.tables import Tables


def order_payment_audit(tables: Tables) -> DataFrame:
    """Every order whose payments don't add up to its items and freight, with what is wrong.

    Orders of any status count, and so do ids that only items or payments have.
    Missing amounts are 0.
    """
    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(22,2)")
    items = unique_rows(tables.order_items, "order_items", ["order_id", "price", "freight_value"]).select(
        "order_id", (amount("price") + amount("freight_value")).alias("cost"), F.lit(1).alias("item"))
    payments = unique_rows(tables.order_payments, "order_payments", ["order_id", "payment_value"]).select(
        "order_id", amount("payment_value").alias("paid"), F.lit(1).alias("payment"))
    orders = unique_rows(tables.shop_orders, "shop_orders", ["order_id", "order_status"])
    # Stacked and grouped once, instead of two full joins that would shuffle every side again.
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [orders, items, payments])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)")
    whole = stacked.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"), total("cost").alias("order_total"), total("paid").alias("paid"),
        F.count("item").alias("items"), F.count("payment").alias("payments"))
    difference = (F.col("paid") - F.col("order_total")).cast("decimal(23,2)")
    finding = (F.when(F.col("payments") == 0, "unpaid").when(F.col("items") == 0, "no_items")
               .when(F.col("difference") < 0, "underpaid").otherwise("overpaid"))
    return whole.withColumn("difference", difference).filter("difference <> 0").select(
        "order_id", "order_status", "order_total", "paid", "difference", finding.alias("finding"))


def payment_installments_by_category(tables: Tables, enriched: DataFrame) -> DataFrame:
    """How the commercial orders with items of each category were paid: mean installments and credit-card share.

    A payment counts once, and in full, for every category in its order.
    """
    value = F.coalesce("payment_value", F.lit(0))
    per_order = unique_rows(tables.order_payments, "order_payments", [
        "order_id", "payment_type", "payment_installments", "payment_value"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("payment_installments").alias("installments"),
        F.count("payment_installments").alias("known"), F.sum(value).alias("value"),
        F.sum(F.when(F.col("payment_type") == "credit_card", value).otherwise(0)).alias("by_card"))
    categories = enriched.filter("is_commercial_order").select("order_id", "category_name").distinct()
    return categories.join(per_order, "order_id").groupBy("category_name").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("rows").alias("payment_rows"),
        ratio(F.sum("installments"), F.sum("known"), 2, "decimal(12,2)").alias("average_installments"),
        ratio(F.sum("by_card"), F.sum("value"), 4, "decimal(12,4)").alias("credit_card_share"))


def freight_share_by_state(enriched: DataFrame) -> DataFrame:
    """Freight as a share of the value of commercial items, per customer state; the highest share comes first."""
    revenue, freight = F.sum("price"), F.sum("freight_value")
    return enriched.filter("is_commercial_order").groupBy("customer_state", "order_id").agg(
        revenue.alias("price"), freight.alias("freight_value")).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), revenue.cast("decimal(22,2)").alias("revenue"),
        freight.cast("decimal(22,2)").alias("freight_value"),
        ratio(freight, revenue, 4, "decimal(12,4)").alias("freight_share")).orderBy(F.desc_nulls_last("freight_share"), "customer_state")


def late_delivery_causes(tables: Tables, summary: DataFrame) -> DataFrame:
    """Late commercial orders per month and by who held them up, with mean days late and review score.

    It was the seller if the carrier got the order after the shipping limit of
    one of its items, and unknown if either time is missing.
    """
    times = unique_rows(tables.shop_orders, "shop_orders", [
        "order_id", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"])
    limits = tables.order_items.groupBy("order_id").agg(F.min("shipping_limit_date").alias("limit"))  # repeats change no minimum
    late = (summary.filter("is_commercial_order and is_delayed").select("order_id", "order_month", "avg_review_score")
            .join(times, "order_id").join(limits, "order_id", "left"))
    handover = F.col("order_delivered_carrier_date")
    responsible = (F.when(handover > F.col("limit"), "seller").when(handover.isNull() | F.col("limit").isNull(), "unknown")
                   .otherwise("carrier"))
    seconds = F.timestamp_diff("SECOND", F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
    return late.groupBy("order_month", responsible.alias("responsible")).agg(
        F.count(F.lit(1)).alias("late_orders"),
        ratio(F.sum(seconds), F.count(F.lit(1)) * 86400, 2, "decimal(12,2)").alias("average_days_late"),
        mean(F.col("avg_review_score"), 2, "decimal(12,2)").alias("average_review_score"))
