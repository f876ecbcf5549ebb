"""The dashboard data mart, built from the raw tables without category cleaning.

Facts keep natural keys (order, customer, seller, category) so slices can
filter and join them directly; ``mart_encode`` replaces the keys with dense
0-based indexes only for export. Repeated raw rows count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.domain import elapsed_seconds, is_commercial, month_label
from marketlens.functions.exact import mean, ratio
from marketlens.functions.schemas import UNKNOWN_CATEGORY
from marketlens.operators.ids import dense_index, small_index
from marketlens.operators.views import unique_rows
from marketlens.sources.tables import Tables, kept


class Mart:
    """Facts and dimensions of the dashboard mart.

    The seller dimension is numbered with a checkpointed job, so it may be
    given as a function and is then built only when first used. Where only a
    seller's state and city are wanted, ``places`` (id, state, city of the
    listed sellers) gives them without numbering any.
    """

    def __init__(self, items: DataFrame, orders: DataFrame, payments: DataFrame,
                 calendar: DataFrame, dictionaries: DataFrame,
                 sellers: DataFrame | Callable[[], DataFrame], places: DataFrame | None = None):
        self.items = items
        self.orders = orders
        self.payments = payments
        self.calendar = calendar
        self.dictionaries = dictionaries
        self._sellers = sellers
        self._places = places

    @property
    def places(self) -> DataFrame:
        return self._places if self._places is not None else self.sellers.select("id", "state", "city")

    @property
    def sellers(self) -> DataFrame:
        if callable(self._sellers):
            self._sellers = self._sellers()
        return self._sellers

    def persist(self) -> "Mart":
        return Mart(*(df.persist() for df in (self.items, self.orders, self.payments,
                                               self.calendar, self.dictionaries, self.sellers)))


_ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                  "order_delivered_customer_date", "order_estimated_delivery_date"]


def _commercial_orders(t: Tables) -> DataFrame:
    return unique_rows(t.shop_orders, "shop_orders", _ORDER_COLUMNS).filter(is_commercial())


def mart_items(tables: Tables) -> DataFrame:
    """Items of commercial orders with display category, seller, price and freight.

    A missing product or a NULL or empty category name becomes 'unknown';
    names of spaces or tabs are kept. The English name replaces the name
    when one exists.
    """
    items = unique_rows(tables.order_items, "order_items",
                        ["order_id", "order_item_id", "product_id", "seller_id", "price",
                         "freight_value"])
    orders = _commercial_orders(tables).select("order_id")
    products = unique_rows(tables.products, "products", ["product_id", "product_category_name"])
    categories = tables.product_categories.distinct()
    name = F.col("product_category_name")
    source = F.when(name.isNull() | (name == ""), F.lit(UNKNOWN_CATEGORY)).otherwise(name)
    joined = (items.join(orders, "order_id", "left_semi")
              .join(products, "product_id", "left")
              .withColumn("_source", source)
              .join(categories.withColumnRenamed("product_category_name", "_source"),
                    "_source", "left"))
    return joined.select(
        "order_id",
        F.coalesce("product_category_name_english", "_source").alias("category"),
        "seller_id", "price", F.col("freight_value").alias("freight"))


def _mart_order_candidates(tables: Tables, items: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
    """Commercial orders with at least one mart item and a known customer, and their ``reviews`` if given."""
    item_totals = items.groupBy("order_id").agg(
        F.sum("price").cast("decimal(22,2)").alias("revenue"),
        F.sum("freight").cast("decimal(22,2)").alias("freight"),
        F.count(F.lit(1)).alias("item_count"))
    customers = unique_rows(tables.customers, "customers",
                            ["customer_id", "customer_unique_id", "customer_state"]).select(
        "customer_id", "customer_unique_id", F.col("customer_state").alias("state"))
    orders = _commercial_orders(tables).join(item_totals, "order_id")
    if reviews is not None:  # before the customers, while the orders still lie by order id
        orders = orders.join(reviews, "order_id", "left")
    return orders.join(customers, "customer_id")


def _order_facts(tables: Tables, items: DataFrame) -> DataFrame:
    """The rows of ``mart_orders``, and those that only lack a purchase time."""
    reviews = unique_rows(tables.order_reviews, "order_reviews",
                          ["order_id", "review_score"]).groupBy("order_id").agg(
        mean(F.col("review_score"), 4, "decimal(12,4)").alias("review_score"))
    orders = _mart_order_candidates(tables, items, reviews)
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    delayed = F.when(delivered.isNull() | estimate.isNull(), F.lit(None).cast("int")) \
        .when(delivered > estimate, F.lit(1)).otherwise(F.lit(0))
    return orders.select(
        "order_id", purchase.alias("purchased_at"), month_label(purchase).alias("month"),
        "state", "customer_unique_id", "revenue", "freight", "item_count",
        ratio(elapsed_seconds(purchase, delivered), F.lit(86400), 4, "decimal(12,4)")
        .alias("delivery_days"),
        delayed.alias("delayed"), "review_score")


def _with_purchase_time(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("purchased_at").isNotNull())


def mart_orders(tables: Tables, items: DataFrame | None = None) -> DataFrame:
    """Commercial orders with items, a known customer and a purchase time.

    Delivery time is fractional days (seconds / 86400) and the review score
    the mean of the order's scores, both rounded half-up to 4 places.
    """
    return _with_purchase_time(_order_facts(tables, items if items is not None else mart_items(tables)))


def mart_payments(tables: Tables, orders: DataFrame) -> DataFrame:
    """Payments of mart orders, with defaults for empty type, installments and value."""
    payments = unique_rows(tables.order_payments, "order_payments", [
        "order_id", "payment_type", "payment_installments", "payment_value"])
    ptype = F.col("payment_type")
    return payments.join(orders.select("order_id", "month"), "order_id").select(
        "order_id", "month",
        F.when(ptype.isNull() | (ptype == ""), F.lit(UNKNOWN_CATEGORY)).otherwise(ptype)
        .alias("payment_type"),
        F.coalesce("payment_installments", F.lit(0)).alias("installments"),
        F.coalesce("payment_value", F.lit(0).cast("decimal(12,2)")).cast("decimal(12,2)")
        .alias("payment_value"))


def mart_calendar(tables: Tables) -> DataFrame:
    """Every month between the first and last purchase of any order, indexed from 0."""
    bounds = tables.shop_orders.agg(
        F.min("order_purchase_timestamp").cast("date").alias("period_start"),
        F.max("order_purchase_timestamp").cast("date").alias("period_end"))
    months = bounds.select(
        F.posexplode(F.sequence(F.trunc("period_start", "month"), F.trunc("period_end", "month"),
                                F.expr("INTERVAL 1 MONTH"))).alias("month_idx", "_month"),
        "period_start", "period_end")
    return months.select(F.col("month_idx").cast("int"), month_label("_month").alias("month"),
                         "period_start", "period_end")


def mart_dictionaries(tables: Tables, items: DataFrame | None = None, facts: DataFrame | None = None) -> DataFrame:
    """Sorted distinct customer states and item categories, each indexed from 0.

    States come from commercial orders with a mart item and a known customer;
    a purchase time is not required here. ``facts`` are these orders, if known.
    """
    items = items if items is not None else mart_items(tables)
    facts = facts if facts is not None else _mart_order_candidates(tables, items)
    states = (facts.select(F.col("state").alias("value"))
              .distinct().withColumn("dimension", F.lit("state")))
    categories = (items.select(F.col("category").alias("value")).distinct()
                  .withColumn("dimension", F.lit("category")))
    both = states.unionByName(categories)
    return small_index(both, [F.col("value").asc_nulls_first()], "idx",
                       partition_by=["dimension"]).select("dimension", "idx", "value")


def mart_sellers(tables: Tables, items: DataFrame | None = None) -> DataFrame:
    """Sellers of mart items indexed by id; unknown sellers get 'NA' and 'unknown'."""
    items = items if items is not None else mart_items(tables)
    ids = items.select(F.col("seller_id").alias("id")).distinct()
    sellers = unique_rows(tables.sellers, "sellers").select(
        F.col("seller_id").alias("id"), F.col("seller_state"), F.col("seller_city"),
        F.lit(True).alias("_listed"))
    joined = ids.join(sellers, "id", "left").select(
        "id",
        F.when(F.col("_listed").isNull(), F.lit("NA")).otherwise(F.col("seller_state")).alias("state"),
        F.when(F.col("_listed").isNull(), F.lit(UNKNOWN_CATEGORY)).otherwise(F.col("seller_city"))
        .alias("city"))
    indexed = dense_index(joined, [F.col("id").asc_nulls_first()], "seller_idx")
    return indexed.select(F.col("seller_idx").cast("int"), "id", "state", "city")


def build_mart(tables: Tables, path: str | None = None) -> Mart:
    """Build all mart facts and dimensions from the raw tables.

    Most parts derive from the items and orders. Whoever reads several parts
    gives a new folder as ``path``: items and orders are then computed once
    and kept there, instead of again for every part.
    """
    items, facts = mart_items(tables), None
    if path is None:
        orders = mart_orders(tables, items)
    else:
        items = kept(items, f"{path}/items")
        facts = kept(_order_facts(tables, items), f"{path}/orders")
        orders = _with_purchase_time(facts)
    return Mart(items=items, orders=orders, payments=mart_payments(tables, orders),
                calendar=mart_calendar(tables), dictionaries=mart_dictionaries(tables, items, facts),
                sellers=lambda: mart_sellers(tables, items),
                places=unique_rows(tables.sellers, "sellers").select(
                    F.col("seller_id").alias("id"), F.col("seller_state").alias("state"), F.col("seller_city").alias("city")))


class EncodedMart:
    """Encoded facts; items and payments are built when first used."""

    def __init__(self, orders: DataFrame, items: Callable[[], DataFrame],
                 payments: Callable[[], DataFrame]):
        self.orders = orders
        self._items = items
        self._payments = payments

    @property
    def items(self) -> DataFrame:
        return self._items()

    @property
    def payments(self) -> DataFrame:
        return self._payments()


ORDER_COLUMNS = ["order_idx", "month_idx", "state_idx", "customer_idx", "revenue", "freight",
                 "item_count", "delivery_days", "delayed", "review_score"]
ITEM_COLUMNS = ["order_idx", "category_idx", "seller_idx", "price", "freight"]
PAYMENT_COLUMNS = ["order_idx", "month_idx", "payment_type", "installments", "payment_value"]


def _dimension(mart: Mart, name: str, idx_name: str, key: str) -> DataFrame:
    return mart.dictionaries.filter(F.col("dimension") == name).select(
        F.col("value").alias(key), F.col("idx").alias(idx_name))


def mart_encode(mart: Mart) -> EncodedMart:
    """Replace natural keys with dense 0-based indexes for export.

    Orders are numbered by purchase time then id; people in order of their
    first order; months, states, categories and sellers by their dimensions.
    """
    orders = dense_index(mart.orders, [F.col("purchased_at").asc_nulls_first(),
                                       F.col("order_id").asc_nulls_first()], "order_idx")
    first_seen = orders.groupBy("customer_unique_id").agg(F.min("order_idx").alias("_first"))
    people = dense_index(first_seen, [F.col("_first").asc()], "customer_idx").drop("_first")
    months = mart.calendar.select("month", "month_idx")
    states = _dimension(mart, "state", "state_idx", "state")
    encoded_orders = (orders
                      .join(months, "month", "left")
                      .join(states, orders["state"].eqNullSafe(states["state"]), "left")
                      .drop(states["state"])
                      .join(people, orders["customer_unique_id"].eqNullSafe(
                          people["customer_unique_id"]), "left")
                      .select(*ORDER_COLUMNS))
    order_keys = orders.select("order_id", "order_idx")

    def items() -> DataFrame:
        categories = _dimension(mart, "category", "category_idx", "category")
        sellers = mart.sellers.select(F.col("id").alias("seller_id"), "seller_idx")
        return (mart.items.join(order_keys, "order_id")
                .join(categories, mart.items["category"].eqNullSafe(categories["category"]), "left")
                .join(sellers, mart.items["seller_id"].eqNullSafe(sellers["seller_id"]), "left")
                .select(*ITEM_COLUMNS))

    def payments() -> DataFrame:
        return (mart.payments.join(order_keys, "order_id").join(months, "month", "left")
                .select(*PAYMENT_COLUMNS))

    return EncodedMart(orders=encoded_orders, items=items, payments=payments)
