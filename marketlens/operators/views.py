"""The four reporting views: item grain, order grain, month and customer.

Views read the cleaned tables with exact repeated rows collapsed. Child rows
are aggregated per order *before* they meet the order, so an order with
several payments or reviews never multiplies its items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.domain import is_commercial, month_start, null_safe, whole_days
from marketlens.functions.exact import mean
from marketlens.functions.schemas import UNKNOWN_CATEGORY
from marketlens.operators.cleaning import clean_categories
from marketlens.sources.tables import Tables


# What the raw tables guarantee about repeated rows. In these tables, rows
# that share a primary key are exact copies, so collapsing repeats on the key
# alone is exact and lets the scan read only the columns a report needs.
KEY_COPIES = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
}
# Tables that hold no row twice.
NO_REPEATS = ("order_payments", "sellers", "product_categories")


# Keys that stay apart whatever their rows' fingerprints are.
ROW_KEYS = {"order_reviews": ("review_id", "order_id")}


def unique_rows(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Rows of ``table`` with exact repeats counted once, projected to ``columns``.

    Tables whose repeated keys are copies collapse on the key, shuffling
    only the projected columns; tables without repeats are only projected.
    Other tables collapse on the projected columns plus a 96-bit fingerprint
    of the whole row, so wide text columns are hashed where they are read
    and never shuffled. Copies are merged map-side before the shuffle, so
    even a row repeated across a large share of the table reaches the
    shuffle only once per task.
    """
    cols = list(columns or df.columns)
    if table in NO_REPEATS:
        return df.select(*cols)
    if table in KEY_COPIES:
        key = KEY_COPIES[table]
        kept = df.select(*cols, *[k for k in key if k not in cols])
        # Grouping on one key alone leaves the rows partitioned for the join on it.
        # No join uses a wider key, and grouping on all columns needs no sort.
        return (kept.dropDuplicates(list(key)) if len(key) == 1 else kept.distinct()).select(*cols)
    if set(cols) == set(df.columns):
        return df.select(*cols).distinct()
    values = null_safe(df.columns)
    keys = [k for k in ROW_KEYS.get(table, ()) if k not in cols]
    fingerprint = [F.xxhash64(*values).alias("_fp64"), F.hash(*values).alias("_fp32")]
    return df.select(*cols, *keys, *fingerprint).distinct().select(*cols)


def prepared(tables: Tables) -> Tables:
    """The tables with categories cleaned; repeats are collapsed per view by ``unique_rows``."""
    return clean_categories(tables)


def order_items_enriched(tables: Tables, cleaned: bool = False, with_sellers: bool = True) -> DataFrame:
    """One row per item, with its order, customer, category and seller.

    Items whose order, customer, product or seller is unknown drop out.
    The category is the English name, else the source name, else
    'unknown'. Non-commercial items are flagged, not dropped. Without
    ``with_sellers`` items keep only the seller's id, known or not.
    """
    t = tables if cleaned else prepared(tables)
    items = unique_rows(t.order_items, "order_items", [
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"])
    orders = unique_rows(t.shop_orders, "shop_orders", [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"])
    customers = unique_rows(t.customers, "customers", [
        "customer_id", "customer_unique_id", "customer_state", "customer_city"])
    products = unique_rows(t.products, "products", ["product_id", "product_category_name"])
    sellers = unique_rows(t.sellers, "sellers", ["seller_id", "seller_state", "seller_city"])

    # Orders meet customers and products meet categories before the items come
    # in, so no item row is shuffled on a customer or on one of the few categories.
    # The orders, which add most columns, come last: no later join shuffles these.
    orders = orders.join(customers, "customer_id")
    products = products.join(t.product_categories, "product_category_name", "left")
    joined, place = items.join(products, "product_id"), []
    if with_sellers:
        joined, place = joined.join(sellers, "seller_id"), ["seller_state", "seller_city"]
    return joined.join(orders, "order_id").select(
        "order_id", "order_item_id", "order_status", "order_purchase_timestamp",
        month_start("order_purchase_timestamp").alias("order_month"),
        "customer_unique_id", "customer_state", "customer_city", "product_id",
        F.coalesce("product_category_name_english", "product_category_name",
                   F.lit(UNKNOWN_CATEGORY)).alias("category_name"),
        "seller_id", *place, "price", "freight_value",
        is_commercial().alias("is_commercial_order"))


def _zero(col: str, dtype: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0).cast(dtype)).alias(col)


def order_summary(tables: Tables, cleaned: bool = False) -> DataFrame:
    """One row per order that has a known customer.

    Item, payment and review totals are aggregated per order first. Missing
    counts and amounts are 0; installments and scores stay NULL. Delivery
    time is in whole days, truncated toward zero.
    """
    t = tables if cleaned else prepared(tables)
    items = (unique_rows(t.order_items, "order_items",
                         ["order_id", "product_id", "price", "freight_value"])
             .groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_count"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight_value")))
    payments = (unique_rows(t.order_payments, "order_payments",
                            ["order_id", "payment_value", "payment_installments"])
                .groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("max_installments")))
    reviews = (unique_rows(t.order_reviews, "order_reviews", ["order_id", "review_score"])
               .groupBy("order_id").agg(
        mean(F.col("review_score"), 2, "decimal(4,2)").alias("avg_review_score"),
        F.min("review_score").alias("min_review_score")))
    customers = unique_rows(t.customers, "customers",
                            ["customer_id", "customer_unique_id", "customer_state"])
    orders = unique_rows(t.shop_orders, "shop_orders", [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date"])

    joined = (orders
              .join(items, "order_id", "left")
              .join(payments, "order_id", "left")
              .join(reviews, "order_id", "left")
              .join(customers, "customer_id"))
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    return joined.select(
        "order_id", "order_status", "order_purchase_timestamp",
        month_start(purchase).alias("order_month"),
        "customer_unique_id", "customer_state",
        _zero("items_count", "bigint"), _zero("distinct_products", "bigint"),
        _zero("revenue", "decimal(22,2)"), _zero("freight_value", "decimal(22,2)"),
        _zero("payment_value", "decimal(22,2)"),
        "max_installments", "avg_review_score", "min_review_score",
        whole_days(purchase, delivered).alias("delivery_days"),
        (delivered > estimate).alias("is_delayed"),
        is_commercial().alias("is_commercial_order"))


def commercial_orders(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("is_commercial_order"))


def monthly_sales(tables: Tables, summary: DataFrame | None = None) -> DataFrame:
    """Commercial order totals per purchase month (months without orders absent)."""
    s = commercial_orders(summary if summary is not None else order_summary(tables))
    return s.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_unique_id").alias("customers"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        mean(F.col("revenue"), 2, "decimal(12,2)").alias("average_order_value"),
        mean(F.col("items_count"), 2, "decimal(12,2)").alias("average_basket_size"))


def customer_metrics(tables: Tables, summary: DataFrame | None = None) -> DataFrame:
    """Per-person history over commercial orders; lifetime value is historical revenue."""
    s = commercial_orders(summary if summary is not None else order_summary(tables))
    return s.groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("first_order_at"),
        F.max("order_purchase_timestamp").alias("last_order_at"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("revenue").cast("decimal(22,2)").alias("customer_lifetime_value"),
        mean(F.col("revenue"), 2, "decimal(12,2)").alias("average_order_value"),
        mean(F.col("items_count"), 2, "decimal(12,2)").alias("average_basket_size"))
