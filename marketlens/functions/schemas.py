"""Declared schemas of the nine raw marketplace tables, in column order."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
COORD = T.DecimalType(10, 7)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "sellers": _struct(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
        ("seller_state", S)),
    "product_categories": _struct(
        ("product_category_name", S), ("product_category_name_english", S)),
    "products": _struct(
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I),
        ("product_weight_g", I), ("product_length_cm", I), ("product_height_cm", I),
        ("product_width_cm", I)),
    "shop_orders": _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "order_items": _struct(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _struct(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    "order_reviews": _struct(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", COORD),
        ("geolocation_lng", COORD), ("geolocation_city", S), ("geolocation_state", S)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Primary keys of the keyed tables (geolocation gets a surrogate id).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "product_categories": ("product_category_name",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
}

# Order statuses, payment types and the statuses that are not sales.
ORDER_STATUSES = ("created", "approved", "invoiced", "processing", "shipped",
                  "delivered", "canceled", "unavailable")
PAYMENT_TYPES = ("boleto", "credit_card", "debit_card", "voucher", "not_defined")
NON_COMMERCIAL_STATUSES = ("canceled", "unavailable")
UNKNOWN_CATEGORY = "unknown"
CURRENCY = "BRL"
