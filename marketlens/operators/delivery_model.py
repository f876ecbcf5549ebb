"""Delivery days predicted from what is known when an order is placed.

A linear regression learns from the orders before a test period and predicts the
orders in it, as it would be used: to promise a date before anything has happened
to the order. Status, approval, handover, delivery and reviews are never inputs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.domain import elapsed_seconds, is_commercial, month_start, whole_days
from marketlens.operators.geography import distance_km, order_places, seller_places, zip_prefixes
from marketlens.operators.views import unique_rows
from marketlens.session import shared_dir
from marketlens.sources.tables import Tables

#: Each is also an input in the form of whether it is missing.
MEASURES = ("promised_days", "distance", "weight", "price", "freight", "items")
PLAIN = ("weekend", "hour")


def _size(total: Column) -> Column:
    """Amounts and weights reach far, and their effect on delivery doesn't."""
    return F.log1p(F.greatest(total.cast("double"), F.lit(0.0)))


def purchase_facts(tables: Tables) -> DataFrame:
    """One row per commercial order with a purchase time and a known customer: delivery_days, order_month and the inputs.

    Unknown products, sellers and places leave an input NULL and drop no order.
    """
    purchase = F.col("order_purchase_timestamp")
    orders = unique_rows(tables.shop_orders, "shop_orders", [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date"]).filter(is_commercial() & purchase.isNotNull())
    customers = unique_rows(tables.customers, "customers", ["customer_id", "customer_state"])
    prefixes = zip_prefixes(tables.geolocation)
    products = unique_rows(tables.products, "products", ["product_id", "product_weight_g"])
    places = order_places(tables, prefixes)
    distance = distance_km(*[F.col(f"{end}_{c}") for end in ("seller", "customer") for c in ("lat", "lng")])
    baskets = (unique_rows(tables.order_items, "order_items", ["order_id", "product_id", "seller_id", "price", "freight_value"])
               .join(products, "product_id", "left").join(seller_places(tables, prefixes), "seller_id", "left")
               .join(places, "order_id", "left").groupBy("order_id").agg(
        F.max(distance).alias("distance"), _size(F.sum("product_weight_g")).alias("weight"), _size(F.sum("price")).alias("price"),
        _size(F.sum("freight_value")).alias("freight"), F.count(F.lit(1)).cast("double").alias("items")))
    return orders.join(customers, "customer_id").join(baskets, "order_id", "left").select(
        "order_id", month_start(purchase).alias("order_month"),
        whole_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        F.concat(F.lit("state "), F.coalesce("customer_state", F.lit("unknown"))).alias("state"), "distance", "weight", "price", "freight", "items",
        (elapsed_seconds("order_purchase_timestamp", "order_estimated_delivery_date") / 86400.0).alias("promised_days"),
        (F.dayofweek(purchase.cast("date")).isin(1, 7)).cast("double").alias("weekend"), F.hour(purchase).cast("double").alias("hour"))


def delivery_time_forecast(tables: Tables, test_months: int = 3) -> DataFrame:
    """order_id, delivery_days and predicted_days of every order in the latest ``test_months`` months.

    delivery_days is NULL for undelivered orders. If nothing was delivered
    before these months, all predictions are 0.
    """
    shared_dir(tables.shop_orders.sparkSession)
    facts = purchase_facts(tables).checkpoint()
    latest = facts.agg(F.add_months(F.max("order_month"), 1 - test_months).alias("start")).first().start
    start = F.lit(latest).cast("date")
    learned, asked = facts.filter((F.col("order_month") < start) & F.col("delivery_days").isNotNull()), facts.filter(F.col("order_month") >= start)
    if learned.isEmpty():
        return asked.select("order_id", "delivery_days", F.lit(0.0).alias("predicted_days"))
    # Missing values take the mean of the orders learned from.
    means = learned.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in MEASURES]).first()
    filled = lambda df: df.withColumns({f"no_{c}": F.col(c).isNull().cast("double") for c in MEASURES}).fillna(means.asDict())
    inputs = [*MEASURES, *PLAIN, *[f"no_{c}" for c in MEASURES]]
    model = Pipeline(stages=[
        StringIndexer(inputCol="state", outputCol="state_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="state_index", outputCol="state_flags"),
        VectorAssembler(inputCols=[*inputs, "state_flags"], outputCol="features"),
        LinearRegression(labelCol="delivery_days", predictionCol="predicted", regParam=0.05, solver="normal"),
    ]).fit(filled(learned))
    return model.transform(filled(asked)).select(
        "order_id", "delivery_days", F.greatest(F.lit(0.0), F.col("predicted")).alias("predicted_days"))
