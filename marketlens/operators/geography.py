"""Where customers and sellers are: gaps in the location data, and what distance costs."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.domain import whole_days
from marketlens.functions.exact import mean
from marketlens.operators.views import unique_rows
from marketlens.sources.tables import Tables

EARTH_RADIUS_KM = 6371


class Region(NamedTuple):
    """The part of the map in which points are taken for true, bounds included."""

    south: float = -34
    north: float = 6
    west: float = -74
    east: float = -32

    def holds(self, lat: Column, lng: Column) -> Column:
        return lat.between(self.south, self.north) & lng.between(self.west, self.east)


def zip_prefixes(geolocation: DataFrame, region: Region = Region()) -> DataFrame:
    """One row per zip prefix with a point: zip_prefix, points_inside and points_outside the region, and lat and lng.

    A point is a distinct pair of coordinates. lat and lng are the means of the
    points inside, NULL without any. A NULL prefix is a group of its own.
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = (geolocation.select(F.col("geolocation_zip_code_prefix").alias("zip_prefix"), lat, lng)
              .filter(lat.isNotNull() & lng.isNotNull()).distinct())
    inside = region.holds(lat, lng)
    return points.groupBy("zip_prefix").agg(
        F.count_if(inside).alias("points_inside"), F.count_if(~inside).alias("points_outside"),
        F.avg(F.when(inside, lat.cast("double"))).alias("lat"), F.avg(F.when(inside, lng.cast("double"))).alias("lng"))


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance between two points in degrees; NULL if any part is."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2) ** 2
    across = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(across > 1, 1.0).otherwise(across)))


def geolocation_coverage(tables: Tables, region: Region = Region()) -> DataFrame:
    """Zip prefixes with a point outside the region, or in use without a point inside it.

    Per prefix: its customers, its sellers and its points inside and outside.
    Points without a prefix are one row; people without one don't count.
    """
    counts = ("customers", "sellers", "points_inside", "points_outside")

    def users(df: DataFrame, one: str, name: str) -> DataFrame:
        prefix = F.col(f"{one}_zip_code_prefix")
        return df.filter(prefix.isNotNull()).groupBy(prefix.alias("zip_prefix")).agg(F.countDistinct(f"{one}_id").alias(name))

    parts = [users(tables.customers, "customer", "customers"), users(tables.sellers, "seller", "sellers"),
             zip_prefixes(tables.geolocation, region).drop("lat", "lng")]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    whole = stacked.groupBy("zip_prefix").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return whole.filter("points_outside > 0 or (customers + sellers > 0 and points_inside = 0)")


def order_places(tables: Tables, prefixes: DataFrame) -> DataFrame:
    """(order_id, customer_lat, customer_lng) of all orders with a known customer."""
    customers = unique_rows(tables.customers, "customers", ["customer_id", "customer_zip_code_prefix"])
    orders = unique_rows(tables.shop_orders, "shop_orders", ["order_id", "customer_id"])
    places = prefixes.select(F.col("zip_prefix").alias("customer_zip_code_prefix"), F.col("lat").alias("customer_lat"),
                             F.col("lng").alias("customer_lng"))
    return (orders.join(customers.join(places, "customer_zip_code_prefix", "left"), "customer_id")
            .select("order_id", "customer_lat", "customer_lng"))


def seller_places(tables: Tables, prefixes: DataFrame) -> DataFrame:
    """(seller_id, seller_lat, seller_lng) of all sellers."""
    places = prefixes.select(F.col("zip_prefix").alias("seller_zip_code_prefix"), F.col("lat").alias("seller_lat"),
                             F.col("lng").alias("seller_lng"))
    return (unique_rows(tables.sellers, "sellers", ["seller_id", "seller_zip_code_prefix"])
            .join(places, "seller_zip_code_prefix", "left").select("seller_id", "seller_lat", "seller_lng"))


def shipping_lanes(tables: Tables, enriched: DataFrame, region: Region = Region()) -> DataFrame:
    """Commercial items per seller's and customer's state, with mean distance, freight and delivery days.

    A zip prefix lies at the middle of its points inside the region. Items for
    which either end has none count in all but the distance.
    """
    prefixes = zip_prefixes(tables.geolocation, region)
    days = unique_rows(tables.shop_orders, "shop_orders", ["order_id", "order_purchase_timestamp", "order_delivered_customer_date"]).select(
        "order_id", whole_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"))
    items = (enriched.filter("is_commercial_order").select("order_id", "seller_id", "seller_state", "customer_state", "freight_value")
             .join(days.join(order_places(tables, prefixes), "order_id"), "order_id")
             .join(seller_places(tables, prefixes), "seller_id"))
    distance = distance_km(*[F.col(f"{end}_{c}") for end in ("seller", "customer") for c in ("lat", "lng")])
    return items.withColumn("distance", distance).groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.count("distance").alias("located_items"), F.avg("distance").alias("average_distance_km"),
        mean(F.col("freight_value"), 2, "decimal(12,2)").alias("average_freight"),
        mean(F.col("delivery_days"), 2, "decimal(12,2)").alias("average_delivery_days"))
