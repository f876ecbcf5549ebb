"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir

#: Products of an order that are paired in one go. Larger orders are cut into parts, and each two parts are paired on their own.
PART = 200


def products_bought_together(enriched: DataFrame) -> DataFrame:
    """Every pair of products that some commercial order holds, with how often and how surprisingly.

    ``lift`` compares the orders that hold both with those that would if products
    were bought independently: above 1 they attract each other. Units of a
    product beyond the first add nothing. A very large order has many pairs, so
    it is spread over tasks by its parts.
    """
    shared_dir(enriched.sparkSession)
    held = enriched.filter("is_commercial_order").select("order_id", "product_id").distinct().checkpoint()
    sizes = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("products"))
    n = sizes.count()
    parts = F.ceil(F.col("products") / PART).cast("int")
    dealt = (held.join(sizes.filter("products > 1"), "order_id")
             .withColumn("part", F.pmod(F.xxhash64("product_id"), parts).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("order_id", "product_id", "part", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high")))
    one = dealt.withColumnsRenamed({"product_id": "product_a", "part": "part_a"})
    other = dealt.withColumnsRenamed({"product_id": "product_b", "part": "part_b"})
    # Products of the same part meet where that part is paired with itself.
    once = (F.col("low") == F.col("high")) | (F.col("part_a") != F.col("part_b"))
    pairs = (one.join(other, ["order_id", "low", "high"]).filter((F.col("product_a") < F.col("product_b")) & once)
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    of = lambda side: orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    lift = F.col("orders_together").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(of("a"), "product_a").join(of("b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))
