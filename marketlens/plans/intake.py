"""Batch intake of new orders: validate, append once, quarantine the rest."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.schemas import SCHEMAS
from marketlens.operators.constraints import new_order_is_valid
from marketlens.session import output_dir, path_exists
from marketlens.functions.domain import null_safe
from marketlens.sources.tables import read_table

ORDER_COLUMNS = [f.name for f in SCHEMAS["shop_orders"].fields]
# The intake tables: the order columns plus the batch they came in.
INTAKE_SCHEMA = T.StructType(SCHEMAS["shop_orders"].fields
                             + [T.StructField("intake_batch", T.StringType(), True)])


def batch_id(batch: DataFrame) -> str:
    """A content hash of a batch: the same rows give the same id on every run."""
    row = batch.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64(*null_safe(batch.columns)).cast("decimal(38,0)")).alias("h")).collect()[0]
    return hashlib.sha1(f"{row['n']}:{row['h']}".encode()).hexdigest()[:16]


def append_orders(spark: SparkSession, batch: DataFrame, orders_dir: str,
                  quarantine_dir: str) -> DataFrame:
    """Append the valid rows of ``batch`` to the orders table once each.

    The orders table is partitioned by ``intake_batch``. A batch writes only
    its own partition with dynamic partition overwrite, so rerunning it
    (after a stop, or by mistake) replaces that partition rather than adding
    rows twice; a stopped write leaves no committed partition behind. Orders
    already present from another batch are not appended again. Invalid rows
    go unchanged to the quarantine table, partitioned the same way.
    Returns the rows of the orders table that this batch holds.
    """
    bid = batch_id(batch)
    flagged = batch.withColumn("_valid", F.coalesce(new_order_is_valid(), F.lit(False)))
    valid = flagged.filter("_valid").select(*ORDER_COLUMNS).dropDuplicates(["order_id"])
    if path_exists(spark, orders_dir):
        earlier = (spark.read.schema(INTAKE_SCHEMA).parquet(orders_dir)
                   .filter(F.col("intake_batch") != bid)
                   .select("order_id"))
        # Cut lineage so the write below does not read the folder it replaces.
        valid = valid.join(earlier, "order_id", "left_anti").checkpoint(eager=True)
    (valid.withColumn("intake_batch", F.lit(bid)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("intake_batch")
     .parquet(orders_dir))
    (flagged.filter(~F.col("_valid")).select(*ORDER_COLUMNS).withColumn("intake_batch", F.lit(bid))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("intake_batch").parquet(quarantine_dir))
    return (spark.read.schema(INTAKE_SCHEMA).parquet(orders_dir)
            .filter(F.col("intake_batch") == bid).select(*ORDER_COLUMNS))


def new_order_intake(spark: SparkSession, tables_dir: str, orders_dir: str | None = None,
                     quarantine_dir: str | None = None) -> DataFrame:
    """Take the whole shop_orders table as one incoming batch."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    orders_dir = orders_dir or output_dir(spark, "intake", tag, "orders")
    quarantine_dir = quarantine_dir or output_dir(spark, "intake", tag, "quarantine")
    return append_orders(spark, read_table(spark, tables_dir, "shop_orders"), orders_dir,
                         quarantine_dir)
