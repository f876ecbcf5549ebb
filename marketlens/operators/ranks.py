"""Exact ranks over a whole table, without a window that pulls it into one task.

A rank needs the number of rows before a value. Rows with equal values share it,
so only the distinct values are sorted: in ranges side by side, with running sums
inside each range and one offset per range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import shared_dir


def with_rows_before(df: DataFrame, order: dict[str, Column], name: str) -> DataFrame:
    """Add ``name``: how many rows come strictly before each one.

    ``order`` maps the columns to compare, most important first, to their sort
    order, such as ``{"score": F.col("score").desc_nulls_last()}``. Rows that are
    equal in all of them, NULLs included, share the number.
    """
    shared_dir(df.sparkSession)
    columns, keys = list(order), list(order.values())
    # Checkpointed, so that both steps below see the same ranges.
    values = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_held")).repartitionByRange(*keys)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = values.groupBy("_range").agg(F.sum("_held").alias("_size")).select(
        "_range", F.sum("_size").over(earlier(Window.orderBy("_range"))).alias("_offset"))
    inside = F.sum("_held").over(earlier(Window.partitionBy("_range").orderBy(*keys)))
    ranked = values.withColumn("_inside", inside).join(F.broadcast(offsets), "_range").select(
        *[F.col(c).alias(f"_of_{c}") for c in columns],
        (F.coalesce("_inside", F.lit(0)) + F.coalesce("_offset", F.lit(0))).alias(name))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in columns])
    return df.join(ranked, same).drop(*[f"_of_{c}" for c in columns])
