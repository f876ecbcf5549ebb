"""Dense consecutive ids in a fixed sort order, without a global window.

A window over the whole table would pull every row into one task. Instead
the rows are range-partitioned and sorted on the order key, each partition
numbers its rows locally, and a per-partition offset (one row per partition,
so its size is bounded by the partition count) is added on. Ties between
identical rows may take their ids in any order, which is harmless because
the rows are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id packs the partition id above bit 33


def dense_index(df: DataFrame, order: list[Column], name: str, start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering rows ``start, start+1, ...`` in ``order``.

    The numbered frame is checkpointed to the shared checkpoint folder, so
    the two passes (partition sizes, then offsets) see the same partitioning
    even if an executor is lost in between.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Identical rows may take their ids in any order, so a tiebreak taken from
    # the input position spreads a heavily repeated value over several range
    # partitions instead of one. It is deterministic for the same input files.
    with_tie = df.withColumn("_tie", F.monotonically_increasing_id())
    full_order = [*order, F.col("_tie").asc()]
    ranged = with_tie.repartitionByRange(n, *full_order).sortWithinPartitions(*full_order)
    numbered = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    numbered = numbered.withColumn("_part", part).withColumn("_local", local)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = F.broadcast(offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    return (numbered.join(offsets, "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("bigint"))
            .drop("_mid", "_part", "_local", "_offset", "_tie"))


def small_index(df: DataFrame, order: list[Column], name: str, start: int = 0,
                partition_by: list[str] | None = None) -> DataFrame:
    """Row numbers for small dimensions (months, states, categories)."""
    w = Window.partitionBy(*(partition_by or [])).orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1 + start).cast("int"))


GEO_ORDER = ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
             "geolocation_city", "geolocation_state"]


def assign_geolocation_ids(geolocation: DataFrame) -> DataFrame:
    """Ids 1..N in ascending order of zip, latitude, longitude, city, state (NULLs first)."""
    order = [F.col(c).asc_nulls_first() for c in GEO_ORDER]
    with_id = dense_index(geolocation, order, "geolocation_id", start=1)
    return with_id.select("geolocation_id", *GEO_ORDER)
