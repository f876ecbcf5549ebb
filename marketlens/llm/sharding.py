"""Shards of near-equal size, cut from the corpus at sampled splitters.

Records are ordered by a hash of their group (equal texts, say), so a shard is
a random mix of the corpus in which copies lie side by side. The work is split
in four steps, none of which needs a global sort or an unbounded task:

1. a sample in which a record's chance grows with its size gives the quantile
   boundaries of the key space;
2. the boundaries deal the records into ranges of about equal size. A group
   that fills whole ranges by itself is subdivided by a second hash;
3. exact sizes per range, summed over the few ranges, give each range its
   place in the whole order;
4. a running size inside each range then cuts the shards exactly.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import read_table, store

SHARDS = 40
#: Sampled records per range; the sizes of ranges then differ by about an eighth.
SAMPLES_PER_RANGE = 64
ROWS_PER_RANGE = 1_000_000
#: A group stays in one shard unless it is larger than this part of a shard and
#: than every single record, which no cut can make smaller. Shard sizes may be
#: off by as much.
WHOLE_GROUP = 0.05
_LOWEST = -(2 ** 63)


def range_of(group: Column, tie: Column, splitters: list[tuple[int, int]]) -> Column:
    """How many splitters are at or below (group, tie), by binary search."""
    if not splitters:
        return F.lit(0)
    table = F.array(*[F.struct(F.lit(g).cast("bigint").alias("g"), F.lit(t).cast("bigint").alias("t"))
                      for g, t in splitters])
    steps = F.array(*[F.lit(2 ** k) for k in reversed(range(len(splitters).bit_length()))])
    point = F.struct(group.alias("g"), tie.alias("t"))
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        F.get(table, at + step - 1) <= point, step).otherwise(0))


def sampled_splitters(keys: DataFrame, total: int, ranges: int, whole: float = 0) -> list[tuple[int, int]]:
    """Boundaries between ``ranges`` ranges of about equal size.

    ``keys`` has the columns g, t and size. A record is sampled with a
    probability in proportion to its size, at most 1, and weighs the inverse.
    Groups up to the size ``whole`` are never subdivided.
    """
    chance = F.least(F.lit(1.0), F.col("size") * F.lit(SAMPLES_PER_RANGE * ranges / total))
    draw = F.pmod(F.xxhash64("g", "t", F.lit("sample")), F.lit(2 ** 31)) / F.lit(2.0 ** 31)
    sample = keys.withColumn("p", chance).filter(draw < F.col("p")).withColumn("w", F.col("size") / F.col("p"))
    # The sample has a bounded number of rows, whatever the size of the corpus.
    upto = Window.orderBy("g", "t").rowsBetween(Window.unboundedPreceding, -1)
    quantile = F.floor(F.coalesce(F.sum("w").over(upto), F.lit(0.0))
                       / F.sum("w").over(Window.partitionBy()) * ranges)
    rows = (sample.withColumn("q", quantile).groupBy("q").agg(F.min(F.struct("g", "t")).alias("s"))
            .filter("q > 0").select("s.*").orderBy("g", "t").collect())
    hits = Counter(r.g for r in rows)
    # A boundary falls between groups; a group that several boundaries hit is subdivided,
    # if these are more than a whole group gets, with a quarter for the error of the sample.
    most = 1 + 1.25 * whole * ranges / total
    return sorted({(g, _LOWEST) for g in hits} | {(r.g, r.t) for r in rows if hits[r.g] > most})


def shard_by_size(records: DataFrame, shards: int, size: Column, group: Column, tie: Column) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0, without gaps in a shard).

    ``size`` is a whole number above 0; shards are off their mean by at most
    WHOLE_GROUP of it, or by little more than the largest record. Records that
    are equal in ``group`` share a shard unless together they exceed both.
    ``tie`` tells the records of a group apart. Nulls in either are a value like any other; repeated rows all
    stay; an empty input gives an empty result. Columns of the input named
    shard or slot are replaced.
    """
    rows = records.select(F.struct("*").alias("record"), F.xxhash64(group).alias("g"),
                          F.xxhash64(tie, F.lit("tie")).alias("t"), size.cast("bigint").alias("size"))
    keys = store(rows.select("g", "t", "size"), "shard-keys")
    totals = keys.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("size"), F.lit(1)).alias("size"),
                      F.coalesce(F.max("size"), F.lit(0)).alias("largest")).first()
    whole = max(WHOLE_GROUP * totals.size / shards, totals.largest)
    ranges = max(4 * shards, math.ceil(totals.n / ROWS_PER_RANGE))
    splitters = sampled_splitters(keys, totals.size, ranges, whole)

    def placed(part: DataFrame) -> DataFrame:
        """The shard of each row, and the row's number in the whole order."""
        part = part.withColumn("range", range_of(F.col("g"), F.col("t"), splitters))
        order = Window.partitionBy("range").orderBy("g", "t", "size")
        same = Window.partitionBy("range", "g")
        upto = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
        part = (part.withColumn("upto", upto).withColumn("nth", F.row_number().over(order))
                .withColumn("all", F.sum("size").over(same)).withColumn("last", F.max("upto").over(same)))
        middle = F.when(F.col("all") <= whole, F.col("last") - F.col("all") / 2
                        ).otherwise(F.col("upto") - F.col("size") / 2)
        shard = F.least(F.lit(shards - 1), F.floor((F.col("size_before") + middle) * (shards / totals.size)))
        # offsets has one row per range, so its size doesn't depend on the corpus
        return (part.join(F.broadcast(offsets), "range").withColumn("shard", shard.cast("int"))
                .withColumn("nth", F.col("rows_before") + F.col("nth") - 1))

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keys.groupBy(range_of(F.col("g"), F.col("t"), splitters).alias("range"))
               .agg(F.sum("size").alias("s"), F.count(F.lit(1)).alias("n"))
               .select("range", F.coalesce(F.sum("s").over(before), F.lit(0)).alias("size_before"),
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before")))
    firsts = placed(keys).groupBy("shard").agg(F.min("nth").alias("first"))
    kept = [F.col("record")[c].alias(c) for c in records.columns if c not in ("shard", "slot")]
    return (placed(rows).join(F.broadcast(firsts), "shard")
            .select(*kept, "shard", (F.col("nth") - F.col("first")).alias("slot")))


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text, none for a null, plus 16 for the record itself."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("bigint")


def document_shards(spark, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, by UTF-8 size, equal texts together."""
    docs = read_table(spark, tables_dir, "documents")
    slim = docs.select("doc_id", text_bytes().alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                       F.xxhash64("text").alias("text_hash"))
    placed = shard_by_size(slim, SHARDS, F.col("size"), F.col("text_hash"), F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
