"""Mixing the sources of a corpus to target weights by repeating documents.

The size of each source gives its repetition rate. A document is emitted
floor(rate) times, and once more with the rate's fraction as probability. The
draw comes from a hash of the row, so reruns and repeated tasks agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import read_table, store

SHARE = 1.5
MOST_REPEATS = 2.0
WEIGHTS = (3.0, 1.0, 2.0)
#: Rates are broadcast up to this many sources (a few MB), and joined beyond.
BROADCAST_SOURCES = 50_000


def word_count(text: str = "text") -> Column:
    r"""Words separated by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight).

    The targets divide ``share`` times all sizes by weight. None exceeds
    ``most`` times its source's size; what that leaves over goes to the others
    by weight. This is one water level for all: each target is the smaller of
    its limit and level * weight. Sources are taken in the order in which a
    rising level reaches their limits, and the level is the one at which the
    sources still below theirs use up the rest.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy("fills_at", "source")
    limit = F.col("source_size") * F.lit(most)
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = (sources.withColumn("limit", limit).withColumn("fills_at", F.col("limit") / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) * F.lit(share) - full) / open_weight))
    level = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", "weight",
                         F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(w) for w in weights])
    return sizes.withColumn("weight", F.get(table, F.pmod(place, F.lit(len(weights)))))


def repetitions(docs: DataFrame, size: Column, share: float = SHARE, most: float = MOST_REPEATS,
                weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to rows with a ``source``.

    A null source is a source of its own. A source whose texts are all empty
    has the target 0 and gives no copies. Equal rows draw alike, so both stay
    or both go. An empty table gives an empty result. Columns of the input
    with one of these four names are replaced.
    """
    docs = docs.withColumn("size", size.cast("bigint"))
    # One row per source: a partial sum in every task comes before any shuffle.
    rates = store(source_targets(cycled_weights(
        docs.groupBy("source").agg(F.sum("size").alias("source_size"))), share, most), "mix-rates")
    rates = rates.select(F.col("source").alias("of"), F.struct("source_size", "target").alias("mix"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    found = rates["mix"]  # not by name, which the input may have too
    rate = F.coalesce(found["target"] / F.nullif(found["source_size"], F.lit(0)), F.lit(0.0))
    draw = F.pmod(F.xxhash64(*[docs[c] for c in docs.columns], F.lit("mix")), F.lit(2 ** 52)) / F.lit(2.0 ** 52)
    joined = docs.join(rates, docs["source"].eqNullSafe(rates["of"]), "left")
    kept = [docs[c] for c in docs.columns if c not in ("source_size", "target", "copies")]
    return joined.select(*kept, found["source_size"].alias("source_size"), found["target"].alias("target"),
                         (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int").alias("copies"))


def mix(docs: DataFrame, size: Column, **rates) -> DataFrame:
    """The mixed corpus: every document as often as its source's rate says."""
    counted = repetitions(docs.select(F.struct("*").alias("row"), "source", size.alias("n")), F.col("n"), **rates)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return counted.withColumn("copy", copies).select("row.*")


def document_mix(spark, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count().alias("n"))
    mixed = repetitions(store(docs, "mix-sizes"), F.col("n"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
