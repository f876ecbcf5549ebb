"""A text corpus, from raw documents to training shards.

Each stage works on what the one before it kept:

1. drop documents that the quality classifier rejects;
2. keep one document of each group of near duplicates;
3. drop documents that contain benchmark passages;
4. repeat or thin out the sources to their target weights;
5. deal the documents into shards of near-equal size.

``run(spark, folder)`` applies them to the folder's documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontamination import drop_contaminated
from marketlens.llm.mixing import mix, word_count
from marketlens.llm.near_duplicates import keep_one_of_each
from marketlens.llm.quality import keep_good
from marketlens.llm.sharding import SHARDS, shard_by_size, text_bytes
from marketlens.llm.storage import read_table, store


def good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the quality labels doesn't reject."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return keep_good(docs, labels)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word n-grams are alike by 0.8 or more."""
    return keep_one_of_each(docs, size=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no ten consecutive words of a benchmark item occur."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents, repeated or thinned out to the weights of their sources."""
    return mix(docs, word_count())


def in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their shard and slot.

    The copies of a text share a shard, unless together they are more than a
    twentieth of one and than the longest text: those may be cut where a shard
    ends, to keep sizes near equal.
    """
    return shard_by_size(docs, SHARDS, text_bytes(), F.col("text"), F.col("doc_id"))


STAGES = [
    ("quality classifier", good_text),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark),
    ("source mix", mixed_sources),
    ("shards", in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn, each written to the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
