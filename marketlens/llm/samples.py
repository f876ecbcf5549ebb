"""Bounded samples of labelled documents, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(parts: int) -> Column:
    """crc32 of doc_id as text, modulo ``parts``: fixes which labels a model may see."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def pick(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the rows with a doc_id, the same ones in every run."""
    return rows.filter("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def with_texts(picked: DataFrame, docs: DataFrame) -> DataFrame:
    """The picked rows with their documents' texts; ``picked`` is a bounded sample."""
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
