"""Text quality by gradient-boosted trees over document statistics.

Trees are grown on histograms: each statistic is cut into at most BINS bins
once, and every split is chosen from sums per bin. All trees are complete, so
a forest is three arrays, and a batch of documents walks down all of them with
one numpy step per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.samples import id_remainder, pick, with_texts
from marketlens.llm.storage import read_table
from marketlens.llm.words import slices

#: Labelled documents that the model is fitted on, at most.
FITTED_ON = 20_000
BINS, DEPTH, TREES, RATE = 64, 4, 80, 0.15
THRESHOLD = 0.3

STATISTICS = ("words", "word_length", "distinct_words", "repeated_words", "lower", "upper", "digits", "non_ascii",
              "marks", "stops", "bars", "distinct_lines", "line_length")


def statistics(text: bytes) -> list[float]:
    """The STATISTICS of a UTF-8 text, which don't depend on its language; all 0 for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, solid = len(words), len(text) - int(seen[9:14].sum() + seen[32])
    lower, upper, digits, wide = (int(seen[a:b].sum()) for a, b in ((97, 123), (65, 91), (48, 58), (128, 256)))
    stops, bars = int(seen[44] + seen[46]), int(seen[124])
    lines = [line for line in text.split(b"\n") if line]
    return [np.log1p(n), solid / n, len(set(words)) / n ** 0.8, sum(map(eq, words, words[1:])) / n,
            lower / solid, upper / solid, digits / solid, wide / solid,
            (solid - lower - upper - digits - wide - stops - bars) / solid, stops / n, bars / n,
            len(set(lines)) / len(lines), len(text) / len(lines)]


@dataclass
class Forest:
    """Complete trees: the children of node i are 2i + 1 and 2i + 2."""

    start: float
    feature: np.ndarray  # tree x inner node
    above: np.ndarray  # tree x inner node: go right if the value is above this
    leaf: np.ndarray  # tree x leaf

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        tree, row = np.arange(len(self.feature))[:, None], np.arange(len(x))[None, :]
        node = np.zeros((len(self.feature), len(x)), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.above[tree, node])
        return 1 / (1 + np.exp(-self.start - self.leaf[tree, node - self.feature.shape[1]].sum(axis=0)))


def grow(x: np.ndarray, y: np.ndarray) -> Forest:
    """Fit a forest to statistics and labels by Newton boosting of the log loss."""
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    rate = (y.sum() + 1) / (len(y) + 2)
    forest = Forest(float(np.log(rate / (1 - rate))), np.zeros((TREES, inner), np.int64),
                    np.full((TREES, inner), np.inf), np.zeros((TREES, leaves)))
    if not len(y):
        return forest
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1)
    raw = np.full(len(y), forest.start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-raw))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, wide = 2 ** level - 1, 2 ** level
            best = np.full(wide, 1e-6)
            for f, cut in enumerate(cuts):
                at = (node - first) * BINS + binned[:, f]
                g, h = (np.bincount(at, s, wide * BINS).reshape(wide, BINS).cumsum(axis=1) for s in (gradient, weight))
                left, right = g ** 2 / (h + 1), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                gain = left + right - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[:, len(cut):] = 0  # nothing lies right of the last cut
                pick_ = gain.argmax(axis=1)
                better = gain[np.arange(wide), pick_] > best
                best[better] = gain[np.arange(wide), pick_][better]
                forest.feature[t, first:first + wide][better] = f
                forest.above[t, first:first + wide][better] = np.append(cut, np.inf)[pick_][better]
            node = 2 * node + 1 + (x[np.arange(len(y)), forest.feature[t, node]] > forest.above[t, node])
        node -= inner
        forest.leaf[t] = RATE * np.bincount(node, gradient, leaves) / (np.bincount(node, weight, leaves) + 1)
        raw += forest.leaf[t, node]
    return forest


def _statistics(texts: pa.Array) -> np.ndarray:
    rows = [statistics(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts]
    return np.array(rows, np.float64).reshape(-1, len(STATISTICS))


def fit(docs: DataFrame, labels: DataFrame) -> Forest:
    """A forest from documents and their labels (doc_id, label 0 or 1).

    It is fitted on at most FITTED_ON labelled documents, chosen by a hash of
    the id. Rows without a label are left out. Without any labels, every text
    scores one half.
    """
    picked = pick(labels.filter("label is not null"), FITTED_ON)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(list(_statistics(batch["text"])))], ["label", "x"])

    # FITTED_ON rows of a few numbers each: 3 MB at most
    sample = with_texts(picked.select("doc_id", F.col("label").cast("int")), docs).select("label", "text").mapInArrow(
        run, "label int, x array<double>").toArrow().sort_by("label")
    x = np.array(sample["x"].to_pylist(), np.float64).reshape(-1, len(STATISTICS))
    order = np.lexsort(x.T)  # the same forest whatever order the rows came in
    return grow(x[order], sample["label"].to_numpy()[order].astype(float))


def with_scores(docs: DataFrame, forest: Forest, name: str = "score") -> DataFrame:
    """Add the probability that a document's text is good; nulls count as empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(forest)
    docs = docs.drop(name)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = shared.value.score(_statistics(batch["text"]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*names, name])

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(0.0)).schema)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least THRESHOLD, with their own columns."""
    forest = fit(docs, labels)
    rows = docs.select(F.struct("*").alias("row"), "text")
    return with_scores(rows, forest).filter(F.col("score") >= THRESHOLD).select("row.*")


def quality_scores(spark, tables_dir: str) -> DataFrame:
    """The quality score of every document, from labels of four fifths of the ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    forest = fit(docs, labels.filter(id_remainder(5) != 0))
    return with_scores(docs, forest).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
