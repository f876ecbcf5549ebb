"""Toxic text by learning from confirmed examples and unlabelled text.

Nobody has checked that the unlabelled texts are clean, so they aren't taken
for negatives. Their share of toxic text, the class prior, is known instead:
the risk on negatives is the risk on unlabelled text less that share of the
risk on toxic text. That difference is held at 0 or above, without which a
flexible model would drive it below by learning the examples by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from marketlens.llm.decontamination import plain_words
from marketlens.llm.samples import id_remainder, pick, with_texts
from marketlens.llm.storage import read_table
from marketlens.llm.words import slices

#: Documents that the model is fitted on, at most: confirmed toxic, unlabelled.
TOXIC, UNLABELLED = 4_000, 8_000
#: Bytes of a word's beginning that are a mark of their own.
STEMS = (5, 6, 7)
#: Marks that the model may weigh: those that tell the two samples apart best.
WORDS = 400
#: How many standard errors apart a word's shares in the samples must be.
SURE = 2.5
STEPS, RATE = 400, 0.1
THRESHOLD = 0.3


def marks(text: bytes | None) -> list[bytes]:
    """The distinct words of a text, and the beginnings of each, which stand for its inflected forms."""
    words = sorted(set(plain_words(text)))
    return words + [w[:k] + b"-" for k in STEMS for w in words if len(w) > k]


@dataclass
class WordModel:
    """A logistic model over the marks of a text."""

    weight: dict[bytes, float]
    bias: float

    def score(self, text: bytes | None) -> float:
        """The probability that a text is toxic."""
        return float(1 / (1 + np.exp(-self.bias - sum(self.weight.get(m, 0.0) for m in marks(text)))))


def train(x: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    ``x``: how often each mark occurs in each row; ``toxic``: which rows are confirmed,
    the others are unlabelled. Losses are logistic, by full gradients (Adam).
    """
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    w, mean, square = np.zeros(x.shape[1]), 0.0, 0.0
    positive, unlabelled = toxic / max(1, toxic.sum()), ~toxic / max(1, (~toxic).sum())
    for step in range(1, STEPS + 1):
        z = x @ w.astype(np.float32)
        p = 1 / (1 + np.exp(-z))
        as_clean = np.logaddexp(0, z)
        clean_risk = unlabelled @ as_clean - prior * (positive @ as_clean)
        slope = (unlabelled - prior * positive) * p  # of the risk on clean text
        if clean_risk >= 0:
            slope = slope + prior * positive * (p - 1)
        else:  # step back from negative risk
            slope = -slope
        gradient = slope.astype(np.float32) @ x + np.append(w[:-1], 0) / (10 * max(1, toxic.sum()))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        w = w - RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    # Of unlabelled text the model should call as much toxic as the prior says.
    z, low, high = x[~toxic] @ w.astype(np.float32), -20.0, 20.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if np.mean(1 / (1 + np.exp(-z - middle))) < prior else (low, middle)
    return w[:-1], float(w[-1] + low)


def _telling_words(sample: DataFrame) -> list[bytes]:
    """The WORDS that occur in toxic texts most clearly more often than in unlabelled ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [list(dict.fromkeys(marks(t.as_buffer().to_pybytes() if t.is_valid else None))) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.binary()))], ["toxic", "words"])

    counts = sample.groupBy("toxic").count().collect()
    n = {r.toxic: r["count"] for r in counts}
    share = {t: (F.count_if(F.col("toxic") == t) + 0.5) / F.lit(n.get(t, 0) + 1.0) for t in (True, False)}
    error = F.sqrt(sum(share[t] * (1 - share[t]) / F.lit(n.get(t, 0) + 1.0) for t in (True, False)))
    words = (sample.select("toxic", "text").mapInArrow(run, "toxic boolean, words array<binary>")
             .select("toxic", F.explode("words").alias("word")).groupBy("word")
             .agg(((share[True] - share[False]) / error).alias("gap")).filter(F.col("gap") >= SURE)
             .orderBy(F.desc("gap"), "word").limit(WORDS))
    return [bytes(r.word) for r in words.collect()]


def fit(docs: DataFrame, toxic_ids: DataFrame, unlabelled_ids: DataFrame, prior: float) -> WordModel:
    """A model from bounded samples (TOXIC, UNLABELLED) of the two sets of doc_ids.

    Without confirmed toxic documents every text scores the prior.
    """
    picked = (pick(toxic_ids.select("doc_id"), TOXIC).withColumn("toxic", F.lit(True)).unionByName(
        pick(unlabelled_ids.select("doc_id"), UNLABELLED).withColumn("toxic", F.lit(False))))
    sample = with_texts(picked, docs).select("doc_id", "toxic", "text").persist()
    vocabulary = _telling_words(sample)
    place = {w: i for i, w in enumerate(vocabulary)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[place[m] for m in marks(t.as_buffer().to_pybytes() if t.is_valid else None) if m in place]
                     for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["toxic"], pa.array(found, pa.list_(pa.int32()))], ["doc_id", "toxic", "words"])

    kinds = sample.select("doc_id").schema.add("toxic", "boolean").add("words", ArrayType(IntegerType()))
    rows = sample.mapInArrow(run, kinds).orderBy("doc_id", "toxic").collect()  # at most TOXIC + UNLABELLED
    sample.unpersist()
    x = np.zeros((len(rows), len(vocabulary)), np.float32)
    for i, row in enumerate(rows):
        np.add.at(x[i], row.words, 1)
    toxic = np.array([r.toxic for r in rows], bool)
    if not toxic.any():
        return WordModel({}, float(np.log(max(prior, 1e-6) / (1 - min(prior, 1 - 1e-6)))))
    weight, bias = train(x, toxic, prior)
    return WordModel(dict(zip(vocabulary, weight.tolist(), strict=True)), bias)


def with_scores(docs: DataFrame, model: WordModel, name: str = "score") -> DataFrame:
    """Add the probability that a document's text is toxic; nulls count as empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(name)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.score
        for batch in slices(batches):
            scores = [score(t.as_buffer().to_pybytes() if t.is_valid else None) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*names, name])

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(0.0)).schema)


def toxicity_scores(spark, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, from labels of three quarters of the ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    known = read_table(spark, tables_dir, "labels").filter((id_remainder(4) != 2) & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic").alias("p")).first().p or 0.0
    model = fit(docs, known.filter("toxic = 1"), docs.filter(id_remainder(4) != 2), prior)
    return with_scores(docs, model).select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
