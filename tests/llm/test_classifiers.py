"""Held-out accuracy of both classifiers, and fingerprints of related texts."""

import pytest

from marketlens.llm import fingerprints, quality, toxicity
from marketlens.llm.storage import read_table


@pytest.mark.parametrize("scores, label, least", [
    (quality.quality_scores, "quality", 0.93), (toxicity.toxicity_scores, "toxic", 0.88)])
def test_held_out_accuracy(spark, data_dir, scores, label, least):
    folder = f"{data_dir}/sf0.01"
    out = scores(spark, folder)
    assert out.count() == read_table(spark, folder, "documents").count()
    rows = out.filter("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    assert sum(r.predicted == r[label] for r in rows) / len(rows) >= least
    assert all(0 <= r.score <= 1 for r in rows)


def test_classifiers_take_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (2, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    assert quality.with_scores(docs, quality.fit(docs, labels)).count() == 4
    ids = docs.select("doc_id")
    assert toxicity.with_scores(docs, toxicity.fit(docs, ids.limit(0), ids, 0.1)).count() == 4


def test_fingerprints(spark):
    base = " ".join(f"w{i * i % 997}" for i in range(400))
    half = " ".join(base.split()[:200] + [f"x{i}" for i in range(200)])
    other = " ".join(f"y{i}" for i in range(400))
    texts = [base, base, half, other, None, "", "字" * 500]
    df = spark.createDataFrame([(base, t) for t in texts], "a string, b string")
    marked = fingerprints.with_fingerprints(df, {"a": "fa", "b": "fb"})
    near = [r.near for r in fingerprints.with_likeness(marked, {"near": ("fa", "fb")}).orderBy("b").collect()]
    by_text = dict(zip(sorted(texts, key=lambda t: (t is not None, t or "")), near, strict=True))
    assert by_text[base] == 1 and 0.2 < by_text[half] < 0.6 and by_text[other] < 0.1 and by_text[None] == by_text[""] == 0
    assert fingerprints.likeness([None], [fingerprints.fingerprint(b"")]).tolist() == [1.0]
