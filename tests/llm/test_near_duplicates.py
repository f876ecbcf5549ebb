"""Near-duplicate components against comparing all pairs of made-up texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import near_duplicates as near


def brute(rows, size, percent):
    """{doc_id: (set size, component)} by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("A", "a"))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(s), label[i]) for i, s in sets.items()}


def family_rows(seed=2):
    """Made-up texts: families whose members differ by a few words, chained ones among them."""
    rnd = random.Random(seed)
    words = lambda n: [f"w{rnd.randrange(3000)}" for _ in range(n)]
    rows, shared = [], " ".join(words(60))
    for _ in range(25):
        text = words(rnd.randrange(3, 160))
        for _ in range(rnd.randrange(1, 9)):
            if rnd.random() < 0.5:
                text = [*text]
            for _ in range(rnd.randrange(3)):
                text[rnd.randrange(len(text))] = "new%d" % rnd.randrange(10 ** 9)
            rows.append(" ".join(text))
    rows += [f"{' '.join(words(8))} {shared}" for _ in range(20)]
    rows += [None, "", " \n", "A b", "a  b", "a b c", "same text as others here"] + ["same text as others here"] * 90
    rnd.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("size, percent, trie", [(4, 85, 2_000_000), (5, 80, 2_000_000), (2, 50, 300)])
def test_components_equal_all_pairs(spark, tmp_path, monkeypatch, size, percent, trie):
    monkeypatch.setattr(near, "IN_TRIE", trie)  # the small one cuts families into blocks
    monkeypatch.setattr(near, "COUNTED", 500)
    rows = family_rows()
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = near.document_components(spark, str(tmp_path), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows, size, percent)
    assert len(got) == len(rows)


def test_one_of_each_component_stays(spark):
    rows = family_rows(seed=9)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, key string")
    expected = {i for i, (_, component) in brute(rows, 5, 80).items() if component == i}
    kept = near.keep_one_of_each(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == expected
    assert near.keep_one_of_each(df.limit(0)).count() == 0


def test_repeated_rows_are_one_text(spark, tmp_path):
    long = " ".join(f"w{k}" for k in range(40))
    rows = [(3, long), (3, long), (None, "rows without an id"), (None, "rows without an id"), (7, f"{long} end")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near.near_duplicates(docs).select("n_shingles", "component_id").collect()
    assert sorted(tuple(r) for r in found if r.component_id) == [(36, 3), (37, 3)]
    assert [tuple(r) for r in found if not r.component_id] == [(1, None)]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = near.document_components(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (3, 3), (3, 3), (7, 3)]


def test_one_row_stays_of_repeated_rows_and_of_components_without_ids(spark):
    long, other = (" ".join(f"{c}{k}" for k in range(40)) for c in "ab")
    rows = [(3, long), (3, long), (3, f"{long} end"), (None, f"{long} too"), (None, other), (None, other), (None, f"{other} end"),
            (5, " "), (5, " "), (None, None)]
    kept = near.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    first = lambda text: (text or " ")[0]
    assert sorted((first(r.text), r.doc_id or 0) for r in kept) == [(" ", 0), (" ", 5), (" ", 5), ("a", 3), ("b", 0)]


def test_a_common_ngram_is_one_entry_of_each_slice(spark, monkeypatch):
    copies = " ".join(f"w{k}" for k in range(30))
    rows = [(k, copies) for k in range(400)] + [(400, f"{copies} end"), (401, "of its own"), (402, "")]
    docs = spark.createDataFrame(rows, "key bigint, text string").coalesce(1)
    sent = []
    grouped = type(docs).groupBy

    def watch(df, *cols):
        if cols == ("part",):
            sent.append(df.agg(F.sum(F.octet_length("low") / 2)).first()[0])
        return grouped(df, *cols)

    monkeypatch.setattr(type(docs), "groupBy", watch)
    got = {r.key: (r.n, r.shared) for r in near._count_shared(docs, 5).collect()}
    assert got == {k: (26, 26) for k in range(400)} | {400: (27, 26), 401: (1, 0)}
    assert sent == [28]  # distinct n-grams, not those of every row


def test_trie_finds_every_component():
    rnd = np.random.default_rng(4)
    base = rnd.integers(0, 400, 60)
    sets = sorted({tuple(np.unique(np.where(rnd.random(60) < 0.9, base, rnd.integers(0, 400, 60))).tolist()) for _ in range(150)})
    first = near.linked([np.array(s) for s in sets], 70)
    label = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if 100 * len({*x} & {*y}) >= 70 * len({*x} | {*y}):
                low, high = sorted((label[a], label[b]))
                label = [low if c == high else c for c in label]
    groups = lambda labels: sorted(sorted(i for i, c in enumerate(labels) if c == k) for k in set(labels))
    assert groups(first.tolist()) == groups(label)
