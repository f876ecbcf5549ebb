"""Ranked search against scoring every made-up document for every item."""

import math
import random
import re
from collections import Counter

from marketlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def brute(docs, items, k):
    docs = [(i, Counter(terms(text))) for i, text in docs]
    many, total = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 10 + 90 * c.total() * many // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * many + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in {*terms(text)} if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def made_up_rows(seed=3):
    rnd = random.Random(seed)
    word = lambda: f"w{min(rnd.randrange(1, 400), rnd.randrange(1, 400))}"
    text = lambda n: " ".join(word() for _ in range(n))
    docs = [text(rnd.randrange(1, 60)) for _ in range(150)]
    docs += [docs[0]] * 30 + [None, "", " .,-_ ", "É É Été, W3! w3_W4", text(20_000), "w1" * 5_000, "\0w5\tw6\x0bw7"]
    items = [text(rnd.randrange(1, 30)) for _ in range(12)] + [None, "", "été É w3", "nothing-like this", docs[0]]
    return list(enumerate(docs)), list(enumerate(items))


def test_ranks_equal_scoring_all(spark, monkeypatch):
    docs, items = made_up_rows()
    d = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, item_id string, rank int").repartition(5)
    b = spark.createDataFrame(items, "item_id bigint, text string")
    expected = brute(docs, items, 7)
    assert sorted(map(tuple, ranked_search.best_documents(d, b, 7).collect())) == expected
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 6)
    monkeypatch.setattr(ranked_search, "HELD", 100)
    assert sorted(map(tuple, ranked_search.best_documents(d, b, 7).collect())) == expected


def test_ties_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (2, "a b"), (9, "c")], "doc_id int, text string")
    items = spark.createDataFrame([("x", "a"), ("x", "b"), (None, "A")], "item_id string, text string")
    found = ranked_search.best_documents(docs, items, 4).collect()
    for item in ("x", None):
        assert [(r.rank, r.doc_id) for r in sorted(found, key=lambda r: r.rank) if r.item_id == item] == [(1, 2), (2, 4), (3, 4), (4, None)]
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0
