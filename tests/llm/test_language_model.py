"""The back-off model against plain Python counts, and its exact normalisation."""

import functools
import math
import random
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import language_model as lm


def shares(counts):
    seen = Counter(counts.values())
    d = lm.discounts(np.array([0, *(seen[k] for k in range(1, lm.FEW + 2))]))
    return {k: float(lm.kept_count(np.array(n), d)) for k, n in counts.items()}


@pytest.mark.parametrize("asked, order", [(3_000_000, 2), (40, 2), (40, 3), (3_000_000, 4)])
def test_scores_equal_plain_counts_and_sum_to_one(spark, monkeypatch, asked, order):
    monkeypatch.setattr(lm, "ASKED", asked)  # the small one spreads the tables over many parts
    rnd = random.Random(1)
    text = lambda: " ".join(f"W{min(int(rnd.expovariate(0.08)), 90)}" for _ in range(rnd.randrange(40)))
    rows = [(i, text(), i % 5 > 0) for i in range(300)] + [(900, None, True), (901, "", False), (None, "w1 new", None), (0, "w1 w2", False)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, train boolean").repartition(4)
    split = [(i, [*(t or "").lower().split(), "/end"], bool(t_)) for i, t, t_ in rows]
    words = Counter(w for _, t, train in split if train for w in t)
    # The n-grams of each length, the start of a text being one word.
    grams = [Counter(tuple(t[k:k + n]) for _, t, train in split if train for t in [["/end", *t]] for k in range(len(t) - n + 1))
             for n in range(2, order + 1)]
    n, kept = sum(words.values()), shares(words)
    discounted = [shares(counts) for counts in grams]
    unknown = 1 - sum(kept.values()) / n
    after = {}
    for counts in grams:
        for gram in counts:
            after.setdefault(gram[:-1], []).append(gram[-1])

    @functools.cache
    def p(context, w):
        if not context:
            return kept[w] / n if w in kept else unknown
        if context not in after:
            return p(context[1:], w)
        total = words[context[0]] if len(context) == 1 else grams[len(context) - 2][context]
        share = lambda w: discounted[len(context) - 1][*context, w] / total
        return share(w) if w in after[context] else left(context, share) * p(context[1:], w)

    weights = {}

    def left(context, share):
        if context not in weights:
            weights[context] = (1 - sum(map(share, after[context]))) / (1 - sum(p(context[1:], w) for w in after[context]))
        return weights[context]

    for context in [("/end",), ("w1",), ("w3",), ("never seen",), ("w1", "w2"), ("/end", "w3"), ("w3", "w1", "w2")]:
        if len(context) < order:
            assert sum(p(context, w) for w in [*words, "unknown"]) == pytest.approx(1)
    scored = lambda t: sum(math.log10(p(tuple(["/end", *t][max(0, k + 2 - order):k + 1]), w)) for k, w in enumerate(t))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    got = sorted((tuple(r) for r in lm.score_texts(df, order).select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").collect()), key=key)
    expected = sorted(((i, len(t), sum(w in words for w in t), n,
                        sum(math.log10((words[w] + 1) / (n + len(words) + 1)) for w in t),
                        scored(t)) for i, t, _ in split), key=key)
    for a, b in zip(got, expected, strict=True):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:])


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b", False)], "doc_id bigint, text string, train boolean")
    assert [(r.score, r.base_score, r.n_tokens) for r in lm.score_texts(df).collect()] == [(0.0, 0.0, 3)]
    assert lm.score_texts(df.limit(0)).count() == 0
