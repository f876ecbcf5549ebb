"""Review-link clusters against union-find on made-up review rows."""

import pytest

from marketlens.operators import graph
from marketlens.operators.graph import review_link_clusters

# Made-up ids: a chain A-B-C through r1 and r2, a pair D-E, a lone order F with
# two reviews, and G whose review is repeated exactly.
EDGES = [("r1", "A"), ("r1", "B"), ("r2", "B"), ("r2", "C"), ("r3", "C"), ("r4", "D"),
         ("r4", "E"), ("r5", "F"), ("r6", "F"), ("r7", "G"), ("r7", "G"), ("r8", "H"),
         ("r8", "I"), ("r9", "I"), ("r9", "J"), ("r10", "J"), ("r10", "K")]


def brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for r, o in set(edges):
        parent[find(("r", r))] = find(("o", o))
    groups = {}
    for r, o in set(edges):
        root = find(("o", o))
        g = groups.setdefault(root, (set(), set()))
        g[0].add(o)
        g[1].add(r)
    return sorted((min(os), len(os), len(rs)) for os, rs in groups.values() if len(os) >= 2)


def test_clusters_match_union_find(spark):
    rows = [(r, o, 5, None, None, None, None) for r, o in EDGES]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, "
                               "review_comment_title string, review_comment_message string, "
                               "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")
    got = sorted(tuple(r) for r in review_link_clusters(df).collect())
    assert got == brute(EDGES)
    assert ("A", 3, 3) in got and ("H", 4, 3) in got


def test_long_chain_settles(spark):
    # Made-up chain of 40 orders, each review linking two neighbours.
    orders = [f"o{i:03d}" for i in range(40)]
    edges = [(f"r{i}", orders[i]) for i in range(39)] + [(f"r{i}", orders[i + 1]) for i in range(39)]
    rows = [(r, o, 1, None, None, None, None) for r, o in edges]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, "
                               "review_comment_title string, review_comment_message string, "
                               "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")
    assert [tuple(r) for r in review_link_clusters(df).collect()] == [("o000", 40, 39)]


@pytest.mark.parametrize("order", ["ends", "sorted"])
def test_a_chain_of_a_thousand_settles_in_few_rounds(spark, monkeypatch, order):
    # Made-up chain: in the hard case its two smallest ids are at its two ends.
    ids = [0, *range(2, 1000), 1] if order == "ends" else list(range(1000))
    edges = [(i, ids[i + d]) for i in range(999) for d in (0, 1)]
    links = spark.createDataFrame(edges, "hub int, node int").coalesce(1).persist()
    rounds = []
    plain = type(links).checkpoint
    monkeypatch.setattr(type(links), "checkpoint", lambda df, *a, **k: rounds.append(1) or plain(df, *a, **k))
    assert graph.component_labels(links).select("label").distinct().collect() == [(0,)]
    assert len(rounds) <= 21
