"""Ranks, customer and seller scores and product pairs against brute force, with ties and NULLs."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal as D
from itertools import combinations

from pyspark.sql import functions as F

from marketlens.operators import baskets, scores
from marketlens.operators.ranks import with_rows_before


def test_rows_before_equal_counting_them(spark):
    rnd = random.Random(4)
    rows = [(k, rnd.choice([None, 0, 1, 1, 5]), rnd.choice([None, "a", "b"])) for k in range(300)]
    df = spark.createDataFrame(rows, "k int, n int, s string").repartition(7)
    order = {"n": F.col("n").asc_nulls_last(), "s": F.col("s").desc_nulls_last()}
    place = lambda n, s: (n is None, n or 0, s is None, -ord(s or "a"))
    got = {r.k: r.before for r in with_rows_before(df, order, "before").collect()}
    assert got == {k: sum(place(*other[1:]) < place(n, s) for other in rows) for k, n, s in rows}
    assert with_rows_before(df.limit(0), order, "before").count() == 0


def test_customer_scores_tell_who_is_worse(spark):
    rnd = random.Random(8)
    start = datetime(2021, 1, 1, 13)
    rows = [(f"u{k}", start + timedelta(hours=rnd.randrange(400)), rnd.choice([1, 1, 1, 2, 7]), D(rnd.choice([0, 10, 10, 99]))) for k in range(101)]
    odd = [(None, start, 3, D(5)), ("never", None, 3, D(5))]
    df = spark.createDataFrame(rows + odd, "customer_unique_id string, last_order_at timestamp_ntz, order_count bigint, customer_lifetime_value decimal(22,2)")
    days = {r[0]: (max(x[1] for x in rows).date() - r[1].date()).days for r in rows}
    fifth = lambda worse: 1 + 5 * sum(worse) // len(rows)
    expected = {(i, days[i], n, v, fifth(days[o[0]] > days[i] for o in rows), fifth(o[2] < n for o in rows), fifth(o[3] < v for o in rows))
                for i, _, n, v in rows}
    assert {tuple(r) for r in scores.customer_rfm_scores(df).collect()} == expected
    assert scores.customer_rfm_scores(df.limit(0)).count() == 0


def test_sellers_without_figures_rank_last(spark):
    items = [("o1", "a"), ("o1", "a"), ("o1", "b"), ("o2", "b"), ("o3", "c"), ("o4", "d"), ("o5", "e"), ("o6", "f")]
    orders = [("o1", 3, False, D("4.00")), ("o2", 9, True, D("5.00")), ("o3", None, None, D("5.00")), ("o4", None, None, None),
              ("o5", 2, False, D("4.00")), ("o6", 2, None, None)]
    enriched = spark.createDataFrame([(*i, True) for i in items] + [("o1", "z", False)], "order_id string, seller_id string, is_commercial_order boolean")
    summary = spark.createDataFrame(orders, "order_id string, delivery_days bigint, is_delayed boolean, avg_review_score decimal(4,2)")
    got = {r.seller_id: tuple(r)[1:] for r in scores.seller_delivery_scorecard(enriched, summary).collect()}
    assert got == {"a": (1, 0, D("0.0000"), D("4.00"), 1), "e": (1, 0, D("0.0000"), D("4.00"), 1), "f": (1, 0, D("0.0000"), None, 3),
                   "b": (2, 1, D("0.5000"), D("4.50"), 4), "c": (0, 0, None, D("5.00"), 5), "d": (0, 0, None, None, 6)}


def test_pairs_equal_brute_force_with_a_large_order_in_parts(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PART", 6)
    rnd = random.Random(2)
    rows = [(f"o{k}", f"p{rnd.randrange(30)}") for k in range(60) for _ in range(rnd.randrange(1, 5))] + [("big", f"p{k}") for k in range(45)]
    df = spark.createDataFrame([(*r, True) for r in rows + rows[:20]] + [("o1", "p-not-sold", False)],
                               "order_id string, product_id string, is_commercial_order boolean")
    held = {}
    for order, product in rows:
        held.setdefault(order, set()).add(product)
    single = Counter(p for products in held.values() for p in products)
    pairs = Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))
    got = baskets.products_bought_together(df).collect()
    assert {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b, round(r.lift, 9)) for r in got} == {
        (a, b): (n, single[a], single[b], round(n * len(held) / (single[a] * single[b]), 9)) for (a, b), n in pairs.items()}
    assert len(got) == len(pairs)


def test_dates_compare_by_day(spark):
    df = spark.createDataFrame([("a", datetime(2021, 1, 2, 0, 1), 1, D(1)), ("b", datetime(2021, 1, 1, 23, 59), 1, D(1))],
                               "customer_unique_id string, last_order_at timestamp_ntz, order_count bigint, customer_lifetime_value decimal(22,2)")
    got = {r.customer_unique_id: (r.recency_days, r.recency_score) for r in scores.customer_rfm_scores(df).collect()}
    assert got == {"a": (0, 3), "b": (1, 1)} and date(2021, 1, 2) - date(2021, 1, 1) == timedelta(1)
