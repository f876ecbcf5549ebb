"""Approximate counts, the risk model, mart encoding and export."""

import json
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import approx, mart, model, reports, views
from marketlens.plans import jobs
from marketlens.sources.tables import read_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return read_tables(spark, os.path.join(data_dir, "sf0.01"))


def test_approximate_counts_within_five_percent(t):
    exact = {r.customer_state: (r.customers, r.orders) for r in reports.revenue_by_state(t).collect()}
    for r in approx.approx_customers_by_state(t).collect():
        customers, orders = exact[r.customer_state]
        assert abs(r.customers_estimate - customers) <= max(0.05 * customers, 2)
        assert abs(r.orders_estimate - orders) <= max(0.05 * orders, 2)
    monthly = {r.order_month: (r.customers, r.orders, r.revenue) for r in views.monthly_sales(t).collect()}
    for r in approx.approx_monthly_customers(t).collect():
        customers, orders, revenue = monthly[r.order_month]
        assert r.revenue == revenue
        assert abs(r.customers_estimate - customers) <= max(0.05 * customers, 2)


def test_risk_model_beats_chance_on_held_out_orders(t):
    scored = model.negative_review_risk(t)
    assert scored.count() == views.order_summary(t).filter(F.col("avg_review_score").isNotNull()).count()
    rows = scored.filter("held_out").select("is_negative", "negative_risk").collect()
    positives = [r.negative_risk for r in rows if r.is_negative]
    negatives = [r.negative_risk for r in rows if not r.is_negative]
    assert positives and negatives
    # Area under the ROC curve by pair counting: chance is 0.5.
    wins = sum((p > n) + 0.5 * (p == n) for p in positives for n in negatives)
    assert wins / (len(positives) * len(negatives)) > 0.55
    training_ids = model.training(model.risk_features(views.order_summary(t))).select("order_id")
    assert scored.filter("held_out").join(training_ids, "order_id").count() == 0


def test_risk_model_computes_its_features_once(t):
    scored = model.negative_review_risk(t)
    assert scored.inputFiles() == []  # the kept features, not the raw tables


def test_encoding_is_dense_and_ordered(t):
    m = mart.build_mart(t)
    enc = mart.mart_encode(m)
    orders = enc.orders.collect()
    n = len(orders)
    assert sorted(r.order_idx for r in orders) == list(range(n))
    customers = sorted({r.customer_idx for r in orders})
    assert customers == list(range(len(customers)))
    first = {}
    for r in sorted(orders, key=lambda r: r.order_idx):
        first.setdefault(r.customer_idx, r.order_idx)
    assert [c for c, _ in sorted(first.items(), key=lambda kv: kv[1])] == customers
    assert enc.items.filter(F.col("category_idx").isNull() | F.col("seller_idx").isNull()).count() == 0
    assert enc.items.count() == m.items.join(m.orders.select("order_id"), "order_id").count()


def test_export_keeps_nulls_and_counts_match(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "export")
    counts = {r.dataset: r.row_count for r in jobs.export_mart(spark, folder, out).collect()}
    assert counts["meta"] == 1
    m = mart.build_mart(read_tables(spark, folder))
    assert counts["orders"] == m.orders.count()
    assert counts["payments"] == m.payments.count()
    lines = []
    for name in sorted(os.listdir(os.path.join(out, "orders"))):
        if name.endswith(".json"):
            with open(os.path.join(out, "orders", name), encoding="utf-8") as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
    assert all(set(x) == set(mart.ORDER_COLUMNS) for x in lines)
    assert any(x["delivery_days"] is None for x in lines)


def test_rebuilt_mart_drops_months_that_are_gone(spark, tmp_path):
    from marketlens.sources.tables import tables_from_rows
    from datetime import datetime
    from decimal import Decimal as D

    def tables(months):
        # Made-up single-item orders, one per month.
        orders = [(f"o{m}", "c1", "delivered", datetime(2021, m, 2), None, None, None, None)
                  for m in months]
        items = [(f"o{m}", 1, "p1", "s1", None, D("1.00"), D("0.10")) for m in months]
        return tables_from_rows(spark, {"customers": [("c1", "u1", None, None, "SP")],
                                        "shop_orders": orders, "order_items": items})
    path = str(tmp_path / "mart")
    jobs.write_mart(mart.build_mart(tables([1, 2, 3])), path)
    jobs.write_mart(mart.build_mart(tables([2])), path)
    months = sorted(r.month for r in jobs.read_mart(spark, path).orders.collect())
    assert months == ["2021-02"]


def test_mart_with_kept_facts_has_the_same_parts_and_reads_no_table_twice(spark, tmp_path):
    from datetime import datetime
    from decimal import Decimal as D
    from marketlens.sources.tables import tables_from_rows

    # Made-up orders: one without a purchase time, whose state still is a filter option, and one without items.
    orders = [("o1", "c1", "delivered", datetime(2021, 1, 2), None, datetime(2021, 1, 3), datetime(2021, 1, 5), None),
              ("o2", "c2", "delivered", None, None, None, None, None),
              ("o3", "c3", "shipped", datetime(2021, 2, 2), None, None, None, None)]
    raw = tables_from_rows(spark, {
        "customers": [(f"c{i}", f"u{i}", None, None, state) for i, state in ((1, "SP"), (2, "RJ"), (3, "MG"))],
        "shop_orders": orders, "order_payments": [(f"o{i}", 1, None, 1, D("2.00")) for i in (1, 2, 3)],
        "order_items": [(f"o{i}", 1, "p1", "s1", None, D("1.00"), D("0.10")) for i in (1, 2)],
        "order_reviews": [("r1", "o1", 4, None, None, None, None), ("r2", "o1", 1, None, None, None, None)]})
    plain, kept = mart.build_mart(raw), mart.build_mart(raw, str(tmp_path / "facts"))
    for part in ("orders", "payments", "dictionaries"):
        want, got = getattr(plain, part), getattr(kept, part)
        assert got.columns == want.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), part
        if part == "dictionaries":
            assert {r.value for r in got.collect() if r.dimension == "state"} == {"SP", "RJ"}
    files = {os.path.basename(os.path.dirname(f)) for f in kept.payments.inputFiles()}
    assert files == {"orders"}
