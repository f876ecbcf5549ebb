"""Quarantine load: valid rows are published, all others kept with the rules they break."""

from datetime import datetime
from decimal import Decimal as D

import pytest

from marketlens.operators import quarantine
from marketlens.plans import jobs
from marketlens.sources.tables import Tables, tables_from_rows


def dirty_rows():
    """Made-up tables with one row or more for every way to break a constraint."""
    day = datetime(2021, 5, 3)
    order = lambda i, customer, status="delivered": (i, customer, status, day, None, None, None, None)
    item = lambda order, n, product="p1", seller="s1", price="5.00": (order, n, product, seller, None, D(price), D("1.00"))
    return {
        "customers": [("c1", "u1", 1, "a", "SP"), ("c1", "u1", 1, "a", "SP"), ("c2", "u2", 1, "a", "sp"), (None, "u3", 1, "a", "RJ"),
                      ("c4", "u4", 1, "one", "RJ"), ("c4", "u4", 1, "other", "RJ"), ("c4", "u4", 1, "other", "rj")],
        "sellers": [("s1", 1, "a", None), ("s2", 1, "a", "XYZ")],
        "product_categories": [("casa", "home")],
        "products": [("p1", "  ") + (None,) * 7, ("p2", "novo") + (None,) * 7],
        "shop_orders": [order("o1", "c1"), order("o2", "c2"), order("o3", None), order("o4", "c4"), order("o5", "c1", "lost")],
        "order_items": [item("o1", 1), item("o1", 1), item("o1", 2, price="-5.00"), item("o2", 1), item("o3", 1, seller="s2"),
                        item("o3", 2, product="p9"), item("o4", 1, seller=None), item(None, 1)],
        "order_payments": [("o1", 1, "boleto", 1, D("6.00")), ("o5", 1, "boleto", 1, D("6.00")), ("o4", 1, "cash", -1, D("6.00"))],
        "order_reviews": [("r1", "o1", 5, None, "x", None, None), ("r1", "o1", 4, None, "y", None, None), ("r1", "o1", 0, None, "z", None, None)],
        "geolocation": [(1, D("1"), D("2"), "a", "SP")] * 2,
    }


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dirty"))
    tables = tables_from_rows(spark, dirty_rows())
    for name in tables.names():
        tables.get(name).write.parquet(f"{folder}/{name}.parquet")
    return folder, jobs.warehouse_quarantine_load(spark, folder, "dirty_rows_db").collect()


def test_every_row_is_accounted_for(loaded):
    assert {r.table_name: tuple(r)[1:] for r in loaded[1]} == {
        "customers": (7, 1, 4, 2), "sellers": (2, 0, 1, 1), "product_categories": (3, 0, 0, 3), "products": (2, 0, 0, 2),
        "shop_orders": (5, 0, 2, 3), "order_items": (8, 1, 5, 2), "order_payments": (3, 0, 2, 1), "order_reviews": (3, 0, 2, 1),
        "geolocation": (2, 0, 0, 2)}


def test_rows_are_routed_without_shuffling_them(spark, tmp_path, monkeypatch):
    """Only keys are shuffled, though no parent table is small enough to be sent to every task."""
    plans, kept = {}, quarantine.kept

    def noted(df, path):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString()
        return kept(df, path)

    monkeypatch.setattr(quarantine, "kept", noted)
    day = datetime(2021, 5, 3)
    rows = {"customers": [(f"c{i}", f"u{i}", 1, "a", "SP") for i in range(5000)],
            "shop_orders": [(f"o{i}", f"c{i}", "delivered", day, None, None, None, None) for i in range(5002)]}
    for name, frame in ((n, tables_from_rows(spark, rows).get(n)) for n in quarantine.LOAD_ORDER):
        frame.write.parquet(f"{tmp_path}/{name}")
    tables = Tables(**{n: spark.read.parquet(f"{tmp_path}/{n}") for n in quarantine.LOAD_ORDER})
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12k")
    try:
        routed = quarantine.Routed(tables, f"{tmp_path}/routed")
        assert tuple(routed.counts("shop_orders").first()) == (5002, 0, 2, 5000)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plans["shop_orders_without_customers"]
    assert "SortMergeJoin" not in plans["shop_orders"] and "hashpartitioning(customer_id" not in plans["shop_orders"]
