"""De-duplication statistics and idempotent order intake on made-up rows."""

from datetime import datetime

from marketlens.functions.schemas import SCHEMAS
from marketlens.operators.dedup import dedup_stats, dedup_table
from marketlens.plans.intake import append_orders

T = datetime(2021, 5, 1, 10, 0, 0)


def test_dedup_counts_rows_and_conflicts(spark):
    rows = [("c1", "u1", 1, "x", "SP"), ("c1", "u1", 1, "x", "SP"), ("c2", "u2", 2, "y", "RJ"),
            ("c2", "u2", 2, "y", "rj"), (None, "u3", 3, "z", "MG"), (None, "u3", 3, "z", "MG")]
    df = spark.createDataFrame(rows, SCHEMAS["customers"])
    kept, stats = dedup_table(df, ("customer_id",))
    r = dedup_stats("customers", df, kept, stats).collect()[0]
    assert tuple(r) == ("customers", 6, 4, 1)


def _order(oid, purchase, delivered=None, estimate=None):
    return (oid, "c", "delivered", purchase, None, None, delivered, estimate)


def test_intake_appends_valid_rows_once_and_reruns_cleanly(spark, tmp_path):
    batch = spark.createDataFrame([
        _order("o1", T), _order("o1", T), _order("o2", None),
        _order("o3", T, delivered=datetime(2021, 4, 30)),
        _order("o4", T, estimate=datetime(2021, 5, 1, 0, 0, 0)),
        _order("o5", T, estimate=datetime(2021, 4, 30, 23, 0, 0))], SCHEMAS["shop_orders"])
    orders, quarantine = str(tmp_path / "orders"), str(tmp_path / "quarantine")
    first = sorted(r.order_id for r in append_orders(spark, batch, orders, quarantine).collect())
    again = sorted(r.order_id for r in append_orders(spark, batch, orders, quarantine).collect())
    assert first == again == ["o1", "o4"]
    assert spark.read.parquet(orders).count() == 2
    assert sorted(r.order_id for r in spark.read.parquet(quarantine).collect()) == ["o2", "o3", "o5"]
    later = spark.createDataFrame([_order("o1", T), _order("o6", T)], SCHEMAS["shop_orders"])
    assert [r.order_id for r in append_orders(spark, later, orders, quarantine).collect()] == ["o6"]
    assert spark.read.parquet(orders).count() == 3


def test_intake_of_a_batch_without_valid_rows(spark, tmp_path):
    batch = spark.createDataFrame([_order("x1", None)], SCHEMAS["shop_orders"])
    got = append_orders(spark, batch, str(tmp_path / "orders"), str(tmp_path / "quarantine"))
    assert got.count() == 0
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1
