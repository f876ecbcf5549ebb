"""Invariants that hold on clean data, whatever the partitioning or time zone."""

from datetime import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from marketlens.functions.schemas import SCHEMAS
from marketlens.operators import cleaning, mart, reports, views
from marketlens.plans import jobs
from tests.fixture_tables import fixture_tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_revenue_agrees_across_reports_on_clean_data(spark, tmp_path):
    t = fixture_tables(spark)
    folder = str(tmp_path / "tables")
    for name in t.names():
        t.get(name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    rows = {r.source: (r.revenue, r.agrees) for r in jobs.revenue_reconciliation(spark, folder).collect()}
    assert len(rows) == 6
    assert all(agrees for _, agrees in rows.values()), rows
    assert rows["kpi_summary"][0] == D("900.01")


def test_repeat_customers_agree_between_kpis_and_summary(spark):
    t = fixture_tables(spark)
    k = reports.kpi_summary(t).collect()[0]
    r = reports.repeat_customer_summary(t).collect()[0]
    assert k.repeat_customers == r.repeat_customers
    assert all(x.retention_rate == D("1.0000")
               for x in reports.cohort_retention(t).collect() if x.month_number == 0)


def test_cleaning_steps_are_idempotent(spark):
    t = fixture_tables(spark)
    once = cleaning.ensure_unknown_category(t.product_categories)
    assert _rows(cleaning.ensure_unknown_category(once)) == _rows(once)
    filled = cleaning.fill_blank_categories(t.products)
    assert _rows(cleaning.fill_blank_categories(filled)) == _rows(filled)
    back = cleaning.backfill_categories(once, filled)
    assert _rows(cleaning.backfill_categories(back, filled)) == _rows(back)
    fused = cleaning.clean_categories(t).product_categories
    assert _rows(fused) == _rows(back)


def test_early_delivery_truncates_in_views_and_is_fractional_in_mart(spark):
    t = fixture_tables(spark)
    early = spark.createDataFrame([
        ("o9", "c1", "delivered", datetime(2017, 5, 3, 12, 0, 0), None, None,
         datetime(2017, 5, 2, 0, 0, 0), datetime(2017, 5, 10, 0, 0, 0))], SCHEMAS["shop_orders"])
    item = spark.createDataFrame([("o9", 1, "p1", "s1", None, D("10.00"), D("1.00"))],
                                 SCHEMAS["order_items"])
    t = t.with_tables(shop_orders=t.shop_orders.unionByName(early),
                      order_items=t.order_items.unionByName(item))
    v = views.order_summary(t).filter(F.col("order_id") == "o9").collect()[0]
    m = mart.mart_orders(t).filter(F.col("order_id") == "o9").collect()[0]
    assert v.delivery_days == -1
    assert m.delivery_days == D("-1.5000")


def test_sizing_keeps_partitions_near_target():
    from marketlens.session import sizing_conf
    conf = sizing_conf(input_bytes=100 * 1024 ** 4, total_cores=8000)
    parts = int(conf["spark.sql.shuffle.partitions"])
    assert 100 * 1024 ** 4 / parts <= 200 * 1024 ** 2
    assert int(sizing_conf(1024, 16)["spark.sql.shuffle.partitions"]) == 48
