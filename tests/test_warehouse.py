"""Full load: publish clean tables with their views, refuse dirty ones."""

import os

import pytest
from marketlens.plans import jobs
from tests.fixture_tables import fixture_tables


def _write(t, folder):
    for name in t.names():
        t.get(name).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_clean_tables_are_published_with_views(spark, tmp_path):
    folder = str(tmp_path / "clean")
    _write(fixture_tables(spark), folder)
    rows = {r.name: r.row_count for r in jobs.warehouse_full_load(spark, folder, "fixture_db").collect()}
    assert rows["shop_orders"] == 6 and rows["order_items"] == 7
    assert rows["product_categories"] == 4  # two given, 'unknown' ensured, 'novo' backfilled
    assert rows["order_summary"] == 6 and rows["order_items_enriched"] == 7
    assert spark.sql("SELECT count(*) FROM fixture_db.order_payments").collect()[0][0] == 6
    assert spark.sql("SELECT count(*) FROM monthly_sales").collect()[0][0] == 2  # January, March


def test_published_tables_join_per_order_without_shuffles(spark, tmp_path):
    folder = str(tmp_path / "tables")
    _write(fixture_tables(spark), folder)
    jobs.publish_tables(spark, folder, "bucketed_db").collect()
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.adaptive.enabled")}
    try:
        # Large-table behaviour: no broadcast joins, static plan.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = spark.table("order_summary")._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "customer_id" in exchanges[0], plan
