"""Physical plans stay on the JVM and never pair rows wholesale."""

import os
import re

import pytest

from marketlens.operators import mart
from marketlens.plans import jobs

QUERY_JOBS = [
    "order_items_enriched", "order_summary", "monthly_sales", "customer_metrics",
    "dq_missing_values", "dq_duplicate_keys", "dq_invalid_amounts", "dq_date_anomalies",
    "dq_orphans", "dq_untranslated_categories", "kpi_summary", "monthly_revenue_trend",
    "revenue_by_category", "revenue_by_state", "top_sellers", "repeat_customer_summary",
    "top_customers", "cohort_retention", "basket_size_by_month", "best_worst_products",
    "category_margin_proxy", "delivery_by_state", "delivery_vs_review", "review_by_category",
    "negative_review_reasons", "payment_type_mix", "installment_profile", "check_foreign_keys",
    "check_domain_rules", "check_new_orders", "mart_items", "mart_orders", "mart_payments",
    "mart_calendar", "mart_dictionaries", "customer_first_month", "slice_orders", "slice_items",
    "slice_kpis", "slice_monthly", "slice_top_categories", "slice_top_states", "slice_payment_mix",
    "slice_delivery_scores", "slice_top_sellers", "slice_cohort_matrix", "revenue_reconciliation",
    "kpi_path_comparison", "approx_customers_by_state", "approx_monthly_customers", "daily_order_backlog",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", QUERY_JOBS)
def test_plan_has_no_python_udfs_or_pairing_joins(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN if node in plan], plan


def test_top_sellers_are_looked_up_without_numbering_all(spark, data_dir, monkeypatch):
    def numbered(*args, **options):
        raise AssertionError("all sellers were numbered")

    monkeypatch.setattr(mart, "dense_index", numbered)
    assert jobs.slice_top_sellers(spark, os.path.join(data_dir, "sf0.001")).count() == 12


def test_items_are_not_shuffled_on_the_category(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.order_items_enriched(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = plan.splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    for at, line in enumerate(lines):
        if re.search(r"hashpartitioning\(product_category_name#", line):
            below = []
            for other in lines[at + 1:]:
                if depth(other) <= depth(line):
                    break
                below.append(other)
            assert not any("order_item_id" in other for other in below), plan


def test_items_meet_the_wide_orders_last(spark, data_dir):
    """No join after the orders shuffles their columns again."""
    enriched = jobs.order_items_enriched(spark, os.path.join(data_dir, "sf0.001"))
    plan = enriched._jdf.queryExecution().optimizedPlan().toString()
    first_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "order_id" in first_join
