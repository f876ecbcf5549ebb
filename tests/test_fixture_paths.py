"""Expected values computed by hand for the six-order fixture."""

from datetime import date
from decimal import Decimal as D

import pytest

from marketlens.operators import mart, reports
from tests.fixture_tables import fixture_tables


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


@pytest.fixture(scope="module")
def m(t):
    return mart.build_mart(t)


def test_kpi_summary_counts_itemless_orders_and_truncates_days(t):
    r = reports.kpi_summary(t).collect()[0]
    assert tuple(r) == (D("900.01"), 5, D("180.00"), 3, 2, D("0.6667"), D("8.33"), D("2.83"))


def test_monthly_trend_fills_gap_before_lag(t):
    rows = [(r.order_month, r.revenue, r.revenue_trend)
            for r in reports.monthly_revenue_trend(t).collect()]
    assert rows == [(date(2017, 1, 1), D("300.00"), "first_month"),
                    (date(2017, 2, 1), D("0.00"), "decline"),
                    (date(2017, 3, 1), D("600.01"), "growth")]


def test_revenue_by_category_fallback_names_and_half_up(t):
    rows = {r.category_name: (r.revenue, r.average_product_price, r.revenue_rank)
            for r in reports.revenue_by_category(t).collect()}
    assert rows == {"unknown": (D("500.00"), D("500.00"), 1), "home": (D("200.00"), D("100.00"), 2),
                    "audio": (D("150.01"), D("75.01"), 3), "novo": (D("50.00"), D("50.00"), 4)}


def test_cohort_retention_has_no_rows_for_inactive_offsets(t):
    rows = [tuple(r) for r in reports.cohort_retention(t).collect()]
    assert rows == [(date(2017, 1, 1), 0, 2, 2, D("1.0000")),
                    (date(2017, 1, 1), 2, 2, 2, D("1.0000")),
                    (date(2017, 3, 1), 0, 1, 1, D("1.0000"))]


def test_delivery_by_state_counts_orders_without_estimate(t):
    rows = {r.customer_state: (r.delivered_orders, r.delayed_rate)
            for r in reports.delivery_by_state(t).collect()}
    assert rows["RJ"] == (1, D("1.0000"))
    assert rows["SP"] == (1, D("0.0000"))
    assert rows["MG"] == (1, D("0.0000"))


def test_delivery_vs_review_truncated_buckets(t):
    rows = {r.delivery_bucket: r.average_review_score for r in reports.delivery_vs_review(t).collect()}
    assert rows == {"00-03 days": D("3.50"), "04-07 days": D("4.00"), "15-30 days": D("1.00")}


def test_review_by_category_pairs_items_with_reviews(t):
    rows = {r.category_name: (r.reviewed_orders, r.average_review_score, r.negative_reviews)
            for r in reports.review_by_category(t).collect()}
    assert rows == {"unknown": (1, D("1.00"), 1), "home": (1, D("3.50"), 2),
                    "audio": (2, D("3.67"), 1)}


def test_negative_review_reasons_include_canceled_orders(t):
    rows = {r.possible_reason: r.negative_orders for r in reports.negative_review_reasons(t).collect()}
    assert rows == {"delayed_delivery": 1, "high_value_order": 1}


def test_payment_type_mix_uses_all_payments(t):
    first = reports.payment_type_mix(t).collect()[0]
    assert (first.payment_type, first.payment_value, first.payment_value_share,
            first.payment_rank) == ("credit_card", D("1310.00"), D("0.6501"), 1)
