"""Approximate distinct counts for dashboards at large scale.

Exact distinct counts shuffle every (group, id) pair; HyperLogLog++
sketches merge map-side and ship a few kilobytes per group instead. Revenue
stays an exact decimal sum. The sketch's relative standard deviation is 1%,
so estimates sit well inside a 5% band; they are clamped to the group's row
count, which no distinct count can exceed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators import views
from marketlens.sources.tables import Tables

RELATIVE_SD = 0.01


def _estimate(col: str) -> Column:
    est = F.approx_count_distinct(col, RELATIVE_SD)
    return F.least(est, F.count(F.lit(1))).cast("double")


def approx_customers_by_state(tables: Tables, enriched: DataFrame | None = None) -> DataFrame:
    """Per customer state: exact revenue, estimated distinct people and orders."""
    e = enriched if enriched is not None else views.order_items_enriched(tables)
    return (e.filter(F.col("is_commercial_order")).groupBy("customer_state").agg(
        F.sum("price").cast("decimal(22,2)").alias("revenue"),
        _estimate("customer_unique_id").alias("customers_estimate"),
        _estimate("order_id").alias("orders_estimate"))
        .orderBy(F.col("revenue").desc_nulls_first()))


def approx_monthly_customers(tables: Tables, summary: DataFrame | None = None) -> DataFrame:
    """Per purchase month: exact revenue, estimated distinct people and orders."""
    s = summary if summary is not None else views.order_summary(tables)
    return (s.filter(F.col("is_commercial_order")).groupBy("order_month").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        _estimate("customer_unique_id").alias("customers_estimate"),
        _estimate("order_id").alias("orders_estimate"))
        .orderBy(F.col("order_month").asc_nulls_last()))
