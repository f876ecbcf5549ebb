"""One runnable job per report, check and load.

Every job takes a SparkSession and the folder holding the raw tables (one
Parquet dataset per table), and returns a DataFrame. Jobs that write keep
their output below the cluster's shared folder (``spark.checkpoint.dir``)
unless given a location.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.schemas import CURRENCY, PRIMARY_KEYS, SCHEMAS
from marketlens.operators import (approx, backlog, baskets, constraints, dedup, delivery_model, finance,
                                  geography, graph, mart as mart_ops, model, quality, reports, review_text, scores,
                                  slices, views)
from marketlens.operators.cleaning import (backfill_categories, clean_categories,
                                           ensure_unknown_category, fill_blank_categories)
from marketlens.operators.ids import assign_geolocation_ids as number_geolocation
from marketlens.operators.quarantine import Routed
from marketlens.sources import catalog, export
from marketlens.sources.parallel import run_all, write_parquet_all
from marketlens.sources.tables import Tables, read_table, read_tables
from marketlens.sources.views import VIEWS
from marketlens.session import output_dir, path_exists, run_dir


def dataset_tag(tables_dir: str) -> str:
    """A short stable name for an input folder, to keep outputs of inputs apart."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return read_tables(spark, tables_dir)


def _count(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1))).collect()[0][0])


def _counts_frame(spark: SparkSession, rows: list[tuple[str, int]], key: str,
                  value: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{key} string, {value} bigint")


# Cleaning ---------------------------------------------------------------------------------

def ensure_unknown_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_unknown_category(read_table(spark, tables_dir, "product_categories"))


def fill_blank_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_blank_categories(read_table(spark, tables_dir, "products"))


def backfill_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    categories = ensure_unknown_category(read_table(spark, tables_dir, "product_categories"))
    products = fill_blank_categories(read_table(spark, tables_dir, "products"))
    return backfill_categories(categories, products)


# Validation -------------------------------------------------------------------------------

def validated_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """Raw tables with geolocation ids and cleaned categories, ready to validate."""
    t = _tables(spark, tables_dir)
    t = t.with_tables(geolocation=number_geolocation(t.geolocation))
    return clean_categories(t)


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraints.check_primary_keys(validated_tables(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraints.check_foreign_keys(clean_categories(_tables(spark, tables_dir)))


def check_domain_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraints.check_domain_rules(_tables(spark, tables_dir))


def check_new_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraints.check_new_orders(read_table(spark, tables_dir, "shop_orders"))


def assign_geolocation_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_geolocation(read_table(spark, tables_dir, "geolocation"))


# Views ------------------------------------------------------------------------------------

def order_items_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.order_items_enriched(_tables(spark, tables_dir))


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.order_summary(_tables(spark, tables_dir))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.monthly_sales(_tables(spark, tables_dir))


def customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.customer_metrics(_tables(spark, tables_dir))


# Data quality -----------------------------------------------------------------------------

def dq_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_missing_values(_tables(spark, tables_dir))


def dq_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_duplicate_keys(_tables(spark, tables_dir))


def dq_invalid_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_invalid_amounts(_tables(spark, tables_dir))


def dq_date_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_date_anomalies(_tables(spark, tables_dir))


def dq_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_orphans(_tables(spark, tables_dir))


def dq_untranslated_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_untranslated_categories(_tables(spark, tables_dir))


# Business reports -------------------------------------------------------------------------

def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_summary(_tables(spark, tables_dir))


def monthly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue_trend(_tables(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_category(_tables(spark, tables_dir))


def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_state(_tables(spark, tables_dir))


def top_sellers(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return reports.top_sellers(_tables(spark, tables_dir), n)


def repeat_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeat_customer_summary(_tables(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return reports.top_customers(_tables(spark, tables_dir), n)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cohort_retention(_tables(spark, tables_dir))


def basket_size_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.basket_size_by_month(_tables(spark, tables_dir))


def best_worst_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return reports.best_worst_products(_tables(spark, tables_dir), n)


def category_margin_proxy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_margin_proxy(_tables(spark, tables_dir))


def delivery_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delivery_by_state(_tables(spark, tables_dir))


def delivery_vs_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delivery_vs_review(_tables(spark, tables_dir))


def review_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.review_by_category(_tables(spark, tables_dir))


def negative_review_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.negative_review_reasons(_tables(spark, tables_dir))


def payment_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_type_mix(_tables(spark, tables_dir))


def installment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.installment_profile(_tables(spark, tables_dir))


def report_frames(tables: Tables, enriched: DataFrame | None = None,
                  summary: DataFrame | None = None) -> dict[str, DataFrame]:
    """All six quality checks and seventeen reports with default parameters.

    The two base views are built once and shared by the reports that read
    them.
    """
    enriched = enriched if enriched is not None else views.order_items_enriched(tables)
    summary = summary if summary is not None else views.order_summary(tables)
    metrics = views.customer_metrics(tables, summary)
    return {
        "dq_missing_values": quality.dq_missing_values(tables),
        "dq_duplicate_keys": quality.dq_duplicate_keys(tables),
        "dq_invalid_amounts": quality.dq_invalid_amounts(tables),
        "dq_date_anomalies": quality.dq_date_anomalies(tables),
        "dq_orphans": quality.dq_orphans(tables),
        "dq_untranslated_categories": quality.dq_untranslated_categories(tables),
        "kpi_summary": reports.kpi_summary(tables, summary),
        "monthly_revenue_trend": reports.monthly_revenue_trend(tables, summary),
        "revenue_by_category": reports.revenue_by_category(tables, enriched),
        "revenue_by_state": reports.revenue_by_state(tables, enriched),
        "top_sellers": reports.top_sellers(tables, 20, enriched),
        "repeat_customer_summary": reports.repeat_customer_summary(tables, metrics),
        "top_customers": reports.top_customers(tables, 20, metrics),
        "cohort_retention": reports.cohort_retention(tables, summary),
        "basket_size_by_month": reports.basket_size_by_month(tables, summary),
        "best_worst_products": reports.best_worst_products(tables, 10, enriched),
        "category_margin_proxy": reports.category_margin_proxy(tables, enriched),
        "delivery_by_state": reports.delivery_by_state(tables, summary),
        "delivery_vs_review": reports.delivery_vs_review(tables, summary),
        "review_by_category": reports.review_by_category(tables, enriched),
        "negative_review_reasons": reports.negative_review_reasons(tables, summary),
        "payment_type_mix": reports.payment_type_mix(tables),
        "installment_profile": reports.installment_profile(tables),
    }


def report_suite_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every quality check and report, writing each result as its own table.

    The two base views are written once to the shared folder and read back,
    so the 23 writes reuse them instead of recomputing the joins. Rerunning
    replaces every table.
    """
    out = out_dir or output_dir(spark, "reports", dataset_tag(tables_dir))
    tables = _tables(spark, tables_dir)
    base = f"{out}/_base"
    views.order_items_enriched(tables).write.mode("overwrite").parquet(f"{base}/enriched")
    views.order_summary(tables).write.mode("overwrite").parquet(f"{base}/summary")
    enriched = spark.read.parquet(f"{base}/enriched")
    summary = spark.read.parquet(f"{base}/summary")
    frames = report_frames(tables, enriched, summary)
    written = write_parquet_all(frames, out)
    counts = run_all({name: (lambda p=path: _count(spark.read.parquet(p)))
                      for name, path in written.items()})
    rows = [(name, counts[name]) for name in frames]
    return _counts_frame(spark, rows, "report_name", "row_count")


# Dashboard mart ---------------------------------------------------------------------------

def _mart(spark: SparkSession, tables_dir: str) -> mart_ops.Mart:
    return mart_ops.build_mart(_tables(spark, tables_dir))


def _mart_with_kept_facts(spark: SparkSession, tables_dir: str) -> mart_ops.Mart:
    """The mart for jobs that read several of its parts."""
    return mart_ops.build_mart(_tables(spark, tables_dir), run_dir(spark, "mart-facts", dataset_tag(tables_dir)))


def mart_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_ops.mart_items(_tables(spark, tables_dir))


def mart_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_ops.mart_orders(_tables(spark, tables_dir))


def mart_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return mart_ops.mart_payments(t, mart_ops.mart_orders(t))


def mart_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_ops.mart_calendar(_tables(spark, tables_dir))


def mart_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_ops.mart_dictionaries(_tables(spark, tables_dir))


def mart_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_ops.mart_sellers(_tables(spark, tables_dir))


def mart_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_ops.mart_encode(_mart(spark, tables_dir)).orders


def customer_first_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.customer_first_month(_mart(spark, tables_dir))


MART_PARTS = ("items", "orders", "payments", "calendar", "dictionaries", "sellers")


# Mart parts stored in month partitions, so month-range slices read only the
# months they ask for.
MONTH_PARTITIONED = ("orders", "payments")


def write_mart(m: mart_ops.Mart, path: str) -> None:
    """Keep a build of the mart in a folder of its own below ``path``.

    The build is recorded, in one small commit, only after all its parts are
    complete. A stopped build is thus never read, and slices that are reading
    the build before it aren't disturbed.
    """
    spark = m.orders.sparkSession
    build = f"build-{uuid.uuid4().hex[:12]}"
    _write_parts(m, f"{path}/{build}")
    (spark.range(1).select(F.lit(build).alias("build"), F.current_timestamp().alias("built_at"))
     .coalesce(1).write.mode("append").parquet(f"{path}/builds"))


def _write_parts(m: mart_ops.Mart, path: str) -> None:
    def writer(part: str):
        def write() -> None:
            df = getattr(m, part)
            if part in MONTH_PARTITIONED:
                # Contiguous (month, order) ranges per task: about one file per
                # task, and a very large month still spreads over many tasks.
                df = df.repartitionByRange("month", "order_id")
                df.write.partitionBy("month").parquet(f"{path}/{part}")
            else:
                df.write.parquet(f"{path}/{part}")
        return write
    run_all({part: writer(part) for part in MART_PARTS})


# Schemas of the kept mart parts, so empty parts read back too.
MART_SCHEMAS = {
    "items": "order_id string, category string, seller_id string, price decimal(12,2), "
             "freight decimal(12,2)",
    "orders": "order_id string, purchased_at timestamp_ntz, month string, state string, "
              "customer_unique_id string, revenue decimal(22,2), freight decimal(22,2), "
              "item_count bigint, delivery_days decimal(12,4), delayed int, review_score decimal(12,4)",
    "payments": "order_id string, month string, payment_type string, installments int, "
                "payment_value decimal(12,2)",
    "calendar": "month_idx int, month string, period_start date, period_end date",
    "dictionaries": "dimension string, idx int, value string",
    "sellers": "seller_idx int, id string, state string, city string",
}


def read_mart(spark: SparkSession, path: str) -> mart_ops.Mart:
    """Read the latest complete build of a kept mart; columns come back in their usual order."""
    builds = spark.read.schema("build string, built_at timestamp").parquet(f"{path}/builds")
    path = f"{path}/{builds.orderBy(F.desc('built_at')).first().build}"

    def read(part: str) -> DataFrame:
        schema = MART_SCHEMAS[part]
        names = [column.strip().split(" ")[0] for column in schema.split(", ")]
        return spark.read.schema(schema).parquet(f"{path}/{part}").select(*names)
    return mart_ops.Mart(**{part: read(part) for part in MART_PARTS})


def mart_location(spark: SparkSession, tables_dir: str) -> str:
    return output_dir(spark, "mart", dataset_tag(tables_dir))


def export_mart(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                m: mart_ops.Mart | None = None) -> DataFrame:
    """Write the encoded mart as JSON datasets; return records written per dataset."""
    m = m or _mart_with_kept_facts(spark, tables_dir)
    out = out_dir or output_dir(spark, "export", dataset_tag(tables_dir))
    encoded = mart_ops.mart_encode(m)
    dims = m.dictionaries
    meta = m.calendar.limit(1).select(
        F.date_format("period_start", "yyyy-MM-dd").alias("periodStart"),
        F.date_format("period_end", "yyyy-MM-dd").alias("periodEnd"),
        F.lit(CURRENCY).alias("currency"),
        F.array(*[F.lit(c) for c in mart_ops.ORDER_COLUMNS]).alias("orderColumns"),
        F.array(*[F.lit(c) for c in mart_ops.ITEM_COLUMNS]).alias("itemColumns"),
        F.array(*[F.lit(c) for c in mart_ops.PAYMENT_COLUMNS]).alias("paymentColumns"))
    datasets = {
        "orders": encoded.orders, "items": encoded.items, "payments": encoded.payments,
        "months": m.calendar.select("month_idx", "month"),
        "states": dims.filter(F.col("dimension") == "state").select("idx", "value"),
        "categories": dims.filter(F.col("dimension") == "category").select("idx", "value"),
        "sellers": m.sellers, "meta": meta,
    }
    written = export.export_datasets(datasets, out)
    counts = run_all({name: (lambda p=path: export.count_json(spark, p))
                      for name, path in written.items()})
    rows = [(name, counts[name]) for name in datasets]
    return _counts_frame(spark, rows, "dataset", "row_count")


def dashboard_data_build(spark: SparkSession, tables_dir: str,
                         mart_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Build, keep and export the dashboard mart; return its metadata row.

    The mart is written to the shared folder so slice jobs reuse it.
    """
    path = mart_dir or mart_location(spark, tables_dir)
    write_mart(_mart_with_kept_facts(spark, tables_dir), path)
    m = read_mart(spark, path)
    counts = {r["dataset"]: r["row_count"]
              for r in export_mart(spark, tables_dir, out_dir, m).collect()}
    return m.calendar.limit(1).select(
        "period_start", "period_end", F.lit(CURRENCY).alias("currency"),
        F.lit(counts["orders"]).cast("bigint").alias("orders"),
        F.lit(counts["items"]).cast("bigint").alias("items"),
        F.lit(counts["payments"]).cast("bigint").alias("payments"))


def _slice_mart(spark: SparkSession, tables_dir: str, mart_dir: str | None) -> mart_ops.Mart:
    path = mart_dir or mart_location(spark, tables_dir)
    if not path_exists(spark, f"{path}/builds/_SUCCESS"):
        write_mart(_mart_with_kept_facts(spark, tables_dir), path)
    return read_mart(spark, path)


def dashboard_slice_refresh(spark: SparkSession, tables_dir: str, month_from: str | None = None,
                            month_to: str | None = None, state: str | None = None,
                            category: str | None = None, mart_dir: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Compute and write the eight panels of one slice; return its KPI row."""
    m = _slice_mart(spark, tables_dir, mart_dir)
    s = slices.Slice(month_from, month_to, state, category)
    tag = "-".join(str(v) for v in (s.bounds() + (state, category)))
    out = out_dir or output_dir(spark, "slices", dataset_tag(tables_dir),
                                hashlib.sha1(tag.encode()).hexdigest()[:10])
    write_parquet_all(slices.slice_panels(m, s), out)
    return spark.read.parquet(f"{out}/slice_kpis")


def _slice_job(panel: str):
    def job(spark: SparkSession, tables_dir: str, month_from: str | None = None,
            month_to: str | None = None, state: str | None = None,
            category: str | None = None) -> DataFrame:
        m = _mart(spark, tables_dir)
        return getattr(slices, panel)(m, slices.Slice(month_from, month_to, state, category))
    job.__name__ = panel
    job.__doc__ = getattr(slices, panel).__doc__
    return job


slice_orders = _slice_job("slice_orders")
slice_kpis = _slice_job("slice_kpis")
slice_monthly = _slice_job("slice_monthly")
slice_top_categories = _slice_job("slice_top_categories")
slice_top_states = _slice_job("slice_top_states")
slice_payment_mix = _slice_job("slice_payment_mix")
slice_delivery_scores = _slice_job("slice_delivery_scores")
slice_top_sellers = _slice_job("slice_top_sellers")
slice_cohort_matrix = _slice_job("slice_cohort_matrix")


def slice_items(spark: SparkSession, tables_dir: str, month_from: str | None = None,
                month_to: str | None = None, state: str | None = None,
                category: str | None = None, ignore_category: bool = False,
                ignore_state: bool = False) -> DataFrame:
    m = _mart(spark, tables_dir)
    return slices.slice_items(m, slices.Slice(month_from, month_to, state, category),
                              ignore_category, ignore_state)


# Cross checks -----------------------------------------------------------------------------

def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total commercial revenue as six reports see it, against the KPI figure."""
    t = _tables(spark, tables_dir)
    summary = views.order_summary(t)
    enriched = views.order_items_enriched(t)

    def total(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue")).select(
            F.lit(name).alias("source"), "revenue")
    kpi = reports.kpi_summary(t, summary).select(F.lit("kpi_summary").alias("source"), "revenue")
    frames = [kpi,
              total("monthly_revenue_trend", reports.monthly_revenue_trend(t, summary)),
              total("revenue_by_category", reports.revenue_by_category(t, enriched)),
              total("revenue_by_state", reports.revenue_by_state(t, enriched)),
              total("category_margin_proxy", reports.category_margin_proxy(t, enriched)),
              slices.slice_kpis(mart_ops.build_mart(t), slices.Slice())
              .select(F.lit("slice_kpis").alias("source"), "revenue")]
    stacked = reduce(DataFrame.unionByName, frames)
    kpi_revenue = F.max(F.when(F.col("source") == "kpi_summary", F.col("revenue"))).over(
        Window.partitionBy())
    return stacked.select("source", "revenue", (F.col("revenue") == kpi_revenue).alias("agrees"))


KPI_PAIRS = (("revenue", "revenue", "revenue"), ("orders", "orders", "orders"),
             ("average_order_value", "average_order_value", "aov"),
             ("customers", "customers", "customers"),
             ("repeat_rate", "customer_retention_rate", "retention"),
             ("average_delivery_days", "average_delivery_time_days", "avg_delivery"),
             ("average_review_score", "average_review_score", "avg_review"))


def kpi_path_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL-path KPIs beside the unfiltered dashboard KPIs, with their difference."""
    t = _tables(spark, tables_dir)
    sql_row = reports.kpi_summary(t)
    mart_row = slices.slice_kpis(mart_ops.build_mart(t), slices.Slice())
    d = "decimal(22,4)"
    sql_side = sql_row.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(c).cast(d).alias("sql_value"))
        for m, c, _ in KPI_PAIRS])).alias("r")).select("r.*")
    mart_side = mart_row.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(c).cast(d).alias("mart_value"))
        for m, _, c in KPI_PAIRS])).alias("r")).select("r.*")
    joined = sql_side.join(mart_side, "metric")
    return joined.select("metric", "sql_value", "mart_value",
                         (F.col("mart_value") - F.col("sql_value")).cast(d).alias("difference"))


# Loads and publication --------------------------------------------------------------------

def publish_tables(spark: SparkSession, tables_dir: str, database: str = "marketplace") -> DataFrame:
    """Replace the nine tables of ``database`` and register the four views."""
    t = _tables(spark, tables_dir)
    frames = {name: t.get(name) for name in SCHEMAS}
    published = catalog.publish_tables(spark, frames, database, VIEWS)
    counts = run_all({name: (lambda d=df: _count(d)) for name, df in published.items()})
    rows = [(name, counts[name]) for name in published]
    return _counts_frame(spark, rows, "name", "row_count")


def warehouse_full_load(spark: SparkSession, tables_dir: str,
                        database: str = "marketplace") -> DataFrame:
    """Load, clean and validate the nine tables, then publish them, or publish nothing.

    Every constraint is evaluated before any write. If one fails, a
    ``ConstraintViolation`` listing every rule's count is raised and the
    previous publication is left as it was, completed if it was stopped half-way.
    """
    catalog.complete_switch(spark, database)
    t = validated_tables(spark, tables_dir)
    constraints.require_valid(t)
    frames = {name: t.get(name) for name in SCHEMAS}
    published = catalog.publish_tables(spark, frames, database, VIEWS)
    counts = run_all({name: (lambda d=df: _count(d)) for name, df in published.items()})
    rows = [(name, counts[name]) for name in published]
    return _counts_frame(spark, rows, "name", "row_count")


def warehouse_quarantine_load(spark: SparkSession, tables_dir: str, database: str = "marketplace") -> DataFrame:
    """Publish what is valid in dirty extracts, and keep the rest with the reasons.

    Rows that break a constraint, or belong to a row that does, go to the table
    ``quarantine_<table>`` of the database with their ``broken_rules``. All other
    rows are published with the four views, as by ``warehouse_full_load``. Returns
    how many rows of each table came in, repeated others, and went either way.
    """
    catalog.complete_switch(spark, database)
    routed = Routed(validated_tables(spark, tables_dir), run_dir(spark, "quarantine", dataset_tag(tables_dir)))
    frames = {name: routed.accepted(name) for name in SCHEMAS}
    catalog.publish_tables(spark, frames | {f"quarantine_{name}": routed.rejected(name) for name in SCHEMAS}, database, VIEWS)
    counts = run_all({name: routed.counts(name).first for name in SCHEMAS})
    return spark.createDataFrame([(name, *counts[name]) for name in SCHEMAS], "table_name string, rows_in bigint, "
                                 "repeats_removed bigint, rows_quarantined bigint, rows_published bigint")


def dedup_by_primary_key(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Write one de-duplicated table per keyed table; report rows and conflicts."""
    out = out_dir or output_dir(spark, "dedup", dataset_tag(tables_dir))
    t = _tables(spark, tables_dir)
    results = {name: dedup.dedup_table(t.get(name), key) for name, key in PRIMARY_KEYS.items()}
    write_parquet_all({name: kept for name, (kept, _) in results.items()}, out)
    frames = [dedup.dedup_stats(name, t.get(name), spark.read.parquet(f"{out}/{name}"), stats)
              for name, (_, stats) in results.items()]
    return reduce(DataFrame.unionByName, frames)


# Customers, products, places and payments ------------------------------------------------

def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.customer_rfm_scores(views.customer_metrics(_tables(spark, tables_dir)))


def seller_delivery_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return scores.seller_delivery_scorecard(views.order_items_enriched(t), views.order_summary(t))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_bought_together(views.order_items_enriched(_tables(spark, tables_dir)))


def review_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_text.review_words(read_table(spark, tables_dir, "order_reviews"))


def delivery_time_forecast(spark: SparkSession, tables_dir: str, test_months: int = 3) -> DataFrame:
    return delivery_model.delivery_time_forecast(_tables(spark, tables_dir), test_months)


def geolocation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.geolocation_coverage(_tables(spark, tables_dir))


def shipping_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return geography.shipping_lanes(t, views.order_items_enriched(t))


def order_payment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return finance.order_payment_audit(_tables(spark, tables_dir))


def payment_installments_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return finance.payment_installments_by_category(t, views.order_items_enriched(t))


def freight_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return finance.freight_share_by_state(views.order_items_enriched(_tables(spark, tables_dir)))


def late_delivery_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return finance.late_delivery_causes(t, views.order_summary(t))


def daily_order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog.daily_order_backlog(read_table(spark, tables_dir, "shop_orders"))


# Scale-out estimates, graph and model -----------------------------------------------------

def approx_customers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_customers_by_state(_tables(spark, tables_dir))


def approx_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_customers(_tables(spark, tables_dir))


def review_link_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.review_link_clusters(read_table(spark, tables_dir, "order_reviews"))


def negative_review_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.negative_review_risk(_tables(spark, tables_dir))
