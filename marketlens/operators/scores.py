"""Scores that rank customers and sellers against all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exact import mean, ratio
from marketlens.operators.ranks import with_rows_before


def customer_rfm_scores(metrics: DataFrame) -> DataFrame:
    """Recency, frequency and value of every customer, each scored from 1 (worst) to 5.

    ``metrics`` is as ``views.customer_metrics`` returns it. A score tells which
    fifth of all customers is strictly worse, so equal customers share it.
    Customers without an id or a purchase time are left out.
    """
    known = (metrics.filter("customer_unique_id is not null and last_order_at is not null").select(
        "customer_unique_id", F.to_date("last_order_at").alias("last_day"), "order_count", "customer_lifetime_value")
        .checkpoint())
    whole = known.agg(F.count(F.lit(1)).alias("n"), F.max("last_day").alias("latest")).first()
    scored = known.withColumn("recency_days", F.date_diff(F.lit(whole.latest).cast("date"), "last_day"))
    worst_first = {"recency": F.col("recency_days").desc(), "frequency": F.col("order_count").asc(),
                   "value": F.col("customer_lifetime_value").asc()}
    columns = {"recency": "recency_days", "frequency": "order_count", "value": "customer_lifetime_value"}
    for measure, order in worst_first.items():
        scored = with_rows_before(scored, {columns[measure]: order}, f"_{measure}")
    return scored.select("customer_unique_id", "recency_days", "order_count", "customer_lifetime_value", *[
        (F.floor(F.lit(5) * F.col(f"_{m}") / F.lit(max(1, whole.n))) + 1).cast("int").alias(f"{m}_score") for m in columns])


def seller_delivery_scorecard(enriched: DataFrame, summary: DataFrame) -> DataFrame:
    """Delivered orders, late rate and mean review score of every seller, ranked on service.

    Sellers with a lower late rate come first, then those with better reviews;
    a missing figure is the worst. Ties share a rank and leave a gap. An order
    counts once for each of its sellers.
    """
    sold = enriched.filter("is_commercial_order").select("order_id", "seller_id").distinct()
    orders = sold.join(summary.select("order_id", "delivery_days", "is_delayed", "avg_review_score"), "order_id")
    delivered = F.count("delivery_days")
    delayed = F.count_if(F.col("delivery_days").isNotNull() & F.col("is_delayed"))
    sellers = orders.groupBy("seller_id").agg(
        delivered.alias("delivered_orders"), delayed.alias("delayed_orders"),
        ratio(delayed, delivered, 4, "decimal(12,4)").alias("delayed_rate"),
        mean(F.col("avg_review_score"), 2, "decimal(12,2)").alias("average_review_score")).checkpoint()
    better_first = {"delayed_rate": F.col("delayed_rate").asc_nulls_last(),
                    "average_review_score": F.col("average_review_score").desc_nulls_last()}
    return with_rows_before(sellers, better_first, "_better").select(
        *sellers.columns, (F.col("_better") + 1).cast("int").alias("service_rank"))
