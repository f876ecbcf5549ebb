"""The seventeen business reports.

Each report is a function of the raw tables (or of a view computed from
them) returning a DataFrame. Money stays decimal; means and shares are exact
fractions rounded half-up. Unpartitioned windows run only over small,
already-aggregated frames (months, categories, states, payment types), and
top-n reports limit before ranking so no full table meets one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.domain import delivery_bucket
from marketlens.functions.exact import mean, ratio
from marketlens.operators import views
from marketlens.sources.tables import Tables


def _summary(tables: Tables, summary: DataFrame | None) -> DataFrame:
    return summary if summary is not None else views.order_summary(tables)


def _enriched(tables: Tables, enriched: DataFrame | None) -> DataFrame:
    return enriched if enriched is not None else views.order_items_enriched(tables)


def _commercial(df: DataFrame) -> DataFrame:
    return df.filter(F.col("is_commercial_order"))


def _rank_desc(col: str) -> Column:
    """1 + number of rows strictly higher; NULL ranks highest."""
    return F.rank().over(Window.orderBy(F.col(col).desc_nulls_first()))


def kpi_summary(tables: Tables, summary: DataFrame | None = None) -> DataFrame:
    """Headline KPIs over commercial orders, as one row.

    Aggregates per person first, then globally, so repeat customers come
    from the same pass as the totals.
    """
    s = _commercial(_summary(tables, summary))
    per_person = s.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("delivery_days").alias("delivery_sum"),
        F.count("delivery_days").alias("delivery_n"),
        F.sum("avg_review_score").alias("score_sum"),
        F.count("avg_review_score").alias("score_n"))
    person = F.col("customer_unique_id").isNotNull()
    totals = per_person.agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.count_if(person).alias("customers"),
        F.count_if(person & (F.col("n_orders") > 1)).alias("repeat_customers"),
        F.sum("delivery_sum").alias("delivery_sum"),
        F.sum("delivery_n").alias("delivery_n"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"))
    return totals.select(
        "revenue", "orders",
        ratio(F.col("revenue"), F.col("orders"), 2, "decimal(22,2)").alias("average_order_value"),
        "customers", "repeat_customers",
        ratio(F.col("repeat_customers"), F.col("customers"), 4, "decimal(12,4)")
        .alias("customer_retention_rate"),
        ratio(F.col("delivery_sum"), F.col("delivery_n"), 2, "decimal(12,2)")
        .alias("average_delivery_time_days"),
        ratio(F.col("score_sum"), F.col("score_n"), 2, "decimal(12,2)")
        .alias("average_review_score"))


def monthly_revenue_trend(tables: Tables, summary: DataFrame | None = None) -> DataFrame:
    """Every month from the first to the last sale, gaps filled before lag/lead."""
    monthly = views.monthly_sales(tables, _summary(tables, summary)).filter(
        F.col("order_month").isNotNull())
    bounds = monthly.agg(F.min("order_month").alias("lo"), F.max("order_month").alias("hi"))
    calendar = bounds.select(F.explode_outer(F.sequence(
        "lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("order_month"))
    filled = calendar.join(monthly, "order_month", "left").select(
        "order_month",
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).alias("revenue"),
        F.coalesce("average_order_value", F.lit(0).cast("decimal(12,2)"))
        .alias("average_order_value"))
    w = Window.orderBy("order_month")
    prev = F.lag("revenue").over(w)
    nxt = F.lead("revenue").over(w)
    out = filled.select(
        "order_month", "orders", "revenue", "average_order_value",
        prev.alias("previous_month_revenue"), nxt.alias("next_month_revenue"))
    change = (F.col("revenue") - F.col("previous_month_revenue")).cast("decimal(23,2)")
    trend = (F.when(F.col("previous_month_revenue").isNull(), "first_month")
             .when(F.col("revenue") > F.col("previous_month_revenue"), "growth")
             .when(F.col("revenue") < F.col("previous_month_revenue"), "decline")
             .otherwise("flat"))
    return (out.withColumn("revenue_mom_change", change)
            .withColumn("revenue_trend", trend)
            .orderBy(F.col("order_month").asc_nulls_last()))


def revenue_by_category(tables: Tables, enriched: DataFrame | None = None) -> DataFrame:
    """Commercial item revenue per category, ranked with gaps on ties."""
    e = _commercial(_enriched(tables, enriched))
    grouped = e.groupBy("category_name").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("units_sold"),
        F.sum("price").cast("decimal(22,2)").alias("revenue"),
        mean(F.col("price"), 2, "decimal(12,2)").alias("average_product_price"))
    return (grouped.withColumn("revenue_rank", _rank_desc("revenue"))
            .orderBy(F.col("revenue").desc_nulls_first(), F.col("category_name").asc_nulls_last()))


def revenue_by_state(tables: Tables, enriched: DataFrame | None = None) -> DataFrame:
    """Commercial item revenue per customer state, with a dense rank."""
    e = _commercial(_enriched(tables, enriched))
    # An order has one customer, so orders are rows here and only one distinct count is left.
    per_order = e.groupBy("customer_state", "order_id", "customer_unique_id").agg(F.sum("price").alias("price"))
    grouped = per_order.groupBy("customer_state").agg(
        F.count("order_id").alias("orders"),
        F.countDistinct("customer_unique_id").alias("customers"),
        F.sum("price").cast("decimal(22,2)").alias("revenue"))
    dense = F.dense_rank().over(Window.orderBy(F.col("revenue").desc_nulls_first()))
    return (grouped.select(
        "customer_state", "orders", "customers", "revenue",
        ratio(F.col("revenue"), F.col("orders"), 2, "decimal(22,2)").alias("average_order_value"),
        dense.alias("state_rank"))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("customer_state").asc_nulls_last()))


def top_sellers(tables: Tables, n: int = 20, enriched: DataFrame | None = None) -> DataFrame:
    """The ``n`` sellers with the highest commercial revenue.

    Items are added up per seller and order, then per seller, and only these
    totals meet the seller's place, so a seller of any size is spread over
    many tasks. The top ``n`` are taken first (a distributed top-k), then
    ranked; the rank among them equals the rank among all sellers, since every
    seller with a strictly higher revenue is also among them.
    """
    items = enriched if enriched is not None else views.order_items_enriched(tables, with_sellers=False)
    per_order = _commercial(items).groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("price"))
    totals = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").alias("units_sold"),
        F.sum("price").cast("decimal(22,2)").alias("revenue"))
    places = views.unique_rows(tables.sellers, "sellers", ["seller_id", "seller_state", "seller_city"])
    grouped = totals.join(places, "seller_id").select(
        "seller_id", "seller_state", "seller_city", "orders", "units_sold", "revenue")
    top = grouped.orderBy(F.col("revenue").desc_nulls_first(), F.col("seller_id").asc_nulls_last(),
                          F.col("seller_state").asc_nulls_last(),
                          F.col("seller_city").asc_nulls_last()).limit(n)
    return (top.withColumn("seller_rank", _rank_desc("revenue"))
            .orderBy("seller_rank", F.col("seller_id").asc_nulls_last(),
                     F.col("seller_state").asc_nulls_last(), F.col("seller_city").asc_nulls_last()))


def repeat_customer_summary(tables: Tables, metrics: DataFrame | None = None) -> DataFrame:
    """Share of people with more than one commercial order, and lifetime value."""
    m = metrics if metrics is not None else views.customer_metrics(tables)
    agg = m.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("order_count") > 1).alias("repeat_customers"),
        F.sum("customer_lifetime_value").alias("clv_sum"),
        F.count("customer_lifetime_value").alias("clv_n"),
        F.max("customer_lifetime_value").alias("max_clv"))
    return agg.select(
        "customers", "repeat_customers",
        ratio(F.col("repeat_customers"), F.col("customers"), 4, "decimal(12,4)")
        .alias("repeat_customer_rate"),
        ratio(F.col("clv_sum"), F.col("clv_n"), 2, "decimal(22,2)").alias("average_clv"),
        F.col("max_clv").cast("decimal(22,2)").alias("max_clv"))


def top_customers(tables: Tables, n: int = 20, metrics: DataFrame | None = None) -> DataFrame:
    """The ``n`` people with the highest lifetime value, limited before ranking."""
    m = metrics if metrics is not None else views.customer_metrics(tables)
    top = m.orderBy(F.col("customer_lifetime_value").desc_nulls_first(),
                    F.col("customer_unique_id").asc_nulls_last()).limit(n)
    return (top.select(
        "customer_unique_id", "order_count", "customer_lifetime_value", "average_order_value",
        "average_basket_size", _rank_desc("customer_lifetime_value").alias("clv_rank"))
        .orderBy("clv_rank", F.col("customer_unique_id").asc_nulls_last()))


def cohort_retention(tables: Tables, summary: DataFrame | None = None) -> DataFrame:
    """Share of each first-purchase cohort active in each later month.

    Orders are first reduced to distinct (person, month) pairs with a
    map-side partial aggregation, so even a very active person contributes
    at most one row per month to the cohort window.
    """
    s = _commercial(_summary(tables, summary))
    pairs = s.select("customer_unique_id", "order_month").distinct()
    cohort = F.min("order_month").over(Window.partitionBy("customer_unique_id"))
    active = (pairs.withColumn("cohort_month", cohort)
              .filter(F.col("cohort_month").isNotNull())
              .withColumn("month_number",
                          F.months_between("order_month", "cohort_month").cast("int")))
    counted = active.groupBy("cohort_month", "month_number").agg(
        F.countDistinct("customer_unique_id").alias("active_customers"))
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (counted.withColumn("cohort_customers", size).select(
        "cohort_month", "month_number", "cohort_customers", "active_customers",
        ratio(F.col("active_customers"), F.col("cohort_customers"), 4, "decimal(12,4)")
        .alias("retention_rate"))
        .orderBy(F.col("cohort_month").asc_nulls_last(), F.col("month_number").asc_nulls_last()))


def basket_size_by_month(tables: Tables, summary: DataFrame | None = None) -> DataFrame:
    """Mean items and mean distinct products per commercial order, by month."""
    s = _commercial(_summary(tables, summary))
    return (s.groupBy("order_month").agg(
        mean(F.col("items_count"), 2, "decimal(12,2)").alias("average_basket_size"),
        mean(F.col("distinct_products"), 2, "decimal(12,2)").alias("average_distinct_products"))
        .orderBy(F.col("order_month").asc_nulls_last()))


def best_worst_products(tables: Tables, n: int = 10, enriched: DataFrame | None = None) -> DataFrame:
    """Best and worst sellers by units then revenue, keeping ties at rank ``n``.

    ``rank() <= n`` right after the window lets Spark keep only each
    partition's leading rows before the single-partition window.
    """
    e = _commercial(_enriched(tables, enriched))
    grouped = e.groupBy("product_id", "category_name").agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("price").cast("decimal(22,2)").alias("revenue"),
        mean(F.col("price"), 2, "decimal(12,2)").alias("average_price"))
    best_w = Window.orderBy(F.col("units_sold").desc(), F.col("revenue").desc_nulls_first())
    worst_w = Window.orderBy(F.col("units_sold").asc(), F.col("revenue").asc_nulls_last())
    cols = ["segment", "rank", "product_id", "category_name", "units_sold", "orders",
            "revenue", "average_price"]
    best = (grouped.withColumn("rank", F.rank().over(best_w)).filter(F.col("rank") <= n)
            .withColumn("segment", F.lit("best_selling")).select(cols))
    worst = (grouped.withColumn("rank", F.rank().over(worst_w)).filter(F.col("rank") <= n)
             .withColumn("segment", F.lit("worst_selling")).select(cols))
    return best.unionByName(worst).orderBy("segment", "rank", "product_id", "category_name")


def category_margin_proxy(tables: Tables, enriched: DataFrame | None = None) -> DataFrame:
    """Commercial revenue minus freight per category, and its rate over revenue."""
    e = _commercial(_enriched(tables, enriched))
    grouped = e.groupBy("category_name").agg(
        F.sum("price").cast("decimal(22,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(22,2)").alias("freight_value"),
        F.sum(F.col("price") - F.col("freight_value")).cast("decimal(23,2)").alias("margin_proxy"))
    return (grouped.withColumn("margin_proxy_rate", ratio(
        F.col("margin_proxy"), F.col("revenue"), 4, "decimal(12,4)"))
        .orderBy(F.col("margin_proxy").desc_nulls_first(), F.col("category_name").asc_nulls_last()))


def delivery_by_state(tables: Tables, summary: DataFrame | None = None) -> DataFrame:
    """Delivered commercial orders per state: mean days, late orders and late rate."""
    s = _commercial(_summary(tables, summary))
    grouped = s.groupBy("customer_state").agg(
        F.count("delivery_days").alias("delivered_orders"),
        mean(F.col("delivery_days"), 2, "decimal(12,2)").alias("average_delivery_days"),
        F.count_if(F.col("is_delayed")).alias("delayed_orders"))
    return (grouped.withColumn("delayed_rate", ratio(
        F.col("delayed_orders"), F.col("delivered_orders"), 4, "decimal(12,4)"))
        .orderBy(F.col("delayed_rate").desc_nulls_last(), F.col("customer_state").asc_nulls_last()))


def delivery_vs_review(tables: Tables, summary: DataFrame | None = None) -> DataFrame:
    """Mean order score by bucket of whole delivery days, any status."""
    s = _summary(tables, summary).filter(
        F.col("delivery_days").isNotNull() & F.col("avg_review_score").isNotNull())
    return (s.groupBy(delivery_bucket(F.col("delivery_days")).alias("delivery_bucket")).agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        mean(F.col("avg_review_score"), 2, "decimal(12,2)").alias("average_review_score"),
        F.count_if(F.col("avg_review_score") <= 2).alias("negative_reviews"))
        .orderBy("delivery_bucket"))


def review_by_category(tables: Tables, enriched: DataFrame | None = None) -> DataFrame:
    """Review scores per category over item x review pairs of commercial orders.

    Reviews are summed per order first; each item then carries its order's
    totals, which is the same as pairing it with every review but never
    materialises the pairs.
    """
    e = _commercial(_enriched(tables, enriched))
    reviews = views.unique_rows(tables.order_reviews, "order_reviews",
                                ["order_id", "review_score"])
    per_order = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
        F.count_if(F.col("review_score") <= 2).alias("negative_n"))
    paired = e.join(per_order, "order_id")
    grouped = paired.groupBy("category_name").agg(
        F.countDistinct("order_id").alias("reviewed_orders"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
        F.sum("negative_n").cast("bigint").alias("negative_reviews"))
    return (grouped.select(
        "category_name", "reviewed_orders",
        ratio(F.col("score_sum"), F.col("score_n"), 2, "decimal(12,2)").alias("average_review_score"),
        "negative_reviews")
        .orderBy(F.col("average_review_score").asc_nulls_last(), F.col("category_name").asc_nulls_last()))


def negative_reason() -> Column:
    """The likely cause of a negative review; the first matching rule wins."""
    return (F.when(F.col("is_delayed"), "delayed_delivery")
            .when(F.col("delivery_days") > 14, "long_delivery")
            .when(F.col("revenue") >= 500, "high_value_order")
            .when(F.col("items_count") >= 3, "large_basket")
            .otherwise("other"))


def negative_review_reasons(tables: Tables, summary: DataFrame | None = None) -> DataFrame:
    """Orders of any status with a mean score of at most 2, by likely cause."""
    s = _summary(tables, summary).filter(F.col("avg_review_score") <= 2)
    return (s.groupBy(negative_reason().alias("possible_reason")).agg(
        F.count(F.lit(1)).alias("negative_orders"),
        mean(F.col("avg_review_score"), 2, "decimal(12,2)").alias("average_review_score"))
        .orderBy(F.col("negative_orders").desc(), "possible_reason"))


def payment_type_mix(tables: Tables) -> DataFrame:
    """All payments by type: rows, orders, value, share of total and rank."""
    p = views.unique_rows(tables.order_payments, "order_payments",
                          ["order_id", "payment_type", "payment_value"])
    grouped = p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("payment_value").cast("decimal(22,2)").alias("payment_value"))
    total = F.sum("payment_value").over(Window.partitionBy())
    return (grouped.select(
        "payment_type", "payment_rows", "orders", "payment_value",
        ratio(F.col("payment_value"), total, 4, "decimal(12,4)").alias("payment_value_share"),
        _rank_desc("payment_value").alias("payment_rank"))
        .orderBy(F.col("payment_value").desc_nulls_first(), F.col("payment_type").asc_nulls_last()))


def installment_profile(tables: Tables) -> DataFrame:
    """All payments by number of installments, 0 and NULL included."""
    p = views.unique_rows(tables.order_payments, "order_payments",
                          ["order_id", "payment_installments", "payment_value"])
    return (p.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("payment_value").cast("decimal(22,2)").alias("payment_value"),
        mean(F.col("payment_value"), 2, "decimal(12,2)").alias("average_payment_value"))
        .orderBy(F.col("payment_installments").asc_nulls_last()))
