"""Streaming intake, counters, alerts and monthly sales.

Every stream reads Parquet files as they land in a folder, keeps its
progress in a checkpoint below the shared folder, and writes to sinks that
are exactly-once on restart: the file sink (whose commit log ignores
replayed batches) or ``foreachBatch`` writing a folder named after the batch
id, which a replay simply replaces. Nothing is dropped for arriving late:
no stream uses a watermark to discard rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.schemas import SCHEMAS
from marketlens.operators import views
from marketlens.operators.constraints import new_order_is_valid
from marketlens.operators.quality import DATE_ANOMALY_NAMES, date_anomaly_flags
from marketlens.operators.reports import negative_reason
from marketlens.session import output_dir, path_exists
from marketlens.functions.domain import is_commercial
from marketlens.functions.exact import ratio
from marketlens.sources.tables import read_table, read_tables

ORDER_COLUMNS = [f.name for f in SCHEMAS["shop_orders"].fields]


def _tag(tables_dir: str) -> str:
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]


def table_stream(spark: SparkSession, path: str, table: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` found at ``path``, oldest first.

    ``path`` is a folder that files land in, or a single Parquet file, which
    is streamed from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def _table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def _run(query) -> None:
    """Drain everything available, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Order intake ----------------------------------------------------------------------------

def start_order_intake(orders: DataFrame, accepted_dir: str, quarantine_dir: str,
                       checkpoint_dir: str):
    """Start the two sinks of the intake: accepted orders once per id, and quarantine.

    Returns the two running queries; both drain what is available and stop.
    """
    flagged = orders.withColumn("_valid", F.coalesce(new_order_is_valid(), F.lit(False)))
    accepted = (flagged.filter("_valid").select(*ORDER_COLUMNS)
                .dropDuplicates(["order_id"]))
    rejected = flagged.filter(~F.col("_valid")).select(*ORDER_COLUMNS)
    q1 = (accepted.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint_dir}/accepted")
          .trigger(availableNow=True).start(accepted_dir))
    q2 = (rejected.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
          .trigger(availableNow=True).start(quarantine_dir))
    return q1, q2


def orders_stream_intake(spark: SparkSession, tables_dir: str, source: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Validate streamed orders into an accepted table and a quarantine table."""
    out = out_dir or output_dir(spark, "stream-intake", _tag(tables_dir))
    stream = table_stream(spark, source or _table_path(tables_dir, "shop_orders"), "shop_orders")
    for q in start_order_intake(stream, f"{out}/accepted", f"{out}/quarantine", f"{out}/_checkpoints"):
        _run(q)
    return spark.read.schema(SCHEMAS["shop_orders"]).parquet(f"{out}/accepted")


# Quality counters ------------------------------------------------------------------------

AMOUNT_CHECKS = ("order_items.price", "order_items.freight_value", "order_payments.payment_value")
COUNTER_NAMES = AMOUNT_CHECKS + DATE_ANOMALY_NAMES


def _flags(df: DataFrame, checks: list[tuple[str, object]]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.coalesce(cond, F.lit(False)).alias("bad"))
        for name, cond in checks])).alias("f")).select("f.*")


def quality_counter_stream(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Running violation counts per check over three streams."""
    flags = (_flags(items, [("order_items.price", F.col("price") < 0),
                            ("order_items.freight_value", F.col("freight_value") < 0)])
             .unionByName(_flags(payments, [("order_payments.payment_value",
                                             F.col("payment_value") < 0)]))
             .unionByName(_flags(orders, date_anomaly_flags())))
    return flags.groupBy("check_name").agg(F.count_if("bad").alias("violations"))


def stream_quality_counters(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None,
                            sources: dict[str, str] | None = None) -> DataFrame:
    """Keep invalid-amount and date-anomaly counters current over streams.

    ``sources`` may name the folders that files of order_items,
    order_payments and shop_orders land in; by default the tables themselves
    are streamed.
    """
    out = out_dir or output_dir(spark, "stream-counters", _tag(tables_dir))
    where = {name: (sources or {}).get(name, _table_path(tables_dir, name))
             for name in ("order_items", "order_payments", "shop_orders")}
    counters = quality_counter_stream(
        table_stream(spark, where["order_items"], "order_items"),
        table_stream(spark, where["order_payments"], "order_payments"),
        table_stream(spark, where["shop_orders"], "shop_orders"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counters/batch={batch_id:012d}")

    query = (counters.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    return latest_counters(spark, f"{out}/counters")


def latest_counters(spark: SparkSession, folder: str) -> DataFrame:
    names = spark.createDataFrame([(n, i) for i, n in enumerate(COUNTER_NAMES)],
                                  "check_name string, _pos int")
    if not path_exists(spark, folder):
        counts = spark.createDataFrame([], "check_name string, violations bigint")
    else:
        written = spark.read.parquet(folder)
        last = written.agg(F.max("batch")).collect()[0][0]
        counts = written.filter(F.col("batch") == last).drop("batch")
    return (names.join(counts, "check_name", "left")
            .select("check_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
                    "_pos").orderBy("_pos").drop("_pos"))


# Negative review alerts ------------------------------------------------------------------

def order_reasons(summary: DataFrame) -> DataFrame:
    """The likely cause each order would give a negative review."""
    return summary.select("order_id", negative_reason().alias("possible_reason"))


def review_alert_stream(reviews: DataFrame, reasons: DataFrame) -> DataFrame:
    """One alert per distinct negative review whose order has a summary row."""
    negative = reviews.dropDuplicates().filter(F.col("review_score") <= 2)
    return negative.join(reasons, "order_id").select(
        "review_id", "order_id", "review_score", "possible_reason")


def stream_negative_review_alerts(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None,
                                  reviews_source: str | None = None) -> DataFrame:
    """Raise an alert for each arriving negative review, tagged with a likely cause.

    The order side is summarised once per run and written as a two-column
    table, so each micro-batch joins against that snapshot instead of
    recomputing the order summary.
    """
    out = out_dir or output_dir(spark, "stream-alerts", _tag(tables_dir))
    summary = views.order_summary(read_tables(spark, tables_dir, with_geolocation=False))
    order_reasons(summary).write.mode("overwrite").parquet(f"{out}/order_reasons")
    reasons = spark.read.parquet(f"{out}/order_reasons")
    alerts = review_alert_stream(
        table_stream(spark, reviews_source or _table_path(tables_dir, "order_reviews"),
                     "order_reviews"), reasons)
    query = (alerts.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start(f"{out}/alerts"))
    _run(query)
    return spark.read.schema(
        "review_id string, order_id string, review_score int, possible_reason string"
    ).parquet(f"{out}/alerts")


# Monthly sales ---------------------------------------------------------------------------

# A checkpoint only fits the query shape that wrote it; the default output
# folder carries this version so a changed query starts a fresh checkpoint.
MONTHLY_QUERY_VERSION = "v2"


def monthly_delta_stream(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per-month additions implied by newly arrived orders and items.

    Every input row is de-duplicated in the state store, so each order, each
    item and each (month, person) pair contributes exactly once, however late
    or often it arrives. Items meet their orders in a stream-stream join that
    keeps both sides (an item may arrive before its order), and only orders
    of a known customer count, as in the batch view; ``customers`` must hold
    one row per customer id. The output is additive: one row per (kind,
    month) contribution, ready to be summed.
    """
    order_facts = (orders.dropDuplicates(["order_id"])
                   .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
                   .select("order_id", "customer_unique_id",
                           F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
                           .alias("order_month"),
                           is_commercial().alias("commercial")))
    commercial = order_facts.filter("commercial")
    order_rows = commercial.select(
        F.lit("order").alias("kind"), "order_month", F.lit(1).cast("bigint").alias("n"),
        F.lit(None).cast("decimal(12,2)").alias("amount"))
    pairs = (commercial.filter(F.col("customer_unique_id").isNotNull())
             .select("order_month", "customer_unique_id")
             .dropDuplicates(["order_month", "customer_unique_id"])
             .select(F.lit("person").alias("kind"), "order_month",
                     F.lit(1).cast("bigint").alias("n"),
                     F.lit(None).cast("decimal(12,2)").alias("amount")))
    item_rows = (items.dropDuplicates(["order_id", "order_item_id"])
                 .select("order_id", "price")
                 .join(commercial.select("order_id", "order_month"), "order_id")
                 .select(F.lit("item").alias("kind"), "order_month",
                         F.lit(1).cast("bigint").alias("n"), F.col("price").alias("amount")))
    return order_rows.unionByName(pairs).unionByName(item_rows)


def add_month_deltas(previous: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Add one batch of deltas to the running month counters."""
    batch = deltas.groupBy("order_month").agg(
        F.sum(F.when(F.col("kind") == "order", F.col("n")).otherwise(0)).alias("orders"),
        F.sum(F.when(F.col("kind") == "person", F.col("n")).otherwise(0)).alias("customers"),
        F.sum(F.when(F.col("kind") == "item", F.col("n")).otherwise(0)).alias("items"),
        F.sum(F.when(F.col("kind") == "item", F.col("amount"))).alias("revenue"))
    if previous is not None:
        batch = previous.unionByName(batch)
    return batch.groupBy("order_month").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("customers").cast("bigint").alias("customers"),
        F.sum("items").cast("bigint").alias("items"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


def month_counters_to_sales(counters: DataFrame) -> DataFrame:
    """Monthly sales rows from the running counters."""
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(22,2)"))
    return counters.filter(F.col("orders") > 0).select(
        "order_month", "orders", "customers", revenue.alias("revenue"),
        ratio(revenue, F.col("orders"), 2, "decimal(12,2)").alias("average_order_value"),
        ratio(F.col("items"), F.col("orders"), 2, "decimal(12,2)").alias("average_basket_size"))


def stream_monthly_sales(spark: SparkSession, tables_dir: str, orders_source: str | None = None,
                         items_source: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Keep monthly commercial sales current while orders and items stream in.

    Each micro-batch costs work in proportion to the batch: keys are looked
    up in the state store, customers in a two-column snapshot, and the month
    counters (one row per month) are read, increased and written as a new
    version named after the batch id.
    A replay after a restart rewrites the same version from the previous
    one, so nothing is lost or counted twice.
    """
    out = out_dir or output_dir(spark, f"stream-monthly-{MONTHLY_QUERY_VERSION}", _tag(tables_dir))
    # The customer lookup is de-duplicated once per run and kept as a
    # two-column table, so micro-batches only scan it.
    people = views.unique_rows(read_table(spark, tables_dir, "customers"), "customers",
                               ["customer_id", "customer_unique_id"])
    people.write.mode("overwrite").parquet(f"{out}/customers")
    customers = spark.read.parquet(f"{out}/customers")
    deltas = monthly_delta_stream(
        table_stream(spark, orders_source or _table_path(tables_dir, "shop_orders"), "shop_orders"),
        table_stream(spark, items_source or _table_path(tables_dir, "order_items"), "order_items"),
        customers)
    counters = f"{out}/counters"

    def process(batch: DataFrame, batch_id: int) -> None:
        previous = _latest(spark, counters, before=batch_id)
        add_month_deltas(previous, batch).write.mode("overwrite").parquet(
            f"{counters}/batch={batch_id:012d}")

    query = (deltas.writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    latest = _latest(spark, counters)
    if latest is None:
        latest = spark.createDataFrame(
            [], "order_month date, orders bigint, customers bigint, items bigint, "
                "revenue decimal(22,2)")
    return month_counters_to_sales(latest).orderBy(F.col("order_month").asc_nulls_last())


def _latest(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The newest version below ``folder``, optionally older than ``before``."""
    if not path_exists(spark, folder):
        return None
    written = spark.read.parquet(folder)
    if before is not None:
        written = written.filter(F.col("batch") < before)
    last = written.agg(F.max("batch")).collect()[0][0]
    if last is None:
        return None
    return spark.read.parquet(f"{folder}/batch={last:012d}")
