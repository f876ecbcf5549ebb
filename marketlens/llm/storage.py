"""Intermediate tables in the shared folder, and reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import run_dir

# Spark then deletes a job's shuffle files as soon as the job has ended, and
# not when the driver next collects its garbage.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table (documents, labels, benchmark, conversations)."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This cuts the lineage: a lost executor never makes Spark repeat the work
    before this point. The folder is new for each call, so reruns don't meet.
    """
    spark = df.sparkSession
    path = run_dir(spark, "llm", name)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
