"""JSON export of the encoded dashboard mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.parallel import run_all


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines, UTF-8, with NULL fields written as null."""
    (df.write.mode("overwrite").option("ignoreNullFields", False)
     .option("encoding", "UTF-8").json(path))


def export_datasets(datasets: dict[str, DataFrame], path: str) -> dict[str, str]:
    """Write every dataset below ``path`` as concurrent jobs; return where each went."""
    def writer(df: DataFrame, target: str):
        def write() -> str:
            write_json(df, target)
            return target
        return write
    return run_all({name: writer(df, f"{path.rstrip('/')}/{name}")
                    for name, df in datasets.items()})


def count_json(spark: SparkSession, path: str) -> int:
    return spark.read.json(path).agg(F.count(F.lit(1))).collect()[0][0]
