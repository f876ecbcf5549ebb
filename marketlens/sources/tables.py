"""The bundle of raw marketplace tables and how to read it."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.schemas import SCHEMAS


@dataclass(frozen=True)
class Tables:
    """The nine marketplace tables as lazy DataFrames."""

    customers: DataFrame
    sellers: DataFrame
    product_categories: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    geolocation: DataFrame | None = None

    def names(self) -> list[str]:
        return [f.name for f in fields(self) if getattr(self, f.name) is not None]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        return replace(self, **frames)

    def distinct(self) -> "Tables":
        """Exact repeated rows collapse to one, table by table."""
        return replace(self, **{n: self.get(n).distinct() for n in self.names()})


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a frame to the declared schema of ``table``."""
    schema = SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, tables_dir: str, with_geolocation: bool = True) -> Tables:
    """Read every marketplace table from a folder of Parquet files."""
    frames = {name: read_table(spark, tables_dir, name) for name in SCHEMAS
              if with_geolocation or name != "geolocation"}
    return Tables(**frames)


def kept(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back, so that later steps don't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tables_from_rows(spark: SparkSession, rows: dict[str, list[tuple]]) -> Tables:
    """Build a bundle from Python rows; absent tables are empty."""
    frames = {}
    for name, schema in SCHEMAS.items():
        frames[name] = spark.createDataFrame(rows.get(name, []), schema)
    return Tables(**frames)
