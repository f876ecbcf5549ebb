"""CSV loaders for the raw marketplace tables.

``load_csv_typed`` binds columns by position to the declared schema and
fails the whole load on any unparsable value. ``load_csv_by_name`` binds by
header name, ignores a byte-order mark and reads empty fields as NULL.
Quoted fields may hold commas, doubled quotes and line breaks, so files are
read with ``multiLine``. Spark reads such a file in one task, so large ones are
first split into their records by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.schemas import SCHEMAS
from marketlens.sources import records

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_BOM = "﻿"
# The parser hands an unquoted empty field over as ``nullValue`` and a quoted
# empty field as ``emptyValue``; a marker that never occurs in data keeps the
# two apart, and Spark turns the marker into NULL.
_NULL_MARKER = "\u0000null\u0000"


# Tables of ids, codes, numbers and times only. No field of theirs holds a line
# break, so a large file of theirs is read by many tasks.
ONE_LINE_ROWS = ("shop_orders", "order_items", "order_payments")


def _reader(spark: SparkSession, table: str):
    return (spark.read.option("header", True).option("multiLine", table not in ONE_LINE_ROWS)
            .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("timestampFormat", TIMESTAMP_FORMAT))


def _load(reader: DataFrameReader, table: str, path: str) -> DataFrame:
    df = reader.csv(path)
    if table in ONE_LINE_ROWS or records.largest_file(df.sparkSession, path) <= records.PART_BYTES:
        return df
    split = records.split_records(df.sparkSession, path, records.PART_BYTES)
    return df if split is None else reader.schema(df.schema).option("header", False).option("lineSep", "\n").csv(split)


def full_parse(df: DataFrame) -> int:
    """Parse every column of every row and return the row count.

    CSV parsing is lazy and skips pruned columns, so a bad value in a column
    no query reads would otherwise go unnoticed.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*df.columns) % 1024).alias("h")).collect()[0]
    return int(row["n"])


def load_csv_typed(spark: SparkSession, table: str, path: str, verify: bool = True) -> DataFrame:
    """Load ``table`` from a headed CSV, binding columns by position.

    An unquoted empty field is NULL and a quoted empty field is ''. With
    ``verify`` every value is parsed now, and any bad value fails the load.
    """
    schema = SCHEMAS[table]
    df = _load(_reader(spark, table).schema(schema).option("mode", "FAILFAST")
               .option("enforceSchema", True).option("nullValue", _NULL_MARKER).option("emptyValue", ""), table, path)
    if verify:
        full_parse(df)
    return df


def _parse(col: str, dtype: T.DataType):
    raw = F.col(col)
    value = F.when(raw != "", raw)
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_timestamp_ntz(value, F.lit(TIMESTAMP_FORMAT)).alias(col)
    if isinstance(dtype, T.StringType):
        return value.alias(col)
    return value.cast(dtype).alias(col)


def load_csv_by_name(spark: SparkSession, table: str, path: str, verify: bool = True) -> DataFrame:
    """Load ``table`` from a headed CSV, binding columns by header name.

    A byte-order mark before the first name is ignored; empty fields, quoted
    or not, become NULL; other fields are parsed to the declared types.
    """
    raw = _load(_reader(spark, table).option("mode", "FAILFAST").option("inferSchema", False)
                .option("nullValue", ""), table, path)
    renamed = raw.toDF(*[c.lstrip(_BOM) for c in raw.columns])
    df = renamed.select([_parse(f.name, f.dataType) for f in SCHEMAS[table].fields])
    if verify:
        full_parse(df)
    return df
