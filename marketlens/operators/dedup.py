"""Collapse keyed raw tables to one row per primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _null_part(key: tuple[str, ...]):
    cond = F.lit(False)
    for k in key:
        cond = cond | F.col(k).isNull()
    return cond


def dedup_table(df: DataFrame, key: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Return (one row per key, stats) for one table.

    Rows with a NULL key part are kept as they are. A key whose rows are not
    all identical is a conflict; one of its rows is kept. Exact copies merge
    map-side first, so a heavily copied row does not pile up in one task;
    the per-key grouping then sees only the distinct versions of each key.
    """
    keyed = df.filter(~_null_part(key))
    unkeyed = df.filter(_null_part(key))
    distinct_rows = keyed.distinct()
    per_key = distinct_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_variants"))
    # Of differing rows under one key, keep the smallest, so a recomputed
    # stage always keeps the same row.
    others = [c for c in df.columns if c not in key]
    kept = (distinct_rows.groupBy(*key).agg(F.min(F.struct(*others)).alias("_row"))
            .select(*key, "_row.*").select(*df.columns))
    out = kept.unionByName(unkeyed)
    stats = per_key.agg(F.count_if(F.col("_variants") > 1).alias("conflicting_keys"))
    return out, stats


def dedup_stats(name: str, df: DataFrame, out: DataFrame, stats: DataFrame) -> DataFrame:
    rows_in = df.agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = out.agg(F.count(F.lit(1)).alias("rows_out"))
    return (rows_in.unionByName(rows_out, allowMissingColumns=True)
            .unionByName(stats, allowMissingColumns=True)
            .agg(F.max("rows_in").alias("rows_in"), F.max("rows_out").alias("rows_out"),
                 F.max("conflicting_keys").alias("conflicting_keys"))
            .select(F.lit(name).alias("table_name"), "rows_in", "rows_out",
                    F.coalesce("conflicting_keys", F.lit(0)).cast("bigint")
                    .alias("conflicting_keys")))

