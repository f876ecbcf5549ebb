"""Split dirty tables into rows that satisfy every constraint and rows that break one.

A refused load helps nobody who needs yesterday's sales. So instead of failing,
each row is routed: to its table, or to quarantine with the rules it broke.
Parents are routed before their children, and a child whose parent went to
quarantine follows it, so what is left satisfies all constraints together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.schemas import PRIMARY_KEYS
from marketlens.operators.constraints import FOREIGN_KEYS, breaks, domain_rules, primary_key_rule
from marketlens.sources.tables import Tables, kept

#: Parents first.
LOAD_ORDER = ("product_categories", "customers", "sellers", "geolocation", "products", "shop_orders",
              "order_items", "order_payments", "order_reviews")
RULES = "broken_rules"
_COPIES, _ROW, _SHARED, _HASH = "_copies", "_row", "_shared", "_hash"


def _distinct(df: DataFrame, key: tuple[str, ...], path: str) -> DataFrame:
    """The distinct rows of ``df``, with how often each came and whether others may share its key.

    Copies share a key, so rows whose key hash comes only once are distinct and are not shuffled.
    """
    hashed = df.withColumn(_HASH, F.xxhash64(*key))
    repeated = kept(hashed.groupBy(_HASH).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(_HASH), path)
    single = hashed.join(repeated, _HASH, "left_anti").select(
        *df.columns, F.lit(1).cast("bigint").alias(_COPIES), F.lit(False).alias(_SHARED))
    several = hashed.join(repeated, _HASH, "left_semi").groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias(_COPIES), F.lit(True).alias(_SHARED))
    return single.unionByName(several)


def _references(df: DataFrame, name: str, table: DataFrame, accepted: dict[str, DataFrame],
                path: str) -> tuple[DataFrame, list[Column]]:
    """``df`` with a mark for each reference that finds no accepted parent, and the rules on these.

    Only keys meet the parents. Those without one are few as a rule, and as they are stored,
    Spark knows their size and can look them up without shuffling the rows of ``df``.
    """
    rules = []
    for rule, child, key, parent, parent_key in FOREIGN_KEYS:
        if child == name:
            lost = f"_lost_{key}"
            parents = accepted[parent].select(F.col(parent_key).alias(key))
            orphans = table.select(key).filter(F.col(key).isNotNull()).distinct().join(parents, key, "left_anti")
            orphans = kept(orphans, f"{path}/{name}_without_{parent}")
            df = df.join(orphans.withColumn(lost, F.lit(True)), key, "left")  # distinct keys, so no row multiplies
            rules.append(F.when(F.col(lost), rule))
    return df, rules


def _route(df: DataFrame, name: str, accepted: dict[str, DataFrame], path: str) -> DataFrame:
    """The distinct rows of one table with how often each came and the rules it breaks."""
    columns, key = df.columns, PRIMARY_KEYS.get(name)
    if not key:  # rows with a generated id never repeat
        return df.withColumn(_COPIES, F.lit(1)).withColumn(RULES, F.array().cast("array<string>"))
    rows, references = _references(_distinct(df, key, f"{path}/{name}_repeated"), name, df, accepted, path)
    null_key = F.exists(F.array(*[F.col(k).isNull() for k in key]), lambda missing: missing)
    rules = [F.when(null_key, primary_key_rule(name)), *references,
             *[F.when(breaks(holds), rule) for rule, table, holds in domain_rules() if table == name]]
    routed = kept(rows.select(*columns, _COPIES, _SHARED, F.array_compact(F.array(*rules)).alias(RULES),
                               F.monotonically_increasing_id().alias(_ROW)), f"{path}/{name}")
    # Of differing rows that share a key and break no other rule, one is accepted.
    contested = kept(routed.filter(F.col(_SHARED) & (F.size(RULES) == 0)).groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min(_ROW).alias("_first"))
                      .filter("n > 1").drop("n"), f"{path}/{name}_contested")
    loses = (F.size(RULES) == 0) & (F.col(_ROW) > F.col("_first"))
    return routed.join(contested, list(key), "left").select(
        *columns, _COPIES, F.when(loses, F.array(F.lit(primary_key_rule(name)))).otherwise(F.col(RULES)).alias(RULES))


class Routed:
    """The rows of all tables, each with the constraints it breaks."""

    def __init__(self, tables: Tables, path: str):
        """Route ``tables``, whose categories are clean and geolocation numbered, keeping the steps below ``path``."""
        self.columns = {name: tables.get(name).columns for name in LOAD_ORDER}
        self.rows: dict[str, DataFrame] = {}
        accepted: dict[str, DataFrame] = {}
        for name in LOAD_ORDER:
            self.rows[name] = _route(tables.get(name), name, accepted, path)
            accepted[name] = self.accepted(name)

    def accepted(self, name: str) -> DataFrame:
        """The rows of a table that satisfy every constraint."""
        return self.rows[name].filter(F.size(RULES) == 0).select(*self.columns[name])

    def rejected(self, name: str) -> DataFrame:
        """The other rows, with ``broken_rules``; exact repeats are one row."""
        return self.rows[name].filter(F.size(RULES) > 0).select(*self.columns[name], RULES)

    def counts(self, name: str) -> DataFrame:
        """One row: rows in, repeats, rejected and accepted rows."""
        number = lambda c, alias: F.coalesce(c, F.lit(0)).cast("bigint").alias(alias)
        return self.rows[name].agg(
            number(F.sum(_COPIES), "rows_in"), number(F.sum(F.col(_COPIES) - 1), "repeats_removed"),
            number(F.count_if(F.size(RULES) > 0), "rows_quarantined"), number(F.count_if(F.size(RULES) == 0), "rows_published"))
