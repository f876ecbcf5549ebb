"""Category cleaning applied after loading and before validation.

The three steps make every product category resolvable: the fallback
category 'unknown' exists, blank product categories point at it, and every
category products use has a dimension row. Each step is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.domain import is_blank_text
from marketlens.functions.schemas import UNKNOWN_CATEGORY
from marketlens.sources.tables import Tables

_KEY = "product_category_name"
_ENGLISH = "product_category_name_english"


def ensure_unknown_category(categories: DataFrame) -> DataFrame:
    """Add ('unknown', 'unknown') unless that exact key is present."""
    spark = categories.sparkSession
    fallback = spark.createDataFrame([(UNKNOWN_CATEGORY, UNKNOWN_CATEGORY)],
                                     f"{_KEY} string, {_ENGLISH} string")
    present = categories.select(_KEY).filter(F.col(_KEY) == UNKNOWN_CATEGORY)
    return categories.unionByName(fallback.join(present, _KEY, "left_anti"))


def fill_blank_categories(products: DataFrame) -> DataFrame:
    """Point NULL, empty and spaces-only product categories at 'unknown'.

    Only ASCII spaces count as blank: a tab-only name is kept, and other
    names keep their spaces and case.
    """
    name = F.col(_KEY)
    cleaned = F.when(is_blank_text(name), F.lit(UNKNOWN_CATEGORY)).otherwise(name)
    return products.withColumn(_KEY, cleaned)


def backfill_categories(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Add each category products use but the dimension lacks, named after itself."""
    used = products.select(_KEY).filter(F.col(_KEY).isNotNull()).distinct()
    missing = used.join(categories.select(_KEY), _KEY, "left_anti")
    return categories.unionByName(missing.select(_KEY, F.col(_KEY).alias(_ENGLISH)))


def clean_categories(tables: Tables) -> Tables:
    """Apply the three cleaning steps in order and return the new bundle.

    The dimension steps run as one aggregation: every candidate row is tagged
    with a priority (an existing dimension row, then the fallback, then a name
    products use) and each name keeps its highest-priority English name. That
    equals ensure-then-backfill, in a single shuffle with map-side merging.
    """
    products = fill_blank_categories(tables.products)
    existing = tables.product_categories.select(_KEY, _ENGLISH, F.lit(0).alias("_priority"))
    fallback = existing.sparkSession.createDataFrame(
        [(UNKNOWN_CATEGORY, UNKNOWN_CATEGORY, 1)], f"{_KEY} string, {_ENGLISH} string, _priority int")
    used = (products.select(_KEY).filter(F.col(_KEY).isNotNull())
            .select(_KEY, F.col(_KEY).alias(_ENGLISH), F.lit(2).alias("_priority")))
    candidates = existing.unionByName(fallback).unionByName(used)
    best = F.min_by(F.struct(F.col(_ENGLISH).alias("e")), F.col("_priority"))
    categories = (candidates.groupBy(_KEY).agg(best.alias("_best"))
                  .select(_KEY, F.col("_best.e").alias(_ENGLISH)))
    return tables.with_tables(product_categories=categories, products=products)
