"""Spark results against the expected-result SQL run in DuckDB, on generated and odd tables."""

import os
from collections import Counter

import duckdb
import pytest

from marketlens.functions.schemas import SCHEMAS
from marketlens.operators.sql import oracle_queries
from marketlens.plans import intake, jobs
from marketlens.streaming import jobs as streams

QUERIES = oracle_queries()


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def _duckdb_rows(folder, sql):
    con = duckdb.connect()
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _job(name):
    if hasattr(jobs, f"{name}_job"):
        return getattr(jobs, f"{name}_job")
    for module in (jobs, intake, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _comparable(row):
    """A row whose floating-point values don't depend on the order in which they were added up."""
    return tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_expected_sql(spark, data_dir, name):
    for folder in _folders(data_dir):
        df = _job(name)(spark, folder)
        got = Counter(map(_comparable, df.collect()))
        want = Counter(map(_comparable, _duckdb_rows(folder, QUERIES[name])))
        assert got == want, (folder, name, list((got - want).items())[:3], list((want - got).items())[:3])
