"""Streams stopped part-way and restarted from their checkpoints.

Tables of the smallest generated scale are split into several files; the
first files are streamed, the job is started again after the rest arrive,
and the result must equal the batch answer: nothing lost, nothing twice.
"""

import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.functions.schemas import SCHEMAS
from marketlens.operators import views
from marketlens.sources.tables import read_table, read_tables
from marketlens.streaming import jobs as streams


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _split(spark, src_dir, table, dst, parts=4):
    """Write ``table`` as ``parts`` files; return the folder and the file names in order."""
    df = read_table(spark, src_dir, table).withColumn("_part", F.pmod(F.xxhash64(*SCHEMAS[table].fieldNames()), F.lit(parts)))
    staged = os.path.join(dst, "_staged", table)
    df.write.mode("overwrite").partitionBy("_part").parquet(staged)
    files = []
    for p in range(parts):
        folder = os.path.join(staged, f"_part={p}")
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                files.append(os.path.join(folder, name))
    return files


def _deliver(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, path in enumerate(files[:upto]):
        target = os.path.join(folder, f"f{i:04d}.parquet")
        if not os.path.exists(target):
            shutil.copy(path, target)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_monthly_sales_stream_equals_batch(spark, small, tmp_path):
    order_files = _split(spark, small, "shop_orders", str(tmp_path))
    item_files = _split(spark, small, "order_items", str(tmp_path))
    o_in, i_in, out = str(tmp_path / "o"), str(tmp_path / "i"), str(tmp_path / "out")
    _deliver(item_files, i_in, 3)          # items arrive before their orders
    _deliver(order_files, o_in, 1)
    streams.stream_monthly_sales(spark, small, o_in, i_in, out)
    _deliver(order_files, o_in, len(order_files))
    _deliver(item_files, i_in, len(item_files))
    got = streams.stream_monthly_sales(spark, small, o_in, i_in, out)
    want = views.monthly_sales(read_tables(spark, small))
    assert _rows(got) == _rows(want)


def test_negative_review_alerts_once_each(spark, small, tmp_path):
    out = str(tmp_path / "alerts")
    first = streams.stream_negative_review_alerts(spark, small, out_dir=out)
    again = streams.stream_negative_review_alerts(spark, small, out_dir=out)
    assert _rows(first) == _rows(again)
    t = read_tables(spark, small)
    summary = views.order_summary(t).select("order_id")
    reviews = t.order_reviews.dropDuplicates().filter(F.col("review_score") <= 2)
    assert first.count() == reviews.join(summary, "order_id").count()


def test_review_alerts_restart_without_loss_or_repeats(spark, small, tmp_path):
    files = _split(spark, small, "order_reviews", str(tmp_path))
    landing, out = str(tmp_path / "reviews"), str(tmp_path / "alerts")
    _deliver(files, landing, 1)
    streams.stream_negative_review_alerts(spark, small, out_dir=out, reviews_source=landing)
    _deliver(files, landing, len(files))
    got = streams.stream_negative_review_alerts(spark, small, out_dir=out, reviews_source=landing)
    t = read_tables(spark, small)
    summary = views.order_summary(t).select("order_id")
    reviews = t.order_reviews.dropDuplicates().filter(F.col("review_score") <= 2)
    want = reviews.join(summary, "order_id").select("review_id", "order_id", "review_score")
    assert _rows(got.drop("possible_reason")) == _rows(want)
