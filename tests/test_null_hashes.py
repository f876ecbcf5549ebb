"""Rows that differ only in which value is NULL are different rows."""

import pytest

from marketlens.operators.views import unique_rows
from marketlens.plans import intake, jobs
from marketlens.operators import mart as mart_ops
from marketlens.sources.tables import read_tables

REVIEW = ("review_id string, order_id string, review_score int, review_comment_title string, "
          "review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")


def test_reviews_that_differ_in_where_a_text_stands_both_count(spark):
    rows = [("r", "o", 1, "bom", None, None, None), ("r", "o", 1, None, "bom", None, None),
            ("r", "o", 5, None, None, None, None), ("r", "o", 5, None, None, None, None)]
    reviews = unique_rows(spark.createDataFrame(rows, REVIEW), "order_reviews", ["order_id", "review_score"])
    scores = sorted(r.review_score for r in reviews.collect())
    assert scores == [1, 1, 5] and round(sum(scores) / 3, 2) == 2.33


def test_batches_that_differ_in_which_time_is_null_have_different_ids(spark):
    schema = "order_id string, approved string, delivered string"
    one, two = (spark.createDataFrame([row], schema) for row in (("o", "x", None), ("o", None, "x")))
    assert intake.batch_id(one) != intake.batch_id(two)


def test_a_stopped_mart_build_is_never_read(spark, data_dir, tmp_path, monkeypatch):
    folder, kept = f"{data_dir}/sf0.001", str(tmp_path / "mart")
    whole = jobs.dashboard_slice_refresh(spark, folder, mart_dir=str(tmp_path / "other"), out_dir=str(tmp_path / "a")).collect()
    parts = jobs.MART_PARTS
    monkeypatch.setattr(jobs, "MART_PARTS", (*parts, "stops here"))
    with pytest.raises(Exception, match="stops here"):
        jobs.write_mart(mart_ops.build_mart(read_tables(spark, folder)), kept)
    monkeypatch.setattr(jobs, "MART_PARTS", parts)
    assert jobs.dashboard_slice_refresh(spark, folder, mart_dir=kept, out_dir=str(tmp_path / "b")).collect() == whole
