"""The command-line entry point finds jobs and passes parameters."""

from marketlens.__main__ import find_job, parse_params
from marketlens.plans import intake, jobs
from marketlens.streaming import jobs as streams


def test_find_job_and_params():
    assert find_job("top_sellers") is jobs.top_sellers
    assert find_job("new_order_intake") is intake.new_order_intake
    assert find_job("stream_monthly_sales") is streams.stream_monthly_sales
    assert find_job("fill_blank_categories") is jobs.fill_blank_categories_job
    assert parse_params(["n=5", "state=SP", "month_from=2021-01"]) == {
        "n": 5, "state": "SP", "month_from": "2021-01"}
