"""Location gaps, distances, review words, payment findings and delivery predictions on made-up rows."""

import os
from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marketlens.operators import backlog, delivery_model, finance, geography
from marketlens.operators.review_text import review_words
from marketlens.sources.tables import read_tables, tables_from_rows


def test_each_kind_of_location_gap(spark):
    point = lambda zip, lat, lng, city="x": (zip, D(lat), D(lng), city, "SP")
    t = tables_from_rows(spark, {
        "customers": [("c1", "u", 1, None, "SP"), ("c1", "u", 1, None, "SP"), ("c2", "u", 2, None, "SP"), ("c3", "u", None, None, "SP"),
                      ("c4", "u", 4, None, "SP")],
        "sellers": [("s1", 2, None, "SP"), ("s2", 3, None, "SP"), ("s3", None, None, "SP")],
        "geolocation": [point(1, "-34", "-74"), point(2, "50", "-50"), point(2, "50", "-50", "y"), point(2, "-34.0000001", "-50"),
                        point(4, "0", "-40"), point(4, "0", "0"), point(5, "1", "-40"), point(6, "9", "9"),
                        point(None, "9", "9"), (3, None, D(1), "x", "SP")]})
    assert {tuple(r) for r in geography.geolocation_coverage(t).collect()} == {
        (2, 1, 1, 0, 2), (3, 0, 1, 0, 0), (4, 1, 0, 1, 1), (6, 0, 0, 0, 1), (None, 0, 0, 0, 1)}
    places = {r.zip_prefix: (r.lat, r.lng) for r in geography.zip_prefixes(t.geolocation).collect()}
    assert places[4] == (0.0, -40.0) and places[2] == (None, None)


def test_distances_by_hand(spark):
    ends = [(0.0, 0.0, 0.0, 90.0), (90.0, 0.0, -90.0, 0.0), (10.0, 20.0, 10.0, 20.0), (0.0, 0.0, None, 1.0), (-23.55, -46.63, -22.91, -43.17)]
    df = spark.createDataFrame(ends, "a double, b double, c double, d double")
    got = [r.km for r in df.select(geography.distance_km(*map(F.col, "abcd")).alias("km")).collect()]
    assert got[3] is None and got[:3] == pytest.approx([10007.54, 20015.09, 0.0], abs=0.01)
    assert got[4] == pytest.approx(360.7, abs=1)


def test_words_of_any_script(spark):
    # Made-up review texts: accents as one letter and as a combining mark, emoji, digits and line breaks.
    texts = [(1, "Não", "NÃO gostei!!\r\nnão2vezes"), (5, None, "não"), (2, "O\u0301timo", "fim"), (None, "sem", "nota"), (3, "", None),
             (4, "a-b", "ΣΑΣ 𝒳y 👍🏽 c"), (2, "fim", "de"), (2, "fim", "de")]
    rows = [(f"r{min(k, 6)}", "o", *text, None, None) for k, text in enumerate(texts)]
    got = {r.word: (r.reviews, r.negative_reviews, r.negative_rate) for r in review_words(tables_from_rows(spark, {"order_reviews": rows}).order_reviews).collect()}
    one, none = (1, 1, D("1.0000")), (1, 0, D("0.0000"))
    assert got == {"não": (2, 1, D("0.5000")), "gostei": one, "vezes": one, "o\u0301timo": one, "fim": (2, 2, D("1.0000")), "de": one,
                   "a": none, "b": none, "σας": none, "𝒳y": none, "c": none}


def test_every_payment_finding(spark):
    item = lambda order, n, price, freight: (order, n, "p", "s", None, price and D(price), freight and D(freight))
    pay = lambda order, value, n=1: (order, n, "boleto", 1, value and D(value))
    t = tables_from_rows(spark, {
        "shop_orders": [(o, "c", "lost") + (None,) * 5 for o in ("even", "unpaid", "short", "none", "over", "empty", "short")],
        "order_items": [item("even", 1, "5", "1"), item("even", 1, "5", "1"), item("unpaid", 1, "5", None), item("short", 1, "5", "1"),
                        item("over", 1, None, "1"), item("ghost", 1, "7", "0")],
        "order_payments": [pay("even", "2"), pay("even", "4", 2), pay("short", "5.99"), pay("none", "3"), pay("over", "1.01"), pay("paid only", "-1"),
                           pay("empty", None)]})
    got = {r.order_id: (r.order_status, r.difference, r.finding) for r in finance.order_payment_audit(t).collect()}
    assert got == {"unpaid": ("lost", D("-5.00"), "unpaid"), "short": ("lost", D("-0.01"), "underpaid"), "none": ("lost", D("3.00"), "no_items"),
                   "over": ("lost", D("0.01"), "overpaid"), "ghost": (None, D("-7.00"), "unpaid"), "paid only": (None, D("-1.00"), "no_items")}


def test_predictions_use_nothing_that_happens_after_the_purchase(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"))
    before = {r.order_id: r for r in delivery_model.delivery_time_forecast(t).collect()}
    known = [r for r in before.values() if r.delivery_days is not None]
    error = sum((r.delivery_days - r.predicted_days) ** 2 for r in known)
    middle = sum(r.delivery_days for r in known) / len(known)
    assert error <= 1.1 * sum((r.delivery_days - middle) ** 2 for r in known) and min(r.predicted_days for r in known) >= 0
    # In the test period all later facts change; what the model learns from stays.
    late = F.col("order_purchase_timestamp") >= F.lit(datetime(2022, 4, 1))
    change = lambda c, value: F.when(late, value).otherwise(F.col(c))
    later = F.lit(datetime(2023, 1, 1)).cast("timestamp_ntz")
    orders = t.shop_orders.withColumns({"order_status": F.when(late & F.col("order_status").isin("delivered", "shipped"), "created").otherwise(F.col("order_status")),
                                        **{c: change(c, later) for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")}})
    after = {r.order_id: r.predicted_days for r in delivery_model.delivery_time_forecast(t.with_tables(shop_orders=orders)).collect()}
    assert after == pytest.approx({i: r.predicted_days for i, r in before.items()})
    assert delivery_model.delivery_time_forecast(tables_from_rows(spark, {})).count() == 0


def test_backlog_by_hand(spark):
    at = lambda day, hour=12: day and datetime(2020, 1, day, hour)
    order = lambda name, status, *days: (name, "c", status, *map(at, days))
    rows = [order("a", "delivered", 1, 2, 3, 5, 4), order("a", "delivered", 1, 2, 3, 5, 4), order("same day", "delivered", 2, 2, 2, 2, 1),
            order("never approved", None, 2, None, 4, None, 3), order("waits", "created", 6, None, None, None, None),
            order("no date", "delivered", 1, 1, 1, None, 1), order("dropped", "canceled", 1, 1, None, None, 1), order("none", "created", *[None] * 5)]
    got = {(r.day.day, r.stage): (r.open_orders, r.overdue_orders) for r in
           backlog.daily_order_backlog(tables_from_rows(spark, {"shop_orders": rows}).shop_orders).collect()}
    some = {(1, "awaiting_approval"): (1, 0), (2, "awaiting_approval"): (1, 0), (2, "awaiting_handover"): (1, 0),
            (3, "awaiting_approval"): (1, 1), (3, "in_transit"): (1, 0), (4, "in_transit"): (2, 2), (5, "in_transit"): (1, 1),
            (6, "in_transit"): (1, 1), (6, "awaiting_approval"): (1, 0)}
    assert got == {(day, stage): some.get((day, stage), (0, 0)) for day in range(1, 7) for stage in backlog.STAGES}
    assert backlog.daily_order_backlog(tables_from_rows(spark, {"shop_orders": rows[-1:]}).shop_orders).count() == 0
