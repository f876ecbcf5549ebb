"""Exact half-up ratios against Python's decimal arithmetic."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.exact import floored_ratio, ratio


def _round(num, den, places):
    # Integer arithmetic so the expected value itself is exact.
    scale = 10 ** places
    sn = num.as_tuple().exponent
    a = int(num.scaleb(4)) if sn < 0 else int(num) * 10 ** 4
    b = int(den.scaleb(4))
    units = (2 * abs(a) * scale + abs(b)) // (2 * abs(b))
    sign = -1 if (a < 0) != (b < 0) and units != 0 else 1
    return Decimal(sign * units).scaleb(-places)


money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2)
counts = st.integers(min_value=-50000, max_value=50000)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(money, counts), min_size=1, max_size=40))
def test_ratio_matches_decimal_rounding(spark, pairs):
    df = spark.createDataFrame([(a, b) for a, b in pairs], "a decimal(12,2), b bigint")
    got = [r[0] for r in df.select(ratio(F.col("a"), F.col("b"), 2, "decimal(22,2)")).collect()]
    want = [None if b == 0 else _round(a, Decimal(b), 2) for a, b in pairs]
    assert got == want


def test_ratio_half_way_cases_round_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.01"), 2), (Decimal("-1.01"), 2), (Decimal("100.00"), 20001),
                                (Decimal("0.05"), 10), (None, 3), (Decimal("1.00"), 0)],
                               "a decimal(12,2), b bigint")
    got = [r[0] for r in df.select(ratio(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [Decimal("0.51"), Decimal("-0.51"), Decimal("0.00"), Decimal("0.01"), None, None]


def test_floored_ratio_gives_zero_on_empty_input(spark):
    df = spark.createDataFrame([(None, None), (Decimal("5"), 0)], "a decimal(12,2), b bigint")
    got = [r[0] for r in df.select(floored_ratio(F.col("a"), F.col("b"), 4)).collect()]
    assert got == [Decimal("0.0000"), Decimal("5.0000")]
