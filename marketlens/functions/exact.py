"""Exact decimal division with half-up rounding.

Spark's ``avg`` and decimal ``/`` round the quotient to a fixed scale before
any later ``round``, so a quotient just below a rounding boundary can be
rounded twice and land on the wrong side. ``ratio`` instead finds the rounded
quotient with integer arithmetic, so every mean and share is the exactly
rounded value of the true fraction.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inputs are moved to this type before dividing; every money, score or count
# column in the package has at most 4 decimal places.
_WORK = "decimal(38,4)"


def ratio(num: Column, den: Column, places: int, result: str | None = None) -> Column:
    """``num / den`` rounded half-up (away from zero) to ``places`` decimals.

    NULL when either side is NULL or ``den`` is 0. ``result`` names the
    decimal type of the answer, ``decimal(38, places)`` by default.
    """
    n = num.cast(_WORK)
    d = den.cast(_WORK)
    scale = 10 ** places
    # round_half_up(|n| / |d|, places) * 10**places == floor((2|n|*10**p + |d|) / 2|d|)
    top = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    guess = F.floor(top / bottom).cast("decimal(38,0)")
    # The decimal quotient is itself rounded, so the floor may be one too big.
    units = F.when(guess * bottom > top, guess - F.lit(1)).otherwise(guess)
    units = units.cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    value = signed * F.lit(Decimal(1).scaleb(-places))
    out = F.when(d != 0, value)
    return out.cast(result or f"decimal(38,{places})")


def mean(col: Column, places: int, result: str | None = None) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half-up."""
    return ratio(F.sum(col), F.count(col), places, result)


def floored_ratio(num: Column, den: Column, places: int, result: str | None = None) -> Column:
    """``num / max(den, 1)``: a share that is 0, not NULL, on empty input."""
    return ratio(F.coalesce(num, F.lit(0)), F.greatest(F.coalesce(den, F.lit(0)), F.lit(1)),
                 places, result)
