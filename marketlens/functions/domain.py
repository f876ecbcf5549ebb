"""Column expressions for marketplace terms used across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.schemas import NON_COMMERCIAL_STATUSES


def is_commercial(status: Column | str = "order_status") -> Column:
    """A sale unless the status is exactly 'canceled' or 'unavailable'.

    A NULL status counts as a sale, so this is never NULL.
    """
    col = F.col(status) if isinstance(status, str) else status
    return F.when(col.isin(*NON_COMMERCIAL_STATUSES), F.lit(False)).otherwise(F.lit(True))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a zoneless timestamp, as a date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(col.cast("date"), "month")


def month_label(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp or date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, truncated toward zero (-36h is -1)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("DAY", s, e)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)


def is_blank_text(col: Column) -> Column:
    """NULL, empty, or only ASCII spaces (tabs and newlines are not blank)."""
    return col.isNull() | (F.trim(col) == F.lit(""))


def delivery_bucket(days: Column) -> Column:
    """Bucket label of a delivery time in days; upper bounds are inclusive."""
    return (F.when(days <= 3, "00-03 days")
            .when(days <= 7, "04-07 days")
            .when(days <= 14, "08-14 days")
            .when(days <= 30, "15-30 days")
            .otherwise("31+ days"))


def null_safe(columns: list[str]) -> list[Column]:
    """Columns to hash a row by: hash functions skip NULLs, so each value comes with whether it is one."""
    return [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
