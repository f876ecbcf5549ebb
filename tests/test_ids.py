"""Dense ids against a sorted Python list, whatever the partitioning."""

from decimal import Decimal as D

from marketlens.operators.ids import GEO_ORDER, assign_geolocation_ids
from marketlens.functions.schemas import SCHEMAS

# Made-up points, with NULLs and exact copies.
ROWS = [
    (1001, D("-23.5000000"), D("-46.6000000"), "sao paulo", "SP"),
    (1001, D("-23.5000000"), D("-46.6000000"), "sao paulo", "SP"),
    (None, D("-1.0000000"), D("-2.0000000"), "x", "AA"),
    (1001, None, D("-46.6000000"), "sao paulo", "SP"),
    (999, D("-10.0000000"), D("-10.0000000"), None, "sp"),
    (999, D("-10.0000000"), D("-10.0000000"), "b", None),
    (5000, D("10.0000000"), D("-0.0000001"), "z", "ZZ"),
] * 3


def _key(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def test_ids_are_one_to_n_in_sort_order(spark):
    for parts in (1, 3, 7):
        df = spark.createDataFrame(ROWS, SCHEMAS["geolocation"]).repartition(parts)
        rows = assign_geolocation_ids(df).orderBy("geolocation_id").collect()
        assert [r.geolocation_id for r in rows] == list(range(1, len(ROWS) + 1))
        assert [tuple(r)[1:] for r in rows] == sorted(ROWS, key=_key)
        assert [c for c in rows[0].asDict()] == ["geolocation_id", *GEO_ORDER]
