"""Edge cases: empty tables, bucket boundaries, ties at the cut, long calendars.

All rows are made up for the tests.
"""

from datetime import datetime, timedelta
from decimal import Decimal as D

from marketlens.operators import reports
from marketlens.sources.tables import tables_from_rows

START = datetime(2019, 1, 1, 8, 0, 0)


def _order(oid, cid, purchase, days=None, status="delivered"):
    delivered = purchase + timedelta(days=days) if days is not None else None
    return (oid, cid, status, purchase, None, None, delivered, purchase + timedelta(days=40))


def _boundary_tables(spark):
    days = [3, 3.5, 7, 14, 30, 30.5]
    orders = [_order(f"o{i}", f"c{i}", START, d) for i, d in enumerate(days)]
    return tables_from_rows(spark, {
        "customers": [(f"c{i}", f"u{i}", None, None, "SP") for i in range(len(days))],
        "sellers": [("s1", None, None, "SP")],
        "products": [("p1", "casa") + (None,) * 7],
        "product_categories": [("casa", "home")],
        "shop_orders": orders,
        "order_items": [(f"o{i}", 1, "p1", "s1", None, D("10.00"), D("1.00")) for i in range(len(days))],
        "order_reviews": [(f"r{i}", f"o{i}", 5 - i % 5, None, None, None, None) for i in range(len(days))],
    })


def test_ties_at_the_cut(spark):
    # 25 sellers with equal revenue, and 12 products sold once each.
    sellers = [(f"s{i:02d}", None, None, "SP") for i in range(25)]
    orders = [_order(f"o{i:02d}", "c1", START) for i in range(25)]
    items = [(f"o{i:02d}", 1, f"p{i % 12:02d}", f"s{i:02d}", None, D("5.00"), D("1.00")) for i in range(24)]
    items.append(("o24", 1, "p00", "s24", None, D("5.00"), D("1.00")))
    t = tables_from_rows(spark, {
        "customers": [("c1", "u1", None, None, "SP")], "sellers": sellers,
        "products": [(f"p{i:02d}", "casa") + (None,) * 7 for i in range(12)],
        "product_categories": [("casa", "home")], "shop_orders": orders, "order_items": items})
    top = reports.top_sellers(t).collect()
    assert len(top) == 20 and {r.seller_rank for r in top} == {1}
    assert [r.seller_id for r in top] == [f"s{i:02d}" for i in range(20)]
    bw = reports.best_worst_products(t, n=10).collect()
    worst = [r for r in bw if r.segment == "worst_selling"]
    # p00 sold 3 times; p01..p11 sold twice: eleven products tie at rank 1.
    assert len(worst) == 11 and {r.rank for r in worst} == {1}
    best = [r for r in bw if r.segment == "best_selling"]
    assert best[0].product_id == "p00" and len(best) == 12


def test_calendar_longer_than_one_hundred_months(spark):
    orders = [_order("o1", "c1", datetime(2010, 1, 5)), _order("o2", "c1", datetime(2019, 12, 5))]
    t = tables_from_rows(spark, {
        "customers": [("c1", "u1", None, None, "SP")], "shop_orders": orders})
    trend = reports.monthly_revenue_trend(t).collect()
    assert len(trend) == 120
    assert sum(r.orders for r in trend) == 2
