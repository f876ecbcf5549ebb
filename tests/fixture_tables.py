"""Six hand-made orders that tell the reporting path from the dashboard path.

All ids, names and amounts are made up for the tests.
"""

from datetime import datetime
from decimal import Decimal as D

from marketlens.sources.tables import tables_from_rows


def ts(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None


def fixture_tables(spark):
    rows = {
        "customers": [("c1", "u1", None, None, "SP"), ("c2", "u1", None, None, "RJ"),
                      ("c3", "u2", None, None, "MG"), ("c4", "u3", None, None, "SP"),
                      ("c5", "u4", None, None, "RJ"), ("c6", "u2", None, None, "MG")],
        "sellers": [("s1", None, None, "SP"), ("s2", None, None, "RJ")],
        "product_categories": [("casa", "home"), ("audio", "audio")],
        "products": [("p1", "casa") + (None,) * 7, ("p2", "audio") + (None,) * 7,
                     ("p3", None) + (None,) * 7, ("p4", "novo") + (None,) * 7,
                     ("p5", "casa") + (None,) * 7],
        "shop_orders": [
            ("o1", "c1", "delivered", ts("2017-01-10 10:00:00"), None, None,
             ts("2017-01-13 22:00:00"), ts("2017-01-20 00:00:00")),
            ("o2", "c2", "delivered", ts("2017-03-05 00:00:00"), None, None,
             ts("2017-03-20 12:00:00"), ts("2017-03-20 00:00:00")),
            ("o3", "c3", "shipped", ts("2017-01-31 23:59:59"), None, None, None,
             ts("2017-02-20 00:00:00")),
            ("o4", "c4", "canceled", ts("2017-04-02 09:00:00"), None, None, None,
             ts("2017-04-20 00:00:00")),
            ("o5", "c5", "created", ts("2017-03-15 08:00:00"), None, None, None,
             ts("2017-04-01 00:00:00")),
            ("o6", "c6", "delivered", ts("2017-03-01 00:00:00"), None, None,
             ts("2017-03-08 00:00:00"), None)],
        "order_items": [
            ("o1", 1, "p1", "s1", None, D("100.00"), D("10.00")),
            ("o1", 2, "p1", "s1", None, D("100.00"), D("10.00")),
            ("o1", 3, "p2", "s2", None, D("50.00"), D("5.00")),
            ("o2", 1, "p3", "s2", None, D("500.00"), D("20.00")),
            ("o3", 1, "p4", "s1", None, D("50.00"), D("60.00")),
            ("o4", 1, "p1", "s1", None, D("999.00"), D("1.00")),
            ("o6", 1, "p2", "s2", None, D("100.01"), D("10.00"))],
        "order_payments": [
            ("o1", 1, "credit_card", 3, D("200.00")), ("o1", 2, "voucher", 1, D("75.00")),
            ("o2", 1, "boleto", 1, D("520.00")), ("o3", 1, "credit_card", 1, D("110.00")),
            ("o4", 1, "credit_card", 10, D("1000.00")), ("o6", 1, "debit_card", 1, D("110.01"))],
        "order_reviews": [("r1", "o1", 5, None, None, None, None),
                          ("r2", "o1", 2, None, None, None, None),
                          ("r3", "o2", 1, None, None, None, None),
                          ("r4", "o4", 1, None, None, None, None),
                          ("r1", "o6", 4, None, None, None, None)],
    }
    return tables_from_rows(spark, rows)
