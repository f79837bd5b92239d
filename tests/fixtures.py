"""Small hand-built shop tables with the awkward rows the jobs must handle.

All names, e-mails and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerline import schemas

T = dt.datetime

CUSTOMERS = [
    (1, "  Ann Lee ", " Ann@Example.COM ", T(2024, 1, 1, 9, 0, 0, 750000)),
    (2, "Bo Chen", "bo@example.com", T(2024, 1, 2, 10)),
    (3, "Cy Diaz", "ÉCY@example.com", T(2024, 1, 3, 11)),    # no paid order; non-ASCII
    (4, "Di Eze", "di@example.com", T(2024, 1, 4, 12)),       # paid order without lines
]

PRODUCTS = [
    (10, " Pen ", "Books ", D("2.50")),
    (11, "Atlas", "Books", D("40.00")),
    (12, "Robot", "Toys", D("99.99")),
    (13, "Lamp", "Home", D("15.00")),
]

ORDERS = [
    (100, 1, T(2024, 3, 1), "paid"),
    (101, 1, T(2024, 3, 1, 23, 59, 59, 900000), "paid"),     # truncates, never rounds
    (102, 2, T(2024, 3, 2), "paid"),
    (103, 2, T(2024, 3, 2, 8), "cancelled"),
    (104, 3, T(2024, 3, 3, 8), "new"),
    (105, 4, T(2024, 3, 4, 12), "paid"),
]

ITEMS = [
    (100, 10, 2, D("2.50")),
    (100, 10, 2, D("2.50")),                                  # identical line, kept
    (100, 12, 1, D("89.99")),                                 # below the list price
    (101, 11, 1, D("40.00")),
    (102, 12, 3, D("99.99")),
    (103, 13, 1, D("15.00")),
    (104, 11, 5, D("40.00")),
]


def frames(spark, customers=CUSTOMERS, products=PRODUCTS, orders=ORDERS, items=ITEMS):
    return (
        spark.createDataFrame(customers, schemas.CUSTOMERS),
        spark.createDataFrame(products, schemas.PRODUCTS),
        spark.createDataFrame(orders, schemas.ORDERS),
        spark.createDataFrame(items, schemas.ORDER_ITEMS),
    )
