"""Hand-built tables with one awkward case per row: NULLs, namesakes, repeated
lines, bills at the edges of a day, a waiter without a position, and a
command log that exercises every branch of the replay.  All names and values
are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from helpers import rows_of
from tillbook.model import SCHEMAS
from tillbook.operators import changes, rules
from tillbook.sources.tables import Tables

DAY = dt.date(2024, 1, 3)
ORDER_TIME = dt.datetime(2024, 1, 2, 10, 0, 0)


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


@pytest.fixture(scope="module")
def t(spark):
    at = dt.datetime
    frames = {
        "positions": [(1, "waiter", None, None), (2, "administrator", None, None), (3, "cook", None, None)],
        "employees": [
            (1, "Ann", "Lee", "May", 1), (2, "Bo", "Kim", "Jun", 2), (3, "Cy", "Fox", "Ray", 3),
            (4, "Di", "Orr", None, 1), (5, "Ann", "Lee", "May", 1), (6, "Ed", "Poe", "Sam", None),
        ],
        "meals": [(1, "soup", D("100")), (2, "tea", D("20.50")), (3, "pie", D("60"))],
        "menu_level1": [(1, "main"), (2, "lunch")],
        "menu_level2": [(1, 1, 1, "hot"), (2, 2, 1, "set"), (3, 2, 2, "set"), (4, 2, 2, "set"), (5, None, 3, "cold")],
        "discounts": [(1, D("0"), "none"), (2, D("0.10"), "silver"), (3, D("0.15"), "gold"), (4, None, "pending")],
        "pos_orders": [
            (1, 1, ORDER_TIME, 1, "open"), (2, 1, ORDER_TIME, 2, "billed"), (3, 5, ORDER_TIME, 2, "billed"),
            (4, 2, ORDER_TIME, 1, "billed"), (5, 4, ORDER_TIME, 3, "billed"), (6, 1, ORDER_TIME, None, "open"),
            (7, 2, ORDER_TIME, 3, "open"), (8, 6, ORDER_TIME, 1, "billed"),
        ],
        "orders_details": [
            (1, 1, 1), (1, 1, 1), (1, 2, 2), (2, 1, 1), (2, 1, 1), (3, 1, 2), (5, 2, 1),
            (6, 3, 1), (7, 3, None), (7, 1, 1), (8, 3, 1),
        ],
        "bills": [
            (1, 2, D("180"), at(2024, 1, 3, 0, 0, 0)),
            (2, 3, D("180"), at(2024, 1, 3, 23, 59, 59, 999999)),
            (3, 4, None, at(2024, 1, 3, 13, 0, 0)),
            (4, 5, D("17.425"), at(2024, 1, 4, 0, 0, 0)),
            (5, 8, D("50"), at(2024, 1, 3, 15, 0, 0)),
        ],
        "frauds": [],
    }
    return Tables.of(spark, {k: _df(spark, k, v) for k, v in frames.items()})


def test_admission_is_silent(spark, t):
    batch = spark.createDataFrame(
        [(10, 1), (11, 2), (12, 3), (13, 6), (14, 99), (15, None)], "order_id long, waiter long"
    )
    admitted, dropped = rules.admit_orders(t, batch)
    assert sorted(r[0] for r in admitted.select("order_id").collect()) == [10, 11]
    assert sorted(r[0] for r in dropped.select("order_id").collect()) == [12, 13, 14, 15]


def test_make_bills(spark, t):
    req = spark.createDataFrame(
        [(1, ORDER_TIME, 1), (2, ORDER_TIME, 6), (3, ORDER_TIME, 7), (4, ORDER_TIME, 2), (5, ORDER_TIME, 99)],
        "seq long, ts timestamp_ntz, order_id long",
    )
    got = {r["seq"]: (r["outcome"], r["bill_id"], r["paid_amount"]) for r in rules.make_bills(t, req).collect()}
    assert got == {
        1: ("billed", 6, D("241")),
        2: ("billed", 7, None),
        3: ("billed", 8, D("85")),
        4: ("duplicate", None, None),
        5: ("unknown", None, None),
    }


def test_delete_refuses_billed_orders(spark, t):
    report, orders, lines = changes.delete_orders(t, spark.createDataFrame([(1,), (2,)], "order_id long"))
    assert sorted(rows_of(report)) == [(1, True, 3), (2, False, 0)]
    assert orders.filter("order_id = 1").count() == 0 and orders.filter("order_id = 2").count() == 1
    assert lines.filter("order_id = 1").count() == 0 and lines.filter("order_id = 2").count() == 2


def test_row_text_quoting(spark):
    from tillbook.functions.columns import order_row_text
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [(1, None, dt.datetime(2024, 3, 5, 10, 0, 0, 120000), None, 'a "b"\\c'), (2, 4, None, 3, "")],
        SCHEMAS["pos_orders"],
    )
    got = [r[0] for r in df.select(order_row_text(*[F.col(c) for c in df.columns])).orderBy(F.lit(1)).collect()]
    assert sorted(got) == sorted(['(1,,"2024-03-05 10:00:00.12",,"a ""b""\\\\c")', '(2,4,,3,"")'])
