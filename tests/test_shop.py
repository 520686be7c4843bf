"""Jobs over a small made-up shop, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillbook.functions.columns import order_row_text, parse_order_row
from tillbook.model import SCHEMAS
from tillbook.operators.cleaning import load_clean_tables
from tillbook.operators.integrity import integrity_audit
from tillbook.plans import analytics, jobs, pricing
from tillbook.plans.baskets import dishes_ordered_together
from tillbook.plans.discount_checks import discounts_raised_before_bill
from tillbook.plans.prices import explain_bill_drift, menu_price_history
from tillbook.plans.sales import forecast_dish_demand, sales_by_menu
from tillbook.plans.staffing import staffing_by_hour, waiter_shift_hours
from tillbook.sources.tables import Tables

NOW = "2025-01-15 00:00:00"


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


def command(seq: int, kind: str, order_id: int, **values) -> tuple:
    named = [values.get(c) for c in ("waiter", "order_date", "discount", "status")]
    return (seq, dt.datetime(2025, 1, 1, 8, seq), "till", kind, order_id, list(values) if kind == "update" else None, *named)


ROWS = {
    "positions": [(1, "waiter", D(900), 8), (2, "cook", None, None)],
    "employees": [(1, "Ann", "Lee", "May", 1), (2, "Bo", "Kim", "Jun", 1), (3, "Cy", "Fox", "Ray", 2), (4, "Di", "Orr", "Eve", 9)],
    "time_sheet": [
        (1, at(2, 9), at(2, 12)), (1, at(2, 9), at(2, 12)), (1, at(2, 11, 30), at(2, 13)), (1, at(2, 14), at(2, 14, 30)), (1, at(2, 15), None),
        (1, at(2, 17), at(2, 16)), (2, at(2, 23, 30), at(3, 0, 30)), (3, at(2, 10), at(2, 11)),
    ],
    "menu_level1": [(1, "main")],
    "meals": [(1, "soup", D(100)), (2, "tea", D("20.50")), (4, "soup", D(5))],
    "meal_prices": [
        (1, 1, D(80), dt.datetime(2023, 1, 1)), (2, 1, D(95), at(1, 0)), (3, 1, D(90), at(1, 0)), (4, 1, D(100), dt.datetime(2024, 6, 1)), (5, 2, D(20), None),
    ],
    "menu_level2": [(1, 1, 4, "hot"), (2, 1, 2, None)],
    "discounts": [(1, D(0), "none"), (2, D("0.1"), "silver")],
    "pos_orders": [
        (1, 1, at(2, 10, 15), 1, "open"), (2, 1, at(2, 10, 45), 2, "billed"), (3, 2, at(2, 11, 5), 2, "open"), (4, 3, at(2, 11, 10), 1, "open"),
        (5, 4, at(2, 11, 20), 1, "open"), (6, 1, at(3, 0, 10), 1, "billed"), (7, 1, None, 2, "billed"),
    ],
    "orders_details": [
        (1, 1, 1), (1, 1, 1), (1, 2, 2), (1, None, 1), (2, 1, 2), (3, 2, 1), (3, 1, None), (4, 1, 1), (5, 2, 1), (6, 1, 1), (7, 1, 1), (99, 1, 1),
    ],
    "bills": [(10, 2, D(162), at(2, 12)), (11, 6, D(80), at(3, 1)), (12, 7, D(1), dt.datetime(2022, 1, 1))],
    "frauds": [
        (1, "till", at(2, 13), 'Attempt to change closed order (2,1,"2024-01-02 10:45:00",,open) (and more'),
        (2, "till", None, 'Attempt to change closed order (2,01,"2024-01-02 10:45:00",2,open)'), (3, "till", None, None),
        (4, "till", None, "Attempt to change closed order (98,,,,)"),
    ],
    "order_commands": [
        command(1, "bill", 1), command(2, "update", 3, discount=1), command(3, "update", 1, status="open"),
        command(4, "update", 4, waiter=2), command(5, "update", 4, waiter=1, discount=2), command(4, "update", 4, waiter=2), command(6, "update", 4, discount=1),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("shop"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def t(spark, shop) -> Tables:
    return Tables(spark, shop)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda r: [(v is None, str(v).rjust(20)) for v in r])


def test_prices_are_those_of_the_bills_day(t):
    assert rows(menu_price_history(t)) == [(10, 1, D(90), D(100)), (11, 1, D(90), D(100)), (12, 1, None, D(100))]
    assert rows(explain_bill_drift(t)) == [
        (10, D(162), D(162), D(144), "price_of_day"), (11, D(80), D(90), D(80), "outdated_price"), (12, D(1), None, None, "unexplained"),
    ]


def test_common_time_of_shifts_counts_once(t):
    day = dt.date(2024, 1, 2)
    assert rows(waiter_shift_hours(t)) == [(1, day, 4.5, 8), (2, day, 1.0, 8), (3, day, 1.0, None)]
    assert rows(staffing_by_hour(t)) == [
        (at(2, 9), 0, 1), (at(2, 10), 2, 1), (at(2, 11), 3, 1), (at(2, 12), 0, 1), (at(2, 14), 0, 1), (at(2, 23), 0, 1), (at(3, 0), 1, 1),
    ]


def test_pairs_of_dishes_are_compared_with_chance(t):
    assert rows(dishes_ordered_together(t)) == [(1, 2, 2, 2 * 7 / (6 * 3))]


def test_audit_texts_are_read_back(spark, t):
    details = {r["fraud_id"]: tuple(r)[1:] for r in analytics.fraud_attempt_details(t).collect()}
    nothing = (None,) * 6
    assert details == {1: (2, 1, at(2, 10, 45), None, "open", ["discount", "status"]), 2: nothing, 3: nothing, 4: (98, *nothing[1:])}
    odd = ["", " ", "a,b", ")", 'say "hi"', "back\\slash", '"', "\\", "two\nlines", "Ω", None, "x" * 20_000, '","' * 3_000]
    kept = [(i, None if i % 3 else -i, at(1, 0) + dt.timedelta(microseconds=i * 1000) if i % 2 else None, i, s) for i, s in enumerate(odd)]
    df = spark.createDataFrame(kept, SCHEMAS["pos_orders"])
    text = F.concat(F.lit("Changed: "), order_row_text(*[F.col(c) for c in df.columns]), F.lit(" (1,2,,3,x)"))
    assert rows(df.select(parse_order_row(text, "Changed: ").alias("r")).select("r.*")) == rows(df)
    broken = ["Changed: (1,2,,3,x)y", "changed: (1,2,,3,x)", "Changed: (1,2,,3,a b)", 'Changed: (1,2,,3,"x")', "Changed: (1,2,2024-01-01,3,x)", "Changed: (99999999999999999999,,,,)"]
    assert spark.createDataFrame([(b,) for b in broken], "a string").filter(parse_order_row(F.col("a"), "Changed: ").isNotNull()).collect() == []


def test_orders_are_priced_at_todays_prices(t):
    totals = {r["order_id"]: tuple(r)[1:] for r in analytics.order_totals(t).collect()}
    assert totals[1] == (3, D(241), D(0), D(241)) and totals[2] == (1, D(200), D(20), D(180)) and totals[3] == (2, D("20.5"), D("2.05"), D("18.45"))
    assert sorted(totals) == [1, 2, 3, 4, 5, 6, 7]
    assert rows(analytics.open_orders_by_waiter(t)) == [(1, 1, D(241)), (2, 1, D("18.45")), (3, 1, D(100)), (4, 1, D("20.5"))]
    lines = rows(pricing.priced_lines(t).filter("order_id in (1, 3)"))
    assert lines == [(1, 1, 1, D(100), D(0), D(100))] * 2 + [(1, 2, 2, D(41), D(0), D(41)), (3, 1, None, None, None, None), (3, 2, 1, D("20.5"), D("2.05"), D("18.45"))]


def test_a_full_day_close_empties_days_without_bills(spark, t, tmp_path):
    out = str(tmp_path / "days")
    assert rows(jobs.end_of_day_close(t, out)) == [(dt.date(2022, 1, 1), 1, D(1)), (dt.date(2024, 1, 2), 1, D(162)), (dt.date(2024, 1, 3), 1, D(80))]
    assert spark.read.parquet(out).count() == 3
    jobs.end_of_day_close(t.with_tables(bills=t.bills.filter("bill_id != 11")), out)
    assert rows(spark.read.parquet(out).select("order_id")) == [(2,), (7,)]


def test_sales_add_up_by_menu(t):
    sums = (3, 4, D("79.95"))
    assert {tuple(r)[:4]: tuple(r)[4:] for r in sales_by_menu(t).collect()} == {
        ("dish", 1, None, 2): sums, ("category", 1, None, None): sums, ("menu", 1, None, None): sums, ("all", None, None, None): sums,
    }
    again = [(3, 1, 1, "x"), (4, 1, 1, "x"), (5, 1, 1, "y")]  # soup, placed twice in one category and once in another
    more = t.with_tables(menu_level2=t.spark.createDataFrame([*ROWS["menu_level2"], *again], SCHEMAS["menu_level2"]))
    lines = {tuple(r)[:4]: r["lines"] for r in sales_by_menu(more).collect()}
    assert lines[("category", 1, "x", None)] == lines[("category", 1, "y", None)] == lines[("dish", 1, "x", 1)] == 7
    assert lines[("menu", 1, None, None)] == lines[("all", None, None, None)] == 10


def test_the_forecast_looks_at_the_past_alone(spark, t):
    start = dt.datetime(2024, 3, 25)
    orders = [(i, 1, start + dt.timedelta(days=i - 84, hours=9), 1, "open") for i in range(98)]
    steady = t.with_tables(
        pos_orders=spark.createDataFrame(orders, SCHEMAS["pos_orders"]),
        orders_details=spark.createDataFrame([(i, 1, 2 if i < 84 else 50) for i in range(98)] + [(3, 2, -9), (3, 4, None)], SCHEMAS["orders_details"]),
    )
    got = forecast_dish_demand(steady, start).collect()
    assert len(got) == 3 * 14 and {r["day"] for r in got} == {start.date() + dt.timedelta(days=i) for i in range(14)}
    assert {(r["meal_id"], round(r["quantity"], 9)) for r in got} == {(1, 2.0), (2, 0.0), (4, 0.0)}


def test_a_raised_discount_names_who_raised_it(spark, t):
    feed = spark.createDataFrame(
        [command(1, "update", 1, discount=2), command(2, "bill", 1), command(3, "update", 1, discount=1), command(4, "update", 3, discount=1), command(5, "bill", 3)],
        SCHEMAS["order_commands"],
    )
    assert rows(discounts_raised_before_bill(t, feed)) == [(13, 1, D(0), D("0.1"), "till", dt.datetime(2025, 1, 1, 8, 1), D("24.1"))]
