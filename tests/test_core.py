"""Loader type checks, parallel numbering, out-of-order flags, sketches and plans."""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from helpers import data_dir, rows_of
from tillbook.model import FOREIGN_KEYS, SCHEMAS
from tillbook.operators import integrity, ordered
from tillbook.plans import analytics, runs
from tillbook.sources.tables import Tables, load_table, load_tables


def test_value_that_does_not_fit_fails_the_load(spark):
    root = tempfile.mkdtemp(prefix="badtypes-")
    pq.write_table(
        pa.table({"meal_id": pa.array([1, 2], pa.int64()), "meal_name": ["a", "b"],
                  "meal_cost": pa.array([Decimal("1.250"), Decimal("2.125")], pa.decimal128(12, 3))}),
        os.path.join(root, "meals.parquet"),
    )
    with pytest.raises(Exception):
        load_table(spark, "meals", root).collect()


def test_widening_cast_that_fits_is_kept(spark):
    root = tempfile.mkdtemp(prefix="goodtypes-")
    pq.write_table(
        pa.table({"title_id": pa.array([1, None], pa.int32()), "title_name": ["x", None],
                  "title_salary": pa.array([Decimal("1.5"), None], pa.decimal128(10, 1)),
                  "work_hours": pa.array([40, None], pa.int64())}),
        os.path.join(root, "positions.parquet"),
    )
    assert rows_of(load_table(spark, "positions", root)) == [(1, "x", Decimal("1.50"), 40), (None, None, None, None)]


def test_numbering_has_no_gaps_with_heavy_repeats(spark, monkeypatch):
    monkeypatch.setattr(ordered, "COPY_CHUNK", 7)
    rows = [(i % 3, None if i % 11 == 0 else i % 5) for i in range(300)] + [(9, 9)] * 100
    df = spark.createDataFrame(rows, "a long, b long")
    got = rows_of(ordered.number_rows(df, ["a", "b"], "n", start=1000))
    ids = sorted(r[2] for r in got)
    assert ids == list(range(1001, 1001 + len(rows)))
    by_id = [tuple(r[:2]) for r in sorted(got, key=lambda r: r[2])]
    key = [(a, b is None, b or 0) for a, b in by_id]
    assert key == sorted(key)
    assert collections.Counter(by_id) == collections.Counter(rows)


def test_out_of_order_flags_match_brute_force(spark):
    base = dt.datetime(2025, 1, 1)
    seqs = list(range(1, 400, 3))
    ts = [base + dt.timedelta(minutes=(s * 7919) % 500) for s in seqs]
    df = spark.createDataFrame(list(zip(seqs, ts)), "seq long, ts timestamp_ntz")
    got = {r[0]: r[2] for r in ordered.flag_out_of_order(df, "seq", "ts", "late", partitions=5).collect()}
    for i, s in enumerate(seqs):
        assert got[s] == any(t > ts[i] for t in ts[:i])


def test_load_tables_counts_every_row(spark):
    root = data_dir("odd")
    counts = dict(rows_of(load_tables(spark, root)))
    assert counts["orders_details"] == pq.ParquetFile(f"{root}/orders_details.parquet").metadata.num_rows


def _exact_percentile(values, p):
    values = sorted(values)
    n = len(values)
    for v in values:
        if sum(1 for x in values if x <= v) >= p * n:
            return v


def test_percentiles_within_one_percent(spark):
    root = data_dir("odd")
    t = Tables(spark, root)
    got = {r[0]: r for r in rows_of(analytics.approx_bill_percentiles(t))}
    exact = collections.defaultdict(list)
    for b in pq.read_table(f"{root}/bills.parquet").to_pylist():
        if b["paid_amount"] is not None and b["date_paid"] is not None:
            exact[b["date_paid"].date()].append(float(b["paid_amount"]))
    assert set(got) == set(exact)
    for day, vals in exact.items():
        assert got[day][1] == len(vals)
        for p, col in ((0.5, 2), (0.9, 3)):
            e = _exact_percentile(vals, p)
            assert abs(got[day][col] - e) <= 0.01 * abs(e) + 1e-9


def test_distinct_dishes_within_five_percent(spark):
    root = data_dir("odd")
    t = Tables(spark, root)
    got = dict(rows_of(analytics.approx_distinct_dishes_by_waiter(t)))
    exact = {
        r[0]: r[1]
        for r in t.orders_details.filter("meal_id is not null")
        .join(t.pos_orders.select("order_id", "waiter"), "order_id")
        .groupBy("waiter").agg(F.countDistinct("meal_id")).collect()
    }
    assert set(got) == set(exact)
    for w, n in exact.items():
        assert abs(got[w] - n) <= 0.05 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_sums_stay_exact_past_long_cents(spark):
    from tillbook.model import SCHEMAS
    from tillbook.plans.pricing import order_sums

    frames = {
        "meals": [(1, "big", Decimal("9999999999.99")), (2, "small", Decimal("0.05")), (3, "none", None)],
        "orders_details": [(1, 1, 2_000_000_000), (1, 2, 3), (1, 3, 1), (2, 2, None), (3, 2, -4)],
    }
    t = Tables.of(spark, {k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in frames.items()})
    orders = spark.createDataFrame([(1, Decimal("0.1500")), (2, Decimal("0.1")), (3, None)], "order_id long, rate decimal(5,4)")
    got = {r[0]: r[1:] for r in rows_of(order_sums(t, orders))}
    g1 = Decimal("9999999999.99") * 2_000_000_000 + Decimal("0.15")
    assert got[1] == (3, g1, g1 * Decimal("0.15"), g1 - g1 * Decimal("0.15"))
    assert got[2] == (1, None, None, None)
    assert got[3] == (1, Decimal("-0.20"), None, None)


BATCH_QUERIES = [
    "menu", "open_orders", "close_orders", "discounts_view", "employee_sheet", "staff_rating", "staff_fraud",
    "daily_revenue", "close_orders_by_day", "daily_revenue_series", "priced_lines", "order_totals",
    "waiter_daily_takings", "dish_popularity", "discount_usage", "bill_lines", "open_orders_by_waiter",
    "staff_admission_roster", "bill_drift", "unbilled_closed_orders", "bills_on_unclosed_orders",
    "meals_off_menu", "orders_hidden_from_reports", "fraud_by_actor", "time_sheet_validation",
    "approx_bill_percentiles", "approx_distinct_dishes_by_waiter", "order_row_text", "check_not_null",
    "check_unique", "check_foreign_key", "check_restrict", "integrity_audit", "delete_orders", "update_where",
    "intake_orders", "quarantine_order_lines", "admit_orders", "make_bills", "mark_billed", "guard_updates",
    "audit_blocked", "bill_orders", "replay_commands", "replay_final_orders", "replay_new_bills",
    "replay_audit_log", "command_outcome_counts", "order_versions", "orders_as_of_cut", "assign_ids",
    "dedupe_commands",
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_cartesian_or_single_task_steps(spark, name):
    plan = _plan(getattr(runs, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    if name != "close_orders":
        # close_orders attaches a one-row day total to every row; nothing else may loop.
        assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name != "dedupe_commands":
        assert "MapInPandas" not in plan and "PythonMapInArrow" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "partition" not in line or "[]" not in line.split("partition")[0][-3:]


def test_a_reference_shared_by_many_rows_meets_the_parents_once(spark, monkeypatch):
    monkeypatch.setattr(integrity, "BLOCK", 4)
    fk = next(k for k in FOREIGN_KEYS if (k.table, k.column) == ("orders_details", "meal_id"))
    lines = [(i, meal, 1) for i, meal in enumerate([7] * 10 + [8] * 4 + [9] + [1] * 50 + [None] * 3)]
    frames = {"orders_details": spark.createDataFrame(lines, SCHEMAS["orders_details"]),
              "meals": spark.createDataFrame([(1, "bread", Decimal("1.00"))], SCHEMAS["meals"])}
    found = integrity.orphan_values(Tables.of(spark, frames), fk)
    assert collections.Counter(r["meal_id"] for r in found.collect()) == {7: 10, 8: 4, 9: 1}
    # Below the join with the parents stands the count per value.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [meal_id" in plan.split("Join LeftAnti")[1]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.sampled_from(["a", "b", None])), max_size=60),
    st.integers(1, 9),
    st.integers(1, 5),
)
def test_numbering_matches_python_sort(spark, monkeypatch, rows, partitions, chunk):
    monkeypatch.setattr(ordered, "COPY_CHUNK", chunk)
    df = spark.createDataFrame(rows, "k long, s string")
    got = rows_of(ordered.number_rows(df, ["k", "s"], "n", start=10, partitions=partitions))
    assert sorted(r[2] for r in got) == list(range(11, 11 + len(rows)))
    order = sorted(got, key=lambda r: r[2])
    keys = [(r[0] is None, r[0] or 0, r[1] is None, r[1] or "") for r in order]
    assert keys == sorted(keys)
    assert collections.Counter((r[0], r[1]) for r in got) == collections.Counter(rows)
