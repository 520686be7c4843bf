"""Jobs that write: committed runs, reruns, day folders, table creation, quarantine."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, rows_of
from tillbook.model import APP_TABLES
from tillbook.operators import changes, integrity
from tillbook.plans import jobs
from tillbook.sources.tables import Tables


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_end_of_day_rerun_replaces_only_its_day(spark, small):
    t = Tables(spark, small)
    out = os.path.join(tempfile.mkdtemp(prefix="eod-"), "close")
    summary = jobs.end_of_day_close(t, out)
    written = spark.read.parquet(out)
    total = written.count()
    assert written.count() == summary.agg(F.sum("orders")).first()[0]
    days = sorted(r[0] for r in written.select("bill_day").distinct().collect())
    day = str(days[0])
    others = written.filter(F.col("bill_day") != F.lit(day)).count()
    before_day = {r["order_id"]: r["gross"] for r in written.filter(F.col("bill_day") == F.lit(day)).collect()}
    # Rerun one day after every dish doubled in price.
    dearer = t.with_tables(meals=t.meals.withColumn("meal_cost", (F.col("meal_cost") * 2).cast("decimal(12,2)")))
    jobs.end_of_day_close(dearer, out, days=[day])
    again = spark.read.parquet(out)
    after_day = {r["order_id"]: r["gross"] for r in again.filter(F.col("bill_day") == F.lit(day)).collect()}
    assert set(after_day) == set(before_day)
    assert all(after_day[k] == (None if v is None else 2 * v) for k, v in before_day.items())
    assert again.filter(F.col("bill_day") != F.lit(day)).count() == others
    assert again.count() == total
    # Rerun the day against tables that lost all bills of that day.
    trimmed = t.with_tables(bills=t.bills.filter(F.to_date("date_paid") != F.lit(day)))
    jobs.end_of_day_close(trimmed, out, days=[day])
    emptied = spark.read.parquet(out)
    assert emptied.filter(F.col("bill_day") == F.lit(day)).count() == 0
    assert emptied.filter(F.col("bill_day") != F.lit(day)).count() == others


def test_create_tables_leaves_existing_tables_alone(spark, small):
    loc = tempfile.mkdtemp(prefix="ns-")
    first = {r[0]: (r[1], r[2]) for r in jobs.create_tables_if_absent(spark, "tb_ns_test", loc, Tables(spark, small)).collect()}
    assert set(first) == set(APP_TABLES) and all(c for c, _ in first.values())
    spark.sql("DROP TABLE tb_ns_test.frauds")
    second = {r[0]: (r[1], r[2]) for r in jobs.create_tables_if_absent(spark, "tb_ns_test", loc, None).collect()}
    assert second["frauds"] == (True, 0)
    assert all(second[n] == (False, first[n][1]) for n in APP_TABLES if n != "frauds")


def test_quarantine_tables_hold_each_rule_violations(spark, small):
    t = Tables(spark, small)
    out = tempfile.mkdtemp(prefix="quarantine-")
    integrity.write_quarantine(t, out)
    for rule, table, column, n in rows_of(integrity.integrity_audit(t)):
        assert spark.read.parquet(f"{out}/{rule}__{table}__{column}").count() == n


def test_rekey_moves_lines_and_audits_billed_orders(spark, small):
    t = Tables(spark, small)
    ids = t.pos_orders.filter(F.col("status").isin("open", "billed")).select(
        "order_id", (F.col("order_id") + 10**15).alias("new_id")
    )
    report, orders, lines, blocked = changes.rekey_orders(t, ids, actor="tester", now="2025-01-15 00:00:00")
    moved = report.filter("outcome = 'moved'")
    assert orders.count() == t.pos_orders.count()
    assert orders.join(moved.select(F.col("new_id").alias("order_id")), "order_id", "left_semi").count() == moved.count()
    assert lines.filter(F.col("order_id") >= 10**15).count() == moved.agg(F.sum("lines_moved")).first()[0]
    audits = changes.blocked_audit_rows(t, blocked)
    assert audits.count() == report.filter("outcome = 'blocked'").count()
    assert audits.filter(~F.col("action_text").rlike(r"^Attempt to change closed order \(1000000")).count() == 0


def test_update_where_audits_blocked_orders(spark, small):
    t = Tables(spark, small)
    report, orders, blocked = changes.default_discount_update(t, actor="tester", now="2025-01-15 00:00:00")
    audits = changes.blocked_audit_rows(t, blocked)
    assert audits.count() == report.filter("blocked").count()
    assert orders.filter(F.col("discount").isNull() & (F.col("status") != "billed")).count() == 0


def test_rekey_refuses_taken_ids(spark, small):
    t = Tables(spark, small)
    first = t.pos_orders.filter(F.col("status") == "open").orderBy("order_id").limit(2).select("order_id").collect()
    a, b = first[0][0], first[1][0]
    id_map = spark.createDataFrame([(a, b), (b, 10**15)], "order_id long, new_id long")
    report = {r[0]: r[2] for r in changes.rekey_orders(t, id_map)[0].collect()}
    assert report[a] == "conflict"
