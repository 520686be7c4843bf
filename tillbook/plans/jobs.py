"""Scheduled jobs: nightly billing, end-of-day close, table creation.

Each job has a pure part returning the DataFrame of what it does, and a
writing part that stores the outputs; the writing part commits all outputs of
one run together (see ``tillbook.sources.store``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import ntz
from tillbook.model import APP_TABLES, SCHEMAS, SUM_AMOUNT
from tillbook.operators.ordered import number_rows
from tillbook.operators.replay import replay_commands
from tillbook.operators.rules import close_billed_orders, max_key
from tillbook.plans.analytics import current_bill_amounts, daily_revenue_series
from tillbook.plans.reports import close_orders_rows
from tillbook.sources.store import TableStore, partitions
from tillbook.sources.tables import Tables


def nightly_bills(t: Tables, now: dt.datetime | str) -> DataFrame:
    """One row per open order: a new bill, or 'duplicate' when it already has one.

    Bills are numbered in order_id order after the largest bill id and dated
    ``now``.  Only the lines of open orders are priced.
    """
    requests = t.pos_orders.filter(F.col("status") == t.policy.open_status).select("order_id", "discount")
    existing = t.bills.filter(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn(
        "_has_bill", F.lit(True)
    )
    judged = requests.join(existing, "order_id", "left").withColumn(
        "outcome", F.when(F.col("_has_bill").isNotNull(), "duplicate").otherwise("billed")
    )
    to_bill = judged.filter(F.col("outcome") == "billed").select("order_id", "discount")
    amounts = current_bill_amounts(t, to_bill).select(
        "order_id", F.col("amount").cast(SUM_AMOUNT).alias("paid_amount"), ntz(now).alias("date_paid")
    )
    numbered = number_rows(amounts, ["order_id"], "bill_id", start=max_key(t.bills, "bill_id"), unique=True)
    dup = judged.filter(F.col("outcome") == "duplicate").select(
        "order_id",
        "outcome",
        F.lit(None).cast("bigint").alias("bill_id"),
        F.lit(None).cast(SUM_AMOUNT).alias("paid_amount"),
        F.lit(None).cast("timestamp_ntz").alias("date_paid"),
    )
    return numbered.select(
        "order_id", F.lit("billed").alias("outcome"), "bill_id", "paid_amount", "date_paid"
    ).unionByName(dup)


NIGHTLY_BILLS_SQL = """
WITH req AS (SELECT order_id, discount FROM pos_orders WHERE status = 'open'),
amt AS (
  SELECT r.order_id,
         CAST(SUM(m.meal_cost * od.qty - m.meal_cost * od.qty * d.discount_sum) AS DECIMAL(38,6)) AS amount
  FROM req r
  LEFT JOIN discounts d ON d.discount_id = r.discount
  LEFT JOIN orders_details od ON od.order_id = r.order_id
  LEFT JOIN meals m ON m.meal_id = od.meal_id
  GROUP BY r.order_id),
j AS (SELECT r.order_id, CASE WHEN EXISTS (SELECT 1 FROM bills b WHERE b.order_id = r.order_id)
                             THEN 'duplicate' ELSE 'billed' END AS outcome FROM req r)
SELECT j.order_id, j.outcome,
       CASE WHEN outcome = 'billed' THEN (SELECT COALESCE(MAX(bill_id), 0) FROM bills)
            + ROW_NUMBER() OVER (PARTITION BY outcome = 'billed' ORDER BY j.order_id) END AS bill_id,
       CASE WHEN outcome = 'billed' THEN a.amount END AS paid_amount,
       CASE WHEN outcome = 'billed' THEN TIMESTAMP '2025-01-01 00:00:00' END AS date_paid
FROM j LEFT JOIN amt a ON a.order_id = j.order_id
"""


def run_nightly_billing(store: TableStore, now: dt.datetime | str, run_id: str) -> DataFrame:
    """Issue the night's bills and close their orders as one committed run.

    The bills and the new order versions are staged under ``run_id`` and
    committed together.  A rerun of a committed night returns its report and
    changes nothing; a rerun of a stopped night replaces its staged files.
    """
    done = store.report(run_id)
    if done is not None:
        return done
    t = store.tables()
    report = nightly_bills(t, now).checkpoint(eager=True)
    new_bills = report.filter(F.col("outcome") == "billed").select("bill_id", "order_id", "paid_amount", "date_paid")
    closed = close_billed_orders(
        t.pos_orders.join(new_bills.select("order_id"), "order_id", "left_semi"), new_bills, t.policy.billed_status
    )
    store.stage_append("bills", new_bills, run_id)
    store.stage_versions("pos_orders", closed, run_id)
    store.stage_extra("report", report, run_id)
    store.commit(run_id, t)
    return report


def run_night(store: TableStore, feed: DataFrame, now: dt.datetime | str, run_id: str) -> DataFrame:
    """Apply the day's change feed, then bill every order that is still open, as one committed run.

    The second step works on the orders as the first leaves them.  Returns one row per bill issued:
    ``source`` is 'command' for bills that the feed asked for and 'night' for the others, whose
    ids follow.  An order that had a bill before gets no other and stays open.  Repeating a committed
    night returns its report; a night that was stopped leaves nothing visible.
    """
    done = store.report(run_id)
    if done is not None:
        return done
    t = store.tables()
    replay = replay_commands(t, feed)
    after = t.with_tables(pos_orders=replay.final_orders.checkpoint(eager=True), bills=t.bills.unionByName(replay.new_bills))
    columns = ["bill_id", "order_id", "paid_amount", "date_paid"]
    billed = nightly_bills(after, now).filter(F.col("outcome") == "billed").select(*columns)
    source = lambda bills, name: bills.select("bill_id", "order_id", F.lit(name).alias("source"), "paid_amount", "date_paid")
    report = source(replay.new_bills, "command").unionByName(source(billed, "night")).checkpoint(eager=True)
    night = report.filter(F.col("source") == "night")
    changed = replay.final_touched.select("order_id").unionByName(night.select("order_id")).distinct()
    orders = after.pos_orders.join(changed, "order_id", "left_semi")
    store.stage_versions("pos_orders", close_billed_orders(orders, night, t.policy.billed_status), run_id)
    store.stage_append("bills", report.select(*columns), run_id)
    store.stage_append("frauds", replay.audit_log.drop("seq"), run_id)
    store.stage_extra("command_outcomes", replay.outcomes, run_id)
    store.stage_extra("report", report, run_id)
    store.commit(run_id, t)
    return report


def end_of_day_close(t: Tables, out_path: str, days: list[str] | None = None) -> DataFrame:
    """Write each day's closed-order report to ``out_path``, one folder per bill day.

    A run for some ``days`` replaces just their folders; a run without replaces every day.
    A day whose report has become empty gets an empty folder.  Rows are dealt by day and order, so
    a busy day is written by several tasks and quiet days share one.
    Returns one row per day: the rows of its report and its takings.
    """
    rows, revenue = close_orders_rows(t, None), daily_revenue_series(t)
    if days is not None:
        wanted = F.col("bill_day").isin([dt.date.fromisoformat(d) for d in days])
        rows, revenue = rows.filter(wanted), revenue.filter(wanted)
    rows = rows.checkpoint(eager=True)  # priced once, read for the report and the summary
    before = partitions(t.spark, out_path, "bill_day") if days is None else days
    rows.repartitionByRange("bill_day", "order_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bill_day").parquet(out_path)
    per_day = rows.groupBy("bill_day").agg(F.count(F.lit(1)).alias("orders"))
    present = {str(r["bill_day"]) for r in per_day.select("bill_day").collect()}
    for day in sorted(set(before) - present):
        rows.limit(0).drop("bill_day").write.mode("overwrite").parquet(os.path.join(out_path, f"bill_day={day}"))
    return revenue.join(per_day, "bill_day", "left").select("bill_day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "day_revenue")


def archive_orders(store: TableStore, cutoff: dt.datetime | str, run_id: str) -> DataFrame:
    """Move orders that are billed and were paid before ``cutoff`` into an archive, with their lines and bills.

    The archive is the side tables ``archived_orders``, ``archived_lines`` and ``archived_bills``, with a
    folder for each day of (last) payment.  Archive and working tables change in one commit.  An order stays if any
    of its bills is dated later or not at all.  Returns, per day, how much was moved; repeating a
    committed run returns its report.
    """
    done = store.report(run_id)
    if done is not None:
        return done
    t = store.tables()
    dated = t.bills.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("date_paid").alias("last"), F.count_if(F.col("date_paid").isNull()).alias("undated")
    )
    settled = dated.filter((F.col("undated") == 0) & (F.col("last") < ntz(cutoff))).select("order_id", F.to_date("last").alias("archive_day"))
    moved = settled.join(t.pos_orders.filter(F.col("status") == t.policy.billed_status), "order_id", "left_semi").checkpoint(eager=True)
    report = None
    for name, table in (("orders", "pos_orders"), ("lines", "orders_details"), ("bills", "bills")):
        archived = t[table].join(moved, "order_id")
        spread = archived.repartitionByRange("archive_day", "order_id")  # a busy day is written by several tasks
        store.stage_extra(f"archived_{name}", spread, run_id, by="archive_day")
        store.stage_snapshot(table, t[table].join(moved, "order_id", "left_anti"), run_id)
        figures = [F.count(F.lit(1)).alias(name), *([F.sum("paid_amount").cast(SUM_AMOUNT).alias("paid")] if table == "bills" else [])]
        counts = store.staged(f"archived_{name}", archived.schema, run_id).groupBy("archive_day").agg(*figures)
        report = counts if report is None else report.join(counts, "archive_day", "left")
    report = report.select("archive_day", "orders", F.coalesce("lines", F.lit(0)).alias("lines"), "bills", "paid").checkpoint(eager=True)
    store.stage_extra("report", report, run_id)
    store.commit(run_id, t)
    return report


def create_tables_if_absent(spark: SparkSession, namespace: str, location: str, source: Tables | None = None) -> DataFrame:
    """Create the namespace and every application table that does not exist yet.

    Existing tables and their rows are left untouched.  A new table is created
    under its declared schema and, when ``source`` is given, filled from it.
    Returns one row per table: whether it was created and its row count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    report = []
    for name in APP_TABLES:
        full = f"{namespace}.{name}"
        created = not spark.catalog.tableExists(full)
        if created:
            rows = source[name] if source is not None else spark.createDataFrame([], SCHEMAS[name])
            rows.write.format("parquet").mode("ignore").saveAsTable(full)
        report.append((name, created))
    flags = spark.createDataFrame(report, "table_name string, created boolean")
    counts = None
    for name in APP_TABLES:
        c = spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return flags.join(counts, "table_name", "inner")
