"""Every report, check and job as a function of (spark, folder of tables).

These are the entry points a scheduler calls: each reads the tables under
``root`` and returns the DataFrame of its result.  The tables under ``root`` are
never changed: jobs that write do so under a fresh folder in the session's
shared checkpoint folder, as a committed run over those tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import changes, cleaning, integrity, intake, replay, rules
from tillbook.operators.ordered import flag_out_of_order
from tillbook.plans import analytics, baskets, discount_checks, jobs, prices, pricing, reports, sales, staffing
from tillbook.session import work_dir
from tillbook.sources.store import TableStore
from tillbook.sources.tables import Tables, load_tables as count_tables, table_path
from tillbook.streaming import streams

REPORT_DAY = "2024-12-20"
BILLING_NIGHT = "2025-01-01 00:00:00"
NIGHT_AFTER_FEED = "2025-01-15 00:00:00"
FORECAST_FROM = "2024-12-01 00:00:00"
FEED_CUT = "2025-01-08 00:00:00"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _state(spark: SparkSession, root: str, job: str) -> TableStore:
    """A new place for changes to the tables under ``root``."""
    return TableStore(spark, work_dir(spark, job), base_root=root)


# ---- reports -----------------------------------------------------------------------
def menu(spark, root):
    return reports.menu(_t(spark, root))


def open_orders(spark, root):
    return reports.open_orders(_t(spark, root))


def close_orders(spark, root, as_of: str = REPORT_DAY):
    return reports.close_orders(_t(spark, root), as_of)


def discounts_view(spark, root):
    return reports.discounts_view(_t(spark, root))


def employee_sheet(spark, root):
    return reports.employee_sheet(_t(spark, root))


def staff_rating(spark, root):
    return reports.staff_rating(_t(spark, root))


def staff_fraud(spark, root):
    return reports.staff_fraud(_t(spark, root))


def daily_revenue(spark, root, as_of: str = REPORT_DAY):
    return reports.daily_revenue(_t(spark, root), as_of)


def publish_reports(spark, root, as_of: str = REPORT_DAY):
    return reports.publish_reports(_t(spark, root), as_of)


def close_orders_by_day(spark, root):
    return analytics.close_orders_by_day(_t(spark, root))


def daily_revenue_series(spark, root):
    return analytics.daily_revenue_series(_t(spark, root))


def priced_lines(spark, root):
    return pricing.priced_lines(_t(spark, root))


def order_totals(spark, root):
    return analytics.order_totals(_t(spark, root))


def waiter_daily_takings(spark, root):
    return analytics.waiter_daily_takings(_t(spark, root))


def dish_popularity(spark, root):
    return analytics.dish_popularity(_t(spark, root))


def discount_usage(spark, root):
    return analytics.discount_usage(_t(spark, root))


def bill_lines(spark, root):
    return analytics.bill_lines(_t(spark, root))


def open_orders_by_waiter(spark, root):
    return analytics.open_orders_by_waiter(_t(spark, root))


def staff_admission_roster(spark, root):
    return analytics.staff_admission_roster(_t(spark, root))


def bill_drift(spark, root):
    return analytics.bill_drift(_t(spark, root))


def unbilled_closed_orders(spark, root):
    return analytics.unbilled_closed_orders(_t(spark, root))


def bills_on_unclosed_orders(spark, root):
    return analytics.bills_on_unclosed_orders(_t(spark, root))


def meals_off_menu(spark, root):
    return analytics.meals_off_menu(_t(spark, root))


def orders_hidden_from_reports(spark, root):
    return analytics.orders_hidden_from_reports(_t(spark, root))


def fraud_by_actor(spark, root):
    return analytics.fraud_by_actor(_t(spark, root))


def time_sheet_validation(spark, root):
    return analytics.time_sheet_validation(_t(spark, root))


def approx_bill_percentiles(spark, root):
    return analytics.approx_bill_percentiles(_t(spark, root))


def approx_distinct_dishes_by_waiter(spark, root):
    return analytics.approx_distinct_dishes_by_waiter(_t(spark, root))


def order_row_text(spark, root):
    return analytics.order_row_text(_t(spark, root))


def fraud_attempt_details(spark, root):
    return analytics.fraud_attempt_details(_t(spark, root))


def menu_price_history(spark, root):
    return prices.menu_price_history(_t(spark, root))


def explain_bill_drift(spark, root):
    return prices.explain_bill_drift(_t(spark, root))


def waiter_shift_hours(spark, root):
    return staffing.waiter_shift_hours(_t(spark, root))


def staffing_by_hour(spark, root):
    return staffing.staffing_by_hour(_t(spark, root))


def dishes_ordered_together(spark, root):
    return baskets.dishes_ordered_together(_t(spark, root))


def sales_by_menu(spark, root):
    return sales.sales_by_menu(_t(spark, root))


def forecast_dish_demand(spark, root, now: str = FORECAST_FROM):
    return sales.forecast_dish_demand(_t(spark, root), now)


def discounts_raised_before_bill(spark, root):
    return discount_checks.discounts_raised_before_bill(_t(spark, root))


# ---- loading, checks and changes ---------------------------------------------------------
def load_tables(spark, root):
    return count_tables(spark, root)


def load_clean_tables(spark, root):
    """The stored tables taken as a dirty export and moved into a new, clean store."""
    return cleaning.load_clean_tables(_t(spark, root), TableStore(spark, work_dir(spark, "clean_tables")), "1")


def create_tables_if_absent(spark, root):
    location = work_dir(spark, "namespace")
    namespace = f"tillbook_{uuid.uuid4().hex[:8]}"
    return jobs.create_tables_if_absent(spark, namespace, location, _t(spark, root))


def check_not_null(spark, root):
    return integrity.check_not_null(_t(spark, root))


def check_unique(spark, root):
    return integrity.check_unique(_t(spark, root))


def check_foreign_key(spark, root):
    return integrity.check_foreign_key(_t(spark, root))


def check_restrict(spark, root):
    return integrity.check_restrict(_t(spark, root))


def integrity_audit(spark, root):
    """Violations of every rule; the rows that break a rule are written to a table named by it."""
    t = _t(spark, root)
    integrity.write_quarantine(t, work_dir(spark, "integrity_audit"))
    return integrity.integrity_audit(t)


def delete_orders(spark, root):
    t = _t(spark, root)
    cancelled = t.pos_orders.filter(F.col("status") == t.policy.cancelled_status).select("order_id")
    return changes.run_delete_orders(_state(spark, root, "delete_orders"), cancelled, "1")


def update_where(spark, root):
    default = F.lit(_t(spark, root).policy.default_discount).cast("bigint")
    store = _state(spark, root, "update_where")
    return changes.run_update_where(store, F.col("discount").isNull(), {"discount": default}, "1")


def assign_ids(spark, root):
    return changes.number_shifts(_t(spark, root))


def intake_orders(spark, root):
    """The stored orders taken in as one submitted batch, into an empty orders table."""
    t = _t(spark, root)
    store = TableStore(spark, work_dir(spark, "intake_orders"))
    return intake.intake_orders(t, t.pos_orders, store, "1").select("order_id", "outcome", "reason")


def quarantine_order_lines(spark, root):
    """The stored lines taken in as one submitted batch, into an empty table of lines."""
    t = _t(spark, root)
    store = TableStore(spark, work_dir(spark, "order_lines"))
    return intake.load_lines(t, t.orders_details, store, "1").select("order_id", "meal_id", "qty", "stored", "reason")


# ---- rules ---------------------------------------------------------------------------------
def admit_orders(spark, root):
    return rules.admission_flags(_t(spark, root))


def make_bills(spark, root):
    return rules.bill_change_feed(_t(spark, root))


def mark_billed(spark, root):
    return rules.mark_billed(_t(spark, root))


def guard_updates(spark, root):
    return rules.guard_change_feed(_t(spark, root))


def audit_blocked(spark, root):
    """The audit rows of the feed's blocked updates, appended to the audit log."""
    store = _state(spark, root, "audit_blocked")
    rows = rules.audit_change_feed(_t(spark, root)).checkpoint()
    store.stage_append("frauds", rows.drop("seq"), "1")
    store.commit("1")
    return rows


def bill_orders(spark, root, now: str = BILLING_NIGHT):
    return jobs.run_nightly_billing(_state(spark, root, "bill_orders"), now, "1")


def nightly_run(spark, root, now: str = NIGHT_AFTER_FEED):
    """The change feed and the night's billing, as one committed run."""
    return jobs.run_night(_state(spark, root, "nightly_run"), _t(spark, root).order_commands, now, "1")


def archive_orders(spark, root, cutoff: str = BILLING_NIGHT):
    return jobs.archive_orders(_state(spark, root, "archive_orders"), cutoff, "1")


def end_of_day_close(spark, root):
    out = work_dir(spark, "end_of_day")
    return jobs.end_of_day_close(_t(spark, root), out)


# ---- change feed -----------------------------------------------------------------------------
def dedupe_commands(spark, root):
    c = _t(spark, root).order_commands
    values = [x for x in c.columns if x != "seq"]
    one = c.groupBy("seq").agg(*[F.first(x).alias(x) for x in values], F.count(F.lit(1)).alias("copies"))
    return flag_out_of_order(one, "seq", "ts", "late").select("seq", *values, "copies", "late")


def replay_commands(spark, root):
    """Outcomes of the feed, with its order versions, bills and audit rows committed together."""
    store = _state(spark, root, "replay_commands")
    replay.commit_replay(store, _t(spark, root).order_commands, "1")
    return store.report("1", "command_outcomes")


def replay_final_orders(spark, root):
    return replay.replay_commands(_t(spark, root)).final_orders


def replay_new_bills(spark, root):
    return replay.replay_commands(_t(spark, root)).new_bills


def replay_audit_log(spark, root):
    return replay.replay_commands(_t(spark, root)).audit_log


def command_outcome_counts(spark, root):
    return replay.outcome_counts(replay.replay_commands(_t(spark, root)))


def order_versions(spark, root):
    """The versions are appended to a table of versions, which is then compacted to the latest of each order."""
    base = work_dir(spark, "order_versions")
    versions = replay.order_versions(_t(spark, root)).checkpoint()
    replay.append_versions(versions, f"{base}/versions", "1")
    replay.latest_versions(f"{base}/versions", spark).write.parquet(f"{base}/latest")
    return versions


def orders_as_of_cut(spark, root, before: str = FEED_CUT):
    return replay.orders_as_of_cut(_t(spark, root), before)


# ---- streams -----------------------------------------------------------------------------------
def _landing(root: str, name: str) -> str:
    """The stored table file read as a stream source (a glob that matches it)."""
    return table_path(root, name)[:-1] + "[t]"


def stream_admit_orders(spark, root):
    base = work_dir(spark, "admit_stream")
    sink = os.path.join(base, "admitted")
    streams.admit_order_stream(
        _t(spark, root), streams.table_stream(spark, _landing(root, "pos_orders"), "pos_orders"), sink,
        os.path.join(base, "checkpoint"),
    )
    return spark.read.parquet(sink)


def stream_line_validation(spark, root):
    base = work_dir(spark, "line_stream")
    good, bad = os.path.join(base, "lines"), os.path.join(base, "quarantine")
    streams.line_validation_stream(
        _t(spark, root),
        streams.table_stream(spark, _landing(root, "orders_details"), "orders_details"),
        good,
        bad,
        os.path.join(base, "checkpoint"),
    )
    stored = spark.read.parquet(good).select(
        "order_id", "meal_id", "qty", F.lit(True).alias("stored"), F.lit(None).cast("string").alias("reason")
    )
    held = spark.read.parquet(bad).select("order_id", "meal_id", "qty", F.lit(False).alias("stored"), "reason")
    return stored.unionByName(held)


def stream_daily_revenue(spark, root):
    base = work_dir(spark, "revenue_stream")
    sink = os.path.join(base, "days")
    streams.daily_revenue_stream(
        streams.table_stream(spark, _landing(root, "bills"), "bills"), sink, os.path.join(base, "checkpoint")
    )
    return streams.latest_per_key(sink, spark, ["bill_day"]).select("bill_day", "day_revenue", "bills")


def stream_waiter_revenue(spark, root):
    base = work_dir(spark, "waiter_stream")
    sink = os.path.join(base, "waiters")
    streams.waiter_revenue_stream(
        _t(spark, root),
        streams.table_stream(spark, _landing(root, "bills"), "bills"),
        sink,
        os.path.join(base, "checkpoint"),
    )
    return streams.latest_per_key(sink, spark, ["waiter"]).select("waiter", "bills", "revenue")


def stream_unpaid_orders(spark, root):
    base = work_dir(spark, "unpaid_stream")
    orders, bills = (streams.table_stream(spark, _landing(root, n), n) for n in ("pos_orders", "bills"))
    streams.unpaid_order_stream(orders, bills, os.path.join(base, "orders"), os.path.join(base, "checkpoint"))
    return streams.unpaid_orders(spark, os.path.join(base, "orders"))


def stream_commands(spark, root):
    base = work_dir(spark, "command_stream")
    store = TableStore(spark, os.path.join(base, "state"), base_root=root)
    streams.command_stream(
        store,
        streams.table_stream(spark, _landing(root, "order_commands"), "order_commands"),
        os.path.join(base, "checkpoint"),
    )
    return streams.command_outcomes(store)


def stream_order_versions(spark, root):
    base = work_dir(spark, "version_stream")
    store = TableStore(spark, os.path.join(base, "state"), base_root=root)
    feed = streams.table_stream(spark, _landing(root, "order_commands"), "order_commands")
    streams.command_stream(store, feed, os.path.join(base, "checkpoint"), versions=True)
    return streams.order_state(store)


DEDUPE_COMMANDS_SQL = """
WITH g AS (
  SELECT seq, ANY_VALUE(ts) AS ts, ANY_VALUE(actor) AS actor, ANY_VALUE(kind) AS kind,
         ANY_VALUE(order_id) AS order_id, ANY_VALUE(set_cols) AS set_cols, ANY_VALUE(waiter) AS waiter,
         ANY_VALUE(order_date) AS order_date, ANY_VALUE(discount) AS discount, ANY_VALUE(status) AS status,
         COUNT(*) AS copies
  FROM order_commands GROUP BY seq)
SELECT g.*,
       COALESCE(ts < MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), FALSE) AS late
FROM g
"""

LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS row_count FROM {n}"
    for n in [
        "positions", "employees", "time_sheet", "menu_level1", "meals", "menu_level2", "discounts",
        "pos_orders", "orders_details", "bills", "frauds", "order_commands",
    ]
)
