"""Changes to stored orders: defaults, ids, guarded updates, deletes and key changes.

Nothing is changed in place.  Each operator returns the new versions of the
tables it touches plus a report of what it did; ``tillbook.sources.store``
writes them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import session_context
from tillbook.model import ORDER_VALUE_COLUMNS, SCHEMAS, Policy
from tillbook.operators.ordered import number_rows
from tillbook.operators.rules import audit_rows, max_key
from tillbook.sources.tables import Tables


def order_defaults(policy: Policy, now: dt.datetime | str | None) -> dict[str, Column]:
    """The declared defaults of the orders table; ``waiter`` has none."""
    return {
        "order_date": session_context(now)["now"],
        "discount": F.lit(policy.default_discount).cast("bigint"),
        "status": F.lit(policy.open_status),
    }


def apply_defaults(
    rows: DataFrame,
    defaults: Mapping[str, Column],
    table: str,
    given: str | None = None,
) -> DataFrame:
    """Fill declared defaults for omitted columns, keeping explicit NULLs.

    A column absent from ``rows`` is omitted on every row.  With ``given``, an
    array column naming the columns each row supplies, omission is per row.
    Columns without a default stay NULL when omitted.
    """
    out = []
    for f in SCHEMAS[table].fields:
        c = f.name
        if c in rows.columns:
            value = F.col(c)
            if given is not None:
                supplied = F.coalesce(F.array_contains(F.col(given), c), F.lit(False))
                fill = defaults.get(c, F.lit(None))
                value = F.when(supplied, value).otherwise(fill)
        else:
            value = defaults.get(c, F.lit(None))
        out.append(value.cast(f.dataType).alias(c))
    keep = [c for c in rows.columns if c not in SCHEMAS[table].fieldNames() and c != given]
    return rows.select(*keep, *out)


def assign_ids(df: DataFrame, order_by: list, id_col: str, start: int = 0) -> DataFrame:
    """Number rows for storage under a serial key, in a stated order, without gaps."""
    return number_rows(df, order_by, id_col, start=start)


def number_shifts(t: Tables) -> DataFrame:
    """Shift ids for the time sheet, in order of start, employee and finish (NULLs last)."""
    return assign_ids(t.time_sheet, ["time_start", "employee_id", "time_finish"], "shift_id").select(
        "shift_id", "employee_id", "time_start", "time_finish"
    )


ASSIGN_IDS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY time_start NULLS LAST, employee_id NULLS LAST, time_finish NULLS LAST)
         AS shift_id, employee_id, time_start, time_finish
FROM time_sheet
"""


def update_where(
    t: Tables,
    condition: Column,
    assignments: Mapping[str, Column],
    actor: str | None = None,
    now: dt.datetime | str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Set ``assignments`` on orders matching ``condition``, through the billed-order guard.

    Returns (report, new orders, blocked proposals); ``blocked_audit_rows``
    turns the proposals into numbered audit rows.  The report has one row per order
    with ``blocked`` true where a matching order was already billed; a blocked
    order keeps its values and yields one audit row.  No match is no error.
    """
    billed = t.policy.billed_status
    orders = t.pos_orders
    hit = F.coalesce(condition, F.lit(False))
    closed = F.coalesce(F.col("status") == billed, F.lit(False))
    judged = orders.withColumn("_match", hit).withColumn("_blocked", F.col("_match") & closed)
    apply = F.col("_match") & ~F.col("_blocked")
    new_cols = {c: F.when(apply, v).otherwise(F.col(c)) for c, v in assignments.items()}
    updated = judged.select(
        *[new_cols.get(c, F.col(c)).cast(orders.schema[c].dataType).alias(c) for c in orders.columns],
        "_blocked",
        *[v.alias(f"_new_{c}") for c, v in assignments.items()],
    )
    report = updated.select("order_id", *[c for c in orders.columns if c in assignments], F.col("_blocked").alias("blocked"))
    proposed = {c: F.col(f"_new_{c}") if c in assignments else F.col(c) for c in ORDER_VALUE_COLUMNS}
    blocked = updated.filter("_blocked").select(
        F.col("order_id").alias("seq"),
        session_context(actor=actor)["actor"].alias("actor"),
        session_context(now)["now"].alias("ts"),
        "order_id",
        *[proposed[c].alias(f"p_{c}") for c in ORDER_VALUE_COLUMNS],
    )
    return report, updated.select(*orders.columns), blocked


def blocked_audit_rows(t: Tables, blocked: DataFrame) -> DataFrame:
    """Number the audit rows of blocked changes after the last fraud id."""
    return audit_rows(blocked, t.policy.audit_prefix, max_key(t.frauds, "fraud_id")).drop("seq")


def default_discount_update(t: Tables, actor: str | None = None, now=None):
    """Set the default discount on every order without one; billed orders are protected."""
    cond = F.col("discount").isNull()
    assign = {"discount": F.lit(t.policy.default_discount).cast("bigint")}
    return update_where(t, cond, assign, actor=actor, now=now)


def default_missing_discounts(t: Tables) -> DataFrame:
    """Report of setting the default discount on orders without one."""
    report, _, _ = default_discount_update(t)
    return report


UPDATE_WHERE_SQL = """
SELECT order_id,
       CASE WHEN discount IS NULL AND status IS DISTINCT FROM 'billed' THEN 1 ELSE discount END AS discount,
       (discount IS NULL AND status = 'billed') IS TRUE AS blocked
FROM pos_orders
"""


def delete_orders(t: Tables, order_ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete orders and cascade to their lines; an order with a bill is refused.

    Returns (report, new orders, new lines).  The report has one row per
    requested id that is an order: ``deleted`` and ``lines_removed``.
    """
    requested = order_ids.select("order_id").distinct()
    billed = t.bills.filter(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn(
        "_has_bill", F.lit(True)
    )
    line_counts = (
        t.orders_details.join(requested, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    report = (
        t.pos_orders.select("order_id")
        .join(requested, "order_id", "left_semi")
        .join(billed, "order_id", "left")
        .join(line_counts, "order_id", "left")
        .select(
            "order_id",
            F.col("_has_bill").isNull().alias("deleted"),
            F.when(F.col("_has_bill").isNull(), F.coalesce(F.col("_lines"), F.lit(0)))
            .otherwise(F.lit(0))
            .cast("bigint")
            .alias("lines_removed"),
        )
    )
    gone = report.filter("deleted").select("order_id")
    new_orders = t.pos_orders.join(gone, "order_id", "left_anti")
    new_lines = t.orders_details.join(gone, "order_id", "left_anti")
    return report, new_orders, new_lines


def purge_cancelled_orders(t: Tables) -> DataFrame:
    """Report of deleting every cancelled order with its lines (billed ones refused)."""
    ids = t.pos_orders.filter(F.col("status") == t.policy.cancelled_status).select("order_id")
    report, _, _ = delete_orders(t, ids)
    return report


DELETE_ORDERS_SQL = """
SELECT o.order_id,
       NOT EXISTS (SELECT 1 FROM bills b WHERE b.order_id = o.order_id) AS deleted,
       CASE WHEN EXISTS (SELECT 1 FROM bills b WHERE b.order_id = o.order_id) THEN 0
            ELSE (SELECT COUNT(*) FROM orders_details od WHERE od.order_id = o.order_id) END AS lines_removed
FROM pos_orders o WHERE o.status = 'cancelled'
"""


def rekey_orders(
    t: Tables,
    id_map: DataFrame,
    actor: str | None = None,
    now: dt.datetime | str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Change order ids and carry the change to their lines.

    ``id_map`` holds (order_id, new_id).  A billed order is blocked by the
    guard (checked first) and audited with the proposed row under its new id;
    an order a bill points at is restricted; a new id that is already an
    order id, or is asked for twice, is a conflict; the rest move with their
    lines.
    Returns (report, new orders, new lines, blocked proposals).
    """
    billed_status = t.policy.billed_status
    billed = t.bills.filter(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn(
        "_has_bill", F.lit(True)
    )
    mapped = t.pos_orders.join(id_map.select("order_id", "new_id"), "order_id", "inner").join(
        billed, "order_id", "left"
    )
    taken = (
        t.pos_orders.select(F.col("order_id").alias("new_id"))
        .unionByName(id_map.groupBy("new_id").count().filter("count > 1").select("new_id"))
        .distinct()
        .withColumn("_taken", F.lit(True))
    )
    mapped = mapped.join(taken, "new_id", "left")
    outcome = (
        F.when(F.coalesce(F.col("status") == billed_status, F.lit(False)), "blocked")
        .when(F.col("_has_bill").isNotNull(), "restricted")
        .when(F.col("_taken").isNotNull(), "conflict")
        .otherwise("moved")
    )
    judged = mapped.withColumn("outcome", outcome)
    line_counts = (
        t.orders_details.join(judged.filter(F.col("outcome") == "moved").select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    report = judged.join(line_counts, "order_id", "left").select(
        "order_id",
        "new_id",
        "outcome",
        F.when(F.col("outcome") == "moved", F.coalesce(F.col("_lines"), F.lit(0))).otherwise(0).cast("bigint").alias(
            "lines_moved"
        ),
    )
    moves = report.filter(F.col("outcome") == "moved").select("order_id", "new_id")
    new_orders = (
        t.pos_orders.join(moves, "order_id", "left")
        .withColumn("order_id", F.coalesce(F.col("new_id"), F.col("order_id")))
        .select(*t.pos_orders.columns)
    )
    new_lines = (
        t.orders_details.join(moves, "order_id", "left")
        .withColumn("order_id", F.coalesce(F.col("new_id"), F.col("order_id")))
        .select(*t.orders_details.columns)
    )
    blocked = judged.filter(F.col("outcome") == "blocked").select(
        F.col("order_id").alias("seq"),
        session_context(actor=actor)["actor"].alias("actor"),
        session_context(now)["now"].alias("ts"),
        F.col("new_id").alias("order_id"),
        *[F.col(c).alias(f"p_{c}") for c in ORDER_VALUE_COLUMNS],
    )
    return report, new_orders, new_lines, blocked


def run_delete_orders(store, order_ids: DataFrame, run_id: str) -> DataFrame:
    """Delete orders with their lines in one committed run; returns the report."""
    done = store.report(run_id)
    if done is not None:
        return done
    t = store.tables()
    report, orders, lines = delete_orders(t, order_ids)
    report = report.checkpoint(eager=True)
    store.stage_snapshot("pos_orders", orders, run_id)
    store.stage_snapshot("orders_details", lines, run_id)
    store.stage_extra("report", report, run_id)
    store.commit(run_id, t)
    return report


def run_rekey_orders(store, id_map: DataFrame, run_id: str, actor: str | None = None, now=None) -> DataFrame:
    """Move orders and their lines to new ids and log blocked moves, in one committed run."""
    done = store.report(run_id)
    if done is not None:
        return done
    t = store.tables()
    report, orders, lines, blocked = rekey_orders(t, id_map, actor=actor, now=now)
    report = report.checkpoint(eager=True)
    store.stage_snapshot("pos_orders", orders, run_id)
    store.stage_snapshot("orders_details", lines, run_id)
    store.stage_append("frauds", blocked_audit_rows(t, blocked), run_id)
    store.stage_extra("report", report, run_id)
    store.commit(run_id, t)
    return report


def run_update_where(store, condition: Column, assignments: Mapping[str, Column], run_id: str,
                     actor: str | None = None, now=None) -> DataFrame:
    """Apply a guarded update as new order versions plus audit rows, in one committed run."""
    done = store.report(run_id)
    if done is not None:
        return done
    t = store.tables()
    report, orders, blocked = update_where(t, condition, assignments, actor=actor, now=now)
    report = report.checkpoint(eager=True)
    open_match = F.coalesce(condition, F.lit(False)) & ~F.coalesce(F.col("status") == t.policy.billed_status, F.lit(False))
    changed = orders.join(t.pos_orders.filter(open_match).select("order_id"), "order_id", "left_semi")
    store.stage_versions("pos_orders", changed, run_id)
    store.stage_append("frauds", blocked_audit_rows(t, blocked), run_id)
    store.stage_extra("report", report, run_id)
    store.commit(run_id, t)
    return report
