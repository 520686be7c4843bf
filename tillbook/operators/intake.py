"""Bulk intake of submitted orders and order lines.

Orders: staff not allowed to open orders are dropped silently and first;
rows that break a constraint are quarantined with a reason; the rest are
stored.  Lines: a line needs a dish that exists and, when it names one, an
order that exists.  ``strict`` mode rejects the whole batch when any row
would be set aside, as a single failing insert statement would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import session_context
from tillbook.model import FOREIGN_KEYS, NOT_NULL_COLUMNS, PRIMARY_KEYS, UNIQUE_COLUMNS
from tillbook.operators.changes import apply_defaults, blocked_audit_rows, order_defaults
from tillbook.operators.ordered import number_rows
from tillbook.operators.rules import admission, close_billed_orders, mark_billed, max_key
from tillbook.sources.store import TableStore
from tillbook.sources.tables import Tables


class BatchRejected(Exception):
    """A strict-mode batch held rows that break a constraint."""


def judge_orders(t: Tables, batch: DataFrame) -> DataFrame:
    """Each submitted order with ``outcome`` (dropped/quarantined/stored) and ``reason``."""
    judged = admission(t, batch)
    d = t.discounts.select(F.col("discount_id").alias("discount")).distinct().withColumn("_disc_ok", F.lit(True))
    judged = judged.join(d, "discount", "left")
    bad_discount = F.col("discount").isNotNull() & F.col("_disc_ok").isNull()
    outcome = F.when(~F.col("admitted"), "dropped").when(bad_discount, "quarantined").otherwise("stored")
    reason = F.when(~F.col("admitted"), "role").when(bad_discount, "discount")
    return judged.withColumn("outcome", outcome).withColumn("reason", reason).drop("_disc_ok", "admitted")


def intake_report(t: Tables) -> DataFrame:
    """Outcome of taking the stored orders as one submitted batch."""
    return judge_orders(t, t.pos_orders).select("order_id", "outcome", "reason")


INTAKE_ORDERS_SQL = """
WITH j AS (
  SELECT o.order_id,
         EXISTS (SELECT 1 FROM employees e JOIN positions p ON p.title_id = e.job_title
                 WHERE e.employee_id = o.waiter AND p.title_name IN ('waiter', 'administrator')) AS ok,
         o.discount IS NOT NULL AND NOT EXISTS (SELECT 1 FROM discounts d WHERE d.discount_id = o.discount) AS bad
  FROM pos_orders o)
SELECT order_id,
       CASE WHEN NOT ok THEN 'dropped' WHEN bad THEN 'quarantined' ELSE 'stored' END AS outcome,
       CASE WHEN NOT ok THEN 'role' WHEN bad THEN 'discount' END AS reason
FROM j
"""


def intake_orders(t: Tables, batch: DataFrame, store: TableStore, run_id: str, strict: bool = False) -> DataFrame:
    """Store admitted, valid orders; quarantine the invalid ones; return the judged batch.

    Dropped rows are returned, not stored.  Stored rows keep their values.
    """
    judged = judge_orders(t, batch).checkpoint(eager=True)
    if strict and judged.filter(F.col("outcome") == "quarantined").limit(1).count() > 0:
        raise BatchRejected("batch holds orders that break a constraint")
    cols = t.pos_orders.columns
    store.stage_append("pos_orders", judged.filter(F.col("outcome") == "stored").select(*cols), run_id)
    store.stage_extra("pos_orders_quarantine", judged.filter(F.col("outcome") == "quarantined").select(*cols, "reason"), run_id)
    store.commit(run_id, t)
    return judged


def judge_lines(t: Tables, lines: DataFrame) -> DataFrame:
    """Each submitted line with ``stored`` and ``reason``."""
    meals = t.meals.select("meal_id").distinct().withColumn("_meal_ok", F.lit(True))
    orders = t.pos_orders.select("order_id").distinct().withColumn("_order_ok", F.lit(True))
    j = lines.join(meals, "meal_id", "left").join(orders, "order_id", "left")
    reason = (
        F.when(F.col("meal_id").isNull(), "no_meal")
        .when(F.col("_meal_ok").isNull(), "unknown_meal")
        .when(F.col("order_id").isNotNull() & F.col("_order_ok").isNull(), "unknown_order")
    )
    return j.withColumn("reason", reason).withColumn("stored", F.col("reason").isNull()).drop("_meal_ok", "_order_ok")


def line_quarantine_report(t: Tables) -> DataFrame:
    """Outcome of taking the stored order lines as one submitted batch."""
    return judge_lines(t, t.orders_details).select("order_id", "meal_id", "qty", "stored", "reason")


QUARANTINE_ORDER_LINES_SQL = """
WITH j AS (
  SELECT od.*, CASE
      WHEN od.meal_id IS NULL THEN 'no_meal'
      WHEN NOT EXISTS (SELECT 1 FROM meals m WHERE m.meal_id = od.meal_id) THEN 'unknown_meal'
      WHEN od.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pos_orders o WHERE o.order_id = od.order_id)
        THEN 'unknown_order' END AS reason
  FROM orders_details od)
SELECT order_id, meal_id, qty, reason IS NULL AS stored, reason FROM j
"""


def load_lines(t: Tables, lines: DataFrame, store: TableStore, run_id: str, strict: bool = False) -> DataFrame:
    """Append good lines; write the others with their reason to a quarantine table."""
    judged = judge_lines(t, lines).checkpoint(eager=True)
    if strict and judged.filter(~F.col("stored")).limit(1).count() > 0:
        raise BatchRejected("batch holds lines that break a constraint")
    cols = t.orders_details.columns
    store.stage_append("orders_details", judged.filter("stored").select(*cols), run_id)
    store.stage_extra("orders_details_quarantine", judged.filter(~F.col("stored")).select(*cols, "reason"), run_id)
    store.commit(run_id, t)
    return judged


def table_defaults(name: str, policy, now) -> dict:
    """Declared column defaults per table (used for omitted columns)."""
    stamp = session_context(now)["now"]
    return {
        "pos_orders": order_defaults(policy, now),
        "orders_details": {"qty": F.lit(1)},
        "bills": {"paid_amount": F.lit(0), "date_paid": stamp},
        "frauds": {"date_action": stamp},
    }.get(name, {})


def violations(t: Tables, name: str, rows: DataFrame) -> DataFrame:
    """``rows`` of table ``name`` with ``reason``: the first declared rule each breaks, else NULL.

    NOT NULL, foreign keys (NULL references are valid), and uniqueness both
    within the batch and against the stored table.
    """
    reason = F.lit(None).cast("string")
    checks = []
    key = PRIMARY_KEYS.get(name)
    not_null = ([key] if key else []) + [c for tb, c in NOT_NULL_COLUMNS if tb == name]
    for c in not_null:
        checks.append((F.col(c).isNull(), f"not_null:{c}"))
    out = rows
    for i, fk in enumerate(k for k in FOREIGN_KEYS if k.table == name):
        flag = f"_fk{i}"
        parents = t[fk.parent].select(F.col(fk.parent_key).alias(fk.column)).distinct().withColumn(flag, F.lit(True))
        out = out.join(parents, fk.column, "left")
        checks.append((F.col(fk.column).isNotNull() & F.col(flag).isNull(), f"foreign_key:{fk.column}"))
    unique = ([key] if key else []) + [c for tb, c in UNIQUE_COLUMNS if tb == name]
    for i, c in enumerate(unique):
        flag = f"_u{i}"
        batch = rows.filter(F.col(c).isNotNull()).groupBy(c).count().filter("count > 1").select(c)
        taken = t[name].select(c).filter(F.col(c).isNotNull()).unionByName(batch).distinct().withColumn(flag, F.lit(True))
        out = out.join(taken, c, "left")
        checks.append((F.col(flag).isNotNull(), f"unique:{c}"))
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return out.withColumn("reason", reason).select(*rows.columns, "reason")


def append_rows(
    store: TableStore,
    name: str,
    rows: DataFrame,
    run_id: str,
    mode: str = "quarantine",
    order_by: list | None = None,
    actor: str | None = None,
    now=None,
) -> tuple[DataFrame, DataFrame]:
    """Bulk insert into table ``name`` as one committed run; returns (stored, set aside).

    Omitted columns take their declared defaults (an explicit NULL stays
    NULL); a missing serial key is numbered after the stored maximum in
    ``order_by`` order; orders from staff not allowed to open them are dropped
    silently; rows breaking a declared rule are set aside with the rule
    (``quarantine``) or fail the whole batch (``strict``).  Stored bills close
    their orders, and closing an order already billed writes an audit row.
    """
    done = store.report(run_id, f"{name}_stored")
    if done is not None:
        return done, store.report(run_id, f"{name}_quarantine")
    t = store.tables()
    filled = apply_defaults(rows, table_defaults(name, t.policy, now), name)
    key = PRIMARY_KEYS.get(name)
    if key and key not in rows.columns:
        keyed = filled.drop(key)
        filled = number_rows(keyed, order_by or keyed.columns, key, start=max_key(t[name], key))
        filled = filled.select(*t[name].columns)
    if name == "pos_orders":
        filled = admission(t, filled).filter("admitted").drop("admitted")
    judged = violations(t, name, filled).checkpoint(eager=True)
    bad = judged.filter(F.col("reason").isNotNull())
    if mode == "strict" and bad.limit(1).count() > 0:
        raise BatchRejected(f"batch for {name} holds rows that break a constraint")
    good = judged.filter(F.col("reason").isNull()).drop("reason")
    store.stage_append(name, good, run_id)
    store.stage_extra(f"{name}_stored", good, run_id)
    store.stage_extra(f"{name}_quarantine", bad, run_id)
    if name == "bills":
        closing = mark_billed(t, good)
        store.stage_versions(
            "pos_orders",
            close_billed_orders(t.pos_orders.join(good.select("order_id"), "order_id", "left_semi"), good, t.policy.billed_status),
            run_id,
        )
        audited = closing.filter("audited").select("order_id").join(t.pos_orders, "order_id")
        blocked = audited.select(
            F.col("order_id").alias("seq"),
            session_context(actor=actor)["actor"].alias("actor"),
            session_context(now)["now"].alias("ts"),
            "order_id",
            *[F.col(c).alias(f"p_{c}") for c in ("waiter", "order_date", "discount")],
            F.lit(t.policy.billed_status).alias("p_status"),
        )
        store.stage_append("frauds", blocked_audit_rows(t, blocked), run_id)
    store.commit(run_id, t)
    return good, bad


def append_orders(
    store: TableStore, orders: DataFrame, lines: DataFrame, run_id: str, key: str = "source_id", now=None, strict: bool = False
) -> DataFrame:
    """Append a batch of new orders with their lines as one committed run.

    ``key`` numbers the orders within the batch and tells which order each line belongs to.
    Every order gets the next order id in ``key`` order, stored or not, and omitted columns take
    their defaults.  Orders are judged as by ``judge_orders``; a line is stored if its order is and its dish
    exists.  Quarantined orders and all lines set aside are written with their reason.  ``strict``
    stores nothing and fails if there would be any.

    Returns one row per order: ``key``, ``order_id``, ``outcome``, the stored ``order_date``, ``discount`` and
    ``status`` (NULL if the order isn't stored), ``lines_stored`` and ``lines_set_aside``.  Repeating a
    committed run returns its report.
    """
    done = store.report(run_id, "appended_orders")
    if done is not None:
        return done
    t = store.tables()
    filled = apply_defaults(orders, order_defaults(t.policy, now), "pos_orders").drop("order_id")
    numbered = number_rows(filled, [key], "order_id", start=max_key(t.pos_orders, "order_id"), unique=True)
    judged = judge_orders(t, numbered).checkpoint(eager=True)

    dishes = t.meals.select("meal_id", F.lit(True).alias("_dish")).distinct()
    given = apply_defaults(lines, table_defaults("orders_details", t.policy, now), "orders_details").drop("order_id")
    reason = (
        F.when(F.col("outcome").isNull(), "unknown_order")
        .when(F.col("outcome") != "stored", F.concat(F.lit("order_"), F.col("outcome")))
        .when(F.col("meal_id").isNull(), "no_meal")
        .when(F.col("_dish").isNull(), "unknown_meal")
    )
    placed = given.join(judged.select(key, "order_id", "outcome"), key, "left").join(dishes, "meal_id", "left")
    placed = placed.select(key, *t.orders_details.columns, reason.alias("reason")).checkpoint(eager=True)

    held, aside = judged.filter(F.col("outcome") == "quarantined"), placed.filter(F.col("reason").isNotNull())
    if strict and not (held.isEmpty() and aside.isEmpty()):
        raise BatchRejected("the batch holds orders or lines that break a constraint")
    counts = placed.groupBy(key).agg(F.count_if(F.col("reason").isNull()).alias("_stored"), F.count("reason").alias("_aside"))
    stored = F.col("outcome") == "stored"
    report = judged.join(counts, key, "left").select(
        key, "order_id", "outcome", *[F.when(stored, F.col(c)).alias(c) for c in ("order_date", "discount", "status")],
        F.coalesce("_stored", F.lit(0)).alias("lines_stored"), F.coalesce("_aside", F.lit(0)).alias("lines_set_aside"),
    )
    store.stage_append("pos_orders", judged.filter(stored), run_id)
    store.stage_append("orders_details", placed.filter(F.col("reason").isNull()), run_id)
    store.stage_extra("pos_orders_quarantine", held.select(key, *t.pos_orders.columns, "reason"), run_id)
    store.stage_extra("orders_details_quarantine", aside, run_id)
    store.stage_extra("appended_orders", report, run_id)
    store.commit(run_id, t)
    return store.report(run_id, "appended_orders")
