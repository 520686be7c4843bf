"""Business rules of the till, as set-at-a-time operators.

* ``admit_orders``: only staff holding an allowed role may open an order.
* ``make_bills``: one bill per order, priced at current prices less the order's
  discount; repeats and unknown orders are rejected with a reason.
* ``mark_billed``: an order that receives a bill is closed.
* ``guard_updates``: every update of a closed order is blocked...
* ``audit_blocked``: ...and logged with the proposed row as text.

Each operator takes whole DataFrames and returns its decisions as data, so a
batch of a million requests costs a few joins, not a million lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import order_row_text
from tillbook.model import ORDER_VALUE_COLUMNS, SUM_AMOUNT
from tillbook.operators.ordered import number_rows
from tillbook.plans.analytics import allowed_staff, current_bill_amounts
from tillbook.sources.tables import Tables


def max_key(df: DataFrame, col: str) -> int:
    """Largest value of a key column, 0 for an empty table (one small aggregate)."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def commands(t: Tables) -> DataFrame:
    """The change feed with redelivered copies removed: one row per ``seq``."""
    return t.order_commands.dropDuplicates(["seq"])


def admission(t: Tables, new_orders: DataFrame | None = None) -> DataFrame:
    """``new_orders`` with ``admitted``: the waiter holds an allowed role."""
    orders = t.pos_orders if new_orders is None else new_orders
    ok = allowed_staff(t).select(F.col("employee_id").alias("waiter")).distinct().withColumn("_ok", F.lit(True))
    judged = orders.join(ok, "waiter", "left").withColumn("admitted", F.col("_ok").isNotNull())
    return judged.select(*orders.columns, "admitted")


def admit_orders(t: Tables, new_orders: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split submitted orders into (admitted, dropped); dropping raises no error."""
    judged = admission(t, new_orders)
    cols = [c for c in judged.columns if c != "admitted"]
    return (
        judged.filter(F.col("admitted")).select(*cols),
        judged.filter(~F.col("admitted")).select(*cols),
    )


def admission_flags(t: Tables) -> DataFrame:
    return admission(t).select("order_id", "waiter", "admitted")


ADMIT_ORDERS_SQL = """
SELECT o.order_id, o.waiter,
       EXISTS (SELECT 1 FROM employees e JOIN positions p ON p.title_id = e.job_title
               WHERE e.employee_id = o.waiter AND p.title_name IN ('waiter', 'administrator')) AS admitted
FROM pos_orders o
"""


def bill_requests(t: Tables) -> DataFrame:
    """Bill commands of the change feed (kind exactly 'bill'), one per seq."""
    return commands(t).filter(F.col("kind") == "bill").select("seq", "ts", "order_id")


def make_bills(t: Tables, requests: DataFrame, first_bill_id: int | None = None) -> DataFrame:
    """Price and issue one bill per request (seq, ts, order_id).

    Outcome per request: 'unknown' for an order not in the table, 'duplicate'
    when the order already has a bill or an earlier request billed it, else
    'billed'.  A request with no order is billed with a NULL amount.  Billed
    rows are numbered in seq order after the largest existing bill id and dated
    with the request time.
    """
    # Read twice below (first request per order, and each request); keep one copy.
    requests = requests.checkpoint(eager=True)
    orders = t.pos_orders.select("order_id", "discount").withColumn("_known", F.lit(True))
    existing = t.bills.filter(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn(
        "_has_bill", F.lit(True)
    )
    firsts = (
        requests.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("seq").alias("_first_seq"))
    )
    wanted = orders.join(firsts.select("order_id"), "order_id", "left_semi")
    amounts = current_bill_amounts(t, wanted.select("order_id", "discount")).select("order_id", "amount")
    judged = (
        requests.join(orders.drop("discount"), "order_id", "left")
        .join(existing, "order_id", "left")
        .join(firsts, "order_id", "left")
        .join(amounts, "order_id", "left")
        .withColumn(
            "outcome",
            F.when(F.col("order_id").isNull(), "billed")
            .when(F.col("_known").isNull(), "unknown")
            .when(F.col("_has_bill").isNotNull() | (F.col("seq") != F.col("_first_seq")), "duplicate")
            .otherwise("billed"),
        )
    )
    return _number_bills(t, judged, first_bill_id)


def _number_bills(t: Tables, judged: DataFrame, first_bill_id: int | None) -> DataFrame:
    start = max_key(t.bills, "bill_id") if first_bill_id is None else first_bill_id
    billed = judged.filter(F.col("outcome") == "billed").select(
        "seq", "order_id", F.col("amount").cast(SUM_AMOUNT).alias("paid_amount"), F.col("ts").alias("date_paid")
    )
    numbered = number_rows(billed, ["seq"], "bill_id", start=start, unique=True)
    others = judged.filter(F.col("outcome") != "billed").select(
        "seq",
        "order_id",
        F.lit(None).cast("bigint").alias("bill_id"),
        F.lit(None).cast(SUM_AMOUNT).alias("paid_amount"),
        F.lit(None).cast("timestamp_ntz").alias("date_paid"),
        "outcome",
    )
    return numbered.withColumn("outcome", F.lit("billed")).select(
        "seq", "order_id", "bill_id", "paid_amount", "date_paid", "outcome"
    ).unionByName(others)


def bill_change_feed(t: Tables) -> DataFrame:
    """Bill requests of the change feed, priced against the tables as given."""
    return make_bills(t, bill_requests(t)).select(
        "seq", "order_id", "outcome", "bill_id", "paid_amount", "date_paid"
    )


def mark_billed(t: Tables, new_bills: DataFrame | None = None) -> DataFrame:
    """Orders closed by new bills, with the old status and whether the guard logs it.

    Closing an order already marked billed is itself an update of a closed
    order: the bill stands, and the guard writes an audit row.
    """
    bills = t.bills if new_bills is None else new_bills
    billed = t.policy.billed_status
    return (
        t.pos_orders.join(bills.select("order_id"), "order_id", "left_semi")
        .select(
            "order_id",
            F.col("status").alias("old_status"),
            F.lit(billed).alias("new_status"),
            F.coalesce(F.col("status") == billed, F.lit(False)).alias("audited"),
        )
    )


def close_billed_orders(orders: DataFrame, new_bills: DataFrame, billed_status: str) -> DataFrame:
    """The orders table with status set to billed on every order with a new bill."""
    hit = new_bills.filter(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn(
        "_hit", F.lit(True)
    )
    return (
        orders.join(hit, "order_id", "left")
        .withColumn("status", F.when(F.col("_hit"), F.lit(billed_status)).otherwise(F.col("status")))
        .select(*orders.columns)
    )


def update_requests(t: Tables) -> DataFrame:
    """Update commands of the change feed (kind exactly 'update'), one per seq."""
    return commands(t).filter(F.col("kind") == "update")


def guard_updates(t: Tables, updates: DataFrame) -> DataFrame:
    """Judge each update alone against the orders as given: blocked when the old status is billed.

    Updates of unknown orders give no row.  Only the old status counts.
    """
    o = t.pos_orders.select("order_id", F.col("status").alias("_old_status"))
    return updates.join(o, "order_id", "inner").withColumn(
        "decision",
        F.when(F.col("_old_status") == t.policy.billed_status, "blocked").otherwise("allowed"),
    )


def guard_change_feed(t: Tables) -> DataFrame:
    return guard_updates(t, update_requests(t)).select("seq", "order_id", "decision")


GUARD_UPDATES_SQL = """
SELECT c.seq, c.order_id, CASE WHEN o.status = 'billed' THEN 'blocked' ELSE 'allowed' END AS decision
FROM (SELECT DISTINCT ON (seq) * FROM order_commands WHERE kind = 'update') c
JOIN pos_orders o ON o.order_id = c.order_id
"""


def named(set_cols: Column, col: str) -> Column:
    """True when an update names ``col``; false for NULL or empty ``set_cols``."""
    return F.coalesce(F.array_contains(set_cols, col), F.lit(False))


def proposed_row(set_cols: Column, new: dict[str, Column], old: dict[str, Column]) -> dict[str, Column]:
    """The row an update proposes: named columns take the new values, NULL included."""
    return {c: F.when(named(set_cols, c), new[c]).otherwise(old[c]) for c in ORDER_VALUE_COLUMNS}


def audit_rows(blocked: DataFrame, prefix: str, first_fraud_id: int) -> DataFrame:
    """Audit rows for blocked changes carrying seq, actor, ts, order_id and the proposed row."""
    text = F.concat(
        F.lit(prefix),
        order_row_text(F.col("order_id"), F.col("p_waiter"), F.col("p_order_date"), F.col("p_discount"), F.col("p_status")),
    )
    rows = blocked.select(
        "seq", F.col("actor").alias("fraud_user"), F.col("ts").alias("date_action"), text.alias("action_text")
    )
    return number_rows(rows, ["seq"], "fraud_id", start=first_fraud_id, unique=True).select(
        "fraud_id", "seq", "fraud_user", "date_action", "action_text"
    )


def audit_blocked(t: Tables, updates: DataFrame) -> DataFrame:
    """One audit row per update the guard blocks, numbered after the last fraud id."""
    judged = guard_updates(t, updates).filter(F.col("decision") == "blocked")
    o = t.pos_orders.select("order_id", *[F.col(c).alias(f"o_{c}") for c in ORDER_VALUE_COLUMNS])
    with_row = judged.join(o, "order_id", "inner")
    prop = proposed_row(
        F.col("set_cols"),
        {c: F.col(c) for c in ORDER_VALUE_COLUMNS},
        {c: F.col(f"o_{c}") for c in ORDER_VALUE_COLUMNS},
    )
    blocked = with_row.select("seq", "actor", "ts", "order_id", *[v.alias(f"p_{c}") for c, v in prop.items()])
    return audit_rows(blocked, t.policy.audit_prefix, max_key(t.frauds, "fraud_id"))


def audit_change_feed(t: Tables) -> DataFrame:
    return audit_blocked(t, update_requests(t))


def record_field_sql(x: str) -> str:
    """SQL text of one record-literal field (the oracle form of ``order_row_text``)."""
    return (
        f"CASE WHEN {x} IS NULL THEN '' "
        f"WHEN {x} = '' OR regexp_matches({x}, '[\\s,()\"\\\\]') "
        f"THEN '\"' || regexp_replace({x}, '([\"\\\\])', '\\1\\1', 'g') || '\"' ELSE {x} END"
    )


def row_text_sql(order_id: str, waiter: str, order_date: str, discount: str, status: str) -> str:
    ts = (
        f"CASE WHEN {order_date} IS NULL THEN NULL ELSE strftime({order_date}, '%Y-%m-%d %H:%M:%S') || "
        f"CASE WHEN regexp_replace(strftime({order_date}, '%f'), '0+$', '') = '' THEN '' "
        f"ELSE '.' || regexp_replace(strftime({order_date}, '%f'), '0+$', '') END END"
    )
    parts = [
        record_field_sql(f"CAST({order_id} AS VARCHAR)"),
        record_field_sql(f"CAST({waiter} AS VARCHAR)"),
        record_field_sql(ts),
        record_field_sql(f"CAST({discount} AS VARCHAR)"),
        record_field_sql(status),
    ]
    return "'(' || " + " || ',' || ".join(f"({p})" for p in parts) + " || ')'"


ORDER_ROW_TEXT_SQL = (
    "SELECT order_id, "
    + row_text_sql("order_id", "waiter", "order_date", "discount", "status")
    + " AS row_text FROM pos_orders"
)

MAKE_BILLS_SQL = """
WITH req AS (SELECT DISTINCT ON (seq) seq, ts, order_id FROM order_commands WHERE kind = 'bill'),
amt AS (
  SELECT o.order_id,
         CAST(SUM(m.meal_cost * od.qty - m.meal_cost * od.qty * d.discount_sum) AS DECIMAL(38,6)) AS amount
  FROM pos_orders o
  LEFT JOIN discounts d ON d.discount_id = o.discount
  LEFT JOIN orders_details od ON od.order_id = o.order_id
  LEFT JOIN meals m ON m.meal_id = od.meal_id
  GROUP BY o.order_id),
j AS (
  SELECT r.*, CASE
      WHEN r.order_id IS NULL THEN 'billed'
      WHEN NOT EXISTS (SELECT 1 FROM pos_orders o WHERE o.order_id = r.order_id) THEN 'unknown'
      WHEN EXISTS (SELECT 1 FROM bills b WHERE b.order_id = r.order_id)
        OR r.seq > (SELECT MIN(r2.seq) FROM req r2 WHERE r2.order_id = r.order_id) THEN 'duplicate'
      ELSE 'billed' END AS outcome
  FROM req r)
SELECT j.seq, j.order_id, j.outcome,
       CASE WHEN outcome = 'billed' THEN (SELECT COALESCE(MAX(bill_id), 0) FROM bills)
            + ROW_NUMBER() OVER (PARTITION BY outcome = 'billed' ORDER BY j.seq) END AS bill_id,
       CASE WHEN outcome = 'billed' THEN a.amount END AS paid_amount,
       CASE WHEN outcome = 'billed' THEN j.ts END AS date_paid
FROM j LEFT JOIN amt a ON a.order_id = j.order_id
"""

MARK_BILLED_SQL = """
SELECT o.order_id, o.status AS old_status, 'billed' AS new_status, COALESCE(o.status = 'billed', FALSE) AS audited
FROM pos_orders o WHERE EXISTS (SELECT 1 FROM bills b WHERE b.order_id = o.order_id)
"""


def _proposed_sql(c: str) -> str:
    return f"CASE WHEN COALESCE(list_contains(c.set_cols, '{c}'), FALSE) THEN c.{c} ELSE o.{c} END"


AUDIT_BLOCKED_SQL = (
    """
WITH c AS (SELECT DISTINCT ON (seq) * FROM order_commands WHERE kind = 'update'),
b AS (
  SELECT c.seq, c.actor AS fraud_user, c.ts AS date_action,
         'Attempt to change closed order ' || """
    + row_text_sql("o.order_id", *[_proposed_sql(x) for x in ORDER_VALUE_COLUMNS])
    + """ AS action_text
  FROM c JOIN pos_orders o ON o.order_id = c.order_id
  WHERE o.status = 'billed')
SELECT (SELECT COALESCE(MAX(fraud_id), 0) FROM frauds) + ROW_NUMBER() OVER (ORDER BY seq) AS fraud_id,
       seq, fraud_user, date_action, action_text
FROM b
"""
)
