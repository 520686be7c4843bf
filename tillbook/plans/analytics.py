"""Operational reports over orders, bills, staff and the menu.

All are joins and grouped aggregates.  Aggregations run partial-then-final, so
a hot key (the house bread on a tenth of all lines, one waiter with a large
share of the orders) is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import full_name, order_row_text as row_text, parse_order_row
from tillbook.model import ORDER_VALUE_COLUMNS, SUM_AMOUNT
from tillbook.plans.pricing import bill_amount, order_gross, order_sums, price_lines, rated_orders
from tillbook.plans.reports import close_orders_rows, employee_sheet
from tillbook.sources.tables import Tables


def order_totals(t: Tables) -> DataFrame:
    """Gross, discount and net of every priced order, whatever its status."""
    return order_sums(t, rated_orders(t).select("order_id", "rate"))


def waiter_daily_takings(t: Tables) -> DataFrame:
    """Billed takings per waiter and day of billing; every bill counts."""
    b = t.bills.filter(F.col("date_paid").isNotNull()).select(
        "order_id", F.to_date("date_paid").alias("bill_day"), "paid_amount"
    )
    return (
        b.join(t.pos_orders.select("order_id", "waiter"), "order_id", "inner")
        .groupBy("waiter", "bill_day")
        .agg(F.count(F.lit(1)).alias("bills"), F.sum("paid_amount").cast(SUM_AMOUNT).alias("revenue"))
    )


WAITER_DAILY_TAKINGS_SQL = """
SELECT o.waiter, CAST(b.date_paid AS DATE) AS bill_day, COUNT(*) AS bills,
       CAST(SUM(b.paid_amount) AS DECIMAL(38,6)) AS revenue
FROM bills b JOIN pos_orders o ON o.order_id = b.order_id
WHERE b.date_paid IS NOT NULL
GROUP BY 1, 2
"""


def dish_popularity(t: Tables) -> DataFrame:
    """Lines, distinct orders and total quantity per dish."""
    lines = t.orders_details.join(t.pos_orders.select("order_id"), "order_id", "left_semi")
    per_dish = lines.groupBy("meal_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.sum(F.col("qty").cast("bigint")).alias("total_qty"),
    )
    return per_dish.join(t.meals.select("meal_id", "meal_name"), "meal_id", "inner").select(
        "meal_id", "meal_name", "lines", "orders", "total_qty"
    )


DISH_POPULARITY_SQL = """
SELECT m.meal_id, m.meal_name, COUNT(*) AS lines, COUNT(DISTINCT od.order_id) AS orders,
       CAST(SUM(od.qty) AS BIGINT) AS total_qty
FROM orders_details od
JOIN pos_orders o ON o.order_id = od.order_id
JOIN meals m ON m.meal_id = od.meal_id
GROUP BY m.meal_id, m.meal_name
"""


def _bills_per_order(t: Tables) -> DataFrame:
    return (
        t.bills.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_bills"), F.sum("paid_amount").alias("paid"))
    )


def discount_usage(t: Tables) -> DataFrame:
    """Orders, billed orders and billed revenue per discount tier recorded on the orders."""
    o = t.pos_orders.select("order_id", "discount").join(_bills_per_order(t), "order_id", "left")
    return o.groupBy("discount").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("n_bills").alias("billed_orders"),
        F.sum("paid").cast(SUM_AMOUNT).alias("revenue"),
    )


DISCOUNT_USAGE_SQL = """
SELECT o.discount, COUNT(*) AS orders, COUNT(b.order_id) AS billed_orders,
       CAST(SUM(b.paid) AS DECIMAL(38,6)) AS revenue
FROM pos_orders o
LEFT JOIN (SELECT order_id, SUM(paid_amount) AS paid FROM bills GROUP BY order_id) b
  ON b.order_id = o.order_id
GROUP BY o.discount
"""


def bill_lines(t: Tables) -> DataFrame:
    """Every line of every billed order with its current price and net cost, per bill."""
    bills = t.bills.filter(F.col("order_id").isNotNull()).select("bill_id", "order_id")
    orders = rated_orders(t).select("order_id", "rate")
    priced = price_lines(t, orders, meal_columns=("meal_name",)).select(
        "order_id", "meal_name", F.col("meal_cost").alias("price"), "qty", "net"
    )
    return bills.join(priced, "order_id", "inner").select("bill_id", "order_id", "meal_name", "price", "qty", "net")


BILL_LINES_SQL = """
SELECT b.bill_id, b.order_id, m.meal_name, m.meal_cost AS price, od.qty,
       CAST(m.meal_cost * od.qty - m.meal_cost * od.qty * d.discount_sum AS DECIMAL(38,6)) AS net
FROM bills b
JOIN pos_orders o ON o.order_id = b.order_id
JOIN orders_details od ON od.order_id = o.order_id
JOIN meals m ON m.meal_id = od.meal_id
JOIN discounts d ON d.discount_id = o.discount
"""


def open_orders_by_waiter(t: Tables) -> DataFrame:
    """Number and current net value of open orders per waiter."""
    opened = t.pos_orders.filter(F.col("status") == t.policy.open_status).select("order_id", "waiter", "discount")
    net = order_sums(t, rated_orders(t, opened).select("order_id", "rate")).select("order_id", "net")
    opened = opened.drop("discount")
    return (
        opened.join(net, "order_id", "left")
        .groupBy("waiter")
        .agg(F.count(F.lit(1)).alias("open_orders"), F.sum("net").cast(SUM_AMOUNT).alias("open_value"))
    )


def allowed_staff(t: Tables) -> DataFrame:
    """Employees whose position title is exactly one of the roles allowed to open orders."""
    p = t.positions.filter(F.col("title_name").isin(list(t.policy.allowed_roles))).select(
        F.col("title_id").alias("job_title"), F.col("title_name").alias("title")
    )
    return t.employees.join(p, "job_title", "inner")


def staff_admission_roster(t: Tables) -> DataFrame:
    """The staff allowed to open orders, with names and titles."""
    return allowed_staff(t).select(
        "employee_id",
        full_name(F.col("secondname"), F.col("firstname"), F.col("middlename")).alias("full_name"),
        "title",
    )


STAFF_ADMISSION_ROSTER_SQL = """
SELECT e.employee_id, e.secondname || ' ' || e.firstname || ' ' || e.middlename AS full_name,
       p.title_name AS title
FROM employees e JOIN positions p ON p.title_id = e.job_title
WHERE p.title_name IN ('waiter', 'administrator')
"""


def current_bill_amounts(t: Tables, orders: DataFrame) -> DataFrame:
    """The bill each order of ``orders`` (order_id, discount) would get now.

    NULL when its discount is NULL or unknown or no line has a non-NULL amount.
    Only the lines of these orders are priced.
    """
    gross = order_gross(t, orders.select("order_id"))
    d = t.discounts.select(F.col("discount_id").alias("discount"), F.col("discount_sum").alias("rate"))
    return (
        orders.join(gross, "order_id", "left")
        .join(d, "discount", "left")
        .withColumn("amount", bill_amount(F.col("gross"), F.col("rate")))
    )


BILL_AMOUNTS_SQL = """
SELECT o.order_id,
       CAST(SUM(m.meal_cost * od.qty - m.meal_cost * od.qty * d.discount_sum) AS DECIMAL(38,6)) AS amount
FROM pos_orders o
LEFT JOIN discounts d ON d.discount_id = o.discount
LEFT JOIN orders_details od ON od.order_id = o.order_id
LEFT JOIN meals m ON m.meal_id = od.meal_id
GROUP BY o.order_id
"""


def bill_drift(t: Tables) -> DataFrame:
    """Bills whose charged amount differs from what the order costs at today's prices."""
    bills = t.bills.select("bill_id", "order_id", "paid_amount")
    orders = t.pos_orders.select("order_id", "discount").join(bills.select("order_id"), "order_id", "left_semi")
    current = current_bill_amounts(t, orders).select("order_id", F.col("amount").alias("current_amount"))
    return (
        bills.join(current, "order_id", "inner")
        .filter(~F.col("paid_amount").eqNullSafe(F.col("current_amount")))
        .select(
            "bill_id",
            "order_id",
            F.col("paid_amount").cast(SUM_AMOUNT).alias("paid_amount"),
            "current_amount",
            (F.col("paid_amount") - F.col("current_amount")).cast(SUM_AMOUNT).alias("difference"),
        )
    )


BILL_DRIFT_SQL = (
    "WITH cur AS (" + BILL_AMOUNTS_SQL + """)
SELECT b.bill_id, b.order_id, CAST(b.paid_amount AS DECIMAL(38,6)) AS paid_amount,
       c.amount AS current_amount, CAST(b.paid_amount - c.amount AS DECIMAL(38,6)) AS difference
FROM bills b JOIN cur c ON c.order_id = b.order_id
WHERE b.paid_amount IS DISTINCT FROM c.amount
"""
)


def unbilled_closed_orders(t: Tables) -> DataFrame:
    """Orders marked billed for which no bill exists."""
    return (
        t.pos_orders.filter(F.col("status") == t.policy.billed_status)
        .join(t.bills.select("order_id"), "order_id", "left_anti")
        .select("order_id", "waiter", "order_date")
    )


UNBILLED_CLOSED_ORDERS_SQL = """
SELECT order_id, waiter, order_date FROM pos_orders o
WHERE status = 'billed' AND NOT EXISTS (SELECT 1 FROM bills b WHERE b.order_id = o.order_id)
"""


def bills_on_unclosed_orders(t: Tables) -> DataFrame:
    """Bills whose order is not marked billed, such as after a lost status change."""
    o = t.pos_orders.select("order_id", "status").filter(
        ~F.coalesce(F.col("status") == t.policy.billed_status, F.lit(False))
    )
    return t.bills.select("bill_id", "order_id").join(o, "order_id", "inner").select("bill_id", "order_id", "status")


BILLS_ON_UNCLOSED_ORDERS_SQL = """
SELECT b.bill_id, b.order_id, o.status FROM bills b JOIN pos_orders o ON o.order_id = b.order_id
WHERE o.status IS DISTINCT FROM 'billed'
"""


def meals_off_menu(t: Tables) -> DataFrame:
    """Dishes on no existing menu, which the menu report leaves out."""
    placed = t.menu_level2.join(
        t.menu_level1.select(F.col("menu_l1_id").alias("menu_l1")), "menu_l1", "left_semi"
    ).select(F.col("meal").alias("meal_id"))
    return t.meals.join(placed, "meal_id", "left_anti").select("meal_id", "meal_name", "meal_cost")


MEALS_OFF_MENU_SQL = """
SELECT m.meal_id, m.meal_name, m.meal_cost FROM meals m
WHERE NOT EXISTS (SELECT 1 FROM menu_level2 l2 JOIN menu_level1 l1 ON l1.menu_l1_id = l2.menu_l1
                  WHERE l2.meal = m.meal_id)
"""


def orders_hidden_from_reports(t: Tables) -> DataFrame:
    """Open or billed orders that the order reports leave out, with the reasons."""
    p = t.policy
    orders = t.pos_orders.filter(F.col("status").isin(p.open_status, p.billed_status)).select(
        "order_id", "status", "waiter", "discount"
    )
    with_lines = (
        t.orders_details.join(t.meals.select("meal_id"), "meal_id", "left_semi")
        .select("order_id")
        .distinct()
        .withColumn("_has_lines", F.lit(True))
    )
    d = t.discounts.select(F.col("discount_id").alias("discount")).withColumn("_has_discount", F.lit(True))
    staff = employee_sheet(t).select(F.col("employee_id").alias("waiter")).withColumn("_has_staff", F.lit(True))
    flagged = (
        orders.join(with_lines, "order_id", "left")
        .join(d, "discount", "left")
        .join(staff, "waiter", "left")
        .select(
            "order_id",
            "status",
            F.col("_has_lines").isNull().alias("no_lines"),
            F.col("_has_discount").isNull().alias("no_discount"),
            F.col("_has_staff").isNull().alias("no_staff"),
        )
    )
    return flagged.filter(F.col("no_lines") | F.col("no_discount") | F.col("no_staff"))


ORDERS_HIDDEN_FROM_REPORTS_SQL = """
WITH f AS (
  SELECT o.order_id, o.status,
         NOT EXISTS (SELECT 1 FROM orders_details od JOIN meals m ON m.meal_id = od.meal_id
                     WHERE od.order_id = o.order_id) AS no_lines,
         NOT EXISTS (SELECT 1 FROM discounts d WHERE d.discount_id = o.discount) AS no_discount,
         NOT EXISTS (SELECT 1 FROM employees e JOIN positions p ON p.title_id = e.job_title
                     WHERE e.employee_id = o.waiter) AS no_staff
  FROM pos_orders o WHERE o.status IN ('open', 'billed'))
SELECT * FROM f WHERE no_lines OR no_discount OR no_staff
"""


def fraud_by_actor(t: Tables) -> DataFrame:
    """Blocked change attempts per login and day."""
    return (
        t.frauds.select("fraud_user", F.to_date("date_action").alias("action_day"))
        .groupBy("fraud_user", "action_day")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )


FRAUD_BY_ACTOR_SQL = """
SELECT fraud_user, CAST(date_action AS DATE) AS action_day, COUNT(*) AS attempts FROM frauds GROUP BY 1, 2
"""


def time_sheet_validation(t: Tables) -> DataFrame:
    """Distinct shift rows with missing, reversed or repeated times or unknown staff."""
    rows = t.time_sheet.groupBy("employee_id", "time_start", "time_finish").agg(
        F.count(F.lit(1)).alias("copies")
    )
    known = t.employees.select("employee_id").withColumn("_known", F.lit(True))
    flagged = rows.join(known, "employee_id", "left").select(
        "employee_id",
        "time_start",
        "time_finish",
        "copies",
        F.col("time_start").isNull().alias("no_start"),
        F.col("time_finish").isNull().alias("open_shift"),
        F.coalesce(F.col("time_finish") < F.col("time_start"), F.lit(False)).alias("reversed"),
        F.col("_known").isNull().alias("unknown_employee"),
        (F.col("copies") >= 2).alias("repeated"),
    )
    return flagged.filter(
        F.col("no_start") | F.col("open_shift") | F.col("reversed") | F.col("unknown_employee") | F.col("repeated")
    )


TIME_SHEET_VALIDATION_SQL = """
WITH r AS (SELECT employee_id, time_start, time_finish, COUNT(*) AS copies
           FROM time_sheet GROUP BY ALL),
f AS (SELECT r.*, time_start IS NULL AS no_start, time_finish IS NULL AS open_shift,
             COALESCE(time_finish < time_start, FALSE) AS reversed,
             NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = r.employee_id) AS unknown_employee,
             copies >= 2 AS repeated FROM r)
SELECT * FROM f WHERE no_start OR open_shift OR reversed OR unknown_employee OR repeated
"""


def daily_revenue_series(t: Tables) -> DataFrame:
    """Takings and bill counts of every day that has bills."""
    return (
        t.bills.filter(F.col("date_paid").isNotNull())
        .groupBy(F.to_date("date_paid").alias("bill_day"))
        .agg(F.sum("paid_amount").cast(SUM_AMOUNT).alias("day_revenue"), F.count(F.lit(1)).alias("bills"))
    )


DAILY_REVENUE_SERIES_SQL = """
SELECT CAST(date_paid AS DATE) AS bill_day, CAST(SUM(paid_amount) AS DECIMAL(38,6)) AS day_revenue,
       COUNT(*) AS bills
FROM bills WHERE date_paid IS NOT NULL GROUP BY 1
"""


def close_orders_by_day(t: Tables) -> DataFrame:
    """The closed-orders report of every day that has bills, in one pass."""
    return close_orders_rows(t, None)


def approx_bill_percentiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of bill amounts per day.

    ``percentile_approx`` keeps a bounded quantile sketch per day and merges
    sketches map-side, so a busy day costs no more memory than a quiet one.
    """
    b = t.bills.filter(F.col("paid_amount").isNotNull() & F.col("date_paid").isNotNull())
    q = F.percentile_approx(F.col("paid_amount").cast("double"), [0.5, 0.9], accuracy)
    return (
        b.groupBy(F.to_date("date_paid").alias("bill_day"))
        .agg(F.count(F.lit(1)).alias("amounts"), q.alias("_q"))
        .select("bill_day", "amounts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_dishes_by_waiter(t: Tables, size: int = 14) -> DataFrame:
    """Approximate count of different dishes each waiter has served (a HyperLogLog sketch of up to 2 ** ``size`` registers, which starts small)."""
    lines = t.orders_details.filter(F.col("meal_id").isNotNull()).select("order_id", "meal_id")
    return (
        lines.join(t.pos_orders.select("order_id", "waiter"), "order_id", "inner")
        .groupBy("waiter")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("meal_id", size)).cast("double").alias("distinct_dishes"))
    )


def order_row_text(t: Tables) -> DataFrame:
    """Each order row rendered as the record literal used in audit texts."""
    o = t.pos_orders
    return o.select(
        "order_id",
        row_text(F.col("order_id"), F.col("waiter"), F.col("order_date"), F.col("discount"), F.col("status")).alias(
            "row_text"
        ),
    )


def fraud_attempt_details(t: Tables) -> DataFrame:
    """The audit log read back into columns, with the columns each blocked attempt would have changed.

    ``changes`` compares the attempt with the order as it is stored; it is NULL if the text can't be read
    or names no known order.
    """
    read = t.frauds.select("fraud_id", parse_order_row(F.col("action_text"), t.policy.audit_prefix).alias("row")).select("fraud_id", "row.*")
    stored = t.pos_orders.select("order_id", F.struct(*ORDER_VALUE_COLUMNS).alias("stored"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("stored")[c]), c) for c in ORDER_VALUE_COLUMNS]))
    return read.join(stored, "order_id", "left").select(
        "fraud_id", "order_id", *ORDER_VALUE_COLUMNS, F.when(F.col("stored").isNotNull(), changed).alias("changes")
    )
