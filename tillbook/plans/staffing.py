"""Working time from the time sheet: hours per employee and day, and staff on shift per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.plans.analytics import allowed_staff
from tillbook.sources.tables import Tables


def waiter_shift_hours(t: Tables) -> DataFrame:
    """Hours covered by at least one shift, per employee and day on which the shifts begin.

    In order of their start, each shift adds the time after everything before it has ended, so
    repeated and overlapping shifts count their common time once.  Open and reversed shifts are left out.
    """
    shifts = t.time_sheet.filter(F.col("employee_id").isNotNull() & (F.col("time_finish") >= F.col("time_start"))).distinct()
    shifts = shifts.withColumn("work_day", F.to_date("time_start"))
    earlier = Window.partitionBy("employee_id", "work_day").orderBy("time_start", "time_finish").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("time_start", F.max("time_finish").over(earlier))
    added = F.greatest(F.timestamp_diff("MICROSECOND", covered, F.col("time_finish")), F.lit(0))
    hours = shifts.select("employee_id", "work_day", added.alias("added")).groupBy("employee_id", "work_day").agg((F.sum("added") / 3_600_000_000).alias("hours"))
    expected = t.employees.select("employee_id", F.col("job_title").alias("title_id")).join(t.positions.select("title_id", "work_hours"), "title_id")
    return hours.join(expected, "employee_id", "left").select("employee_id", "work_day", "hours", "work_hours")


WAITER_SHIFT_HOURS_SQL = """
WITH counted AS (
  SELECT DISTINCT employee_id, time_start, time_finish FROM time_sheet WHERE employee_id IS NOT NULL AND time_finish >= time_start),
edges AS (  -- +1 where a shift starts, -1 where it ends
  SELECT employee_id, CAST(time_start AS DATE) AS work_day, time_start AS moment, 1 AS step FROM counted
  UNION ALL SELECT employee_id, CAST(time_start AS DATE), time_finish, -1 FROM counted),
stretches AS (
  SELECT employee_id, work_day, moment, LEAD(moment) OVER w AS until, SUM(step) OVER w AS running
  FROM edges WINDOW w AS (PARTITION BY employee_id, work_day ORDER BY moment, step DESC ROWS UNBOUNDED PRECEDING))
SELECT s.employee_id, s.work_day, COALESCE(SUM(epoch_us(until) - epoch_us(moment)) FILTER (WHERE running > 0), 0) / 3600000000.0 AS hours,
       (SELECT MAX(work_hours) FROM positions WHERE title_id IN (SELECT job_title FROM employees e WHERE e.employee_id = s.employee_id)) AS work_hours
FROM stretches s GROUP BY s.employee_id, s.work_day
"""


def staffing_by_hour(t: Tables) -> DataFrame:
    """Orders taken in each clock hour, and the employees on shift who may take orders.

    A shift is spread over the days it touches, then over the hours of each, so that one with
    a mistyped year can't build a huge array.  Employees count once an hour.
    """
    orders = t.pos_orders.filter(F.col("order_date").isNotNull()).groupBy(F.date_trunc("hour", "order_date").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    shifts = t.time_sheet.filter(F.col("time_start") < F.col("time_finish")).join(allowed_staff(t).select("employee_id"), "employee_id", "left_semi").distinct()
    days = shifts.select("*", F.explode(F.sequence(F.to_date("time_start"), F.to_date("time_finish"))).alias("day"))
    hours = days.select("employee_id", "time_start", "time_finish", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(23)), lambda h: F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=h)
    )).alias("hour_start"))
    covers = (F.col("hour_start") < F.col("time_finish")) & (F.col("time_start") < F.col("hour_start") + F.expr("INTERVAL 1 HOUR"))
    staff = hours.filter(covers).groupBy("hour_start").agg(F.countDistinct("employee_id").alias("on_shift"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return orders.join(staff, "hour_start", "full").select("hour_start", count("orders"), count("on_shift"))


STAFFING_BY_HOUR_SQL = """
WITH hours AS (
  SELECT UNNEST(generate_series(date_trunc('hour', (SELECT MIN(x) FROM (SELECT MIN(time_start) x FROM time_sheet UNION ALL SELECT MIN(order_date) FROM pos_orders))),
                                (SELECT MAX(x) FROM (SELECT MAX(time_finish) x FROM time_sheet UNION ALL SELECT MAX(order_date) FROM pos_orders)),
                                INTERVAL 1 HOUR)) AS hour_start),
allowed AS (SELECT employee_id FROM employees WHERE job_title IN (SELECT title_id FROM positions WHERE title_name IN ('waiter', 'administrator'))),
taken AS (SELECT date_trunc('hour', order_date) AS hour_start, COUNT(*) AS orders FROM pos_orders GROUP BY 1),
present AS (
  SELECT h.hour_start, COUNT(DISTINCT s.employee_id) AS on_shift
  FROM hours h JOIN time_sheet s ON s.time_start < h.hour_start + INTERVAL 1 HOUR AND s.time_finish > h.hour_start AND s.time_start < s.time_finish
  WHERE s.employee_id IN (SELECT employee_id FROM allowed) GROUP BY 1)
SELECT h.hour_start, COALESCE(orders, 0) AS orders, COALESCE(on_shift, 0) AS on_shift
FROM hours h LEFT JOIN taken USING (hour_start) LEFT JOIN present USING (hour_start)
WHERE orders IS NOT NULL OR on_shift IS NOT NULL
"""
