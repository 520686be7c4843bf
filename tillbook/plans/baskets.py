"""Dishes that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.tables import Tables


def dishes_ordered_together(t: Tables) -> DataFrame:
    """How many orders hold each two dishes, and how that compares with chance (``lift``; 1 is chance).

    Each order's dishes are gathered once and its pairs are made from that list, then counted
    within the task before they are shuffled.  No join has a dish as its key, so a dish on a large
    share of all orders costs no task more than others.
    """
    lines = t.orders_details.join(t.meals.select("meal_id"), "meal_id", "left_semi").join(t.pos_orders.select("order_id"), "order_id", "left_semi")
    # Read twice below: for the pairs, and for how many orders hold each dish.
    orders = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("meal_id")).alias("dishes")).select("dishes").checkpoint(eager=True)
    first = orders.filter(F.size("dishes") > 1).select("dishes", F.posexplode("dishes").alias("at", "meal_a"))
    pairs = first.select("meal_a", F.explode(F.slice("dishes", F.col("at") + 2, F.size("dishes"))).alias("meal_b")).groupBy("meal_a", "meal_b").agg(
        F.count(F.lit(1)).alias("orders")
    )
    holding = orders.select(F.explode("dishes").alias("meal")).groupBy("meal").agg(F.count(F.lit(1)).alias("n"))
    of = lambda side: holding.select(F.col("meal").alias(f"meal_{side}"), F.col("n").alias(side))
    lift = F.col("orders") * F.lit(float(orders.count())) / (F.col("a").cast("double") * F.col("b"))
    return pairs.join(of("a"), "meal_a").join(of("b"), "meal_b").select("meal_a", "meal_b", "orders", lift.alias("lift"))


DISHES_ORDERED_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT order_id, meal_id FROM orders_details
  WHERE order_id IN (SELECT order_id FROM pos_orders) AND meal_id IN (SELECT meal_id FROM meals)),
single AS (SELECT meal_id, COUNT(*) AS n FROM held GROUP BY meal_id)
SELECT x.meal_id AS meal_a, y.meal_id AS meal_b, COUNT(*) AS orders,
       COUNT(*) * CAST((SELECT COUNT(DISTINCT order_id) FROM held) AS DOUBLE)
         / (CAST((SELECT n FROM single WHERE meal_id = x.meal_id) AS DOUBLE) * (SELECT n FROM single WHERE meal_id = y.meal_id)) AS lift
FROM held x JOIN held y ON x.order_id = y.order_id AND x.meal_id < y.meal_id
GROUP BY x.meal_id, y.meal_id
"""
