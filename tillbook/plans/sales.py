"""Sales by menu, and the demand for dishes in the days to come."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ntz
from tillbook.model import SUM_AMOUNT
from tillbook.plans.pricing import priced_lines
from tillbook.sources.tables import Tables

# Weeks of history that a forecast looks at, and how many weeks' worth of the dish's plain average steady each weekday.
WEEKS, STEADY = 12, 6


def sales_by_menu(t: Tables) -> DataFrame:
    """Sales per dish within its menus and categories, per category, per menu and of all placed dishes (``level``).

    Lines are summed by dish first, so the placements of dishes are joined to one row per dish.  A
    dish counts once in each group, however often it is placed there.
    """
    sold = priced_lines(t).groupBy("meal_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("qty").cast("bigint")).alias("qty"), F.sum("net").alias("net")
    )
    menus = t.menu_level1.select(F.col("menu_l1_id").alias("menu_id"))
    placed = t.menu_level2.select(F.col("menu_l1").alias("menu_id"), F.col("menu_l2_name").alias("category"), F.col("meal").alias("meal_id"))
    # Read once for each level.
    placed = placed.join(menus, "menu_id", "left_semi").distinct().join(sold, "meal_id").checkpoint(eager=True)
    kept = {"dish": ["menu_id", "category", "meal_id"], "category": ["menu_id", "category"], "menu": ["menu_id"], "all": []}
    figures, levels = ["lines", "qty", "net"], []
    for level, by in kept.items():
        once = placed.select(*dict.fromkeys([*by, "meal_id", *figures])).distinct()
        sums = once.groupBy(*by).agg(*[F.sum(c).alias(c) for c in figures]).filter(F.col("lines").isNotNull())
        named = [F.col(c) if c in by else F.lit(None).cast(placed.schema[c].dataType).alias(c) for c in kept["dish"]]
        levels.append(sums.select(F.lit(level).alias("level"), *named, "lines", "qty", F.col("net").cast(SUM_AMOUNT).alias("net")))
    return reduce(DataFrame.unionByName, levels)


def forecast_dish_demand(t: Tables, now: dt.datetime | str, days: int = 14) -> DataFrame:
    """Expected quantity of every dish on each of the next ``days`` days, from the orders before ``now``.

    The forecast for a day is the dish's average on that weekday in the last weeks, drawn towards its
    average on all days, since one weekday alone has few observations.  Days without orders count as 0.
    """
    start = dt.datetime.fromisoformat(now) if isinstance(now, str) else now
    since = start - dt.timedelta(weeks=WEEKS)
    day = F.to_date("order_date")
    recent = t.pos_orders.filter((F.col("order_date") >= ntz(since)) & (F.col("order_date") < ntz(start))).select("order_id", F.dayofweek(day).alias("weekday"))
    demand = t.orders_details.join(recent, "order_id").groupBy("meal_id", "weekday").agg(F.sum(F.col("qty").cast("bigint")).alias("qty"))
    by_day = demand.groupBy("meal_id").agg(F.sum("qty").alias("total"), F.map_from_entries(F.collect_list(F.struct("weekday", "qty"))).alias("on_weekday"))
    ahead = t.meals.select("meal_id", F.explode(F.sequence(F.lit(start.date()), F.lit(start.date() + dt.timedelta(days=days - 1)))).alias("day"))
    same_day = F.coalesce(F.try_element_at("on_weekday", F.dayofweek("day")), F.lit(0))
    usual = F.coalesce("total", F.lit(0)) / (7 * WEEKS)
    quantity = F.greatest((same_day + STEADY * usual) / (WEEKS + STEADY), F.lit(0.0))
    return ahead.join(by_day, "meal_id", "left").select("meal_id", "day", quantity.alias("quantity"))
