"""Dish prices over time: what held when a bill was issued, and what explains a bill that differs from today's price.

The price list holds entries with the moment from which each counts.  Entries are turned into
periods once, one row per dish and period, so looking up a price is a join on the dish with
the moment inside the period; there is no window over bills or lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.plans.analytics import bill_drift
from tillbook.sources.tables import Tables

# Result type of amounts at list prices, which have four decimals: exact, scale 8.
LIST_AMOUNT = T.DecimalType(38, 8)
# Amounts that differ by less are the same.
TOLERANCE = "0.01"


def price_periods(t: Tables) -> DataFrame:
    """Periods of every dish's price: ``valid_from`` up to but not including ``valid_to`` (NULL: still holds).

    Of entries with the same start the last one keyed in counts.  ``price_before`` is the price
    that the period's price replaced, NULL for the first.  An entry without a start never holds.
    """
    entries = t.meal_prices.filter(F.col("meal_id").isNotNull() & F.col("valid_from").isNotNull())
    one = entries.groupBy("meal_id", "valid_from").agg(F.max_by(F.struct("price"), "price_id")["price"].alias("price"))
    in_order = Window.partitionBy("meal_id").orderBy("valid_from")
    return one.select(
        "meal_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "price", F.lag("price").over(in_order).alias("price_before")
    )


def prices_at(t: Tables, rows: DataFrame, moment: str) -> DataFrame:
    """``rows`` (with ``meal_id`` and a ``moment``) with the ``price`` in force then and the ``price_before`` it; NULL if there is none."""
    p = price_periods(t).withColumnRenamed("meal_id", "_meal")
    holds = (F.col("_meal") == F.col("meal_id")) & (F.col("valid_from") <= F.col(moment)) & (F.col("valid_to").isNull() | (F.col(moment) < F.col("valid_to")))
    return rows.join(p, holds, "left").select(*[rows[c] for c in rows.columns], "price", "price_before")


def menu_price_history(t: Tables) -> DataFrame:
    """For every bill, each dish on its order with the price when the bill was issued and today's."""
    bills = t.bills.filter(F.col("order_id").isNotNull()).select("bill_id", "order_id", "date_paid")
    dishes = t.orders_details.filter(F.col("meal_id").isNotNull()).join(bills.select("order_id"), "order_id", "left_semi").select("order_id", "meal_id").distinct()
    then = prices_at(t, bills.join(dishes, "order_id").select("bill_id", "meal_id", "date_paid"), "date_paid")
    return then.join(t.meals.select("meal_id", "meal_cost"), "meal_id", "left").select(
        "bill_id", "meal_id", F.col("price").alias("price_then"), F.col("meal_cost").alias("price_now")
    )


MENU_PRICE_HISTORY_SQL = """
WITH entries AS (
  SELECT meal_id, valid_from, price FROM meal_prices WHERE valid_from IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY meal_id, valid_from ORDER BY price_id DESC) = 1),
wanted AS (
  SELECT DISTINCT bill_id, meal_id, date_paid FROM bills JOIN orders_details USING (order_id) WHERE meal_id IS NOT NULL)
SELECT w.bill_id, w.meal_id, e.price AS price_then, (SELECT MAX(meal_cost) FROM meals WHERE meals.meal_id = w.meal_id) AS price_now
FROM wanted w ASOF LEFT JOIN entries e ON w.meal_id = e.meal_id AND w.date_paid >= e.valid_from
"""


def explain_bill_drift(t: Tables) -> DataFrame:
    """Why bills differ from today's price: charged at the prices of their day, at those before, or unexplained.

    ``amount_then`` and ``amount_before`` are the order's bill at either price list.  A dish without a
    price adds nothing; an amount is NULL if no line has one, or the order has no usable discount.
    """
    drifted = bill_drift(t).select("bill_id", "order_id", "paid_amount")
    rate = t.discounts.select(F.col("discount_id").alias("discount"), F.col("discount_sum").alias("rate"))
    rated = t.pos_orders.join(drifted.select("order_id"), "order_id", "left_semi").select("order_id", "discount").join(rate, "discount", "left")
    known = t.meals.select("meal_id").distinct()
    dishes = (
        t.orders_details.join(drifted.select("order_id"), "order_id", "left_semi").join(known, "meal_id", "left_semi")
        .groupBy("order_id", "meal_id").agg(F.sum(F.col("qty").cast("decimal(18,0)")).alias("qty"))
    )
    at_bill = t.bills.select("bill_id", "date_paid")
    priced = prices_at(t, drifted.select("bill_id", "order_id").join(at_bill, "bill_id").join(dishes, "order_id"), "date_paid")
    total = lambda price: F.sum(F.col("qty") * F.col(price)).cast("decimal(30,4)")
    sums = priced.groupBy("bill_id").agg(total("price").alias("then"), total("price_before").alias("before"))
    amount = lambda gross: (F.col(gross) * (1 - F.col("rate"))).cast(LIST_AMOUNT)
    same = lambda a: F.coalesce(F.abs(F.col("paid_amount") - F.col(a)) < F.lit(TOLERANCE).cast("decimal(3,2)"), F.lit(False))
    return (
        drifted.join(rated, "order_id").join(sums, "bill_id", "left")
        .select("bill_id", "paid_amount", amount("then").alias("amount_then"), amount("before").alias("amount_before"))
        .withColumn("cause", F.when(same("amount_then"), "price_of_day").when(same("amount_before"), "outdated_price").otherwise("unexplained"))
    )
