"""Pricing order lines at current menu prices and discount rates.

Lines store no price, so every report and bill prices them from ``meals`` and
the order's discount tier.  The join is written once here.

Plan shape: ``meals`` and ``discounts`` are dimension tables; Spark broadcasts
them when their statistics are under the broadcast threshold and falls back to
a sort-merge join otherwise.  Lines meet orders on ``order_id``, a uniformly
spread key, so that join shuffles evenly; when the order side has been
filtered down (one day's bills, open orders) adaptive execution turns it into
a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import line_amounts
from tillbook.model import SUM_AMOUNT
from tillbook.sources.tables import Tables


def rated_orders(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Orders with a matching discount tier, with ``rate``; others are dropped."""
    orders = t.pos_orders if orders is None else orders
    d = t.discounts.select(F.col("discount_id").alias("discount"), F.col("discount_sum").alias("rate"))
    return orders.join(d, "discount", "inner")


def price_lines(t: Tables, orders: DataFrame, meal_columns: tuple[str, ...] = ()) -> DataFrame:
    """Lines of ``orders`` (which must carry ``order_id`` and ``rate``) priced.

    Inner joins: a line needs its order and a known dish.  Extra columns of
    ``orders`` and the named ``meal_columns`` are carried along.
    """
    lines = t.orders_details
    meals = t.meals.select("meal_id", "meal_cost", *[c for c in meal_columns if c != "meal_cost"])
    priced = lines.join(meals, "meal_id", "inner").join(orders, "order_id", "inner")
    amounts = line_amounts(F.col("meal_cost"), F.col("qty"), F.col("rate"))
    return priced.select("*", *[c.alias(n) for n, c in amounts.items()])


def priced_lines(t: Tables) -> DataFrame:
    """Every line whose order, dish and discount tier exist, priced exactly."""
    orders = rated_orders(t).select("order_id", "rate")
    return price_lines(t, orders).select("order_id", "meal_id", "qty", "gross", "discount_amount", "net")


def _gross_terms(cost: F.Column, qty: F.Column) -> tuple[F.Column, F.Column]:
    """``cost * qty`` as exact integer cents, plus the exact decimal product
    for the rare line whose cents would not fit a long."""
    cents = F.try_multiply((cost * 100).cast("bigint"), qty.cast("bigint"))
    wide = F.when(cents.isNull() & cost.isNotNull() & qty.isNotNull(), cost * qty)
    return cents, wide


def _sum_gross() -> list[F.Column]:
    cents, wide = _gross_terms(F.col("meal_cost"), F.col("qty"))
    return [F.sum(cents).alias("_cents"), F.sum(wide).alias("_wide")]


def _gross_value() -> F.Column:
    """The summed gross at scale 2; NULL when no line had a non-NULL amount."""
    cents = (F.col("_cents").cast("decimal(38,0)") / 100).cast("decimal(38,2)")
    wide = F.col("_wide").cast("decimal(38,2)")
    return (
        F.when(F.col("_cents").isNull(), wide)
        .when(F.col("_wide").isNull(), cents)
        .otherwise(cents + wide)
        .cast("decimal(38,2)")
    )


def order_sums(t: Tables, orders: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per order of ``orders`` (order_id, rate): priced line count, gross, discount and net.

    Columns named in ``carry`` (attributes of the order) ride along as extra
    grouping keys, which saves joining the orders side a second time.

    The rate is one value per order, so the sums of ``cost*qty*rate`` and of
    ``cost*qty - cost*qty*rate`` over its lines equal ``G*rate`` and
    ``G - G*rate`` for the summed gross ``G``, exactly.  Lines are summed in
    integer cents, which stays inside whole-stage code instead of the wide
    decimal path.
    """
    meals = t.meals.select("meal_id", "meal_cost")
    per_order = (
        t.orders_details.join(meals, "meal_id", "inner")
        .join(orders.select("order_id", "rate", *carry), "order_id", "inner")
        .groupBy("order_id", "rate", *carry)
        .agg(F.count(F.lit(1)).alias("lines"), *_sum_gross())
        .withColumn("_g", _gross_value())
    )
    return per_order.select(
        "order_id",
        *carry,
        "lines",
        F.col("_g").cast(SUM_AMOUNT).alias("gross"),
        (F.col("_g") * F.col("rate")).cast(SUM_AMOUNT).alias("discount_amount"),
        bill_amount(F.col("_g"), F.col("rate")).alias("net"),
    )


def order_gross(t: Tables, order_ids: DataFrame | None = None) -> DataFrame:
    """Per order: the sum of ``meal_cost * qty`` over lines with a known dish.

    NULL when no term is non-NULL.  With ``order_ids`` only those orders are
    priced; lines of other orders are dropped before the aggregation.
    """
    lines = t.orders_details
    if order_ids is not None:
        lines = lines.join(order_ids.select("order_id").distinct(), "order_id", "left_semi")
    meals = t.meals.select("meal_id", "meal_cost")
    return (
        lines.join(meals, "meal_id", "inner")
        .groupBy("order_id")
        .agg(*_sum_gross())
        .select("order_id", _gross_value().alias("gross"))
    )


def bill_amount(gross: F.Column, rate: F.Column) -> F.Column:
    """Bill of an order from its summed gross and its rate.

    Equal to the sum of ``cost*qty - cost*qty*rate`` over its lines: the rate
    is one value per order and the arithmetic is exact.  NULL when the rate or
    the gross is NULL.
    """
    return (gross - gross * rate).cast(SUM_AMOUNT)
