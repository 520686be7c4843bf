"""Discounts that were raised between taking an order and billing it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.model import SUM_AMOUNT
from tillbook.operators.replay import replay_commands
from tillbook.operators.rules import named
from tillbook.plans.analytics import current_bill_amounts
from tillbook.sources.tables import Tables


def discounts_raised_before_bill(t: Tables, feed: DataFrame | None = None) -> DataFrame:
    """Bills of the change feed whose order had a higher rate when billed than when taken: who changed it last, and the loss.

    An order can't change once it is billed, so its last applied change of the discount is the
    one before the bill.
    """
    replay = replay_commands(t, feed)
    bills = replay.new_bills.filter(F.col("order_id").isNotNull()).select("bill_id", "order_id", "paid_amount")
    rate = lambda name: t.discounts.select(F.col("discount_id").alias(f"discount_{name}"), F.col("discount_sum").alias(f"rate_{name}"))
    given = t.pos_orders.select("order_id", F.col("discount").alias("discount_given")).join(rate("given"), "discount_given")
    billed = replay.final_touched.select("order_id", F.col("discount").alias("discount_billed")).join(rate("billed"), "discount_billed")
    raised = bills.join(given, "order_id").join(billed, "order_id").filter(F.col("rate_billed") > F.col("rate_given")).checkpoint(eager=True)
    changes = replay.judged.filter((F.col("outcome") == "applied") & named(F.col("set_cols"), "discount")).groupBy("order_id").agg(
        F.max_by(F.struct("actor", "ts"), "seq").alias("last")
    )
    amounts = current_bill_amounts(t, raised.select("order_id", F.col("discount_given").alias("discount"))).select("order_id", "amount")
    return raised.join(changes, "order_id").join(amounts, "order_id", "left").select(
        "bill_id", "order_id", "rate_given", "rate_billed", F.col("last.actor").alias("changed_by"), F.col("last.ts").alias("changed_at"),
        (F.col("amount") - F.col("paid_amount")).cast(SUM_AMOUNT).alias("loss"),
    )
