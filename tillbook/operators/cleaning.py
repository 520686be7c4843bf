"""Move a dirty export into clean tables in which every declared rule holds.

Tables are cleaned parents first, and references are checked against the parents that were
kept.  So a parent that is set aside takes its children along, however deep they hang.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.model import APP_TABLES, FOREIGN_KEYS, NOT_NULL_COLUMNS, PRIMARY_KEYS, UNIQUE_COLUMNS
from tillbook.operators.intake import BatchRejected
from tillbook.sources.store import TableStore
from tillbook.sources.tables import Tables

REASONS = ("missing_value", "missing_parent", "repeated_value")


def judge_table(name: str, rows: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of a table with ``reason``: why each is set aside, NULL if it is kept.

    ``kept`` holds the clean parents.  A row lacks a declared value, or else refers to no clean
    parent, or else repeats a unique value of a row with a lower key that passes both.  Of rows with
    equal keys one is kept.
    """
    key = PRIMARY_KEYS.get(name)
    needed = [c for c in [key, *(c for table, c in NOT_NULL_COLUMNS if table == name)] if c]
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in needed], F.lit(False))
    orphan = F.lit(False)
    judged = rows
    for i, fk in enumerate(k for k in FOREIGN_KEYS if k.table == name):
        parent = kept[fk.parent].select(F.col(fk.parent_key).alias(fk.column), F.lit(True).alias(f"_parent{i}"))
        judged = judged.join(parent, fk.column, "left")
        orphan = orphan | (F.col(fk.column).isNotNull() & F.col(f"_parent{i}").isNull())
    reason = F.when(missing, REASONS[0]).when(orphan, REASONS[1])
    judged = judged.select(
        *rows.columns, reason.alias("reason"), F.isnull(reason).alias("_passes"), F.monotonically_increasing_id().alias("_row")
    ).checkpoint(eager=True)
    for c in [c for c in [key, *(c for table, c in UNIQUE_COLUMNS if table == name)] if c]:
        # The first row of each value is a grouped minimum, combined before the shuffle.
        order = F.struct(key, "_row")
        first = judged.filter(F.col("_passes") & F.col(c).isNotNull()).groupBy(c).agg(F.min(order).alias("_first"))
        judged = judged.join(first, c, "left").withColumn("reason", F.coalesce("reason", F.when(order > F.col("_first"), REASONS[2]))).drop("_first")
    return judged.select(*rows.columns, "reason")


def load_clean_tables(source: Tables, store: TableStore, run_id: str, strict: bool = False) -> DataFrame:
    """Store the clean rows of all tables, and the others with their reason in ``<table>_quarantine``, as one run.

    Returns one row per table: how many rows were submitted, stored and set aside for each reason.
    ``strict`` stores nothing and fails if any row would be set aside.  Repeating a committed run
    returns its report.
    """
    done = store.report(run_id)
    if done is not None:
        return done
    kept: dict[str, DataFrame] = {}
    aside: dict[str, DataFrame] = {}
    counts = []
    for name in APP_TABLES:
        judged = judge_table(name, source[name], kept).checkpoint(eager=True)
        kept[name], aside[name] = judged.filter(F.col("reason").isNull()).drop("reason"), judged.filter(F.col("reason").isNotNull())
        counts.append(judged.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("submitted"), F.count_if(F.col("reason").isNull()).alias("stored"),
            *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
        ))
    report = reduce(DataFrame.unionByName, counts).checkpoint(eager=True)
    if strict and not report.filter("stored < submitted").isEmpty():
        raise BatchRejected("the tables hold rows that break a declared rule")
    for name in APP_TABLES:
        store.stage_snapshot(name, kept[name], run_id)
        store.stage_extra(f"{name}_quarantine", aside[name], run_id)
    store.stage_extra("report", report, run_id)
    store.commit(run_id)
    return report
