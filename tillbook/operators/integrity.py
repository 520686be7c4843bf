"""Declared constraints, checked across whole tables.

Parquet tables enforce no keys, so NOT NULL, primary and unique keys and
foreign keys are data-quality jobs: each returns the violating rows (or their
counts) with the name of the rule they break.

Plan notes: uniqueness counts values with a partial-then-final aggregate and
joins the repeats back, so a value shared by a third of the rows is combined
map-side; orphan checks are anti joins of the child column (its distinct
values, where only those are asked for) against the parent key, broadcast when
the parent is small by its statistics.  The audit
counts every rule from one grouped count per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.model import FOREIGN_KEYS, NOT_NULL_COLUMNS, PRIMARY_KEYS, UNIQUE_COLUMNS, ForeignKey
from tillbook.sources.tables import Tables

# Column that identifies a row of a table in a NOT NULL finding.
ROW_REFS = {"meals": "meal_id", "pos_orders": "order_id", "orders_details": "order_id"}
# Rows that a repeated value is unfolded into at a time.
BLOCK = 10_000


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_rows(t: Tables, table: str, column: str) -> DataFrame:
    return t[table].filter(F.col(column).isNull())


def check_not_null(t: Tables, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Rows holding NULL in a declared NOT NULL column, one row per violating row."""
    rules = NOT_NULL_COLUMNS if rules is None else rules
    return _union(
        [
            null_rows(t, table, col).select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(ROW_REFS.get(table, PRIMARY_KEYS.get(table, col))).cast("bigint").alias("row_ref"),
            )
            for table, col in rules
        ]
    )


CHECK_NOT_NULL_SQL = """
SELECT 'meals' AS table_name, 'meal_cost' AS column_name, meal_id AS row_ref FROM meals WHERE meal_cost IS NULL
UNION ALL SELECT 'pos_orders', 'waiter', order_id FROM pos_orders WHERE waiter IS NULL
UNION ALL SELECT 'orders_details', 'meal_id', order_id FROM orders_details WHERE meal_id IS NULL
"""


def repeated_rows(t: Tables, table: str, column: str) -> DataFrame:
    """Rows whose non-NULL ``column`` value occurs more than once, with ``copies``."""
    df = t[table].filter(F.col(column).isNotNull())
    repeats = df.groupBy(column).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return df.join(repeats, column, "inner")


def check_unique(t: Tables, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every row whose value in a declared unique column is shared with another row."""
    rules = UNIQUE_COLUMNS if rules is None else rules
    return _union(
        [
            repeated_rows(t, table, col).select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(PRIMARY_KEYS[table]).alias("row_id"),
                F.col(col).cast("string").alias("value"),
                "copies",
            )
            for table, col in rules
        ]
    )


CHECK_UNIQUE_SQL = """
WITH r AS (
  SELECT 'menu_level1' AS table_name, 'menu_l1_name' AS column_name, menu_l1_id AS row_id,
         menu_l1_name AS value, COUNT(*) OVER (PARTITION BY menu_l1_name) AS copies
  FROM menu_level1 WHERE menu_l1_name IS NOT NULL
  UNION ALL
  SELECT 'meals', 'meal_name', meal_id, meal_name, COUNT(*) OVER (PARTITION BY meal_name)
  FROM meals WHERE meal_name IS NOT NULL
  UNION ALL
  SELECT 'discounts', 'discount_name', discount_id, discount_name, COUNT(*) OVER (PARTITION BY discount_name)
  FROM discounts WHERE discount_name IS NOT NULL
  UNION ALL
  SELECT 'bills', 'order_id', bill_id, CAST(order_id AS VARCHAR), COUNT(*) OVER (PARTITION BY order_id)
  FROM bills WHERE order_id IS NOT NULL)
SELECT * FROM r WHERE copies > 1
"""


def orphan_rows(t: Tables, fk: ForeignKey) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key."""
    child = t[fk.table].filter(F.col(fk.column).isNotNull())
    parent = t[fk.parent].select(F.col(fk.parent_key).alias(fk.column))
    return child.join(parent, fk.column, "left_anti")


def orphan_values(t: Tables, fk: ForeignKey) -> DataFrame:
    """The references of ``orphan_rows`` alone, one row per child row.

    Child rows are counted per value before the join, so a value that many rows
    share is one row in it.  The repeats are unfolded after it, a block at a time.
    """
    counts = t[fk.table].filter(F.col(fk.column).isNotNull()).groupBy(fk.column).agg(F.count(F.lit(1)).alias("_n"))
    lost = counts.join(t[fk.parent].select(F.col(fk.parent_key).alias(fk.column)), fk.column, "left_anti")
    blocks = lost.select(fk.column, "_n", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(BLOCK))).alias("_from"))
    size = F.least(F.lit(BLOCK), F.col("_n") - F.col("_from")).cast("int")
    return blocks.select(F.explode(F.array_repeat(fk.column, size)).alias(fk.column))


def check_foreign_key(t: Tables, keys: list[ForeignKey] | None = None) -> DataFrame:
    """Dangling references across the declared foreign keys, one row per child row."""
    keys = FOREIGN_KEYS if keys is None else keys
    return _union(
        [
            orphan_values(t, fk).select(
                F.lit(fk.table).alias("table_name"),
                F.lit(fk.column).alias("column_name"),
                F.col(fk.column).cast("bigint").alias("value"),
            )
            for fk in keys
        ]
    )


def _fk_sql(fk: ForeignKey) -> str:
    return (
        f"SELECT '{fk.table}' AS table_name, '{fk.column}' AS column_name, c.{fk.column} AS value "
        f"FROM {fk.table} c WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_key} = c.{fk.column})"
    )


CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(_fk_sql(fk) for fk in FOREIGN_KEYS)


def check_restrict(t: Tables, keys: list[ForeignKey] | None = None) -> DataFrame:
    """Parent keys held in place by a non-cascading reference, with the number of referring rows.

    Child rows are counted per value first, then matched with the parent keys,
    so only one row per distinct value is joined.
    """
    keys = [fk for fk in FOREIGN_KEYS if not fk.cascades] if keys is None else keys
    parts = []
    for fk in keys:
        refs = (
            t[fk.table]
            .filter(F.col(fk.column).isNotNull())
            .groupBy(F.col(fk.column).alias("parent_key"))
            .agg(F.count(F.lit(1)).alias("refs"))
        )
        parent = t[fk.parent].select(F.col(fk.parent_key).alias("parent_key")).distinct()
        parts.append(
            refs.join(parent, "parent_key", "inner").select(
                F.lit(fk.parent).alias("parent_table"),
                "parent_key",
                F.lit(fk.table).alias("child_table"),
                F.lit(fk.column).alias("child_column"),
                "refs",
            )
        )
    return _union(parts)


def _restrict_sql(fk: ForeignKey) -> str:
    return (
        f"SELECT '{fk.parent}' AS parent_table, c.{fk.column} AS parent_key, '{fk.table}' AS child_table, "
        f"'{fk.column}' AS child_column, COUNT(*) AS refs FROM {fk.table} c "
        f"WHERE c.{fk.column} IN (SELECT {fk.parent_key} FROM {fk.parent}) GROUP BY c.{fk.column}"
    )


CHECK_RESTRICT_SQL = "\nUNION ALL\n".join(_restrict_sql(fk) for fk in FOREIGN_KEYS if not fk.cascades)


def integrity_rules() -> list[tuple[str, str, str]]:
    """Every declared rule as (rule, table, column)."""
    rules = [("not_null", tb, c) for tb, c in PRIMARY_KEYS.items()]
    rules += [("not_null", tb, c) for tb, c in NOT_NULL_COLUMNS]
    rules += [("unique", tb, c) for tb, c in PRIMARY_KEYS.items()]
    rules += [("unique", tb, c) for tb, c in UNIQUE_COLUMNS]
    rules += [("foreign_key", fk.table, fk.column) for fk in FOREIGN_KEYS]
    return rules


def violating_rows(t: Tables, rule: str, table: str, column: str) -> DataFrame:
    """The rows of ``table`` that break one rule."""
    if rule == "not_null":
        return null_rows(t, table, column)
    if rule == "unique":
        return repeated_rows(t, table, column).drop("copies")
    fk = next(k for k in FOREIGN_KEYS if k.table == table and k.column == column)
    return orphan_rows(t, fk)


def integrity_audit(t: Tables) -> DataFrame:
    """Violation counts of every declared rule, zero counts included.

    One grouped count per (table, column) serves every rule on that column:
    its NULL group gives the NOT NULL count, groups of two or more the unique
    count, and for a foreign key the groups matching no parent key give the
    orphan count.  The grouping is partial-then-final, so each rule joins at
    most one row per distinct value, never the raw rows.
    """
    wanted: dict[tuple[str, str], set[str]] = {}
    for rule, table, column in integrity_rules():
        wanted.setdefault((table, column), set()).add(rule)
    parts = []
    for (table, column), rules in wanted.items():
        values = t[table].groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("c"))
        if "foreign_key" in rules:
            fk = next(k for k in FOREIGN_KEYS if k.table == table and k.column == column)
            keys = t[fk.parent].select(F.col(fk.parent_key).alias("v")).distinct().withColumn("_parent", F.lit(True))
            values = values.join(keys, "v", "left")
            orphan = F.sum(F.when(F.col("v").isNotNull() & F.col("_parent").isNull(), F.col("c")))
        else:
            orphan = F.lit(None)
        counts = values.agg(
            F.sum(F.when(F.col("v").isNull(), F.col("c"))).alias("not_null"),
            F.sum(F.when(F.col("v").isNotNull() & (F.col("c") > 1), F.col("c"))).alias("unique"),
            orphan.alias("foreign_key"),
        )
        per_rule = [
            F.struct(
                F.lit(rule).alias("rule"),
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.coalesce(F.col(rule), F.lit(0)).cast("bigint").alias("violations"),
            )
            for rule in sorted(rules)
        ]
        parts.append(counts.select(F.explode(F.array(*per_rule)).alias("r")).select("r.*"))
    return _union(parts)


def _audit_sql() -> str:
    parts = []
    for rule, table, column in integrity_rules():
        head = f"SELECT '{rule}' AS rule, '{table}' AS table_name, '{column}' AS column_name, "
        if rule == "not_null":
            parts.append(head + f"COUNT(*) FILTER (WHERE {column} IS NULL) AS violations FROM {table}")
        elif rule == "unique":
            parts.append(
                head + f"COALESCE(SUM(c) FILTER (WHERE c > 1), 0) AS violations FROM "
                f"(SELECT COUNT(*) AS c FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})"
            )
        else:
            fk = next(k for k in FOREIGN_KEYS if k.table == table and k.column == column)
            parts.append(
                head + f"COUNT(*) AS violations FROM {table} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_key} = c.{column})"
            )
    return "\nUNION ALL\n".join(parts)


INTEGRITY_AUDIT_SQL = _audit_sql()


def write_quarantine(t: Tables, out_root: str) -> list[str]:
    """Write the violating rows of each rule to a table named by the rule.

    Tables go to ``<out_root>/<rule>__<table>__<column>``; a rerun replaces them.
    """
    written = []
    for rule, table, column in integrity_rules():
        name = f"{rule}__{table}__{column}"
        violating_rows(t, rule, table, column).write.mode("overwrite").parquet(f"{out_root}/{name}")
        written.append(name)
    return written
