"""Reading the point-of-sale tables under their declared schemas.

A table lives at ``<root>/<name>.parquet`` (one file or a folder of part files).
``load_table`` reads it, keeps only the declared columns and casts any column
whose stored type differs from the declared one.  A cast that would change a
value (overflow, lost decimals) fails the job instead of rounding or nulling.
The check sits inside the projection, so it costs no extra pass over the data.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.model import ALL_TABLES, DEFAULT_POLICY, SCHEMAS, Policy


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _conform(col: Column, name: str, table: str, stored: T.DataType, declared: T.DataType) -> Column:
    """Cast ``col`` to ``declared``; fail on any value the cast would change."""
    if stored == declared:
        return col
    if isinstance(declared, (T.ArrayType, T.StructType, T.MapType)):
        return col.cast(declared)
    cast = col.cast(declared)
    message = F.concat(
        F.lit(f"{table}.{name}: value does not fit {declared.simpleString()}: "),
        col.cast("string"),
    )
    lossy = col.isNotNull() & (cast.isNull() | (cast != col))
    return F.when(lossy, F.raise_error(message)).otherwise(cast)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``."""
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in stored]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")
    cols = [
        _conform(F.col(f.name), f.name, name, stored[f.name], f.dataType).alias(f.name)
        for f in declared.fields
    ]
    return df.select(*cols)


def cast_columns(df: DataFrame, name: str) -> list[str]:
    """Declared columns of ``name`` whose stored type in ``df`` differs."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    return [f.name for f in SCHEMAS[name].fields if stored.get(f.name) != f.dataType]


def load_table(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Scan one table under its declared schema."""
    raw = spark.read.parquet(table_path(root, name))
    return conform(raw, name)


class Tables:
    """The bundle of point-of-sale tables, loaded lazily by name.

    ``Tables(spark, root)`` reads from a folder; ``Tables.of(spark, frames)``
    wraps DataFrames already in hand.  ``with_tables`` returns a new bundle with
    some tables replaced, which is how a change is expressed: no table is
    modified in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        policy: Policy = DEFAULT_POLICY,
        commit: int | None = None,
    ):
        self.spark = spark
        # Number of the last commit that the tables show, if they come from a table store.
        self.commit = commit
        self.root = root
        self.policy = policy
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, frames: Mapping[str, DataFrame], policy: Policy = DEFAULT_POLICY) -> "Tables":
        return cls(spark, None, {k: conform(v, k) for k, v in frames.items()}, policy)

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str, policy: Policy = DEFAULT_POLICY) -> "Tables":
        """Tables saved in the session catalog under ``namespace`` (see ``save_bucketed``)."""
        frames = {n: conform(spark.table(f"{namespace}.{n}"), n) for n in ALL_TABLES if spark.catalog.tableExists(f"{namespace}.{n}")}
        return cls(spark, None, frames, policy)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(name)
            if self.root is None:
                self._frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
            else:
                self._frames[name] = load_table(self.spark, name, self.root)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged, self.policy, self.commit)


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the twelve tables, read under the declared schema.

    Columns that had to be cast are evaluated by the count, so a value that does
    not fit its declared type fails the job here.
    """
    parts = []
    for name in ALL_TABLES:
        raw = spark.read.parquet(table_path(root, name))
        checked = cast_columns(raw, name)
        df = conform(raw, name)
        aggs = [F.count(F.lit(1)).alias("row_count")] + [
            F.count(F.col(c)).alias(f"_checked_{i}") for i, c in enumerate(checked)
        ]
        # No count exceeds the row count; naming them here keeps Spark from leaving the casts out.
        checks = [f"_checked_{i}" for i in range(len(checked))]
        parts.append(
            df.agg(*aggs).select(F.lit(name).alias("table_name"), F.greatest("row_count", *checks, F.lit(0)).cast("bigint").alias("row_count"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Tables joined on order_id by almost every report and rule.
ORDER_KEYED = ("pos_orders", "orders_details", "bills")


def save_bucketed(t: Tables, namespace: str, location: str, buckets: int) -> list[str]:
    """Save every table to the catalog, the order-keyed ones bucketed and sorted by ``order_id``.

    With the same bucket count on both sides, joins and per-order sums on
    ``order_id`` read matching buckets and skip the shuffle of the largest
    tables.  Read them back with ``Tables.from_catalog``.
    """
    spark = t.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    saved = []
    for name in ALL_TABLES:
        writer = t[name].write.format("parquet").mode("overwrite")
        if name in ORDER_KEYED:
            writer = writer.bucketBy(buckets, "order_id").sortBy("order_id")
        writer.saveAsTable(f"{namespace}.{name}")
        saved.append(name)
    return saved
