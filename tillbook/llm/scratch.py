"""Intermediate tables in the session's shared checkpoint folder.

A written table cuts lineage, survives the loss of an executor and gives Spark
the true size of what it joins next.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import checkpoint_root

# A side of a join is broadcast only after its rows were counted and are at most this many.
BROADCAST_ROWS = 500_000
# Has Spark remove the shuffle files of a query when it ends, not when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A new folder for the intermediate tables of one run of one job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"

    @contextmanager
    def no_shuffle_files(self) -> Iterator[None]:
        """Queries that are planned and run within this block leave no shuffle files behind."""
        before = self.spark.conf.get(CLEANUP, "false")
        self.spark.conf.set(CLEANUP, "true")
        try:
            yield
        finally:
            self.spark.conf.set(CLEANUP, before)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back.  The shuffle files behind it go at once, since nothing reads them again."""
        with self.no_shuffle_files():
            df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table that this object has written and that nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def small_side(saved: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it is small; else leave the join to shuffle."""
    return F.broadcast(saved) if saved.count() <= rows else saved
