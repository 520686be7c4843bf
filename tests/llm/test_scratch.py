"""Intermediate tables leave no shuffle files behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tillbook.llm.scratch import Scratch


def shuffle_files(spark) -> set[str]:
    names = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {n for n in names.split("\n") if "shuffle_" in n}


def test_a_saved_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    saved = Scratch(spark, "counts").save(counts, "counts")
    until = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
    assert sorted(tuple(r) for r in saved.collect()) == [(k, 100) for k in range(10)]
