"""Jobs that write are safe to run again, and committed changes add up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from tillbook.operators.changes import run_delete_orders, run_update_where
from tillbook.operators.ordered import flag_out_of_order
from tillbook.plans.jobs import run_nightly_billing
from tillbook.sources.tables import load_tables

NOW = "2025-01-01 00:00:00"


def test_a_value_that_does_not_fit_fails_the_load(spark, tmp_path):
    source = data_dir("odd")
    for name in ("positions", "employees", "time_sheet", "menu_level1", "meals", "menu_level2", "discounts", "pos_orders", "orders_details", "bills", "frauds", "order_commands"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "meals":
            rows = rows.withColumn("meal_cost", F.lit(2.125).cast("decimal(12,3)"))
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(Exception, match="(?i)cast|fit|raise|value"):
        load_tables(spark, str(tmp_path)).collect()


def test_late_rows_keep_their_values(spark):
    big, far = 2**60 + 1, dt.datetime(9999, 12, 31)
    rows = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 2), big, far), (2, dt.datetime(2025, 1, 1), None, None), (3, dt.datetime(2025, 1, 3), big, far)],
        "seq long, ts timestamp_ntz, order_id long, order_date timestamp_ntz",
    )
    got = flag_out_of_order(rows, "seq", "ts", "late", partitions=2)
    assert "Python" not in got._jdf.queryExecution().toString()
    assert {r["seq"]: (r["order_id"], r["order_date"], r["late"]) for r in got.collect()} == {
        1: (big, far, False), 2: (None, None, True), 3: (big, far, False),
    }
