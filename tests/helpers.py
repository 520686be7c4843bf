"""Helpers shared by the tests: table folders, DuckDB views and row comparison."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

TABLES = [
    "positions", "employees", "time_sheet", "menu_level1", "meals", "menu_level2", "discounts",
    "pos_orders", "orders_details", "bills", "frauds", "order_commands", "meal_prices",
]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def same_rows(spark_rows, duck_rows):
    a = collections.Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    b = collections.Counter(tuple(_norm(v) for v in r) for r in duck_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"rows differ; spark only {only_a}; sql only {only_b}; sizes {sum(a.values())} {sum(b.values())}")


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    return v
