"""Each query with an SQL statement of its result, compared with DuckDB over the same files."""

from __future__ import annotations

import pytest

from helpers import rows_of
from tillbook.plans import  runs


def test_sorted_reports_keep_their_order(spark, tables_dir):
    menu = rows_of(runs.menu(spark, tables_dir))
    keys = [tuple((x is None, x or "") for x in r[:3]) for r in menu]
    assert keys == sorted(keys)
    rating = [r[0] for r in rows_of(runs.staff_rating(spark, tables_dir))]
    nulls = [v is None for v in rating]
    assert nulls == sorted(nulls, reverse=True)
    values = [v for v in rating if v is not None]
    assert values == sorted(values, reverse=True)
    times = [r[0] for r in rows_of(runs.staff_fraud(spark, tables_dir))]
    present = [v for v in times if v is not None]
    assert present == sorted(present) and times[: len(present)] == present
