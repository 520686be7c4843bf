"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from helpers import data_dir


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tillbook-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillbook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def tables_dir(request):
    return data_dir(request.param)
