"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from folders import data_folder

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark = (
        SparkSession.builder.master("local[8]")
        .appName("hirelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    from hirelake import session as lake_session

    lake_session.configure(spark)
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_folder("odd")
