"""Column queries over whole tables, checked row by row against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from hirelake.sources import bronze as B

UTC = dt.timezone.utc


def test_bronze_window_bounds(spark, small):
    bronze = spark.read.parquet(f"{small}/bronze_postings.parquet")
    days = {r[0] for r in B.bronze_window(bronze, dt.date(2025, 4, 29), 30).select("ingest_date").collect()}
    assert min(days) >= dt.date(2025, 3, 31) and max(days) <= dt.date(2025, 4, 29)
