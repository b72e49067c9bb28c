"""Order-insensitive comparison of Spark results with DuckDB or Python rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

LAKE_TABLES = [
    "boards", "feed_pages", "bronze_lines", "bronze_postings", "silver_jobs",
    "fact_postings", "role_rules", "role_demand", "pages",
]


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in records)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LAKE_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def assert_same_rows(spark_df, expected_columns: list[str], expected_rows) -> None:
    assert spark_df.columns == expected_columns, (spark_df.columns, expected_columns)
    got = rows_of(spark_df.collect())
    want = rows_of(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
