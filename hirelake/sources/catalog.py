"""Registering snapshot folders as named tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_table(spark: SparkSession, name: str, uri: str) -> None:
    """Make the Parquet folder ``uri`` queryable as table ``name`` with every
    partition on disk, including ones added since the last registration.

    An earlier registration is replaced, so the table always shows this folder
    with its present schema. Registered tables are external: replacing one never
    removes data. A managed table of that name is left alone and raises an error.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not an external table")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=uri, source="parquet")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def gold_register(spark: SparkSession, tables: dict[str, str]) -> None:
    """Register every mart in ``tables`` (name to folder URI)."""
    for name, uri in tables.items():
        register_table(spark, name, uri)


def partition_rows(spark: SparkSession, names: list[str], partition: str = "snapshot_date") -> DataFrame:
    """Rows a query of each named table sees, per partition:
    ``(table_name, snapshot_date, rows)``."""
    parts = [
        spark.table(name).groupBy(partition).agg(F.count("*").alias("rows"))
        .select(F.lit(name).alias("table_name"), partition, "rows")
        for name in names
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
