"""Snapshot tables: Parquet partitioned by ``snapshot_date``, compressed with zstd.

Writes replace only the snapshots present in the written rows (dynamic
partition overwrite, set per write rather than on the session), so reruns are
idempotent and a backfill can add dates without touching the others.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION = "snapshot_date"


def snapshot_write(df: DataFrame, uri: str, partition: str = PARTITION, rebalance: bool = False) -> None:
    """Write ``df`` partitioned by ``partition``, replacing only the partitions
    it holds. Writing no rows for a date leaves that date's partition as it was.

    With ``rebalance`` (for writes spanning many dates) rows are first
    rebalanced on the partition column: adaptive execution then gives each date
    a few files of sensible size and splits a date that is much larger than the
    others, instead of every task writing a small file for every date.
    """
    if rebalance:
        df = df.hint("rebalance", partition)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(partition)
        .parquet(uri)
    )


def _files(spark: SparkSession, folder: str) -> set[str]:
    """The files of one folder, none if it is missing. They are listed, not read."""
    try:
        return set(spark.read.format("binaryFile").load(folder).inputFiles())
    except AnalysisException:
        return set()


def snapshots_replace(df: DataFrame, uri: str, dates: list[date], partition: str = PARTITION, rebalance: bool = False) -> None:
    """Make ``df`` the whole content of the snapshots ``dates``, also of those it has no rows for.

    Old rows go only once the new ones are written, so a stop in between leaves
    the old snapshot. Dates for which nothing was written are emptied last.
    """
    spark = df.sparkSession
    folders = [f"{uri.rstrip('/')}/{partition}={d.isoformat()}" for d in dates]
    before = {folder: _files(spark, folder) for folder in folders}
    snapshot_write(df.where(F.col(partition).isin(dates)), uri, partition, rebalance)
    for folder in folders:
        if not _files(spark, folder) - before[folder]:
            spark.createDataFrame([], df.drop(partition).schema).write.mode("overwrite").parquet(folder)


def snapshot_replace(df: DataFrame, uri: str, snapshot_date: date, partition: str = PARTITION) -> None:
    """Make ``df`` the whole content of one snapshot, also when it has no rows."""
    snapshots_replace(df, uri, [snapshot_date], partition)


def snapshot_table(spark: SparkSession, uri: str) -> DataFrame:
    """All snapshots of a partitioned table."""
    return spark.read.parquet(uri)


def snapshot_read(table: DataFrame, snapshot_date: date, partition: str = PARTITION) -> DataFrame:
    """Rows of one snapshot; on a partitioned folder only that partition is read.
    A date with no partition gives no rows."""
    return table.where(F.col(partition) == F.lit(snapshot_date))


def written_snapshots(spark: SparkSession, uri: str, partition: str = PARTITION) -> set[date]:
    """Snapshot dates already present under ``uri`` (empty if nothing is there).

    Only partition values are read; the result has one entry per snapshot.
    """
    try:
        table = spark.read.parquet(uri)
    except AnalysisException:
        return set()
    return {row[0] for row in table.select(partition).distinct().collect()}


_COMPLETED = "_completed"


def completed_snapshots(spark: SparkSession, uri: str) -> set[date]:
    """Snapshot dates a job has marked finished under ``uri``.

    The marks live in ``uri/_completed``, a folder Spark's readers skip when
    reading ``uri`` itself because its name starts with an underscore.
    """
    return written_snapshots(spark, f"{uri.rstrip('/')}/{_COMPLETED}")


def mark_completed(spark: SparkSession, uri: str, dates: list[date]) -> None:
    """Record ``dates`` as finished for ``uri`` (idempotent)."""
    if not dates:
        return
    marks = spark.createDataFrame([(d,) for d in dates], f"{PARTITION} date")
    snapshot_write(marks.withColumn("done", F.lit(True)), f"{uri.rstrip('/')}/{_COMPLETED}")


SNAPSHOT_READ_SQL = "SELECT * FROM silver_jobs WHERE snapshot_date = DATE '2025-04-14'"

SNAPSHOT_WRITE_SQL = "SELECT * FROM silver_jobs"
