"""The history of every posting: its versions, and from when to when each held.

A version is a run of consecutive snapshots with the same content. The history
can be built from all snapshots at once, or kept up to date by adding one newer
snapshot at a time; both give the same table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.sources.snapshots import snapshot_read, snapshots_replace, written_snapshots

CONTENT = ["company", "title", "location", "is_remote", "apply_url", "description"]
COLUMNS = ["job_id", "version", "valid_from", "valid_to", "is_current", "first_seen_at", "last_seen_at", *CONTENT]


def _active(silver: DataFrame) -> DataFrame:
    return silver.where("is_active").dropDuplicates(["job_id", "snapshot_date"])


def posting_history(silver: DataFrame) -> DataFrame:
    """One row per posting and version, from all snapshots of ``silver``.

    A posting that is missing or inactive on a date starts a new version when it
    returns. ``valid_to`` is the date after the version's last one, NULL while it is current.
    """
    # One row per snapshot date: small, and ordered in a single task.
    in_order = Window.orderBy("snapshot_date")
    dates = silver.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(in_order).alias("number"), F.lead("snapshot_date").over(in_order).alias("following"))
    by_posting = Window.partitionBy("job_id").orderBy("number")
    content = F.struct(*CONTENT)
    goes_on = (F.lag("number").over(by_posting) == F.col("number") - 1) & F.lag(content).over(by_posting).eqNullSafe(content)
    rows = _active(silver).join(F.broadcast(dates), "snapshot_date").select(
        "*", (~F.coalesce(goes_on, F.lit(False))).cast("int").alias("starts"), F.min("first_seen_at").over(
            Window.partitionBy("job_id")).alias("first_seen"))
    rows = rows.withColumn("version", F.sum("starts").over(by_posting).cast("int"))
    return rows.groupBy("job_id", "version").agg(
        F.min("snapshot_date").alias("valid_from"), F.max_by("following", "number").alias("valid_to"), F.min("first_seen").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"), F.min_by(content, "number").alias("content")).select(
        "job_id", "version", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "first_seen_at", "last_seen_at", "content.*")


def add_snapshot(history: DataFrame, snapshot: DataFrame, day: date) -> DataFrame:
    """The history with one snapshot more, of a day later than all it holds."""
    new = _active(snapshot).select("job_id", F.col("first_seen_at").alias("new_first"), F.col("last_seen_at").alias("new_last"),
                                   F.struct(*CONTENT).alias("new"))
    goes_on: Column = F.coalesce(F.col("is_current") & F.col("new_last").isNotNull() & F.col("new").eqNullSafe(F.struct(*CONTENT)), F.lit(False))
    known = history.join(new, "job_id", "left").withColumn("goes_on", goes_on)
    ended = F.col("is_current") & ~F.col("goes_on")
    kept = known.select(
        "job_id", "version", "valid_from", F.when(ended, F.lit(day)).otherwise(F.col("valid_to")).alias("valid_to"), "goes_on",
        F.least("first_seen_at", "new_first").alias("first_seen_at"),
        F.when(F.col("goes_on"), F.greatest("last_seen_at", "new_last")).otherwise(F.col("last_seen_at")).alias("last_seen_at"), *CONTENT)
    last = known.groupBy("job_id").agg(F.max("version").alias("version"), F.min("first_seen_at").alias("first_seen_at"),
                                       F.max("goes_on").alias("goes_on"))
    added = new.join(last, "job_id", "left").where(~F.coalesce("goes_on", F.lit(False))).select(
        "job_id", (F.coalesce("version", F.lit(0)) + 1).alias("version"), F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.least("first_seen_at", "new_first").alias("first_seen_at"), F.col("new_last").alias("last_seen_at"), "new.*")
    return kept.drop("goes_on").unionByName(added).withColumn("is_current", F.col("valid_to").isNull()).select(*COLUMNS)


def keep_history(silver: DataFrame, uri: str) -> DataFrame:
    """Bring the history stored under ``uri`` up to the newest snapshot of ``silver``, and return it.

    The table has one folder per snapshot up to which a history goes. The first
    call builds it from all snapshots; later ones add the newer snapshots one by one.
    """
    spark = silver.sparkSession
    dates = sorted(r[0] for r in silver.select("snapshot_date").distinct().collect())
    stored = max(written_snapshots(spark, uri, "as_of"), default=None)
    read = lambda day: snapshot_read(spark.read.parquet(uri), day, "as_of").select(*COLUMNS)
    if stored is None and dates:
        stored = dates[-1]
        snapshots_replace(posting_history(silver).withColumn("as_of", F.lit(stored)), uri, [stored], "as_of")
    for day in [d for d in dates if d > stored]:
        history = add_snapshot(read(stored), snapshot_read(silver, day), day)
        snapshots_replace(history.withColumn("as_of", F.lit(day)), uri, [day], "as_of")
        stored = day
    return read(stored) if stored else posting_history(silver)
