"""How postings move across Silver snapshots.

Windows here are partitioned by posting or role and ordered by snapshot date,
so a window holds one posting's snapshots: bounded by the number of snapshots
kept, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def posting_lifespan(silver: DataFrame) -> DataFrame:
    """Each posting's first and last snapshot and how many snapshots it is in."""
    return silver.groupBy("job_id").agg(
        F.min("source").alias("source"),
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.count_distinct("snapshot_date").alias("snapshots"),
    )


POSTING_LIFESPAN_SQL = """
SELECT job_id, min(source) AS source, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       count(DISTINCT snapshot_date) AS snapshots
FROM silver_jobs GROUP BY job_id
"""


def content_changes(silver: DataFrame) -> DataFrame:
    """Consecutive snapshots of a posting whose content hash differs."""
    versions = silver.select("job_id", "snapshot_date", "dedup_hash", "title").dropDuplicates(
        ["job_id", "snapshot_date"]
    )
    by_posting = Window.partitionBy("job_id").orderBy("snapshot_date")
    return (
        versions.select(
            "job_id", "snapshot_date",
            F.lag("snapshot_date").over(by_posting).alias("prev_date"),
            F.lag("dedup_hash").over(by_posting).alias("old_hash"),
            F.col("dedup_hash").alias("new_hash"),
            F.lag("title").over(by_posting).alias("old_title"),
            F.col("title").alias("new_title"),
        )
        .where(F.col("prev_date").isNotNull() & (F.col("old_hash") != F.col("new_hash")))
    )


CONTENT_CHANGES_SQL = """
SELECT job_id, snapshot_date, prev_date, old_hash, new_hash, old_title, new_title FROM (
  SELECT job_id, snapshot_date,
         lag(snapshot_date) OVER w AS prev_date, lag(dedup_hash) OVER w AS old_hash, dedup_hash AS new_hash,
         lag(title) OVER w AS old_title, title AS new_title
  FROM (SELECT DISTINCT job_id, snapshot_date, dedup_hash, title FROM silver_jobs) s
  WINDOW w AS (PARTITION BY job_id ORDER BY snapshot_date)) t
WHERE prev_date IS NOT NULL AND old_hash <> new_hash
"""


def snapshot_changes(silver: DataFrame) -> DataFrame:
    """Postings that appear, disappear or stay between consecutive snapshots.

    Each posting's own previous snapshot comes from a window over its rows; it
    was kept into snapshot S exactly when that previous snapshot is the one
    directly before S. Counts per date then follow from small per-date tables.
    """
    presence = silver.select("job_id", "snapshot_date").distinct()
    own_prev = F.lag("snapshot_date").over(Window.partitionBy("job_id").orderBy("snapshot_date"))
    dates = presence.select("snapshot_date").distinct()
    # One row per snapshot date: small, and ordered in a single task.
    dates = dates.withColumn("prev_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))
    per_date = (
        presence.withColumn("_own_prev", own_prev)
        .join(dates, "snapshot_date")
        .groupBy("snapshot_date", "prev_date")
        .agg(F.count("*").alias("_total"),
             F.count_if(F.col("_own_prev").isNotNull() & (F.col("_own_prev") == F.col("prev_date"))).alias("kept"))
    )
    previous = per_date.select(F.col("snapshot_date").alias("prev_date"), F.col("_total").alias("_prev_total"))
    return per_date.join(previous, "prev_date", "left").select(
        "snapshot_date", "prev_date",
        (F.col("_total") - F.col("kept")).alias("new_postings"),
        (F.coalesce("_prev_total", F.lit(0)) - F.col("kept")).alias("gone_postings"),
        F.col("kept").alias("kept_postings"),
    )


SNAPSHOT_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT job_id, snapshot_date FROM silver_jobs),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
      FROM (SELECT DISTINCT snapshot_date FROM p) x)
SELECT d.snapshot_date, d.prev_date,
       (SELECT count(*) FROM p WHERE p.snapshot_date = d.snapshot_date
          AND job_id NOT IN (SELECT job_id FROM p q WHERE q.snapshot_date IS NOT DISTINCT FROM d.prev_date))
         AS new_postings,
       (SELECT count(*) FROM p WHERE p.snapshot_date IS NOT DISTINCT FROM d.prev_date
          AND job_id NOT IN (SELECT job_id FROM p q WHERE q.snapshot_date = d.snapshot_date)) AS gone_postings,
       (SELECT count(*) FROM p WHERE p.snapshot_date = d.snapshot_date
          AND job_id IN (SELECT job_id FROM p q WHERE q.snapshot_date IS NOT DISTINCT FROM d.prev_date))
         AS kept_postings
FROM d
"""
