"""What content dedup merges: per-source statistics, groups and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.gold import active_postings, content_dedup
from hirelake.operators.overlap import shared_pair_counts


def _latest(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("snapshot_date") == silver.select(F.max("snapshot_date")).scalar())


def dedup_stats(silver: DataFrame) -> DataFrame:
    """Per (snapshot_date, source) of active rows: rows, survivors of content
    dedup and rows merged away."""
    keys = ["snapshot_date", "source"]
    rows = active_postings(silver).groupBy(*keys).agg(F.count("*").alias("silver_rows"))
    kept = content_dedup(silver).groupBy(*keys).agg(F.count("*").alias("kept_rows"))
    return rows.join(kept, keys, "left").select(
        *keys, "silver_rows",
        F.coalesce("kept_rows", F.lit(0)).alias("kept_rows"),
        (F.col("silver_rows") - F.coalesce("kept_rows", F.lit(0))).alias("merged_rows"),
    )


DEDUP_STATS_SQL = """
WITH a AS (SELECT * FROM silver_jobs WHERE is_active),
k AS (SELECT snapshot_date, source, count(*) AS kept_rows FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_date, dedup_hash ORDER BY job_id) AS rn FROM a) t
      WHERE rn = 1 GROUP BY 1, 2),
r AS (SELECT snapshot_date, source, count(*) AS silver_rows FROM a GROUP BY 1, 2)
SELECT r.snapshot_date, r.source, silver_rows, coalesce(kept_rows, 0) AS kept_rows,
       silver_rows - coalesce(kept_rows, 0) AS merged_rows
FROM r LEFT JOIN k ON r.snapshot_date = k.snapshot_date AND r.source = k.source
"""


def cross_source_duplicates(silver: DataFrame) -> DataFrame:
    """Content groups of active rows that span two or more sources, per snapshot."""
    return (
        active_postings(silver)
        .groupBy("snapshot_date", "dedup_hash")
        .agg(F.array_sort(F.collect_set("source")).alias("sources"),
             F.count("*").alias("postings"), F.min("job_id").alias("kept_job_id"))
        .where(F.size("sources") >= 2)
    )


CROSS_SOURCE_DUPLICATES_SQL = """
SELECT snapshot_date, dedup_hash, list_sort(list(DISTINCT source)) AS sources, count(*) AS postings,
       min(job_id) AS kept_job_id
FROM silver_jobs WHERE is_active GROUP BY 1, 2 HAVING count(DISTINCT source) >= 2
"""


def duplicate_groups(silver: DataFrame) -> DataFrame:
    """Content groups of two or more active rows in the newest snapshot, with
    their job ids ascending and the survivor of content dedup."""
    return (
        active_postings(_latest(silver))
        .groupBy("dedup_hash")
        .agg(F.count("*").alias("group_size"), F.array_sort(F.collect_list("job_id")).alias("job_ids"),
             F.min("job_id").alias("kept_job_id"))
        .where(F.col("group_size") >= 2)
    )


DUPLICATE_GROUPS_SQL = """
SELECT dedup_hash, count(*) AS group_size, list_sort(list(job_id)) AS job_ids, min(job_id) AS kept_job_id
FROM silver_jobs WHERE is_active AND snapshot_date = (SELECT max(snapshot_date) FROM silver_jobs)
GROUP BY 1 HAVING count(*) >= 2
"""


def source_overlap(silver: DataFrame) -> DataFrame:
    """Content groups of the newest snapshot shared by each pair of sources."""
    memberships = active_postings(_latest(silver)).select("dedup_hash", "source")
    return shared_pair_counts(memberships, "dedup_hash", "source", "source_a", "source_b", "shared_groups")


SOURCE_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT dedup_hash, source FROM silver_jobs
           WHERE is_active AND snapshot_date = (SELECT max(snapshot_date) FROM silver_jobs))
SELECT a.source AS source_a, b.source AS source_b, count(DISTINCT a.dedup_hash) AS shared_groups
FROM m a JOIN m b ON a.dedup_hash = b.dedup_hash AND a.source < b.source GROUP BY 1, 2
"""
