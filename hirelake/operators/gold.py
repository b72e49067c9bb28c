"""Silver to Gold: content dedup, fact columns, role matching and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import company_key, utc_date
from hirelake.operators.ordering import first_per_key
from hirelake.operators.patterns import contains_join, distinct_patterns
from hirelake.schemas import FACT_COLUMNS

def active_postings(silver: DataFrame) -> DataFrame:
    """Silver rows with ``is_active`` true, columns unchanged."""
    return silver.where(F.col("is_active"))


def content_dedup(silver: DataFrame) -> DataFrame:
    """One active row per (snapshot_date, dedup_hash): the smallest job_id.

    Merges within a source and across sources alike; inactive rows never win.
    """
    return first_per_key(active_postings(silver), ["snapshot_date", "dedup_hash"], [F.col("job_id").asc()])


def fact_columns(silver: DataFrame) -> DataFrame:
    """Gold fact layout of Silver rows, one row per input row.

    ``company_key`` hashes the raw company; ``posted_date_key`` is the UTC date
    of ``posted_at``, falling back to ``first_seen_at``.
    """
    return silver.select(
        "job_id", "dedup_hash",
        company_key("company").alias("company_key"),
        utc_date(F.coalesce("posted_at", "first_seen_at")).alias("posted_date_key"),
        utc_date("first_seen_at").alias("first_seen_date_key"),
        "source", "board_token", "company", "title",
        F.lower("title").alias("title_lower"),
        "location", "is_remote", "apply_url", "posted_at", "first_seen_at", "last_seen_at",
        F.lit(1).cast("int").alias("posting_count"),
        "snapshot_date",
    ).select(*FACT_COLUMNS)


def fact_rows(silver: DataFrame) -> DataFrame:
    """The fact mart of every snapshot in ``silver``: dedup survivors in fact layout."""
    return fact_columns(content_dedup(silver))


def posting_roles(fact: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (snapshot_date, job_id, role) whose pattern occurs in ``title_lower``.

    Plain case-sensitive substrings with no word boundaries; a NULL pattern
    matches nothing and repeated rules count once. Postings with no match have
    no row.
    """
    postings = fact.select("snapshot_date", "job_id", "title_lower")
    matched = contains_join(postings, "title_lower", distinct_patterns(rules))
    return matched.select("snapshot_date", "job_id", "role").distinct()


def demand_by_role(roles: DataFrame) -> DataFrame:
    """Postings per (snapshot_date, role) from the distinct pairs of
    :func:`posting_roles`; roles without a match have no row."""
    return roles.groupBy("snapshot_date", "role").agg(F.count("*").alias("job_count"))


POSTING_ROLES_SQL = """
SELECT DISTINCT f.snapshot_date, f.job_id, r.role FROM fact_postings f
JOIN role_rules r ON r.pattern IS NOT NULL AND contains(f.title_lower, r.pattern)
"""

DEMAND_BY_ROLE_SQL = f"""
SELECT snapshot_date, role, count(DISTINCT job_id) AS job_count FROM ({POSTING_ROLES_SQL}) p
GROUP BY snapshot_date, role
"""

ACTIVE_POSTINGS_SQL = "SELECT * FROM silver_jobs WHERE is_active"

CONTENT_DEDUP_SQL = """
SELECT snapshot_date, dedup_hash, job_id, source, company, title, location FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, dedup_hash ORDER BY job_id) AS rn
  FROM silver_jobs WHERE is_active) t
WHERE rn = 1
"""

FACT_COLUMNS_SQL = """
SELECT job_id, dedup_hash, md5(coalesce(company, '')) AS company_key,
       CAST(timezone('UTC', coalesce(posted_at, first_seen_at)) AS DATE) AS posted_date_key,
       CAST(timezone('UTC', first_seen_at) AS DATE) AS first_seen_date_key,
       source, board_token, company, title, lower(title) AS title_lower, location, is_remote,
       apply_url, posted_at, first_seen_at, last_seen_at, CAST(1 AS INTEGER) AS posting_count, snapshot_date
FROM silver_jobs
"""
