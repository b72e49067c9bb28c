"""Reports on the Gold marts.

Most reports read a mart's newest snapshot through :func:`latest_snapshot`, a
scalar subquery that Spark pushes into the scan as a filter (and as a partition
filter when the mart is partitioned by ``snapshot_date``). Every sort has
explicit tie-breakers so results are deterministic, limits included.
Percentages are DOUBLE, rounded half up to one decimal in integer arithmetic.

Each report with a plain SQL statement of its result carries it as a
``*_SQL`` constant (DuckDB dialect, tables as views under their own names);
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions import match_key
from hirelake.operators.overlap import shared_pair_counts
from hirelake.operators.patterns import contains_join, distinct_patterns


def latest_snapshot(table: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Rows of ``table`` at its own greatest ``column``, columns unchanged."""
    newest = table.select(F.max(column)).scalar()
    return table.where(F.col(column) == newest)


def share_pct(part: str, whole: str) -> Column:
    """``100 * part / whole`` rounded half up to one decimal, as DOUBLE."""
    return (F.expr(f"(2000 * {part} + {whole}) div (2 * {whole})") / F.lit(10.0)).cast("double")


_SHARE_SQL = "CAST((2000 * {p} + {w}) // (2 * {w}) AS DOUBLE) / 10"

_LATEST_FACT = "(SELECT * FROM fact_postings WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact_postings))"


def role_leaderboard(demand: DataFrame) -> DataFrame:
    """Roles by demand on the demand mart's newest day."""
    return (
        latest_snapshot(demand)
        .select("role", "job_count")
        .orderBy(F.col("job_count").desc(), F.col("role").asc_nulls_last())
    )


ROLE_LEADERBOARD_SQL = """
SELECT role, job_count FROM role_demand
WHERE snapshot_date = (SELECT max(snapshot_date) FROM role_demand)
ORDER BY job_count DESC, role
"""


def remote_split(fact: DataFrame) -> DataFrame:
    """Remote and on-site postings of the newest snapshot with their shares."""
    counts = latest_snapshot(fact).groupBy("is_remote").agg(F.count("*").alias("postings"))
    total = F.sum("postings").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .select("is_remote", "postings", share_pct("postings", "_total").alias("pct"))
        .orderBy(F.col("postings").desc(), F.col("is_remote").asc_nulls_last())
    )


REMOTE_SPLIT_SQL = f"""
WITH c AS (SELECT is_remote, count(*) AS postings FROM {_LATEST_FACT} GROUP BY is_remote)
SELECT is_remote, postings, {_SHARE_SQL.format(p="postings", w="(SELECT sum(postings) FROM c)")} AS pct
FROM c ORDER BY postings DESC, is_remote
"""


def top_companies(fact: DataFrame, limit: int = 20) -> DataFrame:
    """The companies with most postings in the newest snapshot, on raw names."""
    return (
        latest_snapshot(fact)
        .groupBy("company")
        .agg(F.count("*").alias("postings"))
        .orderBy(F.col("postings").desc(), F.col("company").asc_nulls_last())
        .limit(limit)
    )


TOP_COMPANIES_SQL = f"""
SELECT company, count(*) AS postings FROM {_LATEST_FACT}
GROUP BY company ORDER BY postings DESC, company NULLS LAST LIMIT 20
"""


def source_volume(fact: DataFrame) -> DataFrame:
    """Postings per source in the newest snapshot; a merged posting counts for
    its surviving row's source only."""
    return (
        latest_snapshot(fact)
        .groupBy("source")
        .agg(F.count("*").alias("postings"))
        .orderBy(F.col("postings").desc(), F.col("source").asc_nulls_last())
    )


SOURCE_VOLUME_SQL = f"""
SELECT source, count(*) AS postings FROM {_LATEST_FACT}
GROUP BY source ORDER BY postings DESC, source
"""


def remote_by_source(fact: DataFrame) -> DataFrame:
    """Per source: postings, remote postings and the remote share."""
    return (
        latest_snapshot(fact)
        .groupBy("source")
        .agg(F.count("*").alias("postings"), F.count_if(F.col("is_remote")).alias("remote_postings"))
        .select("source", "postings", "remote_postings", share_pct("remote_postings", "postings").alias("remote_pct"))
        .orderBy(F.col("postings").desc(), F.col("source").asc_nulls_last())
    )


REMOTE_BY_SOURCE_SQL = f"""
SELECT source, count(*) AS postings, count(*) FILTER (WHERE is_remote) AS remote_postings,
       {_SHARE_SQL.format(p="count(*) FILTER (WHERE is_remote)", w="count(*)")} AS remote_pct
FROM {_LATEST_FACT} GROUP BY source ORDER BY postings DESC, source
"""


def demand_trend(demand: DataFrame) -> DataFrame:
    """Every day of the demand mart, newest first, then by demand."""
    return demand.select("snapshot_date", "role", "job_count").orderBy(
        F.col("snapshot_date").desc(), F.col("job_count").desc(), F.col("role").asc_nulls_last()
    )


DEMAND_TREND_SQL = """
SELECT snapshot_date, role, job_count FROM role_demand
ORDER BY snapshot_date DESC, job_count DESC, role
"""


def title_search(fact: DataFrame, phrase: str = "data engineer", limit: int = 50) -> DataFrame:
    """The first ``limit`` postings of the newest snapshot, by company, whose
    lower-cased title contains ``phrase`` (a plain substring)."""
    return (
        latest_snapshot(fact)
        .where(F.lower("title").contains(phrase))
        .select("company", "title", "location", "is_remote", "apply_url")
        .orderBy(*[F.col(c).asc_nulls_last() for c in ["company", "title", "location", "is_remote", "apply_url"]])
        .limit(limit)
    )


TITLE_SEARCH_SQL = f"""
SELECT company, title, location, is_remote, apply_url FROM {_LATEST_FACT}
WHERE contains(lower(title), 'data engineer')
ORDER BY company NULLS LAST, title NULLS LAST, location NULLS LAST, is_remote NULLS LAST, apply_url NULLS LAST
LIMIT 50
"""


def remote_trend(fact: DataFrame) -> DataFrame:
    """The remote share of postings in every fact snapshot."""
    return (
        fact.groupBy("snapshot_date")
        .agg(F.count("*").alias("postings"), F.count_if(F.col("is_remote")).alias("remote_postings"))
        .select("snapshot_date", "postings", "remote_postings",
                share_pct("remote_postings", "postings").alias("remote_pct"))
        .orderBy("snapshot_date")
    )


REMOTE_TREND_SQL = f"""
SELECT snapshot_date, count(*) AS postings, count(*) FILTER (WHERE is_remote) AS remote_postings,
       {_SHARE_SQL.format(p="count(*) FILTER (WHERE is_remote)", w="count(*)")} AS remote_pct
FROM fact_postings GROUP BY snapshot_date ORDER BY snapshot_date
"""


def source_trend(fact: DataFrame) -> DataFrame:
    """Postings per source in every fact snapshot."""
    return (
        fact.groupBy("snapshot_date", "source")
        .agg(F.count("*").alias("postings"))
        .orderBy("snapshot_date", F.col("source").asc_nulls_last())
    )


SOURCE_TREND_SQL = """
SELECT snapshot_date, source, count(*) AS postings FROM fact_postings
GROUP BY snapshot_date, source ORDER BY snapshot_date, source
"""


def demand_change(demand: DataFrame) -> DataFrame:
    """Each role's change in demand since its previous day in the mart.

    The window holds one role's days, so its size grows with the number of
    days kept, not with postings.
    """
    by_role = Window.partitionBy("role").orderBy("snapshot_date")
    return demand.select(
        "role", "snapshot_date", "job_count",
        F.lag("snapshot_date").over(by_role).alias("prev_date"),
        F.lag("job_count").over(by_role).alias("prev_count"),
    ).withColumn("change", F.col("job_count") - F.col("prev_count"))


DEMAND_CHANGE_SQL = """
SELECT role, snapshot_date, job_count,
       lag(snapshot_date) OVER w AS prev_date, lag(job_count) OVER w AS prev_count,
       job_count - lag(job_count) OVER w AS change
FROM role_demand WINDOW w AS (PARTITION BY role ORDER BY snapshot_date)
"""


def _latest_roles(fact: DataFrame, rules: DataFrame, *carry: str) -> DataFrame:
    """Newest-snapshot postings joined to every role whose pattern they contain."""
    postings = latest_snapshot(fact).select("job_id", "title_lower", *carry)
    return contains_join(postings, "title_lower", distinct_patterns(rules))


_LATEST_ROLES_SQL = f"""
(SELECT DISTINCT f.*, r.role FROM {_LATEST_FACT} f
 JOIN role_rules r ON r.pattern IS NOT NULL AND contains(f.title_lower, r.pattern))
"""


def company_role_demand(fact: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct postings per raw company and role in the newest snapshot."""
    matched = _latest_roles(fact, rules, "company")
    return matched.groupBy("company", "role").agg(F.count_distinct("job_id").alias("postings"))


COMPANY_ROLE_DEMAND_SQL = f"""
SELECT company, role, count(DISTINCT job_id) AS postings FROM {_LATEST_ROLES_SQL} m
GROUP BY company, role
"""


def company_demand_rank(fact: DataFrame, rules: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` hiring companies of every role in the newest snapshot."""
    demand = company_role_demand(fact, rules)
    order = Window.partitionBy("role").orderBy(F.col("postings").desc(), F.col("company").asc_nulls_last())
    return (
        demand.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("role", F.col("rank").cast("int").alias("rank"), "company", "postings")
    )


COMPANY_DEMAND_RANK_SQL = f"""
SELECT role, rank, company, postings FROM (
  SELECT role, company, postings,
         CAST(row_number() OVER (PARTITION BY role ORDER BY postings DESC, company NULLS LAST) AS INTEGER) AS rank
  FROM ({COMPANY_ROLE_DEMAND_SQL}) d) t
WHERE rank <= 5
"""


def remote_by_role(fact: DataFrame, rules: DataFrame) -> DataFrame:
    """Postings and remote share of every role in the newest snapshot."""
    # Copies of a posting agree on is_remote, so distinct triples are distinct postings.
    matched = _latest_roles(fact, rules, "is_remote").select("job_id", "role", "is_remote").distinct()
    return (
        matched.groupBy("role")
        .agg(F.count("*").alias("postings"), F.count_if(F.col("is_remote")).alias("remote_postings"))
        .select("role", "postings", "remote_postings", share_pct("remote_postings", "postings").alias("remote_pct"))
    )


REMOTE_BY_ROLE_SQL = f"""
SELECT role, count(DISTINCT job_id) AS postings,
       count(DISTINCT job_id) FILTER (WHERE is_remote) AS remote_postings,
       {_SHARE_SQL.format(p="count(DISTINCT job_id) FILTER (WHERE is_remote)", w="count(DISTINCT job_id)")}
         AS remote_pct
FROM {_LATEST_ROLES_SQL} m GROUP BY role
"""


def unmatched_titles(fact: DataFrame, rules: DataFrame) -> DataFrame:
    """Titles of the newest snapshot that match no role pattern, most frequent
    first. Titles are grouped first, so patterns are tested once per distinct
    title rather than once per posting."""
    titles = latest_snapshot(fact).groupBy("title_lower").agg(F.count("*").alias("postings"))
    matched = contains_join(titles.select("title_lower"), "title_lower", distinct_patterns(rules))
    return (
        titles.join(matched.select("title_lower").distinct(), "title_lower", "left_anti")
        .orderBy(F.col("postings").desc(), F.col("title_lower").asc_nulls_last())
    )


UNMATCHED_TITLES_SQL = f"""
SELECT title_lower, count(*) AS postings FROM {_LATEST_FACT} f
WHERE NOT EXISTS (SELECT 1 FROM role_rules r WHERE r.pattern IS NOT NULL AND contains(f.title_lower, r.pattern))
GROUP BY title_lower ORDER BY postings DESC, title_lower
"""


def role_overlap(fact: DataFrame, rules: DataFrame) -> DataFrame:
    """Postings of the newest snapshot that fall into two roles at once, per pair."""
    matched = _latest_roles(fact, rules).select("job_id", "role")
    return shared_pair_counts(matched, "job_id", "role", "role_a", "role_b", "postings")


ROLE_OVERLAP_SQL = f"""
WITH m AS (SELECT DISTINCT job_id, role FROM {_LATEST_ROLES_SQL} x)
SELECT a.role AS role_a, b.role AS role_b, count(DISTINCT a.job_id) AS postings
FROM m a JOIN m b ON a.job_id = b.job_id AND a.role < b.role
GROUP BY a.role, b.role
"""


def top_locations(fact: DataFrame) -> DataFrame:
    """Postings per location of the newest snapshot, spelling variants merged."""
    return (
        latest_snapshot(fact)
        .groupBy(match_key("location").alias("location_key"))
        .agg(F.count("*").alias("postings"), F.count_if(F.col("is_remote")).alias("remote_postings"))
        .orderBy(F.col("postings").desc(), F.col("location_key").asc_nulls_last())
    )


def _match_key_sql(column: str) -> str:
    return f"trim(regexp_replace(lower(coalesce({column}, '')), '[^a-z0-9]+', ' ', 'g'))"


TOP_LOCATIONS_SQL = f"""
SELECT {_match_key_sql("location")} AS location_key, count(*) AS postings,
       count(*) FILTER (WHERE is_remote) AS remote_postings
FROM {_LATEST_FACT} GROUP BY 1
"""


def _age_days(fact: DataFrame) -> Column:
    return F.datediff("snapshot_date", "posted_date_key")


def posting_age_profile(fact: DataFrame) -> DataFrame:
    """Postings of the newest snapshot per source and age bucket in days."""
    age = _age_days(fact)
    bucket = (
        F.when(age < 0, "future").when(age <= 6, "0-6").when(age <= 13, "7-13")
        .when(age <= 29, "14-29").otherwise("30+")
    )
    return latest_snapshot(fact).groupBy("source", bucket.alias("bucket")).agg(F.count("*").alias("postings"))


POSTING_AGE_PROFILE_SQL = f"""
SELECT source,
       CASE WHEN snapshot_date - posted_date_key < 0 THEN 'future'
            WHEN snapshot_date - posted_date_key <= 6 THEN '0-6'
            WHEN snapshot_date - posted_date_key <= 13 THEN '7-13'
            WHEN snapshot_date - posted_date_key <= 29 THEN '14-29'
            ELSE '30+' END AS bucket,
       count(*) AS postings
FROM {_LATEST_FACT} GROUP BY 1, 2
"""


def daily_new_postings(fact: DataFrame) -> DataFrame:
    """Postings of the newest snapshot by posting day and source."""
    return (
        latest_snapshot(fact)
        .groupBy("posted_date_key", "source")
        .agg(F.count("*").alias("postings"))
        .orderBy("posted_date_key", "source")
    )


DAILY_NEW_POSTINGS_SQL = f"""
SELECT posted_date_key, source, count(*) AS postings FROM {_LATEST_FACT}
GROUP BY posted_date_key, source ORDER BY posted_date_key, source
"""


def company_name_variants(fact: DataFrame) -> DataFrame:
    """Companies written in several ways in the newest snapshot.

    The variant list holds distinct spellings, deduplicated before the shuffle,
    so its length does not depend on postings. Names without any Latin letter or
    digit share the empty key; that one list grows with the number of such companies.
    """
    return (
        latest_snapshot(fact)
        .groupBy(match_key("company").alias("company_key_norm"))
        .agg(F.array_sort(F.collect_set("company")).alias("variants"), F.count("*").alias("postings"))
        .where(F.size("variants") >= 2)
    )


COMPANY_NAME_VARIANTS_SQL = f"""
SELECT {_match_key_sql("company")} AS company_key_norm,
       list_sort(list(DISTINCT company)) AS variants, count(*) AS postings
FROM {_LATEST_FACT} GROUP BY 1 HAVING count(DISTINCT company) >= 2
"""


def approx_company_postings(fact: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct postings per raw company over all snapshots.

    HyperLogLog sketches of 2^``log_buckets`` buckets merge map-side, so a company
    holding a large share of rows costs one small sketch per task. Small counts
    are all but exact.
    """
    return fact.groupBy("company").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("job_id", log_buckets)).cast("double").alias("postings_est")
    )


def approx_posting_age_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile posting age per source in the
    newest snapshot, with the exact row count."""
    latest = latest_snapshot(fact)
    quantiles = F.percentile_approx(_age_days(latest), [0.5, 0.9], accuracy)
    return (
        latest.groupBy("source")
        .agg(F.count("*").alias("postings"), quantiles.alias("_q"))
        .select("source", "postings", F.col("_q")[0].cast("double").alias("p50"),
                F.col("_q")[1].cast("double").alias("p90"))
    )


LATEST_SNAPSHOT_SQL = f"SELECT * FROM {_LATEST_FACT} f"
