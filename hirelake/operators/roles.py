"""What sets roles apart: the words of their descriptions, and how long their jobs stay open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.gold import content_dedup
from hirelake.operators.patterns import contains_join, distinct_patterns


def plain_words(text: Column) -> Column:
    """Distinct lower-case words of a text, without brackets and punctuation around them; c++ and c# stay as they are."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\s+")
    return F.array_distinct(F.filter(F.transform(parts, lambda w: F.regexp_replace(w, r"^\(+|[.,;:!?)]+$", "")), lambda w: w != ""))


def _roles_of(titles: DataFrame, rules: DataFrame) -> DataFrame:
    """(job_id, role) from rows of job_id and title."""
    lowered = titles.select("job_id", F.lower("title").alias("title_lower")).distinct()
    return contains_join(lowered, "title_lower", distinct_patterns(rules)).select("job_id", "role").distinct()


def role_keywords(silver: DataFrame, rules: DataFrame) -> DataFrame:
    """Every word of each role's descriptions in the newest snapshot, with its share there and its ``lift``.

    The lift says how many times more frequent the word is among the role's
    postings than among all. Postings are those that content dedup keeps.
    """
    newest = silver.where(F.col("snapshot_date") == silver.select(F.max("snapshot_date")).scalar())
    kept = content_dedup(newest).select("job_id", "title", "description")
    roles = _roles_of(kept, rules)
    everything = kept.agg(F.count("*").alias("all_postings"))
    per_role = roles.groupBy("role").agg(F.count("*").alias("role_postings"))
    words = kept.select("job_id", F.explode(plain_words(F.col("description"))).alias("word"))
    background = words.groupBy("word").agg(F.count("*").alias("word_postings"))
    # One row per posting and role is joined to the words, and counted before anything else is added.
    found = words.join(roles, "job_id").groupBy("role", "word").agg(F.count("*").alias("postings"))
    share = F.col("postings") / F.col("role_postings")
    return found.join(per_role, "role").join(background, "word").join(F.broadcast(everything)).select(
        "role", "word", "postings", share.alias("role_share"), (share / (F.col("word_postings") / F.col("all_postings"))).alias("lift"))


def role_open_time(silver: DataFrame, rules: DataFrame) -> DataFrame:
    """The share of each role's jobs still open at every age at which one closed.

    Jobs still open count up to their age today, so they neither shorten nor
    lengthen the result (a Kaplan-Meier estimate). Those of the first snapshot are
    left out, as nobody knows when they began; absences in between don't close a job.
    """
    # One row per snapshot date: small, and ordered in a single task.
    in_order = Window.orderBy("snapshot_date")
    dates = silver.select("snapshot_date").distinct()
    following = dates.select(F.col("snapshot_date").alias("last"), F.lead("snapshot_date").over(in_order).alias("closed_on"))
    ends = dates.agg(F.min("snapshot_date").alias("oldest"), F.max("snapshot_date").alias("newest"))
    active = silver.where("is_active")
    spans = active.groupBy("job_id").agg(F.min("snapshot_date").alias("start"), F.max("snapshot_date").alias("last"))
    aged = spans.join(F.broadcast(following), "last").join(F.broadcast(ends)).where("start > oldest").select(
        "job_id", F.datediff(F.coalesce("closed_on", "newest"), "start").alias("age_days"), F.col("closed_on").isNotNull().alias("is_closed"))
    counted = aged.join(_roles_of(active, rules), "job_id").groupBy("role", "age_days").agg(
        F.count("*").alias("n"), F.count_if("is_closed").alias("closed"))
    # From here on there is one row per role and age, and no more ages than pairs of snapshots.
    by_age = Window.partitionBy("role").orderBy("age_days")
    at_risk = F.sum("n").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    factor = 1 - F.col("closed") / F.col("at_risk")
    return counted.withColumn("at_risk", at_risk).where("closed > 0").withColumn("factors", F.collect_list(factor).over(by_age)).select(
        "role", "age_days", "at_risk", "closed", F.aggregate("factors", F.lit(1.0), lambda a, b: a * b).alias("share_open"))
