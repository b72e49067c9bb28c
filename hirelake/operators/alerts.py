"""New jobs for saved searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.roles import plain_words

MOST_JOBS = 10


def _marked(title: Column, place: Column, remote: Column) -> Column:
    """Title words, place words and the remote flag as one set of marked words."""
    return F.concat(
        F.transform(plain_words(title), lambda w: F.concat(F.lit("title "), w)),
        F.transform(plain_words(place), lambda w: F.concat(F.lit("place "), w)),
        F.when(remote, F.array(F.lit("remote"))).otherwise(F.array().cast("array<string>")),
    )


def new_jobs(fact: DataFrame) -> DataFrame:
    """Facts of the newest snapshot whose content the snapshot before it lacks, each once."""
    dates = [r[0] for r in fact.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).limit(2).collect()]
    newest = fact.where(F.col("snapshot_date") == F.lit(dates[0] if dates else None)).dropDuplicates(["job_id"])
    if len(dates) < 2:
        return newest
    return newest.join(fact.where(F.col("snapshot_date") == F.lit(dates[1])).select("dedup_hash"), "dedup_hash", "left_anti")


def job_alerts(fact: DataFrame, searches: DataFrame, most: int = MOST_JOBS) -> DataFrame:
    """The ``most`` newest of the new jobs that fit each saved search, ``rank`` 1 being the latest posted.

    A job fits when its title has every word of ``terms``, its location every
    word of ``place``, and it is remote if ``remote_only``. Searches without terms
    fit nothing; those without a place fit jobs anywhere.

    Equal searches are answered once. Each different one meets only the jobs
    that have its rarest word, and at most ``most`` jobs of it leave a task.
    """
    jobs = new_jobs(fact)
    words = jobs.select("job_id", "posted_at", _marked(F.col("title"), F.col("location"), F.col("is_remote")).alias("words"))
    asked = searches.where(F.size(plain_words(F.col("terms"))) > 0).select(
        "search_id", F.array_sort(_marked(F.col("terms"), F.col("place"), F.col("remote_only"))).alias("needs"))

    by_word = words.select("*", F.explode("words").alias("word"))
    frequency = by_word.groupBy("word").agg(F.count("*").alias("jobs"))
    # A word that no job has leaves its search without jobs, so the inner join below may find nothing for it.
    rarest = (
        asked.select("needs").distinct().select("needs", F.explode("needs").alias("word"))
        .join(frequency, "word", "left")
        .groupBy("needs").agg(F.min_by("word", F.struct(F.coalesce("jobs", F.lit(0)), "word")).alias("word"))
    )
    fitting = rarest.join(by_word, "word").where(F.size(F.array_except("needs", "words")) == 0)
    newest_first = Window.partitionBy("needs").orderBy(F.col("posted_at").desc_nulls_last(), "job_id")
    best = fitting.select("needs", "job_id", F.row_number().over(newest_first).alias("rank")).where(F.col("rank") <= most)
    shown = best.join(jobs.select("job_id", "company", "title", "location", "apply_url"), "job_id")
    return asked.join(shown, "needs").select("search_id", "rank", "job_id", "company", "title", "location", "apply_url")
