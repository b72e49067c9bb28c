"""Where each Bronze line ends up in one day's Gold."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import content_hash, posting_id
from hirelake.operators.ordering import first_per_key, latest_version_order
from hirelake.operators.silver import silver_types
from hirelake.sources.bronze import bronze_window, judged_lines


def posting_trace(lines: DataFrame, snapshot_date: date, window_days: int = 30) -> DataFrame:
    """One row per line with its ``outcome`` in the Gold of ``snapshot_date``.

    ``rejected``: it cannot become a Silver row. ``outside``: it landed outside
    the window. ``superseded``: ``taken_line_id`` has a later version of its
    posting. ``merged``: ``fact_job_id`` stands for the same content. ``kept``:
    it became a fact. Of lines alike in every column that Silver compares, the
    smallest ``line_id`` is taken.

    Lines are read twice: once with all that Silver compares, reduced to one line per
    posting before the shuffle, and once for their ids alone.
    """
    judged = judged_lines(lines)
    job_id = posting_id("source", "source_job_id").alias("job_id")
    candidates = silver_types(bronze_window(judged.where("reason IS NULL"), snapshot_date, window_days), "line_id")
    taken = first_per_key(candidates.select(job_id, "*"), ["job_id"], [*latest_version_order(), F.col("line_id").asc()]).select(
        "job_id", F.col("line_id").alias("taken_line_id"), content_hash("company", "title", "location").alias("dedup_hash"))
    facts = taken.groupBy("dedup_hash").agg(F.min("job_id").alias("fact_job_id"))
    ends = taken.join(facts, "dedup_hash").select(F.col("job_id").alias("key"), "taken_line_id", "fact_job_id")

    inside = F.col("ingest_date").between(F.lit(snapshot_date - timedelta(days=window_days - 1)), F.lit(snapshot_date))
    every = judged.select("line_id", "reason", F.coalesce(inside, F.lit(False)).alias("inside"), F.when(F.col("reason").isNull(), job_id).alias("job_id"))
    # Lines without an end get keys of their own, which no id equals, instead of meeting in one task.
    key = F.when(F.col("inside") & F.col("job_id").isNotNull(), F.col("job_id")).otherwise(F.concat(F.lit("line "), F.xxhash64("line_id")))
    outcome = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(~F.col("inside"), "outside")
        .when(F.col("taken_line_id") != F.col("line_id"), "superseded")
        .when(F.col("fact_job_id") != F.col("job_id"), "merged")
        .otherwise("kept")
    )
    return every.withColumn("key", key).join(ends, "key", "left").select(
        "line_id", outcome.alias("outcome"), "job_id", "taken_line_id", "fact_job_id")
