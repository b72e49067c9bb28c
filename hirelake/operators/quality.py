"""Quality rules for Silver snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import content_hash, posting_id
from hirelake.schemas import FEED_SOURCES
from hirelake.sources.snapshots import snapshot_write


def silver_rules() -> dict[str, Column]:
    """What each rule holds against a row; ``copies`` counts the rows of its posting in the snapshot."""
    return {
        "missing_id": F.col("source_job_id").isNull() | (F.col("source_job_id") == ""),
        "repeated_id": F.col("copies") > 1,
        "wrong_id": ~F.col("job_id").eqNullSafe(posting_id("source", "source_job_id")),
        "wrong_hash": ~F.col("dedup_hash").eqNullSafe(content_hash("company", "title", "location")),
        "unknown_source": ~F.col("source").isin(FEED_SOURCES),
        "seen_order": F.col("first_seen_at") > F.col("last_seen_at"),
        "future_posted": F.col("posted_at") > F.col("last_seen_at"),
    }


def broken_rules(silver: DataFrame) -> DataFrame:
    """Silver rows with ``broken``, the names of all rules that a row breaks."""
    # Only postings that repeat come back from the count, so rows stay where they are.
    repeated = silver.groupBy(F.col("snapshot_date").alias("on"), F.col("job_id").alias("id")).agg(F.count("*").alias("copies")).where("copies > 1")
    same = F.col("snapshot_date").eqNullSafe(F.col("on")) & F.col("job_id").eqNullSafe(F.col("id"))
    counted = silver.join(repeated, same, "left").drop("on", "id")
    named = F.array(*(F.when(broken, F.lit(name)) for name, broken in silver_rules().items()))
    return counted.withColumn("broken", F.array_compact(named)).drop("copies")


def silver_quality(silver: DataFrame, quarantine_uri: str) -> DataFrame:
    """Rows checked and failed per snapshot and rule, also for rules without failures.

    Every failing row is written to the quarantine table with the rules it
    breaks; Silver itself is only read.
    """
    judged = broken_rules(silver)
    snapshot_write(judged.where(F.size("broken") > 0), quarantine_uri)
    names = list(silver_rules())
    counts = judged.groupBy("snapshot_date").agg(F.count("*").alias("checked"), *(
        F.count_if(F.array_contains("broken", name)).alias(name) for name in names))
    rules = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.col(n).alias("failed")) for n in names))).alias("r")
    return counts.select("snapshot_date", "checked", rules).select("snapshot_date", "r.rule", "checked", "r.failed")
