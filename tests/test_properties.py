"""Properties: order and partitioning do not change results; keys are unique."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelake.operators import gold, silver
from hirelake.plans import entries as E
from hirelake.plans import reports as R


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=1, max_value=9), st.integers(min_value=0, max_value=1000))
def test_latest_version_ignores_order_and_partitioning(spark, small, parts, seed):
    bronze = spark.read.parquet(f"{small}/bronze_postings.parquet")
    day = E.SNAPSHOT_DATE
    stamp = silver.snapshot_stamp(bronze, day, E._run_time(day))
    base = silver.latest_per_posting(stamp)
    shuffled = silver.latest_per_posting(stamp.orderBy(F.rand(seed)).repartition(parts))
    assert multiset(base) == multiset(shuffled)


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=1, max_value=9), st.integers(min_value=0, max_value=1000))
def test_content_dedup_ignores_order_and_keys_are_unique(spark, small, parts, seed):
    silver_jobs = spark.read.parquet(f"{small}/silver_jobs.parquet")
    base = gold.content_dedup(silver_jobs)
    shuffled = gold.content_dedup(silver_jobs.orderBy(F.rand(seed)).repartition(parts))
    assert multiset(base) == multiset(shuffled)
    assert base.count() == base.select("snapshot_date", "dedup_hash").distinct().count()


def test_source_volume_sums_to_the_snapshot(spark, medium):
    fact = spark.read.parquet(f"{medium}/fact_postings.parquet")
    total = sum(r.postings for r in R.source_volume(fact).collect())
    assert total == R.latest_snapshot(fact).count()


def test_silver_keys_are_unique(spark, small):
    result = E.latest_per_posting(spark, small)
    assert result.count() == result.select("job_id").distinct().count()
