"""The physical plans the jobs rely on: pushdown, pruning, broadcasts, no Python."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from hirelake.plans import entries as E
from hirelake.plans import reports as R
from hirelake.sources.snapshots import snapshot_write


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_latest_version_limits_before_the_shuffle(spark, small):
    plan = plan_of(E.latest_per_posting(spark, small))
    tree = plan.split("\n\n")[0]
    assert "WindowGroupLimit" in tree
    exchange = tree.index("Exchange")
    assert "Partial" in plan and tree.rindex("WindowGroupLimit") > exchange
    assert "GreaterThanOrEqual(ingest_date" in plan


def test_role_match_broadcasts_the_checked_pattern_table(spark, small):
    plan = plan_of(E.demand_by_role(spark, small))
    assert "BroadcastNestedLoopJoin" in plan and "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["role_leaderboard", "remote_split", "top_companies", "source_volume",
                                  "remote_by_source", "title_search", "company_role_demand", "demand_by_role",
                                  "content_dedup", "latest_per_posting", "silver_types", "posting_clusters"])
def test_no_python_in_reports_and_silver(spark, small, name):
    plan = plan_of(getattr(E, name)(spark, small))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_reports_prune_partitions_and_columns(spark, small, tmp_path):
    fact = spark.read.parquet(f"{small}/fact_postings.parquet")
    uri = str(tmp_path / "fact")
    snapshot_write(fact, uri)
    plan = plan_of(R.top_companies(spark.read.parquet(uri)))
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "= Subquery" in plan
    assert "description" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_html_decoding_is_the_only_python_and_sees_only_candidates(spark, small):
    plan = plan_of(E.greenhouse_postings(spark, small))
    assert plan.count("ArrowEvalPython") >= 1 and "BatchEvalPython" not in plan


def test_bronze_window_prunes_day_folders(spark, small, tmp_path):
    from hirelake.sources import bronze as B
    bronze = spark.read.parquet(f"{small}/bronze_postings.parquet")
    uri = str(tmp_path / "bronze")
    B.bronze_write(bronze, uri)
    lines = B.read_bronze_lines(spark, uri)
    plan = plan_of(B.bronze_window(lines, E.SNAPSHOT_DATE, 30))
    assert "PartitionFilters: [isnotnull(date" in plan
    assert lines.where(F.col("ingest_date") > E.SNAPSHOT_DATE).count() == 0
