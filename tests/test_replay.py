"""Replaying saved feed pages, and reruns that find nothing for a date."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hirelake.plans import jobs
from hirelake.sources.registry import board_registry
from hirelake.sources.snapshots import snapshot_write

BOARDS = "pos bigint, source string, token string, company string"
PAGES = ("fetch_id bigint, run_id bigint, pos bigint, source string, token string, company string, page int, fetched_at timestamp, "
         "body string, error string")


def page(fetch, run, day, number, titles, following="next", body=None):
    """A made-up page of the global feed."""
    body = body or json.dumps({"data": [{"slug": t, "title": t, "created_at": 1740000000} for t in titles], "links": {"next": following}})
    return (fetch, run, 1, "arbeitnow", "", None, number, dt.datetime(2025, 3, day, 8), body, None)


@pytest.fixture
def boards(spark):
    return spark.createDataFrame([(1, "Arbeitnow", None, None)], BOARDS)


def test_a_run_that_uses_no_page_succeeds_without_postings(spark, boards):
    pages = spark.createDataFrame([page(1, 7, 1, 1, [], body="[]")], PAGES)
    row = jobs.board_health(board_registry(boards), pages).first()
    assert (row.runs, row.failed_runs, row.empty_runs, row.last_ok_run) == (1, 0, 1, 7)


def test_replay_follows_pages_to_any_depth_and_keeps_earlier_days(spark, boards, tmp_path):
    rules = spark.createDataFrame([("Data Engineer", "data"), ("SRE", "sre")], "role string, pattern string")
    first = [page(i, 1, 1, i, [f"data {i}"], "next" if i < 6 else None) for i in range(1, 8)]  # page 7 is not linked
    later = [page(20, 2, 2, 1, ["data 1", "sre"], None), page(21, 3, 2, 1, ["sre", "sre 2"], None)]  # the day's last run counts
    replay = lambda pages, name, **named: {tuple(r) for r in jobs.lake_replay(
        boards, spark.createDataFrame(pages, PAGES), rules, f"{tmp_path}/{name}", **named).collect()}
    one, two = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    want = {(one, "Data Engineer", 6), (two, "Data Engineer", 6), (two, "SRE", 2)}
    assert replay(first + later, "a", max_pages=50) == want == replay(first + later, "a", max_pages=50)
    assert replay(first, "b", dates=[one]) == {(one, "Data Engineer", 2)}


def test_the_newest_runs_are_found_without_moving_postings(spark):
    rows = spark.createDataFrame(
        [("lever", dt.date(2025, 3, d), run, f"{d}-{run}") for d, run in ((1, 1), (1, 2), (2, 3))],
        "source string, ingest_date date, run_id long, description string")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        newest = jobs.newest_runs(rows)
        assert sorted(r.description for r in newest.collect()) == ["1-2", "2-3"]
        assert "SortMergeJoin" not in newest._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)


def test_snapshots_are_compressed_with_zstd(spark, tmp_path):
    row = spark.createDataFrame([(dt.date(2025, 3, 1), "a")], "snapshot_date date, job_id string")
    snapshot_write(row, str(tmp_path / "silver"))
    assert [f.suffixes[-2:] for f in (tmp_path / "silver").glob("*/*.parquet")] == [[".zstd", ".parquet"]]


def test_reruns_without_rows_leave_the_date_empty(spark, small, tmp_path):
    bronze, rules = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("bronze_postings", "role_rules"))
    days = [dt.date(2025, 3, 5), dt.date(2025, 4, 29)]
    build = lambda rows: jobs.silver_backfill(rows, days, f"{tmp_path}/silver", again=True).groupBy("snapshot_date").count().collect()
    assert {r.snapshot_date for r in build(bronze)} == set(days)
    assert {r.snapshot_date for r in build(bronze.where("ingest_date > '2025-03-05'"))} == {days[1]}
    silver = spark.read.parquet(f"{small}/silver_jobs.parquet")
    demand = lambda rules: (jobs.gold_backfill(silver, rules, f"{tmp_path}/fact", f"{tmp_path}/demand", again=True),
                            spark.read.parquet(f"{tmp_path}/demand").count())[1]
    assert demand(rules) > 0 and demand(rules.withColumn("pattern", F.lit("no such title"))) == 0
