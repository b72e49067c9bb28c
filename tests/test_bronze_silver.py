"""Bronze reading, rejects, writing and the Silver snapshot rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from folders import data_folder
from hirelake.operators import silver
from hirelake.plans import entries as E
from hirelake.plans import jobs
from hirelake.sources import bronze as B

UTC = dt.timezone.utc


def test_bronze_write_round_trip_and_partition_replace(spark, small, tmp_path):
    bronze = spark.read.parquet(f"{small}/bronze_postings.parquet")
    target = str(tmp_path / "bronze")
    B.bronze_write(bronze, target)
    back = B.read_bronze(spark, target)
    columns = ["source", "board_token", "source_job_id", "company", "title", "location", "remote",
               "description", "apply_url", "posted_at", "raw_json"]
    assert Counter(tuple(r) for r in back.select(*columns).collect()) == Counter(
        tuple(r) for r in bronze.select(*columns).collect())
    assert back.where(F.col("source_path") != F.col("source")).count() == 0
    day = bronze.select(F.min("ingest_date")).first()[0]
    folders_before = sorted(p.name for p in (tmp_path / "bronze").glob("source=*/date=*"))
    changed = bronze.where((F.col("ingest_date") == day) & (F.col("source") == "lever")).limit(1)
    B.bronze_write(changed, target)
    after = B.read_bronze(spark, target)
    assert after.where((F.col("date_path") == day) & (F.col("source_path") == "lever")).count() == 1
    assert after.where((F.col("date_path") != day) | (F.col("source_path") != "lever")).count() == (
        bronze.where((F.col("ingest_date") != day) | (F.col("source") != "lever")).count())
    assert sorted(p.name for p in (tmp_path / "bronze").glob("source=*/date=*")) == folders_before


def test_bronze_files_take_less_room_than_their_lines(spark, small, tmp_path):
    bronze = spark.read.parquet(f"{small}/bronze_postings.parquet")
    B.bronze_write(bronze, str(tmp_path / "bronze"))
    lines = spark.read.text(str(tmp_path / "bronze"))
    assert lines.count() == bronze.count()
    size = sum(p.stat().st_size for p in (tmp_path / "bronze").rglob("part-*"))
    assert size < lines.select(F.sum(F.octet_length("value"))).first()[0] / 2


# Made-up Bronze rows of the worked pipeline example.
GOLDEN = [
    ("greenhouse", "b", "101", "Acme, Inc.", "Data Engineer", "Remote", True, "2024-01-01T09:00:00+00:00", "2024-01-01"),
    ("greenhouse", "b", "101", "Acme, Inc.", "Senior Data Engineer", "Remote", True, "2024-01-02T09:00:00-05:00",
     "2024-01-02"),
    ("lever", "b", "a1", "ACME inc", "Senior Data-Engineer", "remote", True, "2024-01-01T00:00:00.123000+00:00",
     "2024-01-02"),
    ("ashby", "b", "z9", "Beta", "ML Engineer / Data Engineer", "Berlin", False, None, "2024-01-02"),
    ("arbeitnow", "arbeitnow", "de-1", "Gamma", "DevOps / SRE", "München", None, "junk", "2024-01-02"),
    ("greenhouse", "b", "102", "Beta", "C++ Developer", None, False, None, "2024-01-02"),
    ("lever", "b", "a2", "Beta", "C# Developer", "", False, None, "2024-01-02"),
    ("greenhouse", "b", "", "Beta", "iOS Engineer", None, False, None, "2024-01-02"),
]


def golden_lines(spark):
    rows = []
    for i, (source, token, sid, company, title, location, remote, posted, day) in enumerate(GOLDEN):
        body = dict(source=source, board_token=token, source_job_id=sid, company=company, title=title,
                    location=location, remote=remote, description="d", apply_url="u", posted_at=posted, raw_json="{}")
        rows.append((i, f"bronze/source={source}/date={day}/jobs.json", source, dt.date.fromisoformat(day), 1,
                     json.dumps(body, ensure_ascii=False)))
    rows.append((99, "bronze/source=lever/date=2024-01-02/jobs.json", "lever", dt.date(2024, 1, 2), 2,
                 '{"source": "lever", "title": '))
    return spark.createDataFrame(rows, "line_id bigint, file_path string, source string, ingest_date date, "
                                       "line_no int, line string")


def test_golden_pipeline(spark, tmp_path):
    rules = spark.createDataFrame(
        [("Data Engineer", "data engineer"), ("DevOps Engineer", "devops"), ("DevOps Engineer", "sre"),
         ("Machine Learning Engineer", "ml engineer")], "role string, pattern string")
    day = dt.date(2024, 1, 2)
    silver_rows = jobs.bronze_to_silver(golden_lines(spark), day, None, str(tmp_path / "silver"),
                                        str(tmp_path / "rejects"))
    first_run = sorted(map(tuple, silver_rows.collect()))
    by_id = {r.source_job_id: r for r in silver_rows.collect()}
    assert sorted(by_id) == ["101", "102", "a1", "a2", "de-1", "z9"]
    assert by_id["101"].title == "Senior Data Engineer"
    assert by_id["101"].posted_at.replace(tzinfo=UTC) == dt.datetime(2024, 1, 2, 14, tzinfo=UTC)
    assert by_id["101"].job_id.startswith("996066e3")
    assert by_id["de-1"].is_remote is False and by_id["de-1"].posted_at is None
    rejects = {r.line_id: r.reason for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert rejects == {7: "missing_id", 99: "invalid_json"}
    fact = jobs.silver_to_gold(spark.read.parquet(str(tmp_path / "silver")), rules, day,
                               str(tmp_path / "fact"), str(tmp_path / "demand"))
    source_ids = {r.job_id: sid for sid, r in by_id.items()}
    facts = {source_ids[r.job_id]: r for r in fact.collect()}
    assert sorted(facts) == ["102", "a1", "de-1", "z9"]
    assert facts["a1"].dedup_hash.startswith("5FDDDC9C")
    assert facts["a1"].posted_date_key == dt.date(2024, 1, 1)
    demand = {r.role: r.job_count for r in spark.read.parquet(str(tmp_path / "demand")).collect()}
    assert demand == {"Data Engineer": 1, "DevOps Engineer": 1, "Machine Learning Engineer": 1}
    again = jobs.bronze_to_silver(golden_lines(spark), day, None, str(tmp_path / "silver"),
                                  str(tmp_path / "rejects"))
    assert sorted(map(tuple, again.collect())) == first_run


def test_silver_merge_rules(spark):
    # Made-up Silver and arrival rows, one per merge case.
    run = dt.datetime(2024, 1, 3, 12, tzinfo=UTC)
    old = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)
    base = dict(source="lever", board_token="b", company="c", title="t", location="l", is_remote=False,
                apply_url="u", dedup_hash="h", description="d")
    current = spark.createDataFrame([
        dict(base, job_id="kept", source_job_id="1", posted_at=old, first_seen_at=old, last_seen_at=old,
             is_active=False, snapshot_date=dt.date(2024, 1, 1)),
        dict(base, job_id="newer_current", source_job_id="2", posted_at=run, first_seen_at=old, last_seen_at=old,
             is_active=True, snapshot_date=dt.date(2024, 1, 1)),
        dict(base, job_id="tie", source_job_id="3", posted_at=old, first_seen_at=old, last_seen_at=old,
             is_active=True, snapshot_date=dt.date(2024, 1, 1)),
    ]).select(*silver.SILVER_COLUMNS)
    incoming = spark.createDataFrame([
        dict(base, job_id="newer_current", source_job_id="2", posted_at=old, title="in", ingest_date=dt.date(2024, 1, 3)),
        dict(base, job_id="tie", source_job_id="3", posted_at=old, title="in", ingest_date=dt.date(2024, 1, 3)),
        dict(base, job_id="fresh", source_job_id="4", posted_at=None, title="in", ingest_date=dt.date(2024, 1, 3)),
    ]).select("job_id", "source", "source_job_id", "board_token", "company", "title", "location", "is_remote",
              "apply_url", "posted_at", "dedup_hash", F.lit(run).alias("first_seen_at"),
              F.lit(run).alias("last_seen_at"), F.lit(True).alias("is_active"), "description", "ingest_date",
              F.lit(dt.date(2024, 1, 3)).alias("snapshot_date"))
    merged = {r.job_id: r for r in silver.silver_merge(current, incoming, dt.date(2024, 1, 3), run).collect()}
    shuffled = silver.silver_merge(current, incoming, dt.date(2024, 1, 3), run, broadcast_limit=0)
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, merged.values()))
    assert sorted(merged) == ["fresh", "kept", "newer_current", "tie"]
    assert merged["kept"].is_active is False and merged["kept"].last_seen_at.replace(tzinfo=UTC) == old
    assert merged["newer_current"].title == "t"
    assert merged["newer_current"].last_seen_at.replace(tzinfo=UTC) == run
    assert merged["tie"].title == "in" and merged["tie"].first_seen_at.replace(tzinfo=UTC) == old
    assert merged["fresh"].first_seen_at.replace(tzinfo=UTC) == run
    assert {r.snapshot_date for r in merged.values()} == {dt.date(2024, 1, 3)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_silver_backfill_equals_one_snapshot_at_a_time(spark, scale, tmp_path):
    bronze = spark.read.parquet(f"{data_folder(scale)}/bronze_postings.parquet")
    dates = E.BACKFILL_DATES
    target = str(tmp_path / "silver")
    jobs.silver_backfill(bronze, dates[3:5], target)
    result = jobs.silver_backfill(bronze, dates, target)
    assert result.select("snapshot_date").distinct().count() == len(dates)
    for day in dates:
        window = B.bronze_window(bronze, day, 30)
        one = silver.latest_per_posting(silver.snapshot_stamp(window, day, dt.datetime.combine(
            day, dt.time(12), tzinfo=UTC)))
        assert sorted(map(tuple, result.where(F.col("snapshot_date") == day).collect())) == sorted(
            map(tuple, one.collect()))


def test_versions_stay_one_row_for_all_their_snapshots(spark):
    day = lambda n: dt.date(2025, 3, n)
    rows = [("a", "old", "2025-03-01", day(1)), ("a", "new", "2025-03-03", day(3)), ("a", "older", "2025-02-01", day(4)), ("b", "only", None, day(2))]
    bronze = spark.createDataFrame(
        [("lever", "t", i, "C", title, None, None, None, posted, "d", landed, dt.datetime(2025, 3, 5)) for i, title, posted, landed in rows],
        "source string, board_token string, source_job_id string, company string, title string, location string, remote boolean, "
        "apply_url string, posted_at string, description string, ingest_date date, written_at timestamp")
    versions = lambda **named: sorted((r.title, sorted(d.day for d in r.snapshots)) for r in jobs._latest_for_dates(
        bronze, [day(n) for n in range(1, 8)], 4, **named).collect())
    assert versions() == [("new", [3, 4, 5, 6]), ("old", [1, 2]), ("older", [7]), ("only", [2, 3, 4, 5])]
    assert versions(first_build=True) == [("new", [5, 6]), ("older", [7]), ("only", [5])]


def test_a_backfill_shuffles_rows_by_posting_only(spark, small, tmp_path, monkeypatch):
    written = []
    write = jobs.snapshots_replace
    monkeypatch.setattr(jobs, "snapshots_replace", lambda df, *more, **named: (written.append((df, named)), write(df, *more, **named)))
    jobs.silver_backfill(spark.read.parquet(f"{small}/bronze_postings.parquet"), E.BACKFILL_DATES, f"{tmp_path}/silver")
    (rows, named), = written
    assert not named.get("rebalance")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning") == 2
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_silver_job_reads_bronze_folders(spark, small, tmp_path):
    bronze = spark.read.parquet(f"{small}/bronze_postings.parquet")
    B.bronze_write(bronze, str(tmp_path / "bronze"))
    lines = B.read_bronze_lines(spark, str(tmp_path / "bronze"))
    day = E.SNAPSHOT_DATE
    from_files = jobs.bronze_to_silver(lines, day, None, str(tmp_path / "silver"), str(tmp_path / "rejects"))
    from_table = E.latest_per_posting(spark, small)
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.select(*from_files.columns).collect()))
