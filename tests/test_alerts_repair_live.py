"""Alerts for saved searches, repair of stale snapshots and live demand against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from folders import data_folder
from hirelake.functions import utc_instant
from hirelake.operators.alerts import job_alerts
from hirelake.operators.silver import latest_per_posting, snapshot_stamp
from hirelake.plans import entries as E
from hirelake.plans import jobs
from hirelake.sources.bronze import bronze_window
from hirelake.streaming import jobs as streams

DAY = dt.date(2025, 4, 29)


def words(text):
    return {w for w in (part.lstrip("(").rstrip(".,;:!?)") for part in (text or "").lower().split()) if w}


def plain_alerts(facts, searches, most=10):
    dates = sorted({f["snapshot_date"] for f in facts}, reverse=True)
    known = {f["dedup_hash"] for f in facts if f["snapshot_date"] in dates[1:2]}
    new = {f["job_id"]: f for f in facts if f["snapshot_date"] == dates[0] and f["dedup_hash"] not in known}
    first = sorted(new.values(), key=lambda f: (f["posted_at"] is None, -f["posted_at"].timestamp() if f["posted_at"] else 0, f["job_id"]))
    found = [(f, words(f["title"]), words(f["location"])) for f in first]
    got = {}
    for s in searches:
        terms, place = words(s["terms"]), words(s["place"])
        fitting = [f for f, title, location in found if terms and terms <= title and place <= location and (f["is_remote"] or not s["remote_only"])]
        for rank, f in enumerate(fitting[:most], 1):
            got[s["search_id"], rank] = (f["job_id"], f["company"], f["title"], f["location"], f["apply_url"])
    return got


def test_alerts_of_odd_searches(spark):
    fact = spark.createDataFrame(
        [(DAY, f"j{i}", f"h{i}", "A", title, place, i == 1, "u", None) for i, (title, place) in enumerate(
            [("C++ Engineer", None), ("Engineer (C#)", "Berlin, DE"), ("engineer", "")])],
        "snapshot_date date, job_id string, dedup_hash string, company string, title string, location string, is_remote boolean, apply_url string, posted_at timestamp")
    asked = [("engineer  ENGINEER", None, None), ("c++", "", False), ("c#", "berlin", True), (" ", None, True), (None, "Berlin", None), ("engineer", "paris", None), ("title", None, None)]
    searches = spark.createDataFrame([(i, *s) for i, s in enumerate(asked)], "search_id long, terms string, place string, remote_only boolean")
    found = lambda rows: {(r.search_id, r.rank, r.job_id) for r in rows.collect()}
    assert found(job_alerts(fact, searches)) == {(0, 1, "j0"), (0, 2, "j1"), (0, 3, "j2"), (1, 1, "j0"), (2, 1, "j1")}
    assert found(job_alerts(fact, searches, most=1)) == {(0, 1, "j0"), (1, 1, "j0"), (2, 1, "j1")}
    assert found(job_alerts(fact.where("false"), searches)) == found(job_alerts(fact, searches.where("false"))) == set()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repair_equals_one_build_per_date(spark, scale, tmp_path):
    bronze, uri = spark.read.parquet(f"{data_folder(scale)}/bronze_postings.parquet"), f"{tmp_path}/silver"

    def built(day, in_time):
        rows = bronze.where(F.col("written_at") <= F.lit(utc_instant(day))) if in_time else bronze
        return {r.job_id: r for r in latest_per_posting(snapshot_stamp(bronze_window(rows, day), day, utc_instant(day))).collect()}

    def stored():
        files = defaultdict(set)
        rows = defaultdict(dict)
        for r in spark.read.parquet(uri).select("*", F.input_file_name().alias("file")).collect():
            files[r.snapshot_date].add(r.file)
            rows[r.snapshot_date][r.job_id] = r
        return files, rows

    dates = E.BACKFILL_DATES[::3]
    old, new = ({d: built(d, in_time) for d in dates} for in_time in (True, False))
    first = jobs.silver_backfill(bronze, dates, uri, first_build=True)
    assert {(r.snapshot_date, r.job_id): r for r in first.collect()} == {(d, j): r for d in dates for j, r in old[d].items()}
    files, _ = stored()
    found = {r.snapshot_date: r for r in jobs.late_repair(bronze, dates, uri).collect()}
    for d in dates:
        late = bronze_window(bronze, d).where((F.col("source_job_id") != "") & (F.col("written_at") > F.lit(utc_instant(d)))).count()
        added, changed = len(new[d].keys() - old[d].keys()), sum(new[d][j] != r for j, r in old[d].items())
        assert tuple(found[d])[1:] == (late, added, changed, added + changed > 0)
    files_now, rows = stored()
    assert any(r.is_stale for r in found.values())
    for d in dates:
        assert (files_now[d] == files[d]) != found[d].is_stale
        assert {j: r.dedup_hash for j, r in rows[d].items()} == {j: r.dedup_hash for j, r in new[d].items()}
    assert not any(r.is_stale for r in jobs.late_repair(bronze, dates, uri).collect())


def test_repaired_snapshots_are_written_without_a_shuffle(spark, small, tmp_path, monkeypatch):
    bronze, dates = spark.read.parquet(f"{small}/bronze_postings.parquet"), E.BACKFILL_DATES[::4]
    bronze = bronze.withColumn("written_at", F.col("written_at") + F.expr("interval 9 days"))
    jobs.silver_backfill(bronze, dates, f"{tmp_path}/silver", first_build=True)
    written = []
    monkeypatch.setattr(jobs, "snapshots_replace", lambda df, uri, dates, **named: written.append((df, named)))
    assert any(r.is_stale for r in jobs.late_repair(bronze, dates, f"{tmp_path}/silver").collect())
    (rows, named), = written
    assert not named.get("rebalance") and "Exchange" not in rows._jdf.queryExecution().executedPlan().toString().split("Scan ExistingRDD")[0]


def demand(rows):
    return {(r.role, r.job_count, r.snapshot_date) for r in rows.collect()}


@pytest.mark.parametrize("scale, copies", [("sf0.001", 2), ("odd", 20)])
def test_live_demand_equals_a_refresh_after_every_stop(spark, scale, copies, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "BATCHES_PER_COPY", copies)
    folder, source = data_folder(scale), tmp_path / "in"
    lines, rules = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("bronze_lines", "role_rules"))
    # The oldest days come first, then the others in any order, so that the window moves on and late lines arrive.
    days = sorted(r[0] for r in lines.select("ingest_date").distinct().collect())
    later = days[len(days) // 3:]
    random.Random(5).shuffle(later)
    parts = [days[:len(days) // 3], later[:5], later[5:12], later[12:]]
    seen = []
    for i, part in enumerate(parts):
        lines.where(F.col("ingest_date").isin(part)).repartition(2).write.parquet(f"{source}/bronze_lines-{i}.parquet")
        seen += part
        arriving = streams.stream_table(spark, str(source), "bronze_lines", lines.schema)
        got = demand(streams.stream_live_demand(arriving, rules, f"{tmp_path}/live", f"{tmp_path}/checkpoint"))
        so_far = lines.where(F.col("ingest_date").isin(seen))
        assert got and got == demand(jobs.refresh_snapshot(so_far, rules, max(seen), f"{tmp_path}/lake-{i}"))
        assert got == demand(streams.read_live_demand(spark, f"{tmp_path}/live"))


def test_latest_postings_are_written_whole_now_and_then(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "BATCHES_PER_COPY", 3)
    lines = spark.read.parquet(f"{small}/bronze_lines.parquet")
    lines.repartition(5).write.parquet(f"{tmp_path}/in/bronze_lines.parquet")
    arriving = streams.stream_table(spark, f"{tmp_path}/in", "bronze_lines", lines.schema)
    got = streams.stream_latest_postings(arriving, f"{tmp_path}/table", f"{tmp_path}/checkpoint").collect()
    whole = spark.read.parquet(f"{tmp_path}/table/batch_id=3")
    assert whole.count() == whole.select("job_id").distinct().count() > 0.7 * len(got)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, E.stream_latest_postings(spark, small).collect()), key=str)
