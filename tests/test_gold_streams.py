"""Snapshot writes, Gold jobs, table registration, streams and clusters."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from folders import data_folder
from hirelake.operators import gold, graph
from hirelake.plans import entries as E
from hirelake.plans import jobs
from hirelake.plans import reports as R
from hirelake.session import checkpoint_root
from hirelake.sources import catalog
from hirelake.sources.snapshots import snapshot_read, snapshot_write, written_snapshots
from hirelake.streaming import jobs as streams


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_snapshot_write_replaces_only_written_dates(spark, small, tmp_path):
    silver = spark.read.parquet(f"{small}/silver_jobs.parquet")
    target = str(tmp_path / "silver")
    snapshot_write(silver, target)
    stored = spark.read.parquet(target).select(*silver.columns)
    assert multiset(stored) == multiset(silver) and stored.schema == silver.schema
    dates = sorted(written_snapshots(spark, target))
    day = dates[0]
    changed = snapshot_read(silver, day).withColumn("title", F.lit("changed"))
    snapshot_write(changed, target)
    snapshot_write(silver.limit(0), target)
    after = spark.read.parquet(target).select(*silver.columns)
    assert multiset(snapshot_read(after, day)) == multiset(changed)
    assert multiset(after.where(F.col("snapshot_date") != day)) == multiset(
        silver.where(F.col("snapshot_date") != day))


def test_silver_to_gold_matches_mart_rules(spark, small, tmp_path):
    silver, rules = [spark.read.parquet(f"{small}/{t}.parquet") for t in ("silver_jobs", "role_rules")]
    day = silver.select(F.max("snapshot_date")).first()[0]
    fact = jobs.silver_to_gold(silver, rules, day, str(tmp_path / "fact"), str(tmp_path / "demand"))
    expected = gold.fact_columns(gold.content_dedup(silver.where(F.col("snapshot_date") == day)))
    assert multiset(fact.select(*expected.columns)) == multiset(expected)
    assert fact.select("dedup_hash").distinct().count() == fact.count()
    demand = spark.read.parquet(str(tmp_path / "demand"))
    assert multiset(demand.select("snapshot_date", "role", "job_count")) == multiset(
        gold.demand_by_role(gold.posting_roles(expected, rules)))


def test_gold_backfill_restart_gives_same_contents(spark, small, tmp_path):
    silver, rules = [spark.read.parquet(f"{small}/{t}.parquet") for t in ("silver_jobs", "role_rules")]
    dates = sorted(r[0] for r in silver.select("snapshot_date").distinct().collect())
    fact_uri, demand_uri = str(tmp_path / "fact"), str(tmp_path / "demand")
    jobs.gold_backfill(silver.where(F.col("snapshot_date") <= dates[2]), rules, fact_uri, demand_uri)
    full = jobs.gold_backfill(silver, rules, fact_uri, demand_uri)
    assert multiset(full.select(*gold.FACT_COLUMNS)) == multiset(gold.fact_rows(silver))
    demand = spark.read.parquet(demand_uri).select("snapshot_date", "role", "job_count")
    assert multiset(demand) == multiset(gold.demand_by_role(gold.posting_roles(gold.fact_rows(silver), rules)))


def test_register_sees_partitions_added_later(spark, small, tmp_path):
    fact = spark.read.parquet(f"{small}/fact_postings.parquet")
    uri = str(tmp_path / "fact")
    first_day = fact.select(F.min("snapshot_date")).first()[0]
    snapshot_write(fact.where(F.col("snapshot_date") == first_day), uri)
    catalog.register_table(spark, "test_fact", uri)
    assert spark.table("test_fact").count() == fact.where(F.col("snapshot_date") == first_day).count()
    snapshot_write(fact, uri)
    catalog.register_table(spark, "test_fact", uri)
    seen = {r.snapshot_date: r.rows for r in catalog.partition_rows(spark, ["test_fact"]).collect()}
    assert seen == {r[0]: r[1] for r in fact.groupBy("snapshot_date").count().collect()}
    snapshot_write(fact.withColumn("extra", F.lit(1)), uri)
    catalog.register_table(spark, "test_fact", uri)
    assert "extra" in spark.table("test_fact").columns
    assert spark.table("test_fact").count() == fact.count()


def test_refresh_snapshot_resumes(spark, small, tmp_path):
    lines, rules = [spark.read.parquet(f"{small}/{t}.parquet") for t in ("bronze_lines", "role_rules")]
    day = E.SNAPSHOT_DATE
    lake = str(tmp_path / "lake")
    first = multiset(jobs.refresh_snapshot(lines, rules, day, lake, run="morning"))
    again = multiset(jobs.refresh_snapshot(lines, rules, day, lake, run="morning"))
    assert first == again and first
    silver = spark.read.parquet(f"{lake}/silver/jobs")
    fact = gold.fact_rows(silver)
    expected = gold.demand_by_role(gold.posting_roles(fact, rules)).select("role", "job_count", "snapshot_date")
    assert first == multiset(expected)


def split_into_files(spark, folder, name, target, parts=4, seed=7):
    """Copy one table into several shuffled files, to arrive as several batches."""
    rows = spark.read.parquet(f"{folder}/{name}.parquet").collect()
    random.Random(seed).shuffle(rows)
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{target}/tmp{i}")
        written = next((target / f"tmp{i}").glob("*.parquet"))
        written.rename(target / f"{name}-{i}.parquet")
    return schema


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_latest_postings_equals_batch(spark, scale, tmp_path):
    folder = data_folder(scale)
    schema = split_into_files(spark, folder, "bronze_lines", tmp_path)
    lines = streams.stream_table(spark, str(tmp_path), "bronze_lines", schema)
    got = streams.stream_latest_postings(lines, str(tmp_path / "table"), str(tmp_path / "ck"))
    batch = streams.latest_candidates(spark.read.parquet(f"{folder}/bronze_lines.parquet"))
    from hirelake.operators.ordering import first_per_key, latest_version_order
    expected = first_per_key(batch, ["job_id"], latest_version_order())
    assert multiset(got) == multiset(expected.select(*got.columns))


@pytest.mark.parametrize("query, name", [
    (E.stream_role_demand, "fact_postings"),
    (E.stream_latest_postings, "bronze_lines"),
    (E.stream_ingest_counts, "bronze_lines"),
    (E.live_demand, "bronze_lines"),
])
def test_a_backlog_of_small_files_is_one_batch(spark, small, tmp_path, query, name):
    source, root = tmp_path / "in", Path(checkpoint_root(spark).removeprefix("file:"))
    spark.read.parquet(f"{small}/{name}.parquet").repartition(4).write.parquet(f"{source}/{name}.parquet")
    spark.read.parquet(f"{small}/role_rules.parquet").write.parquet(f"{source}/role_rules.parquet")
    before = set(root.glob("stream-*/checkpoint/commits/[0-9]*"))
    assert multiset(query(spark, str(source))) == multiset(query(spark, small))
    # One batch for the four files, and one for the single file.
    assert len(set(root.glob("stream-*/checkpoint/commits/[0-9]*")) - before) == 2


def test_stream_role_demand_equals_batch(spark, small, tmp_path):
    schema = split_into_files(spark, small, "fact_postings", tmp_path)
    rules = spark.read.parquet(f"{small}/role_rules.parquet")
    fact = streams.stream_table(spark, str(tmp_path), "fact_postings", schema)
    got = streams.stream_role_demand(fact, rules, str(tmp_path / "demand"), str(tmp_path / "ck"))
    batch = gold.demand_by_role(gold.posting_roles(spark.read.parquet(f"{small}/fact_postings.parquet"), rules))
    assert multiset(got.select("snapshot_date", "role", "job_count")) == multiset(batch)


def test_posting_clusters_on_a_long_chain(spark):
    # A chain a0-a1-...-a40 linked pairwise through hashes, listed in shuffled order.
    links = [(f"a{i:02d}", f"h{i}") for i in range(40)] + [(f"a{i + 1:02d}", f"h{i}") for i in range(40)]
    random.Random(3).shuffle(links)
    silver = spark.createDataFrame(links, "job_id string, dedup_hash string").repartition(5)
    got = {r.job_id: (r.cluster_id, r.cluster_size) for r in graph.posting_clusters(silver).collect()}
    assert got == {f"a{i:02d}": ("a00", 41) for i in range(41)}


def test_approximate_reports_within_tolerance(spark, medium):
    fact = spark.read.parquet(f"{medium}/fact_postings.parquet")
    exact = {r[0]: r[1] for r in fact.groupBy("company").agg(F.count_distinct("job_id")).collect()}
    for r in R.approx_company_postings(fact).collect():
        assert abs(r.postings_est - exact[r.company]) <= 0.05 * exact[r.company]
    latest = R.latest_snapshot(fact).withColumn("age", F.datediff("snapshot_date", "posted_date_key"))
    for r in R.approx_posting_age_quantiles(fact).collect():
        ages = sorted(x[0] for x in latest.where(F.col("source") == r.source).select("age").collect())
        assert r.postings == len(ages)
        for q, got in [(0.5, r.p50), (0.9, r.p90)]:
            exact_q = next(a for i, a in enumerate(ages) if (i + 1) / len(ages) >= q)
            assert abs(got - exact_q) <= max(0.1 * abs(exact_q), 1)


def _hold_back(folder, name, keep):
    files = sorted(folder.glob(f"{name}-*.parquet"))
    held = folder.parent / f"held-{name}"
    held.mkdir()
    for f in files[keep:]:
        f.rename(held / f.name)
    return held


def _release(held, folder):
    for f in held.iterdir():
        f.rename(folder / f.name)


def test_stream_latest_postings_restart_keeps_state(spark, small, tmp_path):
    source = tmp_path / "in"
    schema = split_into_files(spark, small, "bronze_lines", source)
    held = _hold_back(source, "bronze_lines", 2)
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    streams.stream_latest_postings(streams.stream_table(spark, str(source), "bronze_lines", schema), table, ck)
    _release(held, source)
    got = streams.stream_latest_postings(streams.stream_table(spark, str(source), "bronze_lines", schema), table, ck)
    from hirelake.operators.ordering import first_per_key, latest_version_order
    batch = streams.latest_candidates(spark.read.parquet(f"{small}/bronze_lines.parquet"))
    expected = first_per_key(batch, ["job_id"], latest_version_order())
    assert multiset(got) == multiset(expected.select(*got.columns))


def test_stream_role_demand_restart_without_double_counting(spark, small, tmp_path):
    source = tmp_path / "in"
    schema = split_into_files(spark, small, "fact_postings", source)
    held = _hold_back(source, "fact_postings", 2)
    rules = spark.read.parquet(f"{small}/role_rules.parquet")
    out, ck = str(tmp_path / "demand"), str(tmp_path / "ck")
    streams.stream_role_demand(streams.stream_table(spark, str(source), "fact_postings", schema), rules, out, ck)
    _release(held, source)
    got = streams.stream_role_demand(streams.stream_table(spark, str(source), "fact_postings", schema), rules, out, ck)
    batch = gold.demand_by_role(gold.posting_roles(spark.read.parquet(f"{small}/fact_postings.parquet"), rules))
    assert multiset(got.select("snapshot_date", "role", "job_count")) == multiset(batch)


def test_landing_to_reports_end_to_end(spark, small, tmp_path):
    """Saved pages -> Bronze folders -> Silver -> Gold -> a report, all from files."""
    from hirelake.sources import bronze as B

    boards, pages = [spark.read.parquet(f"{small}/{t}.parquet") for t in ("boards", "feed_pages")]
    rules = spark.read.parquet(f"{small}/role_rules.parquet")
    bronze_uri = str(tmp_path / "bronze")
    runs = sorted(r[0] for r in pages.select("run_id").distinct().collect())[-3:]
    for run in runs:
        jobs.land_bronze(boards, pages, bronze_uri, run_id=run)
    lines = B.read_bronze_lines(spark, bronze_uri)
    day = lines.select(F.max("ingest_date")).first()[0]
    silver = jobs.bronze_to_silver(lines, day, None, str(tmp_path / "silver"), str(tmp_path / "rejects"))
    assert silver.count() == silver.select("job_id").distinct().count() > 0
    fact = jobs.silver_to_gold(spark.read.parquet(str(tmp_path / "silver")), rules, day,
                               str(tmp_path / "fact"), str(tmp_path / "demand"))
    assert fact.count() == fact.select("dedup_hash").distinct().count()
    leaderboard = R.role_leaderboard(spark.read.parquet(str(tmp_path / "demand")))
    expected = gold.demand_by_role(gold.posting_roles(fact, rules))
    assert multiset(leaderboard) == multiset(expected.select("role", "job_count"))
