"""Reruns, second folders, strict JSON and long chains: what a first run on clean input does not show."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hirelake.functions import lenient_timestamp
from hirelake.operators.graph import connected_components
from hirelake.plans import jobs, reports
from hirelake.sources import bronze as B
from hirelake.sources.catalog import register_table
from hirelake.streaming import jobs as streams
from hirelake.tables import read_table

DAY = dt.date(2025, 4, 29)


def test_a_long_chain_with_shuffled_ids_is_one_component(spark):
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    found = connected_components(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"))
    assert found.count() == 1000
    assert [r.component for r in found.select("component").distinct().collect()] == [0]


def test_a_table_name_follows_its_new_folder(spark, tmp_path):
    for size in (3, 5):
        spark.range(size).withColumn("snapshot_date", F.lit(DAY)).write.partitionBy("snapshot_date").parquet(f"{tmp_path}/{size}")
        register_table(spark, "moved_table", f"{tmp_path}/{size}")
        assert spark.table("moved_table").count() == size
    spark.sql("DROP TABLE moved_table")


def test_gold_rerun_without_role_matches_leaves_no_old_demand(spark, small, tmp_path):
    silver, rules = read_table(spark, small, "silver_jobs"), read_table(spark, small, "role_rules")
    day = silver.select(F.max("snapshot_date")).first()[0]
    fact, demand = f"{tmp_path}/fact", f"{tmp_path}/demand"
    jobs.silver_to_gold(silver, rules, day, fact, demand)
    assert spark.read.parquet(demand).count() > 0
    nothing = spark.createDataFrame([("none", "no title has this")], "role string, pattern string")
    jobs.silver_to_gold(silver, nothing, day, fact, demand)
    assert spark.read.parquet(demand).count() == 0


def test_silver_backfill_again_replaces_only_its_date(spark, small, tmp_path):
    bronze = read_table(spark, small, "bronze_postings")
    days = [DAY - dt.timedelta(days=5), DAY]
    jobs.silver_backfill(bronze, days, str(tmp_path), dates_per_write=1)
    before = spark.read.parquet(str(tmp_path)).groupBy("snapshot_date").count().collect()
    one_id = bronze.where("source_job_id <> ''").where(F.col("ingest_date") == DAY).limit(1)
    jobs.silver_backfill(one_id, [DAY], str(tmp_path))
    assert sorted(spark.read.parquet(str(tmp_path)).groupBy("snapshot_date").count().collect()) == sorted(before)
    jobs.silver_backfill(one_id, [DAY], str(tmp_path), again=True)
    after = {r.snapshot_date: r["count"] for r in spark.read.parquet(str(tmp_path)).groupBy("snapshot_date").count().collect()}
    assert after == {**{r.snapshot_date: r["count"] for r in before}, DAY: 1}


@pytest.mark.parametrize("line", ["{'source_job_id':'1'}", '{"source_job_id":"1"} more', '{"source_job_id":"1"}{"source_job_id":"2"}'])
def test_lines_that_only_begin_as_json_are_rejected(spark, line):
    lines = spark.createDataFrame([(1, "f", 1, DAY, line)], "line_id long, file_path string, line_no int, ingest_date date, line string")
    assert B.bronze_read(lines).count() == 0
    assert [r.reason for r in B.bronze_rejects(lines).collect()] == ["invalid_json"]


def test_a_final_line_break_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2024-01-02\n",), ("2024-01-02",)], "t string")
    assert [r[0] is None for r in rows.select(lenient_timestamp("t")).collect()] == [True, False]


def test_rows_a_microsecond_apart_are_not_repeated(spark, small):
    row = read_table(spark, small, "bronze_postings").limit(1)
    both = row.union(row.withColumn("written_at", F.col("written_at") + F.expr("INTERVAL 1 MICROSECOND")))
    assert [r.repeated_rows for r in B.bronze_quality(both).collect()] == [0]


def test_estimates_stay_within_five_percent_for_every_company(spark):
    fact = spark.range(60_000).select((F.col("id") % 4000).cast("string").alias("company"), F.sha2(F.col("id").cast("string"), 256).alias("job_id"))
    assert reports.approx_company_postings(fact).where("abs(postings_est - 15) > 0.75").count() == 0


def test_streams_read_tables_stored_as_folders(spark, small, tmp_path):
    lines = read_table(spark, small, "bronze_lines")
    lines.repartition(3).write.parquet(f"{tmp_path}/in/bronze_lines.parquet")
    streamed = streams.stream_table(spark, f"{tmp_path}/in", "bronze_lines", lines.schema)
    query = streamed.writeStream.format("memory").queryName("folder_lines").option(
        "checkpointLocation", f"{tmp_path}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_lines").count() == lines.count()
