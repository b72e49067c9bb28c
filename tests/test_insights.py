"""History, twins, employers, quality rules and role statistics against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import re
import time

import pytest
from pyspark.sql import functions as F
from hirelake.functions import content_hash, posting_id
from hirelake.operators.employers import employer_master
from hirelake.operators.quality import silver_quality

SILVER = "job_id string, snapshot_date date, is_active boolean, dedup_hash string, title string, description string"


def naive(value):
    return value.replace(tzinfo=None) if isinstance(value, dt.datetime) else value


def phrases(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_employers_are_joined_over_names_and_boards(spark):
    rows = [("ACME Inc", "lever", "acme", "1"), ("acme, inc", "ashby", "a1", "2"), ("Zed", "ashby", "a1", "3"), ("Zed", "ashby", "a1", "4"),
            ("Global", "arbeitnow", "arbeitnow", "5"), ("Other", "arbeitnow", "arbeitnow", "6"), ("漢字", "lever", "", "7"), ("字漢", "lever", "", "8")]
    rows += [(f"Agency {i}", "greenhouse", "hot", f"g{i}") for i in range(50)] + rows[:2]
    got = {r.company: tuple(r)[1:] for r in employer_master(spark.createDataFrame(rows, "company string, source string, board_token string, job_id string")).collect()}
    assert got["ACME Inc"] == ("ACME Inc", "Zed", 1, 4) == (*got["acme, inc"][:2], 1, 4) and got["Zed"] == ("ACME Inc", "Zed", 2, 4)
    assert got["Global"] == ("Global", "Global", 1, 1) and got["漢字"][0] == "漢字" and got["字漢"][0] == "字漢"
    assert got["Agency 7"] == ("Agency 0", "Agency 0", 1, 50) and len(got) == 57


def test_quality_rules_find_what_was_broken(spark, small, tmp_path):
    silver = spark.read.parquet(f"{small}/silver_jobs.parquet").where("snapshot_date = '2025-04-14'").dropDuplicates(["job_id"])
    clean = silver.withColumns({"job_id": posting_id("source", "source_job_id"), "dedup_hash": content_hash("company", "title", "location"),
                                "posted_at": F.lit(None).cast("timestamp")}).limit(6).checkpoint()
    late = F.col("last_seen_at") + F.expr("interval 1 day")
    one = clean.limit(1)
    # Rows broken on purpose for this test.
    broken = one.withColumn("dedup_hash", F.lower("dedup_hash")).unionByName(one.withColumns({"posted_at": late, "first_seen_at": late})).unionByName(
        one.withColumns({"source": F.lit("Lever"), "source_job_id": F.lit("")}))
    rows = clean.unionByName(broken)
    got = {r.rule: (r.checked, r.failed) for r in silver_quality(rows, f"{tmp_path}/bad").collect()}
    assert got == {"missing_id": (9, 1), "repeated_id": (9, 4), "wrong_id": (9, 1), "wrong_hash": (9, 1), "unknown_source": (9, 1),
                   "seen_order": (9, 1), "future_posted": (9, 1)}
    stored = spark.read.parquet(f"{tmp_path}/bad")
    assert stored.count() == 4 and sorted(map(len, (r.broken for r in stored.collect()))) == [1, 2, 3, 4]
