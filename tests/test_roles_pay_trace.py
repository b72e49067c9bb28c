"""Suggested roles, pay, the trace of lines and the fields of feeds against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F
from folders import data_folder
from hirelake.operators.pay import pay_by_role
from hirelake.operators.patterns import contains_join, distinct_patterns
from hirelake.operators.suggestions import role_suggestions, suggest_roles
from hirelake.plans import jobs
from hirelake.plans.trace import posting_trace
from hirelake.sources.feed_schema import feed_schema

DAY = dt.date(2025, 4, 29)


def test_roles_of_held_out_titles(spark):
    fact, rules = (spark.read.parquet(f"{data_folder('sf0.1')}/{t}.parquet") for t in ("fact_postings", "role_rules"))
    titles = fact.select(F.col("title_lower").alias("title")).distinct()
    known = contains_join(titles, "title", distinct_patterns(rules)).select("title", "role").distinct()
    held_out = F.crc32("title") % 4 == 2
    found = suggest_roles(known.where(held_out).select("title").distinct(), known.where(~held_out))
    roles = defaultdict(set)
    for row in known.where(held_out).collect():
        roles[row.title].add(row.role)
    right = sum(r.role in roles[r.title] for r in found.collect()) / len(roles)
    most_frequent = max(Counter(role for own in roles.values() for role in own).values()) / len(roles)
    assert len(roles) > 50 and right > 0.9 > 2 * most_frequent


def test_suggestions_go_to_unmatched_postings_only(spark):
    titles = ["data engineer berlin", "senior data engineer", "frontend developer", "frontend designer", "engineer, big-data", "designer of pages", "漢字", "", None]
    fact = spark.createDataFrame([(DAY, f"j{i}", t) for i, t in enumerate(titles)] * 2, "snapshot_date date, job_id string, title_lower string")
    rules = spark.createDataFrame([("Data", "data engineer"), ("Front", "frontend"), ("Front", "frontend"), ("Front", None)], "role string, pattern string")
    got = {r.job_id: r for r in role_suggestions(fact, rules).collect()}
    assert {job: r.role for job, r in got.items()} == {"j4": "Data", "j5": "Front", "j6": "Data", "j7": "Data", "j8": "Data"}
    assert got["j4"].confidence > 0.8 and got["j6"].confidence == pytest.approx(0.5)
    assert role_suggestions(fact, rules.where("false")).count() == 0 == role_suggestions(fact.where("false"), rules).count()


def is_number(value):
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def plain_pay(payloads, rules):
    newest = {}
    for row in sorted(payloads, key=lambda r: (r["fetched_at"], r["payload_id"])):
        try:
            body = json.loads(row["body"])
        except ValueError:
            continue
        key = body.get("id") if isinstance(body, dict) else None
        if is_number(key) or isinstance(key, str) and key:
            newest[row["token"], str(key)] = body
    pay = defaultdict(list)
    for body in newest.values():
        own, compensation = defaultdict(list), body.get("compensation")
        tiers = compensation.get("compensationTiers") if isinstance(compensation, dict) else None
        for tier in tiers if isinstance(tiers, list) else []:
            parts = tier.get("components") if isinstance(tier, dict) else None
            for part in parts if isinstance(parts, list) else []:
                if isinstance(part, dict) and part.get("compensationType") == "Salary":
                    low, high, names = part.get("minValue"), part.get("maxValue"), (part.get("currencyCode"), part.get("interval"))
                    if is_number(low) and is_number(high) and all(isinstance(n, str) and n for n in names):
                        own[names] += [(low, high)]
        title = body.get("title").lower() if isinstance(body.get("title"), str) else None
        for role in {r for r, pattern in rules if title is not None and pattern is not None and pattern in title}:
            for names, ends in own.items():
                pay[role, *names].append((min(low for low, _ in ends), max(high for _, high in ends)))
    return {key: (len(ends), median(low for low, _ in ends), median(high for _, high in ends)) for key, ends in pay.items()}


def test_pay_of_odd_payloads(spark):
    # Payloads made up for this test.
    salary = {"compensationType": "Salary", "currencyCode": "EUR", "interval": "1 YEAR", "minValue": 10, "maxValue": 20.5}
    tiers = lambda *parts: {"compensationTiers": [None, 3, {"components": None}, {"components": [7, *parts]}]}
    bodies = [
        {"id": 1, "title": "Data Engineer", "compensation": tiers(salary, salary | {"minValue": 5}, salary | {"minValue": "4"}, salary | {"interval": ""})},
        {"id": "2", "title": "DATA engineer", "compensation": tiers(salary | {"minValue": 12, "maxValue": 30})},
        {"id": "3", "title": "data engineer", "compensation": tiers(salary)}, {"id": "3", "title": "data engineer", "compensation": None},
        {"id": 4, "title": 5, "compensation": tiers(salary)}, {"id": True, "title": "data engineer", "compensation": tiers(salary)},
        [{"id": 5}], {"id": "", "title": "data engineer", "compensation": tiers(salary)}, {"id": 6, "title": "data engineer", "compensation": [salary]},
    ]
    now = dt.datetime(2025, 4, 1)
    rows = [(i, "t", now, json.dumps(b)) for i, b in enumerate(bodies)] + [(99, "t", now, "{"), (100, "t", now, '{"id": 1} x')]
    payloads = spark.createDataFrame(rows, "payload_id long, token string, fetched_at timestamp, body string")
    rules = spark.createDataFrame([("Data", "data engineer"), ("Data", "data"), ("Data", "data")], "role string, pattern string")
    assert [tuple(r) for r in pay_by_role(payloads, rules).collect()] == [("Data", "EUR", "1 YEAR", 2, 8.5, 25.25)]


def test_trace_takes_the_smallest_of_equal_lines(spark):
    line = lambda key, **more: json.dumps({"source": "lever", "source_job_id": key, "company": "A", "title": "T"} | more)
    lines = [(7, DAY, line("1")), (3, DAY, line("1")), (4, DAY, line("1", raw_json="x")), (5, DAY, line("2")), (6, DAY - dt.timedelta(30), line("1")), (8, DAY, None)]
    table = spark.createDataFrame([(i, "f", 0, day, text) for i, day, text in lines], "line_id long, file_path string, line_no int, ingest_date date, line string")
    got = {r.line_id: r for r in posting_trace(table, DAY).collect()}
    first, second = sorted([3, 5], key=lambda i: got[i].job_id)
    assert {i: r.outcome for i, r in got.items()} == {7: "superseded", 4: "superseded", 6: "outside", 8: "rejected", first: "kept", second: "merged"}
    assert got[7].taken_line_id == got[4].taken_line_id == 3 and got[second].fact_job_id == got[first].job_id


def test_silver_job_parses_its_lines_once(spark, small, tmp_path, monkeypatch):
    plans, replace = [], jobs.snapshot_replace

    def watched(rows, *place):
        plans.append(rows._jdf.queryExecution().withCachedData().toString())
        replace(rows, *place)

    monkeypatch.setattr(jobs, "snapshot_replace", watched)
    jobs.bronze_to_silver(spark.read.parquet(f"{small}/bronze_lines.parquet"), DAY, None, f"{tmp_path}/s", f"{tmp_path}/r")
    assert len(plans) == 2 and all("InMemoryRelation" in plan for plan in plans)


def test_fields_of_odd_bodies(spark):
    bodies = ['{"a b": {"": [1, 2.0, null]}, "A B": "{}"}', '[[true], {"x": 1e999}]', "NaN", '{"a": 1} 2', "", "[" * 100_000, None]
    pages = spark.createDataFrame([(i, "lever", 5 - i, b, None) for i, b in enumerate(bodies)] * 2, "fetch_id long, source string, run_id long, body string, error string")
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in feed_schema(pages).collect()}
    assert got == {("", "object"): (1, 1, 5, 5), ("a b", "object"): (1, 1, 5, 5), ("a b.", "array"): (1, 1, 5, 5), ("a b.[]", "number"): (1, 2, 5, 5),
                   ("a b.[]", "null"): (1, 1, 5, 5), ("A B", "string"): (1, 1, 5, 5), ("", "array"): (1, 1, 4, 4), ("[]", "array"): (1, 1, 4, 4),
                   ("[][]", "boolean"): (1, 1, 4, 4), ("[]", "object"): (1, 1, 4, 4), ("[].x", "number"): (1, 1, 4, 4)}
