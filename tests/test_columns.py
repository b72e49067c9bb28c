"""Column functions on small hand-made inputs, odd values included."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelake.functions import (
    content_hash,
    epoch_millis_text,
    epoch_seconds_text,
    feed_timestamp_text,
    html_to_text,
    lenient_timestamp,
    match_key,
    posting_id,
    remote_flag,
    utc_date,
)
from hirelake.functions import jsonvalues as J

UTC = dt.timezone.utc


def test_batches_for_python_are_limited_by_bytes(spark):
    @F.pandas_udf("long")
    def batch_bytes(texts: pd.Series) -> pd.Series:
        return pd.Series([texts.str.len().sum()] * len(texts))

    texts = spark.range(100, numPartitions=1).select(F.repeat(F.lit("a"), F.lit(100_000) + F.col("id").cast("int")).alias("text"))
    assert texts.select(batch_bytes("text").alias("n")).agg(F.max("n")).first()[0] < 3_000_000


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def apply(spark, fn, values, kind="string"):
    return [r[0] for r in one_column(spark, values, kind).select(fn(F.col("v"))).collect()]


def test_html_to_text(spark):
    values = ["&lt;p&gt;Hi&lt;/p&gt;", "R&amp;amp;D", "a &lt; b and c &gt; d",
              "<script>x()</script>a&nbsp;b", None, "   ", "&#72;&#x49; &eacute;　x", "no entities <b>bold</b>"]
    assert apply(spark, html_to_text, values) == [
        "Hi", "R&amp;D", "a d", "x() a b", "", "", "HI é x", "no entities bold"]


def test_match_key(spark):
    values = ["Acme, Inc.", "München", "東京", None, "  C++  Developer ", "acme inc"]
    assert apply(spark, match_key, values) == ["acme inc", "m nchen", "", "", "c developer", "acme inc"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=10))
def test_match_key_is_idempotent(spark, texts):
    df = one_column(spark, texts).select(match_key("v").alias("k"))
    once = [r[0] for r in df.collect()]
    twice = [r[0] for r in df.select(match_key("k")).collect()]
    assert once == twice


def test_remote_flag(spark):
    assert apply(spark, remote_flag, ["Not remote", "Berlin", None, "", "REMOTE - EU"]) == [
        True, False, False, False, True]


def test_posting_and_content_ids(spark):
    df = spark.createDataFrame(
        [("greenhouse", "101", "Acme, Inc.", "Data Engineer", "Remote"),
         ("greenhouse", None, "ACME inc", "data-engineer", "remote"),
         ("lever", "x", "Beta", "C++ Developer", None),
         ("lever", "y", "Beta", "C# Developer", "")],
        "source string, id string, company string, title string, location string",
    )
    rows = df.select(posting_id("source", "id"), content_hash("company", "title", "location")).collect()
    import hashlib
    assert rows[0][0] == hashlib.sha256(b"greenhouse|101").hexdigest()
    assert rows[1][0] == hashlib.sha256(b"greenhouse").hexdigest()
    assert rows[0][1] == rows[1][1]
    assert rows[0][1] == hashlib.sha256(b"acme inc|data engineer|remote").hexdigest().upper()
    assert rows[2][1] == rows[3][1]


def test_lenient_timestamps(spark):
    values = ["2024-01-02T03:04:05-04:00", "2025-02-30", "2024-01-02", "2024", "2024-01",
              "2024-01-02 03:04", "2024-01-02T03:04:05.123456Z", "2024-01-02T03:04:05.1234567",
              "03:04:05", "1711929600", "yesterday", None, "2024-01-02T24:00:00", "2024-01-02T03:04:05+05:30"]
    got = apply(spark, lenient_timestamp, values)
    expected = [
        dt.datetime(2024, 1, 2, 7, 4, 5), None, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1),
        dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 3, 4), dt.datetime(2024, 1, 2, 3, 4, 5, 123456),
        None, None, None, None, None, None, dt.datetime(2024, 1, 1, 21, 34, 5),
    ]
    assert got == expected


def test_feed_timestamps(spark):
    values = ["2024-01-02T03:04:05Z", "2024-01-02T03:04:05.123-04:00", "2024-01-02", "2024-01-02 03:04",
              "2024-01-02T03", "2025-02-30", "20240102", "2024-W01-2", "1704164645", " 2024-01-02", None,
              "2024-01-02T03:04:05.000000+01:00", "2024-01-02T03:04:05.1234"]
    assert apply(spark, feed_timestamp_text, values) == [
        "2024-01-02T03:04:05+00:00", "2024-01-02T03:04:05.123000-04:00", "2024-01-02T00:00:00",
        "2024-01-02T03:04:00", "2024-01-02T03:00:00", None, None, None, None, None, None,
        "2024-01-02T03:04:05+01:00", None]


def test_epoch_texts(spark):
    millis = [1704164645123, 1704164645000, 0, -1, 253402300800000, None]
    assert apply(spark, epoch_millis_text, millis, "bigint") == [
        "2024-01-02T03:04:05.123000+00:00", "2024-01-02T03:04:05+00:00", "1970-01-01T00:00:00+00:00",
        "1969-12-31T23:59:59.999000+00:00", None, None]
    seconds = [1704164645, 253402300800, None]
    assert apply(spark, epoch_seconds_text, seconds, "bigint") == ["2024-01-02T03:04:05+00:00", None, None]
    for value in [1704164645123, 0, -1, 1]:
        want = dt.datetime.fromtimestamp(value / 1000, tz=UTC).isoformat()
        assert apply(spark, epoch_millis_text, [value], "bigint") == [want]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 0, tzinfo=UTC),)], "t timestamp")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "body, expected",
    [
        ('{"v": 12}', "12"), ('{"v": 12.0}', "12"), ('{"v": 1.5}', "1.5"), ('{"v": 0}', "0"),
        ('{"v": true}', None), ('{"v": "a1"}', "a1"), ('{"v": ""}', ""), ('{"v": null}', None), ("{}", None),
        ('{"v": [1]}', None),
    ],
)
def test_json_identifier(spark, body, expected):
    df = spark.createDataFrame([(body,)], "b string")
    assert df.select(J.identifier(J.parse("b"), "$.v")).first()[0] == expected


def test_json_text_and_flags(spark):
    df = spark.createDataFrame(
        [('{"t": 12, "f": true}',), ('{"t": {"a": 1}, "f": "true"}',), ('{"t": "x", "f": 1}',), ("{}",)], "b string"
    )
    rows = df.select(J.text(J.parse("b"), "$.t"), J.is_true(J.parse("b"), "$.f")).collect()
    assert [tuple(r) for r in rows] == [(None, True), (None, False), ("x", False), (None, False)]


def test_gram_join_matches_broadcast_join(spark, small):
    from hirelake.operators.patterns import contains_join, distinct_patterns

    fact = spark.read.parquet(f"{small}/fact_postings.parquet").select("job_id", "title_lower")
    extra = spark.createDataFrame([("Short", "qa"), ("Empty", ""), ("Odd", "engineer ")],
                                  "role string, pattern string")
    rules = distinct_patterns(spark.read.parquet(f"{small}/role_rules.parquet").unionByName(extra))
    broadcast = contains_join(fact, "title_lower", rules)
    grams = contains_join(fact, "title_lower", rules, broadcast_limit=0)
    columns = ["job_id", "title_lower", "role", "pattern"]
    assert sorted(map(tuple, grams.select(*columns).collect())) == sorted(
        map(tuple, broadcast.select(*columns).collect()))
    assert broadcast.count() > 0


_PIECES = st.sampled_from(["2024", "1999", "0001", "-", "01", "12", "13", "29", "30", "31", "02", "T", " ", ":",
                           "00", "23", "24", "59", "60", ".", "1", "123", "123456", "1234567", "Z", "+", "-05:00",
                           "+18:00", "+19:00", "+05:30", "x"])


# JSON values of an id, and the text that stands for each.
IDS = [('"a1"', "a1"), ('" "', " "), ('""', ""), ("12", "12"), ("12.0", "12"), ("12.50", "12.5"), ("1e3", "1000"), ("-3.0", "-3"), ("0", "0"),
       ("9223372036854775807", "9223372036854775807"), ("true", None), ("false", None), ("null", None), ('{"a": 1}', None), ("[1]", None)]


def test_identifiers_of_json_values(spark):
    bodies = {f'{{"id": {value}}}': text for value, text in IDS} | {'{"other": 1}': None, "[1]": None, "junk": None}
    rows = one_column(spark, list(bodies)).select("v", J.identifier(J.parse("v"), "$.id")).collect()
    assert {body: got for body, got in rows} == bodies


# HTML, and its plain text: entities are decoded once, then tags go, then white space is collapsed.
PLAIN_TEXTS = [
    (None, ""), ("", ""), (" \t\n", ""), ("a  b\n c", "a b c"), ("<p>One</p><p>Two</p>", "One Two"), ("<b class='x'>bold</b>!", "bold !"),
    ("&lt;i&gt;x&lt;/i&gt;", "x"), ("&amp;lt;i&amp;gt;", "&lt;i&gt;"), ("R&amp;D&nbsp;&#160;&#x2003;team", "R&D team"), ("caf&eacute;", "café"),
    ("&bogus; & co", "&bogus; & co"), ("1 < 2", "1 < 2"), ("<>", "<>"), ("a <b\nc> d", "a d"), ("東京\u3000駅", "東京 駅"),
    ("<script>var a;</script>", "var a;"),
]


def test_plain_text_of_html(spark):
    rows = one_column(spark, [value for value, _ in PLAIN_TEXTS]).select("v", html_to_text("v")).collect()
    assert {value: got for value, got in rows} == dict(PLAIN_TEXTS)
