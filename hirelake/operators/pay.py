"""Pay by role, from the pay ranges that postings publish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import jsonvalues as J
from hirelake.operators.ordering import first_per_key
from hirelake.operators.patterns import contains_join, distinct_patterns


def salaries(posting: Column) -> Column:
    """The salary ranges in a posting's JSON, from every tier of its compensation.

    A range needs both ends as numbers, and a currency and an interval as text.
    """
    nothing = F.array().cast("array<variant>")
    tiers = F.coalesce(F.try_variant_get(posting, "$.compensation.compensationTiers", "array<variant>"), nothing)
    parts = F.flatten(F.transform(tiers, lambda tier: F.coalesce(F.try_variant_get(tier, "$.components", "array<variant>"), nothing)))
    ranges = F.transform(parts, lambda part: F.struct(
        J.text(part, "$.compensationType").alias("kind"), J.nonempty_text(part, "$.currencyCode").alias("currency"),
        J.nonempty_text(part, "$.interval").alias("pay_interval"),
        J.number(part, "$.minValue").alias("low"), J.number(part, "$.maxValue").alias("high")))
    return F.filter(ranges, lambda r: (r["kind"] == "Salary") & r["currency"].isNotNull() & r["pay_interval"].isNotNull()
                    & r["low"].isNotNull() & r["high"].isNotNull())


def latest_salaries(payloads: DataFrame) -> DataFrame:
    """Title and salary ranges of each posting as last fetched, also when it no longer has any.

    A posting is a board's ``token`` and an ``id``; rows that are no JSON object with
    a usable id are left out. Only these few values of a body are shuffled.
    """
    parsed = payloads.select("token", "fetched_at", "payload_id", J.parse("body").alias("posting"))
    read = parsed.select("token", "fetched_at", "payload_id", J.identifier(F.col("posting"), "$.id").alias("id"),
                         F.lower(J.text(F.col("posting"), "$.title")).alias("title"), salaries(F.col("posting")).alias("salaries"))
    newest = [F.col("fetched_at").desc_nulls_last(), F.col("payload_id").desc_nulls_last()]
    return first_per_key(read.where("id <> ''"), ["token", "id"], newest).select("token", "id", "title", "salaries")


def pay_by_role(payloads: DataFrame, rules: DataFrame) -> DataFrame:
    """Median lower and upper ends of what each role pays, per currency and pay interval.

    A posting's pay spans all of its ranges in one currency and interval; nothing is converted.
    """
    pay = latest_salaries(payloads).select("token", "id", "title", F.inline("salaries")).groupBy(
        "token", "id", "title", "currency", "pay_interval").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    per_role = contains_join(pay, "title", distinct_patterns(rules)).select(
        "token", "id", "role", "currency", "pay_interval", "low", "high").distinct()
    return per_role.groupBy("role", "currency", "pay_interval").agg(
        F.count("*").alias("postings"), F.median("low").alias("pay_low"), F.median("high").alias("pay_high"))
