"""The board registry: which job boards to poll, in registry order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.schemas import FEED_SOURCES, GLOBAL_FEED


def read_boards(spark: SparkSession, uri: str) -> DataFrame:
    """A registry ``(pos, source, token, company)`` from a JSON document whose
    list ``boards`` holds objects with source, token and company."""
    document = spark.read.schema("boards array<struct<source string, token string, company string>>").json(uri, multiLine=True)
    return document.select(F.posexplode("boards").alias("pos", "board")).select(F.col("pos").cast("long"), "board.*")


def board_registry(boards: DataFrame, limit: int = 0) -> DataFrame:
    """Clean a registry ``(pos, source, token, company)`` into the boards to poll.

    Takes the first ``limit`` rows by ``pos`` (all when 0); then lower-cases and
    trims ``source`` and drops unknown sources, which therefore still use up
    places under the limit. Only the first listing of the global feed is kept;
    other repeated boards stay. A NULL token becomes "", other tokens are kept
    exactly; the company hint is kept as given.
    """
    first = boards.orderBy("pos").limit(limit) if limit > 0 else boards
    cleaned = first.select(
        "pos",
        F.trim(F.lower("source")).alias("source"),
        F.coalesce(F.col("token"), F.lit("")).alias("token"),
        "company",
    ).where(F.col("source").isin(*FEED_SOURCES))
    first_global = cleaned.where(F.col("source") == GLOBAL_FEED).select(F.min("pos")).scalar()
    return cleaned.where((F.col("source") != GLOBAL_FEED) | (F.col("pos") == first_global))


BOARD_REGISTRY_SQL = """
WITH c AS (SELECT pos, trim(lower(source)) AS source, coalesce(token, '') AS token, company FROM boards)
SELECT * FROM c WHERE source IN ('greenhouse', 'lever', 'ashby', 'arbeitnow')
  AND (source <> 'arbeitnow' OR pos = (SELECT min(pos) FROM c WHERE source = 'arbeitnow'))
"""
