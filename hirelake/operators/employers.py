"""Employers behind the many spellings of their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import match_key
from hirelake.operators.graph import connected_components
from hirelake.schemas import GLOBAL_FEED


def employer_master(fact: DataFrame) -> DataFrame:
    """One row per company as written: its employer, the employer's name, and the postings of both.

    Companies are linked by equal match keys and by posting on the same board,
    through chains of any length. The global feed and an empty board token link
    nothing, nor does the empty key. The name is the spelling with most postings.
    Each group of linked companies is tied to its first one, so a board with very
    many companies adds one link for each.
    """
    companies = fact.select("company", "source", "board_token").distinct()
    on_board = companies.where((F.col("source") != GLOBAL_FEED) & (F.col("board_token") != "")).select(
        "company", F.struct(F.lit("board").alias("kind"), F.col("source").alias("of"), F.col("board_token").alias("name")).alias("group"))
    by_key = companies.select("company", F.struct(F.lit("key").alias("kind"), F.lit("").alias("of"), match_key("company").alias("name")).alias(
        "group")).where("group.name <> ''").distinct()
    grouped = on_board.union(by_key)
    first = grouped.groupBy("group").agg(F.min("company").alias("first"))
    components = connected_components(grouped.join(first, "group").select("company", "first"))
    # A company without any link is not in the graph.
    employers = companies.select("company").distinct().join(components, F.col("company") == F.col("node"), "left").select(
        "company", F.coalesce("component", "company").alias("employer_id"))
    jobs = fact.select("company", "job_id").distinct().join(employers, "company")
    sizes = jobs.groupBy("employer_id", "company").agg(F.count("job_id").alias("company_postings"))
    names = sizes.groupBy("employer_id").agg(F.min(F.struct(-F.col("company_postings"), "company")).getField("company").alias("employer_name"))
    totals = jobs.groupBy("employer_id").agg(F.count_distinct("job_id").alias("employer_postings"))
    return sizes.join(names, "employer_id").join(totals, "employer_id").select(
        "company", "employer_id", "employer_name", "company_postings", "employer_postings")
