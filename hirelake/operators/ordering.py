"""Picking one row per key with an explicit, total ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def latest_version_order() -> list[Column]:
    """Order of Silver candidates for one posting, best first: newest
    ``posted_at`` (NULLs last), then latest landing day, then the remaining
    content ascending with NULLs last, so the choice never depends on row order."""
    return [
        F.col("posted_at").desc_nulls_last(),
        F.col("ingest_date").desc_nulls_last(),
        F.col("board_token").asc_nulls_last(),
        F.col("company").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("location").asc_nulls_last(),
        F.col("is_remote").asc_nulls_last(),
        F.col("apply_url").asc_nulls_last(),
        F.col("description").asc_nulls_last(),
    ]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every key group under ``order``.

    Planned as ``row_number() == 1``, which Spark turns into a partial
    WindowGroupLimit before the shuffle: every map task forwards at most one row
    per key, so a hot key costs no more shuffle than a cold one.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
