"""Deterministic choices of rows for training and scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no classifier learns labels from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def even_sample(rows: DataFrame, key: str, label: str, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label, all rows of rarer labels.

    A row is in when the hash of its key falls under its label's share, so the
    choice needs no sort, does not depend on partitioning and repeats exactly.
    Also returns the number of rows of each label; labels are few by nature
    (languages, classes), so they fit the driver.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    unit = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(per_label / count)).otherwise(share)
    return rows.where(unit < share), counts
