"""Words and word shingles as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_WORD = r"[^\p{L}\p{N}]+"


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; an empty array for NULL or a text without any."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), NO_WORD), lambda w: w != "")


def shingles(words: Column, width: int) -> Column:
    """Distinct 64-bit hashes of every ``width`` consecutive words; empty for shorter texts."""
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(
        F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width)))))
