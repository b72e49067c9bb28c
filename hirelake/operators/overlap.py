"""Counting pairs of items that share a group, without emitting pairs per group.

Each group's distinct items are collected into a sorted set (bounded by the
item domain: a handful of sources or roles). Groups are then counted per
distinct set, and only those few set rows are expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pairs(items: str) -> F.Column:
    """All (a, b) with a before b in the sorted array column ``items``."""
    return F.expr(
        f"flatten(transform(sequence(0, size({items}) - 2), "
        f"i -> transform(slice({items}, i + 2, size({items})), b -> named_struct('a', {items}[i], 'b', b))))"
    )


def shared_pair_counts(memberships: DataFrame, group: str, item: str,
                       first: str, second: str, count_name: str) -> DataFrame:
    """For every pair of different items (first < second), the number of groups
    holding both. ``memberships`` has columns ``group`` and ``item``; repeats
    and NULL items are ignored."""
    sets = (
        memberships.where(F.col(item).isNotNull())
        .groupBy(group)
        .agg(F.array_sort(F.collect_set(item)).alias("_items"))
        .where(F.size("_items") >= 2)
    )
    per_set = sets.groupBy("_items").agg(F.count("*").alias("_groups"))
    pairs = per_set.select(F.explode(_pairs("_items")).alias("_pair"), "_groups")
    return pairs.groupBy(F.col("_pair.a").alias(first), F.col("_pair.b").alias(second)).agg(
        F.sum("_groups").cast("long").alias(count_name)
    )
