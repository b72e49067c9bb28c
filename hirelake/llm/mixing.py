"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole passes over a source come first; the
rest of its budget is filled with documents in the order of exponential keys
scaled by quality, so better documents tend to come first. Budgets are found
by prefix sums over key ranges: only the one range in which a source's budget
runs out is sorted, so a source of any size is shared among tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import checkpoint_root

KEY_RANGES = 4096
MOST_REPEATS = 3
UNKNOWN_QUALITY = 0.5


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; NULL has none."""
    parts = F.split(text, r"[ \t-\r]+")
    outer = (parts[0] == "").cast("long") + (F.element_at(parts, -1) == "").cast("long")
    return F.coalesce(F.greatest(F.size(parts) - outer, F.lit(0)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source, all sources together as many as there are.

    Sources in code point order, NULL last, weigh 1, 2, 3, 1, ...; none gets
    more than ``most_repeats`` times its size. Sources below that limit share
    the rest by weight. One row per source is sorted, not documents.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    sources = sources.withColumn("weight", (place - 1) % 3 + 1).withColumn("most", most_repeats * F.col("source_size"))
    # With sources in the order in which they reach their limit, `level` is the
    # share of one unit of weight if all earlier ones are at their limit.
    reached = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = reached.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weight_left = F.sum("weight").over(reached.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", left / weight_left)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return sources.select("source", "source_size", F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, key: str = "doc_id", text: str = "text", source: str = "source",
                most_repeats: int = MOST_REPEATS, seed: str = "mix") -> DataFrame:
    """One row per document: key, ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words the mix takes of a document, repeats included;
    the last document of a source's budget is taken in part. ``quality`` holds
    positive weights as (key, weight); the largest counts where a key repeats,
    and documents without one weigh UNKNOWN_QUALITY. NULL is a source of its own. Keys depend on document key
    and text alone, so a rerun takes the same; rows alike in both are
    interchangeable. Documents without words, and sources without, take 0.
    """
    checkpoint_root(docs.sparkSession)
    unit = (F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), unit.alias("unit"))
    if quality is None:
        sized = sized.withColumn("weight", F.lit(1.0))
    else:
        weights = quality.toDF("of", "weight").groupBy("of").agg(F.max("weight").alias("weight"))
        sized = sized.join(weights, F.col("key") == F.col("of"), "left").drop("of")
    order = -F.log("unit") / F.coalesce("weight", F.lit(UNKNOWN_QUALITY))
    sized = sized.select("key", "source", "size", order.alias("order")).withColumn(
        "range", F.floor((1 - F.exp(-F.col("order"))) * KEY_RANGES)).checkpoint()
    targets = source_targets(sized, most_repeats).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    by_range = Window.partitionBy("source").orderBy("range")
    ends = sized.groupBy("source", "range").agg(F.sum("size").alias("words")).withColumn("end", F.sum("words").over(by_range))
    plan = targets.alias("t").join(ends.alias("e"), F.col("t.source").eqNullSafe(F.col("e.source")) & (F.col("end") > F.col("rest")), "left")
    last = F.min(F.struct("range", F.col("end") - F.col("words")))
    plan = plan.groupBy("t.source", "source_size", "target", "passes", "rest").agg(last.alias("last")).select(
        F.col("source").alias("of"), "source_size", "target", "passes",
        F.coalesce("last.range", F.lit(KEY_RANGES + 1)).alias("last_range"), (F.col("rest") - F.col("last.col2")).alias("left"))
    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).checkpoint()
    inside = Window.partitionBy("source").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    cut = planned.where(F.col("range") == F.col("last_range")).withColumn(
        "part", F.least("size", F.greatest(F.lit(0), F.col("left") - F.coalesce(F.sum("size").over(inside), F.lit(0)))))
    whole = planned.where(F.col("range") != F.col("last_range")).withColumn(
        "part", F.when(F.col("range") < F.col("last_range"), F.col("size")).otherwise(0))
    return cut.unionByName(whole).select(
        F.col("key").alias(key), "size", "source_size", "target",
        (F.col("passes") * F.col("size") + F.col("part")).cast("long").alias("taken"))
