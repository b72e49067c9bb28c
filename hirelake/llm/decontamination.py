"""Finding benchmark items inside documents of any length.

An item counts as contained when a document holds at least four fifths of its
word shingles. Items are partitioned by size, and each is indexed by its
smallest shingle hashes (a MinHash sketch) - one more than an item of its
partition may miss. So a document that contains an item shares at least one
entry of its sketch, however long the document is, and no leak is lost.
Candidates are then verified by exact containment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.joins import broadcast_if_small
from hirelake.llm.shingles import plain_words, shingles
from hirelake.llm.shuffles import frees_shuffles

CONTAINED_FROM = 0.8
WIDTH = 5


def item_sketches(items: DataFrame, threshold: float = CONTAINED_FROM) -> DataFrame:
    """Add the size partition of each item and its sketch of smallest shingle hashes."""
    size = F.size("item_shingles")
    most = F.pow(F.lit(2.0), F.ceil(F.log2(size)))
    return items.withColumn("sketch", F.slice(F.array_sort("item_shingles"), F.lit(1), (
        F.floor((1 - threshold) * most + 1e-9) + 1).cast("int")))


@frees_shuffles
def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", threshold: float = CONTAINED_FROM) -> DataFrame:
    """One row per document and item it contains: both keys, ``n_shingles`` of the item and ``containment``.

    Shingles are five words (runs of letters and digits, lower case). An item
    of fewer words is looked up as one shingle of its own length; items and
    documents without words match nothing. Repeated items count once each by
    key and text; the result has no repeated rows.
    """
    worded = items.select(F.col(item_key).alias("item"), plain_words(F.col(item_text)).alias("item_words")).where(
        F.size("item_words") > 0).distinct().select(
        "*", F.least(F.size("item_words"), F.lit(WIDTH)).alias("width"), F.xxhash64("item", "item_words").alias("number"))
    widths = sorted(r.width for r in worded.select("width").distinct().collect())
    texts = docs.select(F.col(key).alias("doc"), plain_words(F.col(text)).alias("words"))
    found, sets = [], []
    for width in widths:
        sized = worded.where(F.col("width") == width).withColumn("item_shingles", shingles(F.col("item_words"), width))
        sized = sized.select("number", "item", "width", "item_shingles")
        # The index holds two numbers an entry; whole shingle sets are joined to the candidates only.
        index = broadcast_if_small(item_sketches(sized, threshold).select("number", F.explode("sketch").alias("hash")))
        found.append(texts.select("doc", F.explode(shingles(F.col("words"), width)).alias("hash")).join(
            index, "hash").select("doc", "number").distinct())
        sets.append(sized)
    if not found:
        found = [texts.select("doc", F.lit(0).cast("long").alias("number")).where("false")]
        sets = [worded.select("number", "item", "width", F.array().cast("array<bigint>").alias("item_shingles"))]
    candidates = reduce(DataFrame.unionByName, found).join(reduce(DataFrame.unionByName, sets), "number").checkpoint()
    held = texts.withColumnRenamed("doc", "held_doc").join(broadcast_if_small(candidates), F.col("held_doc").eqNullSafe(F.col("doc")))
    there = F.lit(None)
    for width in widths:
        there = F.when(F.col("width") == width, shingles(F.col("words"), width)).otherwise(there)
    there = there if widths else F.array().cast("array<bigint>")
    verified = held.select(
        F.col("doc").alias(key), F.col("item").alias(item_key), F.size("item_shingles").cast("long").alias("n_shingles"),
        (F.size(F.array_intersect("item_shingles", there)) / F.size("item_shingles")).alias("containment"))
    return verified.where(F.col("containment") >= threshold - 1e-9).distinct()
