"""Ranked search: the documents that fit each of many texts best, by BM25 in whole numbers.

Only words of the searched texts matter for a score. So each document is reduced
to its bag: how often it has each of those words. Documents with the same bag
and the same length measure are one class with one score. Classes are told
apart by a hash and by the bag itself, scored once, and only those
among an item's best are expanded into their documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.shuffles import frees_shuffles
from hirelake.llm.textarrays import LOWER, RangeHasher, marked_runs, slices
from hirelake.session import checkpoint_root

RESULTS = 50
ITEMS_AT_ONCE = 2_000
_CLASSES_AT_ONCE = 512

_TERM = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_COUNTED = np.dtype([("term", np.uint32), ("count", np.uint32)])


def term_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and the number of terms before each text.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case.
    """
    starts, ends, bounds = marked_runs(offsets, _TERM[data])
    return RangeHasher(LOWER[data]).ranges(starts, ends), bounds


class Searched:
    """The terms of some items: ``terms`` in order, and the numbers of the items that have each."""

    def __init__(self, texts: list[list[str]]) -> None:
        owner, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for number, parts in enumerate(texts):
            encoded = "\n".join(parts).encode()
            terms = np.unique(term_hashes(np.array([0, len(encoded)]), np.frombuffer(encoded, np.uint8))[0])
            owner.append(np.full(len(terms), number))
            found.append(terms)
        terms, self.items = np.concatenate(found), np.concatenate(owner)
        order = np.argsort(terms, kind="stable")
        self.items = self.items[order]
        self.terms, self.first, self.count = np.unique(terms[order], return_index=True, return_counts=True)


def bags(docs: DataFrame, searched: Searched) -> DataFrame:
    """(id, n, bag): a document's number of terms, and the packed counts of those that are searched for."""
    terms = searched.terms

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, data in slices(batch, "text"):
                hashes, bounds = term_hashes(offsets, data)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1) if len(terms) else np.zeros(len(hashes), np.int64)
                known = terms[at] == hashes if len(terms) else np.zeros(len(hashes), bool)
                pairs, times = np.unique(text[known] * len(terms) + at[known], return_counts=True)
                counted = np.zeros(len(pairs), _COUNTED)
                counted["term"], counted["count"] = pairs % max(len(terms), 1), times
                ends = np.searchsorted(pairs, np.arange(len(offsets)) * len(terms))
                yield pa.record_batch([batch.column(0)[rows.start : rows.stop].cast(pa.int64()), pa.array(np.diff(bounds)), pa.array(
                    [counted[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())], names=["id", "n", "bag"])

    return docs.mapInArrow(pack, "id long, n long, bag binary")


def _unpacked(bag: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The counted terms of some bags, and the row that each belongs to."""
    packed = bag.to_pylist()
    counted = np.frombuffer(b"".join(packed), _COUNTED)
    return counted, np.repeat(np.arange(len(packed)), [len(b) // _COUNTED.itemsize for b in packed])


def document_frequencies(packed: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each searched term occurs; one number per term reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch.column(0))[0]["term"].astype(np.int64), minlength=terms)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

    found = np.zeros(terms, np.int64)
    for row in packed.select("bag").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[row["term"]] = row["n"]
    return found


def best_classes(classes: DataFrame, searched: Searched, weights: np.ndarray, items: int, results: int) -> DataFrame:
    """(item, score, hash, first) of each item's best classes within every task.

    Since a class holds one document at least, as many classes as wanted results are enough.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((4, 0), np.int64)
        least = np.ones(items)
        for batch in batches:
            for start in range(0, len(batch), _CLASSES_AT_ONCE):
                block = batch.slice(start, _CLASSES_AT_ONCE)
                hashes, m, first = (block.column(i).to_numpy() for i in (0, 1, 2))
                counted, row = _unpacked(block.column(3))
                term, times = counted["term"].astype(np.int64), counted["count"].astype(np.int64)
                part = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * m[row]))
                # Each part counts for every item with the term. Sums stay exact: they are far below 2**53.
                holders = searched.count[term]
                inside = np.arange(holders.sum()) - np.repeat(np.cumsum(holders) - holders, holders)
                item = searched.items[np.repeat(searched.first[term], holders) + inside]
                scores = np.bincount(np.repeat(row, holders) * items + item, np.repeat(part, holders), len(m) * items).reshape(-1, items)
                row, item = np.nonzero(scores >= least)
                found = np.stack([item, scores[row, item].astype(np.int64), hashes[row], first[row]])
                best = np.concatenate([best, found], axis=1)
                best = best[:, np.lexsort((best[3], -best[1], best[0]))]
                begin = np.searchsorted(best[0], np.arange(items))
                best = best[:, np.arange(best.shape[1]) - begin[best[0]] < results]
                full = np.bincount(best[0], minlength=items) == results
                last = np.searchsorted(best[0], np.arange(items), "right") - 1
                least[full] = best[1][last[full]]
        yield pa.record_batch([pa.array(column) for column in best], names=["item", "score", "hash", "first"])

    return classes.select("hash", "m", "first", "bag").mapInArrow(score, "item long, score long, hash long, first long")


def _search(docs: DataFrame, texts: list[list[str]], results: int) -> DataFrame:
    """(item, rank, id, score) for the texts of some items, numbered from 0."""
    searched = Searched(texts)
    packed = bags(docs, searched).checkpoint()
    documents, terms = packed.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = document_frequencies(packed, len(searched.terms))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in frequencies], np.int64)
    length = F.expr(f"50L + (50L * n * {documents}L) div {max(terms, 1)}L")
    members = packed.where(F.octet_length("bag") > 0).select("id", length.alias("m"), "bag").select(
        "*", F.xxhash64("m", "bag").alias("hash"))
    classes = members.groupBy("hash", "m", "bag").agg(F.min("id").alias("first"))
    by_item = Window.partitionBy("item")
    chosen = best_classes(classes, searched, weights, len(texts), results).withColumn(
        "place", F.row_number().over(by_item.orderBy(F.desc("score"), "first"))).where(F.col("place") <= results).checkpoint()
    # At most `results` hashes per item, whatever the number of documents.
    wanted = F.broadcast(chosen.select("hash").distinct())
    in_class = Window.partitionBy("hash", "m", "bag").orderBy("id")
    expanded = members.join(wanted, "hash").withColumn("member", F.row_number().over(in_class)).where(F.col("member") <= results)
    expanded = expanded.withColumn("first", F.min("id").over(in_class)).select("hash", "first", "id")
    ranked = expanded.join(chosen, ["hash", "first"]).withColumn("rank", F.row_number().over(by_item.orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= results).select("item", "rank", "id", "score")


@frees_shuffles
def search(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
           item_text: str = "text", results: int = RESULTS) -> DataFrame:
    """The ``results`` best documents of each item: item key, ``rank`` from 1, document key and ``score``.

    Only scores above 0 count; equal ones go by ascending key. All documents
    with terms count for the statistics. Document keys are integers, and rows
    without one are left out; rows with equal keys are ranked each. Items with
    equal keys are one item with the terms of all, and NULL is a key like any
    other. Items are searched for in blocks of ITEMS_AT_ONCE.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    asked = items.select(F.col(item_key).alias("item"), F.coalesce(item_text, F.lit("")).alias("text")).groupBy("item").agg(
        F.collect_set("text").alias("texts")).checkpoint()
    blocks = max(1, -(-asked.count() // ITEMS_AT_ONCE))
    found = []
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).orderBy("item").collect()
        names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(block)], f"item long, name {asked.schema['item'].dataType.simpleString()}")
        found.append(_search(texts, [r["texts"] for r in block], results).join(F.broadcast(names), "item").select(
            F.col("name").alias(item_key), F.col("rank").cast("int").alias("rank"), F.col("id").alias(key), "score"))
    return reduce(DataFrame.union, found)
