"""Dropping lines that many documents have, such as menus, notices and signatures.

Lines found in enough documents go into an index of compact arrays, cut into
shards by hash. A minimal perfect hash gives each of them a slot of its own; the
slot holds a fingerprint, which tells the line from all others, and the number of
its documents. Documents look their lines up in these arrays, so that after the
counting no line is shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.shuffles import frees_shuffles
from hirelake.llm.textarrays import LOWER, SPACE, RangeHasher, mix, slices
from hirelake.session import checkpoint_root

LEAST_DOCUMENTS = 10
# One shard takes about 9 MB, so 256 MB at most are sent to the executors at once.
SHARD_LINES = 1_000_000
SHARDS_AT_ONCE = 28

_COUNT_BITS = np.uint64(16)
_MOST_COUNTED = (1 << 16) - 1


class PerfectHash:
    """Gives each of a set of distinct 64-bit keys its own slot, counted from 0 without gaps.

    A key takes its bit in the first bit array unless another key wants the same
    one; those left over try the next array. The slot is the number of bits taken before.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray) -> None:
        self.sizes, self.words = sizes, words
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, arrays, left = [], [np.zeros(0, np.uint8)], keys
        while len(left):
            size = 64 * (len(left) // 32 + 1)
            at = cls._places(left, len(sizes), size)
            taken = np.bincount(at, minlength=size) == 1
            arrays.append(np.packbits(taken, bitorder="little"))
            sizes.append(size)
            left = left[~taken[at]]
        return cls(np.array(sizes, np.int64), np.concatenate(arrays).view(np.uint64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for a key outside the set, -1 or another key's."""
        found, waiting, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + self._places(keys[waiting], level, size)
            word, bit = self.words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            taken = (word & bit) != 0
            found[waiting[taken]] = (self._before[at >> 6] + np.bitwise_count(word & (bit - np.uint64(1))))[taken]
            waiting, start = waiting[~taken], start + size
        return found


class LineCounts:
    """How many documents have a line, for the indexed lines of some shards."""

    def __init__(self, shards: int, rows: list) -> None:
        self._shards = shards
        self._parts = {r["shard"]: (PerfectHash(np.array(r["sizes"], np.int64), np.frombuffer(r["words"], np.uint64)),
                                    np.frombuffer(r["entries"], np.uint64)) for r in rows}

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, 0 where it is not indexed."""
        counts, shard = np.zeros(len(keys), np.int64), keys % np.uint64(self._shards)
        for number, (slots, entries) in self._parts.items():
            at = np.flatnonzero(shard == number)
            slot = slots.slots(keys[at])
            at, entry = at[slot >= 0], entries[slot[slot >= 0]]
            same = (entry ^ keys[at]) >> _COUNT_BITS == 0
            counts[at[same]] = (entry[same] & np.uint64(_MOST_COUNTED)).astype(np.int64)
        return counts


def split_lines(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, key) of every line and the number of lines before each text.

    A key is a hash of the line without outer white space, A-Z in lower case; 0 for a blank one.
    """
    breaks = np.flatnonzero(data == 10)
    # An empty text is a line as well, and so is what follows the last line break.
    starts, ends = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([breaks, offsets[1:]]))
    bounds = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    solid = np.flatnonzero(~SPACE[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
    filled = first <= last
    keys = np.zeros(len(starts), np.uint64)
    keys[filled] = RangeHasher(LOWER[data]).ranges(solid[first[filled]], solid[last[filled]] + 1)
    return starts, ends, keys, bounds


def count_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """(line, documents): in how many rows each distinct non-blank line occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in slices(batch, "text"):
                _, _, keys, bounds = split_lines(offsets, data)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))[keys != 0]
                keys = keys[keys != 0]
                order = np.lexsort((row, keys))
                row, keys = row[order], keys[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
                lines, documents = np.unique(keys[new], return_counts=True)
                yield pa.record_batch([pa.array(lines.view(np.int64)), pa.array(documents)], names=["line", "documents"])

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "line long, documents long").groupBy("line").agg(
        F.sum("documents").alias("documents"))


def index_lines(counts: DataFrame, shards: int) -> DataFrame:
    """One row of arrays per shard: the ``sizes`` and ``words`` of its perfect hash, and the ``entries`` in slot order."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["line"].to_numpy().view(np.uint64)
        hashed = PerfectHash.build(keys)
        entries = np.zeros(len(keys), np.uint64)
        known = np.minimum(rows["documents"].to_numpy(), _MOST_COUNTED).astype(np.uint64)
        entries[hashed.slots(keys)] = (keys >> _COUNT_BITS << _COUNT_BITS) | known
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "sizes": [hashed.sizes], "words": [hashed.words.tobytes()],
                             "entries": [entries.tobytes()]})

    # The remainder of the unsigned hash, as the lookup takes it.
    half = F.shiftrightunsigned("line", 1) % shards * 2 + F.col("line").bitwiseAND(1)
    return counts.withColumn("shard", (half % shards).cast("int")).groupBy("shard").applyInPandas(
        build, "shard int, sizes array<long>, words binary, entries binary")


def _without(kept_lines: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> bytes:
    return b"\n".join(data[s:e].tobytes() for s, e in zip(starts[kept_lines], ends[kept_lines], strict=True))


@frees_shuffles
def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """One row per document: key, ``n_lines``, ``n_dropped`` and ``kept_text``.

    A line goes from every document if at least ``least_documents`` rows have it,
    compared without outer ASCII white space and with A-Z in lower case; blank
    lines stay. A NULL or empty text is one blank line. Rows are documents,
    whatever their key, and other columns are left out. Should the index outgrow
    what is sent to the executors at once, its shards are applied one group after another.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    shared = count_lines(docs, text).where(F.col("documents") >= least_documents).checkpoint()
    shards = -(-shared.count() // SHARD_LINES)
    index = index_lines(shared, shards).checkpoint() if shards else None
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"), F.lit(0).alias("n_lines"),
                       F.lit(0).alias("n_dropped"))
    for start in range(0, max(shards, 1), SHARDS_AT_ONCE):
        rows = rows.checkpoint() if start else rows
        group = index.where(F.col("shard").between(start, start + SHARDS_AT_ONCE - 1)).collect() if shards else []
        sent = spark.sparkContext.broadcast([r.asDict() for r in group])

        @F.arrow_udf("struct<lines long, dropped long, kept string>")
        def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = LineCounts(max(shards, 1), sent.value)
            for batch in batches:
                lines, dropped, kept = [], [], []
                for _, offsets, data in slices(pa.record_batch([batch], names=["text"]), "text"):
                    starts, ends, keys, bounds = split_lines(offsets, data)
                    stays = known.of(keys) < min(least_documents, _MOST_COUNTED)
                    gone = np.diff(np.concatenate([[0], np.cumsum(~stays)])[bounds])
                    lines.append(np.diff(bounds))
                    dropped.append(gone)
                    kept += [_without(np.flatnonzero(stays[a:b]) + a, starts, ends, data) if n else None
                             for a, b, n in zip(bounds[:-1], bounds[1:], gone, strict=True)]
                none = [np.zeros(0, np.int64)]
                yield pa.StructArray.from_arrays([pa.array(np.concatenate(lines or none)), pa.array(np.concatenate(dropped or none)),
                                                  pa.array(kept, pa.binary()).cast(pa.string())], ["lines", "dropped", "kept"])

        rows = rows.withColumn("found", look_up("text")).select(
            "key", F.coalesce("found.kept", "text").alias("text"), F.greatest("n_lines", "found.lines").alias("n_lines"),
            (F.col("n_dropped") + F.col("found.dropped")).alias("n_dropped"))
    return rows.select(F.col("key").alias(key), "n_lines", "n_dropped", F.col("text").alias("kept_text"))
