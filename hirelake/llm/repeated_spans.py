"""Removing passages that an earlier document already has, byte for byte.

A suffix array finds repeats by prefix doubling: positions are ranked by short
prefixes, then by pairs of ranks at growing offsets, and a position is dropped as
soon as its rank is unique. Here Spark does the ranking as grouping by the hash
of a prefix, and ranks runs of neighbouring positions together:

1. Every 50-byte window is named by the smallest hash of its 16-byte parts.
   Neighbouring windows mostly share a name and form a run. Names that occur
   in one document only are unique and dropped.
2. The remaining runs are ranked by all their bytes. A run that an earlier
   document has too is repeated as a whole.
3. Where a passage begins or ends, runs differ though some of their windows
   agree. Windows of those names are named again, by longer parts, which cuts
   runs shorter and leaves out nearly all that agree by chance. The shorter runs
   are ranked by all their bytes too.
4. Only for the names of shorter runs that still differ, single windows are
   ranked by their 50 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.joins import broadcast_if_small
from hirelake.llm.shuffles import frees_shuffles
from hirelake.llm.textarrays import RangeHasher, slices
from hirelake.session import stored

LENGTH = 50
PART = 16
LONG_PART = 42


def _packed(texts: DataFrame) -> DataFrame:
    """(id, packed, size): compressed texts, since each is sent to other executors several times."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [value.as_buffer() for value in batch.column(1)]
            yield pa.record_batch([
                batch.column(0), pa.array([pa.compress(d, "zstd", asbytes=True) for d in data], pa.binary()),
                pa.array([d.size for d in data], pa.int64())], names=["id", "packed", "size"])

    return texts.select("id", "text").mapInArrow(pack, "id long, packed binary, size long")


def _joined(texts: DataFrame, found: DataFrame) -> DataFrame:
    """What was ``found`` in texts, with the packed texts.

    Always by a shuffle: after a broadcast, one task would pack and unpack texts
    at once, in two Python workers that both take memory.
    """
    return _packed(texts).join(found.hint("merge"), "id")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put ``text`` in the place of the columns packed and size, which come last."""
    for batch in batches:
        packed, sizes = batch.column("packed"), batch.column("size").to_numpy()
        texts = [pa.decompress(p.as_buffer(), int(n), "zstd", asbytes=True) if n else b"" for p, n in zip(packed, sizes, strict=True)]
        yield pa.record_batch([*batch.columns[:-2], pa.array(texts, pa.large_binary())], names=[*batch.schema.names[:-2], "text"])


def window_runs(offsets: np.ndarray, data: np.ndarray, part: int = PART) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, windows, name) of each run of neighbouring windows with equal names, within one text.

    A window's name is the smallest hash of its parts of ``part`` bytes, with the last bit free for a mark.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none
    least = RangeHasher(data).windows(part)
    width, reach = 1, LENGTH - part + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.zeros(len(least), bool)
    starts[0] = True
    starts[1:] = least[1:] != least[:-1]
    windows = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    valid = np.zeros(len(least) + 1, np.int64)
    filled = windows > 0
    starts[offsets[:-1][filled]] = True
    np.add.at(valid, offsets[:-1][filled], 1)
    np.add.at(valid, (offsets[:-1] + windows)[filled], -1)
    at = np.flatnonzero(starts & (np.cumsum(valid[:-1]) > 0))
    row = np.searchsorted(offsets, at, "right") - 1
    last = (offsets[:-1] + windows)[row]
    end = np.minimum(np.append(at[1:], len(least)), last)
    return row, at, end - at, least[at].view(np.int64) & ~1


def _names(texts: DataFrame) -> DataFrame:
    """(name, id): the distinct window names of each text."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for rows, offsets, data in slices(batch, "text"):
                row, _, _, names = window_runs(offsets, data)
                order = np.lexsort((names, row))
                row, names = row[order], names[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (names[1:] != names[:-1])
                yield pa.record_batch([pa.array(names[new]), pa.array(ids[rows][row[new]])], names=["name", "id"])

    return texts.mapInArrow(name, "name long, id long")


def _runs(texts: DataFrame) -> DataFrame:
    """(id, name, seen, start, windows, whole) of the runs whose name is in the text's array ``names``.

    ``whole`` is a hash of all bytes of the run; ``seen`` tells that a text with
    a smaller id has the name too, which a name's last bit marks in ``names``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unpacked(batches):
            ids, shared = batch.column(0).to_numpy(), batch.column(1)
            for rows, offsets, data in slices(batch, "text"):
                row, start, windows, names = window_runs(offsets, data)
                bounds = np.searchsorted(row, np.arange(len(offsets)))
                kept, seen = np.zeros(len(row), bool), np.zeros(len(row), bool)
                for i in range(len(offsets) - 1):
                    own, wanted = names[bounds[i] : bounds[i + 1]], shared[rows.start + i].values.to_numpy()
                    seen[bounds[i] : bounds[i + 1]] = np.isin(own | 1, wanted)
                    kept[bounds[i] : bounds[i + 1]] = np.isin(own, wanted & ~1)
                row, start, windows, names = row[kept], start[kept], windows[kept], names[kept]
                whole = RangeHasher(data).ranges(start, start + windows + LENGTH - 1).view(np.int64)
                yield pa.record_batch([
                    pa.array(ids[rows][row]), pa.array(names), pa.array(seen[kept]), pa.array(start - offsets[row]),
                    pa.array(windows), pa.array(whole)], names=["id", "name", "seen", "start", "windows", "whole"])

    return texts.select("id", "names", "packed", "size").mapInArrow(
        cut, "id long, name long, seen boolean, start long, windows long, whole long")


def _pieces(texts: DataFrame) -> DataFrame:
    """(id, at, piece): the stretches of each text that its ``runs`` cover, with the byte where each begins."""

    def clip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unpacked(batches):
            ids, wanted = batch.column(0).to_numpy(), batch.column(1)
            for rows, offsets, data in slices(batch, "text"):
                runs = wanted[rows.start : rows.stop]
                first, count = (runs.flatten().field(f).to_numpy() for f in ("start", "windows"))
                first = first + np.repeat(offsets[:-1], runs.value_lengths().to_numpy())
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, first, 1)
                np.add.at(change, first + count, -1)
                edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
                start, end = edges[::2], edges[1::2] + LENGTH - 1
                row = np.searchsorted(offsets, start, "right") - 1
                cut = [data[i:j].tobytes() for i, j in zip(start, end, strict=True)]
                yield pa.record_batch([pa.array(ids[rows][row]), pa.array(start - offsets[row]), pa.array(cut, pa.binary())],
                                      names=["id", "at", "piece"])

    return texts.select("id", "runs", "packed", "size").mapInArrow(clip, "id long, at long, piece binary")


def _shorter_runs(pieces: DataFrame) -> DataFrame:
    """(name, id, at, start, windows, whole): the runs of each piece by longer parts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for rows, offsets, data in slices(batch, "piece"):
                row, start, windows, names = window_runs(offsets, data, LONG_PART)
                whole = RangeHasher(data).ranges(start, start + windows + LENGTH - 1).view(np.int64)
                yield pa.record_batch([
                    pa.array(names), pa.array(ids[rows][row]), pa.array(at[rows][row]), pa.array(at[rows][row] + start - offsets[row]),
                    pa.array(windows), pa.array(whole)], names=["name", "id", "at", "start", "windows", "whole"])

    return pieces.select("id", "at", "piece").mapInArrow(cut, "name long, id long, at long, start long, windows long, whole long")


def _windows(pieces: DataFrame) -> DataFrame:
    """(window, id, start): the single windows of each piece's ``runs``, an array of (start, windows)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, begins, wanted = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            for rows, offsets, data in slices(batch, "piece"):
                runs = wanted[rows.start : rows.stop]
                row = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
                start, count = (runs.flatten().field(f).to_numpy() for f in ("start", "windows"))
                inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                row, start = np.repeat(row, count), np.repeat(start, count) + inside
                at = offsets[row] + start - begins[rows][row]
                hashes = RangeHasher(data).ranges(at, at + LENGTH).view(np.int64)
                yield pa.record_batch([pa.array(hashes), pa.array(ids[rows][row]), pa.array(start)], names=["window", "id", "start"])

    return pieces.select("id", "at", "piece", "runs").mapInArrow(split, "window long, id long, start long")


def _with_first(rows: DataFrame, rank: str, how: str = "inner") -> DataFrame:
    """Add the smallest document id of each rank that several documents have."""
    first = rows.groupBy(rank).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    return rows.join(first, rank, how)


def _runs_by(runs: DataFrame, *keys: str) -> DataFrame:
    return runs.groupBy(*keys).agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ranges of runs that an earlier text has as a whole, and the runs in which single windows may still be repeated.

    Of runs that several texts have, only the first text's can be among the latter.
    """
    rest = [c for c in runs.columns if c != "whole"]
    judged = stored(_with_first(runs, "whole", "left").select(
        *rest, F.coalesce(F.col("first") < F.col("id"), F.lit(False)).alias("repeated")))
    whole = judged.where("repeated").select("id", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))
    single = judged.where("not repeated")
    open_names = broadcast_if_small(single.where("seen").select("name").distinct())
    return whole, single.join(open_names, "name", "left_semi")


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """(id, start, end) of byte ranges that are repeated from texts with a smaller id; they may overlap.

    ``texts`` has unique ids and no two equal texts.
    """
    shared = stored(_with_first(_names(texts), "name").groupBy("id").agg(
        F.collect_list(F.col("name") + (F.col("first") < F.col("id")).cast("long")).alias("names")))
    whole, to_name = _settle(stored(_runs(_joined(texts, shared))))
    # From here on only the stretches in question travel, not whole texts.
    pieces = stored(_pieces(_joined(texts, _runs_by(to_name, "id"))))
    shorter = stored(_with_first(_shorter_runs(pieces), "name").withColumn("seen", F.col("first") < F.col("id")).drop("first"))
    shorter_whole, to_split = _settle(shorter)
    parts = _with_first(_windows(pieces.join(_runs_by(to_split, "id", "at"), ["id", "at"])), "window").where("first < id").select(
        "id", "start", (F.col("start") + LENGTH).alias("end"))
    return whole.union(shorter_whole).union(parts)


def cut_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """The bytes of ``text`` outside the ranges, and the number of separate stretches cut out."""
    data = np.frombuffer(text, np.uint8)
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    covered = np.cumsum(change[:-1]) > 0
    return data[~covered].tobytes(), int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())


@frees_shuffles
def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", with_text: bool = False) -> DataFrame:
    """One row per document: key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Removed is every byte covered by a string of 50 bytes that also starts in a
    document with a smaller key. With ``with_text``, the column ``kept_text`` holds
    what is left of a text that lost anything, without characters that were cut
    in two; it is NULL for untouched texts. Texts are UTF-8;
    NULL counts as empty. Keys are unique integers; rows without a key are left out.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text")).where("id is not null")
    digests = stored(texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256")))
    firsts = digests.groupBy("sha256").agg(F.min("id").alias("first_id"))
    distinct = texts.join(broadcast_if_small(firsts.select(F.col("first_id").alias("id"))), "id")
    ranges = stored(repeated_ranges(distinct).groupBy("id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unpacked(batches):
            ids, starts, ends, data = batch.columns
            made = [cut_ranges(d.as_py(), s.values.to_numpy(), e.values.to_numpy()) for d, s, e in zip(data, starts, ends, strict=True)]
            yield pa.record_batch([
                ids, pa.array([len(kept) for kept, _ in made], pa.int64()), pa.array([spans for _, spans in made], pa.int64()),
                pa.array([hashlib.sha256(kept).hexdigest() for kept, _ in made], pa.string()),
                pa.array([kept.decode(errors="ignore") if with_text else None for kept, _ in made], pa.string())],
                names=["cut_id", "n_kept", "spans", "cut_sha256", "cut_text"])

    involved = broadcast_if_small(ranges.select("id"))
    shortened = _joined(texts.join(involved, "id"), ranges).select("id", "starts", "ends", "packed", "size").mapInArrow(
        cut, "cut_id long, n_kept long, spans long, cut_sha256 string, cut_text string")
    copy = (F.col("id") != F.col("first_id")) & (F.col("n_bytes") >= LENGTH)
    result = digests.join(firsts, "sha256").join(shortened, F.col("id") == F.col("cut_id"), "left").select(
        "id", "n_bytes", F.when(copy, F.col("n_bytes")).otherwise(F.coalesce(F.col("n_bytes") - F.col("n_kept"), F.lit(0))).alias("n_removed"),
        F.when(copy, 1).otherwise(F.coalesce("spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("cut_sha256", "sha256")).alias("kept_sha256"),
        F.when(copy, "").otherwise(F.col("cut_text")).alias("kept_text"))
    return (result if with_text else result.drop("kept_text")).withColumnRenamed("id", key)
