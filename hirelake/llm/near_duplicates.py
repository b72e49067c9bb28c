"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's set is its distinct five-word shingles. Equal sets are merged
first. The rest get signatures of 48 MinHash values of 16 bits, cut into chunks
of 6, or of fewer the lower the least similarity. Each chunk is indexed once
without each of its values, so a pair meets in an index entry when some chunk
differs in at most one value. The chunks are short enough that fewer than one in
100,000 pairs at the least similarity never meet. Pairs are then confirmed on
their full sets.

A large group of near copies meets in the same entries many times over. Its
members are first compared with one leader each; only entries that still hold
several groups are searched for further pairs, and only between groups. That
loses no link that could join two groups. The search compares members in blocks
of bounded size by a longer signature of 1,024 bits and returns a pair once, from
the first entry that its documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.joins import broadcast_if_small
from hirelake.llm.shuffles import frees_shuffles
from hirelake.llm.textarrays import LOWER, SPACE, RangeHasher, marked_runs, mix, slices
from hirelake.operators.graph import connected_components
from hirelake.session import checkpoint_root

WIDTH = 5
LEAST_PERCENT = 85
VALUES = 48
CHUNK_SIZES = (6, 4, 3, 2)
MOST_MISSED = 1e-5
# Signature bits for the comparison of pairs.
BITS = 1024
BLOCK_ROWS = 2048

_RANDOM = np.random.default_rng(85)
_PLACES = _RANDOM.integers(1, 2**63, WIDTH, dtype=np.uint64) | np.uint64(1)
_FACTORS = _RANDOM.integers(1, 2**63, VALUES, dtype=np.uint64) | np.uint64(1)
_BIT_FACTORS = _RANDOM.integers(1, 2**31, BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SET_BLOCK = 1_000


def chunk_size(least_percent: int) -> int:
    """The most values a chunk may have so that pairs at the least similarity still meet."""
    same = least_percent / 100
    for size in CHUNK_SIZES:
        meets = same**size + size * (1 - same) * same ** (size - 1)
        if (1 - meets) ** (VALUES // size) <= MOST_MISSED:
            return size
    return CHUNK_SIZES[-1]


def most_bits_different(least_percent: int) -> int:
    """Differing bits of two signatures at the least similarity: the mean and 4.2 standard deviations."""
    differs = (1 - least_percent / 100) / 2
    return int(BITS * differs + 4.2 * (BITS * differs * (1 - differs)) ** 0.5)


def shingle_sets(offsets: np.ndarray, data: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than WIDTH words count as one shingle."""
    starts, ends, bounds = marked_runs(offsets, ~SPACE[data])
    words = RangeHasher(LOWER[data]).ranges(starts, ends)
    joined = np.zeros(max(len(words) - WIDTH + 1, 0), np.uint64)
    for place, factor in enumerate(_PLACES):
        joined += words[place : place + len(joined)] * factor
    joined = mix(joined)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= WIDTH:
            yield np.unique(joined[start : end - WIDTH + 1])
        elif end > start:
            yield mix(np.array([(words[start:end] * _PLACES[: end - start]).sum() + np.uint64(end - start)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> bytes:
    """VALUES MinHash values of 16 bits of a non-empty set."""
    least = np.full(VALUES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), _SET_BLOCK):
        block = shingles[start : start + _SET_BLOCK]
        np.minimum(least, (block[None, :] * _FACTORS[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(16)).astype(np.uint16).tobytes()


def signature_bits(shingles: np.ndarray) -> bytes:
    """One bit of each of BITS further MinHash values, packed."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BITS, np.iinfo(np.uint32).max)
    for start in range(0, len(short), _SET_BLOCK):
        block = short[start : start + _SET_BLOCK]
        np.minimum(least, (block[None, :] * _BIT_FACTORS[:, None]).min(axis=1), out=least)
    return np.packbits((least >> np.uint32(3)) & np.uint32(1)).tobytes()


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that identify a set whatever the order of its elements."""
    return np.array([mix(shingles + np.uint64(1)).sum(), mix(shingles ^ np.uint64(0x5BD1E995)).sum()], np.uint64).tobytes()


def _signed(docs: DataFrame) -> DataFrame:
    """(id, n_shingles, digest, signature, bits) of each document."""
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary()),
                        ("bits", pa.binary())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, data in slices(batch, "text"):
                sets = list(shingle_sets(offsets, data))
                yield pa.record_batch([
                    batch.column(0)[rows.start : rows.stop].cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([signature_bits(s) if len(s) else None for s in sets], pa.binary())], schema=schema)

    return docs.mapInArrow(sign, "id long, n_shingles long, digest binary, signature binary, bits binary")


def _index(classes: DataFrame, size: int) -> DataFrame:
    """(entry, number, id): each chunk of ``size`` values of each signature once without each of its values."""
    left_out = [[v for v in range(size) if v != gone] for gone in range(size)]
    factors = np.random.default_rng(6).integers(1, 2**63, VALUES, dtype=np.uint64) | np.uint64(1)

    def enter(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = np.frombuffer(b"".join(frame["signature"]), np.uint16).reshape(-1, VALUES).astype(np.uint64)
            weighted = mix((values + np.uint64(1)) * factors).reshape(-1, VALUES // size, size)
            entries = np.stack([weighted[:, :, kept].sum(axis=2) + np.uint64(gone) for gone, kept in enumerate(left_out)], axis=2)
            entries = mix(entries + np.arange(VALUES // size, dtype=np.uint64)[None, :, None] * np.uint64(97)).reshape(len(frame), -1)
            yield pd.DataFrame({"entry": entries.ravel().view(np.int64), "number": np.tile(np.arange(VALUES, dtype=np.int16), len(frame)),
                                "id": np.repeat(frame["id"].to_numpy(), VALUES)})

    return classes.select("id", "signature").mapInPandas(enter, "entry long, number short, id long")


def _bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=1)


def _led_by(pairs: DataFrame, classes: DataFrame, most_different: int) -> DataFrame:
    """The nearest leader ``a`` of each ``b``, unless all are too unlike.

    Only the nearest is judged: a condition on every pair would be computed apart
    from the distance, with a second Python worker for each task.
    """

    @F.pandas_udf("int")
    def distance(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint64).reshape(-1, BITS // 64) for s in (a, b))
        return pd.Series(_bits_apart(x, y).astype(np.int32))

    of = lambda end: classes.select(F.col("id").alias(end), F.col("bits").alias(f"bits_{end}"))
    near = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", distance("bits_a", "bits_b").alias("distance"))
    return near.groupBy("b").agg(F.min(F.struct("distance", "a")).alias("best")).where(
        F.col("best.distance") <= most_different).select("best.a", "b")


def _first_shared(x: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
    """Number of the first index entry that signatures x and y share."""
    same = (x == y).reshape(-1, VALUES // size, size)
    chunk = (same.sum(axis=2) >= size - 1).argmax(axis=1)
    gone = (~same[np.arange(len(same)), chunk]).argmax(axis=1)
    return chunk * size + gone


def _between_groups(members: DataFrame, classes: DataFrame, size: int, most_different: int) -> DataFrame:
    """Pairs (a, b) of different groups that share an entry and have near enough signatures.

    ``members`` has entry, number, id, group and n, the entry's size. An entry is
    cut into blocks, and each pair of blocks is compared by itself.
    """
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = members.select("*", blocks.alias("blocks"), own.alias("own")).select("*", other.alias("other")).select(
        "entry", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "number", "id", "group")
    dealt = dealt.join(classes.select("id", "signature", "bits"), "id").repartition("entry", "low", "high")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            place = frame[["entry", "low", "high"]].to_numpy()
            # The last block may go on in the next batch.
            complete = int(np.flatnonzero((place == place[-1]).all(axis=1))[0])
            rest = frame.iloc[complete:]
            if complete:
                yield pairs(frame.iloc[:complete])
        if rest is not None:
            yield pairs(rest)

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        entry, low, high, number, ids, groups = (rows[c].to_numpy() for c in ("entry", "low", "high", "number", "id", "group"))
        values = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(-1, VALUES)
        bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(-1, BITS // 64)
        found, lag = [np.zeros((0, 2), np.int64)], 1
        while lag < len(rows):
            together = (entry[lag:] == entry[:-lag]) & (low[lag:] == low[:-lag]) & (high[lag:] == high[:-lag])
            if not together.any():
                break
            x = np.flatnonzero(together & (groups[lag:] != groups[:-lag]))
            x = x[_bits_apart(bits[x], bits[x + lag]) <= most_different]
            x = x[_first_shared(values[x], values[x + lag], size) == number[x]]
            found.append(np.stack([ids[x], ids[x + lag]], axis=1))
            lag += 1
        both = np.concatenate(found)
        return pd.DataFrame({"a": both.min(axis=1), "b": both.max(axis=1)})

    return dealt.sortWithinPartitions("entry", "low", "high").mapInPandas(compare, "a long, b long").distinct()


def confirm(pairs: DataFrame, docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The pairs (a, b) of document ids whose full shingle sets are similar enough.

    ``docs`` has the columns id and text. Only texts that occur in a pair are read again.
    """
    needed = broadcast_if_small(pairs.select(F.col("a").alias("id")).distinct().union(pairs.select("b").distinct()).distinct())

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, offsets, data in slices(batch, "text"):
                sets = pa.array([s.tobytes() for s in shingle_sets(offsets, data)], pa.binary())
                yield pa.record_batch([batch.column(0)[rows.start : rows.stop].cast(pa.int64()), sets], names=["id", "shingles"])

    sets = docs.join(needed, "id").select("id", "text").mapInArrow(collect, "id long, shingles binary")

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * shared >= least_percent * (len(x) + len(y) - shared))
        return pd.Series(found, dtype=bool)

    of = lambda end: sets.select(F.col("id").alias(end), F.col("shingles").alias(f"set_{end}"))
    return pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b").where(similar("set_a", "set_b")).select("a", "b")


@frees_shuffles
def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per document: key, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``100 * shared >= least_percent * all`` holds for
    their shingle sets; ``component_id`` is the smallest key that links lead
    to, and that document is ``kept``. Words are runs of characters other than
    ASCII white space, A-Z in lower case. A text without words, or NULL, has an
    empty set and links with nothing. Keys are integers and unique; rows without
    a key are left out.
    """
    checkpoint_root(docs.sparkSession)
    size, most_different = chunk_size(least_percent), most_bits_different(least_percent)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    signed = _signed(texts).checkpoint()
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("bits").alias("bits")).checkpoint()

    entries = _index(classes, size)
    shared = entries.groupBy("entry").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = entries.join(shared, "entry").checkpoint()
    nearest = _led_by(met.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct(), classes, most_different)
    links = confirm(nearest.checkpoint(), texts, least_percent).checkpoint()

    groups = connected_components(links)
    grouped = met.join(groups, F.col("id") == F.col("node"), "left").select(
        "entry", "number", "id", F.coalesce("component", "id").alias("group"))
    several = grouped.groupBy("entry").agg(
        F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    further = _between_groups(grouped.join(several.select("entry", "n"), "entry"), classes, size, most_different).checkpoint()
    links = links.union(confirm(further, texts, least_percent)).checkpoint()

    merged = connected_components(links)
    components = classes.join(merged, F.col("id") == F.col("node"), "left").select(
        F.col("digest").alias("of"), F.coalesce("component", "id").alias("component"))
    return signed.join(components, F.col("digest") == F.col("of"), "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))
