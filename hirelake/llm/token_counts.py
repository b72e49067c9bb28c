"""Token counts with a digest cache.

Counting tokens is the dearest pass over a corpus, and most documents of a new
snapshot were counted before. Counts are stored under the digest of the
normalised content and a digest of the tokenizer file; only contents missing
from that cache are encoded, each once, and appended to it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.session import checkpoint_root

CACHE_SCHEMA = "content string, n_tokens long, tokenizer string"
REMEMBERED_WORDS = 500_000
TEXTS_AT_ONCE = 64


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file: a changed file never reuses old counts."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def _normalised(text: Column, words_apart: bool) -> Column:
    text = F.coalesce(text, F.lit(""))
    return F.regexp_replace(text, r"[ \t-\r]+", " ") if words_apart else text


def _read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    stored = stored.where(F.col("tokenizer") == version)
    return stored.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))


def _counter(file_name: str, words_apart: bool):
    """A function from an Arrow array of texts to their token counts by the tokenizer shipped as ``file_name``.

    Texts leave the array one or a few at a time, so that a task holds one copy of a batch.
    """
    path = SparkFiles.get(file_name)
    if file_name.endswith(".model"):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        encode = lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    else:
        # A task has one core; more threads would only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    if not words_apart:
        return lambda texts: [n for start in range(0, len(texts), TEXTS_AT_ONCE)
                              for n in encode([t or "" for t in texts.slice(start, TEXTS_AT_ONCE).to_pylist()])]
    known: dict[bytes, int] = {}

    def by_word(texts: pa.Array) -> list[int]:
        result = []
        for text in texts.cast(pa.large_binary()):
            words = (text.as_py() or b"").split()
            new = [w for w in set(words) if w not in known]
            if new:
                if len(known) + len(new) > REMEMBERED_WORDS:
                    known.clear()
                    new = list(set(words))
                known.update(zip(new, encode([w.decode() for w in new]), strict=True))
            result.append(sum(map(known.__getitem__, words)))
        return result

    return by_word


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, key: str = "doc_id", text: str = "text",
                 limit: int = 2048, words_apart: bool = False) -> DataFrame:
    """One row per document: key, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file on the driver,
    shipped to the executors; ``cache`` is a folder of stored counts that this
    call reads and appends to. No begin, end or added special tokens are
    counted. A NULL text counts as empty.

    Set ``words_apart`` only for tokenizers that drop white space and never join
    words across it: then texts that differ in white space share a cache
    entry, and within a task each distinct word is encoded once.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    version = tokenizer_version(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]
    spark.sparkContext.addFile(tokenizer)
    content = F.sha2(_normalised(F.col("text"), words_apart), 256)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    digests = texts.select("key", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                           content.alias("content")).checkpoint()
    # One document stands for each content that is not stored yet.
    misses = digests.join(_read_cache(spark, cache, version), "content", "left_anti").groupBy("content").agg(
        F.min(F.struct(F.col("key").isNull().alias("none"), "key")).alias("first"))
    misses = misses.select("content", F.col("first.key").alias("miss_key"))
    to_encode = texts.join(misses, F.col("key").eqNullSafe(F.col("miss_key")) & (content == F.col("content")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(name, words_apart)
        for batch in batches:
            counts = pa.array(counter(batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("content"), counts, pa.repeat(version, len(batch))],
                                             names=["content", "n_tokens", "tokenizer"])

    to_encode.select("content", "text").mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    counts = _read_cache(spark, cache, version)
    return digests.join(counts, "content").select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
