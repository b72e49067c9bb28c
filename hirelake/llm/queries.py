"""The operators with production settings, each over a folder of ``<table>.parquet`` files."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.decontamination import find_leaks
from hirelake.llm.language_id import identify_languages
from hirelake.llm.lexical_search import search
from hirelake.llm.licences import scan_licences
from hirelake.llm.line_dedup import drop_shared_lines
from hirelake.llm.manifest import fold, leaf_hash, merkle_manifest, proof_hash
from hirelake.llm.mixing import mix_sources
from hirelake.llm.near_duplicates import near_duplicates
from hirelake.llm.repeated_spans import remove_repeats
from hirelake.llm.samples import held_out
from hirelake.llm.token_counts import count_tokens
from hirelake.llm.toxicity import score_toxicity
from hirelake.session import configure, work_folder
from hirelake.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document and whether it is the one to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document."""
    return scan_licences(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one."""
    configure(spark)
    return remove_repeats(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, read_table(spark, folder, "labels")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return identify_languages(read_table(spark, folder, "documents")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def quality_weights(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, weight) of documents judged for quality: 1 for good ones, a quarter for poor ones."""
    return read_table(spark, folder, "labels").where("quality is not null").select(
        "doc_id", F.when(F.col("quality") == 1, 1.0).otherwise(0.25).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from every document so that sources reach their target shares."""
    return mix_sources(read_table(spark, folder, "documents"), quality_weights(spark, folder))


def token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None, cache: str | None = None) -> DataFrame:
    """Token count of every document.

    The tokenizer folder defaults to the environment variable TOKENIZER_DIR,
    the cache of earlier counts to a new folder in the shared checkpoint folder.
    """
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return count_tokens(read_table(spark, folder, "documents"), tokenizer, cache or work_folder(spark, "token-counts"),
                        words_apart=True)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document ten documents or more have, and a digest of what is left without them."""
    return drop_shared_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle manifest of all documents, and a test of it.

    For the test, the text of every fifth document or so is put in lower case;
    its proof then leads to another root, unless the text had no capitals.
    """
    before, after = ["doc_id", "source", "lang", "n_chars"], F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, leaf_hash(*before, after))
    rows = merkle_manifest(read_table(spark, folder, "documents"), leaf_hash(*before, "text"), carry={"tampered": tampered})
    return rows.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("path")).alias("proof_sha256"),
                       fold(F.coalesce("tampered", "leaf"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that fit each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
