"""Language identification from character n-grams.

Documents become TF-IDF vectors of hashed character trigrams. The inverse
document frequencies come from all documents; the classifier, a sparse
multinomial logistic regression, is fitted on a bounded sample of labelled
rows. Whole texts are read for the frequencies, for training and for prediction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm import ftrl
from hirelake.llm.samples import even_sample, held_out

BUCKETS = 1 << 15
ROWS_PER_LANGUAGE = 600
UNKNOWN = "und"

_WORD_CHARACTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """True when a character of ``text`` is a letter in the Unicode sense."""
    return any(m.group().isalpha() for m in _WORD_CHARACTER.finditer(text))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the lower-cased text's character trigrams over BUCKETS hashes."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    hashed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0x27D4EB2F)
    return np.bincount(hashed >> np.uint32(17), minlength=BUCKETS)


def vector(text: str, idf: np.ndarray) -> ftrl.Row:
    """Unit-length TF-IDF vector as (bucket indices, values)."""
    counts = trigram_counts(text)
    index = np.flatnonzero(counts)
    value = counts[index] * idf[index]
    return index, value / (np.sqrt(value @ value) or 1.0)


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, int]:
    """For each trigram bucket the number of documents that have it, and the number of documents."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows = np.zeros(BUCKETS, np.int64), 0
        for frame in frames:
            for value in frame["text"]:
                found += trigram_counts(value or "") > 0
            rows += len(frame)
        at = np.flatnonzero(found)
        yield pd.DataFrame({"bucket": np.append(at, -1), "n": np.append(found[at], rows)})

    parts = docs.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
    total = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    result = np.zeros(BUCKETS + 1, np.int64)
    result[total["bucket"]] = total["n"]
    return result[:BUCKETS], int(result[-1])


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
          per_language: int = ROWS_PER_LANGUAGE) -> tuple[list[str], np.ndarray, ftrl.LinearModel] | None:
    """Fit the classifier on about ``per_language`` labelled rows of each language.

    Only rows outside the held-out quarter with a label and a text are learned
    from. Returns (languages, idf, model), or None when there is no such row.
    """
    frequencies, rows = document_frequencies(docs, text)
    idf = np.log((1 + rows) / (1 + frequencies)) + 1
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label")).where(
        F.col("label").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("key"))
    )
    sample, counts = even_sample(labelled, "key", "label", per_language)

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made = [vector(value, idf) for value in frame["text"]]
            yield pd.DataFrame({
                "key": frame["key"].astype(str), "label": frame["label"],
                "at": [i.astype(np.uint16).tobytes() for i, _ in made],
                "value": [v.astype(np.float32).tobytes() for _, v in made],
            })

    found = sample.mapInPandas(vectors, "key string, label string, at binary, value binary").toPandas()
    if found.empty:
        return None
    found = found.sort_values(["key", "label", "at"]).reset_index(drop=True)
    languages = sorted(counts)
    data = [(np.frombuffer(a, np.uint16).astype(int), np.frombuffer(v, np.float32).astype(float))
            for a, v in zip(found["at"], found["value"], strict=True)]
    model = ftrl.fit(data, found["label"].map(languages.index).to_numpy(), len(languages), BUCKETS, alpha=2.0, l1=0.01)
    return languages, idf, model


def language_column(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                    per_language: int = ROWS_PER_LANGUAGE) -> Column:
    """Struct column (lang_pred, score) for the texts of ``docs``, by a classifier trained on them.

    A text that is NULL or has no letter is ``und`` with score 0. When no
    labelled row can be learned from, the other texts are ``und`` too, but
    without a score: nothing is known against them.
    """
    trained = train(docs, key, text, label, per_language)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = [], []
        for value in texts:
            name, score = UNKNOWN, 0.0
            if value and has_letter(value):
                if trained:
                    languages, idf, model = trained
                    chances = model.probabilities(model.logits(vector(value, idf)))
                    best = int(chances.argmax())
                    name, score = languages[best], float(min(chances[best], 1.0))
                else:
                    score = None
            names.append(name)
            scores.append(score)
        return pd.DataFrame({"lang_pred": names, "score": pd.Series(scores, dtype="Float64")})

    return predict(F.col(text))


def identify_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                       per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """One row per document: key, ``lang_pred`` and its probability ``score``, as ``language_column`` gives them.

    Repeated rows stay repeated; other columns of ``docs`` are not read.
    """
    found = language_column(docs, key, text, label, per_language)
    return docs.select(key, found.alias("found")).select(key, "found.lang_pred", "found.score")
