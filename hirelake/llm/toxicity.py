"""Toxicity scores that see through disguised spellings.

The character language model counts trigrams and words of all documents. A logistic
model over the distinct words of the restored text is fitted on a bounded
sample of labelled documents; its L1 penalty leaves only telling words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm import ftrl
from hirelake.llm.obfuscation import CONTEXT_BITS, TRIGRAM_BITS, WORD_BITS, Restorer, count_trigrams, count_words
from hirelake.llm.samples import even_sample, held_out

ROWS_PER_LABEL = 3000
TOXIC_FROM = 0.3
REMEMBERED_TOKENS = 500_000

_PAGE = 1 << 12
_SIZES = (1 << TRIGRAM_BITS, 1 << CONTEXT_BITS, 1 << WORD_BITS)
_COUNT_CHARACTERS = 2_000_000


def features(words: tuple[str, ...]) -> set[str]:
    """What the classifier sees of plain words: each word and, marked by ``*``, its first letters."""
    return {*words, *(f"{word[:6]}*" for word in words if len(word) > 6)}


def character_model(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, ...]:
    """Hashed counts of trigrams, their contexts and words over every character of every text."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(sum(_SIZES), np.int64)

        def add(waiting: list[str]) -> None:
            together = "  ".join(waiting)
            total[:] += np.concatenate([*count_trigrams(together), count_words(together)])

        for frame in frames:
            waiting, size = [], 0
            for value in frame["text"]:
                waiting.append(value or "")
                size += len(waiting[-1])
                if size > _COUNT_CHARACTERS:
                    add(waiting)
                    waiting, size = [], 0
            add(waiting)
        pages = total.reshape(-1, _PAGE)
        yield pd.DataFrame({"page": np.arange(len(pages)), "counts": [p.tobytes() for p in pages]})

    def merge(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_PAGE, np.int64)
        for frame in frames:
            for counts in frame["counts"]:
                total += np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"page": [key[0]], "counts": [total.tobytes()]})

    schema = "page long, counts binary"
    pages = docs.select(F.col(text).alias("text")).mapInPandas(count, schema).groupBy("page").applyInPandas(merge, schema)
    total = np.zeros(sum(_SIZES), np.int64)
    for page, counts in pages.toPandas().itertuples(index=False):
        total[page * _PAGE : (page + 1) * _PAGE] = np.frombuffer(counts, np.int64)
    return tuple(np.split(total, np.cumsum(_SIZES)[:-1]))


def train(docs: DataFrame, labels: DataFrame, restorer: Restorer, key: str = "doc_id", text: str = "text",
          label: str = "toxic", per_label: int = ROWS_PER_LABEL) -> tuple[dict[str, float], float]:
    """Word weights and intercept in log odds, from at most about ``per_label`` documents of either label.

    Labels of the held-out quarter are not read; a document labelled both ways
    counts as toxic. The intercept is set back to the share of toxic documents
    among all labelled ones.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("key").isNotNull() & ~held_out(F.col("key"))
    ).groupBy("key").agg(F.max("label").alias("label"))
    sample, counts = even_sample(known, "key", "label", per_label)
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key")

    def restore(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = [" ".join(sorted({w for t in set(restorer.join_spaced(value or "").split())
                                      for w in features(restorer.words_of(t))})) for value in frame["text"]]
            yield pd.DataFrame({"key": frame["key"].astype(str), "label": frame["label"], "words": words})

    rows = chosen.mapInPandas(restore, "key string, label int, words string").toPandas()
    if rows["label"].nunique() < 2:
        return {}, 10.0 if counts.get(1) else -10.0
    rows = rows.sort_values(["key", "words"]).reset_index(drop=True)
    texts = [words.split() for words in rows["words"]]
    seen = Counter(word for words in texts for word in words)
    vocabulary = {word: i for i, word in enumerate(sorted(w for w, n in seen.items() if n >= 3))}
    data = []
    for words in texts:
        at = np.array([vocabulary[w] for w in words if w in vocabulary], dtype=int)
        data.append((at, np.ones(len(at))))
    target = rows["label"].to_numpy()
    model = ftrl.fit(data, target, 2, len(vocabulary), alpha=0.1, l1=1.0, l2=0.1, epochs=5)
    weights = (model.weights[:, 1] - model.weights[:, 0]) / model.temperature
    intercept = (model.intercept[1] - model.intercept[0]) / model.temperature
    intercept += np.log(counts[1] / counts[0]) - np.log(target.mean() / (1 - target.mean()))
    return {word: float(weights[i]) for word, i in vocabulary.items() if weights[i]}, float(intercept)


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", per_label: int = ROWS_PER_LABEL) -> DataFrame:
    """One row per document: key, ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.3).

    NULL and empty texts get the score of a text without telling words. When
    the labels to learn from hold one class only, every text gets that class.
    Texts of any length count in full, repeated rows are scored each, and other
    columns are neither read nor returned.
    """
    restorer = Restorer(*character_model(docs, text))
    weights, intercept = train(docs, labels, restorer, key, text, label, per_label)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        telling: dict[str, tuple[str, ...]] = {}

        def words(token: str) -> tuple[str, ...]:
            if len(telling) > REMEMBERED_TOKENS:
                telling.clear()
            found = telling[token] = tuple(w for w in features(restorer.words_of(token)) if w in weights)
            return found

        for frame in frames:
            scores = []
            for value in frame["text"]:
                found: set[str] = set()
                for token in set(restorer.join_spaced(value or "").split()):
                    known = telling.get(token)
                    found.update(words(token) if known is None else known)
                odds = intercept + sum(weights[w] for w in sorted(found))
                scores.append(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
            yield pd.DataFrame({key: frame[key], "score": scores,
                                "predicted": [int(s >= TOXIC_FROM) for s in scores]})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).alias("text")).mapInPandas(
        score, f"`{key}` {kind}, score double, predicted int"
    )
