"""Document tables small enough to compare with brute force."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    def make(texts, first=0, langs=None, sources=None):
        rows = [(first + i, t, langs[i] if langs else "en", sources[i] if sources else "a", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences of random syllables, the same for every run."""
    import random

    rng = random.Random(11)
    syllables = ["an", "be", "cor", "di", "el", "fa", "go", "hin", "ka", "lu", "mo", "ne", "ost", "pra", "qui", "ro", "su", "ti"]

    def write(words):
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))

    return write
