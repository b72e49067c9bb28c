"""The leak search against brute force, and the limits of broadcasts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from hirelake.llm.decontamination import find_leaks
from hirelake.llm.joins import broadcast_if_small


def grams(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def test_leaks_equal_brute_force(spark, documents):
    rng = random.Random(3)
    # Made-up words.
    prose = lambda words: " ".join(f"w{rng.randrange(5000)}" for _ in range(words))
    items = [prose(n) for n in (1, 3, 5, 6, 9, 14, 30, 30, 60, 120)] + ["", None, "?!"]
    items.append(items[4])
    texts = [None, "", prose(40)]
    for number in range(120):
        words = (items[number % 10]).split()
        for at in rng.sample(range(len(words)), min(len(words), number // 30)):
            words[at] = "changed"
        texts.append(" ".join([prose(rng.randrange(1, 400)), *words, prose(5)]))
    want = {}
    for i, item in enumerate(items):
        width = min(5, len((item or "").split()))
        own = grams(item, width) if width else set()
        for doc, text in enumerate(texts):
            share = len(own & grams(text, width)) / len(own) if own else 0
            if share >= 0.8 - 1e-9:
                want[doc, i] = (len(own), round(share, 9))
    # Columns named like those that the search adds.
    docs = documents(texts).withColumns({"item": F.lit(1), "number": F.lit("x")})
    table = spark.createDataFrame(list(enumerate(items)) * 2, "item_id long, text string")
    rows = find_leaks(docs.union(docs.limit(5)), table).collect()
    assert {(r.doc_id, r.item_id): (r.n_shingles, round(r.containment, 9)) for r in rows} == want and len(rows) == len(want) > 50
    assert find_leaks(docs, table.where("false")).count() == find_leaks(docs.where("false"), table).count() == 0


def test_only_small_sides_are_broadcast(spark):
    hinted = lambda rows, **limits: "ResolvedHint" in broadcast_if_small(rows, **limits)._jdf.queryExecution().analyzed().toString()
    rows = spark.range(1000).select("id", F.repeat(F.lit("x"), 1000).alias("a b"), F.sequence(F.lit(1), F.lit(9)).alias("c"))
    assert hinted(rows) and not hinted(rows, most=999) and not hinted(rows, most_bytes=1_000_000) and hinted(rows.select("id"), most_bytes=10_000)
    assert hinted(rows.where("false"))
