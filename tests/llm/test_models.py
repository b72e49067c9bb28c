"""Classifiers by accuracy on held-out rows; counts and mixes against plain Python."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from hirelake.llm.language_id import identify_languages
from hirelake.llm.mixing import mix_sources
from hirelake.llm.obfuscation import Restorer, count_trigrams, count_words
from hirelake.llm.queries import TOKENIZER
from hirelake.llm.samples import held_out
from hirelake.llm.token_counts import count_tokens
from hirelake.llm.toxicity import score_toxicity


def test_languages_of_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, "12 ... !"), (-3, "")], "doc_id long, text string")
    found = identify_languages(docs.unionByName(odd, allowMissingColumns=True)).join(docs.select("doc_id", "lang"), "doc_id", "left")
    assert {r.lang_pred for r in found.where("doc_id < 0").collect()} == {"und"}
    assert found.where(held_out(F.col("doc_id")) & F.col("lang").isNotNull()).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert {r.lang_pred for r in identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, medium):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = score_toxicity(docs, labels).join(labels, "doc_id").where(held_out(F.col("doc_id"))).toPandas()
    toxic, clean = found[found.toxic == 1], found[found.toxic == 0]
    assert toxic.predicted.mean() > 0.6 and clean.predicted.mean() < 0.01
    assert score_toxicity(docs, labels.where("toxic = 0")).agg(F.max("predicted")).first()[0] == 0


def test_toxicity_of_odd_rows(spark, documents):
    # Insults and labels made up for this test.
    texts = ["you are an idiot"] * 400 + ["you are a friend"] * 400 + [None, "", "friend " * 50_000 + "1d10t", "what a friend"]
    docs = documents(texts).withColumns({"score": F.lit("x"), "predicted": F.lit(None)})
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(800)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in score_toxicity(docs.union(docs.where("doc_id = 800")), labels).collect()}
    assert rows[800].score == rows[801].score and rows[802].score > rows[803].score and rows[802].predicted == 1
    assert score_toxicity(docs.where("false"), labels).count() == 0


def test_disguised_words_are_restored():
    plain = "an idiot and a clown met the stupid idiot in town with worthless feeling for the well-known book of 2020 " * 50
    restorer = Restorer(*count_trigrams(plain), count_words(plain))
    # Disguises made up for this test: doubled letters, signs within words, mostly digits, wide spaces.
    for disguised, word in {"idiiot": "idiot", "st.upid": "stupid", "wor-thless": "worthless", "1d107": "idiot", "i.d-i_o.t": "idiot"}.items():
        assert restorer.words_of(disguised) == (word,)
    assert restorer.join_spaced("an i  d  i  o  t met") == "an idiot met"
    assert [restorer.words_of(w) for w in ("feeling", "book,", "well-known", "2020", "")] == [("feeling",), ("book",), ("well", "known"), (), ()]
    assert restorer.words_of("1d10t") == ("idiot",)
    assert restorer.words_of("idiooooot!!") == ("idiot",)
    assert restorer.words_of("$tup1d") == ("stupid",)
    assert restorer.join_spaced("an i d i o t met") == "an idiot met"
    assert restorer.words_of("town,") == ("town",) and restorer.words_of("%%%") == ()


def test_token_counts_equal_the_library_and_are_reused(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), f"{tmp_path}/cache"
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").union(spark.createDataFrame(
        [(-1, "a <|endoftext|> b<|endoftext|>c"), (-2, "a\x1cb c d  e\n"), (-3, "É é ́x ΣΑΣ Σ don't"), (-4, "<|ENDOFTEXT|>")], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    tokenizer = Tokenizer.from_file(path)
    want = {key: len(tokenizer.encode(text, add_special_tokens=False)) for key, text in texts.items()}
    for _ in range(2):
        rows = count_tokens(docs, path, cache, words_apart=True).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == want and len(rows) == len(texts)
        assert all(r.n_bytes == len(texts[r.doc_id].encode()) for r in rows)
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count()


def targets(sizes):
    """Shares by weight 1, 2, 3, ... with a limit of three times the size, the excess dealt out again."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sizes)}
    result, left, free = {}, float(sum(sizes.values())), list(sizes)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > 3 * sizes[s]]
        if not full:
            return result | {s: unit * weight[s] for s in free}
        for s in full:
            result[s] = 3.0 * sizes[s]
            left -= result[s]
        free = [s for s in free if s not in full]
    return result


def test_mix_reaches_targets_and_repeats_exactly(spark, documents):
    sources = ["a"] * 50 + ["b"] * 3 + ["c"] * 20 + ["d"] * 2 + [None] * 5 + ["e"]
    texts = [" ".join(["w"] * (i % 17 + 1)) + "\n " for i in range(80)] + [None]
    docs = documents(texts, sources=sources)
    rows = mix_sources(docs).collect()
    sizes = {s: 0 for s in sorted({s for s in sources if s}) + [None]}
    for text, source in zip(texts, sources):
        sizes[source] += len(re.findall(r"\S+", text or ""))
    want = targets(sizes)
    for source in sizes:
        own = [r for r in rows if sources[r.doc_id] == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert abs(own[0].target - want[source]) < 1e-6 and abs(sum(r.taken for r in own) - want[source]) <= 1
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())
    assert mix_sources(docs.where("false")).count() == 0
