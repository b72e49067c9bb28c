"""Manifest, shared lines and ranked search against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm.lexical_search import search
from hirelake.llm.line_dedup import PerfectHash, drop_shared_lines
from hirelake.llm.manifest import fold, leaf_hash, merkle_manifest, proof_hash

ODD = [None, "", "\n", " \t\n\n", "one", "One ", "É́ ß 漢字 🙂", "x" * 3000, "a b\n", "A b\r\nc"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes, fanout, siblings, members):
    """Root of some hashes; adds to each member what stands before and after its node on every level."""
    while len(nodes) > 1:
        parents, joined = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start : start + fanout]
            for i in range(len(run)):
                for member in members[start + i]:
                    siblings[member].append(("".join(run[:i]), "".join(run[i + 1 :])))
            parents.append(sha("".join(run)))
            joined.append([m for ms in members[start : start + fanout] for m in ms])
        nodes, members = parents, joined
    return nodes[0]


@pytest.mark.parametrize("fanout", [2, 16])
def test_manifest_equals_plain_python(documents, fanout):
    sources = ["b"] * 40 + [None] + ["a"] * 17 + ["é", "Z"]
    texts = [f"{text or ''}{i}" if i % 3 else text for i, text in enumerate((ODD * 6)[: len(sources)])]
    docs = documents(texts, sources=sources).withColumn("root", F.lit("clash")).withColumn("tree", F.lit(1))
    rows = merkle_manifest(docs, leaf_hash("doc_id", "source", "text"), carry={"size": F.col("n_chars")}, fanout=fanout).select(
        "*", proof_hash(F.col("path")).alias("proof"), fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    write = lambda *values: "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    leaves = [sha(write(i, s, t)) for i, (s, t) in enumerate(zip(sources, texts, strict=True))]
    siblings = [[] for _ in leaves]
    groups = sorted(set(sources), key=lambda s: (s is not None, (s or "").encode()))
    members = [[i for i, s in enumerate(sources) if s == g] for g in groups]
    subroots = [climb([leaves[i] for i in m], fanout, siblings, [[i] for i in m]) for m in members]
    root = climb(subroots, fanout, siblings, members)
    assert len(rows) == len(leaves)
    for r in rows:
        own = siblings[r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.folded) == (leaves[r.doc_id], subroots[groups.index(sources[r.doc_id])], root, root)
        assert r.proof == sha("".join(a + b for a, b in own)) and r.size == len(texts[r.doc_id] or "")


def test_a_changed_row_leads_to_another_root(documents):
    docs = documents(["Same", "Other", "third"])
    changed = leaf_hash("doc_id", F.lower("text"))
    rows = merkle_manifest(docs, leaf_hash("doc_id", "text"), carry={"changed": changed}).select(
        "doc_id", (fold(F.col("changed"), F.col("path")) == F.col("root")).alias("same")).collect()
    assert {r.doc_id: r.same for r in rows} == {0: False, 1: False, 2: True}


def without_shared_lines(texts, least):
    key = lambda line: lower(line).strip(" \t\n\v\f\r")
    shared = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")} if k)
    result = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if shared[key(line)] < least]
        result.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return result


def test_shared_lines_equal_plain_python(documents, prose):
    lines = [prose(6) for _ in range(30)]
    texts = ODD + [f"{lines[i % 30]} \n{prose(5)}\n\n\t{lines[i * 7 % 11].upper()}\n{lines[i % 4]}\n{lines[i % 4]}" for i in range(60)]
    docs = documents(texts).withColumn("n_lines", F.lit("clash"))
    for least in (2, 6, 70_000):
        rows = {r.doc_id: tuple(r)[1:] for r in drop_shared_lines(docs, least_documents=least).collect()}
        assert [rows[i] for i in range(len(texts))] == without_shared_lines(texts, least)


def test_shared_lines_of_more_shards_than_are_sent_at_once(documents, prose, monkeypatch):
    monkeypatch.setattr("hirelake.llm.line_dedup.SHARD_LINES", 7)
    monkeypatch.setattr("hirelake.llm.line_dedup.SHARDS_AT_ONCE", 2)
    lines = [prose(4) for _ in range(60)]
    texts = ["\n".join([*lines[i:], prose(3)]) for i in range(50)]
    rows = {r.doc_id: tuple(r)[1:] for r in drop_shared_lines(documents(texts), least_documents=3).collect()}
    assert [rows[i] for i in range(len(texts))] == without_shared_lines(texts, 3)


def test_perfect_hash_gives_every_key_its_own_slot():
    for count in (0, 1, 2, 65, 5000):
        keys = np.unique(np.random.default_rng(count).integers(0, 2**63, count, dtype=np.uint64))
        assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def ranked(texts, items, results):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    counts = [Counter(split(t)) for t in texts]
    sizes = [sum(c.values()) for c in counts]
    documents, everything = sum(n > 0 for n in sizes), sum(sizes)
    having = Counter(term for c in counts for term in c)
    found = set()
    for item, text in items.items():
        scores = []
        for i, c in enumerate(counts):
            m = 50 + 50 * sizes[i] * documents // everything
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(split(text)) if c[t])
            scores += [(-score, i)] if score else []
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:results], 1)}
    return found


def test_ranked_search_equals_plain_python(spark, documents, prose):
    words = prose(40).split()
    texts = ODD + [" ".join(words[i * k % 40] for k in range(i % 9)) + "." for i in range(80)] + ["copy of these words"] * 30
    items = {1: " ".join(words[:5]), 2: "Copy, THESE words!", 3: "", 4: "nothingofthesort", None: f"漢字 {words[7]} {words[7]}"}
    table = spark.createDataFrame([*items.items(), (5, None), (2, "copy")], "item_id long, text string")
    for results in (4, 50):
        rows = search(documents(texts).withColumn("score", F.lit(0)), table, results=results).collect()
        assert {tuple(r) for r in rows} == ranked(texts, items, results) and len(set(rows)) == len(rows)


def test_items_are_searched_for_in_blocks(spark, documents, prose, monkeypatch):
    monkeypatch.setattr("hirelake.llm.lexical_search.ITEMS_AT_ONCE", 3)
    texts = [prose(20) for _ in range(12)]
    items = {f"item{i}": " ".join(texts[i].split()[:6]) for i in range(8)}
    rows = search(documents(texts), spark.createDataFrame(list(items.items()), "item_id string, text string"), results=3).collect()
    assert {tuple(r) for r in rows} == ranked(texts, items, 3)


def test_empty_tables_have_empty_results(spark, documents):
    none = documents(["x"]).where("false")
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert merkle_manifest(none, leaf_hash("text")).count() == drop_shared_lines(none).count() == 0
    assert search(none, items).count() == search(documents(["x"]), items.where("false")).count() == 0
