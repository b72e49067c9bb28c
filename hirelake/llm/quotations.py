"""Conversations rebuilt from replies that quote each other.

Mail and forum replies repeat what they answer behind ``>`` marks. Mail programs
may wrap quotes anew, so neighbouring lines of one level are also joined to
passages and cut into sentences. Hashes of lines, sentences and passages lead to
the message that wrote them first, so each reply finds what it answers. Following these links gives
every message its place in the conversation, and its text is kept without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.session import checkpoint_root

_MARKS = r"^((?:[ \t]*>)*)[ \t]*(.*?)\s*$"
_SENTENCE_END = r"(?<=[.!?…؟।])\s+|(?<=[。！？])\s*"
# Shorter ones ("Yes.", "1.") are written by many and tell nothing about their source.
LEAST_SENTENCE = 12
_INTRODUCTION = r"(?m)^[^\n>]*\b(?:wrote|writes|said):[ \t]*\n(?=[ \t]*>)"


def quote_lines(text: Column) -> Column:
    """Array of (level, line): how often each non-blank line is quoted, and the line without marks."""
    lines = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), _INTRODUCTION, ""), "\n")
    parsed = F.transform(lines, lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"[ \t]", "")).alias("level"),
        F.regexp_extract(line, _MARKS, 2).alias("line")))
    return F.filter(parsed, lambda p: p["line"] != "")


def quote_units(lines: Column) -> Column:
    """Array of (level, kind, unit) from quoted lines: the lines, and the sentences and passages that they make up."""
    unit = lambda level, kind, text: F.struct(level.cast("int").alias("level"), F.lit(kind).alias("kind"), text.alias("unit"))
    # A passage is written as its level, a tab and its text, and ends with the line.
    joined = F.array_join(F.transform(lines, lambda p, i: F.concat(
        F.when(F.get(lines, i - 1)["level"] == p["level"], F.lit(" ")).otherwise(
            F.concat(F.lit("\n"), p["level"].cast("string"), F.lit("\t"))), p["line"])), "")
    passages = F.transform(F.filter(F.split(joined, "\n"), lambda p: p != ""), lambda p: unit(
        F.substring_index(p, "\t", 1), "passage", F.regexp_replace(p, r"^\d+\t", "")))
    sentences = F.flatten(F.transform(passages, lambda p: F.transform(
        F.filter(F.split(p["unit"], _SENTENCE_END), lambda s: F.length(s) >= LEAST_SENTENCE),
        lambda s: unit(p["level"], "sentence", s))))
    return F.concat(F.transform(lines, lambda p: unit(p["level"], "line", p["line"])), sentences, passages)


def _unit_hash(unit: Column) -> Column:
    """Hash of the letters and digits alone, as a line break may stand for a space or for nothing.

    A unit of signs only, such as ``???``, is hashed without its white space.
    """
    plain = F.regexp_replace(F.lower(unit), r"[^\p{L}\p{N}]+", "")
    return F.xxhash64(F.when(plain == "", F.regexp_replace(unit, r"\s+", "")).otherwise(plain))


def find_parents(parsed: DataFrame) -> DataFrame:
    """The message each reply answers: (thread, place, parent).

    ``parsed`` has thread, place and lines. The source of a quoted line, sentence
    or passage is the first message of the thread that wrote it. The parent is the
    source of most quoted text, by the kind of unit that finds most of it, at the
    lowest quote level that has a known source.
    """
    units = parsed.select("thread", "place", F.explode(quote_units(F.col("lines"))).alias("u")).select(
        "thread", "place", "u.level", "u.kind", _unit_hash(F.col("u.unit")).alias("hash"), F.length("u.unit").alias("size"))
    first = units.where("level = 0").groupBy("thread", "hash").agg(F.min("place").alias("source"))
    quoted = units.where("level > 0").groupBy("thread", "place", "level", "kind", "hash").agg(F.sum("size").alias("size"))
    sources = quoted.alias("q").join(first.alias("f"), F.col("q.thread").eqNullSafe(F.col("f.thread")) & (
        F.col("q.hash") == F.col("f.hash")) & (F.col("source") < F.col("place")))
    found = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("size"))), F.lit(0)) for kind in ("line", "sentence", "passage")]
    weight = sources.groupBy("q.thread", "place", "level", "source").agg(F.greatest(*found).alias("size"))
    return weight.groupBy("thread", "place").agg(
        F.min(F.struct("level", -F.col("size"), "source")).alias("best")).select("thread", "place", F.col("best.source").alias("parent"))


def link_quotations(messages: DataFrame, thread: str = "conv_id", place: str = "turn", text: str = "text") -> DataFrame:
    """One row per message: thread, place, ``parent``, ``root``, ``depth`` and the unquoted ``text``.

    Sorted by root, depth and place, a thread's rows read in reply order. A
    message without a known source starts its own branch (parent NULL, depth 0).
    Messages answer earlier places only. Rows with equal thread and place are one
    message: their longest text counts, ties by text; rows without a place are
    left out. NULL is a thread of its own; blank texts stay as empty messages.
    """
    checkpoint_root(messages.sparkSession)
    rows = messages.where(F.col(place).isNotNull()).groupBy(F.col(thread).alias("thread"), F.col(place).alias("place")).agg(
        F.max(F.struct(F.length(text), text)).getField(text).alias("text"))
    parsed = rows.select("thread", "place", quote_lines(F.col("text")).alias("lines")).checkpoint()
    own = F.array_join(F.transform(F.filter("lines", lambda p: p["level"] == 0), lambda p: p["line"]), "\n")
    parents = find_parents(parsed)
    linked = parsed.alias("m").join(parents.alias("p"), F.col("m.thread").eqNullSafe(F.col("p.thread")) & (
        F.col("m.place") == F.col("p.place")), "left").select("m.thread", "m.place", "parent").checkpoint()
    # Each step doubles the distance to the known ancestor, so a chain of n replies takes log2(n) steps.
    walked = linked.select("thread", "place", F.coalesce("parent", "place").alias("root"),
                           F.col("parent").isNotNull().cast("long").alias("depth")).checkpoint()
    moved = walked.where("depth > 0").limit(1).count()
    while moved:
        ahead = walked.where("depth > 0").select(F.col("thread").alias("t"), F.col("place").alias("at"),
                                                 F.col("root").alias("next"), F.col("depth").alias("further"))
        stepped = walked.join(ahead, F.col("thread").eqNullSafe(F.col("t")) & (F.col("root") == F.col("at")), "left").select(
            "thread", "place", F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")).checkpoint()
        moved = stepped.where("moved").limit(1).count()
        walked = stepped.drop("moved")
    same = lambda a, b: F.col(f"{a}.thread").eqNullSafe(F.col(f"{b}.thread")) & (F.col(f"{a}.place") == F.col(f"{b}.place"))
    return parsed.alias("m").join(linked.alias("l"), same("m", "l")).join(walked.alias("w"), same("m", "w")).select(
        F.col("m.thread").alias(thread), F.col("m.place").alias(place), "parent", "root", "depth", own.alias("text"))
