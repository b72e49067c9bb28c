"""Licence statements found by a positional index of rare words.

Short grants are looked up as exact phrases. Longer notices are recognised by
their rarest words: the words of a notice with the highest inverse document
frequency in the corpus are indexed with their position, a document's
occurrences vote for the place where the notice would start, and a notice is
accepted when enough rare words agree on one start and its key phrase is there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Short grants and their labels. A phrase must not start with the words it ends with.
GRANTS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard notices as (label, key phrase, notice), in lower-case words. In a key
# phrase, ``...`` stands for up to MOST_BETWEEN words.
NOTICES = [
    ("apache-2", "apache license version 2",
     "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl-2", "gnu general public license ... version 2",
     "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license"),
    ("gpl-3", "gnu general public license version 3",
     "this work is licensed under the gnu general public license version 3"),
    ("gpl-3", "gnu general public license ... version 3",
     "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
]

RARE_WORDS = 5
ACCEPTED_FROM = 0.6
MOST_BETWEEN = 12

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _spaced(text: Column) -> Column:
    """The text's words with one space before and after each; one space if there is none."""
    lower = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower())
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), _NO_WORD, " ")


def _n_words(spaced: Column) -> Column:
    return (F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) - 1).cast("long")


def _places(spaced: Column, phrase: str) -> tuple[Column, Column, Column]:
    """Number of places of a phrase, and the word positions of the first and last one."""
    pieces = F.when(F.contains(spaced, F.lit(f" {phrase} ")), F.split(spaced, f"(?<= ){phrase}(?= )"))
    first = _n_words(pieces[0])
    last = _n_words(spaced) - _n_words(F.element_at(pieces, -1)) - len(phrase.split())
    return F.coalesce(F.size(pieces) - 1, F.lit(0)).cast("long"), first, last


def _has_key(spaced: Column, phrase: str) -> Column:
    start, *rest = phrase.split(" ... ")
    found = F.contains(spaced, F.lit(f" {start} "))
    return found & F.rlike(spaced, F.lit(f" {phrase} ".replace(" ... ", f"(?: [^ ]+){{0,{MOST_BETWEEN}}} "))) if rest else found


def rare_word_index(words: DataFrame, notices: list[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """Postings (notice, word, place) of each notice's rarest words in the corpus.

    ``words`` has one row per document and word (``doc``, ``word``); document
    frequencies are counted over all of them.
    """
    spark = words.sparkSession
    postings = spark.createDataFrame(
        [(n, word, at) for n, (_, _, notice) in enumerate(notices) for at, word in enumerate(notice.split())],
        "notice int, word string, place int")
    vocabulary = F.broadcast(postings.select("word").distinct())
    frequency = words.join(vocabulary, "word").select("doc", "word").distinct().groupBy("word").agg(F.count("*").alias("n"))
    once = postings.groupBy("notice", "word").agg(F.min("place").alias("place"))
    rarest = Window.partitionBy("notice").orderBy(F.coalesce("n", F.lit(0)), "word")
    return once.join(frequency, "word", "left").withColumn("rank", F.row_number().over(rarest)).where(
        F.col("rank") <= RARE_WORDS).select("notice", "word", "place")


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", grants: dict[str, str] | None = None,
                  notices: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """One row per document with its licence statements.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how many places
    hold a grant phrase, and the smallest and largest word position of one
    (from 0, else NULL); ``base_labels``: labels of those phrases; ``labels``:
    these and the labels of recognised notices, sorted and comma-joined;
    ``score``: 1 with a grant phrase, else the share of a notice's rare words
    found in place. NULL and empty texts have no words and no labels. Keys are
    expected to be unique; rows with equal keys share their notices.
    """
    grants = GRANTS if grants is None else grants
    notices = NOTICES if notices is None else notices
    spaced = docs.select(F.col(key).alias("doc"), _spaced(F.col(text)).alias("spaced"))
    words = spaced.select("doc", F.posexplode(F.split("spaced", " ")).alias("at", "word"))
    # The notices and their postings are a fixed, short list.
    index = F.broadcast(rare_word_index(words, notices))
    votes = words.join(index, "word").groupBy("doc", "notice", (F.col("at") - F.col("place")).alias("start")).agg(
        F.count_distinct("place").alias("agreeing"))
    aligned = votes.groupBy("doc").agg(*(
        F.max(F.when(F.col("notice") == n, F.col("agreeing") / min(RARE_WORDS, len(set(notice.split()))))).alias(f"n{n}")
        for n, (_, _, notice) in enumerate(notices)))
    places = {phrase: _places(F.col("spaced"), phrase) for phrase in grants}
    base = spaced.select(
        "doc", _n_words(F.col("spaced")).alias("n_words"),
        reduce(Column.__add__, (p[0] for p in places.values()), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.array(*(p[1] for p in places.values()))).alias("first_word"),
        F.array_max(F.array(*(p[2] for p in places.values()))).alias("last_word"),
        F.array_compact(F.array(*(F.when(places[phrase][0] > 0, F.lit(label)) for phrase, label in grants.items()))).alias("found"),
        *(_has_key(F.col("spaced"), phrase).alias(f"key{n}") for n, (_, phrase, _) in enumerate(notices)))
    sure = [F.when(F.col(f"key{n}") & (F.col(f"n{n}") >= ACCEPTED_FROM), F.col(f"n{n}")) for n in range(len(notices))]
    recognised = F.array_compact(F.array(*(F.when(sure[n].isNotNull(), F.lit(label)) for n, (label, _, _) in enumerate(notices))))
    joined = base.alias("b").join(aligned.withColumnRenamed("doc", "of"), F.col("doc").eqNullSafe(F.col("of")), "left")
    return joined.select(
        F.col("doc").alias(key), "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct("found")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("found", recognised)), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.array(*sure)), F.lit(0.0))).alias("score"))
