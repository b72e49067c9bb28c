"""Roles for titles that no pattern matches, learned from those that one does.

Titles are the examples, each counted once however many postings carry it. A
naive Bayes model weighs their words per role; it is a table of words that
joins to the words of the titles to judge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.patterns import contains_join, distinct_patterns

SMOOTHING = 0.5


def title_words(title: Column) -> Column:
    """Distinct words of a lower-case title: runs of letters, digits, ``+`` and ``#``, so data-engineer gives two."""
    return F.array_distinct(F.regexp_extract_all(title, F.lit(r"[\p{L}\p{M}\p{N}+#]+"), F.lit(0)))


def _learn(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word weights per role, one row per word, and a single row that lists all roles.

    A title's score for a role is ``prior``, ``base`` for each of its known words, and the
    weights of those seen with the role: the log-likelihood of a multinomial model.
    """
    seen = examples.select("role", F.explode(title_words(F.col("title"))).alias("word")).groupBy("role", "word").agg(F.count("*").alias("n"))
    words = seen.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("role", F.log(1 + F.col("n") / SMOOTHING)))).alias("weights"))
    sizes = seen.groupBy("role").agg(F.sum("n").alias("n_words"))
    titles = examples.groupBy("role").agg(F.count("*").alias("titles"))
    vocabulary = words.agg(F.count("*").alias("vocabulary"))
    base = F.log(SMOOTHING / (F.coalesce("n_words", F.lit(0)) + SMOOTHING * F.col("vocabulary")))
    roles = titles.join(sizes, "role", "left").join(F.broadcast(vocabulary)).agg(
        F.collect_list(F.struct("role", F.log("titles").alias("prior"), base.alias("base"))).alias("roles"))
    return words, roles


def suggest_roles(titles: DataFrame, examples: DataFrame) -> DataFrame:
    """The likeliest role of each title and how sure the model is of it.

    ``titles`` has a column ``title`` without repeats, ``examples`` distinct pairs of
    ``title`` and ``role``, all in lower case. A title without a known word gets the most frequent role,
    with that role's share as ``confidence``; equal scores go to the first role by
    name. Without examples there are no suggestions.
    """
    words, roles = _learn(examples)
    known = titles.select("title", F.explode_outer(title_words(F.col("title"))).alias("word")).join(words, "word", "left").groupBy(
        "title").agg(F.collect_list("weights").alias("found"))

    def cost(role: Column) -> Column:
        evidence = F.aggregate("found", F.lit(0.0), lambda total, weights: total + F.coalesce(weights[role["role"]], F.lit(0.0)))
        return F.struct((-(role["prior"] + F.size("found") * role["base"] + evidence)).alias("cost"), role["role"].alias("role"))

    judged = known.join(F.broadcast(roles)).select("title", F.transform("roles", cost).alias("costs")).withColumn("best", F.array_min("costs"))
    others = F.aggregate("costs", F.lit(0.0), lambda total, other: total + F.exp(F.col("best.cost") - other["cost"]))
    return judged.where("best IS NOT NULL").select("title", "best.role", (1 / others).alias("confidence"))


def role_suggestions(fact: DataFrame, rules: DataFrame) -> DataFrame:
    """A role for every posting and snapshot whose title no pattern matches, with the model's ``confidence``.

    Low values mark titles unlike any role, which may deserve one of their own.
    """
    postings = fact.select("snapshot_date", "job_id", F.coalesce("title_lower", F.lit("")).alias("title")).distinct()
    titles = postings.select("title").distinct()
    examples = contains_join(titles, "title", distinct_patterns(rules)).select("title", "role").distinct()
    unmatched = titles.join(examples, "title", "left_anti")
    return postings.join(suggest_roles(unmatched, examples), "title").select("snapshot_date", "job_id", "title", "role", "confidence")
