"""Substring matching of a text column against a table of patterns.

The pattern table is normally small (a few dozen role rules), so it is
broadcast and every row is tested against every pattern inside generated code.
Its size is checked first; past the limit the match runs as an equi-join on the
leading characters of each pattern instead, so neither side has to fit in
memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_PATTERN_LIMIT = 50_000
_GRAM = 3


def distinct_patterns(rules: DataFrame) -> DataFrame:
    """``(role, pattern)`` rules with NULL patterns dropped and repeats removed."""
    return rules.where(F.col("pattern").isNotNull()).select("role", "pattern").distinct()


def contains_join(rows: DataFrame, text: str, patterns: DataFrame,
                  broadcast_limit: int = BROADCAST_PATTERN_LIMIT) -> DataFrame:
    """Rows joined to every pattern that occurs in column ``text``.

    ``patterns`` has columns ``role`` and ``pattern``. Matching is a plain,
    case-sensitive substring test. An empty pattern matches every non-NULL text.
    """
    if patterns.count() <= broadcast_limit:
        return rows.join(F.broadcast(patterns), F.col(text).contains(F.col("pattern")))
    return _gram_join(rows, text, patterns)


def _gram_join(rows: DataFrame, text: str, patterns: DataFrame) -> DataFrame:
    """Equi-join on leading grams, for pattern tables too large to broadcast.

    A pattern can only occur in a text that holds its first ``k`` characters,
    ``k = min(len(pattern), 3)``. Each text is exploded into its distinct
    1-, 2- and 3-grams, joined to the patterns on ``(k, leading gram)``, and the
    substring test confirms each candidate. Empty patterns match every text;
    there is at most one per role, so those are broadcast.
    """
    keyed = patterns.where(F.length("pattern") > 0).select(
        "*",
        F.least(F.length("pattern"), F.lit(_GRAM)).alias("_k"),
        F.substring("pattern", 1, _GRAM).alias("_gram"),
    )
    empty = patterns.where(F.length("pattern") == 0)

    def grams(k: int) -> F.Column:
        positions = F.sequence(F.lit(1), F.greatest(F.length(text) - k + 1, F.lit(1)))
        return F.array_distinct(F.transform(
            positions, lambda i: F.struct(F.lit(k).alias("_k"), F.substring(F.col(text), i, k).alias("_gram"))))

    # Grams are distinct per text and length, and each pattern has one leading
    # gram, so a (text, pattern) pair meets at most once.
    exploded = rows.select("*", F.explode(F.concat(*[grams(k) for k in range(1, _GRAM + 1)])).alias("_g"))
    exploded = exploded.select(*rows.columns, "_g._k", "_g._gram")
    matches = (
        exploded.join(keyed, ["_k", "_gram"])
        .where(F.col(text).contains(F.col("pattern")))
        .drop("_k", "_gram")
    )
    empty_matches = rows.where(F.col(text).isNotNull()).join(F.broadcast(empty), how="cross")
    return matches.unionByName(empty_matches)


ROLE_PATTERNS_SQL = "SELECT DISTINCT role, pattern FROM role_rules WHERE pattern IS NOT NULL"
