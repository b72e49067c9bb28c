"""I-Match fingerprints over several randomised lexicons.

The lexicon holds the terms whose share of documents lies in a band: neither so
rare that they may be typing errors nor so common that they say nothing. It is
cut at random into 25 parts, and each part gives one hash of the text's sorted
terms in it. 24 parts are small enough to hold about one term of the text
each, so an edit changes some of their hashes and leaves the others; the last part
holds all other terms, so that no change of a term in the band goes unseen. Two
texts are as alike as the share of parts on which they agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.shingles import NO_WORD

PARTS = 24
LEAST_DOCUMENTS = 2
# With the least share, the lexicon holds at most 10,000 times as many terms as a text has on average.
LEAST_SHARE = 0.0001
MOST_SHARE = 0.1


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), NO_WORD)
    return F.array_remove(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def lexicon(texts: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> DataFrame:
    """The terms in the band, from a column ``terms``. Frequencies cover every row."""
    count = texts.count()
    least = max(LEAST_DOCUMENTS, least_share * count)
    most = max(least, most_share * count)
    counts = texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    return counts.where(F.col("n").between(least, most)).select("term")


def _part(term: Column, scale: Column) -> Column:
    """Number of the lexicon part that a term belongs to; from PARTS on it is the large one."""
    return F.pmod(term, F.lit(PARTS) * F.pow(F.lit(2), scale).cast("long"))


def _part_hashes(small: Column, scale: Column) -> Column:
    """One hash per small lexicon part, NULL for a part without terms."""
    def of(part: Column) -> Column:
        inside = F.filter(small, lambda t: _part(t, scale) == part)
        return F.when(F.size(inside) > 0, F.xxhash64(inside))

    return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), of)


def fingerprint_text(hashes: Column) -> Column:
    """A fingerprint's hashes as one string; empty for a text without terms."""
    parts = F.concat(hashes["coarse"], F.array(hashes["rest"]))
    written = F.concat_ws(".", F.transform(parts, lambda h: F.coalesce(F.hex(h), F.lit("-"))))
    return F.when(F.exists(parts, lambda h: h.isNotNull()), F.concat_ws(":", hashes["scale"].cast("string"), written)).otherwise("")


def fingerprints(texts: DataFrame, key: list[str], text: str = "text", corpus: DataFrame | None = None,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct key: the struct ``hashes``, and ``fingerprint`` as text.

    Columns named in ``carry`` follow their key into the result. They travel with
    one term of each text only, so wide ones cost little.

    The lexicon comes from ``corpus`` (a DataFrame with the same text column),
    by default the texts themselves. ``hashes`` has the ``scale`` (how often the
    small parts were halved for this text), the ``coarse`` hashes of the small
    parts, the ``fine`` ones of parts half as large, which let texts of different
    length be compared, and that of the ``rest``. A text without any term in the
    band is described by all its terms; NULL or a text without terms has an empty
    fingerprint. Equal texts have equal fingerprints.
    """
    corpus = texts if corpus is None else corpus
    known = F.broadcast(lexicon(corpus.select(terms(F.col(text)).alias("terms"))).withColumn("known", F.lit(True)))
    own = texts.select(*key, *carry, terms(F.col(text)).alias("terms"))
    everything = F.when(F.size("terms") > 0, F.xxhash64(F.array_sort("terms")))
    listed = own.select(*key, *carry, everything.alias("everything"), F.posexplode_outer("terms").alias("place", "term"))
    is_first = F.coalesce("place", F.lit(0)) == 0
    listed = listed.select(*key, "term", is_first.alias("is_first"), *(
        F.when(is_first, F.col(c)).alias(c) for c in ("everything", *carry)))
    banded = listed.join(known, "term", "left").where(F.col("known") | F.col("is_first")).groupBy(*key).agg(
        F.array_sort(F.collect_list(F.when(F.col("known"), F.col("term")))).alias("kept"),
        *(F.max(c).alias(c) for c in ("everything", *carry)))
    # So often halved, each small part has about one of the text's terms.
    scale = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(F.size("kept"), F.lit(1)) / PARTS))).cast("int")
    inside = lambda wanted: F.filter("kept", lambda t: (_part(t, F.col("scale")) < PARTS) == wanted)
    cut = banded.withColumn("scale", scale).select(*key, *carry, "scale", "kept", "everything", inside(True).alias("small"), inside(False).alias("large"))
    rest = F.when(F.size("kept") == 0, F.col("everything")).when(F.size("large") > 0, F.xxhash64("large"))
    hashes = F.struct("scale", _part_hashes(F.col("small"), F.col("scale")).alias("coarse"),
                      _part_hashes(F.col("small"), F.col("scale") + 1).alias("fine"), rest.alias("rest"))
    return cut.select(*key, *carry, hashes.alias("hashes")).withColumn("fingerprint", fingerprint_text(F.col("hashes")))


def likeness(a: Column, b: Column) -> Column:
    """Share of lexicon parts on which the ``hashes`` of two fingerprints agree, 0 to 1.

    Small parts empty on both sides do not count; two empty texts are alike.
    """
    def agree(x: Column, y: Column) -> Column:
        pairs = F.arrays_zip(x.alias("x"), y.alias("y"))
        told = F.size(F.filter(pairs, lambda p: p["x"].isNotNull() | p["y"].isNotNull()))
        same = F.size(F.filter(pairs, lambda p: p["x"] == p["y"]))
        return (same + a["rest"].eqNullSafe(b["rest"]).cast("int")) / (told + 1)

    return (F.when(a["scale"] == b["scale"], agree(a["coarse"], b["coarse"]))
            .when(a["scale"] == b["scale"] + 1, agree(a["coarse"], b["fine"]))
            .when(a["scale"] + 1 == b["scale"], agree(a["fine"], b["coarse"]))
            .otherwise(0.0))


def compare_versions(rows: DataFrame, corpus: DataFrame, key: str = "doc_id", text: str = "text", edited: str = "edited",
                     following: str = "next_id") -> DataFrame:
    """How far fingerprints survive edits, and how well they tell documents apart.

    ``rows`` has each document's text, an edited version of it and the key of
    another document. Returns per key ``n_chars``, ``edited_sha256``, the
    ``fingerprint`` of the text and of the edited one, and the likeness of the first
    to the second (``near_edited``) and to the other document's (``near_next``).
    """
    version = lambda is_edited, column: F.struct(F.lit(is_edited).alias("is_edited"), F.col(column).alias("text"))
    both = rows.select(F.col(key).alias("key"), F.col(following).alias("next"), F.explode(F.array(version(False, text), version(True, edited))).alias("v")).select(
        "key", "next", "v.is_edited", "v.text", F.when(F.col("v.is_edited"), F.sha2("v.text", 256)).alias("sha256"),
        F.when(~F.col("v.is_edited"), F.length("v.text").cast("long")).alias("n_chars"))
    carried = ("next", "n_chars", "sha256")
    prints = fingerprints(both, ["key", "is_edited"], corpus=corpus.select(F.col(text).alias("text")), carry=carried)
    pairs = prints.groupBy("key").agg(*(F.max(c).alias(c) for c in carried), *(
        F.max(F.when(F.col("is_edited") == changed, F.col("hashes"))).alias(name) for name, changed in (("own", False), ("changed", True))))
    pairs = pairs.select("key", "next", "n_chars", "sha256", "own", fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
                         likeness(F.col("own"), F.col("changed")).alias("near_edited")).checkpoint()
    other = pairs.select(F.col("key").alias("at"), F.col("own").alias("other"))
    return pairs.join(other, F.col("next") == F.col("at")).select(
        F.col("key").alias(key), "n_chars", F.col("sha256").alias("edited_sha256"), fingerprint_text(F.col("own")).alias("fingerprint"),
        "edited_fingerprint", "near_edited", likeness(F.col("own"), F.col("other")).alias("near_next"))
