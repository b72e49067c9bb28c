"""Identity and comparison keys of a posting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: ColumnLike) -> Column:
    """Comparison key: NULL as "", lower case, every run of characters outside
    ASCII a-z and 0-9 as one space, trimmed. Idempotent; "Acme, Inc." gives
    "acme inc", "München" gives "m nchen" and a wholly non-Latin text gives "".
    """
    lowered = F.lower(F.coalesce(_col(c), F.lit("")))
    return F.trim(F.regexp_replace(lowered, r"[^a-z0-9]+", " "))


def posting_id(source: ColumnLike, source_job_id: ColumnLike) -> Column:
    """Posting identity: lower-case hex SHA-256 of ``source|source_job_id``.

    A NULL part is skipped with its separator. The board is deliberately not
    part of the key, so one id listed under two boards of a source is one posting.
    """
    return F.sha2(F.concat_ws("|", _col(source), _col(source_job_id)), 256)


def content_hash(company: ColumnLike, title: ColumnLike, location: ColumnLike) -> Column:
    """Content identity: upper-case hex SHA-256 of the match keys of company,
    title and location joined by pipes. Groups one job across ids and sources."""
    keys = F.concat_ws("|", match_key(company), match_key(title), match_key(location))
    return F.upper(F.sha2(keys, 256))


def company_key(company: ColumnLike) -> Column:
    """Lower-case hex MD5 of the raw company name (NULL as ""), not normalised."""
    return F.md5(F.coalesce(_col(company), F.lit("")))


_KEY_SQL = "trim(regexp_replace(lower(coalesce({c}, '')), '[^a-z0-9]+', ' ', 'g'))"

MATCH_KEY_SQL = f"""
SELECT company, title, location, {_KEY_SQL.format(c="company")} AS company_key,
       {_KEY_SQL.format(c="title")} AS title_key, {_KEY_SQL.format(c="location")} AS location_key
FROM bronze_postings
"""

POSTING_ID_SQL = """
SELECT source, source_job_id, sha256(concat_ws('|', source, source_job_id)) AS job_id FROM bronze_postings
"""

CONTENT_HASH_SQL = f"""
SELECT company, title, location,
       upper(sha256(concat_ws('|', {_KEY_SQL.format(c="company")}, {_KEY_SQL.format(c="title")},
                                   {_KEY_SQL.format(c="location")}))) AS dedup_hash
FROM bronze_postings
"""
