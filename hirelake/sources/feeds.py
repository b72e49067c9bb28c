"""Flattening feed payloads into Bronze rows.

Four feed formats are supported:

* greenhouse: ``{"jobs": [...]}``
* lever: a top-level array
* ashby: ``{"jobs": [...]}``
* arbeitnow (the global feed): ``{"data": [...], "links": {"next": ...}}``

Every page is parsed once into a variant; the posting list of its format is
exploded with its position, and each Bronze column is an expression over the
element, all inside generated code except HTML entity decoding. Values are
strictly typed (see :mod:`hirelake.functions.jsonvalues`); elements without a
usable id (a string other than "" or a number) give no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import epoch_millis_text, epoch_seconds_text, feed_timestamp_text, html_to_text, remote_flag
from hirelake.functions import jsonvalues as J
from hirelake.functions.reuse import once_per_application
from hirelake.schemas import GLOBAL_FEED

_ELEMENT = "_element"

# Text fields read from posting elements, by column name and JSON path. A field
# counts only when it is a JSON string; each format uses its own subset.
_TEXT_FIELDS = {
    "_title": "$.title", "_text": "$.text", "_company_name": "$.company_name",
    "_location_name": "$.location.name", "_location": "$.location",
    "_category_location": "$.categories.location", "_category_commitment": "$.categories.commitment",
    "_workplace": "$.workplaceType", "_plain": "$.descriptionPlain", "_content": "$.content",
    "_description": "$.description", "_description_html": "$.descriptionHtml",
    "_absolute_url": "$.absolute_url", "_hosted_url": "$.hostedUrl", "_apply_url": "$.applyUrl",
    "_job_url": "$.jobUrl", "_url": "$.url", "_updated_at": "$.updated_at",
    "_first_published": "$.first_published", "_published_at": "$.publishedAt",
}


def _by_source(**branches: Column) -> Column:
    """CASE source WHEN name THEN branch ... END; NULL for other sources."""
    result = None
    for name, value in branches.items():
        condition = F.col("source") == name
        result = F.when(condition, value) if result is None else result.when(condition, value)
    return result


def _postings(payload: Column) -> Column:
    """The posting array of each format; NULL when the body has none."""
    jobs = F.try_variant_get(payload, "$.jobs", "array<variant>")
    return _by_source(
        greenhouse=jobs,
        lever=F.try_variant_get(payload, "$", "array<variant>"),
        ashby=jobs,
        arbeitnow=F.try_variant_get(payload, "$.data", "array<variant>"),
    )


def _given(name: str) -> Column:
    """A text field that counts in an "a, else b" chain: neither NULL nor ""."""
    return F.nullif(F.col(name), F.lit(""))


@once_per_application
def _bronze_columns() -> list[Column]:
    """Bronze columns of one element, per format, from the typed fields."""
    token = F.col("token")
    hint = F.nullif(F.col("company"), F.lit(""))
    plain = _by_source(lever=_given("_plain"), ashby=_given("_plain"))
    markup = _by_source(
        greenhouse=F.col("_content"), lever=F.col("_description"),
        ashby=F.col("_description_html"), arbeitnow=F.col("_description"),
    )
    workplace_remote = F.coalesce(F.lower("_workplace") == "remote", F.lit(False))
    return [
        F.when(F.col("source") == GLOBAL_FEED, F.lit(GLOBAL_FEED)).otherwise(token).alias("board_token"),
        "source_job_id",
        _by_source(
            greenhouse=F.coalesce(_given("_company_name"), hint, token),
            lever=F.coalesce(hint, token),
            ashby=F.coalesce(hint, token),
            arbeitnow=F.coalesce(_given("_company_name"), F.lit(GLOBAL_FEED)),
        ).alias("company"),
        F.coalesce(
            _by_source(greenhouse=_given("_title"), lever=_given("_text"), ashby=_given("_title"),
                       arbeitnow=_given("_title")),
            F.lit(""),
        ).alias("title"),
        _by_source(
            greenhouse=F.col("_location_name"), lever=F.col("_category_location"),
            ashby=F.col("_location"), arbeitnow=F.col("_location"),
        ).alias("location"),
        _by_source(
            greenhouse=remote_flag("_location_name"),
            lever=workplace_remote | remote_flag("_category_location", "_category_commitment"),
            ashby=F.col("_is_remote"),
            arbeitnow=F.col("_remote"),
        ).alias("remote"),
        F.coalesce(plain, html_to_text(F.when(plain.isNull(), markup))).alias("description"),
        F.coalesce(
            _by_source(
                greenhouse=_given("_absolute_url"),
                lever=F.coalesce(_given("_hosted_url"), _given("_apply_url")),
                ashby=F.coalesce(_given("_job_url"), _given("_apply_url")),
                arbeitnow=_given("_url"),
            ),
            F.lit(""),
        ).alias("apply_url"),
        _by_source(
            greenhouse=feed_timestamp_text(F.coalesce(_given("_updated_at"), _given("_first_published"))),
            lever=epoch_millis_text("_created_millis"),
            ashby=feed_timestamp_text("_published_at"),
            arbeitnow=epoch_seconds_text("_created_seconds"),
        ).alias("posted_at"),
        "raw_json",
    ]


@once_per_application
def _typed_fields() -> list[Column]:
    """Strictly typed fields of one posting element, for every format."""
    element = F.col(_ELEMENT)
    return [
        F.when(F.col("source") == GLOBAL_FEED, J.identifier(element, "$.slug"))
        .otherwise(J.identifier(element, "$.id")).alias("source_job_id"),
        *[J.text(element, path).alias(name) for name, path in _TEXT_FIELDS.items()],
        J.is_true(element, "$.isRemote").alias("_is_remote"),
        J.is_true(element, "$.remote").alias("_remote"),
        J.integer(element, "$.createdAt").alias("_created_millis"),
        J.integer(element, "$.created_at").alias("_created_seconds"),
        J.to_text(element).alias("raw_json"),
    ]


def flatten_pages(pages: DataFrame, *carry: str) -> DataFrame:
    """Bronze rows of saved pages of every feed format, repeats kept.

    ``pages`` needs ``fetch_id, source, token, company, body``; columns in
    ``carry`` pass through. One row per posting element that is an object with
    a usable id (a JSON string other than "" or a number), keyed by
    ``(fetch_id, idx)`` with ``idx`` the element's 0-based position. Every body
    is parsed once, in one pass over the pages whatever their format.
    """
    elements = pages.select(
        "fetch_id", "source", "token", "company", *carry,
        F.posexplode(_postings(J.parse("body"))).alias("idx", _ELEMENT),
    )
    typed = elements.select(
        "fetch_id", F.col("idx").cast("int").alias("idx"), "source", "token", "company", *carry,
        *_typed_fields(),
    ).where(F.col("source_job_id").isNotNull() & (F.col("source_job_id") != ""))
    return typed.select("fetch_id", "idx", *carry, "source", *_bronze_columns())


def flatten_source(pages: DataFrame, source: str, *carry: str) -> DataFrame:
    """Bronze rows of the pages of one feed format."""
    return flatten_pages(pages.where(F.col("source") == source), *carry)


def usable_pages(pages: DataFrame, source: str) -> DataFrame:
    """Pages of one source that arrived: a body, no error, each fetch once."""
    return (
        pages.where((F.col("source") == source) & F.col("body").isNotNull() & F.col("error").isNull())
        .dropDuplicates(["fetch_id"])
    )


def greenhouse_postings(pages: DataFrame) -> DataFrame:
    """Bronze rows from greenhouse pages: ``{"jobs": [...]}``."""
    return flatten_source(usable_pages(pages, "greenhouse"), "greenhouse")


def lever_postings(pages: DataFrame) -> DataFrame:
    """Bronze rows from lever pages: a top-level array."""
    return flatten_source(usable_pages(pages, "lever"), "lever")


def ashby_postings(pages: DataFrame) -> DataFrame:
    """Bronze rows from ashby pages: ``{"jobs": [...]}``."""
    return flatten_source(usable_pages(pages, "ashby"), "ashby")


def arbeitnow_postings(pages: DataFrame) -> DataFrame:
    """Bronze rows from pages of the global feed: ``{"data": [...]}``."""
    return flatten_source(usable_pages(pages, GLOBAL_FEED), GLOBAL_FEED)


def raw_json_fields(bronze: DataFrame) -> DataFrame:
    """Strictly typed id, title and remote flag re-read from each row's raw JSON.

    ``raw_id`` is ``id`` (or ``slug`` when there is no ``id`` key) as text;
    ``raw_title`` is ``title`` (else ``text``) when a JSON string; ``raw_remote``
    is true only for a literal ``true`` under ``isRemote`` (else ``remote``).
    All three are NULL when the raw JSON is not an object. The JSON is parsed
    once into a column that every field then reads.
    """
    parsed = bronze.select(
        "source", "source_job_id", "ingest_date",
        F.when(F.col("raw_json").rlike(r"^[ \t\n\r]*\{"), J.parse("raw_json")).alias("_value"),
    )
    value = F.col("_value")
    raw_id = F.when(J.at(value, "$.id").isNotNull(), J.identifier(value, "$.id")).otherwise(
        J.identifier(value, "$.slug"))
    raw_title = F.coalesce(J.text(value, "$.title"), J.text(value, "$.text"))
    raw_remote = F.when(J.at(value, "$.isRemote").isNotNull(), J.is_true(value, "$.isRemote")).otherwise(
        J.is_true(value, "$.remote"))
    is_object = value.isNotNull()
    return parsed.select(
        "source", "source_job_id", "ingest_date",
        F.when(is_object, raw_id).alias("raw_id"),
        F.when(is_object, raw_title).alias("raw_title"),
        F.when(is_object, raw_remote).alias("raw_remote"),
    )
