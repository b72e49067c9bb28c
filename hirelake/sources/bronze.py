"""Bronze: NDJSON lines of flattened postings, one folder per source and day.

Lines are parsed with a declared, all-text schema, so a malformed line or a
missing field never fails a job and no schema-inference pass is needed. A line
becomes a row only when it is a JSON object; its ``source`` is the body's.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions import lenient_timestamp, utc_date
from hirelake.functions.jsonvalues import parse
from hirelake.schemas import BRONZE_FIELDS, BRONZE_TEXT_SCHEMA

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BLANK = r"^(?U)\s*$"


def parse_line(line: Column) -> Column:
    """A Bronze line parsed with the declared all-text schema; NULL unless it is one JSON object.

    Read as the only element of an array, so text after the object is an error.
    """
    rows = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(BRONZE_TEXT_SCHEMA), _STRICT)
    return F.when(F.size(rows) == 1, F.get(rows, F.lit(0)))


def is_object(parsed: Column) -> Column:
    """Whether a parsed line was a JSON object (``{}`` included)."""
    return parsed.isNotNull()


def _typed_fields(parsed: Column) -> list[Column]:
    """The eleven Bronze fields of a parsed line; ``remote`` cast from its text
    (true, t, yes, y, 1 / false, f, no, n, 0, any case; else NULL)."""
    return [
        parsed[name].try_cast("boolean").alias(name) if name == "remote" else parsed[name].alias(name)
        for name in BRONZE_FIELDS
    ]


def bronze_read(lines: DataFrame) -> DataFrame:
    """Typed Bronze rows of NDJSON ``lines`` (``line_id, ingest_date, line``).

    One row per line holding a JSON object (``{}`` included); blank lines,
    invalid JSON and other JSON values give no row. Text fields take JSON
    strings as is and other JSON values as their JSON text; a missing key or
    JSON null is NULL. Extra keys are ignored and repeated lines stay repeated.
    """
    parsed = lines.select("line_id", "ingest_date", parse_line(F.col("line")).alias("_parsed"))
    return parsed.where(is_object(F.col("_parsed"))).select(
        "line_id", "ingest_date", *_typed_fields(F.col("_parsed"))
    )


def reject_reason(parsed: Column, line: Column) -> Column:
    """Why a line cannot become a Silver row, NULL when it can: ``blank``,
    ``invalid_json``, ``not_object`` (valid JSON but not an object, null
    included) or ``missing_id`` (source_job_id NULL or ""), first that applies.

    ``parsed`` is the line under :func:`parse_line`. A line that parses as an
    object is valid JSON, so the stricter validity check only runs on the few
    lines that are not objects.
    """
    source_id = parsed["source_job_id"]
    return (
        F.when(line.isNull() | line.rlike(_BLANK), F.lit("blank"))
        .when(is_object(parsed), F.when(source_id.isNull() | (source_id == ""), F.lit("missing_id")))
        .when(parse(line).isNull(), F.lit("invalid_json"))
        .otherwise(F.lit("not_object"))
    )


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line's position, reject ``reason`` (NULL when it can become a Silver row) and typed Bronze fields."""
    parsed = lines.select("line_id", "file_path", "line_no", "ingest_date", "line", parse_line(F.col("line")).alias("_parsed"))
    return parsed.select(
        "line_id", "file_path", "line_no", "ingest_date", reject_reason(F.col("_parsed"), F.col("line")).alias("reason"),
        *_typed_fields(F.col("_parsed")),
    )


def rejected(judged: DataFrame) -> DataFrame:
    """Quarantine rows of lines judged by :func:`judged_lines`."""
    return judged.where(F.col("reason").isNotNull()).select("line_id", "file_path", "line_no", "reason")


def bronze_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot become Silver rows, with the reason (quarantine rows)."""
    return rejected(judged_lines(lines))


def bronze_window(bronze: DataFrame, as_of: date, days: int = 30, column: str = "ingest_date") -> DataFrame:
    """Bronze rows landed in the ``days`` days ending at ``as_of``, inclusive.

    The landing day decides, not the write time, so a late row counts for its
    own ``ingest_date``. On a folder partitioned by day this prunes partitions.
    """
    first = as_of - timedelta(days=days - 1)
    return bronze.where(F.col(column).between(F.lit(first), F.lit(as_of)))


def bronze_quality(bronze: DataFrame) -> DataFrame:
    """Data-quality profile of typed Bronze rows per (source, ingest_date).

    Rows are first grouped by a SHA-256 digest of their JSON form: identical
    rows collapse map-side, and since they agree on every flag, each flag
    counts once per digest times its multiplicity. The second level sums per
    (source, day) and counts digests for the distinct rows. Only digests and
    flags travel, never whole rows.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in bronze.columns]), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)
    posted = F.col("posted_at")
    flags = {
        "missing_id": F.col("source_job_id").isNull() | (F.col("source_job_id") == ""),
        "null_posted": posted.isNull(),
        "bad_posted": posted.isNotNull() & lenient_timestamp(posted).isNull(),
        "null_remote": F.col("remote").isNull(),
        "blank_title": F.coalesce(F.trim("title") == "", F.lit(False)),
        "late_rows": F.coalesce(utc_date("written_at") > F.col("ingest_date"), F.lit(False)),
    }
    per_row = bronze.select("source", "ingest_date", digest.alias("_digest"),
                            *[flag.cast("long").alias(name) for name, flag in flags.items()])
    per_digest = per_row.groupBy("source", "ingest_date", "_digest").agg(
        F.count("*").alias("_copies"), *[F.max(name).alias(name) for name in flags]
    )
    return per_digest.groupBy("source", "ingest_date").agg(
        F.sum("_copies").alias("rows"),
        *[F.sum(F.col(name) * F.col("_copies")).alias(name) for name in flags],
        (F.sum("_copies") - F.count("*")).alias("repeated_rows"),
    )


def bronze_lines_json(bronze: DataFrame) -> Column:
    """One NDJSON line per row: the eleven Bronze fields, NULLs written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in BRONZE_FIELDS]), {"ignoreNullFields": "false"})


def bronze_write(bronze: DataFrame, uri: str, day: str = "ingest_date") -> None:
    """Write Bronze rows as UTF-8 NDJSON, gzipped, under ``uri/source=S/date=D/``.

    ``source`` is both in the body and in the path. Only the (source, day)
    folders present in ``bronze`` are replaced; every other folder stays. Rows
    are rebalanced on the folder keys first, so each folder gets a few files of
    sensible size and a very large folder is split by adaptive execution.
    """
    out = bronze.select(
        bronze_lines_json(bronze).alias("value"),
        F.col("source").alias("_source"),
        F.col(day).alias("_date"),
    )
    (
        out.withColumnsRenamed({"_source": "source", "_date": "date"})
        .hint("rebalance", "source", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy("source", "date")
        .text(uri)
    )


def read_bronze_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Bronze lines of a folder written by :func:`bronze_write`.

    Columns: ``line_id, file_path, source_path, ingest_date, line_no, line``;
    the folder names give ``source_path`` and ``ingest_date``, so a filter on
    ``ingest_date`` prunes whole day folders. Spark's text reader keeps no line
    positions, so ``line_id`` and ``line_no`` are NULL; the rows feed
    :func:`bronze_read` and the Silver job like a lines table.
    """
    raw = (
        spark.read.option("basePath", uri)
        .schema("value string, source string, date date")
        .text(uri)
    )
    return raw.select(
        F.lit(None).cast("long").alias("line_id"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("source").alias("source_path"),
        F.col("date").alias("ingest_date"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_bronze(spark: SparkSession, uri: str) -> DataFrame:
    """Typed Bronze rows of a folder written by :func:`bronze_write`, with the
    folder's ``source_path`` and ``date_path``."""
    lines = read_bronze_lines(spark, uri)
    parsed = lines.select("source_path", "ingest_date", parse_line(F.col("line")).alias("_parsed"))
    return parsed.where(is_object(F.col("_parsed"))).select(
        "source_path", F.col("ingest_date").alias("date_path"), *_typed_fields(F.col("_parsed"))
    )


BRONZE_WINDOW_SQL = """
SELECT * FROM bronze_postings WHERE ingest_date BETWEEN DATE '2025-04-29' - INTERVAL 29 DAY AND DATE '2025-04-29'
"""
