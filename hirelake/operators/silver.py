"""Bronze to Silver: typing, id filtering, stamping and one row per posting."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions import content_hash, lenient_timestamp, posting_id
from hirelake.operators.ordering import first_per_key, latest_version_order
from hirelake.schemas import SILVER_COLUMNS, STAMPED_COLUMNS, TYPED_COLUMNS


def drop_missing_id(bronze: DataFrame) -> DataFrame:
    """Rows whose ``source_job_id`` is neither NULL nor "" (a blank " " stays)."""
    return bronze.where(F.col("source_job_id").isNotNull() & (F.col("source_job_id") != ""))


def silver_types(bronze: DataFrame, *carry: str) -> DataFrame:
    """Type Bronze rows: ``remote`` becomes ``is_remote`` with NULL as false,
    ``posted_at`` is parsed leniently (NULL when unparseable), ``raw_json`` is
    dropped and ``ingest_date`` kept. No row is removed; columns in ``carry``
    pass through."""
    return bronze.select(
        "source", "board_token", "source_job_id", "company", "title", "location",
        F.coalesce(F.col("remote"), F.lit(False)).alias("is_remote"),
        "apply_url",
        lenient_timestamp("posted_at").alias("posted_at"),
        "description", "ingest_date", *carry,
    ).select(*TYPED_COLUMNS, *carry)


def snapshot_stamp(bronze: DataFrame, snapshot_date: date, run_time: datetime) -> DataFrame:
    """Silver candidates for one snapshot: rows with an id, typed, with
    ``job_id``, ``dedup_hash``, ``first_seen_at = last_seen_at = run_time``,
    ``is_active`` true and ``snapshot_date``. Repeated rows stay."""
    typed = silver_types(drop_missing_id(bronze))
    return typed.select(
        posting_id("source", "source_job_id").alias("job_id"),
        "*",
        content_hash("company", "title", "location").alias("dedup_hash"),
        F.lit(run_time).alias("first_seen_at"),
        F.lit(run_time).alias("last_seen_at"),
        F.lit(True).alias("is_active"),
        F.lit(snapshot_date).alias("snapshot_date"),
    ).select(*STAMPED_COLUMNS)


def latest_per_posting(stamped: DataFrame, seen_by: str | None = None) -> DataFrame:
    """One Silver row per (snapshot_date, job_id): the most recently posted
    version, ties broken by landing day and then content (see
    ``latest_version_order``). Not deduplicated by content.

    With ``seen_by``, an array column of the snapshots that see a version, each
    version stays one row, whatever the number of snapshots: its array keeps
    those in which it is the latest, and versions that are so in none are left
    out. A posting may then have a few versions for each snapshot at most."""
    if seen_by is None:
        return first_per_key(stamped, ["snapshot_date", "job_id"], latest_version_order()).select(*SILVER_COLUMNS)
    later = Window.partitionBy("job_id").orderBy(*latest_version_order()).rowsBetween(Window.unboundedPreceding, -1)
    taken = F.flatten(F.collect_list(seen_by).over(later))
    return stamped.withColumn(seen_by, F.array_except(seen_by, taken)).where(F.size(seen_by) > 0)


# Largest number of arriving posting ids broadcast to split the current
# snapshot without shuffling it (about 100 bytes each once broadcast).
BROADCAST_ID_LIMIT = 1_000_000


def silver_merge(current: DataFrame, incoming: DataFrame, snapshot_date: date, run_time: datetime,
                 broadcast_limit: int = BROADCAST_ID_LIMIT) -> DataFrame:
    """Upsert stamped ``incoming`` rows (one landing day) into ``current``
    Silver rows (one snapshot) by ``job_id``.

    The greater ``posted_at`` wins, NULLs last; on a tie the incoming row wins,
    and among incoming rows ties follow ``latest_version_order``. ``last_seen_at``
    becomes ``run_time`` for ids that arrived, ``first_seen_at`` is kept from the
    current row when there is one, and ids that did not arrive keep their
    ``is_active``; every row takes ``snapshot_date``.

    A landing day touches a small part of the snapshot. When its distinct ids
    (counted first) fit the broadcast limit, they are broadcast: current rows
    they do not name pass through without any shuffle, and only the touched
    rows meet the arrivals in a shuffle on ``job_id``. Past the limit, both
    sides meet in one shuffle.
    """
    # One best arrival per id first: a posting repeated many times that day
    # then costs one row in the merge, whatever its number of copies.
    incoming = first_per_key(incoming, ["job_id"], latest_version_order())
    arrived = incoming.select("job_id")
    if arrived.count() > broadcast_limit:
        return _merge_rows(current, incoming, snapshot_date, run_time)
    ids = F.broadcast(arrived)
    untouched = current.join(ids, "job_id", "left_anti").select(
        *[F.lit(snapshot_date).alias(c) if c == "snapshot_date" else F.col(c) for c in SILVER_COLUMNS]
    )
    touched = current.join(ids, "job_id", "left_semi")
    return untouched.unionByName(_merge_rows(touched, incoming, snapshot_date, run_time))


def _merge_rows(current: DataFrame, incoming: DataFrame, snapshot_date: date, run_time: datetime) -> DataFrame:
    """The merge itself: both sides in one shuffle on ``job_id``; each id
    holds its current row plus that day's arrivals."""
    current_rows = current.select(
        *[c for c in SILVER_COLUMNS if c != "snapshot_date"],
        F.lit(None).cast("date").alias("ingest_date"),
        F.lit(1).alias("_side"),
    )
    incoming_rows = incoming.select(
        *[c for c in SILVER_COLUMNS if c != "snapshot_date"], "ingest_date", F.lit(0).alias("_side")
    )
    rows = current_rows.unionByName(incoming_rows)
    per_id = Window.partitionBy("job_id")
    order = [F.col("posted_at").desc_nulls_last(), F.col("_side").asc()] + latest_version_order()[1:]
    ranked = rows.select(
        "*",
        F.row_number().over(per_id.orderBy(*order)).alias("_rank"),
        F.min("_side").over(per_id).alias("_min_side"),
        F.max("_side").over(per_id).alias("_max_side"),
        F.max(F.when(F.col("_side") == 1, F.col("first_seen_at"))).over(per_id).alias("_kept_first_seen"),
    ).where(F.col("_rank") == 1)
    arrived = F.col("_min_side") == 0
    existed = F.col("_max_side") == 1
    return ranked.select(
        *[
            F.lit(snapshot_date).alias(c) if c == "snapshot_date"
            else F.when(arrived, F.lit(run_time)).otherwise(F.col(c)).alias(c) if c == "last_seen_at"
            else F.when(existed, F.col("_kept_first_seen")).otherwise(F.lit(run_time)).alias(c) if c == "first_seen_at"
            else F.when(arrived, F.lit(True)).otherwise(F.col(c)).alias(c) if c == "is_active"
            else F.col(c)
            for c in SILVER_COLUMNS
        ]
    )


DROP_MISSING_ID_SQL = "SELECT * FROM bronze_postings WHERE source_job_id IS NOT NULL AND source_job_id <> ''"
