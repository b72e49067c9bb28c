"""Streaming jobs over Bronze lines and fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions import content_hash, lenient_timestamp, posting_id
from hirelake.operators.gold import content_dedup, demand_by_role, posting_roles
from hirelake.operators.ordering import first_per_key, latest_version_order
from hirelake.schemas import DEMAND_COLUMNS
from hirelake.sources.bronze import bronze_read, is_object, parse_line

_BATCH = "batch_id"


# A backlog is taken in batches of this size. Every batch has a fixed cost, so one per file would
# make the cost follow the number of files.
BATCH_BYTES = 256 << 20


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files ``<name>*.parquet`` of ``folder``, or the part files
    of folders so named, as they appear: ``files_per_batch`` files per micro-batch
    or, if given, as many as make up ``bytes_per_batch``."""
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.schema(schema)
        .option(*limit)
        .parquet(f"{folder.rstrip('/')}/{name}*.parquet")
    )


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(result: DataFrame, mode: str, sink, checkpoint: str) -> None:
    """Run a streaming query over everything available, then stop.

    State lives in RocksDB (off the JVM heap) instead of the default in-memory
    store, unless the session names another store; it is kept in
    ``checkpoint`` with the stream's progress.
    """
    spark = result.sparkSession
    store = spark.conf.get(_STATE_STORE)
    if "HDFSBackedStateStoreProvider" in store:
        spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        # A query takes over the session's settings when it starts.
        query = (
            result.writeStream.outputMode(mode)
            .foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(_STATE_STORE, store)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _replace_table(uri: str):
    """A sink that replaces the table at ``uri`` with each batch's full result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(uri)
    return write


# Every so many batches, a table kept in versions is written whole again.
BATCHES_PER_COPY = 20


def _write_batch(rows: DataFrame, uri: str, batch_id: int) -> None:
    """Store what batch ``batch_id`` adds; a replayed batch replaces only its own folder."""
    rows.write.mode("overwrite").parquet(f"{uri}/{_BATCH}={batch_id}")


def _versions(table: DataFrame, last: int) -> DataFrame:
    """Rows of batch ``last`` and those before it, back to the newest one that holds the whole table."""
    return table.where(F.col(_BATCH).between(last - last % BATCHES_PER_COPY, last))


def _is_copy(batch_id: int) -> bool:
    return batch_id > 0 and batch_id % BATCHES_PER_COPY == 0


def _append_versions(uri: str, keys: list[str]):
    """A sink that stores each batch's changed rows under ``batch_id=N``.

    Every ``BATCHES_PER_COPY`` batches it stores the newest version of every key
    instead, and readers start from there. Which batches those are depends on
    their number alone, so a replayed batch writes the same again. Folders before
    the last copy are no longer read and may be deleted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if _is_copy(batch_id):
            older = _versions(batch.sparkSession.read.parquet(uri), batch_id - 1)
            both = older.unionByName(batch.withColumn(_BATCH, F.lit(batch_id)))
            batch = first_per_key(both, keys, [F.col(_BATCH).desc()]).drop(_BATCH)
        _write_batch(batch, uri, batch_id)
    return write


def _has_posting(parsed_id: Column) -> Column:
    return parsed_id.isNotNull() & (parsed_id != "")


def stream_ingest_counts(lines: DataFrame, output_uri: str, checkpoint: str) -> DataFrame:
    """Lines, postings and rejected lines per (source, ingest_date) of the
    Bronze path, maintained while lines arrive; late lines update their own
    day. Returns the result after everything available was processed."""
    parsed = lines.select("source", "ingest_date", parse_line(F.col("line")).alias("_p"))
    is_posting = is_object(F.col("_p")) & _has_posting(F.col("_p.source_job_id"))
    counts = parsed.groupBy("source", "ingest_date").agg(
        F.count("*").alias("lines"), F.count_if(is_posting).alias("postings")
    ).withColumn("rejected", F.col("lines") - F.col("postings"))
    _run(counts, "complete", _replace_table(output_uri), checkpoint)
    return lines.sparkSession.read.parquet(output_uri)


_LATEST_COLUMNS = [
    "job_id", "source", "source_job_id", "board_token", "company", "title", "location", "is_remote",
    "apply_url", "posted_at", "dedup_hash", "description", "ingest_date",
]
_TIE_BREAKERS = ["board_token", "company", "title", "location", "is_remote", "apply_url", "description"]


def _version() -> Column:
    """All columns of a posting but ``job_id``, as a struct whose minimum is the latest version.

    Newest posted_at comes first (NULLs last), then the latest landing day, then
    content ascending (NULLs last). Texts serve as order and as payload, so
    state holds each of them once.
    """
    order = [
        F.col("posted_at").isNull().alias("undated"), (-F.unix_micros("posted_at")).alias("posted_order"),
        F.col("ingest_date").isNull().alias("no_day"), (-F.unix_date("ingest_date")).alias("landed_order"),
    ]
    for name in _TIE_BREAKERS:
        order += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    rest = [c for c in _LATEST_COLUMNS if c != "job_id" and c not in _TIE_BREAKERS]
    return F.struct(*order, *rest)


def latest_candidates(lines: DataFrame) -> DataFrame:
    """Typed postings of Bronze lines with an id, with ``job_id`` and ``dedup_hash``."""
    rows = bronze_read(lines)
    rows = rows.where(_has_posting(F.col("source_job_id")))
    return rows.select(
        posting_id("source", "source_job_id").alias("job_id"),
        "source", "source_job_id", "board_token", "company", "title", "location",
        F.coalesce("remote", F.lit(False)).alias("is_remote"),
        "apply_url",
        lenient_timestamp("posted_at").alias("posted_at"),
        content_hash("company", "title", "location").alias("dedup_hash"),
        "description", "ingest_date",
    )


def stream_latest_postings(lines: DataFrame, table_uri: str, checkpoint: str) -> DataFrame:
    """Keep the latest version of every posting while Bronze lines arrive.

    State holds one row per ``job_id`` (the minimum of a version key, so the
    arrival order cannot change the outcome). Each micro-batch upserts its
    changed postings into the keyed table at ``table_uri`` as a new version;
    reading resolves every key to its newest version. Now and then the table is
    written anew with one row per posting.
    """
    candidates = latest_candidates(lines)
    best = candidates.groupBy("job_id").agg(F.min(_version()).alias("_best")).select(
        "job_id", *[F.col(f"_best.{c}").alias(c) for c in _LATEST_COLUMNS if c != "job_id"])
    _run(best, "update", _append_versions(table_uri, ["job_id"]), checkpoint)
    return read_keyed_table(lines.sparkSession, table_uri, ["job_id"]).select(*_LATEST_COLUMNS)


def read_keyed_table(spark: SparkSession, uri: str, keys: list[str]) -> DataFrame:
    """The newest version of every key in a table written by versioned upserts."""
    versions = spark.read.parquet(uri)
    last = versions.select(F.max(_BATCH)).first()[0] or 0
    return first_per_key(_versions(versions, last), keys, [F.col(_BATCH).desc()]).drop(_BATCH)


def stream_role_demand(fact: DataFrame, rules: DataFrame, output_uri: str, checkpoint: str) -> DataFrame:
    """Demand per (snapshot_date, role) maintained while fact rows arrive.

    Role rules are static and broadcast. Each distinct (snapshot_date, job_id,
    role) is remembered once in state, so a posting seen again never counts
    twice; the (small) demand table is replaced after every micro-batch.
    """
    demand = demand_by_role(posting_roles(fact, rules))
    _run(demand, "complete", _replace_table(output_uri), checkpoint)
    return fact.sparkSession.read.parquet(output_uri)


# The flag, link and description that end the version order don't bear on demand: versions
# that differ in nothing else have the same title and content hash.
_DEMAND_FIELDS = ["job_id", "posted_at", "ingest_date", "board_token", "company", "title", "location", "dedup_hash"]


def _demand_order() -> list[Column]:
    return latest_version_order()[:6]


def _may_become_latest(versions: DataFrame) -> DataFrame:
    """Leave out versions that are never a posting's latest one, wherever the window stands.

    Those are the versions that a better one outlives, as it landed on the same
    day or later. A posting that lands unchanged day after day keeps one row.
    """
    daily = first_per_key(versions, ["job_id", "ingest_date"], _demand_order())
    better = Window.partitionBy("job_id").orderBy(*_demand_order()).rowsBetween(Window.unboundedPreceding, -1)
    outlived_until = F.max("ingest_date").over(better)
    return daily.withColumn("_until", outlived_until).where("_until IS NULL OR ingest_date > _until").drop("_until")


def stream_live_demand(lines: DataFrame, rules: DataFrame, table_uri: str, checkpoint: str, window_days: int = 30) -> DataFrame:
    """Demand per role on the newest landing day, brought up to date with every batch of Bronze lines.

    It always equals what a refresh of that day over the lines so far gives.
    Counts also fall: when a posting changes its title, when two turn out to have
    equal content, and when the day moves on and old lines leave the window.

    ``table_uri/versions`` holds the postings' versions that can still count, a
    few short columns each. Every batch adds its own and counts those of the
    window anew, so its cost follows the number of open postings, not the
    history. ``table_uri/demand`` holds the result of every batch; between
    batches, :func:`read_live_demand` gives the last one. A batch replayed after
    a stop replaces what it wrote before.
    """
    root = table_uri.rstrip("/")
    versions_uri, demand_uri = f"{root}/versions", f"{root}/demand"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = batch.select("ingest_date")
        if batch_id > 0:
            days = days.union(spark.read.parquet(f"{demand_uri}/{_BATCH}={batch_id - 1}").select("snapshot_date"))
        day = F.lit(days.agg(F.max("ingest_date")).first()[0]).cast("date")
        in_window = F.col("ingest_date") > F.date_sub(day, window_days)

        arrived = latest_candidates(batch).select(*_DEMAND_FIELDS)
        if _is_copy(batch_id):
            arrived = arrived.union(_versions(spark.read.parquet(versions_uri), batch_id - 1).select(*_DEMAND_FIELDS))
        _write_batch(_may_become_latest(arrived.where(in_window)), versions_uri, batch_id)

        known = _versions(spark.read.parquet(versions_uri), batch_id).where(in_window)
        latest = first_per_key(known, ["job_id"], _demand_order())
        facts = content_dedup(latest.select("*", F.lit(True).alias("is_active"), day.alias("snapshot_date")))
        demand = demand_by_role(posting_roles(facts.withColumn("title_lower", F.lower("title")), rules)).select(*DEMAND_COLUMNS)
        # A row without a count carries the day, also when no role has a posting.
        mark = spark.range(1).select(*[day.alias(c) if c == "snapshot_date" else F.lit(None).cast(demand.schema[c].dataType).alias(c)
                                       for c in DEMAND_COLUMNS])
        _write_batch(demand.union(mark).repartition(1), demand_uri, batch_id)

    _run(lines, "append", write, checkpoint)
    return read_live_demand(lines.sparkSession, root)


def read_live_demand(spark: SparkSession, table_uri: str) -> DataFrame:
    """The demand after the last finished batch of :func:`stream_live_demand`."""
    results = spark.read.parquet(f"{table_uri.rstrip('/')}/demand")
    last = results.select(F.max(_BATCH)).first()[0]
    return results.where((F.col(_BATCH) == last) & F.col("job_count").isNotNull()).select(*DEMAND_COLUMNS)
