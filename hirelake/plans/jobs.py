"""End-to-end jobs: landing, Silver, Gold, refresh and backfills.

Each job is a function over DataFrames and folder URIs. A job that must resume
after a stop records finished snapshot dates next to its output (see
:func:`hirelake.sources.snapshots.mark_completed`) and skips them when run
again; every write replaces only the partitions it holds, so a rerun ends with
the same contents.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.gold import demand_by_role, fact_rows, posting_roles
from hirelake.operators.ordering import first_per_key, latest_version_order
from hirelake.operators.silver import drop_missing_id, latest_per_posting, silver_merge, silver_types, snapshot_stamp
from hirelake.functions import content_hash, posting_id, utc_instant
from hirelake.session import checkpoint_root
from hirelake.schemas import DEMAND_COLUMNS, SILVER_COLUMNS
from hirelake.sources import bronze as B
from hirelake.sources.catalog import gold_register, partition_rows
from hirelake.sources.feeds import flatten_pages
from hirelake.sources.pages import MAX_PAGES, board_run_outcomes, feed_fetch, run_ingest_dates
from hirelake.sources.registry import board_registry
from hirelake.sources.snapshots import (
    completed_snapshots,
    mark_completed,
    snapshot_read,
    snapshot_replace,
    snapshot_table,
    snapshot_write,
    snapshots_replace,
)

DEFAULT_WINDOW_DAYS = 30
RUN_HOUR = time(12, 0)
DATES_PER_WRITE = 30
BROADCAST_RUNS = 1_000_000

_log = logging.getLogger(__name__)


class NoPostingsError(RuntimeError):
    """Raised when an ingest run yields no posting at all; nothing is written."""


def _groups(dates: list[date], size: int) -> list[list[date]]:
    return [dates[i : i + size] for i in range(0, len(dates), size)]


# ---------------------------------------------------------------- landing


def _saved_outcomes(boards: DataFrame, pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """The outcomes of all board-runs, stored so that page bodies are judged once."""
    checkpoint_root(pages.sparkSession)
    return board_run_outcomes(boards, pages, max_pages).checkpoint()


def union_feeds(boards: DataFrame, pages: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Bronze rows of every page kept by :func:`feed_fetch`, each tagged with
    its run and the run's landing day (UTC date of its earliest fetch).

    The list of runs is counted and broadcast, so that postings stay where they
    are; only beyond a million runs are they shuffled."""
    rows = flatten_pages(feed_fetch(boards, pages, outcomes), "run_id", "pos")
    dates = run_ingest_dates(pages)
    return rows.join(F.broadcast(dates) if dates.count() <= BROADCAST_RUNS else dates, "run_id")


def ingest_counts(boards: DataFrame, pages: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Postings landed per board, per source and overall for each ingest run,
    with failed boards counted.

    Every registry board appears for every run (zero when it failed or was
    empty), so the result has one row per board and run by definition. The
    smaller of the two lists (counted first) is broadcast to build those rows;
    the counting itself is a rollup over board-runs.
    """
    runs = pages.select("run_id").distinct()
    registry = boards.select("pos", "source", "token")
    if runs.count() <= registry.count():
        board_runs = registry.crossJoin(F.broadcast(runs))
    else:
        board_runs = F.broadcast(registry).crossJoin(runs)
    outcomes = _saved_outcomes(boards, pages) if outcomes is None else outcomes
    landed = (
        flatten_pages(feed_fetch(boards, pages, outcomes), "run_id", "pos")
        .groupBy("run_id", "pos").agg(F.count("*").alias("postings"))
    )
    per_board = (
        board_runs.join(outcomes, ["run_id", "pos"], "left")
        .join(landed, ["run_id", "pos"], "left")
        .select("run_id", "source", "pos", "token",
                F.coalesce("postings", F.lit(0)).alias("postings"),
                F.coalesce(F.col("failed").cast("long"), F.lit(0)).alias("failed"))
    )
    rolled = per_board.rollup("run_id", "source", "pos").agg(
        F.max("token").alias("token"),
        F.sum("postings").cast("long").alias("postings"),
        F.sum("failed").cast("long").alias("failed_boards"),
        F.grouping_id().alias("_level"),
    )
    level = F.when(F.col("_level") == 0, "board").when(F.col("_level") == 1, "source").otherwise("all")
    return rolled.where(F.col("_level").isin(0, 1, 3)).select(
        "run_id", level.alias("level"), "source", "pos",
        F.when(F.col("_level") == 0, F.col("token")).alias("token"),
        "postings", "failed_boards",
    )


def board_health(boards: DataFrame, pages: DataFrame) -> DataFrame:
    """Fetch history of each registry board across all ingest runs."""
    kept_pages = pages.join(boards.select("pos"), "pos", "left_semi")
    runs = kept_pages.groupBy("pos").agg(F.count_distinct("run_id").alias("runs"))
    outcomes = _saved_outcomes(boards, pages)
    landed = (
        flatten_pages(feed_fetch(boards, pages, outcomes), "run_id", "pos")
        .groupBy("run_id", "pos").agg(F.count("*").alias("postings"))
    )
    # A run that used no page, because the first one ended paging, succeeded without postings.
    kept = ~F.col("failed")
    history = (
        outcomes.join(landed, ["run_id", "pos"], "left")
        .groupBy("pos")
        .agg(
            F.count_if("failed").alias("failed_runs"),
            F.count_if(kept & F.col("postings").isNull()).alias("empty_runs"),
            F.max(F.when(kept, F.col("run_id"))).alias("last_ok_run"),
        )
    )
    return (
        boards.select("pos", "source", "token")
        .join(runs, "pos", "left")
        .join(history, "pos", "left")
        .select(
            "pos", "source", "token",
            F.coalesce("runs", F.lit(0)).alias("runs"),
            F.coalesce("failed_runs", F.lit(0)).alias("failed_runs"),
            F.coalesce("empty_runs", F.lit(0)).alias("empty_runs"),
            "last_ok_run",
        )
    )


def land_bronze(boards: DataFrame, pages: DataFrame, bronze_uri: str, run_id: int | None = None,
                limit: int = 0, max_pages: int = MAX_PAGES) -> tuple[DataFrame, DataFrame]:
    """Land one ingest run's saved pages as Bronze NDJSON, per source and day.

    ``run_id`` defaults to the newest run; ``limit`` caps the registry as in
    :func:`board_registry` and ``max_pages`` the pages taken of the global feed.
    Failed boards are dropped and the others kept; boards that fail because a
    page is too large to parse are logged as a warning. If
    the run yields no posting at all, :class:`NoPostingsError` is raised and
    nothing is written. Returns the landed rows and the run's ingest counts.
    """
    registry = board_registry(boards, limit)
    if run_id is None:
        run_id = pages.select(F.max("run_id")).first()[0]
    run_pages = pages.where(F.col("run_id") == F.lit(run_id))
    outcomes = _saved_outcomes(registry, run_pages, max_pages)
    oversized = outcomes.where("oversized").count()
    if oversized:
        _log.warning("ingest run %s: %d boards left out, each with a page too large to parse", run_id, oversized)
    # Materialise the run's rows once in the shared checkpoint folder: the
    # emptiness check, the write and the returned rows all read that copy.
    rows = union_feeds(registry, run_pages, outcomes).select(
        "ingest_date", "source", "board_token", "source_job_id", "company", "title", "location",
        "remote", "description", "apply_url", "posted_at", "raw_json",
    ).checkpoint()
    if rows.isEmpty():
        raise NoPostingsError(f"ingest run {run_id} yielded no postings")
    B.bronze_write(rows, bronze_uri)
    return rows, ingest_counts(registry, run_pages, outcomes)


# ---------------------------------------------------------------- Silver


def _today() -> date:
    return datetime.now(UTC).date()


def bronze_to_silver(lines: DataFrame, snapshot_date: date | None, run_time: datetime | None, silver_uri: str,
                     rejects_uri: str, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Build and write one Silver snapshot from Bronze lines.

    Lines landed in the window ending at ``snapshot_date`` (today in UTC if None) are parsed with the
    declared schema; lines that cannot become Silver rows go to the quarantine
    table at ``rejects_uri`` with their reason. Silver is written partitioned by
    ``snapshot_date``, replacing only that date, and read back.
    """
    snapshot_date = snapshot_date or _today()
    run_time = run_time or utc_instant(snapshot_date, RUN_HOUR)
    # Both tables are written from one parse; executors that are lost parse their part again.
    judged = B.judged_lines(B.bronze_window(lines, snapshot_date, window_days)).persist()
    try:
        snapshot_replace(B.rejected(judged).withColumn("snapshot_date", F.lit(snapshot_date)), rejects_uri, snapshot_date)
        stamped = snapshot_stamp(judged.where("reason IS NULL"), snapshot_date, run_time)
        snapshot_replace(latest_per_posting(stamped), silver_uri, snapshot_date)
    finally:
        judged.unpersist()
    return snapshot_read(snapshot_table(lines.sparkSession, silver_uri), snapshot_date).select(*SILVER_COLUMNS)


def window_segments(dates: list[date], window_days: int) -> list[tuple[date, date, list[date]]]:
    """Cut the landing days covered by the snapshots' windows into segments.

    Every window ``[D - (window_days - 1), D]`` starts and ends on a segment
    edge, so each segment lies wholly inside or outside every window. Returns
    ``(first_day, last_day, snapshots whose window holds the segment)`` for
    the segments inside at least one window; its length is at most twice the
    number of snapshots.
    """
    edges = sorted({d - timedelta(days=window_days - 1) for d in dates} | {d + timedelta(days=1) for d in dates})
    segments = []
    for start, stop in zip(edges, edges[1:]):
        last = stop - timedelta(days=1)
        covering = [d for d in sorted(dates) if d - timedelta(days=window_days - 1) <= start and last <= d]
        if covering:
            segments.append((start, last, covering))
    return segments


def _run_time(day: Column) -> Column:
    """The instant at which the snapshot of ``day`` is built."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * 86_400_000_000 + (
        (RUN_HOUR.hour * 3600 + RUN_HOUR.minute * 60) * 1_000_000
    ))


def _latest_for_dates(bronze: DataFrame, dates: list[date], window_days: int, first_build: bool = False) -> DataFrame:
    """The versions that make up many snapshots, each once, with the array ``snapshots`` of those it belongs to.

    Landing days are cut into segments (:func:`window_segments`). The best
    version of each posting within a segment is found first, in one shuffle of
    the Bronze rows; only those winners then compete for the snapshots whose
    window holds their segment. The best of the segment winners is the best of
    the window, since the version order is total, so the result equals one pass
    per snapshot, while descriptions travel once and not once per snapshot.

    With ``first_build``, each snapshot sees only rows written by its run time;
    rows then compete within the set of snapshots that see them.
    """
    segments = window_segments(dates, window_days)
    landed = F.col("ingest_date")
    segment = None
    for index, (first, last, _) in enumerate(segments):
        inside = landed.between(F.lit(first), F.lit(last))
        segment = F.when(inside, F.lit(index)) if segment is None else segment.when(inside, F.lit(index))
    covering = F.create_map(*[x for index, (_, _, ds) in enumerate(segments)
                              for x in (F.lit(index), F.array(*[F.lit(d) for d in ds]))])
    typed = silver_types(drop_missing_id(bronze), *(["written_at"] if first_build else [])).select(
        posting_id("source", "source_job_id").alias("job_id"), "*", segment.alias("_segment")
    ).where(F.col("_segment").isNotNull())
    group, seen_by = "_segment", covering[F.col("_segment")]
    if first_build:
        in_time = F.filter(seen_by, lambda day: F.coalesce(F.col("written_at") <= _run_time(day), F.lit(True)))
        typed, group, seen_by = typed.withColumn("_seen_by", in_time), "_seen_by", F.col("_seen_by")
    winners = first_per_key(typed, [group, "job_id"], latest_version_order())
    return latest_per_posting(winners.withColumn("snapshots", seen_by).drop("_segment", "_seen_by", "written_at"), "snapshots")


def _silver_rows(versions: DataFrame) -> DataFrame:
    """The Silver rows of every snapshot in the array ``snapshots``, stamped with its date and run time."""
    run_time = _run_time(F.col("snapshot_date"))
    return versions.select("*", F.explode("snapshots").alias("snapshot_date")).select(
        "*",
        content_hash("company", "title", "location").alias("dedup_hash"),
        run_time.alias("first_seen_at"),
        run_time.alias("last_seen_at"),
        F.lit(True).alias("is_active"),
    ).select(*SILVER_COLUMNS)


def silver_backfill(bronze: DataFrame, dates: Iterable[date], silver_uri: str,
                    window_days: int = DEFAULT_WINDOW_DAYS, again: bool = False,
                    dates_per_write: int = DATES_PER_WRITE, first_build: bool = False) -> DataFrame:
    """Build Silver for many snapshot dates in one job.

    Each date D sees only Bronze landed from D-(window_days-1) to D, with run
    time D 12:00 UTC. Dates already finished under ``silver_uri`` are skipped
    unless ``again`` is set, so a restart after a stop redoes only what is missing;
    pending dates are marked finished after every ``dates_per_write`` of them, which are built together (see :func:`_latest_for_dates`) and written partitioned by date.
    Every task writes its postings to all dates, so a date has as many files as there are tasks.
    With ``first_build``, dates get the snapshot they had when first built: rows with a later ``written_at`` don't count.
    """
    spark = bronze.sparkSession
    wanted = sorted(set(dates))
    done = set() if again else completed_snapshots(spark, silver_uri)
    for dates_now in _groups([d for d in wanted if d not in done], dates_per_write):
        earliest = dates_now[0] - timedelta(days=window_days - 1)
        source = bronze.where(F.col("ingest_date").between(F.lit(earliest), F.lit(dates_now[-1])))
        versions = _latest_for_dates(source, dates_now, window_days, first_build)
        snapshots_replace(_silver_rows(versions), silver_uri, dates_now)
        mark_completed(spark, silver_uri, dates_now)
    table = snapshot_table(spark, silver_uri)
    return table.where(F.col("snapshot_date").isin(*wanted)).select(*SILVER_COLUMNS)


def late_rows(bronze: DataFrame, dates: list[date], window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Per snapshot date, the rows with an id in its window that were written after its run time; dates without any have no row."""
    missed_by = F.filter(F.array(*[F.lit(d) for d in dates]), lambda day: F.col("ingest_date").between(
        F.date_sub(day, window_days - 1), day) & (F.col("written_at") > _run_time(day)))
    return drop_missing_id(bronze).select(F.explode(missed_by).alias("snapshot_date")).groupBy("snapshot_date").agg(
        F.count("*").alias("late_rows"))


def late_repair(bronze: DataFrame, dates: Iterable[date], silver_uri: str, window_days: int = DEFAULT_WINDOW_DAYS,
                dates_per_write: int = DATES_PER_WRITE) -> DataFrame:
    """Rebuild the Silver snapshots at ``silver_uri`` that late Bronze rows have made stale.

    Only dates with late rows are built again. One whose new snapshot has more
    postings, or other values in any column, is stale and replaced; all other
    partitions stay as they are. Returns one row per date with what was found.
    A call after a stop goes on with the dates that are still stale and no
    longer counts postings of those already repaired.
    """
    spark, wanted = bronze.sparkSession, sorted(set(dates))
    checkpoint_root(spark)
    late = {r.snapshot_date: r.late_rows for r in late_rows(bronze, wanted, window_days).collect()} if wanted else {}
    differences = {}
    for dates_now in _groups(sorted(late), dates_per_write):
        window = F.col("ingest_date").between(F.lit(dates_now[0] - timedelta(days=window_days - 1)), F.lit(dates_now[-1]))
        # Stored once: it is compared with the old snapshots and then takes their place.
        repaired = _silver_rows(_latest_for_dates(bronze.where(window), dates_now, window_days).checkpoint())
        stored = snapshot_table(spark, silver_uri).where(F.col("snapshot_date").isin(dates_now))
        keys = ["snapshot_date", "job_id"]
        # Digests are compared, so that descriptions stay where they are.
        values = F.to_json(F.struct(*(c for c in SILVER_COLUMNS if c not in keys)), {
            "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
        digest = F.unhex(F.sha2(values, 256))
        pairs = repaired.select(*keys, digest.alias("_new")).join(stored.select(*keys, digest.alias("_stored")), keys, "left")
        same = F.col("_new") == F.col("_stored")
        found = pairs.groupBy("snapshot_date").agg(
            F.count_if(F.col("_stored").isNull()).alias("new_postings"),
            F.count_if(F.col("_stored").isNotNull() & ~same).alias("changed_postings"))
        changes = {r.snapshot_date: (r.new_postings, r.changed_postings) for r in found.collect()}
        stale = [d for d in dates_now if any(changes.get(d, ()))]
        if stale:
            snapshots_replace(repaired, silver_uri, stale)
        differences |= changes
    rows = [(d, late.get(d, 0), *differences.get(d, (0, 0)), any(differences.get(d, ()))) for d in wanted]
    return spark.createDataFrame(
        rows, "snapshot_date date, late_rows long, new_postings long, changed_postings long, is_stale boolean")


def silver_merge_job(silver: DataFrame, bronze: DataFrame, landing_day: date, silver_uri: str,
                     run_time: datetime | None = None) -> DataFrame:
    """Upsert one landing day of Bronze into the latest Silver snapshot and
    write the result as a new snapshot dated ``landing_day``; earlier
    partitions are untouched."""
    run_time = run_time or utc_instant(landing_day, RUN_HOUR)
    newest = silver.select(F.max("snapshot_date")).scalar()
    current = silver.where(F.col("snapshot_date") == newest).dropDuplicates(["job_id"])
    incoming = snapshot_stamp(bronze.where(F.col("ingest_date") == F.lit(landing_day)), landing_day, run_time)
    merged = silver_merge(current, incoming, landing_day, run_time)
    snapshot_write(merged, silver_uri)
    return snapshot_read(snapshot_table(silver.sparkSession, silver_uri), landing_day).select(*SILVER_COLUMNS)


# ---------------------------------------------------------------- Gold


def silver_to_gold(silver: DataFrame, rules: DataFrame, snapshot_date: date | None, fact_uri: str,
                   demand_uri: str) -> DataFrame:
    """Build and write the fact and demand marts of one snapshot.

    Reads only partition ``snapshot_date`` (today in UTC if None) of Silver. The fact mart is written
    first and read back for the demand mart, so the dedup is computed once and
    the role match reads two columns of stored Parquet. Reruns replace only
    that date's partitions.
    """
    spark = silver.sparkSession
    snapshot_date = snapshot_date or _today()
    fact = fact_rows(snapshot_read(silver, snapshot_date))
    snapshot_replace(fact, fact_uri, snapshot_date)
    stored = snapshot_read(snapshot_table(spark, fact_uri), snapshot_date)
    demand = demand_by_role(posting_roles(stored, rules)).select(*DEMAND_COLUMNS)
    snapshot_replace(demand, demand_uri, snapshot_date)
    return stored


def gold_backfill(silver: DataFrame, rules: DataFrame, fact_uri: str, demand_uri: str,
                  again: bool = False, dates_per_write: int = DATES_PER_WRITE) -> DataFrame:
    """Build both marts for every Silver snapshot at once.

    Snapshots already finished are skipped unless ``again`` is set; the rest are
    built ``dates_per_write`` at a time, their fact rows written and read back for
    demand, and then marked finished.
    """
    spark = silver.sparkSession
    done = set() if again else completed_snapshots(spark, fact_uri)
    all_dates = sorted(r[0] for r in silver.select("snapshot_date").distinct().collect())
    for pending in _groups([d for d in all_dates if d not in done], dates_per_write):
        fact = fact_rows(silver.where(F.col("snapshot_date").isin(*pending)))
        snapshots_replace(fact, fact_uri, pending, rebalance=True)
        stored = snapshot_table(spark, fact_uri).where(F.col("snapshot_date").isin(*pending))
        snapshots_replace(demand_by_role(posting_roles(stored, rules)).select(*DEMAND_COLUMNS), demand_uri, pending)
        mark_completed(spark, fact_uri, pending)
    return snapshot_table(spark, fact_uri).where(F.col("snapshot_date").isin(*all_dates))


# ---------------------------------------------------------------- replay


def newest_runs(rows: DataFrame) -> DataFrame:
    """Per source and landing day, the postings of the greatest run that has any.

    The list of these runs has one row per source and day; it is broadcast, so
    that postings stay where they are."""
    last = rows.groupBy("source", "ingest_date").agg(F.max("run_id").alias("run_id"))
    return rows.join(F.broadcast(last), ["source", "ingest_date", "run_id"], "left_semi")


def lake_replay(boards: DataFrame, pages: DataFrame, rules: DataFrame, lake_uri: str, dates: Iterable[date] | None = None,
                max_pages: int = MAX_PAGES, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Rebuild the whole lake from saved feed pages; returns the demand mart of the replayed dates.

    ``boards`` is a board list as a table (see ``registry.read_boards`` for one in
    JSON). Bronze gets one folder per source and landing day, with the postings of
    that day's last run. Silver and both marts are then built for ``dates``, by
    default every landing day, each from the days of its own window, so that
    later landings never change an earlier date; the marts are registered as
    tables. A call with the same folder after a stop skips finished dates.
    """
    spark, root = pages.sparkSession, lake_uri.rstrip("/")
    registry = board_registry(boards)
    outcomes = _saved_outcomes(registry, pages, max_pages)
    B.bronze_write(newest_runs(union_feeds(registry, pages, outcomes).checkpoint()), f"{root}/bronze")
    bronze = B.read_bronze(spark, f"{root}/bronze").withColumnRenamed("date_path", "ingest_date")
    landed = [r[0] for r in bronze.select("ingest_date").distinct().collect()] if dates is None else list(dates)
    fact_uri, demand_uri = f"{root}/gold/fact_job_posting", f"{root}/gold/demand_by_role"
    silver = silver_backfill(bronze, landed, f"{root}/silver/jobs", window_days)
    gold_backfill(silver, rules, fact_uri, demand_uri)
    gold_register(spark, {"fact_job_posting": fact_uri, "demand_by_role": demand_uri})
    return spark.table("demand_by_role").where(F.col("snapshot_date").isin(landed)).select("snapshot_date", "role", "job_count")


# ---------------------------------------------------------------- refresh


def refresh_snapshot(lines: DataFrame, rules: DataFrame, snapshot_date: date | None, lake_uri: str,
                     run_time: datetime | None = None, window_days: int = DEFAULT_WINDOW_DAYS,
                     run: str | None = None) -> DataFrame:
    """Bronze lines to queryable Gold for one date (today in UTC if None), stopping at the first failure.

    Stage one builds Silver, stage two both marts, stage three registers the
    marts as tables. One snapshot date and run time serve all stages. With a
    ``run`` name, finished stages are recorded under it, and a call with the same
    name after a stop resumes at the first unfinished one; any other call
    rebuilds the date from the lines as they are now. Returns the demand mart of the date.
    """
    spark = lines.sparkSession
    root = lake_uri.rstrip("/")
    silver_uri, rejects_uri = f"{root}/silver/jobs", f"{root}/silver/rejects"
    fact_uri, demand_uri = f"{root}/gold/fact_job_posting", f"{root}/gold/demand_by_role"
    snapshot_date = snapshot_date or _today()
    run_time = run_time or utc_instant(snapshot_date, RUN_HOUR)
    stages = [
        ("silver", lambda: bronze_to_silver(lines, snapshot_date, run_time, silver_uri, rejects_uri, window_days)),
        ("gold", lambda: silver_to_gold(snapshot_table(spark, silver_uri), rules, snapshot_date, fact_uri,
                                        demand_uri)),
        ("catalog", lambda: gold_register(spark, {"fact_job_posting": fact_uri, "demand_by_role": demand_uri})),
    ]
    for name, build in stages:
        log = f"{root}/_stages/{run}/{name}"
        if run and snapshot_date in completed_snapshots(spark, log):
            continue
        build()
        if run:
            mark_completed(spark, log, [snapshot_date])
    gold_register(spark, {"demand_by_role": demand_uri})
    return snapshot_read(spark.table("demand_by_role"), snapshot_date).select(*DEMAND_COLUMNS)


def register_marts(spark: SparkSession, fact: DataFrame, demand: DataFrame, lake_uri: str) -> DataFrame:
    """Write both marts partitioned by snapshot date, register them as tables
    ``fact_postings`` and ``role_demand``, and list what queries of them see."""
    root = lake_uri.rstrip("/")
    tables = {"fact_postings": f"{root}/fact_postings", "role_demand": f"{root}/role_demand"}
    snapshot_write(fact, tables["fact_postings"])
    snapshot_write(demand, tables["role_demand"])
    gold_register(spark, tables)
    return partition_rows(spark, list(tables))
