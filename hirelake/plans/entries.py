"""One entry point per query over a folder of the lake's tables.

Each function takes a session and a folder holding ``<table>.parquet`` files
and returns the query's DataFrame. Jobs that write (Bronze, snapshots, marts,
streams) write into a fresh folder under the session's shared checkpoint
folder. Date parameters default to the lake's newest landing day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake import session
from hirelake.functions import (
    content_hash,
    feed_timestamp_text,
    html_to_text as html_text,
    lenient_timestamp,
    match_key as key_of,
    posting_id as id_of,
    remote_flag as looks_remote,
    utc_instant,
)
from hirelake.operators import alerts, duplicates, employers, gold, graph, history, pay, quality, roles, silver, suggestions, twins, versions
from hirelake.plans import jobs, trace
from hirelake.plans import reports as R
from hirelake.operators.patterns import distinct_patterns
from hirelake.schemas import BRONZE_FIELDS, DEMAND_COLUMNS, FACT_COLUMNS, SILVER_COLUMNS
from hirelake.sources import bronze as B
from hirelake.sources import feed_schema as schemas_sent, feeds, pages, registry
from hirelake.sources.snapshots import snapshot_read as read_one, snapshot_table, snapshot_write
from hirelake.streaming import jobs as streams
from hirelake.tables import read_table

SNAPSHOT_DATE = date(2025, 4, 29)
READ_DATE = date(2025, 4, 14)
BACKFILL_DATES = [date(2025, 3, 5) + timedelta(days=5 * i) for i in range(12)]
WINDOW_DAYS = 30
REPLAY_PAGES = 50


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    session.configure(spark)
    return [read_table(spark, folder, name) for name in names]


def _one(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _tables(spark, folder, name)[0]


def _run_time(day: date):
    return utc_instant(day)


# ------------------------------------------------------------ column functions


def html_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Plain text of every page's HTML: entities decoded once, tags removed, whitespace collapsed."""
    return _one(spark, folder, "pages").select("page_id", html_text("html").alias("text"))


def json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly typed id, title and remote flag re-read from every Bronze row's raw JSON."""
    return feeds.raw_json_fields(_one(spark, folder, "bronze_postings"))


def feed_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every Bronze posting time next to its canonical ISO-8601 text (NULL when invalid)."""
    return _one(spark, folder, "bronze_postings").select(
        F.col("posted_at").alias("posted_raw"), feed_timestamp_text("posted_at").alias("posted_iso")
    )


def lenient_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every Bronze posting time next to the UTC instant it parses to (NULL when unparseable)."""
    return _one(spark, folder, "bronze_postings").select(
        F.col("posted_at").alias("posted_raw"), lenient_timestamp("posted_at").alias("posted_ts")
    )


def remote_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every Bronze location with whether it mentions remote work."""
    return _one(spark, folder, "bronze_postings").select("location", looks_remote("location").alias("looks_remote"))


def match_key(spark: SparkSession, folder: str) -> DataFrame:
    """Comparison keys of company, title and location for every Bronze row."""
    return _one(spark, folder, "bronze_postings").select(
        "company", "title", "location",
        key_of("company").alias("company_key"), key_of("title").alias("title_key"),
        key_of("location").alias("location_key"),
    )


def posting_id(spark: SparkSession, folder: str) -> DataFrame:
    """The posting identity hash of every Bronze row."""
    return _one(spark, folder, "bronze_postings").select(
        "source", "source_job_id", id_of("source", "source_job_id").alias("job_id")
    )


def content_hash_of(spark: SparkSession, folder: str) -> DataFrame:
    """The content hash of every Bronze row, shared by the same job across ids and sources."""
    return _one(spark, folder, "bronze_postings").select(
        "company", "title", "location", content_hash("company", "title", "location").alias("dedup_hash")
    )


# ------------------------------------------------------------ Silver operators


def silver_types(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows typed into Silver column types, none removed."""
    return silver.silver_types(_one(spark, folder, "bronze_postings"))


def drop_missing_id(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows that carry a source id."""
    return silver.drop_missing_id(_one(spark, folder, "bronze_postings"))


def snapshot_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Silver candidates for the newest landing day: typed rows with identity, content hash and run time."""
    return silver.snapshot_stamp(_one(spark, folder, "bronze_postings"), SNAPSHOT_DATE, _run_time(SNAPSHOT_DATE))


def bronze_window(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of the 30 landing days that feed the newest snapshot."""
    return B.bronze_window(_one(spark, folder, "bronze_postings"), SNAPSHOT_DATE, WINDOW_DAYS)


def latest_per_posting(spark: SparkSession, folder: str) -> DataFrame:
    """The newest Silver snapshot built from Bronze: one row per posting, its latest version."""
    window = B.bronze_window(_one(spark, folder, "bronze_postings"), SNAPSHOT_DATE, WINDOW_DAYS)
    return silver.latest_per_posting(silver.snapshot_stamp(window, SNAPSHOT_DATE, _run_time(SNAPSHOT_DATE)))


def silver_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The newest landing day upserted into the latest Silver snapshot, written as a new snapshot."""
    current, incoming = _tables(spark, folder, "silver_jobs", "bronze_postings")
    return jobs.silver_merge_job(current, incoming, SNAPSHOT_DATE, session.work_folder(spark, "silver"))


def silver_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Silver for twelve snapshot dates built in one resumable job."""
    bronze = _one(spark, folder, "bronze_postings")
    return jobs.silver_backfill(bronze, BACKFILL_DATES, session.work_folder(spark, "silver"), WINDOW_DAYS)


def late_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve Silver snapshots as first built, and which of them late rows made stale; those are rebuilt."""
    bronze, target = _one(spark, folder, "bronze_postings"), session.work_folder(spark, "silver")
    jobs.silver_backfill(bronze, BACKFILL_DATES, target, WINDOW_DAYS, first_build=True)
    return jobs.late_repair(bronze, BACKFILL_DATES, target, WINDOW_DAYS)


def bronze_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze lines that cannot become Silver rows, with the reason, written to a quarantine table."""
    rejects = B.bronze_rejects(_one(spark, folder, "bronze_lines"))
    quarantine = session.work_folder(spark, "quarantine")
    rejects.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def bronze_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counts of Bronze per source and landing day."""
    return B.bronze_quality(_one(spark, folder, "bronze_postings"))


def bronze_read(spark: SparkSession, folder: str) -> DataFrame:
    """Typed Bronze rows read from NDJSON lines, malformed lines skipped."""
    return B.bronze_read(_one(spark, folder, "bronze_lines"))


def bronze_write(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze written as NDJSON folders per source and day, then read back."""
    target = session.work_folder(spark, "bronze")
    B.bronze_write(_one(spark, folder, "bronze_postings"), target)
    return B.read_bronze(spark, target)


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The Silver job for the newest landing day: window, parse, quarantine, latest version, write."""
    lines = _one(spark, folder, "bronze_lines")
    root = session.work_folder(spark, "lake")
    return jobs.bronze_to_silver(lines, SNAPSHOT_DATE, _run_time(SNAPSHOT_DATE), f"{root}/silver",
                                 f"{root}/rejects", WINDOW_DAYS)


# ------------------------------------------------------------ Gold operators


def active_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows still active."""
    return gold.active_postings(_one(spark, folder, "silver_jobs"))


def fact_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Gold fact columns derived from every Silver row."""
    return gold.fact_columns(_one(spark, folder, "silver_jobs"))


def content_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One active Silver row per snapshot and content hash: the smallest posting id."""
    return gold.content_dedup(_one(spark, folder, "silver_jobs")).select(
        "snapshot_date", "dedup_hash", "job_id", "source", "company", "title", "location"
    )


def posting_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact posting with each role whose pattern occurs in its title."""
    fact, rules = _tables(spark, folder, "fact_postings", "role_rules")
    return gold.posting_roles(fact, rules)


def demand_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings per role and snapshot."""
    fact, rules = _tables(spark, folder, "fact_postings", "role_rules")
    return gold.demand_by_role(gold.posting_roles(fact, rules)).select("snapshot_date", "role", "job_count")


def role_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """The role lookup table that role matching broadcasts: caller rules without repeats or NULL patterns."""
    return distinct_patterns(_one(spark, folder, "role_rules"))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of the newest snapshot."""
    return R.latest_snapshot(_one(spark, folder, "fact_postings"))


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The Gold job for the newest Silver snapshot: fact and demand marts written, fact rows returned."""
    silver_jobs, rules = _tables(spark, folder, "silver_jobs", "role_rules")
    newest = silver_jobs.select(F.max("snapshot_date")).first()[0]
    root = session.work_folder(spark, "gold")
    return jobs.silver_to_gold(silver_jobs, rules, newest, f"{root}/fact", f"{root}/demand").select(*FACT_COLUMNS)


def gold_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Fact and demand marts for every Silver snapshot, built in one resumable job."""
    silver_jobs, rules = _tables(spark, folder, "silver_jobs", "role_rules")
    root = session.work_folder(spark, "gold")
    fact = jobs.gold_backfill(silver_jobs, rules, f"{root}/fact", f"{root}/demand")
    return fact.select("snapshot_date", "job_id", "dedup_hash", "company_key", "posted_date_key", "source",
                       "company", "title_lower", "is_remote", "posting_count")


def gold_register(spark: SparkSession, folder: str) -> DataFrame:
    """Both marts written, registered as named tables, and the rows each partition shows."""
    fact, demand = _tables(spark, folder, "fact_postings", "role_demand")
    return jobs.register_marts(spark, fact, demand.select(*DEMAND_COLUMNS), session.work_folder(spark, "gold"))


def refresh_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze to registered Gold for the newest landing day, resuming at the first unfinished stage."""
    lines, rules = _tables(spark, folder, "bronze_lines", "role_rules")
    demand = jobs.refresh_snapshot(lines, rules, SNAPSHOT_DATE, session.work_folder(spark, "lake"),
                                   _run_time(SNAPSHOT_DATE), WINDOW_DAYS)
    return demand.select("role", "job_count", "snapshot_date")


# ------------------------------------------------------------ reports


def role_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Roles by demand on the demand mart's newest day."""
    return R.role_leaderboard(_one(spark, folder, "role_demand"))


def remote_split(spark: SparkSession, folder: str) -> DataFrame:
    """Remote and on-site postings of the newest snapshot with their shares."""
    return R.remote_split(_one(spark, folder, "fact_postings"))


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty companies with most postings in the newest snapshot."""
    return R.top_companies(_one(spark, folder, "fact_postings"))


def source_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per source in the newest snapshot."""
    return R.source_volume(_one(spark, folder, "fact_postings"))


def remote_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's postings and remote share in the newest snapshot."""
    return R.remote_by_source(_one(spark, folder, "fact_postings"))


def demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per role over every day of the mart, newest first."""
    return R.demand_trend(_one(spark, folder, "role_demand"))


def title_search(spark: SparkSession, folder: str) -> DataFrame:
    """The first fifty postings of the newest snapshot whose title contains 'data engineer'."""
    return R.title_search(_one(spark, folder, "fact_postings"))


def remote_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The remote share of postings in every snapshot."""
    return R.remote_trend(_one(spark, folder, "fact_postings"))


def source_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per source in every snapshot."""
    return R.source_trend(_one(spark, folder, "fact_postings"))


def demand_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each role's change in demand since its previous day in the mart."""
    return R.demand_change(_one(spark, folder, "role_demand"))


def company_role_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings per company and role in the newest snapshot."""
    return R.company_role_demand(*_tables(spark, folder, "fact_postings", "role_rules"))


def company_demand_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The top five hiring companies of every role in the newest snapshot."""
    return R.company_demand_rank(*_tables(spark, folder, "fact_postings", "role_rules"))


def remote_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Each role's postings and remote share in the newest snapshot."""
    return R.remote_by_role(*_tables(spark, folder, "fact_postings", "role_rules"))


def unmatched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles of the newest snapshot that no role pattern matches, most frequent first."""
    return R.unmatched_titles(*_tables(spark, folder, "fact_postings", "role_rules"))


def role_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Postings of the newest snapshot that fall into two roles at once, per pair of roles."""
    return R.role_overlap(*_tables(spark, folder, "fact_postings", "role_rules"))


def top_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per normalised location in the newest snapshot."""
    return R.top_locations(_one(spark, folder, "fact_postings"))


def posting_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Postings of the newest snapshot per source and age bucket."""
    return R.posting_age_profile(_one(spark, folder, "fact_postings"))


def daily_new_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings of the newest snapshot per posting day and source."""
    return R.daily_new_postings(_one(spark, folder, "fact_postings"))


def company_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Companies written in several ways in the newest snapshot."""
    return R.company_name_variants(_one(spark, folder, "fact_postings"))


def approx_company_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct postings per company over all snapshots."""
    return R.approx_company_postings(_one(spark, folder, "fact_postings"))


def approx_posting_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile posting age per source in the newest snapshot."""
    return R.approx_posting_age_quantiles(_one(spark, folder, "fact_postings"))


# ------------------------------------------------------------ Silver analyses


def dedup_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows, survivors and merged rows of content dedup per snapshot and source."""
    return duplicates.dedup_stats(_one(spark, folder, "silver_jobs"))


def cross_source_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Content posted on more than one source, per snapshot."""
    return duplicates.cross_source_duplicates(_one(spark, folder, "silver_jobs"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Content groups that dedup merges in the newest Silver snapshot."""
    return duplicates.duplicate_groups(_one(spark, folder, "silver_jobs"))


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Content shared by each pair of sources in the newest Silver snapshot."""
    return duplicates.source_overlap(_one(spark, folder, "silver_jobs"))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Postings that appear, disappear or stay between consecutive Silver snapshots."""
    return history.snapshot_changes(_one(spark, folder, "silver_jobs"))


def posting_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting's first and last snapshot and how many it appears in."""
    return history.posting_lifespan(_one(spark, folder, "silver_jobs"))


def content_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Postings whose content changed between consecutive snapshots."""
    return history.content_changes(_one(spark, folder, "silver_jobs"))


def posting_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Postings grouped into components linked by shared content over all snapshots."""
    return graph.posting_clusters(_one(spark, folder, "silver_jobs"))


def snapshot_write_read(spark: SparkSession, folder: str) -> DataFrame:
    """Silver written partitioned by snapshot date into a new folder and read back."""
    silver_jobs = _one(spark, folder, "silver_jobs")
    target = session.work_folder(spark, "silver")
    snapshot_write(silver_jobs, target)
    return snapshot_table(spark, target).select(*SILVER_COLUMNS)


def snapshot_read(spark: SparkSession, folder: str) -> DataFrame:
    """One Silver snapshot (2025-04-14)."""
    return read_one(_one(spark, folder, "silver_jobs"), READ_DATE)


def posting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every posting's versions: stored as of the last snapshot but one, then brought up to date with the newest."""
    silver_jobs, target = _one(spark, folder, "silver_jobs"), session.work_folder(spark, "history")
    versions.keep_history(silver_jobs.where(F.col("snapshot_date") < silver_jobs.select(F.max("snapshot_date")).scalar()), target)
    return versions.keep_history(silver_jobs, target)


def missed_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Postings that describe the same job as another one though content dedup keeps both."""
    return twins.missed_duplicates(_one(spark, folder, "silver_jobs"))


def silver_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rows checked and failed per Silver snapshot and quality rule; failing rows go to a quarantine table."""
    return quality.silver_quality(_one(spark, folder, "silver_jobs"), session.work_folder(spark, "quarantine"))


def employer_master(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a company with the employer behind it."""
    return employers.employer_master(_one(spark, folder, "fact_postings"))


def role_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the job descriptions that set each role apart."""
    return roles.role_keywords(*_tables(spark, folder, "silver_jobs", "role_rules"))


def role_open_time(spark: SparkSession, folder: str) -> DataFrame:
    """How long the jobs of each role stay open."""
    return roles.role_open_time(*_tables(spark, folder, "silver_jobs", "role_rules"))


def role_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """A role for every posting whose title no pattern matches."""
    return suggestions.role_suggestions(*_tables(spark, folder, "fact_postings", "role_rules"))


def job_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest of the new jobs that fit each saved search."""
    return alerts.job_alerts(*_tables(spark, folder, "fact_postings", "saved_searches"))


def pay_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """What each role pays, per currency and pay interval."""
    return pay.pay_by_role(*_tables(spark, folder, "ashby_payloads", "role_rules"))


def posting_trace(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every Bronze line in the newest landing day's Gold."""
    return trace.posting_trace(_one(spark, folder, "bronze_lines"), SNAPSHOT_DATE, WINDOW_DAYS)


# ------------------------------------------------------------ landing


def lake_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Role demand for every landing day, with the whole lake rebuilt from saved feed pages."""
    boards, feed_pages, rules = _tables(spark, folder, "boards", "feed_pages", "role_rules")
    return jobs.lake_replay(boards, feed_pages, rules, session.work_folder(spark, "replay"), max_pages=REPLAY_PAGES)


def board_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The boards to poll: the registry cleaned of unknown sources and repeated global feeds."""
    return registry.board_registry(_one(spark, folder, "boards"))


def feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields and value types every feed sends, and in which runs."""
    return schemas_sent.feed_schema(_one(spark, folder, "feed_pages"))


def feed_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """The saved pages ingest runs use, per run and board, failed boards left out."""
    boards, feed_pages = _tables(spark, folder, "boards", "feed_pages")
    return pages.feed_fetch(registry.board_registry(boards), feed_pages).select(
        "run_id", "pos", "page", "fetch_id", "source", "token", "body"
    )


def greenhouse_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows flattened from greenhouse pages."""
    return feeds.greenhouse_postings(_one(spark, folder, "feed_pages"))


def lever_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows flattened from lever pages."""
    return feeds.lever_postings(_one(spark, folder, "feed_pages"))


def ashby_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows flattened from ashby pages."""
    return feeds.ashby_postings(_one(spark, folder, "feed_pages"))


def arbeitnow_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows flattened from the global feed's pages."""
    return feeds.arbeitnow_postings(_one(spark, folder, "feed_pages"))


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of every page ingest runs keep, tagged with run and landing day."""
    boards, feed_pages = _tables(spark, folder, "boards", "feed_pages")
    return jobs.union_feeds(registry.board_registry(boards), feed_pages).select(
        "fetch_id", "idx", "run_id", "ingest_date", "source", "board_token", "source_job_id", "company",
        "title", "location", "remote", "description", "apply_url", "posted_at", "raw_json",
    )


def bronze_records(spark: SparkSession, folder: str) -> DataFrame:
    """Postings of every kept page conformed to the eleven Bronze columns, with the landing day."""
    boards, feed_pages = _tables(spark, folder, "boards", "feed_pages")
    rows = jobs.union_feeds(registry.board_registry(boards), feed_pages)
    return rows.select("ingest_date", *BRONZE_FIELDS)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Postings landed per board, source and run, with failed boards counted."""
    boards, feed_pages = _tables(spark, folder, "boards", "feed_pages")
    return jobs.ingest_counts(registry.board_registry(boards), feed_pages)


def board_health(spark: SparkSession, folder: str) -> DataFrame:
    """Each board's fetch history across all ingest runs."""
    boards, feed_pages = _tables(spark, folder, "boards", "feed_pages")
    return jobs.board_health(registry.board_registry(boards), feed_pages)


def land_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The newest ingest run landed as Bronze NDJSON folders; the landed rows."""
    boards, feed_pages = _tables(spark, folder, "boards", "feed_pages")
    rows, _counts = jobs.land_bronze(boards, feed_pages, session.work_folder(spark, "bronze"))
    return rows


# ------------------------------------------------------------ streaming


def stream_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, postings and rejects per source and day, kept up to date as Bronze lines stream in."""
    session.configure(spark)
    schema = read_table(spark, folder, "bronze_lines").schema
    lines = streams.stream_table(spark, folder, "bronze_lines", schema, bytes_per_batch=streams.BATCH_BYTES)
    work = session.work_folder(spark, "stream")
    return streams.stream_ingest_counts(lines, f"{work}/counts", f"{work}/checkpoint").select(
        "source", "ingest_date", "lines", "postings", "rejected"
    )


def stream_latest_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every posting, kept as state while Bronze lines stream in."""
    session.configure(spark)
    schema = read_table(spark, folder, "bronze_lines").schema
    lines = streams.stream_table(spark, folder, "bronze_lines", schema, bytes_per_batch=streams.BATCH_BYTES)
    work = session.work_folder(spark, "stream")
    return streams.stream_latest_postings(lines, f"{work}/postings", f"{work}/checkpoint")


def stream_role_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per role and snapshot, kept up to date as fact rows stream in."""
    session.configure(spark)
    schema = read_table(spark, folder, "fact_postings").schema
    rules = read_table(spark, folder, "role_rules")
    fact = streams.stream_table(spark, folder, "fact_postings", schema, bytes_per_batch=streams.BATCH_BYTES)
    work = session.work_folder(spark, "stream")
    return streams.stream_role_demand(fact, rules, f"{work}/demand", f"{work}/checkpoint").select(
        "snapshot_date", "role", "job_count"
    )


def live_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per role on the newest landing day, kept up to date as Bronze lines stream in."""
    lines, rules = _tables(spark, folder, "bronze_lines", "role_rules")
    arriving = streams.stream_table(spark, folder, "bronze_lines", lines.schema, bytes_per_batch=streams.BATCH_BYTES)
    work = session.work_folder(spark, "stream")
    return streams.stream_live_demand(arriving, rules, f"{work}/live", f"{work}/checkpoint").select("role", "job_count", "snapshot_date")
