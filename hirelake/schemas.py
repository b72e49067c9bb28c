"""Column layouts of the lake's layers, in output order."""

from __future__ import annotations

from pyspark.sql import types as T

# Bronze: one flattened posting, as written to NDJSON by the landing job.
BRONZE_FIELDS = [
    "source", "board_token", "source_job_id", "company", "title", "location",
    "remote", "description", "apply_url", "posted_at", "raw_json",
]

# Bronze as read from text: every field as text; remote is cast afterwards so
# "yes", "1" and "true" all read as true.
BRONZE_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in BRONZE_FIELDS])

# Silver typed rows before stamping (ingest_date kept for tie-breaking).
TYPED_COLUMNS = [
    "source", "board_token", "source_job_id", "company", "title", "location",
    "is_remote", "apply_url", "posted_at", "description", "ingest_date",
]

SILVER_COLUMNS = [
    "job_id", "source", "source_job_id", "board_token", "company", "title", "location",
    "is_remote", "apply_url", "posted_at", "dedup_hash", "first_seen_at", "last_seen_at",
    "is_active", "description", "snapshot_date",
]

STAMPED_COLUMNS = SILVER_COLUMNS[:-1] + ["ingest_date", "snapshot_date"]

FACT_COLUMNS = [
    "job_id", "dedup_hash", "company_key", "posted_date_key", "first_seen_date_key",
    "source", "board_token", "company", "title", "title_lower", "location", "is_remote",
    "apply_url", "posted_at", "first_seen_at", "last_seen_at", "posting_count", "snapshot_date",
]

DEMAND_COLUMNS = ["role", "job_count", "snapshot_date"]

FEED_SOURCES = ["greenhouse", "lever", "ashby", "arbeitnow"]

# The global feed: one board, no token or company hint of its own.
GLOBAL_FEED = "arbeitnow"
