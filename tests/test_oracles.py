"""Each query with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows
from folders import data_folder
from hirelake.functions import keys, text
from hirelake.operators import duplicates, gold, history, patterns, silver
from hirelake.plans import entries as E
from hirelake.plans import reports as R
from hirelake.sources import bronze, registry, snapshots

PAIRS = {
    "role_leaderboard": (E.role_leaderboard, R.ROLE_LEADERBOARD_SQL),
    "remote_split": (E.remote_split, R.REMOTE_SPLIT_SQL),
    "top_companies": (E.top_companies, R.TOP_COMPANIES_SQL),
    "source_volume": (E.source_volume, R.SOURCE_VOLUME_SQL),
    "remote_by_source": (E.remote_by_source, R.REMOTE_BY_SOURCE_SQL),
    "demand_trend": (E.demand_trend, R.DEMAND_TREND_SQL),
    "title_search": (E.title_search, R.TITLE_SEARCH_SQL),
    "remote_trend": (E.remote_trend, R.REMOTE_TREND_SQL),
    "source_trend": (E.source_trend, R.SOURCE_TREND_SQL),
    "demand_change": (E.demand_change, R.DEMAND_CHANGE_SQL),
    "company_role_demand": (E.company_role_demand, R.COMPANY_ROLE_DEMAND_SQL),
    "company_demand_rank": (E.company_demand_rank, R.COMPANY_DEMAND_RANK_SQL),
    "remote_by_role": (E.remote_by_role, R.REMOTE_BY_ROLE_SQL),
    "unmatched_titles": (E.unmatched_titles, R.UNMATCHED_TITLES_SQL),
    "role_overlap": (E.role_overlap, R.ROLE_OVERLAP_SQL),
    "top_locations": (E.top_locations, R.TOP_LOCATIONS_SQL),
    "posting_age_profile": (E.posting_age_profile, R.POSTING_AGE_PROFILE_SQL),
    "daily_new_postings": (E.daily_new_postings, R.DAILY_NEW_POSTINGS_SQL),
    "company_name_variants": (E.company_name_variants, R.COMPANY_NAME_VARIANTS_SQL),
    "latest_snapshot": (E.latest_snapshot, R.LATEST_SNAPSHOT_SQL),
    "posting_roles": (E.posting_roles, gold.POSTING_ROLES_SQL),
    "demand_by_role": (E.demand_by_role, gold.DEMAND_BY_ROLE_SQL),
    "active_postings": (E.active_postings, gold.ACTIVE_POSTINGS_SQL),
    "content_dedup": (E.content_dedup, gold.CONTENT_DEDUP_SQL),
    "fact_columns": (E.fact_columns, gold.FACT_COLUMNS_SQL),
    "dedup_stats": (E.dedup_stats, duplicates.DEDUP_STATS_SQL),
    "cross_source_duplicates": (E.cross_source_duplicates, duplicates.CROSS_SOURCE_DUPLICATES_SQL),
    "duplicate_groups": (E.duplicate_groups, duplicates.DUPLICATE_GROUPS_SQL),
    "source_overlap": (E.source_overlap, duplicates.SOURCE_OVERLAP_SQL),
    "posting_lifespan": (E.posting_lifespan, history.POSTING_LIFESPAN_SQL),
    "content_changes": (E.content_changes, history.CONTENT_CHANGES_SQL),
    "snapshot_changes": (E.snapshot_changes, history.SNAPSHOT_CHANGES_SQL),
    "board_registry": (E.board_registry, registry.BOARD_REGISTRY_SQL),
    "match_key": (E.match_key, keys.MATCH_KEY_SQL),
    "posting_id": (E.posting_id, keys.POSTING_ID_SQL),
    "content_hash": (E.content_hash_of, keys.CONTENT_HASH_SQL),
    "remote_flag": (E.remote_flag, text.REMOTE_FLAG_SQL),
    "drop_missing_id": (E.drop_missing_id, silver.DROP_MISSING_ID_SQL),
    "bronze_window": (E.bronze_window, bronze.BRONZE_WINDOW_SQL),
    "snapshot_read": (E.snapshot_read, snapshots.SNAPSHOT_READ_SQL),
    "snapshot_write": (E.snapshot_write_read, snapshots.SNAPSHOT_WRITE_SQL),
    "role_patterns": (E.role_patterns, patterns.ROLE_PATTERNS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, scale, name):
    folder = data_folder(scale)
    run, sql = PAIRS[name]
    columns, rows = duckdb_rows(folder, sql)
    assert_same_rows(run(spark, folder), columns, rows)


def test_sorted_reports_keep_their_order(spark, medium):
    """Sort order is part of these reports; the multiset check above ignores it."""
    for run, sql in [PAIRS["demand_trend"], PAIRS["top_companies"], PAIRS["remote_by_source"],
                     PAIRS["title_search"], PAIRS["remote_split"], PAIRS["role_leaderboard"]]:
        _, rows = duckdb_rows(medium, sql)
        assert [tuple(r) for r in run(spark, medium).collect()] == [tuple(r) for r in rows]
