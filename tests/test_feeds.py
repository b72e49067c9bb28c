"""Feed landing checked against plain-Python versions and hand-made pages."""

from __future__ import annotations

import json

import pytest
from hirelake.plans import jobs
from hirelake.sources import feeds, registry

FLATTENERS = {
    "greenhouse": feeds.greenhouse_postings,
    "lever": feeds.lever_postings,
    "ashby": feeds.ashby_postings,
    "arbeitnow": feeds.arbeitnow_postings,
}
COLUMNS = ["board_token", "source_job_id", "company", "title", "location", "remote", "description",
           "apply_url", "posted_at"]


def spark_rows(df):
    rows = {}
    for r in df.collect():
        d = r.asDict()
        d["raw_json"] = json.loads(d["raw_json"])
        rows[(d["fetch_id"], d["idx"])] = d
    return rows


def test_registry_limit_counts_unknown_sources(spark):
    # A made-up registry with an unknown source first and the global feed twice.
    boards = spark.createDataFrame(
        [(0, "Workable", "w", None), (1, " Greenhouse ", None, "Acme"), (2, "arbeitnow", "arbeitnow", None),
         (3, "ARBEITNOW", None, None), (4, "lever", "l", ""), (5, "lever", "l", "")],
        "pos bigint, source string, token string, company string",
    )
    assert registry.board_registry(boards, 1).count() == 0
    rows = [tuple(r) for r in registry.board_registry(boards).orderBy("pos").collect()]
    assert rows == [(1, "greenhouse", "", "Acme"), (2, "arbeitnow", "arbeitnow", None),
                    (4, "lever", "l", ""), (5, "lever", "l", "")]


# Made-up feed pages for the paging rules of the global feed.
def _page(fetch_id, run_id, pos, source, page, body, error=None):
    import datetime as dt
    return (fetch_id, run_id, pos, source, source, None, page,
            dt.datetime(2025, 3, 1, 6, 0, tzinfo=dt.timezone.utc), body, error)


PAGE_SCHEMA = ("fetch_id bigint, run_id bigint, pos bigint, source string, token string, company string, "
               "page int, fetched_at timestamp, body string, error string")


def test_land_bronze_fails_without_postings(spark, tmp_path):
    # A made-up run whose only page timed out.
    feed_pages = spark.createDataFrame([_page(1, 1, 0, "greenhouse", 1, None, "timeout after 30s")], PAGE_SCHEMA)
    boards = spark.createDataFrame([(0, "greenhouse", "acme", None)],
                                   "pos bigint, source string, token string, company string")
    target = tmp_path / "bronze"
    with pytest.raises(jobs.NoPostingsError):
        jobs.land_bronze(boards, feed_pages, str(target))
    assert not target.exists()


PAGE = "fetch_id long, run_id long, pos long, page int, source string, token string, company string, body string, error string, fetched_at timestamp"


def test_boards_are_read_from_a_json_document(spark, tmp_path):
    listed = [{"source": "Lever", "token": "acme", "company": "Acme"}, {"source": "ashby", "token": "b"}]
    (tmp_path / "boards.json").write_text(json.dumps({"boards": listed}, indent=1))
    got = registry.read_boards(spark, str(tmp_path / "boards.json")).orderBy("pos").collect()
    assert [tuple(r) for r in got] == [(0, "Lever", "acme", "Acme"), (1, "ashby", "b", None)]


# Made-up postings: feed, posting, and the id, remote flag and description that Bronze gets.
FIELDS = [
    ("greenhouse", {"id": 12, "location": {"name": "Not REMOTE"}, "content": "&lt;p&gt;A &amp;amp; B&lt;/p&gt;"}, "12", True, "A &amp; B"),
    ("greenhouse", {"id": 12.0, "location": {"name": 5}, "content": 7}, "12", False, ""),
    ("lever", {"id": "x", "workplaceType": "Remote", "descriptionPlain": " as <it> is ", "description": "no"}, "x", True, " as <it> is "),
    ("lever", {"id": "y", "categories": {"location": "Rome", "commitment": "full-time, remote"}, "description": "a<br>b"}, "y", True, "a b"),
    ("lever", {"id": "z", "workplaceType": "on-site", "descriptionPlain": ""}, "z", False, ""),
    ("ashby", {"id": "p", "isRemote": "true", "location": "Remote", "descriptionHtml": "<b>x</b>\n y"}, "p", False, "x y"),
    ("ashby", {"id": "q", "isRemote": True}, "q", True, ""),
    ("arbeitnow", {"slug": "s", "remote": True, "description": "<ul><li>one</li><li>two</li></ul>"}, "s", True, "one two"),
    ("arbeitnow", {"slug": "t", "location": "remote"}, "t", False, ""),
]


@pytest.mark.parametrize("source", sorted(FLATTENERS))
def test_ids_remote_flags_and_descriptions(spark, source):
    own = [f for f in FIELDS if f[0] == source]
    items = [posting for _, posting, *_ in own] + [{"id": True, "slug": True}, {"id": None}, {"id": "", "slug": ""}]
    body = json.dumps({"jobs": items, "data": items} if source != "lever" else items)
    rows = FLATTENERS[source](spark.createDataFrame([(1, 1, 0, 1, source, "t", None, body, None, None)], PAGE)).orderBy("idx").collect()
    assert [(r.source_job_id, r.remote, r.description) for r in rows] == [f[2:] for f in own]
