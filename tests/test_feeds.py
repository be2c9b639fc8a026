"""Feed-line judging against a hand-written parser, and file ingest round trips with restarts."""

import collections
import datetime as dt
import gzip
import os

import duckdb
import pytest
from revtrend.streaming.ingest import ingest_metadata, ingest_reviews
from tests.feedparse import parse


def feed_rows(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(f"SELECT line_id, feed, file_name, line_no, landed_at, line FROM '{data_dir}/feed_lines.parquet'").fetchall()


# Made-up feed lines for the test: one parses, one uses single quotes, one has a legacy escape,
# one is junk and one has a wrong type.
METADATA_LINES = [
    "{'asin': 'a', 'price': 1.5, 'salesRank': {'Toys & Games': 3}, 'categories': [['x','y'],['x']]}",
    "{'asin': 'b', 'title': 'it\\'s'}",
    "{'asin': 'c', 'title': 'caf\\xe9'}",
    "not json",
    '{"asin":"d","price":"n/a"}',
]


def write_gz(path, lines):
    with gzip.open(path, "wt", encoding="utf-8") as f:
        for line in lines:
            f.write(line + "\n")


def test_metadata_ingest_keeps_bad_lines_as_null_rows(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    write_gz(os.path.join(src, "part-1.json.gz"), METADATA_LINES + [""])
    ingest_metadata(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    out = {r.asin: r for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    assert len(spark.read.parquet(f"{scratch_dir}/out").collect()) == 5
    assert "_corrupt_record" not in spark.read.parquet(f"{scratch_dir}/out").columns
    assert out["a"].price == 1.5 and out["a"].categories == [["x", "y"], ["x"]]
    assert out["b"].title == "it's"
    assert out["d"].price is None
    assert None in out


def test_restart_takes_only_new_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    write_gz(os.path.join(src, "part-1.json.gz"), METADATA_LINES)
    target, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    ingest_metadata(spark, src, target, ck)
    assert spark.read.parquet(target).count() == 5
    ingest_metadata(spark, src, target, ck)
    assert spark.read.parquet(target).count() == 5
    with open(os.path.join(src, "part-2.json"), "w", encoding="utf-8") as f:
        f.write('{"asin": "e"}\n')
    ingest_metadata(spark, src, target, ck)
    assert spark.read.parquet(target).count() == 6


def test_review_ingest_adds_event_time_and_corrupt_text(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    lines = [
        '{"reviewerID": "R1", "asin": "A", "overall": 5.0, "unixReviewTime": 1252800000, "helpful": [1, 2]}',
        '{"reviewerID": "R2", "asin": "B", "overall": "5.0", "unixReviewTime": 1252800000}',
        "<html><body>Service Unavailable</body></html>",
    ]
    write_gz(os.path.join(src, "r.json.gz"), lines)
    ingest_reviews(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = {(r.reviewerID, r.overall, r.reviewTimestamp, r._corrupt_record is not None) for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    ts = dt.datetime(2009, 9, 13)
    assert got == {("R1", 5.0, ts, False), ("R2", None, ts, True), (None, None, None, True)}


def test_refresh_with_an_empty_first_delivery(spark, scratch_dir):
    from revtrend.plans.jobs import refresh_top_categories

    reviews_src, meta_src = os.path.join(scratch_dir, "r"), os.path.join(scratch_dir, "m")
    os.makedirs(reviews_src)
    os.makedirs(meta_src)
    write_gz(os.path.join(meta_src, "m1.json.gz"), METADATA_LINES)
    first = refresh_top_categories(spark, reviews_src, meta_src, f"{scratch_dir}/work")
    assert first.count() == 0
    # Made-up review lines for the test.
    write_gz(
        os.path.join(reviews_src, "r1.json.gz"),
        ['{"reviewerID": "R1", "asin": "a", "overall": 4.0, "unixReviewTime": 1252800000}',
         '{"reviewerID": "R2", "asin": "a", "overall": 2.0, "unixReviewTime": 1252800000}',
         '{"reviewerID": "R2", "asin": "a", "overall": 2.0, "unixReviewTime": 1252800000}'],
    )
    second = {tuple(r) for r in refresh_top_categories(spark, reviews_src, meta_src, f"{scratch_dir}/work").collect()}
    assert second == {(2009, 9, "x", 1, 3.0), (2009, 9, "y", 1, 3.0)}
