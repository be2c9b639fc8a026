"""Record history, inferred landing, ranking changes, cohorts, pairs of products and the category tree."""

import datetime as dt
import itertools
import json
import os

import pytest

from revtrend.plans import audience, category_tree, changes
from revtrend.plans.sql import reference_sql
from revtrend.schemas import CATEGORY_RATING_SCHEMA, REVIEW_FIELDS
from revtrend.sources.tables import load_feed_lines
from tests.rows import diff, duck_rows, norm, spark_rows


def day(n):
    return dt.datetime(2014, 7, n, tzinfo=dt.timezone.utc)


def product_line(line_id, day_no, file_name, asin, price, **fields):
    """A made-up delivered product record."""
    return (line_id, "metadata", file_name, line_id, day(day_no), json.dumps({"asin": asin, "price": price} | fields))


# Made-up deliveries: changes, a return to an earlier price, repeats, one landing time with two files, bad lines.
DELIVERIES = [
    product_line(1, 1, "a", "p", 1.0),
    product_line(2, 2, "b", "p", 1.0),
    product_line(3, 3, "c", "p", 2.0),
    product_line(4, 3, "d", "p", 3.0),
    product_line(5, 3, "d", "p", 4.0),
    product_line(6, 5, "e", "p", 1.0),
    product_line(7, 2, "b", "q", None, title="x"),
    product_line(8, 4, "f", "q", None, title="x"),
    product_line(9, 4, "f", None, 5.0),
    product_line(10, 6, "g", "q", "n/a", title="x"),
    (11, "metadata", "g", 11, day(6), '{"asin": "q", '),
    (12, "metadata", "g", 12, day(6), " "),
    (13, "review", "h", 13, day(6), '{"asin": "q"}'),
]
VERSIONS = [("p", 1, day(1), day(3), 1.0), ("p", 2, day(3), day(5), 4.0), ("p", 3, day(5), None, 1.0), ("q", 1, day(2), None, None)]


def kind_of(value):
    if isinstance(value, bool):
        return "boolean"
    return {int: "integer", float: "number", str: "string", list: "list", dict: "object"}[type(value)]


def test_changes_turn_one_ranking_into_the_other(spark):
    before = [(2014, 1, "a", 3, 4.0), (2014, 1, None, 2, None), (None, None, "a", 1, 1.0), (2014, 2, "b", 1, 1 / 3)]
    after = [(2014, 1, "a", 3, 4.0), (2014, 1, None, 2, 2.0), (2014, 2, "b", 1, 1 / 3 + 1e-12), (2014, 2, "c", 9, 5.0)]
    found = changes.ranking_changes(spark.createDataFrame(before, CATEGORY_RATING_SCHEMA), spark.createDataFrame(after, CATEGORY_RATING_SCHEMA))
    assert {tuple(r) for r in found.collect()} == {
        (2014, 1, None, "changed", 2, 2, None, 2.0),
        (None, None, "a", "left", 1, None, 1.0, None),
        (2014, 2, "c", "entered", None, 9, None, 5.0),
    }


def test_changes_of_real_deliveries(spark, odd_dir):
    def table(lines):
        return {(r.year, r.month, r.category): (r.total_sold_products, r.average_rating) for r in changes.ranking_of_deliveries(lines).collect()}

    lines = load_feed_lines(spark, odd_dir)
    before, after = table(lines.where("landed_at < timestamp'2014-08-01 00:00:00Z'")), table(lines)
    for r in changes.run_refresh_ranking_changes(spark, odd_dir).collect():
        key = (r.year, r.month, r.category)
        assert before.pop(key, None) == (None if r.change == "entered" else (r.products_before, r.rating_before))
        if r.change != "left":
            before[key] = (r.products_after, r.rating_after)
    assert {k: norm(v) for k, v in before.items()} == {k: norm(v) for k, v in after.items()}


@pytest.mark.parametrize("very_active", [2, 5, 500])
def test_very_active_reviewers_count_in_full(spark, odd_dir, very_active):
    raw = spark.read.parquet(os.path.join(odd_dir, "raw_reviews.parquet"))
    got = spark_rows(audience.co_reviewed_products(spark, raw, very_active))
    want = duck_rows(odd_dir, reference_sql("co_reviewed_products"))
    assert got == want, diff(got, want)


def test_empty_tables_give_no_rows(spark, odd_dir):
    empty = spark.createDataFrame([], REVIEW_FIELDS)
    metadata = spark.read.parquet(os.path.join(odd_dir, "raw_metadata.parquet"))
    assert not audience.co_reviewed_products(spark, empty).collect()
    assert not audience.reviewer_retention(empty).collect()
    assert not category_tree.category_tree_ratings(empty, metadata).collect()


def test_cohorts_add_up_to_all_reviewers(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "raw_reviews.parquet"))
    rows = audience.reviewer_retention(raw).collect()
    dated = raw.where("reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL").select("reviewerID").distinct().count()
    assert sum(r.cohort_reviewers for r in rows if r.months_later == 0) == dated
    assert all(r.retention == 1 for r in rows if r.months_later == 0)


def test_no_node_has_fewer_products_than_one_below_it(spark, odd_dir):
    nodes = {tuple(r.path): r for r in category_tree.run_category_tree_ratings(spark, odd_dir).collect()}
    for path, node in nodes.items():
        if len(path) > 1:
            above = nodes[path[:-1]]
            assert above.products >= node.products and above.reviews >= node.reviews
