"""Ranking semantics on small hand-built tables."""

import collections

import pytest
from pyspark.sql import Row

from revtrend.operators.bridge import product_categories
from revtrend.operators.ranking import rank_within, top_n_with_ties
from revtrend.plans.top_categories import (
    dedup_review_records,
    monthly_category_rank,
    top_category_ratings,
)
from revtrend.schemas import METADATA_SCHEMA, REVIEW_FIELDS

def review(reviewer, asin, overall, t):
    """A made-up review record; what the ranking does not read is null or the reviewer's id."""
    return (reviewer, asin, None, None, f"by {reviewer}", overall, None, t, None)


def product(asin, categories, title=None):
    """A made-up product record with nothing but its id, categories and title."""
    return (asin, None, categories, None, None, None, None, title)


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


JAN = 1579046400
FEB = 1580515200


@pytest.fixture()
def edge_tables(spark):
    # Made-up reviews and products covering copies, nulls, unknown products and month edges.
    reviews = spark.createDataFrame(
        [
            review("u1", "A", 5.0, JAN),
            review("u1", "A", 5.0, JAN),
            review("u2", "A", 5.0, JAN),
            review("u3", "B", 2.0, JAN),
            review("u4", "C", None, JAN),
            review("u5", "D", 1.0, JAN),
            review("u6", "Z", 1.0, JAN),
            review("u7", None, 1.0, JAN),
            review("u8", "B", 4.0, FEB),
            review("u9", "C", 3.0, None),
        ],
        REVIEW_FIELDS,
    )
    metadata = spark.createDataFrame(
        [
            product("A", [["x", "y"], ["x"], None]),
            product("B", [["x"]]),
            product("B", [["z"]], title="other"),
            product("C", [["x", None]]),
            product("D", []),
            product("E", None),
            (None, None, None, None, None, None, None, None),
        ],
        METADATA_SCHEMA,
    )
    return dedup_review_records(reviews), product_categories(metadata)


EXPECTED_EDGE = {
    (2020, 1, "x", 3, 4.0): True,
    (2020, 1, "y", 1, 5.0): False,
    (2020, 1, "z", 1, 2.0): False,
    (2020, 1, None, 1, None): False,
    (2020, 2, "x", 1, 4.0): True,
    (2020, 2, "z", 1, 4.0): True,
    (None, None, "x", 1, 3.0): True,
    (None, None, None, 1, 3.0): True,
}


@pytest.mark.parametrize("n", [2, 5])
def test_edge_cases_keep_ties(edge_tables, n):
    reviews, bridge = edge_tables
    assert rows(top_category_ratings(reviews, bridge, n)) == collections.Counter(EXPECTED_EDGE.keys())


def test_edge_cases_top_one(edge_tables):
    reviews, bridge = edge_tables
    want = collections.Counter(k for k, at_one in EXPECTED_EDGE.items() if at_one)
    assert rows(top_category_ratings(reviews, bridge, 1)) == want


def test_top_zero_is_empty(edge_tables):
    reviews, bridge = edge_tables
    assert top_category_ratings(reviews, bridge, 0).count() == 0


def test_top_n_is_contained_in_top_n_plus_one(edge_tables):
    reviews, bridge = edge_tables
    for n in range(0, 4):
        small, big = rows(top_category_ratings(reviews, bridge, n)), rows(top_category_ratings(reviews, bridge, n + 1))
        assert not (small - big)


def test_duplicated_input_changes_nothing(spark, edge_tables):
    reviews, bridge = edge_tables
    doubled = reviews.unionByName(reviews)
    assert rows(top_category_ratings(dedup_review_records(doubled), bridge)) == rows(top_category_ratings(reviews, bridge))


def test_rank_leaves_gaps(spark):
    df = spark.createDataFrame([Row(g=1, k=c, v=v) for c, v in zip("abcde", [3, 2, 2, 2, 1])])
    from pyspark.sql import functions as F

    ranked = {r.k: r.rank for r in rank_within(df, ["g"], [F.desc("v")]).collect()}
    assert ranked == {"a": 1, "b": 2, "c": 2, "d": 2, "e": 5}
    assert top_n_with_ties(df, ["g"], [F.desc("v")], 3).count() == 4


def test_month_follows_the_chosen_zone(spark):
    reviews = spark.createDataFrame([review("u", "A", 4.0, 1251763200)], REVIEW_FIELDS)
    bridge = spark.createDataFrame([("A", "x")], "asin string, category string")
    utc = top_category_ratings(reviews, bridge).collect()[0]
    la = top_category_ratings(reviews, bridge, zone="America/Los_Angeles").collect()[0]
    assert (utc.year, utc.month) == (2009, 9)
    assert (la.year, la.month) == (2009, 8)


def test_month_ignores_the_session_zone(spark):
    reviews = spark.createDataFrame([review("u", "A", 4.0, 1251763200)], REVIEW_FIELDS)
    bridge = spark.createDataFrame([("A", "x")], "asin string, category string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = top_category_ratings(reviews, bridge).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (got.year, got.month) == (2009, 9)


def test_rank_column_counts_larger_groups(edge_tables):
    reviews, bridge = edge_tables
    ranks = {(r.year, r.month, r.category): r.rank for r in monthly_category_rank(reviews, bridge).collect()}
    assert ranks[(2020, 1, "x")] == 1
    assert ranks[(2020, 1, "y")] == 2 and ranks[(2020, 1, None)] == 2


def test_value_ranking_equals_window_ranking(spark):
    import random

    from pyspark.sql import functions as F

    from revtrend.operators.ranking import top_n_by_value

    rng = random.Random(4)
    data = [(rng.choice(["g1", "g2", None]), f"k{i}", rng.choice([1, 2, 2, 3, 5, 5, 5, 8])) for i in range(300)]
    df = spark.createDataFrame(data, "g string, k string, v int")
    for n in (0, 1, 3, 7):
        for desc in (True, False):
            order = [F.desc("v")] if desc else [F.asc("v")]
            want = rows(top_n_with_ties(df, ["g"], order, n, keep_rank=True))
            got = rows(top_n_by_value(df, ["g"], "v", n, descending=desc).select("g", "k", "v", "rank"))
            assert got == want
            want_all = rows(top_n_with_ties(df, [], order, n, keep_rank=True))
            got_all = rows(top_n_by_value(df, [], "v", n, descending=desc).select("g", "k", "v", "rank"))
            assert got_all == want_all


def test_a_time_in_microseconds_fails_nothing(spark):
    # Made-up reviews; the second one carries its time in microseconds.
    reviews = spark.createDataFrame([review("u", "A", 4.0, JAN), review("v", "A", 1.0, JAN * 1_000_000)], REVIEW_FIELDS)
    bridge = spark.createDataFrame([("A", "x")], "asin string, category string")
    for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
        got = [tuple(r) for r in top_category_ratings(reviews, bridge, zone=zone).collect()]
        assert (2020, 1, "x", 1, 4.0) in got and len(got) == 2
