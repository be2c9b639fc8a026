"""Results stay exact when one row is a third of the table and one product another third."""

import collections
import datetime as dt
import random

from revtrend.operators.bridge import product_categories
from revtrend.plans.reviews import dedup_reviews, latest_review_versions
from revtrend.plans.top_categories import dedup_review_records, top_category_ratings, top_products_per_category
from revtrend.schemas import METADATA_SCHEMA, REVIEW_FIELDS
from tests.rows import norm

RELATED = {"also_bought": [], "also_viewed": [], "bought_together": [], "buy_after_viewing": None}


def skewed_tables(spark):
    # Made-up reviews: a third are copies of one delivered row, a third review one hot product.
    rng = random.Random(9)
    base = 1388534400
    copy = ("RCOPY", "HOT", "n", [1, 2], "same text", 5.0, "s", base, "01 1, 2014")
    rows = [copy] * 1200
    for i in range(1200):
        rows.append((f"R{i % 300}", "HOT", "n", [0, 1], f"text {i}", float(rng.randint(1, 5)), "s", base + rng.randint(0, 3) * 2678400, "x"))
    for i in range(1200):
        rows.append((f"R{i}", f"P{i % 40}", "n", [0, 0], f"other {i}", rng.choice([None, 1.0, 4.0, 5.0]), "s", base + rng.randint(0, 5) * 2678400, "x"))
    reviews = spark.createDataFrame(rows, REVIEW_FIELDS)
    products = [("HOT", "b", [["big", "x"]], "d", "i", 1.0, RELATED, "t")]
    products += [(f"P{i}", "b", [["big"], [f"c{i % 7}"]], "d", "i", 1.0, RELATED, "t") for i in range(40)]
    return reviews, spark.createDataFrame(products, METADATA_SCHEMA), rows, products


def month_of(t):
    d = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t)
    return d.year, d.month


def test_flagship_is_exact_under_skew(spark):
    reviews, metadata, rows, products = skewed_tables(spark)
    distinct = set(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)
    cats = {(p[0], c) for p in products for path in p[2] for c in path}
    groups = collections.defaultdict(lambda: [set(), []])
    for r in distinct:
        for asin, c in cats:
            if asin == r[1]:
                g = groups[month_of(r[7]) + (c,)]
                g[0].add(asin)
                if r[5] is not None:
                    g[1].append(r[5])
    metrics = {k: (len(v[0]), sum(v[1]) / len(v[1]) if v[1] else None) for k, v in groups.items()}
    want = collections.Counter()
    for k, (n, avg) in metrics.items():
        larger = sum(1 for k2, (n2, _) in metrics.items() if k2[:2] == k[:2] and n2 > n)
        if larger + 1 <= 5:
            want[norm(k + (n, avg))] += 1
    got = collections.Counter(norm(tuple(r)) for r in top_category_ratings(dedup_review_records(reviews), product_categories(metadata)).collect())
    assert got == want


def test_dedup_and_latest_versions_under_skew(spark):
    reviews, _, rows, _ = skewed_tables(spark)
    distinct = set(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)
    assert dedup_reviews(reviews).count() == len(distinct)
    latest = {}
    for r in distinct:
        key = (r[0], r[1])
        latest.setdefault(key, []).append(r)
    want = sum(sum(1 for r in rs if r[7] == max(x[7] for x in rs)) for rs in latest.values())
    assert latest_review_versions(dedup_review_records(reviews)).count() == want


def test_top_products_under_skew(spark):
    reviews, metadata, rows, products = skewed_tables(spark)
    distinct = set(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)
    per = collections.Counter(r[1] for r in distinct)
    got = {(r.category, r.asin): r.rank for r in top_products_per_category(dedup_review_records(reviews), product_categories(metadata)).collect()}
    big = [a for a in per if a in {p[0] for p in products}]
    want_big = {a: 1 + sum(1 for b in big if per[b] > per[a]) for a in big}
    assert {a: r for (c, a), r in got.items() if c == "big"} == {a: r for a, r in want_big.items() if r <= 10}
