"""Properties of the sampling, estimating, graph and streaming jobs, checked by brute force."""

import collections
import math
import os

import numpy as np
from pyspark.sql import functions as F

from revtrend.operators.bridge import product_categories
from revtrend.operators.graph import component_sizes, connected_components, pagerank
from revtrend.plans.reviews import approx_monthly_reviewers, dedup_reviews, heavy_hitter_products, sample_reviews
from revtrend.plans.top_categories import category_rating_quantiles, dedup_review_records
from revtrend.sources.tables import load_raw_metadata, load_raw_reviews
from revtrend.streaming.reviews import streaming_dedup_reviews
from tests.rows import spark_rows


def test_sample_is_a_bounded_rerunnable_subset(spark, sf001):
    reviews = dedup_review_records(load_raw_reviews(spark, sf001))
    n = reviews.count()
    a = spark_rows(sample_reviews(reviews, seed=11))
    b = spark_rows(sample_reviews(reviews, seed=11))
    assert a == b
    k = sum(a.values())
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert not (a - spark_rows(reviews))


def test_heavy_hitters_are_exact_shares(spark, sf001):
    reviews = dedup_review_records(load_raw_reviews(spark, sf001))
    keyed = [r.asin for r in reviews.select("asin").collect() if r.asin is not None]
    counts = collections.Counter(keyed)
    want = {a: c / len(keyed) for a, c in counts.items() if c / len(keyed) >= 0.01}
    got = {r.asin: r.share for r in heavy_hitter_products(reviews).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[a] - want[a]) < 1e-12 for a in want)


def test_reviewer_estimate_within_ten_percent(spark, sf001):
    raw = load_raw_reviews(spark, sf001)
    exact = (
        raw.where(F.col("reviewerID").isNotNull())
        .groupBy(F.year(F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int"))).alias("year"),
                 F.month(F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int"))).alias("month"))
        .agg(F.count_distinct("reviewerID").alias("n"))
    )
    want = {(r.year, r.month): r.n for r in exact.collect()}
    got = {(r.year, r.month): r.approx_reviewers for r in approx_monthly_reviewers(raw).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.1 * want[k] for k in want)


def test_quantiles_pick_the_ranked_positions(spark, odd_dir):
    reviews = dedup_review_records(load_raw_reviews(spark, odd_dir))
    bridge = product_categories(load_raw_metadata(spark, odd_dir))
    joined = reviews.join(bridge, "asin").where(F.col("overall").isNotNull())
    values = collections.defaultdict(list)
    for r in joined.select("category", "overall").collect():
        values[r.category].append(r.overall)
    got = {r.category: r for r in category_rating_quantiles(reviews, bridge).collect()}
    assert got.keys() == values.keys()
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].rated == n
        assert got[cat].median == vals[math.ceil(0.5 * n) - 1]
        assert got[cat].p90 == vals[math.ceil(0.9 * n) - 1]


def _nodes_edges(spark, edges):
    e = spark.createDataFrame(edges, "src string, dst string")
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node")))
    return nodes, e


def test_components_on_a_chain_a_star_and_a_loop(spark):
    chain = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(20)]
    star = [("s00", f"s{i:02d}") for i in range(1, 15)]
    loop = [("x", "x")]
    nodes, edges = _nodes_edges(spark, chain[::-1] + star + loop)
    got = {r.node: (r.component, r.size) for r in component_sizes(connected_components(spark, nodes, edges)).collect()}
    assert got["c20"] == ("c00", 21) and got["c07"] == ("c00", 21)
    assert got["s09"] == ("s00", 15)
    assert got["x"] == ("x", 1)


def test_pagerank_matches_power_iteration(spark):
    rng = np.random.default_rng(3)
    names = [f"n{i}" for i in range(30)]
    edges = sorted({(names[a], names[b]) for a, b in rng.integers(0, 30, size=(80, 2)) if a != b})
    nodes, e = _nodes_edges(spark, edges)
    nodes = nodes.unionByName(spark.createDataFrame([("lonely",)], "node string"))
    got = {r.node: r.score for r in pagerank(spark, nodes, e).collect()}
    all_nodes = sorted({n for ed in edges for n in ed} | {"lonely"})
    idx = {n: i for i, n in enumerate(all_nodes)}
    out = collections.Counter(u for u, _ in edges)
    s = np.full(len(all_nodes), 1 / len(all_nodes))
    for _ in range(2000):
        new = np.full(len(all_nodes), 0.15 / len(all_nodes))
        dangling = sum(s[idx[n]] for n in all_nodes if out[n] == 0)
        for u, v in edges:
            new[idx[v]] += 0.85 * s[idx[u]] / out[u]
        new += 0.85 * dangling / len(all_nodes)
        s = new
    assert set(got) == set(all_nodes)
    assert max(abs(got[n] - s[idx[n]]) / s[idx[n]] for n in all_nodes) < 1e-3
    assert abs(sum(got.values()) - 1) < 1e-9


def _stream_of(spark, df, folder, parts=5):
    df.repartition(parts).write.parquet(folder)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_streaming_dedup_equals_batch_dedup(spark, odd_dir, scratch_dir):
    raw = load_raw_reviews(spark, odd_dir)
    stream = _stream_of(spark, raw.unionByName(raw), os.path.join(scratch_dir, "src"))
    streaming_dedup_reviews(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert spark_rows(spark.read.parquet(f"{scratch_dir}/out")) == spark_rows(dedup_reviews(raw))


def test_streaming_dedup_restart_emits_no_row_twice(spark, odd_dir, scratch_dir):
    raw = load_raw_reviews(spark, odd_dir)
    first, second = raw.randomSplit([0.5, 0.5], seed=1)
    src = os.path.join(scratch_dir, "src")
    first.unionByName(first).repartition(3).write.parquet(f"{src}/part=1")
    schema = raw.schema
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    streaming_dedup_reviews(stream(), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    second.unionByName(first).repartition(3).write.parquet(f"{src}/part=2")
    streaming_dedup_reviews(stream(), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    streaming_dedup_reviews(stream(), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert spark_rows(spark.read.parquet(f"{scratch_dir}/out")) == spark_rows(dedup_reviews(raw))


def test_dedup_state_has_one_size_for_any_row(spark):
    from revtrend.streaming.reviews import row_digest

    # Made-up texts: nulls, empty texts and quotes must not run into each other.
    rows = [("a", None), ("a", ""), (None, "a"), ('a","', ""), ("a", '","'), ("x" * 100_000, "b")]
    got = [bytes(r.d) for r in spark.createDataFrame(rows, "p string, q string").select(row_digest(["p", "q"]).alias("d")).collect()]
    assert {len(d) for d in got} == {32} and len(set(got)) == len(rows)
