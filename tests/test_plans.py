"""Physical-plan properties that the jobs rely on at scale."""

import glob

from revtrend.plans import blocks, catalog, reviews, top_categories


def plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_the_product_filter_and_limits_before_the_rank_shuffle(spark, sf001):
    plan = plan_text(top_categories.run_top_category_ratings(spark, sf001))
    assert "PushedFilters: [IsNotNull(asin)]" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "partial_count" in plan and "partial_sum" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_dedup_combines_copies_before_the_shuffle(spark, sf001):
    plan = plan_text(reviews.run_dedup_reviews(spark, sf001))
    lines = plan.splitlines()
    exchange = next(i for i, l in enumerate(lines) if "Exchange hashpartitioning" in l)
    assert any("HashAggregate" in l for l in lines[exchange + 1 :])


def test_distinct_counts_read_only_the_needed_columns(spark, sf001):
    plan = plan_text(reviews.run_top_reviewers(spark, sf001))
    scan = next(l for l in plan.splitlines() if "FileScan parquet" in l)
    assert "reviewerID" in scan and "asin" in scan and "reviewText" not in scan


def test_global_top_list_ranks_only_distinct_values_in_one_task(spark, sf001):
    plan = plan_text(reviews.run_top_reviewers(spark, sf001))
    lines = plan.splitlines()
    single = [i for i, l in enumerate(lines) if "Exchange SinglePartition" in l]
    assert single
    for i in single:
        below = next(l for l in lines[i + 1 :] if "HashAggregate" in l)
        assert "keys=[products" in below


def test_product_links_scan_only_the_related_lists(spark, sf001):
    plan = plan_text(catalog.run_related_product_edges(spark, sf001))
    scan = next(l for l in plan.splitlines() if "FileScan parquet" in l)
    assert "title" not in scan and "description" not in scan


def test_single_file_and_fixed_file_count_outputs(spark, sf001, scratch_dir):
    from revtrend.plans.top_categories import dedup_review_records
    from revtrend.sources.tables import compact_files, load_raw_reviews, overwrite_parquet

    single = blocks.run_single_file_output(spark, sf001)
    single_files = glob.glob(single.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "") + "/part-*")
    assert len(single_files) == 1
    overwrite_parquet(compact_files(dedup_review_records(load_raw_reviews(spark, sf001)), 4), f"{scratch_dir}/four")
    assert len(glob.glob(f"{scratch_dir}/four/part-*")) == 4


def test_ranking_from_stored_dedup_tables_reads_three_review_columns(spark, sf001, scratch_dir):
    from revtrend.operators.bridge import product_categories
    from revtrend.plans.jobs import deduplicate_landed
    from revtrend.plans.top_categories import top_category_ratings
    from revtrend.sources.tables import landed_metadata, landed_reviews, load_raw_metadata, load_raw_reviews

    deduplicate_landed(spark, landed_reviews(load_raw_reviews(spark, sf001)), landed_metadata(load_raw_metadata(spark, sf001)), scratch_dir)
    reviews = spark.read.parquet(f"{scratch_dir}/reviews_dedup")
    metadata = spark.read.parquet(f"{scratch_dir}/metadata_dedup")
    plan = plan_text(top_category_ratings(reviews, product_categories(metadata)))
    scan = next(l for l in plan.splitlines() if "FileScan parquet" in l and "reviews_dedup" in l)
    read = scan.split("ReadSchema: ")[1]
    assert read.startswith("struct<asin:string,overall:double,unixReviewTime:bigint>")
