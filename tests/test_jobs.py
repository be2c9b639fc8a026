"""Table jobs: dedup with counts, publish, report CSV, merge."""

import csv
import glob
import os
import threading
import time

import pytest
from pyspark.sql import functions as F

from revtrend.plans import jobs
from revtrend.plans.jobs import deduplicate_landed, deduplicate_tables, merge_new_reviews, publish_top_categories
from revtrend.plans.report import latest_ratings, ratings_report
from revtrend.plans.reviews import dedup_reviews
from revtrend.schemas import CATEGORY_RATING_SCHEMA, METADATA_SCHEMA, REVIEW_SCHEMA
from revtrend.sources import fs
from revtrend.sources.lock import OverlappingRun, held_lock, take_lock
from revtrend.sources.tables import csv_export, read_or_empty, landed_metadata, landed_reviews, load_raw_metadata, load_raw_reviews
from tests.rows import duck_rows, spark_rows


def counts(df):
    return {r.table: (r.rows_before, r.rows_after) for r in df.collect()}


def test_dedup_counts_and_rerun_replaces(spark, sf001, scratch_dir):
    reviews = landed_reviews(load_raw_reviews(spark, sf001))
    metadata = landed_metadata(load_raw_metadata(spark, sf001))
    want = duck_rows(sf001, "SELECT (SELECT count(*) FROM raw_reviews), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_reviews))")
    (before, after), = want.keys()
    got = counts(deduplicate_landed(spark, reviews, metadata, scratch_dir))
    assert got["reviews"] == (before, after)
    got_again = counts(deduplicate_landed(spark, reviews, metadata, scratch_dir))
    assert got_again == got
    assert spark.read.parquet(f"{scratch_dir}/reviews_dedup").count() == after


def test_dedup_of_empty_tables_reports_zeros(spark, scratch_dir):
    reviews = spark.createDataFrame([], REVIEW_SCHEMA)
    metadata = spark.createDataFrame([], METADATA_SCHEMA)
    assert counts(deduplicate_landed(spark, reviews, metadata, scratch_dir)) == {"reviews": (0, 0), "metadata": (0, 0)}


def test_dedup_refuses_to_overwrite_its_input(spark, sf0001, scratch_dir):
    path = f"{scratch_dir}/reviews_dedup"
    landed_reviews(load_raw_reviews(spark, sf0001)).write.parquet(path)
    landed_metadata(load_raw_metadata(spark, sf0001)).write.parquet(f"{scratch_dir}/meta")
    with pytest.raises(ValueError):
        deduplicate_tables(spark, path, f"{scratch_dir}/meta", scratch_dir)


def test_publish_writes_one_file(spark, sf001, scratch_dir):
    reviews = landed_reviews(load_raw_reviews(spark, sf001))
    metadata = landed_metadata(load_raw_metadata(spark, sf001))
    deduplicate_landed(spark, reviews, metadata, f"{scratch_dir}/dedup")
    result = publish_top_categories(spark, f"{scratch_dir}/dedup", f"{scratch_dir}/result")
    assert len(glob.glob(f"{scratch_dir}/result/part-*")) == 1
    assert [f.name for f in result.schema.fields] == CATEGORY_RATING_SCHEMA.fieldNames()
    first = spark_rows(result)
    again = publish_top_categories(spark, f"{scratch_dir}/dedup", f"{scratch_dir}/result")
    assert spark_rows(again) == first
    assert len(glob.glob(f"{scratch_dir}/result/part-*")) == 1


def test_report_csv_is_standard_ordered_and_guarded(spark, scratch_dir):
    # Labels with commas, quotes and padding, made up for the test.
    rows = [(2014, 2, "a, b", 3, 4.0), (2014, 1, 'q"z', 2, None), (2014, 1, " p ", 5, 3.5), (2014, 1, None, 2, 1.0), (None, None, "x", 1, 1.0)]
    result = spark.createDataFrame(rows, CATEGORY_RATING_SCHEMA)
    path = f"{scratch_dir}/csv"
    ordered = ratings_report(spark, result, path)
    assert [tuple(r) for r in ordered.collect()] == [
        (2014, 1, " p ", 5, 3.5),
        (2014, 1, 'q"z', 2, None),
        (2014, 1, None, 2, 1.0),
        (2014, 2, "a, b", 3, 4.0),
    ]
    files = glob.glob(f"{path}/part-*")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as f:
        text = f.read()
    assert '"q""z"' in text and '"a, b"' in text and '" p "' in text
    parsed = list(csv.reader(text.splitlines()))
    assert parsed[0] == ["year", "month", "category", "total_sold_products", "average_rating"]
    assert [p[2] for p in parsed[1:]] == [" p ", 'q"z', "", "a, b"]
    assert parsed[2][4] == ""
    with pytest.raises(Exception):
        csv_export(result, path)
    assert spark.sql("SELECT count(*) AS n FROM ratings").first().n == 4
    assert [r.category for r in latest_ratings(spark, n=2).collect()] == ["a, b", " p "]


def test_merge_adds_only_missing_rows_and_is_idempotent(spark, sf001, scratch_dir):
    raw = load_raw_reviews(spark, sf001)
    cutoff = 1356998400
    old = raw.where(F.col("unixReviewTime") < cutoff)
    new = raw.where(~(F.col("unixReviewTime") < cutoff) | F.col("unixReviewTime").isNull())
    table = os.path.join(scratch_dir, "reviews_dedup")
    dedup_reviews(old).write.parquet(table)
    merged = spark_rows(merge_new_reviews(spark, table, new))
    assert merged == spark_rows(dedup_reviews(raw))
    assert spark_rows(merge_new_reviews(spark, table, new)) == merged


def test_merged_reviews_take_one_file_a_month(spark, scratch_dir):
    from revtrend.plans.incremental import merge_landed_reviews

    days = F.expr("(id % 3) * 31 * 86400 + 86400")
    rows = spark.range(3000).select(F.col("id").cast("string").alias("asin"), days.alias("unixReviewTime"), F.lit(4.0).alias("overall"))
    landed = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA])
    landed.write.parquet(f"{scratch_dir}/landed")
    merge_landed_reviews(spark, f"{scratch_dir}/landed", f"{scratch_dir}/dedup", f"{scratch_dir}/totals", f"{scratch_dir}/checkpoint")
    assert spark.read.parquet(f"{scratch_dir}/dedup").count() == 3000
    assert len(glob.glob(f"{scratch_dir}/dedup/*/*/*.parquet")) == len(glob.glob(f"{scratch_dir}/dedup/*/*")) == 3


def test_incremental_merge_equals_full_recompute(spark, odd_dir, scratch_dir):
    from revtrend.plans.incremental import merge_batch, rank_from_totals
    from revtrend.plans.top_categories import dedup_review_records, top_category_ratings
    from revtrend.operators.bridge import product_categories

    raw = landed_reviews(load_raw_reviews(spark, odd_dir)).withColumn("_corrupt_record", F.lit(None).cast("string"))
    first, second = raw.randomSplit([0.6, 0.4], seed=2)
    dedup, totals = f"{scratch_dir}/by_month", f"{scratch_dir}/totals"
    merge_batch(spark, first, dedup, totals)
    merge_batch(spark, second.unionByName(first.limit(50)), dedup, totals)
    merge_batch(spark, second, dedup, totals)
    metadata = load_raw_metadata(spark, odd_dir)
    got = spark_rows(rank_from_totals(spark.read.parquet(totals), metadata))
    want = spark_rows(top_category_ratings(dedup_review_records(load_raw_reviews(spark, odd_dir)), product_categories(metadata)))
    assert got == want
    assert spark.read.parquet(dedup).count() == dedup_reviews(load_raw_reviews(spark, odd_dir)).count()


def test_a_missing_table_leaves_the_published_result(spark, scratch_dir):
    from pyspark.errors import AnalysisException

    result = f"{scratch_dir}/result"
    spark.createDataFrame([(2020, 1, "x")], "year int, month int, category string").write.parquet(result)
    with pytest.raises(AnalysisException):
        jobs.publish_top_categories(spark, f"{scratch_dir}/mistyped", result)
    with pytest.raises(AnalysisException):
        jobs.deduplicate_tables(spark, f"{scratch_dir}/a", f"{scratch_dir}/b", f"{scratch_dir}/c")
    assert [tuple(r) for r in spark.read.parquet(result).collect()] == [(2020, 1, "x")]


def test_two_runs_on_one_expired_lock(spark, scratch_dir):
    path = f"{scratch_dir}/lock"
    take_lock(spark, path, expires_seconds=1)  # a run that dies
    time.sleep(1.6)
    start, outcome = threading.Barrier(2), []

    def run():
        start.wait()
        try:
            with held_lock(spark, path, expires_seconds=1.5, renew_seconds=0.2):
                outcome.append("ran")
                time.sleep(2)
        except OverlappingRun:
            outcome.append("refused")

    runs = [threading.Thread(target=run) for _ in range(2)]
    for r in runs:
        r.start()
    for r in runs:
        r.join()
    assert sorted(outcome) == ["ran", "refused"]
    with held_lock(spark, path, expires_seconds=1):
        pass


def test_a_failed_renewal_is_repeated(spark, scratch_dir, monkeypatch):
    write, failures = fs.write_text, []

    def fail_twice(*args):
        if len(failures) < 2:
            failures.append(1)
            raise OSError("the store does not answer")
        write(*args)

    with held_lock(spark, f"{scratch_dir}/lock", renew_seconds=0.3, expires_seconds=1.5) as claim:
        monkeypatch.setattr(fs, "write_text", fail_twice)
        time.sleep(2.5)
        claim.require()
        with pytest.raises(OverlappingRun):
            take_lock(spark, f"{scratch_dir}/lock", expires_seconds=1.5)
    assert len(failures) == 2


def files(path):
    return {os.path.relpath(f, path) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_lost_data_files_are_not_an_empty_table(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    assert read_or_empty(spark, path, REVIEW_SCHEMA).count() == 0
    os.makedirs(path)
    assert read_or_empty(spark, path, REVIEW_SCHEMA).count() == 0
    with open(f"{path}/part-0.parquet", "w") as f:
        f.write("no table")
    with pytest.raises(Exception):
        read_or_empty(spark, path, REVIEW_SCHEMA).count()


def test_a_table_of_another_shape_is_refused(spark, scratch_dir):
    from revtrend.schemas import SchemaMismatch, check_schema

    good = spark.createDataFrame([], REVIEW_SCHEMA)
    assert check_schema(good.withColumn("more", F.lit(1)), REVIEW_SCHEMA).columns[-1] == "more"
    for bad in (good.drop("asin"), good.withColumn("overall", F.lit("5")), good.withColumn("helpful", F.lit(None).cast("array<string>"))):
        with pytest.raises(SchemaMismatch):
            check_schema(bad, REVIEW_SCHEMA)
