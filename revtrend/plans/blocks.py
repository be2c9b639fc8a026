"""Each building block of the pipeline as its own job over a folder of raw tables.

These let an operator be run, inspected and timed alone on the full tables: the event-time
column, the category generators, the grouped metrics, the top-N cut, the table writes and
the SQL view. Jobs that write take their folder from the shared work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.functions.categories import category_labels, category_paths
from revtrend.functions.time import epoch_to_timestamp, review_month, review_year
from revtrend.operators.bridge import product_categories
from revtrend.operators.monthly import product_month_totals
from revtrend.operators.ranking import rank_threshold
from revtrend.plans.report import dated_ratings, ratings_chronological, register_ratings_view
from revtrend.plans.top_categories import (
    dedup_review_records,
    monthly_category_metrics,
    monthly_category_rank,
    top_category_ratings,
)
from revtrend.schemas import CATEGORY_RATING_SCHEMA, REVIEW_FIELDS, check_schema
from revtrend.session import fresh_work_dir
from revtrend.sources.tables import (
    compact_files,
    csv_export,
    landed_metadata,
    landed_reviews,
    load_raw_metadata,
    load_raw_reviews,
    overwrite_parquet,
    read_table,
    single_file_output,
)


def _ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = dedup_review_records(load_raw_reviews(spark, data_dir))
    return top_category_ratings(reviews, product_categories(load_raw_metadata(spark, data_dir)))


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = dedup_review_records(load_raw_reviews(spark, data_dir))
    return monthly_category_metrics(reviews, product_categories(load_raw_metadata(spark, data_dir)))


def run_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review table as stored."""
    return load_raw_reviews(spark, data_dir)


def run_with_review_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews with the event-time column appended."""
    return landed_reviews(load_raw_reviews(spark, data_dir))


def run_drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product rows without the sales rank (and corrupt-line column, when present)."""
    return landed_metadata(load_raw_metadata(spark, data_dir))


def run_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review table after checking it against the declared review fields."""
    return check_schema(load_raw_reviews(spark, data_dir), REVIEW_FIELDS)


def run_epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw_reviews(spark, data_dir).select("unixReviewTime", epoch_to_timestamp("unixReviewTime").alias("reviewTimestamp"))


def run_review_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw_reviews(spark, data_dir).select("unixReviewTime", review_year("unixReviewTime").alias("year"))


def run_review_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw_reviews(spark, data_dir).select("unixReviewTime", review_month("unixReviewTime").alias("month"))


def run_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per label of every non-null path of every raw product row (repeats kept)."""
    return category_labels(category_paths(load_raw_metadata(spark, data_dir)))


def run_distinct_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_categories(load_raw_metadata(spark, data_dir))


def run_monthly_category_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined review rows per (year, month, category), summed from the totals of each product and month."""
    totals = product_month_totals(dedup_review_records(load_raw_reviews(spark, data_dir)))
    joined = totals.join(product_categories(load_raw_metadata(spark, data_dir)), "asin")
    return joined.groupBy("year", "month", "category").agg(F.sum("reviews").alias("reviews"))


def run_monthly_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir).select("year", "month", "category", "total_sold_products")


def run_monthly_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir).select("year", "month", "category", "average_rating")


def run_rank_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked monthly metrics cut at rank 5, rank kept."""
    reviews = dedup_review_records(load_raw_reviews(spark, data_dir))
    ranked = monthly_category_rank(reviews, product_categories(load_raw_metadata(spark, data_dir)))
    return rank_threshold(ranked, 5)


def run_top_n_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranking(spark, data_dir)


def run_dated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dated_ratings(_ranking(spark, data_dir))


def run_ratings_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_chronological(_ranking(spark, data_dir))


def run_ratings_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking registered as the ``ratings`` view and read back by SQL."""
    register_ratings_view(_ranking(spark, data_dir))
    return spark.sql("SELECT year, month, category, total_sold_products, average_rating FROM ratings")


def run_parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated reviews twice to one path; the second write replaces the first."""
    path = f"{fresh_work_dir(spark, 'parquet_overwrite')}/reviews_dedup"
    reviews = landed_reviews(dedup_review_records(load_raw_reviews(spark, data_dir)))
    overwrite_parquet(reviews, path)
    overwrite_parquet(reviews, path)
    return read_table(spark, path)


def run_compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated reviews written as evenly sized files chosen by adaptive execution."""
    path = f"{fresh_work_dir(spark, 'compact_files')}/reviews_dedup"
    overwrite_parquet(compact_files(landed_reviews(dedup_review_records(load_raw_reviews(spark, data_dir)))), path)
    return read_table(spark, path)


def run_single_file_output(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{fresh_work_dir(spark, 'single_file_output')}/top_category_ratings"
    overwrite_parquet(single_file_output(_ranking(spark, data_dir)), path)
    return read_table(spark, path)


def run_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated report written as one CSV file and read back with the result schema."""
    path = f"{fresh_work_dir(spark, 'csv_export')}/ratings_csv"
    dated = dated_ratings(_ranking(spark, data_dir))
    csv_export(dated, path, order_by=["year", "month"])
    return spark.read.schema(CATEGORY_RATING_SCHEMA).options(header="true", escape='"').csv(path)
