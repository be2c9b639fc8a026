"""Review-level tables: deduplicated reviews, monthly counts, reviewer and product profiles.

Queries that only count *distinct* products or reviewers skip the whole-row dedup: repeated
rows cannot change a distinct count, and the narrow ``distinct`` they use instead shuffles two
or three columns rather than every review field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtrend.functions.time import civil_date, epoch_to_timestamp, month_index
from revtrend.operators.dedup import dedup_rows
from revtrend.operators.membership import flag_membership
from revtrend.operators.monthly import mean_of, month_keys, product_month_totals, product_period_totals
from revtrend.operators.ranking import top_n_by_value
from revtrend.schemas import METADATA_SCHEMA, REVIEW_FIELDS
from revtrend.sources.tables import landed_metadata, landed_reviews, load_raw_metadata, load_raw_reviews

STAR_VALUES = [1.0, 2.0, 3.0, 4.0, 5.0]


def dedup_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Each distinct review row once, with its event time ``reviewTimestamp``."""
    return landed_reviews(dedup_rows(raw_reviews.select(*REVIEW_FIELDS.fieldNames())))


def dedup_metadata(raw_metadata: DataFrame) -> DataFrame:
    """Each distinct product row once, sales rank left out, nested values compared in order."""
    return dedup_rows(landed_metadata(raw_metadata).select(*METADATA_SCHEMA.fieldNames()))


def _dedup_records(raw_reviews: DataFrame) -> DataFrame:
    return dedup_rows(raw_reviews.select(*REVIEW_FIELDS.fieldNames()))


def _with_month(df: DataFrame) -> DataFrame:
    keys = month_keys()
    return df.select("*", *[c.alias(n) for n, c in keys.items()])


def monthly_review_counts(reviews: DataFrame) -> DataFrame:
    """Per (year, month): reviews, distinct products, distinct reviewers and mean rating."""
    return (
        _with_month(reviews)
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("asin").alias("products"),
            F.count_distinct("reviewerID").alias("reviewers"),
            F.avg("overall").alias("average_rating"),
        )
    )


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews (edited versions included), distinct products, mean rating, active period."""
    return (
        reviews.where(F.col("reviewerID").isNotNull())
        .groupBy("reviewerID")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("asin").alias("products"),
            F.avg("overall").alias("average_rating"),
            epoch_to_timestamp(F.min("unixReviewTime")).alias("first_review"),
            epoch_to_timestamp(F.max("unixReviewTime")).alias("last_review"),
        )
    )


def top_reviewers(raw_reviews: DataFrame, top_n: int = 20) -> DataFrame:
    """Reviewers with the most distinct products reviewed, ties kept, with their rank."""
    pairs = raw_reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()).select("reviewerID", "asin").distinct()
    per_reviewer = pairs.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("products"))
    return top_n_by_value(per_reviewer, [], "products", top_n)


def helpful_votes_by_product(reviews: DataFrame) -> DataFrame:
    """Per product: summed helpful and total votes and the helpful share (null with no votes)."""
    h = F.col("helpful")
    valid = reviews.where(
        F.col("asin").isNotNull() & (F.size(h) == 2) & h.getItem(0).isNotNull() & h.getItem(1).isNotNull()
    )
    return (
        valid.groupBy("asin")
        .agg(F.sum(h.getItem(0)).alias("helpful_votes"), F.sum(h.getItem(1)).alias("total_votes"))
        .withColumn("helpful_share", F.try_divide(F.col("helpful_votes").cast("double"), F.col("total_votes").cast("double")))
    )


def latest_review_versions(reviews: DataFrame) -> DataFrame:
    """For each (reviewer, product), the rows with the latest review time; a null time is oldest.

    The latest time per pair comes from a partially aggregated ``max``, then joins back. A
    skewed pair can be split by adaptive execution on the join, which a window cannot do.
    """
    keyed = reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull())
    latest = keyed.groupBy("reviewerID", "asin").agg(F.max("unixReviewTime").alias("latest_time"))
    kept = keyed.join(latest, ["reviewerID", "asin"]).where(F.col("unixReviewTime").eqNullSafe(F.col("latest_time")))
    return kept.select(*REVIEW_FIELDS.fieldNames())


def duplicate_review_groups(raw_reviews: DataFrame) -> DataFrame:
    """Review rows delivered more than once, with their number of copies."""
    cols = REVIEW_FIELDS.fieldNames()
    groups = raw_reviews.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return groups.select("reviewerID", "asin", "unixReviewTime", "overall", "copies")


def uniform_draw(seed: int, cols: list[str]) -> Column:
    """A value in [0, 1) fixed by the row's content and ``seed``.

    Distinct rows get independent draws, and the draw does not depend on partitioning or row
    order, so a rerun with the same seed keeps the same rows.
    """
    mask = (1 << 53) - 1
    return (F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(mask)).cast("double") / F.lit(float(1 << 53)))


def sample_reviews(reviews: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each deduplicated review independently with probability ``fraction``."""
    cols = REVIEW_FIELDS.fieldNames()
    return reviews.where(uniform_draw(seed, cols) < F.lit(fraction)).select(*cols)


def heavy_hitter_products(reviews: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all reviews with a product, with their share.

    Counting per product is a partially aggregated group-by; the total is a scalar subquery,
    so no row set passes through the driver.
    """
    keyed = reviews.where(F.col("asin").isNotNull())
    total = keyed.agg(F.count(F.lit(1)).cast("double").alias("n"))
    counts = keyed.groupBy("asin").agg(F.count(F.lit(1)).alias("c"))
    shares = counts.select("asin", (F.col("c") / total.scalar()).alias("share"))
    return shares.where(F.col("share") >= F.lit(min_share))


def display_date(epoch_seconds: str) -> Column:
    """The UTC day of an epoch time as the feed writes it: ``MM d, yyyy``."""
    return F.date_format(civil_date(epoch_seconds), "MM d, yyyy")


def review_quality_flags(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Reviews with a bad rating, a display date that disagrees with the time, an unknown product or empty text."""
    known = metadata.select("asin").where(F.col("asin").isNotNull())
    flagged = flag_membership(reviews, known, "asin", "known_product")
    r = F.col("overall")
    out = flagged.select(
        "reviewerID",
        "asin",
        "unixReviewTime",
        "overall",
        (r.isNull() | ~r.isin(*STAR_VALUES)).alias("bad_rating"),
        (~F.col("reviewTime").eqNullSafe(display_date("unixReviewTime"))).alias("time_text_mismatch"),
        (~F.col("known_product")).alias("unknown_product"),
        (F.col("reviewText").isNull() | F.col("reviewText").rlike(r"^\s*$")).alias("empty_text"),
    )
    return out.where(F.col("bad_rating") | F.col("time_text_mismatch") | F.col("unknown_product") | F.col("empty_text"))


def monthly_new_products(raw_reviews: DataFrame) -> DataFrame:
    """Per month: products reviewed for the first time and all products reviewed."""
    keys = month_keys()
    presence = (
        raw_reviews.where(F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull())
        .select("asin", *[c.alias(n) for n, c in keys.items()])
        .distinct()
        .withColumn("month_index", month_index("year", "month"))
    )
    first = F.min("month_index").over(Window.partitionBy("asin"))
    marked = presence.withColumn("is_new", F.col("month_index") == first)
    return marked.groupBy("year", "month").agg(
        F.count(F.when(F.col("is_new"), 1)).alias("new_products"),
        F.count(F.lit(1)).alias("active_products"),
    )


def product_rating_summary(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per reviewed product: reviews, rated reviews, mean rating, active period, product record present."""
    per_product = product_period_totals(
        reviews,
        {},
        [F.min("unixReviewTime").alias("first_time"), F.max("unixReviewTime").alias("last_time")],
    )
    known = metadata.select("asin").where(F.col("asin").isNotNull())
    flagged = flag_membership(per_product, known, "asin", "has_record")
    return flagged.select(
        "asin",
        "reviews",
        "rated",
        mean_of(F.col("rating_sum"), F.col("rated")).alias("average_rating"),
        epoch_to_timestamp("first_time").alias("first_review"),
        epoch_to_timestamp("last_time").alias("last_review"),
        "has_record",
    )


def approx_monthly_reviewers(raw_reviews: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimated distinct reviewers per month from a HyperLogLog++ sketch; repeats change nothing."""
    return (
        _with_month(raw_reviews.where(F.col("reviewerID").isNotNull()))
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("reviewerID", relative_error).cast("double").alias("approx_reviewers"))
    )


# -- Jobs over a directory of raw tables ------------------------------------------------------


def run_dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_reviews(load_raw_reviews(spark, data_dir))


def run_dedup_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_metadata(load_raw_metadata(spark, data_dir))


def run_monthly_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_review_counts(_dedup_records(load_raw_reviews(spark, data_dir)))


def run_reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_activity(_dedup_records(load_raw_reviews(spark, data_dir)))


def run_top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_reviewers(load_raw_reviews(spark, data_dir))


def run_helpful_votes_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return helpful_votes_by_product(_dedup_records(load_raw_reviews(spark, data_dir)))


def run_latest_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_review_versions(_dedup_records(load_raw_reviews(spark, data_dir)))


def run_duplicate_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_review_groups(load_raw_reviews(spark, data_dir))


def run_sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_reviews(_dedup_records(load_raw_reviews(spark, data_dir)))


def run_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_products(_dedup_records(load_raw_reviews(spark, data_dir)))


def run_review_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_quality_flags(_dedup_records(load_raw_reviews(spark, data_dir)), load_raw_metadata(spark, data_dir))


def run_monthly_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_new_products(load_raw_reviews(spark, data_dir))


def run_product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_rating_summary(_dedup_records(load_raw_reviews(spark, data_dir)), load_raw_metadata(spark, data_dir))


def run_product_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_month_totals(_dedup_records(load_raw_reviews(spark, data_dir)))


def run_approx_monthly_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_monthly_reviewers(load_raw_reviews(spark, data_dir))
