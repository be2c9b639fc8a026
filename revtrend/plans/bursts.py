"""Sudden runs of reviews, which may have been bought or organised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtrend.functions.time import civil_date
from revtrend.operators.monthly import mean_of, product_period_totals
from revtrend.plans.top_categories import dedup_review_records
from revtrend.sources.tables import load_raw_reviews

WEEKS_BEFORE = 52


def product_review_bursts(reviews: DataFrame, min_reviews: int = 5, factor: float = 5.0) -> DataFrame:
    """Days that end a week with at least ``min_reviews`` reviews of a product and ``factor`` times its usual number.

    ``asin, day, week_reviews, usual_reviews, week_rating, usual_rating``: usual is the weekly mean of the 52
    weeks before that week, none for a new product. ``reviews`` must be free of repeats; those without
    product or time are left out. Reviews are counted per product and day before they are compared, so
    a window holds a product's days, not its reviews.
    """
    dated = reviews.where(F.col("unixReviewTime").isNotNull())
    daily = product_period_totals(dated, {"day": civil_date("unixReviewTime")})
    by_day = Window.partitionBy("asin").orderBy(F.unix_date("day"))
    week, before = by_day.rangeBetween(-6, 0), by_day.rangeBetween(-6 - 7 * WEEKS_BEFORE, -7)

    def rating(frame) -> Column:
        return mean_of(F.sum("rating_sum").over(frame), F.sum("rated").over(frame))

    compared = daily.select(
        "asin",
        "day",
        F.sum("reviews").over(week).alias("week_reviews"),
        (F.coalesce(F.sum("reviews").over(before), F.lit(0)) / WEEKS_BEFORE).alias("usual_reviews"),
        rating(week).alias("week_rating"),
        rating(before).alias("usual_rating"),
    )
    return compared.where((F.col("week_reviews") >= min_reviews) & (F.col("week_reviews") >= factor * F.col("usual_reviews")))


def run_product_review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_review_bursts(dedup_review_records(load_raw_reviews(spark, data_dir)))
