"""Monthly category ranking: the flagship question and its relatives.

In each calendar month, which categories had the most distinct products reviewed, and what was
their average rating? ``total_sold_products`` counts distinct products with at least one review
in the month (it is not a sales figure); ``average_rating`` is the mean over reviews, not over
products, of the non-null ratings. Ranks share ties and leave gaps, so a month can return more
than N rows. Reviews without a date form one null month, ranked like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtrend.functions.time import epoch_to_timestamp, month_index
from revtrend.operators.bridge import product_categories
from revtrend.operators.dedup import dedup_rows
from revtrend.operators.monthly import (
    grouped_product_metrics,
    mean_of,
    month_keys,
    product_month_totals,
    product_period_totals,
    year_keys,
)
from revtrend.operators.ranking import rank_within, top_n_by_value, top_n_with_ties
from revtrend.schemas import REVIEW_FIELDS
from revtrend.sources.tables import load_raw_metadata, load_raw_reviews


def by_count() -> list:
    """Order of the ranking: most distinct products first."""
    return [F.desc("total_sold_products")]


def dedup_review_records(raw_reviews: DataFrame) -> DataFrame:
    """The nine review fields with exact repeat rows removed."""
    return dedup_rows(raw_reviews.select(*REVIEW_FIELDS.fieldNames()))


def product_reviews(reviews: DataFrame) -> DataFrame:
    """Narrow deduplicated reviews to ``asin, reviewTimestamp, rating``, one row per review."""
    return reviews.select(
        "asin",
        epoch_to_timestamp("unixReviewTime").alias("reviewTimestamp"),
        F.col("overall").alias("rating"),
    )


def monthly_category_metrics(reviews: DataFrame, bridge: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every (year, month, category) with a joined review, with product count and mean rating."""
    totals = product_month_totals(reviews, zone)
    return grouped_product_metrics(totals, bridge, "category", ["year", "month"])


def monthly_category_rank(reviews: DataFrame, bridge: DataFrame, zone: str = "UTC") -> DataFrame:
    """The monthly metrics with ``rank`` by product count inside each month."""
    return rank_within(monthly_category_metrics(reviews, bridge, zone), ["year", "month"], by_count())


def top_category_ratings(reviews: DataFrame, bridge: DataFrame, top_n: int = 5, zone: str = "UTC") -> DataFrame:
    """Each month's top ``top_n`` categories by distinct products reviewed, ties kept.

    ``bridge`` must be unique on (asin, category), as ``product_categories`` makes it.
    """
    metrics = monthly_category_metrics(reviews, bridge, zone)
    return top_n_with_ties(metrics, ["year", "month"], by_count(), top_n)


def top_categories_yearly(reviews: DataFrame, bridge: DataFrame, top_n: int = 5) -> DataFrame:
    """Each year's top categories by distinct products reviewed, ties kept."""
    totals = product_period_totals(reviews, year_keys())
    metrics = grouped_product_metrics(totals, bridge, "category", ["year"])
    return top_n_with_ties(metrics, ["year"], by_count(), top_n)


def brand_pairs(metadata: DataFrame) -> DataFrame:
    """Distinct (asin, brand) pairs with both present; brands compare exactly."""
    return metadata.select("asin", "brand").where(F.col("asin").isNotNull() & F.col("brand").isNotNull()).distinct()


def brand_monthly_ratings(reviews: DataFrame, metadata: DataFrame, top_n: int = 5) -> DataFrame:
    """Each month's top brands by distinct products reviewed, ties kept."""
    totals = product_month_totals(reviews)
    metrics = grouped_product_metrics(totals, brand_pairs(metadata), "brand", ["year", "month"], "products")
    return top_n_with_ties(metrics, ["year", "month"], [F.desc("products")], top_n)


def reviews_with_categories(reviews: DataFrame, bridge: DataFrame) -> DataFrame:
    """Each review repeated once per category of its product.

    A heavily reviewed product makes one join key hot here; adaptive execution splits that
    skewed partition and replicates the matching bridge rows.
    """
    return product_reviews(reviews).join(bridge, "asin")


def category_month_counts(reviews: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per dated (year, month, category): products, joined reviews, rated reviews, rating sum."""
    totals = product_month_totals(reviews).where(F.col("year").isNotNull())
    return (
        totals.join(bridge, "asin")
        .groupBy("year", "month", "category")
        .agg(
            F.count(F.lit(1)).alias("total_sold_products"),
            F.sum("reviews").alias("reviews"),
            F.sum("rated").alias("rated"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        .withColumn("month_index", month_index("year", "month"))
    )


def rolling_category_ratings(reviews: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per dated (year, month, category): joined reviews and mean rating over that month and the two before.

    The window is a calendar range on a month index, so months without rows still count as
    part of the span. Partitions are categories; each holds one row per month with data.
    """
    counts = category_month_counts(reviews, bridge)
    w = Window.partitionBy("category").orderBy("month_index").rangeBetween(-2, 0)
    return counts.select(
        "year",
        "month",
        "category",
        F.sum("reviews").over(w).alias("reviews_3m"),
        mean_of(F.sum("rating_sum").over(w), F.sum("rated").over(w)).alias("average_rating_3m"),
    )


def category_month_trend(reviews: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per dated (year, month, category): product count, the previous calendar month's, and the change."""
    counts = category_month_counts(reviews, bridge)
    w = Window.partitionBy("category").orderBy("month_index")
    prev_index = F.lag("month_index").over(w)
    prev_count = F.lag("total_sold_products").over(w)
    previous = F.when(prev_index == F.col("month_index") - 1, prev_count).otherwise(F.lit(0)).cast("long")
    return counts.select("year", "month", "category", "total_sold_products", previous.alias("previous_products")).withColumn(
        "change", F.col("total_sold_products") - F.col("previous_products")
    )


def category_totals(reviews: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per category over the whole history: products, reviews, mean rating, first and last review."""
    per_product = product_period_totals(
        reviews,
        {},
        [F.min("unixReviewTime").alias("first_time"), F.max("unixReviewTime").alias("last_time")],
    )
    return (
        per_product.join(bridge, "asin")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("reviews").alias("reviews"),
            mean_of(F.sum("rating_sum"), F.sum("rated")).alias("average_rating"),
            epoch_to_timestamp(F.min("first_time")).alias("first_review"),
            epoch_to_timestamp(F.max("last_time")).alias("last_review"),
        )
    )


STAR_VALUES = [1.0, 2.0, 3.0, 4.0, 5.0]


def rating_distribution_by_category(reviews: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per category: joined reviews by star rating, other ratings and missing ratings."""
    r = F.col("overall")
    buckets = [F.count(F.when(r == F.lit(v), 1)).alias(f"stars_{int(v)}") for v in STAR_VALUES]
    buckets.append(F.count(F.when(r.isNotNull() & ~r.isin(*STAR_VALUES), 1)).alias("other_rating"))
    buckets.append(F.count(F.when(r.isNull(), 1)).alias("no_rating"))
    per_product = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(*buckets)
    names = [f"stars_{int(v)}" for v in STAR_VALUES] + ["other_rating", "no_rating"]
    return per_product.join(bridge, "asin").groupBy("category").agg(*[F.sum(n).alias(n) for n in names])


def top_products_per_category(reviews: DataFrame, bridge: DataFrame, top_n: int = 10) -> DataFrame:
    """Per category, the products with the most reviews, ties kept, with mean rating and rank."""
    per_product = product_period_totals(reviews, {})
    scored = per_product.join(bridge, "asin").select(
        "category", "asin", "reviews", mean_of(F.col("rating_sum"), F.col("rated")).alias("average_rating")
    )
    return top_n_by_value(scored, ["category"], "reviews", top_n)


def exact_category_quantiles(reviews: DataFrame, bridge: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Per category: rated reviews and the ratings at positions ceil(q * n) of the sorted list.

    Ratings take few distinct values, so the reviews are reduced to counts per (product,
    rating) and then per (category, rating); a running count over each category's distinct
    values finds the quantile positions exactly, with no sort of individual reviews.
    """
    rated = reviews.where(F.col("asin").isNotNull() & F.col("overall").isNotNull())
    per_value = rated.groupBy("asin", "overall").agg(F.count(F.lit(1)).alias("n"))
    by_category = per_value.join(bridge, "asin").groupBy("category", "overall").agg(F.sum("n").alias("n"))
    w_all = Window.partitionBy("category")
    w_run = w_all.orderBy("overall").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = by_category.select(
        "category",
        "overall",
        F.sum("n").over(w_run).alias("upto"),
        (F.sum("n").over(w_run) - F.col("n")).alias("before"),
        F.sum("n").over(w_all).alias("rated"),
    )
    picks = []
    for q in quantiles:
        pos = F.ceil(F.lit(q) * F.col("rated"))
        picks.append(F.min(F.when((F.col("before") < pos) & (pos <= F.col("upto")), F.col("overall"))).alias(f"q{int(q * 100)}"))
    return running.groupBy("category").agg(F.first("rated").alias("rated"), *picks)


def category_rating_quantiles(reviews: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per category: ``rated``, ``median`` and ``p90`` of the joined review ratings."""
    q = exact_category_quantiles(reviews, bridge, (0.5, 0.9))
    return q.select("category", F.col("rated").cast("long").alias("rated"), F.col("q50").alias("median"), F.col("q90").alias("p90"))


def monthly_product_presence(reviews: DataFrame) -> DataFrame:
    """Distinct (asin, year, month) of reviews with a product.

    A distinct product count does not change when whole rows repeat, so this needs no
    whole-row dedup: it shuffles three narrow columns instead of every review field.
    """
    keys = month_keys()
    return reviews.where(F.col("asin").isNotNull()).select("asin", *[c.alias(n) for n, c in keys.items()]).distinct()


def approx_monthly_product_counts(raw_reviews: DataFrame, bridge: DataFrame) -> DataFrame:
    """Distinct products per (year, month, category) from the raw reviews, skipping dedup.

    This is the cheap form of the flagship count: it avoids the whole-row dedup, which is the
    dominant cost of the exact query, and its count is exact rather than sketched.
    """
    presence = monthly_product_presence(raw_reviews)
    return (
        presence.join(bridge, "asin")
        .groupBy("year", "month", "category")
        .agg(F.count(F.lit(1)).cast("double").alias("approx_products"))
    )


def approx_top_categories(raw_reviews: DataFrame, bridge: DataFrame, top_n: int = 5) -> DataFrame:
    """Each month's top categories ranked on the dedup-free product counts, ties kept, with rank."""
    counts = approx_monthly_product_counts(raw_reviews, bridge)
    return top_n_with_ties(counts, ["year", "month"], [F.desc("approx_products")], top_n, keep_rank=True)


# -- Jobs over a directory of raw tables ------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    reviews = dedup_review_records(load_raw_reviews(spark, data_dir))
    bridge = product_categories(load_raw_metadata(spark, data_dir))
    return reviews, bridge


def run_top_category_ratings(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    reviews, bridge = _inputs(spark, data_dir)
    return top_category_ratings(reviews, bridge, top_n)


def run_top_category_ratings_by_zone(spark: SparkSession, data_dir: str, zone: str = "America/Los_Angeles") -> DataFrame:
    reviews, bridge = _inputs(spark, data_dir)
    return top_category_ratings(reviews, bridge, 5, zone)


def run_monthly_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_category_metrics(*_inputs(spark, data_dir))


def run_monthly_category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_category_rank(*_inputs(spark, data_dir))


def run_top_categories_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_categories_yearly(*_inputs(spark, data_dir))


def run_reviews_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews_with_categories(*_inputs(spark, data_dir))


def run_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_reviews(dedup_review_records(load_raw_reviews(spark, data_dir)))


def run_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_categories(load_raw_metadata(spark, data_dir))


def run_brand_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = dedup_review_records(load_raw_reviews(spark, data_dir))
    return brand_monthly_ratings(reviews, load_raw_metadata(spark, data_dir))


def run_rolling_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_category_ratings(*_inputs(spark, data_dir))


def run_category_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_month_trend(*_inputs(spark, data_dir))


def run_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_totals(*_inputs(spark, data_dir))


def run_rating_distribution_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_distribution_by_category(*_inputs(spark, data_dir))


def run_top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_per_category(*_inputs(spark, data_dir))


def run_category_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rating_quantiles(*_inputs(spark, data_dir))


def run_approx_monthly_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    bridge = product_categories(load_raw_metadata(spark, data_dir))
    return approx_monthly_product_counts(load_raw_reviews(spark, data_dir), bridge)


def run_approx_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    bridge = product_categories(load_raw_metadata(spark, data_dir))
    return approx_top_categories(load_raw_reviews(spark, data_dir), bridge)
