"""What reviewers do over time and together: cohorts that come back, products the same people review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtrend.operators.joins import spread_join
from revtrend.operators.monthly import month_keys
from revtrend.session import ensure_checkpoint_dir
from revtrend.sources.tables import load_raw_reviews


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """How many reviewers of each month's newcomers review again, by months after their first.

    One row per cohort and later month in which any of them wrote: ``cohort_year, cohort_month,
    months_later, cohort_reviewers, active_reviewers, retention``. Reviews without reviewer or time
    are left out; repeated rows change nothing.
    """
    keys = month_keys()
    month = keys["year"] * 12 + keys["month"] - 1
    known = reviews.where(F.col("reviewerID").isNotNull() & F.col("unixReviewTime").isNotNull())
    # Per reviewer only the distinct calendar months are gathered, a few hundred at most.
    active = known.select("reviewerID", month.alias("month")).groupBy("reviewerID").agg(F.collect_set("month").alias("months"))
    first = F.array_min("months")
    later = active.select(first.alias("cohort"), F.explode(F.transform("months", lambda m: m - F.array_min("months"))).alias("months_later"))
    counts = later.groupBy("cohort", "months_later").agg(F.count(F.lit(1)).alias("active_reviewers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_reviewers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_reviewers", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.pmod("cohort", F.lit(12)) + 1).cast("int").alias("cohort_month"),
        F.col("months_later").cast("int").alias("months_later"),
        "cohort_reviewers",
        "active_reviewers",
        (F.col("active_reviewers") / F.col("cohort_reviewers")).alias("retention"),
    )


def _pairs(members: DataFrame, group: str) -> DataFrame:
    """All pairs ``asin_a < asin_b`` within each group, the second product joined to the first's rows."""
    a = members.select(group, F.col("asin").alias("asin_a"))
    b = members.select(group, F.col("asin").alias("asin_b"))
    return spread_join(a, b, group).where(F.col("asin_a") < F.col("asin_b")).select(group, "asin_a", "asin_b")


def co_reviewed_products(spark: SparkSession, reviews: DataFrame, very_active: int = 500) -> DataFrame:
    """Pairs of products that at least two reviewers have both reviewed: ``asin_a, asin_b, shared, similarity``.

    ``similarity`` is ``shared`` divided by the reviewers of either product.

    A reviewer of ``n`` products holds ``n * n / 2`` pairs, most of which nobody else shares. So only
    reviewers of up to ``very_active`` products list their pairs. For the others, two by two, the
    products that both reviewed are listed, and all their pairs belong in the result; then every pair
    found so far is looked up among the very active reviewers. All count in full this way.
    """
    ensure_checkpoint_dir(spark)
    known = reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()).select("reviewerID", "asin").distinct().checkpoint()
    readers = known.groupBy("asin").agg(F.count(F.lit(1)).alias("reviewers")).where(F.col("reviewers") > 1).checkpoint()
    # A product with one reviewer is in no pair.
    shared = known.join(readers.select("asin"), "asin")
    products = shared.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("products")).where(F.col("products") > 1)
    members = spread_join(shared, products, "reviewerID").checkpoint()

    usual = _pairs(members.where(F.col("products") <= very_active), "reviewerID")
    counted = usual.groupBy("asin_a", "asin_b").agg(F.count(F.lit(1)).alias("usual")).checkpoint()
    active = members.where(F.col("products") > very_active).select("reviewerID", "asin")
    one, other = active.withColumnRenamed("reviewerID", "one"), active.withColumnRenamed("reviewerID", "other")
    common = spread_join(one, other, "asin").where(F.col("one") < F.col("other")).select(F.struct("one", "other").alias("two"), "asin")
    both_active = _pairs(common, "two").select("asin_a", "asin_b").distinct()
    candidates = counted.select("asin_a", "asin_b").unionByName(both_active).distinct()
    holders = spread_join(candidates, active.withColumnRenamed("asin", "asin_a"), "asin_a")
    in_both = spread_join(holders, active.withColumnRenamed("asin", "asin_b"), ["asin_b", "reviewerID"])
    found = in_both.groupBy("asin_a", "asin_b").agg(F.count(F.lit(1)).alias("active"))

    total = F.coalesce("usual", F.lit(0)) + F.coalesce("active", F.lit(0))
    pairs = counted.join(found, ["asin_a", "asin_b"], "full").select("asin_a", "asin_b", total.alias("shared")).where(F.col("shared") > 1)
    sized = pairs.join(readers.toDF("asin_a", "n_a"), "asin_a").join(readers.toDF("asin_b", "n_b"), "asin_b")
    similarity = F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))
    return sized.select("asin_a", "asin_b", "shared", similarity.alias("similarity"))


# -- Jobs over a directory of raw tables ------------------------------------------------------


def run_reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_retention(load_raw_reviews(spark, data_dir))


def run_co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_reviewed_products(spark, load_raw_reviews(spark, data_dir))
