"""Every total and subtotal of the reviews by year, category and brand."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.functions.time import review_year
from revtrend.operators.bridge import product_categories
from revtrend.operators.joins import spread_join
from revtrend.operators.monthly import mean_of
from revtrend.plans.top_categories import brand_pairs, dedup_review_records
from revtrend.session import ensure_checkpoint_dir
from revtrend.sources.tables import load_raw_metadata, load_raw_reviews

DIMENSIONS = {"year": "int", "category": "string", "brand": "string"}
LEVELS = [chosen for n in range(len(DIMENSIONS) + 1) for chosen in combinations(DIMENSIONS, n)]
GROUP = ["level", *DIMENSIONS]


def ratings_cube(spark: SparkSession, reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """``level, year, category, brand, products, reviewers, reviews, average_rating``, a row per level and combination.

    ``level`` names the columns a row is broken down by, joined by ``+``, or is ``total``; the others are null.
    A review counts once in each category and each brand of its product, and not at all where its product
    has none. ``reviews`` must be free of repeats.

    Ratings are summed per product and year before they meet categories and brands, and only distinct
    product-reviewer pairs meet them to count reviewers.
    """
    ensure_checkpoint_dir(spark)
    keyed = reviews.select("asin", "reviewerID", review_year("unixReviewTime").alias("year"), "overall")
    sums = [F.sum(c).alias(c) for c in ("reviews", "rated", "rating_sum")]
    known = keyed.groupBy("asin", "reviewerID", "year").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("overall").alias("rated"), F.sum("overall").alias("rating_sum")
    ).checkpoint()
    labels = {"category": product_categories(metadata).checkpoint(), "brand": brand_pairs(metadata).checkpoint()}

    totals, readers = [], []
    for chosen in LEVELS:
        year = [c for c in chosen if c == "year"]
        products = known.groupBy("asin", *year).agg(*sums)
        people = known.where(F.col("reviewerID").isNotNull()).select("asin", "reviewerID", *year).distinct()
        for name in chosen:
            if name in labels:
                products, people = products.join(labels[name], "asin"), spread_join(people, labels[name], "asin")
        group = [F.lit("+".join(chosen) or "total").alias("level")]
        group += [(F.col(c) if c in chosen else F.lit(None)).cast(kind).alias(c) for c, kind in DIMENSIONS.items()]
        totals.append(products.select(*group, F.col("asin").isNotNull().cast("long").alias("products"), "reviews", "rated", "rating_sum"))
        # Counted level by level, as a task that met the people of all levels would hold them all in memory.
        readers.append(people.select(*group, "reviewerID").distinct().groupBy(*GROUP).agg(F.count(F.lit(1)).alias("reviewers")))

    counted = reduce(DataFrame.unionByName, readers)
    summed = reduce(DataFrame.unionByName, totals).groupBy(*GROUP).agg(F.sum("products").alias("products"), *sums)
    both = summed.withColumn("reviewers", F.lit(0).cast("long")).unionByName(counted, allowMissingColumns=True)
    return both.groupBy(*GROUP).agg(
        F.sum("products").alias("products"),
        F.sum("reviewers").alias("reviewers"),
        F.sum("reviews").alias("reviews"),
        mean_of(F.sum("rating_sum"), F.sum("rated")).alias("average_rating"),
    )


def run_ratings_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_cube(spark, dedup_review_records(load_raw_reviews(spark, data_dir)), load_raw_metadata(spark, data_dir))
