"""Reviews rolled up the category tree.

The ranking treats a category as a bare label. Here a category is a node of the tree, a path of
labels from broad to narrow, so equal labels under different parents stay apart and every node
includes all below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.functions.categories import category_paths
from revtrend.operators.monthly import mean_of, product_period_totals
from revtrend.plans.top_categories import dedup_review_records
from revtrend.sources.tables import load_raw_metadata, load_raw_reviews


def product_nodes(metadata: DataFrame) -> DataFrame:
    """Distinct ``(asin, path)``: every non-empty prefix of every category path of a product."""
    paths = category_paths(metadata.select("asin", "categories")).where(F.size("path") > 0)
    prefixes = F.transform(F.sequence(F.lit(1), F.size("path")), lambda n: F.slice("path", 1, n))
    return paths.select("asin", F.explode(prefixes).alias("path")).distinct()


def category_tree_ratings(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per tree node with a review: ``path, depth, products, reviews, average_rating``.

    ``reviews`` must be free of repeats. They are reduced to one row per product before they meet the
    tree, and a product meets each node once, so no node has fewer products than one below it.
    """
    joined = product_period_totals(reviews, {}).join(product_nodes(metadata), "asin")
    return joined.groupBy("path").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("reviews").alias("reviews"),
        mean_of(F.sum("rating_sum"), F.sum("rated")).alias("average_rating"),
    ).select("path", F.size("path").alias("depth"), "products", "reviews", "average_rating")


def run_category_tree_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_tree_ratings(dedup_review_records(load_raw_reviews(spark, data_dir)), load_raw_metadata(spark, data_dir))
