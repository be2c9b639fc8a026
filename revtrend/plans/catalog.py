"""Product-catalog tables: category paths, conflicts, label variants, links and sales ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtrend.functions.categories import category_labels, category_paths
from revtrend.operators.bridge import product_categories
from revtrend.operators.membership import flag_membership
from revtrend.operators.ranking import top_n_by_value
from revtrend.plans.reviews import dedup_metadata
from revtrend.plans.top_categories import dedup_review_records
from revtrend.schemas import RELATED_LISTS
from revtrend.sources.tables import load_raw_metadata, load_raw_reviews


def metadata_conflicts(products: DataFrame) -> DataFrame:
    """Products with two or more distinct records: versions, distinct prices, distinct category sets.

    ``products`` are deduplicated product rows. A null ``categories`` counts as one value.
    """
    return (
        products.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("price").alias("prices"),
            (F.count_distinct("categories") + F.max(F.col("categories").isNull().cast("int"))).cast("long").alias("category_sets"),
        )
        .where(F.col("versions") >= 2)
    )


def orphan_products(metadata: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct product ids with a record but no review at all (exact comparison)."""
    products = metadata.select("asin").where(F.col("asin").isNotNull()).distinct()
    reviewed = reviews.select("asin").where(F.col("asin").isNotNull()).distinct()
    return products.join(reviewed, "asin", "left_anti")


def related_product_edges(metadata: DataFrame) -> DataFrame:
    """Distinct (asin, related_asin, relation) links from the four related-product lists."""
    lists = F.array(
        *[F.struct(F.lit(name).alias("relation"), F.col("related").getField(name).alias("ids")) for name in RELATED_LISTS]
    )
    per_list = metadata.where(F.col("asin").isNotNull()).select("asin", F.explode(lists).alias("l"))
    edges = per_list.select("asin", F.explode("l.ids").alias("related_asin"), F.col("l.relation").alias("relation"))
    return edges.where(F.col("related_asin").isNotNull()).distinct()


def also_bought_edges(metadata: DataFrame) -> DataFrame:
    """Distinct directed (asin, related_asin) also-bought links, self links and nulls left out."""
    edges = metadata.where(F.col("asin").isNotNull()).select(
        "asin", F.explode(F.col("related").getField("also_bought")).alias("related_asin")
    )
    return edges.where(F.col("related_asin").isNotNull() & (F.col("related_asin") != F.col("asin"))).distinct()


def also_bought_popularity(metadata: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per listed product: how many distinct products list it as also bought, and whether it has reviews."""
    listed = also_bought_edges(metadata).groupBy("related_asin").agg(F.count(F.lit(1)).alias("listed_by"))
    reviewed = reviews.select(F.col("asin").alias("related_asin"))
    return flag_membership(listed, reviewed, "related_asin", "reviewed")


def sales_rank_leaders(metadata: DataFrame, top_n: int = 10) -> DataFrame:
    """Per sales-rank category, the best-ranked products; ties share a position."""
    entries = metadata.where(F.col("asin").isNotNull()).select("asin", F.explode("salesRank").alias("e"))
    entries = entries.select("asin", F.col("e.category").alias("rank_category"), F.col("e.rank").alias("sales_rank"))
    best = (
        entries.where(F.col("rank_category").isNotNull() & F.col("sales_rank").isNotNull())
        .groupBy("rank_category", "asin")
        .agg(F.min("sales_rank").alias("sales_rank"))
    )
    return top_n_by_value(best, ["rank_category"], "sales_rank", top_n, descending=False, name="position")


def folded_label(label: str) -> F.Column:
    """A label with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(F.col(label), r"^\s+|\s+$", ""))


def category_label_variants(metadata: DataFrame) -> DataFrame:
    """Stored labels whose folded form is shared with another stored label, with product counts."""
    labels = category_labels(category_paths(metadata.select("asin", "categories"))).where(F.col("category").isNotNull())
    per_label = labels.groupBy(F.col("category").alias("label")).agg(F.count_distinct("asin").alias("products"))
    folded = per_label.withColumn("folded", folded_label("label"))
    shared = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return folded.withColumn("variants", shared).where(F.col("variants") >= 2).select("label", "folded", "products")


def category_cooccurrence(bridge: DataFrame) -> DataFrame:
    """Products carrying each pair of different labels, the pair in binary string order.

    The self-join on the product emits each product's own label pairs, the pairs being the
    output; labels per product are bounded by the size of one product record.
    """
    pairs = bridge.where(F.col("asin").isNotNull() & F.col("category").isNotNull())
    a = pairs.select("asin", F.col("category").alias("category_a"))
    b = pairs.select("asin", F.col("category").alias("category_b"))
    joined = a.join(b, "asin").where(F.col("category_a") < F.col("category_b"))
    return joined.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("products"))


UNMATCHED_REASONS = ("null_asin", "unknown_product", "no_categories")


def unmatched_reviews(reviews: DataFrame, metadata: DataFrame, bridge: DataFrame) -> DataFrame:
    """Deduplicated reviews that drop out of category ranking, counted by reason; three rows always."""
    known = flag_membership(reviews.select("asin"), metadata.select("asin"), "asin", "known")
    flagged = flag_membership(known, bridge.select("asin"), "asin", "categorised")
    reason = (
        F.when(F.col("asin").isNull(), F.lit("null_asin"))
        .when(~F.col("known"), F.lit("unknown_product"))
        .when(~F.col("categorised"), F.lit("no_categories"))
    )
    tagged = flagged.select("asin", reason.alias("reason"))
    aggs = []
    for name in UNMATCHED_REASONS:
        hit = F.col("reason") == F.lit(name)
        aggs.append(F.count(F.when(hit, 1)).alias(f"{name}_reviews"))
        aggs.append(F.count_distinct(F.when(hit, F.col("asin"))).alias(f"{name}_products"))
    one_row = tagged.agg(*aggs)
    stack = ", ".join(f"'{n}', {n}_reviews, {n}_products" for n in UNMATCHED_REASONS)
    return one_row.selectExpr(f"stack({len(UNMATCHED_REASONS)}, {stack}) AS (reason, reviews, products)")


# -- Jobs over a directory of raw tables ------------------------------------------------------


def run_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_paths(dedup_metadata(load_raw_metadata(spark, data_dir)))


def run_metadata_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metadata_conflicts(dedup_metadata(load_raw_metadata(spark, data_dir)))


def run_orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_products(load_raw_metadata(spark, data_dir), load_raw_reviews(spark, data_dir))


def run_related_product_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_product_edges(load_raw_metadata(spark, data_dir))


def run_also_bought_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return also_bought_popularity(load_raw_metadata(spark, data_dir), load_raw_reviews(spark, data_dir))


def run_sales_rank_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_rank_leaders(load_raw_metadata(spark, data_dir))


def run_category_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_label_variants(load_raw_metadata(spark, data_dir))


def run_category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_cooccurrence(product_categories(load_raw_metadata(spark, data_dir)))


def run_unmatched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    metadata = load_raw_metadata(spark, data_dir)
    reviews = dedup_review_records(load_raw_reviews(spark, data_dir))
    return unmatched_reviews(reviews, metadata, product_categories(metadata))
