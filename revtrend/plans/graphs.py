"""Product-link graphs from the related-product lists: clusters and link importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.operators.graph import component_sizes, connected_components, pagerank
from revtrend.plans.catalog import also_bought_edges, related_product_edges
from revtrend.schemas import RELATED_LISTS
from revtrend.sources.tables import load_raw_metadata


def related_nodes(metadata: DataFrame, lists: list[str]) -> DataFrame:
    """Every non-null product id and every non-null entry of the given related lists."""
    lists_of = [F.coalesce(F.col("related").getField(n), F.array().cast("array<string>")) for n in lists]
    ids = F.concat(F.array(F.col("asin")), *lists_of)
    return metadata.select(F.explode(ids).alias("node")).where(F.col("node").isNotNull()).distinct()


def related_product_components(spark: SparkSession, metadata: DataFrame) -> DataFrame:
    """Per product id: the smallest id of its connected cluster of related-product links, and the cluster size."""
    edges = related_product_edges(metadata).select(F.col("asin").alias("src"), F.col("related_asin").alias("dst"))
    nodes = related_nodes(metadata, RELATED_LISTS)
    comps = component_sizes(connected_components(spark, nodes, edges))
    return comps.select(F.col("node").alias("asin"), "component", "size")


def also_bought_rank(spark: SparkSession, metadata: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank score of every product in the also-bought graph."""
    keyed = metadata.where(F.col("asin").isNotNull())
    nodes = related_nodes(keyed, ["also_bought"])
    edges = also_bought_edges(metadata).select(F.col("asin").alias("src"), F.col("related_asin").alias("dst"))
    return pagerank(spark, nodes, edges, damping).select(F.col("node").alias("asin"), "score")


def run_related_product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_product_components(spark, load_raw_metadata(spark, data_dir))


def run_also_bought_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return also_bought_rank(spark, load_raw_metadata(spark, data_dir))
