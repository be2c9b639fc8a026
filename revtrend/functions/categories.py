"""Generators over the nested category lists of a product record.

``categories`` is a list of paths, each path a list of labels from broad to narrow. Two
explodes are used rather than ``flatten``: flattening a list that holds a null path yields
null for the whole product, while exploding skips just that path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_paths(metadata: DataFrame) -> DataFrame:
    """One row per non-null inner list: ``asin``, its 0-based ``position`` and the ``path``."""
    return (
        metadata.select("asin", F.posexplode("categories").alias("position", "path"))
        .where(F.col("path").isNotNull())
        .select("asin", F.col("position").cast("int").alias("position"), "path")
    )


def category_labels(paths: DataFrame) -> DataFrame:
    """One row per label of each path, null labels included, as ``asin, category``."""
    return paths.select("asin", F.explode("path").alias("category"))
