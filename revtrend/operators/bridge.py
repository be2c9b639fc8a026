"""The product-to-category bridge.

A category is a bare label: every label of every path counts, at every level, and equal labels
under different parents are one category. Labels are compared exactly as stored. Several
records of one product are unioned, and each (product, label) pair appears once, which is what
lets the ranking count products with ``count(*)`` after its join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from revtrend.functions.categories import category_labels, category_paths


def product_categories(metadata: DataFrame) -> DataFrame:
    """Distinct ``(asin, category)`` pairs; null labels give a null category."""
    return category_labels(category_paths(metadata.select("asin", "categories"))).distinct()
