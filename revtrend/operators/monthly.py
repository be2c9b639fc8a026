"""Per-product period totals and the grouped metrics built on them.

Reviews are reduced to one row per (product, period) *before* they meet the category bridge.
Because the bridge holds each (product, label) pair once, the distinct-product count of a
group becomes ``count(*)`` and the per-review mean becomes the ratio of summed sums and counts.
This removes the distinct aggregate, shrinks the join input from one row per review to one row
per product and period, and takes the skew out of a product that holds a large share of all
reviews: it reaches the join as one row per period.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtrend.functions.time import review_month, review_year


def month_keys(zone: str = "UTC") -> dict[str, Column]:
    """Calendar year and month of ``unixReviewTime`` in ``zone``."""
    return {"year": review_year("unixReviewTime", zone), "month": review_month("unixReviewTime", zone)}


def year_keys(zone: str = "UTC") -> dict[str, Column]:
    """Calendar year of ``unixReviewTime`` in ``zone``."""
    return {"year": review_year("unixReviewTime", zone)}


def product_period_totals(reviews: DataFrame, period: Mapping[str, Column], extra: list[Column] | None = None) -> DataFrame:
    """One row per (asin, period) with ``reviews``, ``rated`` and ``rating_sum``.

    Reviews with a null asin can never join a product and are left out.
    """
    keyed = reviews.where(F.col("asin").isNotNull()).select(
        "asin", *[c.alias(n) for n, c in period.items()], "overall", "unixReviewTime"
    )
    aggs = [
        F.count(F.lit(1)).alias("reviews"),
        F.count("overall").alias("rated"),
        F.sum("overall").alias("rating_sum"),
    ] + (extra or [])
    return keyed.groupBy("asin", *period.keys()).agg(*aggs)


def product_month_totals(reviews: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per-product monthly rating totals: ``asin, year, month, reviews, rated, rating_sum``."""
    return product_period_totals(reviews, month_keys(zone))


def mean_of(rating_sum: Column, rated: Column) -> Column:
    """Ratio of summed ratings to rated reviews; null when nothing was rated."""
    return F.try_divide(rating_sum, rated.cast("double"))


def grouped_product_metrics(
    totals: DataFrame,
    pairs: DataFrame,
    label: str,
    period_cols: list[str],
    count_name: str = "total_sold_products",
) -> DataFrame:
    """Distinct products and per-review mean rating per (period, label).

    ``pairs`` must be unique on (asin, label): each product then meets each label once, so
    counting joined rows counts distinct products.
    """
    joined = totals.join(pairs, "asin")
    return joined.groupBy(*period_cols, label).agg(
        F.count(F.lit(1)).alias(count_name),
        mean_of(F.sum("rating_sum"), F.sum("rated")).alias("average_rating"),
    )
