"""What a refresh changed in the published ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.functions.json_lines import is_blank, parse_record
from revtrend.operators.bridge import product_categories
from revtrend.operators.dedup import dedup_rows
from revtrend.plans.feeds import METADATA_FEED, REVIEW_FEED
from revtrend.plans.top_categories import top_category_ratings
from revtrend.schemas import METADATA_SCHEMA, REVIEW_FIELDS
from revtrend.sources.tables import load_feed_lines

KEYS = ["year", "month", "category"]
ENTERED, LEFT, CHANGED = "entered", "left", "changed"
RATING_TOLERANCE = 1e-9
DEFAULT_REFRESH = "2014-08-01 00:00:00+00:00"


def same_rating(a: Column, b: Column) -> Column:
    """Equal up to rounding in the sums; null equals null."""
    near = F.abs(a - b) <= F.lit(RATING_TOLERANCE) * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def ranking_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that turn the ranking ``before`` into ``after``, matched by year, month and category, null included.

    ``change`` is ``entered``, ``left`` or ``changed``; the columns of the ranking a row is absent from are null.
    """

    def side(ranking: DataFrame, name: str) -> DataFrame:
        values = [F.col("total_sold_products").alias(f"products_{name}"), F.col("average_rating").alias(f"rating_{name}")]
        return ranking.select(*[F.col(k).alias(f"{k}_{name}") for k in KEYS], *values, F.lit(True).alias(f"in_{name}"))

    a, b = side(before, "before"), side(after, "after")
    match = F.lit(True)
    for k in KEYS:
        match = match & F.col(f"{k}_before").eqNullSafe(F.col(f"{k}_after"))
    same = F.col("products_before").eqNullSafe(F.col("products_after")) & same_rating(F.col("rating_before"), F.col("rating_after"))
    change = F.when(F.col("in_before").isNull(), F.lit(ENTERED)).when(F.col("in_after").isNull(), F.lit(LEFT)).when(~same, F.lit(CHANGED))
    return (
        a.join(b, match, "full")
        .withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(*[F.coalesce(f"{k}_before", f"{k}_after").alias(k) for k in KEYS], "change", "products_before", "products_after", "rating_before", "rating_after")
    )


def ranking_of_deliveries(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """The monthly top categories that a refresh publishes from these feed lines."""

    def landed(feed: str, schema) -> DataFrame:
        own = lines.where((F.col("feed") == F.lit(feed)) & ~is_blank("line"))
        return dedup_rows(own.select(parse_record("line", schema).alias("r")).select("r.*"))

    return top_category_ratings(landed(REVIEW_FEED, REVIEW_FIELDS), product_categories(landed(METADATA_FEED, METADATA_SCHEMA)), top_n)


def run_refresh_ranking_changes(spark: SparkSession, data_dir: str, refreshed_at: str = DEFAULT_REFRESH) -> DataFrame:
    """What the files that landed since ``refreshed_at`` changed in the ranking."""
    lines = load_feed_lines(spark, data_dir)
    earlier = lines.where(F.col("landed_at").cast("timestamp") < F.lit(refreshed_at).cast("timestamp"))
    return ranking_changes(ranking_of_deliveries(earlier), ranking_of_deliveries(lines))
