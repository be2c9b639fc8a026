"""Delivered reviews with the product record that was current when they landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtrend.functions.json_lines import UNPARSEABLE, is_blank, parse_record, status_of
from revtrend.operators.joins import spread_join
from revtrend.plans.feeds import REVIEW_FEED
from revtrend.plans.history import delivered_products
from revtrend.schemas import REVIEW_FIELDS
from revtrend.sources.tables import load_feed_lines

PRODUCT_VALUES = ["title", "brand", "price"]


def delivered_reviews(lines: DataFrame) -> DataFrame:
    """Review lines that parse: ``line_id, landed_at, asin, overall``."""
    own = lines.where((F.col("feed") == F.lit(REVIEW_FEED)) & ~is_blank("line")).withColumn("r", parse_record("line", REVIEW_FIELDS))
    readable = ~F.coalesce(status_of("line", F.col("r"), REVIEW_FIELDS), F.lit("")).eqNullSafe(F.lit(UNPARSEABLE))
    return own.where(readable).select("line_id", F.col("landed_at").cast("timestamp").alias("landed_at"), "r.asin", "r.overall")


def reviews_with_product_at_landing(lines: DataFrame) -> DataFrame:
    """``line_id, landed_at, asin, overall, record_landed_at, title, brand, price``, a row per review line.

    The record is the product's last one that landed no later than the review: of several with one landing
    time, that of the greatest file name, then line number. Without such a record its columns are null.

    Records are looked up for each product and landing time, not for each review, so a product with very
    many reviews puts only as many rows into one window as it has landing times.
    """
    reviews = delivered_reviews(lines)
    last = F.max(F.struct("file_name", "line_no", "record"))["record"]
    records = delivered_products(lines).where(F.col("landed_at").isNotNull()).groupBy("asin", "landed_at").agg(last.alias("record"))
    values = F.struct(F.col("landed_at").alias("record_landed_at"), *[F.col(f"record.{n}").alias(n) for n in PRODUCT_VALUES])
    moments = reviews.where(F.col("asin").isNotNull() & F.col("landed_at").isNotNull()).select("asin", "landed_at").distinct()
    both = records.select("asin", "landed_at", values.alias("current")).unionByName(moments, allowMissingColumns=True)
    so_far = Window.partitionBy("asin").orderBy("landed_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # A record and the reviews of one landing time are peers in the frame: all see the record.
    known = both.select("asin", "landed_at", F.last("current", ignorenulls=True).over(so_far).alias("current")).distinct()
    return spread_join(reviews, known, ["asin", "landed_at"], "left").select("line_id", "landed_at", "asin", "overall", "current.*")


def run_reviews_with_product_at_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews_with_product_at_landing(load_feed_lines(spark, data_dir))
