"""Incremental refresh: each run deduplicates and re-totals only what new deliveries touch.

The deduplicated review table is partitioned by the UTC year and month of the review time.
Copies of a review share its review time, so they always fall in one month: a new delivery
only has to be compared with the months it touches. Newly landed review files are read as a
file stream over the landed table (with its own checkpoint), so every run takes exactly the
files that arrived since the last one. For each micro-batch:

1. the new rows are deduplicated among themselves;
2. rows already stored in the touched months are removed (``EXCEPT DISTINCT``, null equals
   null), and the rest are appended to those month partitions; a replayed batch finds its rows
   already stored and adds nothing;
3. the per-product totals of the touched months are recomputed from the stored rows and
   replace those months' partitions of the totals table; files of other months stay as they are.

The ranking is then recomputed from the compact totals (one row per product and month) and
the product bridge, and swapped in as the published result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.operators.bridge import product_categories
from revtrend.operators.monthly import grouped_product_metrics, month_keys
from revtrend.operators.ranking import top_n_with_ties
from revtrend.schemas import METADATA_SCHEMA, REVIEW_SCHEMA, with_corrupt_column
from revtrend.sources import fs
from revtrend.sources.swap import replace_table
from revtrend.sources.tables import overwrite_partitions, read_or_empty, read_table, single_file_output
from revtrend.streaming.ingest import micro_batch_ingest
from revtrend.streaming.tables import has_partition

MONTH_COLUMNS = ["year", "month"]

# The landed review table as ingest writes it: the review, its event time and the bad-line text.
LANDED_REVIEW_SCHEMA = with_corrupt_column(REVIEW_SCHEMA)

TOTALS_SCHEMA = "asin string, year int, month int, reviews bigint, rated bigint, rating_sum double"


def _dated(table: DataFrame) -> DataFrame:
    """``table`` with integer ``year`` and ``month``, also where every stored month is null."""
    return table.withColumns({c: F.col(c).cast("int") for c in MONTH_COLUMNS})


def merge_batch(spark: SparkSession, batch: DataFrame, dedup_path: str, totals_path: str) -> None:
    """Merge one delivery of landed review rows into the month-partitioned dedup table and totals."""
    keys = month_keys()
    new = batch.select("*", *[c.alias(n) for n, c in keys.items()]).distinct().persist()
    try:
        # The touched months are calendar months, so this list is bounded by the time span.
        months = new.select(*MONTH_COLUMNS).distinct().collect()
        if not months:
            return
        touched = has_partition(MONTH_COLUMNS, months)
        if fs.exists(spark, dedup_path):
            stored = _dated(read_table(spark, dedup_path)).where(touched).select(*new.columns)
            additions = new.subtract(stored)
        else:
            additions = new
        # A month's rows are written together: a file per task and month would make thousands of tiny files.
        by_month = additions.hint("rebalance", *[F.col(c) for c in MONTH_COLUMNS])
        by_month.write.mode("append").partitionBy(*MONTH_COLUMNS).parquet(dedup_path)
        rows = _dated(read_table(spark, dedup_path)).where(touched & F.col("asin").isNotNull())
        totals = rows.groupBy("asin", *MONTH_COLUMNS).agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("overall").alias("rated"),
            F.sum("overall").alias("rating_sum"),
        )
        overwrite_partitions(totals, totals_path, MONTH_COLUMNS)
    finally:
        new.unpersist()


def merge_landed_reviews(spark: SparkSession, landed_path: str, dedup_path: str, totals_path: str, checkpoint_dir: str) -> None:
    """Take the review files landed since the last run into the dedup table and the totals."""
    if not fs.exists(spark, landed_path):
        return
    stream = spark.readStream.schema(LANDED_REVIEW_SCHEMA).parquet(landed_path)
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: merge_batch(spark, batch, dedup_path, totals_path))
        .option("checkpointLocation", checkpoint_dir)
        .queryName("merge_landed_reviews")
        .trigger(availableNow=True)
        .start()
    )
    micro_batch_ingest(query)


def rank_from_totals(totals: DataFrame, metadata: DataFrame, top_n: int = 5) -> DataFrame:
    """The monthly top categories from per-product monthly totals and the product records."""
    metrics = grouped_product_metrics(totals, product_categories(metadata), "category", MONTH_COLUMNS)
    return top_n_with_ties(metrics, MONTH_COLUMNS, [F.desc("total_sold_products")], top_n)


def publish_from_totals(
    spark: SparkSession, totals_path: str, metadata_path: str, result_path: str, top_n: int = 5, before_swap: Callable[[], None] | None = None
) -> DataFrame:
    """Rank from the stored totals and deduplicated product table, and swap in the result as one file,
    unless ``before_swap``, called when it is complete, raises."""
    totals = _dated(read_or_empty(spark, totals_path, TOTALS_SCHEMA))
    result = rank_from_totals(totals, read_or_empty(spark, metadata_path, METADATA_SCHEMA), top_n)
    replace_table(spark, single_file_output(result), result_path, before_swap)
    return read_table(spark, result_path)
