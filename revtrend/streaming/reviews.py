"""Streaming review jobs: dedup over the whole history, monthly counts, product-month totals
and the monthly top categories kept up to date.

No job sets a lateness cut-off: a review that arrives years after its review time still lands
in its own month. State is kept in the checkpoint, so a restart continues from the last
committed micro-batch. Keyed state (distinct rows, product months, calendar months) grows with
the distinct keys, not with the stream. Distinct rows are remembered by a digest of 32 bytes each,
however long their texts, in RocksDB unless the session names another state store.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revtrend.operators.monthly import grouped_product_metrics, month_keys
from revtrend.operators.ranking import top_n_with_ties
from revtrend.schemas import CATEGORY_RATING_SCHEMA, REVIEW_FIELDS
from revtrend.sources.tables import read_table, with_review_timestamp
from revtrend.streaming.ingest import micro_batch_ingest
from revtrend.streaming.tables import has_partition, read_or_empty, upsert_partitions, upsert_table

MONTH = ["year", "month"]
PRODUCT_MONTH_KEYS = ["asin", *MONTH]
PRODUCT_MONTH_SCHEMA = "asin string, year int, month int, reviews bigint, rated bigint, rating_sum double"


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
HDFS_BACKED = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"  # Spark's default
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, unless the session sets a state store."""
    if spark.conf.get(STATE_STORE, "") != HDFS_BACKED:
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def start_stream(writer, checkpoint_dir: str, name: str, bounded: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint_dir).queryName(name)
    if bounded:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with large_state(SparkSession.active()):
        query = writer.start()
    return micro_batch_ingest(query, bounded)


def row_digest(columns: list[str]) -> Column:
    """32 bytes that tell rows apart as whole-row dedup does: null equals null, lists in order, -0.0 is 0.0."""
    values = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(values, 256))


def distinct_review_stream(reviews: DataFrame) -> DataFrame:
    """Each distinct review row once, however far apart its copies arrive.

    State holds the digests of all rows seen, not the rows.
    """
    fields = REVIEW_FIELDS.fieldNames()
    rows = reviews.select(*fields).withColumn("overall", F.col("overall") + F.lit(0.0))
    return rows.withColumn("row_digest", row_digest(fields)).dropDuplicates(["row_digest"]).drop("row_digest")


def streaming_dedup_reviews(
    reviews: DataFrame, target_dir: str, checkpoint_dir: str, bounded: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append each distinct review row, with ``reviewTimestamp``, to the Parquet table at ``target_dir``.

    The file sink commits each batch in its log, so a restart never emits a row twice.
    """
    out = with_review_timestamp(distinct_review_stream(reviews))
    writer = out.writeStream.format("parquet").outputMode("append").option("path", target_dir)
    return start_stream(writer, checkpoint_dir, "streaming_dedup_reviews", bounded, processing_time)


def monthly_row_counts(reviews: DataFrame) -> DataFrame:
    """Rows per event-time month, every arriving row counted (no dedup)."""
    keys = month_keys()
    return reviews.groupBy(*[c.alias(n) for n, c in keys.items()]).agg(F.count(F.lit(1)).alias("rows"))


def streaming_monthly_review_counts(
    spark: SparkSession,
    reviews: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    bounded: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``year, month, rows`` up to date; each batch upserts the months it changed."""
    counts = monthly_row_counts(reviews)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_table(spark, batch, target_dir, ["year", "month"])

    writer = counts.writeStream.outputMode("update").foreachBatch(merge)
    return start_stream(writer, checkpoint_dir, "streaming_monthly_review_counts", bounded, processing_time)


def product_month_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals table that the streaming jobs maintain: ``asin, year, month, reviews, rated, rating_sum``."""
    return read_table(spark, path, PRODUCT_MONTH_SCHEMA).select(*PRODUCT_MONTH_KEYS, "reviews", "rated", "rating_sum")


def product_month_stream(reviews: DataFrame) -> DataFrame:
    """Per-product monthly totals over the deduplicated stream, as updated absolute values."""
    keys = month_keys()
    distinct = distinct_review_stream(reviews).where(F.col("asin").isNotNull())
    keyed = distinct.select("asin", *[c.alias(n) for n, c in keys.items()], "overall")
    return keyed.groupBy(*PRODUCT_MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("overall").alias("rated"),
        F.sum("overall").alias("rating_sum"),
    )


def streaming_product_month_upsert(
    spark: SparkSession,
    reviews: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    bounded: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain the keyed table of per-product monthly totals at ``target_dir``.

    Each batch carries the new absolute totals of the keys it touched, so an upsert by
    (asin, year, month) is idempotent: a replayed batch writes the same values again.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            upsert_partitions(spark, batch, target_dir, PRODUCT_MONTH_KEYS, MONTH)
        finally:
            batch.unpersist()

    writer = product_month_stream(reviews).writeStream.outputMode("update").foreachBatch(merge)
    return start_stream(writer, checkpoint_dir, "streaming_product_month_upsert", bounded, processing_time)


def streaming_top_categories(
    spark: SparkSession,
    reviews: DataFrame,
    bridge: DataFrame,
    totals_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    top_n: int = 5,
    bounded: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep each month's top categories correct while reviews stream in.

    Per-batch top-N lists and distinct counts cannot be merged, so the stream maintains the
    per-product monthly totals (dedup and sums in streaming state). After each batch only the
    months that the batch touched are ranked again, from those months' compact totals and the
    bridge, and their rows replace the old ones in the result; other months stay as they are.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            upsert_partitions(spark, batch, totals_dir, PRODUCT_MONTH_KEYS, MONTH)
            months = batch.select(*MONTH).distinct().collect()
            touched = read_table(spark, totals_dir, batch.schema).where(has_partition(MONTH, months))
            metrics = grouped_product_metrics(touched, bridge, "category", ["year", "month"])
            ranked = top_n_with_ties(metrics, ["year", "month"], [F.desc("total_sold_products")], top_n)
            upsert_table(spark, ranked, result_dir, ["year", "month"])
        finally:
            batch.unpersist()

    writer = product_month_stream(reviews).writeStream.outputMode("update").foreachBatch(merge)
    return start_stream(writer, checkpoint_dir, "streaming_top_categories", bounded, processing_time)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The ranking table a streaming job maintains; empty before the first batch."""
    return read_or_empty(spark, path, CATEGORY_RATING_SCHEMA)
