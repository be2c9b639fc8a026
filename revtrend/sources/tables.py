"""Batch tables: Parquet reads and writes, file-count control and CSV export.

Every table is a directory addressed by a Hadoop filesystem path, so the same calls work on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtrend.functions.time import epoch_to_timestamp
from revtrend.schemas import (
    CORRUPT_RECORD,
    FEED_LINES_SCHEMA,
    RAW_METADATA_SCHEMA,
    RAW_REVIEWS_SCHEMA,
    REVIEW_FIELDS,
)

RAW_REVIEWS = "raw_reviews"
RAW_METADATA = "raw_metadata"
FEED_LINES = "feed_lines"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a directory of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Open a stored Parquet table; filters and column choices reach the scan.

    With a declared ``schema`` no job is spent reading file footers to infer it, which over
    many files is a pass of its own.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when nothing has been written there
    yet (no folder, or a folder without data files, as a stream leaves before its first file).

    A folder that holds data files but cannot be read is an error, not an empty table.
    """
    from revtrend.sources import fs

    if fs.exists(spark, path) and fs.holds_files(spark, path, ".parquet"):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def load_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records as parsed from the review feed, duplicates and all."""
    return read_table(spark, table_path(data_dir, RAW_REVIEWS), RAW_REVIEWS_SCHEMA)


def load_raw_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product records as parsed from the product feed, duplicates and all."""
    return read_table(spark, table_path(data_dir, RAW_METADATA), RAW_METADATA_SCHEMA)


def load_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of delivered feed files, before parsing."""
    return read_table(spark, table_path(data_dir, FEED_LINES), FEED_LINES_SCHEMA)


def with_review_timestamp(reviews: DataFrame) -> DataFrame:
    """Append ``reviewTimestamp``, the review time as an instant, and keep every other column."""
    return reviews.withColumn("reviewTimestamp", epoch_to_timestamp("unixReviewTime"))


def drop_unused_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop the named columns; names the frame lacks are ignored."""
    return df.drop(*names)


def landed_reviews(raw_reviews: DataFrame) -> DataFrame:
    """The review table as ingest lands it: the nine record fields plus the event time."""
    return with_review_timestamp(raw_reviews.select(*REVIEW_FIELDS.fieldNames()))


def landed_metadata(raw_metadata: DataFrame) -> DataFrame:
    """The product table as ingest lands it: sales rank and corrupt-line text removed."""
    return drop_unused_columns(raw_metadata, "salesRank", CORRUPT_RECORD)


def compact_files(df: DataFrame, num_files: int | None = None) -> DataFrame:
    """Spread rows evenly over ``num_files`` output files.

    Without a count, a rebalance hint lets adaptive execution pick evenly sized partitions
    from the data volume, which scales with the input instead of fixing a file count.
    """
    if num_files is None:
        return df.hint("rebalance")
    return df.repartition(num_files)


def single_file_output(df: DataFrame) -> DataFrame:
    """Gather a small result into one partition so that it is written as one part file."""
    return df.repartition(1)


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path``. Never point this at a path the plan reads."""
    df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions that ``df`` has rows for; files of all other partitions stay untouched.

    ``df`` must not read the table at ``path``.
    """
    spread = df.hint("rebalance", *[F.col(c) for c in partition_by])
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def csv_field(c: Column) -> Column:
    """One CSV field: null is empty and unquoted; a value holding a comma, a quote, white space
    or nothing at all is quoted, with quotes doubled; anything else is written as is."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = text.rlike(r'[,"\s]') | (text == F.lit(""))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def csv_lines(df: DataFrame) -> DataFrame:
    """Each row as one standard CSV line in column ``value``."""
    return df.select(F.concat_ws(",", *[csv_field(F.col(c)) for c in df.columns]).alias("value"))


def csv_export(df: DataFrame, path: str, order_by: list | None = None, overwrite: bool = False) -> None:
    """Write ``df`` as one standard CSV file with a header line.

    Rows are sorted inside a single partition, so the file order is the requested order; the
    header is the first partition of the coalesced output. An existing path is an error
    unless ``overwrite`` is set.
    """
    rows = single_file_output(df)
    if order_by:
        rows = rows.sortWithinPartitions(*order_by)
    spark = df.sparkSession
    header = spark.createDataFrame([(",".join(df.columns),)], "value string").coalesce(1)
    out = header.unionByName(csv_lines(rows)).coalesce(1)
    out.write.mode("overwrite" if overwrite else "errorifexists").text(path)
