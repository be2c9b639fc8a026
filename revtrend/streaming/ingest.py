"""Streaming ingest: land JSON feed files as append-only Parquet tables.

New files are taken as they arrive in the source directory, in micro-batches, and appended to
the sink. Each sink has its own named query and checkpoint, so a restart resumes exactly where
the file log stopped: no file is lost or taken twice. ``.json.gz`` files are decompressed by
their extension; gzip is not splittable, so each such file is one task and parallelism comes
from many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revtrend.functions.json_lines import JSON_OPTIONS
from revtrend.schemas import (
    CORRUPT_RECORD,
    METADATA_SCHEMA,
    REVIEW_FIELDS,
    REVIEW_SCHEMA,
    check_schema,
    with_corrupt_column,
)
from revtrend.sources.tables import drop_unused_columns, with_review_timestamp


def infer_json_schema(spark: SparkSession, source_dir: str) -> T.StructType:
    """The schema inferred from the files already in ``source_dir`` (opt-in; declared is the default).

    Inference keeps unknown fields and widens a field whose values disagree in type, so one
    ``"n/a"`` price turns the price column into strings.
    """
    return spark.read.options(**JSON_OPTIONS).json(source_dir).schema


def json_file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame over the JSON lines of files arriving in ``source_dir``.

    Bad lines are kept: their declared columns are null and ``_corrupt_record`` holds the text.
    """
    reader = spark.readStream.schema(with_corrupt_column(schema)).options(**JSON_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(source_dir)


def read_json_files(spark: SparkSession, source_dir: str, schema: T.StructType) -> DataFrame:
    """A batch read of the JSON files in ``source_dir`` with the declared schema; gzip by extension."""
    return spark.read.schema(with_corrupt_column(schema)).options(**JSON_OPTIONS).json(source_dir)


def review_json_stream(spark: SparkSession, source_dir: str, schema: T.StructType | None = None, **kw) -> DataFrame:
    """Review records from the review feed directory."""
    return json_file_stream(spark, source_dir, schema or REVIEW_FIELDS, **kw)


def metadata_json_stream(spark: SparkSession, source_dir: str, schema: T.StructType | None = None, **kw) -> DataFrame:
    """Product records from the product feed directory."""
    return json_file_stream(spark, source_dir, schema or METADATA_SCHEMA, **kw)


def prepare_reviews(records: DataFrame) -> DataFrame:
    """Append the event time and check the landed review contract; works on batch and stream."""
    landed = with_review_timestamp(records)
    ordered = landed.select(*REVIEW_SCHEMA.fieldNames(), *[c for c in landed.columns if c not in REVIEW_SCHEMA.fieldNames()])
    return check_schema(ordered, REVIEW_SCHEMA)


def prepare_metadata(records: DataFrame) -> DataFrame:
    """Drop the sales rank and the corrupt-line text, keep the row; works on batch and stream."""
    return check_schema(drop_unused_columns(records, "salesRank", CORRUPT_RECORD), METADATA_SCHEMA)


def parquet_stream_sink(
    stream: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    query_name: str,
    bounded: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch to the Parquet table at ``target_dir``.

    ``bounded`` takes the files present at start and stops; otherwise the query runs until it
    is stopped, on the default trigger or every ``processing_time``.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .queryName(query_name)
    )
    if bounded:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(target_dir)


def micro_batch_ingest(query: StreamingQuery, bounded: bool = True) -> StreamingQuery:
    """Wait for a bounded run to take every present file; a continuous query is returned running."""
    if bounded:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"ingest query {query.name} failed: {query.exception()}")
    return query


def ingest_reviews(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    bounded: bool = True,
    processing_time: str | None = None,
    infer_schema: bool = False,
) -> StreamingQuery:
    """Land review feed files as the review table, with ``reviewTimestamp`` and ``_corrupt_record``."""
    schema = infer_json_schema(spark, source_dir) if infer_schema else None
    stream = prepare_reviews(review_json_stream(spark, source_dir, schema))
    query = parquet_stream_sink(stream, target_dir, checkpoint_dir, "ingest_reviews", bounded, processing_time)
    return micro_batch_ingest(query, bounded)


def ingest_metadata(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    bounded: bool = True,
    processing_time: str | None = None,
    infer_schema: bool = False,
) -> StreamingQuery:
    """Land product feed files as the product table, without sales rank or corrupt-line text."""
    schema = infer_json_schema(spark, source_dir) if infer_schema else None
    stream = prepare_metadata(metadata_json_stream(spark, source_dir, schema))
    query = parquet_stream_sink(stream, target_dir, checkpoint_dir, "ingest_metadata", bounded, processing_time)
    return micro_batch_ingest(query, bounded)
