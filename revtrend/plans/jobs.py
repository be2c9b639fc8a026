"""Path-to-path jobs: deduplicate the landed tables, publish the ranking, run the whole refresh.

Jobs hand data to each other only through stored tables. A job never writes to a path it
reads, and a published table is replaced by writing a complete new copy first and then
swapping it in, so a failed run leaves the previous result in place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from revtrend.operators.bridge import product_categories
from revtrend.operators.dedup import DedupCounts, observed_dedup, observed_rows
from revtrend.plans.changes import ranking_changes
from revtrend.plans.report import latest_ratings, ratings_preview, ratings_report
from revtrend.plans.top_categories import top_category_ratings
from revtrend.schemas import CATEGORY_RATING_SCHEMA, METADATA_SCHEMA, REVIEW_FIELDS, REVIEW_SCHEMA, check_schema, with_corrupt_column
from revtrend.session import fresh_work_dir
from revtrend.sources import fs
from revtrend.sources.lock import held_lock
from revtrend.sources.swap import replace_table
from revtrend.sources.tables import (
    compact_files,
    landed_metadata,
    landed_reviews,
    load_raw_metadata,
    load_raw_reviews,
    overwrite_parquet,
    read_or_empty,
    read_table,
    single_file_output,
)
from revtrend.streaming.ingest import ingest_metadata, ingest_reviews

COUNTS_SCHEMA = "table string, rows_before bigint, rows_after bigint"


def _require_distinct_paths(spark: SparkSession, reads: list[str], writes: list[str]) -> None:
    read_q = {fs.qualified(spark, p) for p in reads}
    for w in writes:
        if fs.qualified(spark, w) in read_q:
            raise ValueError(f"refusing to overwrite {w} while reading it")


def _write_deduplicated(df: DataFrame, name: str, path: str, num_files: int | None) -> DedupCounts:
    if df.isEmpty():
        overwrite_parquet(df, path)
        return DedupCounts(name, 0, 0)
    deduped, before, after = observed_dedup(df, name)
    overwrite_parquet(compact_files(deduped, num_files), path)
    return DedupCounts(name, observed_rows(before), observed_rows(after))


@dataclass(frozen=True)
class DedupPaths:
    reviews: str
    metadata: str


def dedup_paths(target_dir: str) -> DedupPaths:
    root = target_dir.rstrip("/")
    return DedupPaths(f"{root}/reviews_dedup", f"{root}/metadata_dedup")


def deduplicate_landed(
    spark: SparkSession,
    reviews: DataFrame,
    metadata: DataFrame,
    target_dir: str,
    review_files: int | None = None,
    metadata_files: int | None = None,
) -> DataFrame:
    """Write ``reviews_dedup`` and ``metadata_dedup`` under ``target_dir`` and return the row counts.

    Whole landed rows are compared, so a review table that keeps the text of a bad line
    compares it too. The counts before and after dedup are observed during the writes, not
    by extra passes.
    Without file counts, adaptive execution sizes the output files.
    """
    paths = dedup_paths(target_dir)
    counts = [
        _write_deduplicated(check_schema(reviews, REVIEW_SCHEMA), "reviews", paths.reviews, review_files),
        _write_deduplicated(check_schema(metadata, METADATA_SCHEMA).select(*METADATA_SCHEMA.fieldNames()), "metadata", paths.metadata, metadata_files),
    ]
    return spark.createDataFrame([(c.table, c.rows_before, c.rows_after) for c in counts], COUNTS_SCHEMA)


def deduplicate_tables(
    spark: SparkSession, reviews_path: str, metadata_path: str, target_dir: str, allow_missing: bool = False, **kw
) -> DataFrame:
    """Rewrite the landed tables at the two paths as deduplicated tables under ``target_dir``.

    A missing table is an error, unless ``allow_missing`` says that nothing may have landed yet.
    """
    read = read_or_empty if allow_missing else lambda session, path, _: read_table(session, path)
    paths = dedup_paths(target_dir)
    _require_distinct_paths(spark, [reviews_path, metadata_path], [paths.reviews, paths.metadata])
    reviews = read(spark, reviews_path, with_corrupt_column(REVIEW_SCHEMA))
    metadata = landed_metadata(read(spark, metadata_path, METADATA_SCHEMA))
    return deduplicate_landed(spark, reviews, metadata, target_dir, **kw)


def publish_top_categories(
    spark: SparkSession, dedup_dir: str, result_path: str, top_n: int = 5, before_swap: Callable[[], None] | None = None
) -> DataFrame:
    """Rank the deduplicated tables under ``dedup_dir`` and replace the result table with one file.

    A missing table is an error, and the published result stays as it is; so it does if
    ``before_swap``, called when the new result is complete, raises.
    """
    paths = dedup_paths(dedup_dir)
    _require_distinct_paths(spark, [paths.reviews, paths.metadata], [result_path])
    reviews = check_schema(read_table(spark, paths.reviews), REVIEW_SCHEMA)
    metadata = check_schema(read_table(spark, paths.metadata), METADATA_SCHEMA)
    result = top_category_ratings(reviews, product_categories(metadata), top_n)
    replace_table(spark, single_file_output(result), result_path, before_swap)
    return read_table(spark, result_path)


@dataclass(frozen=True)
class RefreshLayout:
    root: str

    @property
    def landed_reviews(self) -> str:
        return f"{self.root}/landed/reviews"

    @property
    def landed_metadata(self) -> str:
        return f"{self.root}/landed/metadata"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/checkpoints"

    @property
    def dedup(self) -> str:
        return f"{self.root}/dedup"

    @property
    def reviews_by_month(self) -> str:
        return f"{self.root}/dedup/reviews_by_month"

    @property
    def totals(self) -> str:
        return f"{self.root}/product_month_totals"

    @property
    def result(self) -> str:
        return f"{self.root}/top_category_ratings"

    @property
    def previous_result(self) -> str:
        return f"{self.root}/previous_top_category_ratings"

    @property
    def changes(self) -> str:
        return f"{self.root}/ranking_changes"

    @property
    def lock(self) -> str:
        return f"{self.root}/_refresh.lock"


def refresh_top_categories(
    spark: SparkSession,
    review_source: str,
    metadata_source: str,
    work_dir: str,
    top_n: int = 5,
    incremental: bool = True,
) -> DataFrame:
    """Raw feed files to the published monthly ranking, as one job.

    Both feeds are ingested with bounded runs on durable checkpoints, so a later refresh takes
    only new files. Incrementally (the default), newly landed reviews are merged into a
    month-partitioned dedup table and the product totals of the months they touch are
    refreshed; otherwise the whole landed history is deduplicated again. The product table is
    deduplicated whole, the ranking is computed, and the result is swapped in only after every
    step has succeeded. A lock keeps two refreshes of the same work directory from overlapping:
    a running refresh renews its claim and checks it before each step and before publishing,
    and one that was killed blocks later runs only until its claim expires. What the run changed in
    the ranking is stored as ``ranking_changes`` beside the result.
    """
    from revtrend.plans.incremental import merge_landed_reviews, publish_from_totals

    layout = RefreshLayout(work_dir.rstrip("/"))
    with held_lock(spark, layout.lock) as claim:
        ingest_reviews(spark, review_source, layout.landed_reviews, f"{layout.checkpoints}/reviews")
        ingest_metadata(spark, metadata_source, layout.landed_metadata, f"{layout.checkpoints}/metadata")
        claim.require()
        replace_table(spark, single_file_output(read_or_empty(spark, layout.result, CATEGORY_RATING_SCHEMA)), layout.previous_result)
        if incremental:
            metadata_path = dedup_paths(layout.dedup).metadata
            landed = read_or_empty(spark, layout.landed_metadata, METADATA_SCHEMA)
            _write_deduplicated(landed_metadata(landed), "metadata", metadata_path, None)
            claim.require()
            merge_landed_reviews(spark, layout.landed_reviews, layout.reviews_by_month, layout.totals, f"{layout.checkpoints}/merge")
            result = publish_from_totals(spark, layout.totals, metadata_path, layout.result, top_n, claim.require)
        else:
            deduplicate_tables(spark, layout.landed_reviews, layout.landed_metadata, layout.dedup, allow_missing=True)
            result = publish_top_categories(spark, layout.dedup, layout.result, top_n, claim.require)
        changes = ranking_changes(read_table(spark, layout.previous_result), result)
        replace_table(spark, single_file_output(changes), layout.changes)
        return result


def merge_new_reviews(spark: SparkSession, table_path: str, new_reviews: DataFrame) -> DataFrame:
    """Insert into the deduplicated review table every distinct new row it lacks.

    Existing rows are never changed, so a rerun of the same merge adds nothing. The
    comparison is on whole rows with null equal to null (``EXCEPT DISTINCT``). The merged
    table is written completely and then swapped in.
    """
    existing = check_schema(read_table(spark, table_path), REVIEW_SCHEMA).select(*REVIEW_SCHEMA.fieldNames())
    incoming = landed_reviews(new_reviews.select(*REVIEW_FIELDS.fieldNames())).select(*REVIEW_SCHEMA.fieldNames())
    additions = incoming.subtract(existing)
    merged = existing.unionByName(additions)
    replace_table(spark, compact_files(merged), table_path)
    return read_table(spark, table_path)


# -- Jobs over a directory of raw tables ------------------------------------------------------


def run_deduplicate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat the raw tables as the landed ones and deduplicate them into a fresh work folder."""
    target = fresh_work_dir(spark, "deduplicate_tables")
    reviews = landed_reviews(load_raw_reviews(spark, data_dir))
    metadata = landed_metadata(load_raw_metadata(spark, data_dir))
    return deduplicate_landed(spark, reviews, metadata, target)


def run_publish_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw tables, then publish the monthly top five from the stored dedup tables."""
    work = fresh_work_dir(spark, "publish_top_categories")
    reviews = landed_reviews(load_raw_reviews(spark, data_dir))
    metadata = landed_metadata(load_raw_metadata(spark, data_dir))
    deduplicate_landed(spark, reviews, metadata, f"{work}/dedup")
    return publish_top_categories(spark, f"{work}/dedup", f"{work}/top_category_ratings")


def run_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the result, then register the dated report view and write its CSV."""
    result = run_publish_top_categories(spark, data_dir)
    csv_path = fresh_work_dir(spark, "ratings_csv")
    return ratings_report(spark, result, csv_path)


def run_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings_report(spark, run_publish_top_categories(spark, data_dir))
    return latest_ratings(spark)


def run_ratings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_preview(run_publish_top_categories(spark, data_dir))

