"""Run the path-to-path jobs from the command line.

    spark-submit revtrend/__main__.py refresh --review-source R --metadata-source M --work-dir W
    python -m revtrend publish --dedup-dir D --result R

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings are those
of ``spark-submit`` and ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="revtrend", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("ingest-reviews", "ingest-metadata"):
        s = sub.add_parser(name, help="land feed files as an append-only Parquet table")
        s.add_argument("--source", required=True)
        s.add_argument("--target", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--continuous", action="store_true", help="keep running instead of stopping once present files are taken")
        s.add_argument("--infer-schema", action="store_true", help="take the schema from the files present instead of the declared one")
    s = sub.add_parser("deduplicate", help="rewrite the landed tables without exact repeat rows")
    s.add_argument("--reviews", required=True)
    s.add_argument("--metadata", required=True)
    s.add_argument("--target-dir", required=True)
    s.add_argument("--review-files", type=int, help="number of review files to write; sized by the data if left out")
    s.add_argument("--metadata-files", type=int, help="number of product files to write; sized by the data if left out")
    s = sub.add_parser("publish", help="rank the deduplicated tables and replace the result")
    s.add_argument("--dedup-dir", required=True)
    s.add_argument("--result", required=True)
    s.add_argument("--top-n", type=int, default=5)
    s = sub.add_parser("report", help="write the dated report as one ordered CSV file")
    s.add_argument("--result", required=True)
    s.add_argument("--csv", required=True)
    s.add_argument("--overwrite", action="store_true")
    s = sub.add_parser("refresh", help="feed files to the published ranking in one job")
    s.add_argument("--review-source", required=True)
    s.add_argument("--metadata-source", required=True)
    s.add_argument("--work-dir", required=True)
    s.add_argument("--top-n", type=int, default=5)
    s.add_argument("--full", action="store_true", help="deduplicate the whole landed history instead of new deliveries")
    return p


def main(argv: list[str] | None = None) -> int:
    from revtrend.plans import jobs, report
    from revtrend.streaming import ingest

    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"revtrend-{args.job}").getOrCreate()
    if args.job in ("ingest-reviews", "ingest-metadata"):
        run = ingest.ingest_reviews if args.job == "ingest-reviews" else ingest.ingest_metadata
        query = run(spark, args.source, args.target, args.checkpoint, bounded=not args.continuous, infer_schema=args.infer_schema)
        if args.continuous:
            query.awaitTermination()
    elif args.job == "deduplicate":
        files = {"review_files": args.review_files, "metadata_files": args.metadata_files}
        jobs.deduplicate_tables(spark, args.reviews, args.metadata, args.target_dir, **files).show(truncate=False)
    elif args.job == "publish":
        jobs.publish_top_categories(spark, args.dedup_dir, args.result, args.top_n)
    elif args.job == "report":
        report.ratings_report_from(spark, args.result, args.csv, args.overwrite)
    elif args.job == "refresh":
        jobs.refresh_top_categories(spark, args.review_source, args.metadata_source, args.work_dir, args.top_n, incremental=not args.full)
    return 0


if __name__ == "__main__":
    sys.exit(main())
