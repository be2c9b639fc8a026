"""The dated top-categories report for SQL and CSV users.

The stored result keeps the undated (null) month; the report drops it and fixes an order:
year and month ascending, then product count descending, then category with null last, so
that a cut or a file never splits a month in an arbitrary place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.sources.tables import csv_export, read_table

RATINGS_VIEW = "ratings"


def dated_ratings(result: DataFrame) -> DataFrame:
    """Result rows with a year and a month; a null category stays."""
    return result.where(F.col("year").isNotNull() & F.col("month").isNotNull())


def report_order() -> list:
    return [F.asc("year"), F.asc("month"), F.desc("total_sold_products"), F.asc_nulls_last("category")]


def ratings_chronological(df: DataFrame) -> DataFrame:
    """All rows in report order."""
    return df.orderBy(*report_order())


def register_ratings_view(df: DataFrame, name: str = RATINGS_VIEW) -> DataFrame:
    """Expose ``df`` to ad hoc SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return df


LATEST_RATINGS_SQL = """
SELECT year, month, category, total_sold_products, average_rating
FROM {view}
ORDER BY year DESC, month DESC, total_sold_products DESC, category ASC NULLS LAST
LIMIT {n}
"""


def latest_ratings(spark: SparkSession, view: str = RATINGS_VIEW, n: int = 10) -> DataFrame:
    """The ``n`` most recent report rows, by SQL over the registered view (a single top-k)."""
    return spark.sql(LATEST_RATINGS_SQL.format(view=view, n=int(n)))


def ratings_preview(result: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows of the stored result, for a quick look; which rows is not fixed."""
    return result.limit(n)


def ratings_report(spark: SparkSession, result: DataFrame, csv_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Register the dated result as the ``ratings`` view, optionally write it as one ordered CSV, return it ordered."""
    dated = register_ratings_view(dated_ratings(result))
    if csv_path is not None:
        csv_export(dated, csv_path, order_by=report_order(), overwrite=overwrite)
    return ratings_chronological(dated)


def ratings_report_from(spark: SparkSession, result_path: str, csv_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """The report from a stored result table."""
    return ratings_report(spark, read_table(spark, result_path), csv_path, overwrite)
