"""Membership flags: does a row's key occur in another table?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrend.operators.joins import spread_join


def flag_membership(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: true when ``df[key]`` equals some non-null ``keys[key]``.

    The key side is reduced to distinct values first (a partial aggregate per task), so a
    key repeated many times costs one row, and the left outer join keeps every row of ``df``.
    A null key is never a member.
    """
    present = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return spread_join(df, present, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
