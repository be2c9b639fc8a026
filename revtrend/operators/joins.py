"""Equality joins whose hot keys adaptive execution can split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_spread_key"


def spread_join(left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """``left`` joined to ``right`` on equal ``key`` columns, with a hot key shared by many tasks.

    Adaptive execution cuts an oversized join partition into several tasks only if both sides
    are shuffled for the join alone. A side that was just aggregated by the join key is
    already dealt out by it, so Spark skips that shuffle and one task keeps every row of a hot
    key. Joining on the key wrapped in a struct makes Spark deal out both sides anew, and the
    hot partition becomes splittable. Null keys match nothing, as in any SQL equality join;
    with ``how="left"`` their rows stay, and many of them are split like any other hot key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    rest = [c for c in right.columns if c not in keys]
    wrapped = right.where(known).select(F.struct(*keys).alias(_KEY), *rest)
    return left.withColumn(_KEY, F.struct(*keys)).join(wrapped, _KEY, how).drop(_KEY)
