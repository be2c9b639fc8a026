"""Ranking with ties and top-N cuts.

``rank`` gives tied rows one rank and leaves a gap after them, so a cut at N can keep more than
N rows. A filter on the rank lets Spark insert a partial per-partition group limit before the
shuffle, so only candidate rows of each group travel to the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    name: str = "rank",
) -> DataFrame:
    """Add ``name``: 1 plus the number of rows of the same group that sort strictly before."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    return df.withColumn(name, F.rank().over(w).cast("int"))


def rank_threshold(df: DataFrame, n: int, name: str = "rank") -> DataFrame:
    """Keep rows ranked at most ``n``; ``n`` below 1 keeps nothing."""
    return df.where(F.col(name) <= F.lit(n))


def top_n_with_ties(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    keep_rank: bool = False,
    name: str = "rank",
) -> DataFrame:
    """Top ``n`` rows of each group by ``order_by``, ties kept."""
    ranked = rank_threshold(rank_within(df, partition_by, order_by, name), n, name)
    return ranked if keep_rank else ranked.drop(name)


def top_n_by_value(
    df: DataFrame,
    partition_by: Sequence[str],
    value: str,
    n: int,
    descending: bool = True,
    name: str = "rank",
) -> DataFrame:
    """Rows ranked at most ``n`` by ``value`` within each group, ties kept, with their ``rank``.

    The rank of a row is 1 plus the number of rows of its group with a better value, so it
    depends only on the value. Rows are first counted per (group, value); a running sum over
    each group's distinct values gives every value its rank, and the rows whose value ranks
    within ``n`` are kept by a join with that small table. However many rows tie, and however
    large one group is, no task has to hold the group's rows: only its distinct values.
    Group keys and values compare null-safely.
    """
    keys = list(partition_by)
    order = F.desc_nulls_last(value) if descending else F.asc_nulls_last(value)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    running = F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select(*keys, value, (running - F.col("_rows") + F.lit(1)).cast("int").alias(name))
    kept = ranked.where(F.col(name) <= F.lit(n))
    renamed = kept.select(*[F.col(c).alias(f"_k_{c}") for c in keys + [value]], name)
    cond = F.lit(True)
    for c in keys + [value]:
        cond = cond & df[c].eqNullSafe(renamed[f"_k_{c}"])
    return df.join(renamed, cond).drop(*[f"_k_{c}" for c in keys + [value]])
