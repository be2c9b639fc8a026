"""Whole-row deduplication and its row-count audit.

Rows are compared in every column: null equals null and lists and structs compare element by
element, in order. Spark plans ``distinct`` as a hash aggregate on all columns with a
map-side partial step, so a row delivered many times collapses inside each task before the
shuffle, and a heavily repeated row cannot pile up in one reducer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct row. Idempotent."""
    return df.distinct()


@dataclass(frozen=True)
class DedupCounts:
    table: str
    rows_before: int
    rows_after: int


def observed_dedup(df: DataFrame, name: str) -> tuple[DataFrame, Observation, Observation]:
    """Deduplicate ``df`` with row counts observed on both sides of the dedup.

    The counts are filled in by whatever action consumes the returned frame (usually the table
    write), so no extra pass over the data is needed.
    """
    before = Observation(f"{name}_before")
    after = Observation(f"{name}_after")
    counted = df.observe(before, F.count(F.lit(1)).alias("rows"))
    deduped = dedup_rows(counted).observe(after, F.count(F.lit(1)).alias("rows"))
    return deduped, before, after


def observed_rows(observation: Observation) -> int:
    """Rows seen by an observation; an observation that saw no batch reads as zero."""
    value = observation.get.get("rows")
    return int(value) if value is not None else 0
