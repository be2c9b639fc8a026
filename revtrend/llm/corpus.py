"""What the corpus operators share: the tables, and Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revtrend.session import fresh_work_dir
from revtrend.sources.tables import read_table, table_path


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, table_path(data_dir, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Costly columns are so computed once, later steps read only the columns they need, and a
    lost executor repeats nothing of what came before.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """A text column as UTF-8 bytes; null is the empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def numbers(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    column = table.column(name)
    return (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).to_numpy(zero_copy_only=False)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 200_000) -> Iterator[pa.Table]:
    """The batches of a partition sorted by integer ``keys`` as tables of about ``rows`` rows or more,
    cut only between groups of equal keys."""
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n < rows:
            continue
        table = pa.Table.from_batches(held)
        last = np.ones(n, dtype=bool)
        for k in keys:
            column = numbers(table, k)
            last &= column == column[-1]
        cut = n - int(last.sum())
        if cut:
            yield table.slice(0, cut)
            held, n = table.slice(cut).to_batches(), n - cut
        else:
            rows = 2 * n  # one large group: look again when it has doubled
    if n:
        yield pa.Table.from_batches(held)
