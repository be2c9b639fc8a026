"""Document quality: fixed rules first, then boosted trees over document statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.llm.boosted_trees import Trees, fit_trees
from revtrend.llm.corpus import load_documents, texts
from revtrend.sources.tables import read_table, table_path

WHITE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Long columns, as :func:`statistics` returns them.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks"]

#: What the trees see, and whether more of it may only help (1) or only harm (-1).
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1, "line_words": 0, "upper": -1, "marks": -1}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    count = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if count[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def without(text: bytes, drop: bytes) -> int:
    return len(text.translate(None, drop))


def statistics(text: bytes) -> list[int]:
    """``COUNTS`` of a UTF-8 text. Words are runs without ASCII white space; lines without a word
    count neither as lines nor as repeats."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = len(text.decode("utf-8", "replace"))
    return [
        len(words),
        letters - (len(text) - without(text, WHITE)),
        len(text) - without(text, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(text) - without(text, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        len(text) - without(text, b"!?"),
    ]


def features(counts: np.ndarray) -> np.ndarray:
    """``FEATURES`` from rows of ``COUNTS``: sizes and shares, so that length alone decides little."""
    words, chars, symbols, dup_lines, repeats, lines, upper, marks = np.maximum(counts.astype(np.float64), 0).T
    some_words, some_chars, some_lines = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.column_stack(
        [np.log1p(words), chars / some_words, symbols / some_chars, dup_lines / some_lines, repeats / some_words, words / some_lines, upper / some_chars, marks / some_words]
    )


def count_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` for each row of ``docs(doc_id, text)``; null text has none of anything."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([statistics(t) for t in texts(batch.column("text"))], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts.T.copy())], ["doc_id", *COUNTS])

    schema = ", ".join(f"{c} long" for c in ["doc_id", *COUNTS])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> Trees:
    """Fit trees to ``labels(doc_id, quality)`` on at most ``max_rows`` labelled documents, taken in
    the order of a hash of ``doc_id``. Null labels are left out; without labels all is good."""
    whole = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("double")).dropna()
    bounded = whole.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    labelled = count_documents(docs.join(F.broadcast(bounded.select("doc_id")), "doc_id", "left_semi")).join(F.broadcast(bounded), "doc_id")
    table = labelled.orderBy("doc_id", "quality").toArrow()
    counts = np.column_stack([table.column(c).to_numpy() for c in COUNTS])
    return fit_trees(features(counts), table.column("quality").to_numpy(), list(FEATURES.values()))


def judge_documents(spark: SparkSession, docs: DataFrame, model: Trees, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``COUNTS``, ``base_failed``, ``probability`` and ``kept`` for each row of ``docs``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEATED_PERCENT`` percent of
    them repeated. Other documents are kept if the trees give good quality at least ``threshold``.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.column_stack([batch.column(c).to_numpy() for c in COUNTS])
            chance = 1 / (1 + np.exp(-shared.value.score(features(counts))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, "probability"])

    counted = count_documents(docs)
    scored = counted.mapInArrow(run, ", ".join(f"{c} long" for c in counted.columns) + ", probability double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("probability") >= threshold))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document with trees trained on the labelled ones."""
    docs = load_documents(spark, data_dir)
    judged = judge_documents(spark, docs, train_quality(docs, read_table(spark, table_path(data_dir, "labels"))))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "probability")
