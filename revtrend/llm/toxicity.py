"""Toxic documents by a chain of linear classifiers.

The chain predicts one label after the other. Each logistic model sees which telling words,
word beginnings and word endings a text holds, and the probabilities that the models before it
gave. To learn from honest probabilities, a later model is trained on out-of-fold predictions:
each labelled row is scored by an earlier model that never saw it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.llm.corpus import load_documents, texts
from revtrend.session import ensure_checkpoint_dir
from revtrend.sources.tables import read_table, table_path

EDGE = b".,;:!?\"'()[]"


def signs(text: bytes) -> set[bytes]:
    """What a text holds: words, their first four bytes (``^``) and their last two (``$``)."""
    found = set()
    for word in set(text.lower().split()):
        found.add(word.strip(EDGE))
        found.add(b"^" + word[:4])
        found.add(b"$" + word[-2:])
    return found


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


@dataclass
class Chain:
    """One weight row per label: a weight for each sign, for each earlier label, and the intercept."""

    signs: dict[bytes, int]
    weights: list[np.ndarray]

    def held(self, text: bytes) -> list[int]:
        return [self.signs[s] for s in self.signs.keys() & signs(text)]

    def score(self, held: list[int]) -> list[float]:
        """The probability of each label, in chain order."""
        found: list[float] = []
        for w in self.weights:
            z = w[held].sum() + np.dot(w[len(self.signs) : -1], found) + w[-1]
            found.append(float(_sigmoid(z)))
        return found


def fit_chain(names: list[bytes], held: list[list[int]], labels: np.ndarray, folds: int = 3) -> Chain:
    """``held`` has the signs of each row as positions in ``names``; ``labels`` has a column per label."""
    x = np.zeros((len(held), len(names)), dtype=np.float64)
    for row, columns in enumerate(held):
        x[row, columns] = 1
    fold = np.arange(len(x)) % folds
    weights = []
    for k in range(labels.shape[1]):
        weights.append(fit_logistic(x, labels[:, k]))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(len(x))
            for f in range(folds):
                w = fit_logistic(x[fold != f], labels[fold != f, k])
                unseen[fold == f] = _sigmoid(x[fold == f] @ w[:-1] + w[-1])
            x = np.column_stack([x, unseen])
    return Chain({s: i for i, s in enumerate(names)}, weights)


def train_chain(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, chain: list[str], max_rows: int = 10_000, signs_per_label: int = 300
) -> Chain:
    """Fit a chain for the 0/1 columns ``chain`` of ``labels(doc_id, ...)`` on at most ``max_rows``
    labelled documents, taken in the order of a hash of ``doc_id``.

    For each label the ``signs_per_label`` signs are used whose share of documents differs most
    between rows with and without it, measured by how much such a share varies by chance. Rows with a null label or without a document are left
    out; without any labelled row every probability is one half.
    """
    ensure_checkpoint_dir(spark)
    whole = labels.select(F.col("doc_id").cast("long"), *[F.col(c).cast("double") for c in chain]).dropna()
    bounded = whole.orderBy(F.xxhash64("doc_id"), "doc_id", *chain).limit(max_rows)

    def read_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(signs(t)) for t in texts(batch.column("text"))], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], "signs"])

    labelled = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(bounded), "doc_id")
    schema = f"doc_id long, {', '.join(f'{c} double' for c in chain)}, signs array<binary>"
    rows = labelled.select("doc_id", *chain, "text").mapInArrow(read_signs, schema).checkpoint()
    totals = rows.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in chain]).first()
    counts = rows.select(*chain, F.explode("signs").alias("sign")).groupBy("sign").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in chain])
    names: list[bytes] = []
    for c in chain:
        with_label, without = totals[c] or 0, totals["n"] - (totals[c] or 0)
        if with_label and without:
            share = (F.col("n") + 1) / (totals["n"] + 2)
            gap = F.abs(F.col(c) / with_label - (F.col("n") - F.col(c)) / without) / F.sqrt(share * (1 - share))
            names += [bytes(r["sign"]) for r in counts.orderBy(F.desc(gap), "sign").limit(signs_per_label).select("sign").collect()]
    names = sorted(set(names))
    known = {s: i for i, s in enumerate(names)}

    def known_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = pa.array([[known[s] for s in row if s in known] for row in batch.column("signs").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], held], [*batch.schema.names[:-1], "held"])

    table = rows.mapInArrow(known_signs, schema.replace("signs array<binary>", "held array<int>")).orderBy(F.xxhash64("doc_id"), "doc_id").toArrow()
    if not table.num_rows:
        return Chain({}, [np.zeros(k + 1) for k in range(len(chain))])
    return fit_chain(names, table.column("held").to_pylist(), np.column_stack([table.column(c).to_numpy() for c in chain]))


def score_documents(spark: SparkSession, docs: DataFrame, model: Chain, chain: list[str], threshold: float = 0.2) -> DataFrame:
    """``doc_id``, a probability ``p_<label>`` for each label of the chain, and ``rejected``: the last
    one is at least ``threshold``. One row per row of ``docs(doc_id, text)``; null text is empty."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(shared.value.held(t)) for t in texts(batch.column("text"))]).reshape(-1, len(chain))
            columns = [pa.array(scores[:, k]) for k in range(len(chain))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pa.array(scores[:, -1] >= threshold)], names)

    names = ["doc_id", *(f"p_{c}" for c in chain), "rejected"]
    schema = f"doc_id long, {', '.join(f'{c} double' for c in names[1:-1])}, rejected boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


LABELS = ["junk", "toxic"]


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, junk, toxic`` of the labelled documents; junk is the opposite of good quality."""
    return read_table(spark, table_path(data_dir, "labels")).select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: first whether it is junk, then, knowing that, whether it is toxic."""
    docs = load_documents(spark, data_dir)
    return score_documents(spark, docs, train_chain(spark, docs, load_labels(spark, data_dir), LABELS), LABELS)


def without_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that the chain trained on ``labels`` does not reject."""
    scores = score_documents(spark, docs, train_chain(spark, docs, labels, LABELS), LABELS)
    rejected = scores.where("rejected").select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, docs["doc_id"] == F.col("_rejected"), "left_anti")
