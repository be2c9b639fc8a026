"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree halves the space again and again at the median of a random projection. Vectors near
a cut go to both sides (spill), since close vectors could part there. Vectors are compared
exactly, within leaves only; pairs that one tree separates meet in another. Trees are fitted
on a bounded sample and then index every vector.

A dense group of near copies would be cut to pieces that way. So cuts avoid the places where many
vectors lie, and a node most of whose vectors are linked is cut no further: its large leaf is compared
as a whole, block by block, with the pairs of blocks spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtrend.llm.corpus import numbers, whole_groups
from revtrend.llm.gray_index import merge
from revtrend.llm.packing import some_rows
from revtrend.operators.graph import connected_components
from revtrend.operators.joins import spread_join
from revtrend.session import ensure_checkpoint_dir
from revtrend.sources.tables import read_table, table_path

SPILLS = 2
ROWS_AT_ONCE = 512
BLOCK_ROWS = 10_000
VECTOR_BYTES_AT_ONCE = 1_000_000
KEYS = ["leaf", "one", "other"]
#: A node is not cut if so large a share of its pairs is linked.
DENSE = 0.2


@dataclass
class Forest:
    """Cuts of all trees, heap-ordered: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    depth: int
    directions: np.ndarray  # tree, node, dimension
    cuts: np.ndarray  # tree, node
    spill: float
    blocks: np.ndarray  # by leaf code: the blocks its rows are dealt to

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf codes of each unit vector: row, tree, up to ``2 ** SPILLS`` places; -1 is unused."""
        found = np.full((len(vectors), len(self.cuts), 2**SPILLS), -1, dtype=np.int32)
        for tree in range(len(self.cuts)):
            row = np.arange(len(vectors))
            node = np.zeros(len(vectors), dtype=np.int64)
            spills = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                gap = np.einsum("ij,ij->i", vectors[row], self.directions[tree, node]) - self.cuts[tree, node]
                side = gap > 0
                twice = np.flatnonzero((np.abs(gap) < self.spill) & (spills < SPILLS))
                spills[twice] += 1
                node = np.concatenate([2 * node + 1 + side, 2 * node[twice] + 2 - side[twice]])
                row, spills = np.concatenate([row, row[twice]]), np.concatenate([spills, spills[twice]])
            order = np.argsort(row, kind="stable")
            row, node = row[order], node[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            found[row, tree, place] = node - (2**self.depth - 1) + (tree << self.depth)
        return found


def fit_forest(sample: np.ndarray, rows: int, cosine: float, trees: int, leaf_rows: int, seed: int) -> Forest:
    """Trees deep enough for about ``leaf_rows`` of all ``rows`` in a leaf, as far as the sample
    of unit vectors still tells medians."""
    depth = max(0, min(math.ceil(math.log2(max(1, rows) / leaf_rows)), math.floor(math.log2(max(1, len(sample)) / 16))))
    dim, nodes = sample.shape[1], 2**depth - 1
    trees = trees if depth else 1
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((trees, nodes, dim))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    cuts, counts = np.zeros((trees, nodes)), []
    spill = 0.4 * math.sqrt(2 * (1 - cosine)) / math.sqrt(max(1, dim))
    for tree in range(trees):
        at = np.zeros(len(sample), dtype=np.int64)
        for node in range(nodes):
            here = np.flatnonzero(at == node)
            if len(here):
                along = sample[here] @ directions[tree, node]
                cuts[tree, node] = np.inf if _dense(sample[here], cosine) else _sparse_place(along, spill)
                at[here] = 2 * node + 1 + (along > cuts[tree, node])
        counts.append(np.bincount(at - nodes, minlength=2**depth))
    leaves = np.concatenate(counts) if counts else np.zeros(0)
    blocks = np.maximum(1, np.ceil(leaves / max(1, len(sample)) * rows / BLOCK_ROWS)).astype(np.int64)
    return Forest(depth, directions, cuts, spill, blocks)


def _dense(vectors: np.ndarray, cosine: float) -> bool:
    """Whether many pairs of these unit vectors are linked, by at most 200 of them."""
    some = vectors[:: -(-len(vectors) // 200)]
    linked = (some @ some.T >= cosine).sum() - len(some)
    return len(some) > 4 and linked >= DENSE * len(some) * (len(some) - 1)


def _sparse_place(along: np.ndarray, margin: float) -> float:
    """Where to cut: near the median, but away from places where many values lie within ``margin``."""
    order = np.sort(along)
    share = np.linspace(0.03, 0.97, 95)
    at = order[(share * (len(order) - 1)).astype(int)]
    close = np.searchsorted(order, at + margin, side="right") - np.searchsorted(order, at - margin)
    return float(at[np.argmin(close / len(order) + 0.3 * np.abs(share - 0.5))])


def _unit(column: pa.Array | pa.ChunkedArray, kind: str, dim: int) -> np.ndarray:
    vectors = np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(-1, dim).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _counted_before(leaves: np.ndarray, a: np.ndarray, b: np.ndarray, leaf: int, tree: int) -> np.ndarray:
    """Whether rows ``a[i]`` and ``b[i]`` also share a leaf that comes before ``leaf``."""
    x, y = leaves[a, : tree + 1, :, None], leaves[b, : tree + 1, None, :]
    return ((x == y) & (x >= 0) & (x < leaf)).any(axis=(1, 2, 3))


def _classes(linked: np.ndarray) -> np.ndarray:
    """The connected classes of the rows and columns of ``linked``: for each row, then each column, the smallest
    number among them. Both without links keep their own."""
    rows, columns = linked.shape
    a, b, none = np.arange(rows), np.arange(rows, rows + columns), rows + columns
    while True:
        low_a = np.minimum(a, np.where(linked, b, none).min(axis=1, initial=none))
        low_b = np.minimum(b, np.where(linked, low_a[:, None], none).min(axis=0, initial=none))
        if (low_a == a).all() and (low_b == b).all():
            return np.concatenate([a, b])
        a, b = low_a, low_b


def _uncounted(linked: np.ndarray, one: np.ndarray, other: np.ndarray, leaf: int, tree: int) -> None:
    """Clear the pairs of ``linked`` that also share a leaf that comes before ``leaf``."""
    one, other = one[:, : tree + 1].reshape(len(one), -1), other[:, : tree + 1].reshape(len(other), -1)
    shared = np.intersect1d(one, other)
    for earlier in shared[(shared >= 0) & (shared < leaf)]:
        linked[np.ix_((one == earlier).any(axis=1), (other == earlier).any(axis=1))] = False


def _compare_leaf(
    leaf: int, vectors: np.ndarray, copies: np.ndarray, leaves: np.ndarray, depth: int, cosine: float, second: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row that no earlier leaf counts, and the first row of its class.

    With ``second``, rows before it are compared only with those from it on, else all with each other.
    """
    links, labels, tree = np.zeros(len(vectors)), np.arange(len(vectors)), leaf >> depth
    first_leaf = leaves[:, 0, 0]
    for start in range(0, second or len(vectors), ROWS_AT_ONCE):
        end = min(start + ROWS_AT_ONCE, second or len(vectors))
        others = np.arange(second or start, len(vectors))
        if tree and (first_leaf[start:end] == first_leaf[start]).all():
            others = others[first_leaf[others] != first_leaf[start]]  # the first tree has compared the rest
        linked = vectors[start:end] @ vectors[others].T >= cosine
        if not second:
            linked &= np.arange(start, end)[:, None] < others[None, :]
        if linked.mean() > 0.02 if linked.size else False:
            _uncounted(linked, leaves[start:end], leaves[others], leaf, tree)
            links[start:end] += linked @ copies[others]
            links[others] += copies[start:end] @ linked
            both = np.concatenate([np.arange(start, end), others])
            classes = _classes(linked)
            moved = classes != np.arange(len(both))
            labels = merge(labels, both[classes[moved]], both[moved])
            continue
        a, b = np.nonzero(linked)
        a, b = a + start, others[b]
        for part in range(0, len(a), 100_000):
            x, y = a[part : part + 100_000], b[part : part + 100_000]
            new = ~_counted_before(leaves, x, y, leaf, tree)
            x, y = x[new], y[new]
            links += np.bincount(x, copies[y], len(vectors)) + np.bincount(y, copies[x], len(vectors))
            labels = merge(labels, x, y)
    return links, labels


def _packed(embeddings: DataFrame, id_col: str, vector_col: str, kind: str) -> DataFrame:
    """``id, vector`` with the numbers as bytes; null for a vector that cannot be compared."""
    v = F.col(vector_col)
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))) & F.exists(v, lambda x: x != 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [None if v is None else np.asarray(v, dtype=kind).tobytes() for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], ["id", "vector"])

    return embeddings.select(F.col(id_col).cast("long").alias("id"), F.when(usable, v).alias("vector")).mapInArrow(run, "id long, vector binary")


def near_duplicate_vectors(
    spark: SparkSession,
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.9,
    trees: int = 8,
    leaf_rows: int = 500,
    sample_rows: int = 20_000,
    seed: int = 17,
) -> DataFrame:
    """``id_col, n_links, component_id, kept`` for each row of ``embeddings``.

    Two vectors are linked when the forest brings them together and their cosine, in double
    precision, is at least ``cosine``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks that row.

    The forest is fitted on at most ``sample_rows`` distinct vectors; for leaves of
    ``leaf_rows`` the sample needs about 16 vectors per leaf, so raise it with the table.
    Equal vectors are compared once and counted as often as they occur. A vector that is
    null, empty, zero, of a rarer length than most, or holds null or non-finite numbers links with
    nothing. Other columns are ignored; no rows give no rows.
    """
    ensure_checkpoint_dir(spark)
    element = embeddings.schema[vector_col].dataType.elementType
    kind, width = ("<f4", 4) if isinstance(element, T.FloatType) else ("<f8", 8)
    rows = _packed(embeddings, id_col, vector_col, kind)
    distinct = rows.where(F.col("vector").isNotNull()).groupBy("vector").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("copies")).checkpoint()
    lengths = distinct.groupBy(F.length("vector").alias("bytes")).count().orderBy(F.desc("count"), "bytes").first()
    size, count = (lengths["bytes"], lengths["count"]) if lengths else (width, 0)
    dim = size // width
    same = distinct.where(F.length("vector") == size)
    sample = same.orderBy(F.xxhash64("vector"), "head").limit(sample_rows).select("vector").toArrow().column("vector")
    forest = fit_forest(_unit(sample, kind, dim), count, cosine, trees, leaf_rows, seed)
    model = spark.sparkContext.broadcast(forest)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in some_rows(batches, "vector", VECTOR_BYTES_AT_ONCE):
            found = model.value.leaves(_unit(batch.column("vector"), kind, dim))
            row, tree, place = np.nonzero(found >= 0)
            leaf, head = found[row, tree, place], batch.column("head").to_numpy()[row]
            # A row of a leaf in several blocks goes to all pairs of blocks that its own is in.
            blocks = model.value.blocks[leaf]
            block = (head * 2_654_435_761 >> 16) % blocks
            again = np.repeat(np.arange(len(row)), blocks)
            partner = np.arange(len(again)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            row, leaf, block = row[again], leaf[again], block[again]
            places = pa.array([x.tobytes() for x in found], pa.binary())
            keys = [leaf.astype(np.int64), np.minimum(block, partner), np.maximum(block, partner), block]
            columns = [batch.column("head"), batch.column("copies"), places, batch.column("vector")]
            yield pa.RecordBatch.from_arrays([*map(pa.array, keys), *(c.take(pa.array(row)) for c in columns)], [*KEYS, "block", "head", "copies", "leaves", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, KEYS, rows=20_000):
            keys = [numbers(table, k) for k in KEYS]
            new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
            bounds = np.concatenate([[0], np.flatnonzero(new) + 1, [len(table)]])
            for start, end in zip(bounds[:-1], bounds[1:]):
                part = table.slice(start, end - start)
                leaf, one, other = (int(k[start]) for k in keys)
                places = np.frombuffer(b"".join(part.column("leaves").to_pylist()), dtype=np.int32).reshape(end - start, -1, 2**SPILLS)
                order = np.lexsort((places[:, 0, 0], numbers(part, "block") != one))
                part, places = part.take(pa.array(order)), places[order]
                heads = numbers(part, "head")
                unit = _unit(part.column("vector"), kind, dim)
                second = int((numbers(part, "block") == one).sum()) if one != other else 0
                if one != other and second in (0, len(part)):
                    continue
                found, labels = _compare_leaf(leaf, unit, numbers(part, "copies"), places, model.value.depth, cosine, second)
                linked = found > 0
                columns = [pa.array(heads[linked]), pa.array(heads[labels[linked]]), pa.array(found[linked].astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["src", "dst", "links"])

    placed = same.mapInArrow(index, "leaf long, one long, other long, block long, head long, copies long, leaves binary, vector binary")
    links = placed.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(compare, "src long, dst long, links long").checkpoint()
    counts = links.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))
    classes = connected_components(spark, distinct.select(F.col("head").alias("node")), links).join(counts, "node", "left")
    heads = distinct.join(classes.withColumnRenamed("node", "head"), "head")
    found = heads.select("vector", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    component = F.coalesce("component", "id")
    return spread_join(rows, found, "vector", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def run_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return near_duplicate_vectors(spark, read_table(spark, table_path(data_dir, "embeddings")))
