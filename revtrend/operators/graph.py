"""Iterative graph algorithms on edge DataFrames.

Both algorithms run as a sequence of joins and aggregations, one Spark job per round. Each
round reads the previous round several times, so its result is written as a reliable
checkpoint on the shared checkpoint folder: that keeps the plan from growing with the rounds
and means a lost executor only recomputes the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.operators.joins import spread_join
from revtrend.session import ensure_checkpoint_dir


def _links(edges: DataFrame) -> DataFrame:
    """Distinct links ``high, low`` between different nodes, whatever way round they were given."""
    pairs = edges.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
    return pairs.where(F.col("high") != F.col("low")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node of its closed neighbourhood."""
    ends = F.explode(F.array(F.struct(F.col("low").alias("low"), F.col("low").alias("near")), F.struct(F.col("high").alias("low"), F.col("low").alias("near"))))
    smallest = links.select(ends.alias("e")).select("e.*").groupBy("low").agg(F.min("near").alias("root"))
    return spread_join(links, smallest, "low").select("high", F.col("root").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    ends = F.explode(F.array("high", "low"))
    joined = spread_join(links, smallest, "high").select(ends.alias("high"), F.col("root").alias("low"))
    return joined.where(F.col("high") != F.col("low")).distinct()


def _mark(links: DataFrame) -> tuple:
    """Row count and order-free hashes: equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("low", "high").cast("long"))).first())


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``node, component`` where component is the smallest node id of its connected component.

    The alternating large-star / small-star rounds (Kiveris et al., 2014) shrink every component
    to a star around its smallest id in O(log^2 n) rounds. No round collects a component into
    one task: the minimum of a much linked node is aggregated partially, and the joins on it
    can be split.
    """
    ensure_checkpoint_dir(spark)
    current = _links(edges).checkpoint()
    mark = _mark(current)
    for _ in range(max_rounds if mark[0] else 0):
        current = _small_star(_large_star(current)).checkpoint()
        before, mark = mark, _mark(current)
        if mark == before:
            break
    else:
        if mark[0]:
            raise RuntimeError("connected components did not converge")
    roots = current.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
    labelled = spread_join(nodes.select("node").distinct(), roots, "node", "left")
    return labelled.select("node", F.coalesce("root", "node").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``: nodes per component, by aggregation and a join rather than one big window."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return spread_join(components, sizes, "component").select("node", "component", "size")


def pagerank(
    spark: SparkSession,
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_rounds: int = 500,
) -> DataFrame:
    """``node, score``: the stationary distribution of a random walk with teleport.

    score(v) = (1 - d) / N + d * (sum of score(u) / out(u) over links u -> v
    + the mass of nodes without links spread over all N nodes). Power iteration runs until
    no score changes by more than ``tolerance`` relative to itself. ``edges`` holds distinct
    ``src, dst`` links without self links.
    """
    ensure_checkpoint_dir(spark)
    numbered = nodes.select("node").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    n = numbered.count()
    if n == 0:
        return numbered.select("node", F.lit(None).cast("double").alias("score"))
    # Links are moved in every round, so they hold numbers instead of the ids given.
    src, dst = (numbered.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id")) for end in ("src", "dst"))
    links = spread_join(spread_join(edges.select("src", "dst"), src, "src"), dst, "dst", "left")
    links = links.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")).checkpoint()
    out_degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    ranks = (
        numbered.join(out_degree, F.col("id") == F.col("src"), "left")
        .select("id", F.coalesce("out", F.lit(0)).alias("out"), F.lit(1.0 / n).alias("score"))
        .checkpoint()
    )
    base = (1.0 - damping) / n
    for _ in range(max_rounds):
        dangling = ranks.where(F.col("out") == 0).agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("mass"))
        sent = ranks.where(F.col("out") > 0).select(F.col("id").alias("src"), (F.col("score") / F.col("out")).alias("share"))
        received = spread_join(links, sent, "src").groupBy("dst").agg(F.sum("share").alias("received"))
        new_score = F.lit(base) + F.lit(damping) * (F.coalesce(F.col("received"), F.lit(0.0)) + dangling.scalar() / F.lit(float(n)))
        nxt = ranks.join(received, F.col("id") == F.col("dst"), "left").select(
            "id", "out", new_score.alias("score"), F.col("score").alias("previous")
        )
        nxt = nxt.checkpoint()
        change = nxt.agg(F.max(F.abs(F.col("score") - F.col("previous")) / F.col("score")).alias("c")).first()["c"]
        ranks = nxt.drop("previous")
        if change is not None and change < tolerance:
            break
    else:
        raise RuntimeError(f"scores still changed by more than {tolerance} after {max_rounds} rounds")
    return numbered.join(ranks, "id").select("node", "score")
