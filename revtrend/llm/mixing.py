"""Mix the sources of a corpus to target sizes by entropy balancing.

Every document gets a rate between zero and ``cap``, its expected number of copies. Of all rates
that reach each source's target number of words, those of largest entropy are taken: the odds of
a document's rate against the rest of ``cap`` are tilted exponentially with its length. The
targets hold for each source and, in proportion, for each range of lengths from one power of two
to the next, so that the mix keeps a source's long documents as well as its short ones.

The tilts solve a convex dual problem. Each Newton step sums its gradient and curvature over all
documents. Rates are then rounded into whole copies, the longest documents first, so that each
source ends about one short document from its target. Only a document longer than the rest of its
source can leave more.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtrend.llm.corpus import load_documents
from revtrend.operators.joins import spread_join
from revtrend.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Newton steps end when every constraint is met to this share of its words, or after this many.
TOLERANCE, NEWTON_STEPS = 1e-6, 40
#: Equally long documents of a source are ranked in slots of about this many.
SLOT_ROWS = 1000


def source_key(source: Column) -> Column:
    """A non-null key: null and the empty name stay apart."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sources: DataFrame, weights: list[float], share: float, cap: float) -> DataFrame:
    """Add ``target`` words to ``sources(key, source_size)``.

    Together the targets make ``share`` of all words, in proportion to ``weights``, which
    repeat over the sources in code-point order, null last. No target exceeds ``cap`` times its source; what
    a full source leaves goes to the others by weight. One row per source is ordered here.
    """
    order = Window.orderBy((F.col("key") == "").cast("int"), "key")
    place = (F.row_number().over(order) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")).cast("double"))
    weighted = weighted.withColumn("most", F.lit(cap) * F.col("source_size")).withColumn("full_at", F.col("most") / F.col("weight"))
    # The sources fill in the order of full_at; the level is what the rest gets per weight.
    full = Window.orderBy("full_at", "key").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("full_at", "key").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy("full_at", "key").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(full), F.lit(0.0))
    filled = weighted.withColumn("level", left / F.sum("weight").over(rest))
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "key", "level"))).over(everything)["level"]
    target = F.least("most", F.coalesce(reached, F.lit(float("inf"))) * F.col("weight"))
    return filled.withColumn("target", target).select("key", "source_size", "target")


def balanced_rates(groups: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """Add ``source_size``, ``target`` and ``rate`` to ``groups(key, size, rows)``, one row per source and
    document length; ``targets`` is the result of :func:`source_targets`.

    A constraint covers the documents of a source whose length is ``x * 2**band`` with ``x`` from 1 to 2.
    Their rates are ``cap / (1 + exp(-tilt * x))``. If all had the rate the constraint asks for on
    average, ``tilt * x`` would be its log-odds everywhere; the tilt therefore lies between these
    log-odds and half of them, and steps that leave this range are cut to it.
    """
    band = F.floor(F.log2(F.greatest("size", F.lit(1))))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") / cap).otherwise(0.0)
    known = groups.join(targets, "key").withColumn("band", band).withColumn("share", F.least(share, F.lit(1.0)))
    known = known.withColumn("x", F.col("size") / F.pow(F.lit(2.0), "band")).checkpoint()
    words = F.col("size") * F.col("rows")
    open_cells = known.where((F.col("size") > 0) & (F.col("share") > 0) & (F.col("share") < 1))
    tilts = open_cells.groupBy("key", "band").agg(
        F.log(F.first("share") / (1 - F.first("share"))).alias("odds"), (F.sum(words * F.col("x")) / F.sum(words)).alias("x")
    )
    tilts = tilts.select("key", "band", "odds", (F.col("odds") / F.col("x")).alias("tilt"))
    part = 1 / (1 + F.exp(-F.col("tilt") * F.col("x")))
    for _ in range(NEWTON_STEPS):
        sums = open_cells.join(tilts, ["key", "band"]).groupBy("key", "band").agg(
            F.first("odds").alias("odds"),
            F.first("tilt").alias("tilt"),
            (F.sum(words * (part - F.col("share"))) / F.sum(words)).alias("gradient"),
            (F.sum(words * F.col("x") * part * (1 - part)) / F.sum(words)).alias("curvature"),
            F.first("share").alias("share"),
        )
        low, high = F.least("odds", F.col("odds") / 2), F.greatest("odds", F.col("odds") / 2)
        step = F.least(F.greatest(F.col("tilt") - F.col("gradient") / F.col("curvature"), low), high)
        error = F.abs("gradient") / F.col("share")
        sums = sums.select("key", "band", "odds", F.when(error > TOLERANCE, step).otherwise(F.col("tilt")).alias("tilt"), error.alias("error")).checkpoint()
        tilts = sums.drop("error")
        if (sums.agg(F.max("error")).first()[0] or 0.0) <= TOLERANCE:
            break
    rate = F.coalesce(cap * part, F.when(F.col("share") >= 1, F.lit(cap)).otherwise(cap * F.col("share")))
    return known.join(tilts, ["key", "band"], "left").select(*groups.columns, "source_size", "target", rate.alias("rate"))


def _round_copies(groups: pd.DataFrame) -> pd.DataFrame:
    """Copies for one source's documents of each size, the longest first; what rounding adds or
    leaves there is made up for by the shorter ones."""
    groups = groups.sort_values("size", ascending=False)
    owed, more = 0.0, []
    for size, rows, rate in zip(groups["size"], groups["rows"], groups["rate"]):
        part = rate - math.floor(rate + 1e-9)
        owed += max(0.0, part) * rows * size
        extra = min(rows, max(0, round(owed / size))) if size and part > 1e-9 else 0
        owed -= extra * size
        more.append(extra)
    return groups.assign(copies=[math.floor(r + 1e-9) for r in groups["rate"]], extra=more)


def mix_copies(
    spark: SparkSession, docs: DataFrame, weights: list[float] | None = None, share: float = 1.5, cap: float = 2.0
) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, text, source)``.

    ``doc_id, size, source_size, target, copies``: the document's words, its source's words and
    target (see :func:`source_targets`), and the copies, at most ``cap`` rounded up. Null text has no
    words; documents without words weigh nothing and are taken at their source's average rate, rounded
    down. Null is a source of its own. Reruns agree: which of equally long documents get
    one copy more is decided by a hash of ``doc_id``. Other columns are ignored; no rows give none.
    """
    ensure_checkpoint_dir(spark)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = source_key(F.col("source").cast("string"))
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("key"), size.alias("size")).checkpoint()
    groups = sized.groupBy("key", "size").agg(F.count(F.lit(1)).alias("rows"))
    sources = groups.groupBy("key").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = source_targets(sources, weights or [3.0, 1.0, 2.0], share, cap)
    rates = balanced_rates(groups, targets, cap)
    schema = "key string, size long, rows long, source_size long, target double, rate double, copies long, extra long"
    rounded = rates.select(schema_names(schema)[:-2]).groupBy("key").applyInPandas(_round_copies, schema).checkpoint()

    # Of equally long documents, those with the smallest hashes get the extra copy. They are
    # ranked slot by slot, so that no task has to sort all documents of one length.
    slots = F.ceil(F.col("rows") / SLOT_ROWS)
    draw = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 52) - 1))
    placed = spread_join(sized, rounded, ["key", "size"]).withColumn("draw", draw)
    placed = placed.withColumn("slot", F.floor(F.col("draw") / F.lit(float(1 << 52)) * slots))
    split = placed.where((F.col("extra") > 0) & (F.col("extra") < F.col("rows")))
    before = Window.partitionBy("key", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    counted = split.groupBy("key", "size", "slot").agg(F.count(F.lit(1)).alias("n"))
    slot_starts = counted.select("key", "size", "slot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("key", "size", "slot").orderBy("draw", "doc_id"))
    ranked = split.join(slot_starts, ["key", "size", "slot"]).withColumn("more", (F.col("before") + nth <= F.col("extra")).cast("long"))
    alike = placed.where((F.col("extra") == 0) | (F.col("extra") == F.col("rows"))).withColumn("more", (F.col("extra") > 0).cast("long"))
    names = ["doc_id", "size", "source_size", "target"]
    return ranked.select(*names, (F.col("copies") + F.col("more")).alias("copies")).unionByName(
        alike.select(*names, (F.col("copies") + F.col("more")).alias("copies"))
    )


def schema_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def mixed(spark: SparkSession, docs: DataFrame, weights: list[float] | None = None, share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """The rows of ``docs``, all columns, each as often as the mix takes it. Rows that share a
    ``doc_id`` are one document and all get the fewest copies drawn for any of them."""
    copies = mix_copies(spark, docs, weights, share, cap).groupBy(F.col("doc_id").alias("_doc")).agg(F.min("copies").cast("int").alias("_copies"))
    taken = docs.join(copies.where(F.col("_copies") > 0), docs["doc_id"] == F.col("_doc"))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to half as many words again, weighting the sources 3, 1, 2 and so on."""
    copies = mix_copies(spark, load_documents(spark, data_dir))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
