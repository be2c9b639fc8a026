"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index.

A document's fingerprint has 64 bits, each the majority vote of that bit over the hashes of its
word shingles, so texts that share most shingles get fingerprints that differ in few bits.

The upper nodes of the index are masked bit patterns. With at most ``k`` differing bits, one of
``k + 1`` blocks of a fingerprint is free of differences, and so is one of ``k + 1`` parts of
the rest: close fingerprints always meet under one of ``(k + 1) ** 2`` masks. Spark deals out
fingerprints by masked pattern; each task searches its nodes with the lower levels of the
index (:mod:`revtrend.llm.gray_index`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.llm.corpus import load_documents, numbers, texts, whole_groups
from revtrend.llm.gray_index import close_classes
from revtrend.operators.graph import connected_components
from revtrend.operators.joins import spread_join
from revtrend.session import ensure_checkpoint_dir

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The unsigned fingerprint of a UTF-8 text; 0 for a text without words.

    Only A-Z are lower-cased, and only ASCII white space separates words. Repeated shingles
    vote again each time. A text of fewer words is one shingle of them all.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else iter([b" ".join(words)])
    hashes = (xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles)
    votes = np.zeros(BITS, dtype=np.int64)
    for done in range(0, count, SHINGLES_AT_ONCE):
        some = np.fromiter(hashes, dtype="<u8", count=min(SHINGLES_AT_ONCE, count - done))
        votes += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` of every row, the 64 bits as a signed long. Null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t, shingle_words) for t in texts(batch.column("text"))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


def masks(max_bits: int) -> list[int]:
    """Bit masks of which every two codes within ``max_bits`` bits agree on at least one."""
    found = []
    for block in np.array_split(np.arange(BITS), max_bits + 1):
        rest = np.setdiff1d(np.arange(BITS), block)
        for part in np.array_split(rest, max_bits + 1):
            found.append(sum(1 << int(i) for i in (*block, *part)))
    return found


def close_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """``src, dst``: links that connect exactly the distinct ``fingerprint`` values which chains of
    steps of at most ``max_bits`` bits connect. At most one link per code and mask."""
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks(max_bits)]
    nodes = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("pattern")) for i, m in enumerate(signed)])
    dealt = codes.select("fingerprint", F.explode(nodes).alias("node")).select("node.mask", "node.pattern", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["mask", "pattern"]):
            mask, pattern = numbers(table, "mask"), numbers(table, "pattern")
            group = np.cumsum(np.append(0, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])))
            shared = np.bincount(group)[group] > 1
            src, dst = close_classes(group[shared], numbers(table, "fingerprint").view(np.uint64)[shared], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], ["src", "dst"])

    return dealt.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern").mapInArrow(run, "src long, dst long")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the own included. Exact
    copies share a fingerprint and enter the search once. Repeated rows each get a row; texts
    without words share fingerprint 0; other columns are ignored; no rows give no rows.
    """
    ensure_checkpoint_dir(spark)
    prints = fingerprints(docs, shingle_words).checkpoint()
    codes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    classes = connected_components(spark, codes.select(F.col("fingerprint").alias("node")), close_links(codes, max_bits))
    members = codes.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint")
    heads = members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    labels = spread_join(members, heads, "component").select("fingerprint", "component_id")
    return spread_join(prints, labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_group(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs``, all columns, without near duplicates: of each group only the smallest
    ``doc_id`` stays. Rows that share a ``doc_id`` are one document and stay or go together."""
    groups = near_duplicate_groups(spark, docs, shingle_words, max_bits)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == F.col("_gone"), "left_anti")


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(spark, load_documents(spark, data_dir), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
