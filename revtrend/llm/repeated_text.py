"""Remove long passages that occur more than once in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts somewhere else. Suffixes
of all texts are compared by hashes only, and common extensions are narrowed down step by step:

1. Prefix polynomial hashes give every ``ANCHOR``-byte string of a text in constant time. Of those
   in each ``length``-byte window the smallest is the window's anchor. Equal windows have equal
   anchors at equal places, so only suffixes that meet at an anchor are ever compared.
2. Neighbouring windows with one anchor form a piece. Spark sorts and counts the pieces' hashes:
   if a whole piece occurs again, all its windows do; if no other piece has its anchor, none does.
3. Pieces that agree only in part are cut into smaller ones, aligned at the anchor, and compared in
   the same way, down to single windows.

Every hash of a smaller piece is seeded with those that its surroundings already share, which
verifies them again with independent bits. Counts are aggregated before each shuffle, so a
passage that a third of all documents share is no hot group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.llm.corpus import load_documents, stored, texts
from revtrend.operators.joins import spread_join
from revtrend.session import ensure_checkpoint_dir, fresh_work_dir
from revtrend.sources import fs

ANCHOR = 32
#: Windows in a piece after the first and the second cut.
WIDTHS = (24, 1)
STARTS_AT_ONCE = 1 << 20
PLACE_BITS = np.uint64((1 << 24) - 1)
FACTOR = 0x9E3779B97F4A7C15
PIECE = "anchor long, hash long, key long, place long, first long, last long"


def signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def text_key(text: bytes) -> int:
    """64 bits that stand for a whole text; copies share them."""
    return int.from_bytes(hashlib.md5(text).digest()[:8], "little", signed=True)


def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Anchors:
    """Finds the windows of a text and their anchors."""

    def __init__(self, length: int):
        self.length = length
        self.up = _powers(FACTOR, STARTS_AT_ONCE + length)
        self.down = _powers(pow(FACTOR, -1, 1 << 64), STARTS_AT_ONCE + length)
        self.codes = np.random.default_rng(5).integers(1 << 63, size=256, dtype=np.uint64)

    def pieces(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """``anchor hash, its place, first window, last window`` of runs of windows with one anchor."""
        whole = np.frombuffer(text, dtype=np.uint8)
        for start in range(0, len(text) - self.length + 1, STARTS_AT_ONCE):
            part = whole[start : start + STARTS_AT_ONCE + self.length - 1]
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(self.codes[part] * self.up[: len(part)], out=sums[1:])
            grams = (sums[ANCHOR:] - sums[:-ANCHOR]) * self.down[: len(part) - ANCHOR + 1]
            grams ^= grams >> np.uint64(29)
            grams *= np.uint64(0xBF58476D1CE4E5B9)
            grams ^= grams >> np.uint64(32)
            width = self.length - ANCHOR + 1
            rows = -(-len(grams) // width)
            order = np.full(rows * width, np.iinfo(np.uint64).max)
            order[: len(grams)] = (grams & ~PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
            order = order.reshape(rows, width)
            # The least of any window: the end of one row of the table and the start of the next.
            ahead = np.minimum.accumulate(order, axis=1).ravel()
            behind = np.minimum.accumulate(order[:, ::-1], axis=1)[:, ::-1].ravel()
            windows = len(part) - self.length + 1
            place = (np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & PLACE_BITS).astype(np.int64)
            first = np.append(0, np.flatnonzero(np.diff(place)) + 1)
            last = np.append(first[1:], windows) - 1
            at = place[first]
            yield from zip(grams[at].view(np.int64).tolist(), (at + start).tolist(), (first + start).tolist(), (last + start).tolist())


def sketch(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, key, n_bytes, sha256, pieces`` of each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            for rows in range(0, batch.num_rows, 500):
                part = batch.slice(rows, 500)
                found, offsets, keys, sums, sizes = [], [0], [], [], []
                for text in texts(part.column("text")):
                    for anchor, place, first, last in anchors.pieces(text):
                        found.append((anchor, signed(xxhash.xxh3_64_intdigest(text[first : last + length])), place, first, last))
                    offsets.append(len(found))
                    keys.append(text_key(text))
                    sums.append(hashlib.sha256(text).hexdigest())
                    sizes.append(len(text))
                fields = np.array(found, dtype=np.int64).reshape(-1, 5).T.copy()
                pieces = pa.StructArray.from_arrays(list(map(pa.array, fields)), ["anchor", "hash", "place", "first", "last"])
                columns = [part.column("doc_id"), pa.array(keys), pa.array(sizes), pa.array(sums), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "n_bytes", "sha256", "pieces"])

    piece = "array<struct<anchor:long,hash:long,place:long,first:long,last:long>>"
    return docs.mapInArrow(run, f"doc_id long, key long, n_bytes long, sha256 string, pieces {piece}")


def packed_texts(docs: DataFrame) -> DataFrame:
    """``row, key, text`` of each row of ``docs``: its ``doc_id``, 0 for null, and the text compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            found = texts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(list(map(text_key, found)), pa.int64()), pa.array(list(map(pack, found)), pa.binary())], ["row", "key", "text"])

    return docs.select(F.coalesce("doc_id", F.lit(0)).alias("row"), "text").mapInArrow(run, "row long, key long, text binary")


def cut_pieces(open_pieces: DataFrame, sources: DataFrame, length: int, width: int) -> DataFrame:
    """The windows of each piece in smaller pieces of up to ``width``, aligned at the anchor.

    The new ``anchor`` is a hash of what all windows of a full smaller piece would share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in range(batch.num_rows):
                text, found = unpack(batch.column("text")[row].as_py()), []
                for piece in batch.column("pieces")[row].as_py():
                    place, last, seed = piece["place"], piece["last"], piece["anchor"] & (1 << 64) - 1
                    while last >= piece["first"]:
                        step = (place - last) // width
                        lowest, highest = place - step * width - width + 1, place - step * width
                        first = max(piece["first"], lowest)
                        shared = xxhash.xxh3_64_intdigest(text[highest : lowest + length], seed + step & (1 << 64) - 1)
                        whole = xxhash.xxh3_64_intdigest(text[first : last + length], shared)
                        found.append((signed(shared), signed(whole), place, first, last))
                        last = first - 1
                anchor, hashes, place, first, last = map(pa.array, np.array(found, dtype=np.int64).reshape(-1, 5).T.copy())
                key = pa.array([batch.column("key")[row].as_py()] * len(found), pa.int64())
                yield pa.RecordBatch.from_arrays([anchor, hashes, key, place, first, last], ["anchor", "hash", "key", "place", "first", "last"])

    by_text = open_pieces.groupBy("key").agg(F.collect_list(F.struct("anchor", "place", "first", "last")).alias("pieces"))
    return sources.join(by_text, "key").select("key", "text", "pieces").mapInArrow(run, PIECE).distinct()


def kinds_of(pieces: DataFrame) -> DataFrame:
    """Each anchor's different pieces, with how often they occur and one of them."""
    return pieces.groupBy("anchor", "hash").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "place", "first", "last")).alias("one"))


def occurring_again(pieces: DataFrame, kinds: DataFrame) -> DataFrame:
    """``key, first, last`` of the pieces that occur more than once as a whole."""
    return spread_join(pieces, kinds.where("n > 1").select("anchor", "hash"), ["anchor", "hash"]).select("key", "first", "last")


def still_open(kinds: DataFrame) -> DataFrame:
    """One piece of each kind where different pieces share an anchor."""
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    return spread_join(kinds, several, "anchor").select("anchor", "one.*")


class Steps:
    """Stored intermediate tables, each removed once all that reads it is stored too."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = fresh_work_dir(self.spark, name)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = path
        return table

    def remove(self, table: DataFrame) -> None:
        fs.delete(self.spark, self.paths.pop(id(table)))


def _without(text: bytes, windows: list[dict], length: int) -> tuple[int, int, str]:
    """Bytes removed, removed runs, and the SHA-256 of the rest."""
    rest, at, spans, removed = hashlib.sha256(), 0, 0, 0
    reached = -1
    for first, end in sorted((w["first"], w["last"] + length) for w in windows):
        if first > reached:
            spans += 1
            rest.update(text[at:first])
            removed -= first
            if reached >= 0:
                removed += reached
            reached = end
        reached = max(reached, end)
        at = reached
    rest.update(text[at:])
    return removed + max(reached, 0), spans, rest.hexdigest()


def remove_repeated(spark: SparkSession, docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for each row of ``docs(doc_id, text)``.

    Removed is every byte of the UTF-8 text that lies in a string of ``length`` bytes which also
    starts elsewhere in the corpus, in the same text included. Passages do not reach across
    texts. ``n_spans`` counts the removed runs, ``kept_sha256`` is taken of what is left. Null text
    is empty; texts shorter than ``length`` stay whole; repeated rows are copies of each other;
    other columns are ignored; no rows give no rows.
    """
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    steps = Steps(spark)
    sketches = steps.store(sketch(docs, length), "text-sketches")
    found = sketches.select("key", F.explode("pieces").alias("piece")).select("piece.anchor", "piece.hash", "key", "piece.place", "piece.first", "piece.last")
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    pieces = steps.store(spread_join(found, shared, "anchor"), "shared-pieces")
    documents = stored(sketches.drop("pieces"), "text-sizes")
    steps.remove(sketches)

    # One text of each kind that holds a shared anchor is read again, and only those.
    touched = pieces.select("key").distinct()
    rows = documents.select("key", F.coalesce("doc_id", F.lit(0)).alias("row"))
    readers = spread_join(rows, touched, "key").groupBy("key").agg(F.min("row").alias("row"))
    sources = stored(packed_texts(docs).join(readers, ["row", "key"]).select("key", "text"), "shared-texts")
    repeated = []
    for width in (*WIDTHS, None):
        kinds = steps.store(kinds_of(pieces), "text-pieces")
        repeated.append(stored(occurring_again(pieces, kinds).distinct(), "repeated-pieces"))
        steps.remove(pieces)
        if width:
            pieces = steps.store(cut_pieces(still_open(kinds), sources, length, width), "cut-pieces")
        steps.remove(kinds)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = [_without(unpack(t), w, length) for t, w in zip(batch.column("text").to_pylist(), batch.column("windows").to_pylist())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, [pa.int64(), pa.int64(), pa.string()])]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], ["key", "n_removed", "n_spans", "kept"])

    windows = reduce(DataFrame.unionByName, repeated).distinct().groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("windows"))
    changed = sources.join(windows, "key").select("key", "text", "windows").mapInArrow(cut, "key long, n_removed long, n_spans long, kept string")
    return spread_join(documents, changed.dropDuplicates(["key"]), "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept", "sha256").alias("kept_sha256"),
    )


def run_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from all documents what repeats over 400 bytes or more."""
    return remove_repeated(spark, load_documents(spark, data_dir))
