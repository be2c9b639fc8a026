"""Align the tokens of two tokenizers over a corpus, as for moving a model from one vocabulary to another.

Both tokenizers cover the same bytes of a text. Places where tokens of both end cut it into groups; the
two tokens that end there are linked. How often two ids are linked over the whole corpus tells which id of
the one vocabulary stands for an id of the other.

The work inside a task is columnar: token lists are flattened, running byte lengths give where each
token ends, and a hash join on text and end finds the links. Spark adds up the partial link counts of
all tasks.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.llm.corpus import load_documents, stored
from revtrend.llm.packing import WordTokens, some_rows

#: Both tokenizers start afresh at a single space before a word, so equal stretches between such places
#: have equal tokens in every text and are tokenized once.
STRETCH = re.compile(r"(?<! )(?= \S)")
BYTES_AT_ONCE = 2_000_000
PAIRS_AT_ONCE = 1_000_000
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for: the mark U+2581 is a space, byte pieces are one byte."""
    pieces = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]


def token_ends(ids: pa.ListArray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The flattened ids with the list each belongs to and the byte where it ends in that list's text."""
    flat, parent = ids.flatten().to_numpy(), pc.list_parent_indices(ids).to_numpy()
    total = np.append(0, np.cumsum(lengths[flat]))
    return flat, parent, total[1:] - total[ids.offsets.to_numpy()[parent]]


def joined(values: np.ndarray | pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Runs of ``values`` as one text each, run ``i`` up to ``ends[i]``."""
    texts = values if isinstance(values, pa.Array) else pc.cast(pa.array(values), pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), texts), separator)


class Aligner:
    """Links the tokens of many stretches of text at once."""

    def __init__(self, bytes_path: str, pieces_path: str):
        self.a = WordTokens(bytes_path).encoding
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.b_bytes = piece_bytes(self.b)
        self.a_bytes = {i: self.a.decode_single_token_bytes(i) for i in self.a._mergeable_ranks.values()}
        self.a_lengths = np.zeros(max(self.a_bytes) + 1, dtype=np.int64)
        self.a_lengths[list(self.a_bytes)] = [len(x) for x in self.a_bytes.values()]
        self.b_lengths = np.array([len(x) for x in self.b_bytes])

    def align(self, stretches: list[str]) -> pa.Table:
        """Per stretch ``same, n_a, n_b, pairs, groups``; each starts with the space that the pieces add.

        ``pairs`` holds the linked ids as one number each, ``groups`` the ids of both sides as text. ``same`` is
        false where the tokens of either side do not give back the stretch.
        """
        a = [self.a.encode_ordinary(s) for s in stretches]
        b = self.b.encode([s[1:] for s in stretches], num_threads=1)
        same = [
            s == b"".join(map(self.a_bytes.__getitem__, x)) == b"".join(map(self.b_bytes.__getitem__, y))
            for s, x, y in zip((s.encode() for s in stretches), a, b)
        ]
        a, b = ([x if ok else [] for x, ok in zip(ids, same)] for ids in (a, b))
        sides = []
        for name, ids, lengths in (("a", a, self.a_lengths), ("b", b, self.b_lengths)):
            flat, parent, end = token_ends(pa.array(ids, pa.list_(pa.int32())), lengths)
            sides.append(pa.table({"text": parent, "end": end, name: flat, f"last_{name}": np.arange(len(flat))}))
        links = sides[0].join(sides[1], ["text", "end"], join_type="inner").sort_by([("text", "ascending"), ("end", "ascending")])
        column = {n: links.column(n).to_numpy() for n in links.column_names}
        groups = pc.binary_join_element_wise(
            *(joined(side.column(n).to_numpy(), column[f"last_{n}"] + 1, ",") for n, side in zip("ab", sides)), "|"
        )
        ends = np.searchsorted(column["text"], np.arange(len(stretches)), side="right")
        pairs = column["a"].astype(np.int64) * len(self.b_bytes) + column["b"]
        offsets = pa.array(np.append(0, ends), pa.int32())
        columns = [same, [len(x) for x in a], [len(x) for x in b], pa.ListArray.from_arrays(offsets, pa.array(pairs)), joined(groups, ends, ";")]
        return pa.table(dict(zip(["same", "n_a", "n_b", "pairs", "groups"], columns)))


@lru_cache(maxsize=1)
def aligner(bytes_path: str, pieces_path: str) -> Aligner:
    """One pair of tokenizers for all tasks of a Python worker."""
    return Aligner(bytes_path, pieces_path)


def align_texts(texts: list[str | None], tokens: Aligner) -> pa.Table:
    """Per text ``n_a, n_b, n_groups, n_links, groups_sha256, pairs``; zeros where there are no tokens."""
    known: dict[str, int] = {}
    places = [np.array([known.setdefault(s, len(known)) for s in STRETCH.split(f" {t}") if s] if t else [], dtype=np.int64) for t in texts]
    found = tokens.align(list(known))
    same = found.column("same").to_numpy()
    places = [p if same[p].all() else p[:0] for p in places]
    ends = np.cumsum([len(p) for p in places])
    table = found.take(pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *places])))
    pairs = table.column("pairs").combine_chunks()
    pair_ends = pairs.offsets.to_numpy()[np.append(0, ends)] - pairs.offsets[0].as_py()
    codes = pairs.flatten().to_numpy()
    totals = {n: np.diff(np.append(0, np.cumsum(table.column(n).to_numpy()))[np.append(0, ends)]) for n in ("n_a", "n_b")}
    groups = joined(table.column("groups").combine_chunks(), ends, ";").to_pylist()
    links = np.diff(pair_ends).astype(np.int64)
    # All links of a text as bytes, 4 for each where the two vocabularies allow it.
    kind = np.uint32 if len(tokens.a_lengths) * len(tokens.b_bytes) < 1 << 32 else np.int64
    packed = [codes[i:j].astype(kind).tobytes() for i, j in zip(pair_ends[:-1], pair_ends[1:])]
    digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
    columns = totals | {"n_groups": links, "n_links": links, "groups_sha256": digests, "pairs": pa.array(packed, pa.binary())}
    return pa.table(columns)


def linked(packed: pa.Array, links: np.ndarray) -> np.ndarray:
    """The link numbers of all texts of a batch, one after the other."""
    data, n = b"".join(packed.to_pylist()), int(links.sum())
    return np.frombuffer(data, dtype=np.uint32 if len(data) == 4 * n else np.int64)


def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``pair, links``: the links of each pair of ids in a partition, passed on when many pairs are held."""
    held = pa.table({"pair": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
    for batch in some_rows(batches, "pairs", BYTES_AT_ONCE):
        pairs = linked(batch.column("pairs"), batch.column("n_links").to_numpy()).astype(np.int64)
        both = pa.concat_tables([held, pa.table({"pair": pairs, "links": np.ones(len(pairs), dtype=np.int64)})])
        held = both.group_by("pair").aggregate([("links", "sum")]).rename_columns(["pair", "links"])
        if held.num_rows > PAIRS_AT_ONCE:
            yield from held.to_batches()
            held = held.slice(0, 0)
    yield from held.to_batches()


def align_tokens(
    spark: SparkSession, docs: DataFrame, bytes_path: str | None = None, pieces_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every row of ``docs(doc_id, text)``: a table of documents and one of linked ids.

    Documents: ``doc_id, n_a, n_b`` tokens of both tokenizers, ``n_groups, n_links``, ``n_best`` links whose pair is
    the most frequent for its second id (ties included), ``count_sum`` (the corpus-wide links of each
    link's pair, added up) and ``groups_sha256``, a digest of ids by group. Linked ids: ``a_id, b_id, links, best``.

    A text is taken with a space before it, as the second tokenizer adds one. Control tokens named in a text are
    plain text. Null and empty texts, and texts that the tokens of either side do not give back, have no
    tokens: zeros and an empty digest. Repeated rows count as often as they occur; other columns are
    ignored; no rows give no rows.

    ``bytes_path`` is a byte-level BPE file of the ``tokenizers`` library, ``pieces_path`` a SentencePiece model with
    byte fallback, both readable on every executor; by default the files ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    paths = [p or os.path.join(os.environ["TOKENIZER_DIR"], n) for p, n in ((bytes_path, "byte_bpe_50k.json"), (pieces_path, "piece_bpe_32k.model"))]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in some_rows(batches, "text", BYTES_AT_ONCE):
            table = align_texts(batch.column("text").to_pylist(), aligner(*paths))
            yield from table.add_column(0, "doc_id", batch.column("doc_id")).combine_chunks().to_batches()

    schema = ", ".join(f"{c} long" for c in ["doc_id", *COUNTS]) + ", groups_sha256 string, pairs binary"
    aligned = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, schema), "aligned-tokens")
    n_b = sentencepiece.SentencePieceProcessor(model_file=paths[1]).get_piece_size()
    by_pair = aligned.select("n_links", "pairs").mapInArrow(partial_counts, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    # Of two linked tokens the shorter ends the longer, so a vocabulary allows no more pairs than it has
    # bytes: under a million here, however large the corpus.
    counts = by_pair.orderBy("pair").toArrow()
    pair, links = counts.column("pair").to_numpy(), counts.column("links").to_numpy()
    highest = np.zeros(n_b, dtype=np.int64)
    np.maximum.at(highest, pair % n_b, links)
    table = spark.sparkContext.broadcast((pair, links, links == highest[pair % n_b]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, links, best = table.value
        for batch in some_rows(batches, "pairs", BYTES_AT_ONCE):
            n = batch.column("n_links").to_numpy()
            place = np.searchsorted(known, linked(batch.column("pairs"), n))
            ends = np.append(0, np.cumsum(n))
            sums = {"n_best": best[place], "count_sum": links[place]}
            sums = {k: np.diff(np.append(0, np.cumsum(v, dtype=np.int64))[ends]) for k, v in sums.items()}
            columns = {c: batch.column(c) for c in ["doc_id", *COUNTS]} | sums | {"groups_sha256": batch.column("groups_sha256")}
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(f"{c} long" for c in ["doc_id", *COUNTS, "n_best", "count_sum"]) + ", groups_sha256 string"
    pairs = spark.createDataFrame(pa.table({"a_id": pair // n_b, "b_id": pair % n_b, "links": links, "best": table.value[2]}))
    return aligned.mapInArrow(rate, schema), pairs


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return align_tokens(spark, load_documents(spark, data_dir))[0]
