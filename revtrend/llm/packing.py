"""Pack tokenized documents into training sequences: concatenate and cut.

All documents form one long run of tokens, cut every ``sequence_tokens``. The first pass
tokenizes each document once, notes the tokens before it in its partition and stores both.
Prefix sums over the partitions' totals, one number per partition, turn these into places in
the whole run. The second pass cuts each document at the sequence borders on its own, so no
order has to be kept and no sequence is gathered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.llm.corpus import load_documents, stored

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BYTES_AT_ONCE = 8_000_000
PIECES_AT_ONCE = 2_000


def letter_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level BPE vocabulary stands for: printable ones stand
    for themselves, the other bytes are written with the characters from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("\xa1"), ord("\xac") + 1), *range(ord("\xae"), ord("\xff") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def added_pattern(token: dict) -> str:
    """Finds an entry of ``added_tokens``, with the white space that it takes in, as a group."""
    text = re.escape(token["content"])
    if token.get("single_word"):
        text = rf"(?<!\w){text}(?!\w)"
    return (r"\s*" if token.get("lstrip") else "") + f"({text})" + (r"\s*" if token.get("rstrip") else "")


class WordTokens:
    """Tokenizes many texts at once, each distinct word only once.

    A byte-level BPE tokenizer starts afresh at a single space before a word, so the ids of a text
    are those of its words, each with the space before it. A text that names added tokens of the file,
    such as control tokens, is cut there: they keep their ids, and what lies between is tokenized by itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, added = content["model"]["vocab"], content.get("added_tokens") or []
        letters = letter_bytes()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if all(c in letters for c in token)}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        # Of added tokens that start at the same place, the longest counts.
        self.added = sorted((t for t in added if t["content"]), key=lambda t: -len(t["content"]))
        self.added_pattern = re.compile("|".join(map(added_pattern, self.added))) if self.added else None
        size = max([*ranks.values(), *(t["id"] for t in self.added)]) + 1
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.opens_word = np.zeros(size, dtype=bool)
        self.opens_word[[i for token, i in ranks.items() if token.startswith(b" ")]] = True

    def ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text).astype(self.kind) if text else np.zeros(0, dtype=self.kind)

    def whole(self, text: str) -> np.ndarray:
        """Ids of a text that may name added tokens."""
        parts, end = [], 0
        for match in self.added_pattern.finditer(text) if self.added_pattern else []:
            parts += [self.ids(text[end : match.start()]), np.array([self.added[match.lastindex - 1]["id"]], dtype=self.kind)]
            end = match.end()
        return np.concatenate([*parts, self.ids(text[end:])])

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Ids of each text; null is empty."""
        parts = pc.split_pattern(pc.fill_null(texts, ""), " ")
        words = parts.flatten().dictionary_encode()
        distinct, index = words.dictionary, words.indices.to_numpy()
        starts = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        # Next to more white space the split differs, so such texts are tokenized as a whole.
        wide = pc.or_(pc.equal(distinct, ""), pc.not_equal(pc.utf8_trim_whitespace(distinct), distinct)).to_numpy(zero_copy_only=False)
        ids = self.ids("".join([" " + w if w and not odd else " x" for w, odd in zip(distinct.to_pylist(), wide.tolist())]))
        bounds = np.append(np.flatnonzero(self.opens_word[ids]), len(ids)) * self.kind.itemsize
        by_word = pa.Array.from_buffers(pa.large_binary(), len(distinct), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids)])
        placed = by_word.take(words.indices)
        ends, data = np.frombuffer(placed.buffers()[1], dtype=np.int64, count=len(index) + 1), placed.buffers()[2]
        data = data.to_pybytes() if data else b""
        any_wide = np.logical_or.reduceat(wide[index], starts[:-1]) if len(index) else np.zeros(0, dtype=bool)
        for token in self.added:
            any_wide = any_wide | pc.fill_null(pc.match_substring(texts, token["content"]), False).to_numpy(zero_copy_only=False)
        found = []
        for i, (start, end, odd) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), any_wide)):
            if odd:
                found.append(self.whole(texts[i].as_py() or "").tobytes())
            else:
                found.append(self.ids(distinct[int(index[start])].as_py()).tobytes() + data[ends[start + 1] : ends[end]])
        return found


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokens(path)


def some_rows(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``most_bytes`` bytes of ``column``."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // most_bytes)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id, part, before, tokens, ids``: each document's token ids, ``end_id`` last, as
    little-endian bytes, and how many tokens come before it in partition ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before = word_tokens(tokenizer_path), 0
        part, end = TaskContext.get().partitionId(), np.array([end_id], dtype=words.kind).tobytes()
        for batch in some_rows(batches, "text"):
            ids = [found + end for found in words.encode(batch.column("text"))]
            tokens = np.array([len(x) // len(end) for x in ids], dtype=np.int64)
            ends = before + np.cumsum(tokens)
            columns = [batch.column("doc_id"), pa.array(np.full(len(ids), part)), pa.array(ends - tokens), pa.array(tokens), pa.array(ids, pa.binary())]
            before = int(ends[-1]) if len(ends) else before
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "before", "tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, part long, before long, tokens long, ids binary")


def pack(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None, sequence_tokens: int = 2048, end_id: int = 1
) -> DataFrame:
    """The pieces of all rows of ``docs(doc_id, text)`` in sequences of ``sequence_tokens`` tokens.

    ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``: tokens ``start`` up to
    ``start + length`` of the document lie at ``offset`` in sequence ``sequence_id``; ``ids`` holds
    them as little-endian unsigned 32-bit numbers. Only the last sequence is not full. Null
    text is empty, and an empty text is the single token ``end_id``. Repeated rows are packed
    as often as they occur; other columns are ignored; no rows give no rows.

    ``tokenizer_path`` is a byte-level BPE file in the format of the ``tokenizers`` library, with
    ids in merge order, that every executor can read; by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenized = stored(tokenize(docs, path, end_id), "tokens")
    totals = tokenized.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").toArrow()
    parts, sums = totals.column("part").to_numpy(), totals.column("tokens").to_numpy()
    first = np.zeros(int(parts[-1]) + 1 if len(parts) else 0, dtype=np.int64)
    first[parts] = np.cumsum(sums) - sums

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = first[batch.column("part").to_numpy()] + batch.column("before").to_numpy()
            tokens = batch.column("tokens").to_numpy()
            last = (place + tokens - 1) // sequence_tokens
            pieces = last - place // sequence_tokens + 1
            for rows in np.split(np.arange(len(tokens)), np.flatnonzero(np.diff(np.cumsum(pieces) // PIECES_AT_ONCE)) + 1):
                row = np.repeat(rows, pieces[rows])
                nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces[rows]) - pieces[rows], pieces[rows])
                sequence = place[row] // sequence_tokens + nth
                begin = np.maximum(place[row], sequence * sequence_tokens)
                end = np.minimum(place[row] + tokens[row], (sequence + 1) * sequence_tokens)
                start = begin - place[row]
                whole = {i: np.frombuffer(batch.column("ids")[i].as_buffer(), dtype=f"<u{len(batch.column('ids')[i].as_buffer()) // tokens[i]}") for i in rows.tolist()}
                ids = [whole[i][a:b].astype("<u4").tobytes() for i, a, b in zip(row.tolist(), start.tolist(), (end - place[row]).tolist())]
                columns = [batch.column("doc_id").take(pa.array(row)), start, end - begin, tokens[row], sequence, begin % sequence_tokens, pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return tokenized.mapInArrow(run, ", ".join(f"{c} long" for c in names[:-1]) + ", ids binary")


def packed_digest(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their token ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed_digest(pack(spark, load_documents(spark, data_dir)))
