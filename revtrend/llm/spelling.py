"""Group the spelling variants of a corpus: words one typing error apart, led by the most frequent.

Two words are near if one inserted, deleted or replaced character turns one into the other. Then their
common start and common end together are at least as long as the longer word less one, so one
of the two covers half of the shorter word. Words are therefore dealt out by their first and by their
last half, and compared within such a group only: as padded matrices of characters, block
against block. A large group is cut into many blocks, whose pairs are spread over tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.llm.corpus import numbers, stored, whole_groups
from revtrend.operators.joins import spread_join

LETTERS = "[A-Za-zÀ-ÿ]+"
WORDS_AT_ONCE = 300_000
ROWS_AT_ONCE = 256


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3, letters: str = LETTERS) -> DataFrame:
    """``word, n``: runs of ``letters`` in all texts, A-Z in lower case, with their occurrences."""
    runs = re.compile(letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def taken() -> pa.RecordBatch:
            long = {w: n for w, n in held.items() if len(w) >= min_length}
            held.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(long.keys(), pa.string()), "n": pa.array(long.values(), pa.int64())})

        for batch in batches:
            for text in batch.column("text").to_pylist():
                if text:
                    # Lower case by bytes changes A-Z only.
                    held.update(runs.findall(text.encode().lower().decode()))
                if len(held) > WORDS_AT_ONCE:
                    yield taken()
        yield taken()

    partial = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def halves(words: DataFrame, min_length: int) -> DataFrame:
    """Each word in the groups where it can meet a near one: ``kind, half, word, n``.

    A group is for pairs whose shorter word has ``kind // 2`` characters; even kinds share the first half of
    that length, odd kinds the last. A word may be the shorter or, by one character, the longer of a pair.
    """
    length = F.length("word")
    shorter = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where(F.col("size") >= min_length)
    half = F.floor(F.col("size") / 2).cast("int")
    sides = F.array(
        F.struct((2 * F.col("size")).alias("kind"), F.xxhash64(F.substring("word", F.lit(1), half)).alias("half")),
        F.struct((2 * F.col("size") + 1).alias("kind"), F.xxhash64(F.right("word", half)).alias("half")),
    )
    return shorter.select(F.inline(sides), "word", "n")


def block_pairs(groups: DataFrame, block_words: int) -> DataFrame:
    """Every group cut into blocks of about ``block_words`` words, each row repeated for all pairs of blocks
    that its own is in: ``kind, half, one, other, block, word, n``."""
    sizes = groups.groupBy("kind", "half").agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > 1)
    blocks = F.ceil(F.col("words") / block_words).cast("int")
    placed = spread_join(groups, sizes.withColumn("blocks", blocks), ["kind", "half"]).withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    paired = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return paired.select("kind", "half", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "block", "word", "n")


def characters(words: list[str], width: int) -> np.ndarray:
    """Words as rows of code points, padded with zeros; one byte each where that is enough."""
    codes = np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)
    return codes.astype(np.uint8) if codes.max(initial=0) < 256 else codes


def common(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many first characters, up to ``most``, each row of ``a`` shares with each row of ``b``."""
    length, alike = np.zeros((len(a), len(b)), dtype=np.int32), np.ones((len(a), len(b)), dtype=bool)
    for i in range(most):
        alike &= a[:, i, None] == b[None, :, i]
        if not alike.any():
            break
        length += alike
    return length


class Side:
    """The words of one length in a block, the most frequent first."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, length: int):
        order = np.lexsort((words, -counts))
        self.words, self.counts = words[order], counts[order]
        self.start = characters(self.words.tolist(), length)
        self.end = self.start[:, ::-1]


def near_matrix(a: Side, b: Side, kind: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For some rows of ``a`` at a time, which words of ``b`` are one error away. ``a`` holds shorter or equally long words."""
    shorter, by_end = divmod(kind, 2)
    longer = b.start.shape[1]
    for at in range(0, len(a.words), ROWS_AT_ONCE):
        rows = slice(at, at + ROWS_AT_ONCE)
        first = common(a.start[rows], b.start, shorter)
        near = first + common(a.end[rows], b.end, shorter) >= longer - 1
        if by_end:
            near &= first < shorter // 2  # the others meet by their first half
        if longer == shorter:
            near &= a.words[rows, None] != b.words[None, :]
        yield rows, near


def best_of(near: np.ndarray, of: Side, by: Side) -> dict[str, np.ndarray]:
    """For each word of ``of`` with a near one in ``by``: how many, and the most frequent."""
    found = near.sum(axis=1)
    some = found > 0
    best = near[some].argmax(axis=1)
    return {"word": of.words[some], "near": found[some], "form_n": by.counts[best], "form": by.words[best]}


def near_words(words: DataFrame, min_length: int, block_words: int = 2_000) -> DataFrame:
    """``word, n_near, form, form_n`` for each of ``words(word, n)`` with near ones: their number and the
    most frequent of them, of equally frequent ones the first in code-point order."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["kind", "half", "one", "other"]
        for table in whole_groups(batches, keys, rows=20_000):
            columns = [numbers(table, k) for k in keys]
            new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            bounds = np.concatenate([[0], np.flatnonzero(new) + 1, [len(table)]])
            text, n, block = np.array(table.column("word").to_pylist(), dtype=object), numbers(table, "n"), numbers(table, "block")
            length = np.array([len(w) for w in text])
            for start, end in zip(bounds[:-1], bounds[1:]):
                kind, one, other = int(columns[0][start]), columns[2][start], columns[3][start]
                size, group = kind // 2, slice(start, end)

                def side(b: int, of: int) -> Side:
                    own = (block[group] == b) & (length[group] == of)
                    return Side(text[group][own], n[group][own], of)

                short, pairs = side(one, size), []
                pairs.append((short, short if one == other else side(other, size)))
                pairs.append((short, side(other, size + 1)))
                if one != other:
                    pairs.append((pairs[0][1], side(one, size + 1)))
                for a, b in pairs:
                    if len(a.words) and len(b.words):
                        yield from found(a, b, kind)

    def found(a: Side, b: Side, kind: int) -> Iterator[pa.RecordBatch]:
        for rows, near in near_matrix(a, b, kind):
            part = Side.__new__(Side)
            part.words, part.counts = a.words[rows], a.counts[rows]
            results = [best_of(near, part, b)] + ([] if a is b else [best_of(near.T, b, part)])
            for r in results:
                if len(r["word"]):
                    yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.string() if k in ("word", "form") else pa.int64()) for k, v in r.items()})

    groups = block_pairs(halves(words, min_length), block_words)
    keys = ["kind", "half", "one", "other"]
    met = groups.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "word string, near long, form_n long, form string")
    first = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    best = met.groupBy("word").agg(F.sum("near").alias("n_near"), first.alias("best"))
    return best.select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def last_forms(links: DataFrame) -> DataFrame:
    """``word, root``: where following ``links(word, form)`` ends. Each round doubles the steps followed."""
    roots = stored(links.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = spread_join(roots, further, "root", "left")
        roots = stored(longer.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(
    spark: SparkSession, docs: DataFrame, min_length: int = 5, min_count: int = 3, times_as_frequent: float = 2, letters: str = LETTERS
) -> DataFrame:
    """The words of all rows of ``docs(text)`` with the spelling they are a variant of.

    ``word, form, root, n, n_near, form_n``: a word is a run of ``letters``, A-Z in lower case, of at least
    ``min_length`` characters that occurs ``min_count`` times or more. ``n_near`` counts the words one typing
    error away. ``form`` is the most frequent of them if it is ``times_as_frequent`` as the word, else null;
    ``root`` is the last form reached from the word, or the word itself. Equally frequent near words: the
    first in code-point order counts.

    Null and empty texts have no words. Repeated rows count as often as they occur; other columns are
    ignored; no rows give no rows.
    """
    words = stored(word_counts(docs, min_length, min_count, letters), "words")
    near = near_words(words, min_length)
    leads = F.col("form_n") >= F.col("n") * times_as_frequent
    rated = words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("form_n")).alias("form_n")
    )
    rated = stored(rated, "spelling-forms")
    roots = last_forms(rated.where(F.col("form").isNotNull()))
    return rated.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
