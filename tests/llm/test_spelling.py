"""Spelling variants against a comparison of all words with all words."""

import collections
import random
import re

from revtrend.llm.spelling import near_words, spelling_variants


def one_error(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def brute_force(texts):
    counts = collections.Counter()
    for text in texts:
        counts.update("".join(c.lower() if c.isascii() else c for c in run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_error(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None))
    return rows


def made_up_texts():
    """Made-up words with one to three errors, so that chains of forms arise; odd characters, cases and texts."""
    rng = random.Random(5)
    alphabet = "abÉéß×"
    texts = [None, "", "abc", "x" * 3000 + " " + "x" * 2999, "x" * 3000, "x" * 3000, "x" * 2999, "x" * 2999]
    for _ in range(120):
        word = "".join(rng.choice(alphabet) for _ in range(rng.randrange(4, 9)))
        for errors in range(3):
            texts.append(", ".join([word.upper() if errors == 1 and word.isascii() else word] * rng.choice([2, 3, 4, 7, 15, 40])))
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", rng.choice(alphabet), word[i] * 2]) + word[i + 1 :]
    return texts


def test_variants_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int").repartition(3)
    found = {tuple(r) for r in spelling_variants(spark, docs).collect()}
    want = brute_force(texts)
    assert found == want and any(r[1] and r[1] != r[2] for r in want)


def test_a_large_group_is_compared_in_blocks(spark):
    # Made-up words with one common start: all in one group, which becomes many small blocks.
    rng = random.Random(6)
    words = list({"start" + "".join(rng.choice("abcd") for _ in range(rng.randrange(3, 6))) for _ in range(300)})
    table = spark.createDataFrame([(w, rng.randrange(3, 9)) for w in words], "word string, n long")
    counts = dict(table.collect())
    want = {w: [v for v in words if one_error(w, v)] for w in words}
    for block_words in (7, 1000):
        got = {r.word: (r.n_near, r.form) for r in near_words(table, 5, block_words).collect()}
        assert got == {w: (len(v), min(v, key=lambda x: (-counts[x], x))) for w, v in want.items() if v}


def test_no_documents(spark):
    assert spelling_variants(spark, spark.createDataFrame([], "doc_id long, text string")).collect() == []
