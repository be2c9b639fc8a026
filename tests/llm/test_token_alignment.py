"""Token alignment against tokenizing whole texts one by one."""

import collections
import hashlib
import os
import random

from tokenizers import Tokenizer

from revtrend.llm.packing import letter_bytes
from revtrend.llm.token_alignment import align_tokens, piece_bytes


def brute_force(texts):
    """Rows as the operator returns them, from the two libraries and plain loops."""
    import sentencepiece

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters, pieces = letter_bytes(), piece_bytes(b)
    rows, links_of = [], []
    for doc_id, text in texts:
        whole = f" {text}".encode() if text else b""
        one = a.encode(whole.decode(), add_special_tokens=False).ids if text else []
        two = b.encode(text) if text else []
        one = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in one]
        two = [(i, pieces[i]) for i in two]
        if any(b"".join(x for _, x in side) != whole for side in (one, two)):
            one = two = []
        groups, links, at = [], [], [0, 0]
        held = ([], [])
        rest = [list(one), list(two)]
        while rest[0] or rest[1]:
            side = 0 if at[0] <= at[1] and rest[0] else 1
            token, data = rest[side].pop(0)
            held[side].append(token)
            at[side] += len(data)
            if at[0] == at[1]:
                links.append((held[0][-1], held[1][-1]))
                groups.append("|".join(",".join(map(str, h)) for h in held))
                held = ([], [])
        links_of.append(links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append([doc_id, len(one), len(two), len(groups), len(links), digest])
    count = collections.Counter(p for links in links_of for p in links)
    best = collections.defaultdict(int)
    for (_, y), n in count.items():
        best[y] = max(best[y], n)
    for row, links in zip(rows, links_of):
        row[5:5] = [sum(count[p] == best[p[1]] for p in links), sum(count[p] for p in links)]
    return [tuple(r) for r in rows], count


def test_alignment_equals_brute_force(spark):
    # Made-up texts: white space of all kinds, control tokens, marks of the tokenizers, scripts, long runs.
    parts = ["the", "theatre", " ", "  ", "\n", "\t", " \n", "don't", "Zürich", "東京都", "😀", "<s>", "<|endoftext|>", "▁", " ", "123,456", "...", "é", "\x00", "\r\n", "aaaaaaa"]
    rng = random.Random(3)
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 30))) for _ in range(600)]
    texts += [None, "", " ", "   ", "x", " x", "x ", "the " * 20_000, "b" * 5_000, texts[0]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id int, pairs string").repartition(3)
    found, pairs = align_tokens(spark, docs)
    want, count = brute_force(rows)
    assert sorted(tuple(r) for r in found.collect()) == want
    assert {(r.a_id, r.b_id): r.links for r in pairs.collect()} == count
    assert sum(r[1] == 0 for r in want) > 2


def test_no_documents(spark):
    found, pairs = align_tokens(spark, spark.createDataFrame([], "doc_id long, text string"))
    assert found.collect() == [] and pairs.collect() == []
