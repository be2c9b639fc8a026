"""Corpus operators against brute force, round trips and labelled rows, on small made-up tables."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from revtrend.llm import (
    boosted_trees,
    embedding_forest,
    gray_index,
    licenses,
    mixing,
    packing,
    pseudonyms,
    quality,
    repeated_text,
    simhash,
    toxicity,
    url_filter,
)
from revtrend.llm.corpus import load_documents
from revtrend.sources.tables import read_table, table_path
from tests.conftest import data_root

DOCS = "doc_id long, text string, source string, key string, copies int, n long"


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts: copies, near copies, a shared passage, nulls, blanks and clashing columns.
    rng = random.Random(3)
    passage, long = words(rng, 150), words(rng, 20_000)
    texts = [words(rng, rng.randrange(1, 300)) for _ in range(60)]
    texts += [texts[0]] * 4 + [texts[1] + " end", "start " + texts[1], None, None, "", " \n ", "one", "one two", "a" * 1000, long]
    texts += [words(rng, 30) + " " + passage + " " + words(rng, 20) for _ in range(5)]
    texts += ["call +1 (988) 555-2485\nLicensed under the Apache License, Version 2.0. " + words(rng, 60)]
    rows = [(i, t, [None, "", "a", "b", "ü"][i % 5], "x", 1, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5], rows[5]], DOCS).repartition(5).cache()


def components(codes, close):
    label = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(codes):
            for j, y in enumerate(codes):
                if label[j] < label[i] and close(x, y):
                    label[i], changed = label[j], True
    return label


def test_fingerprints_match_the_engine_hash(spark, docs):
    text = " ".join(["The", "cat", "SAT", "on", "Ä", "the", "cat", "sat"])
    low = text.replace("T", "t").replace("SA", "sa").split(" ")
    grams = [" ".join(low[i : i + 3]) for i in range(len(low) - 2)]
    hashes = [r.h & (1 << 64) - 1 for r in spark.createDataFrame([(g,) for g in grams], "g string").select(F.xxhash64("g").alias("h")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 3) == want
    assert simhash.fingerprint(b" \n", 3) == 0


def test_gray_index_equals_all_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(1 << 63, size=40, dtype=np.uint64)
    near = base[rng.integers(40, size=400)] ^ (np.uint64(1) << rng.integers(64, size=400, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(64, size=400, dtype=np.uint64))
    codes = np.unique(np.concatenate([base, near]))
    groups = rng.integers(2, size=len(codes))
    src, dst = gray_index.close_classes(groups, codes, 3)
    place = {c: i for i, c in enumerate(codes.tolist())}
    got = gray_index.merge(np.arange(len(codes)), np.array([place[c] for c in src.tolist()]), np.array([place[c] for c in dst.tolist()]))
    a, b = np.nonzero((np.bitwise_count(codes[:, None] ^ codes[None]) <= 3) & (groups[:, None] == groups[None]))
    assert np.array_equal(got, gray_index.merge(np.arange(len(codes)), a, b))


def test_close_codes_always_share_a_mask():
    rng, found = random.Random(2), simhash.masks(3)
    for _ in range(2000):
        flipped = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(flipped & m == 0 for m in found)


def test_near_duplicate_groups_equal_brute_force(spark, docs):
    got = simhash.near_duplicate_groups(spark, docs).collect()
    assert len(got) == docs.count()
    codes = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in got}
    ids = sorted(codes)
    label = components([codes[i] for i in ids], lambda x, y: (x ^ y).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in got} == {i: ids[c] for i, c in zip(ids, label)}
    kept = simhash.keep_first_of_group(spark, docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {ids[c] for c in label}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 16))
    vectors = np.concatenate([centres[rng.integers(60, size=900)] + 0.22 * rng.standard_normal((900, 16)), centres[:40], centres[:40]])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    rows += [(len(vectors) + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, links int")
    got = {r.vec_id: r for r in embedding_forest.near_duplicate_vectors(spark, table, leaf_rows=60).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    want = linked.sum(axis=1) - 1
    links = np.array([got[i].n_links for i in range(len(vectors))])
    assert (links <= want).all() and links.sum() >= 0.97 * want.sum()
    for i in range(len(vectors), len(rows)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_toxicity_on_held_out_labels(spark):
    tables = os.path.join(data_root(), "sf0.1")
    corpus, labels = load_documents(spark, tables), toxicity.load_labels(spark, tables)
    seen = labels.where("doc_id % 2 = 0")
    model = toxicity.train_chain(spark, corpus, seen, toxicity.LABELS)
    rows = toxicity.score_documents(spark, corpus, model, toxicity.LABELS).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    toxic = [r.rejected for r in rows if r.toxic]
    clean = [r.rejected for r in rows if not r.toxic]
    assert sum(toxic) >= 0.88 * len(toxic) and sum(clean) <= 0.012 * len(clean)


def test_document_statistics():
    text = "a b c a b c\nx x\nx x\n\n \nÄ# b"
    n, chars, symbols, dup, repeats = quality.statistics(text.encode())[:5]
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    assert (n, chars, symbols, dup, repeats) == (len(found), sum(map(len, found)), 1, 1, len(covered))
    assert quality.statistics(b"") == [0] * len(quality.COUNTS)


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(6)
    x = rng.random((3000, 3))
    y = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + 0.2 * rng.standard_normal(3000)) < 0.5).astype(float)
    model = boosted_trees.fit_trees(x, y, [-1, 0, 1])
    assert ((model.score(x) > 0) == y).mean() > 0.85
    for feature, direction in ((0, -1), (2, 1)):
        line = np.tile(rng.random((50, 1, 3)), (1, 40, 1))
        line[:, :, feature] = np.linspace(0, 1, 40)
        steps = np.diff(model.score(line.reshape(-1, 3)).reshape(50, 40), axis=1) * direction
        assert steps.min() >= -1e-9


def test_quality_on_held_out_labels(spark, sf001):
    corpus, labels = load_documents(spark, sf001), read_table(spark, table_path(sf001, "labels"))
    model = quality.train_quality(corpus, labels.where("doc_id % 2 = 0"))
    rows = quality.judge_documents(spark, corpus, model).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.97


def test_notices_are_found_where_they_are(spark, docs):
    text = "intro rights the\nThis work is licensed under the GNU General Public License,\nversion 3. All rights reserved. " + "the license of all " * 5
    table = spark.createDataFrame([(1, text), (2, "Released under the MIT License " * 3), (3, None), (4, "")], "doc_id long, text string")
    got = licenses.find_notices(table).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in got] == [(1, "GPL-3.0"), (1, "all-rights-reserved"), (2, "MIT"), (2, "MIT"), (2, "MIT")]
    assert got[0].notice == "This work is licensed under the GNU General Public License,\nversion 3" == text[got[0].start : got[0].end]


def test_licence_texts_and_own_templates_are_found(spark):
    rest = " some other words of the document" * 20
    table = spark.createDataFrame([(i, f"{rest} {re.sub('[{}]', '', t)} {rest}") for i, t in enumerate(licenses.TEXTS.values())], "doc_id long, text string")
    assert [r.license for r in licenses.find_notices(table).orderBy("doc_id").collect()] == list(licenses.TEXTS)
    own = licenses.find_notices(spark.createDataFrame([(1, "x Free for every reader y")], "doc_id long, text string"), {"own": "free for every reader"})
    assert [(r.license, r.notice) for r in own.collect()] == [("own", "Free for every reader")]


def test_a_dense_group_larger_than_many_leaves_keeps_its_links(spark, monkeypatch):
    # A third of all vectors are distinct near copies of each other, 30 leaves' worth; small blocks.
    monkeypatch.setattr(embedding_forest, "BLOCK_ROWS", 900)
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((9_000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::3] = vectors[0] + 0.35 * rng.standard_normal((3_000, 24)) / np.sqrt(24)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = embedding_forest.near_duplicate_vectors(spark, table, leaf_rows=100, sample_rows=3_000).orderBy("vec_id").collect()
    links = np.array([r.n_links for r in rows])
    assert (links <= want).all() and links.sum() >= 0.97 * want.sum() and want.max() > 2_000


# Made-up notices, each a word or two away from another licence's.
NEAR_MISSES = [
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "AGPL-3.0"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
     "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", "LGPL-2.1"),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation; either version 1 of the License, or (at your option) any later version.", None),
    ("Released under the GPL License", None),
    ("Released under the MIT License", "MIT"),
    ("Licensed under CC BY-ND 4.0", "CC-BY-ND-4.0"),
    ("Licensed under CC BY 3.0", None),
    ("Licensed under the Apache License, Version 1.1", None),
    ("Licensed under the Apache License, Version 2", "Apache-2.0"),
    ("This work is licensed under the GNU Library General Public License, version 2", None),
    ("Released under the BSD 4-Clause License", None),
    ("Released under the BSD 2-Clause License", "BSD-2-Clause"),
]


def test_a_licence_is_never_taken_for_another(spark):
    texts = [t for t, _ in NEAR_MISSES] + [None, "", "word " * 100_000 + NEAR_MISSES[0][0], NEAR_MISSES[0][0]]
    want = [(i, name) for i, (_, name) in enumerate(NEAR_MISSES) if name] + [(len(texts) - 2, "AGPL-3.0"), (len(texts) - 1, "AGPL-3.0")]
    found = licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in found] == want


def test_packing_round_trip(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["  a  b", "a\n b \tc", "x y  ", "don't 12 3a!!", "日本 é"]
    # Made-up texts that name a control token.
    odd += ["<|endoftext|>", "one two <|endoftext|> three", "a<|endoftext|><|endoftext|>b  <|endoftext|>  c", "<|endoftext| > x"]
    more = spark.createDataFrame([(1000 + i, t, "", "", 1, 1) for i, t in enumerate(odd)], DOCS)
    table = docs.unionByName(more)
    pieces = packing.pack(spark, table, sequence_tokens=64).collect()
    run = sorted(pieces, key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for r in run:
        assert (r.sequence_id * 64 + r.offset, len(r.ids)) == (at, 4 * r.length) and r.offset + r.length <= 64
        at += r.length
    want = sorted((d.doc_id, tuple(tokenizer.encode(d.text or "", add_special_tokens=False).ids) + (1,)) for d in table.collect())
    got, ids = [], []
    for r in run:
        ids += np.frombuffer(r.ids, dtype="<u4").tolist()
        if r.start + r.length == r.doc_tokens:
            got.append((r.doc_id, tuple(ids)))
            ids = []
    assert sorted(got) == want
    digest = packing.packed_digest(spark.createDataFrame([run[0]], "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))
    assert digest.first().ids_crc32 == zlib.crc32(run[0].ids)


def test_repeated_text_equals_brute_force(spark, docs):
    length = 400
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    count = {}
    for _, b in rows:
        for i in range(len(b) - length + 1):
            h = hash(b[i : i + length])
            count[h] = count.get(h, 0) + 1
    want = []
    for doc, b in rows:
        gone = np.zeros(len(b) + 1, dtype=bool)
        for i in range(len(b) - length + 1):
            if count[hash(b[i : i + length])] > 1:
                gone[i : i + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want.append((doc, len(b), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-1])[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    got = [tuple(r) for r in repeated_text.remove_repeated(spark, docs, length).collect()]
    assert sorted(got) == sorted(want) and sum(w[2] for w in want) > 3000


def test_mix_meets_its_targets(spark, docs):
    rows = mixing.mix_copies(spark, docs).collect()
    again = mixing.mix_copies(spark, docs.repartition(3)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again)) and len(rows) == docs.count()
    size = {r.doc_id: len((r.text or "").encode().split()) for r in docs.collect()}
    assert all(r["size"] == size[r.doc_id] and r.copies <= 2 for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault((r.source_size, r.target), []).append((r["size"], r["size"] * r.copies))
    assert len(by_source) == 5 and sum(t for _, t in by_source) == pytest.approx(1.5 * sum(s for s, _ in by_source))
    for (whole, target), taken in by_source.items():
        longest = max(size for size, _ in taken)
        slack = longest / 2 if 2 * longest > whole else 0.02 * target + 5
        assert target <= 2 * whole and abs(sum(t for _, t in taken) - target) <= slack
    assert mixing.mixed(spark, docs).columns == docs.columns


def test_targets_fill_by_weight(spark):
    sources = spark.createDataFrame([("=a", 100), ("=b", 100), ("=c", 1000), ("", 0)], "key string, source_size long")
    got = {r.key: r.target for r in mixing.source_targets(sources, [3.0, 1.0, 2.0], 1.5, 2.0).collect()}
    assert got == pytest.approx({"=a": 200, "=b": 200, "=c": 1400, "": 0})


def test_rates_equal_a_plain_search(spark):
    """Bisection on the tilt of every source and range of lengths gives the same rates."""
    sizes = {"=a": [1, 3, 3, 5, 7, 100, 127, 4000], "=b": [64, 65, 90, 127, 0], "=full": [5, 6], "=none": [4]}
    wanted = {"=a": 0.3, "=b": 1.7, "=full": 2.0, "=none": 0.0}
    groups = spark.createDataFrame([(k, s, 2) for k, v in sizes.items() for s in sorted(set(v))], "key string, size long, rows long")
    totals = {k: 2 * sum(set(v)) for k, v in sizes.items()}
    targets = spark.createDataFrame([(k, totals[k], wanted[k] * totals[k]) for k in sizes], "key string, source_size long, target double")
    got = {(r.key, r["size"]): r.rate for r in mixing.balanced_rates(groups, targets, 2.0).collect()}
    assert len(got) == groups.count()
    for key, rate in wanted.items():
        for band in {s.bit_length() for s in sizes[key] if s}:
            same = sorted({s for s in sizes[key] if s.bit_length() == band})
            x = np.array(same) / 2 ** (band - 1)
            low, high = -60.0, 60.0
            for _ in range(100):
                tilt = (low + high) / 2
                too_much = (2 / (1 + np.exp(-tilt * x)) * same).sum() > rate * sum(same)
                low, high = (low, tilt) if too_much else (tilt, high)
            assert [got[key, s] for s in same] == pytest.approx(list(2 / (1 + np.exp(-low * x))), abs=1e-4)


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    card, mail = "4041894974608795", "bosbt.42@mail8.example.com"
    texts = [f"{card} 70.123.182.155, {mail}.", f"x {card[:4]}-{card[4:8]}-{card[8:12]}-{card[12:]} (988) 555-2485", f"{mail} +1 988-555-2485 2024-02-29"]
    same = ["1234567890123456 2023-02-30 300.1.1.1 version 3.0.1", "", None, "plain @ text 12"]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts + same)], "doc_id long, text string, key int")
    out = [r.text for r in pseudonyms.pseudonymize(table, "secret").orderBy("doc_id").collect()]
    assert out[3:] == same
    new_card = out[0].split()[0]
    assert new_card != card and new_card in out[1].replace("-", "") and re.fullmatch(r"4\d{15}", new_card)
    assert sum(d if i % 2 else (2 * d - 9 * (d > 4)) for i, d in enumerate(map(int, new_card))) % 10 == 0
    new_mail = out[2].split()[0]
    assert new_mail != mail and re.fullmatch(r"[a-z]{5}\.\d\d@mail8\.example\.com", new_mail) and out[0].endswith(f", {new_mail}.")
    phones = [re.sub(r"\D", "", out[1].split("(")[1]), re.sub(r"\D", "", out[2].split()[2])]
    assert phones[0] == phones[1] != "9885552485"
    assert out[0].split()[1] != "70.123.182.155," and not out[2].endswith("2024-02-29")


def test_addresses_of_single_digits_get_the_same_pseudonym_everywhere(spark):
    # Made-up texts.
    table = spark.createDataFrame([(0, "dns 8.8.8.8"), (1, "8.8.8.8 since 2024")], "doc_id long, text string")
    alone, among = [r.text for r in pseudonyms.pseudonymize(table, "secret").orderBy("doc_id").collect()]
    assert alone != "dns 8.8.8.8" and alone.split()[1] == among.split()[0]


def test_pseudonyms_of_international_formats(spark):
    # Made-up or documentation-only personal data.
    found = {
        "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
        "+44 (0)20 7946 0958": r"\+44 \(0\)\d\d \d{4} \d{4}",
        "0044 20 7946 0958": r"0044 \d\d \d{4} \d{4}",
        "+33 6 12 34 56 78": r"\+33 \d( \d\d){4}",
        "+4915112345678": r"\+49\d{11}",
        "+12025550123": r"\+1\d{10}",
        "29.02.2024": r"\d\d\.\d\d\.\d{4}",
        "02/29/2024": r"\d\d/\d\d/\d{4}",
        "29/02/2024": r"\d\d/\d\d/\d{4}",
        "2024-02-29": r"\d{4}-\d\d-\d\d",
        "1.3.2024": r"\d\d?\.\d\d?\.\d{4}",
        "219-09-9999": r"\d{3}-\d\d-\d{4}",
        "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
        "GB82WEST12345698765432": r"GB\d\d[A-Z]{4}\d{14}",
        "BE68 5390 0754 7034": r"BE\d\d( \d{4}){3}",
    }
    kept = ["DE88 3704 0044 0532 0130 00", "000-12-3456", "666-12-3456", "31.02.2024", "version 1.2.3", "1.2.2024.5"]
    table = spark.createDataFrame([(i, f"is {t} IN use") for i, t in enumerate([*found, *kept])], "doc_id long, text string")
    out = [r.text[3:-7] for r in pseudonyms.pseudonymize(table, "secret").orderBy("doc_id").collect()]
    assert out[len(found) :] == kept
    new = dict(zip(found, out))
    for text, shape in found.items():
        assert new[text] != text and re.fullmatch(shape, new[text]), (text, new[text])
    digits = [re.sub(r"\D", "", new[t].replace("(0)", ""))[-10:] for t in list(found)[:3]]
    assert len(set(digits)) == 1
    year, month, day = new["2024-02-29"].split("-")
    assert [new["29.02.2024"], new["02/29/2024"], new["29/02/2024"]] == [f"{day}.{month}.{year}", f"{month}/{day}/{year}", f"{day}/{month}/{year}"]
    for text in list(found)[-3:]:
        plain = new[text].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_pseudonyms_of_national_phones_and_long_addresses(spark):
    # Made-up or documentation-only personal data.
    found = {
        "9885552485": r"\d{10}",
        "+1 988-555-2485": r"\+1 \d{3}-\d{3}-\d{4}",
        "020 7946 0958": r"0\d\d \d{4} \d{4}",
        "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
        "06 12 34 56 78": r"0\d( \d\d){4}",
        "(030) 1234 5678": r"\(0\d\d\) \d{4} \d{4}",
        "2001:db8::ff00:42:8329": r"2001(:[0-9a-f]{1,4}){7}",
        "2001:0DB8:0000:0000:0000:FF00:0042:8329": r"2001(:[0-9a-f]{1,4}){7}",
        "fe80::1": r"fe80(:[0-9a-f]{1,4}){7}",
        "2001:db8::": r"2001(:[0-9a-f]{1,4}){7}",
    }
    kept = ["1700000000", "12:34:56", "std::vector", "0.1234567890", "12345678901", "a::b", "0 1 2 3 4 5 6 7 8 9", "2001:5", "2001::db8::1"]
    table = spark.createDataFrame([(i, f"is {t} IN use") for i, t in enumerate([*found, *kept])], "doc_id long, text string")
    out = [r.text[3:-7] for r in pseudonyms.pseudonymize(table, "secret").orderBy("doc_id").collect()]
    assert out[len(found) :] == kept
    new = dict(zip(found, out))
    for text, shape in found.items():
        assert new[text] != text and re.fullmatch(shape, new[text]), (text, new[text])
    assert new["2001:db8::ff00:42:8329"] == new["2001:0DB8:0000:0000:0000:FF00:0042:8329"]
    digits = [re.sub(r"\D", "", n) for n in out]
    assert digits[0] == digits[1][1:] and digits[2][1:] == digits[3][2:]


def test_without_a_setting_the_key_is_random_and_kept(spark):
    before = spark.conf.get(pseudonyms.KEY_SETTING, "")
    spark.conf.unset(pseudonyms.KEY_SETTING)
    drawn = pseudonyms.pseudonym_key(spark)
    assert len(drawn) == 64 and pseudonyms.pseudonym_key(spark) == drawn
    spark.conf.unset(pseudonyms.KEY_SETTING)
    assert pseudonyms.pseudonym_key(spark) != drawn
    spark.conf.set(pseudonyms.KEY_SETTING, before) if before else spark.conf.unset(pseudonyms.KEY_SETTING)


def test_digit_pseudonyms_are_a_permutation(spark):
    table = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    got = [r.p for r in table.select(pseudonyms.permuted_digits(F.col("d"), "k", "test").alias("p")).collect()]
    assert sorted(got) == [f"{i:03}" for i in range(1000)]


def test_url_rules_equal_brute_force(spark):
    hosts = ["a.org", "ORG", "x.example.org", "notexample.org", "b.com", "com", "c.net", ""]
    paths = ["", "/", "/es/", "/es", "/en/12", "/en/2", "/fr/a", "/de/?q=/fr/", "/de/#x"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme/org/", "http://c.net/en/1", "https://c.net/en/1.html", "http://c.net/en/1?utm_source=a#b"]
    table = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)] + [(0, urls[0], "x", "y")], "page_id long, url string, key string, rule string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    rows = url_filter.judge_urls(spark, table, rules, url_filter.repeated_addresses(table)).collect()
    assert len(rows) == len(urls) + 1
    for r in rows:
        m = re.match(r".*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fit = [(len(h + p), h + p, v) for h, p, v in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) == max(fit)[1:] if fit else r.rule is None
    verdict = {r.page_id: r.verdict for r in rows}
    assert [verdict[i] for i in range(len(urls) - 3, len(urls))] == ["allow", "block", "block"]


def test_addresses_differ_by_what_their_query_asks_for(spark):
    same = ["http://a.net/item?id=1&lang=en", "https://www.a.net/item/?lang=en&utm_medium=mail&id=1#top", "http://a.net/item?id=1&lang=en&gclid=x"]
    other = ["http://a.net/item?id=2&lang=en", "http://a.net/item", "http://a.net/item?id=1", "http://a.net/item?reference=1"]
    pages = spark.createDataFrame(list(enumerate(same + other)), "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    rows = url_filter.judge_urls(spark, pages, rules, url_filter.repeated_addresses(pages)).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == ["allow", "block", "block"] + ["allow"] * len(other)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, junk int, toxic int, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    results = [
        simhash.near_duplicate_groups(spark, none),
        embedding_forest.near_duplicate_vectors(spark, vectors),
        toxicity.without_toxic(spark, none, labels),
        quality.judge_documents(spark, none, quality.train_quality(none, labels)),
        licenses.find_notices(none),
        packing.pack(spark, none),
        repeated_text.remove_repeated(spark, none),
        mixing.mixed(spark, none),
        pseudonyms.pseudonymize(none, "k"),
        url_filter.judge_urls(spark, pages, rules, url_filter.repeated_addresses(pages)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    import corpus_pipeline

    docs = load_documents(spark, sf0001)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.where("start = 0").count() == docs.count() > 0
