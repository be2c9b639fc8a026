"""Find licence notices in documents by patience alignment.

A notice is aligned with a template as a patience diff aligns files: words that occur once in
both are anchors, the longest increasing run of anchors is kept, and the gaps between them are
aligned in the same way, where more words have become unique. The share of template words
aligned is the coverage.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.llm.corpus import load_documents

#: Usual notices, by SPDX identifier where there is one. Braces hold the words that name the licence.
NOTICES = {
    "Apache-2.0": "Licensed under the {Apache License, Version 2.0}",
    "GPL-3.0": "This work is licensed under the {GNU General Public License, version 3}",
    "GPL-2.0": "This work is licensed under the {GNU General Public License, version 2}",
    "AGPL-3.0": "This work is licensed under the {GNU Affero General Public License, version 3}",
    "LGPL-3.0": "This work is licensed under the {GNU Lesser General Public License, version 3}",
    "LGPL-2.1": "This work is licensed under the {GNU Lesser General Public License, version 2.1}",
    "MIT": "Released under the {MIT License}",
    "BSD-3-Clause": "Released under the {BSD 3-Clause} License",
    "BSD-2-Clause": "Released under the {BSD 2-Clause} License",
    "MPL-2.0": "Licensed under the {Mozilla Public License, Version 2.0}",
    "CC-BY-4.0": "Licensed under {CC BY 4.0}",
    "CC-BY-SA-4.0": "Licensed under {CC BY-SA 4.0}",
    "CC-BY-NC-4.0": "Licensed under {CC BY-NC 4.0}",
    "CC-BY-ND-4.0": "Licensed under {CC BY-ND 4.0}",
    "CC-BY-NC-SA-4.0": "Licensed under {CC BY-NC-SA 4.0}",
    "CC-BY-NC-ND-4.0": "Licensed under {CC BY-NC-ND 4.0}",
    "all-rights-reserved": "All rights reserved",
}
_GPL = """This {} is free software; you can redistribute it and/or modify it under the terms of the {{GNU {}General Public License}}
as published by the Free Software Foundation; either {{version {}}} of the License, or (at your option) any later version."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
#: Licence texts, as far as they tell the licence, and file headers.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
{subject to the following conditions}: The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
{provided that the above copyright notice} and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + """ {Neither the name} of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.""",
    "GPL-2.0": _GPL.format("program", "", 2),
    "GPL-3.0": _GPL.format("program", "", 3),
    "AGPL-3.0": _GPL.format("program", "Affero ", 3),
    "LGPL-2.1": _GPL.format("library", "Lesser ", 2.1),
    "LGPL-3.0": _GPL.format("library", "Lesser ", 3),
    "Apache-2.0": """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
}
WORD = re.compile(r"[\w-]+(?:\.\d+)*")


def same_form(word: str) -> str:
    """Lower case; a version ``3.0`` is ``3``."""
    return re.sub(r"^(\d+)\.0$", r"\1", word.lower())


@dataclass(frozen=True)
class Template:
    """The words of a notice, and the runs among them, as start and end, that no text may change."""

    name: str
    words: list[str]
    fixed: list[tuple[int, int]]

    @classmethod
    def parse(cls, name: str, text: str) -> Template:
        words, fixed = [], []
        for i, part in enumerate(re.split(r"[{}]", text)):
            found = [same_form(w) for w in WORD.findall(part)]
            if i % 2:
                fixed.append((len(words), len(words) + len(found)))
            words += found
        return cls(name, words, fixed)

    def names_hold(self, text: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether each fixed run stands in ``text`` word for word where the alignment puts it."""
        place = {j: i for i, j in pairs}
        for start, end in self.fixed:
            at = {place[j] - (j - start) for j in range(start, end) if j in place}
            if not any(a >= 0 and text[a : a + end - start] == self.words[start:end] for a in at):
                return False
        return True


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs``, sorted by their first, whose second rises."""
    tops: list[int] = []
    at: list[int] = []
    before: list[int] = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before.append(at[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [b]
        at[pile : pile + 1] = [i]
    found, i = [], at[-1] if at else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Positions of aligned equal words, in order."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        once_text, once_template = Counter(text[a:b]), Counter(template[c:d])
        place = {w: j for j, w in enumerate(template[c:d], c) if once_template[w] == 1}
        anchors = rising([(i, place[w]) for i, w in enumerate(text[a:b], a) if once_text[w] == 1 and w in place])
        if not anchors:
            continue
        found += anchors
        ends = [(a - 1, c - 1), *anchors, (b, d)]
        gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:]) if k > i + 1 and m > j + 1]
    return sorted(found)


def notices(text: str, templates: list[Template], coverage: float) -> list[tuple[str, int, int, float]]:
    """``name, start, end, coverage`` of each notice in ``text``, in characters and in order.

    A covered template lacks few words, so of one word more than it may lack, one is in the notice.
    Alignment starts at the words of each template that are rarest in ``text``; there the covered
    template with the most aligned words wins, if its fixed words are all there: a text that differs in the
    licence's name or version is no notice of that licence.
    """
    known = set(map(same_form, WORD.findall(text)))
    lacks = [(t, math.floor(len(t.words) * (1 - coverage) + 1e-9)) for t in templates]
    likely = [(t, most) for t, most in lacks if len(set(t.words) - known) <= most and all(known.issuperset(t.words[a:b]) for a, b in t.fixed)]
    if not likely:
        return []
    found: list[tuple[str, int, int, float]] = []
    words = list(WORD.finditer(text))
    lower = [same_form(w[0]) for w in words]
    often = Counter(lower)
    starts = {w for t, most in likely for w in sorted(set(t.words), key=lambda w: (often[w], w))[: most + 1]}
    free = 0
    for middle, word in enumerate(lower):
        if middle < free or word not in starts:
            continue
        best = (0, 0.0, None)
        for form, _ in likely:
            template = form.words
            if word not in template:
                continue
            first = max(free, middle - len(template))
            near = lower[first : middle + len(template)]
            pairs = align(near, template)
            share = len(pairs) / len(template)
            if share >= coverage and any(first + i == middle for i, _ in pairs) and pairs[-1][0] - pairs[0][0] < 1.5 * len(template) and form.names_hold(near, pairs):
                best = max(best, (len(pairs), share, (form.name, first + pairs[0][0], first + pairs[-1][0])), key=lambda x: x[:2])
        if best[2]:
            name, begin, end = best[2]
            found.append((name, words[begin].start(), words[end].end(), best[1]))
            free = end + 1
    return found


def find_notices(docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = 0.8) -> DataFrame:
    """``doc_id, license, start, end, coverage, notice`` for every licence notice in ``docs(doc_id, text)``.

    A notice matches a template if it has ``coverage`` of its words, in order, and all words that the template puts in
    braces, without others between them. ``templates`` maps names to such texts; braces may be left out.

    ``start`` and ``end`` count characters of the text, ``notice`` is what lies between. Documents
    without a notice, null and empty texts give no row; repeated rows give theirs again.
    """
    wanted = templates.items() if templates else [*NOTICES.items(), *TEXTS.items()]
    split = [Template.parse(name, t) for name, t in wanted]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc, *notice, text[notice[1] : notice[2]])
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for notice in notices(text or "", split, coverage)
            ]
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "start", "end", "coverage", "notice"])

    schema = "doc_id long, license string, start long, end long, coverage double, notice string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(load_documents(spark, data_dir))
