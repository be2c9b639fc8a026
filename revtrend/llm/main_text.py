"""Extract the article from web pages by a minimum cut.

A page is a graph of its text blocks. A classifier says how much each block looks like the article, which
becomes its capacity to one of two terminals; neighbours, the closer in the markup the stronger, are tied
together. The cheapest cut between the terminals parts article and surroundings: a short line amid
paragraphs stays with them, a sentence in a row of links goes with those.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtrend.llm.packing import some_rows
from revtrend.llm.page_blocks import FEATURES, Page, parse_page, steps_between
from revtrend.sources.tables import read_table, table_path

#: What the classifier starts from, by feature; pages that mark their article move it.
START = dict(zip(FEATURES, [-2.5, 4.0, -7.0, 1.0, -3.0, 1.0, 2.0]))
TIE = 1.5
CERTAIN = 12.0


def content_side(gains: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """The nodes on the source's side of a minimum cut.

    A node with a positive gain has that capacity from the source, one with a negative gain to the sink; ``ties``
    are undirected. Shortest paths are filled until none is left (Dinic's method).
    """
    n = len(gains)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        for x, y, capacity in ((a, b, there), (b, a, back)):
            out[x].append(len(to))
            to.append(y)
            room.append(capacity)

    for i, gain in enumerate(gains):
        connect(*((source, i) if gain > 0 else (i, sink)), abs(gain), 0.0)
    for a, b, capacity in ties:
        connect(a, b, capacity, capacity)

    while True:
        level = [-1] * (n + 2)
        level[source], waiting = 0, deque([source])
        while waiting:
            a = waiting.popleft()
            for e in out[a]:
                if room[e] > 1e-12 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    waiting.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried, path, at = [0] * (n + 2), [], source
        while True:
            if at == sink:
                least = min(room[e] for e in path)
                for e in path:
                    room[e] -= least
                    room[e ^ 1] += least
                full = next(i for i, e in enumerate(path) if room[e] <= 1e-12)
                at = to[path[full] ^ 1]
                del path[full:]
            while tried[at] < len(out[at]):
                e = out[at][tried[at]]
                if room[e] > 1e-12 and level[to[e]] == level[at] + 1:
                    path.append(e)
                    at = to[e]
                    break
                tried[at] += 1
            else:
                if at == source:
                    break
                e = path.pop()
                at = to[e ^ 1]
                tried[at] += 1


def ties_of(page: Page) -> list[tuple[int, int, float]]:
    """Each block tied to the one before it and to the last one in the same element's parent."""
    ties, last = [], {}
    for i, element in enumerate(page.parents):
        above = page.elements[element].parent
        if i:
            ties.append((i - 1, i, TIE / (1 + steps_between(page.elements, page.parents[i - 1], element))))
        if last.get(above, i - 1) != i - 1:
            ties.append((last[above], i, TIE / 3))
        last[above] = i
    return ties


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The article's blocks, joined by empty lines."""
    page = parse_page(html or "")
    if not page.texts:
        return ""
    gains = np.clip(page.features @ weights, -CERTAIN, CERTAIN)
    kept = content_side(gains.tolist(), ties_of(page))
    return "\n\n".join(t for t, keep in zip(page.texts, kept) if keep)


def fit_weights(features: np.ndarray, is_content: np.ndarray, ridge: float = 0.02, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps, held near ``START``: without examples it stays there.

    Each example also counts with its marks hidden, so that the text alone has to tell what it can; this
    is what decides on pages without such marks.
    """
    start = np.array(list(START.values()))
    if not len(features):
        return start
    hidden = features.copy()
    hidden[:, [FEATURES.index("in article"), FEATURES.index("beside article")]] = 0
    x, y = np.concatenate([features, hidden]), np.concatenate([is_content, is_content]).astype(float)
    w = start.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / len(y) + ridge * (w - start)
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    return w


def marked_blocks(pages: DataFrame, html_col: str, most_pages: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of the blocks of at most ``most_pages`` pages that lie in or beside a marked article, and which do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch.column("html").to_pylist():
                page = parse_page(html)
                if (page.marks > 0).any() and (page.marks < 0).any():
                    # A page's distinct blocks, so that a very long one counts little more than others.
                    rows = np.unique(np.column_stack([page.features, page.marks])[page.marks != 0].round(1), axis=0)
                    yield pa.RecordBatch.from_pydict({"features": pa.array([rows.tobytes()], pa.binary())})

    html = pages.select(F.col(html_col).cast("string").alias("html"), F.xxhash64(F.col(html_col).cast("string")).alias("hash")).where(F.length("html") > 0)
    # Only hashes are sorted; the pages up to the last one taken are then read where they lie.
    last = html.select("hash").distinct().orderBy("hash").limit(most_pages).agg(F.max("hash")).first()[0]
    sample = html.where(F.col("hash") <= F.lit(last)).select("html")
    rows = b"".join(sample.mapInArrow(run, "features binary").distinct().orderBy("features").toArrow().column("features").to_pylist())
    table = np.frombuffer(rows).reshape(-1, len(FEATURES) + 1)
    return table[:, :-1], table[:, -1] > 0


def extract_main_text(spark: SparkSession, pages: DataFrame, html_col: str = "html", training_pages: int = 1_000) -> DataFrame:
    """``pages`` with ``text``, the main text of each page, and ``n_chars``, its length, in place of ``html_col``.

    The text is the article with its headings, without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and comments. Character references are decoded, white space inside a block is one space,
    and an empty line stands between blocks.

    The classifier learns from the blocks of at most ``training_pages`` pages, chosen by a hash of their content,
    that mark their article; every page is then cut as a whole. Null and empty pages and pages without
    an article give an empty text. Repeated rows give equal rows; other columns are kept, but for those named
    ``text`` and ``n_chars``; no rows give no rows.
    """
    weights = spark.sparkContext.broadcast(fit_weights(*marked_blocks(pages, html_col, training_pages)))
    kept = [c for c in pages.columns if c.lower() not in (html_col.lower(), "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in some_rows(batches, "html"):
            texts = pa.array([main_text(html, weights.value) for html in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("kept"), texts], ["kept", "text"])

    rows = pages.select(F.struct(*kept, F.lit(0).alias("_")).alias("kept"), F.col(html_col).cast("string").alias("html"))
    found = rows.mapInArrow(run, T.StructType([rows.schema["kept"], T.StructField("text", T.StringType())]))
    return found.select(*[F.col("kept")[c].alias(c) for c in kept], "text", F.length("text").cast("long").alias("n_chars"))


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    pages = read_table(spark, table_path(data_dir, "pages"))
    return extract_main_text(spark, pages).select("page_id", "url", "text", "n_chars")
