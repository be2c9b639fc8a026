"""What the rounds of the link rank store."""

import random
from pathlib import Path

from revtrend.operators.graph import pagerank


def test_rounds_do_not_repeat_long_ids(spark):
    rng = random.Random(3)
    ids = [f"{i:03d}{rng.getrandbits(20000):x}" for i in range(100)]
    links = [(ids[i], ids[j]) for i in range(99) for j in {i * i % 97, i // 3, 99 - i // 2} - {i}]
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    stored = lambda: sum(p.stat().st_size for p in folder.rglob("part-*"))
    before = stored()
    rows = pagerank(spark, spark.createDataFrame([(i,) for i in ids], "node string"), spark.createDataFrame(links, "src string, dst string")).collect()
    assert len(rows) == 100 and abs(sum(r.score for r in rows) - 1) < 1e-9
    assert stored() - before < 2_000_000  # the ids once are 0.5 MB
