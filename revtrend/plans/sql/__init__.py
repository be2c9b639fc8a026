"""Reference SQL, in DuckDB's dialect, stating what several queries return.

Each file reads the raw tables as views named ``raw_reviews``, ``raw_metadata`` and
``feed_lines``. The SQL is written in the direct, join-first form, independent of the
pre-aggregated plans that the Spark jobs use, so that tests compare two different derivations.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
