"""Parsing and judging raw feed lines against a declared record schema.

Parsing is Spark's permissive JSON reader: single-quoted names and strings are accepted, only
JSON escapes (plus ``\\'``) are valid, undeclared fields are ignored, and a value of the wrong
kind becomes null while the rest of the record is kept and the raw line is copied into the
corrupt-record column. A line is parsed with the declared types; only if that fails is it parsed
again with every field read as text, which fails only on syntax, to tell bad syntax from a
wrong kind of value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtrend.schemas import CORRUPT_RECORD, as_text_fields, with_corrupt_column

BLANK = "blank"
UNPARSEABLE = "unparseable"
WRONG_TYPE = "wrong_type"

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD, "allowSingleQuotes": "true"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_record(line: Column | str, schema: T.StructType) -> Column:
    """The line parsed into ``schema`` plus ``_corrupt_record`` (the raw line if anything failed)."""
    return F.from_json(_col(line), with_corrupt_column(schema), JSON_OPTIONS)


def is_blank(line: Column | str) -> Column:
    """Empty or white space only."""
    c = _col(line)
    return c.isNull() | c.rlike(r"^\s*$")


def status_of(line: Column | str, record: Column, schema: T.StructType) -> Column:
    """``blank``, ``unparseable``, ``wrong_type`` or null for a line that lands cleanly.

    ``record`` is the line already parsed with ``parse_record``; the second, text-only parse
    runs only for lines whose typed parse failed.
    """
    syntax = parse_record(line, as_text_fields(schema)).getField(CORRUPT_RECORD)
    return (
        F.when(is_blank(line), F.lit(BLANK))
        .when(record.getField(CORRUPT_RECORD).isNull(), F.lit(None).cast("string"))
        .when(syntax.isNotNull(), F.lit(UNPARSEABLE))
        .otherwise(F.lit(WRONG_TYPE))
    )


def line_status(line: Column | str, schema: T.StructType) -> Column:
    """``blank``, ``unparseable``, ``wrong_type`` or null for a line that lands cleanly."""
    return status_of(line, parse_record(line, schema), schema)
