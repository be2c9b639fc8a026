"""Declared record layouts and the schema contract check.

The column names are the data contract of the review and product feeds, so they keep the
spelling the feeds use (``reviewerID``, ``unixReviewTime``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
I = T.IntegerType()

CORRUPT_RECORD = "_corrupt_record"

# The nine fields of a review record, in feed order.
REVIEW_FIELDS = T.StructType(
    [
        T.StructField("reviewerID", S),
        T.StructField("asin", S),
        T.StructField("reviewerName", S),
        T.StructField("helpful", T.ArrayType(L)),
        T.StructField("reviewText", S),
        T.StructField("overall", D),
        T.StructField("summary", S),
        T.StructField("unixReviewTime", L),
        T.StructField("reviewTime", S),
    ]
)

# A landed review: the record plus its event time.
REVIEW_SCHEMA = T.StructType(REVIEW_FIELDS.fields + [T.StructField("reviewTimestamp", T.TimestampType())])

RELATED_SCHEMA = T.StructType(
    [
        T.StructField("also_bought", T.ArrayType(S)),
        T.StructField("also_viewed", T.ArrayType(S)),
        T.StructField("bought_together", T.ArrayType(S)),
        T.StructField("buy_after_viewing", T.ArrayType(S)),
    ]
)

RELATED_LISTS = [f.name for f in RELATED_SCHEMA.fields]

# A landed product record (sales rank and the corrupt-line column are not kept).
METADATA_SCHEMA = T.StructType(
    [
        T.StructField("asin", S),
        T.StructField("brand", S),
        T.StructField("categories", T.ArrayType(T.ArrayType(S))),
        T.StructField("description", S),
        T.StructField("imUrl", S),
        T.StructField("price", D),
        T.StructField("related", RELATED_SCHEMA),
        T.StructField("title", S),
    ]
)

SALES_RANK_SCHEMA = T.ArrayType(T.StructType([T.StructField("category", S), T.StructField("rank", L)]))

# The stored raw tables: review records as parsed, product records with their sales rank, and
# the delivered feed lines.
RAW_REVIEWS_SCHEMA = REVIEW_FIELDS
RAW_METADATA_SCHEMA = T.StructType(METADATA_SCHEMA.fields + [T.StructField("salesRank", SALES_RANK_SCHEMA)])
FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", L),
        T.StructField("feed", S),
        T.StructField("file_name", S),
        T.StructField("line_no", I),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", S),
    ]
)

PRODUCT_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("asin", S),
        T.StructField("reviewTimestamp", T.TimestampType()),
        T.StructField("rating", D),
    ]
)

PRODUCT_CATEGORY_SCHEMA = T.StructType([T.StructField("asin", S), T.StructField("category", S)])

CATEGORY_RATING_SCHEMA = T.StructType(
    [
        T.StructField("year", I),
        T.StructField("month", I),
        T.StructField("category", S),
        T.StructField("total_sold_products", L),
        T.StructField("average_rating", D),
    ]
)


def with_corrupt_column(schema: T.StructType) -> T.StructType:
    """The schema a permissive JSON reader needs to keep the raw text of a bad line."""
    if CORRUPT_RECORD in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField(CORRUPT_RECORD, S)])


def as_text_fields(schema: T.StructType) -> T.StructType:
    """Every top-level field as a string: any JSON value fits, so only syntax can fail."""
    return T.StructType([T.StructField(f.name, S) for f in schema.fields])


class SchemaMismatch(ValueError):
    """A table lacks a required field or holds it with an incompatible type."""


def _compatible(actual: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.StructType):
        if not isinstance(actual, T.StructType):
            return False
        have = {f.name: f.dataType for f in actual.fields}
        return all(f.name in have and _compatible(have[f.name], f.dataType) for f in wanted.fields)
    if isinstance(wanted, T.ArrayType):
        return isinstance(actual, T.ArrayType) and _compatible(actual.elementType, wanted.elementType)
    if isinstance(wanted, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    if isinstance(wanted, T.LongType):
        return isinstance(actual, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(wanted, T.DoubleType):
        return isinstance(actual, (T.DoubleType, T.FloatType, T.LongType, T.IntegerType))
    return type(actual) is type(wanted)


def check_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reject ``df`` if a declared field is missing or cannot be read as its declared type.

    Extra fields pass and nothing is projected or cast: the frame comes back unchanged.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing field {f.name}")
        elif not _compatible(have[f.name], f.dataType):
            problems.append(f"field {f.name} is {have[f.name].simpleString()}, wanted {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df
