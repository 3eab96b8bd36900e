"""Declared schemas of the input tables and a reader that applies them.

Every text column of the review log and the catalog is a string, exactly as a
strict all-string CSV read gives it, so identifiers keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_TEXT_COLUMNS = [
    "item_id",
    "title",
    "price",
    "user_id",
    "profile_name",
    "helpfulness",
    "score_raw",
    "review_time",
    "summary",
    "review_text",
]

BOOK_REVIEWS = T.StructType(
    [T.StructField(name, T.StringType()) for name in REVIEW_TEXT_COLUMNS]
    + [T.StructField("landed_at", T.TimestampNTZType())]
)

BOOK_CATALOG = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("authors", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("preview_link", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("published_date", T.StringType()),
        T.StructField("info_link", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("ratings_count", T.DoubleType()),
    ]
)

REVIEW_CSV = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REC_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("liked_title", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

SENTIMENT_LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

SCHEMAS = {
    "book_reviews": BOOK_REVIEWS,
    "book_catalog": BOOK_CATALOG,
    "review_csv": REVIEW_CSV,
    "rec_requests": REC_REQUESTS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "embeddings": EMBEDDINGS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (columns pruned lazily)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet dataset, or a glob of batch folders as one table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
