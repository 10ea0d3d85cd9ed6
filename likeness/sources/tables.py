"""Explicit schemas of the raw tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps column types
stable across files and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("runtime", T.DoubleType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("budget", T.LongType()),
        T.StructField("revenue", T.LongType()),
    ]
)

CREDITS = T.StructType(
    [
        T.StructField("movie_id", T.LongType(), False),
        T.StructField("title", T.StringType()),
        T.StructField("cast", T.StringType()),
        T.StructField("crew", T.StringType()),
    ]
)

SEARCH_PAYLOADS = T.StructType(
    [
        T.StructField("title", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("body", T.StringType()),
    ]
)

DETAIL_PAYLOADS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("body", T.StringType()),
    ]
)

TITLE_QUERIES = T.StructType(
    [
        T.StructField("query_id", T.LongType(), False),
        T.StructField("query", T.StringType()),
        T.StructField("n", T.IntegerType()),
    ]
)

SESSION_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("action", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

SCHEMAS = {
    "movies": MOVIES,
    "credits": CREDITS,
    "search_payloads": SEARCH_PAYLOADS,
    "detail_payloads": DETAIL_PAYLOADS,
    "title_queries": TITLE_QUERIES,
    "session_events": SESSION_EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path for streaming a one-file table: file stream sources watch a folder
    or a glob, so the file name is given as a glob matching only itself."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    JSON cells may repeat a key, which Spark refuses unless the session allows it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
