"""Persisted catalogue, vocabulary and neighbour tables (Parquet).

The neighbour table is range-partitioned and sorted by item_id, so each file
and row group covers a narrow id range: a lookup of one item reads only the
files whose min/max statistics contain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("overview", T.StringType()),
        T.StructField("cast", T.ArrayType(T.StringType())),
        T.StructField("crew", T.ArrayType(T.StringType())),
        T.StructField("release_date", T.StringType()),
        T.StructField("runtime", T.DoubleType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("budget", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("tag", T.StringType()),
    ]
)

NEIGHBORS_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("neighbor_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)

VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("term_id", T.IntegerType()),
        T.StructField("total", T.LongType()),
    ]
)


def write_catalog(catalog: DataFrame, path: str) -> None:
    catalog.select(*CATALOG_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def write_vocabulary(vocabulary: DataFrame, path: str) -> None:
    vocabulary.select(*VOCABULARY_SCHEMA.fieldNames()).coalesce(1).write.mode("errorifexists").parquet(path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(path)


def write_neighbors(neighbors: DataFrame, path: str, files: int | None = None) -> None:
    """Write neighbours laid out for lookups by item_id."""
    spark = neighbors.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        neighbors.select(*NEIGHBORS_SCHEMA.fieldNames())
        .repartitionByRange(files, "item_id")
        .sortWithinPartitions("item_id", "rank")
        .write.mode("errorifexists")
        .parquet(path)
    )


def read_neighbors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(NEIGHBORS_SCHEMA).parquet(path)


def neighbors_of(spark: SparkSession, path: str, item_ids: DataFrame) -> DataFrame:
    """Neighbour rows of the given items; the scan skips files by id range."""
    return read_neighbors(spark, path).join(item_ids.select("item_id").distinct(), "item_id", "left_semi")


def lookup(spark: SparkSession, path: str, item_id: int) -> DataFrame:
    return read_neighbors(spark, path).where(F.col("item_id") == F.lit(item_id))
