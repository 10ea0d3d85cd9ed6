"""Data checks of raw and catalogue tables: types, nulls, copies, sizes.

Every check is one aggregation pass; per-column counts are computed side by
side in a single ``agg`` and unpivoted afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _missing(c: Column, dtype: str) -> Column:
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _unpivot(row: DataFrame, entries: list[Column]) -> DataFrame:
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def null_counts(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, null_count) per column, in order.

    NaN counts as missing in floating-point columns.
    """
    row = df.agg(*[F.count_if(_missing(F.col(n), t)).alias(f"b{i}") for i, (n, t) in enumerate(df.dtypes)])
    return _unpivot(row, [
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"), F.lit(t).alias("data_type"),
                 F.col(f"b{i}").alias("null_count"))
        for i, (n, t) in enumerate(df.dtypes)
    ])


def null_counts_with_fill(df: DataFrame, filled: Sequence[Column]) -> DataFrame:
    """(position, column_name, data_type, nulls_before, nulls_after).

    ``filled`` holds one fill expression per column of ``df``, in order;
    both counts come from the same pass over ``df``.
    """
    dtypes = df.dtypes
    row = df.agg(
        *[F.count_if(_missing(F.col(n), t)).alias(f"b{i}") for i, (n, t) in enumerate(dtypes)],
        *[F.count_if(_missing(e, t)).alias(f"a{i}") for i, (e, (_, t)) in enumerate(zip(filled, dtypes))],
    )
    return _unpivot(row, [
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"), F.lit(t).alias("data_type"),
                 F.col(f"b{i}").alias("nulls_before"), F.col(f"a{i}").alias("nulls_after"))
        for i, (n, t) in enumerate(dtypes)
    ])


def duplicate_rows(df: DataFrame) -> DataFrame:
    """(rows, duplicate_rows): duplicates are rows equal to an earlier row.

    Grouping by every column collapses copies with partial counts before
    the shuffle, so a row copied very many times costs one row per task.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def catalog_metrics(catalog: DataFrame) -> DataFrame:
    """(items, genres): catalogue rows and distinct non-empty genre names, in
    one pass (``posexplode_outer`` yields a null or 0 position once per row)."""
    e = catalog.select(F.posexplode_outer("genres").alias("pos", "genre"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return e.agg(
        F.count_if(first).alias("items"),
        F.count_distinct(F.when(F.col("genre") != "", F.col("genre"))).alias("genres"),
    )


def title_join_faults(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Ids for which a join on titles goes wrong.

    (id, movie_title, credits_title, joined_own, foreign_credits): a movie is
    not joined to the credits with its own id, or ``foreign_credits`` other
    ids have credits under its title.  Copied rows count once; rows without an
    id are left out.
    """
    own = movies.where("id is not null").groupBy("id").agg(F.min("title").alias("movie_title"))
    theirs = credits.where("movie_id is not null").groupBy(F.col("movie_id").alias("id")).agg(F.min("title").alias("credits_title"))
    holders = theirs.where("credits_title is not null").groupBy(F.col("credits_title").alias("movie_title")).agg(
        F.count(F.lit(1)).alias("holders"))
    joined_own = F.coalesce(F.col("movie_title") == F.col("credits_title"), F.lit(False))
    return (own.join(theirs, "id", "full").join(holders, "movie_title", "left")
            .withColumn("joined_own", joined_own)
            .withColumn("foreign_credits", F.coalesce("holders", F.lit(0)) - F.col("joined_own").cast("bigint"))
            .where("not joined_own or foreign_credits > 0")
            .select("id", "movie_title", "credits_title", "joined_own", "foreign_credits"))
