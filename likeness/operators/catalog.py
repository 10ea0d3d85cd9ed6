"""Building the item catalogue from raw items and credits.

The catalogue is the many-to-many title join of the two raw tables, with
nulls filled, nested JSON cells parsed into name lists and a lower-case tag
text per row.  Each joined row gets a dense ``item_id`` in (id, movie_id)
order; that id is the identity used by vectors and neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likeness.functions import json_lists, text
from likeness.operators.numbering import number_rows
from likeness.workspace import cut_lineage

# The fourteen catalogue columns, in catalogue order.
CATALOG_COLUMNS = (
    "movie_id",
    "title",
    "genres",
    "keywords",
    "overview",
    "cast",
    "crew",
    "release_date",
    "runtime",
    "tagline",
    "vote_average",
    "vote_count",
    "budget",
    "revenue",
)
TEXT_FILLED = ("overview", "tagline")


def join_on_title(movies: DataFrame, credits: DataFrame, key: str = "title") -> DataFrame:
    """Inner equi-join on the exact title text; null titles match nothing.

    Shared titles multiply (two by two rows give four), as do copied rows.
    The join shuffles both sides on the title; AQE splits titles that are
    shared by very many rows.
    """
    c = credits.select(
        F.col(key).alias("_key"), "movie_id", F.col("cast"), F.col("crew")
    )
    joined = movies.join(c, movies[key] == c["_key"], "inner")
    return joined.select(*[movies[n] for n in movies.columns], "movie_id", "cast", "crew")


def project_columns(joined: DataFrame) -> DataFrame:
    """Keep the fourteen catalogue columns, raw."""
    return joined.select(*CATALOG_COLUMNS)


def fill_text_nulls(df: DataFrame, columns=TEXT_FILLED) -> DataFrame:
    """Null overview and tagline become ''."""
    return df.na.fill("", subset=list(columns))


def _zero_for(dtype: str, c: Column) -> Column:
    if dtype == "string":
        return F.coalesce(c, F.lit("0"))
    if dtype in ("double", "float"):
        return F.nanvl(F.coalesce(c, F.lit(0.0)), F.lit(0.0))
    return F.coalesce(c, F.lit(0).cast(dtype))


def fill_remaining_nulls(df: DataFrame) -> DataFrame:
    """Every remaining null becomes zero: 0 or 0.0 in numbers, '0' in text.

    NaN counts as missing in double columns.
    """
    return df.select(*[_zero_for(t, F.col(n)).alias(n) for n, t in df.dtypes])


def filled_columns(df: DataFrame) -> list[Column]:
    """Both fills as one projection: text columns to '', the rest to zero."""
    return [
        _zero_for(t, F.coalesce(F.col(n), F.lit("")) if n in TEXT_FILLED else F.col(n)).alias(n)
        for n, t in df.dtypes
    ]


def drop_null_titles(df: DataFrame, column: str = "title") -> DataFrame:
    """Rows with a non-null title; empty and blank titles stay."""
    return df.where(F.col(column).isNotNull())


def assign_item_ids(movies: DataFrame, credits: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """(item_id, id, movie_id, title): the title join's rows, numbered from 0.

    The order is (id, movie_id, title); rows tied in all three are copies.  Only
    these columns are joined, once, and stored: numbering reads them several times.

    With ``numbered``, the rows of an earlier call, only rows of other pairs of
    id and movie_id are returned, numbered on from those.
    """
    keys, start = join_on_title(movies, credits).select("id", "movie_id", "title"), 0
    if numbered is not None:
        known = numbered.select(F.col("id").alias("_id"), F.col("movie_id").alias("_movie_id"))
        same = F.col("id").eqNullSafe(F.col("_id")) & F.col("movie_id").eqNullSafe(F.col("_movie_id"))
        keys, start = keys.join(known, same, "left_anti"), numbered.count()
    return number_rows(cut_lineage(keys), ["id", "movie_id", "title"], name="item_id", start=start).select(
        "item_id", "id", "movie_id", "title")


def catalog_titles(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """The distinct titles of the catalogue: those that both tables hold."""
    return movies.select("title").distinct().join(credits.select("title"), "title", "left_semi")


def parse_catalog(filled: DataFrame, cast_limit: int | None = None) -> DataFrame:
    """Parse the JSON cells of the filled join into lists and add the tag."""
    cast = json_lists.names(F.col("cast"))
    if cast_limit is not None:
        cast = F.slice(cast, 1, cast_limit)
    parsed = filled.select(
        *[
            json_lists.names(F.col(c)).alias(c) if c in ("genres", "keywords")
            else cast.alias("cast") if c == "cast"
            else json_lists.director(F.col("crew")).alias("crew") if c == "crew"
            else F.col(c)
            for c in filled.columns
        ]
    )
    return parsed.withColumn(
        "tag",
        text.build_tag(F.col("overview"), F.col("genres"), F.col("keywords"), F.col("cast"), F.col("crew")),
    )


def build_catalog(movies: DataFrame, credits: DataFrame, cast_limit: int | None = None) -> DataFrame:
    """Raw items and credits to the catalogue: item_id, the fourteen
    columns with lists parsed and nulls filled, and the unstemmed tag."""
    return catalog_of(assign_item_ids(movies, credits), movies, credits, cast_limit)


def catalog_of(items: DataFrame, movies: DataFrame, credits: DataFrame, cast_limit: int | None = None) -> DataFrame:
    """The catalogue rows of ``items``, which ``assign_item_ids`` numbered."""
    items = items.withColumnsRenamed({"id": "_id", "movie_id": "_movie_id", "title": "_title"})
    # Copies are in the numbered rows already, so one of each raw row is joined.
    m, c = movies.dropDuplicates(["title", "id"]), credits.dropDuplicates(["title", "movie_id"]).withColumnRenamed("title", "_t")
    wide = items.join(m, (F.col("_title") == m["title"]) & F.col("_id").eqNullSafe(m["id"]))
    wide = wide.join(c, (F.col("_title") == F.col("_t")) & F.col("_movie_id").eqNullSafe(c["movie_id"]))
    return parse_catalog(_fill(wide.select("item_id", *CATALOG_COLUMNS)), cast_limit)


def catalog_rows(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """The catalogue without ids, for jobs that need a few of its columns.

    Nothing is stored, so only the columns that the job uses are read.
    """
    return parse_catalog(_fill(project_columns(join_on_title(movies, credits))))


def _fill(rows: DataFrame) -> DataFrame:
    return fill_remaining_nulls(fill_text_nulls(rows))


def first_row_per_title(catalog: DataFrame) -> DataFrame:
    """Smallest item_id for each non-null title (the row title lookups use).

    A plain aggregation: partial minimums are combined before the shuffle,
    so a title carried by many rows costs one row per task.
    """
    return (
        catalog.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.min("item_id").alias("item_id"))
    )


def title_dictionary(catalog: DataFrame) -> DataFrame:
    """Distinct non-null titles with their 0-based code-point order position."""
    titles = catalog.where(F.col("title").isNotNull()).select("title").distinct()
    return number_rows(titles, ["title"], name="position", start=0).select("title", "position")


def filter_by_title(catalog: DataFrame, queries: DataFrame, column: str = "query") -> DataFrame:
    """Catalogue rows whose title equals some query text exactly (each once)."""
    wanted = queries.select(F.col(column).alias("title")).where(F.col("title").isNotNull())
    return catalog.join(wanted, "title", "left_semi")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim, lower-case and underscore column names; name the title column.

    The title column is the one called ``title`` after normalising, else the
    second column.  Names that collide after normalising are an error.
    """
    names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"column names collide after normalising: {dupes}")
    if "title" not in names and len(names) > 1:
        names[1] = "title"
    return df.toDF(*names)
