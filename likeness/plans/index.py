"""Catalogue and neighbour-index jobs over a folder of raw tables.

Each job takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` and returns a DataFrame.  Jobs that must persist a table write
it under a fresh run folder of the shared folder (see
:mod:`likeness.workspace`) and return what they read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likeness.functions import stemming
from likeness.operators import catalog as cat
from likeness.operators import duplicates, similarity, threshold_join, vectors
from likeness.operators.index_store import IndexStore
from likeness.operators.numbering import number_rows
from likeness.sources import storage
from likeness.sources.tables import read_table
from likeness.workspace import cut_lineage, run_dir

NEIGHBORS_PER_ITEM = 15  # covers the largest request the page makes


def raw_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw movies joined to credits on the exact title."""
    return cat.join_on_title(*_raw(spark, data_dir))


#: The catalogue columns that neighbours and their titles are found from.
TAGGED_TITLES = ("item_id", "title", "tag")


def catalog(spark: SparkSession, data_dir: str, cast_limit: int | None = None, columns: Sequence[str] = ("*",)) -> DataFrame:
    """The catalogue, or some of its ``columns``, materialised once in the shared folder.

    Most jobs read the catalogue several times (titles, vectors, local card
    values); materialising it keeps the join and the numbering from being
    recomputed for each use and cuts the lineage at the catalogue.
    """
    return cut_lineage(_built_catalog(spark, data_dir, cast_limit).select(*columns))


def _built_catalog(spark: SparkSession, data_dir: str, cast_limit: int | None = None) -> DataFrame:
    return cat.build_catalog(*_raw(spark, data_dir), cast_limit)


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "credits")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct titles of the catalogue, without building it."""
    return cat.catalog_titles(*_raw(spark, data_dir))


def _item_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item_id, movie_id, title) of the catalogue, without its other columns."""
    return cat.fill_remaining_nulls(cat.assign_item_ids(*_raw(spark, data_dir)).select("item_id", "movie_id", "title"))


def catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue and write it as the table every other job reads."""
    path = f"{run_dir(spark, 'catalog')}/catalog"
    storage.write_catalog(_built_catalog(spark, data_dir), path)
    return storage.read_catalog(spark, path)


def catalog_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue with its list columns and read it back unchanged."""
    return catalog_build(spark, data_dir)


def join_on_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner many-to-many title join of movies and credits, all raw columns."""
    return raw_join(spark, data_dir)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen catalogue columns of the title join, raw."""
    return cat.project_columns(raw_join(spark, data_dir))


def fill_text_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected join with null overviews and taglines as ''."""
    return cat.fill_text_nulls(project_columns(spark, data_dir))


def fill_remaining_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected join with every remaining null as zero ('0' in text)."""
    return cat.fill_remaining_nulls(fill_text_nulls(spark, data_dir))


def assign_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense item ids in (id, movie_id) order for the joined rows."""
    return cat.assign_item_ids(*_raw(spark, data_dir))


def drop_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies rows that have a title."""
    return cat.drop_null_titles(read_table(spark, data_dir, "movies"))


def first_row_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest item id per catalogue title."""
    return cat.first_row_per_title(_item_titles(spark, data_dir)).select("title", "item_id")


def title_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalogue titles with their code-point order position."""
    return cat.title_dictionary(titles(spark, data_dir))


def filter_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows whose title equals a typed query exactly."""
    queries = read_table(spark, data_dir, "title_queries")
    return cat.filter_by_title(_item_titles(spark, data_dir), queries).select("item_id", "movie_id", "title")


def vocabulary_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 most frequent unstemmed terms with alphabetical ids."""
    return vectors.fit_vocabulary(vectors.term_counts(vectors.item_terms(catalog(spark, data_dir))))


def term_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw term counts of each catalogue item over the vocabulary."""
    _, vecs = vectors.vectorize(catalog(spark, data_dir))
    return vecs


def tokenize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's terms: word-character runs of two or more, stop words removed."""
    return vectors.item_terms(catalog(spark, data_dir))


def _neighbors(spark: SparkSession, data_dir: str, k: int = NEIGHBORS_PER_ITEM):
    cat_df = catalog(spark, data_dir, columns=TAGGED_TITLES)
    vocab, vecs = vectors.vectorize(cat_df)
    return cat_df, vocab, vecs, similarity.top_k_neighbors(vecs, k)


def neighbors_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 15-per-item neighbour index and its vocabulary; return the index."""
    _, vocab, _, nbrs = _neighbors(spark, data_dir)
    root = run_dir(spark, "neighbors")
    storage.write_vocabulary(vocab, f"{root}/vocabulary")
    storage.write_neighbors(nbrs, f"{root}/neighbors")
    return storage.read_neighbors(spark, f"{root}/neighbors")


def cast_limited_neighbors(spark: SparkSession, data_dir: str, names: int = 5) -> DataFrame:
    """The neighbour index of tags with only the first billed cast ``names``.

    It is written beside the index of the full tags, under the same item ids.
    """
    from likeness.functions import text

    full = catalog(spark, data_dir, columns=("item_id", "overview", "genres", "keywords", "cast", "crew", "tag"))
    tag = text.build_tag(F.col("overview"), F.col("genres"), F.col("keywords"), F.slice(F.col("cast"), 1, names), F.col("crew"))
    root = run_dir(spark, "neighbors_by_cast")
    for name, items in (("neighbors", full), ("cast_limited_neighbors", full.select("item_id", tag.alias("tag")))):
        _, vecs = vectors.vectorize(items)
        storage.write_neighbors(similarity.top_k_neighbors(vecs, NEIGHBORS_PER_ITEM), f"{root}/{name}")
    return storage.read_neighbors(spark, f"{root}/cast_limited_neighbors")


def neighbors_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors_from_tags(spark, data_dir)


def top_k_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 most similar other items per item."""
    _, _, _, nbrs = _neighbors(spark, data_dir, 5)
    return nbrs.select("item_id", "rank", "neighbor_id", "score")


def top_k_neighbors_exclude_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 ranked with the item itself, the first entry dropped."""
    _, _, vecs, nbrs = _neighbors(spark, data_dir, 6)
    return similarity.exclude_first(nbrs, vecs, 5)


def neighbor_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbour index with titles at both ends."""
    cat_df, _, _, nbrs = _neighbors(spark, data_dir)
    return similarity.neighbor_titles(nbrs, cat_df)


def neighbor_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each neighbour is recommended: the terms it shares with the item."""
    _, vocab, vecs, nbrs = _neighbors(spark, data_dir)
    return similarity.neighbor_reasons(nbrs, vecs, vocab)


def cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All item pairs with cosine similarity of at least 0.5."""
    _, vecs = vectors.vectorize(catalog(spark, data_dir, columns=TAGGED_TITLES))
    return threshold_join.cosine_pairs(vecs, 0.5)


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue item's tag with every white-space token Porter-stemmed."""
    return stemming.stemmed_texts(catalog(spark, data_dir), "item_id", "tag")


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables to the stored catalogue and its stemmed 15-neighbour index."""
    return write_index(spark, data_dir, run_dir(spark, "index"))


def write_index(spark: SparkSession, data_dir: str, root: str, stemmed: bool = True) -> DataFrame:
    """Write catalogue, vocabulary and neighbours under the new folder ``root``;
    return the neighbour table as read back.  Tags are stemmed unless told otherwise."""
    storage.write_catalog(_built_catalog(spark, data_dir), f"{root}/catalog")
    stored = storage.read_catalog(spark, f"{root}/catalog")
    vocab, vecs = vectors.vectorize_stemmed(stored) if stemmed else vectors.vectorize(stored)
    nbrs = similarity.top_k_neighbors(vecs, NEIGHBORS_PER_ITEM)
    storage.write_vocabulary(vocab, f"{root}/vocabulary")
    storage.write_neighbors(nbrs, f"{root}/neighbors")
    return storage.read_neighbors(spark, f"{root}/neighbors")


def index_updates(spark: SparkSession, data_dir: str, after: int | None = None) -> DataFrame:
    """The saved index after it took in the movies and credits with ids above ``after``.

    The index of the earlier rows is saved first.  ``after`` defaults to the id
    below which 95% of the distinct movie ids lie.
    """
    movies, credits = _raw(spark, data_dir)
    if after is None:
        ids = number_rows(movies.where("id is not null").select("id").distinct(), ["id"], name="place")
        last = ids.where(F.col("place") == F.lit(-(-19 * ids.count() // 20))).first()
        after = last["id"] if last else 0
    store = IndexStore(spark, f"{run_dir(spark, 'index_updates')}/index", NEIGHBORS_PER_ITEM)
    store.update(movies.where(F.col("id") <= after), credits.where(F.col("movie_id") <= after))
    return store.update(movies, credits)


def extract_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre and keyword names of each movie from their JSON cells."""
    from likeness.functions import json_lists

    movies = read_table(spark, data_dir, "movies").dropDuplicates(["id"])
    return movies.select(
        "id", json_lists.names(F.col("genres")).alias("genres"), json_lists.names(F.col("keywords")).alias("keywords")
    )


def extract_cast_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cast names of each credits row, and the first five."""
    from likeness.functions import json_lists

    credits = read_table(spark, data_dir, "credits").dropDuplicates(["movie_id"])
    cast = json_lists.names(F.col("cast"))
    return credits.select("movie_id", cast.alias("cast"), F.slice(cast, 1, 5).alias("cast_top5"))


def extract_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first exact 'Director' of each credits row, as a list of zero or one."""
    from likeness.functions import json_lists

    credits = read_table(spark, data_dir, "credits").dropDuplicates(["movie_id"])
    return credits.select("movie_id", json_lists.director(F.col("crew")).alias("director"))


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space separated words of each movie overview."""
    from likeness.functions import text

    movies = read_table(spark, data_dir, "movies").dropDuplicates(["id"])
    return movies.select("id", text.split_words(F.col("overview")).alias("words"))


def collapse_entity_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue name lists with spaces removed inside each name."""
    from likeness.functions import text

    c = catalog(spark, data_dir)
    return c.select("item_id", *[text.collapse_spaces(F.col(n)).alias(n) for n in ("genres", "keywords", "cast", "crew")])


def build_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's tag text, with all cast and with the first five."""
    from likeness.functions import text

    c = catalog(spark, data_dir)
    tag5 = text.build_tag(F.col("overview"), F.col("genres"), F.col("keywords"), F.slice(F.col("cast"), 1, 5), F.col("crew"))
    return c.select("item_id", "tag", tag5.alias("tag_cast5"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and null count of each movies column."""
    from likeness.operators import profile

    return profile.null_counts(read_table(spark, data_dir, "movies"))


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the projected join before and after both fills."""
    from likeness.operators import profile

    projected = project_columns(spark, data_dir)
    return profile.null_counts_with_fill(projected, cat.filled_columns(projected))


def title_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies that the title join parts from their credits or gives those of others, and credits left over."""
    from likeness.operators import profile

    return profile.title_join_faults(*_raw(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the filled join and how many repeat an earlier row."""
    from likeness.operators import profile

    return profile.duplicate_rows(fill_remaining_nulls(spark, data_dir))


def catalog_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows and distinct genre names, in one pass."""
    from likeness.operators import profile

    return profile.catalog_metrics(cat.catalog_rows(*_raw(spark, data_dir)))


def catalog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of catalogue rows."""
    return raw_join(spark, data_dir).agg(F.count(F.lit(1)).alias("items"))


def distinct_genre_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct non-empty genre names in the catalogue."""
    return catalog_metrics(spark, data_dir).select("genres")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of items linked by chains of pairs scoring at least 0.9."""
    _, vecs = vectors.vectorize(catalog(spark, data_dir))
    return duplicates.near_duplicate_groups(vecs, 0.9)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export movies as quoted CSV, read the export back with the movies
    schema and store it as Parquet; return the stored rows."""
    from likeness.sources import csv
    from likeness.sources.tables import MOVIES

    root = run_dir(spark, "csv_scan")
    csv.write_csv(read_table(spark, data_dir, "movies"), f"{root}/movies_csv")
    csv.read_csv(spark, f"{root}/movies_csv", MOVIES).write.mode("errorifexists").parquet(f"{root}/movies")
    return spark.read.schema(MOVIES).parquet(f"{root}/movies")
