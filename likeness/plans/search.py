"""Title resolution and recommendation jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likeness.operators import fuzzy_join, recommend as rec, similarity, vectors
from likeness.plans import index
from likeness.sources import storage
from likeness.sources.tables import read_table, stream_path
from likeness.streaming import searches
from likeness.workspace import run_dir


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "title_queries"), index.titles(spark, data_dir)


def fuzzy_score_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (query text, title) pair with plain ratio of at least 50."""
    queries, titles = _inputs(spark, data_dir)
    return fuzzy_join.score_pairs(queries, titles, 50.0, "ratio")


def fuzzy_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (query text, title) pair with combined score of at least 50."""
    queries, titles = _inputs(spark, data_dir)
    return fuzzy_join.score_pairs(queries, titles, 50.0, "combined")


def fuzzy_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each query's best title by plain ratio, kept at 60 or more."""
    queries, titles = _inputs(spark, data_dir)
    return fuzzy_join.best_match(queries, titles, 60.0, "ratio")


def resolve_search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each query resolved to its best title at ratio 50, else its own text."""
    queries, titles = _inputs(spark, data_dir)
    return fuzzy_join.resolve_text(queries, titles, 50.0, "ratio")


def fuzzy_match_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best titles among n-gram candidates only, for very large title sets."""
    queries, titles = _inputs(spark, data_dir)
    return fuzzy_join.blocked_best_match(queries, titles, 60.0)


def recommend_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-ratio resolution at 60, answered by cosine of the unstemmed tags."""
    queries, catalog = read_table(spark, data_dir, "title_queries"), index.catalog(spark, data_dir, columns=index.TAGGED_TITLES)
    seeds = rec.match_seeds(queries, catalog, 60.0, "ratio")
    _, vecs = vectors.vectorize(catalog)
    return rec.answer(seeds, catalog, similarity.neighbors_of(vecs, seeds, rec.MAX_N))


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined-score resolution at 60, answered by cosine of the stemmed tags."""
    queries, catalog = read_table(spark, data_dir, "title_queries"), index.catalog(spark, data_dir)
    seeds = rec.match_seeds(queries, catalog, 60.0, "combined")
    _, vecs = vectors.vectorize_stemmed(catalog)
    return rec.answer(seeds, catalog, similarity.neighbors_of(vecs, seeds, rec.MAX_N))


def notebook_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five titles for each typed text, and a row of rank 0 for each text that matches none.

    Texts match in row order at ratio 50.  The first ranked item is dropped as
    the searched one, although it may be a copy of it.
    """
    queries, catalog = read_table(spark, data_dir, "title_queries").where("query is not null"), index.catalog(spark, data_dir)
    matches = rec.first_item_matches(queries, catalog)
    _, vecs = vectors.vectorize(catalog)
    own = vecs.join(matches.select("item_id").distinct(), "item_id", "left_semi")
    ranked = similarity.exclude_first(similarity.neighbors_of(vecs, matches, 6), own, 5)
    titles = catalog.select(F.col("item_id").alias("neighbor_id"), "title")
    found = matches.join(ranked, "item_id").join(titles, "neighbor_id").select("query", "rank", "matched_title", "title")
    missed = queries.join(matches, "query", "left_anti").select(
        "query_id", F.lit(0).alias("rank"), F.lit(None).cast("string").alias("matched_title"), F.lit(None).cast("string").alias("title"))
    return queries.join(found, "query").select("query_id", "rank", "matched_title", "title").unionByName(missed)


def recommendation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each query's first n neighbours stay the same when tags are stemmed."""
    queries, catalog = read_table(spark, data_dir, "title_queries"), index.catalog(spark, data_dir, columns=index.TAGGED_TITLES)
    seeds = rec.match_seeds(queries, catalog, 60.0, "ratio")
    plain, stemmed = (similarity.neighbors_of(vectorize(catalog)[1], seeds, rec.MAX_N)
                      for vectorize in (vectors.vectorize, vectors.vectorize_stemmed))
    # A neighbour is shared from the n on that reaches it in both.
    both = plain.join(stemmed.withColumnRenamed("rank", "other_rank"), ["item_id", "neighbor_id"]).select(
        "item_id", F.greatest("rank", "other_rank").alias("shared_from"))
    asked = seeds.select("query_id", "matched_title", rec.clamp_n(F.col("n")).alias("n"), "item_id")
    return asked.join(both, "item_id", "left").groupBy("query_id", "matched_title", "n").agg(
        F.count(F.when(F.col("shared_from") <= F.col("n"), 1)).cast("int").alias("shared"))


def recommend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed queries read as a stream and answered from an index that is written once."""
    root = run_dir(spark, "recommend_stream")
    index.write_index(spark, data_dir, f"{root}/index", stemmed=False)
    searches.run_searches(spark, stream_path(data_dir, "title_queries"), lambda asked: recommend_from_index(asked, f"{root}/index", "ratio"),
                          f"{root}/answers", f"{root}/checkpoint")
    return searches.read_answers(spark, f"{root}/answers")


def recommend_from_index(queries: DataFrame, index_dir: str, scorer: str = "combined") -> DataFrame:
    """Answer ``queries`` (query_id, query, n) from an index that ``index.write_index`` stored."""
    spark = queries.sparkSession
    catalog = storage.read_catalog(spark, f"{index_dir}/catalog")
    seeds = rec.match_seeds(queries, catalog, 60.0, scorer)
    return rec.answer(seeds, catalog, storage.neighbors_of(spark, f"{index_dir}/neighbors", seeds))
