"""From typed query text to the n most similar catalogue titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likeness.operators import catalog as cat
from likeness.operators import fuzzy_join
from likeness.workspace import cut_lineage

DEFAULT_N = 5
MAX_N = 15


def clamp_n(n) -> F.Column:
    """Requested count: null means 5; other values are clamped into 1..15."""
    return F.least(F.greatest(F.coalesce(n, F.lit(DEFAULT_N)), F.lit(1)), F.lit(MAX_N))


def with_seeds(matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Append ``item_id``, the smallest id that carries ``matched_title``, and store the rows.

    They are few, and both the search for neighbours and the answer read them.
    """
    seeds = cat.first_row_per_title(catalog).withColumnRenamed("title", "matched_title")
    return cut_lineage(matches.join(seeds, "matched_title"))


def match_seeds(queries: DataFrame, catalog: DataFrame, cutoff: float = 60.0, scorer: str = "ratio") -> DataFrame:
    """(query_id, matched_title, n, item_id): the item that each query starts from.

    Queries whose best title scores below ``cutoff`` (or with null text)
    give no rows; each query row is answered on its own.
    """
    matched = fuzzy_join.best_match(queries, catalog.select("title"), cutoff, scorer)
    return with_seeds(matched.join(queries.select("query_id", "n"), "query_id").select(
        "query_id", F.col("title").alias("matched_title"), "n"), catalog)


def first_item_matches(queries: DataFrame, catalog: DataFrame, cutoff: float = 50.0) -> DataFrame:
    """(query, matched_title, item_id): for each text, the first catalogue item with the best title.

    Among titles of equal ratio the smallest item id wins.  Texts whose best
    ratio is below ``cutoff`` have no row.
    """
    firsts = cat.first_row_per_title(catalog)
    near = fuzzy_join.tied_titles(queries, firsts, cutoff).join(firsts, "title")
    best = near.groupBy("query").agg(F.min(F.struct((-F.col("score")).alias("negated"), "item_id", "title")).alias("best"))
    return cut_lineage(best.select("query", F.col("best.title").alias("matched_title"), "best.item_id"))


def answer(seeds: DataFrame, catalog: DataFrame, neighbors: DataFrame, key: str = "query_id") -> DataFrame:
    """(key, matched_title, rank, title, score) for ranks 1 to each seed row's ``n``."""
    titles = catalog.select(F.col("item_id").alias("neighbor_id"), "title")
    rows = seeds.join(neighbors, "item_id").where(F.col("rank") <= clamp_n(F.col("n")))
    return rows.join(titles, "neighbor_id").select(key, "matched_title", "rank", "title", "score")


def watchlist_recommendations(saved: DataFrame, catalog: DataFrame, neighbors: DataFrame, n: int = DEFAULT_N, salts: int = 64) -> DataFrame:
    """(user_id, rank, title, supporters, score): up to ``n`` titles that each user hasn't saved.

    ``saved`` has distinct user_id and title.  Each saved title that is in the catalogue
    proposes the titles of its ``neighbors`` with a score above 0.  Titles proposed by
    the most saved ones come first, then those with the highest score, then in
    code-point order.

    A user's proposals are ranked in ``salts`` parts before the best of each meet, so an
    account with very many of them doesn't fill one task.
    """
    titles = catalog.select(F.col("item_id").alias("neighbor_id"), "title")
    # What a title proposes doesn't depend on the user.
    proposals = (cat.first_row_per_title(catalog).withColumnRenamed("title", "saved")
                 .join(neighbors.where("score > 0"), "item_id").join(titles, "neighbor_id")
                 .groupBy("saved", "title").agg(F.max("score").alias("score")))
    votes = saved.select("user_id", F.col("title").alias("saved")).join(proposals, "saved").groupBy("user_id", "title").agg(
        F.count("*").alias("supporters"), F.max("score").alias("score"))
    unsaved = votes.join(saved.select("user_id", "title"), ["user_id", "title"], "left_anti")

    def best(rows: DataFrame, *group) -> DataFrame:
        order = Window.partitionBy("user_id", *group).orderBy(F.desc("supporters"), F.desc("score"), "title")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    return best(best(unsaved, F.pmod(F.xxhash64("title"), F.lit(salts)))).select("user_id", "rank", "title", "supporters", "score")
