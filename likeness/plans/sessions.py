"""Session jobs over a folder of raw tables, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likeness.operators import recommend as rec
from likeness.operators import clicks, fuzzy_join, sessions, similarity, vectors
from likeness.plans import index
from likeness.sources.tables import read_table, stream_path
from likeness.streaming import sessions as streams
from likeness.workspace import run_dir


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_events")


def session_event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate events; write valid ones to a clean table, the rest to quarantine."""
    checked = sessions.validate_events(_events(spark, data_dir))
    root = run_dir(spark, "session_events")
    checked.write.mode("errorifexists").parquet(f"{root}/checked")
    stored = spark.read.parquet(f"{root}/checked")
    stored.where("valid").drop("valid").write.mode("errorifexists").parquet(f"{root}/clean")
    stored.where("not valid").write.mode("errorifexists").parquet(f"{root}/quarantine")
    return stored


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's saved titles in first-save order."""
    return sessions.watchlist(_events(spark, data_dir)).drop("first_event_id")


def save_events_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each save event, flagged when the title was saved before."""
    return sessions.flag_repeat_saves(_events(spark, data_dir))


def current_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current selection after all events."""
    return sessions.current_selection(_events(spark, data_dir))


def watchlist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist membership kept by a resumable stream."""
    root = run_dir(spark, "watchlist_stream")
    streams.run_watchlist(spark, stream_path(data_dir, "session_events"), f"{root}/members", f"{root}/checkpoint")
    return streams.read_watchlist(spark, f"{root}/members")


def selection_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current selections kept by a resumable stream."""
    root = run_dir(spark, "selection_stream")
    streams.run_selection(spark, stream_path(data_dir, "session_events"), f"{root}/updates", f"{root}/checkpoint")
    return streams.read_selection(spark, f"{root}/updates")


def session_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five similar titles beneath each user's current selection."""
    selection = sessions.current_selection(_events(spark, data_dir)).where(F.col("selected").isNotNull())
    catalog = index.catalog(spark, data_dir, columns=index.TAGGED_TITLES)
    _, vecs = vectors.vectorize(catalog)
    asked = selection.select(F.col("user_id").alias("query_id"), F.col("selected").alias("query"))
    matched = fuzzy_join.best_match(asked, catalog.select("title"), 60.0, "ratio")
    m = matched.select(F.col("query_id").alias("user_id"), F.col("title").alias("matched_title"),
                       F.lit(rec.DEFAULT_N).alias("n"))
    seeds = rec.with_seeds(m, catalog)
    return rec.answer(seeds, catalog, similarity.neighbors_of(vecs, seeds, rec.DEFAULT_N), key="user_id")


def selection_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail card shown for each user's current selection.

    The selection is resolved as the search box does (best title at ratio 50
    or more, else the typed text), and the card is built for that title,
    local values first, landed payloads for the rest.
    """
    from likeness.operators import cards
    from likeness.sources import payloads

    selection = sessions.current_selection(_events(spark, data_dir)).where(F.col("selected").isNotNull())
    catalog = index.catalog(spark, data_dir)
    asked = selection.select(F.col("user_id").alias("query_id"), F.col("selected").alias("query"))
    resolved = fuzzy_join.resolve_text(asked, catalog.select("title"), 50.0, "ratio").select(
        F.col("query_id").alias("user_id"), F.col("resolved").alias("title")
    )
    searches = read_table(spark, data_dir, "search_payloads")
    details = read_table(spark, data_dir, "detail_payloads")
    card = cards.detail_cards(
        catalog, payloads.latest_per_key(searches, "title"), payloads.latest_per_key(details, "id"),
        searches, extra_titles=resolved.select("title"),
    )
    return resolved.join(card, "title").select("user_id", *card.columns)


def recommendation_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each title page's recommendations are clicked, by their rank."""
    catalog = index.catalog(spark, data_dir, columns=index.TAGGED_TITLES)
    _, vecs = vectors.vectorize(catalog)
    return clicks.recommendation_clicks(_events(spark, data_dir), catalog, vecs)


def watchlist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five titles for each user that most of their watchlist points to."""
    saved = sessions.saved_titles(_events(spark, data_dir))
    catalog = index.catalog(spark, data_dir)
    _, vecs = vectors.vectorize(catalog)
    return rec.watchlist_recommendations(saved, catalog, similarity.top_k_neighbors(vecs, index.NEIGHBORS_PER_ITEM))
