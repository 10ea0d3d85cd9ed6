"""Whether users follow the recommendations they are shown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeness.operators import fuzzy_join, recommend, similarity
from likeness.operators.numbering import previous_row
from likeness.operators.sessions import normalize_action

#: The ratio from which a selection counts as a catalogue title, by the action that made it.
SEARCH_CUTOFF, VIEW_CUTOFF = 50.0, 60.0


def clicks_by_selection(events: DataFrame) -> DataFrame:
    """(selected, selected_by, viewed, clicks): views by the selection that they followed.

    A search or a view of a title selects it, going back clears the selection.  Every
    view is a click on the page of what the user's events before it left selected, in
    the order of (ts, event_id); without a selection it doesn't count.  Repeated
    deliveries of an event count once.
    """
    action = normalize_action(F.col("action"))
    selects = action.isin("search", "view") & (F.col("title") != "")
    steps = events.where(selects | (action == "back")).dropDuplicates(["event_id"]).select(
        "user_id", "ts", "event_id", action.alias("action"), F.when(selects, F.col("title")).alias("selected"))
    followed = previous_row(steps, ["ts", "event_id"], ["user_id"], ["selected", "action"], name="before")
    return followed.where("action = 'view' AND before.selected IS NOT NULL").groupBy(
        F.col("before.selected").alias("selected"), F.col("before.action").alias("selected_by"), F.col("selected").alias("viewed"),
    ).agg(F.count("*").alias("clicks"))


def recommendation_clicks(events: DataFrame, catalog: DataFrame, vectors: DataFrame, shown: int = 5) -> DataFrame:
    """(matched_title, rank, clicks) for each title page and rank that was clicked.

    A page belongs to the catalogue title closest to the selection and lists the
    titles of its ``shown`` nearest items.  ``rank`` is the first place of the viewed
    title in that list, or 0 if it isn't there.
    """
    clicks = clicks_by_selection(events)
    best = fuzzy_join.best_titles(clicks.select(F.col("selected").alias("query")), catalog.select("title"), "ratio")
    cutoff = F.when(F.col("selected_by") == "search", SEARCH_CUTOFF).otherwise(VIEW_CUTOFF)
    pages = clicks.join(best.withColumnRenamed("query", "selected"), "selected").where(F.col("score") >= cutoff).groupBy(
        F.col("title").alias("matched_title"), "viewed").agg(F.sum("clicks").alias("clicks"))
    seeds = recommend.with_seeds(pages.select("matched_title").distinct(), catalog)
    listed = recommend.answer(seeds.withColumn("n", F.lit(shown)), catalog, similarity.neighbors_of(vectors, seeds, shown), key="item_id")
    first = listed.groupBy("matched_title", F.col("title").alias("viewed")).agg(F.min("rank").alias("rank"))
    return pages.join(first, ["matched_title", "viewed"], "left").groupBy(
        "matched_title", F.coalesce("rank", F.lit(0)).alias("rank")).agg(F.sum("clicks").alias("clicks"))
