"""Per-user state from the session event log, as batch jobs.

Events are ordered by (ts, event_id): late rows take their place by event
time.  Copies of an event share its event_id and are identical.  One shared
account may hold a large share of all events, so nothing here windows over
a user: per-user results are plain aggregations (combined before each
shuffle) and per-user positions come from the range-based numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likeness.operators.numbering import number_rows

ACTIONS = ("search", "view", "save", "back")


def normalize_action(action: Column) -> Column:
    """Trim white space and lower-case; null stays null."""
    return F.lower(F.regexp_replace(action, r"(?U)^\s+|\s+$", ""))


def validate_events(events: DataFrame) -> DataFrame:
    """One row per event_id with the normalised action and a validity flag."""
    action = normalize_action(F.col("action"))
    return (
        events.dropDuplicates(["event_id"])
        .select("event_id", "ts", "user_id", action.alias("action"), "title")
        .withColumn("valid", F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False)))
    )


def save_events(events: DataFrame) -> DataFrame:
    """Distinct save events with a title."""
    return (
        events.where((normalize_action(F.col("action")) == "save") & F.col("title").isNotNull())
        .select("event_id", "ts", "user_id", "title")
        .dropDuplicates(["event_id"])
    )


def saved_titles(events: DataFrame) -> DataFrame:
    """The distinct (user_id, title) that users have saved."""
    return save_events(events).select("user_id", "title").distinct()


def watchlist(events: DataFrame) -> DataFrame:
    """(user_id, title, position, first_saved_at, saves) per saved pair."""
    saves = save_events(events)
    pairs = saves.groupBy("user_id", "title").agg(
        F.min(F.struct("ts", "event_id")).alias("_first"), F.count(F.lit(1)).alias("saves")
    )
    pairs = pairs.select(
        "user_id", "title", F.col("_first.ts").alias("first_saved_at"),
        F.col("_first.event_id").alias("first_event_id"), "saves",
    )
    numbered = number_rows(pairs, ["first_saved_at", "first_event_id"], ["user_id"], name="position")
    return numbered.select(
        "user_id", "title", F.col("position").cast("int"), "first_saved_at", "saves", "first_event_id"
    )


def flag_repeat_saves(events: DataFrame) -> DataFrame:
    """Each save event flagged when the user saved that title before."""
    saves = save_events(events)
    wl = watchlist(events).select("user_id", "title", "position", "first_event_id")
    j = saves.join(wl, ["user_id", "title"])
    return j.select(
        "event_id", "user_id", "title",
        (F.col("event_id") != F.col("first_event_id")).alias("already_saved"), "position",
    )


def selecting_events(events: DataFrame) -> DataFrame:
    """Events that set or clear the selection, with the title they select."""
    action = normalize_action(F.col("action"))
    sets = action.isin("search", "view") & F.col("title").isNotNull() & (F.col("title") != "")
    clears = action == "back"
    return events.where(sets | clears).select(
        "user_id", "ts", "event_id", F.when(sets, F.col("title")).alias("selected")
    )


def latest_selection(selecting: DataFrame) -> DataFrame:
    """Per user, the selection of the latest selecting event by (ts, event_id)."""
    last = F.max(F.struct("ts", "event_id", "selected")).alias("_l")
    return selecting.groupBy("user_id").agg(last).select(
        "user_id", F.col("_l.selected").alias("selected"), F.col("_l.ts").alias("selected_at"),
        F.col("_l.event_id").alias("event_id"),
    )


def current_selection(events: DataFrame) -> DataFrame:
    return latest_selection(selecting_events(events))
