"""Watchlists and current selections kept up to date from an event stream.

Both jobs read session events incrementally (any file source that lands new
files), keep their state in Spark's state store under a checkpoint folder,
and write to sink tables, so a stopped job resumes where it left off
without losing or doubling rows.

* Watchlist membership is an insert-only set: a streaming
  ``dropDuplicates`` on (user_id, title) feeds the exactly-once file sink.
  Its state holds one key per member, the size of the result itself.
* The current selection is a per-user maximum by (ts, event_id), a
  streaming aggregation in update mode.  Each micro-batch's changed users
  are appended to an update log; the current table is the per-user
  maximum over that log, so late events and redelivered copies (which
  never raise the maximum) need no special handling.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likeness.operators import sessions
from likeness.sources.tables import SESSION_EVENTS

MEMBER_COLUMNS = ("user_id", "title")


def read_events(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SESSION_EVENTS).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source)


def watchlist_members(events: DataFrame) -> DataFrame:
    saves = events.where(
        (sessions.normalize_action(F.col("action")) == "save") & F.col("title").isNotNull()
    ).select(*MEMBER_COLUMNS)
    return saves.dropDuplicates(list(MEMBER_COLUMNS))


def run_watchlist(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  files_per_batch: int | None = None) -> None:
    """Process every event available now into the member sink, then stop."""
    members = watchlist_members(read_events(spark, source, files_per_batch))
    query = (
        members.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_watchlist(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema("user_id bigint, title string").parquet(sink)


def selection_updates(events: DataFrame) -> DataFrame:
    return sessions.latest_selection(sessions.selecting_events(events))


def run_selection(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  files_per_batch: int | None = None) -> None:
    """Process every event available now into the selection update log."""
    updates = selection_updates(read_events(spark, source, files_per_batch))

    def append(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes the same rows again; the per-user maximum
        # read by current_selection makes that harmless.
        batch.write.mode("errorifexists").parquet(f"{sink}/batch_{batch_id:010d}_{uuid.uuid4().hex}")

    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_selection(spark: SparkSession, sink: str) -> DataFrame:
    """The current selection per user from the update log."""
    log = spark.read.schema(
        "user_id bigint, selected string, selected_at timestamp, event_id bigint"
    ).parquet(f"{sink}/batch_*")
    last = F.max(F.struct("selected_at", "event_id", "selected")).alias("_l")
    return log.groupBy("user_id").agg(last).select(
        "user_id", F.col("_l.selected").alias("selected"), F.col("_l.selected_at").alias("selected_at"),
        F.col("_l.event_id").alias("event_id"),
    )
