"""Streaming jobs resume from their checkpoints and end equal to batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from likeness.operators import sessions
from likeness.sources.tables import read_table
from likeness.streaming import sessions as streams
from tests.conftest import data_dir


def _land(events, folder, part):
    events.write.mode("errorifexists").parquet(f"{folder}/part={part}")


def test_watchlist_and_selection_streams_survive_a_restart(spark, tmp_path):
    events = read_table(spark, data_dir("sf0.01"), "session_events")
    # Late rows and redelivered copies land in the second batch too.
    first = events.where(F.col("event_id") % 2 == 0)
    second = events.where(F.col("event_id") % 2 == 1).unionByName(events.limit(50))
    landing = str(tmp_path / "landing")
    source = f"{landing}/*"
    _land(first, landing, 1)
    streams.run_watchlist(spark, source, str(tmp_path / "members"), str(tmp_path / "wl_ckpt"))
    streams.run_selection(spark, source, str(tmp_path / "updates"), str(tmp_path / "sel_ckpt"))
    _land(second, landing, 2)
    streams.run_watchlist(spark, source, str(tmp_path / "members"), str(tmp_path / "wl_ckpt"))
    streams.run_selection(spark, source, str(tmp_path / "updates"), str(tmp_path / "sel_ckpt"))
    # A third run with nothing new changes nothing.
    streams.run_watchlist(spark, source, str(tmp_path / "members"), str(tmp_path / "wl_ckpt"))

    members = streams.read_watchlist(spark, str(tmp_path / "members"))
    expected = sessions.watchlist(events).select("user_id", "title")
    assert sorted(members.collect()) == sorted(expected.collect())

    current = streams.read_selection(spark, str(tmp_path / "updates"))
    want = sessions.current_selection(events)
    assert sorted(current.collect()) == sorted(want.collect())
