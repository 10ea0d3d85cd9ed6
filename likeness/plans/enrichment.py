"""Payload, enrichment and card jobs over a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likeness.functions import labels, media
from likeness.functions import json_lists
from likeness.operators import cards, enrich
from likeness.operators.card_store import CardStore
from likeness.plans import index, search
from likeness.sources import payloads
from likeness.sources.tables import DETAIL_PAYLOADS, SEARCH_PAYLOADS, read_table
from likeness.workspace import run_dir


def _current(spark: SparkSession, data_dir: str, name: str, key: str, schema, root: str | None = None):
    table = payloads.CurrentTable(spark, f"{root or run_dir(spark, name)}/{name}_current", key, schema)
    return table.merge(read_table(spark, data_dir, name))


def latest_search_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every landed search response into the current table by title."""
    return _current(spark, data_dir, "search_payloads", "title", SEARCH_PAYLOADS)


def latest_detail_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every landed detail response into the current table by id."""
    return _current(spark, data_dir, "detail_payloads", "id", DETAIL_PAYLOADS)


def _latest(spark: SparkSession, data_dir: str, name: str, key: str) -> DataFrame:
    """Latest response per key, computed in memory (no table written)."""
    return payloads.latest_per_key(read_table(spark, data_dir, name), key)


def payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search responses decoded into typed hits; malformed bodies quarantined."""
    decoded = payloads.decode_search(read_table(spark, data_dir, "search_payloads"))
    root = run_dir(spark, "payload_scan")
    payloads.split_quarantine(decoded, f"{root}/quarantine", ["title", "fetched_at", "body"])
    return decoded.drop("body")


def detail_payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail responses decoded into typed fields; malformed bodies quarantined."""
    decoded = payloads.decode_details(read_table(spark, data_dir, "detail_payloads"))
    root = run_dir(spark, "detail_payload_scan")
    payloads.split_quarantine(decoded, f"{root}/quarantine", ["id", "fetched_at", "body"])
    return decoded.drop("body")


def first_search_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hit of each title's latest search response."""
    return enrich.first_search_hit(_latest(spark, data_dir, "search_payloads", "title"))


def media_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poster and backdrop links of each title's first hit."""
    images = cards.ImagePrefixes()
    hits = first_search_hit(spark, data_dir)
    return hits.select(
        "title",
        media.media_url(images.poster, F.col("poster_path")).alias("poster"),
        media.media_url(images.backdrop, F.col("backdrop_path")).alias("backdrop"),
    )


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = _latest(spark, data_dir, "detail_payloads", "id")
    parsed = payloads.parse_body(F.col("body"))
    ok = payloads.detail_status(F.col("body"), parsed) == "ok"
    d = payloads.detail_fields(parsed, ok)
    return latest.select("id", *[c.alias(n) for n, c in d.items()])


def first_trailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key of the first YouTube trailer of each latest detail response."""
    return _details(spark, data_dir).select("id", media.first_trailer(F.col("videos")).alias("trailer_key"))


def top_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten cast members of each latest detail response."""
    images = cards.ImagePrefixes()
    return _details(spark, data_dir).select("id", media.top_cast(F.col("cast"), images.profile).alias("cast"))


def key_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors, producers, writers and composers, each person once."""
    return _details(spark, data_dir).select("id", media.key_crew(F.col("crew")).alias("crew"))


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct movie id (rows sharing an id are copies)."""
    return read_table(spark, data_dir, "movies").dropDuplicates(["id"])


def money_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of each movie's budget and revenue."""
    m = _movies(spark, data_dir)
    return m.select(
        "id",
        labels.money_label(F.col("budget")).alias("budget_label"),
        labels.money_label(F.col("revenue")).alias("revenue_label"),
    )


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display year of each movie: the first four characters of its date text."""
    m = _movies(spark, data_dir)
    return m.select("id", labels.year_label(F.coalesce(F.col("release_date"), F.lit("0"))).alias("year"))


def metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of each movie's rating, votes and runtime."""
    m = _movies(spark, data_dir)
    return m.select(
        "id",
        labels.rating_label(F.col("vote_average")).alias("rating"),
        labels.votes_label(F.col("vote_count")).alias("votes"),
        labels.runtime_label(F.col("runtime")).alias("runtime"),
    )


def text_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display defaults of each movie's tagline, overview and genres."""
    m = _movies(spark, data_dir)
    tagline = labels.tagline_text(F.col("tagline"))
    return m.select(
        "id",
        tagline.alias("tagline"),
        labels.overview_text(F.col("overview")).alias("overview"),
        labels.tagline_shown(tagline).alias("tagline_shown"),
        labels.genres_shown(json_lists.names(F.col("genres"))).alias("genres_shown"),
    )


def _enriched(spark: SparkSession, data_dir: str):
    catalog = index.catalog(spark, data_dir)
    searches = read_table(spark, data_dir, "search_payloads")
    latest_search = payloads.latest_per_key(searches, "title")
    latest_details = _latest(spark, data_dir, "detail_payloads", "id")
    titles = enrich.card_titles(catalog, searches)
    return catalog, searches, latest_search, latest_details, enrich.enrichment_join(titles, latest_search, latest_details)


def enrichment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card title with its first search hit and that hit's latest details."""
    searches = read_table(spark, data_dir, "search_payloads")
    titles = enrich.card_titles(index.titles(spark, data_dir), searches)
    return enrich.enrichment_join(titles, payloads.latest_per_key(searches, "title"), _latest(spark, data_dir, "detail_payloads", "id"))


def local_first_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card fields from the local row when there is one, else from the details."""
    catalog, _, _, _, enriched = _enriched(spark, data_dir)
    o = enrich.local_first_overlay(enriched, catalog)
    return o.select("title", "has_local", "budget", "revenue", "tagline", "overview", "runtime",
                    "vote_average", "vote_count", "genres")


def detail_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the cards table; return what was written."""
    catalog, searches, latest_search, latest_details, _ = _enriched(spark, data_dir)
    out = cards.detail_cards(catalog, latest_search, latest_details, searches)
    path = f"{run_dir(spark, 'cards')}/cards"
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poster link and year of every recommended title, from its search hit."""
    recs = search.recommend_by_ratio(spark, data_dir)
    latest_search = _latest(spark, data_dir, "search_payloads", "title")
    return cards.recommendation_cards(recs, latest_search)


def stale_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue titles without a search response in the last hour."""
    fetches = read_table(spark, data_dir, "search_payloads")
    return enrich.stale_keys(index.titles(spark, data_dir), "title", fetches)


def stale_detail_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit ids without a detail response in the last hour."""
    hits = first_search_hit(spark, data_dir).select(F.col("hit_id").alias("id"))
    fetches = read_table(spark, data_dir, "detail_payloads")
    return enrich.stale_keys(hits, "id", fetches)


def _last_fetch(*payload_tables: DataFrame) -> dt.datetime | None:
    """The greatest fetched_at of all tables; None if they are empty."""
    found = [table.agg(F.max("fetched_at")).first()[0] for table in payload_tables]
    return max((x for x in found if x is not None), default=None)


def refetch_plan(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Stale searches and details in one list, those most viewed by users first."""
    searches, details = read_table(spark, data_dir, "search_payloads"), read_table(spark, data_dir, "detail_payloads")
    as_of = as_of or _last_fetch(searches, details)
    hits = first_search_hit(spark, data_dir).select("title", "hit_id")
    return enrich.refetch_plan(
        enrich.stale_keys(index.titles(spark, data_dir), "title", searches, as_of),
        enrich.stale_keys(hits.select(F.col("hit_id").alias("id")), "id", details, as_of),
        hits, read_table(spark, data_dir, "session_events"))


def card_updates(spark: SparkSession, data_dir: str, since: dt.datetime | None = None) -> DataFrame:
    """Cards that are new or changed by the responses landed after ``since``.

    The store is filled with the earlier responses first.  ``since`` defaults to 30 days
    before the last response.
    """
    tables = [read_table(spark, data_dir, "search_payloads"), read_table(spark, data_dir, "detail_payloads")]
    last = _last_fetch(*tables)
    since = since or (last - dt.timedelta(days=30) if last else dt.datetime(1970, 1, 1))
    store = CardStore(spark, f"{run_dir(spark, 'card_updates')}/cards", index.catalog(spark, data_dir))
    store.update(*[table.where(F.col("fetched_at") <= F.lit(since)) for table in tables])
    return store.update(*[table.where(F.col("fetched_at") > F.lit(since)) for table in tables])
