"""Detail cards and recommendation cards, formatted for display."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeness.functions import labels, media
from likeness.operators import enrich
from likeness.sources.payloads import detail_fields, detail_status, parse_body

DEFAULT_IMAGE_BASE = "https://img.example/t/p"


class ImagePrefixes:
    """Prefixes of poster, backdrop and cast-photo links."""

    def __init__(self, base: str = DEFAULT_IMAGE_BASE):
        self.poster = media.image_prefix(base, media.POSTER_SIZE)
        self.backdrop = media.image_prefix(base, media.BACKDROP_SIZE)
        self.profile = media.image_prefix(base, media.PROFILE_SIZE)


def detail_cards(catalog: DataFrame, latest_search: DataFrame, latest_details: DataFrame,
                 search_payloads: DataFrame, images: ImagePrefixes | None = None,
                 extra_titles: DataFrame | None = None) -> DataFrame:
    """One display card per catalogue or searched title (and per title of
    ``extra_titles``, a one-column frame, when given)."""
    titles = enrich.card_titles(catalog, search_payloads)
    if extra_titles is not None:
        titles = titles.unionByName(extra_titles.select("title").where(F.col("title").isNotNull())).distinct()
    return title_cards(titles, catalog, latest_search, latest_details, images)


def title_cards(titles: DataFrame, catalog: DataFrame, latest_search: DataFrame, latest_details: DataFrame,
                images: ImagePrefixes | None = None, keep_hit: bool = False) -> DataFrame:
    """One display card for each of the distinct ``titles``; ``keep_hit`` appends the
    ``hit_id`` whose details a card shows."""
    images = images or ImagePrefixes()
    enriched = enrich.enrichment_join(titles, latest_search, latest_details)
    # Parse each detail body once for both the overlay and the lists.
    enriched = enriched.withColumn("_details", parse_body(F.col("detail_body")))
    o = enrich.local_first_overlay(enriched, catalog, F.col("_details"))
    parsed = F.col("_details")
    ok = detail_status(F.col("detail_body"), parsed) == "ok"
    d = detail_fields(parsed, ok)
    hit_date = F.col("hit_release_date")
    year = F.when(F.col("has_local"), labels.year_label(F.col("l_release_date"))).otherwise(
        F.when(hit_date.isNotNull() & (hit_date != ""), F.substring(hit_date, 1, 4)).otherwise(F.lit(labels.NA))
    )
    return o.select(
        "title",
        media.media_url(images.poster, F.col("hit_poster_path")).alias("poster"),
        media.media_url(images.backdrop, F.col("hit_backdrop_path")).alias("backdrop"),
        labels.tagline_text(F.col("tagline")).alias("tagline"),
        labels.overview_text(F.col("overview")).alias("overview"),
        media.first_trailer(d["videos"]).alias("trailer_key"),
        labels.money_label(F.col("budget")).alias("budget"),
        labels.money_label(F.col("revenue")).alias("revenue"),
        labels.runtime_label(F.col("runtime")).alias("runtime"),
        labels.rating_label(F.col("vote_average")).alias("rating"),
        labels.votes_label(F.col("vote_count")).alias("votes"),
        year.alias("year"),
        "genres",
        media.top_cast(d["cast"], images.profile).alias("cast"),
        media.key_crew(d["crew"]).alias("crew"),
        *(["hit_id"] if keep_hit else []),
    )


def recommendation_cards(recommendations: DataFrame, latest_search: DataFrame,
                         images: ImagePrefixes | None = None) -> DataFrame:
    """Poster link and year from each recommended title's current search hit."""
    images = images or ImagePrefixes()
    hits = enrich.first_search_hit(latest_search).select("title", "poster_path", "release_date")
    j = recommendations.join(hits, "title", "left")
    date = F.col("release_date")
    return j.select(
        "query_id",
        "rank",
        "title",
        media.media_url(images.poster, F.col("poster_path")).alias("poster"),
        F.when(date.isNotNull() & (date != ""), F.substring(date, 1, 4)).otherwise(F.lit(labels.NA)).alias("year"),
    )
