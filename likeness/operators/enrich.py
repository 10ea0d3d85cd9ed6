"""Joining catalogue titles to their landed search and detail responses.

Enrichment is keyed lookups, written as left joins against the current
payload tables (one row per key), so no title can fan out and titles
without payloads survive with nulls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from likeness.functions.json_lists import _string_field
from likeness.operators.numbering import number_rows
from likeness.operators.sessions import normalize_action
from likeness.sources.payloads import SEARCH_HIT, _get, _objects, parse_body

TTL_SECONDS = 3600


def first_hit(body: Column) -> Column:
    """Struct of the first result when the body is a JSON object whose
    results array is non-empty and starts with an object; else null."""
    parsed = parse_body(body)
    first = F.try_element_at(_get(parsed, "$.results", T.ArrayType(T.VariantType())), F.lit(1))
    is_obj = F.schema_of_variant(first).startswith("OBJECT") & body.rlike(r"^\s*\{")
    return F.when(
        is_obj, F.struct(*[_get(first, f"$.{f.name}", f.dataType).alias(f.name) for f in SEARCH_HIT.fields])
    )


def first_search_hit(latest_search: DataFrame) -> DataFrame:
    """(title, has_hit, hit_id, poster_path, backdrop_path, release_date, hit_title)."""
    h = latest_search.select("title", first_hit(F.col("body")).alias("h"))
    return h.select(
        "title",
        F.col("h").isNotNull().alias("has_hit"),
        F.col("h.id").alias("hit_id"),
        F.col("h.poster_path").alias("poster_path"),
        F.col("h.backdrop_path").alias("backdrop_path"),
        F.col("h.release_date").alias("release_date"),
        F.col("h.title").alias("hit_title"),
    )


def card_titles(catalog: DataFrame, search_payloads: DataFrame) -> DataFrame:
    """Distinct non-null catalogue titles and searched titles."""
    return (
        catalog.select("title")
        .unionByName(search_payloads.select("title"))
        .where(F.col("title").isNotNull())
        .distinct()
    )


def enrichment_join(titles: DataFrame, latest_search: DataFrame, latest_details: DataFrame) -> DataFrame:
    """Per title: its first search hit and the current details of that hit."""
    hits = first_search_hit(latest_search)
    details = latest_details.select(
        F.col("id").alias("hit_id"), F.col("fetched_at").alias("detail_fetched_at"), F.col("body").alias("detail_body")
    )
    j = titles.join(hits, "title", "left").join(details, "hit_id", "left")
    return j.select(
        "title",
        "hit_id",
        F.col("poster_path").alias("hit_poster_path"),
        F.col("backdrop_path").alias("hit_backdrop_path"),
        F.col("release_date").alias("hit_release_date"),
        "detail_fetched_at",
        "detail_body",
    )


def _field_or(parsed: Column, name: str, dtype: str, default) -> Column:
    """Typed field of the details object; ``default`` when the field is
    absent; null when it is present as JSON null."""
    present = F.variant_get(parsed, f"$.{name}", "variant").isNotNull()
    value = F.try_variant_get(parsed, f"$.{name}", dtype)
    if default is None:
        return value
    return F.when(present, value).otherwise(F.lit(default).cast(dtype))


OVERLAY_FIELDS = (
    ("budget", "bigint", 0),
    ("revenue", "bigint", 0),
    ("tagline", "string", ""),
    ("overview", "string", ""),
    ("runtime", "double", None),
    ("vote_average", "double", None),
    ("vote_count", "bigint", 0),
)


def local_first_overlay(enriched: DataFrame, catalog: DataFrame, parsed: Column | None = None) -> DataFrame:
    """Card fields from the title's first catalogue row when there is one,
    else from the details object (absent fields take their defaults).
    Genres fall back to the details when the local list is empty.

    ``parsed`` may name a column of ``enriched`` that already holds the
    parsed detail body, so that callers parse each body once.
    """
    firsts = catalog.where(F.col("title").isNotNull()).groupBy("title").agg(F.min("item_id").alias("item_id"))
    local = catalog.join(firsts, ["title", "item_id"], "left_semi").select(
        "title", *[F.col(n).alias(f"l_{n}") for n, _, _ in OVERLAY_FIELDS], F.col("genres").alias("l_genres"),
        F.col("release_date").alias("l_release_date"), F.lit(True).alias("has_local"),
    )
    j = enriched.join(local, "title", "left").withColumn("has_local", F.coalesce("has_local", F.lit(False)))
    if parsed is None:
        parsed = parse_body(F.col("detail_body"))
    obj = parsed.isNotNull() & F.col("detail_body").rlike(r"^\s*\{")
    remote_genres = F.filter(
        F.transform(_objects(parsed, "$.genres"), lambda e: _string_field(e, "name")), lambda n: n.isNotNull()
    )
    cols = []
    for name, dtype, default in OVERLAY_FIELDS:
        # A body that is not a JSON object counts as an empty object.
        remote = F.when(obj, _field_or(parsed, name, dtype, default))
        if default is not None:
            remote = remote.otherwise(F.lit(default).cast(dtype))
        cols.append(F.when(F.col("has_local"), F.col(f"l_{name}")).otherwise(remote).alias(name))
    genres = F.when(F.col("has_local") & (F.size("l_genres") > 0), F.col("l_genres")).otherwise(
        F.when(obj, remote_genres).otherwise(F.array().cast("array<string>"))
    )
    return j.select("title", "has_local", *cols, genres.alias("genres"), "l_release_date", *enriched.columns[1:])


def stale_keys(keys: DataFrame, key: str, fetches: DataFrame, as_of: dt.datetime | None = None,
               ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Keys with no fetch later than ``as_of - ttl``: (key, last_fetched_at).

    ``as_of`` defaults to the latest fetch; fetches after ``as_of`` count
    as fresh, and an age of exactly ``ttl`` is stale.
    """
    if as_of is None:
        as_of = fetches.agg(F.max("fetched_at")).first()[0]
    if as_of is None:
        cutoff = None
    else:
        cutoff = as_of - dt.timedelta(seconds=ttl_seconds)
    fresh = (F.col("fetched_at") > F.lit(cutoff)) if cutoff is not None else F.lit(False)
    per_key = fetches.groupBy(F.col(key).alias(key)).agg(
        F.max("fetched_at").alias("last_fetched_at"), F.max(fresh).alias("_fresh")
    )
    j = keys.select(key).where(F.col(key).isNotNull()).distinct().join(per_key, key, "left")
    return j.where(~F.coalesce(F.col("_fresh"), F.lit(False))).select(key, "last_fetched_at")


def refetch_plan(stale_titles: DataFrame, stale_ids: DataFrame, hits: DataFrame, events: DataFrame) -> DataFrame:
    """(position, kind, title, id, views, last_fetched_at): what to fetch again, most viewed first.

    A search counts the views of its title, a detail response those of all titles whose
    first search hit it is (``hits``: title, hit_id).  Of equally viewed ones searches
    come first, then titles in code-point order and ids from the smallest.
    """
    views = events.where(normalize_action(F.col("action")) == "view").select("event_id", "title").distinct().groupBy("title").agg(
        F.count("*").alias("views"))
    by_id = hits.join(views, "title").groupBy(F.col("hit_id").alias("id")).agg(F.sum("views").alias("views"))
    searches = stale_titles.join(views, "title", "left").select(
        F.lit("search").alias("kind"), "title", F.lit(None).cast("long").alias("id"), "views", "last_fetched_at")
    details = stale_ids.join(by_id, "id", "left").select(
        F.lit("detail").alias("kind"), F.lit(None).cast("string").alias("title"), "id", "views", "last_fetched_at")
    rows = searches.unionByName(details).withColumn("views", F.coalesce("views", F.lit(0)).cast("long"))
    # Most titles have no views, so all that decides the order takes part in splitting it.
    order = F.struct((-F.col("views")).alias("views"), (F.col("kind") == "detail").cast("long").alias("later"),
                     F.coalesce("title", F.lit("")).alias("title"), F.coalesce("id", F.lit(0)).cast("long").alias("id"))
    numbered = number_rows(rows.withColumn("order", order), ["order"], name="position")
    return numbered.select(F.col("position").cast("long"), "kind", "title", "id", "views", "last_fetched_at")
