"""Media links, trailer, cast and crew lists of detail payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Image sizes of the three link kinds.
POSTER_SIZE = "w500"
BACKDROP_SIZE = "w1280"
PROFILE_SIZE = "w185"

# Crew jobs shown on a detail card.
KEY_JOBS = ("Director", "Producer", "Screenplay", "Story", "Original Music Composer")
CAST_SHOWN = 10


def image_prefix(base: str, size: str) -> str:
    """Prefix for one image size, e.g. image_prefix('https://img.example/t/p', 'w500')."""
    return f"{base.rstrip('/')}/{size}"


def media_url(prefix: str, path: Column) -> Column:
    """prefix + path; null for a null or empty path.  The path is used as is."""
    return F.when(path.isNotNull() & (path != F.lit("")), F.concat(F.lit(prefix), path))


def first_trailer(videos: Column, kind: str = "Trailer", site: str = "YouTube") -> Column:
    """Key of the first video with exactly this type and site, else null."""
    hits = F.filter(videos, lambda v: (v["type"] == F.lit(kind)) & (v["site"] == F.lit(site)))
    return F.try_element_at(hits, F.lit(1))["key"]


def top_cast(cast: Column, photo_prefix: str, limit: int = CAST_SHOWN) -> Column:
    """First ``limit`` cast members as (name, character, photo)."""
    return F.transform(
        F.slice(cast, 1, limit),
        lambda p: F.struct(
            F.coalesce(p["name"], F.lit("")).alias("name"),
            F.coalesce(p["character"], F.lit("")).alias("character"),
            media_url(photo_prefix, p["profile_path"]).alias("photo"),
        ),
    )


def key_crew(crew: Column, jobs: tuple[str, ...] = KEY_JOBS) -> Column:
    """Crew with a key job, each name once (its first key entry), in order."""
    keyed = F.transform(
        F.filter(crew, lambda p: p["job"].isin(*jobs)),
        lambda p: F.struct(F.coalesce(p["name"], F.lit("")).alias("name"), p["job"].alias("job")),
    )
    names = F.transform(keyed, lambda p: p["name"])
    return F.filter(keyed, lambda p, i: F.array_position(names, p["name"]) == i + 1)
