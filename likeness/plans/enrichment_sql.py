"""Expected-result SQL (DuckDB dialect) for the payload, label and card jobs in
:mod:`enrichment`, over the raw tables registered under their own names."""

from __future__ import annotations

from likeness.plans.index_sql import names_sql

POSTER = "https://img.example/t/p/w500"
BACKDROP = "https://img.example/t/p/w1280"
PROFILE = "https://img.example/t/p/w185"

LATEST_SEARCH = """
SELECT title, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
  FROM search_payloads)
WHERE rn = 1
"""

LATEST_DETAILS = """
SELECT id, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
  FROM detail_payloads)
WHERE rn = 1
"""


def _is_object(body: str) -> str:
    return f"(json_valid({body}) AND json_type({body}) = 'OBJECT')"


_HIT = (
    f"(CASE WHEN {_is_object('body')} AND json_type(body, '$.results') = 'ARRAY' "
    "AND json_type(body, '$.results[0]') = 'OBJECT' THEN json_extract(body, '$.results[0]') END)"
)

FIRST_HITS = f"""
SELECT title, h IS NOT NULL AS has_hit, TRY_CAST(json_extract(h, '$.id') AS BIGINT) AS hit_id,
       json_extract_string(h, '$.poster_path') AS poster_path,
       json_extract_string(h, '$.backdrop_path') AS backdrop_path,
       json_extract_string(h, '$.release_date') AS release_date,
       json_extract_string(h, '$.title') AS hit_title
FROM (SELECT title, {_HIT} AS h FROM ({LATEST_SEARCH}))
"""


def _link(prefix: str, path: str) -> str:
    return f"(CASE WHEN {path} IS NULL OR {path} = '' THEN NULL ELSE '{prefix}' || {path} END)"


HIT_MEDIA_LINKS = f"""
SELECT title, {_link(POSTER, 'poster_path')} AS poster, {_link(BACKDROP, 'backdrop_path')} AS backdrop
FROM ({FIRST_HITS})
"""

_DETAIL_OK = (
    f"({_is_object('body')} AND json_extract(body, '$.status_code') IS NULL)"
)


def _objects(path: str) -> str:
    return f"list_filter(coalesce(json_extract(body, '{path}[*]'), []::JSON[]), lambda e: json_type(e) = 'OBJECT')"


_TRAILER = (
    f"json_extract_string(list_filter({_objects('$.videos.results')}, lambda v: "
    "json_extract_string(v, '$.type') = 'Trailer' AND json_extract_string(v, '$.site') = 'YouTube')[1], '$.key')"
)

TRAILER_KEYS = f"""
SELECT id, CASE WHEN {_DETAIL_OK} THEN {_TRAILER} END AS trailer_key FROM ({LATEST_DETAILS})
"""

_PROFILE_PATH = "json_extract_string(p, '$.profile_path')"

_CAST = (
    f"list_transform({_objects('$.credits.cast')}[1:10], lambda p: {{'name': coalesce(json_extract_string(p, '$.name'), ''), "
    "'character': coalesce(json_extract_string(p, '$.character'), ''), "
    f"'photo': {_link(PROFILE, _PROFILE_PATH)}}})"
)

TOP_CAST_LISTS = f"""
SELECT id, CASE WHEN {_DETAIL_OK} THEN {_CAST} ELSE [] END AS "cast" FROM ({LATEST_DETAILS})
"""

_KEYED = (
    f"list_transform(list_filter({_objects('$.credits.crew')}, lambda p: json_extract_string(p, '$.job') IN "
    "('Director', 'Producer', 'Screenplay', 'Story', 'Original Music Composer')), "
    "lambda p: {'name': coalesce(json_extract_string(p, '$.name'), ''), 'job': json_extract_string(p, '$.job')})"
)

KEY_CREW_LISTS = f"""
SELECT id, coalesce(list_filter(k, lambda x, i: list_position(list_transform(k, lambda y: y.name), x.name) = i), [])
  AS crew
FROM (SELECT id, CASE WHEN {_DETAIL_OK} THEN {_KEYED} END AS k FROM ({LATEST_DETAILS}))
"""


def money_sql(v: str) -> str:
    return (
        f"(CASE WHEN {v} IS NULL OR {v} = 0 THEN 'N/A' "
        f"WHEN {v} >= 1000000000 THEN '$' || printf('%.1f', {v} / 1e9) || 'B' "
        f"WHEN {v} >= 1000000 THEN '$' || printf('%.1f', {v} / 1e6) || 'M' "
        f"ELSE '$' || format('{{:,}}', {v}) END)"
    )


def rating_sql(v: str) -> str:
    return f"(CASE WHEN {v} IS NULL OR isnan({v}) THEN 'N/A' ELSE printf('%.1f', {v}) END)"


def votes_sql(v: str) -> str:
    return f"(CASE WHEN {v} IS NULL THEN 'N/A' ELSE format('{{:,}}', trunc({v})::BIGINT) END)"


def runtime_sql(v: str) -> str:
    return f"(CASE WHEN {v} IS NULL OR isnan({v}) THEN 'N/A' ELSE trunc({v})::BIGINT::VARCHAR || ' min' END)"


def year_sql(v: str) -> str:
    return f"(CASE WHEN length({v}) >= 4 THEN substr({v}, 1, 4) ELSE 'N/A' END)"


_DISTINCT_MOVIES = "(SELECT DISTINCT ON (id) * FROM movies)"

MONEY_LABELS = f"""
SELECT id, {money_sql('budget')} AS budget_label, {money_sql('revenue')} AS revenue_label FROM {_DISTINCT_MOVIES}
"""

_FILLED_DATE = "coalesce(release_date, '0')"

RELEASE_YEARS = f"SELECT id, {year_sql(_FILLED_DATE)} AS year FROM {_DISTINCT_MOVIES}"

METRIC_LABELS = f"""
SELECT id, {rating_sql('vote_average')} AS rating, {votes_sql('vote_count')} AS votes,
       {runtime_sql('runtime')} AS runtime
FROM {_DISTINCT_MOVIES}
"""


def tagline_sql(v: str) -> str:
    return f"(CASE WHEN {v} IS NULL OR lower({v}) = 'nan' THEN '' ELSE {v} END)"


def overview_sql(v: str) -> str:
    return f"(CASE WHEN {v} IS NULL OR lower({v}) = 'nan' THEN 'No description available.' ELSE {v} END)"


TEXT_DEFAULTS = f"""
SELECT id, tagline, overview,
       CASE WHEN tagline = '' THEN 'No tagline available' ELSE tagline END AS tagline_shown,
       CASE WHEN len(g) = 0 THEN ['N/A'] ELSE g END AS genres_shown
FROM (SELECT id, {tagline_sql('tagline')} AS tagline, {overview_sql('overview')} AS overview,
             {names_sql('genres')} AS g FROM {_DISTINCT_MOVIES})
"""

_CATALOG_TITLES = "SELECT DISTINCT m.title FROM movies m JOIN credits c ON m.title = c.title"

STALE_TITLES = f"""
WITH f AS (
  SELECT title, max(fetched_at) AS last_fetched_at,
         bool_or(fetched_at > (SELECT max(fetched_at) FROM search_payloads) - INTERVAL 3600 SECOND) AS fresh
  FROM search_payloads GROUP BY title)
SELECT k.title, f.last_fetched_at FROM ({_CATALOG_TITLES}) k LEFT JOIN f USING (title)
WHERE NOT coalesce(f.fresh, false)
"""

STALE_HIT_IDS = f"""
WITH f AS (
  SELECT id, max(fetched_at) AS last_fetched_at,
         bool_or(fetched_at > (SELECT max(fetched_at) FROM detail_payloads) - INTERVAL 3600 SECOND) AS fresh
  FROM detail_payloads GROUP BY id)
SELECT k.id, f.last_fetched_at
FROM (SELECT DISTINCT hit_id AS id FROM ({FIRST_HITS}) WHERE hit_id IS NOT NULL) k LEFT JOIN f USING (id)
WHERE NOT coalesce(f.fresh, false)
"""

_CARD_TITLES = f"""
SELECT title FROM ({_CATALOG_TITLES}) UNION SELECT title FROM search_payloads
"""

ENRICHED_TITLES = f"""
SELECT t.title, h.hit_id, h.poster_path AS hit_poster_path, h.backdrop_path AS hit_backdrop_path,
       h.release_date AS hit_release_date, d.fetched_at AS detail_fetched_at, d.body AS detail_body
FROM ({_CARD_TITLES}) t LEFT JOIN ({FIRST_HITS}) h USING (title)
LEFT JOIN ({LATEST_DETAILS}) d ON d.id = h.hit_id
"""

_LOCAL_ROWS = f"""
SELECT * FROM (
  SELECT m.title, coalesce(m.budget, 0) AS budget, coalesce(m.revenue, 0) AS revenue,
         coalesce(m.tagline, '') AS tagline, coalesce(m.overview, '') AS overview,
         coalesce(m.runtime, 0.0) AS runtime, coalesce(m.vote_average, 0.0) AS vote_average,
         coalesce(m.vote_count, 0) AS vote_count, {names_sql('m.genres')} AS genres,
         coalesce(m.release_date, '0') AS release_date,
         row_number() OVER (PARTITION BY m.title ORDER BY m.id, c.movie_id) AS rn
  FROM movies m JOIN credits c ON m.title = c.title)
WHERE rn = 1
"""


def _remote(field: str, dtype: str, default: str | None) -> str:
    b = "e.detail_body"
    value = (
        f"json_extract_string({b}, '$.{field}')" if dtype == "VARCHAR"
        else f"TRY_CAST(json_extract({b}, '$.{field}') AS {dtype})"
    )
    if default is None:
        return f"(CASE WHEN {_is_object(b)} THEN {value} END)"
    return (
        f"(CASE WHEN {_is_object(b)} AND json_extract({b}, '$.{field}') IS NOT NULL THEN {value} "
        f"ELSE {default} END)"
    )


_OVERLAY_FIELDS = (
    ("budget", "BIGINT", "0"), ("revenue", "BIGINT", "0"), ("tagline", "VARCHAR", "''"),
    ("overview", "VARCHAR", "''"), ("runtime", "DOUBLE", None), ("vote_average", "DOUBLE", None),
    ("vote_count", "BIGINT", "0"),
)

_REMOTE_GENRES = (
    "(CASE WHEN json_valid(e.detail_body) AND json_type(e.detail_body) = 'OBJECT' THEN "
    "coalesce(list_filter(list_transform(json_extract(e.detail_body, '$.genres[*]'), lambda g: CASE WHEN "
    "json_type(g, '$.name') = 'VARCHAR' THEN json_extract_string(g, '$.name') END), lambda x: x IS NOT NULL), "
    "[]::VARCHAR[]) ELSE []::VARCHAR[] END)"
)

_OVERLAY = f"""
SELECT e.*, l.title IS NOT NULL AS has_local, l.release_date AS l_release_date,
       {", ".join(
           f"CASE WHEN l.title IS NOT NULL THEN l.{n} ELSE {_remote(n, t, d)} END AS {n}"
           for n, t, d in _OVERLAY_FIELDS)},
       CASE WHEN l.title IS NOT NULL AND len(l.genres) > 0 THEN l.genres ELSE {_REMOTE_GENRES} END AS genres
FROM ({ENRICHED_TITLES}) e LEFT JOIN ({_LOCAL_ROWS}) l USING (title)
"""

LOCAL_FIRST_FIELDS = f"""
SELECT title, has_local, budget, revenue, tagline, overview, runtime, vote_average, vote_count, genres
FROM ({_OVERLAY})
"""

DETAIL_CARD_ROWS = f"""
SELECT title,
       {_link(POSTER, 'hit_poster_path')} AS poster,
       {_link(BACKDROP, 'hit_backdrop_path')} AS backdrop,
       {tagline_sql('tagline')} AS tagline,
       {overview_sql('overview')} AS overview,
       CASE WHEN body IS NOT NULL AND {_DETAIL_OK} THEN {_TRAILER} END AS trailer_key,
       {money_sql('budget')} AS budget, {money_sql('revenue')} AS revenue,
       {runtime_sql('runtime')} AS runtime, {rating_sql('vote_average')} AS rating,
       {votes_sql('vote_count')} AS votes,
       CASE WHEN has_local THEN {year_sql('l_release_date')}
            WHEN hit_release_date IS NULL OR hit_release_date = '' THEN 'N/A'
            ELSE substr(hit_release_date, 1, 4) END AS year,
       genres,
       CASE WHEN body IS NOT NULL AND {_DETAIL_OK} THEN {_CAST} ELSE [] END AS "cast",
       coalesce(list_filter(k, lambda x, i: list_position(list_transform(k, lambda y: y.name), x.name) = i), [])
         AS crew
FROM (SELECT *, CASE WHEN body IS NOT NULL AND {_DETAIL_OK} THEN {_KEYED} END AS k
      FROM (SELECT *, detail_body AS body FROM ({_OVERLAY})))
"""


def _status_search() -> str:
    return (
        "CASE WHEN body IS NULL THEN 'missing' WHEN NOT json_valid(body) THEN 'malformed' "
        "WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY' THEN 'ok' ELSE 'error' END"
    )


def _record(fields: list[tuple[str, str]], var: str = "e") -> str:
    parts = []
    for name, dtype in fields:
        if dtype == "VARCHAR":
            parts.append(f"'{name}': json_extract_string({var}, '$.{name}')")
        else:
            parts.append(f"'{name}': TRY_CAST(json_extract({var}, '$.{name}') AS {dtype})")
    return "{" + ", ".join(parts) + "}"


_HIT_FIELDS = [("id", "BIGINT"), ("title", "VARCHAR"), ("poster_path", "VARCHAR"),
               ("backdrop_path", "VARCHAR"), ("release_date", "VARCHAR")]

DECODED_SEARCHES = f"""
SELECT title, fetched_at, status,
       CASE WHEN status = 'ok' THEN list_transform({_objects('$.results')}, lambda e: {_record(_HIT_FIELDS)})
            ELSE [] END AS results
FROM (SELECT *, {_status_search()} AS status FROM search_payloads)
"""

_DETAIL_STATUS = (
    "CASE WHEN body IS NULL THEN 'missing' WHEN NOT json_valid(body) THEN 'malformed' "
    "WHEN json_type(body) <> 'OBJECT' OR json_extract(body, '$.status_code') IS NOT NULL THEN 'error' ELSE 'ok' END"
)

_DETAIL_SCALARS = [("budget", "BIGINT"), ("revenue", "BIGINT"), ("tagline", "VARCHAR"), ("overview", "VARCHAR"),
                   ("runtime", "DOUBLE"), ("vote_average", "DOUBLE"), ("vote_count", "BIGINT"),
                   ("release_date", "VARCHAR")]


def _scalar(name: str, dtype: str) -> str:
    if dtype == "VARCHAR":
        return f"CASE WHEN status = 'ok' THEN json_extract_string(body, '$.{name}') END AS {name}"
    return f"CASE WHEN status = 'ok' THEN TRY_CAST(json_extract(body, '$.{name}') AS {dtype}) END AS {name}"


DECODED_DETAILS = f"""
SELECT id, fetched_at, status, {", ".join(_scalar(n, t) for n, t in _DETAIL_SCALARS)},
       CASE WHEN status = 'ok' THEN list_filter(list_transform({_objects('$.genres')}, lambda g:
            CASE WHEN json_type(g, '$.name') = 'VARCHAR' THEN json_extract_string(g, '$.name') END),
            lambda x: x IS NOT NULL) ELSE [] END AS genres,
       CASE WHEN status = 'ok' THEN list_transform({_objects('$.videos.results')},
            lambda e: {_record([("type", "VARCHAR"), ("site", "VARCHAR"), ("key", "VARCHAR")])}) ELSE [] END AS videos,
       CASE WHEN status = 'ok' THEN list_transform({_objects('$.credits.cast')},
            lambda e: {_record([("name", "VARCHAR"), ("character", "VARCHAR"), ("profile_path", "VARCHAR")])})
            ELSE [] END AS "cast",
       CASE WHEN status = 'ok' THEN list_transform({_objects('$.credits.crew')},
            lambda e: {_record([("name", "VARCHAR"), ("job", "VARCHAR")])}) ELSE [] END AS crew
FROM (SELECT *, {_DETAIL_STATUS} AS status FROM detail_payloads)
"""
