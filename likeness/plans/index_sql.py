"""Expected-result SQL (DuckDB dialect) for the catalogue jobs in :mod:`index`.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same subject returns; tests compare the
Spark jobs with them.  DuckDB's JSON reader rejects single-quoted strings,
so cells written as single-quoted literals are re-quoted first (the cells
that hold double quotes are already JSON).
"""

from __future__ import annotations

_CATALOG_COLUMNS = (
    'c.movie_id, m.title, m.genres, m.keywords, m.overview, c."cast", c.crew, m.release_date, '
    "m.runtime, m.tagline, m.vote_average, m.vote_count, m.budget, m.revenue"
)


def _json_cell(col: str) -> str:
    """A JSON-array cell as DuckDB JSON, or NULL when it is not one."""
    fixed = f"(CASE WHEN strpos({col}, '\"') = 0 THEN replace({col}, '''', '\"') ELSE {col} END)"
    return (
        f"(CASE WHEN {col} IS NOT NULL AND json_valid({fixed}) AND json_type({fixed}) = 'ARRAY' "
        f"THEN {fixed}::JSON END)"
    )


def names_sql(col: str) -> str:
    """Every string ``name`` of a JSON-array cell, in order; [] otherwise."""
    cell = _json_cell(col)
    return (
        f"coalesce(list_filter(list_transform(json_extract({cell}, '$[*]'), "
        "lambda e: CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END), "
        "lambda x: x IS NOT NULL), []::VARCHAR[])"
    )


def director_sql(col: str) -> str:
    """[name] of the first element whose job is exactly 'Director', else []."""
    cell = _json_cell(col)
    first = (
        f"list_filter(json_extract({cell}, '$[*]'), "
        "lambda e: json_type(e, '$.job') = 'VARCHAR' AND json_extract_string(e, '$.job') = 'Director')[1]"
    )
    return (
        f"(CASE WHEN json_type({first}, '$.name') = 'VARCHAR' "
        f"THEN [json_extract_string({first}, '$.name')] ELSE []::VARCHAR[] END)"
    )


TITLE_JOIN = """
SELECT m.id, m.title, m.genres, m.keywords, m.overview, m.release_date, m.runtime, m.tagline,
       m.vote_average, m.vote_count, m.budget, m.revenue, c.movie_id, c."cast", c.crew
FROM movies m JOIN credits c ON m.title = c.title
"""

PROJECTED_JOIN = f"SELECT {_CATALOG_COLUMNS} FROM movies m JOIN credits c ON m.title = c.title"

TEXT_FILLED_JOIN = f"""
SELECT * REPLACE (coalesce(overview, '') AS overview, coalesce(tagline, '') AS tagline)
FROM ({PROJECTED_JOIN})
"""

ZERO_FILLED_JOIN = f"""
SELECT movie_id, title, coalesce(genres, '0') AS genres, coalesce(keywords, '0') AS keywords,
       overview, coalesce("cast", '0') AS "cast", coalesce(crew, '0') AS crew,
       coalesce(release_date, '0') AS release_date, coalesce(runtime, 0.0) AS runtime, tagline,
       coalesce(vote_average, 0.0) AS vote_average, coalesce(vote_count, 0) AS vote_count,
       coalesce(budget, 0) AS budget, coalesce(revenue, 0) AS revenue
FROM ({TEXT_FILLED_JOIN})
"""

TITLED_MOVIES = "SELECT * FROM movies WHERE title IS NOT NULL"

_MOVIE_TYPES = (
    ("id", "bigint"), ("title", "string"), ("genres", "string"), ("keywords", "string"),
    ("overview", "string"), ("release_date", "string"), ("runtime", "double"), ("tagline", "string"),
    ("vote_average", "double"), ("vote_count", "bigint"), ("budget", "bigint"), ("revenue", "bigint"),
)


def _missing(col: str, dtype: str) -> str:
    return f"({col} IS NULL OR isnan({col}))" if dtype == "double" else f"{col} IS NULL"


MOVIE_COLUMN_NULLS = "\nUNION ALL\n".join(
    f"SELECT {i + 1}::INTEGER AS position, '{n}' AS column_name, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {_missing(n, t)})::BIGINT AS null_count FROM movies"
    for i, (n, t) in enumerate(_MOVIE_TYPES)
)

_JOIN_TYPES = (
    ("movie_id", "bigint"), ("title", "string"), ("genres", "string"), ("keywords", "string"),
    ("overview", "string"), ("cast", "string"), ("crew", "string"), ("release_date", "string"),
    ("runtime", "double"), ("tagline", "string"), ("vote_average", "double"), ("vote_count", "bigint"),
    ("budget", "bigint"), ("revenue", "bigint"),
)

JOIN_NULLS_BEFORE_AFTER = "\nUNION ALL\n".join(
    f"SELECT {i + 1}::INTEGER AS position, '{n}' AS column_name, '{t}' AS data_type, "
    f"(SELECT count(*) FILTER (WHERE {_missing(chr(34) + n + chr(34), t)}) FROM ({PROJECTED_JOIN}))::BIGINT AS nulls_before, "
    f"(SELECT count(*) FILTER (WHERE {_missing(chr(34) + n + chr(34), t)}) FROM ({ZERO_FILLED_JOIN}))::BIGINT AS nulls_after"
    for i, (n, t) in enumerate(_JOIN_TYPES)
)

_JOIN_COLUMN_LIST = ", ".join(f'"{n}"' for n, _ in _JOIN_TYPES)

REPEATED_ROWS = f"""
SELECT sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS duplicate_rows
FROM (SELECT {_JOIN_COLUMN_LIST}, count(*) AS n FROM ({ZERO_FILLED_JOIN}) GROUP BY ALL)
"""

JOINED_ROW_IDS = """
SELECT (row_number() OVER (ORDER BY m.id, c.movie_id) - 1)::BIGINT AS item_id, m.id, c.movie_id, m.title
FROM movies m JOIN credits c ON m.title = c.title
"""

CATALOG_ROW_COUNT = "SELECT count(*)::BIGINT AS items FROM movies m JOIN credits c ON m.title = c.title"

TITLE_POSITIONS = """
SELECT title, (row_number() OVER (ORDER BY title) - 1)::BIGINT AS position
FROM (SELECT DISTINCT m.title FROM movies m JOIN credits c ON m.title = c.title)
"""

FIRST_ITEM_PER_TITLE = f"SELECT title, min(item_id)::BIGINT AS item_id FROM ({JOINED_ROW_IDS}) GROUP BY title"

QUERIED_TITLE_ROWS = f"""
SELECT item_id, movie_id, title FROM ({JOINED_ROW_IDS})
WHERE title IN (SELECT query FROM title_queries WHERE query IS NOT NULL)
"""

GENRE_NAME_COUNT = f"""
SELECT count(DISTINCT g)::BIGINT AS genres
FROM (SELECT unnest({names_sql('m.genres')}) AS g FROM movies m JOIN credits c ON m.title = c.title)
WHERE g <> ''
"""

CATALOG_METRICS = f"SELECT ({CATALOG_ROW_COUNT}) AS items, ({GENRE_NAME_COUNT}) AS genres"

MOVIE_NAME_LISTS = f"""
SELECT id, {names_sql('genres')} AS genres, {names_sql('keywords')} AS keywords
FROM (SELECT DISTINCT ON (id) * FROM movies)
"""

CAST_NAME_LISTS = f"""
SELECT movie_id, {names_sql('"cast"')} AS "cast", {names_sql('"cast"')}[1:5] AS cast_top5
FROM (SELECT DISTINCT ON (movie_id) * FROM credits)
"""

DIRECTOR_LISTS = f"""
SELECT movie_id, {director_sql('crew')} AS director FROM (SELECT DISTINCT ON (movie_id) * FROM credits)
"""

# Unicode White_Space and U+001C..U+001F, the separators of a word.
_SPACE_CLASS = (
    r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
    r"\x{202f}\x{205f}\x{3000}"
)

OVERVIEW_WORDS = f"""
SELECT id, coalesce(regexp_extract_all(overview, '[^{_SPACE_CLASS}]+'), []::VARCHAR[]) AS words
FROM (SELECT DISTINCT ON (id) * FROM movies)
"""

MOVIE_ROWS = "SELECT * FROM movies"


def _stop_list() -> str:
    from likeness.functions.text import english_stop_words

    return "[" + ", ".join(f"'{w}'" for w in english_stop_words()) + "]"


def _collapsed(col: str) -> str:
    return f"list_transform({col}, lambda x: replace(x, ' ', ''))"


_CATALOG_BASE = f"""
SELECT (row_number() OVER (ORDER BY m.id, c.movie_id) - 1)::BIGINT AS item_id, c.movie_id, c.title,
       {names_sql('m.genres')} AS genres, {names_sql('m.keywords')} AS keywords,
       coalesce(m.overview, '') AS overview, {names_sql('c."cast"')} AS "cast", {director_sql('c.crew')} AS crew,
       coalesce(m.release_date, '0') AS release_date, coalesce(m.runtime, 0.0) AS runtime,
       coalesce(m.tagline, '') AS tagline, coalesce(m.vote_average, 0.0) AS vote_average,
       coalesce(m.vote_count, 0) AS vote_count, coalesce(m.budget, 0) AS budget, coalesce(m.revenue, 0) AS revenue
FROM movies m JOIN credits c ON m.title = c.title
"""


def _tag(cast: str) -> str:
    words = f"coalesce(regexp_extract_all(overview, '[^{_SPACE_CLASS}]+'), []::VARCHAR[])"
    parts = " || ".join([words, _collapsed("genres"), _collapsed("keywords"), _collapsed(cast), _collapsed("crew")])
    return f"lower(array_to_string({parts}, ' '))"


CATALOG_ROWS = f'SELECT *, {_tag(chr(34) + "cast" + chr(34))} AS tag FROM ({_CATALOG_BASE})'

ITEM_TAGS = f'SELECT item_id, tag, {_tag(chr(34) + "cast" + chr(34) + "[1:5]")} AS tag_cast5 FROM ({CATALOG_ROWS})'

COLLAPSED_LISTS = f"""
SELECT item_id, {_collapsed('genres')} AS genres, {_collapsed('keywords')} AS keywords,
       {_collapsed('"cast"')} AS "cast", {_collapsed('crew')} AS crew
FROM ({CATALOG_ROWS})
"""

ITEM_TERMS = f"""
SELECT item_id, list_filter(coalesce(regexp_extract_all(tag, '[\\p{{L}}\\p{{N}}_]{{2,}}'), []::VARCHAR[]),
                            lambda t: NOT list_contains({_stop_list()}, t)) AS terms
FROM ({CATALOG_ROWS})
"""

_TERM_ROWS = f"SELECT item_id, unnest(terms) AS term FROM ({ITEM_TERMS})"

VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_id, total::BIGINT AS total
FROM (SELECT term, count(*) AS total FROM ({_TERM_ROWS}) GROUP BY term ORDER BY total DESC, term LIMIT 5000)
"""

_COUNTS = f"""
SELECT item_id, term_id, count(*)::BIGINT AS tf FROM ({_TERM_ROWS}) JOIN ({VOCABULARY}) USING (term)
GROUP BY item_id, term_id
"""

COUNT_VECTORS = f"""
SELECT i.item_id, coalesce(v.term_ids, []::INTEGER[]) AS term_ids, coalesce(v.counts, []::BIGINT[]) AS counts
FROM (SELECT item_id FROM ({CATALOG_ROWS})) i
LEFT JOIN (SELECT item_id, list(term_id ORDER BY term_id) AS term_ids, list(tf ORDER BY term_id) AS counts
           FROM ({_COUNTS}) GROUP BY item_id) v USING (item_id)
"""

# Every ordered pair of distinct items with its cosine (0 for empty vectors).
_PAIR_SCORES = f"""
WITH cnt AS ({_COUNTS}),
items AS (SELECT item_id FROM ({CATALOG_ROWS})),
ss AS (SELECT item_id, sum(tf * tf) AS ss FROM cnt GROUP BY item_id),
dots AS (SELECT a.item_id AS i, b.item_id AS j, sum(a.tf * b.tf) AS dot
         FROM cnt a JOIN cnt b USING (term_id) WHERE a.item_id <> b.item_id GROUP BY a.item_id, b.item_id)
SELECT x.item_id AS i, y.item_id AS j,
       CASE WHEN d.dot IS NULL OR coalesce(sa.ss, 0) = 0 OR coalesce(sb.ss, 0) = 0 THEN 0.0
            ELSE d.dot::DOUBLE / sqrt((sa.ss * sb.ss)::DOUBLE) END AS score,
       coalesce(sa.ss, 0) > 0 AS i_nonempty, coalesce(sb.ss, 0) > 0 AS j_nonempty
FROM items x JOIN items y ON x.item_id <> y.item_id
LEFT JOIN dots d ON d.i = x.item_id AND d.j = y.item_id
LEFT JOIN ss sa ON sa.item_id = x.item_id LEFT JOIN ss sb ON sb.item_id = y.item_id
"""

_RANKED = f"""
SELECT i AS item_id, j AS neighbor_id, row_number() OVER (PARTITION BY i ORDER BY score DESC, j)::INTEGER AS rank, score
FROM ({_PAIR_SCORES})
"""

NEIGHBOR_ROWS = f"SELECT item_id, neighbor_id, rank, score FROM ({_RANKED}) WHERE rank <= 15"

TOP_FIVE = f"SELECT item_id, rank, neighbor_id, score FROM ({_RANKED}) WHERE rank <= 5"

TOP_FIVE_AFTER_FIRST = f"""
WITH s AS ({_PAIR_SCORES}),
self AS (SELECT DISTINCT i AS i, i AS j, CASE WHEN i_nonempty THEN 1.0 ELSE 0.0 END AS score FROM s),
allr AS (SELECT i, j, score FROM s UNION ALL SELECT i, j, score FROM self),
r AS (SELECT i, j, score, row_number() OVER (PARTITION BY i ORDER BY score DESC, j) AS rn FROM allr)
SELECT i AS item_id, (rn - 1)::INTEGER AS rank, j AS neighbor_id, score FROM r WHERE rn BETWEEN 2 AND 6
"""

SIMILAR_PAIRS = f"""
SELECT i AS item_id, j AS other_id, score FROM ({_PAIR_SCORES})
WHERE i < j AND i_nonempty AND j_nonempty AND score >= 0.5
"""

NEIGHBOR_TITLE_ROWS = f"""
WITH t AS (SELECT item_id, title FROM ({CATALOG_ROWS}))
SELECT n.item_id, n.rank, a.title, n.neighbor_id, b.title AS neighbor_title, n.score
FROM ({NEIGHBOR_ROWS}) n JOIN t a ON a.item_id = n.item_id JOIN t b ON b.item_id = n.neighbor_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE edges AS (
  SELECT i AS a, j AS b FROM ({_PAIR_SCORES}) WHERE i_nonempty AND j_nonempty AND score >= 0.9),
reach(node, root) AS (
  SELECT DISTINCT a, a FROM edges
  UNION
  SELECT e.b, r.root FROM reach r JOIN edges e ON r.node = e.a),
groups AS (SELECT node, min(root) AS group_id FROM reach GROUP BY node)
SELECT node AS item_id, group_id, (count(*) OVER (PARTITION BY group_id))::BIGINT AS size FROM groups
"""

TITLE_JOIN_FAULTS = """
WITH m AS (SELECT DISTINCT id, title FROM movies), c AS (SELECT DISTINCT movie_id, title FROM credits),
ids AS (SELECT id FROM m UNION SELECT movie_id FROM c),
checked AS (
    SELECT ids.id, m.title AS movie_title, c.title AS credits_title, coalesce(m.title = c.title, false) AS joined_own,
           (SELECT count(*) FROM c AS other WHERE other.title = m.title AND other.movie_id <> ids.id) AS foreign_credits
    FROM ids LEFT JOIN m ON m.id = ids.id LEFT JOIN c ON c.movie_id = ids.id)
SELECT * FROM checked WHERE NOT joined_own OR foreign_credits > 0
"""

SHARED_TERMS = f"""
WITH v AS (SELECT item_id, unnest(term_ids) AS term_id, unnest(counts) AS n FROM ({COUNT_VECTORS})),
shared AS (
    SELECT a.item_id, b.item_id AS neighbor_id, list({{'term': w.term, 'weight': a.n * b.n}} ORDER BY a.n * b.n DESC, w.term) AS reasons
    FROM ({NEIGHBOR_ROWS}) AS k JOIN v AS a ON a.item_id = k.item_id
    JOIN v AS b ON b.item_id = k.neighbor_id AND b.term_id = a.term_id
    JOIN ({VOCABULARY}) AS w ON w.term_id = a.term_id
    GROUP BY ALL)
SELECT k.item_id, k.rank, k.neighbor_id, coalesce(s.reasons, []) AS reasons
FROM ({NEIGHBOR_ROWS}) AS k LEFT JOIN shared AS s ON s.item_id = k.item_id AND s.neighbor_id = k.neighbor_id
"""
