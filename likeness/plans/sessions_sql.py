"""Expected-result SQL (DuckDB dialect) for the session jobs in :mod:`sessions`."""

from __future__ import annotations

_ACTION = r"lower(regexp_replace(action, '^\s+|\s+$', '', 'g'))"

CHECKED_EVENTS = f"""
SELECT event_id, ts, user_id, {_ACTION} AS action, title,
       coalesce({_ACTION} IN ('search', 'view', 'save', 'back'), false) AS valid
FROM (SELECT DISTINCT ON (event_id) * FROM session_events)
"""

_SAVES = f"""
SELECT DISTINCT ON (event_id) event_id, ts, user_id, title FROM session_events
WHERE {_ACTION} = 'save' AND title IS NOT NULL
"""

_RANKED_SAVES = f"""
SELECT *, row_number() OVER (PARTITION BY user_id, title ORDER BY ts, event_id) AS nth,
       count(*) OVER (PARTITION BY user_id, title) AS saves
FROM ({_SAVES})
"""

WATCHLIST_ROWS = f"""
SELECT user_id, title,
       row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id)::INTEGER AS position,
       ts AS first_saved_at, saves::BIGINT AS saves
FROM ({_RANKED_SAVES}) WHERE nth = 1
"""

FLAGGED_SAVES = f"""
SELECT s.event_id, s.user_id, s.title, s.nth > 1 AS already_saved, w.position
FROM ({_RANKED_SAVES}) s JOIN ({WATCHLIST_ROWS}) w USING (user_id, title)
"""

WATCHLIST_MEMBERS = f"SELECT DISTINCT user_id, title FROM ({_SAVES})"

SELECTIONS = f"""
SELECT user_id, CASE WHEN a = 'back' THEN NULL ELSE title END AS selected, ts AS selected_at, event_id
FROM (
  SELECT *, {_ACTION} AS a,
         row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM session_events
  WHERE ({_ACTION} IN ('search', 'view') AND title IS NOT NULL AND title <> '') OR {_ACTION} = 'back')
WHERE rn = 1
"""
