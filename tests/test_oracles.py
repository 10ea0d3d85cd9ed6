"""Jobs compared with their expected-result SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from likeness.plans import enrichment, enrichment_sql, index, index_sql, sessions, sessions_sql
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (index.join_on_title, index_sql.TITLE_JOIN),
    (index.project_columns, index_sql.PROJECTED_JOIN),
    (index.fill_text_nulls, index_sql.TEXT_FILLED_JOIN),
    (index.fill_remaining_nulls, index_sql.ZERO_FILLED_JOIN),
    (index.drop_null_values, index_sql.TITLED_MOVIES),
    (index.column_profile, index_sql.MOVIE_COLUMN_NULLS),
    (index.catalog_profile, index_sql.JOIN_NULLS_BEFORE_AFTER),
    (index.duplicate_count, index_sql.REPEATED_ROWS),
    (index.assign_item_ids, index_sql.JOINED_ROW_IDS),
    (index.catalog_size, index_sql.CATALOG_ROW_COUNT),
    (index.title_dictionary, index_sql.TITLE_POSITIONS),
    (index.first_row_per_title, index_sql.FIRST_ITEM_PER_TITLE),
    (index.filter_by_title, index_sql.QUERIED_TITLE_ROWS),
    (index.distinct_genre_count, index_sql.GENRE_NAME_COUNT),
    (index.catalog_metrics, index_sql.CATALOG_METRICS),
    (index.extract_names, index_sql.MOVIE_NAME_LISTS),
    (index.extract_cast_names, index_sql.CAST_NAME_LISTS),
    (index.extract_director, index_sql.DIRECTOR_LISTS),
    (index.split_words, index_sql.OVERVIEW_WORDS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)



MORE = [
    (enrichment.first_search_hit, enrichment_sql.FIRST_HITS),
    (enrichment.media_urls, enrichment_sql.HIT_MEDIA_LINKS),
    (enrichment.first_trailer, enrichment_sql.TRAILER_KEYS),
    (enrichment.top_cast, enrichment_sql.TOP_CAST_LISTS),
    (enrichment.key_crew, enrichment_sql.KEY_CREW_LISTS),
    (enrichment.money_labels, enrichment_sql.MONEY_LABELS),
    (enrichment.release_year, enrichment_sql.RELEASE_YEARS),
    (enrichment.metric_labels, enrichment_sql.METRIC_LABELS),
    (enrichment.text_defaults, enrichment_sql.TEXT_DEFAULTS),
    (enrichment.latest_search_payloads, enrichment_sql.LATEST_SEARCH),
    (enrichment.latest_detail_payloads, enrichment_sql.LATEST_DETAILS),
    (enrichment.stale_payload_keys, enrichment_sql.STALE_TITLES),
    (enrichment.stale_detail_ids, enrichment_sql.STALE_HIT_IDS),
    (enrichment.enrichment_join, enrichment_sql.ENRICHED_TITLES),
    (enrichment.local_first_overlay, enrichment_sql.LOCAL_FIRST_FIELDS),
    (enrichment.detail_cards, enrichment_sql.DETAIL_CARD_ROWS),
    (enrichment.payload_scan, enrichment_sql.DECODED_SEARCHES),
    (enrichment.detail_payload_scan, enrichment_sql.DECODED_DETAILS),
    (sessions.session_event_validation, sessions_sql.CHECKED_EVENTS),
    (sessions.watchlist, sessions_sql.WATCHLIST_ROWS),
    (sessions.save_events_flagged, sessions_sql.FLAGGED_SAVES),
    (sessions.current_selection, sessions_sql.SELECTIONS),
    (sessions.watchlist_stream, sessions_sql.WATCHLIST_MEMBERS),
    (sessions.selection_stream, sessions_sql.SELECTIONS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_jobs_match_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)


CATALOGUE = [
    (index.catalog_build, index_sql.CATALOG_ROWS),
    (index.build_tags, index_sql.ITEM_TAGS),
    (index.collapse_entity_spaces, index_sql.COLLAPSED_LISTS),
    (index.tokenize_terms, index_sql.ITEM_TERMS),
    (index.vocabulary_top_terms, index_sql.VOCABULARY),
    (index.term_count_vectors, index_sql.COUNT_VECTORS),
    (index.neighbors_from_tags, index_sql.NEIGHBOR_ROWS),
    (index.top_k_neighbors, index_sql.TOP_FIVE),
    (index.top_k_neighbors_exclude_first, index_sql.TOP_FIVE_AFTER_FIRST),
    (index.cosine_pairs, index_sql.SIMILAR_PAIRS),
    (index.neighbor_reasons, index_sql.SHARED_TERMS),
    (index.title_join_audit, index_sql.TITLE_JOIN_FAULTS),
    (index.neighbor_titles, index_sql.NEIGHBOR_TITLE_ROWS),
    (index.near_duplicate_groups, index_sql.NEAR_DUPLICATE_GROUPS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CATALOGUE, ids=[c[0].__name__ for c in CATALOGUE])
def test_catalogue_jobs_match_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)
