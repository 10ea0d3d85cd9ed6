"""Physical plans: Python runs only where Spark has no operator, and scans
read only the columns a job needs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from likeness.functions import json_lists
from likeness.plans import enrichment, index, search, sessions
from likeness.sources import tables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInPandas", "PythonUDF")

NATIVE_JOBS = [
    index.join_on_title, index.catalog_profile, index.duplicate_count, index.catalog_metrics,
    index.title_dictionary, index.stem_corpus, index.vocabulary_top_terms, index.term_count_vectors, index.first_row_per_title,
    enrichment.first_search_hit, enrichment.top_cast, enrichment.key_crew, enrichment.money_labels,
    enrichment.text_defaults, enrichment.local_first_overlay, enrichment.stale_payload_keys,
    sessions.watchlist, sessions.save_events_flagged, sessions.current_selection,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_native_jobs_run_no_python(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", [index.top_k_neighbors, search.fuzzy_best_match],
                         ids=["cosine", "fuzzy"])
def test_python_jobs_use_arrow_batches_only(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan
    assert any(node in plan for node in PYTHON_NODES[1:])


def test_label_scan_reads_only_needed_columns(spark):
    plan = plan_of(enrichment.money_labels(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(re.findall(r"(\w+):", s)) == {"id", "budget", "revenue"} for s in schemas)


def test_join_pushes_null_title_filters_to_the_scan(spark):
    plan = plan_of(index.join_on_title(spark, data_dir("sf0.01")))
    assert plan.count("PushedFilters: [IsNotNull(title)]") == 2


def test_answers_from_a_stored_index_equal_those_without_one(spark, tmp_path):
    folder = data_dir("sf0.001")
    index.write_index(spark, folder, str(tmp_path / "index"))
    queries = spark.read.parquet(f"{folder}/title_queries.parquet")
    stored = search.recommend_from_index(queries, str(tmp_path / "index")).collect()
    assert stored and sorted(stored) == sorted(search.recommend(spark, folder).collect())


def test_catalogue_figures_read_only_titles_and_genres(spark):
    for job, wanted in ((index.catalog_size, {"title"}), (index.catalog_metrics, {"title", "genres"})):
        schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan_of(job(spark, data_dir("sf0.01"))))
        assert schemas and set(re.findall(r"(\w+):", ",".join(schemas))) == wanted


def test_titles_with_a_common_piece_are_found_without_a_row_for_each_piece(spark):
    from likeness.operators import fuzzy_join

    queries = spark.createDataFrame([(1, "the lost rivr"), (2, "xyz")], "query_id long, query string")
    titles = spark.createDataFrame([("the lost river",), ("the last liver",), ("the",)], "title string")
    found = fuzzy_join.blocked_best_match(queries, titles)
    assert "substring(" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.query_id, r.title) for r in found.collect()] == [(1, "the lost river")]


def test_a_json_cell_is_parsed_once(spark):
    cells = spark.createDataFrame([('[{"job": "Director", "name": "Ann"}]',)], "cell string")
    for read in (json_lists.names, json_lists.director):
        found = cells.select(read(F.col("cell")).alias("names"))
        assert found.first()["names"] == ["Ann"]
        assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_some_columns_of_the_catalogue(spark, tmp_path):
    film = {"id": 1, "title": "Alpha", "overview": "A robot", "genres": '[{"name": "Drama"}]'}
    credits = {"movie_id": 1, "title": "Alpha", "cast": '[{"name": "Ann Lee"}]'}
    for name, schema, row in (("movies", tables.MOVIES, film), ("credits", tables.CREDITS, credits)):
        rows = [tuple(row.get(column) for column in schema.names)]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = index.catalog(spark, str(tmp_path), columns=index.TAGGED_TITLES)
    assert [tuple(r) for r in found.collect()] == [(0, "Alpha", "a robot drama annlee")]
