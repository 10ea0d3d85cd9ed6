"""An index that takes in new rows, compared with one built from all rows at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from likeness.operators import similarity, vectors
from likeness.operators.index_store import IndexStore
from likeness.plans import index
from likeness.sources import storage
from likeness.sources.tables import read_table
from tests.conftest import data_dir, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_updated_index_equals_one_built_at_once(spark, tmp_path, folder):
    movies, credits = (read_table(spark, data_dir(folder), t) for t in ("movies", "credits"))
    middle = movies.agg(F.percentile_approx("id", 0.6)).first()[0]
    store = IndexStore(spark, str(tmp_path / "index"))
    store.update(movies.where(F.col("id") <= middle), credits.where(F.col("movie_id") <= middle))
    earlier = rows_of_spark(store.catalog())
    updated = rows_of_spark(store.update(movies, credits))

    assert earlier and earlier <= rows_of_spark(store.catalog())
    built = index.catalog(spark, data_dir(folder))
    assert rows_of_spark(store.catalog().drop("item_id")) == rows_of_spark(built.select(*store.catalog().drop("item_id").columns))
    ids = sorted(r.item_id for r in store.catalog().select("item_id").collect())
    assert ids == list(range(built.count()))

    vocabulary = storage.read_vocabulary(spark, str(tmp_path / "index/v00000001/vocabulary"))
    counts = vectors.term_counts(vectors.item_terms(store.catalog()))
    at_once = similarity.top_k_neighbors(vectors.count_vectors(store.catalog(), counts, vocabulary), 15)
    assert updated == rows_of_spark(at_once.select("item_id", "neighbor_id", "rank", "score"))

    tables = sorted(os.listdir(tmp_path / "index"))
    assert rows_of_spark(store.update(movies, credits)) == updated
    assert sorted(os.listdir(tmp_path / "index")) == tables == ["v00000001", "v00000002"]


def test_an_update_that_broke_off_is_done_again(spark, tmp_path):
    movies, credits = (read_table(spark, data_dir("sf0.001"), t) for t in ("movies", "credits"))
    store = IndexStore(spark, str(tmp_path / "index"))
    (tmp_path / "index/v00000001/items").mkdir(parents=True)
    store.update(movies, credits)
    assert store.neighbors().count() > 0
    assert sorted(os.listdir(tmp_path / "index")) == ["v00000001", "v00000002"]


def test_index_updates_keeps_fifteen_neighbours_for_each_item(spark):
    found = index.index_updates(spark, data_dir("sf0.01"))
    items = index.catalog_size(spark, data_dir("sf0.01")).first()[0]
    assert found.columns == ["item_id", "neighbor_id", "rank", "score"]
    assert found.count() == items * min(15, items - 1)
