"""Pairs found through shared rare terms, compared with every pair scored in a plain loop.

All vectors are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random

import pytest

from likeness.operators import duplicates, threshold_join

SCHEMA = "item_id long, term_ids array<int>, counts array<bigint>"


def made_up_vectors(seed: int, items: int) -> list[tuple]:
    """Few frequent and many rare terms, with copies, near copies and empty vectors."""
    pick = random.Random(seed)
    rows: list[dict[int, int]] = []
    for _ in range(items):
        if rows and pick.random() < 0.4:
            vector = dict(pick.choice(rows))
            if pick.random() < 0.5:
                vector[pick.randrange(60)] = pick.randint(1, 3)
        else:
            vector = {int(60 * pick.random() ** 3): pick.randint(1, 4) for _ in range(pick.randint(0, 9))}
        rows.append(vector)
    return [(3 * i, sorted(v), [v[t] for t in sorted(v)]) for i, v in enumerate(rows)]


def scored_pairs(rows, threshold):
    found = {}
    for (a, at, ac), (b, bt, bc) in itertools.combinations(rows, 2):
        left, right = dict(zip(at, ac)), dict(zip(bt, bc))
        dot = sum(n * right.get(t, 0) for t, n in left.items())
        squares = sum(n * n for n in ac) * sum(n * n for n in bc)
        if dot and dot / math.sqrt(squares) >= threshold:
            found[a, b] = dot / math.sqrt(squares)
    return found


@pytest.mark.parametrize("seed,threshold,list_size", [(1, 0.5, 2048), (2, 0.5, 7), (3, 0.9, 3), (4, 0.2, 20), (5, 1.0, 5)])
def test_no_pair_is_lost_or_doubled(spark, seed, threshold, list_size):
    rows = made_up_vectors(seed, 150)
    got = threshold_join.cosine_pairs(spark.createDataFrame(rows, SCHEMA), threshold, list_size).collect()
    want = scored_pairs(rows, threshold)
    assert want and sorted((r.item_id, r.other_id) for r in got) == sorted(want)
    assert all(r.score == pytest.approx(want[r.item_id, r.other_id], abs=1e-12) for r in got)


def test_a_large_group_of_copies_has_one_link_for_each(spark):
    rows = [(i, [1, 2], [1, 1]) for i in range(500)] + [(1000, [1, 2, 3], [9, 9, 1]), (1001, [4], [1])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert threshold_join.similarity_links(vectors, 0.9).count() == 500
    groups = duplicates.near_duplicate_groups(vectors, 0.9).collect()
    assert {r.item_id for r in groups} == {r[0] for r in rows} - {1001}
    assert {(r.group_id, r.size) for r in groups} == {(0, 501)}


def test_vectors_without_terms_or_without_company_have_no_pairs(spark):
    for rows in ([], [(1, [], []), (2, [], [])], [(1, [5], [2]), (2, [6], [2])]):
        assert threshold_join.cosine_pairs(spark.createDataFrame(rows, SCHEMA), 0.5).collect() == []


def test_rare_terms_leave_few_items_to_compare(spark):
    """Each item shares one frequent term with all others and two rare ones with its neighbour."""
    rows = [(i, [0, 1 + i // 2, 500 + i // 2], [1, 2, 2]) for i in range(400)]
    lists = threshold_join.term_lists(spark.createDataFrame(rows, SCHEMA), 0.5)
    assert {t.term_id for r in lists.collect() for t in r.lists}.isdisjoint({0})


@pytest.mark.parametrize("threshold", [0, -1, 1.5])
def test_other_thresholds_are_refused(spark, threshold):
    with pytest.raises(ValueError):
        threshold_join.cosine_pairs(spark.createDataFrame([], SCHEMA), threshold)
