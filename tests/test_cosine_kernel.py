"""Neighbours within a block: exact, and in memory that doesn't grow with the vocabulary."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from likeness.functions.cosine_kernel import seed_candidates


def _ranked(vectors: pd.DataFrame, seed: int, k: int) -> list[tuple[int, float]]:
    """All other items in plain Python, the best ``k`` first."""
    bags = [dict(zip(map(int, t), map(int, c))) for t, c in zip(vectors["term_ids"], vectors["counts"])]
    squares = [sum(n * n for n in bag.values()) for bag in bags]
    scores = []
    for other, bag in enumerate(bags):
        dot = sum(n * bag.get(t, 0) for t, n in bags[seed].items())
        scores.append((-dot / np.sqrt(float(squares[seed] * squares[other])) if dot else 0.0, other))
    return [(other, -score) for score, other in sorted(s for s in scores if s[1] != seed)[:k]]


def _candidates(vectors: pd.DataFrame, seeds: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    found = seed_candidates(pd.concat([vectors.iloc[seeds].assign(is_seed=True), vectors.assign(is_seed=False)]), k)
    return {seed: list(zip(rows["neighbor_id"], rows["score"])) for seed, rows in found.groupby("item_id")}


def test_many_items_are_ranked_without_a_column_for_each_term():
    rng = np.random.default_rng(7)
    terms = [np.unique(np.append(rng.integers(0, 5000, 25), rng.integers(0, 9, 3))) for _ in range(6000)]
    vectors = pd.DataFrame({"item_id": range(6000), "term_ids": terms, "counts": [rng.integers(1, 4, len(t)) for t in terms]})
    tracemalloc.start()
    found = _candidates(vectors, list(range(500)), 15)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(found[seed] == _ranked(vectors, seed, 15) for seed in range(0, 500, 100))
    assert peak < 100e6


def test_long_items_copies_and_empty_items_keep_exact_scores():
    terms = [[0, 1], [0, 1], [], [1, 2], [7], [0, 2, 7], []]
    counts = [[9001, 3], [9001, 3], [], [5000, 1], [1], [8999, 2, 1], []]
    vectors = pd.DataFrame({"item_id": range(7), "term_ids": terms, "counts": counts})
    found = _candidates(vectors, list(range(7)), 4)
    assert found == {seed: _ranked(vectors, seed, 4) for seed in range(7)}


def test_products_of_many_seeds_are_held_once():
    rng = np.random.default_rng(11)
    terms = [np.unique(rng.integers(0, 5000, 12)) for _ in range(40_000)]
    vectors = pd.DataFrame({"item_id": range(40_000), "term_ids": terms, "counts": [np.ones(len(t), np.int64) for t in terms]})
    tracemalloc.start()
    found = _candidates(vectors, list(range(256)), 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[100] == _ranked(vectors, 100, 5)
    # 256 x 40,000 products take 41 MB, the items themselves about 20 MB.
    assert peak < 80e6
