"""Property tests on generated inputs (all generated data is made up)."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from likeness.functions import fuzzy
from likeness.operators import numbering, similarity

TEXT = st.text(alphabet="ab cdAé\t", max_size=30)


@settings(max_examples=300, deadline=None)
@given(TEXT, TEXT)
def test_ratio_is_symmetric_and_100_only_for_equal_text(a, b):
    r = fuzzy.ratio(a, b)
    assert r == fuzzy.ratio(b, a)
    assert 0.0 <= r <= 100.0
    assert (r == 100.0) == (a == b and a != "")


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=40), st.integers(1, 9))
def test_numbering_is_dense_for_any_layout(spark, rows, parts):
    df = spark.createDataFrame(rows, "a long, b long").repartition(parts)
    out = numbering.number_rows(df, ["a", "b"], name="n", start=0, bounds=[1, 3]).collect()
    got = sorted((r.n, r.a, r.b) for r in out)
    assert [g[0] for g in got] == list(range(len(rows)))
    assert [(g[1], g[2]) for g in got] == sorted(rows)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(st.integers(0, 6), max_size=6), min_size=2, max_size=12), st.integers(1, 4))
def test_top_k_is_a_prefix_of_top_k_plus_one(spark, docs, k):
    rows = []
    for i, terms in enumerate(docs):
        counts = {}
        for t in terms:
            counts[t] = counts.get(t, 0) + 1
        ids = sorted(counts)
        rows.append((i, ids, [counts[t] for t in ids]))
    vecs = spark.createDataFrame(rows, "item_id long, term_ids array<int>, counts array<bigint>")
    small = sorted(tuple(r) for r in similarity.top_k_neighbors(vecs, k, block_size=3).collect())
    big = sorted(tuple(r) for r in similarity.top_k_neighbors(vecs, k + 1, block_size=5).collect() if r.rank <= k)
    assert small == big


@settings(max_examples=300, deadline=None)
@given(TEXT, st.lists(TEXT, min_size=1, max_size=25, unique=True), st.sampled_from([1, 30, 50, 60, 100]))
def test_texts_ruled_out_by_their_letters_do_not_matter(query, texts, cutoff):
    scores = {t: fuzzy.ratio(query, t) for t in texts}
    blocks = fuzzy.blocks_by_length(texts, fuzzy.TextBlock)
    assert sorted(t for b in blocks for t in b.texts) == sorted(texts)
    found = {b.texts[r]: s for b in blocks for r, s in zip(*b.reaching(query, cutoff))}
    assert found == {t: s for t, s in scores.items() if s >= cutoff}
    assert fuzzy.TextBlock(sorted(texts)).best(query) == min((-s, t) for t, s in scores.items())
    assert fuzzy.TextBlock(texts).best(query, 101) is None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("abcé ", max_size=12), min_size=1, max_size=5), st.lists(st.text("abcé ", max_size=12), min_size=1, max_size=40))
def test_no_text_scores_above_its_bound(queries, texts):
    block = fuzzy.TextBlock(texts)
    bounds, shared = block.bounds(queries), block.share_piece(queries, 3)
    for q, query in enumerate(queries):
        for t, text in enumerate(texts):
            assert fuzzy.ratio(query, text) <= bounds[q, t]
            pieces = [{s[i : i + 3] for i in range(len(s) - 2)} for s in (query, text)]
            assert shared[q, t] == bool(pieces[0] & pieces[1])


@settings(max_examples=200, deadline=None)
@given(TEXT, st.lists(TEXT, min_size=1, max_size=25, unique=True), st.sampled_from([1, 50, 60, 90]))
def test_titles_ruled_out_by_letters_and_words_do_not_matter(query, titles, cutoff):
    block = fuzzy.TitleBlock(sorted(titles))
    scores = fuzzy.combined_scores(query, block)
    assert (scores <= block.bounds([query])[0]).all()
    rows, found = block.reaching(query, cutoff)
    assert rows.tolist() == np.flatnonzero(scores >= cutoff).tolist() and found.tolist() == scores[rows].tolist()
    assert block.best(query) == min((-s, t) for t, s in zip(block.texts, scores.tolist()))


@settings(max_examples=300, deadline=None)
@given(st.text("ab cé", max_size=70), st.lists(st.text("ab cé", max_size=70), max_size=25, unique=True), st.data())
def test_shared_triples_miss_no_near_text(query, texts, data):
    # Some texts of the list differ from the query by one letter.
    cuts = data.draw(st.lists(st.integers(0, 70), max_size=5))
    texts = list(dict.fromkeys([*texts, *(query[:at] + query[at + 1 :] for at in cuts)]))
    triples = fuzzy.LetterTriples(texts)
    (shared,) = triples.shared([query])
    scores = {t: fuzzy.ratio(query, t) for t in texts}
    near = triples.promising(query, shared)
    assert near is None or scores[near[1]] == -near[0]
    for cutoff in (60.0, 85.0, 95.0, 100.0):
        found = triples.reaching(query, cutoff, shared)
        assert found is None or sorted(found) == sorted((-s, t) for t, s in scores.items() if s >= cutoff)


def test_long_near_titles_are_found_by_their_triples():
    # Made-up titles.
    titles = ["The Long Walk Home Again", "The Short Ride Back Home", "Nothing Alike"]
    triples = fuzzy.LetterTriples(titles)
    (shared,) = triples.shared(["The Long Wlk Home Again"])
    assert [t for _, t in triples.reaching("The Long Wlk Home Again", 90.0, shared)] == [titles[0]]
