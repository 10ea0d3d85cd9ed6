"""Fuzzy joins and recommend_by_ratio against a brute force built from a
plain dynamic-programming LCS and the expected-result SQL neighbour index."""

from __future__ import annotations

import pytest

from likeness.plans import index_sql, search
from tests.conftest import data_dir, duck


def dp_lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def plain_ratio(q: str, t: str) -> float:
    if not q or not t:
        return 0.0
    return 200.0 * dp_lcs(q, t) / (len(q) + len(t))


@pytest.fixture(scope="module")
def brute():
    con = duck(data_dir("sf0.01"))
    titles = sorted({r[0] for r in con.sql(f"SELECT title FROM ({index_sql.CATALOG_ROWS})").fetchall() if r[0] is not None})
    queries = con.sql("SELECT query_id, query, n FROM title_queries").fetchall()
    scores = {}
    for _, q, _ in queries:
        if q is not None and q not in scores:
            scores[q] = [plain_ratio(q, t) for t in titles]
    best = {}
    for q, s in scores.items():
        top = max(s)
        best[q] = (titles[s.index(top)], top)  # index() finds the first, smallest title
    return con, titles, queries, scores, best


def test_best_match_and_resolution(spark, brute):
    _, _, queries, _, best = brute
    got = {r.query_id: (r.title, r.score) for r in search.fuzzy_best_match(spark, data_dir("sf0.01")).collect()}
    want = {qid: best[q] for qid, q, _ in queries if q is not None and best[q][1] >= 60}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], abs=1e-9)
    res = {r.query_id: (r.resolved, r.matched, r.score) for r in search.resolve_search_text(spark, data_dir("sf0.01")).collect()}
    for qid, q, _ in queries:
        if q is None:
            assert qid not in res
            continue
        t, s = best[q]
        assert res[qid] == ((t, True, pytest.approx(s)) if s >= 50 else (q, False, pytest.approx(s)))


def test_score_join_keeps_every_pair_at_fifty(spark, brute):
    _, titles, _, scores, _ = brute
    got = {(r.query, r.title): r.score for r in search.fuzzy_score_join(spark, data_dir("sf0.01")).collect()}
    want = {(q, t): v for q, s in scores.items() for t, v in zip(titles, s) if v >= 50}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_blocked_match_is_a_subset_with_exact_scores(spark, brute):
    _, _, queries, _, best = brute
    exact = {qid: best[q] for qid, q, _ in queries if q is not None and best[q][1] >= 60}
    got = {r.query_id: (r.query, r.title, r.score) for r in search.fuzzy_match_blocked(spark, data_dir("sf0.01")).collect()}
    assert set(got) <= set(exact)
    same = sum(1 for k, v in got.items() if v[1] == exact[k][0])
    assert same >= 0.95 * len(exact)
    for q, t, s in got.values():
        assert s == pytest.approx(plain_ratio(q, t), rel=1e-12) and s >= 60


def test_recommend_by_ratio_matches_brute_force(spark, brute):
    con, _, queries, _, best = brute
    neighbors = con.sql(index_sql.NEIGHBOR_ROWS).fetchall()
    catalog = con.sql(f"SELECT item_id, title FROM ({index_sql.CATALOG_ROWS})").fetchall()
    seed = {}
    for item, title in sorted(catalog):
        seed.setdefault(title, item)
    title_of = dict(catalog)
    by_item = {}
    for item, nb, rank, score in neighbors:
        by_item.setdefault(item, {})[rank] = (nb, score)
    want = set()
    for qid, q, n in queries:
        if q is None or best[q][1] < 60:
            continue
        matched = best[q][0]
        k = 5 if n is None else min(max(n, 1), 15)
        for rank in range(1, k + 1):
            nb, score = by_item[seed[matched]][rank]
            want.add((qid, matched, rank, title_of[nb], round(score, 9)))
    got = {(r.query_id, r.matched_title, r.rank, r.title, round(r.score, 9))
           for r in search.recommend_by_ratio(spark, data_dir("sf0.01")).collect()}
    assert got == want


def test_notebook_answers_match_brute_force(spark, brute):
    con, titles, queries, scores, _ = brute
    catalog = con.sql(f"SELECT item_id, title FROM ({index_sql.CATALOG_ROWS})").fetchall()
    first, title_of, after = {}, dict(catalog), {}
    for item, title in sorted(catalog):
        first.setdefault(title, item)
    for item, rank, neighbor in con.sql(f"SELECT item_id, rank, neighbor_id FROM ({index_sql.TOP_FIVE_AFTER_FIRST})").fetchall():
        after.setdefault(item, {})[rank] = neighbor
    want = []
    for qid, q, _ in queries:
        if q is None:
            continue
        score, negated_item = max((s, -first[t]) for s, t in zip(scores[q], titles))
        if score < 50:
            want.append((qid, 0, None, None))
        else:
            want += [(qid, r, title_of[-negated_item], title_of[n]) for r, n in after[-negated_item].items()]
    got = [tuple(r) for r in search.notebook_recommend(spark, data_dir("sf0.01")).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_near_duplicate_groups_are_components_of_the_pair_graph(spark):
    from likeness.plans import index

    con = duck(data_dir("sf0.01"))
    sql = index_sql.SIMILAR_PAIRS.replace("score >= 0.5", "score >= 0.9")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in con.sql(sql).fetchall():
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    want = {(x, min(m), len(m)) for m in members.values() for x in m}
    got = {(r.item_id, r.group_id, r.size) for r in index.near_duplicate_groups(spark, data_dir("sf0.01")).collect()}
    assert got == want


def _recommendations(con, asked, titles):
    """(key, matched, rank, title, score) for (key, text, n) requests."""
    neighbors = con.sql(index_sql.NEIGHBOR_ROWS).fetchall()
    catalog = con.sql(f"SELECT item_id, title FROM ({index_sql.CATALOG_ROWS})").fetchall()
    seed = {}
    for item, title in sorted(catalog):
        seed.setdefault(title, item)
    title_of = dict(catalog)
    by_item = {}
    for item, nb, rank, score in neighbors:
        by_item.setdefault(item, {})[rank] = (nb, score)
    out = set()
    for key, text, n in asked:
        s = [plain_ratio(text, t) for t in titles]
        top = max(s)
        if top < 60:
            continue
        matched = titles[s.index(top)]
        for rank in range(1, n + 1):
            nb, score = by_item[seed[matched]][rank]
            out.add((key, matched, rank, title_of[nb], round(score, 9)))
    return out


def test_session_recommendations_match_brute_force(spark, brute):
    from likeness.plans import sessions, sessions_sql

    con, titles, _, _, _ = brute
    asked = [(u, sel, 5) for u, sel, _, _ in con.sql(sessions_sql.SELECTIONS).fetchall() if sel is not None]
    want = _recommendations(con, asked, titles)
    got = {(r.user_id, r.matched_title, r.rank, r.title, round(r.score, 9))
           for r in sessions.session_recommendations(spark, data_dir("sf0.01")).collect()}
    assert got == want


def test_recommendation_cards_use_the_search_hit(spark, brute):
    from likeness.plans import enrichment, enrichment_sql

    con, _, _, _, _ = brute
    recs = {(r.query_id, r.rank): r.title for r in search.recommend_by_ratio(spark, data_dir("sf0.01")).collect()}
    hits = {t: (p, d) for t, _, _, p, _, d, _ in con.sql(enrichment_sql.FIRST_HITS).fetchall()}
    want = set()
    for (qid, rank), title in recs.items():
        p, d = hits.get(title, (None, None))
        poster = enrichment_sql.POSTER + p if p else None
        want.add((qid, rank, title, poster, d[:4] if d else "N/A"))
    got = {tuple(r) for r in enrichment.recommendation_cards(spark, data_dir("sf0.01")).collect()}
    assert got == want


def test_selection_cards_show_the_resolved_title(spark, brute):
    from likeness.plans import enrichment_sql, sessions, sessions_sql
    from tests.conftest import _norm

    con, titles, _, _, _ = brute
    resolved = {}
    for u, sel, _, _ in con.sql(sessions_sql.SELECTIONS).fetchall():
        if sel is None:
            continue
        s = [plain_ratio(sel, t) for t in titles]
        top = max(s) if s else 0.0
        resolved[u] = titles[s.index(top)] if top >= 50 else sel
    cards = {r[0]: tuple(_norm(x) for x in r) for r in con.sql(enrichment_sql.DETAIL_CARD_ROWS).fetchall()}
    rows = sessions.selection_cards(spark, data_dir("sf0.01")).collect()
    assert {r.user_id: r.title for r in rows} == resolved
    for r in rows:
        if r.title in cards:
            assert tuple(_norm(x) for x in r[1:]) == cards[r.title]


def test_combined_scores_take_the_best_way_to_match(spark, brute):
    from likeness.functions import fuzzy

    def lowered(q, t):
        """The score of a part of the title, or of the words that both have."""
        part = 0
        if q and len(t) > len(q):
            starts = [i for i, c in enumerate(t) if not c.isspace() and (i == 0 or t[i - 1].isspace())]
            part = max((fuzzy.ratio(q, t[i:i + len(q)]) for i in starts), default=0)
        words = set(q.split())
        both = 100 * sum(map(len, words & set(t.split()))) / max(sum(map(len, words)), 1)
        return (0.5 if max(len(q), len(t)) > 8 * min(len(q), len(t)) else 0.9) * max(part, both)

    _, titles, _, scores, _ = brute
    want = {}
    for q in scores:
        for t in titles:
            w = max(fuzzy.ratio(q, t), 0.95 * fuzzy.ratio(" ".join(sorted(q.split())), " ".join(sorted(t.split()))), lowered(q, t))
            if w >= 50:
                want[(q, t)] = w
    got = {(r.query, r.title): r.score for r in search.fuzzy_weighted_scores(spark, data_dir("sf0.01")).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_letters_leave_few_titles_to_compare(brute):
    from likeness.functions import fuzzy

    _, titles, _, scores, _ = brute
    block = fuzzy.TextBlock(titles)
    possible = sum(int((fuzzy.ratio_bounds(q, block) >= 60).sum()) for q in scores)
    assert possible < 0.5 * len(scores) * len(titles)


def test_one_very_long_title_does_not_widen_the_others():
    from likeness.functions import fuzzy

    blocks = fuzzy.blocks_by_length(["short title", "another title", "x" * 1_000_000], fuzzy.TextBlock)
    assert sum(b.codes.size for b in blocks) < 1_000_100


def test_few_titles_can_have_the_best_combined_score(brute):
    from likeness.functions import fuzzy

    _, titles, _, scores, _ = brute
    block = fuzzy.TitleBlock(titles)
    possible = 0
    for q in filter(None, scores):
        best = block.best(q)
        possible += int((block.bounds([q])[0] >= -best[0]).sum())
    assert possible < 0.2 * len(scores) * len(titles)


def test_titles_are_held_in_four_bytes_a_letter():
    from likeness.functions import fuzzy

    block = fuzzy.TextBlock(["a title of twenty le", "Été"])
    assert block.codes.nbytes == 4 * 2 * 20
    assert fuzzy.ratios("Été 2", block).tolist() == pytest.approx([fuzzy.ratio("Été 2", t) for t in block.texts])


def test_best_titles_do_not_depend_on_the_blocks(spark):
    from likeness.functions import fuzzy
    from likeness.operators import fuzzy_join

    # Made-up titles and typed texts: misspelt, cut off, in other order, without any likeness, empty.
    titles = ["The Long Walk Home", "The Long Talk Home", "Walk", "Return of the Walker", "A Quiet Sea", "A Quiet Tea", ""]
    texts = ["The Long alk Home", "Quiet A Sea", "the wlk", "return of the walke", "???", "", "Walk"]
    asked = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "query_id long, query string")
    of = spark.createDataFrame([(t,) for t in titles], "title string")
    best = {q: min((-fuzzy.ratio(q, t), t) for t in titles) for q in texts}
    for size in (2, 100):
        got = fuzzy_join.best_titles(asked, of, query_block=3, title_block=size).collect()
        assert {r.query: (-r.score, r.title) for r in got} == best
        tied = {(r.query, r.title) for r in fuzzy_join.tied_titles(asked, of, 50.0, query_block=3, title_block=size).collect()}
        assert tied >= {(q, t) for q in texts for t in titles if fuzzy.ratio(q, t) == -best[q][0] >= 50}
