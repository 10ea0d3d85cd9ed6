"""Jobs that build on others, compared with plain Python over the results of those."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from likeness.functions import fuzzy
from likeness.operators import clicks, numbering, similarity, vectors
from likeness.operators.card_store import CardStore
from likeness.plans import enrichment, index, search, sessions
from likeness.sources.tables import read_table
from likeness.streaming import searches
from tests.conftest import data_dir, rows_of_spark

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def index_of(spark):
    """Per folder: title of each item, first item of each title, neighbours of each item."""
    made = {}

    def build(path):
        if path not in made:
            titles = {r.item_id: r.title for r in index._item_titles(spark, path).collect()}
            first = {}
            for i in sorted(titles, reverse=True):
                first[titles[i]] = i
            near = defaultdict(list)
            for r in index.neighbors_from_tags(spark, path).orderBy("item_id", "rank").collect():
                near[r.item_id].append((r.neighbor_id, r.score))
            made[path] = titles, first, near
        return made[path]

    return build


def events_of(spark, path):
    """Distinct events with plain actions, by user in order."""
    rows = {r.event_id: r for r in read_table(spark, path, "session_events").collect()}
    return sorted(((r.user_id, r.ts, r.event_id, (r.action or "").strip().lower(), r.title) for r in rows.values()), key=lambda x: x[:3])


def test_clicks_equal_a_loop_over_events(spark, folder, index_of):
    titles, first, near = index_of(folder)
    known = sorted(t for t in first if t is not None)
    best, want, state = {}, Counter(), {}
    for user, _, _, action, title in events_of(spark, folder):
        selected = state.get(user)
        if action == "view" and title:
            if selected:
                text, by = selected
                if text not in best:
                    best[text] = (100.0, text) if text in first else max(((fuzzy.ratio(text, t), t) for t in known), key=lambda x: x[0], default=(0, None))
                score, matched = best[text]
                if score >= (50 if by == "search" else 60):
                    shown = [titles[i] for i, _ in near[first[matched]][:5]]
                    want[matched, shown.index(title) + 1 if title in shown else 0] += 1
        if action in ("search", "view") and title:
            state[user] = title, action
        elif action == "back":
            state[user] = None
    assert {(r.matched_title, r["rank"]): r.clicks for r in sessions.recommendation_clicks(spark, folder).collect()} == want


def test_watchlists_propose_what_most_saved_titles_point_to(spark, folder, index_of):
    titles, first, near = index_of(folder)
    saved = defaultdict(set)
    for user, _, _, action, title in events_of(spark, folder):
        if action == "save" and title is not None:
            saved[user].add(title)
    want = set()
    for user, own in saved.items():
        votes = defaultdict(list)
        for t in own & first.keys():
            proposed = {}
            for i, score in near[first[t]]:
                if score > 0 and titles[i] not in own:
                    proposed[titles[i]] = max(score, proposed.get(titles[i], 0))
            for title, score in proposed.items():
                votes[title].append(score)
        order = sorted(votes, key=lambda t: (-len(votes[t]), -max(votes[t]), t))
        want |= {(user, rank, t, len(votes[t]), max(votes[t])) for rank, t in enumerate(order[:5], 1)}
    assert {tuple(r) for r in sessions.watchlist_recommendations(spark, folder).collect()} == want


def test_previous_rows_of_a_hot_group_equal_a_loop(spark):
    rows = [(i % 7 if i % 3 else 0, i // 2, i, f"v{i}" if i % 5 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, at long, id long, v string").repartition(4)
    got = {r.id: r.before and r.before.id for r in numbering.previous_row(df, ["at", "id"], ["g"], ["id", "v"], name="before").collect()}
    last, want = {}, {}
    for g, _, i, _ in sorted(rows):
        want[i] = last.get(g)
        last[g] = i
    assert got == want


def test_one_account_is_spread_over_tasks(spark):
    events = spark.range(20_000).selectExpr(
        "id AS event_id", "timestamp_seconds(1767225600 + id) AS ts", "1L AS user_id", "'view' AS action", "concat('t', id % 9) AS title")
    assert clicks.clicks_by_selection(events).agg(F.sum("clicks")).first()[0] == 19_999
    assert len(numbering.bucket_bounds(events, "ts")) > 50


def test_refetch_plan_lists_each_stale_key_once_in_order(spark, folder):
    got = enrichment.refetch_plan(spark, folder).orderBy("position").collect()
    tables = [read_table(spark, folder, n) for n in ("search_payloads", "detail_payloads")]
    as_of = max(t.agg(F.max("fetched_at")).first()[0] for t in tables)
    views = Counter(title for _, _, _, action, title in events_of(spark, folder) if action == "view")
    by_id, fetched = Counter(), [{}, {}]
    hits = {r.title: r.hit_id for r in enrichment.first_search_hit(spark, folder).collect()}
    for title, hit in hits.items():
        by_id[hit] += views[title]
    for times, table in zip(fetched, tables):
        for r in table.collect():
            times[r[0]] = max(r.fetched_at, times.get(r[0], r.fetched_at))
    old = [lambda k, t=t: k not in t or t[k] <= as_of - dt.timedelta(hours=1) for t in fetched]
    titles = {r.title for r in index.titles(spark, folder).collect()} - {None}
    want = [(-views[t], 0, t, 0, "search", fetched[0].get(t)) for t in titles if old[0](t)]
    want += [(-by_id[i], 1, "", i, "detail", fetched[1].get(i)) for i in set(hits.values()) - {None} if old[1](i)]
    assert [(-r.views, r.kind == "detail", r.title or "", r.id or 0, r.kind, r.last_fetched_at) for r in got] == sorted(want, key=lambda x: x[:4])
    assert [r.position for r in got] == list(range(1, len(got) + 1))


def test_card_updates_equal_two_full_builds(spark, folder, tmp_path):
    tables = [read_table(spark, folder, n) for n in ("search_payloads", "detail_payloads")]
    since = max(t.agg(F.max("fetched_at")).first()[0] for t in tables) - dt.timedelta(days=30)
    for t, name in zip(tables, ("search_payloads", "detail_payloads")):
        t.where(F.col("fetched_at") <= F.lit(since)).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in ("movies", "credits"):
        read_table(spark, folder, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    before, after = ({r.title: r for r in enrichment.detail_cards(spark, d).collect()} for d in (str(tmp_path), folder))
    columns = next(iter(after.values())).__fields__
    want = {t: ("changed", [c for c in columns if before[t][c] != r[c]]) if t in before else ("new", []) for t, r in after.items()}
    want = {t: w for t, w in want.items() if w != ("changed", [])}
    got = {r.title: (r.change, r.changed_columns) for r in enrichment.card_updates(spark, folder).collect()}
    assert got == want and got


def test_cards_without_new_responses_stay_as_they_are(spark, tmp_path):
    folder = data_dir("odd")
    tables = [read_table(spark, folder, n) for n in ("search_payloads", "detail_payloads")]
    store = CardStore(spark, str(tmp_path / "cards"), index.catalog(spark, folder))
    assert store.update(*tables).where("change <> 'new'").count() == 0
    versions = store.versions()
    assert store.update(*tables).count() == 0 and store.versions() == versions
    assert rows_of_spark(store.cards().select(*enrichment.detail_cards(spark, folder).columns)) == rows_of_spark(enrichment.detail_cards(spark, folder))


def test_answered_searches_continue_and_never_double(spark, tmp_path):
    folder = data_dir("sf0.01")
    queries = read_table(spark, folder, "title_queries")
    index_dir, landing, sink = (str(tmp_path / n) for n in ("index", "landing", "answers"))
    index.write_index(spark, folder, index_dir, stemmed=False)

    def run():
        searches.run_searches(spark, f"{landing}/*", lambda asked: search.recommend_from_index(asked, index_dir, "ratio"), sink, str(tmp_path / "checkpoint"), 1)

    for part in range(2):
        queries.where(F.col("query_id") % 2 == part).coalesce(1).write.parquet(f"{landing}/part={part}")
        run()
    run()
    answers = searches.BatchTable(spark, sink, searches.ANSWERS)
    answers.add(search.recommend_from_index(queries, index_dir, "ratio"), min(answers.finished()))  # a batch that is replayed
    (tmp_path / "answers" / "batch-0000000099-broken").mkdir()  # one that broke off
    assert rows_of_spark(searches.read_answers(spark, sink)) == rows_of_spark(search.recommend_by_ratio(spark, folder))


def test_overlap_counts_neighbours_in_both_indexes(spark, folder, index_of):
    _, first, near = index_of(folder)
    stemmed = defaultdict(list)
    for r in index.build_index(spark, folder).orderBy("item_id", "rank").collect():
        stemmed[r.item_id].append(r.neighbor_id)
    asked = {r.query_id: min(max(5 if r.n is None else r.n, 1), 15) for r in read_table(spark, folder, "title_queries").collect()}
    matched = {r.query_id: r.title for r in search.fuzzy_best_match(spark, folder).collect()}
    want = {(q, t, asked[q], len({i for i, _ in near[first[t]][:asked[q]]} & set(stemmed[first[t]][:asked[q]]))) for q, t in matched.items()}
    assert {tuple(r) for r in search.recommendation_overlap(spark, folder).collect()} == want


def test_later_names_of_the_cast_do_not_matter(spark, folder):
    """With tags cut by hand, the same neighbours come out."""
    tags = index.build_tags(spark, folder).select("item_id", F.col("tag_cast5").alias("tag"))
    want = similarity.top_k_neighbors(vectors.vectorize(tags)[1], 15)
    assert rows_of_spark(index.cast_limited_neighbors(spark, folder)) == rows_of_spark(want)
