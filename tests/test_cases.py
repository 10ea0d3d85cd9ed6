"""Hand-computed cases on small frames built here (all values are made up
for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from likeness.functions import fuzzy, json_lists, labels, media, stemming, text
from likeness.operators import catalog as cat
from likeness.operators import enrich, numbering, profile, sessions, similarity, threshold_join, vectors
from likeness.sources import payloads
from likeness.sources.tables import MOVIES, SEARCH_PAYLOADS

# ------------------------------------------------------------- similarity

TAGS = [(0, "robot robot war moon"), (1, "robot robot war moon"), (2, "robot chef soup"),
        (3, "chef soup soup"), (4, "the of a")]


@pytest.fixture(scope="module")
def tag_vectors(spark):
    items = spark.createDataFrame(TAGS, "item_id long, tag string")
    vocab, vecs = vectors.vectorize(items, max_terms=5000)
    return items, vocab, vecs


def _lists(df, key="item_id", value="neighbor_id"):
    out = {}
    for r in df.orderBy(key, "rank").collect():
        out.setdefault(r[key], []).append(r[value])
    return out


def test_top_k_breaks_ties_by_id_and_fills_with_zero_scores(spark, tag_vectors):
    _, _, vecs = tag_vectors
    top = similarity.top_k_neighbors(vecs, k=3)
    got = {k: v[:2] for k, v in _lists(top).items()}
    assert got == {0: [1, 2], 1: [0, 2], 2: [3, 0], 3: [2, 0], 4: [0, 1]}
    scores = {(r.item_id, r.neighbor_id): r.score for r in top.collect()}
    assert scores[(0, 1)] == 1.0
    assert scores[(0, 2)] == pytest.approx(0.471405, abs=1e-6)
    assert scores[(2, 3)] == pytest.approx(0.774597, abs=1e-6)
    assert scores[(3, 0)] == 0.0


def test_exclude_first_reproduces_the_twin_and_empty_vector_quirks(spark, tag_vectors):
    _, _, vecs = tag_vectors
    top = similarity.top_k_neighbors(vecs, k=3)
    got = _lists(similarity.exclude_first(top, vecs, k=2))
    assert got == {0: [1, 2], 1: [1, 2], 2: [3, 0], 3: [2, 0], 4: [1, 2]}


def test_vocabulary_cut_counts_occurrences_and_breaks_ties_by_term(spark, tag_vectors):
    items, _, _ = tag_vectors
    vocab, _ = vectors.vectorize(items, max_terms=3)
    assert sorted((r.term, r.term_id, r.total) for r in vocab.collect()) == [
        ("chef", 0, 2), ("robot", 1, 5), ("soup", 2, 3)]


def test_cosine_pairs_and_symmetry(spark, tag_vectors):
    _, _, vecs = tag_vectors
    pairs = {(r.item_id, r.other_id): r.score for r in threshold_join.cosine_pairs(vecs, 0.5).collect()}
    assert set(pairs) == {(0, 1), (2, 3)}
    top = similarity.top_k_neighbors(vecs, k=4).collect()
    s = {(r.item_id, r.neighbor_id): r.score for r in top}
    for (a, b), v in s.items():
        assert 0.0 <= v <= 1.0
        if (b, a) in s:
            assert s[(b, a)] == v


def test_blocks_do_not_change_the_answer(spark, tag_vectors):
    _, _, vecs = tag_vectors
    one = similarity.top_k_neighbors(vecs, k=4, block_size=4096).collect()
    many = similarity.top_k_neighbors(vecs, k=4, block_size=1).collect()
    assert sorted(one) == sorted(many)


# ------------------------------------------------------------- preparation


def test_join_keeps_fan_out_and_never_matches_null_titles(spark):
    movies = spark.createDataFrame(
        [(1, "Twin"), (2, "Twin"), (3, "Alone"), (4, None)], "id long, title string")
    credits = spark.createDataFrame(
        [(10, "Twin", "[]", "[]"), (11, "Twin", "[]", "[]"), (12, None, "[]", "[]")],
        "movie_id long, title string, cast string, crew string")
    rows = cat.join_on_title(movies, credits).collect()
    assert sorted((r.id, r.movie_id) for r in rows) == [(1, 10), (1, 11), (2, 10), (2, 11)]


def test_numbering_is_dense_and_independent_of_layout(spark):
    # One hot key with many copies, a few other keys; made up for the test.
    rows = [(7, 1)] * 50 + [(1, 2), (3, 1), (3, 2), (9, 9)]
    df = spark.createDataFrame(rows, "id long, movie_id long")
    a = numbering.number_rows(df, ["id", "movie_id"], name="item_id", start=0)
    b = numbering.number_rows(df.repartition(7), ["id", "movie_id"], name="item_id", start=0, bounds=[3, 8])
    for out in (a, b):
        got = sorted((r.item_id, r.id, r.movie_id) for r in out.collect())
        assert [g[0] for g in got] == list(range(len(rows)))
        assert [(g[1], g[2]) for g in got] == sorted(rows)


def test_grouped_numbering_splits_a_hot_group(spark):
    rows = [(1, t) for t in range(40)] + [(2, 5), (2, 1)]
    df = spark.createDataFrame(rows, "user long, t long")
    out = numbering.number_rows(df, ["t"], ["user"], name="pos", bounds=[10, 20, 30])
    got = {(r.user, r.t): r.pos for r in out.collect()}
    assert all(got[(1, t)] == t + 1 for t in range(40))
    assert got[(2, 1)] == 1 and got[(2, 5)] == 2


def test_normalize_columns_names_the_title_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, "x")], "` Movie ID` long, `Film Name` string")
    assert cat.normalize_columns(df).columns == ["movie_id", "title"]
    clash = spark.createDataFrame([(1, 2)], "`A b` long, `a_B` long")
    with pytest.raises(ValueError):
        cat.normalize_columns(clash)


def test_duplicate_rows_counts_repeats_only(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "v string")
    assert profile.duplicate_rows(df).collect()[0].asDict() == {"rows": 4, "duplicate_rows": 2}


def test_name_lists_tolerate_bad_cells(spark):
    cells = ["[]", None, "oops", "[{'name': None}]", '[{"name": "A"}, {"id": 2}, "x", {"name": 5}, {"name": "B "}]',
             '{"name": "solo"}', "[{'name': 'Q'}]"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.n for r in df.select(json_lists.names(F.col("c")).alias("n")).collect()]
    assert got == [[], [], [], [], ["A", "B "], [], ["Q"]]


def test_director_is_the_first_exact_match(spark):
    crew = ('[{"job": "Producer", "name": "A"}, {"job": "director", "name": "X"}, '
            '{"job": "Director", "name": "B"}, {"job": "Director", "name": "C"}]')
    df = spark.createDataFrame([(crew,), ("[]",), (None,)], "c string")
    assert [r.d for r in df.select(json_lists.director(F.col("c")).alias("d")).collect()] == [["B"], [], []]


def test_build_tag_example(spark):
    df = spark.createDataFrame(
        [("Two  robots, lost", ["Science Fiction"], [], ["Ann Lee"], ["Bo Ray"])],
        "o string, g array<string>, k array<string>, c array<string>, d array<string>")
    tag = df.select(text.build_tag(*[F.col(c) for c in "ogkcd"]).alias("t")).first().t
    assert tag == "two robots, lost sciencefiction annlee boray"


def test_split_words_uses_unicode_white_space(spark):
    df = spark.createDataFrame([("a b\tc d  e\x1ff",), ("",), ("   ",), (None,)], "s string")
    got = [r.w for r in df.select(text.split_words(F.col("s")).alias("w")).collect()]
    assert got == [["a", "b", "c", "d", "e", "f"], [], [], []]


def test_terms_drop_stop_words_and_split_on_apostrophes(spark):
    df = spark.createDataFrame([("an's robots, x the café_2 naïve",)], "s string")
    got = df.select(text.tokenize_terms(F.col("s")).alias("t")).first().t
    assert got == ["robots", "café_2", "naïve"]
    assert len(text.english_stop_words()) == 318


def test_parse_list_text_spellings(spark):
    df = spark.createDataFrame([("['Action', 'Drama']",), ("[Action,  Drama ]",), ("42",), ("[]",)], "v string")
    got = [r.g for r in df.select(json_lists.parse_list_text(F.col("v")).alias("g")).collect()]
    assert got == [["Action", "Drama"], ["Action", "Drama"], [], []]


# ------------------------------------------------------------- stemming


#: Worked by hand from the rules of the 1980 paper.
STEMS = {
    "caresses": "caress", "ponies": "poni", "cats": "cat", "motoring": "motor", "hopping": "hop", "ties": "ti",
    "agreed": "agre", "sized": "size", "relational": "relat", "hopeful": "hope", "goodness": "good", "falling": "fall",
    "adjustment": "adjust", "controll": "control", "happy": "happi", "sky": "sky", "by": "by", "bled": "bled", "sing": "sing",
    "filing": "file", "rational": "ration", "adoption": "adopt", "opinion": "opinion", "rate": "rate", "cease": "ceas",
}


def test_stems_worked_by_hand(spark):
    words = spark.createDataFrame([(w,) for w in STEMS], "word string")
    assert {r.word: r.stem for r in stemming.with_stems(words, "word").collect()} == STEMS


def test_stemming_comes_before_tokenising(spark):
    df = spark.createDataFrame([(1, "robots robots, x the"), (2, None)], "id int, s string")
    stemmed = stemming.stemmed_texts(df, "id", "s").orderBy("id")
    assert [r.s for r in stemmed.collect()] == ["robot robots, x the", ""]
    assert stemmed.select(text.tokenize_terms(F.col("s")).alias("t")).first().t == ["robot", "robots"]


def test_only_one_json_value_counts(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    cells = ['[{"name":"A"}]', '[{"name":"A"}] x', '[{"name":"A","name":"B"}]', '[{"name":NaN}]', "", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert [r.n for r in df.select(json_lists.names(F.col("c")).alias("n")).collect()] == [["A"], [], ["B"], [], [], []]
    lists = spark.createDataFrame([("['A'] tail",)], "v string")
    assert lists.select(json_lists.parse_list_text(F.col("v")).alias("g")).first().g == ["A tail"]


# ------------------------------------------------------------- fuzzy


def test_ratio_examples():
    assert fuzzy.ratio("smal ring", "small ring") == pytest.approx(94.7368, abs=1e-4)
    assert fuzzy.ratio("red widgte", "red widget") == 90.0
    assert fuzzy.ratio("ring small", "small ring") == 50.0
    assert fuzzy.ratio("avengers", "The Avengers") == 70.0
    assert fuzzy.ratio("", "x") == 0.0


@pytest.mark.parametrize("query,title", [
    ("ring small", "small ring"), ("matrix", "The Matrix Reloaded"), ("Reloaded Matrix", "The Matrix Reloaded"),
    ("The Matrix Reloaded 2003", "The Matrix Reloaded"), ("Matrx", "Matrix Code"), ("Beutiful", "A Beautiful Mind"),
])
def test_titles_are_found_by_some_of_their_words(query, title):
    titles = sorted({"small ring", "The Matrix Reloaded", "A Beautiful Mind", "The Ring", "Rings of the Small", title})
    scores = fuzzy.combined_scores(query, fuzzy.TitleBlock(titles))
    assert titles[int(scores.argmax())] == title and scores.max() >= 60


def test_vector_kernel_agrees_with_pairwise_ratio():
    titles = sorted(["small ring", "Ring Small", "ábc déf", "x" * 130, "a"])
    block = fuzzy.TextBlock(titles)
    for q in ["smal ring", "ab", "x" * 70 + "y", "déf ábc", ""]:
        assert fuzzy.ratios(q, block).tolist() == [fuzzy.ratio(q, t) for t in titles]


def test_best_match_ties_go_to_the_first_title(spark):
    from likeness.operators import fuzzy_join

    queries = spark.createDataFrame([(1, "ab", 5), (2, None, 5), (3, "zzzz", 5)], "query_id long, query string, n int")
    titles = spark.createDataFrame([("ba",), ("ab",), ("aB",)], "title string")
    got = {r.query_id: (r.title, r.score) for r in fuzzy_join.best_match(queries, titles, 60.0).collect()}
    assert got == {1: ("ab", 100.0)}
    titles2 = spark.createDataFrame([("ax",), ("xa",)], "title string")
    q2 = spark.createDataFrame([(1, "a", None)], "query_id long, query string, n int")
    assert fuzzy_join.best_match(q2, titles2, 60.0).first().title == "ax"


# ------------------------------------------------------------- labels and media


def test_money_labels(spark):
    values = [None, 0, 999999, 1150000, 1250000, 999999999, 2500000000, -5000000]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r.m for r in df.select(labels.money_label(F.col("v")).alias("m")).collect()]
    assert got == ["N/A", "N/A", "$999,999", "$1.1M", "$1.2M", "$1000.0M", "$2.5B", "$-5,000,000"]
    odd = spark.createDataFrame([("",), ("abc",), ("0.9",)], "v string")
    assert [r.m for r in odd.select(labels.money_label(F.col("v")).alias("m")).collect()] == ["N/A"] * 3


def test_year_and_metric_labels(spark):
    df = spark.createDataFrame([("2009-12-10", 7.25, 11800.9, 0.0), ("0", 0.0, 0.0, None), (None, None, None, 97.5)],
                               "d string, r double, v double, t double")
    got = df.select(labels.year_label(F.coalesce(F.col("d"), F.lit("0"))).alias("y"), labels.rating_label(F.col("r")).alias("r"),
                    labels.votes_label(F.col("v")).alias("v"), labels.runtime_label(F.col("t")).alias("t")).collect()
    assert [tuple(r) for r in got] == [("2009", "7.2", "11,800", "0 min"), ("N/A", "0.0", "0", "N/A"),
                                       ("N/A", "N/A", "N/A", "97 min")]


def test_trailer_cast_and_crew(spark):
    videos = [("Teaser", "YouTube", "a"), ("Trailer", "Vimeo", "b"), ("Trailer", "YouTube", "c"), ("Trailer", "YouTube", "d")]
    cast = [(f"N{i}", f"C{i}", None if i == 1 else f"/p{i}.jpg") for i in range(12)]
    crew = [("A", "Editor"), ("A", "Producer"), ("B", "Story"), ("A", "Director")]
    schema = ("v array<struct<type:string,site:string,key:string>>, "
              "c array<struct<name:string,character:string,profile_path:string>>, w array<struct<name:string,job:string>>")
    df = spark.createDataFrame([(videos, cast, crew)], schema)
    r = df.select(media.first_trailer(F.col("v")).alias("t"), media.top_cast(F.col("c"), "P").alias("c"),
                  media.key_crew(F.col("w")).alias("w")).first()
    assert r.t == "c"
    assert len(r.c) == 10 and r.c[1].photo is None and r.c[0].photo == "P/p0.jpg"
    assert [tuple(x) for x in r.w] == [("A", "Producer"), ("B", "Story")]


# ------------------------------------------------------------- enrichment


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_latest_payload_merge_is_order_free_and_idempotent(spark, tmp_path):
    rows = [("t", _ts("2026-01-01 00:00:00"), '{"results": []}'), ("t", _ts("2026-01-02 00:00:00"), None),
            ("t", _ts("2026-01-02 00:00:00"), '{"a": 1}'), ("u", _ts("2026-01-01 00:00:00"), "oops")]
    schema = SEARCH_PAYLOADS
    batch1 = spark.createDataFrame(rows[:2], schema)
    batch2 = spark.createDataFrame(rows[2:], schema)
    a = payloads.CurrentTable(spark, str(tmp_path / "a"), "title", schema)
    a.merge(batch1)
    a.merge(batch2)
    first = sorted(a.current().collect())
    a.merge(batch2)
    b = payloads.CurrentTable(spark, str(tmp_path / "b"), "title", schema)
    b.merge(batch2)
    b.merge(batch1)
    assert sorted(a.current().collect()) == first == sorted(b.current().collect())
    assert dict((r.title, r.body) for r in first) == {"t": '{"a": 1}', "u": "oops"}


def test_stale_keys_boundary(spark):
    fetches = spark.createDataFrame(
        [("fresh", _ts("2026-01-01 00:00:01")), ("old", _ts("2026-01-01 00:00:00"))],
        "title string, fetched_at timestamp")
    keys = spark.createDataFrame([("fresh",), ("old",), ("never",)], "title string")
    as_of = _ts("2026-01-01 01:00:00")
    got = {r.title for r in enrich.stale_keys(keys, "title", fetches, as_of).collect()}
    assert got == {"old", "never"}


def test_local_values_win_per_row(spark):
    catalog = spark.createDataFrame(
        [(0, "Local", 0, 0, "", "", 0.0, 0.0, 0, [], "2009-01-01")],
        "item_id long, title string, budget long, revenue long, tagline string, overview string, runtime double, "
        "vote_average double, vote_count long, genres array<string>, release_date string")
    body = '{"budget": 5000000, "genres": [{"name": "Drama"}], "vote_count": null}'
    enriched = spark.createDataFrame(
        [("Local", 1, None, None, None, None, body), ("Remote", 1, None, None, None, None, body),
         ("Nothing", None, None, None, None, None, None)],
        "title string, hit_id long, hit_poster_path string, hit_backdrop_path string, hit_release_date string, "
        "detail_fetched_at timestamp, detail_body string")
    got = {r.title: r for r in enrich.local_first_overlay(enriched, catalog).collect()}
    assert got["Local"].budget == 0 and got["Local"].genres == ["Drama"] and got["Local"].has_local
    assert got["Remote"].budget == 5000000 and got["Remote"].vote_count is None and got["Remote"].overview == ""
    assert got["Nothing"].budget == 0 and got["Nothing"].vote_count == 0 and got["Nothing"].runtime is None


# ------------------------------------------------------------- sessions


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_id long, ts timestamp, user_id long, action string, title string")


def test_watchlist_order_and_repeat_flags(spark):
    ev = _events(spark, [(1, _ts("2026-01-01 00:00:01"), 9, "save", "A"), (2, _ts("2026-01-01 00:00:02"), 9, " Save", "B"),
                         (3, _ts("2026-01-01 00:00:03"), 9, "save ", "A"), (3, _ts("2026-01-01 00:00:03"), 9, "save ", "A")])
    wl = [(r.title, r.position, r.saves) for r in sessions.watchlist(ev).orderBy("position").collect()]
    assert wl == [("A", 1, 2), ("B", 2, 1)]
    flags = [(r.event_id, r.already_saved, r.position) for r in sessions.flag_repeat_saves(ev).orderBy("event_id").collect()]
    assert flags == [(1, False, 1), (2, False, 2), (3, True, 1)]


def test_back_clears_the_selection_and_late_rows_take_their_place(spark):
    ev = _events(spark, [(1, _ts("2026-01-01 00:00:01"), 9, "search", "A"), (2, _ts("2026-01-01 00:00:02"), 9, "view", "B"),
                         (3, _ts("2026-01-01 00:00:03"), 9, "back", None), (4, _ts("2026-01-01 00:00:00"), 9, "view", "C"),
                         (5, _ts("2026-01-01 00:00:09"), 8, "save", "D")])
    got = {r.user_id: (r.selected, r.event_id) for r in sessions.current_selection(ev).collect()}
    assert got == {9: (None, 3)}


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    from likeness.sources import csv

    rows = [(1, "Q, \"quoted\"", '[{"name": "A, B"}]', "line\nbreak\tand tab", "", " lead", 1.5, None, 7.25, 3, None, 0),
            (1, "Q, \"quoted\"", '[{"name": "A, B"}]', "line\nbreak\tand tab", "", " lead", 1.5, None, 7.25, 3, None, 0),
            (2, None, None, None, None, "tail ", None, "", None, None, -5, 9),
            (3, "\x00", "\r", "a\rb", '"', "\t", 1e300, ",", -0.1, None, 1, 2)]
    df = spark.createDataFrame(rows, MOVIES)
    csv.write_csv(df, str(tmp_path / "m"))
    back = csv.read_csv(spark, str(tmp_path / "m"), MOVIES)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    assert '," lead",' in "".join(r.value for r in spark.read.text(str(tmp_path / "m"), wholetext=True).collect())


def test_neighbors_of_some_items_equal_their_rows_in_the_full_index(spark):
    rows = [(i, sorted({i % 7, 7 + i % 5}), [1 + i % 3, 2]) for i in range(60)] + [(60, [], [])]
    vecs = spark.createDataFrame(rows, "item_id long, term_ids array<int>, counts array<long>")
    seeds = spark.createDataFrame([(3,), (3,), (41,), (60,)], "item_id long")
    some = similarity.neighbors_of(vecs, seeds, k=4, block_size=2).collect()
    full = similarity.top_k_neighbors(vecs, k=4).where("item_id in (3, 41, 60)").collect()
    assert sorted(some) == sorted(full)


def test_neighbor_files_cover_disjoint_item_ranges(spark, tmp_path):
    from likeness.sources import storage

    # Made-up neighbour rows for 200 items.
    rows = [(i, (i + 1) % 200, r, 1.0 / r) for i in range(200) for r in (1, 2)]
    df = spark.createDataFrame(rows, "item_id long, neighbor_id long, rank int, score double")
    path = str(tmp_path / "nbrs")
    storage.write_neighbors(df, path, files=4)
    spans = (
        storage.read_neighbors(spark, path)
        .groupBy(F.input_file_name().alias("f"))
        .agg(F.min("item_id").alias("lo"), F.max("item_id").alias("hi"))
        .orderBy("lo")
        .collect()
    )
    assert len(spans) > 1
    assert all(a.hi < b.lo for a, b in zip(spans, spans[1:]))
    assert sorted(storage.lookup(spark, path, 7).collect()) == sorted(r for r in df.collect() if r.item_id == 7)


@pytest.mark.parametrize("text,names", [
    ('[{"name": "A"}]', ["A"]), (' [{"name": "A"}] ', ["A"]), ("[{'name': 'A'}]", ["A"]), ("[]", []),
    ('[{"name": "A"}]]', []), ('[{"name": "A"}]] x', []), ('[{"name": "A"}],', []), ('[{"name": "A"}], 1', []),
    ('[{"name": "A"}]}', []), ('[{"name": "A"}', []), ("", []), ("]", []),
])
def test_only_a_text_that_is_one_json_value_counts(spark, text, names):
    got = spark.createDataFrame([(text,)], "cell string").select(json_lists.names(F.col("cell"))).first()[0]
    assert got == names


@pytest.mark.parametrize("body,status", [
    ('{"results": []}', "ok"), ('{"results": []}]', "malformed"), ('{"results": []}] junk', "malformed"), ('{"results": []} {}', "malformed"),
])
def test_a_response_followed_by_anything_is_malformed(spark, body, status):
    rows = spark.createDataFrame([("t", body)], "title string, body string").withColumn("fetched_at", F.current_timestamp())
    assert payloads.decode_search(rows).first().status == status
