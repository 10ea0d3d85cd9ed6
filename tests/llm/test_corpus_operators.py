"""The corpus operators against plain Python on small, odd tables."""

from __future__ import annotations

import base64
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from likeness.llm import (decontaminate, jobs, mixing, ngram_join, quality, repeated_text, secrets, sharding, token_counts,
                          url_lists, warc_audit)
from likeness.llm.frames import on_documents

DOCS = "doc_id long, text string, source string, n_words long, matches string"


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, nulls, blanks, ties and one long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 150))) for _ in range(60)]
    for _ in range(50):
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = "Changed"
        texts.append(" ".join(words))
    texts += texts[:15] + [None, None, "", " \n\t", "one", "ONE", "x" * 300, " ".join(vocabulary * 60)]
    rng.shuffle(texts)
    return [(i, t, rng.choice(["b", "a", None, "é"]), 1, "given") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def linked_groups(rows, n, percent):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    return sets, group


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(docs, rows, n, percent):
    sets, group = linked_groups(rows, n, percent)
    got = ngram_join.with_smallest_id(ngram_join.group_similar(docs, n, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_of_each_group_stays_even_of_repeated_rows(docs, rows):
    _, group = linked_groups(rows, 5, 80)
    kept = on_documents(docs.unionByName(docs.where("text = 'one'")), ngram_join.keep_one_of_each)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_long_lists_are_compared_in_blocks(docs, rows, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 2)
    _, group = linked_groups(rows, 3, 90)
    got = ngram_join.with_smallest_id(ngram_join.group_similar(docs, 3, 90)).collect()
    assert {r.doc_id: r.component_id for r in got} == group


def test_bitmaps_of_different_widths_never_overstate_the_difference():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**54, 4000)
    sets = [np.unique(x) for x in (base, base[:3600], base[:20], rng.integers(0, 2**54, 3700), base[:0])]
    sizes = np.array([len(x) for x in sets])
    widths = ngram_join.bitmap_widths(sizes, 90)
    assert len(set(widths)) > 1
    column = ngram_join.parity_bitmaps(np.repeat(np.arange(5), sizes), np.concatenate(sets), widths)
    i, j = np.triu_indices(5, 1)
    got = ngram_join.Bitmaps(pa.chunked_array([column])).distance(i, j)
    true = [len(np.setxor1d(sets[a], sets[b])) for a, b in zip(i, j)]
    assert (got <= true).all() and got[0] > 50


def test_spanning_forest_joins_what_all_pairs_join():
    rng = np.random.default_rng(1)
    for _ in range(50):
        pairs = np.unique(rng.integers(0, 12, (14, 3)), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        forest = ngram_join.spanning_forest(12, pairs)

        def parts(edges):
            label = list(range(12))
            for a, b, _ in edges.tolist():
                label = [label[a] if x == label[b] else x for x in label]
            return len(set(label))

        assert parts(forest) == parts(pairs) == 12 - len(forest)


@pytest.mark.parametrize("block_bytes", [1 << 25, 60])
def test_benchmark_words_are_found(spark, docs, rows, block_bytes):
    rng = random.Random(6)
    long = [t.split() for _, t, *_ in rows if t and len(t.split()) > 60]
    items = [(i, " ".join(rng.choice(long)[5:5 + rng.randint(3, 30)])) for i in range(8)] + [(8, None), (9, ""), (10, "one")]
    found = decontaminate.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for i, text in items:
        words = re.findall(pattern, fold(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(str(i))
    for r in found.collect():
        words, hit, ids = re.findall(pattern, fold(r.text)), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= owners
        assert (r.n_words, r.n_hit, {m.item_id for m in r.matches}) == (len(words), len(hit), ids)


def test_benchmark_items_without_an_id_are_found(spark, tmp_path):
    spark.createDataFrame([(1, "so one two three"), (2, "four five"), (3, "six")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    items = [(None, "one two"), (7, "two three"), (None, "five"), (None, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = jobs.benchmark_overlap(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.n_hit, r.n_items, r.contaminated) for r in found} == {(1, 3, 1, True), (2, 1, 0, True), (3, 0, 0, False)}
    docs, benchmark = (jobs.read(spark, str(tmp_path), name) for name in ("documents", "benchmark"))
    assert [r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()] == [3]


def test_repeats_are_removed_byte_by_byte(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        want[i] = (len(data), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(b for b, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in repeated_text.remove_repeats(docs).collect()}
    assert got == want


def test_token_counts_equal_the_library(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = spark.createDataFrame([(900, "a<|endoftext|> b   c\r\n　 it's"), (901, "\x1c \x85x ")], "doc_id long, text string")
    library = tokenizers.Tokenizer.from_file(file)
    for r in token_counts.count_tokens(docs.select("doc_id", "text").unionByName(odd), file).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False))
        assert r.n_bytes == len((r.text or "").encode())
    with pytest.raises(ValueError):
        token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_text_statistics_and_rules():
    texts = [None, "", "a\na\n \n \nb #", "w x y z " * 5, "p q r s t u v w " * 2]
    counts = quality.count_features(quality.pa.array(texts))
    assert counts["n_dup_lines"].tolist() == [0, 0, 1, 0, 0]
    assert counts["n_repeat_words"].tolist() == [0, 0, 0, 20, 16]
    assert counts["n_symbols"].tolist() == [0, 0, 1, 0, 0]
    rng = np.random.default_rng(2)
    x = {"a": rng.random(3000), "b": rng.random(3000)}
    bad = ((x["a"] > 0.8) & (x["b"] < 0.5)) | (x["b"] > 0.95)
    train = np.arange(3000) < 2000
    rules = quality.learn_rules({k: v[train] for k, v in x.items()}, bad[train])
    rejected = np.any([quality._holds(rule, x) for rule in rules], axis=0)
    assert (rejected == bad)[~train].mean() > 0.97  # on rows that it never saw
    assert quality.learn_rules(x, np.zeros(3000, bool)) == []


def test_rules_are_found_beside_a_common_kind_with_noisy_labels():
    rng = np.random.default_rng(3)
    x = {"a": rng.random(9000), "b": rng.random(9000)}
    rare = x["b"] > 0.95
    noisy = (x["a"] > 0.8) & (rng.random(9000) < 0.8)
    rules = quality.learn_rules(x, rare | noisy)
    rejected = np.any([quality._holds(rule, x) for rule in rules], axis=0)
    assert rejected[rare].mean() > 0.95 and (rare | noisy)[rejected].mean() > 0.9
    assert quality.learn_rules(x, rng.random(9000) < 0.5) == []  # labels without any rule


def test_mix_comes_near_its_targets_and_reruns_agree(docs, rows):
    mixed = mixing.mix(docs, [3, 1, 2])
    got = mixed.collect()
    assert Counter(got) == Counter(mixing.mix(docs.repartition(2), [3, 1, 2]).collect())
    by_source = defaultdict(list)
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size)
        by_source[r.source].append(r)
    assert sum(v[0].target for v in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    for members in by_source.values():
        assert members[0].target <= 2 * members[0].source_size
        assert abs(sum(r.taken for r in members) - members[0].target) <= max(r.size for r in members)
    assert mixing.mixed_documents(docs, [3, 1, 2]).count() >= sum(r.taken > 0 for r in got)


def test_targets_stop_at_their_limits(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, [3, 1, 2], 1.5, 2).collect()}
    # 2265 words: a stops at 20, null's two thirds of the rest at 1000, and b takes what is left.
    assert got == {"a": 20.0, None: 1000.0, "b": 1245.0}


def test_shards_are_even_and_slots_move_only_when_needed(spark, docs):
    got = sharding.shard_documents(docs, 4).collect()
    places = defaultdict(list)
    for r in got:
        places[r.shard].append(r.slot)
    assert len(got) == docs.count() and all(sorted(p) == list(range(len(p))) for p in places.values())
    sizes = spark.range(400).selectExpr("cast(id AS int) AS virtual_slot", "100 + id % 7 AS size")
    first = sharding.edit_map(sizes, 8)
    second = sharding.edit_map(sizes, 9, first)
    old, new = ({r.virtual_slot: r.shard for r in m.collect()} for m in (first, second))
    loads = Counter()
    for r in sizes.collect():
        loads[new[r.virtual_slot]] += r.size
    assert len(new) == 400 and max(loads.values()) - min(loads.values()) < 300
    assert sum(old[s] != new[s] for s in old) < 70


def test_a_stored_map_keeps_slots_in_their_shards(spark, tmp_path):
    docs = spark.range(900).selectExpr("id AS doc_id", "repeat('x', int(50 + id % 7)) AS text").coalesce(2)
    folder = str(tmp_path / "map")
    first, grown, part = (
        {r.doc_id: r.shard for r in made.select("doc_id", "shard").collect()} for made in (
            sharding.shard_documents(docs.where("doc_id < 800"), 4, 200, folder), sharding.assign_shards(docs, 4, 200, folder),
            sharding.assign_shards(docs.where("doc_id < 9"), 1, 200, folder)))
    assert len(grown) == 900 and sum(grown[i] != first[i] for i in first) < 80
    assert set(part.values()) == {0}
    versions = [{r.virtual_slot: r.shard for r in sharding.load_map(spark, folder, v).collect()} for v in (1, 2, 3)]
    assert versions[0].keys() <= versions[1].keys()
    assert {s for s, shard in versions[1].items() if shard == 0} <= versions[2].keys()


def test_secrets_are_confirmed_by_structure():
    # All keys and tokens here are made up for the test.
    key = bytes([0x30, 0x3C, 2, 1, 0, 0x30, 5, 6, 3, 1, 2, 3, 4, 0x30]) + b"k" * 0x30
    text = "key " + base64.b64encode(key).decode() + " end " + base64.b64encode(key[:-1] + b"kk").decode()
    assert [s[0] for s in secrets.find_spans(text)] == ["private_key"]
    signed = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg":"HS256"}', b'{"sub":"x"}', b"signature"))
    plain = signed.replace("eyJhbGci", "eyJhbGcj")
    assert [s[0] for s in secrets.find_spans(f"{signed} {plain}")] == ["signed_token"]
    assert secrets.find_spans("é Api-Key token: passwd = abcdefgh, AKIA" + "A" * 11) == []
    assert secrets.find_spans("\U0001f600API_KEY='abcd.efgh' " + "0f" * 16) == [("assign", 1, 19), ("hex", 21, 53)]


def test_private_keys_are_found_in_lines_of_any_form():
    # All keys here are made up for the test.
    def lines(data):
        encoded = base64.b64encode(data).decode()
        return [encoded[k:k + 64] for k in range(0, len(encoded), 64)]

    def field(data):
        return len(data).to_bytes(4, "big") + data

    inner = bytes([2, 1, 0, 0x30, 5, 6, 3, 1, 2, 3, 4, 0x81, 0x86]) + b"k" * 0x86
    der = bytes([0x30, 0x81, len(inner)]) + inner
    openssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4, "big") + field(b"p" * 51) + field(b"s" * 121)
    assert len(der) % 3 == len(openssh) % 3 == 0  # no padding marks the end
    forms = [
        ("-----BEGIN PRIVATE KEY-----\n", "\n", "\n-----END PRIVATE KEY-----"),
        (r'{"key": "-----BEGIN PRIVATE KEY-----\n', r"\n", r'\n-----END PRIVATE KEY-----\n"}'),
        (r'"{\"key\": \"\\r\\n', r"\\r\\n", r'\\n\"}"'),
        ("key: |\n    ", "\n    ", "\nnext: value"),
        ("-----BEGIN PRIVATE KEY-----", "", "-----END PRIVATE KEY-----"),
        ("-----BEGIN PRIVATE KEY-----", "\n", "-----END PRIVATE KEY-----"),
        ("", "\r\n\t", "\nprose goes on here"),
        ("0123456789" * 6 + "\n", "\n", "\n" + "0123456789" * 6),
    ]
    for key, (before, line_break, after) in itertools.product((der, openssh), forms):
        body = line_break.join(lines(key))
        found = [s for s in secrets.find_spans(before + body + after) if s[0] == "private_key"]
        assert found == [("private_key", len(before), len(before + body))]
    both = "\n".join(lines(der) + lines(openssh) + lines(der))
    assert [s[0] for s in secrets.find_spans(both)].count("private_key") == 3
    assert secrets.find_spans("\n".join(lines(der)[:-1])) == []


def test_replicas_differ_where_records_do(spark):
    left = [(f"s{k % 3}", 1000 * k, f"record {k}") for k in range(500)] + [("s0", 1, None), (None, 5, "x")]
    right = [r for r in left if r[1] != 3000] + [("s1", 7, "new")]
    right = [(s, o, "damaged" if o == 42000 else t) for s, o, t in right]
    frames = [spark.createDataFrame(x, "segment string, offset long, record string") for x in (left, right)]
    found = warc_audit.locate_differences(*frames, range_bytes=4096, fanout=4)
    assert {(r.segment, r.offset, r.status) for r in found.collect()} == {("s0", 3000, "missing"), ("s0", 42000, "changed"), ("s1", 7, "added")}
    assert warc_audit.locate_differences(frames[0], frames[0]).count() == 0
    assert warc_audit.locate_differences(frames[0].limit(0), frames[0].limit(0)).count() == 0


def test_captures_meet_the_entry_of_their_day(spark):
    entries = spark.createDataFrame([("b.org", "block", "2026-01-10"), ("b.org", "lift", "2026-02-01"), ("a.b.org", "allow", "2026-01-20"),
                                     ("b.org", "allow", "2026-01-10"), (None, "block", "2026-01-01")], "domain string, action string, dated string")
    captures = [("http://u@A.B.org:80/x", "2026-01-09", True), ("http://A.B.org./x", "2026-01-10", False), ("https://a.b.org", "2026-01-20", True),
                ("https://c.b.org?q", "2026-01-31", False), ("https://c.b.org", "2026-02-01", True), (None, "2026-01-15", True), ("no url", None, True)]
    frame = spark.createDataFrame(captures, "url string, fetched string, expected boolean").withColumn("fetched", F.col("fetched").cast("timestamp"))
    judged = url_lists.judge_captures(frame, entries).collect()
    assert len(judged) == len(captures) and all(r.allowed == r.expected for r in judged)


def test_captures_meet_the_entry_of_their_time(spark):
    entries = spark.createDataFrame([("b.org", "block", "2026-01-10 12:00:00"), ("b.org", "allow", "2026-01-10 18:00:00")],
                                    "domain string, action string, dated string")
    captures = spark.createDataFrame([("http://b.org", f"2026-01-10 {time}") for time in ("09:00:00", "12:00:00", "17:59:59", "18:00:00")],
                                     "url string, fetched string")
    judged = url_lists.judge_captures(captures, entries).collect()
    assert {r.fetched[11:13]: r.action for r in judged} == {"09": None, "12": "block", "17": "block", "18": "allow"}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for made in (ngram_join.group_similar(none), repeated_text.remove_repeats(none), secrets.scan(none), mixing.mix(none, [1]),
                 sharding.shard_documents(none, 3), decontaminate.find_benchmark_text(none, benchmark),
                 quality.judge(none, spark.createDataFrame([], "doc_id long, quality int"))):
        assert made.count() == 0
    assert decontaminate.find_benchmark_text(docs, benchmark).where("n_hit > 0").count() == 0
