"""Whole corpus jobs, digests and columns included, against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from likeness.llm import jobs, ngram_join, repeated_text, url_lists
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def corpus(spark, request):
    folder = data_dir(request.param)
    rows = jobs.read(spark, folder, "documents").select("doc_id", "text", "source").collect()
    return folder, {r.doc_id: (r.text or "", r.source) for r in rows}


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def statistics(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_statistics_of_whole_texts(spark, corpus):
    folder, docs = corpus
    got = by_id(jobs.quality_verdicts(spark, folder))
    assert got.keys() == docs.keys()
    for i, (text, _) in docs.items():
        n_words, *others, n_repeat = want = statistics(text)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (n_words < 20 or 100 * n_repeat > 30 * n_words)
        assert not (r.base_failed and r.kept)


def test_secret_counts_and_digest(spark, corpus):
    folder, docs = corpus
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    got = by_id(jobs.secret_spans(spark, folder))
    assert got.keys() == docs.keys()
    for i, (text, _) in docs.items():
        spans = {"assign": [m.span() for m in assign.finditer(text) if len(m[2]) >= 8],
                 "access": [m.span() for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
                 "hex": [m.span() for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]}
        listed = sorted((a, list(spans).index(kind), f"{kind}:{a}:{b}") for kind, found in spans.items() for a, b in found)
        digest = hashlib.sha256(",".join(s for _, _, s in listed).encode()).hexdigest()
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex, got[i].base_sha256) == (*map(len, spans.values()), digest)
        assert {s for _, _, s in listed} <= set(got[i].spans.split(","))


def test_shards_are_even_and_without_gaps(spark, corpus):
    folder, docs = corpus
    got = by_id(jobs.shard_plan(spark, folder))
    assert got.keys() == docs.keys()
    places, held = defaultdict(list), Counter()
    for i, (text, _) in docs.items():
        assert (got[i].size, got[i].text_crc32) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
        assert (got[i].law, got[i].grown_shard) == ("bytes", None)
        places[got[i].shard].append(got[i].slot)
        held[got[i].shard] += got[i].size
    assert set(places) <= set(range(jobs.SHARDS))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    largest = max(r.size for r in got.values())
    assert max(held.values()) <= sum(held.values()) / jobs.SHARDS + largest


def filled_targets(sizes):
    """Targets by the weights 3, 1, 2 in turn, none above twice its source's size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {name: jobs.SOURCE_WEIGHTS[k % 3] for k, name in enumerate(names)}
    full: set = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        each = {s: left * weights[s] / sum(weights[t] for t in names if t not in full) for s in names if s not in full}
        above = {s for s, target in each.items() if target > 2 * sizes[s]}
        if not above:
            return each | {s: 2 * sizes[s] for s in full}
        full |= above


def test_sources_come_near_their_targets(spark, corpus):
    folder, docs = corpus
    got = by_id(jobs.source_mixture(spark, folder))
    assert got.keys() == docs.keys()
    sizes, taken, largest = Counter(), Counter(), Counter()
    for i, (text, source) in docs.items():
        size = len(WORD.findall(text))
        assert got[i].size == size and got[i].taken in (0, size, 2 * size)
        sizes[source] += size
        taken[source] += got[i].taken
        largest[source] = max(largest[source], size)
    targets = filled_targets(sizes)
    for i, (_, source) in docs.items():
        assert got[i].source_size == sizes[source] and got[i].target == pytest.approx(targets[source])
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)


def test_captures_are_judged_as_by_reading_the_list_at_their_time(spark):
    """Domains, entries and captures are invented."""
    pick = random.Random(3)
    names = ["org", "b.org", "a.b.org", "c.b.org", "net", "x.net"]
    day = dt.datetime(2024, 1, 1)
    entries = [(pick.choice(names), pick.choice(url_lists.ACTIONS), day + dt.timedelta(days=pick.randrange(30))) for _ in range(60)]
    captures = [(i, f"https://{pick.choice(names)}/p", day + dt.timedelta(hours=pick.randrange(-24, 800))) for i in range(300)]

    def verdict(url, fetched):
        labels = url.split("/")[2].split(".")
        for k in range(len(labels)):
            domain = ".".join(labels[k:])
            past = [(dated, -url_lists.ACTIONS.index(action)) for d, action, dated in entries if d == domain and dated <= fetched]
            if past and url_lists.ACTIONS[-max(past)[1]] != "lift":
                return domain, url_lists.ACTIONS[-max(past)[1]]
        return None, None

    judged = url_lists.judge_captures(spark.createDataFrame(captures, "id long, url string, fetched timestamp"),
                                      spark.createDataFrame(entries, "domain string, action string, dated timestamp")).collect()
    assert len(judged) == len(captures)
    for r in judged:
        want = verdict(r.url, r.fetched)
        assert (r.listed_domain, r.action) == want and r.allowed == (want[1] != "block")


def test_large_corpora_give_the_same_groups_and_repeats(spark, monkeypatch):
    """Beyond a size, rows are shuffled where they were broadcast before."""
    folder = data_dir("sf0.001")

    def results():
        return [sorted(tuple(r) for r in job(spark, folder).collect()) for job in (jobs.similar_groups, jobs.repeated_passages)]

    broadcast = results()
    monkeypatch.setattr(ngram_join, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(repeated_text, "BROADCAST_RANGES", -1)
    assert results() == broadcast
