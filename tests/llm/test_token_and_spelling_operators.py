"""Token alignment, spelling variants and text scores against plain Python."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from likeness.llm import secrets, sharding, spelling, text_scores, token_alignment, token_counts

#: Invented texts: blanks of all kinds, accents, special strings, a long run, repeats.
TEXTS = [None, "", " ", "  a  b ", "a\n \nb", "x▁y", " a b   c", "\x00a", "é É ß <|endoftext|> <s>", "漢字 かな", " " * 40 + "x",
         "the spelling of speling and spellings, the spelling", "don't \t\n  it's 12345 ...", "a" * 300 + " b", "the speling spelling " * 30,
         "the spelling of speling and spellings, the spelling"]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, block int").repartition(3)


def tokenizer_files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(text, encoders):
    """Walk both token lists of a whole text, cutting where they meet."""
    sides = []
    for encode, token_bytes in encoders:
        ids = encode([" " + text])[0] if text else []
        spelt = [token_bytes[i].as_py() for i in ids]
        if b"".join(spelt) != (" " + text if text else "").encode():
            return []
        ends, at = {}, 0
        for i, b in zip(ids, spelt):
            at += len(b)
            ends[at] = i
        sides.append(ends)
    groups, cut = [], 0
    for end in sorted(sides[0].keys() & sides[1].keys()):
        groups.append(tuple([i for e, i in side.items() if cut < e <= end] for side in sides))
        cut = end
    return groups


@pytest.mark.parametrize("range_bytes", [16, 1 << 16])
def test_alignment_equals_a_walk_over_both_token_lists(texts, range_bytes):
    files = tokenizer_files()
    encoders = token_alignment._encoders(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    groups = {i: plain_groups(t, encoders) for i, t in enumerate(TEXTS)}
    links = {i: Counter((a, b) for x, y in g for a in x for b in y) for i, g in groups.items()}
    documents = Counter(pair for found in links.values() for pair in found)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    got = {r.doc_id: r for r in token_alignment.align(texts, *files, range_bytes=range_bytes).collect()}
    assert got.keys() == groups.keys()
    for i, found in groups.items():
        assert got[i].groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in found)
        assert (got[i].n_a, got[i].n_b, got[i].n_groups) == (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found))
        assert (got[i].n_links, got[i].count_sum) == (links[i].total(), sum(n * documents[p] for p, n in links[i].items()))
        assert got[i].n_best == sum(n for (a, b), n in links[i].items() if documents[a, b] == highest[a])


def test_fragments_compose_in_any_bracketing():
    files = tokenizer_files()
    encoders = token_alignment._encoders(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    text = " unbelievable misspellings, reinterpretation"
    bounds = [0, 3, 9, 20, 21, 33, len(text)]
    a, b, *rest = (token_alignment.fragment(text, x, y, x == 0, encoders) for x, y in zip(bounds, bounds[1:]))
    left = a + b
    right = rest[-1]
    for f in rest[:-1]:
        left = left + f
    for f in reversed(rest[:-1]):
        right = f + right
    whole = token_alignment.fragment(text, 0, len(text), True, encoders)
    for made in (left + rest[-1], a + (b + right)):
        assert (";".join(made.groups), made.counts, made.links, made.last) == (";".join(whole.groups), whole.counts, whole.links, whole.last)


def test_variants_equal_all_pairs(spark):
    words = ["spelling"] * 60 + ["speling"] * 10 + ["spelings"] * 2 + ["spellings"] * 12 + ["abcdéf"] * 5 + ["abcdef"] * 5 + ["abcde"] * 90 + [None, ""]
    rows = spark.createDataFrame([(w, 1, i) for i, w in enumerate(words)], "word string, times long, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(rows, min_count=2).collect()}
    assert got == {
        "spelling": (None, "spelling", 60, 2, None), "speling": ("spelling", "spelling", 10, 2, 60),
        "spelings": ("spellings", "spelling", 2, 2, 12), "spellings": ("spelling", "spelling", 12, 2, 60),
        "abcdéf": (None, "abcdéf", 5, 1, None), "abcdef": (None, "abcdef", 5, 1, None)}
    assert spelling.group_variants(rows.limit(0)).count() == 0


def test_letter_runs_equal_the_pattern(texts):
    got = {(r.doc_id, r.word): r.times for r in spelling.letter_runs(texts).collect()}
    lower = {i: i + 32 for i in range(65, 91)}
    assert got == Counter((i, w.translate(lower)) for i, t in enumerate(TEXTS) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))


def plain_probability(contexts, context, byte):
    excluded, p = set(), 1.0
    for k in range(len(context) + 1):
        live = {b: n for b, n in contexts[context[k:]].items() if b not in excluded}
        if byte in live:
            return p * (live[byte] - 0.5) / sum(live.values())
        if live:
            p *= len(live) / 2 / sum(live.values())
            excluded |= set(live)
    return p / (256 - len(excluded))


def test_scores_equal_a_plain_model(texts):
    got = {r.doc_id: r for r in text_scores.score_texts(texts, F.col("doc_id") % 3 != 0).collect()}
    contexts, words = defaultdict(Counter), Counter()
    padded = {i: b"\xff" * 4 + (t or "").encode() + b"\xff" for i, t in enumerate(TEXTS)}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in t or "")), None] for i, t in enumerate(TEXTS)}
    for i in (i for i in padded if i % 3):
        words.update(tokens[i])
        for at in range(4, len(padded[i])):
            for k in range(5):
                contexts[padded[i][at - k:at]][padded[i][at]] += 1
    assert sum(plain_probability(contexts, b"the ", b) for b in range(256)) == pytest.approx(1)
    for i, text in padded.items():
        r = got[i]
        assert r.score == pytest.approx(sum(math.log10(plain_probability(contexts, text[at - 4:at], text[at])) for at in range(4, len(text))))
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 0.1) / (words.total() + 0.1 * (len(words) + 1))) for w in tokens[i]))
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 3 == 0, len(tokens[i]), sum(words[w] > 0 for w in tokens[i]), words.total())


def test_scores_without_training_texts_are_even(texts):
    for r in text_scores.score_texts(texts, F.lit(False)).collect():
        assert r.score == pytest.approx(-math.log10(256) * (len((TEXTS[r.doc_id] or "").encode()) + 1))
    assert text_scores.score_texts(texts.limit(0), F.lit(True)).count() == 0


def test_sharding_keeps_all_columns_and_fills_many_shards(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "'text' AS text", "'kept' AS virtual_slot", "1 AS size")
    placed = sharding.assign_shards(docs, 3)
    assert placed.columns == [*docs.columns, "shard"] and placed.where("virtual_slot = 'kept' AND size = 1").count() == 300
    sizes = spark.range(100_000).selectExpr("cast(id AS int) AS virtual_slot", "id % 5 + 1 AS size")
    assert sharding.edit_map(sizes, 5000).select("shard").distinct().count() == 5000
    assert sharding.slot_count(5000, None, None) >= 100 * 5000


def test_padding_of_the_tokenizer_file_is_ignored(spark, texts, tmp_path):
    made = json.loads(open(tokenizer_files()[0], encoding="utf-8").read())
    made["padding"] = {"strategy": {"Fixed": 64}, "direction": "Right", "pad_to_multiple_of": None, "pad_id": 0, "pad_type_id": 0, "pad_token": "!"}
    made["truncation"] = {"direction": "Right", "max_length": 2, "strategy": "LongestFirst", "stride": 0}
    (tmp_path / "padded.json").write_text(json.dumps(made), encoding="utf-8")
    plain, padded = ({r.doc_id: r.n_tokens for r in token_counts.count_tokens(texts.select("doc_id", "text"), str(f)).collect()}
                     for f in (tokenizer_files()[0], tmp_path / "padded.json"))
    assert plain == padded


def test_long_runs_of_token_starts_are_read_once():
    assert secrets.find_spans("eyJ" * 300_000) == []  # made up for the test; takes minutes if each start is tried
