"""Quality rules for documents, learned from labelled ones.

``text_statistics`` measures whole texts.  ``learn_rules`` turns labelled
statistics into an ordered list of rules, each a few thresholds that must all
hold, by sequential covering: grow a rule on one part of the sample, prune it on
the other, set aside the rows that it covers, and go on, also after a rule that
fails.  ``verdict`` writes the list as a conditional expression that Spark
evaluates for every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likeness.llm.frames import append_columns, with_arrays
from likeness.llm.words import WHITE_SPACE, byte_codes, ngram_hashes, slices, split_words, text_bytes

#: Labelled documents to learn from; more add little to rules of a few thresholds.
LABELLED_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks", "n_lines", "n_echoes")

#: What rules test: counts in relation to a text's length.
FEATURES = {
    "n_words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "echo_share": "n_echoes / greatest(n_words, 1)",
    "line_length": "n_words / greatest(n_lines, 1)",
}


class Test(NamedTuple):
    """A threshold: ``feature <= value`` if ``below``, else ``feature > value``."""

    feature: str
    below: bool
    value: float


def _flags(pattern: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(pattern, np.uint8)).astype(np.uint8)


_SYMBOLS = _flags(b"#*$%&|<>")
_UPPER = _flags(bytes(range(65, 91)))
_DIGITS = _flags(b"0123456789")
_MARKS = _flags(b"!?.,;:'\"()[]{}-_=+/\\@^~`")
#: Bytes that begin a character outside white space; UTF-8's later bytes don't.
_CHARS = np.array([b not in WHITE_SPACE and not 0x80 <= b < 0xC0 for b in range(256)], np.uint8)
_WORD_CODES, _LINE_CODES = byte_codes(WHITE_SPACE, fold_case=False), byte_codes(b"\n", fold_case=False)


def count_features(column: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text; null and empty texts have zeros."""
    data, offsets = text_bytes(column)
    n = len(column)
    filled = np.flatnonzero(np.diff(offsets))

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.zeros(n, np.int64)
        if len(filled):
            total[filled] = np.add.reduceat(flags[data], offsets[filled], dtype=np.int64)
        return total

    words = split_words(data, offsets, _WORD_CODES)
    lines = split_words(data, offsets, _LINE_CODES)
    real = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)  # those with a word
    line_text, line_hash = lines.text[real], lines.hash[real]
    n_lines = np.bincount(line_text, minlength=n)
    order = np.lexsort((line_hash, line_text))
    line_text, line_hash = line_text[order], line_hash[order]
    copies = line_text[1:][(line_text[1:] == line_text[:-1]) & (line_hash[1:] == line_hash[:-1])]

    at, hashes = ngram_hashes(words, window)
    order = np.lexsort((hashes, words.text[at]))
    hashes, owner = hashes[order], words.text[at[order]]
    same = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    repeated = at[order[np.append(same, False) | np.append(False, same)]] if len(order) else at
    edges = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + window, -1)
    return {
        "n_words": np.bincount(words.text, minlength=n),
        "word_chars": per_text(_CHARS),
        "n_symbols": per_text(_SYMBOLS),
        "n_dup_lines": np.bincount(copies, minlength=n),
        "n_repeat_words": np.bincount(words.text[np.cumsum(edges[:-1]) > 0], minlength=n),
        "n_upper": per_text(_UPPER),
        "n_digits": per_text(_DIGITS),
        "n_marks": per_text(_MARKS),
        "n_lines": n_lines,
        "n_echoes": np.bincount(words.text[1:][(words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])],
                                minlength=n),
    }


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append the counts named in ``COUNTS``, over whole texts.

    Words are runs without white space; ``n_echoes`` counts those equal to the word
    before.  ``n_dup_lines`` counts lines with a word
    that equal an earlier line; ``n_repeat_words`` the words inside 8-word windows
    found at least twice in the text.  Null and empty texts have zeros.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield with_arrays(batch, **{k: v.astype(np.int64) for k, v in count_features(batch.column(text)).items()})

    return append_columns(docs, ", ".join(f"{name} long" for name in COUNTS), compute)


def base_failed() -> Column:
    """Too short to judge, or mostly repetition, whatever the rules say."""
    return F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")


def _holds(rule: list[Test], x: dict[str, np.ndarray]) -> np.ndarray:
    held = np.ones(len(next(iter(x.values()))), bool)
    for test in rule:
        held &= (x[test.feature] <= test.value) == test.below
    return held


def _best_test(x: dict[str, np.ndarray], bad: np.ndarray, covered: np.ndarray) -> Test | None:
    """The threshold that best raises the share of bad rows among those covered."""
    is_bad = bad[covered]
    p0, n0 = is_bad.sum(), (~is_bad).sum()
    best, gain = None, 1e-9
    for feature, values in x.items():
        order = np.argsort(values[covered])
        values = values[covered][order]
        steps = np.unique(np.quantile(values, np.linspace(0, 1, 65)))
        cuts = (steps[1:] + steps[:-1]) / 2  # midway, to leave room for both sides
        low = np.searchsorted(values, cuts, "right")
        low_bad = np.append(0, np.cumsum(is_bad[order]))[low]
        for value, rows, p_low in zip(cuts.tolist(), low.tolist(), low_bad.tolist()):
            for below, p, n in ((True, p_low, rows - p_low), (False, p0 - p_low, n0 - (rows - p_low))):
                if p:
                    now = p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0)))
                    if now > gain:
                        best, gain = Test(feature, below, value), now
    return best


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.9,
                most_tests: int = 4, seed: int = 0) -> list[list[Test]]:
    """Rules that reject bad rows, in the order in which they were found.

    A rule stays only if at least ``least_precision`` of the rows that it rejects
    in the pruning part are bad, so good documents are rarely lost.  The bad rows
    of a rule that fails are set aside, and the search goes on among the others
    until none are left or no test separates them.  Without bad rows there are no
    rules.
    """
    part = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), bool), []
    growing = part.copy()
    while (bad & left & growing).any():
        rule: list[Test] = []
        covered = left & growing
        while len(rule) < most_tests and not bad[covered].all():
            test = _best_test(x, bad, covered)
            if test is None:
                break
            rule.append(test)
            covered &= _holds([test], x)
        held_out = left & ~part

        def precision(tests: list[Test]) -> tuple[float, int]:
            rows = _holds(tests, x) & held_out
            return ((bad[rows].sum() + 1) / (rows.sum() + 2) if tests else 0.0), int(bad[rows].sum())

        if not rule:
            break
        while len(rule) > 1 and precision(rule[:-1]) >= precision(rule):
            rule.pop()
        share, found = precision(rule)
        if found and share >= least_precision:
            rules.append(rule)
            left &= ~_holds(rule, x)
        else:
            growing &= ~(covered & bad)  # the good ones stay, so later rules keep clear of them
    return rules


def verdict(rules: list[list[Test]]) -> Column:
    """True for documents to keep: the first rule that holds rejects, else they stay."""
    keep = F.lit(True)
    for rule in reversed(rules):
        condition = F.lit(True)
        for test in rule:
            feature = F.expr(FEATURES[test.feature])
            condition &= (feature <= test.value) if test.below else (feature > test.value)
        keep = F.when(condition, F.lit(False)).otherwise(keep)
    return keep


def rules_from_labels(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> list[list[Test]]:
    """Learn rules from ``labels`` (doc_id, quality: 0 is bad) and the texts they name.

    At most about ``most_rows`` labelled documents are used, chosen by a hash of
    their id.  Rows with a null id or label are left out; a document with several
    labels counts once for each.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    share = min(1.0, most_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample has a fixed size, so sending it to every task is safe at any scale.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = (text_statistics(texts).select("doc_id", "quality", *[F.expr(e).alias(f) for f, e in FEATURES.items()])
            .toArrow().to_pandas().sort_values(["doc_id", "quality", *FEATURES]))
    x = {f: rows[f].to_numpy(float) for f in FEATURES}
    return learn_rules(x, rows["quality"].to_numpy() == 0)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Append statistics, ``base_failed`` and ``kept`` to each document."""
    rules = rules_from_labels(docs, labels)
    return (text_statistics(docs).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))
