"""String similarity scores used to resolve typed titles.

``ratio(a, b) = 200 * L / (len(a) + len(b))`` where L is the length of a
longest common subsequence of code points (0 when either string is empty).

The combined score also compares the texts with their words sorted, so that
swapped words cost little, the query with the parts of longer titles, and the
words that both have, so that a title is found by some of its words.

Two implementations of L are provided: a NumPy kernel that scores one
query against a whole block of titles at once (bit-parallel LCS, one
machine word per 64 query characters), and a plain-Python bit-parallel
version for single pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

from likeness.functions.cosine_kernel import TermLists, dot_products

_ONE = np.uint64(1)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Stands behind the end of a text: one above the last code point.
_PAD = 0x110000

#: Texts compared before the rest is judged by its letters.
FIRST_COMPARED = 8
#: Up to this many texts are compared one by one.
FEW = 100

#: What a match of sorted words counts against one in the texts' own order.
SORTED_WORDS_SHARE = 0.95
#: What a match with a part of a title counts, and with one of a title over eight times as long.
PART_SHARE, SMALL_PART_SHARE = 0.9, 0.5


def codepoints(s: str) -> np.ndarray:
    return np.frombuffer(s.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)


class TextBlock:
    """A block of strings as a matrix of letters, one column for each string.

    ``codes`` holds places in ``alphabet``, the sorted code points of the block and the pad.
    """

    def __init__(self, texts: list[str]):
        self.texts = texts
        self._lists: dict[int, tuple[TermLists, np.ndarray]] = {}
        self.lengths = np.array([len(t) for t in texts], dtype=np.int64)
        codes = np.full((len(texts), max(self.lengths.max(initial=0), 1)), _PAD, dtype=np.int32)
        for i, t in enumerate(texts):
            codes[i, : len(t)] = codepoints(t)
        place = np.zeros(_PAD + 1, np.int32)
        place[codes] = place[_PAD] = 1
        self.alphabet = np.flatnonzero(place)
        place[self.alphabet] = np.arange(len(self.alphabet))
        self.codes = np.ascontiguousarray(place[codes].T)

    def bounds(self, queries: list[str]) -> np.ndarray:
        """(queries x texts) what the scores can be at most."""
        return upper_bounds(queries, self)

    def share_piece(self, queries: list[str], size: int) -> np.ndarray:
        """(queries x texts) whether both have some ``size`` letters in a row in common."""
        return self.shared_pieces(queries, size) > 0

    def shared_pieces(self, queries: list[str], size: int) -> np.ndarray:
        """(queries x texts) how many pieces of ``size`` letters both have in common."""
        if size not in self._lists:
            lists = TermLists(*numbered_pieces(self.texts, size), len(self.texts))
            self._lists[size] = lists, lists.dense()
        shared = np.empty((len(queries), len(self.texts)), np.float32)
        dot_products(*numbered_pieces(queries, size), *self._lists[size], shared)
        return shared

    def take(self, rows: np.ndarray) -> TextBlock:
        """The texts of ``rows`` alone, for ``ratios``."""
        lengths = self.lengths[rows]
        return self.part(self.codes[: max(lengths.max(initial=0), 1), rows], lengths)

    def part(self, codes: np.ndarray, lengths: np.ndarray) -> TextBlock:
        """Other strings of the same alphabet, for ``ratios``."""
        part = TextBlock.__new__(TextBlock)
        part.alphabet, part.codes, part.lengths = self.alphabet, codes, lengths
        return part

    def reaching(self, query: str, cutoff: float, bounds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose score with ``query`` is at least ``cutoff``, and their scores.

        Only rows whose ``bounds`` allow it are compared.
        """
        bounds = self.bounds([query])[0] if bounds is None else bounds
        rows = np.flatnonzero(bounds >= cutoff)
        scores = self.scores(query, rows)
        return rows[scores >= cutoff], scores[scores >= cutoff]

    def scores(self, query: str, rows: np.ndarray) -> np.ndarray:
        """The ratios of ``query`` with the texts of ``rows``."""
        if len(rows) > FEW:
            return ratios(query, self.take(rows))
        masks, size = _masks(query), len(query)
        texts = [self.texts[r] for r in rows.tolist()]
        return np.array([200.0 * _lcs_with(masks, size, t) / (size + len(t)) if size and t else 0.0 for t in texts], np.float64)

    def best(self, query: str, least: float = 0.0, bounds: np.ndarray | None = None) -> tuple[float, str] | None:
        """(negated score, text) of the first text with the highest score; None if all stay below ``least``.

        If many can reach it, those with the highest ``bounds`` are compared
        first; what they reach rules out most of the others.
        """
        bounds = self.bounds([query])[0] if bounds is None else bounds
        promising = np.flatnonzero(bounds >= least)
        if len(promising) > FEW or least <= 0:
            if len(promising) > FIRST_COMPARED:
                promising = promising[np.argpartition(-bounds[promising], FIRST_COMPARED)[:FIRST_COMPARED]]
            least = max(least, self.scores(query, promising).max(initial=0.0))
        rows, scores = self.reaching(query, least, bounds) if least > 0 else (np.arange(len(self.texts)), np.zeros(len(self.texts)))
        return _first_best(self.texts, rows, scores)


def _first_best(texts: list[str], rows: np.ndarray, scores: np.ndarray) -> tuple[float, str] | None:
    return (-float(scores.max()), texts[rows[np.argmax(scores)]]) if len(rows) else None


def numbered_pieces(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, piece, 1) for every piece of ``size`` letters in a row of every text.

    A piece that a text repeats counts as another piece each time, so two texts have
    as many pieces in common as can be matched one to one.  Pieces of three and more
    letters are hashed: a few that differ may count as equal.
    """
    codes = codepoints("".join(texts))
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    if size > 1:
        starts = np.arange(max(len(codes) - size + 1, 0))
        starts = starts[rows[starts] == rows[starts + size - 1]]
        letters, codes = codes, codes[starts]
        for at in range(1, size):
            codes = (codes << 21 | letters[starts + at]) if size == 2 else (codes * 1_000_003 + letters[starts + at]) & (2**42 - 1)
        rows = rows[starts]
    order = np.lexsort((codes, rows))
    codes, rows, place = codes[order], rows[order], np.arange(len(order))
    new = np.ones(len(order), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])
    earlier = place - np.maximum.accumulate(np.where(new, place, 0))
    return rows, codes << 21 | earlier, np.ones(len(order), np.int64)


def upper_bounds(queries: list[str], block: TextBlock) -> np.ndarray:
    """(queries x texts) what each ratio can be at most: as if all letters they share were in order."""
    bounds = block.shared_pieces(queries, 1)
    # Rounded: leave the highest ratios room.
    bounds *= 200 * (1 + 1e-5)
    sizes = np.array([len(q) for q in queries], np.float32)
    bounds /= np.maximum(np.add.outer(sizes, block.lengths.astype(np.float32)), np.float32(1))
    return bounds


def ratio_bounds(query: str, block: TextBlock) -> np.ndarray:
    """``upper_bounds`` of one query."""
    return upper_bounds([query], block)[0]


def blocks_by_length(texts: list[str], kind: type[TextBlock]) -> list[TextBlock]:
    """Sorted blocks of texts of similar length, so that one long text doesn't widen the rows of all."""
    sizes: dict[int, list[str]] = {}
    for text in sorted(texts):
        sizes.setdefault(len(text).bit_length(), []).append(text)
    return [kind(of_size) for of_size in sizes.values()]


class LetterTriples:
    """For each three letters in a row the list of the texts that have them, to find the texts nearest to a query.

    L letters in common make L - 2 triples, and each letter that only one of two texts has
    breaks at most two of them.  So with n letters in all, two texts share at least
    5 * L - 2 * n - 2 triples, and a high ratio leaves few texts to compare.
    """

    def __init__(self, texts: list[str]):
        self.texts = sorted(texts)
        self.lengths = np.array([len(t) for t in self.texts], np.int64)
        self.lists = TermLists(*numbered_pieces(self.texts, 3), len(self.texts))

    def shared(self, queries: list[str]) -> Iterator[np.ndarray]:
        """For each query how many triples each text shares with it."""
        rows, triples, _ = numbered_pieces(queries, 3)
        lists = self.lists
        place = np.minimum(np.searchsorted(lists.terms, triples), max(len(lists.terms) - 1, 0))
        known = lists.terms[place] == triples if len(lists.terms) else np.zeros(len(triples), bool)
        rows, place = rows[known], place[known]
        starts, ends = lists.starts[place].tolist(), (lists.starts + lists.sizes)[place].tolist()
        first = np.searchsorted(rows, np.arange(len(queries) + 1)).tolist()
        for begin, end in zip(first, first[1:]):
            shared = np.zeros(len(self.texts), np.int32)
            for start, stop in zip(starts[begin:end], ends[begin:end]):
                shared[lists.rows[start:stop]] += 1  # no list has a text twice
            yield shared

    def promising(self, query: str, shared: np.ndarray) -> tuple[float, str] | None:
        """(negated ratio, text) of the best of a few texts that share many triples; None if none shares any."""
        most = int(shared.max(initial=0))
        if not most:
            return None
        rows = np.flatnonzero(shared > most // 2)
        if len(rows) > FIRST_COMPARED:
            share = shared[rows] / (len(query) + self.lengths[rows])
            rows = rows[np.argpartition(-share, FIRST_COMPARED)[:FIRST_COMPARED]]
        return min(self._compared(query, rows))

    def reaching(self, query: str, least: float, shared: np.ndarray) -> list[tuple[float, str]] | None:
        """(negated ratio, text) of all texts with a ratio of at least ``least``; None if too many share enough triples."""
        # A text of the ratio r has at least r / (200 - r) times the letters of the query.
        for_each_letter, shortest = 5 * least / 200 - 2, len(query) * least / (200 - least)
        fewest = (len(query) + shortest) * for_each_letter - 2
        if for_each_letter <= 0 or fewest <= 1e-6:
            return None
        rows = np.flatnonzero(shared >= fewest - 1e-6)
        rows = rows[shared[rows] >= (len(query) + self.lengths[rows]) * for_each_letter - 2 - 1e-6]
        return [near for near in self._compared(query, rows) if -near[0] >= least] if len(rows) <= FEW else None

    def _compared(self, query: str, rows: np.ndarray) -> list[tuple[float, str]]:
        masks, size = _masks(query), len(query)
        texts = [self.texts[r] for r in rows.tolist()]
        return [(-200.0 * _lcs_with(masks, size, t) / (size + len(t)), t) for t in texts]


def lcs_lengths(query: str, block: TextBlock) -> np.ndarray:
    """LCS length of ``query`` with every string of ``block``."""
    n = len(block.lengths)
    m = len(query)
    if m == 0 or n == 0:
        return np.zeros(n, dtype=np.int64)
    if m <= 64:
        return _short_lcs_lengths(query, block)
    words = (m + 63) // 64
    masks = np.zeros((words, len(block.alphabet)), dtype=np.uint64)
    codes = codepoints(query)
    places = np.searchsorted(block.alphabet, codes)  # the pad comes after all letters
    for pos in np.flatnonzero(block.alphabet[places] == codes).tolist():
        masks[pos // 64, places[pos]] |= _ONE << np.uint64(pos % 64)
    v = np.full((words, n), _ALL, dtype=np.uint64)
    for letters in block.codes:
        carry = np.zeros(n, dtype=np.uint64)
        for w in range(words):
            u = v[w] & masks[w][letters]
            s = v[w] + u
            c1 = s < v[w]
            s2 = s + carry
            c2 = s2 < s
            v[w] = s2 | (v[w] - u)
            carry = (c1 | c2).astype(np.uint64)
    low = np.full(words, _ALL, dtype=np.uint64)
    if m % 64:
        low[-1] = (_ONE << np.uint64(m % 64)) - _ONE
    ones = np.bitwise_count(v & low[:, None]).sum(axis=0).astype(np.int64)
    return m - ones


def _short_lcs_lengths(query: str, block: TextBlock) -> np.ndarray:
    """``lcs_lengths`` of a query that fits one machine word."""
    word = np.uint32 if len(query) <= 32 else np.uint64
    masks, codes = np.zeros(len(block.alphabet), word), codepoints(query)
    places = np.searchsorted(block.alphabet, codes)  # the pad comes after all letters
    for pos in np.flatnonzero(block.alphabet[places] == codes).tolist():
        masks[places[pos]] |= word(1 << pos)
    v = np.full(len(block.lengths), np.iinfo(word).max, word)
    u, total = np.empty_like(v), np.empty_like(v)
    for letters in block.codes:
        masks.take(letters, out=u, mode="clip")
        np.bitwise_and(u, v, out=u)
        np.add(v, u, out=total)
        np.subtract(v, u, out=v)
        np.bitwise_or(v, total, out=v)
    # Places behind the query stay set, so the unset ones are the letters in common.
    return np.bitwise_count(~v).astype(np.int64)


def ratios(query: str, block: TextBlock) -> np.ndarray:
    """Plain ratio of ``query`` with every string of ``block``."""
    lcs = lcs_lengths(query, block)
    total = len(query) + block.lengths
    ok = (len(query) > 0) & (block.lengths > 0)
    return np.where(ok, 200.0 * lcs / np.where(total > 0, total, 1), 0.0)


def sorted_words(s: str) -> str:
    return " ".join(sorted(s.split()))


def _only_reordered(s: str) -> bool:
    """Whether sorting the words of ``s`` keeps all its letters, white space included."""
    return len(sorted_words(s)) == len(s) and s.count(" ") == max(len(s.split()) - 1, 0)


class TitleBlock(TextBlock):
    """A block of titles with what the combined score needs of their words."""

    def __init__(self, texts: list[str]):
        super().__init__(texts)
        self.sorted = TextBlock([sorted_words(t) for t in texts])
        self.respaced = np.array([row for row, t in enumerate(texts) if not _only_reordered(t)], np.int64)
        rows_of: dict[str, list[int]] = {}
        starts = []
        for row, text in enumerate(texts):
            for word in set(text.split()):
                rows_of.setdefault(word, []).append(row)
            starts.append([m.start() for m in re.finditer(r"\S+", text)])
        self.rows_of = {word: np.array(rows) for word, rows in rows_of.items()}
        self.words = np.array([len(s) for s in starts], np.int64)
        self.starts = np.array([at for s in starts for at in s], np.int64)
        self.first_word = np.cumsum(self.words) - self.words

    def bounds(self, queries: list[str]) -> np.ndarray:
        """(queries x texts) what the combined scores can be at most, by the letters and words they share."""
        shared = self.shared_pieces(queries, 1)
        sizes = np.array([len(q) for q in queries], np.float32)[:, None]
        # No part has more of the query's letters than the whole title, nor fewer letters than it shares.
        bounds = shared / np.maximum(sizes + shared, 1)
        bounds *= PART_SHARE * (self.lengths > sizes)
        shared /= np.maximum(sizes + self.lengths.astype(np.float32), 1)
        np.maximum(bounds, shared, out=bounds)
        bounds *= 200 * (1 + 1e-5)
        # Sorted words have the letters of the text, unless its white space changes.
        in_order = [sorted_words(q) for q in queries]
        if len(self.respaced):
            respaced = TextBlock([self.sorted.texts[r] for r in self.respaced])
            bounds[:, self.respaced] = np.maximum(bounds[:, self.respaced], SORTED_WORDS_SHARE * upper_bounds(in_order, respaced))
        for row, query in enumerate(queries):
            if not _only_reordered(query):
                np.maximum(bounds[row], SORTED_WORDS_SHARE * upper_bounds([in_order[row]], self.sorted)[0], out=bounds[row])
            np.maximum(bounds[row], PART_SHARE * (1 + 1e-5) * shared_words(query, self), out=bounds[row], casting="same_kind")
        return bounds

    def scores(self, query: str, rows: np.ndarray) -> np.ndarray:
        """The combined scores of ``query`` with the titles of ``rows``."""
        return combined_scores(query, self, rows)


def part_ratios(query: str, block: TitleBlock, rows: np.ndarray) -> np.ndarray:
    """The best ratio of ``query`` with a part of each longer title of ``rows`` that begins with
    a word and is as long as the query; 0 for other titles."""
    best, size = np.zeros(len(rows)), len(query)
    longer = np.flatnonzero((block.lengths[rows] > size) & (block.words[rows] > 0))
    if not size or not len(longer):
        return best
    words = block.words[rows[longer]]
    place, first = np.repeat(longer, words), np.cumsum(words) - words
    start = block.starts[np.repeat(block.first_word[rows[longer]] - first, words) + np.arange(len(place))]
    at = start + np.arange(size)[:, None]
    letters = block.codes[np.minimum(at, len(block.codes) - 1), rows[place]]
    lengths = np.minimum(block.lengths[rows[place]] - start, size)
    letters[at >= len(block.codes)] = len(block.alphabet) - 1
    np.maximum.at(best, place, ratios(query, block.part(letters, lengths)))
    return best


def shared_words(query: str, block: TitleBlock) -> np.ndarray:
    """How much of the distinct words of ``query`` each title has, by their letters, in percent."""
    words, shared = set(query.split()), np.zeros(len(block.texts))
    for word in words & block.rows_of.keys():
        shared[block.rows_of[word]] += len(word)
    return 100 * shared / max(sum(map(len, words)), 1)


def combined_scores(query: str, block: TitleBlock, rows: np.ndarray | None = None) -> np.ndarray:
    """The best of the plain ratio and the lowered scores of sorted words, parts and shared words.

    ``rows`` limits the titles that are scored.
    """
    rows = np.arange(len(block.texts)) if rows is None else rows
    lengths = block.lengths[rows]
    longest, shortest = np.maximum(lengths, len(query)), np.minimum(lengths, len(query))
    share = np.where(longest > 8 * shortest, SMALL_PART_SHARE, PART_SHARE)
    whole = np.maximum(ratios(query, block.take(rows)), SORTED_WORDS_SHARE * ratios(sorted_words(query), block.sorted.take(rows)))
    return np.maximum(whole, share * np.maximum(part_ratios(query, block, rows), shared_words(query, block)[rows]))


# ---------------------------------------------------------------- pairs


def _masks(a: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    return masks


def _lcs_with(masks: dict[str, int], m: int, b: str) -> int:
    full = (1 << m) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = (v + u) | (v - u)
    return m - (v & full).bit_count()


def lcs(a: str, b: str) -> int:
    if not a or not b:
        return 0
    return _lcs_with(_masks(a), len(a), b)


def ratio(a: str, b: str) -> float:
    """Plain ratio of two strings; 0 when either is empty."""
    if not a or not b:
        return 0.0
    return 200.0 * lcs(a, b) / (len(a) + len(b))
