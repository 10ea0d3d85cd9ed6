"""NumPy kernels that score the items of two blocks, or of one term's list, with each other.

Scores follow one formula everywhere: ``dot / sqrt(ss_a * ss_b)`` with the
dot product and both sums of squares exact integers (carried in float64 and
int64, exact below 2**53), and 0 when either vector is empty.  Ranking ties
are broken by the smaller neighbour id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def _dense(term_ids, counts, columns: np.ndarray) -> np.ndarray:
    """Dense (rows x len(columns)) float64 matrix of the rows' counts."""
    m = np.zeros((len(term_ids), len(columns)), dtype=np.float64)
    for r, (t, c) in enumerate(zip(term_ids, counts)):
        if len(t):
            m[r, np.searchsorted(columns, np.asarray(t, dtype=np.int64))] = np.asarray(c, dtype=np.float64)
    return m


def _sum_squares(counts) -> np.ndarray:
    return np.array([int(np.dot(np.asarray(c, dtype=np.int64), np.asarray(c, dtype=np.int64))) for c in counts], dtype=np.int64)


def block_scores(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Score matrix between two blocks (rows of ``left`` x rows of ``right``)."""
    all_terms = [np.asarray(t, dtype=np.int64) for t in left["term_ids"]] + [
        np.asarray(t, dtype=np.int64) for t in right["term_ids"]
    ]
    nonempty = [t for t in all_terms if len(t)]
    columns = np.unique(np.concatenate(nonempty)) if nonempty else np.zeros(0, dtype=np.int64)
    a = _dense(left["term_ids"], left["counts"], columns)
    b = _dense(right["term_ids"], right["counts"], columns)
    dot = a @ b.T
    ss = np.multiply.outer(_sum_squares(left["counts"]), _sum_squares(right["counts"]))
    denom = np.sqrt(ss.astype(np.float64))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(ss > 0, dot / np.where(ss > 0, denom, 1.0), 0.0)


def _sides(pdf: pd.DataFrame, block: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The rows of the blocks ``lo`` and ``hi``, in id order; one frame if they are the same."""
    lo, hi = int(pdf["lo"].iloc[0]), int(pdf["hi"].iloc[0])
    left = pdf[pdf[block] == lo].sort_values("item_id")
    return left, left if lo == hi else pdf[pdf[block] == hi].sort_values("item_id")


def listed_pairs(pdf: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Pairs scoring at least ``threshold`` among the items of one term's list.

    ``listed`` holds all terms under which an item is listed.  A pair that
    meets under several of them is returned under the smallest only.
    """
    left, right = _sides(pdf, "part")
    scores = block_scores(left, right)
    near = scores >= threshold
    rows, columns = np.nonzero(np.triu(near, 1) if left is right else near)
    term, of_left, of_right = pdf["term_id"].iloc[0], left["listed"].to_numpy(), right["listed"].to_numpy()
    first = np.array([np.intersect1d(of_left[r], of_right[c])[0] == term for r, c in zip(rows, columns)], dtype=bool)
    rows, columns = rows[first], columns[first]
    a, b = left["item_id"].to_numpy(np.int64)[rows], right["item_id"].to_numpy(np.int64)[columns]
    return pd.DataFrame({"item_id": np.minimum(a, b), "other_id": np.maximum(a, b), "score": scores[rows, columns]})


# Seeds multiplied at once, those ranked at once, items whose best score is looked at first,
# and from which share of the items on a term is multiplied as a dense column.
_SEED_ROWS, _RANKED_ROWS, _GROUP, _DENSE_SHARE = 256, 8, 32, 0.07
#: Terms of fewer rows never get a column of their own.
_DENSE_LEAST = 32


class TermLists:
    """For each term the list of the rows that have it, from one (row, term, count) for each entry of ``n`` rows."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, n: int, dtype=np.float32):
        self.n = n
        by_term = np.argsort(terms, kind="stable")
        self.rows, self.counts = rows[by_term], counts[by_term].astype(dtype)
        self.terms, self.starts, self.sizes = np.unique(terms[by_term], return_index=True, return_counts=True)
        self.frequent = self.sizes > max(_DENSE_SHARE * n, _DENSE_LEAST)

    def dense(self) -> np.ndarray:
        """(frequent terms x rows) counts."""
        out = np.zeros((int(self.frequent.sum()), self.n), self.counts.dtype)
        for row, term in enumerate(np.flatnonzero(self.frequent)):
            own = slice(self.starts[term], self.starts[term] + self.sizes[term])
            out[row, self.rows[own]] = self.counts[own]
        return out


def _entries(vectors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, count) of every entry of the vectors, row by row."""
    rows = np.repeat(np.arange(len(vectors)), [len(t) for t in vectors["term_ids"]])
    none = np.zeros(0, np.int64)
    return rows, *(np.concatenate([none, *vectors[name]]).astype(np.int64) for name in ("term_ids", "counts"))


def _squares(rows: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    squares = np.zeros(n, np.int64)
    np.add.at(squares, rows, counts * counts)
    return squares


def dot_products(rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, items: TermLists, dense: np.ndarray, out: np.ndarray) -> None:
    """Write the dot products of some seeds (row, term, count) with all ``items`` to ``out``."""
    place = np.minimum(np.searchsorted(items.terms, terms), max(len(items.terms) - 1, 0))
    known = items.terms[place] == terms if len(items.terms) else np.zeros(len(terms), bool)
    rows, place, counts = rows[known], place[known], counts[known].astype(out.dtype)
    often = items.frequent[place]
    left = np.zeros((len(out), len(dense)), out.dtype)
    left[rows[often], (np.cumsum(items.frequent) - 1)[place[often]]] = counts[often]
    np.dot(left, dense, out=out)
    # One list at a time: the sums of one seed stay in the processor's cache.
    starts, ends = items.starts[place[~often]], (items.starts + items.sizes)[place[~often]]
    for row, start, end, count in zip(rows[~often].tolist(), starts.tolist(), ends.tolist(), counts[~often]):
        np.add.at(out[row], items.rows[start:end], count * items.counts[start:end])


def _promising(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of all scores that may be among the ``k`` highest of their row.

    The highest scores of ``k`` groups of columns are ``k`` scores, so no lower one
    is needed.  Of the columns that score 0 the first ``k`` are enough.
    """
    n = scores.shape[1]
    width = _GROUP if n >= 4 * k * _GROUP else 1
    whole = n // width * width
    # A group's columns lie ``whole / width`` apart, so that maxima are taken of long rows.
    groups = scores[:, :whole].reshape(len(scores), width, -1)
    highest = groups.max(axis=1)
    place = max(highest.shape[1] - k, 0)
    # Scores are rounded here: leave them room.
    least = np.maximum(np.partition(highest, place, axis=1)[:, place] * (1 - 1e-5), 1e-30)[:, None]
    row, group = np.nonzero(highest >= least)
    hit, inside = np.nonzero(groups[row, :, group] >= least[row])
    rest_row, rest = np.nonzero(scores[:, whole:] >= least)
    found = [(row[hit], inside * highest.shape[1] + group[hit]), (rest_row, whole + rest)]
    for short in np.flatnonzero(least[:, 0] <= 1e-30):
        zeros = np.flatnonzero(scores[short] == 0)[:k]
        found.append((np.full(len(zeros), short), zeros))
    return tuple(np.concatenate(part) for part in zip(*found))


def seed_candidates(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    """Best ``k`` other items of one block, zero scores included, for each seed (``is_seed``) sent to it."""
    seeds, items = pdf[pdf["is_seed"]], pdf[~pdf["is_seed"]].sort_values("item_id")
    none = np.zeros(0, np.int64)
    found = [(none, none, np.zeros(0))]
    if len(seeds) and len(items):
        item_ids, entries = items["item_id"].to_numpy(np.int64), _entries(items)
        item_squares = _squares(entries[0], entries[2], len(items))
        ids = seeds["item_id"].to_numpy(np.int64)
        rows, terms, counts = _entries(seeds)
        squares = _squares(rows, counts, len(seeds))
        # Dot products are whole numbers: exact in 32 bits up to 2**24.
        exact = np.float32 if float(squares.max()) * float(item_squares.max()) < 2.0**48 else np.float64
        lists = TermLists(*entries, len(items), exact)
        dense = lists.dense()
        lengths = (1 / np.sqrt(np.maximum(item_squares, 1))).astype(exact)
        own = np.minimum(np.searchsorted(item_ids, ids), len(item_ids) - 1)
        dots = np.empty((min(_SEED_ROWS, len(seeds)), len(item_ids)), exact)
        scores = np.empty_like(dots[:_RANKED_ROWS])
        for start in range(0, len(seeds), _SEED_ROWS):
            stop = min(start + _SEED_ROWS, len(seeds))
            mine = slice(*np.searchsorted(rows, (start, stop)))
            dot_products(rows[mine] - start, terms[mine], counts[mine], lists, dense, dots[: stop - start])
            for first in range(start, stop, _RANKED_ROWS):
                last = min(first + _RANKED_ROWS, stop)
                dot, score = dots[first - start : last - start], scores[: last - first]
                itself = np.flatnonzero(item_ids[own[first:last]] == ids[first:last])
                dot[itself, own[first:last][itself]] = -1
                row, column = _promising(np.multiply(dot, lengths, out=score), k)
                product = squares[first + row] * item_squares[column]
                exactly = dot[row, column].astype(np.float64) / np.sqrt(np.maximum(product, 1).astype(np.float64))
                order = np.lexsort((column, -exactly, row))
                row, column, exactly = row[order], column[order], exactly[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                found.append((ids[first + row[best]], item_ids[column[best]], exactly[best]))
    return pd.DataFrame(dict(zip(("item_id", "neighbor_id", "score"), map(np.concatenate, zip(*found)))))
