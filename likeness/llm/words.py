"""Words of whole texts as 64-bit hashes, computed for a batch of texts at once.

The functions work on the byte buffer of an Arrow string column, so no Python
string is made.  Memory stays near the size of the batch: bytes are hashed in
segments that end between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that part words at white space: tab to carriage return, and space.
WHITE_SPACE = bytes([*range(9, 14), 32])
#: Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

#: Bits for the index of a text within a slice; the other 54 hold a hash.
TEXT_BITS = 10

_SEGMENT = 1 << 15
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class Words(NamedTuple):
    """Per word: its hash, the index of its text, and its bytes' range in the buffer."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 1 << 22,
           most_rows: int = 2**TEXT_BITS - 1) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``most_rows`` rows and about ``most_bytes`` of text.

    A longer text has a slice of its own, so arrays made from a slice stay small.
    """
    for batch in batches:
        ends = text_bytes(batch.column(column))[1]
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(ends, ends[begin] + most_bytes, "right")) - 1
            end = min(max(end, begin + 1), begin + most_rows, batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins and the last ends.

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def byte_codes(separators: bytes, fold_case: bool) -> np.ndarray:
    """A 64-bit code for each byte: 0 for separators; A-Z as a-z if case is folded."""
    codes = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base & (2**64 - 1), np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP = _powers(_BASE, _SEGMENT + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), _SEGMENT + 1)


def split_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> Words:
    """Hash the words of all texts; no word reaches from one text into the next."""
    hashes, starts, ends = [], [], []
    begin = 0
    while begin < len(data):
        end = _segment_end(data, offsets, codes, begin)
        code = codes[data[begin:end]]
        inside = code != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        first[cuts] |= inside[cuts]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = (_UP, _DOWN) if end - begin <= _SEGMENT else (
            _powers(_BASE, end - begin + 1), _powers(pow(_BASE, -1, 2**64), end - begin + 1))
        total = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(code * up[: end - begin], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + begin)
        ends.append(e + begin)
        begin = end
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none)
    start = np.concatenate(starts)
    per_text = np.diff(np.searchsorted(start, offsets))
    return Words(np.concatenate(hashes), np.repeat(np.arange(len(offsets) - 1), per_text), start, np.concatenate(ends))


def _segment_end(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, begin: int) -> int:
    """The end of a segment of about the usual size that cuts no word."""
    end = begin + _SEGMENT
    if end >= len(data):
        return len(data)
    text_end = int(offsets[np.searchsorted(offsets, end, "right") - 1])
    if text_end > begin:
        return text_end
    gaps = np.flatnonzero(codes[data[begin:end]] == 0)
    if len(gaps):
        return begin + int(gaps[-1]) + 1
    stop = int(offsets[np.searchsorted(offsets, end)])
    while end < stop:  # a word longer than a segment
        gaps = np.flatnonzero(codes[data[end : min(end + _SEGMENT, stop)]] == 0)
        if len(gaps):
            return end + int(gaps[0])
        end += _SEGMENT
    return stop


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of ``n`` words of one text."""
    count = len(words.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(words.text[:count] == words.text[n - 1 :])
    total = np.full(len(at), n, np.uint64)
    for i in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words.hash[at + i]
    return at, mix(total)


def shingles(words: Words, n_texts: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each text's distinct runs of ``n`` words, sorted by text, then hash.

    Hashes have 54 bits; ``slices`` keeps the number of texts below 1,024.

    A text with fewer words has its whole word sequence as its only shingle;
    a text without words has none.
    """
    at, hashes = ngram_hashes(words, n)
    texts = words.text[at]
    per_text = np.bincount(words.text, minlength=n_texts)
    for k in range(1, n):
        if (per_text == k).any():
            at, short = ngram_hashes(words, k)
            keep = per_text[words.text[at]] == k
            texts = np.concatenate([texts, words.text[at[keep]]])
            hashes = np.concatenate([hashes, short[keep]])
    # One sort of a single number, the text's index before the hash, is several
    # times faster than sorting by two columns.
    keys = np.sort(texts.astype(np.uint64) << np.uint64(64 - TEXT_BITS) | hashes >> np.uint64(TEXT_BITS))
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return (keys >> np.uint64(64 - TEXT_BITS)).astype(np.int64), (keys & np.uint64(2 ** (64 - TEXT_BITS) - 1)).astype(np.int64)


def within(sizes: np.ndarray) -> np.ndarray:
    """For groups of the given sizes laid end to end: each item's place in its group."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
