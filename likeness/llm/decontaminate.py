"""Find benchmark passages in training documents with suffix arrays.

Training texts are cut into shards.  Each shard gets a suffix array over its
words, and every suffix of every benchmark item is found in it by binary search.
Suffixes that begin with a word sequence no benchmark item could hold are left
out of the array, which changes no match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeness.llm.frames import append_columns, with_arrays, written
from likeness.llm.words import NOT_ALPHANUMERIC, Words, byte_codes, slices, split_words, text_bytes, within

#: Benchmark text sent to the workers at once; a larger benchmark is searched in blocks.
BLOCK_BYTES = 32 << 20

_MATCH = "array<struct<item_id:string,start:int,length:int>>"


class Windows(NamedTuple):
    """The benchmark's distinct windows in order, and the items that hold each."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place plus 1
    words: np.ndarray  # a row of word numbers per window, 0 after a short one's end
    length: np.ndarray
    first: np.ndarray  # where each window's places begin; has one entry more
    item: np.ndarray  # of each place: the item
    offset: np.ndarray  # of each place: the window's first word in the item
    item_id: list[str | None]


def benchmark_windows(item_ids: list, texts: list[str | None], size: int) -> Windows:
    """Every run of ``size`` words of each item, or all words of a shorter item."""
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    words = split_words(data, offsets, byte_codes(NOT_ALPHANUMERIC, fold_case=True))
    vocabulary = np.unique(words.hash)
    numbers = np.append(np.searchsorted(vocabulary, words.hash) + 1, np.zeros(size, np.int64))
    per_item = np.bincount(words.text, minlength=len(texts))
    n_windows = np.where(per_item >= size, per_item - size + 1, np.minimum(per_item, 1))
    item = np.repeat(np.arange(len(texts)), n_windows)
    offset = within(n_windows)
    length = np.minimum(per_item, size)[item]
    begin = (np.cumsum(per_item) - per_item)[item] + offset
    rows = numbers[begin[:, None] + np.arange(size)] * (np.arange(size) < length[:, None])
    distinct, which = np.unique(rows.astype(">u4"), axis=0, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    return Windows(vocabulary, distinct.reshape(-1, size), (distinct > 0).sum(axis=1).reshape(-1),
                   np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1)),
                   item[order], offset[order], [None if x is None else str(x) for x in item_ids])


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which compare as the rows do."""
    return np.ascontiguousarray(rows, ">u4").view(f"S{4 * rows.shape[1]}").ravel()


def find_windows(words: Words, n_texts: int, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, window) of every occurrence of a window in the texts."""
    n, size = len(words.hash), windows.words.shape[1]
    if not n or not len(windows.words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(windows.vocabulary, words.hash), len(windows.vocabulary) - 1)
    numbers = np.where(windows.vocabulary[place] == words.hash, place + 1, 0)
    # A suffix can hold a window only up to the next unknown word or the text's end.
    text_ends = np.cumsum(np.bincount(words.text, minlength=n_texts))[words.text]
    unknown = np.minimum.accumulate(np.where(numbers == 0, np.arange(n), n)[::-1])[::-1]
    known = np.minimum(unknown, text_ends) - np.arange(n)
    at = np.flatnonzero(known >= windows.length.min())
    padded = np.append(numbers, np.zeros(size, np.int64))
    suffixes = _keys(padded[at[:, None] + np.arange(size)] * (np.arange(size) < known[at, None]))
    suffix_array = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[suffix_array]
    last = np.where(windows.words > 0, windows.words, 2**32 - 1)
    low = np.searchsorted(suffixes, _keys(windows.words), "left")
    high = np.searchsorted(suffixes, _keys(last), "right")
    found = high - low
    hits = np.repeat(low, found) + within(found)
    return at[suffix_array[hits]], np.repeat(np.arange(len(found)), found)


def longest_matches(words: Words, first_word: np.ndarray, window: np.ndarray, windows: Windows) -> np.ndarray:
    """(text, item, start, length) of the maximal matches that the windows' occurrences form."""
    places = np.diff(windows.first)[window]
    at = np.repeat(first_word, places)
    place = np.repeat(windows.first[window], places) + within(places)
    length = np.repeat(windows.length[window], places)
    text, item, offset = words.text[at], windows.item[place], windows.offset[place]
    order = np.lexsort((at, at - offset, item, text))
    text, item, offset, at, length = (x[order] for x in (text, item, offset, at, length))
    new = np.ones(len(at), bool)  # neighbouring windows of an item at neighbouring words are one match
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (at[1:] - offset[1:] != at[:-1] - offset[:-1]) | (at[1:] != at[:-1] + 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(at))[: len(begin)] - 1
    return np.stack([text[begin], item[begin], at[begin], at[end] + length[end] - at[begin]], axis=1)


def _search(windows: object, text: str, last_block: bool):
    codes = byte_codes(NOT_ALPHANUMERIC, fold_case=True)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = windows.value
        for batch in slices(batches, text):
            words = split_words(*text_bytes(batch.column(text)), codes)
            per_text = np.bincount(words.text, minlength=batch.num_rows)
            begin = np.cumsum(per_text) - per_text
            matches = [list(x or ()) for x in batch.column("matches").to_pylist()]
            for t, item, start, length in longest_matches(words, *find_windows(words, batch.num_rows, block), block).tolist():
                matches[t].append({"item_id": block.item_id[item], "start": start - int(begin[t]), "length": length})
            columns = batch.set_column(batch.schema.get_field_index("matches"), "matches",
                                       pa.array(matches, batch.column("matches").type))
            if last_block:
                hit = [_covered(x) for x in matches]
                columns = with_arrays(columns, n_words=per_text.astype(np.int64), n_hit=pa.array(hit, pa.int64()))
            yield columns

    return compute


def _covered(matches: list[dict]) -> int:
    """How many words lie in at least one match."""
    total = reach = 0
    for start, end in sorted((m["start"], m["start"] + m["length"]) for m in matches):
        total += max(0, end - max(start, reach))
        reach = max(reach, end)
    return total


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Append ``matches``, ``n_words`` and ``n_hit`` to each document.

    Words are runs of letters and digits, with A-Z lower-cased.  ``matches`` has
    the longest verbatim matches of at least ``window`` words with an item, or
    with all of a shorter item: (item_id, start, length) in words of the
    document.  ``n_hit`` counts the words inside any match.  Null and empty texts
    have no words; items without words match nothing; repeated items each match.
    Items with a null id are found too, and their matches have a null item_id.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = int(size // block_bytes) + 1
    found = docs.withColumn("matches", F.array().cast(_MATCH))
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        windows = docs.sparkSession.sparkContext.broadcast(
            benchmark_windows([r.item_id for r in rows], [r.text for r in rows], window))
        last = block == n_blocks - 1
        search = _search(windows, text, last)
        found = append_columns(found, "n_words long, n_hit long", search) if last else written(
            found.mapInArrow(search, found.schema), "benchmark_matches")
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no benchmark passage occurs, with their own columns."""
    return find_benchmark_text(docs, benchmark, window).where("n_hit = 0").select(*docs.columns)
