"""Remove passages that already occurred earlier in the corpus, byte by byte.

A string of ``length`` bytes is a repeat if it also starts earlier: in a document
with a smaller id, or before in the same one.  Every such string picks an anchor,
the short byte sequence in it with the smallest hash; equal strings pick equal
anchors.  Neighbouring strings mostly share theirs and form a zone of about 35.
Zones are compared as wholes.  Only where different zones share an anchor, at the
edges of copied passages, are single strings compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeness.llm.frames import written
from likeness.llm.words import byte_codes, mix, slices, text_bytes, within

#: Bytes of an anchor.  Shorter ones would often be equal by chance.
ANCHOR = 32
#: Text ranges that are sent to all tasks at most, 8 bytes each; more are joined by a shuffle.
BROADCAST_RANGES = 4_000_000

_SEGMENT = (1 << 16) - 1  # positions in a segment fit 16 bits
_BASE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64
_CODES = byte_codes(b"", fold_case=False)
_UP = np.multiply.accumulate(np.append(np.uint64(1), np.full(_SEGMENT + 1, _BASE, np.uint64)))
_DOWN = np.multiply.accumulate(np.append(np.uint64(1), np.full(_SEGMENT + 1, pow(_BASE, -1, 2**64), np.uint64)))


def _totals(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any range follows."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _UP[: len(data)], out=total[1:])
    return total


def _range_hash(total: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (total[end] - total[begin]) * _DOWN[begin]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def zones(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """text, start, strings, anchor hash and zone hash of each zone of all texts.

    ``strings`` of ``length`` bytes begin in a zone from ``start``, a byte of the text.
    """
    found = []
    for begin in range(0, len(data) - length + 1, _SEGMENT - length + 1):
        part = data[begin : begin + _SEGMENT]
        n = len(part) - length + 1
        total = _totals(part)
        grams = np.arange(len(part) - ANCHOR + 1)
        order = _range_hash(total, grams, grams + ANCHOR) & np.uint64(2**64 - 2**16) | grams.astype(np.uint64)
        anchor = (_smallest(order, length - ANCHOR + 1) & np.uint64(0xFFFF)).astype(np.int64)
        for end in offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, begin + len(part))] - begin:
            anchor[max(0, end - length + 1) : end] = -1  # strings that would reach into the next text
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        count = np.diff(np.append(first, n))
        real = anchor[first] >= 0
        first, count = first[real], count[real]
        at = anchor[first]
        text = np.searchsorted(offsets, first + begin, "right") - 1
        found.append([text, first + begin - offsets[text], count, mix(_range_hash(total, at, at + ANCHOR)).view(np.int64),
                      mix(_range_hash(total, first, first + count + length - 1) + count.astype(np.uint64)).view(np.int64)])
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 5


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")


def _later_ones(rows: DataFrame, with_edges: bool) -> DataFrame:
    """(row_key, start, strings, repeated) of rows whose ``zone`` occurred before.

    ``with_edges`` also returns, as not repeated, the first occurrence of every
    zone that shares its anchor with another zone.
    """
    names = ["anchor", "zone", "row_key", "start", "strings"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((0, 5), np.int64)  # the row before the batch
        held, held_shared = np.zeros((0, 5), np.int64), False  # the latest first occurrence, until its neighbour is known
        for batch in batches:
            rows = np.stack([batch.column(batch.schema.get_field_index(x)).to_numpy(zero_copy_only=False).astype(np.int64) for x in names], axis=1)
            if not len(rows):
                continue
            before = np.concatenate([last if len(last) else rows[:1] - 1, rows[:-1]])
            same_zone = (rows[:, :2] == before[:, :2]).all(axis=1)
            repeated = rows[same_zone & (rows != before).any(axis=1)]  # equal rows of one document count once
            last = rows[-1:]
            edges = rows[:0]
            if with_edges:
                firsts = np.concatenate([held, rows[~same_zone]])
                if len(firsts):
                    shared = firsts[1:, 0] == firsts[:-1, 0]
                    keep = np.append(held_shared, shared) | np.append(shared, False)
                    edges, held, held_shared = firsts[:-1][keep[:-1]], firsts[-1:], bool(keep[-1])
            yield result(repeated, edges)
        if held_shared:
            yield result(held[:0], held)

    def result(repeated: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
        both = np.concatenate([repeated, edges])
        return pa.record_batch({"row_key": both[:, 2], "start": both[:, 3].astype(np.int32), "strings": both[:, 4].astype(np.int32),
                                "repeated": np.arange(len(both)) < len(repeated)})

    return rows.repartition("anchor").sortWithinPartitions("anchor", "zone", "doc_id", "row_key", "start").mapInArrow(
        compute, "row_key long, start int, strings int, repeated boolean")


def _repeats(docs: DataFrame, length: int) -> DataFrame:
    """(row_key, start, strings): runs of strings that also start earlier."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, start, strings, anchor, zone = zones(*text_bytes(batch.column("text")), length)
            at = pa.array(text)
            yield pa.record_batch({"anchor": anchor, "zone": zone, "doc_id": batch.column("doc_id").take(at), "row_key": batch.column("row_key").take(at),
                                   "start": start.astype(np.int32), "strings": strings.astype(np.int32)})

    schema = f"anchor long, zone long, doc_id {kind}, row_key long, start int, strings int"
    whole = written(_later_ones(_keyed(docs).mapInArrow(cut, schema), with_edges=True), "repeated_zones")
    edges = whole.where("NOT repeated").groupBy("row_key").agg(F.collect_list(F.struct("start", "strings")).alias("ranges"))
    edges = written(edges, "zone_edges")
    if (edges.agg(F.sum(F.size("ranges"))).first()[0] or 0) <= BROADCAST_RANGES:
        edges = F.broadcast(edges)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            lists = batch.column("ranges")
            text = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            ranges = lists.flatten()
            start, strings = ranges.field("start").to_numpy().astype(np.int64), ranges.field("strings").to_numpy().astype(np.int64)
            hashes = [np.zeros(0, np.uint64)]
            for begin, n in zip((offsets[text] + start).tolist(), strings.tolist()):
                total = _totals(data[begin : begin + n + length - 1])
                hashes.append(_range_hash(total, np.arange(n), np.arange(n) + length))
            owner = pa.array(np.repeat(text, strings))
            hashed = mix(np.concatenate(hashes)).view(np.int64)
            yield pa.record_batch({"anchor": hashed, "zone": hashed, "doc_id": batch.column("doc_id").take(owner), "row_key": batch.column("row_key").take(owner),
                                   "start": (np.repeat(start, strings) + within(strings)).astype(np.int32), "strings": np.ones(len(hashed), np.int32)})

    alone = _later_ones(_keyed(docs).join(edges, "row_key").mapInArrow(single, schema), with_edges=False)
    return whole.where("repeated").unionByName(alone).select("row_key", "start", "strings")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row for each document: doc_id, n_bytes, removed, kept.

    ``removed`` lists the (start, end) of every maximal run of bytes covered by a
    string of ``length`` bytes that also starts earlier; ``kept`` has the other
    bytes joined together.  Texts count as UTF-8, null as empty.  Strings never
    reach over two documents.  Documents with equal ids are ordered by a hash of
    their text; rows equal in id and text count as one document and share its
    result.  A null id comes before all others.
    """
    docs = docs.select("doc_id", "text")
    ranges = _repeats(docs, length).groupBy("row_key").agg(F.collect_list(F.struct("start", "strings")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            lists = batch.column("ranges").fill_null([])
            text = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            found = lists.flatten()
            begin = offsets[text] + found.field("start").to_numpy()
            edges = np.zeros(len(data) + 1, np.int32)
            np.add.at(edges, begin, 1)
            np.add.at(edges, begin + found.field("strings").to_numpy() + length - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            removed, kept = [], []
            for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                turns = np.flatnonzero(np.diff(gone[i:j], prepend=False, append=False)) if gone[i:j].any() else np.zeros(0, np.int64)
                removed.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
                kept.append((data[i:j][~gone[i:j]] if len(turns) else data[i:j]).tobytes())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets),
                                   "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                                   "kept": pa.array(kept, pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _keyed(docs).join(ranges, "row_key", "left").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
