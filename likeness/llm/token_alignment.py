"""Aligning the tokens that two tokenizers make of the same text.

The places where tokens of both end cut a text into groups; the tokens of a group
belong together.  Texts are encoded piece by piece: neither tokenizer joins a space
that follows a word to that word, so equal pieces have equal groups and each distinct
piece of a batch is encoded once.

A very long text is cut into byte ranges, which may begin and end inside a token.
Each range yields a ``Fragment``: tokens of a group that began before it, closed
groups, and tokens of a group that ends after it.  Fragments next to each other
compose, in any bracketing, so Spark joins those of one text in a tree over many
tasks.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeness.llm.frames import written
from likeness.llm.words import slices, text_bytes, within

#: Bytes of text that are encoded at a time, and bytes of a range of a longer text.
BATCH_BYTES = 1 << 21
RANGE_BYTES = 1 << 16
#: Neighbouring fragments that one task composes.
FAN_IN = 8

_COUNTS = "n_a long, n_b long, n_groups long, n_links long"
_ALIGNED = f"block long, row long, doc_id {{id}}, {_COUNTS}, groups string, links array<long>, times array<long>"
_RANGE = "part long, window string, begin long, end long"
_FRAGMENT = ("row long, part long, doc_id {id}, valid boolean, cut boolean, first_a array<int>, first_b array<int>, groups string, "
             f"{_COUNTS}, links array<long>, times array<long>, last_a array<int>, last_b array<int>")


def _encoders(definition: str, model: bytes):
    """Both tokenizers, each as a function from texts to token lists, with the bytes of every token."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_str(definition)
    a.encode_special_tokens = True
    a.no_padding()
    a.no_truncation()
    # Byte-level vocabularies write a byte that isn't printable as a character from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    a_bytes = [b""] * a.get_vocab_size()
    for token, i in a.get_vocab().items():
        a_bytes[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()

    b = SentencePieceProcessor(model_proto=model)
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in range(b.get_piece_size())]

    def encode_a(texts: list[str]) -> list[list[int]]:
        # Encodings take much more memory than their ids.
        return [e.ids for at in range(0, len(texts), 10_000) for e in a.encode_batch_fast(texts[at:at + 10_000], add_special_tokens=False)]

    space = [b.piece_to_id("▁")]

    def encode_b(texts: list[str]) -> list[list[int]]:
        # It adds the leading space itself, but not to an empty text.
        return [ids or space for ids in b.encode([t[1:] for t in texts], num_threads=1)]

    return (encode_a, pa.array(a_bytes, pa.binary())), (encode_b, pa.array(b_bytes, pa.binary()))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut: at their starts, and at spaces that follow a word.

    A space after a character that may be white space outside ASCII is left alone.
    """
    space = np.flatnonzero(data == 32)
    before = [data[np.maximum(space - k, 0)] for k in (1, 2, 3)]
    blank = (before[0] == 32) | ((before[0] >= 9) & (before[0] <= 13)) | ((before[0] >= 28) & (before[0] <= 31))
    wide = (before[1] == 0xC2) | np.isin(before[2], (0xE1, 0xE2, 0xE3)) & np.isin(before[1], (0x9A, 0x80, 0x81))
    starts = offsets[:-1][np.diff(offsets) > 0]
    cuts = np.zeros(len(data), bool)
    cuts[starts] = True
    cuts[space[~blank & ~(wide & (before[0] >= 0x80)) & (space > 0)]] = True
    return np.flatnonzero(cuts)


def _lists(ends: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)


def _joined(lists: pa.ListArray, separator: str) -> pa.Array:
    return pc.binary_join(lists, separator)


class _Tokens:
    """The tokens that one tokenizer makes of many pieces: ids, piece of each, and its end in the pieces' bytes."""

    def __init__(self, ids: list[list[int]], token_bytes: pa.Array, piece_ends: np.ndarray):
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum())
        self.piece = np.repeat(np.arange(len(ids)), sizes)
        self.bytes = token_bytes.take(pa.array(self.ids))
        total = np.append(0, np.cumsum(pc.binary_length(self.bytes).to_numpy()))
        last = np.cumsum(sizes)
        self.per_piece = _lists(last, self.bytes)
        self.ends = total[1:] + np.repeat(piece_ends - total[last], sizes)

    def spell(self, pieces: pa.Array) -> np.ndarray:
        """Which pieces the tokens' bytes spell exactly."""
        made = pc.binary_join(self.per_piece, b"")
        return pc.equal(made, pieces.cast(pa.binary())).to_numpy(zero_copy_only=False)


class Pieces:
    """Groups and links of the distinct pieces of a batch of texts."""

    def __init__(self, pieces: pa.Array, encoders):
        texts = pieces.to_pylist()
        ends = np.cumsum(pc.binary_length(pieces).to_numpy().astype(np.int64))
        a, b = (_Tokens(encode(texts), token_bytes, ends) for encode, token_bytes in encoders)
        self.valid = a.spell(pieces) & b.spell(pieces)
        common = np.intersect1d(a.ends[self.valid[a.piece]], b.ends[self.valid[b.piece]], assume_unique=True)
        self.n_a, self.n_b = np.bincount(a.piece, minlength=len(texts)), np.bincount(b.piece, minlength=len(texts))
        group_ends = np.searchsorted(common, ends, "right")
        self.n_groups = np.diff(group_ends, prepend=0)
        sides, counted = [], []
        for side in (a, b):
            kept = self.valid[side.piece]
            ids, group = side.ids[kept], np.searchsorted(common, side.ends[kept])
            sizes = np.bincount(group, minlength=len(common))
            sides.append(_joined(_lists(np.cumsum(sizes), pa.array(ids).cast(pa.string())), ","))
            keys, times = np.unique(group << 32 | ids, return_counts=True)
            counted.append((keys & 0xFFFFFFFF, times, np.bincount(keys >> 32, minlength=len(common)), sizes))
        self.text = _joined(_lists(group_ends, pc.binary_join_element_wise(*sides, "|")), ";")
        (a_ids, a_times, a_kinds, a_sizes), (b_ids, b_times, b_kinds, b_sizes) = counted
        # Every id of a group's one side meets every id of its other side.
        pairs = a_kinds * b_kinds
        at, of = within(pairs), np.repeat(np.arange(len(common)), pairs)
        left = (np.cumsum(a_kinds) - a_kinds)[of] + at // b_kinds[of]
        right = (np.cumsum(b_kinds) - b_kinds)[of] + at % b_kinds[of]
        self.links, self.times = a_ids[left] << 32 | b_ids[right], a_times[left] * b_times[right]
        total = np.append(0, np.cumsum(pairs))[np.append(0, group_ends)]
        self.first_link, self.n_pairs = total[:-1], np.diff(total)
        self.n_links = np.diff(np.append(0, np.cumsum(a_sizes * b_sizes))[np.append(0, group_ends)])


def _aligned(data: np.ndarray, offsets: np.ndarray, encoders) -> dict[str, object]:
    """Counts, groups and links of whole texts, each with the leading space."""
    starts = piece_starts(data, offsets)
    ends = np.append(starts, len(data)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
    made, which = Pieces(pieces.dictionary, encoders), pieces.indices.to_numpy().astype(np.int64)
    first = np.searchsorted(starts, offsets)
    n_texts = len(offsets) - 1
    text = np.repeat(np.arange(n_texts), np.diff(first))
    valid = np.bincount(text[~made.valid[which]], minlength=n_texts) == 0
    kept = valid[text]
    text, which = text[kept], which[kept]
    sums = {n: np.bincount(text, getattr(made, n)[which], n_texts).astype(np.int64) for n in ("n_a", "n_b", "n_groups", "n_links")}
    groups = _joined(_lists(np.cumsum(np.bincount(text, minlength=n_texts)), made.text.take(pa.array(which))), ";")

    # A piece that a text repeats gives its links once, with the number of repeats.
    keys, repeats = np.unique(text << 32 | which, return_counts=True)
    text, which = keys >> 32, keys & 0xFFFFFFFF
    sizes = made.n_pairs[which]
    at = np.repeat(made.first_link[which], sizes) + within(sizes)
    distinct, short = np.unique(made.links, return_inverse=True)
    keys = np.repeat(text, sizes) << 32 | short[at]
    order = np.argsort(keys)
    keys, times = keys[order], (made.times[at] * np.repeat(repeats, sizes))[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    times = np.add.reduceat(times, new) if len(new) else times
    ends = np.cumsum(np.bincount(keys[new] >> 32, minlength=n_texts))
    return sums | {"groups": groups, "links": _lists(ends, pa.array(distinct[keys[new] & 0xFFFFFFFF])), "times": _lists(ends, pa.array(times))}


@dataclass
class Fragment:
    """What a byte range of a text holds of its groups.

    ``first`` are tokens up to the first place where both tokenizers end a token,
    ``last`` those after the last such place.  Without such a place (``cut`` is
    false) all tokens are in ``first``.  The start of the text counts as one.
    """

    cut: bool = False
    first: tuple[list[int], list[int]] = ((), ())
    groups: list[str] = field(default_factory=list)
    counts: tuple[int, int, int, int] = (0, 0, 0, 0)
    links: Counter = field(default_factory=Counter)
    last: tuple[list[int], list[int]] = ((), ())

    def close(self, a: list[int], b: list[int]) -> None:
        """Append a whole group."""
        if not a and not b:
            return
        self.groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
        self.counts = tuple(x + y for x, y in zip(self.counts, (len(a), len(b), 1, len(a) * len(b))))
        b_times = Counter(b)
        for i, n in Counter(a).items():
            for j, m in b_times.items():
                self.links[i << 32 | j] += n * m

    def __add__(self, other: Fragment) -> Fragment:
        """The fragment of both ranges together; ``other`` follows this one."""
        def joined(x, y):
            return [*x[0], *y[0]], [*x[1], *y[1]]

        if not self.cut:
            return Fragment(other.cut, joined(self.first, other.first), other.groups, other.counts, other.links, other.last)
        if not other.cut:
            return Fragment(True, self.first, self.groups, self.counts, self.links, joined(self.last, other.first))
        both = Fragment(True, self.first, list(self.groups), self.counts, Counter(self.links), other.last)
        both.close(*joined(self.last, other.first))
        both.groups += other.groups
        both.counts = tuple(x + y for x, y in zip(both.counts, other.counts))
        both.links.update(other.links)
        return both


def fragment(window: str, begin: int, end: int, at_start: bool, encoders) -> Fragment | None:
    """The fragment of the tokens that end after byte ``begin`` and not after ``end`` of ``window``.

    The window starts and ends where a text may be cut.  None if a tokenizer
    changes its bytes.
    """
    ids, ends = [], []
    for encode, token_bytes in encoders:
        tokens = token_bytes.take(pa.array(encode([window])[0], pa.int32()))
        if b"".join(tokens.to_pylist()) != window.encode():
            return None
        stops = np.cumsum(pc.binary_length(tokens).to_numpy())
        inside = (stops > begin) & (stops <= end)
        ids.append(np.array(encode([window])[0], np.int64)[inside].tolist())
        ends.append(stops[inside])
    common = np.intersect1d(*ends)
    cuts = [np.append(0, np.searchsorted(e, common, "right")).tolist() for e in ends]
    groups = [(ids[0][i:j], ids[1][k:m]) for i, j, k, m in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
    rest = ids[0][cuts[0][-1]:], ids[1][cuts[1][-1]:]
    if not at_start and not groups:
        return Fragment(first=rest)
    made = Fragment(True, ([], []) if at_start else groups.pop(0), last=rest)
    for group in groups:
        made.close(*group)
    return made


def _ranges(data: np.ndarray, range_bytes: int) -> list[tuple[int, int, int, int]]:
    """(window start, window end, begin, end) of the byte ranges of a long text.

    A window reaches to the nearest places where the text may be cut.  A range
    border inside a piece that already holds one is left out, so no piece is
    encoded more than twice.
    """
    starts = np.append(piece_starts(data, np.array([0, len(data)])), len(data))
    borders = [0]
    for at in range(range_bytes, len(data), range_bytes):
        while at < len(data) and data[at] & 0xC0 == 0x80:  # inside a character
            at += 1
        if at < len(data) and starts[np.searchsorted(starts, at, "right") - 1] >= borders[-1]:
            borders.append(at)
    return [(int(starts[np.searchsorted(starts, b, "right") - 1]), int(starts[np.searchsorted(starts, e)]), b, e)
            for b, e in zip(borders, [*borders[1:], len(data)])]


def _columns(fragments: list[Fragment | None]) -> dict[str, object]:
    made = [f or Fragment() for f in fragments]
    return {"valid": [f is not None for f in fragments], "cut": [f.cut for f in made],
            "first_a": [f.first[0] for f in made], "first_b": [f.first[1] for f in made], "groups": [";".join(f.groups) for f in made],
            **{n: [f.counts[i] for f in made] for i, n in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
            "links": [list(f.links) for f in made], "times": [list(f.links.values()) for f in made],
            "last_a": [f.last[0] for f in made], "last_b": [f.last[1] for f in made]}


def _read(r: dict) -> Fragment | None:
    if not r["valid"]:
        return None
    return Fragment(r["cut"], (r["first_a"], r["first_b"]), [r["groups"]] if r["groups"] else [],
                    tuple(r[n] for n in ("n_a", "n_b", "n_groups", "n_links")), Counter(dict(zip(r["links"], r["times"]))),
                    (r["last_a"], r["last_b"]))


def _compose(rows: pa.Table) -> pa.Table:
    """Compose neighbouring fragments of one text; one that isn't valid spoils the whole."""
    ordered = sorted(rows.to_pylist(), key=lambda r: r["part"])
    fragments = [_read(r) for r in ordered]
    whole = None if None in fragments else sum(fragments[1:], fragments[0])
    made = {"row": [ordered[0]["row"]], "part": [ordered[0]["part"] // FAN_IN], "doc_id": [ordered[0]["doc_id"]], **_columns([whole])}
    schema = rows.schema
    return pa.table([pa.array(made[f.name], f.type) for f in schema], schema=schema)


def _digest(groups: pa.Array) -> pa.Array:
    import hashlib

    return pa.array([hashlib.sha256(g.as_buffer()).hexdigest() if g.as_py() else "" for g in groups], pa.string())


def align(docs: DataFrame, tokenizer_file: str, model_file: str, digest: bool = False, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Align the tokens of each document's text between two tokenizers.

    ``tokenizer_file`` (A) is a byte-level BPE definition for ``tokenizers``,
    ``model_file`` (B) a ``sentencepiece`` model that leaves white space alone.  Both
    encode the text after a space.  Special strings inside texts are plain text.

    Returns per row of ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links
    (pairs of an A and a B token of one group), n_best (links whose pair of ids is
    linked in as many documents as any pair with that A id), count_sum (documents
    that hold the link's pair, summed over links) and groups, as ``a1,a2|b1;a3|b2``.
    With ``digest`` that text is replaced by its SHA-256, which needs far less space.

    A null or empty text, and one whose bytes a tokenizer changes, has no tokens:
    zeros and an empty string.  Repeated rows are counted as documents of their own.
    Other columns of ``docs`` aren't returned.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((Path(tokenizer_file).read_text(encoding="utf-8"), Path(model_file).read_bytes()))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    aligned, ranges, fragments = (s.format(id=id_type) for s in (_ALIGNED, _RANGE, _FRAGMENT))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(*shared.value)
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, most_bytes=BATCH_BYTES, most_rows=1 << 20):
            given = pc.fill_null(batch.column("text"), "")
            texts = pc.if_else(pc.equal(given, ""), "", pc.binary_join_element_wise(" ", given, ""))
            data, offsets = text_bytes(texts)
            long = np.diff(offsets) > range_bytes
            whole = pc.if_else(pa.array(long), "", texts)
            made = _aligned(*text_bytes(whole), encoders)
            if digest:
                made["groups"] = _digest(made["groups"])
            n = batch.num_rows
            rows = pa.array(np.arange(row, row + n))
            made = {"block": pa.array(np.full(n, row)), "row": rows, "doc_id": batch.column("doc_id"), **made,
                    **{c: pa.nulls(n, t) for c, t in (("part", pa.int64()), ("window", pa.string()), ("begin", pa.int64()), ("end", pa.int64()))}}
            names = list(made)
            out = pa.table(made).filter(pa.array(~long)).combine_chunks()
            yield from out.to_batches()
            for i in np.flatnonzero(long):
                text = data[offsets[i]:offsets[i + 1]]
                for part, (start, stop, begin, end) in enumerate(_ranges(text, range_bytes)):
                    one = dict.fromkeys(names) | {"row": row + int(i), "doc_id": batch.column("doc_id")[int(i)].as_py(), "part": part,
                                                 "window": text[start:stop].tobytes().decode(), "begin": begin - start, "end": end - start}
                    yield pa.RecordBatch.from_arrays([pa.array([one[c]], out.schema.field(c).type) for c in names], names=names)
            row += n

    stored = written(docs.select("doc_id", "text").mapInArrow(encode, f"{aligned}, {ranges}"), "alignment/encoded")
    whole, cut = stored.where("part IS NULL"), stored.where("part IS NOT NULL")

    def encode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(*shared.value)
        for batch in batches:
            for r in batch.to_pylist():
                made = _columns([fragment(r["window"], r["begin"], r["end"], r["part"] == 0, encoders)])
                made |= {"row": [r["row"]], "part": [r["part"]], "doc_id": [r["doc_id"]]}
                yield pa.RecordBatch.from_arrays([pa.array(made[n], t) for n, t in types], names=[n for n, _ in types])

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    types = [(f.name, f.type) for f in to_arrow_schema(StructType.fromDDL(fragments))]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = cut.agg(F.max("part")).first()[0]
    if last is not None:
        spread = cut.select("row", "doc_id", "part", "window", "begin", "end").repartition(tasks, "row", "part")
        parts = spread.mapInArrow(encode_ranges, fragments)
        while last > 0:
            parts = parts.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("next")).applyInArrow(_compose, fragments)
            last //= FAN_IN
        text = F.sha2("groups", 256) if digest else F.col("groups")
        # Ranges that aren't valid leave a text without groups.
        composed = parts.select("row", F.col("row").alias("block"), "doc_id", "n_a", "n_b", "n_groups", "n_links",
                                F.when(F.col("groups") == "", "").otherwise(text).alias("groups"), "links", "times")
        whole = whole.select(*composed.columns).unionByName(written(composed, "alignment/long_texts"))
    return _with_counts(whole, aligned)


def _with_counts(rows: DataFrame, aligned: str) -> DataFrame:
    """Replace each document's links by n_best and count_sum.

    The pairs of each block of documents are looked up together, so a pair that many
    documents hold travels once for each block.
    """
    seen = written(rows.select("block", F.explode("links").alias("link")).groupBy("block", "link").agg(F.count("*").alias("n")), "alignment/pairs")
    counts = seen.groupBy("link").agg(F.sum("n").alias("documents"))
    # One row for each id of the first tokenizer.
    highest = counts.groupBy(F.shiftright("link", 32).alias("a")).agg(F.max("documents").alias("highest"))
    judged = counts.join(F.broadcast(highest), F.shiftright("link", 32) == F.col("a")).select(
        "link", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    asked = seen.select("block", "link").join(judged, "link")

    def count(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        order = np.argsort(answers["link"].to_numpy())
        links, documents, best = (answers[c].to_numpy()[order] for c in ("link", "documents", "best"))
        found, times = (texts[c].combine_chunks() for c in ("links", "times"))
        text = pc.list_parent_indices(found).to_numpy()
        at, times = np.searchsorted(links, found.flatten().to_numpy()), times.flatten().to_numpy()
        n = len(texts)
        sums = [np.zeros(n, np.int64), np.zeros(n, np.int64)]
        if len(at):
            np.add.at(sums[0], text, times * best[at])
            np.add.at(sums[1], text, times * documents[at])
        return texts.drop_columns(["block", "links", "times"]).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    id_type = rows.schema["doc_id"].dataType.simpleString()
    texts = rows.select("block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times")
    return texts.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        count, f"doc_id {id_type}, {_COUNTS}, groups string, n_best long, count_sum long")
