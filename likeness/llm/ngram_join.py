"""Join documents whose sets of word n-grams overlap, and group those that link up.

Two documents link when the Jaccard similarity of their sets reaches a threshold,
so they share at least a known number T of n-grams.  Each n-gram has an inverted
list of the documents that hold it.  As in DivideSkip, a document's T - 1 longest
lists are set apart: whoever shares T n-grams with it is in at least one of its
other, short lists.  Those are merged to find candidates, and the n-grams of the
long lists are then looked up in each candidate by binary search.

Three things keep the work in proportion to the corpus:

* Documents with equal sets are one class, so copies never form pairs.
* A small bitmap of each set bounds how much two sets differ from below.  It rules
  out nearly all candidates before their n-grams are fetched.
* Groups need a path of links, not every link.  Of a list's candidates, only a
  spanning forest is looked up; further pairs only where that left a gap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeness.llm.frames import written
from likeness.llm.words import TEXT_BITS, WHITE_SPACE, byte_codes, mix, shingles, slices, split_words, text_bytes
from likeness.operators.components import connected_components

#: Buckets in which n-grams are counted to tell short lists from long ones, as a power of 2.
BUCKET_BITS = 20
#: Fewest and most bits of a set's bitmap; larger sets have wider ones.
BITMAP_WIDTHS = 1024, 4096
#: Classes of a list that one task compares; a longer list is split into blocks.
BLOCK = 4096
#: Rows of keys, 8 or 16 bytes each, sent to all tasks at most; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000

_CHUNK = 4096
_WORDS_AT_ONCE = 1 << 21
_CODES = byte_codes(WHITE_SPACE, fold_case=True)
_ID_BITS = 64 - TEXT_BITS


def least_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The fewest common n-grams with which sets of sizes a and b reach the threshold."""
    return -(-percent * (a + b) // (100 + percent))


def bitmap_widths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Bits of the bitmap of sets of these sizes: a power of 2.

    Bitmaps of unrelated sets differ in about half their bits.  That is at least
    twice what linked sets may differ in, up to the greatest width.
    """
    wanted = 4 * (2 * sizes - 2 * least_overlap(sizes, sizes, percent))
    return 1 << np.ceil(np.log2(np.clip(wanted, *BITMAP_WIDTHS))).astype(np.int64)


def parity_bitmaps(text: np.ndarray, ids: np.ndarray, widths: np.ndarray) -> pa.Array:
    """One bitmap for each text; every n-gram flips the bit that its hash names."""
    ends = np.cumsum(widths)
    flips = np.bincount((ends - widths)[text] + (ids & (widths[text] - 1)), minlength=ends[-1])
    packed = np.packbits((flips & 1).astype(bool))
    offsets = np.append(0, ends // 8).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(widths), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])


def _ngrams(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    return shingles(split_words(*text_bytes(batch.column("text")), _CODES), batch.num_rows, n)


def _list_lengths(docs: DataFrame, n: int) -> np.ndarray:
    """How many n-grams of all documents fall into each bucket.

    The table has a fixed size.  It only decides the order in which n-grams count
    as rare, so any error costs time and never a link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in slices(batches):
            ids = _ngrams(batch, n)[1]
            total += np.bincount(ids >> (_ID_BITS - BUCKET_BITS), minlength=len(total))
        if total.any():
            yield _chunks(dict(enumerate(total.reshape(-1, _CHUNK))), np.uint32)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        if total:
            yield _chunks(total, np.int64)

    schema = "chunk int, counts binary"
    sums = docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add_up, schema)
    lengths = np.zeros((1 << BUCKET_BITS) // _CHUNK * _CHUNK, np.int64).reshape(-1, _CHUNK)
    for row in sums.collect():  # 8 MB, whatever the corpus
        lengths[row.chunk] = np.frombuffer(row.counts, np.int64)
    return lengths.ravel()


def _chunks(counts: dict[int, np.ndarray], kind: type) -> pa.RecordBatch:
    return pa.record_batch({"chunk": pa.array(list(counts), pa.int32()),
                            "counts": pa.array([x.astype(kind).tobytes() for x in counts.values()], pa.binary())})


def _profiles(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(row_key, doc_id, n_shingles, set_key, short, bitmap) of each document."""
    lengths = _list_lengths(docs, n)
    mean = max(1.0, lengths.mean())
    # 32 steps, 8 for each doubling; finer ones would only show noise.
    step = np.clip(8 * np.log2(np.maximum(lengths, 1) / mean) + 8, 0, 31).astype(np.uint16)
    steps = docs.sparkSession.sparkContext.broadcast(step)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, ids = _ngrams(batch, n)
            sizes = np.bincount(text, minlength=batch.num_rows)
            begin = np.cumsum(sizes) - sizes
            filled = np.flatnonzero(sizes)
            keys = np.zeros(batch.num_rows, np.uint64)
            if len(filled):
                keys[filled] = np.add.reduceat(mix(ids.astype(np.uint64)), begin[filled])
            rare = np.argsort((text << 5).astype(np.uint16) | steps.value[ids >> (_ID_BITS - BUCKET_BITS)], kind="stable")
            n_short = np.where(sizes > 0, sizes + 1 - -(-percent * sizes // 100), 0)
            short = ids[rare[np.arange(len(ids)) - begin[text] < n_short[text]]]
            yield pa.record_batch({
                "row_key": batch.column("row_key"), "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_key": pa.array(mix(keys + sizes.astype(np.uint64)).view(np.int64)),
                "short": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_short)), pa.int32()), pa.array(short, pa.int64())),
                "bitmap": parity_bitmaps(text, ids, bitmap_widths(sizes, percent))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    return written(keyed.mapInArrow(profile, f"row_key long, doc_id {kind}, n_shingles long, set_key long, short array<long>, bitmap binary"), "ngram_profiles")


def _members(profiles: DataFrame, percent: int) -> DataFrame:
    """(shingle, n_shingles, set_key): classes in short lists that hold another of similar size."""
    postings = profiles.select(F.explode("short").alias("shingle"), F.col("n_shingles").cast("int").alias("n_shingles"), "set_key")
    names = ["shingle", "n_shingles", "set_key"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Lists arrive one after the other, each sorted by size, so a member's
        # closest partners stand next to it.  Only the last row waits for the next batch.
        last, near_last = np.zeros((0, 3), np.int64), False
        for batch in batches:
            rows = np.concatenate([last, np.stack([x.to_numpy(zero_copy_only=False).astype(np.int64) for x in batch.columns], axis=1)])
            if not len(rows):
                continue
            rows = rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))]
            near = (rows[1:, 0] == rows[:-1, 0]) & (100 * rows[:-1, 1] >= percent * rows[1:, 1])
            keep = np.append(near_last, near) | np.append(near, False)
            last, near_last = rows[-1:], keep[-1]
            kept = rows[:-1][keep[:-1]]
            yield pa.record_batch([kept[:, 0], kept[:, 1].astype(np.int32), kept[:, 2]], names=names)
        if near_last:
            yield pa.record_batch([last[:, 0], last[:, 1].astype(np.int32), last[:, 2]], names=names)

    return written(postings.repartition("shingle").sortWithinPartitions(*names).mapInArrow(
        compute, "shingle long, n_shingles int, set_key long"), "ngram_lists")


def _cells(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """The members of the short lists with their bitmaps, in blocks of bounded size."""
    long_lists = members.groupBy("shingle").count().where(F.col("count") > BLOCK).select(
        "shingle", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    split = members.join(long_lists, "shingle", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    # Each pair of blocks is a cell, so every two members of a list meet in one.
    met = split.withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    bitmaps = profiles.groupBy("set_key").agg(F.first("bitmap").alias("bitmap"))
    return met.join(bitmaps, "set_key").select(
        "shingle", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "n_shingles", "set_key", "bitmap")


class Bitmaps:
    """The bitmaps of a batch of sets, one after the other in 64-bit words."""

    def __init__(self, column: pa.ChunkedArray) -> None:
        self.words = np.frombuffer(b"".join(column.to_pylist()), np.uint64)
        self.length = pc.binary_length(column).to_numpy().astype(np.int64) // 8
        self.begin = np.cumsum(self.length) - self.length

    def distance(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """In how many bits the bitmaps i and j differ, the wider one folded to the narrower."""
        swap = self.length[i] > self.length[j]
        i, j = np.where(swap, j, i), np.where(swap, i, j)
        differ = np.zeros(len(i), np.int64)
        shape = self.length[i] << 8 | self.length[j]
        for both in np.flatnonzero(np.bincount(shape)):
            narrow, wide = both >> 8, both & 255  # at most 64 words each
            pairs = np.flatnonzero(shape == both)
            for part in np.array_split(pairs, 1 + len(pairs) * wide // _WORDS_AT_ONCE):
                a = self.words[self.begin[i[part], None] + np.arange(narrow)]
                b = self.words[self.begin[j[part], None] + np.arange(wide)]
                if wide > narrow:
                    b = np.bitwise_xor.reduce(b.reshape(len(part), -1, narrow), axis=1)
                differ[part] = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
        return differ


def possible_links(cell: np.ndarray, size: np.ndarray, bitmaps: Bitmaps, percent: int) -> np.ndarray:
    """(i, j, slack) of members of one cell that may reach the threshold.

    Rows are sorted by cell, then size.  Each n-gram on one side only flips one bit
    of the bitmaps' difference, so two sets differ in at least as many n-grams as
    their bitmaps do in bits.  ``slack`` is how many more they could differ in.
    """
    found = []
    i = np.arange(len(cell) - 1)
    step = 1
    while len(i):
        j = i + step
        near = (cell[i] == cell[j]) & (100 * size[i] >= percent * size[j])
        i, j = i[near], j[near]
        allowed = size[i] + size[j] - 2 * least_overlap(size[i], size[j], percent)
        slack = allowed - bitmaps.distance(i, j)
        keep = slack >= 0
        found.append(np.stack([i[keep], j[keep], slack[keep]], axis=1))
        step += 1
        i = i[i + step < len(cell)]
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def spanning_forest(n: int, pairs: np.ndarray) -> np.ndarray:
    """Pairs (i, j, slack) that join the same nodes as all pairs do, those with most slack first."""
    pairs = pairs[np.argsort(-pairs[:, 2], kind="stable")]
    label, chosen = np.arange(n), []
    while len(pairs):
        a, b = label[pairs[:, 0]], label[pairs[:, 1]]
        apart = a != b
        pairs, a, b = pairs[apart], a[apart], b[apart]
        if not len(pairs):
            break
        # Each tree takes its best pair that leads to another tree.
        trees, first = np.unique(np.stack([a, b], axis=1).ravel(), return_index=True)
        best = first // 2
        chosen.append(pairs[np.unique(best)])
        parent = np.arange(n)
        parent[trees] = np.where(a[best] == trees, b[best], a[best])
        mutual = (parent[parent] == np.arange(n)) & (np.arange(n) < parent)
        parent[mutual] = np.flatnonzero(mutual)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label = parent[label]
    return np.concatenate(chosen) if chosen else np.zeros((0, 3), np.int64)


def _candidates(cells: DataFrame, percent: int) -> DataFrame:
    """(shingle, low, high, a, b): classes of a cell to look up in each other.

    With a column ``component``, these are all possible links between different
    components; without, a spanning forest of all possible links.
    """
    grouped = "component" in cells.columns
    keys = ["shingle", "low", "high"]

    def compare(rows: pa.Table) -> pa.RecordBatch:
        cell = np.stack([rows.column(k).to_numpy() for k in keys], axis=1).astype(np.int64)
        number = np.append(0, np.cumsum((cell[1:] != cell[:-1]).any(axis=1)))
        key, size = rows.column("set_key").to_numpy(), rows.column("n_shingles").to_numpy().astype(np.int64)
        pairs = possible_links(number, size, Bitmaps(rows.column("bitmap")), percent)
        if grouped:
            component = rows.column("component").to_numpy()
            pairs = pairs[component[pairs[:, 0]] != component[pairs[:, 1]]]
        else:
            pairs = spanning_forest(len(key), pairs)
        a, b = key[pairs[:, 0]], key[pairs[:, 1]]
        return pa.record_batch({**{k: rows.column(k).combine_chunks().take(pa.array(pairs[:, 0])) for k in keys},
                                "a": np.minimum(a, b), "b": np.maximum(a, b)})

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # rows of cells that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = np.stack([batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in keys], axis=1)
            open_from = int(np.argmax((ids == ids[-1]).all(axis=1)))
            if waiting and open_from == 0 and all(waiting[-1].column(k)[-1].as_py() == ids[0][i] for i, k in enumerate(keys)):
                waiting.append(batch)
                continue
            waiting.append(batch.slice(0, open_from))
            done = pa.Table.from_batches([x for x in waiting if x.num_rows] or [batch.slice(0, 0)])
            if done.num_rows:
                yield compare(done)
            waiting = [batch.slice(open_from)]
        if waiting:
            yield compare(pa.Table.from_batches(waiting))

    order = [*keys, "n_shingles", "set_key"]
    return cells.repartition(*keys).sortWithinPartitions(*order).mapInArrow(compute, "shingle long, low int, high int, a long, b long")


def _pack(ids: np.ndarray) -> bytes:
    """Sorted hashes of 54 bits, cut to their first 48."""
    return (ids >> (_ID_BITS - 48)).astype("<i8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(data: pa.Buffer) -> np.ndarray:
    short = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return np.pad(short, ((0, 0), (0, 2))).view("<i8").ravel()


def _look_up(docs: DataFrame, profiles: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """(a, b, linked): whether the classes of each pair really reach the threshold."""
    pairs = pairs.select("a", "b").distinct()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    one_each = written(profiles.join(wanted, "set_key", "left_semi").groupBy("set_key").agg(F.min("row_key").alias("row_key")), "ngram_classes")
    rows = one_each.select("row_key")
    if one_each.count() <= BROADCAST_ROWS:
        rows = F.broadcast(rows)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, ids = _ngrams(batch, n)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.record_batch({"row_key": batch.column("row_key"), "ids": pa.array(
                [_pack(ids[i:j]) for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())})

    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text").join(rows, "row_key", "left_semi")
    found = written(keyed.mapInArrow(sets, "row_key long, ids binary").dropDuplicates(["row_key"]).join(one_each, "row_key").select("set_key", "ids"), "ngram_sets")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("ids_a"), batch.column("ids_b")):
                x, y = _unpack(x.as_buffer()), _unpack(y.as_buffer())
                at = np.searchsorted(y, x)
                common = np.count_nonzero(y[np.minimum(at, len(y) - 1)] == x)
                linked.append(bool(100 * common >= percent * (len(x) + len(y) - common)))
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "linked": linked})

    # Each pair's first set travels to its second one; the pairs themselves go to
    # the stored sets as long as they are few.
    few = F.broadcast if pairs.count() <= BROADCAST_ROWS else (lambda df: df)
    first = found.withColumnsRenamed({"set_key": "a", "ids": "ids_a"}).join(few(pairs), "a")
    second = found.join(few(pairs.select(F.col("b").alias("set_key")).distinct()), "set_key", "left_semi")
    both = first.join(second.withColumnsRenamed({"set_key": "b", "ids": "ids_b"}), "b")
    return written(both.mapInArrow(probe, "a long, b long, linked boolean"), "ngram_links")


def group_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: row_key, doc_id, n_shingles, component.

    Texts are lower-cased in A-Z and split at white space.  A set holds the
    distinct runs of ``n`` words, or all words of a shorter text as one.  Two
    documents link if 100 times the common n-grams reach ``percent`` times those of
    both together; ``component`` is equal for all that links connect.  Texts
    without words, null ones included, link with nothing and have a null component.
    ``row_key`` is a hash of id and text, equal for repeated rows.
    """
    docs = docs.select("doc_id", "text")
    profiles = _profiles(docs, n, percent)
    members = _members(profiles.where("n_shingles > 0"), percent)
    forest = written(_candidates(_cells(members, profiles), percent), "ngram_candidates")
    looked_up = _look_up(docs, profiles, forest, n, percent)
    links = looked_up.where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    components = connected_components(links)
    missed = looked_up.where("NOT linked")
    if not missed.isEmpty():
        # A pair of the forest was no link, so its cell may hold another way across.
        gaps = forest.join(missed, ["a", "b"], "left_semi").select("shingle", "low", "high").distinct()
        cells = _cells(members.join(gaps.select("shingle").distinct(), "shingle", "left_semi"), profiles)
        apart = cells.join(gaps, ["shingle", "low", "high"], "left_semi").join(components.withColumnRenamed("node", "set_key"), "set_key", "left")
        more = _candidates(apart.withColumn("component", F.coalesce("component", "set_key")), percent)
        more = written(more.select("a", "b").distinct().join(missed, ["a", "b"], "left_anti"), "ngram_candidates")
        if not more.isEmpty():
            across = _look_up(docs, profiles, more, n, percent).where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))
            components = connected_components(links.unionByName(across))
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key"))
    return profiles.join(components.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "row_key", "doc_id", "n_shingles", own.alias("component"))


def with_smallest_id(groups: DataFrame) -> DataFrame:
    """Append ``component_id``, the smallest doc_id of each document's group."""
    smallest = groups.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return groups.join(smallest, "component", "left").withColumn("component_id", F.coalesce("smallest", "doc_id")).drop("smallest")


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group, and every text without words."""
    groups = written(group_similar(docs, n, percent), "ngram_groups")
    first = groups.where("component IS NOT NULL").groupBy("component").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    dropped = groups.join(first, "component").where("row_key <> first.row_key").select("row_key").distinct()
    keyed = docs.withColumn("ngram_row_key", F.xxhash64("doc_id", "text"))
    kept = keyed.join(dropped.withColumnRenamed("row_key", "ngram_row_key"), "ngram_row_key", "left_anti")
    repeated = groups.where("component IS NOT NULL").groupBy("row_key").count().where("count > 1").select(F.col("row_key").alias("ngram_row_key"))
    if not repeated.isEmpty():  # rows equal in id and text: one of them stays
        kept = kept.join(repeated, "ngram_row_key", "left_anti").unionByName(
            kept.join(repeated, "ngram_row_key", "left_semi").dropDuplicates(["ngram_row_key"]))
    return kept.drop("ngram_row_key")
