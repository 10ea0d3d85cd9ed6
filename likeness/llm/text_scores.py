"""How well a language model predicts each text.

The model predicts by partial matching.  The bytes that follow each context of a few
bytes are counted over all training texts; contexts form a trie by their last bytes.
A byte that never followed the longest known context is reached by an escape to the
next shorter one, where the bytes already ruled out are excluded.  A text's score is
the sum over its bytes and its end, so every text of every length has a probability.

Counts grow with the corpus, so no task holds them all.  Texts are handled in blocks,
and each block is sent only the predictions that occur in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likeness.llm.frames import written
from likeness.llm.words import WHITE_SPACE, byte_codes, slices, split_words, text_bytes

#: Bytes of context.
ORDER = 4
#: Text that is looked up together, and text that is taken apart at a time.
BLOCK_BYTES = 24 << 20
SLICE_BYTES = 1 << 20
#: A byte that UTF-8 never uses stands before and after each text.
EDGE = 0xFF
#: The word that stands for the end of a text.
_END = 0


def _predictions(batch: pa.RecordBatch | pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text after its context, packed in one number, and where the texts begin.

    Every text has one more, its end.
    """
    data, offsets = text_bytes(batch.column("text"))
    n = len(offsets) - 1
    begin = offsets[:-1] + order * np.arange(1, n + 1)
    padded = np.full(len(data) + order * (n + 1), EDGE, np.uint8)
    inside = np.ones(len(padded), bool)
    for k in range(order):
        inside[np.append(begin, len(padded)) - 1 - k] = False
    padded[inside] = data
    # The edge that follows a text is its end; the others only give context.
    scored = inside
    scored[begin + np.diff(offsets)] = True
    wide = padded.astype(np.int64)
    keys = np.zeros(len(padded) - order, np.int64)
    for k in range(order + 1):
        keys <<= 8
        keys |= wide[k:len(wide) - order + k]
    return keys[scored[order:]], offsets[:-1] + np.arange(n)


def _words(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word with A-Z as a-z, and the index of its text."""
    found = split_words(*text_bytes(batch.column("text")), byte_codes(WHITE_SPACE, fold_case=True))
    return found.hash.view(np.int64), found.text


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack texts that are neighbours in the input into blocks, compressed."""
    number, size, held = TaskContext.get().partitionId() << 32, 0, []

    def packed() -> pa.RecordBatch:
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for batch in held:
                stream.write_batch(batch)
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([out.getvalue().to_pybytes()], pa.binary())], names=["block", "texts"])

    for batch in slices(batches, most_bytes=SLICE_BYTES, most_rows=1 << 20):
        held.append(batch)
        size += batch.column("text").nbytes
        if size >= BLOCK_BYTES:
            yield packed()
            number, size, held = number + 1, 0, []
    if held:
        yield packed()


def _unpacked(texts: pa.Scalar) -> pa.ipc.RecordBatchStreamReader:
    return pa.ipc.open_stream(texts.as_buffer())


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all parts and the sums of their times."""
    keys, times = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(times, first)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def _counted(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """The distinct predictions and words of each block, and how often training texts have them."""
    for batch in batches:
        for block, texts in zip(batch.column("block"), batch.column("texts")):
            found = {False: [], True: []}
            for part in _unpacked(texts):
                learn = part.column("learn").to_numpy(zero_copy_only=False)
                keys, begin = _predictions(part, order)
                words, text = _words(part)
                for is_word, key, taught in ((False, keys, np.repeat(learn, np.diff(np.append(begin, len(keys))))),
                                             (True, np.append(words, np.full(len(learn), _END)), np.append(learn[text], learn))):
                    known, times = _distinct(key[taught])
                    asked = _distinct(key[~taught])[0]
                    parts = found[is_word]
                    parts.append((np.append(known, asked), np.append(times, np.zeros(len(asked), np.int64))))
                    if len(parts) == 6:  # summed now and then, so few are held
                        parts[:] = [_summed(parts)]
            for is_word, parts in found.items():
                keys, times = _summed(parts)
                for at in range(0, len(keys), 100_000):
                    n = len(keys[at:at + 100_000])
                    yield pa.RecordBatch.from_arrays([pa.repeat(block, n), pa.repeat(is_word, n), pa.array(keys[at:at + n]), pa.array(times[at:at + n])],
                                                     names=["block", "is_word", "key", "n"])


def predictions(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """(key, cost): log10 of the probability of each prediction in ``counts`` (key, n).

    ``key`` packs ``order`` bytes of context and the byte that follows; ``n`` is how
    often training texts have it, 0 for those that only need an answer.

    Every distinct byte seen after a context gives up half a count, and these halves
    make the escape.  Beyond the empty context, all bytes not seen at all are equally
    likely.
    """
    def log(part: Column, whole: Column) -> Column:
        return F.log10(F.try_divide(part, whole))  # null for escapes that never happen

    # Per row: how often the context was seen, with how many distinct bytes, the cost in this
    # context, and the cost after an escape from it.
    known = F.col("n") > 0
    level = counts.groupBy(F.col("key").bitwiseAND(0xFF).alias("key")).agg(F.sum("n").alias("n"))
    everywhere = Window.partitionBy(F.lit(0))  # one row for each byte
    level = level.select("key", "n", F.sum("n").over(everywhere).alias("seen"), F.count(F.when(known, 1)).over(everywhere).alias("kinds"))
    escaped = F.when(F.col("kinds") < 256, -F.log10(F.lit(256) - F.col("kinds"))).otherwise(0.0)
    level = level.select("*", escaped.alias("escaped"))
    for length in range(order + 1):
        if length:
            longer = counts.groupBy(F.col("key").bitwiseAND((1 << 8 * length + 8) - 1).alias("key")).agg(F.sum("n").alias("n"))
            shorter = level.select(F.col("key").alias("short"), *[F.col(c).alias(f"short_{c}") for c in ("n", "seen", "kinds", "cost", "escaped")])
            context = Window.partitionBy(F.shiftright("key", 8))  # at most 256 rows
            level = longer.join(shorter, F.col("key").bitwiseAND((1 << 8 * length) - 1) == F.col("short")).select(
                "*", F.sum("n").over(context).alias("seen"), F.count(F.when(known, 1)).over(context).alias("kinds"),
                F.coalesce(F.sum(F.when(known, F.col("short_n"))).over(context), F.lit(0)).alias("excluded"))
            left = F.col("short_kinds") - F.col("kinds")
            total = F.col("short_seen") - F.col("excluded")
            level = level.withColumn("escaped", F.when(F.col("short_n") > 0, log(F.col("short_n") - 0.5, total)).otherwise(
                F.when(left > 0, log(left / 2, total)).otherwise(0.0) + F.col("short_escaped")))
        # A context that was never seen leaves the choice to the shorter one.
        unseen = F.col("short_cost") if length else F.col("escaped")
        cost = F.when(F.col("seen") == 0, unseen).when(known, log(F.col("n") - 0.5, F.col("seen"))).otherwise(
            log(F.col("kinds") / 2, F.col("seen")) + F.col("escaped"))
        level = level.select("key", "n", "seen", "kinds", cost.alias("cost"), "escaped")
    return level.select("key", "cost")


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER) -> DataFrame:
    """Score each document's text, learning from the rows where ``learn`` holds.

    Returns per row: doc_id, held_out (not learnt from), n_tokens (words parted by
    white space, and the end), n_known (those that training texts have), train_tokens
    (of all training texts), base_score and score.  Both scores are log10
    probabilities of the text: base_score from word frequencies, with 0.1 added to
    each, and score from the model described above.

    A null text counts as empty, a null ``learn`` as false.  Without any training
    text, all bytes are equally likely.  Other columns of ``docs`` aren't returned.
    """
    marked = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = written(marked.mapInArrow(_blocks, "block long, texts binary"), "scores/blocks")
    counted = written(blocks.mapInArrow(lambda batches: _counted(batches, order), "block long, is_word boolean, key long, n long"), "scores/counts")
    bytes_, words = counted.where("NOT is_word"), counted.where("is_word")

    costs = predictions(written(bytes_.groupBy("key").agg(F.sum("n").alias("n")), "scores/contexts"), order)
    tokens, kinds = words.where("n > 0").groupBy("key").agg(F.sum("n").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # A word has one row for each block at most, so its rows fit one task.
    frequency = F.sum("n").over(Window.partitionBy("key")).cast("double")
    answers = bytes_.join(costs, "key").select("block", "is_word", "key", F.col("cost").alias("value")).unionByName(
        words.select("block", "is_word", "key", frequency.alias("value")))

    def score(rows: pa.Table, told: pa.Table) -> pa.Table:
        tables = []
        for is_word in (False, True):
            mine = told.filter(pc.equal(told["is_word"], is_word))
            key, value = mine["key"].to_numpy(), mine["value"].to_numpy()
            by_key = np.argsort(key)
            tables.append((key[by_key], value[by_key]))
        (contexts, cost), (known, frequency) = tables
        out = []
        for part in (part for texts in rows["texts"] for part in _unpacked(texts)):
            n = part.num_rows
            keys, begin = _predictions(part, order)
            words, text = _words(part)
            words, text = np.append(words, np.full(n, _END)), np.append(text, np.arange(n))
            times = frequency[np.searchsorted(known, words)]
            out.append(pa.table({
                "doc_id": part.column("doc_id"), "held_out": pc.invert(part.column("learn")),
                "n_tokens": np.bincount(text, minlength=n), "n_known": np.bincount(text[times > 0], minlength=n),
                "train_tokens": np.full(n, tokens, np.int64),
                "base_score": np.bincount(text, np.log10((times + 0.1) / (tokens + 0.1 * (kinds + 1))), n),
                "score": np.add.reduceat(cost[np.searchsorted(contexts, keys)], begin)}))
        return pa.concat_tables(out)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
