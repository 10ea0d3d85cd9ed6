"""Grouping the spelling variants of a corpus's words.

Words that differ by one letter are found through a smaller alphabet.  Every letter
maps to one of a few symbols, so a word has few possible neighbours one edit away,
and all of them can be listed whatever the size of the real alphabet.  Joining them
to the reduced vocabulary gives candidates, which are then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likeness.llm.frames import written
from likeness.llm.words import slices, text_bytes

#: Symbols of the reduced alphabet.
SYMBOLS = "abcdef"


def _runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The distinct runs of Latin letters of each text, and how often it has them."""
    data, offsets = text_bytes(batch.column("text"))
    lower = data | np.where((data >= ord("A")) & (data <= ord("Z")), np.uint8(32), np.uint8(0))
    # U+00C0 to U+00FF are the byte C3 and one from 80 to BF.
    accented = data == 0xC3
    letter = (lower >= ord("a")) & (lower <= ord("z")) | accented
    letter[1:] |= accented[:-1]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    first[starts] = letter[starts]
    at = np.flatnonzero(first)
    bounds = np.append(np.cumsum(letter)[at] - 1, letter.sum()).astype(np.int32)
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(lower[letter])).dictionary_encode()
    text = np.searchsorted(offsets, at, "right") - 1
    keys, times = np.unique(text << 32 | words.indices.to_numpy().astype(np.int64), return_counts=True)
    return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(keys >> 32)), words.dictionary.take(pa.array(keys & 0xFFFFFFFF)), pa.array(times)],
                                      names=["doc_id", "word", "times"])


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word, times): the longest runs of the letters A-Z, a-z and U+00C0 to U+00FF in each text.

    A to Z become a to z; other letters keep their case.  A text gives each of its
    words once, with the number of times it occurs.  Null texts have none.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: (_runs(s) for s in slices(batches, most_rows=1 << 20)),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, word string, times long")


def reduced(word: Column) -> Column:
    """The word with each code point mapped to a symbol."""
    return F.array_join(F.transform(F.split(word, ""), lambda c: F.substring(F.lit(SYMBOLS), F.ascii(c) % len(SYMBOLS) + 1, F.lit(1))), "")


def one_edit_away(text: str) -> set[str]:
    """The text and all texts over the symbols made by one insertion, deletion or replacement."""
    parts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return ({left + right[1:] for left, right in parts} | {left + s + right for left, right in parts for s in SYMBOLS}
            | {left + s + right[1:] for left, right in parts[:-1] for s in SYMBOLS})


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            part = batch.slice(begin, 1000)
            found = [list(one_edit_away(r)) for r in part.column("reduced").to_pylist()]
            words = part.column("word").take(pa.array(np.repeat(np.arange(len(found)), list(map(len, found)))))
            yield pa.RecordBatch.from_arrays([words, pa.array([r for near in found for r in near], pa.string())], names=["word", "reduced"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for all ordered pairs of words exactly one edit apart.

    ``vocabulary`` has distinct ``word`` and ``n``; words are not empty.
    """
    keyed = vocabulary.withColumn("reduced", reduced(F.col("word")))
    # A word has about a hundred neighbours, so a small table is spread out first.
    tasks = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = keyed.select("word", "reduced").repartition(tasks, "word").mapInArrow(_neighbours, "word string, reduced string")
    found = keyed.select("reduced", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return asked.join(found, "reduced").where(F.levenshtein("word", "near", 1) == 1).drop("reduced")


def group_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Lead each rare spelling to the common one it is a variant of.

    ``words`` has rows of a ``word`` and the number of ``times`` it occurs there; null
    words and other columns are ignored.  Words of at least ``min_length`` code points with at least
    ``min_count`` occurrences are compared.  Returns per distinct word: form (of the
    words one edit away the most frequent, of equally frequent ones the first in
    code-point order, if it has ``ratio`` times the word's occurrences; else null),
    root (the end of the chain of forms, the word itself if it has none), n
    (occurrences), n_near (words one edit away) and form_n.  An empty table gives an
    empty result.
    """
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("times").alias("n"))
    vocabulary = written(counted.where(F.col("n") >= min_count), "spelling/vocabulary")
    # The smallest of (-n, word) is the most frequent near word.
    top = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), top.alias("top"))
    common = -F.col("top.rarity") >= ratio * F.col("n")
    forms = written(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("top.near")).alias("form"),
        F.when(common, -F.col("top.rarity")).alias("form_n")), "spelling/forms")
    roots = _roots(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """Follow each link to the end of its chain.

    Every pass doubles the links that one row spans.  Each form is several times as
    frequent as its variant, so chains are short and can't be circles.
    """
    while True:
        following = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = written(links.join(following, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
                       "spelling/roots")
        links = step.select("word", "root")
        if step.where("moved").isEmpty():
            return links
