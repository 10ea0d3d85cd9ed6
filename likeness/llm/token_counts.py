"""Token counts of whole texts without making token ids.

A byte-level BPE tokenizer never joins characters across the start of a word,
so a text's count is the sum of its words' counts.  Each batch of texts counts
the pieces of every distinct word once and joins them to the words' frequencies
per text.  Counts equal those of the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeness.llm.frames import append_columns, with_arrays
from likeness.llm.words import slices

#: The Unicode characters with the property White_Space, as the tokenizer splits.
_SPACE = "\t-\r \x85\xa0  -     　"
#: A word with the space before it, or white space that belongs to no word.
_WORD = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
#: Distinct words whose counts a worker remembers; it only saves repeated work.
_REMEMBERED = 300_000


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    """The tokenizer, a pattern for its special strings, and the words counted so far."""
    from tokenizers import Tokenizer

    special = [t["content"] for t in json.loads(definition)["added_tokens"]]
    pattern = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer, pattern, {}


def _check(definition: str) -> None:
    """Refuse a tokenizer whose counts are not sums over words."""
    made = json.loads(definition)
    splitter = made.get("pre_tokenizer") or {}
    plain = all(not t[flag] for t in made["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized"))
    if (made["model"]["type"] != "BPE" or made.get("normalizer") or splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space") or not splitter.get("use_regex", True) or not plain):
        raise ValueError("only byte-level BPE tokenizers without a normalizer or prefix space are supported")


def _token_counts(texts: list[str | None], definition: str) -> list[int]:
    tokenizer, special, pieces = _tokenizer(definition)
    frequencies, totals = [], []
    for text in texts:
        text = text or ""
        parts = special.split(text) if special else [text]
        frequencies.append(Counter(word for part in parts for word in _WORD.findall(part)))
        totals.append(len(parts) - 1)
    if len(pieces) > _REMEMBERED:
        pieces.clear()
    new = list({word for frequency in frequencies for word in frequency if word not in pieces})
    for begin in range(0, len(new), 10_000):
        block = new[begin : begin + 10_000]
        encoded = tokenizer.encode_batch_fast(block, add_special_tokens=False)
        pieces.update(zip(block, map(len, encoded)))
    return [n + sum(pieces[word] * times for word, times in frequency.items())
            for n, frequency in zip(totals, frequencies)]


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Append ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    ``tokenizer_file`` is a byte-level BPE definition for the ``tokenizers``
    library, read where the job starts.  No begin or end tokens are added
    and nothing is padded or truncated, even if the definition says so; a
    special string inside a text is one token.  A null text counts as empty,
    with 0 tokens.  Rows are kept as they are, repeated ones too.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _check(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # a file of a few MB, whatever the corpus

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = batch.column(text)
            yield with_arrays(batch, n_bytes=pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                              n_tokens=pa.array(_token_counts(texts.to_pylist(), shared.value), pa.int64()))

    return append_columns(docs, "n_bytes long, n_tokens long", compute)


def over_context(counted: DataFrame, context: int) -> DataFrame:
    """Append ``over_limit``: whether a text has more tokens than ``context``."""
    return counted.withColumn("over_limit", F.col("n_tokens") > context)
