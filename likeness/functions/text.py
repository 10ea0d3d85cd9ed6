"""Tag text and term extraction as native column expressions.

The regular expressions are Java patterns chosen to give the same tokens as
the usual Python idioms (``str.split()`` and a two-or-more word-character
token pattern) on Unicode text, which ``split`` or ``\\S+`` would not.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that are neither Unicode White_Space nor the
# information separators U+001C..U+001F (both count as white space in Python).
WORD_PATTERN = r"(?U)[^\s\x{1c}-\x{1f}]+"

# Runs of two or more Unicode letters, Unicode numbers or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    text = resources.files("likeness.functions").joinpath("stopwords_en.txt").read_text("utf-8")
    return tuple(w for w in text.split("\n") if w and not w.startswith("#"))


def split_words(text: Column) -> Column:
    """White-space separated words; null, empty and blank text give []."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>")
    )


def collapse_spaces(names: Column) -> Column:
    """Remove every U+0020 from each element; other white space stays."""
    return F.transform(names, lambda x: F.replace(x, F.lit(" "), F.lit("")))


def _no_null(arr: Column) -> Column:
    return F.coalesce(arr, F.array().cast("array<string>"))


def build_tag(
    overview: Column, genres: Column, keywords: Column, cast: Column, crew: Column
) -> Column:
    """Overview words, then collapsed genres, keywords, cast and crew, joined
    by single spaces and lower-cased.  Repeats are kept; an empty element
    leaves two spaces, as joining an empty string does."""
    parts = F.concat(
        split_words(overview),
        collapse_spaces(_no_null(genres)),
        collapse_spaces(_no_null(keywords)),
        collapse_spaces(_no_null(cast)),
        collapse_spaces(_no_null(crew)),
    )
    return F.lower(F.array_join(parts, " "))


def extract_terms(text: Column) -> Column:
    """Runs of two or more word characters, in order, repeats kept."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), F.array().cast("array<string>")
    )


def drop_stop_words(terms: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    """Remove stop words from an array of terms, keeping order and repeats.

    The literal list becomes a hash-set membership test inside the lambda.
    """
    words = english_stop_words() if stop_words is None else stop_words
    return F.filter(terms, lambda t: ~t.isin(*words))


def tokenize_terms(tag: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    """Terms of a lower-cased tag without stop words (no stemming)."""
    return drop_stop_words(extract_terms(tag), stop_words)
