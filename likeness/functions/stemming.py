"""English suffix stripping after M. F. Porter's paper of 1980, in native columns.

A word's measure counts its vowel-consonant turns.  Each step looks at the longest
suffix of its table that the word ends in, and replaces it if the part before it
meets the step's condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likeness.functions import text

# A y after a consonant is a vowel.
_VOWEL = "(?:[aeiou]|(?<=[^aeiouy])y)"
_CONSONANT = f"(?!{_VOWEL})."
_TURN = _VOWEL + _CONSONANT
HAS_VOWEL = _VOWEL
MEASURE_OVER_0 = _TURN
MEASURE_OVER_1 = f"{_TURN}.*{_TURN}"
#: Ends consonant, vowel, consonant, the last not w, x or y.
SHORT_END = f"{_CONSONANT}{_VOWEL}[^aeiouwxy]$"

PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance", "izer": "ize", "abli": "able", "alli": "al",
    "entli": "ent", "eli": "e", "ousli": "ous", "ization": "ize", "ation": "ate", "ator": "ate", "alism": "al",
    "iveness": "ive", "fulness": "ful", "ousness": "ous", "aliti": "al", "iviti": "ive", "biliti": "ble",
}
FULL_SUFFIXES = {"icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic", "ful": "", "ness": ""}
LAST_SUFFIXES = dict.fromkeys((
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "sion", "tion", "ou", "ism",
    "ate", "iti", "ous", "ive", "ize"), "") | {"sion": "s", "tion": "t"}


def _before(word: Column, n: int) -> Column:
    return word.substr(F.lit(1), F.length(word) - n)


def _strip(word: Column, suffixes: dict[str, str], condition: str) -> Column:
    result = word
    for suffix in sorted(suffixes, key=len):  # the longest is tested first
        kept = F.concat(_before(word, len(suffix)), F.lit(suffixes[suffix]))
        # What a replacement keeps of the suffix, as the t of -tion, is part of the stem.
        stem = kept if suffix in ("sion", "tion") else _before(word, len(suffix))
        result = F.when(word.endswith(suffix), F.when(stem.rlike(condition), kept).otherwise(word)).otherwise(result)
    return result


def _past_and_participle(word: Column) -> Column:
    """Words in -ed or -ing without it, marked by a final ``|``; -eed becomes -ee."""
    def cut(n: int) -> Column:
        return F.when(_before(word, n).rlike(HAS_VOWEL), F.concat(_before(word, n), F.lit("|"))).otherwise(word)

    eed = F.when(_before(word, 3).rlike(MEASURE_OVER_0), _before(word, 1)).otherwise(word)
    return F.when(word.endswith("eed"), eed).when(word.endswith("ed"), cut(2)).when(word.endswith("ing"), cut(3)).otherwise(word)


def _restore(marked: Column) -> Column:
    """Give a word that lost -ed or -ing its final e back, or undouble its last letter."""
    word = _before(marked, 1)
    one_turn = word.rlike(MEASURE_OVER_0) & ~word.rlike(MEASURE_OVER_1)
    mended = (F.when(word.rlike("(?:at|bl|iz)$"), F.concat(word, F.lit("e")))
              .when(word.rlike(r"([^aeioulsz])\1$"), _before(word, 1))
              .when(one_turn & word.rlike(SHORT_END), F.concat(word, F.lit("e"))).otherwise(word))
    return F.when(marked.endswith("|"), mended).otherwise(marked)


def _final_letters(word: Column) -> Column:
    stem = _before(word, 1)
    drops_e = stem.rlike(MEASURE_OVER_1) | (stem.rlike(MEASURE_OVER_0) & ~stem.rlike(SHORT_END))
    return F.when(word.endswith("e") & drops_e, stem).otherwise(word)


def _double_l(word: Column) -> Column:
    return F.when(word.endswith("ll") & word.rlike(MEASURE_OVER_1), _before(word, 1)).otherwise(word)


def with_stems(words: DataFrame, word: str, stem: str = "stem") -> DataFrame:
    """Append the stem of each lower-case word; words of up to two letters stay.

    Text that is no English word passes through the same rules.
    """
    steps = [
        lambda w: _strip(w, PLURALS, ""), _past_and_participle, _restore,
        lambda w: F.when(w.endswith("y") & _before(w, 1).rlike(HAS_VOWEL), F.concat(_before(w, 1), F.lit("i"))).otherwise(w),
        lambda w: _strip(w, DOUBLE_SUFFIXES, MEASURE_OVER_0), lambda w: _strip(w, FULL_SUFFIXES, MEASURE_OVER_0),
        lambda w: _strip(w, LAST_SUFFIXES, MEASURE_OVER_1), _final_letters, _double_l,
    ]
    words = words.withColumn(stem, F.col(word))
    for step in steps:
        words = words.withColumn(stem, F.when(F.length(word) > 2, step(F.col(stem))).otherwise(F.col(stem)))
    return words


def stemmed_texts(texts: DataFrame, key: str, column: str) -> DataFrame:
    """(key, column): each text with its white-space words stemmed, joined by spaces.

    Every distinct word is stemmed once and joined back by its position.
    """
    words = texts.select(key, F.posexplode(text.split_words(F.col(column))).alias("position", "word"))
    stems = with_stems(words.select("word").distinct(), "word")
    joined = words.join(stems, "word").groupBy(key).agg(F.array_sort(F.collect_list(F.struct("position", "stem"))).alias("stems"))
    return texts.select(key).join(joined, key, "left").select(
        key, F.coalesce(F.array_join("stems.stem", " "), F.lit("")).alias(column))
