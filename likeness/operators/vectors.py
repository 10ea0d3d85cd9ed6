"""Vocabulary fitting and raw term-count vectors.

Terms are counted per (item, term) first, so every later step works on
partial counts that Spark combines before each shuffle.  The vocabulary is
capped at ``max_terms`` rows, which is the proven bound that makes it safe to
broadcast into the vector step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likeness.functions import stemming, text
from likeness.workspace import cut_lineage

MAX_TERMS = 5000


def item_terms(catalog: DataFrame, tag: str = "tag", stop_words=None) -> DataFrame:
    """(item_id, terms): the tag's terms with stop words removed, in order."""
    return catalog.select("item_id", text.tokenize_terms(F.col(tag), stop_words).alias("terms"))


def term_counts(terms: DataFrame) -> DataFrame:
    """(item_id, term, tf) from an (item_id, terms) frame."""
    return (
        terms.select("item_id", F.explode("terms").alias("term"))
        .groupBy("item_id", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def fit_vocabulary(counts: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """The ``max_terms`` terms with the highest total count.

    Ties at the cut go to the term first in code-point order; ``term_id`` is
    the term's 0-based code-point position among the kept terms.  The
    ordered limit runs as a per-partition top-k merged in one small task.
    """
    totals = counts.groupBy("term").agg(F.sum("tf").alias("total"))
    kept = totals.orderBy(F.desc("total"), F.asc("term")).limit(max_terms)
    # At most max_terms rows: a single ordered window is cheap here.
    return kept.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_id"),
        F.col("total").cast("bigint").alias("total"),
    )


def count_vectors(items: DataFrame, counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(item_id, term_ids, counts) per item; items without kept terms get [].

    The vectors are materialised in the shared folder: the similarity jobs
    read them several times (sizing the blocks, then scoring), and they are
    far smaller than the tags they come from.
    """
    kept = counts.join(F.broadcast(vocabulary.select("term", "term_id")), "term")
    packed = kept.groupBy("item_id").agg(
        # At most max_terms entries per item: bounded by the vocabulary.
        F.sort_array(F.collect_list(F.struct("term_id", F.col("tf").cast("bigint").alias("tf")))).alias("p")
    )
    out = items.select("item_id").join(packed, "item_id", "left")
    return cut_lineage(out.select(
        "item_id",
        F.coalesce(F.col("p.term_id"), F.array().cast("array<int>")).alias("term_ids"),
        F.coalesce(F.col("p.tf"), F.array().cast("array<bigint>")).alias("counts"),
    ))


def vectorize(catalog: DataFrame, tag: str = "tag", max_terms: int = MAX_TERMS):
    """Vocabulary and vectors of a catalogue's tags: (vocabulary, vectors)."""
    counts = term_counts(item_terms(catalog, tag))
    vocabulary = fit_vocabulary(counts, max_terms)
    return vocabulary, count_vectors(catalog, counts, vocabulary)


def stemmed_term_counts(catalog: DataFrame, tag: str = "tag", stop_words=None) -> DataFrame:
    """(item_id, term, tf) of the stemmed tags, without rebuilding the texts.

    White-space tokens are counted per item first; each distinct token is
    stemmed once and
    joined back -- the distinct-token side is small, so AQE broadcasts it
    when it fits.  The stem is then cut into terms as the stemmed text
    would be: a term never spans the space between two tokens, so counting
    per token gives the same counts as tokenising the joined text.
    """
    tokens = (
        catalog.select("item_id", F.explode(text.split_words(F.col(tag))).alias("token"))
        .groupBy("item_id", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stems = (
        # Stored, or the optimizer copies the long stem expression into every use of it.
        cut_lineage(stemming.with_stems(tokens.select("token").distinct(), "token"))
        .select("token", text.tokenize_terms(F.col("stem"), stop_words).alias("terms"))
        .where(F.size("terms") > 0)
    )
    return (
        tokens.join(stems, "token")
        .select("item_id", "n", F.explode("terms").alias("term"))
        .groupBy("item_id", "term")
        .agg(F.sum("n").alias("tf"))
    )


def vectorize_stemmed(catalog: DataFrame, tag: str = "tag", max_terms: int = MAX_TERMS):
    """Vocabulary and vectors of the Porter-stemmed tags: (vocabulary, vectors)."""
    counts = stemmed_term_counts(catalog, tag)
    vocabulary = fit_vocabulary(counts, max_terms)
    return vocabulary, count_vectors(catalog, counts, vocabulary)
