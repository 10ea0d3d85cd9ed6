"""Pairs of items whose cosine similarity reaches a threshold, from shared rare terms.

An item's terms are put in one order for all items, rare terms first.  If two
items are similar enough, then by the Cauchy-Schwarz inequality the first term
they share starts a rest of both vectors that is still long enough to reach
the threshold.  So each item is listed only under terms with such a rest, and
only items of one list are compared.

Equal vectors are compared once.  A list of more than ``list_size`` items is
cut into parts, and each two parts meet in a task of their own, so that a
frequent term neither fills one task nor loses a pair.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likeness.functions.cosine_kernel import listed_pairs
from likeness.workspace import cut_lineage

LIST_SIZE = 2048
# Bounds are computed in floating point: leave them room, or pairs at the threshold get lost.
_SLACK = 1 - 1e-9


def with_twins(vectors: DataFrame) -> DataFrame:
    """``vectors`` without empty ones, and ``first_id``: the smallest item_id of an equal vector."""
    filled = vectors.where(F.size("term_ids") > 0).select("item_id", "term_ids", "counts")
    firsts = filled.groupBy("term_ids", "counts").agg(F.min("item_id").alias("first_id"))
    return cut_lineage(filled.join(firsts, ["term_ids", "counts"]))


def term_lists(vectors: DataFrame, threshold: float, list_size: int = LIST_SIZE) -> DataFrame:
    """(item_id, lists): the terms under which an item must be compared, in how many parts each."""
    squares = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n * n)
    terms = vectors.select("item_id", squares.alias("squares"), F.explode(F.arrays_zip("term_ids", "counts")).alias("t")).select(
        "item_id", "squares", F.col("t.term_ids").alias("term_id"), (F.col("t.counts") * F.col("t.counts")).alias("square"))
    # One row per term of the vocabulary.
    shared = terms.groupBy("term_id").agg(F.count(F.lit(1)).alias("items")).where("items > 1")
    # One window holds the terms of one item.  Terms of one item alone pair nothing, but are part of its length.
    frequent_first = Window.partitionBy("item_id").orderBy(F.desc("items"), F.desc("term_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rest = terms.join(shared, "term_id").withColumn("rest", F.sum("square").over(frequent_first) / F.col("squares"))
    reach = threshold * threshold * _SLACK
    listed = cut_lineage(rest.where(F.col("rest") >= reach).select("item_id", "term_id", "rest"))
    longest = listed.groupBy("term_id").agg(F.max("rest").alias("longest"))
    kept = listed.join(longest, "term_id").where(F.col("rest") * F.col("longest") >= reach)
    parts = kept.groupBy("term_id").agg(F.count(F.lit(1)).alias("items")).where("items > 1").select(
        "term_id", F.ceil(F.col("items") / list_size).cast("int").alias("parts"))
    return kept.join(parts, "term_id").groupBy("item_id").agg(F.collect_list(F.struct("term_id", "parts")).alias("lists"))


def similar_vectors(vectors: DataFrame, threshold: float, list_size: int = LIST_SIZE) -> DataFrame:
    """(item_id, other_id, score): every two of ``vectors`` that score ``threshold`` or more, once."""
    spark = vectors.sparkSession
    lists = cut_lineage(term_lists(vectors, threshold, list_size))
    entries = lists.agg(F.sum(F.size("lists"))).first()[0] or 0
    # Short lists share a group: most terms have few items, and each group has a cost of its own.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism * 4)
    groups = max(tasks, math.ceil(entries / list_size))
    listed = vectors.join(lists, "item_id").withColumn("listed", F.col("lists.term_id")).select(
        "item_id", "term_ids", "counts", "listed", F.explode("lists").alias("list"))
    part = F.pmod(F.xxhash64("item_id"), F.col("list.parts")).cast("int")
    placed = listed.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("list.parts") - 1))).select(
        F.pmod(F.xxhash64("list.term_id"), F.lit(groups)).alias("terms"), F.col("list.term_id").alias("term_id"),
        F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"),
        "part", "item_id", "term_ids", "counts", "listed")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([listed_pairs(of_term, threshold) for _, of_term in rows.groupby("term_id")])

    # The lists cost far more time than bytes: AQE would merge them into a few tasks.
    return placed.repartition(tasks, "terms", "lo", "hi").groupBy("terms", "lo", "hi").applyInPandas(
        compare, "item_id bigint, other_id bigint, score double")


def cosine_pairs(vectors: DataFrame, threshold: float = 0.5, list_size: int = LIST_SIZE) -> DataFrame:
    """Every unordered pair (item_id < other_id) with score >= threshold; empty vectors have none."""
    _check(threshold)
    items = with_twins(vectors)
    between = similar_vectors(items.where("item_id = first_id"), threshold, list_size)
    twins = items.groupBy("first_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        F.col("first_id").alias("item_id"), F.col("first_id").alias("other_id"), F.lit(1.0).alias("score"))
    pairs = between.unionByName(twins).withColumnsRenamed({"item_id": "a", "other_id": "b"})
    left = items.select(F.col("first_id").alias("a"), F.col("item_id").alias("left_id"))
    right = items.select(F.col("first_id").alias("b"), F.col("item_id").alias("right_id"))
    return pairs.join(left, "a").join(right, "b").where("a != b or left_id < right_id").select(
        F.least("left_id", "right_id").alias("item_id"), F.greatest("left_id", "right_id").alias("other_id"), "score")


def similarity_links(vectors: DataFrame, threshold: float = 0.9, list_size: int = LIST_SIZE) -> DataFrame:
    """(item_id, other_id): links that connect the same items as ``cosine_pairs``, at most one for each copy.

    Equal vectors are linked to the first of them and not to each other.
    """
    _check(threshold)
    items = with_twins(vectors)
    twins = items.where("item_id != first_id").select("item_id", F.col("first_id").alias("other_id"))
    return similar_vectors(items.where("item_id = first_id"), threshold, list_size).select("item_id", "other_id").unionByName(twins)


def _check(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
