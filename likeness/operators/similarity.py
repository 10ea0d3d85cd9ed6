"""Exact cosine similarity of items with all other items, blocked.

Seeds, the items whose neighbours are wanted, and items are hashed into
blocks.  Each block of seeds meets each block of items in a group of bounded
size, whatever the data, which is scored in NumPy: terms that many items have
by a matrix product, all others through the lists of the items that have them.
A group emits only k candidates for each seed, never all its pairs, and the
final top-k of a seed is over k candidates from each block of items.

Zero scores need no special path: every pair meets in some group, so items with
few similar items are filled up with zero-score items in id order, exactly as a
full sort would.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from likeness.functions.cosine_kernel import seed_candidates

BLOCK_SIZE = 16384
#: Blocks of items are this many times as large as blocks of seeds: each adds k candidates for every seed.
ITEMS_PER_SEED = 4

_TOPK_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("neighbor_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def top_k_neighbors(vectors: DataFrame, k: int = 15, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Best ``k`` other items per item: (item_id, neighbor_id, rank, score).

    Ranked by score descending, then neighbor_id ascending; zero scores are
    kept, only the item itself is excluded.
    """
    return neighbors_among(vectors, vectors, k, block_size)


def neighbors_of(vectors: DataFrame, seeds: DataFrame, k: int = 15, block_size: int = BLOCK_SIZE) -> DataFrame:
    """As ``top_k_neighbors``, but only for the items whose ids ``seeds`` holds.

    ``seeds`` is read twice: store it first.
    """
    wanted = seeds.select("item_id").distinct()
    return neighbors_among(vectors.join(wanted, "item_id", "left_semi"), vectors, k, block_size)


def neighbors_among(seeds: DataFrame, vectors: DataFrame, k: int = 15, block_size: int = BLOCK_SIZE) -> DataFrame:
    """The best ``k`` of ``vectors`` for each vector of ``seeds``, itself excluded.

    Blocks of seeds meet blocks of items, so the work grows with the seeds and
    not with the square of the items.
    """
    item_blocks = max(1, math.ceil(vectors.count() / (ITEMS_PER_SEED * block_size)))
    # Enough blocks of seeds to keep every core busy, even for few items.
    asked_for, cores = seeds.count(), seeds.sparkSession.sparkContext.defaultParallelism
    seed_blocks = max(1, math.ceil(asked_for / block_size), min(math.ceil(4 * cores / item_blocks), math.ceil(asked_for / 256)))

    def blocks(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return side.select("item_id", "term_ids", "counts", F.pmod(F.xxhash64("item_id"), F.lit(own_blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    asked = blocks(seeds, "seed_block", seed_blocks, "item_block", item_blocks)
    items = blocks(vectors, "item_block", item_blocks, "seed_block", seed_blocks)
    rows = asked.withColumn("is_seed", F.lit(True)).unionByName(items.withColumn("is_seed", F.lit(False)))
    # One task per pair of blocks; AQE would merge them by their small size.
    pair = (F.col("seed_block") * item_blocks + F.col("item_block")).alias("pair")
    placed = rows.select(pair, "is_seed", "item_id", "term_ids", "counts").repartitionById(seed_blocks * item_blocks, "pair")
    return best_ranked(placed.groupBy("pair").applyInPandas(lambda rows: seed_candidates(rows, k), _TOPK_SCHEMA), k)


def best_ranked(cands: DataFrame, k: int) -> DataFrame:
    """The best ``k`` scored neighbours of each item; each may occur once."""
    w = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("neighbor_id"))
    ranked = cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("item_id", "neighbor_id", F.col("rank").cast("int"), "score")


def exclude_first(neighbors: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Rank every item including the item itself and drop the first entry.

    The self score is 1 for a non-empty vector and 0 for an empty one.  The
    inclusive top k + 1 is a subset of the self row plus the exclusive top
    k + 1, so this only needs ``neighbors`` with at least k + 1 ranks.
    """
    self_rows = vectors.select(
        "item_id",
        F.col("item_id").alias("neighbor_id"),
        F.when(F.size("counts") > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("score"),
    )
    pool = neighbors.where(F.col("rank") <= k + 1).select("item_id", "neighbor_id", "score").unionByName(self_rows)
    w = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("neighbor_id"))
    ranked = pool.withColumn("_r", F.row_number().over(w))
    kept = ranked.where((F.col("_r") >= 2) & (F.col("_r") <= k + 1))
    return kept.select("item_id", (F.col("_r") - 1).cast("int").alias("rank"), "neighbor_id", "score")


def neighbor_titles(neighbors: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the titles of both ends of each neighbour row."""
    titles = catalog.select("item_id", "title")
    out = neighbors.join(titles, "item_id", "left").join(
        titles.select(F.col("item_id").alias("neighbor_id"), F.col("title").alias("neighbor_title")),
        "neighbor_id",
        "left",
    )
    return out.select("item_id", "rank", "title", "neighbor_id", "neighbor_title", "score")


def neighbor_reasons(neighbors: DataFrame, vectors: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(item_id, rank, neighbor_id, reasons): the terms that both items have, the weightiest first.

    A term's weight is the product of its two counts, its part of the dot
    product behind the score.  Equal weights are in code-point order.
    """
    entry = F.explode(F.arrays_zip("term_ids", "counts")).alias("entry")
    named = (vectors.select("item_id", entry).select("item_id", F.col("entry.term_ids").alias("term_id"), F.col("entry.counts").alias("n"))
             .join(vocabulary.select("term_id", "term"), "term_id")
             # At most one entry for each term of the vocabulary.
             .groupBy("item_id").agg(F.map_from_entries(F.collect_list(F.struct("term", "n"))).alias("terms")))
    theirs = named.select(F.col("item_id").alias("neighbor_id"), F.col("terms").alias("their_terms"))
    rows = neighbors.select("item_id", "rank", "neighbor_id").join(named, "item_id", "left").join(theirs, "neighbor_id", "left")
    both = F.array_intersect(F.map_keys("terms"), F.map_keys("their_terms"))
    # Sorted by the negated weight, then by the term.
    weighted = F.array_sort(F.transform(both, lambda t: F.struct(
        (-F.element_at("terms", t) * F.element_at("their_terms", t)).alias("negated"), t.alias("term"))))
    reasons = F.transform(weighted, lambda w: F.struct(w["term"].alias("term"), (-w["negated"]).alias("weight")))
    none = F.array().cast("array<struct<term:string,weight:bigint>>")
    return rows.select("item_id", "rank", "neighbor_id", F.coalesce(reasons, none).alias("reasons"))
