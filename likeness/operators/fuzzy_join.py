"""Fuzzy joins of typed query texts against catalogue titles.

Exact answers need every (query, title) score, but never as rows: distinct
query texts and distinct titles are hashed into blocks, and each (query
block, title block) pair is one cogroup of bounded size scored in NumPy.  A
cogroup emits only what survives -- pairs at or above a cutoff, or each
query's best title in that block -- so the shuffle carries the two inputs
replicated across blocks plus a small candidate table.  The letters that two
texts share bound their score, and only pairs that can still matter are
compared.

Ties between titles go to the title first in code-point order, which is
also Python's string order.  Per-query answers are computed once per
distinct text and joined back to every query row that typed it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from likeness.functions import fuzzy
from likeness.workspace import cut_lineage

QUERY_BLOCK = 4096
TITLE_BLOCK = 32768
#: Of a search for best titles, which returns few rows.
SEARCHED_BLOCK = 65536
#: Queries whose letters are compared with those of all titles of a block at once.
AT_ONCE = 64

_SCHEMA = T.StructType(
    [
        T.StructField("query", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


_EMPTY = pd.DataFrame(
    {"query": pd.Series([], dtype=object), "title": pd.Series([], dtype=object), "score": pd.Series([], dtype="float64")}
)


def _kernel(mode: str, cutoff: float, scorer: str, shared: int = 0):
    def run(qdf: pd.DataFrame, tdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or tdf.empty:
            return _EMPTY.copy()
        found, queries, lowest = [], qdf["text"].tolist(), dict(zip(qdf["text"], qdf["least"]))
        if mode == "near" or (mode != "pairs" and scorer == "ratio" and not shared):
            found, queries = _by_triples(mode, queries, cutoff, lowest, tdf["text"].tolist())
        if not queries:
            return pd.DataFrame(found, columns=["query", "title", "score"]) if found else _EMPTY.copy()
        kind = fuzzy.TitleBlock if scorer == "combined" else fuzzy.TextBlock
        blocks = fuzzy.blocks_by_length(tdf["text"].tolist(), kind)
        for start in range(0, len(queries), AT_ONCE):
            batch = queries[start : start + AT_ONCE]
            bounds = [block.bounds(batch) for block in blocks]
            if shared:
                bounds = [np.where(block.share_piece(batch, shared), of_block, -1) for block, of_block in zip(blocks, bounds)]
            highest = np.array([of_block.max(axis=1) for of_block in bounds])
            for i, q in enumerate(batch):
                least = lowest[q]
                if mode != "pairs":
                    top = None
                    # The most promising texts first: what they reach rules out most others.
                    for b in np.argsort(-highest[:, i]).tolist():
                        reached = -top[0] if top else least
                        if highest[b, i] < reached:
                            break
                        other = blocks[b].best(q, reached, bounds[b][i])
                        top = min(filter(None, (top, other)), default=None)  # the smallest title among equal scores
                    if top is None:
                        continue
                    if mode == "best":
                        found.append((q, top[1], -top[0]))
                        continue
                    least = -top[0]
                for block, of_block in zip(blocks, bounds):
                    rows, scores = block.reaching(q, least, of_block[i])
                    found += [(q, block.texts[r], s) for r, s in zip(rows.tolist(), scores.tolist())]
        return pd.DataFrame(found, columns=["query", "title", "score"]) if found else _EMPTY.copy()

    return run


def _by_triples(mode: str, queries: list[str], cutoff: float, lowest: dict[str, float],
                texts: list[str]) -> tuple[list[tuple], list[str]]:
    """Rows for the queries whose best titles the shared triples of letters tell, and the other queries.

    Mode "near" asks for one good title of each query, which needn't be the best.  In the
    other modes it raises what is ``lowest`` for a query, unless that is above ``cutoff``.
    """
    found, others, triples = [], [], fuzzy.LetterTriples(texts)
    for start in range(0, len(queries), AT_ONCE):
        batch = queries[start : start + AT_ONCE]
        for q, shared in zip(batch, triples.shared(batch)):
            near = triples.promising(q, shared) if lowest[q] <= cutoff else None
            if mode == "near":
                found += [(q, near[1], -near[0])] if near else []
                continue
            lowest[q] = max(lowest[q], -near[0] if near else 0.0)
            reaching = triples.reaching(q, lowest[q], shared)
            if reaching is None:
                others.append(q)
            elif reaching:
                best = min(reaching)
                found += [(q, t, -s) for s, t in (reaching if mode == "ties" else [best]) if s == best[0]]
    return found, others


def _group_count(spark, groups: int) -> int:
    """Partitions for a Python kernel stage: one per group up to a cap.

    The kernel inputs are small next to the work they cause, so the stage is
    hash-partitioned explicitly; AQE would otherwise merge it into a few
    tasks and leave cores idle.
    """
    cap = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism * 4)
    return max(1, min(groups, cap))


def _blocked(queries: DataFrame, titles: DataFrame, mode: str, cutoff: float, scorer: str,
             query_block: int, title_block: int, shared: int = 0) -> DataFrame:
    """(query, title, score) from each pair of blocks.

    ``mode``: "pairs" for all that reach ``cutoff``, "best" for each query's first best
    title of the block if it does, "ties" for all titles as good as that one, "near" for
    any good title.  A column ``least`` of ``queries`` replaces ``cutoff``.  Only titles
    that have ``shared`` letters in a row in common with the query are compared, if given.
    """
    spark = queries.sparkSession
    least = F.col("least") if "least" in queries.columns else F.lit(float(cutoff)).alias("least")
    q = queries.select(F.col("query").alias("text"), least).where(F.col("text").isNotNull()).distinct()
    t = titles.select(F.col("title").alias("text")).where(F.col("text").isNotNull()).distinct()
    tb = max(1, math.ceil(t.count() / title_block))
    # Enough query blocks to keep every core busy even for small inputs.
    want = 2 * spark.sparkContext.defaultParallelism
    qb = max(1, math.ceil(q.count() / query_block), math.ceil(want / tb))
    # Both sides must carry the block keys with one type: hash partitioning
    # of an int and a long with the same value differs.
    q = q.withColumn("qb", F.pmod(F.xxhash64("text"), F.lit(qb)).cast("int")).withColumn(
        "tb", F.explode(F.sequence(F.lit(0), F.lit(tb - 1)))
    )
    t = t.withColumn("tb", F.pmod(F.xxhash64("text"), F.lit(tb)).cast("int")).withColumn(
        "qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))
    )
    n = _group_count(spark, qb * tb)
    q = q.repartition(n, "qb", "tb")
    t = t.repartition(n, "qb", "tb")
    return (
        q.groupBy("qb", "tb")
        .cogroup(t.groupBy("qb", "tb"))
        .applyInPandas(_kernel(mode, cutoff, scorer, shared), _SCHEMA)
    )


def _with_least(texts: DataFrame, titles: DataFrame, cutoff: float, query_block: int, title_block: int) -> DataFrame:
    """(query, least): what the best title of each text scores at least, or ``cutoff`` if that is higher.

    A good title of one block rules out most titles of all blocks.  It is found by plain
    ratio, which no combined score is below.  A single block needs no such search ahead.
    """
    if titles.count() <= title_block:
        return texts
    near = _blocked(texts, titles, "near", cutoff, "ratio", query_block, title_block)
    reached = near.groupBy("query").agg(F.max("score").alias("reached"))
    return cut_lineage(texts.join(reached, "query", "left").select(
        "query", F.greatest(F.lit(float(cutoff)), "reached").alias("least")))


def score_pairs(queries: DataFrame, titles: DataFrame, cutoff: float = 50.0, scorer: str = "ratio",
                query_block: int = QUERY_BLOCK, title_block: int = TITLE_BLOCK) -> DataFrame:
    """(query, title, score) for distinct texts with score >= cutoff."""
    return _blocked(queries, titles, "pairs", cutoff, scorer, query_block, title_block)


def tied_titles(queries: DataFrame, titles: DataFrame, cutoff: float, scorer: str = "ratio",
                query_block: int = QUERY_BLOCK, title_block: int = SEARCHED_BLOCK) -> DataFrame:
    """(query, title, score) for distinct texts: all best titles, and maybe some others with score >= cutoff."""
    texts = cut_lineage(queries.select("query").where(F.col("query").isNotNull()).distinct())
    titles = cut_lineage(titles.select("title").where(F.col("title").isNotNull()).distinct())
    texts = _with_least(texts, titles, cutoff, query_block, title_block)
    return _blocked(texts, titles, "ties", cutoff, scorer, query_block, title_block)


def best_titles(queries: DataFrame, titles: DataFrame, scorer: str = "ratio", query_block: int = QUERY_BLOCK,
                title_block: int = SEARCHED_BLOCK, cutoff: float = 0.0, shared: int = 0) -> DataFrame:
    """Best title per distinct query text, if it scores ``cutoff``: (query, title, score).

    ``shared`` limits the titles to those with so many letters in a row in common with the text.
    Only an equal title scores 100, so texts that are titles need no scoring.
    """
    texts = queries.select("query").where(F.col("query").isNotNull()).distinct()
    titles = cut_lineage(titles.select("title").where(F.col("title").isNotNull()).distinct())
    known = titles.select(F.col("title").alias("query")).where(F.col("title") != "")
    exact = texts.join(known, "query").select("query", F.col("query").alias("title"), F.lit(100.0).alias("score"))
    others = cut_lineage(texts.join(known, "query", "left_anti"))
    if not shared:
        others = _with_least(others, titles, cutoff, query_block, title_block)
    cands = _blocked(others, titles, "best", cutoff, scorer, query_block, title_block, shared)
    # One candidate per title block: bounded per query.
    w = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("title"))
    return cands.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r").unionByName(exact)


def best_match(queries: DataFrame, titles: DataFrame, cutoff: float = 60.0, scorer: str = "ratio",
               **blocks) -> DataFrame:
    """(query_id, query, title, score) for queries whose best title reaches
    ``cutoff``; other queries and null texts are dropped."""
    best = best_titles(queries, titles, scorer, cutoff=cutoff, **blocks).where(F.col("score") >= cutoff)
    return queries.where(F.col("query").isNotNull()).join(best, "query", "inner").select(
        "query_id", "query", "title", "score"
    )


def resolve_text(queries: DataFrame, titles: DataFrame, cutoff: float = 50.0, scorer: str = "ratio",
                 **blocks) -> DataFrame:
    """(query_id, resolved, matched, score): the best title when it reaches
    ``cutoff``, else the raw text; score 0 when there are no titles."""
    best = best_titles(queries, titles, scorer, **blocks)
    q = queries.where(F.col("query").isNotNull())
    j = q.join(best, "query", "left")
    score = F.coalesce(F.col("score"), F.lit(0.0))
    matched = score >= F.lit(cutoff)
    return j.select(
        "query_id",
        F.when(matched, F.col("title")).otherwise(F.col("query")).alias("resolved"),
        matched.alias("matched"),
        score.alias("score"),
    )


def blocked_best_match(queries: DataFrame, titles: DataFrame, cutoff: float = 60.0, n: int = 3) -> DataFrame:
    """Best title per query among the titles that share a character n-gram with it.

    A title that shares none is missed unless it equals the query, so this is an
    approximate operator; scores of the returned pairs are exact.
    """
    return best_match(queries, titles, cutoff, shared=n)
