"""Compare replicas of archived records with Merkle trees.

Each segment file gets a tree over ranges of its offsets: a leaf range hashes the
records that begin in it, in order, and each node above hashes its ranges below.
Two replicas are compared from the roots; only branches that differ are followed
down, to the very records that were changed, lost or added.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeness.llm.frames import written

#: Bytes of a segment that a leaf range covers.
RANGE_BYTES = 1 << 20
#: Ranges that a node joins.
FANOUT = 16


def record_digests(records: DataFrame) -> DataFrame:
    """(segment, offset, digest): the SHA-256 of each record's bytes; null counts as empty."""
    return records.select("segment", F.col("offset").cast("long").alias("offset"), F.sha2(
        F.coalesce(F.col("record").cast("binary"), F.lit("").cast("binary")), 256).alias("digest"))


def level(digests: DataFrame, height: int, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """(segment, node, hash) of all nodes at a height; leaf ranges have height 0."""
    nodes = digests.groupBy("segment", F.floor(F.col("offset") / range_bytes).alias("node")).agg(
        F.array_sort(F.collect_list(F.struct("offset", "digest"))).alias("below"))
    for _ in range(height):
        nodes = nodes.select("segment", "node", _hash().alias("hash")).groupBy(
            "segment", F.floor(F.col("node") / fanout).alias("node")).agg(
            F.array_sort(F.collect_list(F.struct("node", "hash"))).alias("below"))
    return nodes.select("segment", "node", _hash().alias("hash"))


def _hash():
    return F.sha2(F.to_json("below"), 256)


def _differing(left: DataFrame, right: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys whose value differs between the sides or is on one side only."""
    both = left.withColumnRenamed(value, "left_value").join(right.withColumnRenamed(value, "right_value"), keys, "full")
    return both.where("NOT (left_value <=> right_value)")


def locate_differences(left: DataFrame, right: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """(segment, offset, status, left_digest, right_digest) of records that differ.

    Both sides have (segment, offset, record).  ``status`` is ``changed``, or
    ``missing`` or ``added`` as seen from the left side.  Records repeated at one
    offset are compared as a sorted list, joined by commas.  Records without a
    segment or an offset have no place to compare and are left out.  Two equal
    or empty replicas give no rows.
    """
    sides = [written(record_digests(side.where("segment IS NOT NULL AND offset IS NOT NULL")), "record_digests")
             for side in (left, right)]
    reach = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    height = max(0, math.ceil(math.log(reach // range_bytes + 1, fanout)))
    suspects = None
    for h in range(height, -1, -1):
        nodes = [level(_under(side, suspects, range_bytes * fanout ** (h + 1)), h, range_bytes, fanout) for side in sides]
        suspects = written(_differing(*nodes, ["segment", "node"], "hash").select("segment", "node"), "differing_ranges")
    records = [_under(side, suspects, range_bytes).groupBy("segment", "offset").agg(
        F.array_join(F.array_sort(F.collect_list("digest")), ",").alias("digest")) for side in sides]
    return _differing(*records, ["segment", "offset"], "digest").select(
        "segment", "offset",
        F.when(F.col("right_value").isNull(), "missing").when(F.col("left_value").isNull(), "added").otherwise("changed").alias("status"),
        F.col("left_value").alias("left_digest"), F.col("right_value").alias("right_digest"))


def _under(digests: DataFrame, suspects: DataFrame | None, node_bytes: int) -> DataFrame:
    """The records below nodes that differ; all of them before the first comparison."""
    if suspects is None:
        return digests
    return (digests.withColumn("node", F.floor(F.col("offset") / node_bytes))
            .join(suspects, ["segment", "node"], "left_semi").drop("node"))
