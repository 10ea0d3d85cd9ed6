"""Groups of items whose tags are nearly the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeness.operators import components, threshold_join


def near_duplicate_groups(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(item_id, group_id, size) for items linked to at least one other item
    by a chain of pairs scoring at least ``threshold``."""
    edges = threshold_join.similarity_links(vectors, threshold)
    comps = components.connected_components(edges, "item_id", "other_id")
    sized = components.component_sizes(comps)
    return sized.select(F.col("node").alias("item_id"), F.col("component").alias("group_id"), "size")
