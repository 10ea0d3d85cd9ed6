"""A catalogue and its neighbour index that take in new rows without being built anew.

New items are numbered on from the earlier ones and compared with all; an
earlier item is only compared with the new ones.  The vocabulary stays that of
the first version, so scores between earlier items don't change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from likeness.operators import catalog as cat
from likeness.operators import similarity, vectors
from likeness.sources import storage
from likeness.workspace import table_versions


class IndexStore:
    """Catalogue, vectors and ``k`` neighbours of each item under ``root``.

    A version is a folder with the items it added and the whole neighbour table,
    which is written last.  An update that breaks off leaves the version before
    it in place, and the next update does its work again.
    """

    def __init__(self, spark: SparkSession, root: str, k: int = 15):
        self.spark, self.root, self.k = spark, root.rstrip("/"), k

    def _versions(self) -> tuple[list[str], int]:
        return table_versions(self.spark, self.root, "neighbors")

    def _added(self, versions: list[str], table: str) -> DataFrame:
        """The rows that all ``versions`` added to ``table``."""
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(f"{v}/{table}") for v in versions])

    def catalog(self) -> DataFrame:
        return self._added(self._versions()[0], "catalog")

    def vectors(self) -> DataFrame:
        return self._added(self._versions()[0], "vectors")

    def neighbors(self) -> DataFrame:
        return storage.read_neighbors(self.spark, f"{self._versions()[0][-1]}/neighbors")

    def update(self, movies: DataFrame, credits: DataFrame) -> DataFrame:
        """Take in all pairs of ``movies`` and ``credits`` that the store lacks; return the neighbours.

        Both hold all rows, as a new row may share its title with an earlier
        one.  Rows that are gone stay in the store.  Without new pairs, no table is written.
        """
        complete, highest = self._versions()
        target = f"{self.root}/v{highest + 1:08d}"
        items = cat.assign_item_ids(movies, credits, self._added(complete, "items") if complete else None)
        if complete and items.isEmpty():
            return self.neighbors()
        items.write.parquet(f"{target}/items")
        items = self.spark.read.parquet(f"{target}/items")
        storage.write_catalog(cat.catalog_of(items, movies, credits), f"{target}/catalog")
        counts = vectors.term_counts(vectors.item_terms(storage.read_catalog(self.spark, f"{target}/catalog")))
        if not complete:
            storage.write_vocabulary(vectors.fit_vocabulary(counts), f"{target}/vocabulary")
        vocabulary = storage.read_vocabulary(self.spark, f"{(complete or [target])[0]}/vocabulary")
        vectors.count_vectors(items, counts, vocabulary).write.parquet(f"{target}/vectors")
        added = self.spark.read.parquet(f"{target}/vectors")
        if complete:
            earlier = self._added(complete, "vectors")
            known = self.neighbors().select("item_id", "neighbor_id", "score")
            closer = similarity.neighbors_among(earlier, added, self.k).select("item_id", "neighbor_id", "score")
            of_earlier = similarity.best_ranked(known.unionByName(closer), self.k)
            found = of_earlier.unionByName(similarity.neighbors_among(added, earlier.unionByName(added), self.k))
        else:
            found = similarity.top_k_neighbors(added, self.k)
        storage.write_neighbors(found, f"{target}/neighbors")
        return self.neighbors()
