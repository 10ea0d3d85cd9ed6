"""Detail cards kept up to date from newly landed responses.

A store holds the current responses and the cards made from them, version by version.
An update recomputes only the cards that a new response can change: those of the titles
searched, and those whose first search hit is a movie fetched anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likeness.operators import cards, enrich
from likeness.sources.payloads import latest_per_key
from likeness.sources.tables import DETAIL_PAYLOADS, SEARCH_PAYLOADS
from likeness.workspace import table_versions

CHANGES = "title string, change string, changed_columns array<string>"


def newer_responses(landed: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """The latest landed response of each key, if it replaces the current one."""
    held = current.select(key, F.struct("fetched_at", F.col("body").isNotNull(), "body").alias("_held"))
    made = F.struct("fetched_at", F.col("body").isNotNull(), "body")
    joined = latest_per_key(landed, key).join(held, key, "left")
    return joined.where(F.col("_held").isNull() | (made > F.col("_held"))).drop("_held")


def card_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Append to each new card ``change`` ('new', 'changed' or null) and ``changed_columns``."""
    columns = [c for c in new.columns if c not in ("title", "hit_id")]
    before = old.select("title", F.struct("hit_id", *columns).alias("_old"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in columns]))
    joined = new.join(before, "title", "left")
    is_new = F.col("_old").isNull()
    return joined.select(
        *new.columns, F.when(is_new, "new").when(F.size(changed) > 0, "changed").alias("change"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
        (~F.col("hit_id").eqNullSafe(F.col("_old.hit_id"))).alias("other_hit"))


class CardStore:
    """Current responses and cards under ``root``, for one catalogue.

    A version is a folder that is complete once its cards are written, as they come
    last.  An update that breaks off leaves the version before it in place, and the
    next update does its work again.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        self.spark, self.root, self.catalog = spark, root.rstrip("/"), catalog

    def versions(self) -> tuple[list[str], int]:
        """The complete versions in order, and the highest number of any version."""
        return table_versions(self.spark, self.root, "cards")

    def cards(self) -> DataFrame:
        """The current cards, with ``hit_id``, the movie that each takes its details from."""
        return self.spark.read.parquet(f"{self.versions()[0][-1]}/cards")

    def update(self, searches: DataFrame, details: DataFrame) -> DataFrame:
        """Take in landed responses; return (title, change, changed_columns) of new and changed cards.

        Responses that the store holds already, and older ones, change nothing.  If
        there are no others, no table is written.
        """
        complete, highest = self.versions()
        target = f"{self.root}/v{highest + 1:08d}"
        landed = {"searches": (searches, "title", SEARCH_PAYLOADS), "details": (details, "id", DETAIL_PAYLOADS)}
        held, fresh = {}, {}
        for name, (rows, key, schema) in landed.items():
            held[name] = self.spark.read.schema(schema).parquet(f"{complete[-1]}/{name}") if complete else self.spark.createDataFrame([], schema)
            newer_responses(rows, held[name], key).write.parquet(f"{self.root}-landed/v{highest + 1:08d}/{name}")
            fresh[name] = self.spark.read.schema(schema).parquet(f"{self.root}-landed/v{highest + 1:08d}/{name}")
        if complete and all(rows.isEmpty() for rows in fresh.values()):
            return self.spark.createDataFrame([], CHANGES)
        current = {}
        for name, (_, key, schema) in landed.items():
            kept = held[name].join(fresh[name], key, "left_anti").select(*schema.fieldNames())
            kept.unionByName(fresh[name]).write.parquet(f"{target}/{name}")
            current[name] = self.spark.read.schema(schema).parquet(f"{target}/{name}")

        titles = fresh["searches"].select("title")
        if complete:
            old = self.spark.read.parquet(f"{complete[-1]}/cards")
            touched = old.join(fresh["details"].select(F.col("id").alias("hit_id")), "hit_id", "left_semi")
            titles = titles.unionByName(touched.select("title")).distinct()
        else:
            titles = enrich.card_titles(self.catalog, titles)
        made = cards.title_cards(titles, self.catalog.join(titles, "title", "left_semi"), current["searches"], current["details"], keep_hit=True)
        if not complete:
            old = made.limit(0)
        card_changes(made, old).write.parquet(f"{target}/made")
        judged = self.spark.read.parquet(f"{target}/made")
        moved = judged.where("change IS NOT NULL OR other_hit").select(*old.columns)
        old.join(moved.select("title"), "title", "left_anti").select(*old.columns).unionByName(moved).write.parquet(f"{target}/cards")
        return judged.where("change IS NOT NULL").select("title", "change", "changed_columns")
