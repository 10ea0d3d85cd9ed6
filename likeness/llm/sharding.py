"""Spread documents over shards of nearly equal size through fixed virtual slots.

A record's hash decides its slot for good.  A small map, stored by version, sends
slots to shards.  Rebalancing edits the map: slots move only where a shard has
grown too large or new shards have come, and their records follow.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from likeness.llm.frames import written

#: Virtual slots of each shard, which keep the shards' sizes close, and the fewest slots.
SLOTS_PER_SHARD = 100
LEAST_SLOTS = 4096
#: Bytes that each record takes besides its text.
RECORD_BYTES = 16


def record_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def virtual_slot(*key: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """(virtual_slot, size, records): the sums of each slot that holds any record."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("records"))


def slot_count(shards: int, slots: int | None, map_folder: str | None) -> int:
    """The number of slots: as given, or enough for the number of shards.

    A stored map holds for one number of slots, so it must be given with one: the
    number of shards may grow.
    """
    if slots is None and map_folder is not None:
        raise ValueError("a stored map needs a fixed number of slots")
    return slots or max(LEAST_SLOTS, SLOTS_PER_SHARD * shards)


def edit_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """(virtual_slot, shard) for every slot in ``sizes``, near equal in bytes.

    A slot stays where the ``current`` map has it as long as its shard, filled
    from the largest slot down, is within the mean size.  The others, and those
    without a shard, go one by one, largest first, to the shard that is lightest
    at that moment.  Both tables have one row for each slot, whatever the corpus,
    so they are handled where the job starts.
    """
    shard_of = {r.virtual_slot: r.shard for r in current.collect()} if current is not None else {}
    slots = sorted((-r["size"], r.virtual_slot) for r in sizes.select("virtual_slot", "size").collect())
    mean = -sum(size for size, _ in slots) / shards
    placed, moving, filled, loads = [], [], [0] * shards, [0] * shards
    for size, slot in slots:
        shard = shard_of.get(slot, shards)
        if shard < shards:
            filled[shard] -= size
        if shard < shards and filled[shard] <= mean:
            loads[shard] -= size
            placed.append((slot, shard))
        else:
            moving.append((size, slot))
    lightest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(lightest)
    for size, slot in moving:
        load, shard = lightest[0]
        heapq.heapreplace(lightest, (load - size, shard))
        placed.append((slot, shard))
    return sizes.sparkSession.createDataFrame(placed, "virtual_slot int, shard int")


def save_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Store a new version of the map; an existing version is never overwritten."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def _stored_versions(spark: SparkSession, path: str) -> tuple[list[int], int]:
    """The finished versions of a stored map, and the highest number of any version."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = new_path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return [], 0
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    versions = sorted(int(name.removeprefix("version=")) for name in names if name.startswith("version="))
    return [v for v in versions if fs.exists(new_path(f"{path}/version={v}/_SUCCESS"))], max(versions, default=0)


def next_map(sizes: DataFrame, shards: int, map_folder: str | None = None) -> DataFrame:
    """Edit the latest map in ``map_folder`` and store the result there as the next version.

    Slots that hold no record now keep their shard for later ones.  Without a
    folder, or with an empty one, the map is made anew.
    """
    if map_folder is None:
        return written(edit_map(sizes, shards), "shard_map/version=1")
    spark, sizes = sizes.sparkSession, written(sizes, "slot_sizes")
    finished, highest = _stored_versions(spark, map_folder)
    if finished:
        current = load_map(spark, map_folder, finished[-1])
        unused = current.join(sizes, "virtual_slot", "left_anti").where(F.col("shard") < shards)
        edited = edit_map(sizes, shards, current).unionByName(unused)
    else:
        edited = edit_map(sizes, shards)
    save_map(edited, map_folder, highest + 1)  # a write that failed keeps its number
    return load_map(spark, map_folder, highest + 1)


def place(records: DataFrame, sizes: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Append ``shard`` and ``slot``, each record's place in its shard, from 0 without gaps.

    Places follow the virtual slots of a shard, then ``order``.  Only records of
    one virtual slot are ever sorted together.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(slot_map, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("first_place"))
    within_slot = Window.partitionBy("virtual_slot").orderBy(*order)
    return (records.withColumn("place", F.row_number().over(within_slot) - 1)
            .join(F.broadcast(starts), "virtual_slot")  # one row for each slot
            .withColumn("slot", F.col("first_place") + F.col("place")).drop("place", "first_place"))


def shard_documents(docs: DataFrame, shards: int, slots: int | None = None, map_folder: str | None = None) -> DataFrame:
    """One row for each document: doc_id, size, text_crc32, virtual_slot, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 16.  The slot depends on id and text,
    so copies under other ids spread out, while rows that are equal in both share
    one.  Null ids and null texts count as values of their own; ``text_crc32`` of a
    null text is that of an empty one.

    With a ``map_folder``, slots stay in the shards of its latest map unless these
    have grown too large.  A folder serves one number of ``slots``, which must be given.
    """
    slots = slot_count(shards, slots, map_folder)
    records = written(docs.select(
        "doc_id", record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        virtual_slot(F.col("doc_id"), F.col("text"), slots=slots).alias("virtual_slot")), "shard_records")
    sizes = slot_sizes(records)
    slot_map = next_map(sizes, shards, map_folder)
    return place(records, sizes, slot_map, ["doc_id", "text_crc32", "size"])


def assign_shards(docs: DataFrame, shards: int, slots: int | None = None, map_folder: str | None = None) -> DataFrame:
    """Append ``shard`` to the documents, replacing a column of that name; all others stay.

    ``slots`` and ``map_folder`` are as in ``shard_documents``.
    """
    slot = virtual_slot(F.col("doc_id"), F.col("text"), slots=slot_count(shards, slots, map_folder))
    sizes = slot_sizes(docs.select(slot.alias("virtual_slot"), record_size(F.col("text")).alias("size")))
    slot_map = next_map(sizes, shards, map_folder)
    held = docs.drop("shard").select(F.struct("*").alias("document"), slot.alias("virtual_slot"))
    return held.join(F.broadcast(slot_map), "virtual_slot").select("document.*", "shard")
