"""Typed searches answered from a saved index as they arrive.

Every batch is answered by the saved catalogue and neighbour table alone.  An answer
depends on nothing but its query, so it doesn't matter how searches fall into batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from likeness.sources.tables import TITLE_QUERIES

ANSWERS = "query_id bigint, matched_title string, rank int, title string, score double"


class BatchTable:
    """A table to which each batch of a stream adds its rows exactly once.

    A batch writes a folder of its own.  One that broke off leaves a folder without a
    success marker, which is never read; one that is replayed after it was finished is
    left out.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def finished(self) -> dict[int, str]:
        """The folder of each finished batch."""
        new_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = new_path(self.root)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return {}
        names = sorted(s.getPath().getName() for s in fs.listStatus(root))
        return {int(name.split("-")[1]): f"{self.root}/{name}" for name in names
                if name.startswith("batch-") and fs.exists(new_path(f"{self.root}/{name}/_SUCCESS"))}

    def add(self, rows: DataFrame, batch: int) -> None:
        if batch not in self.finished():
            rows.write.mode("errorifexists").parquet(f"{self.root}/batch-{batch:010d}-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        folders = list(self.finished().values())
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


def run_searches(spark: SparkSession, source: str, answer: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str,
                 files_per_batch: int | None = None) -> None:
    """Answer every search available now, then stop.

    ``answer`` takes searches (query_id, query, n) and gives the columns of ``ANSWERS``.
    A later run with the same ``sink`` and ``checkpoint`` goes on with new searches.
    """
    reader = spark.readStream.schema(TITLE_QUERIES).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    answers = BatchTable(spark, sink, ANSWERS)

    query = (reader.load(source).writeStream.foreachBatch(lambda batch, number: answers.add(answer(batch), number)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    """(query_id, matched_title, rank, title, score) of all searches answered so far."""
    return BatchTable(spark, sink, ANSWERS).read()
