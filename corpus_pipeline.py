"""From raw documents to training shards, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written to the shared folder before the next begins.  A run that breaks off loses
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from likeness.llm import decontaminate, mixing, ngram_join, quality, sharding
from likeness.llm.frames import on_documents, written
from likeness.llm.jobs import SHARDS, SOURCE_WEIGHTS, read


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or that a learned rule rejects."""
    labels = read(spark, data_dir, "labels")
    return on_documents(docs, lambda d: quality.judge(d, labels).where("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word runs."""
    return on_documents(docs, ngram_join.keep_one_of_each)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or all of a shorter one."""
    benchmark = read(spark, data_dir, "benchmark")
    return on_documents(docs, lambda d: decontaminate.remove_contaminated(d, benchmark))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop or repeat documents until the sources have their target weights."""
    return on_documents(docs, lambda d: mixing.mixed_documents(d, SOURCE_WEIGHTS))


def shard_assignment(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Append each document's shard; shards are near equal in bytes."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("mixing sources to target weights", source_mixing),
    ("sharding", shard_assignment),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
