"""The whole pipeline over a small corpus with a column of its own."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from likeness.llm import decontaminate, jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    made = str(tmp_path_factory.mktemp("corpus"))
    for name in ("benchmark", "labels"):
        jobs.read(spark, data_dir("sf0.001"), name).write.parquet(f"{made}/{name}.parquet")
    docs = jobs.read(spark, data_dir("sf0.001"), "documents")
    docs.withColumn("virtual_slot", F.concat(F.lit("given "), "doc_id")).write.parquet(f"{made}/documents.parquet")
    return made


def test_every_stage_takes_effect_and_keeps_the_columns(spark, folder):
    given = {r.doc_id: r for r in jobs.read(spark, folder, "documents").collect()}
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*jobs.read(spark, folder, "documents").columns, "shard"]
    kept = result.collect()
    assert kept and all(r[:-1] == tuple(given[r.doc_id]) and 0 <= r.shard < jobs.SHARDS for r in kept)
    failed = {r.doc_id for r in jobs.quality_verdicts(spark, folder).where("NOT kept").collect()}
    ids = {r.doc_id for r in kept}
    assert failed and not failed & ids
    # Rows may repeat to reach a weight, but no text stays under two ids.
    assert max(Counter(given[i].text for i in ids).values()) == 1
    found = decontaminate.find_benchmark_text(result.select("doc_id", "text"), jobs.read(spark, folder, "benchmark"))
    assert found.where("n_hit > 0").count() == 0
