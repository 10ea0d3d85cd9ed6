"""Jobs over a corpus folder: each takes (spark, data_dir) and returns a table.

``data_dir`` holds ``documents``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likeness.llm import decontaminate, mixing, ngram_join, quality, repeated_text, secrets, sharding, token_alignment, token_counts
from likeness.llm import text_scores as scoring

#: Shards of a training corpus, and the longest context in tokens.
SHARDS = 40
CONTEXT = 512
#: Sampling weights that sources get in turn.
SOURCE_WEIGHTS = [3, 1, 2]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items found.

    Text of items with a null id counts as benchmark text; the list of items leaves them out.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_text(docs, read(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"]))))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "matches")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes."""
    return mixing.mix(read(spark, data_dir, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed the context."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(read(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    return token_counts.over_context(counted, CONTEXT).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and whether the learned rules keep it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return quality.judge(docs, read(spark, data_dir, "labels")).drop("text")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and place in it, with shards near equal in bytes."""
    placed = sharding.shard_documents(read(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of secrets in each document, and where they are."""
    found = secrets.scan(read(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("findings", lambda s: s["kind"].isin("assign", "access", "hex"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word runs."""
    groups = ngram_join.group_similar(read(spark, data_dir, "documents"), n=3, percent=90)
    return ngram_join.with_smallest_id(groups).select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that 100-byte strings repeat from earlier text, and a digest of the rest."""
    found = repeated_text.remove_repeats(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a word-piece tokenizer cut each document, and how usual its token pairs are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align(read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                    os.path.join(folder, "piece_bpe_32k.model"), digest=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each document under models learnt from nine tenths of them."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    return scoring.score_texts(read(spark, data_dir, "documents"), learn)
