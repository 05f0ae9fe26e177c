"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns its result; ``run`` writes
it as Parquet and gives it to the next stage. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licentia.llm import line_dedup, mixing, packing, quality, queries, simhash
from licentia.sources.warehouse import checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, queries.quality_model(spark, folder), queries.QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier one; every document stays, if only as an empty text."""
    return line_dedup.dedup_lines(docs).drop("lines_removed").withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    groups = simhash.near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DISTANCE)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pick as many documents as the domains' weights allow, up to all words; small sources repeat theirs."""
    mixed = mixing.mix(queries.with_domain(docs), queries.MIX_LEVELS, queries.MIX_WEIGHTS, share=None,
                       max_epochs=queries.MIX_EPOCHS)
    return mixed.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; intermediate tables lie in the session's checkpoint folder."""
    out = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
