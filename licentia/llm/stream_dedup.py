"""Exact deduplication of a growing table of texts, with keyed streaming state.

A stream reads the table's files once each. Its state, kept on disk in a
RocksDB store and never expired, holds for every text digest the largest
document id seen, where that document lies (file and row), and how many rows
had the digest. Later files only update this state; nothing is compared twice.

Equal digests are only a hit. The texts of all hits are then compared byte by
byte: they are grouped by the whole text, so two texts that share a digest
would still get groups of their own. Grouping combines copies before the
shuffle, so a text copied into a third of all rows costs one row for each task.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licentia.sources.warehouse import checkpoint_dir

_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without this every partition's store reserves several MB of disk for logs, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: F.Column) -> F.Column:
    """The text with A-Z in lower case; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def index_texts(spark: SparkSession, path: str, state_dir: str,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bring the digest state in ``state_dir`` up to date with the Parquet files at ``path`` and return it.

    Returns (digest, keep_id, kept_at, copies), one row per digest. A second
    call reads only files that came since; a call that was stopped half-way is
    taken up where it stood.
    """
    exact = f"{path[:-1]}[{path[-1]}]"  # as a pattern, so that the path may also name a single file
    # By default a stream passes over new files that are a week older than the newest one it has read.
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", "100000d").parquet(exact)
    place = F.concat_ws("#", "_metadata.file_path", "_metadata.row_index")
    state = (stream.select(F.sha2(normalised(F.col(text_col)), 256).alias("digest"),
                           F.struct(F.col(id_col).alias("id"), place.alias("place")).alias("held"))
             .groupBy("digest").agg(F.max("held"), F.count(F.lit(1))))
    before = {k: spark.conf.get(k, None) for k in _STORE}
    for k, v in _STORE.items():
        spark.conf.set(k, v)
    try:
        (state.writeStream.outputMode("update").format("noop").option("checkpointLocation", state_dir)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    return spark.read.format("statestore").load(state_dir).select(
        "key.digest", F.col("value.max.id").alias("keep_id"), F.col("value.max.place").alias("kept_at"),
        F.col("value.count").alias("copies"))


def duplicate_texts(spark: SparkSession, path: str, state_dir: str | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the equal texts of the Parquet table at ``path``; the row with the largest id stays.

    Returns one row per row of the table: (``id_col``, keep_id, group_size,
    kept, text_sha256, kept_at), where ``kept_at`` tells file and row of the
    kept copy of a repeated text. NULL texts count as empty ones. A group
    whose ids are all NULL keeps none by id: its keep_id is NULL and its rows
    are marked kept; rows that repeat the kept id are all marked kept.
    """
    state_dir = state_dir or f"{checkpoint_dir(spark)}/digests-{uuid.uuid4().hex}"
    hits = index_texts(spark, path, state_dir, id_col, text_col).where("copies > 1")
    docs = spark.read.parquet(path).select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("norm"))
    docs = docs.withColumn("digest", F.sha2("norm", 256))
    groups = (docs.join(hits.select("digest"), "digest", "left_semi")
              .groupBy("norm").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .withColumn("digest", F.sha2("norm", 256)))
    places = hits.select("digest", "kept_at", F.col("keep_id").alias("held_id"))
    groups = (groups.join(places, "digest")
              .withColumn("kept_at", F.when(F.col("held_id").eqNullSafe(F.col("keep_id")), F.col("kept_at")))
              .drop("held_id").checkpoint())
    one_text_each = groups.groupBy("digest").count().where("count > 1").isEmpty()
    matched = (docs.drop("norm").join(groups.drop("norm"), "digest", "left") if one_text_each
               else docs.join(groups, ["digest", "norm"], "left"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return matched.select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256"), "kept_at")
