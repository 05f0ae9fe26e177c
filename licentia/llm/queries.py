"""Jobs over a folder of corpus tables, each applying one operator to its whole table.

The tables are ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). Every job takes the session and the folder and returns its full
result; the constants are the parameters used in production.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licentia.llm import (clustering, line_dedup, mixing, neighbours, ngram_scores, packing, quality, secrets, simhash,
                          stream_dedup, url_rules, warc)
from licentia.sources.warehouse import checkpoint_dir

# Sites to let in or keep out; the longest that fits a URL decides.
SITE_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/"))
# Words that mark a URL as unwanted where no site rule decides.
BLOCKED_WORDS = ("adult", "casino", "escort", "gambling", "poker", "porn", "sex", "torrent", "viagra", "warez", "xxx")

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_DISTANCE = 4, 4
NGRAM_WORDS = 3

# The largest source is crawled, the others are curated.
CRAWLED_SOURCES = ("src0",)
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {("crawled",): 1, ("curated",): 3, ("crawled", "en"): 3, ("curated", "en"): 3}
MIX_SHARE, MIX_EPOCHS = 0.5, 4


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern spans, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    counts = {k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in secrets.KINDS}
    return found.select("doc_id", *[counts[k] for k in secrets.PATTERN_KINDS],
                        F.sha2(secrets.span_text(F.col("spans"), secrets.PATTERN_KINDS), 256).alias("base_sha256"),
                        secrets.span_text(F.col("spans")).alias("spans"), counts["random"])


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return stream_dedup.duplicate_texts(spark, f"{folder}/documents.parquet").withColumn(
        "group_size", F.col("group_size").cast("long"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the domain a document's source belongs to."""
    return docs.withColumn("domain", F.when(F.col("source").isin(*CRAWLED_SOURCES), "crawled").otherwise("curated"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents picked for a mixture of half the corpus, by domain, language and source."""
    docs = with_domain(_table(spark, folder, "documents"))
    return mixing.mix(docs, MIX_LEVELS, MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS).select("doc_id", *MIX_LEVELS, "epoch")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_DISTANCE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def wording_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's mean log score under the corpus's own trigram counts."""
    return ngram_scores.backoff_scores(_table(spark, folder, "documents"), order=NGRAM_WORDS)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and whether its URL is let in."""
    rules = [url_rules.site_rule(v, s) for v, s in SITE_RULES] + [url_rules.word_rule("block", w) for w in BLOCKED_WORDS]
    judged = url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", F.when(F.col("site_rule"), F.col("rule")).alias("rule"), "verdict",
                         F.when(~F.col("site_rule"), F.col("rule")).alias("word"))


def held_out(doc_id: F.Column) -> F.Column:
    """A fifth of all documents, by a checksum of the id, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, folder: str) -> quality.AttentionClassifier:
    """The quality classifier, trained on the labelled documents that are not held out."""
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return quality.train(_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and the class it gives."""
    scored = quality.score(_table(spark, folder, "documents"), quality_model(spark, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(_table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return line_dedup.dedup_lines(_table(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as the archives written from the table give it back; equal payloads are stored once.

    The archives lie in the session's checkpoint folder.
    """
    archives = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_records(spark, archives).select(
        warc.page_id("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_id("refers_to").cast("long").alias("refers_to"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding with its cluster and distance."""
    return clustering.cluster(_table(spark, folder, "embeddings"))
