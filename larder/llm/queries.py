"""The corpus operators with production parameters, over whole tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe, hash_forest, metric_join, packing, quality, shards, simhash, substrings, top_products, toxicity, warc
from larder.sources.tables import read_table, run_dir

TOXIC_FROM, GOOD_FROM = 0.7, 0.5


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document belongs to the third whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _training_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labels").where(~held_out())


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a classifier fitted on the labels that aren't held out."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, _training_labels(spark, root))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def nearest_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, in integers."""
    return top_products.top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def nearest_in_forest(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return hash_forest.nearest_in_forest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 20-word passages that occur earlier.

    The digest is that of the kept words joined by one space, so it doesn't depend on line breaks.
    """
    kept = substrings.remove_repeats(read_table(spark, root, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def link_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal vectors of one label."""
    return metric_join.linked_vectors(read_table(spark, root, "embeddings"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """40 shards of nearly equal bytes."""
    return shards.kd_shards(read_table(spark, root, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most 4 bits."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of sequences of at most 2048 tokens."""
    pieces = packing.pack(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model fitted on the labels that aren't held out."""
    docs = read_table(spark, root, "documents")
    model = quality.fit_quality(docs, _training_labels(spark, root))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    digests = bpe.round_trip_digests("text", tokenizer_file("word_bpe_49k.json"))
    return read_table(spark, root, "documents").select("doc_id", digests.alias("d")).select("doc_id", "d.*")


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it comes back from archives written for this run.

    Length and digest are measured on the payload read back; only revisits, which hold none, have them from their headers.
    """
    path = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), path)
    fields = [f"response.{f}" for f in ("record_type", "head", "payload_digest", "body_bytes", "body_sha1")]
    # taken out of the response before anything else, so that Spark leaves its body out of the shuffle
    captures = warc.assemble(warc.read_records(spark, path)).select("metadata", *fields)
    held = F.col("record_type") == "response"
    return captures.select(
        F.col("metadata")["page"].cast("long").alias("page_id"),
        F.when(held, F.col("body_bytes")).otherwise(F.regexp_extract("head", r"Content-Length: (\d+)", 1).cast("long")).alias("payload_bytes"),
        F.when(held, F.col("body_sha1")).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", F.col("metadata")["refers-to-page"].cast("long").alias("refers_to"))
