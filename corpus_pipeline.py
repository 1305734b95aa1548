"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import packing, quality, simhash, substrings, toxicity
from larder.llm.queries import GOOD_FROM, TOXIC_FROM, tokenizer_file
from larder.sources.tables import read_table, run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality by a model fitted on the labelled ones among them."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score("text", model) >= GOOD_FROM)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic by a classifier fitted on the labelled ones among them."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score("text", model) < TOXIC_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, or any if none has an id.

    Ids may repeat or be null, so a row is told by its place in the files that `docs` is read from.
    """
    place = {"file": F.col("_metadata.file_path"), "row": F.col("_metadata.row_index")}
    rows = docs.select("text", F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", *[c.alias(n) for n, c in place.items()]).alias("key"))
    copies = simhash.near_duplicates(rows, doc_id="key").where("doc_id != component_id").select("doc_id.file", "doc_id.row")
    placed = docs.select(F.struct(*docs.columns).alias("doc"), *[c.alias(n) for n, c in place.items()])
    return placed.join(copies, list(place), "left_anti").select("doc.*")


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier; n_chars follows the text."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    kept = substrings.remove_repeats(docs, carry=others)
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text")} | {c: F.col("carried")[c] for c in others}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select([columns[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all remaining documents in training sequences, with their token ids."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table `documents`, writing each one's result for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
