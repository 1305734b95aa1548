"""Ingest: from the recipe source to published messages.

Order of steps, which affects results: take the first `max_rows` source rows (before any row is
rejected), drop rows whose title or list text is null (only a true null is missing), parse the
list text strictly, and publish one JSON message per surviving row. Rows whose list text does
not parse are set aside with their row number, so that the loss is visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.listtext import parse_list_text
from larder.functions.payloads import encode_payload
from larder.operators import records as rc
from larder.sources.recipes import SOURCE_SCHEMA
from larder.sources.tables import run_dir
from larder.sources.topic import publish_messages

MAX_ROWS = 30_005


def read_source(spark: SparkSession, root: str) -> DataFrame:
    """The source table under its declared schema."""
    return spark.read.schema(SOURCE_SCHEMA).parquet(f"{root.rstrip('/')}/recipe_source.parquet")


def select_records(spark: SparkSession, root: str) -> DataFrame:
    """record_id (= row_no), title, items_text of every source row."""
    return rc.select_records(read_source(spark, root))


def drop_incomplete(spark: SparkSession, root: str, null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """row_no, title, ner of source rows with both title and list text present."""
    return rc.drop_incomplete(read_source(spark, root), ["title", "ner"], null_tokens).select(
        "row_no", "title", "ner"
    )


def take_first(spark: SparkSession, root: str, n: int = MAX_ROWS) -> DataFrame:
    """The n source rows lowest in row_no, whatever their content."""
    return rc.take_first(read_source(spark, root).select("row_no", "title", "ner"), "row_no", n)


def _complete(spark: SparkSession, root: str) -> DataFrame:
    return rc.drop_incomplete(read_source(spark, root).select("row_no", "title", "ner"), ["title", "ner"])


def parse_lists_strict(spark: SparkSession, root: str) -> DataFrame:
    """row_no, items of complete source rows whose list text is valid."""
    parsed, _ = rc.parse_lists_strict(_complete(spark, root), "ner")
    return parsed.select("row_no", "items")


def rejected_list_report(spark: SparkSession, root: str) -> DataFrame:
    """row_no, ner of complete source rows whose list text is not a valid list."""
    _, rejected = rc.parse_lists_strict(_complete(spark, root), "ner")
    return rejected.select("row_no", "ner")


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """row_no, value: the JSON payload of every parsed source row."""
    parsed, _ = rc.parse_lists_strict(_complete(spark, root), "ner")
    return parsed.select("row_no", encode_payload(F.col("title"), F.col("items")).alias("value"))


def ingest_counts(spark: SparkSession, root: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """read_rows, complete_rows, published_rows, rejected_rows of the ingest path, in one pass."""
    head = rc.take_first(read_source(spark, root).select("row_no", "title", "ner"), "row_no", max_rows)
    complete = F.col("title").isNotNull() & F.col("ner").isNotNull()
    flags = head.select(
        complete.alias("complete"),
        (complete & parse_list_text(F.col("ner")).isNotNull()).alias("published"),
    )
    counts = flags.agg(
        F.count(F.lit(1)).cast("long").alias("read_rows"),
        F.count_if("complete").cast("long").alias("complete_rows"),
        F.count_if("published").cast("long").alias("published_rows"),
    )
    return counts.withColumn("rejected_rows", F.col("complete_rows") - F.col("published_rows"))


def stage_ingest(raw: DataFrame, folder: str, max_rows: int = MAX_ROWS) -> tuple[DataFrame, DataFrame]:
    """Cap, drop incomplete rows and parse strictly, writing the outcome once, split by status.

    Returns (published rows ``row_no, title, items``, rejected rows ``row_no, ner``), both read
    back from `folder`, so later steps never re-parse the source.
    """
    head = rc.take_first(raw.select("row_no", "title", "ner"), "row_no", max_rows)
    complete = rc.drop_incomplete(head, ["title", "ner"])
    parsed = rc.with_parsed_list(complete, "ner").withColumn(
        "status", F.when(F.col("items").isNotNull(), F.lit("published")).otherwise(F.lit("rejected"))
    )
    parsed.write.mode("overwrite").partitionBy("status").parquet(folder)
    staged = raw.sparkSession.read.parquet(folder)
    published = staged.where(F.col("status") == "published").select("row_no", "title", "items")
    rejected = staged.where(F.col("status") == "rejected").select("row_no", "ner")
    return published, rejected


def ingest_recipe_file(
    spark: SparkSession, root: str, max_rows: int = MAX_ROWS, topic_format: str = "parquet", folder: str | None = None
) -> DataFrame:
    """Run the ingest path on the source and publish to the topic `topic` under `folder`, by default a new one in the shared folder.

    Returns the published rows: row_no, title (exactly as stored), items (parsed, nulls kept). Their number is reported in the
    table `report` (published_rows, rejected_rows) beside the topic; rejected rows are kept in `staged`.
    """
    folder = folder or run_dir(spark, "ingest")
    published, rejected = stage_ingest(read_source(spark, root), f"{folder}/staged", max_rows)
    messages = published.select("row_no", encode_payload(F.col("title"), F.col("items")).alias("value"))
    publish_messages(messages, f"{folder}/topic", fmt=topic_format)
    counts = [(published.count(), rejected.count())]
    spark.createDataFrame(counts, "published_rows long, rejected_rows long").coalesce(1).write.parquet(f"{folder}/report")
    return published


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

SELECT_RECORDS_SQL = "SELECT row_no AS record_id, title, ner AS items_text FROM recipe_source"

DROP_INCOMPLETE_SQL = """
SELECT row_no, title, ner FROM recipe_source WHERE title IS NOT NULL AND ner IS NOT NULL"""

TAKE_FIRST_SQL = "SELECT row_no, title, ner FROM recipe_source ORDER BY row_no LIMIT 30005"
