"""Count batches: numbering rows in arrival order and cutting them into fixed-size batches.

A count batch is a tumbling window by row count, so it needs a global order. Instead of an
unpartitioned window (which would pull every row into one task), the order key is cut into
chunks of bounded width: a chunk holds at most `chunk_width` rows because (partition, offset)
is unique. Rows are numbered inside their chunk with a per-chunk window, and each chunk's
starting number is the running total of the chunk counts before it. Only the chunk counts
(one row per chunk) are ever ordered in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.payloads import decode_payload

CHUNK_WIDTH = 1 << 20
BATCH_SIZE = 10_000
MAX_BATCHES = 3


def number_in_order(
    df: DataFrame,
    group_col: str = "partition",
    order_col: str = "offset",
    out_col: str = "ordinal",
    start: Column | int = 0,
    chunk_width: int = CHUNK_WIDTH,
) -> DataFrame:
    """Number rows 0, 1, 2, ... (plus `start`) in (group_col, order_col) order.

    (group_col, order_col) must be unique. Gaps in order_col do not matter: the number is a
    count of rows, not an offset.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk_width)))
    counts = chunked.groupBy(group_col, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(group_col, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        group_col, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    in_chunk = Window.partitionBy(group_col, "_chunk").orderBy(order_col)
    numbered = chunked.withColumn("_rn", F.row_number().over(in_chunk)).join(
        starts, [group_col, "_chunk"]
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(
        out_col, (F.col("_start") + F.col("_rn") - 1 + start_col).cast("long")
    ).drop("_chunk", "_rn", "_start")


def decode_messages(messages: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Every message with ``decodable, title, items`` (title and items null when undecodable)."""
    decodable, title, items = decode_payload(F.col("value"))
    return messages.select(
        *keep, decodable.alias("decodable"), title.alias("title"), items.alias("items")
    )


def batch_by_count(
    messages: DataFrame,
    size: int = BATCH_SIZE,
    keep: Sequence[str] = ("partition", "offset", "title", "items"),
    start: Column | int = 0,
) -> DataFrame:
    """Decodable messages numbered in (partition, offset) order, with batch_id = number div size.

    Undecodable messages take no place. Columns: `keep`, ``ordinal, batch_id``.
    """
    decoded = decode_messages(messages, keep=("partition", "offset")).where("decodable")
    numbered = number_in_order(decoded, start=start)
    return numbered.select(
        *keep, "ordinal", F.floor(F.col("ordinal") / F.lit(size)).cast("long").alias("batch_id")
    )


def cap_batches(batched: DataFrame, max_batches: int = MAX_BATCHES) -> DataFrame:
    """Keep the first `max_batches` batches; later rows are unused."""
    return batched.where(F.col("batch_id") < max_batches)


def batch_report(batched: DataFrame, size: int = BATCH_SIZE, keep_partial: bool = True) -> DataFrame:
    """One row per batch: batch_id, rows, full, first_partition, first_offset.

    Only the last batch can be short; with keep_partial false it is left out.
    """
    report = batched.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min_by(F.struct("partition", "offset"), "ordinal").alias("first"),
    )
    report = report.select(
        "batch_id",
        "rows",
        (F.col("rows") == size).alias("full"),
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
    )
    return report if keep_partial else report.where("full")


def cumulative_versions(df: DataFrame, versions: int) -> DataFrame:
    """Rows of each growing version v = 1..versions, where v holds every row with batch_id < v.

    Rows are repeated once per version they belong to (a union of all rows, no deduplication).
    """
    first = F.greatest(F.col("batch_id") + 1, F.lit(1)).cast("int")
    return df.where(F.col("batch_id") < versions).withColumn(
        "version", F.explode(F.sequence(first, F.lit(versions).cast("int")))
    )


def write_batches(records: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write records as one folder per batch_id; items are stored as list text.

    CSV uses one dialect for both directions: quotes doubled, multi-line fields, and no
    trimming, so titles keep quotes, backslashes, newlines and padding.
    """
    out = records.withColumn("items", F.to_json("items"))
    writer = out.write.mode("overwrite").partitionBy("batch_id")
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS).option("header", True)
    writer.format(fmt).save(path)


CSV_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_batches(
    spark: SparkSession, path: str, batch_ids: Sequence[int], schema: str, fmt: str = "csv"
) -> DataFrame:
    """Read chosen batches back; the filter on the partition column prunes the other folders."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS).option("header", True)
    return reader.load(path).where(F.col("batch_id").isin(*batch_ids))
