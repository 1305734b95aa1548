"""Jobs over the message topic as a table (``recipe_messages``: key, value, topic, partition,
offset, timestamp, timestampType): decoding payloads and cutting count batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import batches as bt
from larder.sources.tables import read_table


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recipe_messages")


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """partition, offset, decodable, title, items for every message."""
    return bt.decode_messages(_messages(spark, root)).select(
        "partition", "offset", "decodable", "title", "items"
    )


def batch_by_count(spark: SparkSession, root: str, size: int = bt.BATCH_SIZE) -> DataFrame:
    """partition, offset, batch_id of every decodable message, in (partition, offset) order."""
    return bt.batch_by_count(_messages(spark, root), size).select("partition", "offset", "batch_id")


def cap_batches(
    spark: SparkSession, root: str, size: int = bt.BATCH_SIZE, max_batches: int = bt.MAX_BATCHES
) -> DataFrame:
    """The decodable messages of the first `max_batches` count batches."""
    batched = bt.batch_by_count(_messages(spark, root), size)
    return bt.cap_batches(batched, max_batches).select("partition", "offset", "batch_id")


def flush_tail(
    spark: SparkSession, root: str, size: int = bt.BATCH_SIZE, keep_partial: bool = True
) -> DataFrame:
    """batch_id, rows, full, first_partition, first_offset of every count batch."""
    batched = bt.batch_by_count(_messages(spark, root), size, keep=("partition", "offset"))
    return bt.batch_report(batched, size, keep_partial)
