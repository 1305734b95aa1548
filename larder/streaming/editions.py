"""The current edition of every titled recipe on a topic, kept up to date as messages arrive.

Each micro-batch is reduced to one row per title: its latest edition and how many there were. These
rows are added to the stored table in a folder of the micro-batch, which a replay overwrites. Readers merge the
rows of a title. Latest edition and count can be merged in any order, so late messages and the cut into
micro-batches make no difference, and what is stored before is never rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.payloads import decode_payload
from larder.sources.tables import read_written

STORED = "title string, latest struct<timestamp:timestamp,partition:int,offset:long,items:array<string>>, editions long, epoch long"


def _latest(edition: str) -> Column:
    """The edition with the latest timestamp, then the highest partition and offset."""
    return F.max_by(edition, F.struct(f"{edition}.timestamp", f"{edition}.partition", f"{edition}.offset")).alias("latest")


def follow_editions(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Bring the table of current recipes up to date with all messages that are there, going on from the checkpoint.

    Messages without a title or without a list of strings and nulls change nothing.
    """
    _, title, items = decode_payload(F.col("value"))
    edition = F.struct("timestamp", "partition", "offset", items.alias("items"))
    usable = stream.select(title.alias("title"), edition.alias("edition")).where("title is not null and edition.items is not null")

    def write_epoch(epoch_df: DataFrame, epoch: int) -> None:
        per_title = epoch_df.groupBy("title").agg(_latest("edition"), F.count("*").alias("editions"))
        per_title.write.mode("overwrite").parquet(f"{table}/epoch={epoch}")

    query = usable.writeStream.foreachBatch(write_epoch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """title, items, partition, offset of each title's current edition, and its number of editions."""
    merged = read_written(spark, table, STORED).groupBy("title").agg(_latest("latest"), F.sum("editions").alias("editions"))
    return merged.select("title", "latest.items", "latest.partition", "latest.offset", "editions")
