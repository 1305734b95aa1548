"""Partition layout for stages whose work does not follow their input size.

Adaptive execution merges small shuffle partitions by bytes. That suits most stages, but some
inputs are small and expensive: a few megabytes of postings or vectors that each meet thousands
of question sets or candidate rows. For those, the partition count is fixed at the session's
shuffle partition count (or the cluster's parallelism, if larger), which adaptive execution
leaves as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def work_partitions(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """`df` hash-partitioned by `cols` into work_partitions partitions."""
    return df.repartition(work_partitions(df.sparkSession), *cols)
