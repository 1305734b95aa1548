"""Streaming many probes past the rows of their shard in tasks of bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix with one row each."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The batches cut wherever one of the integer or boolean columns `keys` changes."""
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            yield tuple(c[a].item() for c in columns), batch.slice(a, b - a)


def probe(
    held: DataFrame, probes: DataFrame, shards: int,
    build: Callable[[pa.Table], Any], search: Callable[[Any, pa.RecordBatch], pa.RecordBatch], schema: str,
) -> DataFrame:
    """What `search(build(rows of a shard), probes)` finds, for all probes of each shard.

    Both tables have a column `shard` (0 to shards - 1); columns that one lacks are null there. The held rows of a
    shard come before its probes, so a task keeps the held rows of one shard and one batch of probes, however
    many probes there are. Probes of a shard without held rows find nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, index = None, [], None
        for (shard, asks), part in runs(batches, "shard", "asks"):
            if shard != current:
                current, rows, index = shard, [], None
            if not asks:
                rows.append(part)
                continue
            if index is None and rows:
                index, rows = build(pa.Table.from_batches(rows)), []
            if index is not None:
                yield search(index, part)

    both = held.withColumn("asks", F.lit(False)).unionByName(probes.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    return both.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "asks").mapInArrow(run, schema)
