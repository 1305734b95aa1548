"""Comparing the rows of many cells with one another in tasks of bounded size.

Small cells are pooled; a cell of more than `block` rows is cut into blocks, and each pair of its
blocks becomes a group of its own, so that no task holds a whole hot cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["pool", "block_i", "block_j"]


def spread(rows: DataFrame, cell: str, key: str, block: int) -> DataFrame:
    """Add the columns of GROUP and `own_block` to rows that have a cell and a distinct key."""
    sizes = rows.groupBy(cell).agg(F.count("*").alias("in_cell"))
    total = sizes.agg(F.sum("in_cell")).first()[0] or 0
    large = sizes.where(F.col("in_cell") > block).select(cell, F.ceil(F.col("in_cell") / block).cast("int").alias("blocks"))
    pools = max(1, total // (2 * block))
    blocks = F.coalesce("blocks", F.lit(1))
    return (
        rows.join(large, cell, "left")
        .withColumn("own_block", F.pmod(F.xxhash64(F.lit("block"), key), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("pool", F.pmod(F.xxhash64(F.lit("pool"), cell), F.lit(pools)).cast("int"))
        .withColumn("block_i", F.least("own_block", "other"))
        .withColumn("block_j", F.greatest("own_block", "other"))
        .drop("blocks", "other")
    )


def cells_of(group: pa.Table, cell: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each cell of a group, the rows to compare: (left rows, right rows), the same array on the diagonal."""
    values = group[cell].to_numpy()
    order = np.argsort(values, kind="stable")
    cuts = np.flatnonzero(np.diff(values[order])) + 1
    off_diagonal = group["block_i"][0].as_py() != group["block_j"][0].as_py()
    own = group["own_block"].to_numpy() if off_diagonal else None
    low = group["block_i"][0].as_py()
    for rows in np.split(order, cuts):
        if off_diagonal:
            left = rows[own[rows] == low]
            right = rows[own[rows] != low]
            if len(left) and len(right):
                yield left, right
        else:
            yield rows, rows


def link_cell(
    left: np.ndarray, right: np.ndarray, linked: Callable[[np.ndarray, np.ndarray], np.ndarray], on_links=None
) -> tuple[np.ndarray, np.ndarray]:
    """Link rows of a cell and return as few links as keep the same rows connected.

    `linked(a, b)` gives the boolean matrix of links between rows `a` and rows `b`. The result pairs
    each row with one row of its local component, so there are fewer links than rows even where
    everything is linked with everything. `on_links(a, b, matrix)` sees all links.
    """
    rows = left if left is right else np.concatenate([left, right])
    label = np.arange(len(rows))
    right_at = 0 if left is right else len(left)
    step = max(1, (1 << 20) // max(1, len(right)))
    for a in range(0, len(left), step):
        b = min(a + step, len(left))
        matrix = linked(left[a:b], right)
        if on_links is not None:
            on_links(left[a:b], right, matrix)
        if left is right:
            matrix[np.arange(b - a), np.arange(a, b)] = False
        for r in np.flatnonzero(matrix.any(axis=1)):
            met = label[right_at:][matrix[r]]
            mine = label[a + r]
            if (met != mine).any():
                merged = np.unique(np.append(met, mine))
                label[np.isin(label, merged)] = merged[0]
    joined = np.flatnonzero(label != np.arange(len(rows)))
    return rows[joined], rows[label[joined]]
