"""Nearest rows per source inside blocks of rows that share a key (a hash bucket, a cluster).

Scoring many sources against the rows of their block is dense arithmetic: every source meets
every row of the block. Spark lays the work out: both sides are cut into a grid of cells by
hashed sub-partitions, so a block with a third of all rows, or a third of all sources, becomes
many cells of bounded size, each in its own task. Inside a cell, distances are one vectorised
NumPy computation over Arrow batches, and only a short list per source leaves the cell; the
final ranking is a Spark window over those lists.

A cell keeps, per source, the rows whose distance is within `TIE_MARGIN` of its k-th smallest
distance, and of rows at exactly the same distance only the k with the lowest record ids. So the
exact ranking by rounded distance and record id, done afterwards in Spark, sees every row that
could take one of the first k places, and many equal vectors don't leave a cell together.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.layout import spread

# Rows of one side in one cell. A block's rows are copied once for so many of its sources, and its sources once for so many rows,
# so large cells keep the shuffle small.
SOURCE_ROWS = 16_384
ROW_ROWS = 16_384
# Sources of a cell that are compared at once, which bounds the matrix of distances (16 MB).
AT_ONCE = 128
TIE_MARGIN = 1e-6
# Of the squared lengths, what a squared distance taken from a product of matrices may be off.
ROUNDING = 1e-12

OUTPUT_SCHEMA = "source_id long, record_id long, title string, distance double"

# The cell function runs in Python workers; ship this module's code with the task so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _empty() -> pd.DataFrame:
    return pd.DataFrame(
        {
            "source_id": np.array([], dtype=np.int64),
            "record_id": np.array([], dtype=np.int64),
            "title": np.array([], dtype=object),
            "distance": np.array([], dtype=np.float64),
        }
    )


def _stack(values: pd.Series, dtype=np.float64) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=dtype) for v in values])


def _lowest_ids(idx: np.ndarray, dist: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Of the rows `idx`, the k with the lowest ids at each distance."""
    idx = idx[np.lexsort((ids[idx], dist[idx]))]
    first = np.searchsorted(dist[idx], dist[idx], side="left")
    return idx[np.arange(idx.size) - first < k]


def _cell(k: int):
    def score(src: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if src.empty or rows.empty:
            return _empty()
        s_vec, r_vec = _stack(src["source_vector"]), _stack(rows["vector"])
        r_ids = rows["record_id"].to_numpy()
        r_titles = rows["title"].to_numpy()
        # The first hash table in which a pair shares a bucket: a pair is scored only in that
        # table's cell, so pairs sharing several buckets are counted once.
        table = int(src["hash_table"].iloc[0]) if "source_buckets" in src.columns else None
        r_buckets = _stack(rows["buckets"], np.int64) if table is not None else None
        out_src, out_rec, out_title, out_dist = [], [], [], []
        r_square = np.einsum("ij,ij->i", r_vec, r_vec)
        for i in range(len(src)):
            if i % AT_ONCE == 0:
                part = s_vec[i : i + AT_ONCE]
                s_square = np.einsum("ij,ij->i", part, part)
                # squared distances, off by rounding that grows with the lengths of the vectors
                rough = s_square[:, None] + r_square - 2 * (part @ r_vec.T)
                off = ROUNDING * (s_square + np.fmax.reduce(r_square))
            keep = np.ones(len(rows), dtype=bool)
            if table is not None and table > 0:
                s_b = np.asarray(src["source_buckets"].iloc[i], dtype=np.int64)[:table]
                keep &= ~(r_buckets[:, :table] == s_b).any(axis=1)
            if "source_title" in src.columns:
                keep &= r_titles != src["source_title"].iloc[i]
            idx = np.flatnonzero(keep)
            if idx.size == 0:
                continue
            if idx.size > k:
                near = rough[i % AT_ONCE][idx]
                kth = np.sqrt(max(np.partition(near, k - 1)[k - 1] + off[i % AT_ONCE], 0))
                idx = idx[near <= (kth + TIE_MARGIN) ** 2 + off[i % AT_ONCE]]
            diff = r_vec[idx] - s_vec[i]
            dist = np.sqrt(np.einsum("ij,ij->i", diff, diff))
            if idx.size > k:
                kth = np.partition(dist, k - 1)[k - 1]
                kept = _lowest_ids(np.flatnonzero(dist <= kth + TIE_MARGIN), dist, r_ids[idx], k)
                idx, dist = idx[kept], dist[kept]
            out_src.append(np.full(idx.size, src["source_id"].iloc[i], dtype=np.int64))
            out_rec.append(r_ids[idx])
            out_title.append(r_titles[idx])
            out_dist.append(dist)
        if not out_src:
            return _empty()
        return pd.DataFrame(
            {
                "source_id": np.concatenate(out_src),
                "record_id": np.concatenate(out_rec).astype(np.int64),
                "title": np.concatenate(out_title),
                "distance": np.concatenate(out_dist),
            }
        )

    return score


def nearest_in_blocks(
    sources: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    k: int,
    source_rows: int | None = None,
    row_rows: int | None = None,
) -> DataFrame:
    """Short lists of the nearest rows of each source's blocks: ``source_id, record_id, title,
    distance`` (Euclidean), at least the k nearest per source and block where there are k.

    `sources` has the `keys`, ``source_id, source_vector`` and optionally ``source_title``
    (rows with that title are skipped) or ``source_buckets`` (with a ``hash_table`` key: a pair
    is scored only in the first hash table where it shares a bucket). `rows` has the `keys`,
    ``record_id, title, vector`` and ``buckets`` when sources carry theirs.

    A block whose sources or rows exceed the cell sizes is split into a grid (grid_cells).
    """
    src, rws, cell = grid_cells(
        sources, rows, keys, "source_id", "record_id", source_rows or SOURCE_ROWS, row_rows or ROW_ROWS
    )
    return src.groupBy(*cell).cogroup(rws.groupBy(*cell)).applyInPandas(_cell(k), OUTPUT_SCHEMA)


def grid_cells(
    sources: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    source_key: str,
    row_key: str,
    source_rows: int,
    row_rows: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides of a blocked computation laid out in cells of bounded size.

    A block (equal `keys`) with more than `source_rows` sources or `row_rows` rows is cut into
    a grid: sources go to one of `a` source parts by a hash of `source_key` and are copied to
    every row part; rows go to one of `b` row parts by a hash of `row_key` and are copied to
    every source part. Each (block, source part, row part) cell then meets every pair of its
    block once. The split counts are kept only for blocks that need a grid, at most one entry
    per `source_rows` sources or `row_rows` rows. So it is always small and is broadcast: a join by
    shuffle would bring a whole block to one task.

    Returns the two sides, hash-partitioned alike by cell, and the cell columns.
    """
    keys = list(keys)
    src_n = sources.groupBy(*keys).agg(F.count(F.lit(1)).alias("ns"))
    row_n = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("nr"))
    grid = (
        src_n.join(row_n, keys)
        .select(
            *keys,
            F.ceil(F.col("ns") / F.lit(source_rows)).cast("long").alias("a"),
            F.ceil(F.col("nr") / F.lit(row_rows)).cast("long").alias("b"),
        )
        .where((F.col("a") > 1) | (F.col("b") > 1))
    )
    grid = F.broadcast(grid)
    a = F.coalesce(F.col("a"), F.lit(1).cast("long"))
    b = F.coalesce(F.col("b"), F.lit(1).cast("long"))
    src = (
        sources.join(grid, keys, "left")
        .withColumn("src_part", F.pmod(F.xxhash64(source_key), a))
        .withColumn("row_part", F.explode(F.sequence(F.lit(0).cast("long"), b - 1)))
        .drop("a", "b")
    )
    rws = (
        rows.join(grid, keys, "left")
        .withColumn("row_part", F.pmod(F.xxhash64(row_key), b))
        .withColumn("src_part", F.explode(F.sequence(F.lit(0).cast("long"), a - 1)))
        .drop("a", "b")
    )
    cell = [*keys, "src_part", "row_part"]
    # Both sides are laid out alike by cell, so the cogroup needs no further exchange, and the
    # cell count is not cut down by adaptive coalescing of these small inputs.
    return spread(src, *cell), spread(rws, *cell), cell


def with_centre_distances(
    df: DataFrame,
    centres: Sequence[tuple[int, Sequence[float], float]],
    vector_col: str = "vector",
    out_col: str = "centres",
) -> DataFrame:
    """`df` with `out_col`: array<struct<distance, cluster_id, radius>>, the Euclidean distance
    of the row's vector to every centre, in the order given.

    `centres` holds (cluster_id, centre, radius) per cluster: one small entry per cluster, which
    travels with the task. Distances are computed per Arrow batch with NumPy, so the plan does
    not inline the centres as literals.
    """
    ids = [int(c[0]) for c in centres]
    radii = [float(c[2]) for c in centres]
    matrix = np.array([list(c[1]) for c in centres], dtype=np.float64)
    entry = T.StructType(
        [
            T.StructField("distance", T.DoubleType()),
            T.StructField("cluster_id", T.IntegerType()),
            T.StructField("radius", T.DoubleType()),
        ]
    )
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(entry))])

    def add(batches):
        for pdf in batches:
            if len(pdf) == 0 or len(ids) == 0:
                pdf[out_col] = [[] for _ in range(len(pdf))]
                yield pdf
                continue
            vectors = _stack(pdf[vector_col])
            dist = np.empty((len(pdf), len(ids)))
            for j in range(len(ids)):
                diff = vectors - matrix[j]
                dist[:, j] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
            pdf[out_col] = [
                [{"distance": float(d), "cluster_id": cid, "radius": r} for d, cid, r in zip(row, ids, radii)]
                for row in dist
            ]
            yield pdf

    return df.mapInPandas(add, schema)


ROUND_SCHEMA = "cluster_id int, rows long, changed long, total array<double>"


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Position of each vector's nearest centre, the first of equally near ones."""
    dist = np.empty((len(vectors), len(centres)))
    for j, centre in enumerate(centres):
        diff = vectors - centre
        dist[:, j] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
    return dist.argmin(axis=1)


def round_sums(
    df: DataFrame, centres: Sequence[tuple[int, Sequence[float]]], previous: Sequence[tuple[int, Sequence[float]]] | None
) -> DataFrame:
    """What one k-means round needs from `df` (``cluster_id, vector``): per task and cluster, the number and
    the sum of the vectors nearest to its centre, and how many of them were assigned elsewhere before.

    Before means nearest to one of the `previous` centres, or, without these, the row's own ``cluster_id``. Both lists
    are ordered by cluster id and name the same clusters. Rows are added up inside the task, so none is shuffled.
    """
    ids = np.array([cid for cid, _ in centres], dtype=np.int32)
    now = np.array([list(c) for _, c in centres], dtype=np.float64)
    before = None if previous is None else np.array([list(c) for _, c in previous], dtype=np.float64)

    def add(batches):
        rows, changed, total = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), np.zeros(now.shape)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            vectors = _stack(pdf["vector"])
            own = _nearest(vectors, now)
            was = pdf["cluster_id"].to_numpy() if before is None else ids[_nearest(vectors, before)]
            rows += np.bincount(own, minlength=len(ids))
            changed += np.bincount(own[was != ids[own]], minlength=len(ids))
            for j in np.unique(own):
                total[j] += vectors[own == j].sum(axis=0)
        held = np.flatnonzero(rows)
        yield pd.DataFrame({"cluster_id": ids[held], "rows": rows[held], "changed": changed[held], "total": list(total[held])})

    return df.select("cluster_id", "vector").mapInPandas(add, ROUND_SCHEMA)


def nearest_of(centres_col: str) -> Column:
    """struct<distance, cluster_id> of the nearest centre in a with_centre_distances column;
    ties go to the lower cluster id."""
    return F.array_min(
        F.transform(F.col(centres_col), lambda c: F.struct(c["distance"].alias("distance"), c["cluster_id"].alias("cluster_id")))
    )
