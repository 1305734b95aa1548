"""Near-duplicate vectors by an exact metric range join over pivot cells."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.cells import GROUP, cells_of, link_cell, spread
from larder.llm.components import connected_components, look_up
from larder.sources.tables import materialize

BLOCK = 2048
#: Room for rounding in the distances that decide which cells a vector is copied to.
SLACK = 1e-6


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, only finite components, not all of them zero."""
    doubles = vector.cast("array<double>")
    finite = ~F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(finite & F.exists(doubles, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an array column of equal lengths as a matrix of unit rows in double precision."""
    values = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    matrix = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # components near the ends of the range must not overflow
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def linked_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding",
    cosine: float = 0.98, pivots: int = 8,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least `cosine`.

    Returns (vec_id, n_links, component_id, kept), one row per row of `vectors`: the number of other
    vectors linked directly, the smallest vec_id reachable by links, and whether that is its own.
    Vectors that are null, zero, or hold null or non-finite components, and those with a null
    label, link with nothing; neither do vectors of different lengths. Other columns are ignored.

    Equal vectors become one with a weight. A bounded number of pivots cuts the unit sphere into
    cells, each vector living with its nearest pivot. A vector is copied to another cell only if it
    lies within the join distance of the plane between the two pivots, which the triangle
    inequality requires of any partner there. So each cell finds all links of its residents alone.
    """
    rows = materialize(vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector")))
    links_at_all = comparable(F.col("vector")) & F.col("label").isNotNull()
    usable = rows.where(links_at_all)
    distinct = materialize(
        usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight"))
        .withColumn("node", F.xxhash64("label", "vector", "first_id"))
    )
    radius = math.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK
    lengths = distinct.select(F.size("vector").alias("n")).groupBy("n").count().orderBy(F.desc("count"), "n").limit(1).collect()
    length = lengths[0].n if lengths else 0
    chosen = distinct.where(F.size("vector") == length).orderBy("node").limit(pivots).select("vector").toArrow()
    centres = unit_rows(chosen["vector"]) if len(chosen) else np.zeros((0, 0))
    gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) else np.zeros((0, 0))

    def placed(batches):
        """Cells of each vector: its home first, then those where partners may live."""
        for batch in batches:
            size = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            cells: list[list[int]] = [[0]] * len(batch)
            same = np.flatnonzero(size == length)
            if len(same) and len(centres):
                near = unit_rows(batch["vector"].take(pa.array(same))) @ centres.T
                home = near.argmax(axis=1)
                lead = near[np.arange(len(same)), home][:, None] - near
                reach = (lead <= radius * gaps[home]) & (gaps[home] > 0)
                for i, h, r in zip(same, home, reach):
                    cells[i] = [int(h), *(int(c) for c in np.flatnonzero(r) if c != h)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    cells = (
        distinct.select("node", "weight", "label", "vector")
        .mapInArrow(placed, f"node long, weight long, label {distinct.schema['label'].dataType.simpleString()}, vector {distinct.schema['vector'].dataType.simpleString()}, cells array<int>")
        .select("node", "weight", "vector", "label", F.posexplode("cells").alias("copy", "pivot"))
        .select("node", "weight", "vector", (F.col("copy") == 0).alias("home"), F.xxhash64("label", F.size("vector"), "pivot").alias("cell"))
    )

    def link(group: pa.Table) -> pa.Table:
        node, weight, home = (group[c].to_numpy() for c in ("node", "weight", "home"))
        found = [(np.zeros(0, np.int64),) * 2]
        links = np.zeros(len(node), np.int64)
        column = pa.concat_arrays(group["vector"].chunks)
        for left, right in cells_of(group, "cell"):
            units = np.zeros((len(node), len(column[int(left[0])])))
            both = np.union1d(left, right)
            units[both] = unit_rows(column.take(pa.array(both)))

            def count(a, b, matrix, left=left, right=right):
                links[a] += matrix @ weight[b] * home[a]
                if left is not right:
                    links[b] += weight[a] @ matrix * home[b]

            found.append(link_cell(left, right, lambda a, b: units[a] @ units[b].T >= cosine, count))
        a, b = (np.concatenate([x[i] for x in found]) for i in (0, 1))
        return pa.table({
            "node": np.concatenate([node, node[a.astype(int)]]), "other": pa.array(np.concatenate([node, node[b.astype(int)]])),
            "links": np.concatenate([links, np.zeros(len(a), np.int64)]),
        })

    found = materialize(spread(materialize(cells), "cell", "node", BLOCK).groupBy(*GROUP).applyInArrow(link, "node long, other long, links long"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("node != other").select("node", "other")).withColumnRenamed("node", "part_node")
    named = materialize(distinct.join(counts, "node", "left").join(parts, F.col("node") == F.col("part_node"), "left").select(
        "label", "vector", "first_id", "weight", F.coalesce("component", "node").alias("part"),
        # a vector's own copies count as its links, itself doesn't
        (F.coalesce("links", F.lit(0)) - 1).cast("long").alias("n_links"),
    ))
    smallest = named.groupBy("part").agg(F.min("first_id").alias("component_id"), F.count("*").alias("with_key"))
    different, total = named.agg(F.count("*"), F.coalesce(F.sum("weight"), F.lit(0))).first()
    by_vector = look_up(named, smallest, ["part"], different).select("label", "vector", "n_links", "component_id", F.col("weight").alias("with_key"))
    linked = look_up(usable, by_vector, ["label", "vector"], total).select("vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id"))
    alone = rows.where(~links_at_all).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)))
