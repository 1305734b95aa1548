"""Shards of nearly equal bytes by k-d tree partitioning over document metadata."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.tables import materialize

#: Bits of a metadata value, and of the hash that orders documents of equal value.
VALUE_BITS, TIE_BITS = 20, 40
#: Slices that a median search cuts a node's range into at each step.
SLICES = 1 << 12
#: Documents that are numbered in one group.
NUMBERED = 100_000


def scaled(value: Column, low, high) -> Column:
    """A numeric value as VALUE_BITS bits over the corpus-wide range; null is lowest."""
    if low is None or high is None or high <= low:
        return F.lit(0).cast("long")
    share = (value.cast("double") - F.lit(float(low))) / F.lit(float(high) - float(low))
    return F.coalesce(F.floor(share * ((1 << VALUE_BITS) - 1)), F.lit(0)).cast("long")


def named(value: Column) -> Column:
    """A category as VALUE_BITS bits: equal names stay together, others lie apart at random."""
    return F.coalesce(F.pmod(F.xxhash64(value), F.lit(1 << VALUE_BITS)), F.lit(0)).cast("long")


def kd_shards(docs: DataFrame, n_shards: int, doc_id: str = "doc_id", text: str = "text", categories: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """Cut documents into `n_shards` shards of nearly equal bytes that are compact in their metadata.

    Returns (doc_id, size, text_crc32, shard, slot), one row per row of `docs`: size is the text's
    UTF-8 bytes plus 16, slot numbers each shard from 0 without gaps. The dimensions are doc_id,
    text length (logarithmic) and the given category columns, where they exist. Nulls count as the
    lowest value, a null text as no bytes. Other columns are ignored.

    A node that must give several shards is split at the weighted median of its widest dimension, the
    weight being bytes and the split as even as the shard count allows, until every leaf has the
    target size. All nodes of a depth are split together. A median is found by histograms of
    bounded size over ever narrower ranges; documents of equal value are ordered by a hash, so a
    value that a third of all documents share is split like any other. So are rows that are equal in everything.
    """
    meta = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        *[named(F.col(c)).alias(f"dim{i + 2}") for i, c in enumerate(c for c in categories if c in docs.columns)],
    )
    meta = materialize(meta.withColumn("row", F.monotonically_increasing_id()))
    ends = meta.agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.max("size").alias("c"), F.count("*").alias("n")).first()
    tie = F.shiftrightunsigned(F.xxhash64("doc_id", "text_crc32", "row"), 64 - TIE_BITS)
    dims = [c for c in meta.columns if c.startswith("dim")]
    nodes = materialize(meta.select(
        "*", scaled(F.col("doc_id"), ends.a, ends.b).alias("dim0"),
        scaled(F.log("size"), math.log(16), math.log(ends.c or 16)).alias("dim1"), tie.alias("tie")))
    dims = ["dim0", "dim1", *dims]

    # a node is named by its first shard; `spans` has how many shards it must still give
    spans = {0: n_shards}
    shard: Column = F.lit(0)
    while any(n > 1 for n in spans.values()):
        cuts = _medians(nodes.withColumn("node", shard), dims, spans)
        step = F.lit(0)
        for node, (dim, cut) in cuts.items():
            key = F.col(dims[dim]) * (1 << TIE_BITS) + F.col("tie")
            step = F.when((F.col("node") == node) & (key > cut), F.lit(spans[node] // 2)).otherwise(step)
        nodes = materialize(nodes.withColumn("node", shard).withColumn("node", F.col("node") + step))
        shard = F.col("node")
        spans = {k: v for node, n in spans.items() for k, v in ((node, n // 2 if n > 1 else n), (node + n // 2, n - n // 2)) if v}
    return _numbered(nodes.withColumn("shard", shard.cast("int")), ends.n)


def _by_node(values: dict[int, int | float], default: int | float = 0) -> Column:
    """The value of a row's node."""
    pairs = [x for k, v in values.items() for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.element_at(F.create_map(*pairs), F.col("node")), F.lit(default)) if pairs else F.lit(default)


def _medians(nodes: DataFrame, dims: list[str], spans: dict[int, int]) -> dict[int, tuple[int, int]]:
    """For each node to split: its widest dimension and the last key that stays on the left."""
    stats = nodes.groupBy("node").agg(F.sum("size").alias("bytes"), *[F.min(d).alias(f"low_{d}") for d in dims], *[F.max(d).alias(f"high_{d}") for d in dims]).collect()
    stats = [s for s in stats if spans[s.node] > 1]
    widest = {s.node: max(range(len(dims)), key=lambda i: s[f"high_{dims[i]}"] - s[f"low_{dims[i]}"]) for s in stats}
    goal = {s.node: s.bytes * (spans[s.node] // 2) / spans[s.node] for s in stats}
    low = {s.node: s[f"low_{dims[widest[s.node]]}"] << TIE_BITS for s in stats}
    high = {s.node: (s[f"high_{dims[widest[s.node]]}"] + 1) << TIE_BITS for s in stats}
    before = {s.node: 0 for s in stats}
    cut: dict[int, int] = {}
    key = F.element_at(F.array(*[F.col(d) for d in dims]), _by_node(widest).cast("int") + 1) * (1 << TIE_BITS) + F.col("tie")
    keyed = nodes.where(F.col("node").isin(list(goal))).select("node", "size", key.alias("key"))
    while len(cut) < len(goal):
        open_ = [n for n in goal if n not in cut]
        width = {n: max(1, -(-(high[n] - low[n]) // SLICES)) for n in open_}
        slice_ = F.floor((F.col("key") - _by_node({n: low[n] for n in open_})) / _by_node(width, 1)).cast("long")
        inside = keyed.where(F.col("node").isin(open_) & (F.col("key") >= _by_node({n: low[n] for n in open_})) & (F.col("key") < _by_node({n: high[n] for n in open_})))
        sums = inside.groupBy("node", slice_.alias("slice")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("slice")) + _by_node({n: before[n] for n in open_})
        crossing = sums.withColumn("upto", upto).where(F.col("upto") >= _by_node({n: goal[n] for n in open_}, 0.0))
        first = crossing.groupBy("node").agg(F.min_by(F.struct("slice", "bytes", "rows", "upto"), "slice").alias("s"))
        for node, s in first.collect():
            left = s.upto - s.bytes
            start = low[node] + s.slice * width[node]
            if s.rows == 1 or width[node] == 1:
                # the document on the border goes where it brings the left side nearer to its goal
                cut[node] = start + width[node] - 1 if s.upto - goal[node] <= goal[node] - left else start - 1
            else:
                low[node], high[node], before[node] = start, min(high[node], start + width[node]), left
    return {n: (widest[n], cut[n]) for n in goal}


def _numbered(rows: DataFrame, n: int) -> DataFrame:
    """Add `slot`: each shard's documents numbered from 0, a bounded group at a time."""
    groups = max(1, n // NUMBERED)
    rows = rows.withColumn("part", F.pmod(F.col("tie"), F.lit(groups)).cast("int"))
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    ahead = F.coalesce(F.sum("rows").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    return (
        rows.withColumn("own", own).join(counts.select("shard", "part", ahead.alias("ahead")), ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("ahead") + F.col("own")).cast("long").alias("slot"))
    )
