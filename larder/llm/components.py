"""Connected components of a graph given as a table of links, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.tables import materialize


#: A key is common if it holds more than one in COMMON rows, so there are fewer than COMMON such keys.
COMMON = 1000


def look_up(rows: DataFrame, found: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Join `rows` with `found`, which has one row for each key and in `with_key` how many of the `total` rows have it.

    Common keys are few, however large the input: they are broadcast, and their rows stay where they are. Only the
    others are shuffled, so no task gets more than a small share of all rows.
    """
    common = F.col("with_key") * COMMON > total
    hot, others = found.where(common).drop("with_key"), found.where(~common).drop("with_key")
    marked = rows.join(F.broadcast(hot.select(*keys, F.lit(True).alias("hot"))), keys, "left")
    return rows.join(F.broadcast(hot), keys).unionByName(marked.where("hot is null").drop("hot").join(others, keys))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node.

    `links` has two columns of one orderable type, in any direction and with repeats. Returns
    (node, component) for every node of a link between two different nodes; others are their own
    component and don't appear.

    Each round hangs every node's larger neighbours on its smallest one, then every node's smaller
    neighbours on the smallest of them, until nothing changes. Only minima are gathered per
    node, and they are looked up apart from the rest for nodes with very many links.
    """
    first, second = links.columns
    big, small = F.greatest(first, second), F.least(first, second)
    edges = materialize(links.where(F.col(first) != F.col(second)).select(big.alias("a"), small.alias("b")).distinct())
    state = edges.count(), None
    while True:
        # every edge leads from a larger node to a smaller one
        up = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        lowest = edges.unionByName(up).groupBy("a").agg(F.min("b").alias("m"), F.count_if(F.col("b") > F.col("a")).alias("with_key"))
        hung = look_up(up, lowest.where("with_key > 0").select("a", F.least("a", "m").alias("m"), "with_key"), ["a"], state[0])
        hung = materialize(hung.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        parents = hung.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("with_key"))
        moved = look_up(hung, parents, ["a"], state[0]).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(moved.unionByName(parents.select("a", F.col("m").alias("b"))).distinct())
        before, state = state, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
