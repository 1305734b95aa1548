"""Question 2: records near a titled one, over stored embeddings and hash buckets.

A title question resolves to its *source*: the stored row with exactly that title and the lowest
record id. Many questions can name the same title (one title may be a tenth of all questions),
so every search runs once per distinct source and is joined back to the questions afterwards.

Candidates of a source share a hash bucket with it in at least one hash table. Vectors are what is
large here, so they are copied as little as possible. Rows with the same bucket in every table form a group, and
each source is copied to the groups that it shares a bucket with; so every row is laid out once, and every pair
meets once. Where that would take more copies (narrow buckets, or many sources), the join explodes
(table, bucket) on both sides, and a pair that matches in several tables is kept only at
the first table where it matches. Sources and bucket rows are scored in cells of bounded size
(operators.blocks), so a bucket holding most rows (wide buckets do) is spread over many tasks. Distances
are computed per cell with NumPy, and the top k per source is a row-number filter over the
cells' short lists, which Spark applies partially on each partition before the final shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.blocks import nearest_in_blocks, nearest_of, with_centre_distances
from larder.sources.tables import materialize

NEIGHBOURS = 6
SIMILAR = 5
DISTANCE_DIGITS = 6
# Different groups of rows by their buckets, at most, for sources to be copied to them.
MAX_GROUPS = 1000


def resolve_titles(features: DataFrame, title_queries: DataFrame) -> DataFrame:
    """``query_id, record_id, title`` of each question whose non-null title is stored.

    The lowest record id per title is found after restricting the table to asked titles, and
    with partial aggregation, so a title held by a third of all rows costs one row per map task.
    """
    asked = title_queries.where(F.col("title").isNotNull()).select("title").distinct()
    holders = features.select("title", "record_id").join(asked, "title", "left_semi")
    sources = holders.groupBy("title").agg(F.min("record_id").alias("record_id"))
    return title_queries.select("query_id", "title").join(sources, "title").select(
        "query_id", "record_id", "title"
    )


def title_sources(features: DataFrame) -> DataFrame:
    """``title, record_id`` of the lowest record id for every distinct stored title."""
    return features.groupBy("title").agg(F.min("record_id").alias("record_id"))


def _ranked(pairs: DataFrame, k: int, key: str = "source_id") -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.round("distance", DISTANCE_DIGITS), F.col("record_id"))
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _meetings(features: DataFrame, sources: DataFrame) -> DataFrame | None:
    """``source_buckets, shared_group`` (the rows' buckets) of the groups of rows that share a bucket with sources, one row per pair of groups.

    None if copying sources to all these groups takes more copies than a copy of sources and rows for every hash table.
    """
    if features.select("buckets").distinct().limit(MAX_GROUPS + 1).count() > MAX_GROUPS:
        return None
    groups = materialize(features.groupBy("buckets").agg(F.count("*").alias("rows"), F.max(F.size("buckets")).alias("tables")))
    asking = sources.groupBy(F.col("buckets").alias("source_buckets")).agg(F.count("*").alias("sources"))
    shared = F.exists(F.zip_with("source_buckets", "buckets", lambda a, b: a == b), lambda same: same)
    pairs = materialize(asking.join(groups, shared))
    copies = pairs.agg(F.coalesce(F.sum("sources"), F.lit(0))).first()[0]
    rows, tables = groups.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.max("tables")).first()
    return pairs.select(F.col("source_buckets").alias("source_buckets"), F.col("buckets").alias("shared_group")) if copies <= rows * ((tables or 1) - 1) else None


def bucket_nearest(features: DataFrame, sources: DataFrame, k: int) -> DataFrame:
    """Short lists of the nearest rows sharing a bucket with each source, in at least one table.

    `sources` has ``source_id``; columns out: ``source_id, record_id, title, distance``, holding
    at least the k nearest candidates per source.
    """
    src = features.join(sources.select(F.col("source_id").alias("record_id")).distinct(), "record_id", "left_semi")
    meetings = _meetings(features, src)
    src = src.select(
        F.col("record_id").alias("source_id"),
        F.col("vector").alias("source_vector"),
        F.col("buckets").alias("source_buckets"),
    )
    if meetings is not None:
        groups = src.join(F.broadcast(meetings), "source_buckets").drop("source_buckets")
        return nearest_in_blocks(groups, features.select("record_id", "title", "vector", F.col("buckets").alias("shared_group")), ["shared_group"], k)
    rows = features.select(
        "record_id", "title", "vector", "buckets", F.posexplode("buckets").alias("hash_table", "bucket")
    )
    return nearest_in_blocks(src.select("*", F.posexplode("source_buckets").alias("hash_table", "bucket")), rows, ["hash_table", "bucket"], k)


def approx_neighbors(features: DataFrame, sources: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest bucket candidates of each source, the source itself included.

    Columns: ``source_id, rank, record_id, title, distance``.
    """
    ranked = _ranked(bucket_nearest(features, sources, k), k)
    return ranked.select("source_id", F.col("rank").cast("int").alias("rank"), "record_id", "title", "distance")


def similar_by_source(features: DataFrame, sources: DataFrame, k: int = NEIGHBOURS, keep: int = SIMILAR) -> DataFrame:
    """Question 2 per source: the k bucket neighbours, minus those bearing the source's title,
    renumbered; at most `keep`. ``source_id, rank, record_id, title, distance``."""
    near = approx_neighbors(features, sources, k)
    src_titles = features.select(F.col("record_id").alias("source_id"), F.col("title").alias("source_title"))
    kept = near.join(src_titles, "source_id").where(F.col("title") != F.col("source_title"))
    order = Window.partitionBy("source_id").orderBy("rank")
    return (
        kept.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= keep)
        .select("source_id", F.col("rank").cast("int").alias("rank"), "record_id", "title", "distance")
    )


# Exact nearest neighbours over all rows, without comparing every source with every row.
#
# Rows are grouped by their stored cluster. For a cluster with centre m and radius R (largest
# distance of a member to m), no member lies nearer to a source s than max(0, |s - m| - R).
# Phase 1 scores each source against its nearest cluster only, which gives an upper bound U on
# its k-th best distance. Phase 2 scores it against every cluster whose lower bound is <= U, so
# the result is exact, and tight clusters are skipped. The per-cluster centres and radii are a
# bounded literal (one entry per cluster). Sources and cluster rows are scored in cells of
# bounded size (operators.blocks), so no single task holds a whole hot cluster.

_SLACK = 1e-6


def cluster_geometry(features: DataFrame) -> list[tuple[int, list[float], float, int]]:
    """(cluster_id, centre, radius, rows) per stored cluster; one small row per cluster.

    The centre is the mean vector, the radius the largest distance of a member to it.
    """
    dims = features.select(F.posexplode("vector").alias("i", "x"), "cluster_id")
    centres_rows = (
        dims.groupBy("cluster_id", "i")
        .agg(F.avg("x").alias("x"))
        .groupBy("cluster_id")
        .agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("c"))
        .collect()
    )
    centres = {r["cluster_id"]: [p["x"] for p in r["c"]] for r in centres_rows}
    measured = with_centre_distances(
        features.select("cluster_id", "vector"), [(cid, c, 0.0) for cid, c in sorted(centres.items())]
    )
    own = F.filter("centres", lambda c: c["cluster_id"] == F.col("cluster_id"))
    stats = (
        measured.groupBy("cluster_id")
        .agg(F.max(F.get(own, 0)["distance"]).alias("radius"), F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    return [(r["cluster_id"], centres[r["cluster_id"]], float(r["radius"] or 0.0), int(r["rows"])) for r in stats]


def exact_nearest(features: DataFrame, sources: DataFrame, k: int = SIMILAR, same_title: bool = False) -> DataFrame:
    """The k rows nearest to each source over all rows whose title differs from the source's; with
    `same_title`, over all rows but the source itself.

    `sources` has ``source_id``. Columns out: ``source_id, rank, record_id, title, distance``,
    ordered by distance rounded to 6 places, then record id.
    """
    geometry = cluster_geometry(features)
    rows = features.select("cluster_id", "record_id", "title", "vector")
    src = features.join(
        sources.select(F.col("source_id").alias("record_id")).distinct(), "record_id", "left_semi"
    ).select(
        F.col("record_id").alias("source_id"),
        F.col("vector").alias("source_vector"),
        *([] if same_title else [F.col("title").alias("source_title")]),
    )
    asked = src.columns

    def nearest(blocks: DataFrame) -> DataFrame:
        # the source may take one of the places
        near = nearest_in_blocks(blocks, rows, ["cluster_id"], k + 1 if same_title else k)
        return _ranked(near.where("source_id != record_id") if same_title else near, k)

    src = with_centre_distances(
        src, [(cid, centre, radius) for cid, centre, radius, _ in sorted(geometry)], "source_vector", "bounds"
    )
    # Phase 1: the nearest cluster gives an upper bound on the k-th distance.
    top1 = nearest(src.select(*asked, nearest_of("bounds")["cluster_id"].alias("cluster_id")))
    upper = top1.groupBy("source_id").agg(
        F.max("distance").alias("kth"), F.count(F.lit(1)).alias("found")
    )
    # Phase 2: every cluster whose lower bound does not exceed that bound.
    limit = F.when(F.col("found") >= k, F.col("kth") + _SLACK)
    pairs = (
        src.join(upper, "source_id", "left")
        .select(*asked, limit.alias("limit"), F.explode("bounds").alias("b"))
        .where(
            F.col("limit").isNull()
            | (F.greatest(F.col("b.distance") - F.col("b.radius"), F.lit(0.0)) <= F.col("limit"))
        )
        .select(*asked, F.col("b.cluster_id").alias("cluster_id"))
    )
    return nearest(pairs).select("source_id", F.col("rank").cast("int").alias("rank"), "record_id", "title", "distance")
