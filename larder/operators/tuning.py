"""Measures for choosing settings: the bucket length of the hash search and the number of clusters."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.neighbors import SIMILAR, exact_nearest
from larder.sources.tables import materialize


def draw_unit_vectors(tables: int, dimensions: int, seed: int) -> list[list[float]]:
    """One random direction per hash table."""
    drawn = np.random.default_rng(seed).normal(size=(tables, dimensions))
    return (drawn / np.linalg.norm(drawn, axis=1, keepdims=True)).tolist()


def _dot(vector: str, unit: Sequence[float]) -> Column:
    return F.aggregate(F.zip_with(vector, F.lit(list(unit)), lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _shared_buckets(tables: int) -> Column:
    """array<struct<tables, places, sign>>: the row's buckets in each choice of hash tables.

    By inclusion and exclusion, the rows that share a bucket in any table are those that do so in one table, less those in two,
    and so on. So candidates are counted from the sizes of groups, without listing one.
    """
    choices = [c for size in range(1, tables + 1) for c in combinations(range(tables), size)]
    return F.array(*[
        F.struct(
            F.lit(number).alias("tables"), F.array(*[F.get("buckets", t) for t in chosen]).alias("places"),
            F.lit(1 if len(chosen) % 2 else -1).alias("sign"),
        )
        for number, chosen in enumerate(choices)
    ])


def hash_search_recall(
    features: DataFrame, sources: DataFrame, units: Sequence[Sequence[float]], lengths: Sequence[float], k: int = SIMILAR
) -> DataFrame:
    """Per bucket length, how many of the k true neighbours share a bucket with their source, and how many rows do.

    `features` has ``record_id, title, vector, cluster_id``, `sources` has distinct ``source_id``. Columns out: ``bucket_length,
    sources, neighbors, candidates, found``, added up over all sources.
    """
    places = F.array(*[_dot("vector", u) for u in units])
    hashed = materialize(features.select("record_id", places.alias("dots")))
    each = F.explode(F.lit([float(x) for x in lengths])).alias("bucket_length")
    buckets = hashed.select("record_id", "dots", each).select(
        "record_id", "bucket_length", F.transform("dots", lambda x: F.floor(x / F.col("bucket_length"))).alias("buckets")
    )
    asked = materialize(sources.select(F.col("source_id").alias("record_id")))
    pairs = materialize(exact_nearest(features, sources, k, same_title=True).select("source_id", "record_id"))

    groups = buckets.select("record_id", "bucket_length", F.inline(_shared_buckets(len(units))))
    key = ["bucket_length", "tables", "places"]
    sizes = groups.groupBy(*key).agg(F.count("*").alias("rows"))
    own = groups.join(asked, "record_id", "left_semi").groupBy(*key, "sign").agg(F.count("*").alias("asked"))
    met = own.join(sizes, key).groupBy("bucket_length").agg(F.sum(F.col("sign") * F.col("asked") * F.col("rows")).alias("met"))

    source = buckets.select(F.col("record_id").alias("source_id"), "bucket_length", F.col("buckets").alias("source_buckets"))
    same = F.exists(F.zip_with("buckets", "source_buckets", lambda a, b: a == b), lambda x: x)
    found = (
        pairs.join(source, "source_id").join(buckets, ["record_id", "bucket_length"])
        .groupBy("bucket_length").agg(F.count_if(same).alias("found"))
    )
    n_sources, n_pairs = asked.count(), pairs.count()
    every = features.sparkSession.createDataFrame([(float(x),) for x in lengths], "bucket_length double")
    return every.join(met, "bucket_length", "left").join(found, "bucket_length", "left").select(
        "bucket_length", F.lit(n_sources).cast("long").alias("sources"), F.lit(n_pairs).cast("long").alias("neighbors"),
        # each source meets itself
        (F.coalesce("met", F.lit(0)) - n_sources).cast("long").alias("candidates"),
        F.coalesce("found", F.lit(0)).cast("long").alias("found"),
    )


def silhouette(assigned: DataFrame) -> tuple[int, float]:
    """(clusters that hold rows, mean silhouette by squared Euclidean distance) of rows with ``vector, cluster_id``.

    It is computed from the sum of each cluster, not from pairs. A single cluster has silhouette 0.
    """
    clusters = assigned.select("cluster_id").distinct().count()
    if clusters < 2:
        return clusters, 0.0
    rows = assigned.select(array_to_vector("vector").alias("features"), F.col("cluster_id").cast("double").alias("prediction"))
    return clusters, ClusteringEvaluator(metricName="silhouette", distanceMeasure="squaredEuclidean").evaluate(rows)
