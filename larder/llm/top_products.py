"""Exact top-k search by inner product over norm buckets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.tables import materialize

#: Candidates per norm bucket and queries per block: the most that one task multiplies at once.
BUCKET, QUERIES = 8192, 2048
#: Groups of similar length; a group of more than BUCKET vectors is dealt out by id.
BANDS = 64
#: From this local cosine threshold on, one coordinate prunes more than the length does.
COORDINATE_FROM = 0.8


def as_integers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    doubles = vector.cast("array<double>")
    bad = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), F.transform(doubles, lambda x: F.floor(x * F.lit(float(scale))).cast("double")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = pa.concat_arrays(column.chunks)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: in doubles where every partial sum is below 2^53, else in Python's integers."""
    if len(a) and len(b) and np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() >= 2**52:
        exact = np.array([[int(x) for x in r] for r in a], dtype=object) @ np.array([[int(x) for x in r] for r in b], dtype=object).T
        return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)
    return (a @ b.T).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= floor)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def search_bucket(queries: np.ndarray, own: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int):
    """The k best candidates of one bucket for each query that can still reach its floor.

    `own` is each query's row among the candidates' `rows`.
    `floors` holds a score that each query's k-th best is known to reach (-inf: none known). With the
    bucket's greatest length it gives a local cosine threshold. A high threshold leaves only a
    narrow interval for the query's largest coordinate; a low one only bounds the length.
    """
    length = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-length, kind="stable")
    vectors, ids, rows, length = vectors[order], ids[order], rows[order], length[order]
    size = np.linalg.norm(queries, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        local = np.where(floors > 0, floors / (size * length[0]), -np.inf)
        shortest = np.where(floors > 0, floors / size * (1 - 1e-12), 0)
    unit = vectors / np.maximum(length, 1e-300)[:, None]
    by_length = np.flatnonzero(local < COORDINATE_FROM)
    for a in range(0, len(by_length), 128):
        block = by_length[a : a + 128]
        reach = int(np.searchsorted(-length, -shortest[block].min(), side="right"))
        scores = _products(queries[block], vectors[:reach])
        for q, s in zip(block, scores):
            other = np.flatnonzero((rows[:reach] != own[q]) & (s >= floors[q]))
            best = other[_best(s[other], ids[other], k)]
            yield q, ids[best], s[best]
    for q in np.flatnonzero((local >= COORDINATE_FROM) & (local <= 1 + 1e-9)):
        axis = int(np.abs(queries[q]).argmax())
        share, least = queries[q][axis] / size[q], min(1.0, local[q])
        spread = np.sqrt(max(0.0, 1 - share**2) * (1 - least**2)) + 1e-9
        # coordinates of a unit vector within the threshold's angle of the query; the angle may hold the axis itself
        low = share * least - spread if -share < least else -1.0
        high = share * least + spread if share < least else 1.0
        near = np.flatnonzero((unit[:, axis] >= low) & (unit[:, axis] <= high) & (length >= shortest[q]) & (rows != own[q]))
        s = _products(queries[q][None], vectors[near])[0]
        near, s = near[s >= floors[q]], s[s >= floors[q]]
        best = _best(s, ids[near], k)
        yield q, ids[near[best]], s[best]


def top_products(
    vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 20, scale: int = 64
) -> DataFrame:
    """Each query's k highest integer inner products with the other vectors.

    `is_query` is a condition on the column vec_id of `vectors`. Components become floor(scale * x).
    Returns (query_id, rank, vec_id, score); all candidates if there are fewer than k, ties to the
    smaller vec_id. Vectors that are null, or hold null or non-finite components, and those
    without an id take no part; vectors of different lengths don't meet. Rows that repeat an
    id count each, under that id, also as queries of their own. Other columns are ignored. A product beyond 64 bits is held at their end.

    Vectors are grouped into buckets of similar length. The longest ones are searched first, which
    gives each query a floor; a bucket then meets only the queries that can still gain from it.
    """
    whole = (
        vectors.select(F.col(vec_id).alias("vec_id"), as_integers(F.col(vector), scale).alias("v"))
        .where("vec_id is not null and v is not null and size(v) > 0")
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))
        .withColumn("dim", F.size("v"))
    )
    whole = materialize(whole)
    queries = whole.where(is_query)
    n, n_queries = whole.count(), queries.count()
    bands_of_norm, blocks = min(BANDS, -(-n // BUCKET) or 1), -(-n_queries // QUERIES) or 1

    # the longest vectors of the most usual dimension: a bounded set that gives every query a floor
    usual = whole.groupBy("dim").count().orderBy(F.desc("count"), "dim").limit(1).collect()
    dim = usual[0].dim if usual else 0
    first = whole.where(F.col("dim") == dim).orderBy(F.desc("norm"), "vec_id").limit(BUCKET // 4).select("row", "v").toArrow()
    long_rows = first["row"].to_numpy() if len(first) else np.zeros(0, np.int64)
    longest = _matrix(first["v"]) if len(first) else np.zeros((0, dim))

    def floor(batches):
        for batch in batches:
            floors = np.full(len(batch), -np.inf)
            same = np.flatnonzero(batch["dim"].to_numpy() == dim)
            rows = batch["row"].to_numpy()
            for a in range(0, len(same), 256):
                block = same[a : a + 256]
                scores = _products(_matrix(pa.chunked_array([batch["v"].take(pa.array(block))])), longest).astype(np.float64)
                scores[rows[block][:, None] == long_rows[None]] = -np.inf
                if scores.shape[1] >= k:
                    floors[block] = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floors)], [*batch.schema.names, "floor"])

    with_floor = queries.select("row", "vec_id", "v", "norm", "dim").mapInArrow(floor, "row long, vec_id long, v array<double>, norm double, dim int, floor double")

    edges = whole.approxQuantile("norm", [i / bands_of_norm for i in range(1, bands_of_norm)], 0.1 / bands_of_norm) if bands_of_norm > 1 else []
    bucket = F.lit(0)
    for edge in sorted(set(edges)):
        bucket = bucket + (F.col("norm") > F.lit(edge)).cast("int")
    held = whole.withColumn("band", bucket)
    bands = held.groupBy("band", "dim").agg(F.count("*").alias("rows"), F.max("norm").alias("longest"))
    bands = bands.withColumn("parts", F.ceil(F.col("rows") / BUCKET).cast("int"))
    candidates = held.join(bands.select("band", "dim", "parts"), ["band", "dim"]).select(
        "band", "dim", F.pmod(F.xxhash64("row"), "parts").cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "row", "vec_id", "v")
    asked = (
        with_floor.join(bands, "dim")
        .where((F.col("floor") <= 0) | (F.col("norm") * F.col("longest") * (1 + 1e-12) >= F.col("floor")))
        .select(F.col("band").alias("q_band"), F.col("dim").alias("q_dim"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("q_part"),
                F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("q_block"), "row", "vec_id", "v", "floor")
    )

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if len(asked) and len(held):
            own, names, ids, rows = asked["row"].to_numpy(), asked["vec_id"].to_numpy(), held["vec_id"].to_numpy(), held["row"].to_numpy()
            for q, best, scores in search_bucket(_matrix(asked["v"]), own, asked["floor"].to_numpy(), _matrix(held["v"]), ids, rows, k):
                found.append((np.full(len(best), own[q]), np.full(len(best), names[q]), best, scores))
        return pa.table([np.concatenate([f[i] for f in found]) for i in range(4)], ["query", "query_id", "vec_id", "score"])

    group = ["band", "dim", "part", "block"]
    hits = asked.groupBy(*[f"q_{c}" for c in group]).cogroup(candidates.groupBy(*group)).applyInArrow(search, "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
