"""Approximate nearest neighbours from a forest of sorted hash strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.probing import matrix, probe
from larder.sources.tables import materialize

#: Sorted arrays, symbols of a hash string, and directions that each symbol chooses from (times two signs).
TREES, SYMBOLS, DIRECTIONS = 10, 16, 4
_BITS = 3
#: Rows of a shard of one tree, and rows that are sampled to cut the trees and to estimate how many share a prefix.
SHARD, SAMPLE = 32_768, 65_536
#: Queries whose true neighbours are found first, and the share of these that the search must reach.
PILOTS, RECALL = 256, 0.94
_LEVEL = 32767


def _usable(vector: Column) -> Column:
    """The vector in doubles; null if it is null, empty, zero, or holds null or non-finite components."""
    v = vector.cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)) & F.exists(v, lambda x: x != 0), v)


class Hashes:
    """Hash strings of vectors as integers, three bits a symbol, the first symbol highest.

    Candidates get one more coordinate that brings all to the same length, so that the nearest by angle are those with the
    largest inner product. A symbol names the axis, of a few random ones, that a vector is closest to.
    """

    def __init__(self, longest: float, trees: int):
        self.longest, self.trees = longest, trees
        self.axes: dict[int, np.ndarray] = {}

    def __call__(self, vectors: np.ndarray, asks: bool) -> np.ndarray:
        """One row of `trees` integers for each vector."""
        size = vectors.shape[1]
        if size not in self.axes:
            draw = np.random.default_rng(size).normal(size=(self.trees * SYMBOLS, size + 1, DIRECTIONS))
            self.axes[size] = np.concatenate(np.linalg.qr(draw)[0] if size >= DIRECTIONS else draw / np.linalg.norm(draw, axis=1, keepdims=True), axis=1)
        length = np.linalg.norm(vectors, axis=1)
        last = np.zeros(len(vectors)) if asks else np.sqrt(np.maximum(1 - (length / self.longest) ** 2, 0))
        points = np.hstack([vectors / (length[:, None] if asks else self.longest), last[:, None]])
        out = np.zeros((len(vectors), self.trees), np.int64)
        for a in range(0, len(vectors), 2048):
            near = (points[a : a + 2048] @ self.axes[size]).reshape(-1, self.trees, SYMBOLS, DIRECTIONS)
            axis = np.abs(near).argmax(axis=3)
            symbol = 2 * axis + (np.take_along_axis(near, axis[..., None], 3)[..., 0] > 0)
            for s in range(SYMBOLS):
                out[a : a + 2048] = out[a : a + 2048] << _BITS | symbol[:, :, s]
        return out


def prefix_range(key: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last hash string with the same first `level` symbols."""
    free = (np.int64(1) << (_BITS * (SYMBOLS - level)).astype(np.int64)) - 1
    return key & ~free, key | free


def levels(keys: np.ndarray, forest: np.ndarray, wanted: float) -> np.ndarray:
    """How many leading symbols a candidate must share in each tree, for each query.

    Every query starts at full length in all trees and ascends one symbol at a time, tree after tree, until the sorted
    sample `forest` holds `wanted` rows with the prefixes reached.
    """
    found = np.zeros((SYMBOLS + 1, *keys.shape))
    for level in range(SYMBOLS + 1):
        low, high = prefix_range(keys, np.full(keys.shape, level))
        for t in range(keys.shape[1]):
            found[level, :, t] = np.searchsorted(forest[t], high[:, t], side="right") - np.searchsorted(forest[t], low[:, t])
    reached = np.zeros(keys.shape, np.int64)
    open_ = np.ones(len(keys), bool)
    for level in range(SYMBOLS, -1, -1):
        deeper = found[min(level + 1, SYMBOLS)]
        for t in range(keys.shape[1]):
            total = found[level, :, : t + 1].sum(axis=1) + deeper[:, t + 1 :].sum(axis=1)
            stops = open_ & (total >= wanted)
            reached[stops, : t + 1] = level
            reached[stops, t + 1 :] = min(level + 1, SYMBOLS)
            open_ &= ~stops
    return reached


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    near = np.arange(len(scores))
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _by_size(vectors: pa.ListArray):
    """Positions and matrix of the vectors of each length."""
    sizes = np.diff(vectors.offsets.to_numpy())
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, matrix(vectors.take(pa.array(at)))


def _true_neighbours(rows: DataFrame, pilots: pa.Table, k: int) -> list:
    """pilot, v: the k nearest rows of each pilot query, from all rows."""
    own, ids = matrix(pilots["v"]), pilots["row"].to_numpy()

    def nearest(batches):
        for batch in batches:
            for at, held in _by_size(batch["v"]):
                if held.shape[1] != own.shape[1]:
                    continue
                scores, keys, names = own @ held.T, batch["row"].to_numpy()[at], batch["vec_id"].to_numpy()[at]
                scores[ids[:, None] == keys] = -np.inf
                best = [_best(s, names, k) for s in scores]
                pilot = np.repeat(np.arange(len(own)), [len(b) for b in best])
                rows = np.concatenate(best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pilot), pa.array(names[rows]), pa.array(scores[pilot, rows]), batch["v"].take(pa.array(at[rows]))], ["pilot", "vec_id", "score", "v"])

    found = rows.select("row", "vec_id", "v").mapInArrow(nearest, "pilot long, vec_id long, score double, v array<double>")
    place = F.row_number().over(Window.partitionBy("pilot").orderBy(F.desc("score"), "vec_id"))
    return found.where("score > double('-inf')").withColumn("place", place).where(F.col("place") <= k).select("pilot", "v").collect()


def _wanted(pilots: pa.Table, neighbours: list, hashes: Hashes, forest: np.ndarray, recall: float) -> float:
    """The fewest sample rows to ascend to with which the pilots find the share `recall` of their true neighbours."""
    keys = hashes(matrix(pilots["v"]), asks=True)
    who = np.array([r.pilot for r in neighbours])
    theirs = hashes(np.array([r.v for r in neighbours]), asks=False)
    wanted = 1.0
    while wanted < forest.size:
        low, high = prefix_range(keys, levels(keys, forest, wanted))
        if ((theirs >= low[who]) & (theirs <= high[who])).any(axis=1).mean() >= recall:
            break
        wanted *= 1.1
    return wanted


def nearest_in_forest(
    vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 20, trees: int = TREES, recall: float = RECALL
) -> DataFrame:
    """For each query the k nearest vectors found by inner product: (query_id, rank, vec_id, score).

    `is_query` is a condition on the column vec_id. A query's own row is no candidate; ties go to the smaller id, and there are
    fewer than k rows only if there are fewer candidates. Rows without id, and vectors that are null, empty, zero or hold null or
    non-finite components take no part; vectors of different lengths don't meet. Rows that repeat an id count each, under
    that id. Other columns are ignored.

    Every row has one hash string per tree. A query takes as candidates all rows that share a prefix with it in some tree. It
    starts from whole strings and ascends in all trees together; how far is set by at most PILOTS queries whose true neighbours are
    looked up first, of which the share `recall` must be found. Trees are sorted arrays cut into shards. Within them scores are
    taken from 16-bit components; the best half more than k are then scored anew on the original vectors.
    """
    usable = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), _usable(F.col(vector)).alias("v")).where("vec_id is not null and v is not null")
    rows = materialize(usable.withColumn("row", F.monotonically_increasing_id()))
    n, longest = rows.agg(F.count("*"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))).first()
    queries, hashes, keep = rows.where(is_query), Hashes(longest or 1.0, trees), k + k // 2
    sample = rows.orderBy(F.xxhash64("row")).limit(SAMPLE).select("v").toArrow()["v"].combine_chunks()
    drawn = [hashes(v, asks=False) for _, v in _by_size(sample)] if len(sample) else [np.zeros((1, trees), np.int64)]
    forest = np.sort(np.concatenate(drawn).T, axis=1)
    pilots = queries.orderBy(F.xxhash64(F.lit(1), "row")).limit(PILOTS).toArrow()
    if len(pilots):
        sizes = np.diff(pilots["v"].combine_chunks().offsets.to_numpy())
        pilots = pilots.filter(pa.array(sizes == np.bincount(sizes).argmax()))
    neighbours = _true_neighbours(rows, pilots, k) if len(pilots) else []
    wanted = _wanted(pilots, neighbours, hashes, forest, recall) if neighbours else 1.0

    per_tree = min(-(-n // SHARD) or 1, forest.shape[1])
    cuts = forest[:, [forest.shape[1] * i // per_tree for i in range(1, per_tree)]]

    def index(batches):
        """A row per tree: the shard that holds its hash string, and the vector in 16-bit steps."""
        for batch in batches:
            for at, v in _by_size(batch["v"]):
                keys, step = hashes(v, asks=False), np.abs(v).max(axis=1) / _LEVEL
                codes = np.round(v / step[:, None]).astype(np.int16)
                packed = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, codes.shape[1]), pa.int32()), pa.array(codes.ravel()))
                part = batch.select(["row", "vec_id"]).take(pa.array(at))
                for t in range(trees):
                    shard = t * per_tree + np.searchsorted(cuts[t], keys[:, t], side="right")
                    yield pa.RecordBatch.from_arrays([pa.array(shard.astype(np.int32)), *part.columns, pa.array(keys[:, t]), pa.array(step), packed], ["shard", "row", "vec_id", "key", "step", "code"])

    def ask(batches):
        """A copy of each query for every shard that its prefix reaches into."""
        for batch in batches:
            for at, v in _by_size(batch["v"]):
                keys = hashes(v, asks=True)
                low, high = prefix_range(keys, levels(keys, forest, wanted))
                part = batch.select(["row", "v"]).take(pa.array(at))
                for t in range(trees):
                    first, last = np.searchsorted(cuts[t], low[:, t], side="right"), np.searchsorted(cuts[t], high[:, t], side="right")
                    copies = np.repeat(np.arange(len(at)), last - first + 1)
                    shard = t * per_tree + first[copies] + np.arange(len(copies)) - np.searchsorted(copies, copies)
                    asked = part.take(pa.array(copies))
                    yield pa.RecordBatch.from_arrays([pa.array(shard.astype(np.int32)), *asked.columns, pa.array(low[copies, t]), pa.array(high[copies, t])], ["shard", "row", "v", "low", "high"])

    def build(held: pa.Table):
        held = held.sort_by("key")
        columns = [held[c].to_numpy() for c in ("key", "row", "vec_id", "step")]
        sorted_ = {}
        for at, codes in _by_size(held["code"].combine_chunks()):
            keys, rows, ids, step = (c[at] for c in columns)
            sorted_[codes.shape[1]] = keys, rows, ids, codes * step[:, None].astype(np.float32)
        return sorted_

    def search(sorted_, asked: pa.RecordBatch) -> pa.RecordBatch:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        lows, highs, own = (asked[c].to_numpy() for c in ("low", "high", "row"))
        for at, v in _by_size(asked["v"]):
            if v.shape[1] not in sorted_:
                continue
            keys, rows, ids, held = sorted_[v.shape[1]]
            a, b = np.searchsorted(keys, lows[at]), np.searchsorted(keys, highs[at], side="right")
            _, same = np.unique(np.stack([a, b]), axis=1, return_inverse=True)
            order = np.argsort(same, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(same[order])) + 1):
                start, end = a[group[0]], b[group[0]]
                for i in range(0, len(group), 64):  # queries with the same prefix are multiplied together
                    block = group[i : i + 64]
                    scores = v[block].astype(np.float32) @ held[start:end].T
                    scores[own[at[block]][:, None] == rows[start:end]] = -np.inf
                    for q, s in zip(at[block], scores):
                        best = _best(s, ids[start:end], keep)
                        best = best[s[best] > -np.inf]
                        found.append((np.full(len(best), own[q]), rows[start:end][best], s[best].astype(float)))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query", "row", "near"])

    held = rows.mapInArrow(index, "shard int, row long, vec_id long, key long, step double, code array<smallint>")
    asked = queries.mapInArrow(ask, "shard int, row long, v array<double>, low long, high long")
    hits = probe(held, asked, trees * per_tree, build, search, "query long, row long, near double").groupBy("query", "row").agg(F.max("near").alias("near"))
    return _rescored(hits, rows, k, keep)


def _rescored(hits: DataFrame, rows: DataFrame, k: int, keep: int) -> DataFrame:
    """The k best of the `keep` nearest hits of each query, scored on the original vectors."""
    near = Window.partitionBy("query").orderBy(F.desc("near"), "row")
    pairs = hits.withColumn("place", F.row_number().over(near)).where(F.col("place") <= keep).select("query", "row")
    asks = rows.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    score = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = pairs.join(rows, "row").join(asks, "query").select("query", "query_id", "vec_id", "row", score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
