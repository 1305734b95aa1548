"""Hard-negative mining with cover trees over norm-augmented vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.probing import matrix, probe
from larder.llm.top_products import as_integers
from larder.sources.tables import materialize

#: Rows of a shard, each with its own tree; centres of the level above; rows that are sampled for centres and first scores.
SHARD, CENTRES, SAMPLE = 8192, 1024, 4096
#: Rows of a leaf, children of a node, and the factor by which covering radii shrink from level to level.
LEAF, CHILDREN, SHRINK = 256, 32, 1.3
_FAR = 2.0**62


def products(vectors: np.ndarray, query: np.ndarray, longest: float) -> np.ndarray:
    """Exact integer products with vectors of at most the length `longest`.

    They are computed in doubles where every partial sum is below 2^53, else in Python's integers, held at 62 bits.
    """
    if longest * np.linalg.norm(query) >= 2**52:
        exact = np.array([sum(int(a) * int(b) for a, b in zip(v, query)) for v in vectors], dtype=object)
        return np.clip(exact, -(2**62), 2**62).astype(np.int64)
    return (vectors @ query).astype(np.int64)


def bounds(product: np.ndarray, radius: np.ndarray, longest: float, size: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest product of a query of length `size` with any vector inside each ball.

    All vectors have length `longest` once their last coordinate makes up for what they lack, and the query's last
    coordinate is 0. So products follow from distances, and the triangle inequality bounds both.
    """
    away = np.sqrt(np.maximum(longest**2 + size**2 - 2 * product, 0))
    slack = 1e-9 * (longest * size + 1)
    closest = np.maximum(away - radius, 0)
    high = np.minimum(product + size * radius, (longest**2 + size**2 - closest**2) / 2)
    low = np.maximum(product - size * radius, (longest**2 + size**2 - (away + radius) ** 2) / 2)
    return low - slack, high + slack


@dataclass
class Level:
    """Nodes of one level: centre, covering radius, the rows from `start` to `end`, and the node above."""

    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray
    above: np.ndarray
    leaf: np.ndarray


class CoverTree:
    """Vectors in nested balls; the balls of each level are smaller than those above."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.longest = longest
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        points = np.hstack([vectors, rest[:, None]])
        self.order = np.arange(len(points))
        self.levels: list[Level] = []
        nodes = [(0, 0, len(points), 0)]
        while nodes:
            rows = []
            below: list[tuple[int, int, int, int]] = []
            for i, (above, start, end, _) in enumerate(nodes):
                own = points[self.order[start:end]]
                away = np.linalg.norm(own - own[0], axis=1)
                radius = away.max()
                split = end - start > LEAF and radius > 0
                rows.append((own[0, :-1], radius, start, end, above, not split))
                if split:
                    groups = self._cover(own, radius / SHRINK)
                    self.order[start:end] = self.order[start:end][np.concatenate(groups)]
                    cuts = start + np.cumsum([0, *map(len, groups)])
                    below += [(i, int(a), int(b), 0) for a, b in zip(cuts, cuts[1:])]
            self.levels.append(Level(*(np.array(c) for c in zip(*rows))))
            nodes = below
        self.vectors = vectors[self.order]

    @staticmethod
    def _cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
        """Groups of points around one of them each: within `radius`, or at the nearest of the last allowed centres."""
        left, groups, centres = np.arange(len(points)), [], []
        while len(left) and len(centres) < CHILDREN:
            near = np.linalg.norm(points[left] - points[left[0]], axis=1) <= radius
            centres.append(left[0])
            groups.append(left[near])
            left = left[~near]
        if len(left):
            c = points[centres]
            nearest = ((c**2).sum(axis=1) - 2 * points[left] @ c.T).argmin(axis=1)
            groups = [np.concatenate([g, left[nearest == i]]) for i, g in enumerate(groups)]
        return groups

    def search(self, query: np.ndarray, lows: np.ndarray, highs: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int):
        """For each window from lows[w] to highs[w]: rows and products of the k best allowed rows, ties to smaller ids.

        Nodes whose products lie outside of all windows are skipped with all below them. The remaining leaves are
        verified from the highest bound on, until none can add to a window.
        """
        size = float(np.linalg.norm(query))
        starts, ends, tops = [], [], []
        alive = np.ones(1, bool)
        for level in self.levels:
            on = np.flatnonzero(alive[level.above])
            low, high = bounds(level.centre[on] @ query, level.radius[on], self.longest, size)
            meets = ((low[:, None] <= highs) & (high[:, None] >= lows)).any(axis=1)
            alive = np.zeros(len(level.leaf), bool)
            alive[on[meets]] = True
            found = level.leaf[on] & meets
            starts.append(level.start[on[found]])
            ends.append(level.end[on[found]])
            tops.append(high[found])
        start, end, top = map(np.concatenate, (starts, ends, tops))
        best = np.argsort(-top, kind="stable")
        start, end, top = start[best], end[best], top[best]
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in lows]
        floors, at, step, every = lows.astype(float), 0, 2, None
        while at < len(start) and (top[at] >= floors).any():
            rows = np.concatenate([np.arange(a, b) for a, b in zip(start[at : at + step], end[at : at + step])])
            if every is None and 8 * len(rows) > len(self.order):  # cheaper than copying so many vectors
                every = products(self.vectors, query, self.longest)
            scores = products(self.vectors[rows], query, self.longest) if every is None else every[rows]
            rows = self.order[rows]
            high = scores >= floors.min()
            rows, scores = rows[high], scores[high]
            rows, scores = rows[allowed[rows]], scores[allowed[rows]]
            for w in range(len(lows)):
                inside = (scores >= floors[w]) & (scores <= highs[w])
                r, s = np.concatenate([hits[w][0], rows[inside]]), np.concatenate([hits[w][1], scores[inside]])
                first = np.lexsort((ids[r], -s))[:k]
                hits[w] = r[first], s[first]
                if len(first) == k:
                    floors[w] = s[first[-1]]
            at, step = at + step, step * 4
        return hits


_ANCHOR = "row long, label string, v array<double>, windows array<struct<id:long,low:long,high:long>>"


def _search(anchors: DataFrame, held: DataFrame, shards: int, choose, same: bool, k: int, longest: float) -> DataFrame:
    """row, window, id, score, held_row: the k best rows of each anchor's windows with its own label or with another."""

    def build(rows: pa.Table):
        labels, keys, ids = rows["label"].to_numpy(), rows["row"].to_numpy(), rows["id"].to_numpy()
        sizes = np.diff(rows["v"].combine_chunks().offsets.to_numpy())
        trees = {}
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            trees[int(size)] = CoverTree(matrix(rows["v"].take(pa.array(at))), longest), labels[at], keys[at], ids[at]
        return trees

    def search(trees, asked: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for row, label, v, windows in zip(*(asked[c].to_pylist() for c in ("row", "label", "v", "windows"))):
            if len(v) not in trees:
                continue
            tree, labels, keys, ids = trees[len(v)]
            allowed = (labels == label) & (keys != row) if same else labels != label
            lows, highs = (np.array([w[c] for w in windows]) for c in ("low", "high"))
            for w, (r, s) in zip(windows, tree.search(np.array(v), lows, highs, allowed, ids, k)):
                out.append((np.full(len(r), row), np.full(len(r), w["id"]), keys[r], ids[r], s))
        columns = [np.concatenate([o[i] for o in out]) if out else np.zeros(0, np.int64) for i in range(5)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "window", "held_row", "id", "score"])

    found = probe(held, anchors.mapInArrow(choose, f"shard int, {_ANCHOR}"), shards, build, search, "row long, window long, held_row long, id long, score long")
    place = F.row_number().over(Window.partitionBy("row", "window").orderBy(F.desc("score"), "id", "held_row"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the vectors of other labels that score nearly as high as the positive.

    `is_anchor` is a condition on the column vec_id. Scores are inner products of vectors whose components became
    floor(scale * x). An anchor's positives are the other rows of its label with the highest scores. Negatives score at
    most as high as the positive and at least `percent` percent of it; a negative positive_score therefore has none.
    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score); higher scores come first, ties by
    smaller id. Rows without id or label, and vectors that are null, empty or hold null or non-finite components,
    take no part; vectors of different lengths don't meet. Rows that repeat an id count each. Other columns are ignored.

    Rows are divided among balls around sampled centres, and each shard of a ball has a cover tree. An anchor visits only
    the balls that can hold a score in one of its windows.
    """
    rows = materialize(
        vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), as_integers(F.col(vector), scale).alias("v"))
        .where("vec_id is not null and label is not null and v is not null and size(v) > 0")
        .withColumn("row", F.monotonically_increasing_id())
    )
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    n, longest = rows.agg(F.count("*"), F.coalesce(F.max(length), F.lit(0.0))).first()
    sample = rows.orderBy(F.xxhash64("row")).limit(SAMPLE).toArrow()
    sizes = np.diff(sample["v"].combine_chunks().offsets.to_numpy()) if len(sample) else np.zeros(0, int)
    usual = int(np.bincount(sizes).argmax()) if len(sizes) else 0
    sample = sample.filter(pa.array(sizes == usual))
    sampled = matrix(sample["v"]) if len(sample) else np.zeros((0, usual))
    s_label, s_row = (sample[c].to_numpy(zero_copy_only=False) for c in ("label", "row"))
    centres = sampled[: max(1, min(CENTRES, n // SHARD))]
    rest = lambda v: np.sqrt(np.maximum(longest**2 - (v**2).sum(axis=1), 0))
    c_rest = rest(centres)

    def place(batches):
        """The nearest centre of each row and its distance; rows of an unusual dimension are infinitely far from the first."""
        for batch in batches:
            size = np.diff(batch["v"].offsets.to_numpy())
            ball, away = np.zeros(len(batch), np.int32), np.full(len(batch), np.inf)
            at = np.flatnonzero(size == usual)
            if len(at):
                v = matrix(batch["v"].take(pa.array(at)))
                squares = np.maximum(2 * longest**2 - 2 * (v @ centres.T + np.outer(rest(v), c_rest)), 0)
                ball[at], away[at] = squares.argmin(axis=1), np.sqrt(squares.min(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ball), pa.array(away)], [*batch.schema.names, "ball", "away"])

    placed = rows.select("row", F.col("vec_id").alias("id"), "label", "v").mapInArrow(place, "row long, id long, label string, v array<double>, ball int, away double")
    balls = placed.groupBy("ball").agg(F.count("*").alias("rows"), F.max("away").alias("radius")).orderBy("ball").collect()  # at most CENTRES
    parts = {b.ball: -(-b.rows // SHARD) for b in balls}
    first = dict(zip(parts, np.cumsum([0, *parts.values()]).tolist()))
    shards = max(1, sum(parts.values()))
    numbers = lambda of: F.element_at(F.create_map(*[F.lit(x) for b in parts for x in (b, of[b])]), F.col("ball")) if parts else F.lit(0)
    held = placed.select("row", "id", "label", "v", (numbers(first) + F.pmod(F.xxhash64("row"), numbers(parts))).cast("int").alias("shard"))
    ball, radius = np.array([b.ball for b in balls], int), np.array([b.radius for b in balls])

    def chooser(same: bool, k: int):
        def choose(batches):
            """A copy of each anchor for every shard that can hold one of its k best rows in a window."""
            for batch in batches:
                rows, shard, windows = [], [], []
                for i, (row, own, v, wanted) in enumerate(zip(*(batch[c].to_pylist() for c in ("row", "label", "v", "windows")))):
                    on = np.ones(len(ball), bool)
                    if len(v) == usual:
                        q = np.array(v)
                        scores = products(sampled, q, longest)
                        scores = np.sort(scores[(s_label == own) & (s_row != row) if same else s_label != own])
                        for w in wanted:
                            inside = scores[: np.searchsorted(scores, w["high"], side="right")]
                            if len(inside) >= k:
                                w["low"] = max(w["low"], int(inside[-k]))
                        low, high = bounds(centres[ball] @ q, radius, longest, float(np.linalg.norm(q)))
                        on = np.any([(low <= w["high"]) & (high >= w["low"]) for w in wanted], axis=0) | ~np.isfinite(radius)
                    for b in ball[on]:
                        rows += [i] * parts[b]
                        shard += range(first[b], first[b] + parts[b])
                        windows += [wanted] * parts[b]
                copies = batch.take(pa.array(rows, pa.int64()))
                kind = pa.list_(pa.struct([("id", pa.int64()), ("low", pa.int64()), ("high", pa.int64())]))
                yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *(copies[c] for c in ("row", "label", "v")), pa.array(windows, kind)], ["shard", "row", "label", "v", "windows"])

        return choose

    window = lambda key, low, high: F.struct(key.cast("long").alias("id"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    anchors = rows.where(is_anchor)
    asks = anchors.select("row", "label", "v", F.array(window(F.lit(0), F.lit(-_FAR), F.lit(_FAR))).alias("windows"))
    near = materialize(_search(asks, held, shards, chooser(True, positives), True, positives, longest))
    lowest = F.ceil(F.col("score") * F.lit(percent).cast("decimal(3,0)") / 100)
    windows = near.where("score >= 0").groupBy("row").agg(F.collect_list(window(F.col("held_row"), lowest, F.col("score"))).alias("windows"))
    asks = anchors.select("row", "label", "v").join(windows, "row")
    hits = _search(asks, held, shards, chooser(False, negatives), False, negatives, longest)
    pairs = near.select("row", F.col("held_row").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        hits.select("row", "window", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        .join(pairs, ["row", "window"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
