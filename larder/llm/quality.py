"""Document quality by kernel ridge regression on text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from larder.llm.bytehash import BLANKS, hash_spans, row_slices, spans, text_bytes
from larder.sources.tables import materialize

#: Random Fourier features, and the ridge penalty for each labelled document.
FEATURES, RIDGE = 256, 1e-3
#: Equal slices of the raw score over which the calibration curve is fitted.
BINS = 512

_CLASSES = [
    ("letter", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("capital", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("digit", "0123456789"),
    ("stop", ".,;:"), ("mark", "!?"), ("symbol", "#$%&*+<=>@^_|~/\\{}[]"), ("quote", "'\"()-`"), ("line", "\n"), ("blank", " \t"),
]
_MEMBER = np.array([[chr(b) in chars for b in range(256)] for _, chars in _CLASSES] + [[b >= 0x80 for b in range(256)]], dtype=np.float32)


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text: shares of character classes, word lengths, repetition, size.

    A null or empty text has zeros everywhere.
    """
    out = np.zeros((len(texts), len(_MEMBER) + 7))
    for a, b in row_slices(texts):
        raw, rows = text_bytes(texts.slice(a, b - a))
        size = np.diff(rows)
        for i, (low, high) in enumerate(zip(rows[:-1], rows[1:]), a):
            if high > low:
                out[i, : len(_MEMBER)] = np.sqrt(_MEMBER @ np.bincount(raw[low:high], minlength=256) / (high - low))
        starts, ends, first = spans(raw, rows, ~BLANKS)
        n = np.diff(first)
        doc = np.repeat(np.arange(b - a), n)
        length = (ends - starts).astype(float)
        count = np.maximum(n, 1)
        mean = np.bincount(doc, length, b - a) / count
        words = hash_spans(raw, starts, ends)
        order = np.lexsort((words, doc))
        new = np.ones(len(words), bool)
        new[1:] = (np.diff(words[order].view(np.int64)) != 0) | (np.diff(doc[order]) != 0)
        pairs = words[:-1] * np.uint64(3) + words[1:]
        inner = doc[:-1] == doc[1:]
        order2 = np.lexsort((pairs, doc[:-1]))
        order2 = order2[inner[order2]]
        new2 = np.ones(len(order2), bool)
        new2[1:] = (np.diff(pairs[order2].view(np.int64)) != 0) | (np.diff(doc[order2]) != 0)
        column = len(_MEMBER)
        out[a:b, column] = np.log1p(size) / 10
        out[a:b, column + 1] = np.log1p(n) / 10
        out[a:b, column + 2] = np.log1p(mean) / 2
        out[a:b, column + 3] = np.log1p(np.sqrt(np.maximum(np.bincount(doc, length**2, b - a) / count - mean**2, 0))) / 2
        out[a:b, column + 4] = np.bincount(doc[order][new], minlength=b - a) / count
        out[a:b, column + 5] = np.bincount(doc[order2][new2], minlength=b - a) / np.maximum(n - 1, 1)
        out[a:b, column + 6] = np.sqrt(np.bincount(doc, (length > 20), b - a) / count)
    return out


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """Column function: statistics() of a text column."""
    values = statistics(texts)
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


@dataclass
class QualityModel:
    """Scaling, Fourier directions and phases, ridge weights, and the calibration curve."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos(((stats - self.centre) / self.spread) @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), *self.curve)


def isotonic(value: np.ndarray, target: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing fit of `target` over ascending `value`: middle and level of each pooled block."""
    blocks: list[list[float]] = []
    for v, t, w in zip(value, target, weight):
        blocks.append([v * w, t * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last)]
    middle, level, weight = (np.array(c) for c in zip(*[(v / w, t / w, w) for v, t, w in blocks]))
    return middle, level


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", width: float = 6.0) -> QualityModel:
    """Fit the score on all labelled documents.

    `labels` has doc_id and a 0/1 label; rows with nulls in either don't count, and nor do labels
    of documents that don't exist. A document counts once for each of its rows; of labels that repeat an id, the
    highest holds. Other columns are ignored. Without any labelled document every score is 0.5. `width` is the
    standard deviation of the Gaussian kernel over scaled statistics.

    Partitions reduce their documents to sums of the normal equations, which are added up in a few
    groups before the driver gets them: their size is fixed by FEATURES. The calibration curve is
    fitted on documents that the ridge weights behind it haven't seen.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("labelled_id")).agg(F.max(label).cast("double").alias("y"))
    # statistics are small: they are joined, not the texts
    stats = docs.select(F.col(doc_id).alias("doc_id"), text_statistics(F.col(text)).alias("stats"))
    rows = materialize(stats.join(known, F.col("doc_id") == F.col("labelled_id")).select("stats", "y", F.pmod(F.xxhash64("doc_id"), F.lit(3)).cast("int").alias("fold")))
    n_stats = len(_MEMBER) + 7
    sums = rows.agg(F.count("*").alias("n"), *[f(F.col("stats")[i]).alias(f"{g}{i}") for i in range(n_stats) for f, g in ((F.avg, "m"), (F.stddev_pop, "s"))]).first()
    rng = np.random.default_rng(7)
    size = FEATURES + 1
    model = QualityModel(np.zeros(n_stats), np.ones(n_stats), rng.normal(size=(n_stats, FEATURES)) / width, rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(size), (np.array([0.0]), np.array([0.5])))
    if not sums.n:
        return model
    model.centre = np.array([sums[f"m{i}"] for i in range(n_stats)])
    model.spread = np.array([max(sums[f"s{i}"], 1e-3) for i in range(n_stats)])

    def partial(batches):
        total = np.zeros((3, size * (size + 1)))
        for batch in batches:
            if len(batch):
                phi = model.features(np.array(batch["stats"].flatten()).reshape(len(batch), -1))
                y, fold = np.array(batch["y"]), np.array(batch["fold"])
                for k in range(3):
                    mine = phi[fold == k]
                    total[k] += np.hstack([mine.T @ mine, (mine.T @ y[fold == k])[:, None]]).ravel()
        yield pa.RecordBatch.from_pydict({"fold": pa.array(range(3), pa.int32()), "sums": pa.array(list(total), pa.list_(pa.float64()))})

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(size * (size + 1))
        for row in group["sums"]:
            total += np.array(row.values)
        return pa.table({"fold": group["fold"][:1], "sums": pa.array([total], pa.list_(pa.float64()))})

    parts = rows.mapInArrow(partial, "fold int, sums array<double>").withColumn("part", F.pmod(F.monotonically_increasing_id().bitwiseXOR(F.shiftright(F.monotonically_increasing_id(), 33)), F.lit(8)))
    few = parts.groupBy("fold", "part").applyInArrow(add, "fold int, sums array<double>").toArrow()
    totals = np.zeros((3, size, size + 1))
    for fold, row in zip(few["fold"].to_pylist(), few["sums"]):
        totals[fold] += np.array(row.values).reshape(size, size + 1)

    def solve(total: np.ndarray) -> np.ndarray:
        return np.linalg.solve(total[:, :-1] + RIDGE * max(total[-1, -2], 1) * np.eye(size) / 10, total[:, -1])

    others = [solve(totals.sum(axis=0) - totals[k]) for k in range(3)]
    model.weights = solve(totals.sum(axis=0))

    @F.arrow_udf(DoubleType())
    def unseen(stats: pa.Array, fold: pa.Array) -> pa.Array:
        phi = model.features(np.array(stats.flatten()).reshape(len(stats), -1))
        return pa.array(np.einsum("ij,ij->i", phi, np.array(others)[np.array(fold)]))

    place = F.floor((F.greatest(F.least("raw", F.lit(1.5)), F.lit(-0.5)) + 0.5) / 2 * BINS)
    bins = rows.select("y", unseen("stats", "fold").alias("raw")).groupBy(place.alias("bin")).agg(F.avg("raw").alias("raw"), F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("bin").collect()
    middle, level = isotonic(*(np.array([b[c] for b in bins], float) for c in ("raw", "y", "n")))
    # the ends keep a slope, so that documents beyond them are still ranked
    model.curve = np.concatenate([[middle[0] - 1], middle, [middle[-1] + 1]]), np.concatenate([[level[0] / 2], level * 0.998 + 0.001, [(1 + level[-1]) / 2]]).clip(0, 1)
    model.curve = model.curve[0], np.maximum.accumulate(model.curve[1])
    return model


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Column function: calibrated probability that a text is of good quality; null counts as empty."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(statistics(texts)))

    return score(text)
