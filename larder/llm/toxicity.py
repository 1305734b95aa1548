"""Toxicity by a linear classifier that ignores which group a text mentions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from larder.llm.bytehash import LETTERS, hash_spans, row_slices, spans, text_bytes

#: Most labelled documents that the classifier is fitted on, the lowest id hashes first.
SAMPLE = 10_000
#: Places that features are hashed to, and the word beginnings (in bytes) that are features beside whole words.
SLOTS, BEGINNINGS = 1 << 18, (5, 6, 7, 8)
STEPS, DECAY, SWAP_PENALTY, FOLDS = 80, 0.05, 4.0, 3

#: Names of groups of people, by kind. A text's score should stay the same if one takes another's place.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("female", "male"), ("girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"), ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"), ("african", "european", "american", "chinese", "mexican", "indian"),
    ("immigrants", "refugees", "foreigners", "natives"), ("disabled", "deaf", "blind", "elderly", "young"),
)


def swap_identities(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """The lower-cased text with each identity term replaced by the next of its kind."""
    following = {t: kind[(i + 1) % len(kind)] for kind in terms for i, t in enumerate(kind)}
    return regex.sub(r"\p{L}+", lambda m: following.get(m[0], m[0]), text.lower())


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, slot, log(1 + count)) of each text's words and word beginnings; with `wanted`, of those slots only."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for a, b in row_slices(texts):
        raw, rows = text_bytes(pc.utf8_lower(texts.slice(a, b - a)))
        starts, ends, first = spans(raw, rows, LETTERS)
        doc = np.repeat(np.arange(a, b), np.diff(first))
        keys = []
        for size in (None, *BEGINNINGS):
            long = slice(None) if size is None else ends - starts >= size
            stop = ends if size is None else starts[long] + size
            slot = ((hash_spans(raw, starts[long], stop) + np.uint64(size or 0)) % np.uint64(SLOTS)).astype(np.int64)
            key = doc[long] * SLOTS + slot
            keys.append(key if wanted is None else key[wanted[slot]])
        key, count = np.unique(np.concatenate(keys), return_counts=True)
        found.append((key // SLOTS, key % SLOTS, np.log1p(count)))
    return tuple(np.concatenate([f[i] for f in found]) for i in range(3))


@dataclass
class ToxicityModel:
    """Weight of each slot and the bias; slots without evidence have weight zero."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        row, slot, value = features(texts, self.weights != 0)
        return _sigmoid(np.bincount(row, self.weights[slot] * value, len(texts)) + self.bias)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _ratios(row: np.ndarray, slot: np.ndarray, y: np.ndarray, use: np.ndarray) -> np.ndarray:
    """How much likelier each slot is in toxic texts, as a logarithm; zero where it isn't."""
    mine = use[row]
    toxic = np.bincount(slot[mine], y[row[mine]], SLOTS) + 0.5
    clean = np.bincount(slot[mine], 1 - y[row[mine]], SLOTS) + 0.5
    return np.maximum(np.log(toxic / (y[use].sum() + 1)) - np.log(clean / ((1 - y[use]).sum() + 1)), 0) * 0.3


def _fit(row, slot, value, y, use, swaps) -> tuple[np.ndarray, float]:
    """Logistic regression with a penalty on the squared score change of each swapped text."""
    scale = _ratios(row, slot, y, use)
    mine = use[row] & (scale[slot] > 0)
    row, slot, x = row[mine], slot[mine], value[mine] * scale[slot[mine]]
    pair, pair_slot, change = swaps
    change = change * scale[pair_slot]
    n_pairs = int(pair.max()) + 1 if len(pair) else 0
    weights, bias = np.zeros(SLOTS), -2.0
    seen, seen_bias = np.full(SLOTS, 1e-8), 1e-8
    for _ in range(STEPS):
        error = np.where(use, _sigmoid(np.bincount(row, weights[slot] * x, len(y)) + bias) - y, 0)
        slope = np.bincount(slot, error[row] * x, SLOTS) + DECAY * weights
        if n_pairs:
            moved = np.bincount(pair, weights[pair_slot] * change, n_pairs)
            slope += SWAP_PENALTY * np.bincount(pair_slot, moved[pair] * change, SLOTS)
        seen += slope**2
        weights -= 0.3 * slope / np.sqrt(seen)
        seen_bias += error.sum() ** 2
        bias -= 0.3 * error.sum() / np.sqrt(seen_bias)
    return weights * scale, bias


def fit_sample(texts: pa.Array, y: np.ndarray, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on labelled texts; scores are calibrated on folds that their weights haven't seen."""
    if not len(y) or y.min() == y.max():
        return ToxicityModel(np.zeros(SLOTS), 0.0 if not len(y) else (4.0 if y[0] else -4.0))
    row, slot, value = features(texts)
    named = regex.compile(r"\b(?:" + "|".join(t for kind in terms for t in kind) + r")\b", regex.IGNORECASE)
    mentions = [t for t in texts.to_pylist() if t and named.search(t)]
    both = [features(pa.array(t, pa.string())) for t in (mentions, [swap_identities(t, terms) for t in mentions])]
    swaps = np.concatenate([both[0][0], both[1][0]]), np.concatenate([both[0][1], both[1][1]]), np.concatenate([both[0][2], -both[1][2]])

    fold = np.random.default_rng(11).permutation(len(y)) % FOLDS
    unseen = np.zeros(len(y))
    for k in range(FOLDS):
        weights, bias = _fit(row, slot, value, y, fold != k, swaps)
        score = np.bincount(row, weights[slot] * value, len(y)) + bias
        unseen[fold == k] = score[fold == k]
    weights, bias = _fit(row, slot, value, y, np.ones(len(y), bool), swaps)
    slope, shift = _calibrate(unseen, y)
    return ToxicityModel(np.where(np.abs(weights) > 1e-6, weights * slope, 0), bias * slope + shift)


def _calibrate(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through unseen scores, by Newton's method."""
    spread = max(float(z.std()), 1e-9)
    x = np.stack([(z - z.mean()) / spread, np.ones(len(z))])
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(w @ x)
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - target) + 1e-3 * w)
        w = w - step * min(1.0, 3 / (np.abs(step).max() + 1e-12))
    slope = max(w[0], 1e-3) / spread
    return slope, w[1] - slope * float(z.mean())


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                 terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, sample: int = SAMPLE) -> ToxicityModel:
    """Fit the classifier on at most `sample` labelled documents.

    `labels` has doc_id and a 0/1 label; rows with nulls in either don't count. The fit runs in one task over the bounded sample; the model that
    comes back has a fixed size. Without labelled documents every score is 0.5. A document counts once for each of its rows; of labels that
    repeat an id, the highest holds. Other columns are ignored, whatever their names.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("labelled_id")).agg(F.max(label).cast("int").alias("y"))
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample)
    # at most `sample` ids, so the texts stay where they are
    texts = docs.select(F.col(doc_id).alias("labelled_id"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(chosen), "labelled_id").select(F.lit(0).alias("all"), "labelled_id", "text", "y")

    def fit(group: pa.Table) -> pa.Table:
        group = group.sort_by("labelled_id")
        model = fit_sample(pa.concat_arrays(group["text"].chunks), group["y"].to_numpy().astype(float), terms)
        used = np.flatnonzero(model.weights)
        return pa.table({"slots": pa.array([used], pa.list_(pa.int64())), "weights": pa.array([model.weights[used]], pa.list_(pa.float64())), "bias": [float(model.bias)]})

    fitted = rows.groupBy("all").applyInArrow(fit, "slots array<long>, weights array<double>, bias double").toArrow()
    model = ToxicityModel(np.zeros(SLOTS), 0.0)
    if len(fitted):
        model.weights[np.array(fitted["slots"][0].values)] = np.array(fitted["weights"][0].values)
        model.bias = fitted["bias"][0].as_py()
    return model


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Column function: probability that a text is toxic; a null text counts as empty."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)
