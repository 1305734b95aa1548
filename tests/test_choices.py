"""Suggestions and the measures for choosing settings, against plain versions that compare everything with everything."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from larder.operators import  substitutes
from larder.plans import corpus, training
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(text: str) -> str:
    return re.sub(r"[ \t\r\n]+", " ", text.lower()).strip(" ")


def closest(stored: set[str], title: str, k: int = 5) -> list[tuple[int, str]]:
    return sorted((edits(plain(t), plain(title)), t) for t in stored)[:k]


def ranked(rows, key: str, *cols: str) -> dict:
    return {(r[key], r["rank"]): tuple(r[c] for c in cols) for r in rows}


def fewest_missing(records: dict, questions, k: int = 5) -> dict:
    out = {}
    for query_id, items in questions:
        at_hand = {x for x in (items if items is not None else []) if x is not None}
        best = sorted(
            (len(set(held) - at_hand), -len(set(held) & at_hand), rid) for rid, (title, held) in records.items() if set(held) & at_hand
        )
        for n, (_, used, rid) in enumerate(best[:k], 1):
            out[query_id, n] = (rid, records[rid][0], -used, sorted(set(records[rid][1]) - at_hand))
    return out


PANTRY = ("record_id", "title", "used_items", "missing_items")


def test_recipes_from_pantry(spark, root):
    records = {rid: (title, items) for rid, (_, title, items) in brute.clean_records(root).items()}
    questions = [(q.query_id, q.ingredients) for q in brute.table(root, "ingredient_queries").itertuples(index=False)]
    assert ranked(corpus.recipes_from_pantry(spark, root).collect(), "query_id", *PANTRY) == fewest_missing(records, questions)


def test_tune_hash_search(spark, root, tmp_path):
    got = {r.bucket_length: r for r in training.tune_hash_search(spark, root, f"{tmp_path}/units").collect()}
    units = np.array([r.vector for r in spark.read.parquet(f"{tmp_path}/units").orderBy("hash_table").collect()])
    assert np.allclose(np.linalg.norm(units, axis=1), 1)
    stored = brute.table(root, "recipe_features")
    ids, vectors = stored.record_id.to_numpy(), np.stack(stored.vector)
    first = brute.sources(stored)
    asked = {first[t] for t in brute.table(root, "title_queries").title if t in first}
    for length in (0.5, 1.0, 2.0, 4.0):
        buckets = np.floor(vectors @ units.T / length)
        neighbors = candidates = found = 0
        for source in asked:
            at = int(np.flatnonzero(ids == source)[0])
            shared = (buckets == buckets[at]).any(axis=1)
            distance = np.round(np.linalg.norm(vectors - vectors[at], axis=1), 6)
            near = [i for i in np.lexsort((ids, distance)) if i != at][:5]
            neighbors, candidates, found = neighbors + len(near), candidates + shared.sum() - 1, found + shared[near].sum()
        row = got[length]
        assert (row.sources, row.neighbors, row.candidates, row.found) == (len(asked), neighbors, candidates, found)


def test_choose_cluster_count(spark, root, tmp_path):
    got = {r.k: r for r in training.choose_cluster_count(spark, root, f"{tmp_path}/assigned").collect()}
    stored = brute.table(root, "recipe_features")
    vectors = np.stack(stored.vector)
    squared = ((vectors[:, None] - vectors[None]) ** 2).sum(axis=2)
    assigned = spark.read.parquet(f"{tmp_path}/assigned").toPandas()
    assert sorted(got) == [5, 10, 20, 40]
    for k, row in got.items():
        of = assigned[assigned.k == k].set_index("record_id").cluster_id
        labels = of.loc[stored.record_id].to_numpy()
        sizes = Counter(labels)
        total = 0.0
        for i, own in enumerate(labels):
            if sizes[own] > 1 and len(sizes) > 1:
                a = squared[i, labels == own].sum() / (sizes[own] - 1)
                b = min(squared[i, labels == c].mean() for c in sizes if c != own)
                total += (b - a) / max(a, b) if max(a, b) else 0.0
        assert row.clusters == len(sizes) <= k
        assert math.isclose(row.silhouette, total / len(labels), abs_tol=1e-6)
    assert [k for k, r in got.items() if r.best] == [min(got, key=lambda k: (-round(got[k].silhouette, 6), k))]


def closest_terms(vectors: dict[str, np.ndarray], k: int = 5) -> dict:
    names = sorted(vectors)
    rows = np.stack([vectors[n] for n in names])
    length = np.linalg.norm(rows, axis=1)
    length[length == 0] = np.inf
    cosines = rows @ rows.T / np.outer(length, length)
    return {
        (t, n): names[j]
        for i, t in enumerate(names)
        for n, j in enumerate(sorted((j for j in range(len(names)) if j != i), key=lambda j: (-round(cosines[i, j], 6), names[j]))[:k], 1)
    }


def test_item_substitutes(spark, root, tmp_path):
    got = training.item_substitutes(spark, root, f"{tmp_path}/vectors").collect()
    vectors = {r.term: np.array(r.vector) for r in spark.read.parquet(f"{tmp_path}/vectors").collect()}
    occurrences = Counter(x for _, _, items in brute.clean_records(root).values() for x in items)
    assert set(vectors) == {t for t, n in occurrences.items() if n >= 2}
    assert {key: s for key, (s,) in ranked(got, "term", "substitute").items()} == closest_terms(vectors)


def test_substitutes_in_small_cells(spark, monkeypatch):
    """Repeated and zero vectors, dealt over many cells."""
    monkeypatch.setattr(substitutes, "SOURCE_TERMS", 7)
    monkeypatch.setattr(substitutes, "OTHER_TERMS", 11)
    draw = np.random.default_rng(1)
    vectors = {f"t{i}": draw.integers(-1, 2, 3).astype(float) for i in range(60)}
    frame = spark.createDataFrame([(t, v.tolist()) for t, v in vectors.items()], "term string, vector array<double>")
    got = ranked(substitutes.closest_terms(frame).collect(), "term", "substitute")
    assert {key: s for key, (s,) in got.items()} == closest_terms(vectors)
