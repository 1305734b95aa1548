"""Statuses, nested answers and JSON documents of all questions, and reports on vocabularies, against plain versions."""

from __future__ import annotations

import json
import os
from collections import Counter

import numpy as np
import pytest

from larder.plans import corpus, training
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def records(root):
    return brute.clean_records(root)


@pytest.fixture(scope="module")
def stored(root):
    return brute.table(root, "recipe_features")


@pytest.fixture(scope="module")
def expected(root, records, stored):
    """(question set, query id) -> (status, answer), the answer as a tuple of plain values; None where there is none."""
    out = {}
    vocab = brute.vocabulary(records)
    asked = brute.table(root, "ingredient_queries")
    best = brute.recommend(records, vocab, asked)
    for q in asked.itertuples(index=False):
        hits = [best[q.query_id, n] for n in range(1, 6) if (q.query_id, n) in best]
        known = q.ingredients is not None and any(x in vocab for x in q.ingredients if x is not None)
        status = "invalid" if q.ingredients is None else "ok" if known else "no_known_terms"
        out["items", q.query_id] = status, [(records[r][1], round(s, 6)) for r, s in hits]
    firsts = brute.sources(stored)
    clusters = dict(zip(stored.record_id, stored.cluster_id))
    near = {t: brute.bucket_neighbours(stored, firsts[t]) for t in set(brute.table(root, "title_queries").title) if t in firsts}
    for q in brute.table(root, "title_queries").itertuples(index=False):
        status = "invalid" if q.title is None else "ok" if q.title in firsts else "not_found"
        ok = status == "ok"
        out["similar", q.query_id] = status, q.title, [(t, round(d, 6)) for _, d, t in near[q.title] if t != q.title] if ok else []
        peers = [t for _, t in brute.cluster_peers(stored, firsts[q.title])] if ok else []
        out["cluster", q.query_id] = status, q.title, clusters[firsts[q.title]] if ok else None, peers
    return out


def of(expected: dict, question_set: str) -> dict:
    return {query_id: answer for (name, query_id), answer in expected.items() if name == question_set}


def hits(rows, value: str) -> list[tuple[str, float]]:
    return [(r["title"], round(r[value], 6)) for r in rows]


def test_drop_empty_lists(spark, root):
    parsed = [(r.record_id, r.title, brute.parse_list(r.cleaned_ingredients)) for r in brute.table(root, "recipe_batches").itertuples(index=False)]
    got = {r.record_id: (r.title, r["items"]) for r in corpus.drop_empty_lists(spark, root).collect()}
    assert got == {i: (title, items) for i, title, items in parsed if items and items[0] is not None}


def test_embedding_vocabulary(spark, root, records):
    occurrences, held = Counter(), Counter()
    for _, _, items in records.values():
        occurrences.update(items)
        held.update(set(items))
    got = {r.term: (r.occurrences, r.records, r.in_count_vocabulary) for r in corpus.embedding_vocabulary(spark, root).collect()}
    assert got == {t: (n, held[t], held[t] > 1) for t, n in occurrences.items() if n > 1}


def test_encode_queries(spark, root, records):
    vocab = brute.vocabulary(records)
    asked = brute.table(root, "ingredient_queries").itertuples(index=False)
    got = [(r.query_id, r.term) for r in corpus.encode_queries(spark, root).collect()]
    assert sorted(got) == sorted((q.query_id, t) for q in asked if q.ingredients is not None for t in set(q.ingredients) if t in vocab)


def test_vocabulary_guard_and_growth(spark, root, records):
    terms = {v: set(brute.vocabulary(rows)) for v, rows in brute.versions(records).items()}
    guard = {r.version: (r.vocabulary_size, r.trainable) for r in corpus.vocabulary_guard(spark, root).collect()}
    assert guard == {v: (len(t), bool(t)) for v, t in terms.items()}
    growth = sorted((r.version, r.term, r.change) for r in corpus.vocabulary_growth(spark, root).collect())
    assert growth == sorted((v, t, "added") for v in terms for t in terms[v] - terms.get(v - 1, set()))


def test_fresh_hashes_find_near_records(spark, root, stored):
    """Which rows share a new bucket is drawn, but distances, order and the source's own place are not."""
    vectors = dict(zip(stored.record_id, np.stack(stored.vector)))
    firsts = brute.sources(stored)
    titles = {q.query_id: q.title for q in brute.table(root, "title_queries").itertuples(index=False)}
    rows = sorted(training.fresh_hash_neighbors(spark, root).collect(), key=lambda r: (r.query_id, r.rank))
    assert {r.query_id for r in rows} == {i for i, t in titles.items() if t in firsts}
    for before, row in zip([None, *rows], rows):
        assert np.isclose(row.distance, np.linalg.norm(vectors[row.record_id] - vectors[firsts[titles[row.query_id]]]), atol=1e-9)
        if row.rank == 1:
            assert round(row.distance, 6) == 0
        else:
            assert (round(before.distance, 6), before.record_id) < (round(row.distance, 6), row.record_id)
