"""Corpus, vocabulary and question-1 jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import math
import os
import random

import pytest

from larder.plans import corpus
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def records(root):
    return brute.clean_records(root)


def test_clean_training_records(spark, root, records):
    got = {r.record_id: (r.batch_id, r.title, list(r.items)) for r in corpus.clean_training_records(spark, root).collect()}
    assert got == records


def test_count_records(spark, root, records):
    batches = brute.table(root, "recipe_batches")
    got = {r.batch_id: (r.input_rows, r.complete_rows, r.clean_rows) for r in corpus.count_records(spark, root).collect()}
    for b, grp in batches.groupby("batch_id"):
        complete = int((grp.title.notna() & grp.cleaned_ingredients.notna()).sum())
        clean = sum(1 for rec in records.values() if rec[0] == b)
        assert got[b] == (len(grp), complete, clean)


def test_term_limit_keeps_the_first_terms(spark, root):
    whole = {(r.term_id, r.term) for r in corpus.fit_vocabulary(spark, root).collect()}
    assert {(r.term_id, r.term) for r in corpus.fit_vocabulary(spark, root, max_terms=7).collect()} == {x for x in whole if x[0] < 7}


def test_fit_vocabulary(spark, root, records):
    expected = brute.vocabulary(records)
    got = {r.term: (r.term_id, r.tf, r.df) for r in corpus.fit_vocabulary(spark, root).collect()}
    assert got == expected


def test_record_norms_and_postings(spark, root, records):
    vocab = brute.vocabulary(records)
    norms = {r.record_id: (r.squared_norm, r.terms) for r in corpus.record_norms(spark, root).collect()}
    postings = {(r.record_id, r.term): r.n for r in corpus.count_vectors(spark, root).collect()}
    for rid, (_, _, items) in records.items():
        known = [t for t in items if t in vocab]
        counts = {t: known.count(t) for t in set(known)}
        assert norms[rid] == (sum(v * v for v in counts.values()), len(counts))
        for t, n in counts.items():
            assert postings[(rid, t)] == n
    assert len(postings) == sum(len({t for t in rec[2] if t in vocab}) for rec in records.values())


def test_recommend_top_k(spark, root, records):
    vocab = brute.vocabulary(records)
    expected = brute.recommend(records, vocab, brute.table(root, "ingredient_queries"))
    got = {(r.query_id, r.rank): (r.record_id, r.score, r.title) for r in corpus.recommend_top_k(spark, root).collect()}
    assert set(got) == set(expected)
    for key, (rid, score) in expected.items():
        assert got[key][0] == rid, key
        assert math.isclose(got[key][1], score, abs_tol=1e-9)
        assert got[key][2] == records[rid][1]


def test_vocabulary_by_version(spark, root, records):
    got = {}
    for r in corpus.vocabulary_by_version(spark, root).collect():
        got.setdefault(r.version, {})[r.term] = (r.term_id, r.tf, r.df)
    for v, recs in brute.versions(records).items():
        assert got.get(v, {}) == brute.vocabulary(recs)


def test_recommend_per_version(spark, root, records):
    queries = brute.table(root, "ingredient_queries")
    got = {(r.version, r.query_id, r.rank): (r.record_id, r.score) for r in corpus.recommend_per_version(spark, root).collect()}
    for v, recs in brute.versions(records).items():
        expected = brute.recommend(recs, brute.vocabulary(recs), queries)
        mine = {k[1:]: val for k, val in got.items() if k[0] == v}
        assert set(mine) == set(expected)
        for key, (rid, score) in expected.items():
            assert mine[key][0] == rid
            assert math.isclose(mine[key][1], score, abs_tol=1e-9)


def test_duplicate_titles(spark, root, records):
    by_title = {}
    for rid, (_, title, items) in records.items():
        by_title.setdefault(title, []).append((rid, tuple(items)))
    expected = {
        t: (len(v), min(r for r, _ in v), len({i for _, i in v})) for t, v in by_title.items() if len(v) >= 2
    }
    got = {r.title: (r.records, r.first_record_id, r.distinct_lists) for r in corpus.duplicate_titles(spark, root).collect()}
    assert got == expected


def _check_neighbours(got_rows, expected):
    got = {(r.record_id, r.rank): (r.neighbor_id, r.score) for r in got_rows}
    assert set(got) == set(expected)
    for key, (rid, score) in expected.items():
        assert got[key][0] == rid, key
        assert math.isclose(got[key][1], score, abs_tol=1e-9)


def test_ingredient_neighbors(spark, root, records):
    expected = brute.record_neighbours(records, brute.vocabulary(records))
    _check_neighbours(corpus.ingredient_neighbors(spark, root).collect(), expected)
