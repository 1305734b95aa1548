"""Whole flows: models in a running stream, from the source to answers, held-out evaluation, and retraining."""

from __future__ import annotations

import json
import math

import pytest

from larder.plans import corpus, ingest, training
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_evaluate_versions(spark, root):
    records = brute.clean_records(root)
    tests = {i: items for i, (batch, _, items) in records.items() if batch >= 3 and len(set(items)) > 1}
    queries = brute.pd.DataFrame([(i, [t for t in items if t != items[-1]]) for i, items in tests.items()], columns=["query_id", "ingredients"])
    got = {r.version: (r.test_recipes, r.answered, r.hits) for r in corpus.evaluate_versions(spark, root).collect()}
    for v in (1, 2, 3):
        learned = {i: r for i, r in records.items() if r[0] < v}
        top = brute.recommend(learned, brute.vocabulary(learned), queries) if learned else {}
        hits = {q for (q, _), (i, _) in top.items() if tests[q][-1] in learned[i][2]}
        assert got[v] == (len(tests), len({q for q, _ in top}), len(hits))


def test_reports_beside_the_results(spark, small, tmp_path):
    published = ingest.ingest_recipe_file(spark, small, folder=str(tmp_path / "ingest"))
    report = spark.read.parquet(str(tmp_path / "ingest" / "report")).first()
    assert report.published_rows == published.count() == spark.read.parquet(str(tmp_path / "ingest" / "topic")).count()
    buckets = {r.record_id: r.buckets for r in training.lsh_buckets(spark, small, str(tmp_path / "hash")).collect()}
    units = [r.vector for r in spark.read.parquet(str(tmp_path / "hash" / "unit_vectors")).orderBy("hash_table").collect()]
    for row in brute.table(small, "recipe_features").head(50).itertuples(index=False):
        assert buckets[row.record_id] == [math.floor(sum(a * b for a, b in zip(row.vector, u)) / 2.0) for u in units]
