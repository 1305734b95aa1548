"""Learned models are checked by their rules; stored versions by round trips."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators import models as md
from larder.plans import corpus, training
from tests import brute


@pytest.fixture(scope="module")
def root(medium):
    return medium


@pytest.fixture(scope="module")
def records(root):
    return brute.clean_records(root)


@pytest.fixture(scope="module")
def w2v(spark, root):
    return md.fit_term_embeddings(corpus.clean_corpus(spark, root))


def test_term_embeddings_term_set(spark, records, w2v):
    counts = {}
    for _, _, items in records.values():
        for t in items:
            counts[t] = counts.get(t, 0) + 1
    got = {r.term: r.vector for r in md.term_vectors(w2v).collect()}
    assert set(got) == {t for t, n in counts.items() if n >= 2}
    assert all(len(v) == 100 and all(math.isfinite(x) for x in v) for v in got.values())


def test_embed_records_is_mean_over_all_items(spark, root, records, w2v):
    terms = {r.term: np.array(r.vector) for r in md.term_vectors(w2v).collect()}
    got = {r.record_id: np.array(r.vector) for r in md.embed_records(corpus.clean_corpus(spark, root), w2v).collect()}
    assert set(got) == set(records)
    for rid, (_, _, items) in records.items():
        expected = sum((terms.get(t, np.zeros(100)) for t in items), np.zeros(100)) / len(items)
        assert np.allclose(got[rid], expected, rtol=1e-6, atol=1e-7)


def test_hash_buckets_follow_saved_unit_vectors(spark, root):
    vectors = brute.table(root, "recipe_features")
    df = spark.read.parquet(os.path.join(root, "recipe_features.parquet")).select("record_id", "vector")
    model = md.fit_hash_model(df)
    folder = os.path.join(spark.sparkContext.getCheckpointDir(), "hash-test")
    model.write().overwrite().save(folder)
    units = spark.read.parquet(f"{folder}/data").first()["randUnitVectors"]
    units = np.array(units.toArray()) if hasattr(units, "toArray") else np.array([u.toArray() for u in units])
    got = {r.record_id: list(r.buckets) for r in md.hash_buckets(df, model).collect()}
    for row in vectors.itertuples(index=False):
        x = np.array(row.vector)
        assert got[row.record_id] == [math.floor(float(x @ u) / 2.0) for u in units]


def test_train_model_versions_summary(spark, root, records):
    batches = brute.table(root, "recipe_batches")
    got = {r.version: r for r in training.train_model_versions(spark, root).collect()}
    for v, recs in brute.versions(records).items():
        row = got[v]
        assert row.input_rows == int((batches.batch_id < v).sum())
        assert row.clean_rows == len(recs)
        assert row.vocabulary_size == len(brute.vocabulary(recs))
        assert row.status == ("trained" if row.vocabulary_size else "skipped")


def test_version_tables_round_trip(spark, root):
    original = {r.record_id: r for r in spark.read.parquet(os.path.join(root, "recipe_features.parquet")).collect()}
    got = {r.record_id: r for r in training.version_tables_round_trip(spark, root).collect()}
    assert got.keys() == original.keys()
    for rid, row in original.items():
        assert got[rid].asDict() == row.asDict()


def test_batch_files_round_trip(spark, root, records):
    got = {r.record_id: (r.batch_id, r.title, list(r.items)) for r in training.batch_files_round_trip(spark, root).collect()}
    assert got == {rid: rec for rid, rec in records.items() if rec[0] in (0, 1, 2)}


def test_trained_clusters_cover_records(spark, root, records):
    got = training.trained_clusters(spark, root).agg(
        F.count("*").alias("n"), F.min("cluster_id").alias("lo"), F.max("cluster_id").alias("hi")
    ).first()
    assert got.n == len(records) and got.lo >= 0 and got.hi < 20


def test_kmeans_on_fewer_vectors_than_clusters(spark):
    rows = [(i, [float(i % 3), 1.0]) for i in range(12)]
    vectors = spark.createDataFrame(rows, "record_id long, vector array<double>")
    got = md.assign_to_model(vectors, md.fit_kmeans(vectors)).select("record_id", "cluster_id").collect()
    assert len({(r.record_id % 3, r.cluster_id) for r in got}) == 3


def test_vocabulary_is_read_without_its_model(spark, tmp_path):
    corpus = spark.createDataFrame([(1, "a", ["salt", "rice"]), (2, "b", ["salt", "rice"])], "record_id long, title string, items array<string>")
    vocabulary = spark.createDataFrame([("salt", 0), ("rice", 1)], "term string, term_id int")
    training.save_serving_tables(corpus, vocabulary, str(tmp_path))
    assert {tuple(r) for r in training.load_vocabulary(spark, str(tmp_path)).collect()} == {("salt", 0), ("rice", 1)}


def test_kmeans_tasks_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(md, "TASK_VECTORS", 10)
    vectors = spark.createDataFrame([(i, [float(i % 3), 1.0]) for i in range(95)], "record_id long, vector array<double>")
    assert md.fit_partitions(vectors) == 10
    assert md.fit_partitions(vectors.limit(3)) == spark.sparkContext.defaultParallelism
    used = []
    monkeypatch.setattr(md, "_ordered", lambda df, partitions, ordered=md._ordered: used.append(partitions) or ordered(df, partitions))
    assert len(md.fit_kmeans(vectors, k=3).clusterCenters()) == 3 and used == [10]


def test_tasks_of_a_fit_stay_small(spark):
    """What a task of a k-means fit holds is the same for a million vectors as for a hundred thousand."""
    for vectors in (100_000, 1_000_000):
        assert vectors / md.fit_partitions(spark.range(vectors)) <= 25_000
