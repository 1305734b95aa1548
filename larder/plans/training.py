"""Training jobs: learned term and record embeddings, hash buckets and clusters, whole model
versions trained on growing batch prefixes, and the storage of a version for serving.

A model version is one folder holding the fitted models (MLlib persistence) and the tables that
serving reads: count index, record titles, embeddings with buckets, and clusters. Each training
writes a folder of its own and is published last, by appending one summary row with its place to
a small table. Readers follow the latest row of a version: they see the old version whole until
the new one is complete, whether its training still runs or has failed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.listtext import parse_list_text
from larder.operators import batches as bt
from larder.operators import cooccurrence
from larder.operators import models as md
from larder.operators import neighbors as nb
from larder.operators import recommend as rec
from larder.operators import substitutes, tuning
from larder.operators import vocabulary as voc
from larder.operators.records import clean_records
from larder.plans.corpus import VERSIONS, clean_corpus
from larder.sources.tables import materialize, read_table, read_written, run_dir

SUMMARY_SCHEMA = "version int, input_rows long, clean_rows long, vocabulary_size long, status string"
#: `edition` counts the trainings of a version; `path` is the folder of its models and tables.
PUBLISHED_SCHEMA = f"{SUMMARY_SCHEMA}, edition long, path string"


def fit_term_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """term, vector: 100 learned values for every term with two or more occurrences."""
    return md.term_vectors(md.fit_term_embeddings(clean_corpus(spark, root)))


def embed_records(spark: SparkSession, root: str) -> DataFrame:
    """record_id, title, vector: the mean term embedding of every clean record."""
    corpus = clean_corpus(spark, root, reuse=True)
    return md.embed_records(corpus, md.fit_term_embeddings(corpus))


def lsh_buckets(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """record_id, buckets of the stored vectors under newly drawn unit vectors.

    `folder`, by default a new one in the shared folder, gets the hash model and the table `unit_vectors`
    (hash_table, vector), from which every bucket follows.
    """
    folder = folder or run_dir(spark, "hash-model")
    vectors = read_table(spark, root, "recipe_features").select("record_id", "vector")
    model = md.fit_hash_model(vectors)
    model.write().save(f"{folder}/model")
    md.unit_vectors(spark, f"{folder}/model").write.parquet(f"{folder}/unit_vectors")
    return md.hash_buckets(vectors, model).select("record_id", "buckets")


def fit_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """cluster_id, centre of 20 clusters learned from the stored vectors."""
    model = md.fit_kmeans(read_table(spark, root, "recipe_features").select("record_id", "vector"))
    centres = md.cluster_centres(model)
    return spark.createDataFrame(centres, "cluster_id int, centre array<double>")


def _trained_vectors(spark: SparkSession, root: str) -> DataFrame:
    corpus = clean_corpus(spark, root, reuse=True)
    folder = run_dir(spark, "embeddings")
    md.embed_records(corpus, md.fit_term_embeddings(corpus)).write.parquet(folder)
    return spark.read.parquet(folder)


def trained_clusters(spark: SparkSession, root: str) -> DataFrame:
    """record_id, title, cluster_id: clean records clustered end to end from fresh embeddings."""
    vectors = _trained_vectors(spark, root)
    return md.assign_to_model(vectors, md.fit_kmeans(vectors)).select("record_id", "title", "cluster_id")


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The five items that set each freshly learned cluster apart from the whole corpus."""
    folder = run_dir(spark, "clusters")
    trained_clusters(spark, root).select("record_id", "cluster_id").write.parquet(folder)
    return cooccurrence.cluster_profiles(clean_corpus(spark, root).join(spark.read.parquet(folder), "record_id"))


def trained_similar_recipes(spark: SparkSession, root: str) -> DataFrame:
    """Question 2 against freshly trained embeddings and hash buckets of the clean records."""
    vectors = _trained_vectors(spark, root)
    hashed = md.hash_buckets(vectors, md.fit_hash_model(vectors))
    resolved = nb.resolve_titles(hashed, read_table(spark, root, "title_queries"))
    similar = nb.similar_by_source(hashed, resolved.select(F.col("record_id").alias("source_id")))
    return resolved.select("query_id", F.col("record_id").alias("source_id")).join(similar, "source_id").select(
        "query_id", "rank", "record_id", "title", "distance"
    )


def fresh_hash_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Bucket neighbours of each title question under newly drawn hash projections."""
    stored = read_table(spark, root, "recipe_features").select("record_id", "title", "vector")
    hashed = md.hash_buckets(stored, md.fit_hash_model(stored))
    resolved = nb.resolve_titles(hashed, read_table(spark, root, "title_queries"))
    near = nb.approx_neighbors(hashed, resolved.select(F.col("record_id").alias("source_id")))
    return resolved.select("query_id", F.col("record_id").alias("source_id")).join(near, "source_id").select(
        "query_id", "rank", "record_id", "distance"
    )


def item_substitutes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """term, rank, substitute, similarity: the five items used in the most similar company as each known item.

    `folder`, by default a new one in the shared folder, gets the learned embeddings (term, vector).
    """
    folder = folder or run_dir(spark, "term-embeddings")
    corpus = clean_corpus(spark, root, reuse=True)
    if voc.embedding_vocabulary(corpus).isEmpty():
        return spark.createDataFrame([], "term string, rank int, substitute string, similarity double")
    md.term_vectors(md.fit_term_embeddings(corpus)).write.parquet(folder)
    return substitutes.closest_terms(spark.read.parquet(folder))


def tune_hash_search(
    spark: SparkSession, root: str, folder: str | None = None, lengths: Sequence[float] = (0.5, 1.0, 2.0, 4.0)
) -> DataFrame:
    """bucket_length, sources, neighbors, candidates, found: what the hash search would find and compare with each bucket length.

    `folder`, by default a new one in the shared folder, gets the unit vectors (hash_table, vector) drawn for all lengths.
    """
    folder = folder or run_dir(spark, "unit-vectors")
    features = read_table(spark, root, "recipe_features")
    dimensions = features.agg(F.max(F.size("vector"))).first()[0] or 1
    units = tuning.draw_unit_vectors(md.HASH_TABLES, dimensions, md.SEED)
    spark.createDataFrame(list(enumerate(units)), "hash_table int, vector array<double>").write.parquet(folder)
    named = nb.resolve_titles(features, read_table(spark, root, "title_queries"))
    return tuning.hash_search_recall(features, named.select(F.col("record_id").alias("source_id")).distinct(), units, lengths)


def choose_cluster_count(
    spark: SparkSession, root: str, folder: str | None = None, counts: Sequence[int] = (5, 10, 20, 40)
) -> DataFrame:
    """k, clusters, silhouette, best: how well the stored vectors fall into each number of clusters.

    `folder`, by default a new one in the shared folder, gets the assignments (k, record_id, cluster_id).
    """
    folder = folder or run_dir(spark, "cluster-counts")
    vectors = materialize(read_table(spark, root, "recipe_features").select("record_id", "vector"))
    scores = []
    for k in [] if vectors.isEmpty() else counts:
        assigned = md.assign_to_model(vectors, md.fit_kmeans(vectors, k))
        assigned.select(F.lit(k).alias("k"), "record_id", "cluster_id").write.mode("append").parquet(folder)
        scores.append((k, *tuning.silhouette(assigned)))
    best = min(scores, key=lambda s: (-round(s[2], 6), s[0]), default=None)
    return spark.createDataFrame([(*s, s == best) for s in scores], "k int, clusters int, silhouette double, best boolean")


def vocabulary_model(vocabulary: DataFrame) -> CountVectorizerModel:
    """The vocabulary as an MLlib count-vector model (terms in term_id order).

    An MLlib model is an object of the driver, so the whole list of terms passes through it.
    """
    terms = [r.term for r in vocabulary.orderBy("term_id").select("term").collect()]
    return CountVectorizerModel.from_vocabulary(terms, inputCol="items", outputCol="counts")


def save_serving_tables(corpus: DataFrame, vocabulary: DataFrame, folder: str) -> None:
    """Write the vocabulary, the count index (one row per record: norm and postings) and the record
    titles of a version."""
    vocabulary.write.parquet(f"{folder}/vocabulary")
    rec.record_vectors(corpus, vocabulary).write.parquet(f"{folder}/count_index")
    corpus.select("record_id", "title").write.parquet(f"{folder}/records")


def train_counts(corpus: DataFrame, folder: str) -> int:
    """Fit and save the vocabulary and what question 1 reads; returns the vocabulary size.

    An empty vocabulary writes nothing.
    """
    vocabulary = voc.fit_vocabulary(corpus)
    size = vocabulary.count()
    if size:
        vocabulary_model(vocabulary).write().save(f"{folder}/models/vocabulary")
        save_serving_tables(corpus, vocabulary, folder)
    return size


def train_clusters(corpus: DataFrame, folder: str) -> DataFrame:
    """Fit and save term embeddings, their terms, and clusters; returns the stored record embeddings."""
    w2v = md.fit_term_embeddings(corpus)
    w2v.write().save(f"{folder}/models/embedding")
    voc.embedding_vocabulary(corpus, md.MIN_COUNT).select("term").write.parquet(f"{folder}/embedding_terms")
    md.embed_records(corpus, w2v).write.parquet(f"{folder}/record_vectors")
    vectors = corpus.sparkSession.read.parquet(f"{folder}/record_vectors")
    kmeans = md.fit_kmeans(vectors)
    kmeans.write().save(f"{folder}/models/clusters")
    md.assign_to_model(vectors, kmeans).select("record_id", "title", "cluster_id").write.parquet(f"{folder}/clusters")
    return vectors


def train_version(corpus: DataFrame, folder: str, on_part: Callable[[str], None] = lambda part: None) -> int:
    """Train one version from its clean records into the new folder `folder`; returns the vocabulary size.

    `on_part` is called with the name of each part once it is written. A version with an empty vocabulary writes nothing.
    """
    size = train_counts(corpus, folder)
    if size == 0:
        return 0
    on_part("counts")
    vectors = train_clusters(corpus, folder)
    on_part("clusters")
    lsh = md.fit_hash_model(vectors)
    lsh.write().save(f"{folder}/models/hash")
    md.hash_buckets(vectors, lsh).write.parquet(f"{folder}/embeddings")
    on_part("embeddings")
    return size


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The latest published row of every version under `folder`, with its edition and path."""
    rows = read_written(spark, f"{folder}/published", PUBLISHED_SCHEMA)
    latest = rows.groupBy("version").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "version"]), "edition").alias("row"))
    return latest.select("version", "row.*")


def store_version(
    corpus: DataFrame, input_rows: int, version: int, folder: str, on_part: Callable[[str], None] = lambda part: None
) -> None:
    """Train one version on its clean records under `folder`, then publish it.

    Training a version again, one training at a time, replaces it for readers that load it afterwards. What earlier readers
    hold stays as it is.
    """
    spark = corpus.sparkSession
    path = f"{folder}/v{version}/{uuid.uuid4().hex[:12]}"
    clean_rows = corpus.count()
    size = train_version(corpus, path, on_part) if clean_rows else 0
    before = read_published(spark, folder).where(F.col("version") == version).select("edition").first()
    row = (version, input_rows, clean_rows, size, "trained" if size else "skipped", before.edition + 1 if before else 1, path)
    spark.createDataFrame([row], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/published")


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summary rows of all versions stored under `folder`."""
    return read_published(spark, folder).drop("edition", "path")


def train_model_versions(spark: SparkSession, root: str, versions: int = VERSIONS, folder: str | None = None) -> DataFrame:
    """Train `versions` model versions on growing batch prefixes; one summary row per version.

    They are stored under `folder`, by default a new one in the shared folder.
    """
    folder = folder or run_dir(spark, "versions")
    batches = read_table(spark, root, "recipe_batches")
    corpus = clean_corpus(spark, root, reuse=True)
    input_rows = dict(
        bt.cumulative_versions(batches.select("batch_id"), versions).groupBy("version").count().collect()
    )
    for v in range(1, versions + 1):
        store_version(corpus.where(F.col("batch_id") < v), int(input_rows.get(v, 0)), v, folder)
    return read_summaries(spark, folder)


def load_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary table of a stored version: term, term_id."""
    return spark.read.parquet(f"{folder}/vocabulary").select("term", F.col("term_id").cast("int"))


def recommend_from_version(
    spark: SparkSession, folder: str, queries: DataFrame, k: int = rec.K
) -> DataFrame:
    """Question 1 answered from a stored version's model and tables only."""
    vocabulary = load_vocabulary(spark, folder)
    # Partitioning the stored index by record lets the per-pair sums run without a shuffle.
    index = rec.by_record(spark.read.parquet(f"{folder}/count_index"))
    records = spark.read.parquet(f"{folder}/records")
    qsets = materialize(rec.question_sets(rec.known_terms(queries, vocabulary)))
    distinct_sets = qsets.where(F.col("query_id") == F.col("set_id")).select("set_id", "terms")
    top = rec.rank_sets(distinct_sets, index, rec.zero_fill_ids(records, k), k)
    return (
        qsets.select("query_id", "set_id")
        .join(top, "set_id")
        .join(records, "record_id")
        .select("query_id", "rank", "record_id", "title", "score")
    )


def write_version_tables(features: DataFrame, folder: str) -> None:
    """Write a version's embedding, bucket and cluster tables, replacing what was there."""
    features.select("record_id", "title", "vector").write.mode("overwrite").parquet(f"{folder}/embeddings")
    features.select("record_id", "buckets").write.mode("overwrite").parquet(f"{folder}/buckets")
    features.select("record_id", "cluster_id").write.mode("overwrite").parquet(f"{folder}/clusters")


def read_version_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The stored version joined back on record_id: record_id, title, vector, buckets, cluster_id."""
    return (
        spark.read.parquet(f"{folder}/embeddings")
        .join(spark.read.parquet(f"{folder}/buckets"), "record_id")
        .join(spark.read.parquet(f"{folder}/clusters"), "record_id")
        .select("record_id", "title", "vector", "buckets", "cluster_id")
    )


def version_tables_round_trip(spark: SparkSession, root: str, version: int = 3) -> DataFrame:
    """Store the features as a version's serving tables (overwriting) and read them back."""
    folder = f"{run_dir(spark, 'serving')}/v{version}"
    write_version_tables(read_table(spark, root, "recipe_features"), folder)
    return read_version_tables(spark, folder)


def batch_files_round_trip(spark: SparkSession, root: str, batch_ids: tuple[int, ...] = (0, 1, 2)) -> DataFrame:
    """Write the clean records as one CSV folder per batch and read chosen batches back."""
    folder = run_dir(spark, "batches")
    records = clean_records(read_table(spark, root, "recipe_batches"))
    bt.write_batches(records.select("record_id", "batch_id", "title", "items"), folder)
    back = bt.read_batches(spark, folder, batch_ids, "record_id long, title string, items string, batch_id long")
    return back.select("record_id", "batch_id", "title", parse_list_text(F.col("items")).alias("items"))
