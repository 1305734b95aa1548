"""Learned models over the clean corpus, built on MLlib: term embeddings (skip-gram Word2Vec),
record embeddings (mean of term vectors), random-projection hash buckets, and k-means.

Fits are made repeatable where MLlib allows it: every estimator is seeded, and the training
rows are given a fixed partitioning and an order within partitions before fitting, since both
Word2Vec and k-means depend on them. Learned values are still not portable across Spark
versions; only the rules that map them to outputs are.

Scale notes: Word2Vec trains on `num_partitions` partitions (one would pass the whole corpus
through a single task) and keeps vocabulary x dimension weights on the driver, a limit of
MLlib's implementation. k-means and the hash model carry only k centres or a few unit vectors.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import BucketedRandomProjectionLSH, BucketedRandomProjectionLSHModel, Word2Vec, Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEED = 42
DIMENSIONS = 100
MIN_COUNT = 2
WINDOW = 5
HASH_TABLES = 3
BUCKET_LENGTH = 2.0
CLUSTERS = 20
MAX_ITER = 20
# Vectors that one task of a k-means fit holds, at most (about 20 MB with 100 values each, which some steps read twice).
TASK_VECTORS = 20_000


def _ordered(df: DataFrame, partitions: int) -> DataFrame:
    return df.repartition(partitions, "record_id").sortWithinPartitions("record_id")


def fit_term_embeddings(
    records: DataFrame,
    dimensions: int = DIMENSIONS,
    min_count: int = MIN_COUNT,
    window: int = WINDOW,
    seed: int = SEED,
    num_partitions: int | None = None,
) -> Word2VecModel:
    """Skip-gram embeddings with each record's items, in order, as one sentence."""
    partitions = num_partitions or records.sparkSession.sparkContext.defaultParallelism
    longest = records.agg(F.max(F.size("items"))).first()[0] or 1
    w2v = Word2Vec(
        vectorSize=dimensions,
        minCount=min_count,
        windowSize=window,
        seed=seed,
        numPartitions=partitions,
        maxSentenceLength=max(longest, 1),  # a list is one sentence, however long
        inputCol="items",
        outputCol="embedding",
    )
    return w2v.fit(_ordered(records.select("record_id", "items"), partitions))


def term_vectors(model: Word2VecModel) -> DataFrame:
    """``term, vector`` (array<double>) of every learned term."""
    return model.getVectors().select(F.col("word").alias("term"), vector_to_array("vector").alias("vector"))


def embed_records(records: DataFrame, model: Word2VecModel) -> DataFrame:
    """``record_id, title, vector``: the mean of the record's term vectors over all its items,
    unknown items counting as zero; the zero vector when no item is known."""
    return model.transform(records.select("record_id", "title", "items")).select(
        "record_id", "title", vector_to_array("embedding").alias("vector")
    )


def fit_hash_model(
    vectors: DataFrame,
    tables: int = HASH_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    seed: int = SEED,
) -> BucketedRandomProjectionLSHModel:
    """Random unit vectors r_j, one per hash table; a vector's bucket is floor(x . r_j / length)."""
    lsh = BucketedRandomProjectionLSH(
        inputCol="features", outputCol="hashes", numHashTables=tables, bucketLength=bucket_length, seed=seed
    )
    return lsh.fit(vectors.select(array_to_vector("vector").alias("features")))


def unit_vectors(spark: SparkSession, saved: str) -> DataFrame:
    """``hash_table, vector``: the unit vectors of a hash model saved under `saved`."""
    stored = spark.read.parquet(f"{saved}/data").select("randUnitVectors").first()[0]
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(stored.toArray())]
    return spark.createDataFrame(rows, "hash_table int, vector array<double>")


def hash_buckets(vectors: DataFrame, model: BucketedRandomProjectionLSHModel) -> DataFrame:
    """`vectors` with ``buckets array<long>``: the bucket in each hash table."""
    hashed = model.transform(vectors.withColumn("features", array_to_vector("vector")))
    return hashed.withColumn(
        "buckets", F.transform(F.col("hashes"), lambda h: F.get(vector_to_array(h), 0).cast("long"))
    ).drop("features", "hashes")


def fit_partitions(vectors: DataFrame) -> int:
    """One partition per core, or more, so that none holds more than about TASK_VECTORS rows."""
    return max(vectors.sparkSession.sparkContext.defaultParallelism, -(-vectors.count() // TASK_VECTORS))


def fit_kmeans(
    vectors: DataFrame, k: int = CLUSTERS, max_iter: int = MAX_ITER, seed: int = SEED, partitions: int | None = None
) -> KMeansModel:
    """Euclidean k-means on the (unnormalised) vectors.

    There are fewer centres than k where there are fewer different vectors. The number of tasks grows with the vectors.
    """
    parts = partitions or fit_partitions(vectors)
    rows = _ordered(vectors.select("record_id", array_to_vector("vector").alias("features")), parts)
    # the block solver fails where there are fewer centres than k
    kmeans = KMeans(k=k, maxIter=max_iter, seed=seed, solver="row", featuresCol="features", predictionCol="cluster_id")
    return kmeans.fit(rows)


def cluster_centres(model: KMeansModel) -> list[tuple[int, list[float]]]:
    return [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]


def assign_to_model(vectors: DataFrame, model: KMeansModel) -> DataFrame:
    """`vectors` with ``cluster_id``, the nearest centre of the model."""
    labelled = model.transform(vectors.withColumn("features", array_to_vector("vector")))
    return labelled.withColumn("cluster_id", F.col("cluster_id").cast("int")).drop("features")
