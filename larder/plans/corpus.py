"""Jobs over the batch table: the clean training corpus, its vocabulary, count vectors, and
answers to item questions, for all records or per growing training version.

Every job takes a Spark session and the folder that holds the tables (``recipe_batches``,
``ingredient_queries``, ...) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import batches as batch_ops
from larder.operators import cooccurrence, pantry
from larder.operators import recommend as rec
from larder.operators import records as rec_ops
from larder.operators import vocabulary as voc
from larder.sources.tables import materialize, read_table

VERSIONS = 3


def _batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recipe_batches")


def clean_corpus(spark: SparkSession, root: str, reuse: bool = False) -> DataFrame:
    """The clean corpus; with `reuse`, parsed once and checkpointed for jobs that read it often."""
    corpus = rec_ops.clean_records(_batches(spark, root))
    return materialize(corpus) if reuse else corpus


def versioned_corpus(spark: SparkSession, root: str, versions: int = VERSIONS) -> DataFrame:
    """Clean records of every training version (version v holds batches below v)."""
    return batch_ops.cumulative_versions(clean_corpus(spark, root, reuse=True), versions)


def version_vocabularies(corpus: DataFrame, versions: int) -> DataFrame:
    """version, term, term_id, tf, df of each growing version. Every batch is counted once, whatever holds it."""
    by_batch = voc.term_statistics(corpus, by=("batch_id",))
    return voc.rank_terms(voc.cumulative_statistics(by_batch, versions), by=("version",))


def clean_training_records(spark: SparkSession, root: str) -> DataFrame:
    """The clean training corpus: record_id, batch_id, title, items."""
    return clean_corpus(spark, root).select("record_id", "batch_id", "title", "items")


def parse_lists_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Every batch row with its list parsed; bad or missing text becomes an empty array."""
    df = rec_ops.parse_lists_lenient(_batches(spark, root), "cleaned_ingredients")
    return df.select("record_id", "title", "items")


def drop_empty_lists(spark: SparkSession, root: str) -> DataFrame:
    """Batch rows whose parsed list starts with a non-null item (later nulls pass)."""
    df = rec_ops.parse_lists_lenient(_batches(spark, root), "cleaned_ingredients")
    return rec_ops.drop_empty_lists(df).select("record_id", "title", "items")


def count_records(spark: SparkSession, root: str) -> DataFrame:
    """Rows per batch as read, complete, and clean."""
    return rec_ops.count_records(_batches(spark, root)).select(
        "batch_id", "input_rows", "complete_rows", "clean_rows"
    )


def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles that name two or more clean records."""
    return rec_ops.duplicate_titles(clean_corpus(spark, root))


def fit_vocabulary(spark: SparkSession, root: str, max_terms: int = voc.MAX_TERMS) -> DataFrame:
    """term, term_id, tf, df of the clean corpus: its first `max_terms` terms."""
    return voc.fit_vocabulary(clean_corpus(spark, root), max_terms=max_terms)


def count_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Posting rows record_id, term, n over the vocabulary."""
    corpus = clean_corpus(spark, root, reuse=True)
    return voc.count_vectors(corpus, voc.fit_vocabulary(corpus)).select("record_id", "term", "n")


def record_norms(spark: SparkSession, root: str) -> DataFrame:
    """Squared count-vector length and number of vocabulary terms of every clean record."""
    corpus = clean_corpus(spark, root, reuse=True)
    return voc.record_norms(corpus, voc.fit_vocabulary(corpus)).select(
        "record_id", "title", "squared_norm", "terms"
    )


def embedding_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Terms with two or more occurrences, and whether the count vocabulary holds them too."""
    return voc.embedding_vocabulary(clean_corpus(spark, root))


def encode_queries(spark: SparkSession, root: str) -> DataFrame:
    """Each item question reduced to its known vocabulary terms: query_id, term."""
    vocabulary = voc.fit_vocabulary(clean_corpus(spark, root))
    return rec.encode_queries(read_table(spark, root, "ingredient_queries"), vocabulary)


def recommend_top_k(spark: SparkSession, root: str, k: int = rec.K) -> DataFrame:
    """The k best records by cosine for each item question: query_id, rank, record_id, title, score."""
    corpus = clean_corpus(spark, root, reuse=True)
    vocabulary = voc.fit_vocabulary(corpus)
    queries = read_table(spark, root, "ingredient_queries")
    top = rec.recommend_top_k(corpus, vocabulary, queries, k)
    titles = corpus.select("record_id", "title")
    return top.join(titles, "record_id").select("query_id", "rank", "record_id", "title", "score")


def ingredient_neighbors(spark: SparkSession, root: str, k: int = rec.K) -> DataFrame:
    """For every clean record, the k other records of most similar term counts by cosine:
    record_id, rank, neighbor_id, score."""
    corpus = clean_corpus(spark, root, reuse=True)
    vocabulary = voc.fit_vocabulary(corpus)
    return rec.record_neighbors(materialize(rec.record_vectors(corpus, vocabulary)), k)


def items_used_together(spark: SparkSession, root: str) -> DataFrame:
    """For every known item, the five others that records most typically combine with it."""
    return cooccurrence.items_used_together(clean_corpus(spark, root, reuse=True))


def recipes_from_pantry(spark: SparkSession, root: str, k: int = pantry.K) -> DataFrame:
    """query_id, rank, record_id, title, used_items, missing_items: the records that need the fewest items beyond those asked with."""
    return pantry.fewest_missing(clean_corpus(spark, root, reuse=True), read_table(spark, root, "ingredient_queries"), k)


def cumulative_batches(spark: SparkSession, root: str, versions: int = VERSIONS) -> DataFrame:
    """Batch rows of each growing version: version, record_id, batch_id (repeats kept)."""
    return batch_ops.cumulative_versions(_batches(spark, root), versions).select(
        "version", "record_id", "batch_id"
    )


def vocabulary_by_version(spark: SparkSession, root: str, versions: int = VERSIONS) -> DataFrame:
    """Vocabulary of each growing version: version, term, term_id, tf, df."""
    return version_vocabularies(clean_corpus(spark, root), versions)


def vocabulary_guard(spark: SparkSession, root: str, versions: int = VERSIONS) -> DataFrame:
    """Vocabulary size per version and whether that version can be trained (size > 0)."""
    sizes = voc.vocabulary_sizes(vocabulary_by_version(spark, root, versions), ("version",))
    all_versions = spark.range(1, versions + 1).select(F.col("id").cast("int").alias("version"))
    return (
        all_versions.join(F.broadcast(sizes), "version", "left")
        .select("version", F.coalesce("vocabulary_size", F.lit(0)).cast("long").alias("vocabulary_size"))
        .withColumn("trainable", F.col("vocabulary_size") > 0)
    )


def vocabulary_growth(spark: SparkSession, root: str, versions: int = VERSIONS) -> DataFrame:
    """Terms each version adds to or loses from the vocabulary of the version before."""
    vocab = vocabulary_by_version(spark, root, versions).select("version", "term")
    previous = vocab.select((F.col("version") + 1).alias("version"), "term").where(
        F.col("version") <= versions
    )
    current = vocab.select("version", "term")
    added = current.join(previous, ["version", "term"], "left_anti").withColumn("change", F.lit("added"))
    removed = previous.join(current, ["version", "term"], "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select(F.col("version").cast("int"), "term", "change")


def recommend_per_version(spark: SparkSession, root: str, versions: int = VERSIONS, k: int = rec.K) -> DataFrame:
    """Item questions answered against each growing version: version, query_id, rank, record_id, score."""
    corpus = versioned_corpus(spark, root, versions)
    vocabulary = voc.fit_vocabulary(corpus, by=("version",))
    queries = read_table(spark, root, "ingredient_queries")
    return rec.recommend_top_k(corpus, vocabulary, queries, k, by=("version",)).select(
        "version", "query_id", "rank", "record_id", "score"
    )


def evaluate_versions(spark: SparkSession, root: str, versions: int = VERSIONS, k: int = rec.K) -> DataFrame:
    """version, test_recipes, answered, hits: how often each version's answers contain an item that was left out of the question.

    The questions are the records of batches that no version has seen, each without its last item. Records need two different
    items to take part.
    """
    corpus = clean_corpus(spark, root, reuse=True)
    hidden = F.element_at("items", -1)
    tests = materialize(
        corpus.where((F.col("batch_id") >= versions) & (F.size(F.array_distinct("items")) > 1))
        .select(F.col("record_id").alias("query_id"), hidden.alias("hidden"), F.filter("items", lambda x: x != hidden).alias("ingredients"))
    )
    learned = batch_ops.cumulative_versions(corpus, versions)
    vocabulary = voc.fit_vocabulary(learned, by=("version",))
    top = rec.recommend_top_k(learned, vocabulary, tests, k, by=("version",)).join(corpus.select("record_id", "items"), "record_id")
    judged = top.join(tests.select("query_id", "hidden"), "query_id").groupBy("version", "query_id").agg(
        F.bool_or(F.expr("array_contains(items, hidden)")).alias("hit")
    )
    counts = judged.groupBy("version").agg(F.count("*").alias("answered"), F.count_if("hit").alias("hits"))
    every = spark.range(1, versions + 1).select(F.col("id").cast("int").alias("version"), F.lit(tests.count()).alias("test_recipes"))
    return every.join(counts, "version", "left").select(
        "version", F.col("test_recipes").cast("long"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("answered", "hits")]
    )


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

CUMULATIVE_BATCHES_SQL = """
SELECT CAST(v.version AS INTEGER) AS version, b.record_id, b.batch_id
FROM recipe_batches b JOIN range(1, 4) AS v(version) ON b.batch_id < v.version"""
