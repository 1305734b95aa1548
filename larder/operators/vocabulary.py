"""Term vocabulary, count vectors and record norms over a clean corpus.

Terms compare exactly: case, white space and Unicode form matter. A record's term counts are
computed inside its own row (array functions, no shuffle), so the postings table is produced
map-side and only the per-term totals are shuffled, with partial aggregation.

The vocabulary grows with the corpus, so joins with it are left to Spark to plan by size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.batches import cumulative_versions
from larder.sources.tables import materialize

MIN_DF = 2
MAX_TERMS = 262_144


def term_counts(items: Column) -> Column:
    """array<struct<term, n>>: each distinct item of the list with its number of occurrences."""
    return F.transform(
        F.array_distinct(items),
        lambda t: F.struct(
            t.alias("term"), F.size(F.filter(items, lambda x: x == t)).cast("long").alias("n")
        ),
    )


def record_terms(records: DataFrame, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """One row per record and distinct term: the `keep` columns, ``term``, ``n`` (raw count)."""
    return records.select(*keep, F.explode(term_counts(F.col("items"))).alias("tc")).select(
        *keep, F.col("tc.term").alias("term"), F.col("tc.n").alias("n")
    )


def term_statistics(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per term (and `by` group): tf = total occurrences, df = records containing it."""
    terms = records.select(*by, "items", F.posexplode("items").alias("at", "term"))
    first = F.array_position("items", F.col("term")) == F.col("at") + 1
    return terms.select(*by, "term", first.alias("first")).groupBy(*by, "term").agg(F.count("*").alias("tf"), F.count_if("first").alias("df"))


def cumulative_statistics(by_batch: DataFrame, versions: int) -> DataFrame:
    """term_statistics of each growing version (all batches below it), added up from those of single batches."""
    return cumulative_versions(by_batch, versions).groupBy("version", "term").agg(F.sum("tf").alias("tf"), F.sum("df").alias("df"))


def rank_terms(statistics: DataFrame, min_df: int = MIN_DF, max_terms: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """The vocabulary that term statistics give: terms in at least `min_df` records, ordered by tf descending then term
    (code points); term_id is the 0-based position. With `max_terms`, only the first so many per `by` group.

    The terms are sorted in ranges, and each range starts where the one before ends. So every task holds one range only,
    and the driver gets one row per range and group.

    Columns: the `by` columns, ``term, term_id, tf, df``.
    """
    order = [*by, F.desc("tf"), "term"]
    ranges = statistics.where(F.col("df") >= min_df).repartitionByRange(*order).sortWithinPartitions(*order)
    # the row's number in its range, with the number of the range above it
    placed = materialize(ranges.withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33)))
    sizes = placed.groupBy(*by, "range").agg(F.min("at").alias("first"), F.count("*").alias("terms")).collect()
    before: dict[tuple, int] = defaultdict(int)
    starts = []
    for *group, number, first, terms in sorted(sizes):
        starts.append((*group, number, before[tuple(group)] - first))
        before[tuple(group)] += terms
    schema = T.StructType([placed.schema[c] for c in (*by, "range")]).add("start", "long")
    shifts = F.broadcast(placed.sparkSession.createDataFrame(starts, schema))
    numbered = placed.join(shifts, [*by, "range"]).select(
        *by,
        "term",
        (F.col("at") + F.col("start")).cast("int").alias("term_id"),
        F.col("tf").cast("long").alias("tf"),
        F.col("df").cast("long").alias("df"),
    )
    return numbered if max_terms is None else numbered.where(F.col("term_id") < max_terms)


def fit_vocabulary(
    records: DataFrame, min_df: int = MIN_DF, max_terms: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """rank_terms of the records' own statistics."""
    return rank_terms(term_statistics(records, by), min_df, max_terms, by)


def vocabulary_sizes(vocabulary: DataFrame, by: Sequence[str]) -> DataFrame:
    return vocabulary.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias("vocabulary_size"))


def count_vectors(records: DataFrame, vocabulary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Posting rows ``record_id, term, n`` for vocabulary terms only (raw counts, no weighting)."""
    vocab = vocabulary.select(*by, "term")
    return record_terms(records, keep=("record_id", *by)).join(vocab, [*by, "term"], "left_semi")


def record_norms(records: DataFrame, vocabulary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per record: squared_norm = sum of n^2 over vocabulary terms, terms = distinct vocabulary
    terms. Records with no vocabulary term get 0 and 0.

    The membership test is a left join on the exploded terms, followed by one
    aggregation per record; records without terms are kept by the outer explode.
    """
    vocab = vocabulary.select(*by, "term", F.lit(True).alias("known"))
    exploded = records.select(
        "record_id", *by, "title", F.explode_outer(term_counts(F.col("items"))).alias("tc")
    ).select("record_id", *by, "title", F.col("tc.term").alias("term"), F.col("tc.n").alias("n"))
    marked = exploded.join(vocab, [*by, "term"], "left")
    return marked.groupBy("record_id", *by, "title").agg(
        F.coalesce(F.sum(F.when(F.col("known"), F.col("n") * F.col("n"))), F.lit(0)).cast("long").alias("squared_norm"),
        F.count_if(F.coalesce(F.col("known"), F.lit(False))).cast("long").alias("terms"),
    )


def embedding_vocabulary(records: DataFrame, min_count: int = 2, min_df: int = MIN_DF) -> DataFrame:
    """Terms the embedding model learns (at least `min_count` occurrences), marked with whether the
    count vocabulary (at least `min_df` records) also holds them."""
    stats = term_statistics(records).where(F.col("tf") >= min_count)
    return stats.select(
        "term",
        F.col("tf").cast("long").alias("occurrences"),
        F.col("df").cast("long").alias("records"),
        (F.col("df") >= min_df).alias("in_count_vocabulary"),
    )
