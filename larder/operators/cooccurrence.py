"""Which items go together, and which set a group of records apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators import vocabulary as voc

K = 5


def items_used_together(records: DataFrame, k: int = K, min_df: int = voc.MIN_DF) -> DataFrame:
    """Per term in at least `min_df` records, the k terms that share most records with it.

    The score is the records with both over the root of the product of the records with each,
    rounded to 6 places for ranking; ties go to the smaller term. Pairs are formed inside each
    record, once per unordered pair, and summed before they are shuffled.
    Columns: ``term, rank, other_term, together, score``.
    """
    terms = voc.term_statistics(records).where(F.col("df") >= min_df).select("term", "df")
    own = records.select(F.array_sort(F.array_distinct("items")).alias("own"))
    pairs = (
        own.select("own", F.posexplode("own").alias("i", "a"))
        .select("a", F.explode(F.slice("own", F.col("i") + 2, F.size("own"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("together"))
    )
    scored = (
        pairs.join(terms.select(F.col("term").alias("a"), F.col("df").alias("df_a")), "a")
        .join(terms.select(F.col("term").alias("b"), F.col("df").alias("df_b")), "b")
        .withColumn("score", F.col("together") / F.sqrt(F.col("df_a").cast("double") * F.col("df_b")))
    )
    both = F.array(F.struct(F.col("a").alias("term"), F.col("b").alias("other_term")), F.struct(F.col("b").alias("term"), F.col("a").alias("other_term")))
    order = Window.partitionBy("term").orderBy(F.round("score", 6).desc(), "other_term")
    return (
        scored.select(F.inline(both), "together", "score")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("term", "rank", "other_term", "together", "score")
    )


def cluster_profiles(records: DataFrame, k: int = K, min_df: int = voc.MIN_DF) -> DataFrame:
    """Per cluster, the k terms whose share of its records exceeds their share of all records most.

    `records` has ``items`` and ``cluster_id``. Differences are rounded to 6 places; ties go to the
    smaller term. Columns: ``cluster_id, rank, cluster_records, term, term_records, all_term_records``.
    """
    sizes = records.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_records"))
    sizes = sizes.withColumn("all_records", F.sum("cluster_records").over(Window.partitionBy()))
    found = voc.term_statistics(records, ("cluster_id",)).withColumn("all_term_records", F.sum("df").over(Window.partitionBy("term")))
    lead = F.col("df") / F.col("cluster_records") - F.col("all_term_records") / F.col("all_records")
    order = Window.partitionBy("cluster_id").orderBy(F.col("lead").desc(), "term")
    return (
        found.where(F.col("all_term_records") >= min_df)
        .join(sizes, "cluster_id")
        .withColumn("lead", F.round(lead, 6))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("cluster_id", "rank", "cluster_records", "term", F.col("df").alias("term_records"), "all_term_records")
    )
