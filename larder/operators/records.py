"""Projection, null handling and list parsing of raw record rows.

The order of steps matters and is kept: row cap, null drop, strict parse at ingest; lenient
parse, then the empty-list filter, before training. An empty list therefore still takes its
place in a count batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.listtext import (
    drop_null_items,
    parse_list_text,
    parse_list_text_lenient,
    starts_with_item,
)


def select_records(
    raw: DataFrame, id_col: str = "row_no", title_col: str = "title", items_col: str = "ner"
) -> DataFrame:
    """Project the raw rows to ``record_id, title, items_text``; values and nulls unchanged."""
    return raw.select(
        F.col(id_col).alias("record_id"),
        F.col(title_col).alias("title"),
        F.col(items_col).alias("items_text"),
    )


def present(column: str, null_tokens: Sequence[str] = ()) -> Column:
    """The value is non-null and, when tokens are given, not one of them (exact match)."""
    cond = F.col(column).isNotNull()
    if null_tokens:
        cond = cond & ~F.col(column).isin(*null_tokens)
    return cond


def drop_incomplete(df: DataFrame, cols: Sequence[str], null_tokens: Sequence[str] = ()) -> DataFrame:
    """Keep rows where every column in `cols` is present. Only a true null is missing by default,
    so blank titles and words such as NA stay unless listed in `null_tokens`."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & present(c, null_tokens)
    return df.where(cond)


def take_first(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """The n rows lowest in `order_by`, counted before any rejection (a top-n, not a sample)."""
    return df.orderBy(order_by).limit(n)


def with_parsed_list(df: DataFrame, text_col: str, out_col: str = "items") -> DataFrame:
    """Add the parsed list (null when the text is not a valid list)."""
    return df.withColumn(out_col, parse_list_text(F.col(text_col)))


def parse_lists_strict(df: DataFrame, text_col: str, out_col: str = "items") -> tuple[DataFrame, DataFrame]:
    """Split rows into (parsed, rejected): parsed rows get the item array; rejected rows keep their
    text so that the loss is visible. An empty list is valid."""
    parsed = with_parsed_list(df, text_col, out_col)
    ok = parsed.where(F.col(out_col).isNotNull())
    rejected = parsed.where(F.col(out_col).isNull()).drop(out_col)
    return ok, rejected


def parse_lists_lenient(df: DataFrame, text_col: str, out_col: str = "items") -> DataFrame:
    """Parse the list text; null, blank or invalid text becomes an empty array."""
    return df.withColumn(out_col, parse_list_text_lenient(F.col(text_col)))


def drop_empty_lists(df: DataFrame, items_col: str = "items") -> DataFrame:
    """Keep rows whose list is non-empty and starts with a non-null item; later nulls pass."""
    return df.where(starts_with_item(F.col(items_col)))


def clean_records(
    batches: DataFrame,
    text_col: str = "cleaned_ingredients",
    title_col: str = "title",
    keep: Sequence[str] = ("record_id", "batch_id"),
) -> DataFrame:
    """The clean training corpus: rows with a title and a valid list that starts with a non-null
    item; null items are then dropped. Order and repeats of items are kept.

    Columns: the `keep` columns, ``title``, ``items``.
    """
    parsed = batches.where(F.col(title_col).isNotNull()).select(
        *keep, F.col(title_col).alias("title"), parse_list_text(F.col(text_col)).alias("items")
    )
    return parsed.where(starts_with_item(F.col("items"))).withColumn(
        "items", drop_null_items(F.col("items"))
    )


def clean_flag(text_col: str = "cleaned_ingredients", title_col: str = "title") -> Column:
    """True for rows that would survive clean_records."""
    return F.col(title_col).isNotNull() & starts_with_item(parse_list_text(F.col(text_col)))


def count_records(batches: DataFrame, by: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Rows per group at each cleaning stage: as read, complete (title and list text non-null),
    and clean. One pass with partial aggregation; no join."""
    complete = F.col("title").isNotNull() & F.col("cleaned_ingredients").isNotNull()
    flags = batches.select(*by, complete.alias("complete"), clean_flag().alias("clean"))
    return flags.groupBy(*by).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if("complete").alias("complete_rows"),
        F.count_if("clean").alias("clean_rows"),
    )


def duplicate_titles(records: DataFrame) -> DataFrame:
    """Titles held by two or more records, with the record that answers resolve them to.

    A title may hold a third of all rows; the aggregate is partial on the map side, and the
    distinct lists are counted per (title, list) before the per-title count, so no group is
    ever collected whole.
    """
    per_list = records.groupBy("title", "items").agg(
        F.count(F.lit(1)).alias("n"), F.min("record_id").alias("first_id")
    )
    return (
        per_list.groupBy("title")
        .agg(
            F.sum("n").alias("records"),
            F.min("first_id").alias("first_record_id"),
            F.count(F.lit(1)).alias("distinct_lists"),
        )
        .where(F.col("records") >= 2)
        .select(
            "title",
            F.col("records").cast("long").alias("records"),
            "first_record_id",
            F.col("distinct_lists").cast("long").alias("distinct_lists"),
        )
    )
