"""The recipe source file: a headed CSV with quoted fields, doubled quotes and embedded
newlines, read under a declared schema (nothing is inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_SCHEMA = (
    "row_no long, title string, ingredients string, directions string, link string, "
    "source string, ner string, site string"
)

# One dialect for reading and writing: quotes doubled inside quoted fields, multi-line fields,
# no trimming. A multi-line file cannot be split, so callers may turn multiLine off for files
# known to hold no line breaks inside fields.
SOURCE_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def read_source_csv(
    spark: SparkSession, path: str, schema: str = SOURCE_SCHEMA, multi_line: bool = True
) -> DataFrame:
    """Read the source CSV. Empty fields and empty quoted strings both read back as null; every
    other value, padding and words such as NA included, reads back exactly."""
    options = dict(SOURCE_CSV_OPTIONS, multiLine=str(multi_line).lower())
    df = spark.read.schema(schema).options(**options).csv(path)
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ]
    )
