"""Reading the named Parquet tables of a dataset folder, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table `name` of the dataset folder `root` (one Parquet file or folder per table)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, which jobs also use for written tables.

    It is read from the session (``spark.checkpoint.dir``). Only a local-mode session without
    one gets a fresh folder of its own; on a cluster the setting is required, since a
    machine-local folder would not be seen by other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="larder-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table that jobs append to; empty as long as none has written to it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage: a reliable checkpoint in the shared folder.

    Used for intermediate tables that a job reads several times (the parsed corpus, a
    vocabulary), so that parsing is not repeated and a lost executor re-reads written files
    instead of recomputing the whole chain.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
