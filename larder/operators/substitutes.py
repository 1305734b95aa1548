"""Terms that can stand in for one another: the nearest of all terms by the cosine of their embeddings.

All terms are compared with all, which a vocabulary allows where a corpus would not. The work is laid out as a grid of
cells of bounded size; only a short list per term leaves a cell.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.blocks import grid_cells

K = 5
COSINE_DIGITS = 6
SOURCE_TERMS = 1_024
OTHER_TERMS = 4_096
SCHEMA = "term string, substitute string, similarity double"

# The cell function runs in Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors scaled to length 1; zero vectors stay zero."""
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


def _cell(k: int):
    # cosines this close may be equal once rounded
    margin = 2 * 10.0**-COSINE_DIGITS

    def closest(terms: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[str, str, float]] = []
        if len(terms) and len(others):
            others = others.sort_values("substitute", kind="stable")  # by code points
            names = others["substitute"].to_numpy()
            cosines = np.clip(_units(terms["vector"]) @ _units(others["other_vector"]).T, -1.0, 1.0)
            for term, row in zip(terms["term"], cosines):
                row[names == term] = -np.inf
                kth = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                near = np.flatnonzero((row >= kth - margin) & (row > -np.inf))
                # of equal cosines, the first k terms are enough
                near = near[np.argsort(-row[near], kind="stable")]
                first = np.searchsorted(-row[near], -row[near], side="left")
                near = near[np.arange(len(near)) - first < k]
                out += [(term, names[i], float(row[i])) for i in near]
        return pd.DataFrame(out, columns=["term", "substitute", "similarity"])

    return closest


def closest_terms(embeddings: DataFrame, k: int = K) -> DataFrame:
    """``term, rank, substitute, similarity``: for each term of `embeddings` (``term, vector``) the k others of highest cosine.

    Cosines are compared as rounded to 6 places, equal ones by the code points of the term. The cosine with a zero vector is 0.
    """
    terms = embeddings.select(F.lit(0).alias("block"), "term", "vector")
    others = embeddings.select(F.lit(0).alias("block"), F.col("term").alias("substitute"), F.col("vector").alias("other_vector"))
    left, right, cell = grid_cells(terms, others, ["block"], "term", "substitute", SOURCE_TERMS, OTHER_TERMS)
    near = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(_cell(k), SCHEMA)
    order = Window.partitionBy("term").orderBy(F.round("similarity", COSINE_DIGITS).desc(), "substitute")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("term", "rank", "substitute", "similarity")
