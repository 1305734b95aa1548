"""Conditions on ``array<double>`` columns, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_zero_vector(v: Column) -> Column:
    return F.forall(v, lambda x: x == 0.0)
