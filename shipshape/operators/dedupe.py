"""Deduplication operators.

``first_present`` keeps one row per key whose every column holds that column's
first non-null value in a given order, so one output row can combine several
input rows. It is a plain grouped aggregate of ``min_by`` expressions, which
Spark computes with a map-side partial aggregate: a key holding a large share of
the rows is folded down on every partition before the shuffle, so a hot key never
lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_present(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """One row per key; each column takes its first non-null value by ``order``.

    Rows whose key is null are expected to be filtered out beforehand. ``order``
    must be unique within a key for the result to be deterministic.
    """
    position = F.struct(*[F.col(c) for c in order])
    aggs = [
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), position)).alias(c)
        for c in columns
    ]
    return df.groupBy(*keys).agg(*aggs)


def distinct_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key when rows sharing a key are known to be identical copies."""
    return df.dropDuplicates(list(keys))
