"""Lookup joins of fact-sized rows to a table with one row per key.

A lookup side is broadcast only after counting it against a row limit. Above the
limit the join shuffles, and keys that hold a large share of the fact rows (one
shared checkout account can hold a tenth of all lines) are split off first: they
are found from a sample, their few lookup rows are broadcast to the hot fact rows,
and only the remaining rows go through the shuffle join, so no task receives a
whole hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.session import broadcast_row_limit


def hot_keys(df: DataFrame, key: str, share: float = 0.01, fraction: float = 0.01,
             seed: int = 7) -> DataFrame:
    """Keys holding at least ``share`` of a sample of ``df``; at most 1/share rows."""
    sample = df.select(key).where(F.col(key).isNotNull()).sample(False, fraction, seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(F.col("_n") >= F.lit(total * share)).select(key)


# Row counts of lookup sides already counted in this process, by plan. A stale count
# could only change the choice between broadcast and shuffle, never the result.
_COUNTED: dict[int, int] = {}


def lookup_size(lookup: DataFrame) -> int:
    key = lookup.semanticHash()
    if key not in _COUNTED:
        _COUNTED[key] = lookup.count()
    return _COUNTED[key]


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                lookup_rows: int | None = None) -> DataFrame:
    """Join ``facts`` to ``lookup`` (unique on ``key``), broadcasting it only when small."""
    limit = broadcast_row_limit(facts.sparkSession)
    rows = lookup_size(lookup) if lookup_rows is None else lookup_rows
    if rows <= limit:
        return facts.join(F.broadcast(lookup), key, how)
    # The hot keys are few and fixed once: a lazy sample could differ between its uses.
    found = hot_keys(facts, key)
    hot = F.broadcast(facts.sparkSession.createDataFrame(found.collect(), found.schema))
    hot_lookup = F.broadcast(lookup.join(hot, key, "left_semi"))
    hot_part = facts.join(hot, key, "left_semi").join(hot_lookup, key, how)
    keyed = facts.where(F.col(key).isNotNull())
    joined = hot_part.unionByName(keyed.join(hot, key, "left_anti").join(lookup, key, how))
    if how != "left":
        return joined
    # Rows without a key match nothing, so they skip the shuffle.
    return joined.unionByName(facts.where(F.col(key).isNull()), allowMissingColumns=True)
