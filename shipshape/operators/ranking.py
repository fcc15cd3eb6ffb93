"""Ranks, tiles and totals without a single-partition window over large inputs.

Ranks over many rows (customers, products) come from the range-partitioned
numbering of ``keys.assign_dense_ids``. Equal-size tiles are then computed from
the rank and the row count, exactly as ``ntile`` would cut them. Grand totals are
one-row aggregates attached through a broadcast join on a constant key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.operators.keys import assign_dense_ids

_K = "_one"


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of the one-row ``totals`` to every row of ``df``."""
    return (df.withColumn(_K, F.lit(1))
            .join(F.broadcast(totals.withColumn(_K, F.lit(1))), _K, "left")
            .drop(_K))


def rank_rows(df: DataFrame, order: Sequence[Column | str], rank_col: str) -> DataFrame:
    """Add ``rank_col`` = 1..N in ``order`` (which must be unique)."""
    return assign_dense_ids(df, order, rank_col)


def tile_of(rank: Column, rows: Column, tiles: int) -> Column:
    """Tile 1..tiles of a 1-based rank when ``rows`` rows are cut into equal tiles.

    Tile sizes differ by at most one and larger tiles come first, as with ``ntile``.
    """
    q = F.floor(rows / tiles)
    rem = rows - q * tiles
    big = rem * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1) \
        .otherwise(rem + F.floor((rank - big - 1) / q) + 1).cast("int")


def tiles(df: DataFrame, order: Sequence[Column | str], n: int, tile_col: str) -> DataFrame:
    """Cut rows in ``order`` into ``n`` tiles of consecutive rows (tile 1 first)."""
    ranked = rank_rows(df, order, "_rank")
    count = df.agg(F.count(F.lit(1)).alias("_rows"))
    with_rows = attach_totals(ranked, count)
    return with_rows.withColumn(tile_col, tile_of(F.col("_rank"), F.col("_rows"), n)) \
        .drop("_rank", "_rows")
