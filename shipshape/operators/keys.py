"""Dense surrogate keys 1..N in a defined order, computed without a global sort task.

A ``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned on the order columns (Spark samples the
boundaries), sorted within each range, and numbered locally. The per-range row
counts form a table with one row per range, whose running sum gives each range's
offset; that table is bounded by the number of ranges, so broadcasting it is safe.

The numbered ranges are checkpointed to reliable storage before the counts are
taken, so the counts and the local numbers always come from the same
materialized partitioning, and lineage is cut for executor loss. The counts are
one row per range and are collected once; their running sums are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.session import checkpoint, range_partitions

_BUCKET = "_range"
_LOCAL = "_local"
_OFFSET = "_offset"


def assign_dense_ids_counted(df: DataFrame, order: Sequence[Column | str], id_col: str,
                             partitions: int | None = None) -> tuple[DataFrame, int]:
    """``assign_dense_ids`` plus the number of rows numbered.

    The per-range counts (one row per range, so bounded by the partition count)
    are collected once; their running sums become a small broadcast table.
    """
    spark = df.sparkSession
    n = partitions or range_partitions(spark)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_BUCKET, F.spark_partition_id())
        # The generated id is (partition << 33) + position within the partition.
        .withColumn(_LOCAL, F.monotonically_increasing_id()
                    - F.shiftleft(F.col(_BUCKET).cast("bigint"), 33))
    )
    ranged = checkpoint(ranged)
    counts = sorted((r[0], r[1]) for r in ranged.groupBy(_BUCKET).count().collect())
    offsets, total = [], 0
    for bucket, rows in counts:
        offsets.append((bucket, total))
        total += rows
    table = spark.createDataFrame(offsets, f"{_BUCKET} int, {_OFFSET} bigint")
    numbered = (
        ranged.join(F.broadcast(table), _BUCKET)
        .withColumn(id_col, F.col(_OFFSET) + F.col(_LOCAL) + 1)
        .drop(_BUCKET, _LOCAL, _OFFSET)
    )
    return numbered, total


def assign_dense_ids(df: DataFrame, order: Sequence[Column | str], id_col: str,
                     partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N in ``order`` (which must be unique).

    ``order`` holds column names (ascending) or sort expressions such as
    ``F.desc_nulls_last("x")``.
    """
    return assign_dense_ids_counted(df, order, id_col, partitions)[0]


def dense_ids_in_place(df: DataFrame, id_col: str) -> tuple[DataFrame, int]:
    """Number the rows of ``df`` 1..N in their present partition order, without a shuffle.

    ``df`` must come from ``assign_dense_ids`` output through narrow steps only
    (projections, filters, broadcast joins), so that its partitions are still the
    checkpointed ranges in ascending order with rows sorted inside each. Numbering
    a filtered subset this way (shipping rows of numbered facts, say) follows the
    same order as the first numbering, at the cost of one count per range.
    """
    spark = df.sparkSession
    local = (df.withColumn(_BUCKET, F.spark_partition_id())
             .withColumn(_LOCAL, F.monotonically_increasing_id()
                         - F.shiftleft(F.col(_BUCKET).cast("bigint"), 33)))
    counts = sorted((r[0], r[1]) for r in local.groupBy(_BUCKET).count().collect())
    offsets, total = [], 0
    for bucket, rows in counts:
        offsets.append((bucket, total))
        total += rows
    table = spark.createDataFrame(offsets, f"{_BUCKET} int, {_OFFSET} bigint")
    numbered = (local.join(F.broadcast(table), _BUCKET)
                .withColumn(id_col, F.col(_OFFSET) + F.col(_LOCAL) + 1)
                .drop(_BUCKET, _LOCAL, _OFFSET))
    return numbered, total
