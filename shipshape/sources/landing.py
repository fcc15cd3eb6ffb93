"""The staged export extended with delivered files.

The base export table is read-only input. Records of delivered files are appended
to a staging extension table in this library's own storage, one append per file
and never twice for the same path; the staging table seen by later builds is the
base export plus that extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.schema import STAGING_SCHEMA
from shipshape.session import child_names
from shipshape.sources.drops import read_drop_files


def as_staging(records: DataFrame, drops: DataFrame) -> DataFrame:
    """Drop-file records in the staging table's shape: src_file = path, src_line = record_no + 1."""
    arrived = drops.select("path", F.col("modified_at").cast("timestamp_ntz").alias("received_at"))
    joined = records.join(arrived, "path")
    return joined.select(
        F.col("path").alias("src_file"), (F.col("record_no") + 1).alias("src_line"), "received_at",
        *[F.col(f.name) for f in STAGING_SCHEMA.fields[3:]])


def append_staging(spark: SparkSession, drops: DataFrame, extension: str) -> DataFrame:
    """Append every delivered file not yet appended to the extension table; returns the extension."""
    fresh = drops
    if "_SUCCESS" in child_names(spark, extension):
        done = spark.read.parquet(extension).select(F.col("src_file").alias("path")).distinct()
        fresh = drops.join(done, "path", "left_anti")
    rows = as_staging(read_drop_files(fresh), fresh)
    rows.write.mode("append").parquet(extension)
    return spark.read.parquet(extension)
