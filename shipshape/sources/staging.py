"""Readers of the staged order-line export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.schema import STAGING_SCHEMA


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The staged export table at ``path`` (Parquet), columns in their fixed order."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in STAGING_SCHEMA.fields])


def table_path(source_dir: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"
