"""Intermediate tables in the shared work folder, and small helpers on input columns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shipshape.session import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run below the cluster's shared work folder."""
    return work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    This cuts the lineage: work after it never recomputes ``df``, also when an
    executor is lost. The folder is left to the work folder's retention.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a source folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
