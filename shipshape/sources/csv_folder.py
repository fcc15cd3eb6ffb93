"""CSV files of order lines in a folder: write delivered files there, and read the folder.

A file keeps the path it was delivered under below the folder. Every file is read by one task,
so a single file can hold at most what Spark's binary reader takes, 2 GB.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row of ``files`` (path, content) as a file below ``folder``; returns how many.

    Tasks write the files themselves, bytes unchanged, to any store that pyarrow knows. Paths
    that lead out of the folder raise.
    """
    root = folder.rstrip("/")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root if ":" in root else f"file://{root}")
        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                target = posixpath.normpath(posixpath.join(base, path.lstrip("/")))
                if not target.startswith(f"{base}/"):
                    raise ValueError(f"{path!r} leads out of the folder")
                store.create_dir(posixpath.dirname(target), recursive=True)
                with store.open_output_stream(target) as out:
                    out.write(content)
            yield pa.record_batch([pa.array([batch.num_rows], pa.int64())], names=["written"])

    return files.select("path", "content").mapInArrow(write, "written long").agg(F.sum("written")).first()[0] or 0


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files below ``folder``: path (below the folder), modified_at and content.

    Raises when the folder is missing.
    """
    root = folder.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").load(root))
    below = F.expr("substring(path, locate(_root, path) + length(_root) + 1)")
    name = root.split("://")[-1] if "://" in root else root.removeprefix("file:")
    return files.withColumn("_root", F.lit(name)).select(
        below.alias("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "content")
