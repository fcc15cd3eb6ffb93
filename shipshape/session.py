"""Session-level settings the jobs read: checkpoint folder and partition counts."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their intermediate tables and stream checkpoints below it, so it must
    be reliable storage visible to every executor. A session that runs in one local
    process gets a temporary folder when none is set; any other session raises.
    """
    context = spark.sparkContext
    path = context.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
                raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
            path = tempfile.mkdtemp(prefix="shipshape-work-")
        context.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the checkpoint folder for this library's stored tables."""
    shared = checkpoint_dir(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or shared
    return "/".join([root.rstrip("/"), "shipshape", *parts])


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder in any store Spark reads, or None when absent."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(where) if files.exists(where) else None


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in ``folder``; empty when the folder is absent."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(x.getPath().getName() for x in files.listStatus(where)) if files.exists(where) else []


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder, cutting its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def range_partitions(spark: SparkSession) -> int:
    """Number of ranges for order-preserving numbering: the session's shuffle width."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def broadcast_row_limit(spark: SparkSession) -> int:
    """Largest row count of a lookup side this library broadcasts after counting it."""
    return int(spark.conf.get("spark.shipshape.broadcastRows", "2000000"))
