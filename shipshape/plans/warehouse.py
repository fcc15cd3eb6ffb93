"""Where jobs keep the star they build, and reuse of a star already built.

Every report reads the star. Rebuilding it per report would repeat the most
expensive work, so a build is stored below the session's checkpoint folder under
a key derived from the input table's path, and reused while the input's files
(path, size, modification time) are unchanged.
"""

from __future__ import annotations

import hashlib
import pathlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators.star import Star, build_star
from shipshape.session import file_status, work_dir
from shipshape.sources.staging import read_staging, table_path
from shipshape.sources.store import current_snapshot, read_star, write_star


def input_fingerprint(df: DataFrame) -> str:
    """Order-independent hash of the files behind a scan: path, size and modification time."""
    files = df.select(
        F.xxhash64("_metadata.file_path", "_metadata.file_size",
                   "_metadata.file_modification_time").alias("h")
    ).distinct()
    row = files.agg(F.sum(F.col("h").cast("decimal(38,0)")).alias("s"),
                    F.count(F.lit(1)).alias("n")).first()
    return f"{row['s']}-{row['n']}"


def _library_version() -> str:
    """Hash of this package's source, so a changed build never reuses an older star."""
    root = pathlib.Path(__file__).resolve().parent.parent
    digest = hashlib.sha256()
    for path in sorted(root.rglob("*.py")):
        digest.update(path.relative_to(root).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


STAR_FORMAT = _library_version()


def star_location(spark: SparkSession, source_dir: str, fingerprint: str) -> str:
    raw = f"{STAR_FORMAT}|{source_dir.rstrip('/')}|{fingerprint}"
    key = hashlib.sha256(raw.encode()).hexdigest()[:16]
    return work_dir(spark, "stars", key)


def staging_for(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_staging(spark, table_path(source_dir, "order_lines"))


def workspace(spark: SparkSession, source_dir: str) -> str:
    """This input's folder of stored tables (where its star lives once built)."""
    return star_location(spark, source_dir, input_fingerprint(
        spark.read.parquet(table_path(source_dir, "order_lines"))))


def feed_workspace(spark: SparkSession, source_dir: str) -> str:
    """Folder for stream outputs and checkpoints over this input's shipment feed."""
    path = table_path(source_dir, "shipment_updates")
    raw = f"{STAR_FORMAT}|{path}|{input_fingerprint(spark.read.parquet(path))}"
    return work_dir(spark, "feeds", hashlib.sha256(raw.encode()).hexdigest()[:16])


def drops_for(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "order_drops"))


def ensure_star(spark: SparkSession, source_dir: str) -> str:
    """Location of a stored star for ``source_dir``, building and storing it if needed."""
    staging = staging_for(spark, source_dir)
    target = workspace(spark, source_dir)
    if current_snapshot(spark, target) is None:
        write_star(build_star(staging), target)
    return target


# Stars already opened in this Python process: (application id, source folder, the input's
# modification time, size and files) -> (snapshot, star). Reopening a stored star re-reads seven table footers;
# reusing the DataFrames skips that for every later report of the same session.
_OPENED: dict[tuple[str, str, tuple[str, ...]], tuple[str, Star]] = {}


def forget(spark: SparkSession, source_dir: str) -> None:
    """Drop this session's opened star of ``source_dir`` (after it was rebuilt)."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _OPENED if k[0] == app and k[1] == source_dir.rstrip("/")]:
        del _OPENED[key]


def star_for(spark: SparkSession, source_dir: str) -> Star:
    """The stored star of ``source_dir``'s export, built once and then reused."""
    path = table_path(source_dir, "order_lines")
    status = file_status(spark, path)
    changed = f"{status.getModificationTime()}-{status.getLen()}"
    files = (changed, *sorted(spark.read.parquet(path).inputFiles()))
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), files)
    if key in _OPENED:
        return _OPENED[key][1]
    target = ensure_star(spark, source_dir)
    star = read_star(spark, target)
    _OPENED[key] = (target, star)
    return star
