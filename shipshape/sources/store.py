"""Stored star tables: create, write, read.

The fact and shipping tables are bucketed by ``order_id`` with the same bucket
count, so the fact-to-shipping join that most views make is a sort-merge join
without a shuffle. Buckets are sized from the fact's row count; the stored
folders are registered as bucketed catalog tables when a session first reads them.

A star is written as a snapshot folder holding one Parquet table per star table
plus the quarantine; the fact table is partitioned by ``year_month`` so month
filters prune files. Only after every table of a snapshot is written does a small
pointer table name it as current, so readers keep seeing the earlier complete
snapshot until the new one is finished, and a failed build leaves the old star in
place. Reruns over the same input write identical rows.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.operators.star import Star
from shipshape.schema import PROFILES, TABLE_ORDER, table_schema
from shipshape.session import child_names

_POINTER = "_current"
_EXTRA = ["rejected_lines", "product_quarantine", "fact_lines"]


def new_snapshot_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"snapshot={stamp}-{uuid.uuid4().hex[:8]}"


def load_timestamp() -> _dt.datetime:
    """One load time per run, stamped on every stored row of that run."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def stamp(df: DataFrame, at: _dt.datetime) -> DataFrame:
    return df.withColumn("created_at", F.lit(at).cast("timestamp_ntz"))


BUCKETED = ("orders", "shipping_details")
_ROWS_PER_BUCKET = 250_000


def bucket_count(spark: SparkSession, fact_rows: int) -> int:
    """Buckets for the fact and shipping tables: about 250,000 facts each, however many
    that takes (or ``spark.shipshape.factBuckets`` when set)."""
    configured = spark.conf.get("spark.shipshape.factBuckets", None)
    if configured:
        return max(1, int(configured))
    return max(1, -(-fact_rows // _ROWS_PER_BUCKET))


def _write_table(df: DataFrame, name: str, path: str, stamped_at: _dt.datetime | None,
                 buckets: int | None = None) -> None:
    if stamped_at is not None and name in TABLE_ORDER:
        df = stamp(df, stamped_at)
    if buckets and name in BUCKETED:
        # One task per bucket, so each bucket is one file per month folder.
        writer = (df.repartition(buckets, "order_id").write.format("parquet").option("path", path)
                  .bucketBy(buckets, "order_id").sortBy("order_id"))
        if name == "orders":
            writer = writer.partitionBy("year_month")
        scratch = f"shipshape_write_{uuid.uuid4().hex[:12]}"
        writer.saveAsTable(scratch)
        # The table was only the means to write bucketed files; its data stays in place.
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {scratch}")
        return
    writer = df.write.mode("error")
    if name == "orders":
        writer = writer.partitionBy("year_month")
    writer.parquet(path)


def write_star(star: Star, target: str, profile: str = "checked",
               created_at: _dt.datetime | None = None,
               extra: dict[str, DataFrame] | None = None) -> str:
    """Write all tables of ``star`` as a new snapshot below ``target`` and make it current.

    ``extra`` tables (such as a load log) are written into the same snapshot, so they
    become current together with the star.
    """
    at = created_at or load_timestamp()
    snap = f"{target.rstrip('/')}/{new_snapshot_name()}"
    stamped = at if PROFILES[profile].load_timestamp else None
    tables = {**star.tables(), "rejected_lines": star.rejected_lines,
              "product_quarantine": star.product_quarantine, "fact_lines": star.fact_lines,
              **(extra or {})}
    spark = star.customers.sparkSession
    buckets = bucket_count(spark, star.fact_lines.count())
    manifest = []
    for name, df in tables.items():
        b = buckets if name in BUCKETED else None
        _write_table(df, name, f"{snap}/{name}", stamped, b)
        manifest.append((name, f"{snap}/{name}", b))
    set_current(spark, target, manifest)
    return snap


def append_star(spark: SparkSession, target: str, appended: dict[str, DataFrame],
                replaced: dict[str, DataFrame], profile: str = "checked",
                created_at: _dt.datetime | None = None) -> str:
    """Make a new current snapshot that adds rows to some tables and replaces others.

    Appended tables keep every folder of the current snapshot and gain one new
    folder; replaced tables get one new folder. Earlier folders are never
    rewritten, so a load costs the size of what it adds plus the replaced tables.
    """
    old = read_manifest(spark, target)
    if old is None:
        raise FileNotFoundError(f"no star written below {target}")
    at = created_at or load_timestamp()
    snap = f"{target.rstrip('/')}/{new_snapshot_name()}"
    stamped = at if PROFILES[profile].load_timestamp else None
    manifest = [entry for entry in old if entry[0] not in replaced]
    buckets = {entry[0]: entry[2] for entry in old}
    for name, df in {**appended, **replaced}.items():
        if name in appended and df.limit(1).count() == 0:
            continue
        b = buckets.get(name) if name in BUCKETED else None
        _write_table(df, name, f"{snap}/{name}", stamped, b)
        manifest.append((name, f"{snap}/{name}", b))
    set_current(spark, target, manifest)
    return snap


def adopt(spark: SparkSession, source: str, target: str) -> None:
    """Start the star below ``target`` from the current snapshot below ``source``.

    Only the manifest is copied: both stars read the same folders, which are never
    rewritten, until ``target`` appends or replaces tables of its own.
    """
    manifest = read_manifest(spark, source)
    if manifest is None:
        raise FileNotFoundError(f"no star written below {source}")
    set_current(spark, target, manifest)


def set_current(spark: SparkSession, target: str, manifest: list[tuple]) -> None:
    """Add a pointer: the folders that make up each table of the current snapshot, with
    the bucket count of bucketed folders.

    Pointers are numbered and never rewritten. Readers take the newest complete one, so
    a load that stops while writing leaves the previous snapshot current.
    """
    rows = [(e[0], e[1], e[2] if len(e) > 2 else None) for e in manifest]
    pointer = spark.createDataFrame(rows, "table_name string, path string, buckets int")
    folder = f"{target.rstrip('/')}/{_POINTER}"
    number = max([int(n) for n in child_names(spark, folder)], default=0) + 1
    pointer.coalesce(1).write.mode("error").parquet(f"{folder}/{number:010d}")


def read_manifest(spark: SparkSession, target: str) -> list[tuple[str, str, int | None]] | None:
    """The newest complete pointer's rows, or None when no snapshot was ever finished."""
    folder = f"{target.rstrip('/')}/{_POINTER}"
    for name in reversed(child_names(spark, folder)):
        if "_SUCCESS" in child_names(spark, f"{folder}/{name}"):
            rows = spark.read.parquet(f"{folder}/{name}").collect()
            return [(r["table_name"], r["path"], r["buckets"]) for r in rows]
    return None


def current_snapshot(spark: SparkSession, target: str) -> list[tuple[str, str]] | None:
    """The current snapshot's manifest below ``target``, or None when none is written."""
    return read_manifest(spark, target)


def _folders(manifest: list[tuple], name: str) -> list[tuple[str, int | None]]:
    return sorted((e[1], e[2]) for e in manifest if e[0] == name)


def _bucketed_table(spark: SparkSession, path: str, name: str, buckets: int) -> DataFrame:
    """The bucketed folder at ``path`` as a catalog table (registered once per catalog)."""
    table = "shipshape_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    if not spark.catalog.tableExists(table):
        schema = table_schema(name)
        fields = [f for f in schema.fields if f.name != "year_month"]
        if name == "orders":
            fields.append(schema["year_month"])
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        parts = "PARTITIONED BY (year_month)" if name == "orders" else ""
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet {parts} "
                  f"CLUSTERED BY (order_id) SORTED BY (order_id) INTO {buckets} BUCKETS "
                  f"LOCATION '{location}'")
        if name == "orders":
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def _read_folders(spark: SparkSession, folders: list[tuple[str, int | None]], name: str | None = None,
                  schema=None) -> DataFrame:
    # Each folder is its own partitioned table (the fact is split by month), so the
    # folders are read one by one and unioned rather than passed as one path list.
    parts = []
    for path, buckets in folders:
        if buckets and name in BUCKETED:
            parts.append(_bucketed_table(spark, path, name, buckets))
        else:
            parts.append((spark.read.schema(schema) if schema is not None else spark.read).parquet(path))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _read(spark: SparkSession, folders: list[tuple[str, int | None]], name: str) -> DataFrame:
    if name in TABLE_ORDER:
        schema = table_schema(name)
        df = _read_folders(spark, folders, name, schema)
        return df.select(*[F.col(c).cast(schema[c].dataType) for c in schema.fieldNames()])
    return _read_folders(spark, folders)


def read_star(spark: SparkSession, target: str) -> Star:
    """The current star below ``target``; raises when none has been written."""
    manifest = read_manifest(spark, target)
    if manifest is None:
        raise FileNotFoundError(f"no star written below {target}")
    tables = {name: _read(spark, _folders(manifest, name), name) for name in TABLE_ORDER + _EXTRA}
    return Star(**{k: (v.drop("created_at") if k in TABLE_ORDER else v) for k, v in tables.items()})


def compact_star(spark: SparkSession, target: str) -> list[str]:
    """Rewrite every table made of several folders as one folder in a new snapshot.

    Rows keep their load timestamps. The fact and shipping tables are rewritten
    together with one bucket count, so they stay co-located. Returns the tables
    compacted; earlier snapshots stay readable.
    """
    manifest = read_manifest(spark, target)
    if manifest is None:
        raise FileNotFoundError(f"no star written below {target}")
    names = sorted({e[0] for e in manifest})
    split = [n for n in names if len(_folders(manifest, n)) > 1]
    if any(n in BUCKETED for n in split):
        split = sorted(set(split) | set(BUCKETED))
    if not split:
        return []
    snap = f"{target.rstrip('/')}/{new_snapshot_name()}"
    tables = {n: _read_folders(spark, _folders(manifest, n), n,
                               table_schema(n) if n in TABLE_ORDER else None) for n in split}
    buckets = bucket_count(spark, tables["orders"].count()) if "orders" in tables else None
    kept = [e for e in manifest if e[0] not in split]
    for name, df in tables.items():
        b = buckets if name in BUCKETED else None
        _write_table(df, name, f"{snap}/{name}", None, b)
        kept.append((name, f"{snap}/{name}", b))
    set_current(spark, target, kept)
    return split


def table_folders(spark: SparkSession, target: str, name: str) -> list[tuple[str, int | None]]:
    """The folders (with bucket counts) that make up a table of the current snapshot."""
    return _folders(read_manifest(spark, target) or [], name)


def read_table_folders(spark: SparkSession, folders: list[tuple[str, int | None]], name: str) -> DataFrame:
    """Some folders of a star table, read as that table (without its load timestamp)."""
    df = _read(spark, folders, name)
    return df.drop("created_at") if name in TABLE_ORDER else df


def read_snapshot_table(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """An extra table of the current snapshot below ``target``, or None when absent."""
    manifest = read_manifest(spark, target)
    folders = _folders(manifest or [], name)
    return _read_folders(spark, folders) if folders else None


def create_star_tables(spark: SparkSession, target: str, profile: str = "checked") -> DataFrame:
    """Create the four empty typed tables under ``profile`` as a new current snapshot.

    Returns one row per created column: table_name, position, column_name,
    data_type and nullable.
    """
    snap = f"{target.rstrip('/')}/{new_snapshot_name()}"
    rows = []
    for name in TABLE_ORDER:
        schema = table_schema(name, profile)
        empty = spark.createDataFrame([], schema)
        writer = empty.write.mode("error")
        if name == "orders":
            writer = writer.partitionBy("year_month")
        writer.parquet(f"{snap}/{name}")
        for pos, field in enumerate(schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString(), field.nullable))
    spark.createDataFrame([], T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()), T.StructField("reason", T.StringType()),
    ])).write.mode("error").parquet(f"{snap}/rejected_lines")
    spark.createDataFrame([(profile,)], "profile string").write.mode("error").parquet(f"{snap}/_profile")
    manifest = [(name, f"{snap}/{name}", None) for name in TABLE_ORDER + ["rejected_lines", "_profile"]]
    set_current(spark, target, manifest)
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean")
