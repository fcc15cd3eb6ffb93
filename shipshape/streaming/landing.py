"""Keep the monthly scorecard current while delivered files arrive in the landing folder.

The landing folder is read as a file stream. The new files of a micro-batch are numbered in
load order and loaded into the star together, with the incremental rules (duplicates skipped,
ids kept). The scorecard as it stood after each of them is stored with the file's number.
The scorecard is kept as partial sums per (month, customer, file): after a load, only
the fact folders not yet covered are aggregated and appended as a new partials
folder, and the scorecards are computed from the partials, not from the facts.
The partials' manifest lists the fact folders it covers and is replaced only
after the new folder is written, so a replayed batch adds nothing twice; the
stream's checkpoint and the star's load log make a restart resume with the next
unseen file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators.keys import assign_dense_ids
from shipshape.plans import views
from shipshape.session import child_names
from shipshape.sources import store


def refresh_partials(spark: SparkSession, star_target: str, partials_target: str,
                     numbers: DataFrame | None = None) -> DataFrame:
    """Cover every fact folder of the star with partial sums; returns all partials.

    ``numbers`` holds path and number (files) of the delivered files; other facts have number 0.
    """
    manifest = store.read_manifest(spark, partials_target) or []
    covered = {path for name, path, _ in manifest if name == "covered"}
    orders, shipping, lines = (store.table_folders(spark, star_target, t)
                               for t in ("orders", "shipping_details", "fact_lines"))
    if covered - {path for path, _ in orders + shipping + lines}:
        # Compaction moved covered rows to new folders: start over from the folders there are.
        manifest, covered = [], set()
    new_orders = [f for f in orders if f[0] not in covered]
    if new_orders:
        # Shipping rows and line maps are written by the same load as their facts, so the
        # facts of uncovered folders find theirs in uncovered folders.
        new_ship = [f for f in shipping if f[0] not in covered] or shipping
        new_lines = [f for f in lines if f[0] not in covered] or lines
        facts = store.read_table_folders(spark, new_orders, "orders")
        if numbers is None:
            facts = facts.withColumn("files", F.lit(0))
        else:
            came_with = store.read_table_folders(spark, new_lines, "fact_lines").join(
                numbers, F.col("src_file") == F.col("path")).select("order_id", "files")
            facts = facts.join(came_with, "order_id", "left").withColumn("files", F.coalesce("files", F.lit(0)))
        delta = views.monthly_partials(
            facts, store.read_table_folders(spark, new_ship, "shipping_details"), ("files",))
        folder = f"{partials_target.rstrip('/')}/{store.new_snapshot_name()}"
        delta.withColumn("files", F.col("files").cast("int")).write.mode("error").parquet(folder)
        manifest = manifest + [("partials", folder, None)] \
            + [("covered", path, None) for path, _ in orders + shipping + lines if path not in covered]
        store.set_current(spark, partials_target, manifest)
    return spark.read.parquet(*[path for name, path, _ in manifest if name == "partials"])


def store_scorecards(partials: DataFrame, first: int, last: int, output: str, batch_id: int = 0) -> None:
    """Store the scorecards as they stood after the files ``first`` to ``last``."""
    views.scorecards_by_file(partials, first, last).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")


def read_scorecard(spark: SparkSession, output: str, files: int | None = None) -> DataFrame:
    """The newest stored scorecard, or the one after ``files`` delivered files."""
    stored = spark.read.parquet(output)
    if files is None:
        files = stored.agg(F.max("files")).first()[0]
    return stored.where(F.col("files") == F.lit(files)).drop("files", "batch_id") \
        .orderBy(F.asc_nulls_last("year_month"))


def _number_files(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Number the batch's new files in load order, after those of earlier batches; returns all numbers."""
    spark, before = batch.sparkSession, 0
    files = batch.groupBy("path").agg(F.min("modified_at").alias("modified_at"))
    if any(n.startswith("batch_id=") and int(n[9:]) < batch_id for n in child_names(spark, folder)):
        known = spark.read.parquet(folder).where(F.col("batch_id") < batch_id)
        before = known.agg(F.max("files")).first()[0] or 0
        files = files.join(known.select("path"), "path", "left_anti")
    assign_dense_ids(files, ["modified_at", "path"], "_rank") \
        .select("path", (F.col("_rank") + F.lit(before)).cast("int").alias("files")) \
        .write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return spark.read.parquet(folder)


def scorecard_stream(spark: SparkSession, drops_stream: DataFrame,
                     load: Callable[[DataFrame], DataFrame], star_target: str, partials_target: str,
                     output: str, checkpoint: str) -> None:
    """Run the stream to the end of the available files, storing the scorecard after each file.

    ``load`` loads the files given to it, unless it has done so before.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("path").isNotNull())
        numbers = _number_files(batch, batch_id, f"{checkpoint}/files")
        first, last = numbers.where(F.col("batch_id") == batch_id).agg(F.min("files"), F.max("files")).first()
        if last is not None:
            load(batch)
            partials = refresh_partials(spark, star_target, partials_target, numbers.select("path", "files"))
            store_scorecards(partials, first, last, output, batch_id)

    query = (drops_stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
