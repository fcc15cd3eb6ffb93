"""Structured Streaming jobs over the carrier's shipment status feed.

The feed repeats some reports (same update_id, same content, same arrival time),
delivers some late, and lets two reports on one line share a report time. Three
jobs read it as a stream:

* ``dedup_reports`` stores each report once. Copies share their arrival time, so a new
  batch is compared with the stored reports of the arrival months it touches, however
  late it comes.
* ``current_states`` keeps the newest report and the number of reports per order line.
* ``late_windows`` keeps daily delivered and late counts per shipping mode by event
  time, leaving out reports that arrived more than 30 days after they were made. Each
  window is written out once it can no longer change.

The last two store partial results of each batch's new reports, which readers merge.
A batch is written to a folder of its own number, so a replay rewrites the same rows,
and no state has to fit in memory or expire.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions.measures import pct2
from shipshape.session import child_names, file_status

SHIPPING_FIELDS = ["shipping_date", "shipping_mode", "days_for_shipping_real",
                   "days_for_shipment_scheduled", "delivery_status", "late_delivery_risk"]
FEED_COLUMNS = ["update_id", "order_item_id", "order_id", "reported_at", "ingested_at", *SHIPPING_FIELDS]


def read_feed_stream(spark: SparkSession, folder: str, table: str = "*.parquet",
                     batch_bytes: int = 1 << 30) -> DataFrame:
    """The Parquet files of ``table`` in ``folder`` as a stream.

    ``table`` is a folder of part files, or a pattern of files that arrive in ``folder``.
    A micro-batch takes the files that wait, up to ``batch_bytes`` in all: a batch has costs of
    its own, so a feed of many small files is not read file by file.
    """
    status = None if "*" in table else file_status(spark, f"{folder.rstrip('/')}/{table}")
    if status is not None and status.isDirectory():
        folder, table = f"{folder.rstrip('/')}/{table}", "*.parquet"
    schema = spark.read.option("pathGlobFilter", table).parquet(folder).schema
    return (spark.readStream.schema(schema).option("pathGlobFilter", table)
            .option("maxBytesPerTrigger", batch_bytes).parquet(folder))


def read_reports(spark: SparkSession, reports: str) -> DataFrame:
    """The distinct reports stored below ``reports``, with arrival_month and batch_id."""
    return spark.read.parquet(reports)


def _store_new(batch: DataFrame, batch_id: int, reports: str) -> DataFrame:
    """Store the batch's reports that no earlier batch holds; returns them."""
    spark, folder = batch.sparkSession, f"{reports}/batch_id={batch_id}"
    month = F.coalesce(F.date_format("ingested_at", "yyyy-MM"), F.lit("none"))
    new = batch.select(*FEED_COLUMNS, month.alias("arrival_month")).dropDuplicates(["update_id"])
    if any(n.startswith("batch_id=") and int(n[9:]) < batch_id for n in child_names(spark, reports)):
        # A few months at most, unless the feed is read from its start; named, they are all that is read.
        months = [r[0] for r in new.select("arrival_month").distinct().collect()]
        stored = read_reports(spark, reports).where((F.col("batch_id") < batch_id) & F.col("arrival_month").isin(months))
        new = new.join(stored.select("arrival_month", "update_id"), ["arrival_month", "update_id"], "left_anti")
    new.repartition("arrival_month").write.mode("overwrite").partitionBy("arrival_month").parquet(folder)
    return spark.read.schema(new.schema).parquet(folder)


def _run(feed: DataFrame, reports: str, checkpoint: str,
         then: Callable[[DataFrame, int], None] = lambda new, batch_id: None) -> None:
    """Run the stream to the end of the available files, handing each batch's new reports on."""
    query = (feed.writeStream.foreachBatch(lambda batch, i: then(_store_new(batch, i, reports), i))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def dedup_reports(feed: DataFrame, output: str, checkpoint: str) -> None:
    """Append every distinct report to the table at ``output``."""
    _run(feed, output, checkpoint)


def _newest() -> Column:
    return F.max(F.struct("reported_at", "update_id", "order_id", *SHIPPING_FIELDS))


def current_states(feed: DataFrame, log: str, checkpoint: str) -> None:
    """Upsert, per order line, its newest report (latest reported_at, then larger update_id)."""
    def store(new: DataFrame, batch_id: int) -> None:
        new.groupBy("order_item_id").agg(_newest().alias("state"), F.count(F.lit(1)).alias("reports")) \
            .write.mode("overwrite").parquet(f"{log}/states/batch_id={batch_id}")

    _run(feed, f"{log}/reports", checkpoint, store)


def read_current_states(spark: SparkSession, log: str) -> DataFrame:
    merged = spark.read.parquet(f"{log}/states").groupBy("order_item_id").agg(
        F.max("state").alias("_s"), F.sum("reports").alias("reports"))
    return merged.select("order_item_id", "_s.order_id", "_s.update_id", "_s.reported_at",
                         *[f"_s.{c}" for c in SHIPPING_FIELDS], "reports")


def late_windows(feed: DataFrame, log: str, checkpoint: str, tolerance_days: int = 30) -> None:
    """Daily delivered and late counts per shipping mode, by report time.

    Once the newest arrival lies more than ``tolerance_days`` past a window's end, no report
    can count for it any more, and the batch writes the window out for good (see
    ``read_closed_windows``).
    """
    tolerance = F.lit(tolerance_days * 86400)
    on_time = F.timestamp_diff("SECOND", F.col("reported_at"), F.col("ingested_at")) <= tolerance

    def store(new: DataFrame, batch_id: int) -> None:
        spark, part = new.sparkSession, f"batch_id={batch_id}"
        delivered = new.where(on_time & F.col("days_for_shipping_real").isNotNull())
        delivered.groupBy(F.date_trunc("day", "reported_at").cast("timestamp_ntz").alias("window_start"),
                          "shipping_mode").agg(
            F.count(F.lit(1)).alias("delivered"),
            F.count(F.when(F.col("late_delivery_risk") == 1, F.lit(1))).alias("late")) \
            .write.mode("overwrite").parquet(f"{log}/windows/{part}")
        new.agg(F.max("ingested_at").cast("timestamp_ntz").alias("arrived")) \
            .write.mode("overwrite").parquet(f"{log}/arrivals/{part}")

        newest = spark.read.parquet(f"{log}/arrivals").where(F.col("batch_id") <= batch_id).agg(F.max("arrived"))
        end = F.col("window_start") + F.expr("INTERVAL 1 DAY")
        closed = _window_counts(spark, log, batch_id).where(
            F.timestamp_diff("SECOND", end, F.lit(newest.first()[0]).cast("timestamp_ntz")) > tolerance)
        if any(int(n[9:]) < batch_id for n in child_names(spark, f"{log}/closed") if n.startswith("batch_id=")):
            # Only files that arrive out of order can change a written window; it is then written again.
            written = spark.read.parquet(f"{log}/closed").where(F.col("batch_id") < batch_id).drop("batch_id")
            closed = closed.exceptAll(written)
        closed.write.mode("overwrite").parquet(f"{log}/closed/{part}")

    _run(feed, f"{log}/reports", checkpoint, store)


def _window_counts(spark: SparkSession, log: str, batch_id: int | None = None) -> DataFrame:
    """Counts per window of all batches, or of those up to ``batch_id``."""
    parts = spark.read.parquet(f"{log}/windows")
    if batch_id is not None:
        parts = parts.where(F.col("batch_id") <= batch_id)
    merged = parts.groupBy("window_start", "shipping_mode").agg(
        F.sum("delivered").alias("delivered"), F.sum("late").alias("late"))
    return merged.select("window_start", "shipping_mode", "delivered", "late",
                         pct2("late", "delivered").alias("late_rate_pct"))


def read_closed_windows(spark: SparkSession, log: str) -> DataFrame:
    """The windows written out for good, with the batch that closed each."""
    return spark.read.parquet(f"{log}/closed")


def read_late_windows(spark: SparkSession, log: str) -> DataFrame:
    """All windows: the closed ones, and those still open with their counts so far."""
    return _window_counts(spark, log)
