"""Alerts for order lines that the carrier has not reported delivered when they are due.

Each micro-batch of the feed adds its reports, merged by order line, to a log beside the
stream's checkpoint. The feed's own clock is the newest arrival so far. A line that has a
report, is due by that clock and was not settled in time gets an alert, once. A report that
settles the line later marks the alert.

Both are rows appended to the stored alerts. A batch writes to folders of its own number, so
a replay after a stop writes the same rows again. ``read_alerts`` merges them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions.dates import order_day
from shipshape.session import child_names

#: Stands for no settling report so far, and for unknown sales.
_NEVER, _UNKNOWN = 2**62, -1

_EVENTS = "order_item_id long, order_id long, due_us long, sales_cents long, settled_us long"


def _micros(at: Column | str) -> Column:
    """A time without time zone as microseconds since 1970."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, F.col(at) if isinstance(at, str) else at)


def _from_micros(us: Column | str) -> Column:
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    us = F.col(us) if isinstance(us, str) else us
    return F.timestamp_add("MICROSECOND", us, start)


def due_times(orders: DataFrame, shipping: DataFrame) -> DataFrame:
    """When each order line is due: the midnight that ends its last scheduled day.

    Of orders that share an order_item_id the one with the lowest order_id counts. Orders
    without a readable date or scheduled days are never due.
    """
    scheduled = shipping.where(F.col("days_for_shipment_scheduled").isNotNull()).select(
        "order_id", "days_for_shipment_scheduled")
    due = F.date_add(order_day("order_date"), F.col("days_for_shipment_scheduled") + 1).cast("timestamp_ntz")
    found = orders.where(F.col("year_month").isNotNull()).join(scheduled, "order_id").select(
        "order_item_id", "order_id", due.alias("due_at"), "sales")
    return found.groupBy("order_item_id").agg(F.min(F.struct("order_id", "due_at", "sales")).alias("_o")) \
        .select("order_item_id", "_o.*")


def _store_alerts(spark: SparkSession, batch_id: int, log: str, alerts: str) -> None:
    """Store the alerts that batch ``batch_id`` raises, and those it settles."""
    reports = spark.read.parquet(log).where(F.col("batch_id") <= batch_id)
    now = reports.agg(F.max("arrived_us")).first()[0]
    lines = reports.where(F.col("due_us") <= now).groupBy("order_item_id").agg(
        *[F.first(c).alias(c) for c in ("order_id", "due_us", "sales_cents")], F.min("settled_us").alias("settled_us"))
    raise_now = F.col("settled_us") > F.col("due_us")
    if any(n.startswith("batch_id=") and int(n[9:]) < batch_id for n in child_names(spark, alerts)):
        stored = spark.read.schema(_EVENTS).parquet(alerts).where(F.col("batch_id") < batch_id)
        lines = lines.join(stored.groupBy("order_item_id").agg(F.min("settled_us").alias("_known")), "order_item_id", "left")
        raise_now = F.when(F.col("_known").isNull(), raise_now).otherwise(F.col("settled_us") < F.col("_known"))
    lines.where(raise_now).select("order_item_id", "order_id", "due_us", "sales_cents", "settled_us") \
        .write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")


def follow_overdue(feed: DataFrame, due: DataFrame, alerts: str, checkpoint: str) -> None:
    """Run the feed to the end of its available files, appending to the alerts stored at ``alerts``.

    ``due`` holds order_item_id, order_id, due_at and sales; reports on other lines only move the clock.
    """
    settles = F.col("days_for_shipping_real").isNotNull() | F.coalesce(
        F.col("delivery_status") == "Shipping canceled", F.lit(False))
    lines = due.select(
        "order_item_id", "order_id", _micros("due_at").alias("due_us"),
        F.coalesce((F.col("sales") * 100).cast("long"), F.lit(_UNKNOWN)).alias("sales_cents"))
    log = f"{checkpoint}/reports"

    def store(batch: DataFrame, batch_id: int) -> None:
        arrived = _micros("ingested_at")
        batch.groupBy("order_item_id").agg(
            F.max(arrived).alias("arrived_us"), F.min(F.when(settles, arrived).otherwise(_NEVER)).alias("settled_us")) \
            .join(lines, "order_item_id", "left").write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
        _store_alerts(batch.sparkSession, batch_id, log, alerts)

    query = (feed.writeStream.foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """One row per alert: order_item_id, order_id, due_at, sales and settled_at (null while open).

    An alert whose line turns out to have been settled in time, by a report that was passed on
    late, is left out.
    """
    events = spark.read.schema(_EVENTS).parquet(alerts)
    merged = events.groupBy("order_item_id").agg(
        F.min("settled_us").alias("settled_us"), *[F.first(c).alias(c) for c in ("order_id", "due_us", "sales_cents")])
    cents = F.when(F.col("sales_cents") != _UNKNOWN, F.col("sales_cents"))
    return merged.where(F.col("settled_us") > F.col("due_us")).select(
        "order_item_id", "order_id", _from_micros("due_us").alias("due_at"),
        (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("sales"),
        F.when(F.col("settled_us") != _NEVER, _from_micros("settled_us")).alias("settled_at"))
