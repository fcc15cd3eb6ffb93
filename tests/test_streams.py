"""Restarting a feed stream from its checkpoint neither loses nor repeats reports."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from helpers import rows_of
from shipshape import jobs
from shipshape.streaming import feed


@pytest.mark.parametrize("name", ["shipment_feed_dedup", "shipment_status_upsert", "late_report_windows"])
def test_restart_adds_nothing(spark, sf_dir, name):
    first = rows_of(getattr(jobs, name)(spark, sf_dir))
    again = rows_of(getattr(jobs, name)(spark, sf_dir))
    assert again == first


def test_each_report_once(spark, sf_dir):
    reports = jobs.shipment_feed_dedup(spark, sf_dir)
    assert reports.count() == reports.select("update_id").distinct().count()
    feed = spark.read.parquet(f"{sf_dir}/shipment_updates.parquet")
    assert reports.count() == feed.select("update_id").distinct().count()


FEED_JOBS = ["shipment_feed_dedup", "shipment_status_upsert", "late_report_windows", "shipping_feed_merge"]


@pytest.mark.parametrize("name", FEED_JOBS)
def test_part_files_in_any_order_lose_nothing(spark, sf_dir, tmp_path, name):
    # The same feed in four part files, the newest reports first.
    for table in ("order_lines", "order_drops"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sf_dir}/{table}.parquet")
    feed = spark.read.parquet(f"{sf_dir}/shipment_updates.parquet")
    feed.repartitionByRange(4, feed["ingested_at"].desc()).write.parquet(f"{tmp_path}/shipment_updates.parquet")
    whole = getattr(jobs, name)(spark, sf_dir)
    parts = getattr(jobs, name)(spark, str(tmp_path))
    assert rows_of(parts.select(*whole.columns)) == rows_of(whole)


def test_windows_are_written_once_when_nothing_can_change_them(spark, sf_dir, tmp_path):
    reports = spark.read.parquet(f"{sf_dir}/shipment_updates.parquet")
    half = reports.agg(F.percentile_approx(F.col("ingested_at").cast("timestamp").cast("double"), 0.5)).first()[0]
    early = F.col("ingested_at").cast("timestamp").cast("double") <= half
    landing, log, checkpoint = (str(tmp_path / name) for name in ("landing", "log", "checkpoint"))
    expected = rows_of(jobs.late_report_windows(spark, sf_dir))

    def follow(part):
        part.coalesce(1).write.mode("append").parquet(landing)
        feed.late_windows(feed.read_feed_stream(spark, landing), log, checkpoint)
        return feed.read_closed_windows(spark, log).drop("batch_id")

    first = rows_of(follow(reports.where(early)))
    both = rows_of(follow(reports.where(~early)))
    assert first and len(first) < len(both) < len(expected)
    # What was written stays, no window is written twice, and each has its final counts.
    assert set(first) < set(both) <= set(expected)
    assert len({row[:2] for row in both}) == len(both)
    assert rows_of(feed.read_late_windows(spark, log)) == expected
    newest = reports.agg(F.max("ingested_at")).first()[0]
    still_open = [row for row in expected if row not in set(both)]
    assert all((newest - dt.datetime.fromisoformat(row[0])).days <= 31 for row in still_open)


FOLLOWERS = {
    "late_windows": (feed.late_windows, feed.read_late_windows, "reports"),
    "dedup_reports": (feed.dedup_reports, lambda spark, log: feed.read_reports(spark, log).select(*feed.FEED_COLUMNS), ""),
    "current_states": (feed.current_states, feed.read_current_states, "reports"),
}


@pytest.mark.parametrize("name", FOLLOWERS)
def test_small_files_share_a_batch(spark, sf_dir, tmp_path, name):
    follow, read, reports = FOLLOWERS[name]
    landing = str(tmp_path / "landing")
    spark.read.parquet(f"{sf_dir}/shipment_updates.parquet").repartition(5).write.parquet(landing)

    def run(log, **size):
        follow(feed.read_feed_stream(spark, landing, **size), str(tmp_path / log), str(tmp_path / f"{log}_checkpoint"))
        batches = [p for p in (tmp_path / log / reports).iterdir() if p.name.startswith("batch_id=")]
        return len(batches), rows_of(read(spark, str(tmp_path / log)))

    together, rows = run("together")
    apart, same_rows = run("apart", batch_bytes=1)
    assert (together, apart) == (1, 5) and rows == same_rows
