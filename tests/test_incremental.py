"""Incremental loading of delivered files: kept ids, continued ids, no double loads."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import rows_of
from shipshape import jobs
from shipshape.plans import views
from shipshape.plans.warehouse import star_for, workspace
from shipshape.sources.store import read_star
from shipshape.streaming import landing
from shipshape.streaming.feed import read_feed_stream


def test_load_log_and_rerun(spark, sf_dir):
    first = {r["path"]: r for r in jobs.incremental_star_load(spark, sf_dir).collect()}
    statuses = {r["status"] for r in first.values()}
    assert statuses <= {"loaded", "duplicate", "empty"}
    resent = [p for p in first if p.endswith("_resend.csv")]
    assert resent and all(first[p]["status"] == "duplicate" for p in resent)
    assert all(r["orders_added"] == 0 for r in first.values() if r["status"] != "loaded")
    again = {r["path"]: tuple(r) for r in jobs.incremental_star_load(spark, sf_dir).collect()}
    assert again == {p: tuple(r) for p, r in first.items()}


def test_ids_kept_and_continued(spark, sf_dir):
    jobs.incremental_star_load(spark, sf_dir)
    base = star_for(spark, sf_dir)
    merged = read_star(spark, f"{workspace(spark, sf_dir)}/incremental")
    base_c = {r["source_customer_id"]: r["customer_id"] for r in base.customers.collect()}
    new_c = {r["source_customer_id"]: r["customer_id"] for r in merged.customers.collect()}
    assert all(new_c[s] == i for s, i in base_c.items())
    ids = sorted(new_c.values())
    assert ids == list(range(1, len(ids) + 1))
    orders = sorted(r[0] for r in merged.orders.select("order_id").collect())
    assert orders == list(range(1, len(orders) + 1))
    base_orders = rows_of(base.orders)
    kept = rows_of(merged.orders.where(F.col("order_id") <= len(base_orders)))
    assert kept == base_orders
    ship = sorted(r[0] for r in merged.shipping_details.select("shipping_id").collect())
    assert ship == list(range(1, len(ship) + 1))


def test_log_counts_match_star(spark, sf_dir):
    log = jobs.incremental_star_load(spark, sf_dir).collect()
    base = star_for(spark, sf_dir)
    merged = read_star(spark, f"{workspace(spark, sf_dir)}/incremental")
    assert merged.orders.count() - base.orders.count() == sum(r["orders_added"] for r in log)
    assert merged.customers.count() - base.customers.count() == sum(r["customers_added"] for r in log)
    assert merged.products.count() - base.products.count() == sum(r["products_added"] for r in log)
    assert (merged.shipping_details.count() - base.shipping_details.count()
            == sum(r["shipping_added"] for r in log))


def test_streamed_scorecard_equals_batch(spark, sf_dir):
    streamed = jobs.streaming_monthly_kpis(spark, sf_dir)
    jobs.incremental_star_load(spark, sf_dir)
    merged = read_star(spark, f"{workspace(spark, sf_dir)}/incremental")
    assert rows_of(streamed) == rows_of(views.executive_kpis(merged))
    assert rows_of(jobs.streaming_monthly_kpis(spark, sf_dir)) == rows_of(streamed)


def test_scorecard_is_stored_after_each_file(spark, sf_dir):
    jobs.streaming_monthly_kpis(spark, sf_dir)
    stored = f"{workspace(spark, sf_dir)}/streamed/scorecard"
    log = sorted(jobs.incremental_star_load(spark, sf_dir).join(
        spark.read.parquet(f"{sf_dir}/order_drops.parquet").select("path", "modified_at"), "path").collect(),
        key=lambda r: (r["modified_at"], r["path"]))
    orders = star_for(spark, sf_dir).orders.count()
    for files, row in enumerate(log, 1):
        orders += row["orders_added"]
        assert landing.read_scorecard(spark, stored, files).agg(F.sum("total_orders")).first()[0] == orders


def test_files_of_a_batch_are_loaded_together(spark, sf_dir, tmp_path):
    loads = []

    def load(files):
        loads.append(files.count())
        return jobs.load_delivered_files(spark, sf_dir, str(tmp_path / "star"), files)

    landing.scorecard_stream(spark, read_feed_stream(spark, sf_dir, "order_drops.parquet"), load, *[
        str(tmp_path / n) for n in ("star", "partials", "scorecard", "checkpoint")])
    assert loads == [spark.read.parquet(f"{sf_dir}/order_drops.parquet").count()]


def test_nightly_refresh_reports_final_star(spark, sf_dir):
    report = {(r["section"], r["name"]): r["value"] for r in jobs.nightly_refresh(spark, sf_dir).collect()}
    merged = read_star(spark, f"{workspace(spark, sf_dir)}/incremental")
    assert report[("tables", "orders")] == str(merged.orders.count())
    assert report[("tables", "customers")] == str(merged.customers.count())
    assert ("business", "total_revenue") in report and ("delivery", "on_time_pct") in report
    skips = sum(int(v) for (section, _), v in report.items() if section == "skips")
    assert skips == merged.rejected_lines.count()


def test_compaction_keeps_rows_and_restores_one_folder(spark, sf_dir, tmp_path):
    from shipshape.sources.store import adopt, compact_star, read_manifest

    jobs.incremental_star_load(spark, sf_dir)
    source = f"{workspace(spark, sf_dir)}/incremental"
    target = str(tmp_path / "compacted")
    adopt(spark, source, target)
    before = read_star(spark, target)
    expected = {name: rows_of(df) for name, df in before.tables().items()}
    compacted = compact_star(spark, target)
    assert "orders" in compacted and "shipping_details" in compacted
    manifest = read_manifest(spark, target)
    for name in ("orders", "shipping_details", "fact_lines"):
        assert len([e for e in manifest if e[0] == name]) == 1
    after = read_star(spark, target)
    assert {name: rows_of(df) for name, df in after.tables().items()} == expected
    assert compact_star(spark, target) == []
