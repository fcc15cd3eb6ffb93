"""Orphans, cascading deletes, e-mail profiles, CSV round trips and table creation."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from helpers import rows_of
from shipshape import jobs
from shipshape.operators import integrity
from shipshape.operators.star import Star
from shipshape.plans import views
from shipshape.plans.warehouse import star_for
from shipshape.sources.export import export_views, read_csv_text
from shipshape.sources.store import read_star


def test_undamaged_star_has_no_orphans(spark, sf_dir):
    assert integrity.find_orphans(star_for(spark, sf_dir)).count() == 0


def test_orphans_after_removing_parents(spark, sf_dir):
    star = star_for(spark, sf_dir)
    damaged = Star(customers=star.customers.where(F.col("customer_id") != 1), products=star.products,
                   orders=star.orders.where(F.col("order_id") != 2), shipping_details=star.shipping_details,
                   rejected_lines=star.rejected_lines, product_quarantine=star.product_quarantine,
                   fact_lines=star.fact_lines)
    got = integrity.find_orphans(damaged)
    expected = star.orders.where(F.col("customer_id") == 1).count() \
        + star.shipping_details.where(F.col("order_id") == 2).count()
    assert got.count() == expected
    assert {r["foreign_key"] for r in got.collect()} <= {"customer_id", "order_id"}


def test_cascade_delete_leaves_a_consistent_snapshot(spark, sf_dir):
    star = star_for(spark, sf_dir)
    doomed = star.customers.where(F.col("customer_id") <= 3).select("customer_id")
    target = tempfile.mkdtemp(prefix="cascade-")
    report = {r["table_name"]: r for r in jobs.delete_customers(star, doomed, target).collect()}
    after = read_star(spark, target)
    assert integrity.find_orphans(after).count() == 0
    assert report["products"]["rows_deleted"] == 0
    assert report["customers"]["rows_deleted"] == 3
    for name, row in report.items():
        assert row["rows_after"] == row["rows_before"] - row["rows_deleted"]


def test_deleting_products_removes_their_orders_and_shipping(spark, sf_dir):
    star = star_for(spark, sf_dir)
    doomed = star.products.where(F.col("product_id") <= 2).select("product_id")
    target = tempfile.mkdtemp(prefix="cascade-")
    report = {r["table_name"]: r["rows_deleted"] for r in jobs.delete_products(star, doomed, target).collect()}
    sold = star.orders.where(F.col("product_id") <= 2).select("order_id")
    assert report == {
        "customers": 0, "products": 2, "orders": sold.count(),
        "shipping_details": star.shipping_details.join(sold, "order_id", "left_semi").count()}
    assert integrity.find_orphans(read_star(spark, target)).count() == 0


def test_unique_email_profile(spark, sf_dir):
    rows = jobs.unique_email_customers(spark, sf_dir).collect()
    accepted = sorted((r["source_customer_id"], r["customer_id"]) for r in rows if r["accepted"])
    assert [cid for _, cid in accepted] == list(range(1, len(accepted) + 1))
    owners = {}
    for r in sorted(rows, key=lambda r: r["source_customer_id"]):
        owners.setdefault(r["customer_email"], r["source_customer_id"])
    assert all(r["accepted"] == (owners[r["customer_email"]] == r["source_customer_id"]) for r in rows)


def test_csv_export_round_trip(spark, sf_dir):
    star = star_for(spark, sf_dir)
    target = tempfile.mkdtemp(prefix="export-")
    selected = {"v_order_details": views.order_details(star), "v_product_sales": views.product_sales(star)}
    folders = export_views(selected, target)
    for name, df in selected.items():
        back = read_csv_text(spark, folders[name])
        assert back.columns == df.columns
        as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
        assert rows_of(back) == rows_of(as_text)


def test_create_star_tables(spark, sf_dir):
    cols = jobs.create_star_tables(spark, sf_dir).collect()
    by_table = {}
    for r in cols:
        by_table.setdefault(r["table_name"], []).append(r)
    assert set(by_table) == {"customers", "products", "orders", "shipping_details"}
    for rows in by_table.values():
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        assert rows[-1]["column_name"] == "created_at" and rows[-1]["data_type"] == "timestamp_ntz"
    not_null = {(r["table_name"], r["column_name"]) for r in cols if not r["nullable"]}
    assert ("orders", "order_date") in not_null and ("orders", "sales") not in not_null
