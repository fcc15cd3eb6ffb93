"""The nine-line golden fixture: every rule of the star build on hand-made lines.

All names, places and values below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shipshape.operators.star import build_star, skip_summary
from shipshape.plans import summaries, views
from shipshape.plans.staging_views import register_staging_views
from shipshape.schema import STAGING_SCHEMA

D = Decimal
# (customer id, last name, city, product name, order date, qty, sales, profit, real, sched, late)
LINES = [
    ("20", "Lee", None, " Ball ", "9/9/2015 1:00", "1", "100.00", "10.00", "5", "4", "1"),
    ("20", "Lee", "São Paulo", "Ball", "1/31/2018 22:56", "2.7", "50.01", "-5.00", "2", "4", "0"),
    ("10", None, "Austin", "Net", "1/2/2018 3:04", "1", "50.00", "5.00", "3", "2", None),
    (None, "Kim", "Reno", None, "1/3/2018 0:00", "1", "9.00", "1.00", "1", "1", "0"),
    ("30", "Roy", "Reno", " ", "1/3/2018 0:00", "1", "9.00", "1.00", "1", "1", "0"),
    ("10", None, "Dallas", "Net", "2/1/2018 0:00", "0", "9.00", "1.00", "1", "1", "0"),
    ("10", None, "Dallas", "Net", "2/1/2018 0:00", "1", "0.00", "1.00", "-1", "2", "0"),
    ("10", None, "Dallas", "Net", None, "1", "9.00", "1.00", "1", "1", "0"),
    ("20", "Lee", "Lima", "Ball", "9/10/2015 8:00", "1", "abc", "2.00", "1", "1", "0"),
]


def staging(spark):
    rows = []
    for i, (cid, lname, city, product, date, qty, sales, profit, real, sched, late) in enumerate(LINES, 1):
        row = {f.name: None for f in STAGING_SCHEMA.fields}
        row.update({
            "src_file": "orders_20180201_00.csv", "src_line": i + 1,
            "received_at": dt.datetime(2018, 2, 1, 12, 0),
            "customer_id": cid, "customer_fname": "A", "customer_lname": lname, "customer_city": city,
            "product_name": product, "order_date_dateorders": date, "order_item_quantity": qty,
            "sales_per_customer": sales, "order_profit_per_order": profit,
            "days_for_shipping_real": real, "days_for_shipment_scheduled": sched,
            "late_delivery_risk": late, "order_item_id": str(i),
        })
        rows.append(row)
    return spark.createDataFrame(rows, STAGING_SCHEMA)


@pytest.fixture(scope="module")
def star(spark):
    return build_star(staging(spark))


def test_dimensions(star):
    customers = {r["source_customer_id"]: r for r in star.customers.collect()}
    assert {s: r["customer_id"] for s, r in customers.items()} == {10: 1, 20: 2, 30: 3}
    assert customers[10]["customer_city"] == "Austin" and customers[10]["customer_lname"] == ""
    assert customers[20]["customer_city"] == "São Paulo"
    assert customers[30]["customer_city"] == "Reno"
    assert customers[10]["customer_email"] == "customer_10@placeholder.com"
    products = {r["product_name"]: r["product_id"] for r in star.products.collect()}
    assert products == {"Ball": 1, "Net": 2}


def test_facts_and_skips(star):
    orders = {r["order_item_id"]: r for r in star.orders.collect()}
    assert {k: v["order_id"] for k, v in orders.items()} == {1: 1, 2: 2, 3: 3, 7: 4, 9: 5}
    assert orders[2]["order_quantity"] == 2 and orders[9]["sales"] is None
    assert orders[7]["year_month"] == "2018-02"
    ship = {r["order_id"] for r in star.shipping_details.collect()}
    assert ship == {1, 2, 3, 5}
    skips = {(r[0], r[1]): r[2] for r in skip_summary(star.rejected_lines).collect()}
    assert skips == {("orders", "no_customer"): 1, ("orders", "no_product"): 1, ("orders", "error"): 2,
                     ("shipping_details", "no_order"): 4, ("shipping_details", "error"): 1}


def test_summaries(star):
    b = summaries.business_metrics(star).first()
    assert (b["total_orders"], b["total_revenue"], b["avg_order_value"], b["total_units"]) == (
        5, D("200.01"), D("50.00"), 6)
    d = summaries.delivery_metrics(star).first()
    assert tuple(d) == (1, 2, D("50.00"))


def test_executive_kpis(star):
    got = [tuple(r) for r in views.executive_kpis(star).collect()]
    assert got == [
        ("2015-09", 2, 1, 2, D("100.00"), D("12.00"), D("100.00"), D("12.00"), 1, D("50.00")),
        ("2018-01", 2, 2, 3, D("100.01"), D("0.00"), D("50.01"), D("0.00"), 0, D("50.00")),
        ("2018-02", 1, 1, 1, D("0.00"), D("1.00"), D("0.00"), None, 0, D("0.00")),
    ]


def test_views(star):
    assert views.delivery_performance(star).count() == 4
    details = {r["order_id"]: r for r in views.order_details(star).collect()}
    assert len(details) == 5
    assert details[3]["delivery_category"] == "On Time" and details[4]["delivery_category"] == "On Time"
    customers = {r["customer_id"]: r for r in views.customer_analysis(star).collect()}
    assert set(customers) == {1, 2}
    assert customers[2]["last_order_date"] == "9/9/2015 1:00"
    assert customers[2]["last_order_day"] == dt.date(2018, 1, 31)


def test_same_star_without_broadcast_lookups(spark, star):
    """Dimensions above the broadcast limit take the shuffle path and give the same star."""
    previous = spark.conf.get("spark.shipshape.broadcastRows", None)
    spark.conf.set("spark.shipshape.broadcastRows", "0")
    try:
        other = build_star(staging(spark))
        pairs = [(star.orders, other.orders), (star.shipping_details, other.shipping_details),
                 (star.customers, other.customers), (star.products, other.products)]
        for a, b in pairs:
            assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
        assert (sorted(map(tuple, star.rejected_lines.select("table_name", "src_line", "reason").collect()))
                == sorted(map(tuple, other.rejected_lines.select("table_name", "src_line", "reason").collect())))
    finally:
        if previous is None:
            spark.conf.unset("spark.shipshape.broadcastRows")
        else:
            spark.conf.set("spark.shipshape.broadcastRows", previous)


def test_views_over_the_export_alone(spark):
    found = {r["view_name"]: (r["row_count"], r["total_revenue"])
             for r in register_staging_views(staging(spark)).collect()}
    assert found == {
        "stg_executive_kpis": (3, D("200.01")), "stg_delivery_performance": (5, D("200.01")),
        "stg_product_sales": (2, D("200.01")), "stg_customer_analysis": (2, D("200.01")),
        "stg_geographic_sales": (1, D("200.01")), "stg_category_performance": (3, D("200.01")),
        "stg_order_details": (5, D("200.01"))}
    assert [tuple(r) for r in spark.sql("SELECT * FROM stg_executive_kpis ORDER BY year_month").collect()] == [
        ("2015-09", 2, 1, 2, D("100.00"), D("12.00"), D("100.00"), D("12.00"), 1, D("50.00")),
        ("2018-01", 2, 2, 3, D("100.01"), D("0.00"), D("50.01"), D("0.00"), 0, D("50.00")),
        ("2018-02", 1, 1, 1, D("0.00"), D("1.00"), D("0.00"), None, 0, D("100.00"))]
    labels = spark.sql("SELECT src_line, delivery_category FROM stg_order_details").collect()
    assert {r[0] for r in labels if r[1] != "On Time"} == {2}
