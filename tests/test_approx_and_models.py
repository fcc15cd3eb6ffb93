"""Approximate answers within their bounds; models against their quality bars."""

from __future__ import annotations

import math
from pyspark.sql import functions as F

from shipshape import jobs
from shipshape.plans import segments, views
from shipshape.plans.warehouse import star_for


def test_unique_customers_estimate(spark, sf_dir):
    exact = {r["year_month"]: r["unique_customers"]
             for r in views.executive_kpis(star_for(spark, sf_dir)).collect() if r["year_month"]}
    est = {r["year_month"]: r["unique_customers_estimate"]
           for r in jobs.approx_unique_customers_by_month(spark, sf_dir).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert est[month] == n
        else:
            assert abs(est[month] - n) <= 0.05 * n


def test_sales_quantile_ranks(spark, sf_dir):
    star = star_for(spark, sf_dir)
    sales = (star.orders.join(star.products.select("product_id", "category_name"), "product_id")
             .where(F.col("sales").isNotNull()).select("category_name", "sales").collect())
    by_cat: dict = {}
    for r in sales:
        by_cat.setdefault(r["category_name"], []).append(r["sales"])
    for r in jobs.approx_sales_quantiles(spark, sf_dir).collect():
        values = sorted(by_cat[r["category_name"]])
        n = len(values)
        assert r["lines"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "quantile must be an actual value"
            target, slack = q * n, 0.01 * n + 1
            assert any(abs(rank - target) <= slack for rank in ranks)


def test_market_sample(spark, sf_dir):
    details = views.order_details(star_for(spark, sf_dir))
    sizes = {r["market"]: r["count"] for r in details.groupBy("market").count().collect()}
    sample = jobs.sampled_order_details(spark, sf_dir)
    got = {r["market"]: r["count"] for r in sample.groupBy("market").count().collect()}
    assert sample.count() == sample.select("order_id").distinct().count()
    for market, n in sizes.items():
        k = got.get(market, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    again = sorted(r[0] for r in jobs.sampled_order_details(spark, sf_dir).select("order_id").collect())
    assert again == sorted(r[0] for r in sample.select("order_id").collect())


def test_clusters_are_a_kmeans_fixed_point(spark, sf_dir):
    star = star_for(spark, sf_dir)
    points, _ = segments.cluster_features(star)
    assigned = jobs.customer_rfm_clusters(spark, sf_dir)
    pts = {r["customer_id"]: [r[c] for c in segments.FEATURES] for r in points.collect()}
    cl = {r["customer_id"]: r["cluster"] for r in assigned.collect()}
    assert set(cl) == set(pts) and set(cl.values()) == {0, 1, 2, 3}
    cents = {}
    for j in range(4):
        members = [pts[c] for c, k in cl.items() if k == j]
        cents[j] = [sum(v[i] for v in members) / len(members) for i in range(len(segments.FEATURES))]
    for c, p in pts.items():
        d = [sum((a - b) ** 2 for a, b in zip(p, cents[j])) for j in range(4)]
        best = min(range(4), key=lambda j: (d[j], j))
        assert d[cl[c]] <= d[best] + 1e-9
