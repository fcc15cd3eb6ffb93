"""Approximate answers for very large fact tables: distinct counts, quantiles, samples.

Distinct customers per month use theta sketches, which merge map-side, never hold a
month's customers in one place, and are exact for months with few customers.
Quantiles use the Greenwald-Khanna sketch of ``percentile_approx``, which returns
actual values. The sample keeps each row independently, deciding from a hash of its
key and a seed, so reruns pick the same rows whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.operators.joins import lookup_join
from shipshape.operators.star import Star
from shipshape.plans import views

def approx_unique_customers_by_month(star: Star, log_entries: int = 15) -> DataFrame:
    """Estimated distinct customers per month.

    A sketch keeps up to 2^``log_entries`` hashed customers: months with fewer are
    counted exactly, larger ones with a relative error of about 0.6 %.
    """
    facts = star.orders.where(F.col("year_month").isNotNull())
    sketches = facts.groupBy("year_month").agg(F.theta_sketch_agg("customer_id", log_entries).alias("_s"))
    return sketches.select(
        "year_month", F.theta_sketch_estimate("_s").cast("double").alias("unique_customers_estimate"))


def approx_sales_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Per category: exact line count and approximate median, 90th and 99th percentile of sales."""
    products = star.products.select("product_id", "category_name")
    facts = lookup_join(star.orders.where(F.col("sales").isNotNull()).select("product_id", "sales"),
                        products, "product_id", "inner")
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    grouped = facts.groupBy("category_name").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return grouped.select(
        "category_name", "lines",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def keep_with_probability(key: str, fraction: float, seed: int) -> F.Column:
    """True for a pseudo-random ``fraction`` of keys, fixed by ``seed``."""
    # The 64-bit hash of (seed, key), folded to a uniform number in [0, 1).
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return unit < F.lit(fraction)


def sampled_order_details(star: Star, fraction: float = 0.01, seed: int = 20180131) -> DataFrame:
    """Each order-detail row kept independently with probability ``fraction`` in every market."""
    details = views.order_details(star)
    return details.where(keep_with_probability("order_id", fraction, seed)).select(
        "order_id", "market", "customer_id", "product_id", "year_month", "sales",
        "profit_per_order", "delivery_category")
