"""Order-level questions the line-level views cannot answer.

Every view treats an export line as an order. The export also carries the shop's
own order number, which groups the lines bought together. ``order_baskets``
rebuilds those baskets from the accepted facts (each fact knows its line, each line
its order number); ``shipping_mode_promise_gap`` measures how far each shipping
mode runs past its scheduled days, month by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions.cleaning import is_missing, trim_space
from shipshape.functions.measures import count_where, pct2, ratio2
from shipshape.operators.dedupe import distinct_rows
from shipshape.operators.star import Star
from shipshape.plans import views
from shipshape.schema import LINE_KEY


def order_baskets(staging: DataFrame, star: Star) -> DataFrame:
    """One row per source order number: lines, units, basket value, late lines, all late."""
    numbers = distinct_rows(staging.select(*LINE_KEY, "order_id"), LINE_KEY).select(
        *LINE_KEY, F.when(~is_missing("order_id"), trim_space("order_id")).alias("source_order_id"))
    facts = star.orders.select("order_id", "order_quantity", "sales")
    ship = star.shipping_details.select("order_id", "late_delivery_risk")
    lines = (star.fact_lines.join(numbers, LINE_KEY)
             .join(facts, "order_id")
             .join(ship, "order_id", "left"))
    late = F.col("late_delivery_risk") == 1
    grouped = lines.where(F.col("source_order_id").isNotNull()).groupBy("source_order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_quantity").cast("bigint").alias("units"),
        F.sum("sales").cast("decimal(28,2)").alias("basket_value"),
        count_where(late).alias("late_lines"),
    )
    return grouped.withColumn("all_late", F.col("late_lines") == F.col("lines"))


def shipping_mode_promise_gap(star: Star) -> DataFrame:
    """Per shipping mode and month: shipments, mean days past promise, share beyond promise."""
    shipped = views.delivery_performance(star).join(
        star.orders.select("order_id", "year_month"), "order_id")
    delay = F.col("delay_days")
    return shipped.where(F.col("year_month").isNotNull()).groupBy("shipping_mode", "year_month").agg(
        F.count(F.lit(1)).alias("shipments"),
        ratio2(F.sum(delay), F.count(delay)).alias("mean_delay_days"),
        pct2(count_where(delay > 0), F.count(delay)).alias("beyond_promise_pct"),
    )


def customer_recency_alerts(star: Star, days: int = 90) -> DataFrame:
    """Buying customers whose last order is more than ``days`` before the latest order day."""
    from shipshape.operators.ranking import attach_totals

    buyers = views.customer_analysis(star).where(F.col("last_order_day").isNotNull())
    latest = buyers.agg(F.max("last_order_day").alias("_latest"))
    gap = F.datediff("_latest", "last_order_day")
    return attach_totals(buyers, latest).where(gap > days).select(
        "customer_id", "customer_name", "customer_segment", "last_order_day",
        gap.cast("int").alias("days_since_last_order"), "total_orders", "total_spent")
