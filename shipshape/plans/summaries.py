"""One-row and per-table summaries reported after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions.measures import count_where, pct2, ratio2
from shipshape.operators.star import Star
from shipshape.plans.views import total, with_shipping
from shipshape.schema import TABLE_ORDER


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(star: Star) -> DataFrame:
    """Row count of each of the four star tables; every table gets a row."""
    tables = star.tables()
    return _union([
        tables[name].agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLE_ORDER
    ])


def build_report(star: Star) -> DataFrame:
    """Per stored table: rows stored and rows refused for it."""
    refused = (star.rejected_lines.groupBy("table_name")
               .agg(F.count(F.lit(1)).alias("rejected_count")))
    quarantined = star.product_quarantine.agg(F.count(F.lit(1)).alias("rejected_count")) \
        .select(F.lit("products").alias("table_name"), "rejected_count")
    rejected = refused.unionByName(quarantined)
    return (
        table_counts(star)
        .join(F.broadcast(rejected), "table_name", "left")
        .select("table_name", "row_count",
                F.coalesce("rejected_count", F.lit(0)).cast("bigint").alias("rejected_count"))
    )


def business_metrics(star: Star) -> DataFrame:
    """Distinct orders, revenue, average sale and units over all facts; exactly one row."""
    return star.orders.agg(
        F.countDistinct("order_id").alias("total_orders"),
        total("sales").alias("total_revenue"),
        ratio2(F.sum("sales"), F.count("sales")).alias("avg_order_value"),
        F.sum("order_quantity").cast("bigint").alias("total_units"),
    )


def delivery_metrics(star: Star) -> DataFrame:
    """Late count, on-time count and on-time rate over the shipping table; one row."""
    late = F.col("late_delivery_risk")
    rows = F.count(F.lit(1))
    return star.shipping_details.agg(
        F.when(rows > 0, count_where(late == 1)).alias("late_deliveries"),
        F.when(rows > 0, count_where(late == 0)).alias("on_time_deliveries"),
        pct2(count_where(late == 0), rows).alias("on_time_pct"),
    )


def kpi_cards(star: Star) -> DataFrame:
    """Headline revenue, profit, orders, margin and on-time rate over all facts."""
    facts = star.orders.select("order_id", "sales", "profit_per_order")
    ship = star.shipping_details.select("order_id", "late_delivery_risk")
    return with_shipping(facts, ship).agg(
        total("sales").alias("revenue"),
        total("profit_per_order").alias("profit"),
        F.countDistinct("order_id").alias("orders"),
        pct2(F.sum("profit_per_order"), F.sum("sales")).alias("margin_pct"),
        pct2(count_where(F.col("late_delivery_risk") == 0), F.count(F.lit(1))).alias("on_time_pct"),
    )
