"""Answer any drill-down of the dashboards: chosen measures, grain and filter, with subtotals.

Facts are summed once per group and customer. All measures of coarser groups come from those
sums, the distinct counts too: an order belongs to one customer, so orders add up, and a
group's customers are its rows once they are merged by customer. No fact is copied for a
distinct count or a subtotal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.functions.measures import count_where, pct2, ratio2
from shipshape.operators.star import Star
from shipshape.plans import views
from shipshape.plans.views import total

#: What can be asked for, from the sums per group and customer.
MEASURES = {
    "revenue": lambda: total("_sales"),
    "profit": lambda: total("_profit"),
    "orders": lambda: F.sum("_orders"),
    "customers": lambda: F.count("customer_id"),
    "margin_pct": lambda: pct2(F.sum("_profit"), F.sum("_sales")),
    "on_time_pct": lambda: pct2(F.sum("_on_time"), F.sum("_orders")),
    "late_pct": lambda: pct2(F.sum("_late"), F.sum("_orders")),
    "avg_delivery_days": lambda: ratio2(F.sum("_days"), F.sum("_days_known")),
    "lifetime_value": lambda: ratio2(F.sum("_sales"), F.count("customer_id")),
}
_SUMS = ["_sales", "_profit", "_orders", "_on_time", "_late", "_days", "_days_known"]


@dataclass(frozen=True)
class Request:
    """A drill-down: measures by up to two columns of the order details, where a condition holds."""

    name: str
    measures: Sequence[str]
    by: Sequence[str] = ()
    where: Column | str | None = None
    subtotals: bool = False


def measure_groups(facts: DataFrame, measures: Sequence[str], by: Sequence[str], subtotals: bool = False) -> DataFrame:
    """``measures`` of ``facts`` per group of the columns ``by``: those columns, level, the measures.

    ``facts`` has a row per order with customer_id, sales, profit_per_order, late_delivery_risk
    and days_for_shipping_real. Level 0 is the grouping asked for. With ``subtotals``, each
    further level leaves out the last column of the one before it, whose value is then null.
    """
    unknown = set(measures) - set(MEASURES)
    if unknown:
        raise ValueError(f"unknown measures: {', '.join(sorted(unknown))}")
    late, days = F.col("late_delivery_risk"), F.col("days_for_shipping_real")
    parts = facts.groupBy(*by, "customer_id").agg(
        F.sum("sales").alias("_sales"), F.sum("profit_per_order").alias("_profit"), F.count(F.lit(1)).alias("_orders"),
        count_where(late == 0).alias("_on_time"), count_where(late == 1).alias("_late"),
        F.sum(days).alias("_days"), F.count(days).alias("_days_known"))
    if subtotals:
        levels = [[*by[:len(by) - k], "customer_id"] for k in range(len(by) + 1)]
        # The grouping id has a bit for every column left out; customer_id never is.
        level = F.bit_count(F.grouping_id())
        parts = parts.groupingSets([[F.col(c) for c in columns] for columns in levels], *by, "customer_id").agg(
            level.cast("int").alias("level"), *[F.sum(c).alias(c) for c in _SUMS])
    else:
        parts = parts.withColumn("level", F.lit(0))
    return parts.groupBy(*by, "level").agg(*[MEASURES[m]().alias(m) for m in measures])


def drilldown(facts: DataFrame, request: Request) -> DataFrame:
    """Answer ``request`` over order details, a row per group and measure.

    Returns request, level, key_1 and key_2 (the group's values as text, null where absent),
    measure and value. Groups without facts give no row.
    """
    if len(request.by) > 2:
        raise ValueError("a drill-down groups by two columns at most")
    chosen = facts if request.where is None else facts.where(request.where)
    found = measure_groups(chosen, request.measures, request.by, request.subtotals)
    keys = [F.col(c).cast("string") for c in request.by] + [F.lit(None).cast("string")] * (2 - len(request.by))
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(28,2)").alias("value"))
                       for m in request.measures])
    return found.select(F.lit(request.name).alias("request"), "level", keys[0].alias("key_1"), keys[1].alias("key_2"),
                        F.explode(values).alias("_m")).select("request", "level", "key_1", "key_2", "_m.*")


#: The dashboard's own pages: late deliveries in Latin America, the holiday season, and the headline figures.
DASHBOARD = (
    Request("late", ("orders", "late_pct", "avg_delivery_days"), ("order_region", "shipping_mode"), "market = 'LATAM'"),
    Request("season", ("revenue", "margin_pct", "customers", "lifetime_value"), ("department_name", "customer_segment"),
            "substring(year_month, 6, 2) in ('10', '11', '12')", subtotals=True),
    Request("all", tuple(MEASURES)),
)


def dashboard_drilldown(star: Star, requests: Sequence[Request] = DASHBOARD) -> DataFrame:
    """Answer several requests over all order details."""
    details = views.order_details(star)
    return reduce(DataFrame.unionByName, [drilldown(details, r) for r in requests])
