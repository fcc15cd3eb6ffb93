"""The seven analytical views over the star.

Each view reads only the tables it needs. Where dimension keys are unique the
fact is aggregated before it meets the dimension (product and customer views), so
the join sees one row per product or customer instead of one per order line.
Money sums stay exact decimals; averages and percentages are exact ratios rounded
to two places with halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipshape.functions.dates import order_day
from shipshape.functions.measures import (
    count_where,
    customer_name,
    delay_days,
    delivery_category,
    pct2,
    ratio2,
)
from shipshape.operators.joins import lookup_join
from shipshape.operators.star import Star

def dated(orders: DataFrame) -> DataFrame:
    """Facts whose order date is present."""
    d = F.col("order_date")
    return orders.where(d.isNotNull() & (d != ""))


def with_shipping(orders: DataFrame, shipping: DataFrame, how: str = "left") -> DataFrame:
    """Facts joined to their shipping rows on order_id (both fact-sized: a shuffle join)."""
    return orders.join(shipping, "order_id", how)


def total(c: str) -> Column:
    return F.sum(c).cast("decimal(28,2)")


def _per_customer(joined: DataFrame, keys: list[str]) -> DataFrame:
    """Partial sums per (keys, customer). An order belongs to one customer, so distinct
    orders per customer add up to distinct orders per key; distinct customers are the
    rows of this aggregate. This avoids Spark's Expand, which copies every fact row
    once per distinct count before shuffling."""
    late = F.col("late_delivery_risk")
    return joined.groupBy(*keys, "customer_id").agg(
        F.countDistinct("order_id").alias("_orders"),
        F.sum("order_quantity").alias("_units"),
        F.sum("sales").alias("_sales"),
        F.count("sales").alias("_sales_n"),
        F.sum("profit_per_order").alias("_profit"),
        count_where(late == 1).alias("_late"),
        count_where(late == 0).alias("_on_time"),
        F.count(F.lit(1)).alias("_rows"),
    )


def monthly_partials(orders: DataFrame, shipping: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Scorecard partial sums per (year_month, customer_id) for dated facts.

    ``keys`` are further columns of ``orders`` to group by. Facts of different loads are
    disjoint, so partials of separate loads add up.
    """
    facts = dated(orders).select("order_id", "customer_id", "year_month", "order_quantity",
                                 "sales", "profit_per_order", *keys)
    ship = shipping.select("order_id", "late_delivery_risk")
    return _per_customer(with_shipping(facts, ship), ["year_month", *keys])


PARTIAL_SUMS = ["_orders", "_units", "_sales", "_sales_n", "_profit", "_late", "_on_time", "_rows"]


def _scorecard(sums: DataFrame, keys: list[str], customers: Column) -> DataFrame:
    return sums.groupBy(*keys).agg(
        F.sum("_orders").alias("total_orders"),
        customers.alias("unique_customers"),
        F.sum("_units").cast("bigint").alias("total_units_sold"),
        total("_sales").alias("total_revenue"),
        total("_profit").alias("total_profit"),
        ratio2(F.sum("_sales"), F.sum("_sales_n")).alias("avg_order_value"),
        pct2(F.sum("_profit"), F.sum("_sales")).alias("profit_margin_pct"),
        F.sum("_late").alias("late_deliveries"),
        pct2(F.sum("_on_time"), F.sum("_rows")).alias("on_time_pct"),
    )


def scorecard(partials: DataFrame) -> DataFrame:
    """The monthly scorecard from partial sums with one row per (year_month, customer_id)."""
    return _scorecard(partials, ["year_month"], F.count("customer_id")).orderBy(F.asc_nulls_last("year_month"))


def scorecards_by_file(partials: DataFrame, first: int, last: int) -> DataFrame:
    """The monthly scorecard as it stood after each of the files ``first`` to ``last``.

    ``partials`` are partial sums whose column files numbers the file they came with. A month's
    customer counts from the first file that brings an order of theirs.
    """
    nothing = [F.lit(None).cast(partials.schema[c].dataType).alias(c) for c in PARTIAL_SUMS]
    since = F.greatest("files", F.lit(first))
    added = partials.groupBy("year_month", since.alias("files")).agg(
        *[F.sum(c).alias(c) for c in PARTIAL_SUMS]).withColumn("_customers", F.lit(None).cast("long"))
    came = partials.groupBy("year_month", "customer_id").agg(F.min(since).alias("files")) \
        .groupBy("year_month", "files").agg(F.count("customer_id").alias("_customers")) \
        .select("year_month", "files", *nothing, "_customers")
    every = partials.select("year_month").distinct().select(
        "year_month", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("files"),
        *nothing, F.lit(None).cast("long").alias("_customers"))
    sums = [*PARTIAL_SUMS, "_customers"]
    steps = added.unionByName(came).unionByName(every).groupBy("year_month", "files").agg(
        *[F.sum(c).alias(c) for c in sums])
    # A month has one row per file.
    so_far = Window.partitionBy("year_month").orderBy("files").rowsBetween(Window.unboundedPreceding, 0)
    running = steps.select("year_month", "files", *[F.sum(c).over(so_far).alias(c) for c in sums])
    return _scorecard(running.where(F.col("_rows").isNotNull()), ["files", "year_month"], F.sum("_customers"))


def executive_kpis(star: Star) -> DataFrame:
    """Monthly scorecard: orders, customers, units, revenue, profit, average, margin, delivery."""
    return scorecard(monthly_partials(star.orders, star.shipping_details))


def delivery_performance(star: Star) -> DataFrame:
    """One row per shipped fact with geography, shipping fields, delay and late label."""
    facts = star.orders.select("order_id", "order_date", "market", "order_region",
                               "order_country", F.col("sales").alias("order_value"))
    return with_shipping(facts, star.shipping_details, "inner").select(
        "order_id", "order_date", "market", "order_region", "order_country",
        "shipping_mode", "delivery_status", "days_for_shipping_real",
        "days_for_shipment_scheduled",
        delay_days("days_for_shipping_real", "days_for_shipment_scheduled").alias("delay_days"),
        "late_delivery_risk",
        delivery_category("late_delivery_risk").alias("delivery_category"),
        "order_value",
    )


def product_sales(star: Star) -> DataFrame:
    """Sales, quantity, profit, average and margin per product sold at least once."""
    per_product = star.orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_quantity").cast("bigint").alias("total_quantity_sold"),
        total("sales").alias("total_revenue"),
        total("profit_per_order").alias("total_profit"),
        ratio2(F.sum("sales"), F.count("sales")).alias("avg_sale_value"),
        pct2(F.sum("profit_per_order"), F.sum("sales")).alias("profit_margin_pct"),
    )
    products = star.products.select("product_id", "product_name", "category_name",
                                    "department_name", "product_price")
    return lookup_join(per_product, products, "product_id", "inner").select(
        "product_id", "product_name", "category_name", "department_name", "product_price",
        "order_count", "total_quantity_sold", "total_revenue", "total_profit",
        "avg_sale_value", "profit_margin_pct",
    )


def customer_analysis(star: Star) -> DataFrame:
    """Lifetime totals per buying customer."""
    facts = star.orders.select("order_id", "customer_id", "order_quantity", "sales", "order_date")
    ship = star.shipping_details.select("order_id", "late_delivery_risk")
    per_customer = with_shipping(facts, ship).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_quantity").cast("bigint").alias("total_items"),
        total("sales").alias("total_spent"),
        ratio2(F.sum("sales"), F.count("sales")).alias("avg_order_value"),
        F.max("order_date").alias("last_order_date"),
        count_where(F.col("late_delivery_risk") == 1).alias("late_deliveries"),
        F.max(order_day("order_date")).alias("last_order_day"),
    )
    customers = star.customers.select(
        "customer_id",
        customer_name("customer_fname", "customer_lname").alias("customer_name"),
        "customer_segment", "customer_city", "customer_state", "customer_country",
    )
    return per_customer.join(customers, "customer_id", "inner").select(
        "customer_id", "customer_name", "customer_segment", "customer_city", "customer_state",
        "customer_country", "total_orders", "total_items", "total_spent", "avg_order_value",
        "last_order_date", "late_deliveries", "last_order_day",
    )


def geographic_sales(star: Star) -> DataFrame:
    """Orders, customers, revenue, profit and on-time rate by the order's geography."""
    geo = ["market", "order_region", "order_country", "order_state"]
    facts = star.orders.select("order_id", "customer_id", *geo, "order_quantity", "sales",
                               "profit_per_order")
    ship = star.shipping_details.select("order_id", "late_delivery_risk")
    partial = _per_customer(with_shipping(facts, ship, "inner"), geo)
    return partial.groupBy(*geo).agg(
        F.sum("_orders").alias("total_orders"),
        F.count("customer_id").alias("unique_customers"),
        total("_sales").alias("total_revenue"),
        total("_profit").alias("total_profit"),
        pct2(F.sum("_on_time"), F.sum("_rows")).alias("on_time_pct"),
    )


def category_performance(star: Star) -> DataFrame:
    """Orders, units, revenue, profit and margin per month, department and category."""
    facts = dated(star.orders).select("order_id", "product_id", "year_month", "order_quantity",
                                      "sales", "profit_per_order")
    products = star.products.select("product_id", "department_name", "category_name")
    return (
        lookup_join(facts, products, "product_id", "inner")
        .groupBy("year_month", "department_name", "category_name")
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            F.sum("order_quantity").cast("bigint").alias("units_sold"),
            total("sales").alias("total_revenue"),
            total("profit_per_order").alias("total_profit"),
            pct2(F.sum("profit_per_order"), F.sum("sales")).alias("profit_margin_pct"),
        )
        .orderBy(F.asc_nulls_last("year_month"))
    )


def order_details(star: Star) -> DataFrame:
    """Each fact with its customer, product and (optional) shipping fields."""
    facts = star.orders.select(
        "order_id", "order_date", "year_month", "customer_id", "product_id", "order_quantity",
        "sales", "discount", "profit_per_order", "market", "order_region", "order_country")
    customers = star.customers.select(
        "customer_id",
        customer_name("customer_fname", "customer_lname").alias("customer_name"),
        "customer_segment", "customer_city")
    products = star.products.select("product_id", "product_name", "category_name", "department_name")
    ship = star.shipping_details.select("order_id", "shipping_mode", "delivery_status",
                                        "days_for_shipping_real", "late_delivery_risk")
    joined = lookup_join(facts, products, "product_id", "inner")
    joined = lookup_join(joined, customers, "customer_id", "inner")
    joined = with_shipping(joined, ship)
    return joined.select(
        "order_id", "order_date", "year_month", "customer_id", "customer_name",
        "customer_segment", "customer_city", "product_id", "product_name", "category_name",
        "department_name", "order_quantity", "sales", "discount", "profit_per_order", "market",
        "order_region", "order_country", "shipping_mode", "delivery_status",
        "days_for_shipping_real", "late_delivery_risk",
        delivery_category("late_delivery_risk").alias("delivery_category"),
    )


VIEWS = {
    "v_executive_kpis": executive_kpis,
    "v_delivery_performance": delivery_performance,
    "v_product_sales": product_sales,
    "v_customer_analysis": customer_analysis,
    "v_geographic_sales": geographic_sales,
    "v_category_performance": category_performance,
    "v_order_details": order_details,
}


def register_views(star: Star) -> list[str]:
    """Register the seven views as temporary views, replacing earlier definitions."""
    for name, view in VIEWS.items():
        view(star).createOrReplaceTempView(name)
    return list(VIEWS)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per view: its name and the rows a SQL select of it returns."""
    parts = [spark.sql(f"SELECT '{n}' AS view_name, COUNT(*) AS row_count FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
