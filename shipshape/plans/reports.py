"""Dashboard reports: trends, delivery, product, category and customer breakdowns.

Every report recomputes its measures from facts or from a view's rows; ratios and
distinct counts are never added up from finer rows. Shares divide by a one-row
total attached through a broadcast join. Windows without a partition key run only
over small aggregates (months, quarters, departments, a top-k list); ranks over
customers or products come from range-partitioned numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipshape.functions.measures import count_where, pct2, ratio2
from shipshape.operators.joins import lookup_join
from shipshape.operators.ranking import attach_totals, tiles
from shipshape.operators.star import Star
from shipshape.plans import views
from shipshape.plans.drilldown import measure_groups
from shipshape.plans.views import total, with_shipping

SHIPPING_MODES = [
    ("standard_class", "Standard Class"),
    ("second_class", "Second Class"),
    ("first_class", "First Class"),
    ("same_day", "Same Day"),
]

DELAY_BANDS = ["on time or early", "1 day", "2-3 days", "4+ days", "unknown"]


def _late() -> Column:
    return F.col("late_delivery_risk")


def _month_number(ym: Column) -> Column:
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int")


def monthly_trend(star: Star) -> DataFrame:
    """Monthly revenue, profit and on-time rate with change, running peak and 3-month mean."""
    kpis = views.executive_kpis(star).where(F.col("year_month").isNotNull()).select(
        "year_month", F.col("total_revenue").alias("revenue"),
        F.col("total_profit").alias("profit"), "on_time_pct",
    ).withColumn("_m", _month_number(F.col("year_month")))
    # One row per month: a small aggregate, so unpartitioned windows are fine.
    by_month = Window.orderBy("_m")
    prev = by_month.rangeBetween(-1, -1)
    upto = by_month.rowsBetween(Window.unboundedPreceding, 0)
    last3 = by_month.rangeBetween(-2, 0)
    out = (
        kpis.withColumn("prev_revenue", F.max("revenue").over(prev))
        .withColumn("revenue_change", (F.col("revenue") - F.col("prev_revenue")).cast("decimal(28,2)"))
        .withColumn("revenue_change_pct", pct2("revenue_change", "prev_revenue"))
        .withColumn("peak_revenue", F.max("revenue").over(upto))
        .withColumn("drawdown_pct", pct2(F.col("peak_revenue") - F.col("revenue"), "peak_revenue"))
        .withColumn("revenue_avg_3m", ratio2(F.sum("revenue").over(last3), F.count("revenue").over(last3)))
    )
    return out.select(
        "year_month", "revenue", "profit", "on_time_pct",
        F.col("prev_revenue").cast("decimal(28,2)").alias("prev_revenue"), "revenue_change",
        "revenue_change_pct", F.col("peak_revenue").cast("decimal(28,2)").alias("peak_revenue"),
        "drawdown_pct", "revenue_avg_3m",
    ).orderBy("year_month")


def _shares(grouped: DataFrame, pairs: list[tuple[str, str, str]]) -> DataFrame:
    """Add share columns: for (value, share column, total name) divide by the grand total."""
    totals = grouped.agg(*[F.sum(v).alias(t) for v, _, t in pairs])
    out = attach_totals(grouped, totals)
    for v, share, t in pairs:
        out = out.withColumn(share, pct2(v, t))
    return out.drop(*[t for _, _, t in pairs])


def delivery_split(star: Star) -> DataFrame:
    """Late versus on-time shipments with counts, shares and order value."""
    grouped = views.delivery_performance(star).groupBy("delivery_category").agg(
        F.count(F.lit(1)).alias("shipments"), total("order_value").alias("order_value"))
    out = _shares(grouped, [("shipments", "share_pct", "_all"), ("order_value", "value_share_pct", "_val")])
    return out.select("delivery_category", "shipments", "share_pct", "order_value", "value_share_pct")


def shipping_mode_performance(star: Star) -> DataFrame:
    """Per shipping mode: volume, share, average real and scheduled days, late rate."""
    grouped = views.delivery_performance(star).groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("shipments"),
        ratio2(F.sum("days_for_shipping_real"), F.count("days_for_shipping_real")).alias("avg_real_days"),
        ratio2(F.sum("days_for_shipment_scheduled"), F.count("days_for_shipment_scheduled")).alias("avg_scheduled_days"),
        pct2(count_where(_late() == 1), F.count(F.lit(1))).alias("late_rate_pct"),
    )
    out = _shares(grouped, [("shipments", "volume_share_pct", "_all")])
    return out.select("shipping_mode", "shipments", "volume_share_pct", "avg_real_days",
                      "avg_scheduled_days", "late_rate_pct")


def _shipped(star: Star, *cols: str) -> DataFrame:
    facts = star.orders.select("order_id", *cols)
    ship = star.shipping_details.select("order_id", "shipping_mode", "late_delivery_risk",
                                        "days_for_shipping_real")
    return with_shipping(facts, ship, "inner")


def late_by_geography(star: Star) -> DataFrame:
    """Late count, late rate, volume share and sales share by market, region and state."""
    levels = ["market", "order_region", "order_state"]
    shipped = _shipped(star, "sales", *levels)
    grouped = shipped.groupingSets([[c] for c in levels], *levels).agg(
        F.grouping_id(*levels).alias("_gid"),
        F.count(F.lit(1)).alias("shipments"),
        count_where(_late() == 1).alias("late"),
        F.sum("sales").alias("_sales"),
    )
    level = F.when(F.col("_gid") == 3, "market").when(F.col("_gid") == 5, "order_region") \
        .otherwise("order_state")
    area = F.when(F.col("_gid") == 3, F.col("market")).when(F.col("_gid") == 5, F.col("order_region")) \
        .otherwise(F.col("order_state"))
    totals = shipped.agg(F.count(F.lit(1)).alias("_all"), F.sum("sales").alias("_all_sales"))
    out = attach_totals(grouped.select(level.alias("level"), area.alias("area"), "shipments",
                                       "late", "_sales"), totals)
    return out.select(
        "level", "area", "shipments", "late",
        pct2("late", "shipments").alias("late_rate_pct"),
        pct2("shipments", "_all").alias("volume_share_pct"),
        pct2("_sales", "_all_sales").alias("sales_share_pct"),
    )


def _region_mode(star: Star) -> DataFrame:
    return _shipped(star, "order_region").groupBy("order_region", "shipping_mode").agg(
        count_where(_late() == 1).alias("late_deliveries"), F.count(F.lit(1)).alias("shipments"))


def top_problem_areas(star: Star, k: int = 10) -> DataFrame:
    """The k region and shipping-mode pairs with the most late deliveries."""
    order = [F.desc("late_deliveries"), F.asc_nulls_last("order_region"),
             F.asc_nulls_last("shipping_mode")]
    top = _region_mode(star).orderBy(*order).limit(k)
    # At most k rows: a window without partition key is fine here.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "order_region", "shipping_mode", "late_deliveries", "shipments",
        pct2("late_deliveries", "shipments").alias("late_rate_pct"),
    )


def late_rate_matrix(star: Star) -> DataFrame:
    """Late rate by order region, one column per shipping mode."""
    shipped = _shipped(star, "order_region")
    mode = F.col("shipping_mode")
    cells = [
        pct2(count_where((mode == value) & (_late() == 1)), count_where(mode == value)).alias(name)
        for name, value in SHIPPING_MODES
    ]
    return shipped.groupBy("order_region").agg(*cells)


def delay_severity(star: Star) -> DataFrame:
    """Shipments per delay band; all five bands are listed."""
    d = F.col("delay_days")
    conds = [d <= 0, d == 1, d.isin(2, 3), d >= 4, d.isNull()]
    counts = views.delivery_performance(star).agg(
        F.count(F.lit(1)).alias("_all"),
        *[count_where(c).alias(f"_b{i}") for i, c in enumerate(conds)],
    )
    stacked = counts.select(
        "_all",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("_i"), F.lit(b).alias("band"), F.col(f"_b{i}").alias("shipments"))
            for i, b in enumerate(DELAY_BANDS)
        ])).alias("_r"),
    )
    return stacked.select(
        "_r.band", "_r.shipments", pct2("_r.shipments", "_all").alias("share_pct"),
    )


def _with_products(star: Star, *product_cols: str) -> DataFrame:
    products = star.products.select("product_id", *product_cols)
    return lookup_join(star.orders, products, "product_id", "inner")


def category_contribution(star: Star) -> DataFrame:
    """Revenue, revenue share, profit and margin per product category."""
    grouped = _with_products(star, "category_name").groupBy("category_name").agg(
        total("sales").alias("revenue"), total("profit_per_order").alias("profit"))
    out = _shares(grouped, [("revenue", "revenue_share_pct", "_all")])
    return out.select("category_name", "revenue", "revenue_share_pct", "profit",
                      pct2("profit", "revenue").alias("margin_pct"))


def department_concentration(star: Star) -> DataFrame:
    """Profit by department with share, rank and cumulative share."""
    grouped = _with_products(star, "department_name").groupBy("department_name").agg(
        total("profit_per_order").alias("profit"))
    out = _shares(grouped, [("profit", "profit_share_pct", "_all")])
    totals = grouped.agg(F.sum("profit").alias("_all"))
    order = [F.desc_nulls_last("profit"), F.asc_nulls_last("department_name")]
    # One row per department: a small aggregate.
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = attach_totals(out, totals)
    return out.select(
        "department_name", "profit", "profit_share_pct",
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        pct2(F.sum("profit").over(running), "_all").alias("cumulative_share_pct"),
    )


def top_category_trend(star: Star, k: int = 5) -> DataFrame:
    """Monthly revenue of the k categories with the largest total revenue."""
    facts = _with_products(star, "category_name")
    totals = facts.groupBy("category_name").agg(F.sum("sales").alias("_rev"))
    order = [F.desc_nulls_last("_rev"), F.asc_nulls_last("category_name")]
    top = totals.orderBy(*order).limit(k).select(
        "category_name", F.row_number().over(Window.orderBy(*order)).alias("category_rank"))
    monthly = (facts.where(F.col("year_month").isNotNull())
               .groupBy("category_name", "year_month").agg(total("sales").alias("revenue")))
    return monthly.join(F.broadcast(top), monthly["category_name"].eqNullSafe(top["category_name"])) \
        .select(monthly["category_name"], top["category_rank"].cast("int").alias("category_rank"),
                "year_month", "revenue")


def category_month_matrix(star: Star) -> DataFrame:
    """Revenue of every category in every month, with its monthly mean and volatility."""
    # The facts are read once; the rest works on their few monthly sums.
    monthly = _with_products(star, "category_name").groupBy("category_name", "year_month") \
        .agg(F.sum("sales").alias("_rev")) \
        .withColumn("_months", F.collect_set("year_month").over(Window.partitionBy()))
    sold = F.collect_list(F.when(F.col("year_month").isNotNull(), F.struct("year_month", "_rev")))
    by_category = monthly.groupBy("category_name").agg(
        F.map_from_entries(sold).alias("_sold"), F.first("_months").alias("_months"))
    filled = by_category.withColumn("year_month", F.explode("_months")).withColumn(
        "revenue", F.coalesce(F.col("_sold")[F.col("year_month")], F.lit(0)).cast("decimal(28,2)"))
    own = Window.partitionBy("category_name")
    return filled.select(
        "category_name", "year_month", "revenue",
        ratio2(F.sum("revenue").over(own), F.count("revenue").over(own)).alias("category_mean"),
        F.round(F.stddev_samp(F.col("revenue").cast("double")).over(own), 2).cast("decimal(28,2)")
        .alias("category_stddev"))


def products_by_tier(star: Star, n: int = 10) -> DataFrame:
    """Sold products with their profit and profit tier, 1 for the most profitable ones to n."""
    sales = views.product_sales(star).select("product_id", "total_profit")
    return tiles(sales, [F.desc_nulls_last("total_profit"), F.asc("product_id")], n, "tier")


def product_profit_tiers(star: Star, n: int = 10) -> DataFrame:
    """Sold products cut into n profit tiers with each tier's share of profit."""
    grouped = products_by_tier(star, n).groupBy("tier").agg(
        F.count(F.lit(1)).alias("products"),
        total("total_profit").alias("profit"),
        count_where(F.col("total_profit") < 0).alias("loss_making"),
    )
    out = _shares(grouped, [("profit", "profit_share_pct", "_all")])
    return out.select("tier", "products", "profit", "profit_share_pct", "loss_making")


def underperforming_products(star: Star, min_margin: float = 0) -> DataFrame:
    """Products whose margin is below ``min_margin`` (null margins are not listed)."""
    return views.product_sales(star).where(F.col("profit_margin_pct") < F.lit(min_margin)).select(
        "product_id", "product_name", "category_name", "department_name", "total_revenue",
        "total_profit", "profit_margin_pct")


def segment_summary(star: Star) -> DataFrame:
    """Customers, revenue, shares and lifetime value per customer segment."""
    grouped = views.customer_analysis(star).groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), total("total_spent").alias("revenue"))
    out = _shares(grouped, [("customers", "customer_share_pct", "_c"), ("revenue", "revenue_share_pct", "_r")])
    return out.select("customer_segment", "customers", "customer_share_pct", "revenue",
                      "revenue_share_pct", ratio2("revenue", "customers").alias("lifetime_value"))


def customer_geography(star: Star) -> DataFrame:
    """Buying customers and their share by state and by country."""
    levels = ["customer_state", "customer_country"]
    buyers = views.customer_analysis(star).select(*levels)
    grouped = buyers.groupingSets([[c] for c in levels], *levels).agg(
        F.grouping_id(*levels).alias("_gid"), F.count(F.lit(1)).alias("customers"))
    level = F.when(F.col("_gid") == 1, "customer_state").otherwise("customer_country")
    area = F.when(F.col("_gid") == 1, F.col("customer_state")).otherwise(F.col("customer_country"))
    totals = buyers.agg(F.count(F.lit(1)).alias("_all"))
    out = attach_totals(grouped.select(level.alias("level"), area.alias("area"), "customers"), totals)
    return out.select("level", "area", "customers", pct2("customers", "_all").alias("share_pct"))


def top_customers(star: Star, k: int = 20) -> DataFrame:
    """The k highest-spending customers with their share and cumulative share of revenue."""
    buyers = views.customer_analysis(star)
    order = [F.desc_nulls_last("total_spent"), F.asc("customer_id")]
    totals = buyers.agg(F.sum("total_spent").alias("_all"))
    top = attach_totals(buyers.orderBy(*order).limit(k), totals)
    # At most k rows.
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer_id", "customer_name", "customer_segment", "total_orders", "total_spent",
        pct2("total_spent", "_all").alias("revenue_share_pct"),
        pct2(F.sum("total_spent").over(running), "_all").alias("cumulative_share_pct"),
    )


def quarterly_seasonality(star: Star) -> DataFrame:
    """Revenue and late rate by quarter, with uplift over the same year's other quarters."""
    facts = star.orders.where(F.col("year_month").isNotNull()).select("order_id", "year_month", "sales")
    ship = star.shipping_details.select("order_id", "late_delivery_risk")
    ym = F.col("year_month")
    quarterly = with_shipping(facts, ship).groupBy(
        F.substring(ym, 1, 4).cast("int").alias("order_year"),
        ((F.substring(ym, 6, 2).cast("int") - 1) / 3 + 1).cast("int").alias("quarter"),
    ).agg(total("sales").alias("revenue"),
          pct2(count_where(_late() == 1), F.count(F.lit(1))).alias("late_rate_pct"))
    # At most four rows per year.
    year = Window.partitionBy("order_year")
    k = F.count("revenue").over(year)
    year_total = F.sum("revenue").over(year)
    uplift = F.when(k > 1, pct2(F.col("revenue") * k - year_total, year_total - F.col("revenue")))
    return quarterly.select("order_year", "quarter", "revenue", "late_rate_pct",
                            uplift.alias("uplift_pct"))


def measures_drilldown(star: Star) -> DataFrame:
    """Standard measures per market and year, per market, and overall, each from facts."""
    facts = star.orders.where(F.col("year_month").isNotNull()).select(
        "order_id", "customer_id", "market", "sales", "profit_per_order",
        F.substring("year_month", 1, 4).cast("int").alias("order_year"))
    ship = star.shipping_details.select("order_id", "late_delivery_risk", "days_for_shipping_real")
    measures = ["revenue", "profit", "orders", "customers", "margin_pct", "on_time_pct", "late_pct",
                "avg_delivery_days", "lifetime_value"]
    found = measure_groups(with_shipping(facts, ship), measures, ["market", "order_year"], subtotals=True)
    return found.select("market", "order_year", "level", *measures)
