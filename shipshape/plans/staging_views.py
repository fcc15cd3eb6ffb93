"""The seven views answered straight from the wide staged export, without the star.

The denormalised variant of the project kept one wide table and queried it
directly. Here the same cleaning rules apply per line (distinct lines, the
customer-id and product-name keys, the value rules of the fact), but rows are
identified by business keys: the source customer id and the trimmed product name
instead of surrogate ids, and the line (src_file, src_line) instead of order_id.
Attributes are those of each line, so where one customer's lines disagree the
answers can differ from the star's, which takes the first present value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions.cleaning import present, read_integer
from shipshape.functions.dates import order_day, year_month
from shipshape.functions.measures import (
    count_where,
    customer_name,
    delay_days,
    delivery_category,
    pct2,
    ratio2,
)
from shipshape.operators.dedupe import distinct_rows
from shipshape.operators.star import ORDER_TEXT, line_fields
from shipshape.schema import LINE_KEY
from shipshape.session import checkpoint


def cleaned_lines(staging: DataFrame) -> DataFrame:
    """Distinct lines with a readable customer id, a product key and passing fact rules."""
    lines = line_fields(distinct_rows(staging, LINE_KEY))
    ok = (
        F.col("source_customer_id").isNotNull() & F.col("product_key").isNotNull()
        & F.col("_item_id").isNotNull() & F.col("_order_date").isNotNull()
        & ~F.coalesce(F.col("_quantity") <= 0, F.lit(False))
        & ~F.coalesce(F.col("_sales") < 0, F.lit(False))
    )
    late = read_integer("raw_late_delivery_risk", "int")
    return lines.where(ok).select(
        *LINE_KEY,
        "source_customer_id",
        F.col("product_key").alias("product_name"),
        F.col("raw_order_date_dateorders").alias("order_date"),
        year_month("raw_order_date_dateorders").alias("year_month"),
        F.col("_quantity").alias("order_quantity"),
        F.col("_sales").alias("sales"),
        F.col("_discount").alias("discount"),
        F.col("_profit").alias("profit_per_order"),
        *[F.col("raw_" + c).alias(c) for c in ORDER_TEXT],
        customer_name(present("raw_customer_fname"), present("raw_customer_lname")).alias("customer_name"),
        *[present("raw_" + c).alias(c) for c in ("customer_segment", "customer_city",
                                                 "customer_state", "customer_country",
                                                 "category_name", "department_name")],
        F.col("raw_shipping_mode").alias("shipping_mode"),
        F.col("raw_delivery_status").alias("delivery_status"),
        read_integer("raw_days_for_shipping_real", "int").alias("days_for_shipping_real"),
        read_integer("raw_days_for_shipment_scheduled", "int").alias("days_for_shipment_scheduled"),
        late.alias("late_delivery_risk"),
    )


def staging_views(staging: DataFrame) -> dict[str, DataFrame]:
    """The seven views over cleaned staging lines, keyed by business keys.

    The lines are cleaned once and checkpointed; every view reads the result.
    """
    lines = checkpoint(cleaned_lines(staging))
    late = F.col("late_delivery_risk")
    rows = F.count(F.lit(1))
    revenue = F.sum("sales").cast("decimal(28,2)")
    profit = F.sum("profit_per_order").cast("decimal(28,2)")
    return {
        "stg_executive_kpis": lines.groupBy("year_month").agg(
            rows.alias("total_orders"),
            F.countDistinct("source_customer_id").alias("unique_customers"),
            F.sum("order_quantity").cast("bigint").alias("total_units_sold"),
            revenue.alias("total_revenue"), profit.alias("total_profit"),
            ratio2(F.sum("sales"), F.count("sales")).alias("avg_order_value"),
            pct2(F.sum("profit_per_order"), F.sum("sales")).alias("profit_margin_pct"),
            count_where(late == 1).alias("late_deliveries"),
            pct2(count_where(late == 0), rows).alias("on_time_pct"),
        ).orderBy(F.asc_nulls_last("year_month")),
        "stg_delivery_performance": lines.select(
            *LINE_KEY, "order_date", "market", "order_region", "order_country", "shipping_mode",
            "delivery_status", "days_for_shipping_real", "days_for_shipment_scheduled",
            delay_days("days_for_shipping_real", "days_for_shipment_scheduled").alias("delay_days"),
            "late_delivery_risk", delivery_category(late).alias("delivery_category"),
            F.col("sales").alias("order_value")),
        "stg_product_sales": lines.groupBy("product_name").agg(
            rows.alias("order_count"), F.sum("order_quantity").cast("bigint").alias("total_quantity_sold"),
            revenue.alias("total_revenue"), profit.alias("total_profit"),
            ratio2(F.sum("sales"), F.count("sales")).alias("avg_sale_value"),
            pct2(F.sum("profit_per_order"), F.sum("sales")).alias("profit_margin_pct")),
        "stg_customer_analysis": lines.groupBy("source_customer_id").agg(
            rows.alias("total_orders"), F.sum("order_quantity").cast("bigint").alias("total_items"),
            revenue.alias("total_spent"),
            ratio2(F.sum("sales"), F.count("sales")).alias("avg_order_value"),
            F.max("order_date").alias("last_order_date"),
            count_where(late == 1).alias("late_deliveries"),
            F.max(order_day("order_date")).alias("last_order_day")),
        "stg_geographic_sales": lines.groupBy("market", "order_region", "order_country", "order_state").agg(
            rows.alias("total_orders"),
            F.countDistinct("source_customer_id").alias("unique_customers"),
            revenue.alias("total_revenue"), profit.alias("total_profit"),
            pct2(count_where(late == 0), rows).alias("on_time_pct")),
        "stg_category_performance": lines.groupBy("year_month", "department_name", "category_name").agg(
            rows.alias("total_orders"),
            F.sum("order_quantity").cast("bigint").alias("units_sold"),
            revenue.alias("total_revenue"), profit.alias("total_profit"),
            pct2(F.sum("profit_per_order"), F.sum("sales")).alias("profit_margin_pct"),
        ).orderBy(F.asc_nulls_last("year_month")),
        "stg_order_details": lines.select(
            *LINE_KEY, "order_date", "year_month", "source_customer_id", "customer_name",
            "customer_segment", "customer_city", "product_name", "category_name",
            "department_name", "order_quantity", "sales", "discount", "profit_per_order", "market",
            "order_region", "order_country", "shipping_mode", "delivery_status",
            "days_for_shipping_real", "late_delivery_risk",
            delivery_category(late).alias("delivery_category")),
    }


def register_staging_views(staging: DataFrame) -> DataFrame:
    """Register the views as temporary views ``stg_...``; returns each one's rows and revenue total."""
    parts = []
    for name, df in staging_views(staging).items():
        df.createOrReplaceTempView(name)
        value = "order_value" if name == "stg_delivery_performance" else (
            "sales" if name == "stg_order_details" else
            "total_spent" if name == "stg_customer_analysis" else "total_revenue")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.sum(value).cast("decimal(28,2)").alias("total_revenue"))
                     .select(F.lit(name).alias("view_name"), "row_count", "total_revenue"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
