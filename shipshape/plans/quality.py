"""Data-quality and reconciliation reports over the staged export and the star.

These answer "can the load be trusted": which fields are missing or unreadable,
which lines arrived twice or late, which customer ids dominate the export, and
whether every line and every unit of revenue is accounted for after a build.
All of them are single aggregates over whole tables (plus, where needed, a
per-file or per-id grouping), so they scale with one shuffle each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.functions.cleaning import (
    is_missing,
    present,
    read_decimal,
    read_integer,
    read_money,
    trim_space,
)
from shipshape.functions.dates import order_timestamp
from shipshape.functions.measures import count_where, pct2
from shipshape.operators.dedupe import distinct_rows
from shipshape.operators.ranking import attach_totals
from shipshape.operators.star import NOT_NULL_RULES, VALUE_RULES, Star, source_customer_id
from shipshape.plans import summaries, views
from shipshape.schema import EXPORT_COLUMNS, LINE_KEY, NUMERIC_EXPORT_COLUMNS


def _stack(columns: list[tuple[str, list[Column]]], names: list[str]) -> Column:
    """An array of structs, one per (label, values), to explode a wide row into rows."""
    return F.explode(F.array(*[
        F.struct(F.lit(label).alias(names[0]),
                 *[v.alias(n) for v, n in zip(values, names[1:])])
        for label, values in columns
    ]))


# Readable values that break a rule, per export column.
_RANGE_RULES = {
    "order_item_quantity": lambda c: read_integer(c, "int") <= 0,
    "sales_per_customer": lambda c: read_money(c) < 0,
    "product_price": lambda c: read_money(c) < 0,
    "product_status": lambda c: ~read_integer(c, "int").isin(0, 1),
    "late_delivery_risk": lambda c: ~read_integer(c, "int").isin(0, 1),
    "days_for_shipping_real": lambda c: read_integer(c, "int") < 0,
    "days_for_shipment_scheduled": lambda c: read_integer(c, "int") < 0,
}


def staging_quality_report(staging: DataFrame) -> DataFrame:
    """Per export column: lines, missing, unreadable numbers and out-of-range values."""
    lines = distinct_rows(staging, LINE_KEY)
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in EXPORT_COLUMNS:
        aggs.append(count_where(is_missing(c)).alias(f"{c}__m"))
        if c in NUMERIC_EXPORT_COLUMNS:
            aggs.append(count_where(~is_missing(c) & read_decimal(c).isNull()).alias(f"{c}__u"))
        if c in _RANGE_RULES:
            aggs.append(count_where(F.coalesce(_RANGE_RULES[c](c), F.lit(False))).alias(f"{c}__r"))
    wide = lines.agg(*aggs)
    zero = F.lit(0).cast("bigint")
    rows = [
        (c, [F.col(f"{c}__m"),
             F.col(f"{c}__u") if c in NUMERIC_EXPORT_COLUMNS else zero,
             F.col(f"{c}__r") if c in _RANGE_RULES else zero])
        for c in EXPORT_COLUMNS
    ]
    out = wide.select("_total", _stack(rows, ["column_name", "missing", "unreadable", "out_of_range"]).alias("r"))
    return out.select("r.column_name", F.col("_total").alias("total"), "r.missing", "r.unreadable",
                      "r.out_of_range")


def duplicate_lines_report(staging: DataFrame) -> DataFrame:
    """Order item ids delivered more than once, with copies, positions, files and agreement."""
    key = trim_space(F.col("order_item_id"))
    # JSON leaves nulls out, so a missing field and an empty one differ in the digest.
    content = F.sha2(F.to_json(F.struct(*EXPORT_COLUMNS)), 256)
    grouped = (
        staging.where(~is_missing("order_item_id"))
        .select(key.alias("order_item_id"), *LINE_KEY, content.alias("_content"))
        .groupBy("order_item_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(*LINE_KEY).alias("positions"),
            F.countDistinct("src_file").alias("files"),
            F.min("_content").alias("_lo"),
            F.max("_content").alias("_hi"),
        )
    )
    return grouped.where(F.col("copies") > 1).select(
        "order_item_id", "copies", "positions", "files",
        (F.col("_lo") == F.col("_hi")).alias("identical"),
    )


ARRIVAL_BANDS = ["under 1 day", "1 to 7 days", "8 to 30 days", "31 to 365 days", "over 365 days", "unknown"]


def arrival_lateness(staging: DataFrame) -> DataFrame:
    """Distinct lines per band of whole days between the order and the line's arrival."""
    lines = distinct_rows(staging.select(*LINE_KEY, "received_at", "order_date_dateorders"), LINE_KEY)
    placed = order_timestamp(present("order_date_dateorders"))
    days = F.floor(F.timestamp_diff("SECOND", placed, F.col("received_at")) / F.lit(86400))
    conds = [days < 1, days.between(1, 7), days.between(8, 30), days.between(31, 365), days > 365,
             placed.isNull()]
    wide = lines.agg(F.count(F.lit(1)).alias("_all"),
                     *[count_where(c).alias(f"_b{i}") for i, c in enumerate(conds)])
    rows = [(band, [F.col(f"_b{i}")]) for i, band in enumerate(ARRIVAL_BANDS)]
    out = wide.select("_all", _stack(rows, ["band", "lines"]).alias("r"))
    return out.select("r.band", "r.lines", pct2("r.lines", "_all").alias("share_pct"))


def heavy_hitter_customers(staging: DataFrame, share: float = 0.01) -> DataFrame:
    """Customer ids holding at least ``share`` of all distinct lines (unreadable ids as null)."""
    lines = distinct_rows(staging.select(*LINE_KEY, "customer_id"), LINE_KEY)
    counts = lines.groupBy(source_customer_id().alias("source_customer_id")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.agg(F.sum("_n").alias("_all"))
    out = attach_totals(counts, totals).where(F.col("_n") >= F.col("_all") * F.lit(share))
    return out.select(
        "source_customer_id",
        F.col("_n").cast("double").alias("lines_estimate"),
        (F.col("_n") * 100.0 / F.col("_all")).alias("share_pct_estimate"),
    )


def load_reconciliation(staging: DataFrame, star: Star) -> DataFrame:
    """Per export file: lines read, accepted, refused by reason, shipped and shipping errors."""
    lines = distinct_rows(staging.select(*LINE_KEY), LINE_KEY).groupBy("src_file") \
        .agg(F.count(F.lit(1)).alias("lines"))
    rej = star.rejected_lines
    refused = rej.groupBy("src_file").agg(
        count_where((F.col("table_name") == "orders") & (F.col("reason") == "no_customer")).alias("no_customer"),
        count_where((F.col("table_name") == "orders") & (F.col("reason") == "no_product")).alias("no_product"),
        count_where((F.col("table_name") == "orders") & (F.col("reason") == "error")).alias("error"),
        count_where((F.col("table_name") == "shipping_details") & (F.col("reason") == "error")).alias("shipping_error"),
    )
    shipped_ids = star.shipping_details.select("order_id", F.lit(1).alias("_shipped"))
    accepted = star.fact_lines.join(shipped_ids, "order_id", "left").groupBy("src_file").agg(
        F.count(F.lit(1)).alias("accepted"), F.count("_shipped").alias("shipped"))
    out = lines.join(accepted, "src_file", "left").join(refused, "src_file", "left")
    counts = ["accepted", "no_customer", "no_product", "error", "shipped", "shipping_error"]
    return out.select("src_file", "lines",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def revenue_reconciliation(star: Star) -> DataFrame:
    """Total revenue of each view and of the business summary, and whether they agree."""
    business = summaries.business_metrics(star).select(F.col("total_revenue").alias("_business"))
    sources = [
        ("executive_kpis", views.executive_kpis(star), "total_revenue"),
        ("product_sales", views.product_sales(star), "total_revenue"),
        ("customer_analysis", views.customer_analysis(star), "total_spent"),
        ("category_performance", views.category_performance(star), "total_revenue"),
        ("order_details", views.order_details(star), "sales"),
    ]
    parts = [df.agg(F.sum(col).cast("decimal(28,2)").alias("total_revenue"))
             .select(F.lit(name).alias("source"), "total_revenue")
             for name, df, col in sources]
    parts.append(business.select(F.lit("business_metrics").alias("source"),
                                 F.col("_business").alias("total_revenue")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return attach_totals(out, business).select(
        "source", "total_revenue", F.col("total_revenue").eqNullSafe(F.col("_business")).alias("matches"))


def constraint_violations(star: Star) -> DataFrame:
    """Candidate rows breaking each not-null and value rule, per table; zero counts listed.

    Accepted rows pass every rule, so only the refused candidates are evaluated: the
    product quarantine, the fact lines refused with reason 'error' (they found both a
    customer and a product) and the quarantined shipping candidates.
    """
    from shipshape.operators.star import line_fields, shipping_candidates

    rej = star.rejected_lines
    raw = [F.col(c).alias(c) for c in EXPORT_COLUMNS]
    order_errors = line_fields(rej.where((F.col("table_name") == "orders") & (F.col("reason") == "error"))
                               .select(*LINE_KEY, "received_at", *raw))
    order_errors = order_errors.select(
        F.col("_item_id").alias("order_item_id"), F.col("_order_date").alias("order_date"),
        F.col("_quantity").alias("order_quantity"), F.col("_sales").alias("sales"))
    ship_errors = rej.where((F.col("table_name") == "shipping_details") & (F.col("reason") == "error")) \
        .select(*LINE_KEY, F.lit(0).cast("bigint").alias("order_id"),
                *[F.col(c).alias("raw_" + c) for c in EXPORT_COLUMNS])
    ship_errors = shipping_candidates(ship_errors)
    candidates = {
        "customers": star.customers,
        "products": star.product_quarantine,
        "orders": order_errors,
        "shipping_details": ship_errors,
    }
    parts = []
    for table in ["customers", "products", "orders", "shipping_details"]:
        rules = [(name, F.col(col).isNull()) for name, col in NOT_NULL_RULES[table]] + VALUE_RULES[table]()
        if not rules:
            continue
        wide = candidates[table].agg(*[
            count_where(F.coalesce(cond, F.lit(False))).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)])
        stacked = wide.select(_stack([(name, [F.col(f"_r{i}")]) for i, (name, _) in enumerate(rules)],
                                     ["rule", "violations"]).alias("r"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "r.rule", "r.violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
