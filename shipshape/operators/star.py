"""Build the order star from the staged export.

The staged export holds one wide text row per order line; a line is identified by
(src_file, src_line) and copies of a line are identical. File order sorts by
src_file, then src_line.

* customers: one row per source customer id, each attribute its first non-missing
  value in file order, numbered 1..N by ascending source id.
* products: one row per trimmed product name, attributes likewise; candidates with
  a negative price or a status other than 0/1 are quarantined; numbered 1..N in
  code-point order of name.
* orders: one row per accepted line, numbered in file order; refused lines carry
  the first reason that applies (no_customer, no_product, error).
* shipping_details: at most one row per order, from the same line; rows with bad
  delivery fields are quarantined while the order stays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.functions.cleaning import (
    ident,
    integer_sql,
    money_sql,
    present,
    present_sql,
    product_key_sql,
    product_key,
    read_double,
    read_integer,
    read_money,
)
from shipshape.functions.dates import year_month
from shipshape.operators.dedupe import distinct_rows, first_present
from shipshape.operators.joins import lookup_join
from shipshape.operators.keys import assign_dense_ids, assign_dense_ids_counted, dense_ids_in_place
from shipshape.schema import (
    CUSTOMERS_SCHEMA,
    EXPORT_COLUMNS,
    LINE_KEY,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
    SHIPPING_SCHEMA,
)
from shipshape.session import broadcast_row_limit, checkpoint, range_partitions

CUSTOMER_TEXT = [
    "customer_fname", "customer_lname", "customer_email", "customer_segment",
    "customer_city", "customer_state", "customer_country", "customer_zipcode",
    "customer_street",
]
CUSTOMER_ATTRS = CUSTOMER_TEXT + ["latitude", "longitude"]
PRODUCT_ATTRS = [
    "product_card_id", "category_name", "department_name", "product_price",
    "product_description", "product_image", "product_status",
]
ORDER_TEXT = [
    "order_status", "market", "order_region", "order_country", "order_city",
    "order_state", "order_zipcode",
]
SHIPPING_FIELDS = [
    "shipping_date", "shipping_mode", "days_for_shipping_real",
    "days_for_shipment_scheduled", "delivery_status", "late_delivery_risk",
]

# Value rules per table: (rule name, condition that breaks it). A null value passes.
def customer_rules() -> list[tuple[str, Column]]:
    return []


def product_rules() -> list[tuple[str, Column]]:
    return [
        ("price_not_negative", F.col("product_price") < 0),
        ("status_is_flag", ~F.col("product_status").isin(0, 1)),
    ]


def order_rules() -> list[tuple[str, Column]]:
    return [
        ("quantity_positive", F.col("order_quantity") <= 0),
        ("sales_not_negative", F.col("sales") < 0),
    ]


def shipping_rules() -> list[tuple[str, Column]]:
    return [
        ("real_days_not_negative", F.col("days_for_shipping_real") < 0),
        ("scheduled_days_not_negative", F.col("days_for_shipment_scheduled") < 0),
        ("late_flag_is_flag", ~F.col("late_delivery_risk").isin(0, 1)),
    ]


# Not-null rules per table, by column.
NOT_NULL_RULES = {
    "customers": [("fname_not_null", "customer_fname"), ("lname_not_null", "customer_lname"),
                  ("email_not_null", "customer_email")],
    "products": [("name_not_null", "product_name")],
    "orders": [("item_id_not_null", "order_item_id"), ("date_not_null", "order_date")],
    "shipping_details": [],
}
VALUE_RULES = {
    "customers": customer_rules,
    "products": product_rules,
    "orders": order_rules,
    "shipping_details": shipping_rules,
}


def breaks_any(rules: list[tuple[str, Column]]) -> Column:
    """True when a row breaks at least one rule; a rule on a null value passes."""
    out = F.lit(False)
    for _, broken in rules:
        out = out | F.coalesce(broken, F.lit(False))
    return out


@dataclass
class Star:
    """The four star tables plus what the build set aside."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    shipping_details: DataFrame
    rejected_lines: DataFrame
    product_quarantine: DataFrame
    fact_lines: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "orders": self.orders,
            "shipping_details": self.shipping_details,
        }


# -- customers -------------------------------------------------------------------------

def source_customer_id(c: Column | str = "customer_id") -> Column:
    """The export's customer id read as a number truncated toward zero."""
    return read_integer(c)


def customer_lines(staging: DataFrame) -> DataFrame:
    """Per line: source customer id (lines without one dropped) and present attributes."""
    return (
        staging.select(
            source_customer_id().alias("source_customer_id"),
            *[present(c).alias(c) for c in CUSTOMER_ATTRS],
            *LINE_KEY,
        )
        .where(F.col("source_customer_id").isNotNull())
    )


def customer_candidates(staging: DataFrame) -> DataFrame:
    """One row per source customer id with first present attributes and defaults applied."""
    firsts = first_present(customer_lines(staging), ["source_customer_id"], CUSTOMER_ATTRS, LINE_KEY)
    sid = F.col("source_customer_id")
    return firsts.select(
        sid,
        F.coalesce("customer_fname", F.lit("")).alias("customer_fname"),
        F.coalesce("customer_lname", F.lit("")).alias("customer_lname"),
        F.coalesce("customer_email",
                   F.concat(F.lit("customer_"), sid.cast("string"), F.lit("@placeholder.com"))
                   ).alias("customer_email"),
        *CUSTOMER_TEXT[3:],
        read_double("latitude").alias("latitude"),
        read_double("longitude").alias("longitude"),
    )


def build_customers_counted(staging: DataFrame) -> tuple[DataFrame, int]:
    """Customer dimension numbered 1..N by ascending source id, and N."""
    numbered, rows = assign_dense_ids_counted(customer_candidates(staging), ["source_customer_id"],
                                              "customer_id")
    return numbered.select(*CUSTOMERS_SCHEMA.fieldNames()), rows


def build_customers(staging: DataFrame) -> DataFrame:
    """Customer dimension numbered 1..N by ascending source id."""
    return build_customers_counted(staging)[0]


# -- products --------------------------------------------------------------------------

def product_candidates(staging: DataFrame) -> DataFrame:
    """One candidate per trimmed product name with first present attributes, typed."""
    lines = (
        staging.select(
            product_key("product_name").alias("product_name"),
            *[present(c).alias(c) for c in PRODUCT_ATTRS],
            *LINE_KEY,
        )
        .where(F.col("product_name").isNotNull())
    )
    firsts = first_present(lines, ["product_name"], PRODUCT_ATTRS, LINE_KEY)
    return firsts.select(
        "product_name",
        read_integer("product_card_id", "int").alias("product_card_id"),
        "category_name",
        "department_name",
        read_money("product_price").alias("product_price"),
        "product_description",
        "product_image",
        read_integer("product_status", "int").alias("product_status"),
    )


def split_products_counted(candidates: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """(listed products numbered by name, quarantined candidates, number listed)."""
    rules = product_rules()
    bad = breaks_any(rules)
    reason = F.when(F.coalesce(rules[0][1], F.lit(False)), F.lit(rules[0][0])) \
        .otherwise(F.lit(rules[1][0]))
    listed, rows = assign_dense_ids_counted(candidates.where(~bad), ["product_name"], "product_id")
    quarantined = candidates.where(bad).withColumn("reason", reason)
    return listed.select(*PRODUCTS_SCHEMA.fieldNames()), quarantined, rows


def split_products(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(listed products numbered by name, quarantined candidates with their reason)."""
    rules = product_rules()
    bad = breaks_any(rules)
    reason = F.when(F.coalesce(rules[0][1], F.lit(False)), F.lit(rules[0][0])) \
        .otherwise(F.lit(rules[1][0]))
    listed = assign_dense_ids(candidates.where(~bad), ["product_name"], "product_id")
    quarantined = candidates.where(bad).withColumn("reason", reason)
    return listed.select(*PRODUCTS_SCHEMA.fieldNames()), quarantined


# -- orders and shipping ---------------------------------------------------------------

def line_fields(lines: DataFrame) -> DataFrame:
    """Parse the columns the fact and shipping tables need, keeping the raw export fields."""
    return lines.selectExpr(
        *LINE_KEY,
        "received_at",
        f"{integer_sql(ident('customer_id'))} AS source_customer_id",
        f"{product_key_sql(ident('product_name'))} AS product_key",
        f"{integer_sql(ident('order_item_id'))} AS _item_id",
        f"{present_sql(ident('order_date_dateorders'))} AS _order_date",
        f"{integer_sql(ident('order_item_quantity'), 'INT')} AS _quantity",
        f"{money_sql(ident('sales_per_customer'))} AS _sales",
        f"{money_sql(ident('order_item_discount'))} AS _discount",
        f"{money_sql(ident('order_profit_per_order'))} AS _profit",
        *[f"{ident(c)} AS raw_{c}" for c in EXPORT_COLUMNS],
    )


def order_reason() -> Column:
    """First reason that refuses a line for the orders table, or null when accepted."""
    error = (
        F.col("_item_id").isNull()
        | F.col("_order_date").isNull()
        | F.coalesce(F.col("_quantity") <= 0, F.lit(False))
        | F.coalesce(F.col("_sales") < 0, F.lit(False))
    )
    return (
        F.when(F.col("customer_id").isNull(), F.lit("no_customer"))
        .when(F.col("product_id").isNull(), F.lit("no_product"))
        .when(error, F.lit("error"))
    )


def fact_candidates(staging: DataFrame, customers: DataFrame, products: DataFrame,
                    customer_rows: int | None = None, product_rows: int | None = None) -> DataFrame:
    """Every distinct line with its surrogate keys and the reason it is refused, if any."""
    lines = line_fields(distinct_rows(staging, LINE_KEY))
    product_keys = products.select(F.col("product_name").alias("product_key"), "product_id")
    customer_keys = customers.select("source_customer_id", "customer_id")
    joined = lookup_join(lines, product_keys, "product_key", lookup_rows=product_rows)
    joined = lookup_join(joined, customer_keys, "source_customer_id", lookup_rows=customer_rows)
    return joined.withColumn("reason", order_reason())


def orders_from(accepted: DataFrame) -> DataFrame:
    """Fact rows from numbered accepted lines."""
    return accepted.select(
        "order_id",
        F.col("_item_id").alias("order_item_id"),
        "customer_id",
        "product_id",
        F.col("raw_order_date_dateorders").alias("order_date"),
        F.col("raw_order_date_dateorders").alias("order_date_dateorders"),
        year_month("raw_order_date_dateorders").alias("year_month"),
        F.col("_quantity").alias("order_quantity"),
        F.col("_sales").alias("sales"),
        F.col("_discount").alias("discount"),
        F.col("_profit").alias("profit_per_order"),
        *[F.col("raw_" + c).alias(c) for c in ORDER_TEXT],
    )


def shipping_candidates(accepted: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One shipping candidate per fact row, from the same line (a projection, no shuffle)."""
    return accepted.select(
        *LINE_KEY,
        *(extra or []),
        "order_id",
        F.col("raw_shipping_date_dateorders").alias("shipping_date"),
        F.col("raw_shipping_mode").alias("shipping_mode"),
        read_integer("raw_days_for_shipping_real", "int").alias("days_for_shipping_real"),
        read_integer("raw_days_for_shipment_scheduled", "int").alias("days_for_shipment_scheduled"),
        F.col("raw_delivery_status").alias("delivery_status"),
        read_integer("raw_late_delivery_risk", "int").alias("late_delivery_risk"),
    )


def _rejected(rows: DataFrame, table: str, reason: Column) -> DataFrame:
    with_reason = rows.withColumn("_reason", reason)
    return with_reason.selectExpr(
        f"'{table}' AS table_name", *LINE_KEY, "_reason AS reason", "received_at",
        *[f"raw_{c} AS {c}" for c in EXPORT_COLUMNS])


# Raw export fields the fact and shipping tables keep as text.
_CARRIED_RAW = ["order_date_dateorders", *ORDER_TEXT, "shipping_date_dateorders", "shipping_mode",
                "days_for_shipping_real", "days_for_shipment_scheduled", "delivery_status",
                "late_delivery_risk"]
_PARSED = ["source_customer_id", "customer_id", "product_id", "_item_id", "_order_date",
           "_quantity", "_sales", "_discount", "_profit"]


# What a line needs on its way to the fact and shipping tables.
_NARROW = [*LINE_KEY, *_PARSED, *["raw_" + c for c in _CARRIED_RAW]]


def _ranged_lines(staging: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted distinct lines in file-order ranges, with product keys, checkpointed.

    Lines are range-partitioned on (src_file, src_line) once: that partitioning
    also serves the deduplication (no second exchange), and after sorting within
    ranges the checkpoint holds the lines in file order, so facts can be numbered
    in place. The product lookup is a broadcast join, which keeps the partitioning.
    Every readable customer id is in the customer table, so 'no_customer' is
    decided from the id alone and the customer key is joined after numbering.
    """
    ranged = staging.repartitionByRange(range_partitions(staging.sparkSession), *LINE_KEY)
    lines = line_fields(distinct_rows(ranged, LINE_KEY))
    product_keys = products.select(F.col("product_name").alias("product_key"), "product_id")
    joined = lines.join(F.broadcast(product_keys), "product_key", "left") \
        .withColumn("customer_id", F.col("source_customer_id"))
    return checkpoint(joined.where(order_reason().isNull()).select(*_NARROW).sortWithinPartitions(*LINE_KEY))


def refused_lines(staging: DataFrame, product_quarantine: DataFrame) -> DataFrame:
    """Every table's refused lines with their reason and whole export row.

    Whether a line is refused shows in the line itself and in the quarantined product
    names, so only refused lines, not the whole wide export, are shuffled.
    """
    names = product_quarantine.select(F.col("product_name").alias("product_key"), F.lit(True).alias("_refused"))
    lines = lookup_join(line_fields(staging), names, "product_key") \
        .withColumn("customer_id", F.col("source_customer_id")) \
        .withColumn("product_id", F.when(F.col("_refused").isNull(), F.col("product_key"))) \
        .withColumn("reason", order_reason()).withColumn("order_id", F.lit(0))
    checked = shipping_candidates(lines, extra=["reason", "received_at", *["raw_" + c for c in EXPORT_COLUMNS]])
    refused = distinct_rows(checked.where(F.col("reason").isNotNull() | breaks_any(shipping_rules())), LINE_KEY)
    entry = lambda table, reason: F.struct(F.lit(table).alias("table_name"), reason.alias("reason"))
    entries = F.when(F.col("reason").isNull(), F.array(entry("shipping_details", F.lit("error")))).otherwise(
        F.array(entry("orders", F.col("reason")), entry("shipping_details", F.lit("no_order"))))
    return refused.withColumn("_entry", F.explode(entries)).selectExpr(
        "_entry.table_name", *LINE_KEY, "_entry.reason", "received_at", *[f"raw_{c} AS {c}" for c in EXPORT_COLUMNS])


def build_star(staging: DataFrame) -> Star:
    """Build the four star tables and the quarantine from the staged export.

    Materialized steps: the numbered dimensions, the accepted lines (only the fields that
    the fact and shipping tables keep) and, when the product lookup cannot be broadcast,
    the numbered facts. The quarantine is filtered from the export itself.
    """
    customers, customer_rows = build_customers_counted(staging)
    products, product_quarantine, product_rows = split_products_counted(
        checkpoint(product_candidates(staging)))
    customer_keys = customers.select("source_customer_id", "customer_id")

    if product_rows <= broadcast_row_limit(staging.sparkSession):
        accepted_lines = _ranged_lines(staging, products).drop("customer_id")
        numbered, _ = dense_ids_in_place(accepted_lines, "order_id")
    else:
        candidates = fact_candidates(staging, customers, products, customer_rows, product_rows)
        accepted_lines = checkpoint(candidates.where(F.col("reason").isNull()).select(*_NARROW)).drop("customer_id")
        numbered = assign_dense_ids(accepted_lines, LINE_KEY, "order_id")

    # Shipping ids follow order ids, which follow the ranges the facts were numbered
    # in, so the shipping rows are numbered in place without another shuffle.
    ship = shipping_candidates(numbered)
    shipping, _ = dense_ids_in_place(ship.where(~breaks_any(shipping_rules())), "shipping_id")
    accepted = lookup_join(numbered, customer_keys, "source_customer_id", lookup_rows=customer_rows)
    return Star(
        customers=customers,
        products=products,
        orders=orders_from(accepted),
        shipping_details=shipping.select(*SHIPPING_SCHEMA.fieldNames()),
        rejected_lines=refused_lines(staging, product_quarantine),
        product_quarantine=product_quarantine,
        fact_lines=numbered.select("order_id", *LINE_KEY),
    )


def skip_summary(rejected_lines: DataFrame) -> DataFrame:
    """Refused lines per table and reason."""
    return (rejected_lines.groupBy("table_name", "reason")
            .agg(F.count(F.lit(1)).alias("row_count")))


def rejected_line_keys(rejected_lines: DataFrame) -> DataFrame:
    """The quarantine as (table_name, src_file, src_line, reason)."""
    return rejected_lines.select("table_name", *LINE_KEY, "reason")

