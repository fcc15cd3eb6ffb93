"""Load delivered files into an existing star without changing any existing id.

Files are taken in ascending modified time, then path. A file whose bytes equal a
file loaded before is a duplicate; a file with no records is empty; the rest are
loaded. All new files of one run are applied together, which gives the same star
as applying them one by one:

* customers and products already in the star keep their ids and values; an
  attribute still null takes the first present value of the loaded files in load
  order. New customers (products) are numbered after the current maximum id, by
  the file they first appear in and then by source id (product name).
* each loaded record is a new line after all earlier lines; the fact and shipping
  rules of the full build apply, and new order and shipping ids continue after
  the current maxima in file order and order-id order.

The caller commits the new rows, the merged dimensions and the updated load log
as one snapshot, so a rerun or a restart after a stop never loads a file twice,
and a load writes only what it adds plus the two dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions.cleaning import present, product_key, read_double, read_integer, read_money
from shipshape.operators.dedupe import first_present
from shipshape.operators.joins import lookup_join
from shipshape.operators.keys import assign_dense_ids, dense_ids_in_place
from shipshape.operators.star import (
    CUSTOMER_ATTRS,
    CUSTOMER_TEXT,
    PRODUCT_ATTRS,
    Star,
    _rejected,
    breaks_any,
    customer_lines,
    product_rules,
    shipping_rules,
    line_fields,
    order_reason,
    orders_from,
    shipping_candidates,
)
from shipshape.schema import CUSTOMERS_SCHEMA, EXPORT_COLUMNS, LINE_KEY, PRODUCTS_SCHEMA, SHIPPING_SCHEMA
from shipshape.session import checkpoint
from shipshape.sources.drops import aligned, drop_records, quarantined
from shipshape.sources.landing import as_staging

LOG_COLUMNS = ["path", "content_hash", "modified_at", "status", "records", "orders_added",
               "shipping_added", "customers_added", "products_added"]
SEQ = "_seq"


@dataclass
class LoadResult:
    """What one load adds to the star and what it replaces.

    ``appended`` holds the new rows of the fact, shipping, quarantine and line-map
    tables; ``replaced`` holds the two dimensions and the product quarantine after
    the merge, and the updated load log.
    """

    appended: dict[str, DataFrame]
    replaced: dict[str, DataFrame]


def _max_id(df: DataFrame, col: str) -> int:
    return df.agg(F.max(col)).first()[0] or 0


def new_records(drops: DataFrame, log: DataFrame | None) -> DataFrame:
    """Parsed records of every delivered file not in the log, also malformed ones."""
    files = drops if log is None else drops.join(log.select("path"), "path", "left_anti")
    return checkpoint(drop_records(files))


def plan_files(drops: DataFrame, log: DataFrame | None, records: DataFrame) -> DataFrame:
    """Files not in the log, in load order (``_seq``), with record counts and status."""
    files = drops.select("path", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
                         F.sha2("content", 256).alias("content_hash"), "content")
    if log is not None:
        files = files.join(log.select("path"), "path", "left_anti")
    counts = records.groupBy("path").agg(F.count(F.lit(1)).alias("records"))
    files = files.drop("content").join(counts, "path", "left") \
        .withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint"))
    files = assign_dense_ids(files, ["modified_at", "path"], SEQ)
    # A file is a duplicate when the same bytes were loaded before: in an earlier run
    # (the log) or earlier in this run (identical bytes give identical records).
    first = files.where(F.col("records") > 0).groupBy("content_hash").agg(F.min(SEQ).alias("_first"))
    status = (F.when(F.col("_loaded_before").isNotNull(), F.lit("duplicate"))
              .when(F.col("records") == 0, F.lit("empty"))
              .when(F.col("_first") < F.col(SEQ), F.lit("duplicate"))
              .otherwise(F.lit("loaded")))
    planned = files.join(first, "content_hash", "left")
    if log is not None:
        loaded = log.where(F.col("status") == "loaded").select(
            "content_hash", F.lit(True).alias("_loaded_before")).distinct()
        planned = planned.join(loaded, "content_hash", "left")
    else:
        planned = planned.withColumn("_loaded_before", F.lit(None).cast("boolean"))
    return planned.withColumn("status", status).drop("_first", "_loaded_before")


def new_lines(drops: DataFrame, planned: DataFrame, records: DataFrame) -> DataFrame:
    """Staging-shaped rows of the loaded files, with each file's load sequence."""
    loaded = planned.where(F.col("status") == "loaded").select("path", SEQ)
    files = drops.select("path", "modified_at").join(loaded.select("path"), "path", "left_semi")
    rows = as_staging(records.join(loaded.select("path"), "path", "left_semi"), files)
    return rows.join(loaded, F.col("src_file") == F.col("path")).drop("path")


def _merge_customers(customers: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    keyed = customer_lines(lines.drop(SEQ)).join(
        lines.select(*LINE_KEY, SEQ), LINE_KEY)
    firsts = first_present(keyed, ["source_customer_id"], CUSTOMER_ATTRS, [SEQ, "src_line"])
    first_seq = keyed.groupBy("source_customer_id").agg(F.min(SEQ).alias("first_seq"))
    firsts = firsts.join(first_seq, "source_customer_id")
    new_vals = firsts.select("source_customer_id", *[F.col(c).alias(f"_n_{c}") for c in CUSTOMER_ATTRS])
    old = customers.join(new_vals, "source_customer_id", "left").select(
        "customer_id", "source_customer_id",
        *[F.coalesce(F.col(c), F.col(f"_n_{c}")).alias(c) for c in CUSTOMER_TEXT],
        *[F.coalesce(F.col(c), read_double(f"_n_{c}")).alias(c) for c in ("latitude", "longitude")],
    )
    fresh = firsts.join(customers.select("source_customer_id"), "source_customer_id", "left_anti")
    sid = F.col("source_customer_id")
    fresh = fresh.select(
        sid, "first_seq",
        F.coalesce("customer_fname", F.lit("")).alias("customer_fname"),
        F.coalesce("customer_lname", F.lit("")).alias("customer_lname"),
        F.coalesce("customer_email",
                   F.concat(F.lit("customer_"), sid.cast("string"), F.lit("@placeholder.com"))
                   ).alias("customer_email"),
        *CUSTOMER_TEXT[3:],
        read_double("latitude").alias("latitude"), read_double("longitude").alias("longitude"))
    base = _max_id(customers, "customer_id")
    fresh = assign_dense_ids(fresh, ["first_seq", "source_customer_id"], "_rank") \
        .withColumn("customer_id", F.col("_rank") + F.lit(base))
    merged = old.select(*CUSTOMERS_SCHEMA.fieldNames()).unionByName(
        fresh.select(*CUSTOMERS_SCHEMA.fieldNames()))
    return merged, fresh.groupBy("first_seq").agg(F.count(F.lit(1)).alias("customers_added"))


def _typed_products(firsts: DataFrame) -> DataFrame:
    return firsts.select(
        "product_name", "first_seq",
        read_integer("product_card_id", "int").alias("product_card_id"),
        "category_name", "department_name",
        read_money("product_price").alias("product_price"),
        "product_description", "product_image",
        read_integer("product_status", "int").alias("product_status"))


def _merge_products(products: DataFrame, quarantine: DataFrame,
                    lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    keyed = lines.select(product_key("product_name").alias("product_name"),
                         *[present(c).alias(c) for c in PRODUCT_ATTRS],
                         *LINE_KEY, SEQ).where(F.col("product_name").isNotNull())
    firsts = first_present(keyed, ["product_name"], PRODUCT_ATTRS, [SEQ, "src_line"])
    first_seq = keyed.groupBy("product_name").agg(F.min(SEQ).alias("first_seq"))
    typed = _typed_products(firsts.join(first_seq, "product_name"))
    new_vals = typed.select("product_name", *[F.col(c).alias(f"_n_{c}") for c in PRODUCT_ATTRS])
    old = products.join(new_vals, "product_name", "left").select(
        "product_id", "product_name",
        *[F.coalesce(F.col(c), F.col(f"_n_{c}")).alias(c) for c in PRODUCT_ATTRS])
    known = products.select("product_name").unionByName(quarantine.select("product_name"))
    fresh = typed.join(known, "product_name", "left_anti")
    rules = product_rules()
    bad = breaks_any(rules)
    reason = F.when(F.coalesce(rules[0][1], F.lit(False)), F.lit(rules[0][0])) \
        .otherwise(F.lit(rules[1][0]))
    base = _max_id(products, "product_id")
    listed = assign_dense_ids(fresh.where(~bad), ["first_seq", "product_name"], "_rank") \
        .withColumn("product_id", F.col("_rank") + F.lit(base))
    refused = fresh.where(bad).withColumn("reason", reason).drop("first_seq")
    merged = old.select(*PRODUCTS_SCHEMA.fieldNames()).unionByName(
        listed.select(*PRODUCTS_SCHEMA.fieldNames()))
    added = listed.groupBy("first_seq").agg(F.count(F.lit(1)).alias("products_added"))
    return merged, quarantine.unionByName(refused.select(*quarantine.columns)), added


def load_files(star: Star, drops: DataFrame, log: DataFrame | None) -> LoadResult:
    """Apply every delivered file not yet in ``log`` to ``star``."""
    parsed = new_records(drops, log)
    records = aligned(parsed)
    planned = checkpoint(plan_files(drops, log, records))
    lines = checkpoint(new_lines(drops, planned, records))

    customers, customers_added = _merge_customers(star.customers, lines)
    customers = checkpoint(customers)
    products, quarantine, products_added = _merge_products(star.products, star.product_quarantine, lines)
    products = checkpoint(products)

    fields = line_fields(lines.drop(SEQ)).join(lines.select(*LINE_KEY, SEQ), LINE_KEY)
    product_keys = products.select(F.col("product_name").alias("product_key"), "product_id")
    joined = lookup_join(fields, product_keys, "product_key")
    joined = lookup_join(joined, customers.select("source_customer_id", "customer_id"),
                         "source_customer_id")
    candidates = checkpoint(joined.withColumn("reason", order_reason()))

    order_base = _max_id(star.orders, "order_id")
    accepted = assign_dense_ids(candidates.where(F.col("reason").isNull()), [SEQ, "src_line"], "_rank") \
        .withColumn("order_id", F.col("_rank") + F.lit(order_base)).drop("_rank", "reason")
    ship = shipping_candidates(accepted, extra=[SEQ])
    ship_bad = breaks_any(shipping_rules())
    ship_base = _max_id(star.shipping_details, "shipping_id")
    shipping, _ = dense_ids_in_place(ship.where(~ship_bad), "_rank")
    shipping = shipping.withColumn("shipping_id", F.col("_rank") + F.lit(ship_base))

    refused = candidates.where(F.col("reason").isNotNull())
    ship_errors = ship.where(ship_bad).drop(SEQ).join(
        accepted.select(*LINE_KEY, "received_at", *["raw_" + c for c in EXPORT_COLUMNS]), LINE_KEY)
    rejected = (_rejected(refused, "orders", F.col("reason"))
                .unionByName(_rejected(refused, "shipping_details", F.lit("no_order")))
                .unionByName(_rejected(ship_errors, "shipping_details", F.lit("error"))))

    per_file_orders = accepted.groupBy(SEQ).agg(F.count(F.lit(1)).alias("orders_added"))
    per_file_ship = shipping.groupBy(SEQ).agg(F.count(F.lit(1)).alias("shipping_added"))
    report = (planned
              .join(per_file_orders, SEQ, "left").join(per_file_ship, SEQ, "left")
              .join(customers_added.withColumnRenamed("first_seq", SEQ), SEQ, "left")
              .join(products_added.withColumnRenamed("first_seq", SEQ), SEQ, "left"))
    counts = ["orders_added", "shipping_added", "customers_added", "products_added"]
    report = report.select(
        "path", "content_hash", "modified_at", "status", "records",
        *[F.when(F.col("status") == "loaded", F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0))
          .cast("bigint").alias(c) for c in counts])
    new_log = report if log is None else log.select(*LOG_COLUMNS).unionByName(report.select(*LOG_COLUMNS))
    return LoadResult(
        appended={
            "orders": orders_from(accepted),
            "shipping_details": shipping.select(*SHIPPING_SCHEMA.fieldNames()),
            "rejected_lines": rejected,
            "fact_lines": accepted.select("order_id", *LINE_KEY),
            "malformed_records": quarantined(parsed).join(
                planned.where(F.col("status") != "duplicate").select("path"), "path", "left_semi"),
        },
        replaced={
            "customers": customers,
            "products": products,
            "product_quarantine": quarantine,
            "load_log": new_log.select(*LOG_COLUMNS),
        },
    )
