"""Referential integrity and customer-identity rules over a built star.

Parquet tables do not enforce foreign keys or uniqueness, so these rules run as
jobs: anti-joins find orphans, semi/anti-joins cascade a deletion down the
customer or product -> order -> shipping chain, and grouped minima decide which customer keeps
a shared e-mail address. Grouping by e-mail folds a heavily shared address (such as
a masked one) in the map-side partial aggregate, and the join back to customers
splits such hot addresses off before shuffling.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions.cleaning import trim_space
from shipshape.operators.dedupe import first_present
from shipshape.operators.joins import lookup_join
from shipshape.operators.keys import assign_dense_ids
from shipshape.operators.star import CUSTOMER_ATTRS, Star

# (child table, child id column, foreign key, parent table)
FOREIGN_KEYS = [
    ("orders", "order_id", "customer_id", "customers"),
    ("orders", "order_id", "product_id", "products"),
    ("shipping_details", "shipping_id", "order_id", "orders"),
]


def find_orphans(star: Star) -> DataFrame:
    """One row per broken reference: child_table, child_id, foreign_key, parent_id."""
    tables = star.tables()
    parts = []
    for child, child_id, fk, parent in FOREIGN_KEYS:
        parent_ids = tables[parent].select(fk)
        broken = tables[child].select(child_id, fk).join(parent_ids, fk, "left_anti")
        parts.append(broken.select(
            F.lit(child).alias("child_table"), F.col(child_id).alias("child_id"),
            F.lit(fk).alias("foreign_key"), F.col(fk).alias("parent_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_delete_customers(star: Star, customer_ids: DataFrame) -> Star:
    """The star without the given customers, their orders and those orders' shipping rows.

    ``customer_ids`` holds a ``customer_id`` column. Products are never removed and
    surviving rows keep their ids.
    """
    doomed = customer_ids.select("customer_id").distinct()
    return _with_orders(star, star.orders.join(doomed, "customer_id", "left_anti"),
                        customers=star.customers.join(doomed, "customer_id", "left_anti"))


def cascade_delete_products(star: Star, product_ids: DataFrame) -> Star:
    """The star without the given products, their orders and those orders' shipping rows.

    ``product_ids`` holds a ``product_id`` column. Customers are never removed and
    surviving rows keep their ids.
    """
    doomed = product_ids.select("product_id").distinct()
    return _with_orders(star, star.orders.join(doomed, "product_id", "left_anti"),
                        products=star.products.join(doomed, "product_id", "left_anti"))


def _with_orders(star: Star, orders: DataFrame, **dimensions: DataFrame) -> Star:
    """``star`` with other ``dimensions`` and only ``orders``, whose dependent rows stay."""
    kept = orders.select("order_id")
    return replace(star, orders=orders, shipping_details=star.shipping_details.join(kept, "order_id", "left_semi"),
                   fact_lines=star.fact_lines.join(kept, "order_id", "left_semi"), **dimensions)


def unique_email_customers(customers: DataFrame) -> DataFrame:
    """Customers under the unique e-mail profile: the lowest source id keeps an address.

    One row per candidate: source_customer_id, customer_email, accepted and the
    renumbered customer_id (null when refused).
    """
    owners = customers.groupBy("customer_email").agg(
        F.min("source_customer_id").alias("_owner"))
    judged = lookup_join(customers.select("source_customer_id", "customer_email"), owners,
                         "customer_email", "left")
    judged = judged.withColumn("accepted", F.col("source_customer_id") == F.col("_owner"))
    numbered = assign_dense_ids(judged.where("accepted"), ["source_customer_id"], "customer_id")
    refused = judged.where(~F.col("accepted")).withColumn("customer_id", F.lit(None).cast("bigint"))
    cols = ["source_customer_id", "customer_email", "accepted", "customer_id"]
    return numbered.select(*cols).unionByName(refused.select(*cols))


MASKED_EMAIL = "XXXXXXXXX"


def dedupe_customers_by_email(customers: DataFrame) -> DataFrame:
    """One customer per e-mail address (trimmed, lower-cased); the masked address is left out."""
    keyed = customers.where(F.col("customer_email") != MASKED_EMAIL).withColumn(
        "_key", F.lower(trim_space("customer_email")))
    attrs = [c for c in CUSTOMER_ATTRS if c != "customer_email"]
    merged = first_present(keyed, ["_key"], attrs, ["source_customer_id"])
    sizes = keyed.groupBy("_key").agg(F.min("source_customer_id").alias("source_customer_id"),
                                      F.count(F.lit(1)).alias("customers_merged"))
    return merged.join(sizes, "_key").select(
        F.col("_key").alias("customer_email"), "source_customer_id", "customers_merged", *attrs)
