"""Products that are bought together, with support, confidence and lift.

An order's products are compared in blocks: products of one block with each other, and those
of every two blocks. Most orders are a single small block. An order with very many products
becomes many pairs of blocks, which different tasks compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.functions.cleaning import read_integer
from shipshape.operators.dedupe import distinct_rows
from shipshape.operators.joins import lookup_join
from shipshape.operators.ranking import attach_totals
from shipshape.operators.star import Star
from shipshape.schema import LINE_KEY
from shipshape.session import checkpoint

#: Products of one order that are compared by one task at a time.
BLOCK = 200


def basket_items(staging: DataFrame, star: Star) -> DataFrame:
    """The different products of each order of the shop: basket, product_id.

    A basket is the export's own order number; facts without a readable one are left out.
    """
    numbers = distinct_rows(staging.select(*LINE_KEY, "order_id"), LINE_KEY).select(
        *LINE_KEY, read_integer("order_id").alias("basket")).where("basket is not null")
    return (star.fact_lines.join(numbers, LINE_KEY)
            .join(star.orders.select("order_id", "product_id"), "order_id")
            .select("basket", "product_id").distinct())


def _pairs(items: Column) -> Column:
    """All pairs of a group's items that this group has to compare, the smaller product first."""
    ours = lambda x, y: (y["product_id"] > x["product_id"]) & (
        (F.col("first") == F.col("second")) | (x["block"] != y["block"]))
    return F.flatten(F.transform(items, lambda x: F.transform(
        F.filter(items, lambda y: ours(x, y)),
        lambda y: F.struct(x["product_id"].alias("product_a"), y["product_id"].alias("product_b")))))


def pair_counts(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """In how many baskets two products lie together: product_a < product_b, orders_together.

    ``items`` holds each product of a basket once: basket, product_id.
    """
    sizes = items.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = items.join(sizes, "basket").withColumn(
        "block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    # A product meets those of its own block and of every other one.
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = met.groupBy("basket", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")) \
        .agg(F.collect_list(F.struct("block", "product_id")).alias("items")).where(F.size("items") > 1)
    return groups.select(F.explode(_pairs(F.col("items"))).alias("_p")).groupBy("_p.product_a", "_p.product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))


def bought_together(staging: DataFrame, star: Star) -> DataFrame:
    """Every pair of products that share an order, with its confidence both ways and its lift.

    Lift is how much more often the two meet than they would if orders picked them independently.
    """
    items = checkpoint(basket_items(staging, star))
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    every = items.agg(F.countDistinct("basket").alias("_baskets"))
    pairs = pair_counts(items)
    for side in ("a", "b"):
        pairs = lookup_join(pairs, sold.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    together, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return attach_totals(pairs, every).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (together / a).alias("confidence_ab"), (together / b).alias("confidence_ba"),
        (together * F.col("_baskets") / (a * b)).alias("lift"))
