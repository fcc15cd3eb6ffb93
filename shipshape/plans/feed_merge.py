"""Merge the carrier's current shipping states into the star's shipping table.

Every fact takes the current state of its order line when the feed has one
(source 'feed'), otherwise keeps its own shipping row (source 'export'), or has
no shipping fields at all (source 'none'). States for lines that no fact carries
are ignored. Both joins are equi-joins on keys of fact-sized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.operators.keys import assign_dense_ids
from shipshape.operators.star import SHIPPING_FIELDS, Star
from shipshape.schema import SHIPPING_SCHEMA


def merge_feed_states(star: Star, states: DataFrame) -> DataFrame:
    """One row per fact: order_id, source and the six shipping fields after the merge."""
    facts = star.orders.select("order_id", "order_item_id")
    feed = states.select("order_item_id", *[F.col(c).alias(f"_f_{c}") for c in SHIPPING_FIELDS],
                         F.lit(True).alias("_from_feed"))
    ship = star.shipping_details.select("order_id", *[F.col(c).alias(f"_s_{c}") for c in SHIPPING_FIELDS],
                                        F.lit(True).alias("_shipped"))
    joined = facts.join(feed, "order_item_id", "left").join(ship, "order_id", "left")
    from_feed = F.col("_from_feed").isNotNull()
    source = F.when(from_feed, F.lit("feed")).when(F.col("_shipped").isNotNull(), F.lit("export")) \
        .otherwise(F.lit("none"))
    fields = [F.when(from_feed, F.col(f"_f_{c}")).otherwise(F.col(f"_s_{c}")).alias(c)
              for c in SHIPPING_FIELDS]
    return joined.select("order_id", source.alias("source"), *fields)


def merged_shipping(star: Star, merged: DataFrame) -> DataFrame:
    """``merged`` as the star's shipping table: rows keep their ids, new ones follow on."""
    rows = merged.where(F.col("source") != "none").join(
        star.shipping_details.select("order_id", "shipping_id"), "order_id", "left")
    last = star.shipping_details.agg(F.max("shipping_id")).first()[0] or 0
    new = assign_dense_ids(rows.where(F.col("shipping_id").isNull()), ["order_id"], "_rank")
    new = new.withColumn("shipping_id", F.col("_rank") + F.lit(last))
    names = SHIPPING_SCHEMA.fieldNames()
    return rows.where(F.col("shipping_id").isNotNull()).select(*names).union(new.select(*names))
