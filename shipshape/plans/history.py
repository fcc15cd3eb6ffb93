"""How customers and months change over time: versions, restatements and cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipshape.functions.cleaning import present
from shipshape.functions.dates import order_timestamp
from shipshape.functions.measures import pct2, ratio2
from shipshape.operators.dedupe import distinct_rows
from shipshape.operators.ranking import attach_totals
from shipshape.operators.star import Star, source_customer_id
from shipshape.schema import LINE_KEY
from shipshape.session import checkpoint

VERSIONED = ["customer_segment", "customer_city", "customer_state", "customer_country"]


def customer_history(staging: DataFrame) -> DataFrame:
    """Every version of a customer's segment and home, with the time it holds and its lines.

    An attribute keeps its last known value until a later line gives another one. Lines of one
    order time are one moment; moments with equal values in a row are one version.

    Moments are worked on per customer and calendar month, and what a month hands on to the
    next comes from one row per customer and month. So an account that holds a large share of
    all lines is spread over as many tasks as it has months.
    """
    customer, month = "source_customer_id", "_month"
    lines = distinct_rows(staging.select(*LINE_KEY, "customer_id", "order_date_dateorders", *VERSIONED), LINE_KEY).select(
        *LINE_KEY, source_customer_id().alias(customer), order_timestamp(present("order_date_dateorders")).alias("at"),
        *[present(c).alias(c) for c in VERSIONED]).where(F.col(customer).isNotNull() & F.col("at").isNotNull())
    newest = lambda c, *order: F.max(F.when(F.col(c).isNotNull(), F.struct(*order, c)))[c].alias(c)
    moments = lines.groupBy(customer, F.trunc(F.col("at").cast("date"), "month").alias(month), "at").agg(
        *[newest(c, *LINE_KEY) for c in VERSIONED], F.count(F.lit(1)).alias("lines"))
    moments = checkpoint(moments)

    earlier = Window.partitionBy(customer).orderBy(month)
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    months = moments.groupBy(customer, month).agg(*[newest(c, "at") for c in VERSIONED])
    carried = months.select(customer, month, F.row_number().over(earlier).alias("_nth"),
                            *[F.last(c, ignorenulls=True).over(before).alias(f"_{c}") for c in VERSIONED])
    within = Window.partitionBy(customer, month).orderBy("at")
    states = moments.join(carried, [customer, month]).select(
        customer, month, "at", "lines", "_nth", *[f"_{c}" for c in VERSIONED],
        *[F.coalesce(F.last(c, ignorenulls=True).over(within), F.col(f"_{c}")).alias(c) for c in VERSIONED])
    first = F.row_number().over(within) == 1
    changed = F.lit(False)
    for c in VERSIONED:
        previous = F.when(first, F.col(f"_{c}")).otherwise(F.lag(c).over(within))
        changed = changed | ~F.col(c).eqNullSafe(previous)
    starts = (changed | (first & (F.col("_nth") == 1))).cast("int")
    marked = checkpoint(states.select(customer, month, "at", "lines", *VERSIONED, starts.alias("_starts")))

    begun = marked.groupBy(customer, month).agg(F.sum("_starts").alias("_n")).select(
        customer, month, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    version = (F.col("_before") + F.sum("_starts").over(within)).cast("int")
    versions = marked.join(begun, [customer, month]).withColumn("version", version) \
        .groupBy(customer, "version", *VERSIONED).agg(F.min("at").alias("valid_from"), F.sum("lines").alias("lines"))
    following = versions.select(customer, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, [customer, "version"], "left").select(
        customer, "version", *VERSIONED, "valid_from", "valid_to", "lines")


def _month_start(year_month: Column | str) -> Column:
    return F.to_date(F.concat(F.col(year_month) if isinstance(year_month, str) else year_month, F.lit("-01")))


def _months(first: Column, last: Column) -> Column:
    """The first days of all calendar months between two, both included; none if they are swapped."""
    return F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))


def month_restatement(staging: DataFrame, star: Star) -> DataFrame:
    """What was known of each month's orders at the end of every month since.

    A fact is known from the month in which its line arrived, or from its order month on if the
    line arrived even earlier.
    """
    arrivals = distinct_rows(staging.select(*LINE_KEY, "received_at"), LINE_KEY)
    facts = star.orders.where(F.col("year_month").isNotNull()).select(
        "order_id", "year_month", "sales", "profit_per_order").join(star.fact_lines, "order_id").join(arrivals, LINE_KEY)
    arrived = F.trunc(F.col("received_at").cast("date"), "month")
    placed = _month_start("year_month")
    sums = checkpoint(facts.groupBy(placed.alias("order_month"), arrived.alias("arrived")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sales").alias("revenue"), F.sum("profit_per_order").alias("profit")))
    # From here on there is at most a row per pair of calendar months.
    known = sums.groupBy("order_month", F.greatest("order_month", "arrived").alias("as_of")).agg(
        *[F.sum(c).alias(c) for c in ("orders", "revenue", "profit")])
    last = sums.agg(F.max("arrived").alias("_last"))
    grid = attach_totals(sums.select("order_month").distinct(), last).select(
        "order_month", F.explode(_months(F.col("order_month"), F.col("_last"))).alias("as_of"))
    so_far = Window.partitionBy("order_month").orderBy("as_of")
    rows = grid.join(known, ["order_month", "as_of"], "left").select(
        "order_month", "as_of", F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("orders"),
        *[F.sum(c).over(so_far).cast("decimal(28,2)").alias(c) for c in ("revenue", "profit")])
    final = F.last("revenue").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.select(F.date_format("order_month", "yyyy-MM").alias("order_month"),
                       F.date_format("as_of", "yyyy-MM").alias("as_of_month"), "orders", "revenue", "profit",
                       pct2("revenue", final).alias("known_pct"))


def cohort_retention(star: Star) -> DataFrame:
    """Customers by the month of their first purchase: who buys again, and what they have spent so far."""
    bought = star.orders.where(F.col("year_month").isNotNull()).groupBy(
        "customer_id", _month_start("year_month").alias("month")).agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    # A customer has at most a row per calendar month here.
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    active = checkpoint(bought.withColumn("cohort", cohort).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("revenue")))
    last = active.agg(F.max("month").alias("_last"))
    cohorts = active.where(F.col("cohort") == F.col("month")).select("cohort", F.col("active_customers").alias("cohort_size"))
    grid = attach_totals(cohorts, last).select(
        "cohort", "cohort_size", F.explode(_months(F.col("cohort"), F.col("_last"))).alias("month"))
    since = Window.partitionBy("cohort").orderBy("month")
    rows = grid.join(active, ["cohort", "month"], "left").select(
        "cohort", "month", "cohort_size", F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    return rows.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"), "cohort_size", "active_customers",
        pct2("active_customers", "cohort_size").alias("retention_pct"), "revenue",
        ratio2(F.sum("revenue").over(since), F.col("cohort_size")).alias("lifetime_value"))
