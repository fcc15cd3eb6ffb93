"""Runnable jobs: each takes a SparkSession and a folder of input tables.

``source_dir`` holds the raw inputs as Parquet tables named ``order_lines``,
``order_drops`` and ``shipment_updates``. Jobs that need the star build it once
and store it below the session's checkpoint folder (see ``plans.warehouse``).
Every job returns a DataFrame; jobs with side effects (writing tables, exports,
streams) perform them before returning their report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators import star as star_ops
from shipshape.plans import (
    approx,
    associations,
    baskets,
    classifier,
    drilldown,
    feed_merge,
    forecast,
    history,
    quality,
    reports,
    segments,
    summaries,
    views,
)
from shipshape.plans import staging_views as staging_views_mod
from shipshape.operators import incremental, integrity
from shipshape.sources import csv_folder, drops, export, landing, store
from shipshape.sources.store import write_star
from shipshape.plans.warehouse import (
    drops_for,
    ensure_star,
    feed_workspace,
    staging_for,
    star_for,
    workspace,
)
from shipshape.sources.staging import table_path
from shipshape.streaming import feed as feed_stream
from shipshape.streaming import landing as landing_stream
from shipshape.streaming import overdue
from shipshape.sources.store import read_star


# -- star tables -----------------------------------------------------------------------

def build_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store the star; one row per table with stored and refused rows."""
    from shipshape.operators.star import build_star as build
    from shipshape.plans.warehouse import forget, input_fingerprint, star_location
    from shipshape.sources.staging import table_path
    from shipshape.sources.store import write_star

    staging = staging_for(spark, source_dir)
    target = star_location(spark, source_dir, input_fingerprint(
        spark.read.parquet(table_path(source_dir, "order_lines"))))
    write_star(build(staging), target)
    forget(spark, source_dir)
    return summaries.build_report(read_star(spark, target))


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_for(spark, source_dir).customers


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_for(spark, source_dir).products


def order_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = star_for(spark, source_dir).orders
    return orders.select(*star_ops.ORDERS_SCHEMA.fieldNames())


def shipping_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_for(spark, source_dir).shipping_details


def rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_ops.rejected_line_keys(star_for(spark, source_dir).rejected_lines)


def skip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_ops.skip_summary(star_for(spark, source_dir).rejected_lines)


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.table_counts(star_for(spark, source_dir))


def business_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.business_metrics(star_for(spark, source_dir))


def delivery_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.delivery_metrics(star_for(spark, source_dir))


def kpi_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.kpi_cards(star_for(spark, source_dir))


# -- views -----------------------------------------------------------------------------

def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.executive_kpis(star_for(spark, source_dir))


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.delivery_performance(star_for(spark, source_dir))


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.product_sales(star_for(spark, source_dir))


def customer_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.customer_analysis(star_for(spark, source_dir))


def geographic_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.geographic_sales(star_for(spark, source_dir))


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.category_performance(star_for(spark, source_dir))


def order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.order_details(star_for(spark, source_dir))


def register_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the seven views by name and report the rows each returns in SQL."""
    names = views.register_views(star_for(spark, source_dir))
    return views.view_row_counts(spark, names)


# -- dashboard reports -----------------------------------------------------------------


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_trend(star_for(spark, source_dir))


def delivery_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delivery_split(star_for(spark, source_dir))


def shipping_mode_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.shipping_mode_performance(star_for(spark, source_dir))


def late_by_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_by_geography(star_for(spark, source_dir))


def top_problem_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_problem_areas(star_for(spark, source_dir))


def late_rate_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_rate_matrix(star_for(spark, source_dir))


def delay_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delay_severity(star_for(spark, source_dir))


def category_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_contribution(star_for(spark, source_dir))


def department_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.department_concentration(star_for(spark, source_dir))


def top_category_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_category_trend(star_for(spark, source_dir))


def category_month_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_month_matrix(star_for(spark, source_dir))


def product_profit_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_profit_tiers(star_for(spark, source_dir))


def underperforming_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.underperforming_products(star_for(spark, source_dir))


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.segment_summary(star_for(spark, source_dir))


def customer_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_geography(star_for(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers(star_for(spark, source_dir))


def quarterly_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.quarterly_seasonality(star_for(spark, source_dir))


def measures_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.measures_drilldown(star_for(spark, source_dir))


def dashboard_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's drill-downs; ``plans.drilldown`` answers any other request."""
    return drilldown.dashboard_drilldown(star_for(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first month buy again, and what they have spent so far."""
    return history.cohort_retention(star_for(spark, source_dir))


def month_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known of each month at the end of every month since."""
    return history.month_restatement(staging_for(spark, source_dir), star_for(spark, source_dir))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of a customer's segment and home with the time it holds."""
    return history.customer_history(staging_for(spark, source_dir))


# -- quality, integrity and approximate answers -----------------------------------------

def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.constraint_violations(star_for(spark, source_dir))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.revenue_reconciliation(star_for(spark, source_dir))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.load_reconciliation(staging_for(spark, source_dir), star_for(spark, source_dir))


def arrival_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.arrival_lateness(staging_for(spark, source_dir))


def duplicate_lines_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_lines_report(staging_for(spark, source_dir))


def staging_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.staging_quality_report(staging_for(spark, source_dir))


def heavy_hitter_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.heavy_hitter_customers(staging_for(spark, source_dir))


def approx_unique_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_unique_customers_by_month(star_for(spark, source_dir))


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_sales_quantiles(star_for(spark, source_dir))


def sampled_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.sampled_order_details(star_for(spark, source_dir))


def dedupe_customers_by_email(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.dedupe_customers_by_email(star_for(spark, source_dir).customers)


def unique_email_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers under the unique e-mail profile; refused ones are stored with their reason."""
    target = ensure_star(spark, source_dir)
    judged = integrity.unique_email_customers(star_for(spark, source_dir).customers)
    folder = f"{target}/unique_email"
    judged.write.mode("overwrite").parquet(f"{folder}/candidates")
    stored = spark.read.parquet(f"{folder}/candidates")
    stored.where(~F.col("accepted")).withColumn("reason", F.lit("duplicate_email")) \
        .write.mode("overwrite").parquet(f"{folder}/quarantine")
    return stored


def delete_customers(star: star_ops.Star, customer_ids: DataFrame, target: str) -> DataFrame:
    """Write a snapshot of ``star`` without the given customers and everything depending on them.

    Returns one row per table with rows before, deleted and after.
    """
    return _store_deletion(star, integrity.cascade_delete_customers(star, customer_ids), target)


def delete_products(star: star_ops.Star, product_ids: DataFrame, target: str) -> DataFrame:
    """Write a snapshot of ``star`` without the given products and everything depending on them.

    Returns one row per table with rows before, deleted and after.
    """
    return _store_deletion(star, integrity.cascade_delete_products(star, product_ids), target)


def _store_deletion(star: star_ops.Star, after: star_ops.Star, target: str) -> DataFrame:
    write_star(after, target)
    stored = read_star(star.customers.sparkSession, target)
    before = summaries.table_counts(star).withColumnRenamed("row_count", "rows_before")
    now = summaries.table_counts(stored).withColumnRenamed("row_count", "rows_after")
    return before.join(now, "table_name").select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
        "rows_after")


def discontinue(star: star_ops.Star, product_ids: DataFrame, target: str) -> DataFrame:
    """Remove products as ``delete_products`` does, and show what each removal costs.

    Returns product_id, product_name, orders_deleted, shipping_deleted, revenue_deleted,
    profit_deleted and customers_lost: buyers of the product who have no order left.
    """
    doomed = store_ids(product_ids.select("product_id").distinct(), f"{target}/discontinued")
    delete_products(star, doomed, target)
    left = read_star(star.orders.sparkSession, target).orders.select("customer_id").distinct()
    gone = star.orders.join(doomed, "product_id", "left_semi").select(
        "order_id", "product_id", "customer_id", "sales", "profit_per_order")
    shipped = star.shipping_details.select("order_id", F.lit(1).alias("_shipped"))
    costs = gone.join(shipped, "order_id", "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders_deleted"), F.count("_shipped").alias("shipping_deleted"),
        views.total("sales").alias("revenue_deleted"), views.total("profit_per_order").alias("profit_deleted"))
    lost = gone.select("product_id", "customer_id").distinct().join(left, "customer_id", "left_anti") \
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("_lost"))
    none = F.lit(0).cast("long")
    return (star.products.select("product_id", "product_name").join(doomed, "product_id")
            .join(costs, "product_id", "left").join(lost, "product_id", "left")
            .select("product_id", "product_name", F.coalesce("orders_deleted", none).alias("orders_deleted"),
                    F.coalesce("shipping_deleted", none).alias("shipping_deleted"), "revenue_deleted", "profit_deleted",
                    F.coalesce("_lost", none).alias("customers_lost")))


def store_ids(ids: DataFrame, path: str) -> DataFrame:
    """``ids`` written to ``path`` and read back, so that every later use sees the same ones."""
    ids.write.mode("error").parquet(path)
    return ids.sparkSession.read.parquet(path)


def discontinue_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove the least profitable 30 percent of sold products from a copy of the star."""
    star = star_for(spark, source_dir)
    worst = reports.products_by_tier(star).where(F.col("tier") >= 8)
    return discontinue(star, worst, f"{workspace(spark, source_dir)}/without_products/{store.new_snapshot_name()}")


def orphans(star: star_ops.Star) -> DataFrame:
    """Broken references across the star's three foreign keys."""
    return integrity.find_orphans(star)


def create_star_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the four empty typed tables under the default profile next to the stored star."""
    target = ensure_star(spark, source_dir)
    return store.create_star_tables(spark, f"{target}/created", "checked")


def export_views_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the seven views as CSV folders next to the stored star; rows written per view."""
    target = ensure_star(spark, source_dir)
    star = read_star(spark, target)
    folders = export.export_views({name: view(star) for name, view in views.VIEWS.items()},
                                  f"{target}/exports")
    parts = [export.read_csv_text(spark, folder).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("view_name"), "row_count") for name, folder in folders.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staging_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the seven views over the staged export alone (``stg_executive_kpis`` and so on).

    Returns the rows and revenue of each.
    """
    return staging_views_mod.register_staging_views(staging_for(spark, source_dir))


# -- customer segments and risk model ---------------------------------------------------

def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.rfm_scores(star_for(spark, source_dir))


def customer_rfm_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """k-means clusters of RFM customers; the centroids and feature statistics are stored."""
    target = ensure_star(spark, source_dir)
    assigned, centroids = segments.customer_rfm_clusters(read_star(spark, target))
    centroids.write.mode("overwrite").parquet(f"{target}/clusters/centroids")
    assigned.write.mode("overwrite").parquet(f"{target}/clusters/assignments")
    return spark.read.parquet(f"{target}/clusters/assignments")


def late_delivery_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on orders before the cut-off month, score later ones; model and scores are stored.

    Training and scoring pass over the features several times, so these are joined once and stored.
    """
    target = ensure_star(spark, source_dir)
    folder = f"{target}/late_risk"
    classifier.order_features(read_star(spark, target)).write.mode("overwrite").parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    model = classifier.train_late_risk(features)
    model.write().overwrite().save(f"{folder}/model")
    spark.createDataFrame([(classifier.CUTOFF,)], "training_cutoff string") \
        .write.mode("overwrite").parquet(f"{folder}/cutoff")
    classifier.score_late_risk(model, features).write.mode("overwrite").parquet(f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly units per category and market for the second half of 2017, from what was sold before.

    The trained model, with its cut-off, and the forecasts are stored.
    """
    folder = f"{ensure_star(spark, source_dir)}/demand"
    forecast.train(star_for(spark, source_dir), dt.date(2017, 7, 1)).write.mode("overwrite").parquet(f"{folder}/model")
    forecast.forecast(spark.read.parquet(f"{folder}/model")).write.mode("overwrite").parquet(f"{folder}/forecasts")
    return spark.read.parquet(f"{folder}/forecasts")


# -- delivered files ----------------------------------------------------------------------

def read_drop_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return drops.read_drop_files(drops_for(spark, source_dir))


def drop_file_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records with more fields than their header; stored with their raw text."""
    folder = f"{workspace(spark, source_dir)}/drop_quarantine"
    drops.drop_file_quarantine(drops_for(spark, source_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).select("path", "record_no", "field_count", "header_count")


def append_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged export after appending every delivered file's records (duplicates kept)."""
    extension = landing.append_staging(spark, drops_for(spark, source_dir),
                                       f"{workspace(spark, source_dir)}/staging_extension")
    return staging_for(spark, source_dir).unionByName(extension)


def load_csv_folder(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Build and store the star of a folder of CSV files; what became of every record.

    Columns are matched by each file's own header. Records with more fields than their header
    are malformed and stored as such next to the star. Returns a row per record: path,
    record_no, outcome ('accepted', 'malformed' or why the orders table refused it), the ids
    of its order, and whether it has a shipping row. Raises when the folder is missing.
    """
    files = csv_folder.read_folder(spark, folder)
    drops.drop_records(files).write.mode("error").parquet(f"{target}/records")
    read = spark.read.parquet(f"{target}/records")
    arrived = files.select("path", F.col("modified_at").alias("received_at"))
    staging = drops.aligned(read).join(arrived, "path").withColumns(
        {"src_file": F.col("path"), "src_line": F.col("record_no") + 1}).drop("path", "record_no")
    write_star(star_ops.build_star(staging), target, extra={"malformed_records": drops.quarantined(read)})
    return csv_outcomes(read, read_star(spark, target))


def csv_outcomes(records: DataFrame, star: star_ops.Star) -> DataFrame:
    """What became of each record (path, record_no, header, fields) in the star built from them."""
    place = [F.col("src_file").alias("path"), (F.col("src_line") - 1).alias("record_no")]
    shipped = star.shipping_details.select("order_id", F.lit(True).alias("_shipped"))
    accepted = star.fact_lines.select("order_id", *place).join(
        star.orders.select("order_id", "customer_id", "product_id"), "order_id").join(shipped, "order_id", "left")
    refused = star.rejected_lines.where("table_name = 'orders'").select(*place, "reason")
    malformed = F.when(F.size("fields") > F.size("header"), F.lit("malformed"))
    return (records.select("path", "record_no", malformed.alias("_malformed"))
            .join(accepted, ["path", "record_no"], "left").join(refused, ["path", "record_no"], "left")
            .select("path", "record_no", F.coalesce("_malformed", "reason", F.lit("accepted")).alias("outcome"),
                    "order_id", "customer_id", "product_id", F.coalesce("_shipped", F.lit(False)).alias("shipped")))


def import_csv_folder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the delivered files into a new folder of CSV files and import that folder."""
    folder = f"{workspace(spark, source_dir)}/imports/{store.new_snapshot_name()}"
    csv_folder.write_files(drops_for(spark, source_dir), f"{folder}/files")
    return load_csv_folder(spark, f"{folder}/files", f"{folder}/star")


# -- carrier feed streams -------------------------------------------------------------------

def shipment_feed_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed and append each distinct report once to a stored table."""
    folder = f"{feed_workspace(spark, source_dir)}/distinct_reports"
    feed_stream.dedup_reports(
        feed_stream.read_feed_stream(spark, source_dir, "shipment_updates.parquet"),
        f"{folder}/table", f"{folder}/checkpoint")
    return feed_stream.read_reports(spark, f"{folder}/table").select(*feed_stream.FEED_COLUMNS)


def shipment_status_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed and upsert each order line's current shipping state."""
    folder = f"{feed_workspace(spark, source_dir)}/current_states"
    feed_stream.current_states(
        feed_stream.read_feed_stream(spark, source_dir, "shipment_updates.parquet"),
        f"{folder}/log", f"{folder}/checkpoint")
    return feed_stream.read_current_states(spark, f"{folder}/log")


def late_report_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed into daily delivered and late counts per shipping mode."""
    folder = f"{feed_workspace(spark, source_dir)}/late_windows"
    feed_stream.late_windows(
        feed_stream.read_feed_stream(spark, source_dir, "shipment_updates.parquet"),
        f"{folder}/log", f"{folder}/checkpoint")
    return feed_stream.read_late_windows(spark, f"{folder}/log")



def overdue_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed and raise an alert for each order line not settled when it is due."""
    folder = f"{feed_workspace(spark, source_dir)}/overdue"
    star = star_for(spark, source_dir)
    overdue.follow_overdue(
        feed_stream.read_feed_stream(spark, source_dir, "shipment_updates.parquet"),
        overdue.due_times(star.orders, star.shipping_details), f"{folder}/alerts", f"{folder}/checkpoint")
    return overdue.read_alerts(spark, f"{folder}/alerts")


def shipping_feed_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge current feed states into the shipping table of a working copy of the star.

    The copy's next snapshot holds the merged table, so its views show the carrier's state.
    """
    states = shipment_status_upsert(spark, source_dir)
    target = ensure_star(spark, source_dir)
    merged = feed_merge.merge_feed_states(read_star(spark, target), states)
    folder = f"{feed_workspace(spark, source_dir)}/merged_shipping"
    merged.write.mode("overwrite").parquet(folder)
    merged = spark.read.parquet(folder)
    copy = f"{feed_workspace(spark, source_dir)}/star"
    store.adopt(spark, target, copy)
    store.append_star(spark, copy, {}, {
        "shipping_details": feed_merge.merged_shipping(read_star(spark, target), merged)})
    return merged


# -- incremental loads ----------------------------------------------------------------------

def load_delivered_files(spark: SparkSession, source_dir: str, target: str,
                         drop_files: DataFrame | None = None) -> DataFrame:
    """Load delivered files not loaded before into the star below ``target``.

    The first run starts from the built star of ``source_dir``. Each run stores the
    new star and the updated load log as one snapshot; returns the load log.
    """
    drop_files = drops_for(spark, source_dir) if drop_files is None else drop_files
    if store.current_snapshot(spark, target) is None:
        store.adopt(spark, ensure_star(spark, source_dir), target)
    star = read_star(spark, target)
    log = store.read_snapshot_table(spark, target, "load_log")
    pending = drop_files if log is None else drop_files.join(log.select("path"), "path", "left_anti")
    if log is None or pending.limit(1).count() > 0:
        result = incremental.load_files(star, drop_files, log)
        store.append_star(spark, target, result.appended, result.replaced)
    return store.read_snapshot_table(spark, target, "load_log")


def incremental_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each delivered file once into a copy of the built star; one row per file."""
    log = load_delivered_files(spark, source_dir, f"{workspace(spark, source_dir)}/incremental")
    return log.select("path", "status", "records", "orders_added", "shipping_added",
                      "customers_added", "products_added")


def merged_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    target = f"{workspace(spark, source_dir)}/incremental"
    load_delivered_files(spark, source_dir, target)
    return read_star(spark, target).customers


def merged_products(spark: SparkSession, source_dir: str) -> DataFrame:
    target = f"{workspace(spark, source_dir)}/incremental"
    load_delivered_files(spark, source_dir, target)
    return read_star(spark, target).products


def streaming_monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the landing folder as a stream and keep the monthly scorecard current."""
    folder = f"{workspace(spark, source_dir)}/streamed"
    target = f"{folder}/star"

    def load(files: DataFrame) -> DataFrame:
        return load_delivered_files(spark, source_dir, target, files)

    stream = feed_stream.read_feed_stream(spark, source_dir, "order_drops.parquet")
    landing_stream.scorecard_stream(spark, stream, load, target, f"{folder}/partials",
                                    f"{folder}/scorecard", f"{folder}/checkpoint")
    if store.current_snapshot(spark, target) is None:
        load(drops_for(spark, source_dir).limit(0))
        landing_stream.store_scorecards(landing_stream.refresh_partials(spark, target, f"{folder}/partials"),
                                        0, 0, f"{folder}/scorecard")
    return landing_stream.read_scorecard(spark, f"{folder}/scorecard")


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the star, load delivered files, register and export the views; report totals."""
    folder = f"{workspace(spark, source_dir)}/nightly"
    target = f"{folder}/star"
    write_star(star_ops.build_star(staging_for(spark, source_dir)), target)
    load_delivered_files(spark, source_dir, target)
    star = read_star(spark, target)
    views.register_views(star)
    export.export_views({name: view(star) for name, view in views.VIEWS.items()}, f"{folder}/exports")

    def section(name: str, df: DataFrame) -> DataFrame:
        cols = df.columns
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in cols
        ])).alias("r"))
        return stacked.select(F.lit(name).alias("section"), "r.name", "r.value")

    tables = summaries.table_counts(star).select(
        F.lit("tables").alias("section"), F.col("table_name").alias("name"),
        F.col("row_count").cast("string").alias("value"))
    skips = star_ops.skip_summary(star.rejected_lines).select(
        F.lit("skips").alias("section"), F.concat_ws("/", "table_name", "reason").alias("name"),
        F.col("row_count").cast("string").alias("value"))
    return (tables.unionByName(skips)
            .unionByName(section("business", summaries.business_metrics(star)))
            .unionByName(section("delivery", summaries.delivery_metrics(star))))


# -- order-level questions --------------------------------------------------------------------

def order_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per source order number of the accepted facts."""
    return baskets.order_baskets(staging_for(spark, source_dir), star_for(spark, source_dir))


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that sell in the same order, with confidence and lift."""
    return associations.bought_together(staging_for(spark, source_dir), star_for(spark, source_dir))


def shipping_mode_promise_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days past promise per shipping mode and month."""
    return baskets.shipping_mode_promise_gap(star_for(spark, source_dir))



def customer_recency_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers silent for more than 90 days before the latest order day."""
    return baskets.customer_recency_alerts(star_for(spark, source_dir))


def drop_file_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file, the export columns its header lacks and the names it adds."""
    return drops.header_drift(drops_for(spark, source_dir))


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "F", "annotations", "star_ops", "summaries", "views", "reports",
    "ensure_star", "staging_for", "star_for", "read_star", "approx", "quality", "integrity",
    "export", "store", "write_star", "staging_views_mod", "classifier", "segments", "drops", "landing", "drops_for", "workspace", "feed_workspace", "table_path",
    "feed_stream", "feed_merge", "associations", "drilldown", "forecast", "dt", "history", "csv_folder", "overdue", "incremental", "landing_stream", "baskets"}]
