"""Every query with reference SQL gives the same rows as that SQL over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same
from shipshape import jobs
from shipshape.plans import history_sql, quality_sql, reports_sql, segments_sql, star_sql
from shipshape.streaming import feed_sql

CASES = [
    ("build_star", star_sql.BUILD_STAR_SQL),
    ("customer_dimension", star_sql.CUSTOMER_DIMENSION_SQL),
    ("product_dimension", star_sql.PRODUCT_DIMENSION_SQL),
    ("order_fact", star_sql.ORDER_FACT_SQL),
    ("shipping_fact", star_sql.SHIPPING_FACT_SQL),
    ("rejected_lines", star_sql.REJECTED_LINES_SQL),
    ("skip_summary", star_sql.SKIP_SUMMARY_SQL),
    ("table_counts", star_sql.TABLE_COUNTS_SQL),
    ("business_metrics", star_sql.BUSINESS_METRICS_SQL),
    ("delivery_metrics", star_sql.DELIVERY_METRICS_SQL),
    ("kpi_cards", star_sql.KPI_CARDS_SQL),
    ("executive_kpis", star_sql.EXECUTIVE_KPIS_SQL),
    ("delivery_performance", star_sql.DELIVERY_PERFORMANCE_SQL),
    ("product_sales", star_sql.PRODUCT_SALES_SQL),
    ("customer_analysis", star_sql.CUSTOMER_ANALYSIS_SQL),
    ("geographic_sales", star_sql.GEOGRAPHIC_SALES_SQL),
    ("category_performance", star_sql.CATEGORY_PERFORMANCE_SQL),
    ("order_details", star_sql.ORDER_DETAILS_SQL),
    ("register_views", quality_sql.VIEW_ROW_COUNTS_SQL),
    ("export_views_csv", quality_sql.VIEW_ROW_COUNTS_SQL),
    ("monthly_trend", reports_sql.MONTHLY_TREND_SQL),
    ("delivery_split", reports_sql.DELIVERY_SPLIT_SQL),
    ("shipping_mode_performance", reports_sql.SHIPPING_MODE_PERFORMANCE_SQL),
    ("late_by_geography", reports_sql.LATE_BY_GEOGRAPHY_SQL),
    ("top_problem_areas", reports_sql.TOP_PROBLEM_AREAS_SQL),
    ("late_rate_matrix", reports_sql.LATE_RATE_MATRIX_SQL),
    ("delay_severity", reports_sql.DELAY_SEVERITY_SQL),
    ("category_contribution", reports_sql.CATEGORY_CONTRIBUTION_SQL),
    ("department_concentration", reports_sql.DEPARTMENT_CONCENTRATION_SQL),
    ("top_category_trend", reports_sql.TOP_CATEGORY_TREND_SQL),
    ("category_month_matrix", reports_sql.CATEGORY_MONTH_MATRIX_SQL),
    ("product_profit_tiers", reports_sql.PRODUCT_PROFIT_TIERS_SQL),
    ("underperforming_products", reports_sql.UNDERPERFORMING_PRODUCTS_SQL),
    ("segment_summary", reports_sql.SEGMENT_SUMMARY_SQL),
    ("customer_geography", reports_sql.CUSTOMER_GEOGRAPHY_SQL),
    ("top_customers", reports_sql.TOP_CUSTOMERS_SQL),
    ("quarterly_seasonality", reports_sql.QUARTERLY_SEASONALITY_SQL),
    ("measures_drilldown", reports_sql.MEASURES_DRILLDOWN_SQL),
    ("constraint_violations", quality_sql.CONSTRAINT_VIOLATIONS_SQL),
    ("revenue_reconciliation", quality_sql.REVENUE_RECONCILIATION_SQL),
    ("load_reconciliation", quality_sql.LOAD_RECONCILIATION_SQL),
    ("arrival_lateness", quality_sql.ARRIVAL_LATENESS_SQL),
    ("duplicate_lines_report", quality_sql.DUPLICATE_LINES_REPORT_SQL),
    ("staging_quality_report", quality_sql.STAGING_QUALITY_REPORT_SQL),
    ("heavy_hitter_customers", quality_sql.HEAVY_HITTER_CUSTOMERS_SQL),
    ("dedupe_customers_by_email", quality_sql.DEDUPE_CUSTOMERS_BY_EMAIL_SQL),
    ("unique_email_customers", quality_sql.UNIQUE_EMAIL_CUSTOMERS_SQL),
    ("rfm_scores", segments_sql.RFM_SCORES_SQL),
    ("shipment_feed_dedup", feed_sql.SHIPMENT_FEED_DEDUP_SQL),
    ("shipment_status_upsert", feed_sql.SHIPMENT_STATUS_UPSERT_SQL),
    ("late_report_windows", feed_sql.LATE_REPORT_WINDOWS_SQL),
    ("shipping_feed_merge", feed_sql.SHIPPING_FEED_MERGE_SQL),
    ("order_baskets", segments_sql.ORDER_BASKETS_SQL),
    ("shipping_mode_promise_gap", segments_sql.SHIPPING_MODE_PROMISE_GAP_SQL),
    ("customer_recency_alerts", segments_sql.CUSTOMER_RECENCY_ALERTS_SQL),
    ("bought_together", history_sql.BOUGHT_TOGETHER_SQL),
    ("dashboard_drilldown", history_sql.DASHBOARD_DRILLDOWN_SQL),
    ("customer_history", history_sql.CUSTOMER_HISTORY_SQL),
    ("month_restatement", history_sql.MONTH_RESTATEMENT_SQL),
    ("cohort_retention", history_sql.COHORT_RETENTION_SQL),
    ("overdue_shipments", history_sql.OVERDUE_SHIPMENTS_SQL),
    ("discontinue_products", history_sql.DISCONTINUE_PRODUCTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf_dir, duck, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_dir), duck, sql)


def test_rerun_is_idempotent(spark, sf_dir, duck):
    """Rebuilding over the same input stores the same rows."""
    jobs.build_star(spark, sf_dir)
    assert_same(jobs.order_fact(spark, sf_dir), duck, star_sql.ORDER_FACT_SQL)
    assert_same(jobs.customer_dimension(spark, sf_dir), duck, star_sql.CUSTOMER_DIMENSION_SQL)
