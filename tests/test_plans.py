"""Plan checks: JVM-only expressions, no single-task windows over facts, co-located joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from shipshape.plans import reports, views
from shipshape.plans.warehouse import star_for

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(views.VIEWS))
def test_views_stay_in_the_jvm_and_never_gather_facts(spark, sf_dir, name):
    plan = plan_text(views.VIEWS[name](star_for(spark, sf_dir)))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["monthly_trend", "late_by_geography", "category_month_matrix",
                                  "top_customers", "measures_drilldown", "quarterly_seasonality"])
def test_reports_stay_in_the_jvm(spark, sf_dir, name):
    plan = plan_text(getattr(reports, name)(star_for(spark, sf_dir)))
    assert not any(node in plan for node in PYTHON_NODES)


def test_fact_and_shipping_join_without_shuffle(spark, sf_dir):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(views.executive_kpis(star_for(spark, sf_dir)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    assert "hashpartitioning(order_id" not in plan


def test_scans_prune_columns_and_push_filters(spark, sf_dir):
    plan = plan_text(views.category_performance(star_for(spark, sf_dir)))
    assert "PushedFilters: [IsNotNull(order_date)" in plan
    assert "order_status" not in plan
