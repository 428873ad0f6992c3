"""Physical plans: filters reach the scans, joins are never nested loops,
and no row-at-a-time Python runs in the reports."""

import datetime as dt

from comtam.operators.cleaning import ingest_day_filter
from comtam.plans import reports, silver
from comtam.plans.star import Star
from comtam.sources.landed import read_order_log


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_joins_are_hash_or_sort_merge(spark, sf_small):
    plan = plan_of(Star(spark, sf_small).fact)
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_reports_run_no_python_udf(spark, sf_small):
    star = Star(spark, sf_small)
    for report in (reports.revenue_by_category, reports.customer_rfm, reports.cohort_retention):
        plan = plan_of(report(star))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_daily_job_prunes_to_one_ingest_day(spark, sf_small):
    log = ingest_day_filter(read_order_log(spark, sf_small), dt.date(2024, 3, 5))
    target = spark.createDataFrame([], silver.schemas.SILVER_ORDERS)
    plan = plan_of(silver.orders_day(log, target))
    assert "EqualTo(ingest_date,2024-03-05)" in plan
