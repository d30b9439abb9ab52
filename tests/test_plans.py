"""Plan checks: the core jobs stay in the JVM, prune columns, and never
build a cartesian product."""

import pytest

from marketfold.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.fact_orders_frame,
        jobs.fact_daily_orders_frame,
        jobs.order_lines_enriched_frame,
        jobs.daily_targets_frame,
        lambda s, d: jobs.staged(s, d, "stg_geolocation"),
    ],
)
def test_no_python_and_no_cartesian(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_order_fact_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.fact_orders_frame(spark, sf0001))
    assert "shipping_limit_date" not in plan and "product_id" not in plan
    assert "review_comment_title" not in plan


def test_daily_series_prunes_reviews_to_three_columns(spark, sf0001):
    plan = _plan(jobs.fact_daily_orders_frame(spark, sf0001))
    assert "ReadSchema: struct<review_id" not in plan
