"""Physical plans: no Python UDF, no cartesian product, filters reach the scan."""

from __future__ import annotations

import contextlib
import io

from starmart import jobs
from starmart.plans.dimensions import build_dimensions
from starmart.plans.fact import sales_fact
from starmart.plans.staging import staged_tables
from starmart.sources.tables import read_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_is_jvm_only(spark, small_dir):
    sources = read_sources(spark, small_dir)
    plan = _plan(sales_fact(staged_tables(sources), build_dimensions(spark, sources)))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_mart_plans_have_no_python_or_cartesian(spark, small_dir):
    for job in (jobs.revenue_by_category, jobs.seller_scorecard, jobs.cross_state_shipments, jobs.delivery_distance_bands):
        plan = _plan(job(spark, small_dir))
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "EvalPython" not in plan


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _formatted(jobs.monthly_sales(spark, small_dir))
    assert "ReadSchema: struct<order_id:string,order_item_id:string,price:string>" in plan
    assert "order_reviews" not in plan
    assert "order_payments" not in plan


def test_marts_join_each_dimension_once(spark, small_dir):
    settings = {"starmart.broadcast.maxRows": "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        for job, table in ((jobs.orders_by_state, "customers"), (jobs.seller_delivery, "sellers")):
            plan = _formatted(job(spark, small_dir))
            tree = plan.split("\n\n")[0]
            assert tree.count("SortMergeJoin") == 2  # items with orders, and these with the dimension
            assert tree.count("Scan parquet") == 3 and f"{table}.parquet" in plan
            assert "ExistingRDD" not in tree  # nothing was stored or numbered beforehand
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
