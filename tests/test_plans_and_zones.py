"""Plan properties and session-zone independence of the jobs."""

import inspect

import pytest

from gridspark.operators import prices
from gridspark.plans import market_jobs
from gridspark.sources.tables import read_table

from .oracle import spark_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _jobs():
    return [
        pytest.param(fn, id=name)
        for name, fn in inspect.getmembers(market_jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == market_jobs.__name__
    ]


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def _rounded(df):
    return sorted(
        (tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in spark_rows(df)), key=repr
    )


@pytest.mark.parametrize("job", _jobs())
def test_jobs_run_no_python_on_executors(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", _jobs())
def test_jobs_have_no_cartesian_or_nested_loop_joins(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, plan


@pytest.mark.parametrize(
    "name", ["price_spreads", "negative_price_hours", "node_spread_ranking", "congestion_prices"]
)
def test_period_bounds_reach_the_scan(spark, sf_dir, name):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        job = getattr(market_jobs, name, None)
        plan = _plan(job(spark, sf_dir) if job else getattr(prices, name)(read_table(spark, sf_dir, "lmp")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(intervalstarttime" in line for line in pushed), plan


@pytest.mark.parametrize(
    "name",
    ["daily_tb_spreads", "negative_streak", "da_rt_price_difference", "net_load_ramp", "revenue_index",
     "hourly_generation_means", "price_spreads", "fleet_capacity_asof", "label_weighted_prices"],
)
def test_results_do_not_depend_on_session_zone(spark, sf_dir, name):
    job = getattr(market_jobs, name)
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(_rounded(job(spark, sf_dir)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]
