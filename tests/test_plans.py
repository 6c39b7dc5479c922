"""Plan shapes: no Python in the analytic plans, per-series windows, plan size independent of fund count."""

from __future__ import annotations

import datetime as dt

from navlake.plans import analytics as an
from navlake.plans.api import REQUEST_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _store(spark, data_dir):
    from navlake.plans.jobs import _store as loaded

    return loaded(spark, f"{data_dir}/sf0.01")


def test_analytics_stay_in_the_jvm(spark, data_dir):
    store = _store(spark, data_dir)
    for df in (an.series_returns_all(store), an.performance_table(store), an.scorecard_all_funds(store, "cdi"),
               an.fund_benchmark_correlation(store, "cdi"), an.benchmark_relative_curve(store)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
        assert "SinglePartition" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_comparison_plan_does_not_grow_with_funds(spark, data_dir):
    store = _store(spark, data_dir)
    funds = [r.fund_id for r in store.quotes().select("fund_id").distinct().orderBy("fund_id").collect()]

    def plan_for(ids):
        request = spark.createDataFrame([(1, ids, None, None, "cdi", False, dt.datetime(2021, 1, 1))], REQUEST_SCHEMA)
        return _plan(an.compare_scorecard(store, request))

    small, large = plan_for(funds[:3]), plan_for(funds)
    assert small.count("Join") == large.count("Join")
    assert small.count("Exchange") == large.count("Exchange")
