"""Physical plans: no Python evaluation, no cartesian products or nested-loop
joins, filters pushed into the scans, and one scan of laps for the fastest laps."""

from __future__ import annotations

import inspect

import pytest

from pitwall.plans import jobs

BATCH_JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and name != "run_date"
)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan]


def test_fastest_lap_scans_laps_once_and_limits_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.fastest_lap(spark, sf001))
    assert plan.count("laps_data.parquet") == 1
    assert "WindowGroupLimit" in plan


def test_position_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.final_positions(spark, sf001))
    assert "PushedFilters: [IsNotNull(meeting_key), IsNotNull(position)" in plan
    assert "EqualTo(session_name,Race)" in plan


def test_latest_results_prune_meetings_to_the_season(spark, sf001):
    plan = _plan(jobs.latest_race_result(spark, sf001))
    assert "EqualTo(year,2026)" in plan


@pytest.mark.parametrize("name,partial", [("final_positions", "partial_max"), ("dim_driver", "partial_min"),
                                          ("best_lap_duration", "partial_min"),
                                          ("approx_lap_time_quantiles", "partial_percentile_approx")])
def test_hot_groups_are_combined_before_the_shuffle(spark, sf001, name, partial):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert partial in plan
    # the partial aggregate sits below the first exchange of its group keys
    assert plan.index("Exchange") < plan.rindex(partial)


def test_equal_driver_rows_are_hashed_to_one_before_the_sort(spark, sf001):
    plan = _plan(jobs.dim_driver(spark, sf001))
    assert plan.rindex("partial_min") < plan.rindex("HashAggregate(keys=")


def test_semi_join_keys_are_reduced_before_the_join(spark, sf001):
    plan = _plan(jobs.laps_of_known_drivers(spark, sf001))
    assert "LeftSemi" in plan and "HashAggregate(keys=[driver_number" in plan


@pytest.mark.parametrize("name", ["latest_race_result", "latest_fastest_lap", "driver_leaderboard", "constructor_leaderboard", "round_classification", "round_fastest_laps"])
def test_other_seasons_are_dropped_before_the_reduction(spark, sf0001, name):
    """The feed meets the season's meetings in a semi-join right above its scan."""
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    feed = next(i for i, line in enumerate(plan) if "Relation" in line and ("position#" in line or "lap_duration#" in line))
    above = [line for line in plan[:feed] if line.index(line.lstrip(" :+-")) < plan[feed].index(plan[feed].lstrip(" :+-"))]
    reduction = max(i for i, line in enumerate(above) if "Aggregate" in line or "Window" in line)
    assert any("LeftSemi" in line for line in above[reduction:])
