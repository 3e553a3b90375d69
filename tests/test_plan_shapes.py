"""Tests for physical plan properties that affect query scalability."""

import re

import pytest
from slotcast.operators import runs
from slotcast.plans.catalog import QUERIES
from slotcast.sources.tables import read_input


def get_physical_plan(spark, data_dir, query_name):
    return (
        QUERIES[query_name](spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize("name", ["late_call_restatements", "row_loss_funnel"])
def test_calls_are_parsed_once_and_partially_aggregated_before_single_shuffle(
    spark, data_dir, name
):
    plan = get_physical_plan(spark, data_dir, name)
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert plan.count("RLIKE") == 2
    assert not re.search("first_name|last_name|calling_number", plan)


@pytest.mark.parametrize(
    "name",
    [
        "series_preview",
        "largest_forecast_misses",
        "sample_calibration_points",
        "next_interval_features",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, data_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(spark, data_dir, name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "call_file_audit",
        "gap_fill_history",
        "weekly_baseline_errors",
        "plan_parameter_search",
        "staffing_need",
    ],
)
def test_queries_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, data_dir, name
):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        get_physical_plan(spark, data_dir, name),
    )


def test_feature_windows_are_partitioned_by_chunk(spark, data_dir):
    plan = get_physical_plan(spark, data_dir, "feature_row_loss")
    assert re.search(r"Exchange hashpartitioning\(queue_id\S+, period\S+, _chunk", plan)


def test_metrics_joins_on_queue_id_are_salted(spark, data_dir):
    runs_df, metrics_df = (
        read_input(spark, data_dir, n) for n in ("backtest_runs", "run_metrics")
    )
    changes_df = runs.compute_run_changes(
        runs.with_run_metadata(metrics_df, runs_df), metrics_df, runs_df
    )
    plan = changes_df._jdf.queryExecution().executedPlan().toString()
    queue_join_keys = re.findall(r"Join \[(queue_id[^\]]*)\]", plan)
    assert len(queue_join_keys) == 2 and all("salt" in keys for keys in queue_join_keys)
