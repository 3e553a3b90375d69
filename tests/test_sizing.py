"""Tests that parallelism scales with input size without changing results or the session config."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from slotcast import sizing
from slotcast.frames import with_columns
from slotcast.jobs import prepare
from slotcast.operators import predictions
from slotcast.operators.cleaning import clean_calls
from slotcast.plans import series
from slotcast.settings import QUARTER_HOUR
from slotcast.sources.schemas import schema
from slotcast.streaming import base, live
from tests.odd_rows import make_call_row
from tests.support import (
    parse_timestamp,
    collect_sorted_rows,
    generate_slot_rows,
    table,
    write_inputs,
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(plans, write):
    """Wrap ``write`` to append each DataFrame's physical plan to ``plans`` at write time."""
    return lambda df, *args: plans.append(get_physical_plan(df)) or write(df, *args)


def test_session_config_is_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), sizing.scale_parallelism(
        spark, 40 * sizing.ROWS_PER_TASK
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_featurize_bounds_task_size_and_keeps_only_complete_rows(spark, workspace):
    workspace = replace(workspace, periods=[QUARTER_HOUR])
    plans = []
    slots_df = table(spark, "slot_history", generate_slot_rows(1, "2023-06-01", 10))
    prepare.aggregate_history(slots_df, workspace)
    with (
        patch.object(sizing, "ROWS_PER_TASK", 16),
        patch.object(
            prepare, "write_table", capture_write_plans(plans, prepare.write_table)
        ),
    ):
        prepare.featurize(workspace)
    assert (
        ", 20), ENSURE_REQUIREMENTS" in plans[0]
        and plans[0].count("CollectMetrics") == 1
    )
    report = workspace.finished_stages()["featurize"]
    assert report == {"rows_before": {"15m": 320}, "rows_after": {"15m": 96}}


def test_live_totals_are_not_shuffled_after_lag_explode(spark, workspace):
    def stub_forecaster(df):
        return with_columns(
            df, volume_pred_gbt="double(NULL)", aht_pred_gbt="double(NULL)"
        )

    calls_df = table(spark, "call_log", [make_call_row(1, "7/5/23 9:00 AM")])
    plans = []
    with (
        patch.object(live, "saved_forecaster", return_value=stub_forecaster),
        patch.object(base, "write_table", capture_write_plans(plans, base.write_table)),
    ):
        job = live.LiveForecastsJob(
            workspace, clean_calls(calls_df), parse_timestamp("2023-07-05 09:05")
        )
        job.add(
            with_columns(calls_df, received_at="TIMESTAMP_NTZ '2023-07-05 09:31:00'"), 0
        )
    downstream_plan, explode_node, _ = plans[0].partition("Generate explode")
    assert explode_node and "Exchange" not in downstream_plan
    assert [
        volume
        for _, volume in collect_sorted_rows(
            job.read(), "interval_start", "volume_pred"
        )
    ] == [1, 0]


def test_actual_vs_forecast_partitions_scale_with_prediction_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2)
    rows = [(run_id, "1h", parse_timestamp("2023-04-24 12:00")) for run_id in range(20)]
    chart_df = predictions.actual_vs_forecast(
        table(spark, "run_predictions", rows + rows[:4])
    )
    assert (
        ", 12), REPARTITION_BY_NUM" in get_physical_plan(chart_df)
        and get_physical_plan(chart_df).count("Exchange") == 1
    )
    assert chart_df.count() == 8 * 20


def test_opening_hours_series_partitions_scale_with_log_size(
    spark, tmp_path, monkeypatch
):
    calls = [make_call_row(1, f"7/5/23 9:{minute} AM") for minute in range(10, 34)]
    plans = []
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(
        series, "materialize", capture_write_plans(plans, series.materialize)
    )
    slots_df = series.opening_hours_series(
        spark, write_inputs(tmp_path, call_log=calls)
    )
    assert (
        ", 12), ENSURE_REQUIREMENTS" in plans[0]
        and ", 8), ENSURE_REQUIREMENTS" not in plans[0]
    )
    assert collect_sorted_rows(slots_df, "volume") == [(0,)] * 29 + [(4,), (5,), (15,)]


def test_partitioned_writes_skip_period_sort_and_preserve_feature_time_order(
    spark, workspace
):
    slots = generate_slot_rows(1, "2023-06-01", 10) + generate_slot_rows(
        2, "2023-06-01", 10
    )
    plans = []
    writer_limits = []

    def spy_write(*args, write=capture_write_plans(plans, prepare.write_table)):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        return write(*args)

    with patch.object(prepare, "write_table", spy_write):
        prepare.aggregate_history(table(spark, "slot_history", slots), workspace)
        prepare.featurize(workspace)
    assert (
        min(writer_limits) > len(workspace.periods) and "Sort [period" not in plans[1]
    )
    files = list(Path(workspace.path("features")).glob("*/*.parquet"))
    assert len({file.parent for file in files}) == len(workspace.periods)
    for file in files:
        timestamps = pq.read_table(file)["interval_start"].to_pylist()
        assert timestamps == sorted(timestamps)
