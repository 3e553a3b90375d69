"""Tests for streaming jobs with restarts, out-of-order events and late data."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from slotcast.functions.times import epoch_seconds
from slotcast.operators import features, series
from slotcast.operators.cleaning import PII_COLUMNS, clean_calls
from slotcast.plans import streams
from slotcast.settings import QUARTER_HOUR
from slotcast.streaming.calls import (
    CleanCallsJob,
    ClosedSlotsJob,
    LiveSlotsJob,
    QualityMonitorJob,
)
from slotcast.streaming.feeds import Replay, run_available_now
from slotcast.streaming.forecasts import ForecastErrorsJob
from slotcast.streaming.live import LiveForecastsJob
from slotcast.streaming.slots import RollingFeaturesJob
from tests.odd_rows import make_call_row
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    run_reference_sql,
    collect_sorted_rows,
    generate_slot_rows,
    interrupt_before_commit_marker,
    table,
    to_pandas,
)

NINE_AM = parse_timestamp("2023-07-17 09:00")
CALLS = [
    make_call_row(1, "7/17/23 9:01 AM", "2", received="2023-07-17 09:15"),
    make_call_row(1, "7/17/23 9:02 AM", "4", received="2023-07-17 09:30"),
    make_call_row(1, "never", received="2023-07-17 09:30"),
    make_call_row(1, "7/17/23 9:03 AM", "6", received="2023-07-17 09:45"),
    make_call_row(1, "7/17/23 9:03 AM", "6", received="2023-07-17 09:45"),
    make_call_row(1, "7/17/23 9:00 AM", "2", received="2023-07-17 09:15"),
]


def run_with_replayed_batch(spark, workspace, job):
    """Stream ``CALLS``, simulating a crash after the second batch is written but before it commits."""
    with Replay.of(
        table(spark, "call_log", CALLS), epoch_seconds("received_at")
    ) as replay:
        for _ in range(2):
            assert replay.deliver()
            run_available_now(job.writers(replay.stream()))
        commit_files = list(Path(workspace.path("checkpoints")).glob("*/commits/*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        assert replay.deliver()
        run_available_now(job.writers(replay.stream()))
    return job.read()


def test_cleaning_writes_rows_exactly_once(spark, workspace):
    assert (
        run_with_replayed_batch(spark, workspace, CleanCallsJob(workspace)).count() == 5
    )
    quarantine_df = spark.read.parquet(workspace.path("quarantine"))
    assert collect_sorted_rows(quarantine_df, "time_stamp", "reasons") == [
        ("never", "bad_time")
    ]
    assert not set(quarantine_df.columns) & set(PII_COLUMNS)


def test_live_slots_count_replayed_batch_once(spark, workspace):
    slots_df = run_with_replayed_batch(spark, workspace, LiveSlotsJob(workspace))
    assert collect_sorted_rows(slots_df) == [(1, NINE_AM, 5, 240.0)]


def test_quality_monitor_counts_replayed_batch_once(spark, workspace):
    hourly_df = run_with_replayed_batch(spark, workspace, QualityMonitorJob(workspace))
    assert collect_sorted_rows(hourly_df) == [(NINE_AM, 6, 1, 0, 0, 0, 5, 0)]


def test_closed_slot_is_emitted_once_and_evicted_from_state(spark, workspace):
    job = ClosedSlotsJob(workspace)

    def process_batch(batch_id, *rows):
        job.add(table(spark, "call_log", rows), batch_id)
        return collect_sorted_rows(job.read(), "interval_start", "volume")

    future_call = make_call_row(1, "1/1/68 9:00 AM", received="2023-07-17 09:15")
    call_at_cutoff = make_call_row(1, "7/17/23 9:10 AM", received="2023-07-17 10:15")
    late_call = make_call_row(1, "7/17/23 9:11 AM", received="2023-07-17 10:16")
    assert process_batch(0, future_call, call_at_cutoff) == []
    with interrupt_before_commit_marker("open_slots"):
        process_batch(1, call_at_cutoff, late_call)
    assert process_batch(1, call_at_cutoff, late_call) == [(NINE_AM, 2)]
    assert collect_sorted_rows(job.open_slots(), "interval_start") == [
        (parse_timestamp("2068-01-01 09:00"),)
    ]

    assert process_batch(2, CALLS[0]) == [(NINE_AM, 2)]
    assert spark.read.parquet(workspace.path("late_calls")).count() == 2
    job.finish()
    job.finish()
    assert job.read().count() == 2 and job.open_slots().isEmpty()


def test_rolling_features_are_independent_of_arrival_order(spark, workspace):
    rows = (
        generate_slot_rows(1, "2023-01-02", 30)
        + generate_slot_rows(2, "2022-10-03", 200)[::290]
    )
    slots_df = table(spark, "slot_history", rows)
    job = RollingFeaturesJob(replace(workspace, periods=[QUARTER_HOUR]))
    arrival_order_expr = (
        "xxhash64(weekofyear(interval_start), hour(interval_start) = 12)"
    )
    with Replay.of(slots_df, arrival_order_expr) as replay:
        replay.drain(job.writers(replay.stream()))

    batch_series_df = series.build_history_series(slots_df, periods=[QUARTER_HOUR])
    expected_df = features.add_features(batch_series_df, periods=[QUARTER_HOUR])
    assert_same_rows(job.read(), expected_df.select(*job.read().columns))


def test_predictions_are_deduplicated_across_batches(spark, workspace):
    job = ForecastErrorsJob(workspace, table(spark, "backtest_runs", [(1, 7, NINE_AM)]))
    first = (1, "1h", NINE_AM, 10.0, 12.0)
    second = (1, "1h", parse_timestamp("2023-07-17 10:00"), 10.0, 4.0)
    job.add(table(spark, "run_predictions", [first]), 0)
    next_batch_df = table(spark, "run_predictions", [first, second, (2, *second[1:])])
    with interrupt_before_commit_marker("seen_predictions"):
        job.add(next_batch_df, 1)
    job.add(next_batch_df, 1)
    assert collect_sorted_rows(job.read()) == [
        (7, "1h", NINE_AM.date(), "volume", "gbt", 2, 4.0)
    ]


def test_live_forecasts_cover_every_slot_and_beat_naive_baseline(
    spark, many_queues_dir
):
    result = to_pandas(
        streams.stream_live_forecasts(spark, many_queues_dir),
        "queue_id",
        "interval_start",
    )
    busiest_queue_slots = result.query("queue_id == 1").interval_start
    assert (
        busiest_queue_slots.is_unique
        and (busiest_queue_slots.dt.date.value_counts().sort_index()[1:-1] == 32).all()
    )

    actual = run_reference_sql("calls_to_features", many_queues_dir).query(
        "period == '15m'"
    )
    scored = result.query("method == 'gbt'").merge(actual)
    assert len(scored) > 50 and np.isfinite(result.volume_pred).all()
    for target in ("volume", "aht"):
        live_errors, naive_errors = (
            scored[f"{target}_{suffix}"] - scored[target] for suffix in ("pred", "lag1")
        )
        assert live_errors.abs().mean() < naive_errors.abs().mean()
