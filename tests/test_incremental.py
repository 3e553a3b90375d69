"""Tests for incremental stores: late-arriving data, corrections, idempotency and crash recovery."""

import random
from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest

from slotcast.jobs.incremental import FeatureStore, MetricsStore, SeriesStore
from slotcast.operators import features, series
from slotcast.operators.cleaning import clean_calls
from slotcast.plans.runs import upsert_run_metrics
from slotcast.plans.sql import build_statement
from slotcast.settings import EIGHT_HOURS, QUARTER_HOUR
from slotcast.sources.revisions import KeyedTable
from tests.odd_rows import make_call_row
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    collect_sorted_rows,
    run_sql,
    generate_slot_rows,
    interrupt_before_commit_marker,
    table,
)


def test_late_calls_merge_into_existing_buckets_and_extend_date_range(spark, workspace):
    initial_calls = [
        make_call_row(None, "7/5/23 9:00 AM", "2"),
        make_call_row(None, "7/6/23 9:20 AM"),
        make_call_row(1, "7/5/23 4:00 PM"),
    ]
    late_calls = [
        make_call_row(None, "7/5/23 9:05 AM", "6"),
        make_call_row(None, "7/3/23 1:00 PM", "0", "N"),
    ]
    initial_calls, late_calls = (
        clean_calls(table(spark, "call_log", rows))
        for rows in (initial_calls, late_calls)
    )
    store = SeriesStore(workspace)
    store.merge(date(2023, 7, 3), initial_calls)
    with interrupt_before_commit_marker("series_store"):
        store.merge(date(2023, 7, 10), late_calls)
    for load_date, calls_df in (
        (date(2023, 7, 3), initial_calls),
        (date(2023, 7, 10), late_calls),
        (date(2023, 7, 10), late_calls),
    ):
        SeriesStore(workspace).merge(load_date, calls_df)

    expected_df = series.build_gap_free_series(
        series.compute_slot_measures(initial_calls.union(late_calls))
    ).drop("filled")
    assert_same_rows(store.read().drop("last_load"), expected_df)
    revision_df = spark.read.parquet(workspace.path("series_store/revision=20230710"))
    assert revision_df.count() == 4 + 2 * (32 + 8 + 3 + 2)


def test_features_are_recomputed_for_late_and_corrected_slots(spark, workspace):
    periods = [QUARTER_HOUR, EIGHT_HOURS]
    slots = generate_slot_rows(1, "2022-11-01", 8) + generate_slot_rows(
        1, "2023-03-01", 40
    )
    late_slots = random.Random(1).sample(slots[:300], 12)
    corrected_slots = [(1, slots[900][1], 0, None)]
    store = FeatureStore(replace(workspace, periods=periods))
    store.refresh(
        1,
        table(
            spark, "slot_history", [slot for slot in slots if slot not in late_slots]
        ),
    )
    updates_df = table(spark, "slot_history", late_slots + corrected_slots)
    with interrupt_before_commit_marker("feature_store"):
        store.refresh(2, updates_df)
    store.refresh(2, updates_df)

    slots[900:901] = corrected_slots
    final_series_df = series.build_history_series(
        table(spark, "slot_history", slots), periods=periods
    )
    assert_same_rows(
        features.filter_complete_rows(store.read()),
        features.build_feature_table(final_series_df, periods=periods),
    )
    changed_indices = [slots.index(slot) for slot in late_slots + corrected_slots]
    affected_intervals = {
        (slots[n + offset][1],) for n in changed_indices for offset in range(225)
    }
    revision_df = spark.read.parquet(workspace.path("feature_store/revision=2")).filter(
        "period = '15m'"
    )
    assert collect_sorted_rows(revision_df, "interval_start") == sorted(
        affected_intervals
    )


def test_partial_rerun_replaces_only_its_periods_even_if_interrupted(spark, tmp_path):
    runs = [
        (1, 7, parse_timestamp("2023-05-01"), None),
        (2, 7, parse_timestamp("2023-05-02"), ["1h"]),
    ]
    metrics = [(1, 1, "1h", "volume"), (2, 1, "4h", "volume"), (3, 2, "1h", "volume")]
    full_run_df, partial_run_df = (table(spark, "backtest_runs", [run]) for run in runs)
    store = MetricsStore(spark, str(tmp_path))
    metrics = table(spark, "run_metrics", metrics)
    store.apply(0, full_run_df, metrics)
    with interrupt_before_commit_marker(str(tmp_path)):
        store.apply(1, partial_run_df, metrics)
    assert collect_sorted_rows(store.read(), "line_id") == [(1,), (2,)]
    for _ in range(2):
        store.apply(1, partial_run_df, metrics)
    assert collect_sorted_rows(store.read(), "line_id") == [(2,), (3,)]
    revision_df = spark.read.parquet(str(tmp_path / "revision=1"))
    assert collect_sorted_rows(revision_df, "line_id", "replaced") == [
        (1, True),
        (3, False),
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_metrics_upsert_is_independent_of_batch_count(spark, data_dir, batches):
    expected = run_sql(build_statement("upsert_run_metrics"), data_dir)
    assert_same_rows(upsert_run_metrics(spark, data_dir, batches), expected)


def test_feature_read_deduplicates_only_days_shared_between_loads(spark, workspace):
    slots = generate_slot_rows(1, "2023-03-01", 5)
    corrected_slot = (1, slots[70][1], 0, None)
    store = FeatureStore(
        replace(workspace, periods=[QUARTER_HOUR]), only=["volume_lag1"]
    )
    store.refresh(1, table(spark, "slot_history", slots[:80] + slots[:3]))
    store.refresh(2, table(spark, "slot_history", [corrected_slot, *slots[80:]]))
    original_dedup = KeyedTable._newest
    with patch.object(
        KeyedTable, "_newest", autospec=True, side_effect=original_dedup
    ) as dedup_spy:
        stored_rows = collect_sorted_rows(
            store.read(), "queue_id", "interval_start", "volume", "aht"
        )
    assert stored_rows == [*slots[:70], corrected_slot, *slots[71:]]
    assert dedup_spy.call_args.args[1].count() == 16 + 2 + 16
