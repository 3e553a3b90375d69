"""Queries that build, validate and profile call volume and handle time series."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.frames import cached, select
from slotcast.functions.sql import literal
from slotcast.functions.times import trunc_to_week
from slotcast.jobs import prepare
from slotcast.jobs.incremental import SeriesStore
from slotcast.jobs.workspace import Workspace
from slotcast.operators import cleaning, profiles, series, series_checks
from slotcast.plans.inputs import load_history_series, load_valid_calls
from slotcast.settings import HOUR
from slotcast.sizing import scale_parallelism
from slotcast.sources.csv_tables import read_csv, write_csv
from slotcast.sources.folders import new_folder_path
from slotcast.sources.schemas import QUEUE_KEY_SCHEMA, SERIES_SCHEMA, schema
from slotcast.sources.tables import materialize, read_input, write_table


def build_interval_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the call log and write each queue's gap-filled business-hour series at four periods."""
    workspace = Workspace.fresh(spark, "series")
    prepare.clean(read_input(spark, data_dir, "call_log"), workspace)
    return prepare.aggregate_calls(workspace.calls(), workspace)


def series_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gap-filled series from archived calls, which are stored as possibly malformed text."""
    calls_df = cleaning.parse_stored_calls(read_input(spark, data_dir, "call_archive"))
    return prepare.aggregate_calls(calls_df, Workspace.fresh(spark, "archive"))


def opening_hours_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a gap-filled 15-minute series within each queue's own opening hours."""
    queues_df = read_input(spark, data_dir, "call_queues")
    with (
        scale_parallelism(spark, read_input(spark, data_dir, "call_log").count()),
        cached(
            series.compute_queue_hours_slots(
                load_valid_calls(spark, data_dir), queues_df
            )
        ) as slots_df,
    ):
        return materialize(
            series.build_queue_hours_series(slots_df), "own-hours-series"
        )


def incremental_series_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series incrementally by arrival week, merging late calls into earlier buckets."""
    workspace = Workspace.fresh(spark, "series-merge")
    calls_df = select(
        load_valid_calls(spark, data_dir), "*", load=trunc_to_week("received_at")
    )
    loads_df = write_table(
        calls_df.drop("received_at"), workspace.path("loads"), "load"
    )
    store = SeriesStore(workspace)
    for (week_start,) in sorted(loads_df.select("load").distinct().collect()):
        store.merge(week_start, loads_df.filter(f"load = {literal(week_start)}"))
    return store.read()


def late_call_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots whose nightly aggregates changed because calls arrived on a later day."""
    return series.find_late_restatements(load_valid_calls(spark, data_dir))


def history_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 15-minute history as is, along with its 1h, 4h and 8h rollups."""
    return prepare.aggregate_history(
        _read_slot_history(spark, data_dir), Workspace.fresh(spark, "history")
    )


def gap_fill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's regular slots, filling missing slots and days with empty slots."""
    return series.gap_fill_history(_read_slot_history(spark, data_dir))


def series_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history series as CSV partitioned by period, then read it back."""
    folder = new_folder_path(spark, "series-csv")
    series_df = load_history_series(spark, data_dir)
    write_csv(
        series_df, folder, order=["queue_id", "interval_start"], partition_by=["period"]
    )
    return read_csv(spark, folder, schema(QUEUE_KEY_SCHEMA, SERIES_SCHEMA))


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows of the series for each queue and period."""
    return series_checks.preview(load_history_series(spark, data_dir))


def site_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's queues into one hourly series."""
    return series.build_site_series(
        _read_slot_history(spark, data_dir), read_input(spark, data_dir, "call_queues")
    )


def slots_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored slots per queue and day, to find days with missing slots."""
    return series_checks.slots_per_day(_read_slot_history(spark, data_dir))


def slots_per_day_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of daily slot counts for each queue; a complete day has 32 slots."""
    return series_checks.slot_histogram(slots_per_day(spark, data_dir))


def validate_slot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored slots that are not valid call aggregates, with the rule each violates."""
    return series_checks.slot_problems(_read_slot_history(spark, data_dir))


def missing_aht_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive slots with no handle time; each gap drops many feature table rows."""
    return series_checks.missing_aht_runs(gap_fill_history(spark, data_dir))


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each queue's typical volume and handle time by weekday and slot."""
    return profiles.compute_intraday_profile(
        series.with_finite_aht(_read_slot_history(spark, data_dir))
    )


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest hours per queue and month."""
    return profiles.find_monthly_peaks(load_history_series(spark, data_dir, [HOUR]))


def _read_slot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "slot_history")
