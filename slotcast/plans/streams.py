"""Queries that replay a stored table through a streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.frames import select
from slotcast.functions.sql import literal
from slotcast.functions.times import epoch_seconds
from slotcast.jobs import forecast, prepare
from slotcast.jobs.workspace import Workspace
from slotcast.operators.cleaning import PII_COLUMNS
from slotcast.plans.inputs import create_model_workspace
from slotcast.settings import QUARTER_HOUR, VOLUME
from slotcast.sources.tables import read_input
from slotcast.streaming.base import StreamJob
from slotcast.streaming.calls import (
    CleanCallsJob,
    ClosedSlotsJob,
    LiveSlotsJob,
    QualityMonitorJob,
)
from slotcast.streaming.feeds import Replay
from slotcast.streaming.forecasts import ForecastErrorsJob, SlotScoringJob
from slotcast.streaming.live import LiveForecastsJob
from slotcast.streaming.slots import PeriodRollupsJob, RollingFeaturesJob

_ARRIVAL_ORDER = epoch_seconds("received_at")
_EVENT_TIME_ORDER = epoch_seconds("interval_start")


def stream_clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean calls as they arrive and quarantine invalid rows."""
    job = CleanCallsJob(Workspace.fresh(spark, "stream-clean"))
    return _replay_as_stream(
        read_input(spark, data_dir, "call_log"), _ARRIVAL_ORDER, job
    )


def stream_slot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain 15-minute volume and handle time per queue, updating slots for late calls."""
    job = LiveSlotsJob(Workspace.fresh(spark, "stream-slots"))
    return _replay_as_stream(
        read_input(spark, data_dir, "call_log"), _ARRIVAL_ORDER, job
    )


def stream_closed_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each 15-minute slot once, an hour after it ends, and quarantine later arrivals."""
    job = ClosedSlotsJob(Workspace.fresh(spark, "stream-closed"))
    _replay_as_stream(read_input(spark, data_dir, "call_log"), _ARRIVAL_ORDER, job)
    job.finish()
    return job.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's data quality issues and delays per hour as rows arrive."""
    job = QualityMonitorJob(Workspace.fresh(spark, "stream-quality"))
    return _replay_as_stream(
        read_input(spark, data_dir, "call_log"), _ARRIVAL_ORDER, job
    )


def stream_period_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the 1h, 4h and 8h rollups as 15-minute totals arrive."""
    job = PeriodRollupsJob(Workspace.fresh(spark, "stream-rollups"))
    return _replay_as_stream(
        read_input(spark, data_dir, "slot_history"), _EVENT_TIME_ORDER, job
    )


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update short lags and rolling statistics as 15-minute slots arrive."""
    job = RollingFeaturesJob(
        Workspace.fresh(spark, "stream-features", periods=[QUARTER_HOUR])
    )
    return _replay_as_stream(
        read_input(spark, data_dir, "slot_history"), _EVENT_TIME_ORDER, job
    ).drop("period")


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each model's daily error per queue as the runs' predictions arrive."""
    runs_df = read_input(spark, data_dir, "backtest_runs")
    job = ForecastErrorsJob(Workspace.fresh(spark, "stream-errors"), runs_df)
    return _replay_as_stream(
        read_input(spark, data_dir, "run_predictions"), _EVENT_TIME_ORDER, job
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a volume model, then score incoming 15-minute slots from the test week onward."""
    workspace = create_model_workspace(spark, data_dir, VOLUME, "squared")
    slots_df = read_input(spark, data_dir, "slot_history")
    history_filter = f"interval_start < {literal(workspace.dates.test_start)}"
    job = SlotScoringJob(workspace)
    job.start_from(slots_df.filter(history_filter))
    return select(
        _replay_as_stream(
            slots_df.filter(f"NOT {history_filter}"), _EVENT_TIME_ORDER, job
        ),
        "queue_id",
        "interval_start",
        actual="volume_true",
        naive="volume_pred_naive",
        predicted="volume_pred_gbt",
    ).filter("predicted IS NOT NULL")


def stream_live_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on calls received before the test week, then stream one-slot-ahead forecasts."""
    workspace = Workspace.fresh(spark, "stream-forecasts", periods=[QUARTER_HOUR])
    raw_df = read_input(spark, data_dir, "call_log")
    test_start = workspace.dates.test_start
    history_filter = f"received_at < {literal(test_start)}"
    calls_df = prepare.clean(raw_df.filter(history_filter), workspace)
    prepare.aggregate_calls(calls_df, workspace)
    prepare.featurize(workspace)
    spaces_df = read_input(spark, data_dir, "search_spaces")
    forecast.train(
        workspace,
        forecast.first_candidates(spaces_df, workspace.periods),
        before=test_start,
    )

    job = LiveForecastsJob(workspace, calls_df, test_start)
    return _replay_as_stream(
        raw_df.filter(f"NOT {history_filter}"), _ARRIVAL_ORDER, job
    )


def _replay_as_stream(df: DataFrame, arrival: str, job: StreamJob) -> DataFrame:
    with Replay.of(df, arrival, withheld=PII_COLUMNS) as replay:
        replay.drain(job.writers(replay.stream()))
    return job.read()
