"""Queries on search spaces and backtest run history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from slotcast.frames import select
from slotcast.functions.times import epoch_seconds
from slotcast.jobs import publish
from slotcast.jobs.incremental import MetricsStore
from slotcast.operators import runs, search_spaces
from slotcast.operators.presets import build_settings_table
from slotcast.sources.folders import new_folder_path
from slotcast.sources.tables import RESULT_TABLES, read_input
from slotcast.streaming.feeds import batch_number_expr


def expand_search_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the configured search spaces and expand them into numbered, typed candidates."""
    return search_spaces.build_candidates(read_input(spark, data_dir, "search_spaces"))


def resolve_run_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods selected by each run's command-line arguments."""
    return select(
        runs.explode_run_periods(_runs(spark, data_dir)),
        "run_id",
        "period",
        "queue_id",
        "position",
    )


def preset_grid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate the recorded runs would fit under the full preset search spaces."""
    presets_df = search_spaces.build_candidates(build_settings_table(spark))
    # Safe to broadcast: the presets are library constants and always have 1,296 rows.
    candidates_df = runs.explode_run_periods(_runs(spark, data_dir)).join(
        broadcast(presets_df), "period"
    )
    return select(candidates_df, "run_id", *presets_df.columns)


def cached_volume_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest volume parameters per queue and period; empty if none are stored yet."""
    return runs.get_cached_volume_params(
        _read_params(spark, data_dir), _runs(spark, data_dir)
    )


def best_stored_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters with the lowest validation error per queue, period and target."""
    return runs.get_best_stored_params(
        _read_params(spark, data_dir), _runs(spark, data_dir)
    )


def plan_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine where each run can reuse stored parameters and how many model fits remain."""
    spaces = search_spaces.resolve_spaces(read_input(spark, data_dir, "search_spaces"))
    return runs.build_search_plan(
        _runs(spark, data_dir), _read_params(spark, data_dir), spaces
    )


def upsert_run_metrics(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Upsert metrics into a stored table in run order; each run replaces its selected periods."""
    runs_df = _runs(spark, data_dir)
    metrics_df = read_input(spark, data_dir, "run_metrics")
    batch_expr = batch_number_expr(runs_df, epoch_seconds("started_at"), batches)
    store = MetricsStore(spark, new_folder_path(spark, "current-metrics"))
    for batch_id in range(batches):
        store.apply(batch_id, runs_df.filter(f"{batch_expr} = {batch_id}"), metrics_df)
    return store.read()


def publish_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish predictions for each queue and period from the latest run that produced any."""
    predictions_df = read_input(spark, data_dir, "run_predictions")
    return publish.publish_predictions(
        predictions_df, _runs(spark, data_dir), new_folder_path(spark, "published")
    )


def result_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's metrics, parameters and predictions exist and are consistent."""
    result_dfs = (
        read_input(spark, data_dir, name, optional=True) for name in RESULT_TABLES
    )
    return runs.audit_results(_runs(spark, data_dir), *result_dfs)


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "backtest_runs")


def _read_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "run_params", optional=True)
