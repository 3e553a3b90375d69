"""Queries that build, split, scale and profile feature tables."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from slotcast.frames import select
from slotcast.functions.sql import literal
from slotcast.jobs import prepare, publish
from slotcast.jobs.incremental import FeatureStore
from slotcast.jobs.workspace import Workspace
from slotcast.operators import feature_checks, features, scaling, splits
from slotcast.operators.features import get_feature_names
from slotcast.plans.inputs import (
    create_feature_workspace,
    load_history_series,
    split_features,
    load_valid_calls,
)
from slotcast.sources.tables import materialize, read_input

# Boundaries between incremental loads. The second falls inside a bucket of every longer period.
LOAD_CUTOFFS = (datetime(2023, 7, 10), datetime(2023, 7, 17, 12, 30))


def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar, cyclic, lag and rolling features of every complete series row."""
    return create_feature_workspace(spark, data_dir).features()


def calls_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every queue's feature tables from the raw log without persisting individual calls."""
    workspace = Workspace.fresh(spark, "call-features")
    prepare.aggregate_calls(load_valid_calls(spark, data_dir), workspace)
    return prepare.featurize(workspace)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw log to features, and report each stage's size and time range."""
    workspace = Workspace.fresh(spark, "stage-sizes")
    prepare.clean(read_input(spark, data_dir, "call_log"), workspace)
    prepare.aggregate_calls(workspace.calls(), workspace)
    prepare.featurize(workspace)
    return publish.stage_sizes(workspace)


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = LOAD_CUTOFFS
) -> DataFrame:
    """Build the feature tables incrementally, rewriting only the rows that each load affects."""
    history = read_input(spark, data_dir, "slot_history")
    store = FeatureStore(Workspace.fresh(spark, "feature-refresh"))
    for load_id, (start, end) in enumerate(
        pairwise([datetime.min, *cuts, datetime.max])
    ):
        load_filter = (
            f"interval_start >= {literal(start)} AND interval_start < {literal(end)}"
        )
        store.refresh(load_id, history.filter(load_filter))
    return features.filter_complete_rows(store.read())


def next_interval_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input for the next bucket of each series."""
    return features.build_next_bucket_features(load_history_series(spark, data_dir))


def calendar_true_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-based day and week lags, and flag whether the row-based week lag matches."""
    series = load_history_series(spark, data_dir)
    return feature_checks.compute_calendar_lags(features.add_features(series), series)


def feature_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped from the feature tables, by series and reason."""
    return feature_checks.count_dropped_rows(
        features.add_features(load_history_series(spark, data_dir))
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each series' feature rows per split, and flag whether it can be backtested alone."""
    rows = split_features(spark, data_dir)
    series = load_history_series(spark, data_dir)
    return splits.compute_split_sizes(rows, ["queue_id", "period"], series)


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each period's two scalers: one for tuning and one for the final model."""
    scalers = scaling.fit_backtest_scalers(
        split_features(spark, data_dir), get_feature_names()
    )
    return materialize(scalers, "scalers")


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the final model's train and test input, fitting scalers on train rows only."""
    rows = splits.filter_train_and_test_rows(build_feature_tables(spark, data_dir))
    scaled = scaling.standardize(
        rows, rows.filter("split = 'train'"), get_feature_names()
    )
    id_columns = ["queue_id", "period", "interval_start", "split"]
    return select(scaled, *id_columns, "volume", "aht", *get_feature_names())


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with volume and handle time over the train rows."""
    train_rows = split_features(spark, data_dir).filter(splits.IS_TRAIN)
    return feature_checks.compute_target_correlations(train_rows, get_feature_names())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lag and rolling feature quantiles per split, to detect drift before a backtest."""
    rows = split_features(spark, data_dir)
    return feature_checks.compute_feature_quantiles(
        rows, features.get_window_feature_names()
    )
