"""Queries on the naive and seasonal baseline forecasts, which need no training."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.jobs import publish
from slotcast.operators import evaluation, features, splits
from slotcast.plans.inputs import (
    create_feature_workspace,
    load_history_series,
    split_features,
)
from slotcast.settings import ALIGNED_PERIODS


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both baselines' test predictions and errors for every queue, and return the errors."""
    return publish.baseline_backtest(create_feature_workspace(spark, data_dir))


def aligned_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baselines with calendar-aligned week lags, a fairer benchmark at 4h and 8h."""
    return publish.baseline_backtest(
        create_feature_workspace(spark, data_dir, ALIGNED_PERIODS)
    )


def seasonal_lag_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the seasonal baseline's accuracy loss from a row-based versus calendar week lag."""
    series = load_history_series(spark, data_dir)
    test_rows = splits.with_split(features.add_features(series)).filter(splits.IS_TEST)
    return evaluation.compare_seasonal_lags(test_rows, series)


def weekly_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both baselines' errors per week, to check whether the test week is representative."""
    return evaluation.compute_weekly_errors(split_features(spark, data_dir))


def baseline_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% error band per seasonal test forecast from its series' validation errors."""
    return evaluation.compute_error_bands(split_features(spark, data_dir))
