"""Reports on the stored metrics and predictions of earlier backtest runs."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators import predictions, reports, staffing
from slotcast.sources.folders import new_folder_path
from slotcast.sources.tables import read_input, write_table


def results_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored metrics, rounded and labelled for display."""
    return reports.summary(_read_metrics(spark, data_dir))


def period_detail_report(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Return errors in long format with model labels and units, for one ``period`` or all."""
    return reports.period_detail(_read_metrics(spark, data_dir), period=period)


def best_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the lowest error for each run, period and target."""
    return reports.best_models(_read_metrics(spark, data_dir))


def mae_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for the MAE bar charts, partitioned by target."""
    comparison_df = reports.mae_comparison(_read_metrics(spark, data_dir))
    return write_table(
        comparison_df, new_folder_path(spark, "mae-comparison"), "target"
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's wins per site, to show where boosted trees are worth their cost."""
    queues_df = read_input(spark, data_dir, "call_queues")
    return reports.leaderboard(
        _read_metrics(spark, data_dir), _runs(spark, data_dir), queues_df
    )


def run_over_run_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each queue's GBT error between consecutive runs."""
    return reports.run_over_run(_read_metrics(spark, data_dir), _runs(spark, data_dir))


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for the actual vs. forecast time series charts, partitioned by period."""
    chart_df = predictions.actual_vs_forecast(_read_predictions(spark, data_dir))
    return write_table(chart_df, new_folder_path(spark, "actual-vs-forecast"), "period")


def calibration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for the calibration scatter plots, partitioned by period."""
    pairs_df = predictions.calibration_pairs(_read_predictions(spark, data_dir))
    return write_table(pairs_df, new_folder_path(spark, "calibration"), "period")


def sample_calibration_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of actual/predicted pairs small enough to plot."""
    return predictions.sample_prediction_pairs(_read_predictions(spark, data_dir))


def score_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run's error metrics from its stored predictions."""
    return predictions.score_predictions(_read_predictions(spark, data_dir))


def forecast_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's forecast error by weekday and hour, across all runs."""
    return predictions.compute_errors_by_hour(_read_predictions(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's approximate error quantiles over all stored predictions."""
    return predictions.compute_error_quantiles(_read_predictions(spark, data_dir))


def largest_forecast_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten GBT forecasts with the largest errors per queue, period and target."""
    return predictions.find_largest_errors(
        _read_predictions(spark, data_dir), _runs(spark, data_dir)
    )


def bottom_up_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up 15-minute forecasts to the longer periods, alongside the direct forecasts."""
    return predictions.build_bottom_up_forecasts(_read_predictions(spark, data_dir))


def staffing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agents needed per 15-minute forecast to answer 80% of calls in 20 seconds."""
    return staffing.staffing_need(_read_predictions(spark, data_dir))


def _read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "run_metrics")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "run_predictions")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "backtest_runs")
