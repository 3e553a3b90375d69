"""Predictions and error metrics for the baselines and any model evaluated against them.

All forecasts here are one step ahead: a test row's lags may be actual values from the test week.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotcast.frames import aggregate, null_safe_join, select
from slotcast.functions.measures import mae
from slotcast.functions.sql import CUMULATIVE_FRAME, literal, over, inline_records
from slotcast.functions.times import trunc_to_week
from slotcast.operators.feature_checks import IS_WEEK_ALIGNED, with_calendar_lag
from slotcast.operators.features import IS_USABLE
from slotcast.operators.splits import IS_TEST, IS_VALIDATION
from slotcast.settings import (
    BASELINE_LAGS,
    BASELINES,
    QUEUE_KEYS,
    MODELS,
    TARGETS,
    Keys,
)
from slotcast.sources.schemas import PREDICTED_VALUES_SCHEMA


def with_baselines(rows: DataFrame) -> DataFrame:
    """Add each target's ``_pred_naive`` (previous bucket) and ``_pred_seasonal`` (week lag)."""
    baseline_exprs = {
        f"{target.column}_pred_{baseline}": f"{target.column}_{lag}"
        for target in TARGETS
        for baseline, lag in BASELINE_LAGS.items()
    }
    return select(rows, "*", **baseline_exprs)


def build_predictions_table(rows: DataFrame, keys: Keys = QUEUE_KEYS) -> DataFrame:
    """Select actuals, baseline predictions and any ``_pred_gbt`` columns from feature rows."""
    actual_exprs = {
        f"{target.column}_true": f"double({target.column})" for target in TARGETS
    }
    wide_df = select(with_baselines(rows), "*", **actual_exprs)
    value_cols = [
        name for name in PREDICTED_VALUES_SCHEMA.names if name in wide_df.columns
    ]
    return select(wide_df, *keys, "period", "interval_start", *value_cols)


def build_metrics_table(
    predictions: DataFrame,
    split_sizes: DataFrame,
    keys: Keys,
    models: Sequence[str] = MODELS,
) -> DataFrame:
    """Compute each model's MAE per group and target, with ``train_rows`` from ``split_sizes``."""
    mae_exprs = {
        f"{target.column}_{model}": mae(
            f"{target.column}_true", f"{target.column}_pred_{model}"
        )
        for target in TARGETS
        for model in models
    }
    metrics_df = aggregate(predictions, keys, test_rows="count(*)", **mae_exprs)
    unpivot_expr = inline_records(
        {
            "target": literal(target.name),
            **{f"{m}_mae": f"{target.column}_{m}" for m in models},
        }
        for target in TARGETS
    )
    joined_df = null_safe_join(
        metrics_df, select(split_sizes, *keys, "train_rows"), keys
    )
    return select(joined_df, *keys, unpivot_expr, "train_rows", "test_rows")


def compute_naive_val_mae(validation_df: DataFrame, keys: Keys) -> DataFrame:
    """Compute ``naive_val_mae`` per group and target, the baseline that a candidate must beat."""
    long_df = _unpivot_targets(validation_df)
    return aggregate(long_df, [*keys, "target"], naive_val_mae=mae("actual", "naive"))


def compare_seasonal_lags(
    features_df: DataFrame, series: DataFrame, keys: Keys = QUEUE_KEYS
) -> DataFrame:
    """Compare the MAE of the row-based week lag with that of the seven-day calendar lag."""
    lagged_df = with_calendar_lag(
        features_df.filter(IS_USABLE), series, "prev_week", 7, keys
    )
    return aggregate(
        _unpivot_targets(
            lagged_df.filter("aht_prev_week IS NOT NULL"), by_calendar="prev_week"
        ),
        ["period", "target"],
        test_rows="count(*)",
        misaligned_rows=f"count_if(NOT {IS_WEEK_ALIGNED})",
        row_lag_mae=mae("actual", "seasonal"),
        calendar_lag_mae=mae("actual", "by_calendar"),
    )


def compute_weekly_errors(rows: DataFrame, keys: Keys = QUEUE_KEYS) -> DataFrame:
    """Compute each baseline's weekly MAE and its cumulative MAE through the end of each week."""
    group_cols = [*keys, "period", "target"]
    weekly_df = aggregate(
        _unpivot_targets(rows),
        [*group_cols, f"{trunc_to_week('interval_start')} AS week_start"],
        scored_rows="count(*)",
        **{name: f"sum(abs(actual - {name}))" for name in BASELINES},
    )
    running_window = over(group_cols, "week_start", CUMULATIVE_FRAME)
    weekly_maes = {f"{name}_mae": f"{name} / scored_rows" for name in BASELINES}
    running_maes = {
        f"running_{name}_mae": f"sum({name}) {running_window} / sum(scored_rows) {running_window}"
        for name in BASELINES
    }
    return select(
        weekly_df,
        *group_cols,
        "week_start",
        "scored_rows",
        **weekly_maes,
        **running_maes,
    )


def compute_error_bands(
    rows: DataFrame, keys: Keys = QUEUE_KEYS, coverage_pct: int = 90
) -> DataFrame:
    """Compute a prediction interval around each seasonal forecast in the test split.

    The interval covers ``coverage_pct`` percent of validation errors. Each window partition holds
    only one series' validation and test days, regardless of the length of its history.
    """
    group_cols = [*keys, "period", "target"]
    errors_df = select(
        _unpivot_targets(rows.filter(f"{IS_VALIDATION} OR {IS_TEST}")),
        "*",
        error=f"IF({IS_VALIDATION}, abs(actual - seasonal), NULL)",
    )
    rank = f"row_number() {over(group_cols, 'error NULLS LAST')}"
    count = f"count(error) {over(group_cols)}"
    ranked_df = select(
        errors_df, "*", covers=f"100L * {rank} >= {coverage_pct} * {count}"
    )
    bands_df = select(
        ranked_df, "*", half_width=f"min(IF(covers, error, NULL)) {over(group_cols)}"
    )
    return select(
        bands_df.filter(IS_TEST),
        *keys,
        "period",
        "interval_start",
        "target",
        "actual",
        forecast="seasonal",
        half_width="half_width",
        lower_bound="seasonal - half_width",
        upper_bound="seasonal + half_width",
    )


def _unpivot_targets(rows: DataFrame, **extra_lags: str) -> DataFrame:
    """Unpivot each feature row to one row per ``target``, with ``actual`` and baseline columns."""
    lags = {**BASELINE_LAGS, **extra_lags}
    unpivot_expr = inline_records(
        {
            "target": literal(target.name),
            "actual": f"double({target.column})",
            **{name: f"double({target.column}_{lag})" for name, lag in lags.items()},
        }
        for target in TARGETS
    )
    return select(rows, "*", unpivot_expr)
