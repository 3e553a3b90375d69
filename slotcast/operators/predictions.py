"""Error analysis and chart tables for stored predictions.

``keys`` identify the backtest that a row belongs to. Rows with the same keys, period and timestamp
are duplicates and are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotcast.frames import (
    aggregate,
    null_safe_join,
    select,
    top_n_per_group,
    with_columns,
)
from slotcast.functions.measures import (
    approximate_quantiles,
    finite_or_null,
    mae,
    weighted_aht,
)
from slotcast.functions.sql import literal, is_in, inline_records
from slotcast.functions.times import calendar_parts
from slotcast.operators.profiles import TAIL_QUANTILES
from slotcast.operators.series import aggregate_by_bucket
from slotcast.settings import (
    RUN_KEYS,
    MODELS,
    PERIODS,
    QUARTER_HOUR,
    TARGETS,
    Keys,
    Period,
)
from slotcast.sizing import repartition_by_keys
from slotcast.sources.schemas import PREDICTED_VALUES_SCHEMA

HAS_ACTUAL_AND_PREDICTED = "actual IS NOT NULL AND predicted IS NOT NULL"
_ERROR_METRICS = {"mae": mae("actual", "predicted"), "bias": "avg(predicted - actual)"}


def deduplicate_predictions(predictions: DataFrame, keys: Keys = RUN_KEYS) -> DataFrame:
    """Keep one row per bucket, and replace NaN and infinite values with null."""
    bucket_keys = [*keys, "period", "interval_start"]
    deduped_df = repartition_by_keys(predictions, bucket_keys).dropDuplicates(
        bucket_keys
    )
    return with_columns(
        deduped_df,
        **{name: finite_or_null(name) for name in PREDICTED_VALUES_SCHEMA.names},
    )


def unpivot_predictions(
    predictions: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Unpivot each row to one per ``target`` and ``model``, with ``actual`` and ``predicted``."""
    unpivot_expr = inline_records(
        {
            "target": literal(target.name),
            "model": literal(model),
            "actual": f"{target.column}_true",
            "predicted": f"{target.column}_pred_{model}",
        }
        for target in TARGETS
        for model in models
    )
    return select(predictions, "*", unpivot_expr).drop(*PREDICTED_VALUES_SCHEMA.names)


def get_prediction_pairs(
    predictions: DataFrame, keys: Keys = RUN_KEYS, models: Sequence[str] = MODELS
) -> DataFrame:
    """Return the ``unpivot_predictions`` rows whose actual and predicted values are both finite."""
    return unpivot_predictions(
        deduplicate_predictions(predictions, keys), models
    ).filter(HAS_ACTUAL_AND_PREDICTED)


def actual_vs_forecast(predictions: DataFrame, keys: Keys = RUN_KEYS) -> DataFrame:
    """Unpivot to one ``value`` per bucket, target and chart series; nulls are plotted as gaps."""
    series_suffixes = {"actual": "true", **{model: f"pred_{model}" for model in MODELS}}
    unpivot_expr = inline_records(
        {
            "target": literal(target.name),
            "series": literal(series_name),
            "value": f"{target.column}_{suffix}",
            "unit": literal(target.unit),
        }
        for target in TARGETS
        for series_name, suffix in series_suffixes.items()
    )
    return select(
        deduplicate_predictions(predictions, keys),
        *keys,
        "period",
        "interval_start",
        unpivot_expr,
    )


def calibration_pairs(predictions: DataFrame, keys: Keys = RUN_KEYS) -> DataFrame:
    """Return (actual, predicted) pairs for scatter plots, with each plot's axis limits.

    The limits cover every finite value, even when the other value in its pair is missing.
    """
    chart_keys = [*keys, "period", "target", "model"]
    finite_values = f"{finite_or_null('actual')}, {finite_or_null('predicted')}"
    axis_limits_df = aggregate(
        unpivot_predictions(predictions),
        chart_keys,
        axis_min=f"min(least({finite_values}))",
        axis_max=f"max(greatest({finite_values}))",
    )
    return null_safe_join(
        get_prediction_pairs(predictions, keys), axis_limits_df, chart_keys
    )


def score_predictions(predictions: DataFrame, keys: Keys = RUN_KEYS) -> DataFrame:
    """Compute the pair count, MAE and bias per backtest, period, target and model.

    MAE and bias are null for groups with no pairs.
    """
    long_df = unpivot_predictions(deduplicate_predictions(predictions, keys))
    group_cols = [*keys, "period", "target", "model"]
    return aggregate(
        long_df,
        group_cols,
        pairs=f"count_if({HAS_ACTUAL_AND_PREDICTED})",
        **_ERROR_METRICS,
    )


def compute_errors_by_hour(predictions: DataFrame, keys: Keys = RUN_KEYS) -> DataFrame:
    """Compute each model's errors by weekday (Monday is 0) and hour, across all backtests."""
    calendar_df = select(
        deduplicate_predictions(predictions, keys),
        "*",
        **calendar_parts("interval_start"),
    )
    return aggregate(
        unpivot_predictions(calendar_df).filter(HAS_ACTUAL_AND_PREDICTED),
        ["period", "target", "model", "day_of_week", "hour"],
        pairs="count(*)",
        mean_actual="avg(actual)",
        **_ERROR_METRICS,
    )


def compute_error_quantiles(
    predictions: DataFrame, keys: Keys = RUN_KEYS, accuracy: int = 5000
) -> DataFrame:
    """Estimate the median and tail quantiles of each model's absolute error across backtests."""
    return aggregate(
        get_prediction_pairs(predictions, keys),
        ["period", "target", "model"],
        pairs="count(*)",
        **approximate_quantiles("abs(actual - predicted)", TAIL_QUANTILES, accuracy),
    )


def find_largest_errors(
    predictions: DataFrame, runs: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` largest GBT errors per queue, period and target across ``runs``."""
    pairs_df = get_prediction_pairs(predictions, RUN_KEYS, ["gbt"]).join(
        select(runs, "run_id", "queue_id"), "run_id"
    )
    errors_df = select(pairs_df, "*", abs_error="abs(actual - predicted)")
    group_cols = ["queue_id", "period", "target"]
    top_errors_df = top_n_per_group(
        errors_df, group_cols, "abs_error DESC, run_id, interval_start", top_n
    )
    return select(
        top_errors_df,
        *group_cols,
        "position",
        "run_id",
        "interval_start",
        "actual",
        "predicted",
        "abs_error",
    )


def sample_prediction_pairs(
    predictions: DataFrame, keys: Keys = RUN_KEYS, sample_size: int = 1000
) -> DataFrame:
    """Uniformly sample ``sample_size`` pairs per period, target and model.

    Each row includes its group's ``population`` size. The pairs with the lowest hashes are
    selected, so the sample is deterministic.
    """
    group_cols = ["period", "target", "model"]
    row_key = ", ".join([*keys, "interval_start"])
    pairs_df = get_prediction_pairs(predictions, keys)
    with_population_df = null_safe_join(
        pairs_df, aggregate(pairs_df, group_cols, population="count(*)"), group_cols
    )
    normalized_hash = f"xxhash64({row_key}, {', '.join(group_cols)}) / pow(2, 64) + 0.5"
    # The sampled hashes fall well below this threshold, so pre-filtering avoids ranking most rows.
    threshold = f"{2 * sample_size + 200} / population"
    candidates_df = select(with_population_df, "*", _share=normalized_hash).filter(
        f"_share <= {threshold}"
    )
    return top_n_per_group(
        candidates_df, group_cols, f"_share, {row_key}", sample_size
    ).drop("_share", "position")


def build_bottom_up_forecasts(
    predictions: DataFrame,
    keys: Keys = RUN_KEYS,
    periods: Sequence[Period] = PERIODS[1:],
) -> DataFrame:
    """Roll up quarter-hour GBT forecasts to ``periods`` and join them to the direct forecasts."""

    def select_gbt_forecasts(
        selected_periods: Sequence[Period], suffix: str
    ) -> DataFrame:
        filtered_df = predictions.filter(
            is_in("period", (period.name for period in selected_periods))
        )
        forecast_exprs = {
            f"{t.column}{suffix}": f"{t.column}_pred_gbt" for t in TARGETS
        }
        return select(
            deduplicate_predictions(filtered_df, keys),
            *keys,
            "period",
            "interval_start",
            **forecast_exprs,
        )

    bottom_up_df = aggregate_by_bucket(
        select_gbt_forecasts([QUARTER_HOUR], "")
        .filter("volume IS NOT NULL")
        .drop("period"),
        keys,
        periods,
        slots="count(*)",
        volume_bottom_up="sum(volume)",
        aht_bottom_up=weighted_aht(),
    )
    return null_safe_join(
        bottom_up_df,
        select_gbt_forecasts(periods, "_direct"),
        [*keys, "period", "interval_start"],
        "left",
    )
