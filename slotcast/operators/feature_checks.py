"""Feature table diagnostics: dropped rows, lag alignment, correlations and distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotcast.frames import aggregate, null_safe_join, select
from slotcast.functions.measures import approximate_quantiles
from slotcast.functions.sql import literal, inline_records
from slotcast.functions.times import add_minutes
from slotcast.operators.features import IS_USABLE
from slotcast.operators.scaling import CONSTANT_FEATURE_THRESHOLD, aggregate_by_feature
from slotcast.settings import QUEUE_KEYS, MINUTES_PER_DAY, TARGETS, Keys

# True for a feature row whose week lag comes from exactly seven days earlier.
IS_WEEK_ALIGNED = (
    f"({add_minutes('week_lag_start', 7 * MINUTES_PER_DAY)} <=> interval_start)"
)
SPREAD_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def count_dropped_rows(features_df: DataFrame, keys: Keys = QUEUE_KEYS) -> DataFrame:
    """Count kept and dropped rows per series, attributing each drop to the first matching reason."""
    return aggregate(
        features_df,
        [*keys, "period"],
        rows_before="count(*)",
        rows_after=f"count_if({IS_USABLE})",
        warm_up_rows="count_if(warm_up)",
        no_aht_rows="count_if(NOT warm_up AND aht IS NULL)",
        no_history_rows="count_if(NOT warm_up AND aht IS NOT NULL AND NOT complete)",
    )


def with_calendar_lag(
    rows: DataFrame, series: DataFrame, suffix: str, days: int, keys: Keys = QUEUE_KEYS
) -> DataFrame:
    """Add ``volume_<suffix>`` and ``aht_<suffix>``, the series' values exactly ``days`` earlier."""
    shifted_df = select(
        series,
        *keys,
        "period",
        interval_start=add_minutes("interval_start", days * MINUTES_PER_DAY),
        **{f"{target.column}_{suffix}": target.column for target in TARGETS},
    )
    return null_safe_join(rows, shifted_df, [*keys, "period", "interval_start"], "left")


def compute_calendar_lags(
    features_df: DataFrame, series: DataFrame, keys: Keys = QUEUE_KEYS
) -> DataFrame:
    """Compute calendar day and week lags, alongside the timestamp of the row-based week lag."""
    lagged_df = select(features_df, *keys, "period", "interval_start", "week_lag_start")
    for suffix, days in (("prev_day", 1), ("prev_week", 7)):
        lagged_df = with_calendar_lag(lagged_df, series, suffix, days, keys)
    return select(
        lagged_df,
        "* EXCEPT (week_lag_start)",
        row_lag_start="week_lag_start",
        aligned=IS_WEEK_ALIGNED,
    )


def compute_target_correlations(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson's r per period for each feature and target; null if either is constant."""
    agg_exprs = {"train_rows": "count(*)", "value_spread": "stddev_pop(value)"}
    for column in (target.column for target in TARGETS):
        agg_exprs[f"{column}_spread"] = f"stddev_pop({column})"
        agg_exprs[f"{column}_covariance"] = f"covar_pop(value, {column})"
    moments_df = aggregate_by_feature(rows, ["period"], features, **agg_exprs)

    def correlation_expr(column: str) -> str:
        has_variance = (
            f"least(value_spread, {column}_spread) >= {CONSTANT_FEATURE_THRESHOLD}"
        )
        pearson_r = f"{column}_covariance / (value_spread * {column}_spread)"
        return f"IF({has_variance}, greatest(-1, least(1, {pearson_r})), NULL)"

    unpivot_expr = inline_records(
        {
            "target": literal(target.name),
            "feature": "feature",
            "train_rows": "train_rows",
            "correlation": correlation_expr(target.column),
        }
        for target in TARGETS
    )
    return select(moments_df, "period", unpivot_expr)


def compute_feature_quantiles(
    rows: DataFrame, features: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Compute approximate feature quantiles per period and split, to show drift between splits."""
    summary_exprs = {}
    for name in features:
        fields = {"row_count": f"count({name})"}
        fields |= approximate_quantiles(name, SPREAD_QUANTILES, accuracy)
        struct_args = ", ".join(f"'{field}', {expr}" for field, expr in fields.items())
        summary_exprs[name] = f"named_struct('feature', '{name}', {struct_args})"
    wide_df = aggregate(rows, ["period", "split"], **summary_exprs)
    long_df = select(
        wide_df, "period", "split", f"inline(array({', '.join(features)}))"
    )
    return long_df.filter("row_count > 0")
