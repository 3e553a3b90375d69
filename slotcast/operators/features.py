"""Calendar, cyclic, lag and rolling features of a series.

Lags and rolling windows are row-based, span nights and gaps, and exclude the current row, so no
feature leaks data from its own bucket or a later one.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from slotcast.frames import aggregate, select, top_n_per_group, union_all
from slotcast.functions.rolling import RollingWindowBuilder
from slotcast.functions.sql import lookup
from slotcast.functions.times import (
    calendar_parts,
    cyclical_encoding,
    next_bucket_start,
)
from slotcast.operators.ordered import CHUNK_ROWS, with_lookback_columns
from slotcast.settings import (
    BUSINESS_HOURS,
    QUEUE_KEYS,
    PERIODS,
    Keys,
    OpeningHours,
    Period,
)
from slotcast.sources.schemas import DOUBLE, INT, schema

# True for feature rows that can be used for training and evaluation.
IS_USABLE = "(complete AND aht IS NOT NULL)"

_CALENDAR_FEATURES = calendar_parts("interval_start")
_CYCLIC_FEATURES = {
    **cyclical_encoding("hour", "hour", 24),
    **cyclical_encoding("dow", "day_of_week", 7),
    **cyclical_encoding("month", "month - 1", 12),
}

# Names of the lag and rolling features to compute, or None for all.
FeatureSelection = Collection[str] | None


class WindowFeature(NamedTuple):
    """A ``statistic`` (a ``RollingWindowBuilder`` method) on a column, looking ``rows`` back."""

    column: str
    rows: int
    statistic: Callable[[RollingWindowBuilder, str, int], str] = (
        RollingWindowBuilder.lag
    )


def get_window_features(
    period: Period, only: FeatureSelection = None
) -> dict[str, WindowFeature]:
    """Return a period's lag and rolling features by name, in column order."""
    features = {
        "volume_lag1": WindowFeature("volume", 1),
        "volume_lag2": WindowFeature("volume", 2),
        "aht_lag1": WindowFeature("aht", 1),
        "aht_lag2": WindowFeature("aht", 2),
        "volume_lag_day": WindowFeature("volume", period.day_rows),
        "aht_lag_day": WindowFeature("aht", period.day_rows),
        "volume_lag_week": WindowFeature("volume", period.week_rows),
        "aht_lag_week": WindowFeature("aht", period.week_rows),
        "volume_roll_mean_4": WindowFeature("volume", 4, RollingWindowBuilder.mean),
        "aht_roll_mean_4": WindowFeature("aht", 4, RollingWindowBuilder.mean),
        "aht_roll_mean_8": WindowFeature("aht", 8, RollingWindowBuilder.mean),
        "aht_roll_std_4": WindowFeature("aht", 4, RollingWindowBuilder.std),
        "volume_roll_std_4": WindowFeature("volume", 4, RollingWindowBuilder.std),
    }
    for window_size in period.median_windows:
        features[f"aht_roll_median_{window_size}"] = WindowFeature(
            "aht", window_size, RollingWindowBuilder.median
        )
    return {
        name: feature
        for name, feature in features.items()
        if only is None or name in only
    }


def get_window_feature_names(
    periods: Sequence[Period] = PERIODS, only: FeatureSelection = None
) -> list[str]:
    """Return the lag and rolling column names for ``periods``, with medians last by window size."""
    features = {
        name: f
        for period in periods
        for name, f in get_window_features(period, only).items()
    }
    median_sizes = {
        name: f.rows
        for name, f in features.items()
        if f.statistic is RollingWindowBuilder.median
    }
    return sorted(features, key=lambda name: median_sizes.get(name, 0))


def get_feature_names(
    periods: Sequence[Period] = PERIODS, only: FeatureSelection = None
) -> list[str]:
    """Return all model input columns, which exclude the keys, the timestamp and both targets."""
    return [
        *_CALENDAR_FEATURES,
        *_CYCLIC_FEATURES,
        *get_window_feature_names(periods, only),
    ]


def get_feature_schema(
    periods: Sequence[Period] = PERIODS, only: FeatureSelection = None
) -> StructType:
    """Return the schema of the columns listed by ``get_feature_names``."""
    names = get_feature_names(periods, only)
    return schema(
        **{name: INT if name in _CALENDAR_FEATURES else DOUBLE for name in names}
    )


def get_lookback_rows(period: Period, only: FeatureSelection = None) -> int:
    """Return the number of preceding rows that a row's features depend on."""
    return max(feature.rows for feature in get_window_features(period, only).values())


def case_by_period(
    periods: Sequence[Period], expr_fn: Callable[[Period], object]
) -> str:
    """Return a SQL expression that selects the result of ``expr_fn`` for each row's period."""
    cases = {period.name: str(expr_fn(period)) for period in periods}
    distinct_exprs = set(cases.values())
    return distinct_exprs.pop() if len(distinct_exprs) == 1 else lookup("period", cases)


def add_features(
    series: DataFrame,
    keys: Keys = QUEUE_KEYS,
    periods: Sequence[Period] = PERIODS,
    only: FeatureSelection = None,
    changed: str | None = None,
    chunk_rows: int | None = CHUNK_ROWS,
) -> DataFrame:
    """Add the features to every row of a series table; features without enough history are null.

    Also adds three metadata columns: ``complete`` (the row has all its period's features),
    ``warm_up`` (too few rows precede it for that) and ``week_lag_start`` (the timestamp of its
    week lag's source row). If a ``changed`` predicate is given, only the rows that match it or
    depend on a matching row are returned.
    """
    rolling = RollingWindowBuilder(
        max(max(period.median_windows) for period in periods)
    )
    feature_exprs = {
        name: _window_feature_expr(rolling, name, periods)
        for name in get_window_feature_names(periods, only)
    }
    lookback_start = case_by_period(
        periods,
        lambda period: rolling.lag("interval_start", get_lookback_rows(period, only)),
    )
    metadata_exprs = {
        "complete": case_by_period(
            periods, lambda period: _has_full_history(rolling, period, only)
        ),
        "warm_up": f"{lookback_start} IS NULL",
        "week_lag_start": case_by_period(
            periods, lambda p: rolling.lag("interval_start", p.week_rows)
        ),
    }
    is_affected = "true"
    if changed:
        is_affected = f"{rolling.latest(changed)} >= coalesce({lookback_start}, {rolling.latest(changed)})"

    max_lookback = max(map(get_lookback_rows, periods))
    windowed_df = with_lookback_columns(
        series, [*keys, "period"], max_lookback, rolling.windows, chunk_rows
    )
    calendar_df = select(windowed_df.filter(is_affected), "*", **_CALENDAR_FEATURES)
    return select(
        calendar_df,
        *series.columns,
        *_CALENDAR_FEATURES,
        **_CYCLIC_FEATURES,
        **feature_exprs,
        **metadata_exprs,
    )


def filter_complete_rows(features_df: DataFrame) -> DataFrame:
    """Keep the rows that have an AHT and all their features, and drop the metadata columns."""
    return features_df.filter(IS_USABLE).drop("complete", "warm_up", "week_lag_start")


def build_feature_table(
    series: DataFrame, keys: Keys = QUEUE_KEYS, periods: Sequence[Period] = PERIODS
) -> DataFrame:
    """Compute the features of a series table and keep only the complete rows."""
    return filter_complete_rows(add_features(series, keys, periods))


def get_series_tail(
    series: DataFrame, keys: Keys = QUEUE_KEYS, periods: Sequence[Period] = PERIODS
) -> DataFrame:
    """Return only the trailing rows of each series that its next row's features depend on."""
    max_lookback = max(map(get_lookback_rows, periods))
    latest_df = top_n_per_group(
        series, [*keys, "period"], "interval_start DESC", max_lookback
    )
    return latest_df.filter(
        f"position <= {case_by_period(periods, get_lookback_rows)}"
    ).drop("position")


def build_next_bucket_features(
    series: DataFrame,
    keys: Keys = QUEUE_KEYS,
    periods: Sequence[Period] = PERIODS,
    hours: OpeningHours = BUSINESS_HOURS,
) -> DataFrame:
    """Compute the features and ``complete`` flag for the next regular bucket of each series."""
    series_keys = [*keys, "period"]
    history_df = select(
        get_series_tail(series, keys, periods),
        *series_keys,
        "interval_start",
        "volume",
        "aht",
    )
    last_bucket_df = aggregate(series, series_keys, last_start="max(interval_start)")
    next_start = case_by_period(
        periods, lambda p: next_bucket_start("last_start", p.minutes, hours)
    )
    extended_df = union_all(
        history_df,
        select(last_bucket_df, *series_keys, interval_start=next_start, is_next="true"),
    )
    next_bucket_df = add_features(extended_df, keys, periods, chunk_rows=None).filter(
        "is_next"
    )
    return select(
        next_bucket_df,
        *series_keys,
        "interval_start",
        "complete",
        *get_feature_names(periods),
    )


def _window_feature_expr(
    rolling: RollingWindowBuilder, name: str, periods: Sequence[Period]
) -> str:
    """Return the SQL for a lag or rolling feature; null for periods that don't define it."""
    supported_periods = [
        period for period in periods if name in get_window_features(period)
    ]

    def period_expr(period: Period) -> str:
        column, lookback_rows, statistic = get_window_features(period)[name]
        return f"double({statistic(rolling, column, lookback_rows)})"

    if len(supported_periods) == len(periods):
        return case_by_period(supported_periods, period_expr)
    # Multiply by a mask because Spark skips subexpression elimination inside conditional branches.
    period_mask = lookup("period", {period.name: 1 for period in supported_periods})
    return f"{case_by_period(supported_periods, period_expr)} * {period_mask}"


def _has_full_history(
    rolling: RollingWindowBuilder, period: Period, only: FeatureSelection
) -> str:
    """Return a SQL predicate that is true if no feature is null.

    It checks the inputs rather than the computed features, so filtering on it is cheap.
    """
    lag_checks, max_window_sizes = [], {}
    for column, lookback_rows, statistic in get_window_features(period, only).values():
        if statistic is RollingWindowBuilder.lag:
            lag_checks.append(f"{rolling.lag(column, lookback_rows)} IS NOT NULL")
        else:
            max_window_sizes[column] = max(
                lookback_rows, max_window_sizes.get(column, 0)
            )
    return " AND ".join(
        [
            *lag_checks,
            *(rolling.all_present(*window) for window in max_window_sizes.items()),
        ]
    )
