"""Standardize features using the mean and population standard deviation of the fitted rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from slotcast.frames import aggregate, select
from slotcast.functions.sql import literal
from slotcast.operators.splits import IS_FIT, IS_TRAIN
from slotcast.settings import Keys

# A feature whose standard deviation is below this threshold is treated as constant.
CONSTANT_FEATURE_THRESHOLD = 1e-6


def aggregate_by_feature(
    rows: DataFrame, keys: Keys, features: Sequence[str], /, **measures: str
) -> DataFrame:
    """Unpivot the features and aggregate each non-null ``value`` by group and ``feature``.

    ``index`` is the feature's position in ``features``. The long format is used because Spark's
    code generation handles a few aggregates over many rows, but not dozens of aggregate columns.
    """
    unpivoted = select(
        rows, "*", f"posexplode(array({', '.join(features)})) AS (index, value)"
    )
    aggregated = aggregate(
        unpivoted.filter("value IS NOT NULL"), [*keys, "index"], **measures
    )
    return select(
        aggregated, "*", feature=f"array({', '.join(map(literal, features))})[index]"
    )


def fit_scalers(
    rows: DataFrame, keys: Keys, features: Sequence[str], fit_condition: str = "true"
) -> DataFrame:
    """Fit one scaler per group on the rows matching ``fit_condition``.

    Each scaler has the arrays ``features``, ``means`` and ``scales``, which omit features with no
    values to fit on. ``group_rows`` counts all rows in the group.
    """
    moments = aggregate_by_feature(
        rows, keys, features, rows="count(*)", **_scaler_aggregates(fit_condition)
    )
    scalers = aggregate(
        moments.filter("fitted_rows > 0"),
        keys,
        group_rows="max(rows)",
        each="sort_array(collect_list(struct(index, feature, mean, scale)))",
    )
    array_columns = {
        "features": "each.feature",
        "means": "each.mean",
        "scales": "each.scale",
    }
    return select(scalers, *keys, "group_rows", **array_columns)


def fit_backtest_scalers(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit two scalers per period and feature: 'tune' on the fit rows, 'final' on all train rows."""
    scaler_exprs = {}
    for scaler, fit_condition in (("tune", IS_FIT), ("final", "true")):
        fields = ", ".join(
            f"'{name}', {sql}"
            for name, sql in _scaler_aggregates(fit_condition).items()
        )
        scaler_exprs[scaler] = f"named_struct('scaler', '{scaler}', {fields})"
    wide_df = aggregate_by_feature(
        rows.filter(IS_TRAIN), ["period"], features, **scaler_exprs
    )
    long_df = select(wide_df, "period", "feature", "inline(array(tune, final))").filter(
        "fitted_rows > 0"
    )
    return select(
        long_df, "period", "scaler", "feature", "fitted_rows", "mean", "scale"
    )


def standardize(
    rows: DataFrame, train_rows: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Scale features per period using ``train_rows``, dropping periods with no training rows."""
    stat_exprs, scaled_exprs = {}, {}
    # A feature without a scaler is divided by 0, which gives null. Non-nullable statistics
    # avoid two null checks per value.
    for name in features:
        for statistic in ("mean", "scale"):
            lookup_expr = f"map_from_arrays(features, {statistic}s)['{name}']"
            stat_exprs[f"_{statistic}_{name}"] = f"coalesce({lookup_expr}, 0D)"
        scaled_exprs[name] = f"try_divide({name} - _mean_{name}, _scale_{name})"
    scalers = select(
        fit_scalers(train_rows, ["period"], features), "period", **stat_exprs
    )
    # Safe to broadcast: there is one row per period, regardless of the number of series.
    joined = rows.join(broadcast(scalers), "period")
    return select(
        joined, **{name: scaled_exprs.get(name, name) for name in rows.columns}
    )


def _scaler_aggregates(fit_condition: str) -> dict[str, str]:
    """Build the scaler aggregates. Constant features get a scale of 1 to avoid division by zero."""
    value = f"IF({fit_condition}, value, NULL)"
    return {
        "fitted_rows": f"count({value})",
        "mean": f"avg({value})",
        "scale": f"IF(stddev_pop({value}) < {CONSTANT_FEATURE_THRESHOLD}, 1, stddev_pop({value}))",
    }
