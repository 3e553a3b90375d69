"""Boosted decision stumps with exact split thresholds, forming a small, interpretable rule set."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from slotcast.frames import aggregate, select
from slotcast.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    literal,
    over,
    inline_records,
)
from slotcast.sources.folders import scratch_folder
from slotcast.sources.schemas import DOUBLE, INT, STRING, schema
from slotcast.sources.tables import empty_table, write_table

# Scores within this relative tolerance of the best score are treated as ties.
TIE_TOLERANCE = 1e-9

RULE_SCHEMA = schema(
    round_no=INT,
    feature=STRING,
    threshold=DOUBLE,
    left_value=DOUBLE,
    right_value=DOUBLE,
    train_mae=DOUBLE,
)


@dataclass(frozen=True)
class StumpSettings:
    """Label, features and hyperparameters for stump boosting.

    Each feature's distinct values are scanned in a single task, so use features whose cardinality
    stays low as the data grows, such as counts and calendar fields.
    """

    label: str = "volume"
    features: Sequence[str] = (
        "hour",
        "day_of_week",
        "volume_lag1",
        "volume_lag2",
        "volume_lag_day",
        "volume_lag_week",
        "volume_roll_mean_4",
    )
    rules: int = 20
    learning_rate: float = 0.3
    rows_per_side: int = 3
    l2: float = 1.0


def fit_stump_rules(
    rows: DataFrame, settings: StumpSettings = StumpSettings()
) -> DataFrame:
    """Fit boosted stumps and return one row per rule, or no rows if there is no valid split.

    Predictions start at the label mean. Each rule adds ``left_value`` if ``feature <= threshold``
    and ``right_value`` otherwise.
    """
    inputs_expr = f"array({', '.join(f'double({name})' for name in settings.features)})"
    with scratch_folder(rows.sparkSession, "stumps") as scratch_dir:
        train_df = write_table(
            select(rows, label=settings.label, inputs=inputs_expr), scratch_dir
        )
        return rows.sparkSession.createDataFrame(
            _fit_rules(train_df, settings).toArrow(), RULE_SCHEMA
        )


def _fit_rules(train_df: DataFrame, settings: StumpSettings) -> DataFrame:
    label_mean = aggregate(train_df, (), mean="avg(label)").first().mean

    rules = []
    prediction_terms = [f"double({literal(label_mean)})"]
    while len(rules) < settings.rules and (
        rule := _find_best_split(train_df, prediction_terms, settings)
    ):
        rules.append(rule)
        condition = f"inputs[{rule.feature}] <= {literal(rule.threshold)}"
        prediction_terms.append(
            f"IF({condition}, {literal(rule.left_value)}, {literal(rule.right_value)})"
        )
    if not rules:
        return empty_table(train_df.sparkSession, RULE_SCHEMA)

    # Each split search reports the MAE of the preceding rules, so only the final MAE is missing.
    mae_exprs = [*(literal(rule.mae_before) for rule in rules[1:]), "final_mae"]
    rules_expr = inline_records(
        {
            "round_no": str(round_no),
            "feature": literal(settings.features[rule.feature]),
            **{
                name: literal(rule[name])
                for name in ("threshold", "left_value", "right_value")
            },
            "train_mae": mae_expr,
        }
        for round_no, (rule, mae_expr) in enumerate(zip(rules, mae_exprs), start=1)
    )
    return select(
        aggregate(
            train_df, (), final_mae=f"avg(abs({_residual_expr(prediction_terms)}))"
        ),
        rules_expr,
    )


def _residual_expr(prediction_terms: Sequence[str]) -> str:
    return f"label - ({' + '.join(prediction_terms)})"


def _find_best_split(
    train_df: DataFrame, prediction_terms: Sequence[str], settings: StumpSettings
) -> Row | None:
    """Return the best split of the residuals, breaking ties by lowest feature index, then threshold."""
    residuals_df = select(train_df, "inputs", residual=_residual_expr(prediction_terms))
    exploded_df = select(
        residuals_df, "residual", "posexplode(inputs) AS (feature, threshold)"
    )
    agg_exprs = {"n": "count(*)", "g": "sum(residual)", "error": "sum(abs(residual))"}
    value_stats_df = aggregate(exploded_df, ["feature", "threshold"], **agg_exprs)

    feature_window = over(["feature"])
    cumulative_window = over(["feature"], "threshold", CUMULATIVE_FRAME)
    splits_df = select(
        value_stats_df,
        "feature",
        "threshold",
        mae_before=f"sum(error) {feature_window} / sum(n) {feature_window}",
        **{f"left_{stat}": f"sum({stat}) {cumulative_window}" for stat in "ng"},
        **{
            f"right_{stat}": f"sum({stat}) {feature_window} - sum({stat}) {cumulative_window}"
            for stat in "ng"
        },
    ).filter(f"least(left_n, right_n) >= {settings.rows_per_side}")
    left_weight, right_weight = (
        f"{side}_g / ({side}_n + {literal(settings.l2)})" for side in ("left", "right")
    )
    learning_rate = literal(settings.learning_rate)
    scored_df = select(
        splits_df,
        "feature",
        "threshold",
        "mae_before",
        left_value=f"{learning_rate} * {left_weight}",
        right_value=f"{learning_rate} * {right_weight}",
        score=f"left_g * {left_weight} + right_g * {right_weight}",
    )

    # The best split must be within tolerance of its feature's top score and outscore all lower
    # thresholds. Few splits qualify, so they are safe to collect to the driver.
    tie_factor = literal(1 - TIE_TOLERANCE)
    is_near_best = f"score >= {tie_factor} * max(score) {feature_window}"
    exceeds_preceding = f"score > coalesce(max(score) {over(['feature'], 'threshold', PRECEDING_ROWS_FRAME)}, -1)"
    candidates = (
        select(scored_df, "*", wins=f"{is_near_best} AND {exceeds_preceding}")
        .filter("wins")
        .collect()
    )
    score_cutoff = max((rule.score for rule in candidates), default=0) * (
        1 - TIE_TOLERANCE
    )
    best_splits = (rule for rule in candidates if rule.score >= score_cutoff)
    return min(
        best_splits, key=lambda rule: (rule.feature, rule.threshold), default=None
    )
