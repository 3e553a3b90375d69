"""Hyperparameter search spaces for a full tuning run: 1,296 candidates over the four periods."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.sql import literal

# Hyperparameter grids keyed by (target, period). A period of None marks the target's default grid.
PRESET_SPACES = {
    ("volume", None): {
        "n_estimators": (300, 500),
        "max_depth": (5, 7),
        "learning_rate": (0.03, 0.08),
        "subsample": (0.8, 0.9),
        "colsample_bytree": (0.7, 0.9),
        "min_child_weight": (3,),
        "reg_lambda": (1, 10),
    },
    ("volume", "15m"): {
        "n_estimators": (500, 800),
        "max_depth": (5, 7),
        "learning_rate": (0.05, 0.08),
        "subsample": (0.8, 1),
        "colsample_bytree": (0.7, 0.9),
        "min_child_weight": (1, 3),
        "reg_lambda": (1, 5),
    },
    ("AHT", "15m"): {
        "n_estimators": (600, 800),
        "max_depth": (3, 5, 7),
        "learning_rate": (0.01, 0.02),
        "subsample": (0.9, 1),
        "colsample_bytree": (0.7, 1),
        "min_child_weight": (1, 3),
        "reg_lambda": (1, 5),
        "reg_alpha": (0, 0.5),
        "objective": ("squared", "absolute"),
    },
    ("AHT", "1h"): {
        "n_estimators": (600, 800),
        "max_depth": (6, 8),
        "learning_rate": (0.01, 0.02),
        "subsample": (0.9, 1),
        "colsample_bytree": (0.8,),
        "min_child_weight": (1, 2),
        "reg_lambda": (1, 5),
        "reg_alpha": (0, 1),
    },
    ("AHT", "4h"): {
        "n_estimators": (800, 1000),
        "max_depth": (8, 10),
        "learning_rate": (0.01, 0.02),
        "subsample": (1,),
        "colsample_bytree": (1,),
        "min_child_weight": (1,),
        "reg_lambda": (1, 5),
        "reg_alpha": (0, 0.5, 1),
    },
    ("AHT", "8h"): {
        "n_estimators": (600, 800),
        "max_depth": (7, 8),
        "learning_rate": (0.02, 0.03),
        "subsample": (1,),
        "colsample_bytree": (0.9,),
        "min_child_weight": (1,),
        "reg_lambda": (0.5, 5),
        "reg_alpha": (0, 0.5),
    },
}


def build_settings_table(
    spark: SparkSession, search_spaces: dict = PRESET_SPACES
) -> DataFrame:
    """Convert a dict in the format of ``PRESET_SPACES`` to rows of the search_spaces table."""
    settings = [
        (target, period, param, choices)
        for (target, period), space in search_spaces.items()
        for param, choices in space.items()
    ]
    values_sql = ", ".join(
        f"({setting_id}L, {literal(target)}, string({literal(period)}), {literal(param)}, "
        f"array({', '.join(literal(str(choice)) for choice in choices)}))"
        for setting_id, (target, period, param, choices) in enumerate(settings, start=1)
    )
    return spark.sql(
        f"VALUES {values_sql} AS settings(setting_id, target, period, param, choices)"
    )
