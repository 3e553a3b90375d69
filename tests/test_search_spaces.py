"""Tests for search space expansion, validation and reuse of stored parameters."""

from collections import Counter
from itertools import product

import pytest

from slotcast.errors import ConfigurationError
from slotcast.operators import search_spaces
from slotcast.operators.presets import PRESET_SPACES, build_settings_table
from slotcast.plans.runs import preset_grid_candidates
from slotcast.settings import EIGHT_HOURS, HOUR, PERIODS, select_periods
from slotcast.sources.schemas import PARAMETERS_SCHEMA
from tests.support import run_reference_sql, collect_sorted_rows, table

VALID_SEARCH_SPACE_ROWS = [
    (1, "volume", None, "max_depth", ["3"]),
    (2, "AHT", None, "max_depth", ["3"]),
]


def test_select_periods_returns_canonical_order():
    assert select_periods(None) == select_periods([]) == PERIODS
    assert select_periods(["8h", "1h", "2h", "1h"]) == (HOUR, EIGHT_HOURS)
    assert select_periods(["1H"]) == ()


def test_presets_expand_to_cartesian_product(spark, data_dir):
    expected = []
    for run in run_reference_sql("resolve_run_periods", data_dir).itertuples():
        for target in ("volume", "AHT"):
            space = (
                PRESET_SPACES.get((target, run.period)) or PRESET_SPACES[target, None]
            )
            for candidate_no, values in enumerate(product(*space.values()), start=1):
                params = dict(zip(space, values))
                expected.append(
                    (
                        run.run_id,
                        run.period,
                        target,
                        candidate_no,
                        *map(params.get, PARAMETERS_SCHEMA.names),
                    )
                )
    assert collect_sorted_rows(preset_grid_candidates(spark, data_dir)) == sorted(
        expected
    )
    assert max(Counter(row[0] for row in expected).values()) == 1296


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        (VALID_SEARCH_SPACE_ROWS[:1], "1h AHT space is missing"),
        (
            [*VALID_SEARCH_SPACE_ROWS, (3, "AHT", None, "gamma", ["1"])],
            "not a known parameter",
        ),
        (
            [*VALID_SEARCH_SPACE_ROWS, (3, "AHT", None, "subsample", [])],
            "has no choices",
        ),
        (
            [*VALID_SEARCH_SPACE_ROWS, (3, "AHT", None, "subsample", ["1", None])],
            "null or unreadable",
        ),
        (
            [*VALID_SEARCH_SPACE_ROWS, (3, "AHT", None, "subsample", ["NaN"])],
            "null or unreadable",
        ),
        (
            [*VALID_SEARCH_SPACE_ROWS, (3, "AHT", None, "n_estimators", ["2.5"])],
            "null or unreadable",
        ),
        (
            [*VALID_SEARCH_SPACE_ROWS, (3, "AHT", None, "objective", ["huber"])],
            "null or unreadable",
        ),
    ],
)
def test_invalid_search_space_raises_configuration_error(spark, settings, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        search_spaces.build_candidates(table(spark, "search_spaces", settings))


def test_unused_setting_is_logged(spark, caplog):
    search_spaces.build_candidates(
        table(
            spark,
            "search_spaces",
            [*VALID_SEARCH_SPACE_ROWS, (3, "aht", None, "max_depth", ["4"])],
        )
    )
    assert "Setting 3 (max_depth) is not for" in caplog.text


def test_duplicate_parameter_uses_last_value_and_is_logged(spark, caplog):
    settings_df = table(
        spark,
        "search_spaces",
        [*VALID_SEARCH_SPACE_ROWS, (3, "AHT", None, "max_depth", ["4", "5"])],
    )
    candidates_df = search_spaces.build_candidates(settings_df, [HOUR]).filter(
        "target = 'AHT'"
    )
    assert collect_sorted_rows(candidates_df, "candidate_no", "max_depth") == [
        (1, 4),
        (2, 5),
    ]
    assert "1h AHT space sets a parameter twice" in caplog.text


def test_stored_parameters_override_only_default_volume_space(spark):
    depth_space = {"max_depth": (2, 2)}
    spaces = {
        ("volume", None): depth_space,
        ("volume", "4h"): depth_space,
        ("AHT", None): depth_space,
    }
    stored_params = [
        {"line_id": line_id, "period": period, "target": target, "max_depth": line_id}
        for line_id, period, target in [
            (5, "1h", "volume"),
            (6, "1h", "volume"),
            (7, "4h", "volume"),
            (8, "1h", "AHT"),
        ]
    ]
    candidates_df = search_spaces.build_candidates_for_sets(
        table(spark, "period string", [("1h",), ("4h",), ("8h",)]),
        search_spaces.resolve_spaces(build_settings_table(spark, spaces)),
        table(spark, "run_params", stored_params),
    )
    rows = collect_sorted_rows(
        candidates_df, "reused_line_id", "period", "target", "candidate_no", "max_depth"
    )
    assert rows[-1] == (6, "1h", "volume", 1, 6)
    assert [(row[0], row[-1]) for row in rows[:-1]] == [(None, 2)] * 10
