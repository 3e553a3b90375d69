"""Tests for feature definitions, look-ahead leakage and chunking of long series."""

import random
from datetime import timedelta

import pytest

from slotcast.errors import ConfigurationError
from slotcast.frames import select
from slotcast.operators import features, scaling
from slotcast.operators.ordered import with_running_aggregates
from slotcast.operators.series import build_history_series
from slotcast.settings import HOUR, PERIODS, QUARTER_HOUR, Period
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    collect_sorted_rows,
    generate_slot_rows,
    table,
    to_pandas,
)


def build_features(spark, slots, periods, **options):
    series_df = build_history_series(
        table(spark, "slot_history", slots), periods=periods
    )
    return features.add_features(series_df, periods=periods, **options)


def test_feature_count_and_lookback_per_period():
    assert [len(features.get_feature_names([period])) for period in PERIODS] == [
        27,
        26,
        26,
        26,
    ]
    assert [features.get_lookback_rows(period) for period in PERIODS] == [
        224,
        56,
        14,
        8,
    ]
    assert Period("2h", 120, 4, median_windows=()).median_windows == (8, 16)
    with pytest.raises(ConfigurationError):
        Period("7h", 420, 1)


def test_rolling_statistics_require_full_window(spark):
    values = [1.0, 2.0, 4.0, 8.0, None, 3.0]
    slots = [
        (1, parse_timestamp("2023-07-17 09:00") + timedelta(hours=n), 1, v)
        for n, v in enumerate(values)
    ]
    period = Period("1h", 60, 8, median_windows=(3, 4))
    result = to_pandas(build_features(spark, slots, [period]), "interval_start")

    rolling_stats = result[["aht_roll_mean_4", "aht_roll_median_4", "aht_roll_std_4"]]
    assert rolling_stats.dropna(how="all").index.tolist() == [4]
    assert rolling_stats.loc[4].tolist() == pytest.approx([3.75, 3.0, 3.095696])
    assert result["aht_roll_median_3"].dropna().to_dict() == {3: 2.0, 4: 4.0}


def test_null_aht_drops_its_row_and_dependent_rolling_and_lag_rows(spark):
    slots = generate_slot_rows(1, "2023-06-01", 16)
    slots[230] = (*slots[230][:3], None)
    complete_rows = collect_sorted_rows(
        features.filter_complete_rows(build_features(spark, slots, [QUARTER_HOUR])),
        "interval_start",
    )
    dropped_indices = [
        n for n, slot in enumerate(slots) if (slot[1],) not in complete_rows
    ]
    assert dropped_indices == [*range(224), *range(230, 263), 230 + 224]


def test_features_do_not_leak_from_current_or_future_buckets_or_other_queues(spark):
    slots = generate_slot_rows(1, "2023-06-01", 10)
    cutoff = parse_timestamp("2023-06-09 11:00")
    modified_slots = [
        (1, t, 999, 9.0) if t >= cutoff else (1, t, v, a) for _, t, v, a in slots
    ]
    modified_slots += generate_slot_rows(2, "2023-06-01", 10)
    original_df, modified_df = (
        build_features(spark, rows, [HOUR])
        .where(f"queue_id = 1 AND interval_start <= '{cutoff}'")
        .drop("volume", "aht")
        for rows in (slots, modified_slots[::-1])
    )
    assert_same_rows(original_df, modified_df)


@pytest.mark.parametrize("chunk_rows", [40, 500])
def test_chunked_features_match_unchunked(spark, chunk_rows):
    sparse_slots = random.Random(1).sample(
        generate_slot_rows(2, "2022-01-01", 400), 700
    )
    slots = [
        *generate_slot_rows(1, "2023-01-01", 50),
        *((None, *row[1:]) for row in sparse_slots),
    ]
    unchunked_df, chunked_df = (
        build_features(spark, slots, PERIODS[:2], chunk_rows=n)
        for n in (None, chunk_rows)
    )
    assert_same_rows(chunked_df, unchunked_df)


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, 1]), n, rng.choice([None, *range(9)])) for n in range(90)
    ]
    result_df = with_running_aggregates(
        table(spark, "key long, n long, value long", rows),
        ["key"],
        "n",
        "n DIV 7",
        total=("sum", "value"),
        lowest=("min", "value"),
        previous=("max", "n"),
    )
    expected = []
    for key, n, _ in rows:
        preceding_rows = [row for row in rows[:n] if row[0] == key]
        values = [value for *_, value in preceding_rows if value is not None]
        expected.append(
            (
                n,
                sum(values),
                min(values, default=None),
                preceding_rows[-1][1] if preceding_rows else None,
            )
        )
    assert (
        collect_sorted_rows(result_df, "n", "total", "lowest", "previous") == expected
    )


def test_scaling_uses_population_stddev_of_fit_rows(spark):
    values = [
        ("1h", 1.0, 5.0),
        ("1h", 2.0, 5.0),
        ("1h", 3.0, 5.0),
        ("1h", 100.0, 6.0),
        ("4h", 100.0, 1.0),
    ]
    df = select(
        table(spark, "period string, x double, flat double", values),
        "*",
        absent="double(NULL)",
    )
    scaled = to_pandas(
        scaling.standardize(df, df.where("x < 10"), ["x", "flat", "absent"]), "x"
    )
    assert scaled["x"].tolist() == pytest.approx([-1.224745, 0, 1.224745, 120.024997])
    assert scaled["flat"].tolist() == [0, 0, 0, 1]
    assert scaled["absent"].isna().all()


def test_completeness_check_avoids_wide_sliding_window_frame(spark):
    df = build_features(
        spark, generate_slot_rows(1, "2023-06-01", 8), [QUARTER_HOUR]
    ).select("complete")
    assert "RowFrame, -32, -1" not in df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(df) == [(False,)] * 224 + [(True,)] * 32


def test_feature_with_only_null_fit_values_scales_to_null(spark):
    df = table(
        spark, "period string, x double, late double", [("1h", 1, None), ("1h", 3, 4)]
    )
    scaled_df = scaling.standardize(df, df.where("x = 1"), ["x", "late"])
    assert collect_sorted_rows(scaled_df, "x", "late") == [(0, None), (2, None)]
