"""Tests for sketches, sampling and staffing estimates, checked against exact computations."""

import math

import numpy as np
import pytest

from slotcast.frames import select
from slotcast.operators import predictions, profiles
from slotcast.plans import calls, features, reports
from slotcast.sources.schemas import PREDICTED_VALUES_SCHEMA
from tests.support import assert_same_rows, run_reference_sql, to_pandas


def assert_quantiles(result_df, groups, value_column, count_column, rank_tolerance):
    """Assert that each quantile is a value in its group with a rank error within ``rank_tolerance``."""
    estimates = to_pandas(result_df, *groups.keys).set_index(groups.keys)
    assert len(estimates) == groups.ngroups
    for (_, row), (_, values) in zip(estimates.iterrows(), groups[value_column]):
        assert row[count_column] == len(values)
        for name in row.index.drop(count_column):
            ranks = 1 + np.flatnonzero(
                np.isclose(np.sort(values), row[name], 1e-9, 1e-9)
            )
            expected_rank = int(name[1:]) / 100 * len(values)
            assert (
                np.abs(ranks - expected_rank).min() <= rank_tolerance * len(values) + 1
            )


def test_talk_time_quantiles(spark, data_dir):
    handled_calls = run_reference_sql("clean_calls", data_dir).query(
        "answered == 'Y' and talk_time > 0"
    )
    calls_with_hour = handled_calls.assign(hour=handled_calls.time_stamp.dt.hour)
    groups = calls_with_hour.groupby(["queue_id", "hour"], dropna=False)
    result_df = calls.approx_talk_time_quantiles(spark, data_dir)
    assert_quantiles(result_df, groups, "talk_time", "handled_calls", 0.005)


def test_error_quantiles(spark, data_dir):
    pairs = run_reference_sql("calibration_pairs", data_dir).eval(
        "error = abs(actual - predicted)"
    )
    groups = pairs.groupby(["period", "target", "model"])
    assert_quantiles(
        reports.approx_error_quantiles(spark, data_dir), groups, "error", "pairs", 0.001
    )


def test_feature_quantiles(spark, data_dir):
    values = run_reference_sql("feature_values", data_dir)
    groups = values[values.feature.str.contains("lag|roll")].groupby(
        ["period", "split", "feature"]
    )
    result_df = features.approx_feature_quantiles(spark, data_dir)
    assert_quantiles(result_df, groups, "value", "row_count", 0.005)


def test_distinct_callers(spark, data_dir):
    valid_calls = run_reference_sql("parsed_log", data_dir).query("is_valid")
    enriched_calls = valid_calls.assign(
        number=valid_calls.calling_number.where(
            valid_calls.calling_number.str.contains("[0-9]", na=False)
        ),
        week=valid_calls.called_at.dt.to_period("W"),
    )
    weekly_groups = enriched_calls.groupby(["queue_id", "week"], dropna=False)
    exact_counts = weekly_groups.number.agg(["size", "count", "nunique"])
    result = to_pandas(
        calls.approx_distinct_callers(spark, data_dir), "queue_id", "week_start"
    )
    assert result.calls.tolist() == exact_counts["size"].tolist()
    assert result.identified_calls.tolist() == exact_counts["count"].tolist()
    assert result.callers.tolist() == pytest.approx(
        exact_counts["nunique"].tolist(), rel=0.05
    )


def test_distinct_callers_at_high_cardinality(spark):
    # The calling numbers are synthetic.
    raw_df = select(
        spark.range(150_000),
        queue_id="1L",
        calling_number="string(id % 50000)",
        time_stamp="'7/17/23 9:00 AM'",
        talk_time="'1'",
        answered="'Y'",
    )
    assert profiles.estimate_distinct_callers(raw_df).first().callers == pytest.approx(
        50_000, rel=0.05
    )


def test_sampling_keeps_all_rows_of_small_groups(spark, data_dir):
    key_columns = ["period", "target", "model", "run_id", "interval_start"]
    pairs = run_reference_sql("calibration_pairs", data_dir).sort_values(
        key_columns, ignore_index=True
    )
    sample = to_pandas(reports.sample_calibration_points(spark, data_dir), *key_columns)
    assert sample[[*key_columns, "actual", "predicted"]].equals(
        pairs[[*key_columns, "actual", "predicted"]]
    )
    assert sample.population.equals(
        pairs.groupby(key_columns[:3]).actual.transform("size")
    )


def test_sampling_of_large_groups_is_uniform_and_deterministic(spark):
    predictions_df = select(
        spark.range(20_000),
        run_id="id DIV 100",
        period="'15m'",
        interval_start="timestampadd(HOUR, id % 100, TIMESTAMP_NTZ '2023-05-01 00:00:00')",
        **dict.fromkeys(PREDICTED_VALUES_SCHEMA.names, "double(id)"),
    )
    sample = predictions.sample_prediction_pairs(predictions_df).toArrow()
    assert_same_rows(
        predictions.sample_prediction_pairs(
            predictions_df.union(predictions_df).repartition(5)
        ),
        sample,
    )
    for _, group in sample.to_pandas().groupby(["target", "model"]):
        assert group.actual.nunique() == len(group) == 1000
        assert (
            np.abs(np.sort(group.actual) / 20_000 - np.arange(1000) / 1000).max() < 0.07
        )


def service_level(agents, load, aht):
    """Compute the textbook Erlang C service level, in log space to avoid overflow at large loads."""
    log_terms = np.cumsum(np.log(load / np.arange(1, agents + 1)))
    log_terms = np.append(0, log_terms)
    log_terms[-1] += math.log(agents / (agents - load))
    wait_probability = math.exp(log_terms[-1] - np.logaddexp.reduce(log_terms))
    return 1 - wait_probability * math.exp(-(agents - load) * 20 / aht)


def test_staffing_finds_minimum_agents_for_target_service_level(spark, data_dir):
    forecasts = run_reference_sql("finite_predictions", data_dir)
    forecasts = forecasts.query(
        "period == '15m' and volume_pred_gbt > 0 and aht_pred_gbt > 0"
    )
    result = to_pandas(reports.staffing_need(spark, data_dir), "run_id")
    joined = result.merge(forecasts, on=["run_id", "interval_start"], validate="1:1")
    assert len(joined) == len(result) == len(forecasts)
    assert np.allclose(
        joined.offered_load, joined.volume_pred_gbt * joined.aht_pred_gbt / 900
    )
    assert joined.agents.isna().equals(joined.offered_load > 100_000)
    assert joined.agents.max() > 99_000

    for row in joined.dropna(subset="agents").itertuples():
        agents = int(row.agents)
        load = row.offered_load
        aht = row.aht_pred_gbt
        assert row.service_level == pytest.approx(
            service_level(agents, load, aht), abs=1e-7
        )
        assert row.service_level >= 0.8
        assert agents - 1 <= load or service_level(agents - 1, load, aht) < 0.8
