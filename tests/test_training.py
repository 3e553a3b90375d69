"""Tests for training and scoring on Spark. Results must not depend on partitioning."""

import weakref
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from slotcast.errors import ConfigurationError
from slotcast.frames import aggregate, select, with_columns
from slotcast.functions.measures import mae
from slotcast.models import blocks, spread, training
from slotcast.models.blocks import fit_bin_edges
from slotcast.models.params import TuningConfig
from slotcast.models.scoring import Forecaster
from slotcast.models.training import (
    prepare_training_rows,
    fit_candidate_models,
    scored_candidates,
)
from slotcast.sizing import override_spark_conf
from slotcast.sources.folders import list_names, get_shared_folder
from slotcast.sources.schemas import PARAMETERS_SCHEMA, STRING, schema
from slotcast.sources.tables import materialize
from tests.support import assert_same_rows, collect_sorted_rows, table, to_pandas

FEATURES = ["x", "y", "absent"]
SMALL_MODEL_PARAMS = {"n_estimators": 3, "max_depth": 2, "subsample": 0.8}
CANDIDATES = [
    {"period": "a", "target": "volume", **SMALL_MODEL_PARAMS},
    {"period": "a", "target": "AHT", "objective": "absolute", **SMALL_MODEL_PARAMS},
    {"period": "b", "target": "volume", **SMALL_MODEL_PARAMS},
    {"period": "no rows", "target": "volume", **SMALL_MODEL_PARAMS},
]
STUMP_CANDIDATE = {**CANDIDATES[0], "n_estimators": 1, "max_depth": 1}


def make_candidates_df(spark, rows=CANDIDATES):
    return table(spark, schema(PARAMETERS_SCHEMA, period=STRING, target=STRING), rows)


def fit_models(*args, **tuning_kwargs):
    with fit_candidate_models(*args, TuningConfig(**tuning_kwargs)) as models_df:
        return materialize(models_df, "test")


def score_candidates(*args, **tuning_kwargs):
    with scored_candidates(*args, TuningConfig(**tuning_kwargs)) as scores_df:
        return materialize(scores_df, "test")


@pytest.fixture(scope="module")
def rows(spark):
    features_df = select(
        spark.range(3200),
        "id",
        period="IF(id < 3000, 'a', 'b')",
        interval_start="timestampadd(HOUR, id, TIMESTAMP_NTZ '2023-01-01 00:00:00')",
        x="sin(id)",
        y="int(id % 24)",
        absent="double(NULL)",
    )
    labelled_df = select(
        features_df,
        "*",
        volume="bigint(50 * x + y)",
        aht="300 + 9 * y + 20 * cos(7 * id)",
    )
    return materialize(
        prepare_training_rows(labelled_df, (), held_out="id % 5 = 0"), "test"
    )


@pytest.fixture(scope="module")
def models(spark, rows):
    return fit_models(rows, make_candidates_df(spark), ["period"], FEATURES)


def test_distributed_training_matches_single_task_trees(
    spark, rows, models, monkeypatch
):
    for name, value in {"FAN_IN": 3, "NODES_PER_PASS": 1, "TREES_PER_SAVE": 2}.items():
        monkeypatch.setattr(spread, name, value)
    distributed_df = fit_models(
        rows.repartition(3),
        make_candidates_df(spark),
        ["period"],
        FEATURES,
        block_rows=700,
    )

    def explode_nodes(models_df):
        exploded_df = select(
            models_df, "period", "target", "posexplode(nodes) AS (index, node)"
        )
        return select(exploded_df, "period", "target", "index", "node.*")

    assert_same_rows(explode_nodes(distributed_df), explode_nodes(models))


def test_cache_eviction_does_not_change_scores(spark, rows, monkeypatch):
    def clear_cache_and_scan(*args, scan=spread.DistributedBoosting._scan):
        spark.catalog.clearCache()
        return scan(*args)

    monkeypatch.setattr(spread.DistributedBoosting, "_scan", clear_cache_and_scan)
    monkeypatch.setattr(spread, "TREES_PER_SAVE", 1)
    candidates_df = make_candidates_df(spark, CANDIDATES[:1])
    distributed_df, single_task_df = (
        score_candidates(rows, candidates_df, ["period"], FEATURES, block_rows=n)
        for n in (1500, 3000)
    )
    assert_same_rows(distributed_df, single_task_df)


def test_large_training_sets_are_binned_once_share_scans_and_clean_up(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(spread, "TREES_PER_SAVE", 2)
    scan = spread.DistributedBoosting._scan
    candidates_df = make_candidates_df(spark, [CANDIDATES[0], CANDIDATES[2]])
    with (
        patch.object(
            spread.DistributedBoosting, "_scan", autospec=True, side_effect=scan
        ) as scan_spy,
        patch.object(
            training, "binned_blocks", wraps=training.binned_blocks
        ) as binning_spy,
        patch.object(spread, "write_table", wraps=spread.write_table) as write_spy,
    ):
        assert (
            fit_models(
                rows, candidates_df, ["period"], FEATURES, block_rows=190
            ).count()
            == 2
        )
    # One scan for the initial prediction, one per level of each tree, and one for the checkpoint.
    assert (
        scan_spy.call_count
        == 1 + SMALL_MODEL_PARAMS["n_estimators"] * SMALL_MODEL_PARAMS["max_depth"] + 1
    )
    assert [call.args[0].count() for call in binning_spy.call_args_list[1:]] == [3200]
    assert [call.args[0].columns for call in write_spy.call_args_list] == [
        ["block", "residuals"]
    ]
    remaining_names = list_names(spark, f"{get_shared_folder(spark)}/slotcast")
    assert not [name for name in remaining_names if name.startswith("training")]


@pytest.mark.parametrize("size", [600, 3000])
def test_small_and_large_training_sets_get_same_bin_count(rows, size):
    subset_df = rows.where(f"id < {size}")
    x_edges, y_edges = (
        fit_bin_edges(
            subset_df,
            ["period"],
            FEATURES,
            TuningConfig.max_bins,
            TuningConfig.value_bits,
        )
        .first()
        .cuts
    )
    assert y_edges == [value + 0.5 for value in range(23)]
    bin_sizes = np.bincount(np.searchsorted(x_edges, to_pandas(subset_df, "id").x))
    assert 250 <= len(bin_sizes) <= 256 and np.median(bin_sizes) == pytest.approx(
        size / 256, abs=1
    )


def test_model_stores_scaler_fitted_on_training_rows(rows, models):
    train_features = to_pandas(rows.where("period = 'b' AND NOT held_out"), "id")[
        ["x", "y"]
    ]
    model = models.where("period = 'b'").first()
    assert model.features == ["x", "y"]
    assert model.means == pytest.approx(train_features.mean().tolist())
    assert model.scales == pytest.approx(train_features.std(ddof=0).tolist())
    assert collect_sorted_rows(models, "period") == [("a",), ("a",), ("b",)]


def test_candidate_scores_match_fitted_model_mae(spark, rows, models):
    larger_candidate = {**CANDIDATES[0], "n_estimators": 5}
    scores_df = score_candidates(
        rows,
        make_candidates_df(spark, [CANDIDATES[0], larger_candidate]),
        ["period"],
        FEATURES,
    )
    small_model_scores, large_model_scores = collect_sorted_rows(
        scores_df, "n_estimators", "fit_mae", "val_mae"
    )
    predictions_df = Forecaster(models, FEATURES)(rows.where("period = 'a'"))
    errors = collect_sorted_rows(
        aggregate(predictions_df, ["held_out"], mae=mae("volume", "volume_pred_gbt"))
    )
    assert small_model_scores[1:] == pytest.approx([error for _, error in errors])
    assert large_model_scores[1] < small_model_scores[1]


def test_cogrouped_scoring_matches_broadcast_scoring(rows, models):
    with_nulls_df = with_columns(
        rows, x="IF(id = 7, NULL, x)", period="IF(id = 8, NULL, period)"
    )
    broadcast_df, cogrouped_df = (
        Forecaster(models, FEATURES, broadcast_nodes=n)(with_nulls_df) for n in (999, 0)
    )
    assert "FlatMapCoGroupsInArrow" in cogrouped_df._jdf.queryExecution().toString()
    assert_same_rows(cogrouped_df, broadcast_df)

    scored = to_pandas(broadcast_df, "id")
    assert np.flatnonzero(scored.volume_pred_gbt.isna()).tolist() == [7, 8]
    assert np.flatnonzero(scored.aht_pred_gbt.isna()).tolist() == [
        7,
        8,
        *range(3000, 3200),
    ]


def test_invalid_hyperparameter_raises_configuration_error(spark, rows):
    invalid_df = make_candidates_df(spark, [{**CANDIDATES[0], "subsample": 1.5}])
    with pytest.raises(ConfigurationError, match="subsample"):
        fit_models(rows, invalid_df, ["period"], FEATURES)


def test_blocks_per_file_are_bounded(spark, rows, monkeypatch):
    blocks_per_file = []

    def spy_write(df, path, write=training.write_table, **options):
        written_df = write(df, path, **options)
        if path.endswith("/blocks"):
            block_counts_df = aggregate(
                written_df, ["_metadata.file_path"], blocks="count(*)"
            )
            blocks_per_file.extend(row.blocks for row in block_counts_df.collect())
        return written_df

    monkeypatch.setattr(training, "write_table", spy_write)
    fit_models(
        rows,
        make_candidates_df(spark, [STUMP_CANDIDATE]),
        ["period"],
        FEATURES,
        block_rows=100,
    )
    assert sum(blocks_per_file) == 90 and max(blocks_per_file) <= 6


def test_bins_use_one_byte_each_and_are_not_duplicated_in_memory(
    spark, rows, monkeypatch
):
    state_stats = []

    def spy_save(boosting, tree_no, save=spread.DistributedBoosting._save):
        save(boosting, tree_no)
        size_bytes = (
            aggregate(boosting._state, (), size="sum(length(bins))").first().size
        )
        state_stats.append((size_bytes, boosting._state.storageLevel.useMemory))

    monkeypatch.setattr(spread.DistributedBoosting, "_save", spy_save)
    monkeypatch.setattr(spread, "TREES_PER_SAVE", 1)
    candidates_df = make_candidates_df(spark, [{**STUMP_CANDIDATE, "n_estimators": 2}])
    fit_models(rows, candidates_df, ["period"], FEATURES, block_rows=1500)
    assert state_stats == [(2 * 3000, False)]


@pytest.mark.parametrize("fan_in", [2, 16])
def test_driver_collects_one_merged_histogram_per_node(
    spark, rows, monkeypatch, fan_in
):
    collected = []

    def spy_to_arrow(df, to_arrow=type(rows).toArrow):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(rows), "toArrow", spy_to_arrow)
    monkeypatch.setattr(spread, "FAN_IN", fan_in)
    model_df = fit_models(
        rows,
        make_candidates_df(spark, [STUMP_CANDIDATE]),
        ["period"],
        FEATURES,
        block_rows=60,
    )
    assert [len(histograms) for histograms in collected] == [1, 1]
    assert model_df.first().nodes[0].rows == 2400


def test_duplicate_residuals_are_aggregated_to_counts_and_give_exact_medians(
    spark, rows, monkeypatch
):
    rows_per_task = []

    def spy_scan(boosting, measure, *args, scan=spread.DistributedBoosting._scan):
        partials_df = scan(boosting, measure, *args)
        rows_per_task.append(partials_df.count() / boosting._tasks)
        return partials_df

    monkeypatch.setattr(spread.DistributedBoosting, "_scan", spy_scan)
    monkeypatch.setattr(spread, "FAN_IN", 2)
    stump_df = make_candidates_df(spark, [{**STUMP_CANDIDATE, "objective": "absolute"}])
    distributed_df, single_task_df = (
        fit_models(rows, stump_df, ["period"], FEATURES, block_rows=n)
        for n in (500, 3000)
    )
    assert max(rows_per_task) <= 2
    assert collect_sorted_rows(distributed_df, "nodes.value") == collect_sorted_rows(
        single_task_df, "nodes.value"
    )


def test_errors_are_partially_aggregated_per_block(spark, rows, monkeypatch):
    row_counts = []

    def spy_scan(*args, scan=spread.DistributedBoosting._scan):
        partials_df = scan(*args)
        row_counts.append(partials_df.count())
        return partials_df

    monkeypatch.setattr(spread.DistributedBoosting, "_scan", spy_scan)
    train_df = with_columns(rows, held_out="false")
    stump_df = make_candidates_df(spark, [STUMP_CANDIDATE])
    distributed_df, single_task_df = (
        score_candidates(train_df, stump_df, ["period"], FEATURES, block_rows=n)
        for n in (1500, 3000)
    )
    assert max(row_counts) <= 24
    assert_same_rows(distributed_df, single_task_df)


def test_grouped_bin_edges_avoid_explode_and_are_independent_of_partitioning(rows):
    training_sets_df = with_columns(
        rows, owner="nullif(id % 5, 0)", x="IF(id % 5 = 1 OR id = 7, NULL, x)"
    )
    keys = ["owner", "period"]
    edges_df = fit_bin_edges(
        training_sets_df.coalesce(1), keys, FEATURES, 16, TuningConfig.value_bits
    )
    assert "Generate" not in edges_df._jdf.queryExecution().executedPlan().toString()
    assert [len(row.cuts) for row in edges_df.orderBy(*keys).collect()] == [
        2,
        2,
        1,
        1,
        *[2] * 6,
    ]
    assert collect_sorted_rows(
        fit_bin_edges(training_sets_df.repartition(7), keys, FEATURES, 16, 12)
    ) == collect_sorted_rows(edges_df)


def test_large_training_set_is_binned_before_shuffle(spark, rows, monkeypatch):
    plans = []

    def spy_write(df, path, write=training.write_table, **options):
        if path.endswith("/blocks"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, path, **options)

    monkeypatch.setattr(training, "write_table", spy_write)
    fit_models(
        rows,
        make_candidates_df(spark, [STUMP_CANDIDATE]),
        ["period"],
        FEATURES,
        block_rows=1500,
    )
    downstream_plan, binning_node, upstream_plan = plans[0].partition("MapInArrow")
    assert (
        binning_node
        and downstream_plan.count("Exchange") == 1
        and "Exchange" not in upstream_plan
    )


def test_map_side_binning_matches_shuffled_binning(spark, rows, monkeypatch):
    monkeypatch.setattr(blocks, "COUNTED_ROWS", 100)
    edges_df = table(
        spark,
        "period string, set_no long, features array<string>, cuts array<array<double>>",
        [
            ("a", 0, ["y", "x"], [[5.5], np.linspace(-1, 1, 300).tolist()]),
            ("b", 1 << 33, ["x"], [[]]),
        ],
    )
    labelled_df = with_columns(
        rows,
        x="IF(id = 7, NULL, x)",
        set_no=f"IF(period = 'a', 0, {1 << 33})",
        block="int(IF(period = 'a', id % 3, 3))",
    )
    block_edges_df = select(edges_df, "*", block="explode(sequence(0, 3))")
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}
    ):
        map_side_blocks, shuffled_blocks = (
            collect_sorted_rows(blocks.binned_blocks(labelled_df, edges, ["period"]))
            for edges in (edges_df.collect(), block_edges_df)
        )
    assert len(map_side_blocks) == 4 and map_side_blocks == shuffled_blocks


def test_value_counts_use_small_arrow_batches(spark, rows, monkeypatch):
    batch_size_limits = []

    def spy_write(df, path, write=training.write_table, **options):
        if path.endswith("/sets"):
            batch_size_limits.append(
                spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
            )
        return write(df, path, **options)

    monkeypatch.setattr(training, "write_table", spy_write)
    fit_models(rows, make_candidates_df(spark, [STUMP_CANDIDATE]), ["period"], FEATURES)
    assert batch_size_limits == ["2m"]


def test_bin_edges_do_not_retain_input_batches():
    buffer_refs, live_buffer_counts = [], []

    def generate_batches():
        for index in range(20):
            index_array = np.array([index], np.int32)
            buffer_refs.append(weakref.ref(index_array))
            live_buffer_counts.append(sum(ref() is not None for ref in buffer_refs))
            value_counts = np.array([index, index + 1, 5, 5], float).tobytes()
            yield pa.record_batch(
                {"index": index_array, "tally": [value_counts], "_set": ["a"]}
            )

    bin_edges = pa.Table.from_batches(
        blocks._value_counts_to_bin_edges(generate_batches(), 16)
    )
    assert bin_edges.to_pylist() == [{"index": n, "cuts": [n + 0.5]} for n in range(20)]
    assert max(live_buffer_counts) <= 3
