"""Tests for gradient boosting, including comparison with brute-force search on small datasets."""

from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.models.blocks import Block
from slotcast.models.params import DEFAULT_PARAMS, LearnerSpec
from slotcast.models.single import fit_boosted_trees, grouped_medians


def sample(rows=300, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 12, (4, rows)).astype(float)
    return x, 3 * x[0] + 10 * (x[1] > 5) * x[2] + rng.normal(0, 2, rows)


def train(x, y, *candidates, held_out=None):
    """Fit each candidate and return all predictions along with the last candidate's trees.

    Each distinct feature value in the training rows gets its own bin.
    """
    holdout_mask = np.zeros(len(y), bool) if held_out is None else held_out
    bin_edges = [np.unique(column[~holdout_mask])[:-1] for column in x]
    bin_offsets = np.cumsum([0, *(len(edges) + 1 for edges in bin_edges)])
    bins = np.array(
        [offset + e.searchsorted(v) for offset, e, v in zip(bin_offsets, bin_edges, x)]
    )
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, len(y)).view(np.uint64)
    block = Block(bin_offsets, bins, {"AHT": y}, hashes, holdout_mask)
    predictions = []
    for candidate in candidates:
        params = DEFAULT_PARAMS | candidate
        learner = LearnerSpec(0, 0, [params.pop("n_estimators")], "AHT", **params)
        trees, residuals = zip(*fit_boosted_trees(block, learner, median_decimals=2))
        predictions.append(y - residuals[-1])
    return np.array(predictions), trees


def fit_brute_force_tree(x, residuals, depth, min_leaf_rows, l1, l2):
    """Return each row's leaf value, trying every feature and threshold at each node."""

    def soft_threshold_sum(node_residuals):
        return np.sign(node_residuals.sum()) * max(abs(node_residuals.sum()) - l1, 0)

    def score(node_residuals):
        return soft_threshold_sum(node_residuals) ** 2 / (len(node_residuals) + l2)

    splits = (
        [column <= value for column in x for value in np.unique(column)]
        if depth
        else []
    )
    splits = [
        left for left in splits if min(left.sum(), (~left).sum()) >= min_leaf_rows
    ]
    gains = [
        score(residuals[left]) + score(residuals[~left]) - score(residuals)
        for left in splits
    ]
    values = np.full(
        len(residuals), soft_threshold_sum(residuals) / (len(residuals) + l2)
    )
    if gains and max(gains) > 1e-6:
        left = splits[np.argmax(gains)]
        for mask in (left, ~left):
            values[mask] = fit_brute_force_tree(
                x[:, mask], residuals[mask], depth - 1, min_leaf_rows, l1, l2
            )
    return values


@pytest.mark.parametrize(
    ("depth", "fewest", "l1", "l2"), [(1, 1, 0, 0), (3, 1, 0, 1), (4, 9, 25, 5)]
)
def test_squared_loss_matches_brute_force_search(depth, fewest, l1, l2):
    x, y = sample()
    expected = np.full(len(y), y.mean())
    for _ in range(5):
        expected += 0.3 * fit_brute_force_tree(x, y - expected, depth, fewest, l1, l2)
    candidate = {"n_estimators": 5, "max_depth": depth, "min_child_weight": fewest}
    (predicted,), _ = train(x, y, {**candidate, "reg_alpha": l1, "reg_lambda": l2})
    assert predicted == pytest.approx(expected)


def test_absolute_loss_predicts_medians_robust_to_outliers():
    x = np.array([[0.0, 0, 0, 1, 1, 1]])
    y = np.array([1.0, 2, 3, 11, 12, 9000])
    stump = {
        "n_estimators": 1,
        "learning_rate": 1.0,
        "objective": "absolute",
        "reg_lambda": 0,
    }
    regularized_stumps = ({**stump, "reg_lambda": 1, "reg_alpha": l1} for l1 in (1, 3))
    (unregularized, regularized, unsplit), _ = train(x, y, stump, *regularized_stumps)
    assert unregularized.tolist() == [2, 2, 2, 12, 12, 12]
    assert regularized.tolist() == [3.5, 3.5, 3.5, 10.5, 10.5, 10.5]
    assert unsplit.tolist() == [7] * 6


@pytest.mark.parametrize("objective", ["squared", "absolute"])
def test_each_hyperparameter_changes_predictions_and_candidates_are_independent(
    objective,
):
    base = {"n_estimators": 6, "max_depth": 3, "objective": objective}
    overrides = {
        "max_depth": 2,
        "learning_rate": 0.1,
        "subsample": 0.5,
        "colsample_bytree": 0.5,
    }
    overrides |= {"min_child_weight": 40, "reg_lambda": 30.0, "reg_alpha": 10.0}
    candidates = [base, *({**base, name: value} for name, value in overrides.items())]
    batch_predictions, _ = train(*sample(), *candidates)
    individual_predictions = [
        train(*sample(), candidate)[0][0]
        for candidate in [*candidates, {**base, "n_estimators": 2}]
    ]
    assert len({pred.tobytes() for pred in individual_predictions}) == len(
        individual_predictions
    )
    assert batch_predictions == pytest.approx(np.array(individual_predictions[:-1]))


def test_each_tree_subsamples_rows_and_features():
    _, trees = train(
        *sample(4000), {"n_estimators": 8, "subsample": 0.6, "colsample_bytree": 0.5}
    )
    row_counts = [tree.nodes["rows"][0] for tree in trees[1:]]
    feature_sets = [
        frozenset(tree.nodes["feature"][tree.nodes["gain"] > 0]) for tree in trees[1:]
    ]
    assert (
        row_counts == pytest.approx([2400] * 8, rel=0.06) and len(set(row_counts)) > 1
    )
    assert max(map(len, feature_sets)) == 2 and len(set(feature_sets)) > 1


@pytest.mark.parametrize("objective", ["squared", "absolute"])
def test_held_out_rows_do_not_affect_training(objective):
    (x, y), held_out = sample(), np.arange(300) >= 200
    candidate = {"n_estimators": 4, "objective": objective}
    (with_holdout,), _ = train(
        x + 0.5 * held_out, y + 1000 * held_out, candidate, held_out=held_out
    )
    (without_holdout,), _ = train(x[:, :200], y[:200], candidate)
    assert with_holdout[:200] == pytest.approx(without_holdout)


def test_degenerate_datasets_give_finite_predictions():
    candidate = {"n_estimators": 3, "subsample": 0.01, "reg_lambda": 0.0}
    for x, y in [
        (np.ones((2, 1)), np.array([7.0])),
        (np.arange(8.0).reshape(2, 4), np.full(4, 7.0)),
    ]:
        predicted, _ = train(x, y, candidate, {**candidate, "objective": "absolute"})
        assert (predicted == 7).all()


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-2000, 2000))))
def test_grouped_medians_are_exact(pairs):
    groups, values = np.array(pairs, dtype=int).reshape(-1, 2).T
    expected = [np.median(values[groups == g]) if g in groups else 0 for g in range(4)]
    assert grouped_medians(groups, values, 4).tolist() == expected


def test_shallow_tree_assigns_leaves_without_per_row_traversal():
    x, y = sample()
    _, (*_, tree) = train(x, y, {"n_estimators": 2, "max_depth": 5})
    bins = (x + tree.first_bins[:-1, None]).astype(np.uint16)
    with patch.object(tree, "descend", side_effect=AssertionError):
        columnwise_leaves = tree.leaves_of(bins)
    with patch("slotcast.models.trees.FEW_NODES", 0):
        assert columnwise_leaves.tolist() == tree.leaves_of(bins).tolist()
    leaves, row_counts = np.unique(columnwise_leaves, return_counts=True)
    assert row_counts.tolist() == tree.nodes["rows"][leaves].tolist()


def test_per_feature_aggregation_gives_identical_predictions():
    candidate = {"n_estimators": 4, "subsample": 0.8, "colsample_bytree": 0.75}
    expected, _ = train(*sample(), candidate)
    with patch("slotcast.models.trees.MANY_ROWS", 0):
        assert train(*sample(), candidate)[0].tolist() == expected.tolist()
