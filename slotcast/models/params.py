"""The nine per-candidate hyperparameters and the settings shared by all candidates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from slotcast.errors import ConfigurationError
from slotcast.functions.sql import is_in
from slotcast.settings import OBJECTIVES, TARGETS

SEED = 42
# Maximum number of rows that a task holds in memory at a time: about 25 MB of features.
BLOCK_ROWS = 100_000

# Defaults for hyperparameters that a candidate leaves null.
DEFAULT_PARAMS = {
    "n_estimators": 100,
    "max_depth": 6,
    "learning_rate": 0.3,
    "subsample": 1.0,
    "colsample_bytree": 1.0,
    "min_child_weight": 1,
    "reg_lambda": 1.0,
    "reg_alpha": 0.0,
    "objective": "squared",
}

PARAM_CONSTRAINTS = (
    "n_estimators >= 1",
    "max_depth >= 1",
    "learning_rate >= 0 AND learning_rate < double('inf')",
    "subsample > 0 AND subsample <= 1",
    "colsample_bytree > 0 AND colsample_bytree <= 1",
    "min_child_weight >= 0",
    "reg_lambda >= 0 AND reg_lambda < double('inf')",
    "reg_alpha >= 0 AND reg_alpha < double('inf')",
    is_in("objective", OBJECTIVES),
    is_in("target", (target.name for target in TARGETS)),
)

# Candidates that match on all of these share their initial trees, so they are trained only once.
LEARNER_COLUMNS = (
    "target",
    *(name for name in DEFAULT_PARAMS if name != "n_estimators"),
)

# A fit result holds either the error metrics or the nodes of a learner's first ``trees`` trees.
_NODE_FIELDS = dict.fromkeys(("tree_no", "feature", "bin", "left"), pa.int32()) | {
    "rows": pa.int64()
}
_NODE_FIELDS |= dict.fromkeys(("total", "gain", "value"), pa.float64())
FIT_RESULT_SCHEMA = pa.schema(
    {
        "set_no": pa.int64(),
        "learner_no": pa.int32(),
        "trees": pa.int32(),
        "fit_mae": pa.float64(),
        "val_mae": pa.float64(),
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
    }
)


@dataclass(frozen=True)
class TuningConfig:
    """Settings that apply to every training set, regardless of size.

    Each feature is discretized into at most ``max_bins`` bins, with edges between values that
    differ in their first ``value_bits`` significant bits. With absolute loss, residuals are rounded
    to ``median_decimals`` before computing the exact median. ``block_rows`` does not affect results.
    """

    max_bins: int = 256
    value_bits: int = 12
    median_decimals: int = 2
    block_rows: int = BLOCK_ROWS

    def __post_init__(self):
        if not 2 <= self.max_bins <= 1024:
            raise ConfigurationError("max_bins must be from 2 to 1,024.")
        if not 2 <= self.value_bits <= 51:
            raise ConfigurationError("value_bits must be from 2 to 51.")


@dataclass(frozen=True)
class LearnerSpec:
    """One boosting run on one training set. ``sizes`` lists its candidates' tree counts."""

    set_no: int
    learner_no: int
    sizes: list[int]
    target: str
    max_depth: int
    learning_rate: float
    subsample: float
    colsample_bytree: float
    min_child_weight: int
    reg_lambda: float
    reg_alpha: float
    objective: str

    @property
    def absolute(self) -> bool:
        """Whether the objective is absolute loss, which uses medians for leaf values."""
        return self.objective == "absolute"

    @property
    def leaf_rows(self) -> int:
        """Minimum number of rows in a leaf."""
        return max(self.min_child_weight, 1)

    def gradients(self, residuals: np.ndarray) -> np.ndarray:
        """Return the negative gradients of the loss, which are used to choose splits."""
        return np.sign(residuals) if self.absolute else residuals

    def sampled_features(self, tree_no: int, features: int) -> np.ndarray:
        """Return the indices of the features that a tree may split on."""
        ranks = np.random.default_rng([SEED, tree_no]).permutation(features)
        return np.flatnonzero(ranks < max(int(self.colsample_bytree * features), 1))

    def sampled_rows(
        self, tree_no: int, row_hash: np.ndarray, held_out: np.ndarray
    ) -> np.ndarray:
        """Return the indices of a tree's training rows. Sampling is independent of block assignment."""
        if not tree_no or self.subsample == 1:
            return np.flatnonzero(~held_out)
        multiplier = (
            np.random.default_rng([SEED, tree_no]).integers(1 << 64, dtype=np.uint64)
            | 1
        )
        return np.flatnonzero(
            ~held_out & (row_hash * multiplier / 2.0**64 <= self.subsample)
        )

    def fit_row(self, trees: int, result: dict) -> dict:
        """Build a row matching ``FIT_RESULT_SCHEMA``."""
        return {
            "set_no": self.set_no,
            "learner_no": self.learner_no,
            "trees": trees,
            **result,
        }
