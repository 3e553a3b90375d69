"""Intermediate datasets and workspaces shared by several queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slotcast.frames import with_columns
from slotcast.functions.sql import literal
from slotcast.jobs import forecast, prepare
from slotcast.jobs.workspace import Workspace
from slotcast.operators.cleaning import clean_calls
from slotcast.operators.features import build_feature_table
from slotcast.operators.series import build_history_series
from slotcast.operators.splits import with_split
from slotcast.settings import PERIODS, QUARTER_HOUR, Period, Target
from slotcast.sources.tables import read_input


def load_valid_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid calls from the call log without materializing them."""
    return clean_calls(read_input(spark, data_dir, "call_log"))


def load_history_series(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = PERIODS
) -> DataFrame:
    """Build series from the slot history without materializing them."""
    return build_history_series(
        read_input(spark, data_dir, "slot_history"), periods=periods
    )


def split_features(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = PERIODS
) -> DataFrame:
    """Build the slot history's complete feature rows with ``split``, without materializing them."""
    return with_split(
        build_feature_table(
            load_history_series(spark, data_dir, periods), periods=periods
        )
    )


def create_feature_workspace(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = PERIODS
) -> Workspace:
    """Create a workspace containing the slot history's series and feature tables."""
    workspace = Workspace.fresh(spark, "features", periods=periods)
    if periods:
        prepare.aggregate_history(
            read_input(spark, data_dir, "slot_history"), workspace
        )
        prepare.featurize(workspace)
    return workspace


def first_candidates(
    spark: SparkSession, data_dir: str, periods: Sequence[Period]
) -> DataFrame:
    """Return the first candidate of each search space configured for ``periods``."""
    return forecast.first_candidates(
        read_input(spark, data_dir, "search_spaces"), periods
    )


def create_model_workspace(
    spark: SparkSession, data_dir: str, target: Target, objective: str
) -> Workspace:
    """Create a workspace with one saved quarter-hour model, trained on all queues' train rows."""
    workspace = create_feature_workspace(spark, data_dir, [QUARTER_HOUR])
    candidates = first_candidates(spark, data_dir, [QUARTER_HOUR])
    target_candidate = candidates.filter(f"target = {literal(target.name)}")
    candidate = with_columns(target_candidate, objective=literal(objective))
    forecast.train(workspace, candidate, before=workspace.dates.test_start)
    return workspace
