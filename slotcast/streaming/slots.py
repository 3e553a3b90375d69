"""Streaming jobs that consume quarter-hour totals."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from slotcast.frames import select
from slotcast.jobs.incremental import FeatureStore
from slotcast.jobs.workspace import Workspace
from slotcast.operators.series import (
    BUCKET_AHT,
    SLOT_AGGREGATES,
    aggregate_by_bucket,
    with_finite_aht,
)
from slotcast.settings import SLOT_MINUTES
from slotcast.sources import schemas
from slotcast.sources.revisions import KeyedTable
from slotcast.sources.schemas import DOUBLE, LONG, schema
from slotcast.streaming.base import ForeachBatchJob

SHORT_WINDOW_FEATURES = (
    "volume_lag1",
    "aht_lag1",
    "volume_roll_mean_4",
    "volume_roll_std_4",
    "aht_roll_mean_4",
    "aht_roll_std_4",
    "aht_roll_median_8",
)


class PeriodRollupsJob(ForeachBatchJob):
    """Maintains rollups and ``slots`` counts for the longer periods. Input may be out of order."""

    name = "live_series"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self._periods = [
            period for period in workspace.periods if period.minutes > SLOT_MINUTES
        ]
        totals_schema = schema(slots=LONG, aht_weight=LONG, weighted_seconds=DOUBLE)
        self._buckets = KeyedTable(
            workspace.spark,
            workspace.path(self.name),
            schema(workspace.key_schema, schemas.SERIES_SCHEMA, totals_schema),
            keys=[*workspace.keys, "period"],
            partition_by=["period"],
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        slots_df = with_finite_aht(rows)
        keys = self.workspace.keys
        totals_df = aggregate_by_bucket(
            slots_df, keys, self._periods, slots="count(*)", **SLOT_AGGREGATES
        )
        self._buckets.accumulate(batch_id, totals_df, aht=BUCKET_AHT)

    def read(self) -> DataFrame:
        return self._buckets.read().drop("aht_weight", "weighted_seconds")


class RollingFeaturesJob(ForeachBatchJob):
    """Maintains the given features for every row, recomputing rows that follow a late slot."""

    name = "feature_store"

    def __init__(
        self, workspace: Workspace, features: Collection[str] = SHORT_WINDOW_FEATURES
    ):
        super().__init__(workspace)
        self._features = features
        self._store = FeatureStore(workspace, features)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        self._store.refresh(batch_id, rows)

    def read(self) -> DataFrame:
        bucket_keys = [*self.workspace.keys, "period", "interval_start"]
        return select(self._store.read(), *bucket_keys, *self._features)
