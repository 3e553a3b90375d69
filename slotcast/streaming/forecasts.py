"""Streaming jobs that score with saved models or monitor forecast accuracy."""

from pyspark.sql import DataFrame

from slotcast.frames import aggregate, cached, null_safe_join, select, union_all
from slotcast.functions.times import to_date
from slotcast.jobs.forecast import saved_forecaster
from slotcast.jobs.workspace import Workspace
from slotcast.operators import features, series
from slotcast.operators.evaluation import build_predictions_table
from slotcast.operators.predictions import (
    HAS_ACTUAL_AND_PREDICTED,
    deduplicate_predictions,
    unpivot_predictions,
)
from slotcast.settings import QUARTER_HOUR
from slotcast.sources import schemas
from slotcast.sources.revisions import KeyedTable, SnapshotTable
from slotcast.sources.schemas import DATE, DOUBLE, LONG, STRING, TIME, schema
from slotcast.streaming.base import HISTORY_BATCH_ID, ForeachBatchJob

_SLOT_PERIODS = (QUARTER_HOUR,)


class SlotScoringJob(ForeachBatchJob):
    """Scores quarter-hour totals with the saved models. Input must arrive in time order.

    Each slot with a complete feature set produces a row of actuals and forecasts. The state holds
    the last week of rows per series, which is all the lookback that the features need.
    """

    name = "scored_slots"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self._forecast = saved_forecaster(workspace)
        state_schema = schema(workspace.key_schema, schemas.SERIES_SCHEMA)
        self._recent = SnapshotTable(
            workspace.spark, workspace.path("recent_slots"), state_schema
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Initialize the state from the slots that precede the stream. A no-op on restart."""
        self._remember(
            HISTORY_BATCH_ID,
            series.build_history_series(history_df, self.workspace.keys, _SLOT_PERIODS),
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        if self._recent.is_applied(batch_id):
            return
        keys = self.workspace.keys
        new_df = select(
            series.build_history_series(rows, keys, _SLOT_PERIODS), "*", is_new="true"
        )
        series_df = union_all(self._recent.read(), new_df)
        features_df = features.build_feature_table(
            series_df, keys, _SLOT_PERIODS
        ).filter("is_new")
        self._append(
            build_predictions_table(self._forecast(features_df), keys), batch_id
        )
        self._remember(batch_id, series_df)

    def read(self) -> DataFrame:
        return self._appended(schemas.PREDICTIONS_SCHEMA)

    def _remember(self, revision: int, series_df: DataFrame) -> None:
        self._recent.replace(
            revision,
            features.get_series_tail(series_df, self.workspace.keys, _SLOT_PERIODS),
        )


class ForecastErrorsJob(ForeachBatchJob):
    """Maintains each model's daily error per queue as predictions for the given ``runs`` arrive.

    The keys of all processed predictions are also stored, so duplicates are dropped no matter
    how late they arrive.
    """

    name = "daily_errors"
    _PREDICTION = schema(run_id=LONG, period=STRING, interval_start=TIME)
    _GROUP = schema(
        queue_id=LONG, period=STRING, forecast_day=DATE, target=STRING, model=STRING
    )

    def __init__(self, workspace: Workspace, runs: DataFrame):
        super().__init__(workspace)
        self._runs = select(runs, "run_id", "queue_id")
        self._seen = KeyedTable(
            workspace.spark,
            workspace.path("seen_predictions"),
            self._PREDICTION,
            keys=["run_id", "period"],
        )
        self._errors = KeyedTable(
            workspace.spark,
            workspace.path(self.name),
            schema(self._GROUP, pairs=LONG, mae=DOUBLE, total_error=DOUBLE),
            keys=["queue_id", "period", "target", "model"],
            time="forecast_day",
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        with cached(deduplicate_predictions(rows)) as predictions_df:
            seen_df = self._seen.lookup(predictions_df, before=batch_id)
            new_df = null_safe_join(
                predictions_df, seen_df, self._PREDICTION.names, "left_anti"
            )
            dated_df = select(new_df, "*", forecast_day=to_date("interval_start"))
            totals_df = aggregate(
                unpivot_predictions(dated_df.join(self._runs, "run_id")).filter(
                    HAS_ACTUAL_AND_PREDICTED
                ),
                self._GROUP.names,
                pairs="count(*)",
                total_error="sum(abs(actual - predicted))",
            )
            self._errors.accumulate(batch_id, totals_df, mae="total_error / pairs")
            self._seen.upsert(batch_id, predictions_df)

    def read(self) -> DataFrame:
        return self._errors.read().drop("total_error")
