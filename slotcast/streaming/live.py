"""Next-slot forecasts computed directly from the stream of raw calls.

Regular slots are numbered consecutively across days. The forecast for slot ``n`` is due when slot
``n - 1`` ends, and uses exactly the calls from earlier slots that had arrived by then. This
point-in-time rule applies in every batch, so forecasts don't depend on micro-batch boundaries.
"""

from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from slotcast.frames import aggregate, cached, select, union_all, with_columns
from slotcast.functions.measures import IS_HANDLED
from slotcast.functions.sql import CUMULATIVE_FRAME, literal, over
from slotcast.functions.times import (
    timestamp_at_minute,
    to_date,
    is_open,
    minute_of_day,
)
from slotcast.jobs.forecast import saved_forecaster
from slotcast.jobs.workspace import Workspace
from slotcast.operators.cleaning import clean_calls
from slotcast.operators.features import add_features
from slotcast.operators.series import CALL_AGGREGATES
from slotcast.settings import QUARTER_HOUR, SLOT_MINUTES, Period
from slotcast.sizing import estimate_num_partitions
from slotcast.sources.revisions import SnapshotTable
from slotcast.sources.schemas import DOUBLE, LONG, STRING, TIME, schema
from slotcast.streaming.base import HISTORY_BATCH_ID, ForeachBatchJob

# Sum talk time as decimals so that the result doesn't depend on row order.
_TALK_SECONDS_DECIMAL = "CAST(least(talk_time, 1e18) AS DECIMAL(28, 6))"
_DECIMAL_CALL_AGGREGATES = {
    **CALL_AGGREGATES,
    "talk_seconds": f"sum(IF({IS_HANDLED}, {_TALK_SECONDS_DECIMAL}, 0))",
}
_SUM_AGGREGATES = {name: f"sum({name})" for name in _DECIMAL_CALL_AGGREGATES}

_WEEK_ROWS = QUARTER_HOUR.week_rows
_RECENT_ROWS = max(QUARTER_HOUR.day_rows, *QUARTER_HOUR.median_windows)
_LAG_OFFSETS = f"concat(sequence(1, {_RECENT_ROWS}), array({_WEEK_ROWS}))"


class _SparseLookback(Period):
    """Period for series that omit rows between the week and recent lags, which no feature uses."""

    week_rows = _RECENT_ROWS + 1


class LiveForecastsJob(ForeachBatchJob):
    """Emits next-slot forecasts for each queue, starting from its first call within opening hours.

    The stream must arrive in ``received_at`` order. A late call is included in every forecast due
    after its arrival, and a future-dated call is deferred until its slot. The state holds a week of
    totals, keyed by slot and by the first forecast that can use them, plus one rollup row for all
    older data, so a queue is never evicted.

    When gaps in a queue's handle times leave the models without features, ``method`` falls back
    from 'gbt' to 'seasonal' (the volume a week earlier) or, for a queue under a week old, 'naive'
    (the previous slot's volume). AHT then falls back to the last week's average, or the all-time one.
    """

    name = "live_forecasts"
    _FORECAST = schema(
        interval_start=TIME, volume_pred=DOUBLE, aht_pred=DOUBLE, method=STRING
    )
    _STATE = schema(
        slot=LONG,
        known_from=LONG,
        volume=LONG,
        handled_calls=LONG,
        talk_seconds=DecimalType(38, 6),
    )

    def __init__(self, workspace: Workspace, history_df: DataFrame, start: datetime):
        """Initialize the state from cleaned calls received before ``start``; skipped on restart."""
        super().__init__(workspace)
        self._forecast = saved_forecaster(workspace)
        self._keys = workspace.keys
        self._minutes = workspace.hours.bucket_minutes()
        state_schema = schema(workspace.key_schema, self._STATE)
        self._state = SnapshotTable(
            workspace.spark, workspace.path("recent_totals"), state_schema
        )
        initial_calls_df = with_columns(history_df, received_at=literal(start))
        self._remember(HISTORY_BATCH_ID, self._totals(initial_calls_df), start)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        if self._state.is_applied(batch_id):
            return
        prev_clock = datetime.fromisoformat(self._state.note()["clock"])
        clock = max(
            prev_clock,
            aggregate(rows, (), latest="max(received_at)").first().latest or prev_clock,
        )
        with cached(
            union_all(self._state.read(), self._totals(clean_calls(rows)))
        ) as totals_df:
            with cached(self._due(totals_df, prev_clock, clock)) as due_df:
                self._append(self._forecasts(totals_df, due_df), batch_id)
            self._remember(batch_id, totals_df, clock)

    def read(self) -> DataFrame:
        return self._appended(self._FORECAST)

    def _ended(self, time: str) -> str:
        """Return SQL for the number of slots ended by ``time``: the latest due forecast's index."""
        slots_today = (
            f"({minute_of_day(time)} - {self._minutes.start}) DIV {SLOT_MINUTES}"
        )
        slots_per_day = len(self._minutes)
        return f"(unix_date({to_date(time)}) * {slots_per_day}L + greatest(0, least({slots_today}, {slots_per_day})))"

    def _start(self, slot: str) -> str:
        """Return SQL for the start time of the slot with the given index."""
        slots_per_day = len(self._minutes)
        day = f"date_from_unix_date(int(floor(({slot}) / {slots_per_day})))"
        return timestamp_at_minute(
            day,
            f"{self._minutes.start} + {SLOT_MINUTES} * pmod({slot}, {slots_per_day})",
        )

    def _totals(self, calls: DataFrame) -> DataFrame:
        slot = self._ended("time_stamp")
        arrival_slot = self._ended("received_at - INTERVAL 1 MICROSECOND")
        group_by = [
            *self._keys,
            f"{slot} AS slot",
            f"greatest({slot}, {arrival_slot}) + 1 AS known_from",
        ]
        return aggregate(
            calls.filter(is_open("time_stamp", self.workspace.hours)),
            group_by,
            **_DECIMAL_CALL_AGGREGATES,
        )

    def _due(self, totals_df: DataFrame, before: datetime, now: datetime) -> DataFrame:
        """Return each queue's forecasts due in (``before``, ``now``], with point-in-time statistics.

        Totals enter the running sums when they become available, and are subtracted from the
        weekly sums once their slot is more than a week old.
        """
        first_due = f"{self._ended(literal(before))} + 1"
        last_due = self._ended(literal(now))
        queues_df = (
            select(totals_df, *self._keys, is_due="true")
            .distinct()
            .filter(f"{first_due} <= {last_due}")
        )
        week_columns = {"week_calls": "handled_calls", "week_seconds": "talk_seconds"}
        retractions = {name: f"-{column}" for name, column in week_columns.items()}
        events_df = union_all(
            select(queues_df, "*", due=f"explode(sequence({first_due}, {last_due}))"),
            select(totals_df, "*", due="known_from", **week_columns),
            select(
                totals_df,
                *self._keys,
                due=f"greatest(known_from, slot + {_WEEK_ROWS + 1})",
                **retractions,
            ),
        )
        running_window = over(self._keys, "due, is_due NULLS FIRST", CUMULATIVE_FRAME)
        weekly_aht, overall_aht = (
            f"try_divide(double(sum({seconds_col}) {running_window}), sum({calls_col}) {running_window})"
            for calls_col, seconds_col in (week_columns, week_columns.values())
        )
        stats_df = select(
            events_df,
            *(*self._keys, "due", "is_due"),
            usual_aht=f"coalesce({weekly_aht}, {overall_aht})",
            a_week_old=f"min(slot) {running_window} <= due - {_WEEK_ROWS}",
        )
        return stats_df.filter("is_due")

    def _forecasts(self, totals_df: DataFrame, due: DataFrame) -> DataFrame:
        """Build a short point-in-time series for each due forecast and score its last row.

        Rows are repartitioned by queue before being exploded by lag, which avoids later shuffles.
        """
        forecast_keys = [*self._keys, "due"]
        combined_df = union_all(due, totals_df)
        num_partitions = estimate_num_partitions(
            self.workspace.spark, combined_df.count() * (_RECENT_ROWS + 2)
        )
        lag_expr = f"explode(array_prepend({_LAG_OFFSETS}, 0))"
        exploded_df = select(
            combined_df.repartition(num_partitions, *self._keys), "*", lag=lag_expr
        )
        passthrough_aggs = {
            name: f"max({name})" for name in ("is_due", "usual_aht", "a_week_old")
        }
        aligned_df = with_columns(
            exploded_df, due="IF(is_due, due, slot + lag)"
        ).filter("is_due OR (lag > 0 AND due >= known_from)")
        series_df = select(
            aggregate(
                aligned_df,
                [*forecast_keys, "lag"],
                **_SUM_AGGREGATES,
                **passthrough_aggs,
            ).filter("is_due"),
            *(*forecast_keys, "lag", "volume", "usual_aht", "a_week_old"),
            aht="try_divide(double(talk_seconds), handled_calls)",
            period=literal(QUARTER_HOUR.name),
            interval_start=self._start("due - lag"),
        ).fillna({"volume": 0})
        periods = [_SparseLookback(*astuple(QUARTER_HOUR))]
        features_df = add_features(
            series_df, forecast_keys, periods, chunk_rows=None
        ).filter("lag = 0")
        return select(
            self._forecast(features_df),
            *(*self._keys, "interval_start"),
            volume_pred="coalesce(volume_pred_gbt, IF(a_week_old, volume_lag_week, volume_lag1))",
            aht_pred="coalesce(aht_pred_gbt, usual_aht)",
            method="IF(volume_pred_gbt IS NULL, IF(a_week_old, 'seasonal', 'naive'), 'gbt')",
        )

    def _remember(self, revision: int, totals_df: DataFrame, clock: datetime) -> None:
        """Save the totals, compacting those too old to be a future forecast's lag into one row."""
        last_due = self._ended(literal(clock))
        group_by = [
            *self._keys,
            f"greatest(slot, {last_due} - {_WEEK_ROWS}) AS recent_slot",
            f"greatest(known_from, {last_due}) AS known_from",
        ]
        compacted_df = aggregate(
            totals_df, group_by, slot="min(slot)", **_SUM_AGGREGATES
        )
        self._state.replace(revision, compacted_df, {"clock": str(clock)})
