"""Stores that are updated incrementally instead of being rebuilt.

Loads are idempotent: each store tracks the loads it has applied, skips replays, and resumes after
an interruption without losing or duplicating data.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotcast.frames import (
    aggregate,
    cached,
    select,
    top_n_per_group,
    union_all,
    with_columns,
)
from slotcast.functions.sql import CUMULATIVE_FRAME, literal, over, inline_records
from slotcast.functions.times import to_date, trunc_to_week
from slotcast.jobs.workspace import Workspace
from slotcast.operators import features, runs, series
from slotcast.operators.series import CALL_AGGREGATES, SLOT_AHT
from slotcast.settings import QUARTER_HOUR
from slotcast.sizing import scale_parallelism
from slotcast.sources import schemas
from slotcast.sources.folders import scratch_folder
from slotcast.sources.revisions import KeyedTable, SnapshotTable
from slotcast.sources.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, TIME, schema
from slotcast.sources.tables import period_filter, write_table

_SLOT_PERIOD = literal(QUARTER_HOUR.name)


class SeriesStore:
    """Gap-filled series for all periods, updated by merging loads of cleaned calls.

    A load may contain calls for any date. Only the changed buckets, and the empty buckets for
    days newly added to a series' date range, are written.
    """

    def __init__(self, workspace: Workspace):
        spark = workspace.spark
        key_schema = workspace.key_schema
        self._workspace = workspace
        self._buckets = KeyedTable(
            spark,
            workspace.path("series_store"),
            schema(
                key_schema,
                schemas.SERIES_SCHEMA,
                last_load=DATE,
                handled_calls=LONG,
                talk_seconds=DOUBLE,
            ),
            [*workspace.keys, "period"],
        )
        ranges_schema = schema(
            key_schema, first_day=DATE, last_day=DATE, old_first=DATE, old_last=DATE
        )
        self._ranges = SnapshotTable(
            spark, workspace.path("series_ranges"), ranges_schema
        )

    def read(self) -> DataFrame:
        """Return the series. ``last_load`` is the latest load that added a call to each bucket."""
        return self._buckets.read().drop("handled_calls", "talk_seconds")

    def merge(self, load_date: date, calls_df: DataFrame) -> None:
        """Merge one load of calls. Loads are identified by date and must arrive in date order."""
        revision = int(load_date.strftime("%Y%m%d"))
        if self._buckets.is_applied(revision):
            return
        keys = self._workspace.keys
        hours = self._workspace.hours
        totals_df = series.aggregate_by_slot(calls_df, keys, hours, **CALL_AGGREGATES)
        with cached(
            select(totals_df, "*", period=_SLOT_PERIOD, last_load=literal(load_date))
        ) as incoming_df:
            empty_slots_df = self._added_days(revision, incoming_df)
            new_df = select(union_all(incoming_df, empty_slots_df), "*", is_new="true")
            existing_df = self._buckets.lookup(incoming_df, span=to_date).filter(
                f"period = {_SLOT_PERIOD}"
            )
            self._buckets.upsert(
                revision, self._rebuilt(union_all(new_df, existing_df)).filter("is_new")
            )

    def _rebuilt(self, totals_df: DataFrame) -> DataFrame:
        """Recompute all buckets from full days of slot totals, with one shuffle for all periods."""
        day_keys = [*self._workspace.keys, "day"]
        partitioned_df = select(
            totals_df, "*", day=to_date("interval_start")
        ).repartition(*day_keys)
        extra_aggs = {
            name: f"sum({name})" for name in ("handled_calls", "talk_seconds")
        }
        extra_aggs |= {name: f"max({name})" for name in ("last_load", "is_new")}
        slots_df = aggregate(
            partitioned_df,
            [*day_keys, "interval_start"],
            volume="sum(volume)",
            **extra_aggs,
        )
        with_aht_df = select(slots_df, "*", aht=SLOT_AHT)
        return series.roll_up(
            with_aht_df, day_keys, self._workspace.periods, **extra_aggs
        )

    def _added_days(self, revision: int, incoming_df: DataFrame) -> DataFrame:
        """Extend each series' stored date range and return zero-volume slots for the new days."""
        keys = self._workspace.keys
        stored_ranges_df = self._ranges.read(before=revision)
        old_ranges_df = with_columns(
            stored_ranges_df, old_first="first_day", old_last="last_day"
        )
        merged_ranges_df = aggregate(
            union_all(old_ranges_df, series.get_date_ranges(incoming_df, keys)),
            keys,
            **{name: f"min({name})" for name in ("first_day", "old_first")},
            **{name: f"max({name})" for name in ("last_day", "old_last")},
        )
        self._ranges.replace(revision, merged_ranges_df)
        extensions_expr = inline_records(
            [
                {
                    "first_day": "first_day",
                    "last_day": "coalesce(old_first - 1, last_day)",
                },
                {"first_day": "old_last + 1", "last_day": "last_day"},
            ]
        )
        added_ranges_df = select(self._ranges.read(), *keys, extensions_expr).filter(
            "first_day <= last_day"
        )
        days_df = series.explode_date_ranges(added_ranges_df, keys)
        spine_df = series.build_calendar_spine(
            days_df, self._workspace.hours, [QUARTER_HOUR]
        )
        return select(spine_df, "*", volume="0L")


class FeatureStore:
    """Feature rows for all periods, refreshed from 15-minute totals that may arrive out of order.

    A slot affects its own buckets and every row whose lookback window includes them. An index of
    row counts per series and week locates those rows and their history, even across long gaps,
    so only the relevant weeks are read. ``only`` selects a subset of the lag and rolling features.
    """

    def __init__(self, workspace: Workspace, only: Collection[str] | None = None):
        spark = workspace.spark
        key_schema = workspace.key_schema
        self._workspace, self._only = workspace, only
        self._keys = [*workspace.keys, "period"]
        feature_schema = features.get_feature_schema(workspace.periods, only)
        row_schema = schema(
            key_schema, schemas.SERIES_SCHEMA, feature_schema, complete=BOOLEAN
        )
        self._rows = KeyedTable(
            spark,
            workspace.path("feature_store"),
            row_schema,
            self._keys,
            distinct_upserts=True,
        )
        index_schema = schema(key_schema, period=STRING, week=DATE, rows=LONG)
        self._weeks = KeyedTable(
            spark, workspace.path("feature_weeks"), index_schema, self._keys, "week"
        )

    def read(self) -> DataFrame:
        """Return all feature rows. Use ``features.filter_complete_rows`` to drop incomplete ones."""
        return self._rows.read()

    def refresh(self, load_id: int, slots_df: DataFrame) -> None:
        """Upsert one load of slots and recompute the affected features. Load ids must increase."""
        if self._rows.is_applied(load_id):
            return
        workspace = self._workspace
        bucket_keys = [*self._keys, "interval_start"]
        with (
            scale_parallelism(workspace.spark, slots_df.count()),
            scratch_folder(workspace.spark, "feature-refresh") as scratch_dir,
        ):
            changed_df = write_table(
                self._changed_buckets(slots_df), f"{scratch_dir}/changed"
            )
            with cached(
                self._weeks_around(changed_df, self._weeks.read(before=load_id))
            ) as weeks_df:
                existing_df = select(
                    self._rows.lookup(weeks_df, span=trunc_to_week), *changed_df.columns
                )
                if existing_df.isEmpty():
                    merged_df = select(changed_df, "*", is_new="true")
                else:
                    merged_df = write_table(
                        _newest(changed_df, existing_df, bucket_keys),
                        f"{scratch_dir}/rows",
                    )
            week_expr = f"{trunc_to_week('interval_start')} AS week"
            self._weeks.upsert(
                load_id, aggregate(merged_df, [*self._keys, week_expr], rows="count(*)")
            )
            affected_df = features.add_features(
                merged_df,
                workspace.keys,
                workspace.periods,
                self._only,
                changed="is_new",
            )
            self._rows.upsert(load_id, affected_df)

    def _changed_buckets(self, slots_df: DataFrame) -> DataFrame:
        """Return the new slots and their enclosing buckets, re-aggregated from all their slots."""
        keys = self._workspace.keys
        periods = self._workspace.periods
        new_df = series.build_history_series(slots_df, keys, [QUARTER_HOUR])
        if all(period.minutes == QUARTER_HOUR.minutes for period in periods):
            return new_df.dropDuplicates([*keys, "interval_start"])
        existing_df = self._rows.lookup(new_df, span=to_date).filter(
            period_filter([QUARTER_HOUR])
        )
        # Repartition by day once so slot deduplication and all period rollups share one shuffle.
        combined_df = _union_with_is_new_flag(
            new_df, select(existing_df, *new_df.columns)
        )
        day_keys = [*keys, "day"]
        partitioned_df = select(
            combined_df, "* EXCEPT (period)", day=to_date("interval_start")
        ).repartition(*day_keys)
        latest_df = top_n_per_group(
            partitioned_df, [*day_keys, "interval_start"], "is_new DESC", 1
        )
        rollup_df = series.roll_up(
            latest_df, day_keys, periods, is_new="bool_or(is_new)"
        )
        return rollup_df.filter("is_new").drop("is_new", "day")

    def _weeks_around(self, changed_df: DataFrame, index_df: DataFrame) -> DataFrame:
        """Return the weeks within the feature lookback of a changed week, in either direction."""
        keys = self._keys
        changed_weeks_df = select(
            changed_df,
            *keys,
            week=trunc_to_week("interval_start"),
            rows="0L",
            touched="true",
        )
        weeks_df = aggregate(
            union_all(index_df, changed_weeks_df),
            [*keys, "week"],
            rows="max(rows)",
            touched="bool_or(touched)",
        )
        asc_window, desc_window = (
            over(keys, order_by, CUMULATIVE_FRAME) for order_by in ("week", "week DESC")
        )
        distances_df = select(
            select(weeks_df, "*", stop=f"sum(rows) {asc_window}"),
            "*",
            after=f"stop - rows - max(IF(touched, stop, NULL)) {asc_window}",
            before=f"min(IF(touched, stop - rows, NULL)) {desc_window} - stop",
        )
        periods = self._workspace.periods
        lookback = features.case_by_period(
            periods, lambda period: features.get_lookback_rows(period, self._only)
        )
        return select(
            distances_df.filter(f"least(after, before) < {lookback}"),
            *keys,
            interval_start="week",
        )


class MetricsStore:
    """Current metrics rows for each queue. A partial rerun replaces only the periods it specifies.

    Each batch writes only its new rows, plus a tombstone for each row it replaces.
    """

    def __init__(self, spark: SparkSession, path: str):
        id_schema = schema(line_id=LONG, queue_id=LONG, run_id=LONG)
        table_schema = schema(
            id_schema, schemas.METRICS_SCHEMA, started_at=TIME, replaced=BOOLEAN
        )
        self._lines = KeyedTable(
            spark, path, table_schema, ["line_id"], time="started_at"
        )

    def read(self) -> DataFrame:
        """Return the metrics rows that have not been superseded by a later run."""
        return self._current().drop("started_at")

    def apply(
        self, batch_id: int, new_runs_df: DataFrame, metrics_df: DataFrame
    ) -> None:
        """Apply a batch of runs and their metrics. Runs must be newer than all earlier batches."""
        if not self._lines.is_applied(batch_id):
            self._lines.upsert(
                batch_id,
                runs.compute_run_changes(self._current(), metrics_df, new_runs_df),
            )

    def _current(self) -> DataFrame:
        return self._lines.read().filter("NOT replaced").drop("replaced")


def _newest(
    new_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union both DataFrames with an ``is_new`` flag and deduplicate by key, preferring new rows."""
    return top_n_per_group(
        _union_with_is_new_flag(new_df, existing_df), keys, "is_new DESC", 1
    ).drop("position")


def _union_with_is_new_flag(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return union_all(
        select(new_df, "*", is_new="true"), select(existing_df, "*", is_new="false")
    )
