"""Streaming jobs that consume raw calls."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from slotcast.frames import aggregate, cached, select, union_all
from slotcast.functions.sql import literal
from slotcast.functions.times import add_minutes, bucket_start, is_open
from slotcast.jobs.workspace import Workspace
from slotcast.operators.cleaning import (
    IS_VALID,
    clean_calls,
    parse_calls,
    get_quarantined_calls,
)
from slotcast.operators.quality import FAULT_COUNTS
from slotcast.operators.series import CALL_AGGREGATES, SLOT_AHT, aggregate_by_slot
from slotcast.settings import SLOT_MINUTES
from slotcast.sources import schemas
from slotcast.sources.revisions import KeyedTable, SnapshotTable
from slotcast.sources.schemas import DOUBLE, LONG, TIME, schema
from slotcast.streaming.base import ForeachBatchJob, StreamJob

_SLOT_TOTALS_SCHEMA = schema(
    interval_start=TIME, volume=LONG, handled_calls=LONG, talk_seconds=DOUBLE
)


class SlotState:
    """Per-slot call totals and the ingestion-time clock, persisted between batches.

    The clock is the maximum ``received_at`` seen so far. An event-time watermark would not work:
    a single call dated decades in the future would advance it past every real slot.
    """

    def __init__(self, workspace: Workspace, table_name: str):
        state_schema = schema(workspace.key_schema, _SLOT_TOTALS_SCHEMA)
        self.table = SnapshotTable(
            workspace.spark, workspace.path(table_name), state_schema
        )
        self._keys = workspace.keys
        self._hours = workspace.hours

    def clock(self) -> datetime:
        """Return the last saved clock value."""
        return datetime.fromisoformat(self.table.note().get("clock", str(datetime.min)))

    def clock_after(self, rows: DataFrame) -> datetime:
        """Return the later of the saved clock and the maximum ``received_at`` in ``rows``."""
        max_received_at = aggregate(rows, (), latest="max(received_at)").first().latest
        return max(self.clock(), max_received_at or datetime.min)

    def plus(self, calls_df: DataFrame) -> DataFrame:
        """Aggregate cleaned calls by slot and return their sum with the saved totals."""
        combined_df = union_all(
            self.table.read(),
            aggregate_by_slot(calls_df, self._keys, self._hours, **CALL_AGGREGATES),
        )
        sum_exprs = {name: f"sum({name})" for name in CALL_AGGREGATES}
        return aggregate(combined_df, [*self._keys, "interval_start"], **sum_exprs)

    def save(self, revision: int, totals_df: DataFrame, clock: datetime) -> None:
        """Atomically replace the totals and the clock."""
        self.table.replace(
            revision, totals_df, {"clock": str(clock), "revision": revision}
        )


class CleanCallsJob(StreamJob):
    """Appends valid calls to ``calls``, and invalid ones with their reasons to ``quarantine``."""

    name = "calls"

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        outputs = {
            self.name: clean_calls(stream),
            "quarantine": get_quarantined_calls(stream),
        }
        return [
            self._writer(df, table_name)
            .format("parquet")
            .option("path", self.workspace.path(table_name))
            for table_name, df in outputs.items()
        ]

    def read(self) -> DataFrame:
        return self._appended(schema(schemas.CALLS_SCHEMA, received_at=TIME))


class LiveSlotsJob(ForeachBatchJob):
    """Maintains quarter-hour volume and AHT, updating a slot no matter how late its calls arrive."""

    name = "live_slots"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        table_schema = schema(workspace.key_schema, _SLOT_TOTALS_SCHEMA, aht=DOUBLE)
        path = workspace.path(self.name)
        self._slots = KeyedTable(workspace.spark, path, table_schema, workspace.keys)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        keys = self.workspace.keys
        hours = self.workspace.hours
        totals_df = aggregate_by_slot(clean_calls(rows), keys, hours, **CALL_AGGREGATES)
        self._slots.accumulate(batch_id, totals_df, aht=SLOT_AHT)

    def read(self) -> DataFrame:
        return self._slots.read().drop("handled_calls", "talk_seconds")


class ClosedSlotsJob(ForeachBatchJob):
    """Emits each slot once, when it is final, and routes late-arriving calls to ``late_calls``.

    A slot closes ``grace_minutes`` after it ends, measured by ``received_at``. The stream must
    arrive in ``received_at`` order. Only open slots are kept in state.
    """

    name = "closed_slots"

    def __init__(self, workspace: Workspace, grace_minutes: int = 60):
        super().__init__(workspace)
        self._lifetime = SLOT_MINUTES + grace_minutes
        self._open = SlotState(workspace, "open_slots")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        # Odd revisions are reserved for ``finish``.
        revision = 2 * batch_id
        if self._open.table.is_applied(revision):
            return
        deadline = add_minutes(bucket_start("time_stamp"), self._lifetime)
        is_on_time = (
            f"{deadline} >= greatest(received_at, {literal(self._open.clock())})"
        )
        with (
            cached(
                clean_calls(rows).filter(is_open("time_stamp", self.workspace.hours))
            ) as calls_df,
            cached(self._open.plus(calls_df.filter(is_on_time))) as slots_df,
        ):
            self._append(calls_df.filter(f"NOT {is_on_time}"), revision, "late_calls")
            self._close(revision, slots_df, self._open.clock_after(rows))

    def finish(self) -> None:
        """Mark the end of the stream and close all remaining open slots."""
        revision = self._open.table.note().get("revision", 0) | 1
        if not self._open.table.is_applied(revision):
            self._close(revision, self.open_slots(), datetime.max)

    def open_slots(self) -> DataFrame:
        """Return the totals of the slots that are not yet final."""
        return self._open.table.read()

    def read(self) -> DataFrame:
        return self._appended(schemas.SLOTS_SCHEMA)

    def _close(self, revision: int, slots_df: DataFrame, clock: datetime) -> None:
        is_final = f"{add_minutes('interval_start', self._lifetime)} < {literal(clock)}"
        slot_keys = [*self.workspace.keys, "interval_start"]
        self._append(
            select(slots_df.filter(is_final), *slot_keys, "volume", aht=SLOT_AHT),
            revision,
        )
        self._open.save(revision, slots_df.filter(f"NOT {is_final}"), clock)


class QualityMonitorJob(StreamJob):
    """Counts data quality issues and late rows per arrival hour, with one state row per hour."""

    name = "feed_quality"

    def __init__(self, workspace: Workspace, late_after_minutes: int = 60):
        super().__init__(workspace)
        is_late = f"received_at > {add_minutes('time_stamp', late_after_minutes)}"
        self._counts = {
            **FAULT_COUNTS,
            "late_rows": f"count_if({IS_VALID} AND {is_late})",
        }
        table_schema = schema(received_hour=TIME, **dict.fromkeys(self._counts, LONG))
        self._hours = KeyedTable(
            workspace.spark,
            workspace.path(self.name),
            table_schema,
            keys=(),
            time="received_hour",
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        hour_expr = f"{bucket_start('received_at', 60)} AS received_hour"
        counts_df = aggregate(parse_calls(stream), [hour_expr], **self._counts)
        return [
            self._writer(counts_df, self.name)
            .outputMode("update")
            .foreachBatch(self._store)
        ]

    def read(self) -> DataFrame:
        return self._hours.read()

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        if self._hours.is_applied(batch_id):
            # Force evaluation: Spark commits a batch's state only if the batch is computed.
            updates_df.write.format("noop").mode("overwrite").save()
        else:
            self._hours.upsert(batch_id, updates_df)
