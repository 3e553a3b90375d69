"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from slotcast.jobs.workspace import Workspace
from slotcast.sources.schemas import schema
from slotcast.sources.tables import read_optional, write_table

# Batch ids start at 0, so history loaded before the stream starts uses the preceding revision.
HISTORY_BATCH_ID = -1


class StreamJob(ABC):
    """A streaming job that maintains the table ``name`` and its checkpoint in a workspace."""

    name: str

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    @abstractmethod
    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        """Return the writers for an input stream. The caller sets the trigger and starts them."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def _writer(self, stream: DataFrame, table_name: str) -> DataStreamWriter:
        checkpoint_path = self.workspace.path(f"checkpoints/{table_name}")
        return stream.writeStream.option("checkpointLocation", checkpoint_path)

    def _appended(self, columns: StructType) -> DataFrame:
        """Read the series keys and ``columns`` from the job's append-only table."""
        table_schema = schema(self.workspace.key_schema, columns)
        stored_df = read_optional(
            self.workspace.spark, self.workspace.path(self.name), table_schema
        )
        return stored_df.selectExpr(*table_schema.names)


class ForeachBatchJob(StreamJob):
    """A job that uses ``foreachBatch``. The last micro-batch may be replayed after a restart."""

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [self._writer(stream, self.name).foreachBatch(self.add)]

    @abstractmethod
    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent."""

    def _append(
        self, rows: DataFrame, batch_id: int, table_name: str | None = None
    ) -> None:
        """Append rows to a table as a per-batch partition, which a replayed batch overwrites."""
        write_table(
            rows, self.workspace.path(f"{table_name or self.name}/batch={batch_id}")
        )
