"""Helpers to run streaming jobs on all available input and to replay stored tables as streams."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from slotcast.frames import select
from slotcast.functions.sql import literal
from slotcast.sources.folders import list_names, make_folder, move, scratch_folder
from slotcast.sources.tables import write_table


def run_available_now(writers: Sequence[DataStreamWriter]) -> None:
    """Run the writers until they have processed all currently available input."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def batch_number_expr(df: DataFrame, order_expr: str, num_batches: int) -> str:
    """Return an expression assigning rows to roughly equal batches by the numeric ``order_expr``."""
    if num_batches <= 1:
        return "0"
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = select(df, arrival=f"double({order_expr})").approxQuantile(
        "arrival", probabilities, 0.01
    )
    return " + ".join(
        ["0", *(f"IF(double({order_expr}) > {literal(q)}, 1, 0)" for q in quantiles)]
    )


@dataclass(frozen=True)
class Replay:
    """Backfills a stored table by moving it, batch by batch, into a stream's source folder."""

    spark: SparkSession
    folder: str
    schema: StructType

    @classmethod
    @contextmanager
    def of(
        cls,
        df: DataFrame,
        order_expr: str,
        num_batches: int = 3,
        withheld: Sequence[str] = (),
    ) -> Iterator["Replay"]:
        """Stage ``df`` as batches ordered by the numeric ``order_expr``; ties share a batch.

        The staged copy is deleted on exit. ``withheld`` columns are not copied and are read as null.
        """
        batched_df = select(
            df, "*", delivery=batch_number_expr(df, order_expr, num_batches)
        )
        with scratch_folder(df.sparkSession, "replay") as folder:
            write_table(batched_df.drop(*withheld), f"{folder}/waiting", "delivery")
            make_folder(df.sparkSession, f"{folder}/inbox")
            yield cls(df.sparkSession, folder, df.schema)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all batches, both delivered and still to come."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.folder}/inbox")

    def deliver(self) -> bool:
        """Move the next batch into the source folder. Return False if none is left."""
        pending = [
            name
            for name in list_names(self.spark, f"{self.folder}/waiting")
            if "=" in name
        ]
        if pending:
            name = min(pending, key=lambda folder: int(folder.partition("=")[2]))
            move(
                self.spark,
                f"{self.folder}/waiting/{name}",
                f"{self.folder}/inbox/{name}",
            )
        return bool(pending)

    def drain(self, writers: Sequence[DataStreamWriter]) -> None:
        """Deliver the remaining batches, running the writers on each as a separate micro-batch."""
        while self.deliver():
            run_available_now(writers)
