"""Read Parquet tables with an explicit schema, and overwrite them in full or by period partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from slotcast.errors import MissingInputError
from slotcast.frames import observe, require_columns, select
from slotcast.functions.sql import literal, is_in, quote_identifier
from slotcast.settings import Period
from slotcast.sources.folders import exists, new_folder_path
from slotcast.sources.schemas import INPUT_SCHEMAS, OPTIONAL_COLUMNS

MISSING_BACKTEST_HINT = "The backtest must run first."
RESULT_TABLES = ("run_metrics", "run_params", "run_predictions")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_columns = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()})" for field in schema
    }
    return select(spark.range(1), **null_columns).limit(0)


def read_table(
    spark: SparkSession, path: str, schema: StructType, error_hint: str = ""
) -> DataFrame:
    """Read a required table. ``error_hint`` tells the user what to do if it is missing."""
    if not exists(spark, path):
        raise MissingInputError(f"There is no table at {path}. {error_hint}".strip())
    return spark.read.schema(schema).parquet(path)


def read_optional(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it doesn't exist yet."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_validated(
    spark: SparkSession, path: str, schema: StructType, error_hint: str = ""
) -> DataFrame:
    """Read an externally written table, failing on a missing column instead of reading nulls."""
    df = read_table(spark, path, schema, error_hint)
    required_columns = [name for name in schema.names if name not in OPTIONAL_COLUMNS]
    require_columns(spark.read.parquet(path), required_columns, path)
    return df


def read_input(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read one of the input tables, stored in ``data_dir`` as ``<name>.parquet``."""
    path = f"{data_dir}/{name}.parquet"
    schema = INPUT_SCHEMAS[name]
    if optional:
        return read_optional(spark, path, schema)
    return read_validated(
        spark, path, schema, MISSING_BACKTEST_HINT if name in RESULT_TABLES else ""
    )


def write_table(
    frame: DataFrame, path: str, *partition_by: str, **options
) -> DataFrame:
    """Overwrite a table, partitioned by ``partition_by``, and read it back."""
    _overwrite(frame, path, partition_by, "static", **options)
    return _read_back(frame, path)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once and write it to shared storage, so it survives executor loss."""
    return write_table(frame, new_folder_path(frame.sparkSession, purpose))


def overwrite_period_partitions(
    frame: DataFrame, path: str, periods: Sequence[Period]
) -> DataFrame:
    """Overwrite only the partitions for ``periods``, and read those partitions back.

    A listed period with no new rows is emptied rather than keeping its old rows.
    """
    predicate = period_filter(periods)
    observed_df, counts = observe_period_counts(frame.filter(predicate), periods)
    _overwrite(observed_df, path, ["period"], "dynamic")
    empty_df = empty_table(frame.sparkSession, frame.schema).drop("period")
    for period in periods:
        if not counts.get[period.name]:
            _overwrite(empty_df, f"{path}/period={period.name}", [], "static")
    return _read_back(frame, path).filter(predicate)


def period_filter(periods: Sequence[Period]) -> str:
    """Return a predicate matching ``periods``, which enables partition pruning on stored tables."""
    return is_in("period", (period.name for period in periods))


def observe_period_counts(
    frame: DataFrame, periods: Sequence[Period]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts rows per period on the returned DataFrame's next action."""
    count_exprs = {
        period.name: f"count_if(period = {literal(period.name)})" for period in periods
    }
    return observe(frame, **count_exprs)


def _overwrite(
    frame: DataFrame, path: str, partition_by: Sequence[str], mode: str, **options
) -> None:
    writer = frame.write.mode("overwrite").options(
        partitionOverwriteMode=mode, **options
    )
    writer.partitionBy(*partition_by).parquet(path)


def _read_back(frame: DataFrame, path: str) -> DataFrame:
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return select(stored_df, *map(quote_identifier, frame.columns))
