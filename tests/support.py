"""Shared test helpers for building small tables, running SQL and comparing rows."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.plans import sql
from slotcast.sources import revisions
from slotcast.sources.folders import write_json
from slotcast.sources.schemas import INPUT_SCHEMAS


def get_data_dir(name: str) -> str:
    """Return the path of a generated dataset, such as 'sf0.001'."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a wall-clock timestamp."""
    return datetime.fromisoformat(text)


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or from dicts (missing columns are null)."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a small DataFrame; ``schema`` is a StructType, an input table name or a DDL string."""
    if isinstance(schema, str):
        schema = (
            INPUT_SCHEMAS[schema]
            if schema in INPUT_SCHEMAS
            else StructType.fromDDL(schema)
        )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_inputs(output_dir: Path, **tables) -> str:
    """Write all input tables to a directory and return its path; omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_slot_rows(
    queue_id: int, start_date: str, num_days: int, level: float = 20.0
) -> list[tuple]:
    """Generate 15-minute totals for a queue with daily and weekly seasonality plus noise."""
    rng, rows = np.random.default_rng(queue_id), []
    for day in range(num_days):
        for slot in range(32):
            interval_start = parse_timestamp(start_date) + timedelta(
                days=day, hours=9, minutes=15 * slot
            )
            seasonality = (1.2 + math.sin(slot / 5)) * (
                0.5 if interval_start.weekday() >= 5 else 1
            )
            aht = round(200 + 4 * level + rng.gamma(4, 15), 2)
            rows.append(
                (
                    queue_id,
                    interval_start,
                    int(rng.poisson(level * seasonality)) + 1,
                    aht,
                )
            )
    return rows


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert a DataFrame to pandas, sorted by ``sort_columns``."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in an in-process DuckDB with the tables in ``data_dir`` as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's reference SQL statements and return the result in pandas."""
    return run_sql(sql.build_statement(name), data_dir).to_pandas()


@contextmanager
def interrupt_before_commit_marker(table_path: str) -> Iterator[None]:
    """Simulate a failure after a table writes an update's files but before its commit marker."""

    def fail_on_commit_marker(spark, path, document):
        if f"{table_path}/_applied" in path:
            raise InterruptedError
        write_json(spark, path, document)

    patcher = patch.object(revisions, "write_json", fail_on_commit_marker)
    with patcher, pytest.raises(InterruptedError):
        yield


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows in any order; floats use a tolerance, NaN is not null."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    dtypes = {field.name: field.type for field in actual.schema}
    assert dtypes == {field.name: field.type for field in expected.schema}, (
        dtypes,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"

    float_columns = [
        name for name, dtype in dtypes.items() if pa.types.is_floating(dtype)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(dtypes, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in dtypes:
        actual_col = actual[name]
        expected_col = expected[name]
        matches = np.asarray(actual_col.is_null()) == np.asarray(expected_col.is_null())
        if name in float_columns:
            matches &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-6,
                equal_nan=True,
            )
        else:
            matches &= np.asarray(actual_col.is_null()) | (
                actual_col.to_numpy() == expected_col.to_numpy()
            )
        if not matches.all():
            first_mismatch = [int(np.argmin(matches))]
            rows = (
                actual.take(first_mismatch).to_pylist(),
                expected.take(first_mismatch).to_pylist(),
            )
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, first in {rows}"
            )
