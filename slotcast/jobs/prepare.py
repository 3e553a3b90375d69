"""Data preparation stages: clean the raw call log, aggregate it and build feature tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from slotcast.errors import DataCheckError
from slotcast.frames import (
    aggregate,
    cached,
    fingerprint_agg,
    compute_fingerprint,
    observe,
    union_all,
)
from slotcast.functions.measures import IS_HANDLED, avg_handle_time, round_half_even
from slotcast.jobs.workspace import Workspace
from slotcast.operators import cleaning, exports, features, series
from slotcast.operators.cleaning import IS_VALID
from slotcast.operators.quality import FAULT_COUNTS
from slotcast.operators.series_checks import slots_per_day
from slotcast.settings import QUARTER_HOUR
from slotcast.sizing import scale_parallelism, override_spark_conf
from slotcast.sources.exports import (
    SMALL_FILES_CONF,
    describe_files,
    read_chunks,
    read_fields,
    align_chunks_to_records,
)
from slotcast.sources.schemas import (
    LONG,
    EMPTY_KEY_SCHEMA,
    SERIES_SCHEMA,
    STRING,
    schema,
)
from slotcast.sources.tables import (
    observe_period_counts,
    period_filter,
    read_table,
    write_table,
)

_CLEANING_REPORT_AGGS = {
    **FAULT_COUNTS,
    "removed_rows": f"count_if(NOT {IS_VALID})",
    "first_call": f"string(min(IF({IS_VALID}, time_stamp, NULL)))",
    "last_call": f"string(max(IF({IS_VALID}, time_stamp, NULL)))",
    "handled_calls": f"count_if({IS_VALID} AND {IS_HANDLED})",
    "aht": round_half_even(avg_handle_time(IS_VALID)),
}


def clean(raw_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite ``calls`` with the valid calls from a raw log and return the stored table.

    The stage report contains data quality fault counts, kept and removed row counts, the time range
    and the overall AHT. ``answered_values`` holds the count of each raw answered value.
    """
    anonymized_df = _drop_pii_and_index_columns(raw_df)
    parsed_df = cleaning.parse_calls(anonymized_df)
    source_columns = parsed_df.columns[: len(anonymized_df.columns)]
    parsed_df, metrics = observe(
        parsed_df, **_CLEANING_REPORT_AGGS, source=fingerprint_agg(source_columns)
    )
    with workspace.stage("clean") as report:
        calls = write_table(
            cleaning.filter_valid_calls(parsed_df), workspace.path("calls")
        )
        answered_counts_df = aggregate(raw_df, ["answered"], calls="count(*)")
        write_table(answered_counts_df, workspace.path("answered_values"))
        report.update(metrics.get, columns=calls.columns)
    return calls


def is_cleaned(raw_df: DataFrame, workspace: Workspace) -> bool:
    """Return whether the stored calls came from a log with the same fingerprint as ``raw_df``."""
    stored_fingerprint = workspace.source_of("clean")
    return stored_fingerprint is not None and stored_fingerprint == compute_fingerprint(
        _drop_pii_and_index_columns(raw_df)
    )


def format_cleaning_report(workspace: Workspace) -> Iterator[str]:
    """Yield the latest cleaning metrics as lines, then the count of each raw answered value."""
    counts_schema = schema(answered=STRING, calls=LONG)
    error_hint = "The clean stage must run first."
    counts_df = read_table(
        workspace.spark, workspace.path("answered_values"), counts_schema, error_hint
    )
    for name, value in workspace.finished_stages().get("clean", {}).items():
        yield f"{name}: {value}"
    for answered, call_count in counts_df.orderBy(
        desc("calls"), "answered"
    ).toLocalIterator():
        yield f"answered {'missing' if answered is None else repr(answered)}: {call_count}"


def ingest_exports(
    folder: str, workspace: Workspace, levels: StructType = EMPTY_KEY_SCHEMA
) -> DataFrame:
    """Run the clean stage on a folder of CSV exports with differing headers.

    ``levels`` defines each file's partition columns (see ``read_chunks``), which are retained in
    the output. Files that fail validation are skipped entirely and listed in ``rejected_files``.
    """
    spark = workspace.spark
    file_keys = [*levels.names, "file_path"]
    with (
        override_spark_conf(spark, SMALL_FILES_CONF),
        cached(describe_files(spark, folder, levels)) as files_df,
        cached(
            read_chunks(spark, folder, levels, only=files_df.filter("NOT regular"))
        ) as chunks_df,
        cached(
            exports.export_pieces(align_chunks_to_records(chunks_df, levels), file_keys)
        ) as pieces_df,
        workspace.stage("clean") as report,
    ):
        regular_df = exports.validate_regular_exports(files_df, file_keys)
        invalid_files_df = exports.find_rejected_exports(
            union_all(regular_df, pieces_df), file_keys
        )
        invalid_files_df, file_metrics = observe(
            invalid_files_df, rejected_files="count(*)"
        )
        rejected_df = write_table(invalid_files_df, workspace.path("rejected_files"))
        valid_df = union_all(
            exports.parse_regular_calls(
                read_fields(spark, folder, files_df), regular_df, file_keys
            ),
            exports.parse_export_calls(pieces_df, rejected_df, file_keys),
        )
        valid_df, row_metrics = observe(valid_df, kept_rows="count(*)")
        calls = write_table(valid_df.drop("file_path"), workspace.path("calls"))
        report.update(file_metrics.get | row_metrics.get, columns=calls.columns)
    return calls


def aggregate_calls(calls: DataFrame, workspace: Workspace) -> DataFrame:
    """Aggregate typed calls into gap-free series and overwrite ``series``, partitioned by period."""
    keys, hours = workspace.keys, workspace.hours
    with (
        workspace.stage("aggregate") as report,
        cached(series.compute_slot_measures(calls, keys, hours)) as slots_df,
    ):
        gap_free_df = series.build_gap_free_series(
            slots_df, keys, hours, workspace.periods
        ).drop("filled")
        series_df = _write_series(gap_free_df, workspace, report)
        _validate_slots_per_day(series_df, workspace)
    return series_df


def aggregate_history(history: DataFrame, workspace: Workspace) -> DataFrame:
    """Run the aggregate stage for phone switches that export quarter-hour totals instead of calls."""
    series_df = series.build_history_series(history, workspace.keys, workspace.periods)
    return import_series(series_df, workspace)


def featurize(workspace: Workspace) -> DataFrame:
    """Build features from the stored series and overwrite ``features``, partitioned by period.

    Incomplete rows are dropped.
    """
    periods = workspace.periods
    series_df = workspace.series().filter(period_filter(periods))
    # Counting here would keep Spark from dropping incomplete rows before computing their features.
    input_counts = workspace.finished_stages()["aggregate"]["rows"]
    features_df = features.build_feature_table(series_df, workspace.keys, periods)
    observed_df, output_counts = observe_period_counts(features_df, periods)
    with (
        workspace.stage("featurize") as report,
        scale_parallelism(workspace.spark, sum(input_counts.values())),
    ):
        stored_df = _write_features(observed_df, workspace)
        report.update(rows_before=input_counts, rows_after=output_counts.get)
    return stored_df


def import_series(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Import externally built series as the output of the aggregate stage."""
    with workspace.stage("aggregate", adopted=True) as report:
        return _write_series(rows, workspace, report)


def import_features(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Import externally built feature tables and derive ``series`` from those rows only."""
    with cached(rows):
        import_series(rows.select(*workspace.keys, *SERIES_SCHEMA.names), workspace)
        with workspace.stage("featurize"):
            return _write_features(rows, workspace)


def _write_features(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Write features sorted by time, so reading one dataset split can skip the others' pages."""
    return _write_partitioned_by_period(
        rows.sortWithinPartitions("interval_start"), workspace, "features"
    )


def _write_partitioned_by_period(
    rows: DataFrame, workspace: Workspace, table: str
) -> DataFrame:
    """Write a table partitioned by period, using concurrent writers to avoid sorting by period."""
    writer_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": len(workspace.periods) + 1
    }
    with override_spark_conf(workspace.spark, writer_conf):
        return write_table(rows, workspace.path(table), "period")


def _drop_pii_and_index_columns(raw_df: DataFrame) -> DataFrame:
    return cleaning.drop_pii_columns(cleaning.drop_index_column(raw_df))


def _write_series(rows: DataFrame, workspace: Workspace, report: dict) -> DataFrame:
    observed_df, period_counts = observe_period_counts(rows, workspace.periods)
    stored_df = _write_partitioned_by_period(observed_df, workspace, "series")
    report.update(rows=period_counts.get)
    return stored_df


def _validate_slots_per_day(series_df: DataFrame, workspace: Workspace) -> None:
    expected_slots = len(workspace.hours.bucket_minutes())
    daily_counts_df = slots_per_day(
        series_df.filter(period_filter([QUARTER_HOUR])), workspace.keys
    )
    if invalid_day := daily_counts_df.filter(f"slots <> {expected_slots}").first():
        raise DataCheckError(
            f"Every day should have {expected_slots} slots, but found {invalid_day}."
        )
