"""Queries that ingest, clean and profile raw calls."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.frames import select
from slotcast.jobs import prepare
from slotcast.jobs.workspace import Workspace
from slotcast.operators import cleaning, exports, profiles, quality
from slotcast.plans.inputs import load_valid_calls
from slotcast.sources.exports import DELIVERY_KEY_SCHEMA, write_export_files
from slotcast.sources.folders import scratch_folder
from slotcast.sources.tables import materialize, read_input


def clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log's valid calls, typed and with PII removed, and report what was dropped."""
    return prepare.clean(
        read_input(spark, data_dir, "call_log"), Workspace.fresh(spark, "clean")
    )


def ingest_call_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV exports to a landing directory and load valid calls from well-formed files."""
    with scratch_folder(spark, "landing") as landing_dir:
        write_export_files(read_input(spark, data_dir, "call_files"), landing_dir)
        calls = prepare.ingest_exports(
            landing_dir, Workspace.fresh(spark, "ingest"), DELIVERY_KEY_SCHEMA
        )
    return select(calls, "file_id", "* EXCEPT (file_id)")


def call_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export file can be loaded, with its record and valid call counts."""
    chunks = exports.export_pieces(
        read_input(spark, data_dir, "call_files"), ["file_id"]
    )
    return exports.audit_exports(chunks, ["file_id"])


def call_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log's data quality issues, per queue and overall."""
    return quality.fault_profile(read_input(spark, data_dir, "call_log"))


def answered_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw ``answered`` value, including null, ranked by descending frequency."""
    return quality.value_counts(read_input(spark, data_dir, "call_log"), "answered")


def quarantine_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows rejected by cleaning, with their reasons, so that the source can be fixed."""
    return materialize(
        cleaning.get_quarantined_calls(read_input(spark, data_dir, "call_log")),
        "quarantine",
    )


def row_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per queue that each filter drops between the raw log and the handled calls."""
    return quality.row_loss_funnel(read_input(spark, data_dir, "call_log"))


def clean_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clean calls' count, time range and handle time, per queue and overall."""
    return quality.call_summary(load_valid_calls(spark, data_dir))


def repeated_call_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each queue's volume from resent duplicate rows, which cleaning does not remove."""
    return quality.repeated_calls(read_input(spark, data_dir, "call_log"))


def approx_talk_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail talk time per queue and hour of day, which the mean obscures."""
    return profiles.compute_talk_time_quantiles(load_valid_calls(spark, data_dir))


def approx_distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct callers per queue and week."""
    return profiles.estimate_distinct_callers(read_input(spark, data_dir, "call_log"))
