"""Forecast call volume and handle time with Spark.

Give all stages of one workspace the same series, hours and date options.
"""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slotcast.errors import ConfigurationError, SlotcastError
from slotcast.jobs import forecast, from_csv, prepare, publish
from slotcast.jobs.backtest import Backtest
from slotcast.jobs.end_to_end import run_all
from slotcast.jobs.workspace import Workspace
from slotcast.models.params import TuningConfig
from slotcast.operators import reports
from slotcast.operators.presets import build_settings_table
from slotcast.plans.catalog import QUERIES
from slotcast.settings import (
    ALIGNED_PERIODS,
    BUSINESS_HOURS,
    DEFAULT_SPLIT,
    MINUTES_PER_DAY,
    PERIODS,
    OpeningHours,
    SplitDates,
)
from slotcast.sources import schemas
from slotcast.sources.csv_tables import read_raw_csv, write_csv
from slotcast.sources.folders import list_names
from slotcast.sources.schemas import schema
from slotcast.sources.tables import read_validated, write_table

MAX_DISPLAY_ROWS = 20
CSV_STAGES = {
    "aggregate": from_csv.aggregate,
    "featurize": from_csv.featurize,
    "backtest": from_csv.backtest,
    "report": from_csv.report,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("slotcast").setLevel(logging.INFO)
    spark = SparkSession.builder.getOrCreate()
    try:
        args.command(spark, args)
    except SlotcastError as error:
        print(f"slotcast: {error}", file=sys.stderr)
        return 1
    return 0


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the valid calls of a raw log, and show what was wrong with the others."""
    workspace = _workspace(spark, args)
    prepare.clean(_read_raw_log(spark, args), workspace)
    for line in prepare.format_cleaning_report(workspace):
        print(line)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the valid calls of CSV exports with differing headers, in queue_id=<id> folders."""
    workspace = _workspace(spark, args)
    prepare.ingest_exports(args.exports, workspace, workspace.key_schema)


def _aggregate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the stored calls, or given quarter-hour totals, into series."""
    workspace = _workspace(spark, args)
    if args.history:
        history_df = read_validated(
            spark, args.history, schema(workspace.key_schema, schemas.SLOTS_SCHEMA)
        )
        prepare.aggregate_history(history_df, workspace)
    else:
        prepare.aggregate_calls(workspace.calls(), workspace)


def _featurize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the stored series into feature tables."""
    prepare.featurize(_workspace(spark, args))


def _backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune, refit and test boosted trees on the stored feature tables."""
    backtest = _create_backtest(spark, args)
    backtest.run(
        _load_settings(spark, args), None if args.search_all else backtest.params()
    )
    _show_error_metrics(backtest)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Do every stage from a raw log to the backtest, resuming at the first unfinished one."""
    backtest = _create_backtest(spark, args)
    run_all(
        _read_raw_log(spark, args),
        _load_settings(spark, args),
        backtest,
        resume=not args.restart,
    )
    _show_error_metrics(backtest)


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain the backtest's winners on all rows and forecast each series' next bucket."""
    workspace = _workspace(spark, args)
    forecast.train(workspace, Backtest(workspace).winners())
    forecast.forecast_next_interval(workspace).show(MAX_DISPLAY_ROWS)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the backtest's results and the tables behind its charts as CSV."""
    backtest = _create_backtest(spark, args)
    output_dir = backtest.workspace.path("reports")
    print(
        f"Wrote {', '.join(publish.write_reports(backtest, output_dir))} to {output_dir}"
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the stored calls, series or feature tables as CSV."""
    _require_unused_output_dir(spark, args.output)
    publish.export_stage(_workspace(spark, args), args.table, args.output)


def _from_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one stage on the CSV files of the stage before it, and write its own as CSV."""
    _require_unused_output_dir(spark, args.output)
    backtest_args = (
        (_load_settings(spark, args), args.periods) if args.stage == "backtest" else ()
    )
    CSV_STAGES[args.stage](
        args.source, _workspace(spark, args), args.output, *backtest_args
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    if args.output:
        _require_unused_output_dir(spark, args.output)
    result_df = QUERIES[args.name](spark, args.data_dir)
    if not args.output:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    elif args.format == "csv":
        write_csv(result_df, args.output)
    else:
        write_table(result_df, args.output)


def _workspace(spark: SparkSession, args: argparse.Namespace) -> Workspace:
    return Workspace(
        spark,
        args.workspace,
        key_schema=(
            schemas.EMPTY_KEY_SCHEMA if args.single_series else schemas.QUEUE_KEY_SCHEMA
        ),
        periods=ALIGNED_PERIODS if args.aligned_lags else PERIODS,
        hours=args.hours,
        dates=SplitDates(args.test_start, args.test_days, args.validation_days),
        per_series=args.per_series,
        tuning=TuningConfig(max_bins=args.max_bins),
    )


def _create_backtest(spark: SparkSession, args: argparse.Namespace) -> Backtest:
    return Backtest(_workspace(spark, args), args.periods)


def _read_raw_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    key_schema = _workspace(spark, args).key_schema
    if args.format == "csv":
        return read_raw_csv(spark, args.log, key_schema, args.multiline)
    return read_validated(spark, args.log, schema(key_schema, schemas.RAW_CALLS_SCHEMA))


def _load_settings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.search_spaces:
        return read_validated(
            spark, args.search_spaces, schemas.INPUT_SCHEMAS["search_spaces"]
        )
    return build_settings_table(spark)


def _require_unused_output_dir(spark: SparkSession, output_dir: str) -> None:
    """Reject a non-empty directory, so a mistyped path cannot overwrite existing data."""
    if list_names(spark, output_dir):
        raise ConfigurationError(
            f"{output_dir} is not empty; name a new folder for the output."
        )


def _show_error_metrics(backtest: Backtest) -> None:
    sort_columns = [*backtest.workspace.model_owner.names, "line_id"]
    reports.summary(backtest.metrics()).orderBy(sort_columns).drop("line_id").show(
        MAX_DISPLAY_ROWS
    )


def _parse_opening_hours(text: str) -> OpeningHours:
    bounds = (map(int, bound.split(":")) for bound in text.split("-"))
    open_minute, close_minute = (60 * hour + minute for hour, minute in bounds)
    if not 0 <= open_minute < close_minute <= MINUTES_PER_DAY:
        raise argparse.ArgumentTypeError("must lie within one day, as in 09:00-17:00")
    return OpeningHours(open_minute, close_minute)


def _build_parser() -> argparse.ArgumentParser:
    log_parser, exports_parser, workspace_parser, periods_parser, search_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    add_arg = log_parser.add_argument
    add_arg("log", help="the raw call log")
    add_arg("--format", choices=("parquet", "csv"), default="parquet")
    add_arg(
        "--multiline",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )

    exports_parser.add_argument("exports", help="the folder of CSV files")

    add_arg = workspace_parser.add_argument
    add_arg("workspace", help="the folder for all stages' tables")
    add_arg(
        "--single-series", action="store_true", help="treat all queues as one series"
    )
    add_arg("--per-series", action="store_true", help="separate models for every queue")
    add_arg(
        "--aligned-lags",
        action="store_true",
        help="true day and week lags at 4h and 8h",
    )
    add_arg(
        "--hours",
        type=_parse_opening_hours,
        default=BUSINESS_HOURS,
        help="default: 09:00-17:00",
    )
    add_arg(
        "--test-start", type=datetime.fromisoformat, default=DEFAULT_SPLIT.test_start
    )
    add_arg("--test-days", type=int, default=DEFAULT_SPLIT.test_days)
    add_arg(
        "--max-bins",
        type=int,
        default=TuningConfig.max_bins,
        help="split thresholds per feature",
    )
    add_arg("--validation-days", type=int, default=DEFAULT_SPLIT.validation_days)

    add_arg = periods_parser.add_argument
    add_arg("periods", nargs="*", help="any of 15m, 1h, 4h and 8h; none means all")

    search_parser.add_argument(
        "--search-spaces", help="a table of settings; default: the full presets"
    )

    parser = argparse.ArgumentParser(prog="slotcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, *parents):
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add_command("clean", _clean, log_parser, workspace_parser)
    add_command("ingest", _ingest, exports_parser, workspace_parser)
    add_arg = add_command("aggregate", _aggregate, workspace_parser)
    add_arg("--history", help="a table of quarter-hour totals to use instead of calls")
    add_command("featurize", _featurize, workspace_parser)
    add_arg = add_command(
        "backtest", _backtest, workspace_parser, periods_parser, search_parser
    )
    add_arg(
        "--search-all", action="store_true", help="don't reuse stored volume parameters"
    )
    add_arg = add_command(
        "run", _run, log_parser, workspace_parser, periods_parser, search_parser
    )
    add_arg("--restart", action="store_true", help="do finished stages again")
    add_command("forecast", _forecast, workspace_parser)
    add_command("report", _report, workspace_parser, periods_parser)
    add_arg = add_command("export", _export, workspace_parser)
    add_arg("table", choices=publish.STAGE_TABLES)
    add_arg("output", help="a new folder")
    add_arg = add_command(
        "from-csv", _from_csv, workspace_parser, periods_parser, search_parser
    )
    add_arg("--stage", choices=CSV_STAGES, required=True)
    add_arg(
        "--source",
        required=True,
        help="the folder that holds the previous stage's tables",
    )
    add_arg("--output", required=True, help="a new folder")
    add_arg = add_command("query", _query)
    add_arg(
        "name", choices=QUERIES, metavar="name", help=f"one of: {', '.join(QUERIES)}"
    )
    add_arg("data_dir", help="the folder of the input tables")
    add_arg(
        "--output",
        help="a new folder for the result, instead of showing its first rows",
    )
    add_arg("--format", choices=("parquet", "csv"), default="parquet")
    return parser
