"""End-to-end CLI tests, from a CSV call log to reports and forecasts."""

import pandas as pd
import pytest

from slotcast import cli
from slotcast.jobs import prepare


def read_csv_folder(folder):
    return pd.concat(map(pd.read_csv, folder.rglob("*.csv")))


def run(*args):
    assert cli.main(list(map(str, args))) == 0


def raise_interrupted(*_):
    raise InterruptedError


@pytest.fixture(scope="module")
def centre(spark, data_dir, tmp_path_factory):
    """Return the workspace of a run that was interrupted in its third stage and then resumed."""
    folder = tmp_path_factory.mktemp("cli")
    call_log = pd.read_parquet(f"{data_dir}/call_log.parquet").rename(
        columns={"answered": "Answered"}
    )
    call_log = call_log[~(call_log.queue_id > 9000)].drop(
        columns=["row_index", "queue_id", "received_at"]
    )
    call_log.to_csv(folder / "log.csv")
    command = [
        "run",
        folder / "log.csv",
        folder / "centre",
        "8h",
        "1h",
        "--single-series",
    ]
    command += ["--format", "csv", "--multiline"]
    command += ["--search-spaces", f"{data_dir}/search_spaces.parquet"]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(prepare, "featurize", raise_interrupted)
        run(*command)
    with pytest.MonkeyPatch.context() as patch:
        for completed_stage in ("clean", "aggregate_calls"):
            patch.setattr(prepare, completed_stage, raise_interrupted)
        run(*command)
    return folder / "centre"


def test_report_succeeds_after_resumed_run(centre):
    run("report", centre, "--single-series")
    reports_dir = centre / "reports"
    assert set(read_csv_folder(reports_dir / "summary").target) == {"VOLUME", "AHT"}
    assert len(read_csv_folder(reports_dir / "best_models")) == 4
    mae_comparison = read_csv_folder(reports_dir / "mae_comparison" / "target=volume")
    assert mae_comparison.sort_values("position").period.tolist() == ["1h", "8h"]
    assert (
        len(read_csv_folder(reports_dir / "actual_vs_forecast" / "period=8h")) == 14 * 8
    )


def test_only_backtested_periods_get_gbt_forecasts(centre):
    run("forecast", centre, "--single-series")
    forecasts = pd.read_parquet(centre / "forecasts")
    assert len(forecasts) == 4
    assert set(forecasts.dropna(subset="volume_pred_gbt").period) == {"1h", "8h"}


def test_exports_stage_as_csv(centre, tmp_path):
    run("export", centre, "features", tmp_path, "--single-series")
    exported = read_csv_folder(tmp_path / "period=1h")
    assert len(exported) == len(pd.read_parquet(centre / "features" / "period=1h"))


@pytest.mark.parametrize(
    "command", ["aggregate", "featurize", "backtest", "forecast", "report"]
)
def test_command_reports_missing_upstream_stage(spark, tmp_path, capsys, command):
    assert cli.main([command, str(tmp_path)]) == 1
    assert "must run first" in capsys.readouterr().err


def test_ingests_and_aggregates_exports_with_custom_hours(spark, tmp_path):
    partition_dir = tmp_path / "exports" / "queue_id=7"
    partition_dir.mkdir(parents=True)
    # The caller details are synthetic.
    (partition_dir / "calls.csv").write_text(
        "Answered,talk_time,time_stamp,first_name,last_name,calling_number\n"
        "Y,2,7/17/23 7:40 AM,Ann,Example,555-0100\n"
    )
    workspace = tmp_path / "work"
    run("ingest", partition_dir.parent, workspace)
    run("aggregate", workspace, "--hours", "07:30-08:00")
    slots = pd.read_parquet(workspace / "series" / "period=15m").sort_values(
        "interval_start"
    )
    assert slots[["queue_id", "volume"]].values.tolist() == [[7, 1], [7, 0]]


def test_query_writes_to_output_path(spark, data_dir, tmp_path):
    run(
        "query",
        "answered_value_counts",
        data_dir,
        "--output",
        tmp_path,
        "--format",
        "csv",
    )
    assert read_csv_folder(tmp_path).query("position == 1").answered.tolist() == ["Y"]


def test_query_does_not_overwrite_non_empty_output_folder(
    spark, data_dir, tmp_path, capsys
):
    (tmp_path / "notes.txt").write_text("keep me")
    assert cli.main(["query", "peak_hours", data_dir, "--output", str(tmp_path)]) == 1
    assert "is not empty" in capsys.readouterr().err
    assert (tmp_path / "notes.txt").read_text() == "keep me"
