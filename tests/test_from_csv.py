"""Tests that stages produce the same results from CSV input as from table input."""

from dataclasses import replace

import pandas as pd
import pytest

from slotcast import cli
from slotcast.operators.cleaning import parse_stored_calls
from tests.support import to_pandas


def test_cli_runs_stage_from_csv_export(spark, tmp_path):
    (tmp_path / "in" / "series" / "period=8h").mkdir(parents=True)
    rows = "".join(f"1,2023-07-{day:02} 08:00:00,{day},300.5\n" for day in range(1, 11))
    csv_text = f"queue_id,interval_start,volume,aht\n{rows}"
    (tmp_path / "in" / "series" / "period=8h" / "part.csv").write_text(csv_text)
    path_args = ["--source", str(tmp_path / "in"), "--output", str(tmp_path / "out")]
    assert (
        cli.main(
            ["from-csv", str(tmp_path / "work"), "--stage", "featurize", *path_args]
        )
        == 0
    )
    features = pd.concat(
        map(pd.read_csv, tmp_path.glob("out/features/period=8h/*.csv"))
    )
    assert sorted(features.volume_lag_week) == [2, 3]
