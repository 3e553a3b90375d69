"""Tests for training, inspection and forecasting of individual models."""

import numpy as np
import pandas as pd
import pytest
from slotcast.operators.features import build_feature_table
from slotcast.plans import streams
from tests.support import (
    parse_timestamp,
    run_reference_sql,
    generate_slot_rows,
    table,
    to_pandas,
    write_inputs,
)

SLOT_KEY = ["queue_id", "interval_start"]


def mean_error_by_split(result):
    abs_errors = result[["naive", "predicted"]].sub(result.actual, axis=0).abs()
    return abs_errors.groupby(result.split).mean()


def load_hourly_train_rows(data_dir):
    return run_reference_sql("split_features", data_dir).query(
        "period == '1h' and split in ('fit', 'validation')"
    )


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_model_scoring,
    ],
)
def test_returns_empty_result_without_training_rows(spark, tmp_path, query):
    search_space_rows = [
        (1, "volume", None, "max_depth", ["2"]),
        (2, "AHT", None, "max_depth", ["2"]),
    ]
    input_dir = write_inputs(
        tmp_path,
        slot_history=generate_slot_rows(1, "2023-07-11", 10),
        search_spaces=search_space_rows,
    )
    assert query(spark, input_dir).isEmpty()
