"""Edge-case rows for the input tables. All names, numbers and malformed values are synthetic."""

from datetime import timedelta
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from slotcast.sources.schemas import INPUT_SCHEMAS
from tests.support import parse_timestamp, generate_slot_rows, write_inputs


def make_call_row(
    queue_id, time_stamp, talk_time="4", answered="Y", received="2023-07-01 12:00"
) -> tuple:
    """Build a ``call_log`` row."""
    return (
        None,
        queue_id,
        "Ann",
        "Example",
        "555-0100",
        time_stamp,
        talk_time,
        answered,
        parse_timestamp(received),
    )


_CALLS = [
    make_call_row(None, None, None, None),
    *[make_call_row(None, "7/1/23 11:59 AM")] * 3,
    make_call_row(None, "7/1/23 11:59 AM", received="2023-07-09 08:00"),
    # DST transitions in New York: the first time does not exist and the second is ambiguous.
    make_call_row(9001, "3/12/23 2:30 AM"),
    make_call_row(9002, "11/5/23 1:30 AM"),
    make_call_row(9003, "7/1/23 8:59 AM"),
    make_call_row(9003, "7/1/23 9:00 AM", "0"),
    make_call_row(9003, "7/1/23 10:45 AM", "-0", received="2023-07-01 12:00"),
    make_call_row(9003, "7/1/23 10:46 AM", received="2023-07-01 12:00:01"),
    make_call_row(9003, "6/28/23\t4:59  pm", " +1.5e1 ", received="2023-07-20 00:00"),
    make_call_row(9003, "7/3/23 5:00 PM"),
    make_call_row(9003, "7/1/23 9:00 AM\n"),
    make_call_row(9003, "7/1/23 9:00 AM", "1e999"),
    make_call_row(9003, "2/29/23 9:00 AM", "-3", "y"),
    make_call_row(9004, "8/31/23 10:00 AM", received="2023-06-13 09:00"),
    make_call_row(9005, "never"),
]

_SLOTS = [
    (9001, parse_timestamp("2023-03-12 02:30"), 3, 100.0),
    (9001, parse_timestamp("2023-03-12 09:00:00.25"), -1, inf),
    (9001, parse_timestamp("2023-03-13 16:45"), 0, 0.0),
    (9001, parse_timestamp("2023-03-13 23:59"), 2, nan),
    (9002, parse_timestamp("2023-07-16 07:10"), 5, -inf),
    # This queue has no data for most of a year, so its lag features span many empty weeks.
    *generate_slot_rows(9003, "2022-08-01", 9),
    *generate_slot_rows(9003, "2023-07-15", 4),
]

_RUNS = [
    (9001, 9001, parse_timestamp("2023-05-01 08:00"), None),
    (9003, 9001, parse_timestamp("2023-05-02 08:00"), ["1h", None, "1h", "2h"]),
    (9002, 9001, parse_timestamp("2023-05-02 08:00"), ["8h", "1h"]),
    (9004, 9001, parse_timestamp("2023-05-03 08:00"), []),
    (9005, 9001, parse_timestamp("2023-05-04 08:00"), [None, "1H", " 4h"]),
]

_METRICS = [
    (1 << 40, 9001, "1h", "volume", 1.004, 1.003, 1.001, 10, 2),
    (9002, 9001, "1h", "AHT", nan, inf, None, 10, 2),
    (9003, 9001, "4h", "volume", 0.125, 0.375, -inf, 10, 2),
    (9004, 9002, "1h", "volume", 3.0, 2.0, 2.0, 10, 2),
    (9005, 9003, "1h", "volume", 3.0, 2.5, 1.0, 10, 3),
    (-9006, 9003, "1h", "volume", 1.0, 2.0, 4.0, 10, 3),
    (9007, 9005, "4h", "Volume", 1.0, 2.0, 3.0, 10, 3),
    (9008, 9999, "2h", "AHT", 1.0, 2.0, 3.0, 10, 3),
]

_PARAMS = [
    (-1, 9001, "1h", "volume", 2.0, 10, 3, nan, None, 0.5, 1, 1.0, None, None),
    (-2, 9001, "1h", "volume", 2.0, 11, 3, 0.3, 1.0, 0.5, 1, 1.0, 0.0, "absolute"),
    (-3, 9002, "1h", "volume", nan, 12, 3, 0.3, 1.0, 0.5, 1, 1.0, None, None),
    (
        -4,
        9005,
        "8h",
        "volume",
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ),
    (-5, 9999, "1h", "AHT", 1.0, 12, 3, 0.3, 1.0, 0.5, 1, 1.0, None, None),
]

_START = parse_timestamp("2023-04-24 09:00")
_PREDICTIONS = [
    *[(9001, "15m", _START, 5.0, -1.0, nan, None, inf, 200.0, 210.0, 220.0)] * 2,
    (
        9001,
        "15m",
        _START + timedelta(minutes=15),
        None,
        9000.0,
        5.0,
        6.0,
        1.0,
        400.0,
        2.0,
        3.0,
    ),
    (
        9001,
        "15m",
        _START + timedelta(minutes=30),
        5.0,
        3e5,
        5.0,
        6.0,
        1.0,
        299.9,
        2.0,
        3.0,
    ),
    (
        9001,
        "15m",
        _START + timedelta(minutes=45),
        5.0,
        1e7,
        5.0,
        6.0,
        1.0,
        300.0,
        2.0,
        3.0,
    ),
    (
        9001,
        "15m",
        _START + timedelta(minutes=60),
        5.0,
        1e-4,
        5.0,
        6.0,
        1.0,
        0.5,
        2.0,
        3.0,
    ),
    (
        9001,
        "15m",
        _START + timedelta(minutes=75),
        5.0,
        30.0,
        5.0,
        6.0,
        1.0,
        300.0,
        2.0,
        3.0,
    ),
    (9002, "1h", _START, *[None] * 8),
    (9999, "2h", _START, *[1.0] * 8),
]

EDGE_CASE_ROWS = {
    "call_log": _CALLS,
    "call_archive": [
        (None, "2023-06-07 16:59:59", "junk", None),
        (9001, "2023-06-07 17:00:00", "60", "Y"),
        (9001, "2023-06-07 09:00:00", "-5", "Y"),
        (9001, "2023-06-09 09:00:00", "1e2", "Y"),
        (9001, "2023-06-07T09:00:00", "60", "Y"),
        (9001, "2023-02-30 09:00:00", "60", "Y"),
    ],
    "call_queues": [
        (9001, None, None, 0, 1440),
        (9002, "night", "north ", 67, 100),
        (9003, "reversed", "North", 1100, None),
    ],
    "slot_history": _SLOTS,
    "backtest_runs": _RUNS,
    "run_metrics": _METRICS,
    "run_params": _PARAMS,
    "run_predictions": _PREDICTIONS,
}


def copy_with_edge_case_rows(source_dir: str, output_dir: Path) -> str:
    """Copy a data directory, appending ``EDGE_CASE_ROWS`` to its tables."""
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }
    return write_inputs(
        output_dir,
        **{name: tables[name] + EDGE_CASE_ROWS.get(name, []) for name in tables},
    )
