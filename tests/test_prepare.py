"""Tests for the cleaning and aggregation stages, using a small log with hand-computed results."""

from dataclasses import replace

import pytest

from slotcast.errors import MissingColumnError, MissingInputError
from slotcast.jobs import prepare
from slotcast.operators import cleaning, series
from slotcast.plans.calls import clean_calls
from slotcast.settings import HOUR
from slotcast.sources.schemas import EMPTY_KEY_SCHEMA, QUEUE_KEY_SCHEMA
from tests.odd_rows import make_call_row
from tests.support import parse_timestamp, collect_sorted_rows, table

# Synthetic calls. The first nine are valid; each of the others has one invalid field.
DIRTY_LOG_CSV = """\
,first_name,last_name,calling_number,time_stamp,talk_time,Answered,call.topic
0,a,b,0,7/17/23 9:00 AM,4,Y,bills
1,a,b,0,07/17/23 09:14 AM,6,Y,
2,a,b,0,7/17/23 9:10 AM,0,N,
3,a,b,0,7/17/23 9:15 AM,2,Y,
4,a,b,0,7/17/23 9:30 AM,0,Y,
5,a,b,0,7/17/23 9:31 AM,3,N,
6,a,b,0,7/17/23 8:59 AM,5,Y,
7,a,b,0,7/17/23 5:00 PM,5,Y,
8,a,b,0,7/19/23 4:59 PM,1.5,Y,
9,a,b,0,2/30/23 9:00 AM,5,Y,
10,a,b,0,7/17/23 10:00 AM,abc,Y,
11,a,b,0,7/17/23 10:00 AM,NaN,Y,
12,a,b,0,7/17/23 10:00 AM,-1,Y,
13,a,b,0,7/17/23 10:00 AM,5,y,
14,a,b,0,7/17/23 10:00 AM,5,,
15,a,b,0,7/17/23 10:00 AM,,N,
"""


def test_roll_up_gives_zero_weight_to_slots_without_calls(spark):
    slots = [
        (1, parse_timestamp("2023-07-17 09:00"), -1, 900.0),
        (1, parse_timestamp("2023-07-17 09:15"), 0, 900.0),
    ]
    slots += [
        (1, parse_timestamp("2023-07-17 09:30"), 3, 100.0),
        (1, parse_timestamp("2023-07-17 10:00"), 0, 900.0),
    ]
    hourly_df = series.roll_up(table(spark, "slot_history", slots), periods=[HOUR])
    assert collect_sorted_rows(hourly_df, "volume", "aht") == [(0, None), (2, 100.0)]


@pytest.mark.parametrize("column", ["calling_number", "talk_time"])
def test_missing_column_error_includes_column_name(spark, tmp_path, column):
    raw_df = table(spark, "call_log", [make_call_row(1, "7/17/23 9:00 AM")]).drop(
        column
    )
    with pytest.raises(MissingColumnError, match=column):
        cleaning.clean_calls(raw_df)
    raw_df.write.parquet(str(tmp_path / "call_log.parquet"))
    with pytest.raises(MissingColumnError, match=column):
        clean_calls(spark, str(tmp_path))


def test_stage_raises_on_missing_or_incomplete_input(spark, workspace):
    with pytest.raises(MissingInputError, match="aggregate stage must run first"):
        prepare.featurize(workspace)
    prepare.clean(
        table(spark, "call_log", [make_call_row(1, "7/17/23 9:00 AM")]), workspace
    )
    with pytest.raises(KeyboardInterrupt), workspace.stage("clean"):
        raise KeyboardInterrupt
    with pytest.raises(MissingInputError, match="clean stage must run first"):
        workspace.calls()


def test_rerunning_stage_invalidates_downstream_stages(workspace):
    for name in ("clean", "aggregate", "featurize", "aggregate"):
        with workspace.stage(name):
            pass
    assert list(workspace.finished_stages()) == ["clean", "aggregate"]
