"""Parse and validate raw call records. All transformations also support streaming DataFrames."""

from pyspark.sql import DataFrame

from slotcast.frames import (
    with_columns_no_pushdown,
    require_columns,
    select,
    with_columns,
)
from slotcast.functions.parsing import (
    parse_call_time,
    parse_decimal,
    minutes_to_seconds,
    parse_stored_time,
)
from slotcast.functions.sql import quote_identifier

PII_COLUMNS = ("first_name", "last_name", "calling_number")
CALL_COLUMNS = ("time_stamp", "talk_time", "answered")
# Names given to a leftover export index column by the call log, Spark's CSV reader and pandas.
INDEX_COLUMNS = ("row_index", "_c0", "Unnamed: 0")

# Conditions that make a parsed row invalid. None evaluates to null, and a row may match several.
INVALID_CONDITIONS = {
    "bad_time": "time_stamp IS NULL",
    "missing_duration": "talk_time IS NULL",
    "negative_duration": "(talk_time < 0) IS TRUE",
    "bad_flag": "(answered IN ('Y', 'N')) IS NOT TRUE",
}
IS_VALID = f"(NOT ({' OR '.join(INVALID_CONDITIONS.values())}))"

_RAW_COLUMN_NAMES = {"time_stamp": "raw_time_stamp", "talk_time": "raw_talk_time"}


def drop_index_column(raw_df: DataFrame) -> DataFrame:
    """Drop the leftover export index column, if present."""
    return raw_df.drop(*INDEX_COLUMNS)


def drop_pii_columns(raw_df: DataFrame) -> DataFrame:
    """Drop PII columns. Raise if one is missing, since it may be present under another name."""
    require_columns(raw_df, PII_COLUMNS, "The call log")
    return raw_df.drop(*PII_COLUMNS)


def parse_calls(raw_df: DataFrame) -> DataFrame:
    """Parse ``time_stamp`` and convert ``talk_time`` to seconds, keeping every row.

    Unparseable values become null. The original strings are kept in ``raw_time_stamp`` and
    ``raw_talk_time``.
    """
    require_columns(raw_df, CALL_COLUMNS, "The call log")
    return with_columns_no_pushdown(
        raw_df.withColumnsRenamed({**_RAW_COLUMN_NAMES, "Answered": "answered"}),
        time_stamp=parse_call_time("raw_time_stamp"),
        talk_time=minutes_to_seconds(parse_decimal("raw_talk_time")),
    )


def filter_valid_calls(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that pass validation. Duplicates are kept because calls have no unique key."""
    raw_to_parsed = {raw_name: name for name, raw_name in _RAW_COLUMN_NAMES.items()}
    output_cols = [
        raw_to_parsed.get(name, name)
        for name in parsed_df.columns
        if name not in _RAW_COLUMN_NAMES
    ]
    return select(parsed_df.where(IS_VALID), *map(quote_identifier, output_cols))


def clean_calls(raw_df: DataFrame) -> DataFrame:
    """Return valid, parsed calls without index or PII columns. Other columns pass through."""
    return filter_valid_calls(parse_calls(drop_pii_columns(drop_index_column(raw_df))))


def get_quarantined_calls(raw_df: DataFrame) -> DataFrame:
    """Return rejected rows with their raw values and a ``reasons`` column, excluding PII columns."""
    redacted_df = drop_pii_columns(raw_df)
    original_cols = {
        name: quote_identifier(_RAW_COLUMN_NAMES.get(name, name))
        for name in redacted_df.columns
    }
    reasons_sql = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in INVALID_CONDITIONS.items()
    )
    invalid_df = parse_calls(redacted_df).where(f"NOT {IS_VALID}")
    return select(invalid_df, **original_cols, reasons=f"concat_ws(',', {reasons_sql})")


def parse_stored_calls(stored_df: DataFrame) -> DataFrame:
    """Parse calls that an earlier stage stored as strings, with durations already in seconds.

    Only rows with an invalid timestamp are dropped; other malformed rows still represent real calls.
    """
    valid_time_df = with_columns_no_pushdown(
        stored_df, _time=parse_stored_time("time_stamp")
    ).where("_time IS NOT NULL")
    parsed_df = with_columns(
        valid_time_df, time_stamp="_time", talk_time=parse_decimal("talk_time")
    )
    return parsed_df.drop("_time")
