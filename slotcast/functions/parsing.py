"""Strict parsers for raw strings. Malformed input yields null instead of raising an error."""

from slotcast.functions.measures import finite_or_null
from slotcast.functions.sql import literal

# Phone switch export format: month/day/year with a 12-hour clock, e.g. 7/3/23 9:05 AM.
CALL_TIME_PATTERN = r"\A\d\d?/\d\d?/\d\d\s+(?:0?[1-9]|1[0-2]):[0-5]?\d\s+[AaPp][Mm]\z"
# Pivot year: two-digit years map to the 100-year range starting here.
FIRST_YEAR = 1969
# Timestamp format written by upstream stages, e.g. 2023-06-07 16:59:59.
STORED_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
# A decimal number. Stricter than Spark's cast, which also accepts 'NaN', '1d' and hex floats.
DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def _when_matches(text: str, pattern: str, value: str) -> str:
    return f"CASE WHEN {text} RLIKE {literal(pattern)} THEN {value} END"


def parse_call_time(text: str) -> str:
    """Parse a raw call time as TIMESTAMP_NTZ.

    The timestamp is built without a time zone, so DST in the session time zone cannot shift it.
    """
    month, day, year, hour, minute = (
        f"try_cast({field} AS INT)"
        for field in (
            f"substring_index({text}, '/', 1)",
            f"substring_index(substring_index({text}, '/', 2), '/', -1)",
            f"substr(substring_index({text}, '/', -1), 1, 2)",
            f"substr(substring_index({text}, ':', 1), -2)",
            f"substr(substring_index({text}, ':', -1), 1, 2)",
        )
    )
    full_year = f"{FIRST_YEAR} + pmod({year} - {FIRST_YEAR}, 100)"
    hour_24 = f"{hour} % 12 + IF(substr({text}, -2, 1) IN ('P', 'p'), 12, 0)"
    timestamp = (
        f"try_make_timestamp_ntz({full_year}, {month}, {day}, {hour_24}, {minute}, 0)"
    )
    return _when_matches(text, CALL_TIME_PATTERN, timestamp)


def parse_stored_time(text: str) -> str:
    """Parse a string that exactly matches ``STORED_TIME_PATTERN`` as TIMESTAMP_NTZ."""
    return _when_matches(
        text, STORED_TIME_PATTERN, f"try_cast({text} AS TIMESTAMP_NTZ)"
    )


def parse_decimal(text: str) -> str:
    """Parse a finite double, allowing a sign, an exponent and surrounding whitespace."""
    return _when_matches(
        text, DECIMAL_PATTERN, finite_or_null(f"try_cast({text} AS DOUBLE)")
    )


def minutes_to_seconds(minutes: str) -> str:
    """Convert minutes, as exported by phone switches, to the seconds used downstream."""
    return f"({minutes}) * 60"
