"""Date and time arithmetic on TIMESTAMP_NTZ values.

Avoids ``date_trunc`` and ``unix_timestamp`` because they depend on the session time zone.
"""

from slotcast.settings import BUSINESS_HOURS, SLOT_MINUTES, OpeningHours


def to_date(time: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({time} AS DATE)"


def trunc_to_week(time: str) -> str:
    """Truncate to the Monday on or before the date."""
    return f"trunc({to_date(time)}, 'week')"


def trunc_to_month(time: str) -> str:
    """Truncate to the first day of the month."""
    return f"trunc({to_date(time)}, 'month')"


def minute_of_day(time: str) -> str:
    """Return the whole minutes since midnight."""
    return f"(hour({time}) * 60 + minute({time}))"


def epoch_seconds(time: str) -> str:
    """Convert a timestamp to whole seconds since 1970-01-01, ignoring time zones."""
    return f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {time})"


def add_minutes(time: str, minutes: int | str) -> str:
    """Add ``minutes``, which may be negative, to a timestamp."""
    return f"timestampadd(MINUTE, {minutes}, {time})"


def timestamp_at_minute(day: str, minute: int | str) -> str:
    """Return the timestamp ``minute`` minutes after the start of ``day``."""
    return add_minutes(f"CAST({day} AS TIMESTAMP_NTZ)", minute)


def floor_minute(minute: int | str, bucket_size: int | str) -> str:
    """Round a minute of the day down to the start of its bucket."""
    return f"(({minute}) - ({minute}) % ({bucket_size}))"


def bucket_start(time: str, bucket_size: int | str = SLOT_MINUTES) -> str:
    """Floor a timestamp to a bucket of ``bucket_size`` minutes, aligned to midnight."""
    return timestamp_at_minute(
        to_date(time), floor_minute(minute_of_day(time), bucket_size)
    )


def is_open(time: str, hours: OpeningHours = BUSINESS_HOURS) -> str:
    """Check whether a timestamp is within opening hours. The closing time is exclusive."""
    minute = minute_of_day(time)
    return f"({minute} >= {hours.opens} AND {minute} < {hours.closes})"


def is_on_grid(time: str) -> str:
    """Check whether a timestamp falls exactly on a 15-minute boundary."""
    return f"({time} = {bucket_start(time)})"


def bucket_minutes(bucket_size: int | str, hours: OpeningHours = BUSINESS_HOURS) -> str:
    """Return the start, in minutes since midnight, of each bucket overlapping opening hours."""
    return f"sequence({floor_minute(hours.opens, bucket_size)}, {hours.closes} - 1, {bucket_size})"


def next_bucket_start(
    time: str, bucket_size: int | str, hours: OpeningHours = BUSINESS_HOURS
) -> str:
    """Return the first scheduled bucket start after ``time``, rolling over to the next day."""
    first_minute = floor_minute(hours.opens, bucket_size)
    next_minute = f"greatest({floor_minute(minute_of_day(time), bucket_size)} + {bucket_size}, {first_minute})"
    same_day_start = timestamp_at_minute(to_date(time), next_minute)
    next_day_start = timestamp_at_minute(f"date_add({to_date(time)}, 1)", first_minute)
    return f"IF({next_minute} < {hours.closes}, {same_day_start}, {next_day_start})"


def calendar_parts(time: str) -> dict[str, str]:
    """Extract year, month, hour, day of week (Monday is 0) and a 0/1 weekend flag."""
    day = to_date(time)
    return {
        "year": f"year({day})",
        "month": f"month({day})",
        "hour": f"hour({time})",
        "day_of_week": f"weekday({day})",
        "is_weekend": f"int(weekday({day}) >= 5)",
    }


def cyclical_encoding(name: str, position: str, cycle_length: int) -> dict[str, str]:
    """Encode a periodic value as sine and cosine, so the cycle's end is adjacent to its start."""
    angle = f"2 * pi() * ({position}) / {cycle_length}"
    return {f"{name}_sin": f"sin({angle})", f"{name}_cos": f"cos({angle})"}
