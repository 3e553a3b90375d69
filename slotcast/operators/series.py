"""Aggregate calls into regular time series of volume and average handle time (AHT).

*Slots* are quarter-hour rows of ``keys``, ``interval_start``, ``volume`` and ``aht``. A *series*
table adds ``period`` and also holds the longer buckets. Calls are pre-aggregated to slots before
the first shuffle, and later shuffle keys include the time, so a busy queue does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotcast.frames import aggregate, null_safe_join, select, union_all, with_columns
from slotcast.functions.measures import (
    IS_HANDLED,
    aht_weight,
    finite_or_null,
    avg_handle_time,
    weighted_aht,
)
from slotcast.functions.sql import literal, inline_records
from slotcast.functions.times import (
    timestamp_at_minute,
    bucket_minutes,
    bucket_start,
    to_date,
    floor_minute,
    is_on_grid,
    is_open,
    minute_of_day,
)
from slotcast.settings import (
    BUSINESS_HOURS,
    QUEUE_KEYS,
    HOUR,
    MINUTES_PER_DAY,
    PERIODS,
    QUARTER_HOUR,
    SLOT_MINUTES,
    Keys,
    OpeningHours,
    Period,
)

# Call aggregates that are additive across loads, and the slot AHT derived from them.
CALL_AGGREGATES = {
    "volume": "count(*)",
    "handled_calls": f"count_if({IS_HANDLED})",
    "talk_seconds": f"sum(IF({IS_HANDLED}, talk_time, 0))",
}
SLOT_AHT = "try_divide(talk_seconds, handled_calls)"

# Additive slot aggregates, and the bucket AHT derived from them.
SLOT_AGGREGATES = {
    "volume": "sum(volume)",
    "aht_weight": f"sum({aht_weight()})",
    "weighted_seconds": f"sum(aht * {aht_weight()})",
}
BUCKET_AHT = "weighted_seconds / aht_weight"


def aggregate_by_slot(
    calls: DataFrame, keys: Keys, hours: OpeningHours, **measures: str
) -> DataFrame:
    """Aggregate the calls within opening hours by series and quarter hour."""
    slot_start = f"{bucket_start('time_stamp')} AS interval_start"
    return aggregate(
        calls.filter(is_open("time_stamp", hours)), [*keys, slot_start], **measures
    )


def aggregate_by_bucket(
    slots: DataFrame, keys: Keys, periods: Sequence[Period], /, **measures: str
) -> DataFrame:
    """Aggregate slots by series and by the buckets of all ``periods``, in a single shuffle."""
    with_time_parts = select(
        slots, "*", _day=to_date("interval_start"), _at=minute_of_day("interval_start")
    )
    buckets = inline_records(
        {"period": literal(period.name), "_minute": floor_minute("_at", period.minutes)}
        for period in periods
    )
    group_keys = [*keys, "period", "_day", "_minute"]
    aggregated = aggregate(
        select(with_time_parts, "*", buckets), group_keys, **measures
    )
    interval_start = f"{timestamp_at_minute('_day', '_minute')} AS interval_start"
    return select(aggregated, *keys, "period", interval_start, *measures)


def compute_slot_measures(
    calls: DataFrame, keys: Keys = QUEUE_KEYS, hours: OpeningHours = BUSINESS_HOURS
) -> DataFrame:
    """Compute volume and AHT for every quarter hour that has a call."""
    return aggregate_by_slot(
        calls, keys, hours, volume="count(*)", aht=avg_handle_time()
    )


def roll_up(
    slots: DataFrame,
    keys: Keys = QUEUE_KEYS,
    periods: Sequence[Period] = PERIODS,
    **extra_measures: str,
) -> DataFrame:
    """Roll slots up into a series for each of ``periods``; quarter-hour slots pass through as is.

    A bucket's AHT is the volume-weighted mean of its slots, which differs from the mean over its
    calls. Every period is therefore built from slots, never from another roll-up.
    ``extra_measures`` maps additional slot columns to their aggregate expressions.
    """
    measures = {"volume": "sum(volume)", "aht": weighted_aht(), **extra_measures}
    period_dfs = [
        select(
            slots,
            *keys,
            f"{literal(period.name)} AS period",
            "interval_start",
            *measures,
        )
        for period in periods
        if period.minutes == SLOT_MINUTES
    ]
    if longer_periods := [
        period for period in periods if period.minutes > SLOT_MINUTES
    ]:
        period_dfs.append(aggregate_by_bucket(slots, keys, longer_periods, **measures))
    return union_all(*period_dfs)


def get_date_ranges(slots: DataFrame, keys: Keys = QUEUE_KEYS) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` of each series."""
    first_day, last_day = (
        to_date(f"{agg_func}(interval_start)") for agg_func in ("min", "max")
    )
    return aggregate(slots, keys, first_day=first_day, last_day=last_day)


def explode_date_ranges(date_ranges: DataFrame, keys: Keys = QUEUE_KEYS) -> DataFrame:
    """Return one row per series and ``day``, repartitioned so long ranges do not cause skew."""
    days = select(date_ranges, *keys, day="explode(sequence(first_day, last_day))")
    return days.repartition(*keys, "day")


def build_calendar_spine(
    days: DataFrame,
    hours: OpeningHours = BUSINESS_HOURS,
    periods: Sequence[Period] = PERIODS,
) -> DataFrame:
    """Expand each ``day`` into one row per ``period`` and ``interval_start``."""
    period_lengths = inline_records(
        {"period": literal(p.name), "_length": str(p.minutes)} for p in periods
    )
    start_minutes = f"explode({bucket_minutes('_length', hours)})"
    buckets = select(select(days, "*", period_lengths), "*", _minute=start_minutes)
    interval_start = timestamp_at_minute("day", "_minute")
    return select(
        buckets, "* EXCEPT (day, _length, _minute)", interval_start=interval_start
    )


def fill_gaps(
    spine: DataFrame, series: DataFrame, keys: Keys = QUEUE_KEYS
) -> DataFrame:
    """Left-join the series onto the spine. Gaps are flagged ``filled``, with volume 0, AHT null."""
    joined = null_safe_join(spine, series, [*keys, "period", "interval_start"], "left")
    return with_columns(joined, filled="volume IS NULL", volume="coalesce(volume, 0)")


def build_gap_free_series(
    slots: DataFrame,
    keys: Keys = QUEUE_KEYS,
    hours: OpeningHours = BUSINESS_HOURS,
    periods: Sequence[Period] = PERIODS,
) -> DataFrame:
    """Build series covering every day from their first slot to their last, with a ``filled`` flag.

    ``slots`` is read more than once, so cache it if it is computed from calls.
    """
    spine = build_calendar_spine(
        explode_date_ranges(get_date_ranges(slots, keys), keys), hours, periods
    )
    return fill_gaps(spine, roll_up(slots, keys, periods), keys)


def with_finite_aht(history: DataFrame) -> DataFrame:
    """Replace NaN or infinite AHT values with null."""
    return with_columns(history, aht=finite_or_null("aht"))


def build_history_series(
    history: DataFrame, keys: Keys = QUEUE_KEYS, periods: Sequence[Period] = PERIODS
) -> DataFrame:
    """Roll stored slots up into series without filling gaps."""
    return roll_up(with_finite_aht(history), keys, periods)


def gap_fill_history(
    history: DataFrame, keys: Keys = QUEUE_KEYS, hours: OpeningHours = BUSINESS_HOURS
) -> DataFrame:
    """Keep on-grid slots within opening hours, and fill missing slots and days with zero volume."""
    is_valid_slot = (
        f"{is_open('interval_start', hours)} AND {is_on_grid('interval_start')}"
    )
    slots = with_finite_aht(history.filter(is_valid_slot))
    return build_gap_free_series(slots, keys, hours, [QUARTER_HOUR]).drop("period")


def build_site_series(
    history: DataFrame, queues: DataFrame, period: Period = HOUR
) -> DataFrame:
    """Build one series per site, with the number of ``queues`` contributing to each bucket."""
    per_queue = aggregate_by_bucket(
        with_finite_aht(history), QUEUE_KEYS, [period], **SLOT_AGGREGATES
    )
    with_site = per_queue.join(select(queues, "queue_id", "site"), "queue_id", "left")
    return aggregate(
        with_site,
        ["site", "interval_start"],
        queues="count(*)",
        volume="sum(volume)",
        aht="sum(weighted_seconds) / sum(aht_weight)",
    )


QUEUE_HOURS = OpeningHours("opens_minute", "closes_minute")
QUEUE_HOURS_KEYS = (*QUEUE_KEYS, QUEUE_HOURS.opens, QUEUE_HOURS.closes)


def compute_queue_hours_slots(
    calls: DataFrame, queues: DataFrame, default_hours: OpeningHours = BUSINESS_HOURS
) -> DataFrame:
    """Compute slot measures within each queue's opening hours, keyed by ``QUEUE_HOURS_KEYS``.

    A missing bound falls back to ``default_hours``. If the range is invalid, both bounds do.
    """
    minute_start = f"{bucket_start('time_stamp', 1)} AS time_stamp"
    per_minute = aggregate(calls, [*QUEUE_KEYS, minute_start], **CALL_AGGREGATES)
    opens = f"coalesce(opens_minute, {default_hours.opens})"
    closes = f"coalesce(closes_minute, {default_hours.closes})"
    is_valid_range = (
        f"0 <= {opens} AND {opens} < {closes} AND {closes} <= {MINUTES_PER_DAY}"
    )
    with_hours = with_columns(
        per_minute.join(select(queues, *QUEUE_HOURS_KEYS), "queue_id", "left"),
        opens_minute=f"IF({is_valid_range}, {opens}, {default_hours.opens})",
        closes_minute=f"IF({is_valid_range}, {closes}, {default_hours.closes})",
    )
    aht = "try_divide(sum(talk_seconds), sum(handled_calls))"
    return aggregate_by_slot(
        with_hours, QUEUE_HOURS_KEYS, QUEUE_HOURS, volume="sum(volume)", aht=aht
    )


def build_queue_hours_series(slots: DataFrame) -> DataFrame:
    """Gap-fill ``compute_queue_hours_slots`` output for every slot overlapping a queue's hours."""
    series = build_gap_free_series(slots, QUEUE_HOURS_KEYS, QUEUE_HOURS, [QUARTER_HOUR])
    return select(series, *QUEUE_KEYS, "interval_start", "volume", "aht")


def find_late_restatements(
    calls: DataFrame, keys: Keys = QUEUE_KEYS, hours: OpeningHours = BUSINESS_HOURS
) -> DataFrame:
    """Find slots with calls that arrived after the day ended, with initial and final measures."""
    received_same_day = f"{to_date('received_at')} <= {to_date('time_stamp')}"
    slots = aggregate_by_slot(
        calls,
        keys,
        hours,
        first_volume=f"count_if({received_same_day})",
        first_aht=avg_handle_time(received_same_day),
        final_volume="count(*)",
        final_aht=avg_handle_time(),
        settled_at="max(received_at)",
    )
    return slots.filter("final_volume > first_volume")
