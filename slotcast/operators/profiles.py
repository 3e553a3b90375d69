"""Workload profiles: intraday patterns, monthly peaks, talk times and distinct callers."""

from pyspark.sql import DataFrame

from slotcast.frames import aggregate, select, top_n_per_group
from slotcast.functions.measures import IS_HANDLED, approximate_quantiles, weighted_aht
from slotcast.functions.times import (
    to_date,
    minute_of_day,
    trunc_to_month,
    trunc_to_week,
)
from slotcast.operators.cleaning import filter_valid_calls, parse_calls
from slotcast.settings import QUEUE_KEYS, Keys

TAIL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A HyperLogLog sketch of 2^13 registers has a standard error of about 1.1%.
CALLER_SKETCH_LG_K = 13


def compute_intraday_profile(slots: DataFrame, keys: Keys = QUEUE_KEYS) -> DataFrame:
    """Compute mean and median volume and weighted AHT by weekday (Monday is 0) and minute of day.

    The exact median buffers a count per distinct volume, not the rows themselves.
    """
    weekday_expr = f"weekday({to_date('interval_start')}) AS day_of_week"
    minute_expr = f"{minute_of_day('interval_start')} AS minute_of_day"
    return aggregate(
        slots,
        [*keys, weekday_expr, minute_expr],
        slots="count(*)",
        mean_volume="avg(volume)",
        median_volume="median(volume)",
        aht=weighted_aht(),
    )


def find_monthly_peaks(
    series: DataFrame, keys: Keys = QUEUE_KEYS, top_n: int = 5
) -> DataFrame:
    """Return each month's ``top_n`` buckets by volume in a single-period series.

    Ties go to the earlier bucket.
    """
    with_month_df = select(series, "*", month_start=trunc_to_month("interval_start"))
    peaks_df = top_n_per_group(
        with_month_df, [*keys, "month_start"], "volume DESC, interval_start", top_n
    )
    return select(
        peaks_df, *keys, "month_start", "position", "interval_start", "volume", "aht"
    )


def compute_talk_time_quantiles(
    calls: DataFrame, keys: Keys = QUEUE_KEYS, accuracy: int = 1000
) -> DataFrame:
    """Estimate the median and tail quantiles of handled calls' talk time, by hour of day."""
    return aggregate(
        calls.filter(IS_HANDLED),
        [*keys, "hour(time_stamp) AS hour"],
        handled_calls="count(*)",
        **approximate_quantiles("talk_time", TAIL_QUANTILES, accuracy),
    )


def estimate_distinct_callers(
    raw_calls: DataFrame, keys: Keys = QUEUE_KEYS
) -> DataFrame:
    """Count valid calls and estimate distinct callers per week.

    Only HyperLogLog sketches are shuffled; phone numbers never leave the scan stage.
    """
    calls_df = select(
        filter_valid_calls(parse_calls(raw_calls)),
        *keys,
        week_start=trunc_to_week("time_stamp"),
        number="IF(calling_number RLIKE '[0-9]', calling_number, NULL)",
    )
    hll_estimate = f"hll_sketch_estimate(hll_sketch_agg(number, {CALLER_SKETCH_LG_K}))"
    return aggregate(
        calls_df,
        [*keys, "week_start"],
        calls="count(*)",
        identified_calls="count(number)",
        callers=f"least({hll_estimate}, count(number))",
    )
