"""Settings shared by all jobs: periods, targets, opening hours and split dates."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from slotcast.errors import ConfigurationError

# Key columns that identify a series. If empty, all rows belong to a single series.
Keys = Sequence[str]
QUEUE_KEYS: Keys = ("queue_id",)
RUN_KEYS: Keys = ("run_id",)

SLOT_MINUTES = 15
MINUTES_PER_DAY = 24 * 60
DEFAULT_MEDIAN_WINDOWS = (8, 16)


@dataclass(frozen=True)
class Period:
    """A time bucket size, with the lags and rolling median windows used for its features.

    ``day_rows`` is the daily lag offset in rows; the weekly lag is seven times that.
    """

    name: str
    minutes: int
    day_rows: int
    median_windows: tuple[int, ...] = DEFAULT_MEDIAN_WINDOWS

    def __post_init__(self):
        if (
            self.minutes <= 0
            or self.minutes % SLOT_MINUTES
            or MINUTES_PER_DAY % self.minutes
        ):
            raise ConfigurationError(
                f"Period {self.name} must be whole slots that divide a day."
            )
        if not self.median_windows:
            object.__setattr__(self, "median_windows", DEFAULT_MEDIAN_WINDOWS)

    @property
    def week_rows(self) -> int:
        return 7 * self.day_rows


QUARTER_HOUR = Period("15m", 15, day_rows=32, median_windows=(8, 16, 32))
HOUR = Period("1h", 60, day_rows=8, median_windows=(4, 8))
FOUR_HOURS = Period("4h", 240, day_rows=2, median_windows=(2, 4))
EIGHT_HOURS = Period("8h", 480, day_rows=1, median_windows=(2, 4))

# The default daily lag is an eight-hour working day divided by the bucket size.
PERIODS = (QUARTER_HOUR, HOUR, FOUR_HOURS, EIGHT_HOURS)

# Buckets are aligned to midnight, so 09:00-17:00 actually overlaps three 4h and two 8h buckets.
# With these offsets, the daily and weekly lags fall on the same time of day.
ALIGNED_PERIODS = (
    QUARTER_HOUR,
    HOUR,
    replace(FOUR_HOURS, day_rows=3),
    replace(EIGHT_HOURS, day_rows=2),
)


def select_periods(
    names: Iterable[str] | None, periods: Sequence[Period] = PERIODS
) -> tuple[Period, ...]:
    """Filter ``periods`` by name, preserving order. No names selects all; unknowns are ignored."""
    selected_names = set(names or ())
    return tuple(
        period
        for period in periods
        if not selected_names or period.name in selected_names
    )


@dataclass(frozen=True)
class Target:
    """A forecast target: its name in results, its series column and its unit."""

    name: str
    column: str
    unit: str


VOLUME = Target("volume", "volume", "calls")
AHT = Target("AHT", "aht", "seconds")
TARGETS = (VOLUME, AHT)

# Each baseline uses one lag feature as its prediction. The order of MODELS breaks ties in reports.
BASELINE_LAGS = {"naive": "lag1", "seasonal": "lag_week"}
BASELINES = tuple(BASELINE_LAGS)
MODELS = (*BASELINES, "gbt")

# Loss functions supported for gradient-boosted trees.
OBJECTIVES = ("squared", "absolute")


@dataclass(frozen=True)
class OpeningHours:
    """Daily hours from ``opens`` (inclusive) to ``closes`` (exclusive), in minutes since midnight.

    Applies to all seven days. A bound may be a column name, for hours that vary by series.
    """

    opens: int | str = 9 * 60
    closes: int | str = 17 * 60

    def bucket_minutes(self, length: int = SLOT_MINUTES) -> range:
        """Return the start minute of each bucket overlapping these hours (numeric bounds only)."""
        return range(self.opens - self.opens % length, self.closes, length)


BUSINESS_HOURS = OpeningHours()


@dataclass(frozen=True)
class SplitDates:
    """Boundaries of a backtest's train/validation/test split. Later rows are unused."""

    test_start: datetime = datetime(2023, 7, 17)
    test_days: int = 7
    validation_days: int = 14

    @property
    def validation_start(self) -> datetime:
        return self.test_start - timedelta(days=self.validation_days)

    @property
    def test_end(self) -> datetime:
        return self.test_start + timedelta(days=self.test_days)


DEFAULT_SPLIT = SplitDates()
