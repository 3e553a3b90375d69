"""Lags and rolling statistics over the preceding ``rows`` rows of a series.

Unlike Spark's aggregates, which skip nulls, a statistic is null if any of its values is missing.
"""

from slotcast.functions.measures import nan_to_null
from slotcast.functions.sql import CUMULATIVE_FRAME, over
from slotcast.settings import Keys

# Spark rescans a sliding window frame for every row. Above this size, subtracting two cumulative
# counts is cheaper.
MAX_NARROW_FRAME_ROWS = 8


class RollingWindowBuilder:
    """Build rolling expressions and track the window columns they depend on.

    Spark re-evaluates a window function at every occurrence, so each one gets its own column.
    Select ``windows`` first, then the expressions.
    """

    def __init__(self, max_median_rows: int):
        self._widest_median = max_median_rows
        self._needed: dict[tuple[str, str], str] = {}

    def windows(self, partition_by: Keys) -> dict[str, str]:
        """Return the window columns referenced by the expressions built so far."""
        return {
            name: f"{function} {over(partition_by, 'interval_start', frame)}"
            for (function, frame), name in self._needed.items()
        }

    def lag(self, column: str, rows: int) -> str:
        """Return ``column`` lagged by ``rows`` rows."""
        return self._window(f"lag({column}, {rows})")

    def all_present(self, column: str, rows: int) -> str:
        """Check that there are ``rows`` preceding rows and ``column`` is non-null in each."""
        if rows <= MAX_NARROW_FRAME_ROWS:
            return f"{self._over_last(rows, f'count({column})')} = {rows}"
        return f"{self._count_up_to(column, 1)} - {self._count_up_to(column, rows + 1)} = {rows}"

    def mean(self, column: str, rows: int) -> str:
        """Return the rolling mean."""
        return self._of_all("avg", column, rows)

    def std(self, column: str, rows: int) -> str:
        """Return the rolling sample standard deviation."""
        return self._of_all("stddev_samp", column, rows)

    def median(self, column: str, rows: int) -> str:
        """Return the exact rolling median, averaging the two middle values for an even count.

        All window sizes sort slices of one shared array, which is several times faster than
        ``percentile``.
        """
        collect_expr = f"collect_list(coalesce({column}, double('nan')))"
        window_values = self._over_last(self._widest_median, collect_expr)
        sorted_values = f"sort_array(slice({window_values}, -{rows}, {rows}))"
        low, high, last = (
            f"get({sorted_values}, {i})" for i in ((rows - 1) // 2, rows // 2, rows - 1)
        )
        # NaN sorts last, so the final term is NaN if any value is missing and 0 otherwise.
        return nan_to_null(f"({low} + {high}) * 0.5 + 0 * {last}")

    def latest(self, condition: str) -> str:
        """Return the latest timestamp matching ``condition``, up to and including the current row."""
        return self._window(
            f"max(IF({condition}, interval_start, NULL))", CUMULATIVE_FRAME
        )

    def _of_all(self, function: str, column: str, rows: int) -> str:
        value = self._over_last(rows, f"{function}({column})")
        return f"IF({self.all_present(column, rows)}, {value}, NULL)"

    def _count_up_to(self, column: str, offset: int) -> str:
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {offset} PRECEDING"
        return self._window(f"count({column})", frame)

    def _over_last(self, rows: int, function: str) -> str:
        return self._window(function, f"ROWS BETWEEN {rows} PRECEDING AND 1 PRECEDING")

    def _window(self, function: str, frame: str = "") -> str:
        return self._needed.setdefault(
            (function, frame), f"_window_{len(self._needed)}"
        )
