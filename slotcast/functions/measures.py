"""Handle-time and forecast-error metrics. Missing values are always null, never NaN."""

from collections.abc import Mapping

# Only these calls count towards average handle time (AHT). All calls count towards volume.
IS_HANDLED = "(answered = 'Y' AND talk_time > 0)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} END"


def nan_to_null(value: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({value}, NULL)"


def round_half_even(value: str) -> str:
    """Round half to even at two decimal places. Non-finite values become null."""
    return f"bround({finite_or_null(value)}, 2)"


def round_to_significant_bits(value: str, bits: int) -> str:
    """Round to ``bits`` significant bits using Veltkamp splitting (Dekker 1971).

    Values large enough to overflow the split are returned unchanged.
    """
    scaled = f"({value} * {2 ** (53 - bits) + 1}D)"
    return f"nanvl({scaled} - ({scaled} - {value}), {value})"


def avg_handle_time(condition: str = "true") -> str:
    """Build an aggregate for the mean talk time of handled calls matching ``condition``."""
    return f"avg(IF({IS_HANDLED} AND {condition}, talk_time, NULL))"


def aht_weight(aht: str = "aht", volume: str = "volume") -> str:
    """Return a slot's weight for AHT rollups: its total volume, including unanswered calls."""
    return f"CASE WHEN {aht} IS NOT NULL AND {volume} > 0 THEN {volume} END"


def weighted_aht(aht: str = "aht", volume: str = "volume") -> str:
    """Build an aggregate for volume-weighted mean AHT, skipping slots with no calls or no AHT."""
    weight = aht_weight(aht, volume)
    return f"sum({aht} * {weight}) / sum({weight})"


def mae(actual: str, forecast: str) -> str:
    """Build an aggregate for the unweighted mean absolute error."""
    return f"avg(abs({actual} - {forecast}))"


def approximate_quantiles(
    value: str, quantiles: Mapping[str, float], accuracy: int
) -> dict[str, str]:
    """Build one aggregate per quantile, all sharing a single mergeable sketch.

    Each result is a value from the group, with a relative rank error of at most about
    ``1 / accuracy``.
    """
    probabilities_sql = ", ".join(map(str, quantiles.values()))
    sketch = f"percentile_approx({value}, array({probabilities_sql}), {accuracy})"
    return {name: f"{sketch}[{index}]" for index, name in enumerate(quantiles)}
