"""Compute required agents from volume and handle time forecasts using the Erlang C model."""

from pyspark.sql import DataFrame

from slotcast.frames import with_columns_no_pushdown, select
from slotcast.functions.sql import literal
from slotcast.operators.predictions import deduplicate_predictions
from slotcast.settings import RUN_KEYS, QUARTER_HOUR, Keys

# Maximum realistic offered load, in erlangs. Forecasts above it get null staffing results.
MAX_LOAD = 100_000


def staffing_need(
    predictions: DataFrame,
    keys: Keys = RUN_KEYS,
    service_level_goal: float = 0.8,
    answer_seconds: int = 20,
) -> DataFrame:
    """Compute the minimum number of agents per quarter hour that meets the service level goal.

    ``service_level_goal`` is the fraction of calls to answer within ``answer_seconds``.
    """
    if not 0 < service_level_goal < 1:
        raise ValueError("The service level goal must lie between 0 and 1.")
    slots = predictions.filter(f"period = {literal(QUARTER_HOUR.name)}")
    offered_loads = select(
        deduplicate_predictions(slots, keys).filter(
            "volume_pred_gbt > 0 AND aht_pred_gbt > 0"
        ),
        *keys,
        "interval_start",
        aht="aht_pred_gbt",
        offered_load=f"volume_pred_gbt * aht_pred_gbt / {QUARTER_HOUR.minutes * 60}",
    )
    staffing_expr = _min_agents_expr(
        "offered_load", "aht", service_level_goal, answer_seconds
    )
    staffing = with_columns_no_pushdown(
        offered_loads, team=f"IF(offered_load <= {MAX_LOAD}, {staffing_expr}, NULL)"
    )
    return select(
        staffing,
        *keys,
        "interval_start",
        "offered_load",
        "team.agents",
        "team.service_level",
    )


def _min_agents_expr(
    load: str, aht: str, service_level_goal: float, answer_seconds: int
) -> str:
    """Build SQL that iterates the overflow-safe Erlang B recursion until the service level is met.

    The recursion converges regardless of its initial value within a few multiples of sqrt(load),
    and the wait probability vanishes within a similar distance above the load. Ten multiples in
    each direction are enough for double precision.
    """
    load_floor = f"int(least({load}, {MAX_LOAD}))"
    search_radius = f"int(10 * sqrt({load_floor} + 1) + 10)"

    def erlang_b_step(prev_blocking: str) -> str:
        return f"({load} * {prev_blocking} / (n + {load} * {prev_blocking}))"

    warmup_range = (
        f"sequence(greatest({load_floor} - {search_radius}, 0), {load_floor})"
    )
    initial_blocking = (
        f"aggregate({warmup_range}, 1D, (b, n) -> IF(n = 0, 1D, {erlang_b_step('b')}))"
    )
    blocking_prob = erlang_b_step("team.blocking")
    wait_prob = f"n * {blocking_prob} / (n - {load} * (1 - {blocking_prob}))"
    service_level = f"1 - {wait_prob} * exp(({load} - n) * {answer_seconds} / {aht})"
    return f"""aggregate(
        sequence({load_floor} + 1, {load_floor} + {search_radius}),
        struct({load_floor} AS agents, {initial_blocking} AS blocking, 0D AS service_level),
        (team, n) -> IF(
            team.service_level >= {literal(service_level_goal)},
            team,
            struct(n AS agents, {blocking_prob} AS blocking, {service_level} AS service_level)))"""
