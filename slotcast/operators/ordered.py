"""Order-dependent window operations that scale to large or skewed groups.

A window partitioned by a key sorts the whole group in one task. These helpers instead split each
group into ordered blocks, and pass only one summary row per block through a group-wide window.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from slotcast.frames import aggregate, null_safe_join, select
from slotcast.functions.sql import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME, over
from slotcast.functions.times import trunc_to_week
from slotcast.settings import Keys

# Approximate number of rows per chunk of a series. Each chunk is a separate window partition.
CHUNK_ROWS = 16_384

_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def with_running_aggregates(
    df: DataFrame,
    keys: Keys,
    order_by: str,
    block_expr: str,
    **aggregations: tuple[str, str],
) -> DataFrame:
    """Add the running sum, min or max of an expression over the preceding rows of each group.

    Pass each aggregation as ``name=("max", "expression")``. For a group's first row, a sum is 0
    and the others are null. ``block_expr`` is any coarser version of ``order_by``, such as a
    timestamp truncated to the hour.
    """
    blocked_df = select(df, "*", _block=block_expr)
    block_keys = [*keys, "_block"]
    partial_aggs = {
        name: f"{agg_func}({expr})" for name, (agg_func, expr) in aggregations.items()
    }
    group_window = over(keys, "_block", PRECEDING_ROWS_FRAME)
    block_window = over(block_keys, order_by, PRECEDING_ROWS_FRAME)
    prefix_aggs, running_aggs = {}, {}
    for name, (agg_func, _) in aggregations.items():
        prefix_aggs[f"_{name}"] = f"{agg_func}({name}) {group_window}"
        running_aggs[name] = _MERGE_TEMPLATES[agg_func].format(
            f"_{name}", f"{partial_aggs[name]} {block_window}"
        )
    prefix_df = select(
        aggregate(blocked_df, block_keys, **partial_aggs), *block_keys, **prefix_aggs
    )
    return select(
        null_safe_join(blocked_df, prefix_df, block_keys), *df.columns, **running_aggs
    )


def with_lookback_columns(
    series: DataFrame,
    keys: Keys,
    lookback_rows: int,
    build_window_exprs: Callable[[Keys], dict[str, str]],
    chunk_rows: int | None = CHUNK_ROWS,
) -> DataFrame:
    """Add window columns that look back at most ``lookback_rows`` rows in a series, across gaps.

    ``build_window_exprs`` receives the window's partition columns and returns the expressions. A
    long series is split into chunks at week boundaries. The weeks containing the ``lookback_rows``
    rows before a chunk are replicated into it, so the result equals that of one window over the
    whole series. For series known to be short, set ``chunk_rows`` to None to skip the row count.
    """
    if chunk_rows is None:
        return select(series, "*", **build_window_exprs(keys))
    with_week_df = select(series, "*", _week=trunc_to_week("interval_start"))
    week_keys = [*keys, "_week"]
    week_counts_df = aggregate(with_week_df, week_keys, _rows="count(*)")
    offsets_df = select(
        week_counts_df, "*", _end=f"sum(_rows) {over(keys, '_week', CUMULATIVE_FRAME)}"
    )
    primary_chunk = f"(_end - _rows) DIV {chunk_rows}"
    overlap_chunks = f"sequence(_end DIV {chunk_rows}, (_end + {lookback_rows} - 1) DIV {chunk_rows})"
    chunk_map_df = select(
        offsets_df,
        *week_keys,
        _chunks=f"array_union(array({primary_chunk}), {overlap_chunks})",
    )

    # Most series fit in their first chunk; filtering them out keeps this side of the join small.
    assigned_df = null_safe_join(
        with_week_df, chunk_map_df.filter("array_max(_chunks) > 0"), week_keys, "left"
    )
    replicated_df = select(
        assigned_df, "*", "posexplode(coalesce(_chunks, array(0L))) AS (_copy, _chunk)"
    )
    windowed_df = select(
        replicated_df, *series.columns, "_copy", **build_window_exprs([*keys, "_chunk"])
    )
    return windowed_df.filter("_copy = 0").drop("_copy")
