"""Track backtest runs: selected periods, parameter reuse, replaced results and audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotcast.frames import aggregate, select, top_n_per_group, union_all, with_columns
from slotcast.functions.measures import finite_or_null, nan_to_null
from slotcast.functions.sql import literal
from slotcast.functions.times import bucket_start
from slotcast.operators.ordered import with_running_aggregates
from slotcast.settings import PERIODS, TARGETS, VOLUME, Period
from slotcast.sources.schemas import DOUBLE, PARAMETERS_SCHEMA, PREDICTED_VALUES_SCHEMA

# The order in which runs took effect, and a coarser time bucket for ``with_running_aggregates``.
RUN_ORDER = "started_at, run_id"
RUN_BLOCK = bucket_start("started_at")

# Maximum number of tasks that one queue's rows are spread across in a salted join.
NUM_SALT_BUCKETS = 64

_RUN_SORT_KEY = f"struct({RUN_ORDER})"
_SELECTS_ALL_PERIODS = "(period_args IS NULL OR size(period_args) = 0)"
_IS_VOLUME = f"target = {literal(VOLUME.name)}"


def with_run_metadata(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each row's ``queue_id`` and ``started_at``, dropping rows with no matching run."""
    return results.join(select(runs, "run_id", "queue_id", "started_at"), "run_id")


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_columns = [field.name for field in df.schema if field.dataType == DOUBLE]
    return with_columns(df, **{name: nan_to_null(name) for name in double_columns})


def explode_run_periods(
    runs: DataFrame, periods: Sequence[Period] = PERIODS
) -> DataFrame:
    """Return one row per run and selected ``period``, with a 1-based ``position``."""
    period_names = ", ".join(literal(period.name) for period in periods)
    is_selected = f"{_SELECTS_ALL_PERIODS} OR array_contains(period_args, name)"
    explode_expr = f"posexplode(filter(array({period_names}), name -> {is_selected})) AS (position, period)"
    return with_columns(select(runs, "*", explode_expr), position="position + 1").drop(
        "period_args"
    )


def get_cached_volume_params(params: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the latest stored volume parameters for each queue and period."""
    volume_params = with_run_metadata(params.filter(_IS_VOLUME), runs)
    latest = top_n_per_group(volume_params, ["queue_id", "period"], "line_id DESC", 1)
    return replace_nan_with_null(
        select(
            latest, "queue_id", "period", "line_id", "run_id", *PARAMETERS_SCHEMA.names
        )
    )


def get_best_stored_params(params: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the parameters with the lowest validation error per queue, period and target.

    Ties go to the lowest ``line_id``.
    """
    group_keys = ["queue_id", "period", "target"]
    params_struct = (
        f"struct(line_id, run_id, val_mae, {', '.join(PARAMETERS_SCHEMA.names)})"
    )
    best = aggregate(
        with_run_metadata(
            params.filter(f"{finite_or_null('val_mae')} IS NOT NULL"), runs
        ),
        group_keys,
        lines_compared="count(*)",
        best=f"min_by({params_struct}, struct(val_mae, line_id))",
    )
    return select(best, *group_keys, "lines_compared", "best.*")


def build_search_plan(
    runs: DataFrame, params: DataFrame, spaces: DataFrame
) -> DataFrame:
    """Decide per run, period and target whether to search or reuse parameters, and count the fits.

    ``spaces`` comes from ``search_spaces.resolve_spaces``. Requested periods and stored parameters
    are unioned into one timeline per queue and period to avoid joining each run to all earlier ones.
    """
    stored_params = aggregate(
        params.filter(_IS_VOLUME), ["run_id", "period"], line_id="max(line_id)"
    )
    timeline = with_running_aggregates(
        union_all(
            explode_run_periods(runs).drop("position"),
            with_run_metadata(stored_params, runs),
        ),
        ["queue_id", "period"],
        f"{RUN_ORDER}, line_id NULLS FIRST",
        RUN_BLOCK,
        latest=("max", f"IF(line_id IS NULL, NULL, struct({RUN_ORDER}, line_id))"),
    )
    # Safe to broadcast: there is only one row per period and target.
    space_sizes = select(spaces, "period", "target", "reusable", "candidates").hint(
        "broadcast"
    )
    requests = timeline.filter("line_id IS NULL").join(space_sizes, "period")
    can_reuse = "reusable AND latest IS NOT NULL"
    return select(
        requests,
        "run_id",
        "period",
        "target",
        action=f"IF({can_reuse}, 'reuse', 'search')",
        reused_line_id=f"IF({can_reuse}, latest.line_id, NULL)",
        fits=f"IF({can_reuse}, 1, candidates) + 1",
    )


def compute_run_changes(
    stored_results: DataFrame, new_results: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute the changes to ``stored_results`` when each run overwrites its selected periods.

    Returns the new rows to insert and, flagged as ``replaced``, the stored rows to delete.
    ``runs`` must be later than those already stored. A row is kept unless a later run of its queue
    overwrote its period or all periods, so the runs need not be applied sequentially.
    """
    runs_with_results = runs.join(
        select(new_results, "run_id").distinct(), "run_id", "left_semi"
    )
    full_overwrites = aggregate(
        runs_with_results.filter(_SELECTS_ALL_PERIODS),
        ["queue_id"],
        wiped_by=f"max({_RUN_SORT_KEY})",
    )
    run_periods = select(runs_with_results, "*", period="explode(period_args)")
    period_overwrites = aggregate(
        run_periods, ["queue_id", "period"], cleared_by=f"max({_RUN_SORT_KEY})"
    )

    # Salt the joins by run to avoid skew, since one queue may hold a large share of the rows.
    all_results = union_all(
        stored_results, select(with_run_metadata(new_results, runs), "*", is_new="true")
    )
    all_salts = f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))"
    flagged = select(
        select(all_results, "*", salt=f"pmod(hash(run_id), {NUM_SALT_BUCKETS})")
        .join(
            select(full_overwrites, "*", salt=all_salts), ["queue_id", "salt"], "left"
        )
        .join(
            select(period_overwrites, "*", salt=all_salts),
            ["queue_id", "period", "salt"],
            "left",
        ),
        *(*stored_results.columns, "is_new"),
        replaced=f"({_RUN_SORT_KEY} < greatest(wiped_by, cleared_by)) IS TRUE",
    )
    return replace_nan_with_null(
        flagged.filter("replaced = (is_new IS NULL)").drop("is_new")
    )


def get_latest_predictions(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return deduplicated predictions per queue and period from the latest run that has any."""
    run_periods = with_run_metadata(
        select(predictions, "run_id", "period").distinct(), runs
    )
    latest_runs = aggregate(
        run_periods, ["queue_id", "period"], run_id=f"max({_RUN_SORT_KEY}).run_id"
    )
    latest_predictions = predictions.join(latest_runs, ["run_id", "period"])
    deduplicated = latest_predictions.dropDuplicates(
        ["run_id", "period", "interval_start"]
    )
    columns = [
        "queue_id",
        "period",
        "interval_start",
        "run_id",
        *PREDICTED_VALUES_SCHEMA.names,
    ]
    return replace_nan_with_null(select(deduplicated, *columns))


def audit_results(
    runs: DataFrame, metrics: DataFrame, params: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Report the three result tables' row counts and the first failed check per run and period."""
    prediction_keys = select(
        predictions, "run_id", "period", "interval_start"
    ).distinct()
    audit_rows = union_all(
        select(explode_run_periods(runs), "run_id", "period", kind="'request'"),
        select(metrics, "run_id", "period", "target", "test_rows", kind="'metric'"),
        select(params, "run_id", "period", "target", kind="'param'"),
        select(prediction_keys, "run_id", "period", kind="'prediction'"),
    )
    has_one_row_per_target = " AND ".join(
        f"count_if(kind = '{kind}' AND target = {literal(target.name)}) = 1"
        for kind in ("metric", "param")
        for target in TARGETS
    )
    count_exprs = {
        f"{kind}_rows": f"count_if(kind = '{kind}')"
        for kind in ("metric", "param", "prediction")
    }
    summary = aggregate(
        audit_rows,
        ["run_id", "period"],
        **count_exprs,
        requested="bool_or(kind = 'request')",
        one_line_each=has_one_row_per_target,
        fewest="min(test_rows)",
        most="max(test_rows)",
    )
    status = f"""CASE
        WHEN listed IS NULL THEN 'unknown_run'
        WHEN NOT requested THEN 'not_requested'
        WHEN least(metric_rows, param_rows, prediction_rows) = 0 THEN 'missing'
        WHEN NOT one_line_each OR metric_rows + param_rows > {2 * len(TARGETS)} THEN 'bad_lines'
        WHEN fewest <> prediction_rows OR most <> prediction_rows THEN 'count_mismatch'
        ELSE 'ok' END"""
    joined = summary.join(select(runs, "run_id", listed="true"), "run_id", "left")
    return select(joined, "run_id", "period", *count_exprs, status=status)
