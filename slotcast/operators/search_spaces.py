"""Expand configured hyperparameter search spaces into numbered, typed candidates."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotcast.errors import ConfigurationError
from slotcast.frames import aggregate, null_safe_join, select, union_all
from slotcast.functions.parsing import parse_decimal
from slotcast.functions.sql import literal, lookup, is_in, inline_records
from slotcast.operators.runs import replace_nan_with_null
from slotcast.settings import OBJECTIVES, PERIODS, TARGETS, VOLUME, Period
from slotcast.sources.schemas import DOUBLE, INT, PARAMETERS_SCHEMA

log = logging.getLogger(__name__)

_MAX_REPORTED_ERRORS = 20


def resolve_spaces(
    settings: DataFrame, periods: Sequence[Period] = PERIODS
) -> DataFrame:
    """Return the validated search space per period and target, falling back to the defaults.

    Each row has the ordered ``settings``, the number of ``candidates`` and a ``reusable`` flag.
    The flag lets stored parameters replace the search and is only set for default volume spaces.
    """
    sorted_settings = "sort_array(collect_list(struct(setting_id, param, choices)))"
    configured = aggregate(settings, ["target", "period"], settings=sorted_settings)
    period_names = ", ".join(literal(period.name) for period in periods)
    available_spaces = select(
        configured,
        "target",
        "settings",
        own="period IS NOT NULL",
        period=f"explode(IF(period IS NULL, array({period_names}), array(period)))",
    )
    required_spaces = inline_records(
        {
            "period": literal(period.name),
            "target": literal(target.name),
            "required": "true",
        }
        for period in periods
        for target in TARGETS
    )
    spaces = aggregate(
        union_all(
            available_spaces,
            select(settings.sparkSession.range(1, numPartitions=1), required_spaces),
        ),
        ["period", "target"],
        settings="max_by(settings, own)",
        own="max(own)",
        required="max(required)",
    ).filter("required")
    _validate_settings(settings, spaces)
    return select(
        spaces,
        "period",
        "target",
        "settings",
        candidates=_count_combinations("settings"),
        reusable=f"target = {literal(VOLUME.name)} AND NOT own",
    )


def expand_spaces(spaces: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Expand each space into a parameter grid, numbered with the last setting varying fastest.

    Unset parameters are null. If a parameter is set twice, the later setting takes precedence.
    """
    numbered = select(spaces, "*", candidate_no="explode(sequence(1, int(candidates)))")
    stride = _count_combinations("slice(settings, i + 2, size(settings))")
    choice = f"s.choices[int((candidate_no - 1) DIV {stride} % size(s.choices))]"
    chosen = f"transform(settings, (s, i) -> struct(s.param, {choice} AS choice))"
    param_exprs = {
        name: _cast_choice(
            name, f"try_element_at(filter(chosen, c -> c.param = '{name}'), -1).choice"
        )
        for name in PARAMETERS_SCHEMA.names
    }
    grid = select(numbered, "*", chosen=chosen)
    return select(
        grid, "period", "target", "candidate_no", *passthrough_columns, **param_exprs
    )


def build_candidates(
    settings: DataFrame, periods: Sequence[Period] = PERIODS
) -> DataFrame:
    """Validate the settings and list the candidates of every period and target."""
    return expand_spaces(resolve_spaces(settings, periods))


def build_candidates_for_sets(
    sets: DataFrame, spaces: DataFrame, stored_params: DataFrame | None = None
) -> DataFrame:
    """Build the candidates for every training set; ``sets`` holds their keys, including ``period``.

    If a space is reusable and ``stored_params`` has rows matching a set's keys, the latest row
    becomes the only candidate and ``reused_line_id`` identifies it.
    """
    keys = sets.columns
    candidates = sets.join(expand_spaces(spaces, "reusable"), "period")
    if stored_params is None:
        return select(candidates.drop("reusable"), "*", reused_line_id="bigint(NULL)")
    params_struct = f"struct(line_id, {', '.join(PARAMETERS_SCHEMA.names)})"
    latest_params = aggregate(
        replace_nan_with_null(stored_params),
        [*keys, "target"],
        line=f"max_by({params_struct}, line_id)",
    )
    joined = null_safe_join(candidates, latest_params, [*keys, "target"], "left")
    can_reuse = "(reusable AND line IS NOT NULL)"
    return select(
        joined.filter(f"candidate_no = 1 OR NOT {can_reuse}"),
        *keys,
        "target",
        "candidate_no",
        **{
            name: f"IF({can_reuse}, line.{name}, {name})"
            for name in PARAMETERS_SCHEMA.names
        },
        reused_line_id=f"IF({can_reuse}, line.line_id, NULL)",
    )


def _count_combinations(settings: str) -> str:
    return (
        f"aggregate({settings}, 1L, (count, setting) -> count * size(setting.choices))"
    )


def _cast_choice(param: str, choice_expr: str) -> str:
    """Return SQL that casts a choice to its parameter's type, or to null if it is invalid."""
    data_type = PARAMETERS_SCHEMA[param].dataType
    if data_type == INT:
        return f"try_cast({choice_expr} AS INT)"
    if data_type == DOUBLE:
        return parse_decimal(choice_expr)
    return f"IF({is_in(choice_expr, OBJECTIVES)}, {choice_expr}, NULL)"


def _validate_settings(settings: DataFrame, spaces: DataFrame) -> None:
    """Raise on invalid settings or missing spaces, and warn about settings that have no effect."""
    is_invalid_choice = lookup(
        "param",
        {p: f"{_cast_choice(p, 'choice')} IS NULL" for p in PARAMETERS_SCHEMA.names},
    )
    setting_prefix = "format_string('Setting %s (%s) ', setting_id, param)"
    invalid_setting_error = f"""{setting_prefix} || CASE
        WHEN NOT {is_in("param", PARAMETERS_SCHEMA.names)} THEN 'is not a known parameter'
        WHEN coalesce(size(choices), 0) < 1 THEN 'has no choices'
        WHEN exists(choices, choice -> {is_invalid_choice}) THEN 'has a null or unreadable choice' END"""
    space_prefix = "format_string('The %s %s space ', period, target)"
    missing_space_error = f"{space_prefix} || IF(settings IS NULL, 'is missing', NULL)"
    duplicate_param_warning = f"""{space_prefix} || CASE WHEN array_distinct(settings.param) <> settings.param
        THEN 'sets a parameter twice; the later setting counts' END"""
    is_known_target = is_in("target", (target.name for target in TARGETS))
    is_known_period = is_in("period", (period.name for period in PERIODS))
    unmatched_setting_warning = f"""{setting_prefix} || CASE WHEN NOT ({is_known_target} AND {is_known_period})
        THEN 'is not for one of the standard targets and periods' END"""

    issues = union_all(
        select(settings, harmless="false", message=invalid_setting_error),
        select(spaces, harmless="false", message=missing_space_error),
        select(spaces, harmless="true", message=duplicate_param_warning),
        select(settings, harmless="true", message=unmatched_setting_warning),
    )
    reported_issues = (
        issues.dropna().orderBy("harmless", "message").take(_MAX_REPORTED_ERRORS)
    )
    if errors := [issue.message for issue in reported_issues if not issue.harmless]:
        raise ConfigurationError(
            f"The search spaces cannot be used. {'. '.join(errors)}."
        )
    for issue in reported_issues:
        log.warning("%s.", issue.message)
