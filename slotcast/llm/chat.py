"""Format conversations for training with a template-driven state machine over roles.

Conversations are split into parts, each a range of turns, so no task collects a long conversation
in full. Each part first computes its exit state for every possible initial state. These small maps
are composed within blocks of parts (the ``stretch`` column) and then across blocks. This prefix
scan gives each part its actual initial state, so the parts can be formatted independently.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    lit,
    map_from_arrays,
    regexp_replace,
    struct,
    transform,
    when,
)

from slotcast.errors import ConfigurationError
from slotcast.frames import aggregate, require_columns, select
from slotcast.llm.steps import (
    broadcast_if_small,
    keep,
    scratch_tables,
    with_group_positions,
)

# Template placeholders for a turn's text and role.
TEXT_PLACEHOLDER = "{text}"
ROLE_PLACEHOLDER = "{role}"

# Absorbing state entered after an invalid transition.
REJECTED_STATE = "rejected"

# Parts per block. At 256 turns per part, a billion-turn conversation has under 4,000 blocks.
PARTS_PER_STRETCH = 1024

# Sort keys for a conversation's rows. Text is omitted because it doesn't affect transitions.
_ROLE_SORT_KEYS = "turn IS NULL", "turn", "role"

TransitionFn = Callable[[Column, Column], Column]


class Segment(NamedTuple):
    """Literal text or a placeholder, and whether it counts toward the training loss."""

    text: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template that defines the allowed role transitions and how each turn is rendered.

    ``transitions`` maps each state to its allowed roles and their target states. The first state
    listed is the start state, which emits ``opening``. ``turns`` holds the segments for each role,
    and ``other_turn`` is the fallback for unlisted roles. Each ``TEXT_PLACEHOLDER`` and
    ``ROLE_PLACEHOLDER`` must be enclosed by ``controls``: control strings that are escaped in the
    content, so they only ever act as turn delimiters.
    """

    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    opening: str
    turns: Mapping[str, tuple[Segment, ...]]
    other_turn: tuple[Segment, ...]
    controls: tuple[str, ...]

    def __post_init__(self) -> None:
        targets = {
            state
            for role_targets in self.transitions.values()
            for state in role_targets.values()
        }
        if not self.transitions or not {*targets, *self.final_states} <= set(
            self.states
        ):
            raise ConfigurationError("Every state must be listed in the transitions.")
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ConfigurationError(
                "A control string needs two characters, and no backslash."
            )
        suffixes = {
            control[i:] for control in self.controls for i in range(1, len(control))
        }
        if any(
            control.startswith(suffix)
            for control in self.controls
            for suffix in suffixes
        ):
            raise ConfigurationError(
                "The end of a control string must not begin another."
            )
        for segments in self.turns.values():
            self._check_turn(segments, [TEXT_PLACEHOLDER])
        self._check_turn(self.other_turn, [ROLE_PLACEHOLDER, TEXT_PLACEHOLDER])

    @property
    def states(self) -> list[str]:
        """All states, with the start state first and ``REJECTED_STATE`` last."""
        return [*self.transitions, REJECTED_STATE]

    def escape(self, text: Column) -> Column:
        """Insert a backslash after each backslash and each control string's first character."""
        control_pattern = "|".join(map(re.escape, self.controls))
        return regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation, or one of its parts, into ``(role, text)`` pairs."""
        pos = 0
        while pos < len(formatted):
            if formatted.startswith(self.opening, pos):
                pos += len(self.opening)
            for role, pattern in self._patterns:
                if match := pattern.match(formatted, pos):
                    yield role or unescape(match["role"]), unescape(match["text"])
                    pos = match.end()
                    break
            else:
                raise ValueError(f"No turn begins at {formatted[pos : pos + 40]!r}.")

    @cached_property
    def _patterns(self) -> list[tuple[str | None, re.Pattern]]:
        fields = {TEXT_PLACEHOLDER: "(?P<text>.*?)", ROLE_PLACEHOLDER: "(?P<role>.*?)"}
        return [
            (
                role,
                re.compile(
                    "".join(fields.get(s.text, re.escape(s.text)) for s in turn), re.S
                ),
            )
            for role, turn in [*self.turns.items(), (None, self.other_turn)]
        ]

    def _check_turn(self, segments: tuple[Segment, ...], fields: list[str]) -> None:
        texts = ["", *(segment.text for segment in segments), ""]
        placeholder_indices = [
            i
            for i, text in enumerate(texts)
            if text in (ROLE_PLACEHOLDER, TEXT_PLACEHOLDER)
        ]
        is_delimited = all(
            any(control in texts[i - 1] for control in self.controls)
            and texts[i + 1].startswith(self.controls)
            for i in placeholder_indices
        )
        if sorted(texts[i] for i in placeholder_indices) != fields or not is_delimited:
            raise ConfigurationError(
                f"A turn needs {fields}, between control strings: {segments}."
            )


INSTRUCT_TEMPLATE = Template(
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=("answered",),
    opening="<s>",
    turns={
        "system": (Segment("[SYS]"), Segment(TEXT_PLACEHOLDER), Segment("[/SYS]")),
        "user": (Segment("[INST]"), Segment(TEXT_PLACEHOLDER), Segment("[/INST]")),
        "assistant": (
            Segment("[REPLY]"),
            Segment(TEXT_PLACEHOLDER, loss=True),
            Segment("</s>"),
        ),
    },
    other_turn=(
        Segment("[ROLE]"),
        Segment(ROLE_PLACEHOLDER),
        Segment("[SAYS]"),
        Segment(TEXT_PLACEHOLDER),
        Segment("[/ROLE]"),
    ),
    controls=tuple(
        "<s> </s> [SYS] [/SYS] [INST] [/INST] [REPLY] [ROLE] [SAYS] [/ROLE]".split()
    ),
)


def unescape(text: str) -> str:
    """Undo ``Template.escape``."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_conversations(
    turns: DataFrame, template: Template = INSTRUCT_TEMPLATE, turns_per_part: int = 256
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per ``part``.

    Part ``p`` starts at turn ``p * turns_per_part``, so a typical conversation has ``n_parts`` of
    1. Each part has ``n_turns``, ``segments`` (``text`` and ``loss``) and ``text``, the segments
    concatenated. ``valid`` is true if every transition in the whole conversation is allowed, and
    ``complete`` if it ends in a final state. ``rejected_turn`` is the first invalid turn, if it
    falls in this part. Invalid conversations are still formatted; the caller can filter them out.

    A null text or role is treated as empty. Null turns sort last, ties are broken by role and then
    text, and duplicate rows are kept. If ties would more than double a part's size, that
    conversation is split by row number instead. Rows with a null ``conv_id`` are dropped, extra
    columns are ignored, and empty input produces empty output.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"], "The conversations")
    if turns_per_part < 1:
        raise ConfigurationError("turns_per_part must be positive.")
    rows = select(
        turns.filter("conv_id IS NOT NULL"),
        "conv_id",
        "turn",
        part=f"coalesce(turn div {turns_per_part}, {2**63 - 1})",
        role="coalesce(string(role), '')",
        text="coalesce(string(text), '')",
    )
    rows = _split_oversized_parts(rows, turns_per_part)
    sorted_turns_expr = (
        f"sort_array(collect_list(struct({', '.join(_ROLE_SORT_KEYS)}, text)))"
    )
    parts_df = aggregate(rows, ["conv_id", "part"], turns=sorted_turns_expr)
    initialized_df = parts_df.join(
        _compute_initial_states(rows, template), ["conv_id", "part"]
    )

    states = _scan_states(
        col("turns.role"), col("first_state"), _build_transition_fn(template)
    )
    with_states_df = initialized_df.withColumn("states", states)
    segments = transform(
        "turns", lambda turn, i: _render_turn(template, col("states")[i], turn)
    )
    return select(
        with_states_df.withColumn("segments", flatten(segments)),
        "conv_id",
        "part",
        "n_parts",
        "valid",
        "complete",
        "segments",
        text="array_join(segments.text, '')",
        n_turns="bigint(size(turns))",
        rejected_turn=f"get(turns, int(array_position(states, '{REJECTED_STATE}')) - 2).turn",
    )


def _split_oversized_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Re-split skewed conversations by row number so that tied turns can't make a part unbounded."""
    part_sizes_df = aggregate(rows, ["conv_id", "part"], rows="count(*)")
    skewed_ids_df = part_sizes_df.filter(f"rows > {2 * turns_per_part}").select(
        "conv_id"
    )
    with scratch_tables(rows.sparkSession, "chat") as materialize:
        skewed_ids_df = materialize(skewed_ids_df)
        if skewed_ids_df.isEmpty():
            return rows
        skewed_ids_df = broadcast_if_small(
            keep(skewed_ids_df.distinct(), "crowded-conversations")
        )
        skewed_rows_df = rows.join(skewed_ids_df, "conv_id", "left_semi")
        numbered_df = with_group_positions(
            skewed_rows_df, "conv_id", [*_ROLE_SORT_KEYS, "text"], materialize
        )
        resplit_df = numbered_df.withColumn(
            "part", expr(f"position div {turns_per_part}")
        )
        resplit_df = keep(resplit_df.select(*rows.columns), "recut-conversations")
    return rows.join(skewed_ids_df, "conv_id", "left_anti").unionByName(resplit_df)


def _compute_initial_states(rows: DataFrame, template: Template) -> DataFrame:
    """Compute each part's ``first_state`` and its conversation's status flags from roles alone."""
    sorted_roles_expr = (
        f"sort_array(collect_list(struct({', '.join(_ROLE_SORT_KEYS)}))).role"
    )
    parts_df = aggregate(rows, ["conv_id", "part"], roles=sorted_roles_expr)
    parts_df = select(
        parts_df, "*", n_parts="1", stretch=f"part div {PARTS_PER_STRETCH}"
    )
    parts_df = parts_df.withColumn(
        "exits",
        _build_exit_state_map(template, col("roles"), _build_transition_fn(template)),
    )
    blocks_df = _compose_transitions(parts_df, ["conv_id", "stretch"], "part", template)

    start_state = template.states[0]
    end_state = col("exits")[start_state]
    conversations_df = _compose_transitions(
        blocks_df, ["conv_id"], "stretch", template
    ).withColumns(
        {
            "first_state": lit(start_state),
            "valid": end_state != REJECTED_STATE,
            "complete": end_state.isin(*template.final_states),
        }
    )
    block_states_df = _explode_chains(conversations_df, "stretch")
    return _explode_chains(
        blocks_df.drop("n_parts").join(block_states_df, ["conv_id", "stretch"]), "part"
    )


def _compose_transitions(
    links_df: DataFrame, keys: list[str], order: str, template: Template
) -> DataFrame:
    """Collect each group's ``links`` by ``order``, composing ``exits`` and summing ``n_parts``."""
    collected_links = collect_list(struct(order, "exits"))
    chains_df = links_df.groupBy(*keys).agg(
        array_sort(collected_links, lambda a, b: _compare(a[order], b[order])).alias(
            "links"
        ),
        F.sum("n_parts").cast("int").alias("n_parts"),
    )
    return chains_df.withColumn(
        "exits", _build_exit_state_map(template, col("links"), _lookup_exit_state)
    )


def _explode_chains(chains_df: DataFrame, order: str) -> DataFrame:
    """Explode each chain into one row per link, propagating ``first_state`` along the chain."""
    with_states_df = chains_df.withColumn(
        "states", _scan_states(col("links"), col("first_state"), _lookup_exit_state)
    )
    links_expr = (
        f"transform(links, (link, i) -> struct(link.{order}, states[i] AS first_state))"
    )
    return select(
        with_states_df,
        "conv_id",
        "n_parts",
        "valid",
        "complete",
        f"inline({links_expr})",
    )


def _build_exit_state_map(
    template: Template, items: Column, transition_fn: TransitionFn
) -> Column:
    """Build a map from each initial state to the state reached after consuming ``items``."""
    states = lit(template.states)
    return map_from_arrays(
        states, transform(states, lambda s: F.aggregate(items, s, transition_fn))
    )


def _lookup_exit_state(state: Column, link: Column) -> Column:
    return link["exits"][state]


def _compare(a: Column, b: Column) -> Column:
    return (a > b).cast("int") - (a < b).cast("int")


def _build_transition_fn(template: Template) -> TransitionFn:
    """Build the transition function that maps a state and a role to the next state."""

    def transition(state: Column, role: Column) -> Column:
        next_state = lit(REJECTED_STATE)
        for source, role_targets in template.transitions.items():
            for allowed_role, target in role_targets.items():
                condition = (state == source) & (role == allowed_role)
                next_state = when(condition, target).otherwise(next_state)
        return next_state

    return transition


def _scan_states(items: Column, first: Column, transition_fn: TransitionFn) -> Column:
    """Return the state before each of ``items``, followed by the state after the last one."""
    return F.aggregate(
        items,
        array(first).cast("array<string>"),
        lambda states, item: array_append(
            states, transition_fn(element_at(states, -1), item)
        ),
    )


def _render_turn(template: Template, state: Column, turn: Column) -> Column:
    """Render a turn as an array of segments, prepending the opening in the start state."""
    fields = {
        TEXT_PLACEHOLDER: template.escape(turn["text"]),
        ROLE_PLACEHOLDER: template.escape(turn["role"]),
    }

    def render_segments(segments: tuple[Segment, ...]) -> Column:
        texts = [fields.get(text, lit(text)).alias("text") for text, _ in segments]
        loss_flags = [lit(loss).alias("loss") for _, loss in segments]
        return array(*map(struct, texts, loss_flags))

    body = render_segments(template.other_turn)
    for role, segments in template.turns.items():
        body = when(turn["role"] == role, render_segments(segments)).otherwise(body)
    opening = F.filter(
        render_segments((Segment(template.opening),)),
        lambda _: state == template.states[0],
    )
    return concat(opening, body)
