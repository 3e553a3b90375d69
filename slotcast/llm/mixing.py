"""Mix sources to target weights by hierarchical budgeting, using only DataFrame operations.

Documents are grouped into a tree, by default by domain, language and source; a node is identified
by its ``path`` from the root. Capacities are aggregated bottom-up and the token budget is allocated
top-down. A node's shortfall is redistributed to its siblings by weight. Only the shortfall that the
siblings together can't cover propagates to the parent, and is redistributed to its siblings in
turn.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    conv,
    explode,
    expr,
    least,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from slotcast.errors import ConfigurationError
from slotcast.frames import aggregate, with_columns_no_pushdown, require_columns, select
from slotcast.functions.sql import CUMULATIVE_FRAME, literal, over, quote_identifier
from slotcast.llm.steps import Materializer, keep, scratch_tables, unique_column_name

WILDCARD = "*"
WORD_COUNT = r"regexp_count(text, '\\S+')"

# Weights are scaled to integer millionths so that budget arithmetic is exact.
_WEIGHT_SCALE = 1_000_000
_SHUFFLE_KEY_RANGE = 16**15
# Limits skew: a salted join key holds at most about 1 / _NUM_KEY_BUCKETS of the documents.
_NUM_KEY_BUCKETS = 4096


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling a weighted mixture from a corpus.

    ``levels`` are the columns that define the tree. ``weights`` maps node paths to weights
    relative to their siblings, rounded to six decimals. Unlisted nodes default to 1, and 0 excludes
    a subtree. A path may contain ``WILDCARD``; the match with the fewest wildcards applies.

    The budget is ``total_tokens`` if set, otherwise ``share`` of the corpus's tokens. No source is
    read more than ``max_epochs`` times. ``tokens`` is a SQL expression for a document's size, such
    as the name of a token count column.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    levels: tuple[str, ...] = ("domain", "lang", "source")
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    tokens: str = WORD_COUNT
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            *self.weights.values(),
            self.total_tokens or 0,
            self.share,
            self.max_epochs,
        )
        if not all(0 <= value < math.inf for value in values):
            raise ConfigurationError(
                "Weights, budgets and epochs must be finite and not negative."
            )
        if not self.levels or not all(
            0 < len(path) <= len(self.levels) for path in self.weights
        ):
            raise ConfigurationError(
                f"Each weight needs a path into the levels {self.levels}."
            )

    def weight_at(self, depth: int) -> str:
        """Return SQL for the weight of the node on ``path`` at ``depth`` (1-based)."""
        paths = sorted(
            (p for p in self.weights if len(p) == depth),
            key=lambda p: p.count(WILDCARD),
        )
        cases = ["WHEN false THEN 0"]
        for path in paths:
            conditions = [
                f"path[{i}] <=> {literal(name)}"
                for i, name in enumerate(path)
                if name != WILDCARD
            ]
            scaled_weight = round(self.weights[path] * _WEIGHT_SCALE)
            cases.append(
                f"WHEN {' AND '.join(conditions) or 'true'} THEN {scaled_weight}"
            )
        return f"CAST(CASE {' '.join(cases)} ELSE {_WEIGHT_SCALE} END AS DECIMAL(18))"


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Sample ``docs`` according to ``mixture``, returning one row per use of a document.

    A leaf's documents are concatenated across epochs, each epoch in its own seeded shuffle order,
    and the leaf's budget selects a prefix of those tokens. Four columns are added, replacing any
    with the same names: ``epoch`` (0-based), ``draw`` (the sort key within the epoch), ``n_tokens``
    and ``tokens_used``. ``tokens_used`` is less than ``n_tokens`` only for the document that
    exhausts the budget, whose text is not truncated, so it sums exactly to each leaf's budget.

    A null level value is treated as a regular node. Documents with no tokens, such as null and
    empty texts, are never sampled. Rows in a leaf with duplicate or null ids tie and are selected
    together, which can exceed the budget. Empty input returns an empty result.
    """
    with scratch_tables(docs.sparkSession, "mixing") as materialize:
        doc_sizes = _compute_document_sizes(docs, mixture, materialize)
        cutoffs = keep(
            _compute_epoch_cutoffs(
                doc_sizes,
                _allocate_budgets(doc_sizes, mixture, materialize),
                mixture,
                materialize,
            ),
            "mixture",
        )

    leaf_col = unique_column_name(docs)
    leaf = col(leaf_col)
    with_leaf = _salted_join_leaves(docs, _leaf_path(mixture), cutoffs, leaf_col)
    size_col = unique_column_name(with_leaf)
    in_partial_epoch = _shuffle_key(mixture, leaf["full_epochs"]) <= leaf["last_draw"]
    num_epochs = leaf["full_epochs"] + in_partial_epoch.cast("int")
    with_size = with_columns_no_pushdown(
        with_leaf.filter(num_epochs > 0), **{size_col: f"bigint({mixture.tokens})"}
    )
    sampled = with_size.filter(col(size_col) > 0)
    exploded = sampled.withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))

    shuffle_key = _shuffle_key(mixture, col("epoch"))
    is_last = (col("epoch") == leaf["full_epochs"]) & (shuffle_key == leaf["last_draw"])
    tokens_used = least(size_col, when(is_last, leaf["last_tokens"]))
    new_columns = {
        "draw": shuffle_key,
        "n_tokens": col(size_col),
        "tokens_used": tokens_used,
    }
    return exploded.withColumns(new_columns).drop(leaf_col, size_col)


def compute_leaf_budgets(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each leaf's ``path``, ``documents`` count, token ``supply`` and token ``budget``."""
    with scratch_tables(docs.sparkSession, "mixing") as materialize:
        return keep(
            _allocate_budgets(
                _compute_document_sizes(docs, mixture, materialize),
                mixture,
                materialize,
            ),
            "leaf-budgets",
        )


def _leaf_path(mixture: Mixture) -> Column:
    return array(
        *(col(quote_identifier(level)).cast("string") for level in mixture.levels)
    )


def _shuffle_key(mixture: Mixture, epoch: Column) -> Column:
    """Return a document's sort key within an epoch, in ``[0, _SHUFFLE_KEY_RANGE)``.

    Uses MD5 so that other tools can reproduce the order.
    """
    key = concat_ws(":", lit(mixture.seed), epoch, "doc_id")
    return conv(substring(md5(key), 1, 15), 16, 10).cast("long")


def _salted_join_leaves(
    rows: DataFrame, path: Column, leaves: DataFrame, leaf_col: str
) -> DataFrame:
    """Join ``rows`` to ``leaves`` on ``path``, adding the matching leaf as the struct ``leaf_col``.

    Each leaf's join key is salted into ``salts`` buckets, so a skewed source is spread over many
    tasks when ``leaves`` is too large to broadcast. Fewer than ``_NUM_KEY_BUCKETS`` leaves can have
    multiple salts, so those are safe to broadcast.
    """
    leaf = col(leaf_col)
    skewed_leaves = leaves.filter("salts > 1").select(
        struct("path", "salts").alias(leaf_col)
    )
    with_salt_counts = rows.join(broadcast(skewed_leaves), path == leaf["path"], "left")
    salt_col = unique_column_name(with_salt_counts)
    row_salt = pmod(xxhash64("doc_id"), coalesce(leaf["salts"], lit(1)))
    salted = with_salt_counts.withColumn(salt_col, row_salt).drop(leaf_col)

    replicated_leaves = select(leaves, "*", salt="explode(sequence(0L, salts - 1))")
    join_condition = (path == leaf["path"]) & (col(salt_col) == leaf["salt"])
    return salted.join(
        replicated_leaves.select(struct("*").alias(leaf_col)), join_condition
    ).drop(salt_col)


def _compute_document_sizes(
    docs: DataFrame, mixture: Mixture, materialize: Materializer
) -> DataFrame:
    require_columns(docs, ["doc_id", *mixture.levels], "The documents")
    tokens = expr(mixture.tokens).cast("long")
    doc_sizes = docs.select(
        "doc_id", _leaf_path(mixture).alias("path"), tokens.alias("tokens")
    )
    return materialize(doc_sizes).filter("tokens > 0")


def _allocate_budgets(
    doc_sizes: DataFrame, mixture: Mixture, materialize: Materializer
) -> DataFrame:
    depths = range(1, len(mixture.levels) + 1)
    is_included = " AND ".join(f"{mixture.weight_at(depth)} > 0" for depth in depths)
    leaves = select(
        materialize(
            aggregate(doc_sizes, ["path"], documents="count(*)", supply="sum(tokens)")
        ),
        "*",
        capacity=f"IF({is_included}, bigint(supply * {mixture.max_epochs:.9f}), 0)",
    )
    total_tokens = mixture.total_tokens
    budgets = aggregate(
        leaves,
        ["slice(path, 1, 0) AS path"],
        budget=(
            f"bigint(sum(supply) * {mixture.share:.9f})"
            if total_tokens is None
            else f"{total_tokens}L"
        ),
    )
    for depth in depths:
        nodes = aggregate(
            leaves, [f"slice(path, 1, {depth}) AS path"], capacity="sum(capacity)"
        )
        children = select(
            nodes.filter("capacity > 0"),
            "*",
            parent=f"slice(path, 1, {depth - 1})",
            weight=mixture.weight_at(depth),
        )
        budgets = _allocate_to_children(
            children.join(budgets.withColumnRenamed("path", "parent"), "parent")
        )
    leaf_budgets = leaves.join(budgets, "path", "left")
    return select(
        leaf_budgets, "path", "documents", "supply", budget="coalesce(budget, 0)"
    )


def _allocate_to_children(children: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` by ``weight``, capping each child at its ``capacity``.

    Sorting by capacity per unit of weight puts the capped children first, so running sums identify
    them without iterating. The remaining shares use cumulative rounding so that they sum exactly.
    """
    running_window = over(
        ["parent"], "double(capacity) / double(weight), path", CUMULATIVE_FRAME
    )
    parent_window = over(["parent"])
    remaining_budget = f"budget - sum(capacity) {running_window} + capacity"
    remaining_weight = (
        f"sum(weight) {parent_window} - sum(weight) {running_window} + weight"
    )
    flagged = select(
        children,
        "*",
        short=f"capacity * ({remaining_weight}) <= ({remaining_budget}) * weight",
    )
    with_totals = select(
        flagged,
        "*",
        rest=f"budget - sum(IF(short, capacity, 0)) {parent_window}",
        reached=f"sum(IF(short, 0, weight)) {running_window}",
        whole=f"sum(IF(short, 0, weight)) {parent_window}",
    )
    share = "rest * reached div whole - rest * (reached - weight) div whole"
    return select(with_totals, "path", budget=f"IF(short, capacity, {share})")


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame,
    budgets: DataFrame,
    mixture: Mixture,
    materialize: Materializer,
) -> DataFrame:
    """Return each leaf's ``full_epochs`` and partial-epoch cutoff (``last_draw``, ``last_tokens``).

    To avoid sorting an entire leaf, the shuffle keys of its n documents are bucketed into about
    sqrt(n) ranges. Running sums over the range totals find the range where the budget is exhausted,
    and running sums within that range find the document.
    """
    leaves = materialize(
        select(
            budgets,
            "path",
            leaf="monotonically_increasing_id()",
            full_epochs="int(budget div supply)",
            wanted="budget % supply",
            range_width=f"{_SHUFFLE_KEY_RANGE} div ceil(sqrt(documents))",
            salts=f"ceil(documents / {1 + doc_sizes.count() // _NUM_KEY_BUCKETS})",
        )
    )
    with_leaf = _salted_join_leaves(doc_sizes, col("path"), leaves, "own").select(
        "doc_id", "tokens", "own.*"
    )
    with_shuffle_key = with_leaf.withColumn(
        "draw", _shuffle_key(mixture, col("full_epochs"))
    )
    bucketed = select(
        with_shuffle_key,
        "leaf",
        "wanted",
        "draw",
        "tokens",
        draw_range="draw div range_width",
    )
    last_range = materialize(_find_budget_boundary(bucketed, "draw_range"))
    in_last_range = bucketed.drop("wanted").join(last_range, ["leaf", "draw_range"])
    cutoffs = leaves.drop("wanted").join(
        _find_budget_boundary(in_last_range, "draw"), "leaf", "left"
    )
    cutoff_columns = {"last_draw": "coalesce(draw, -1)", "last_tokens": "wanted"}
    return select(cutoffs, "path", "salts", "full_epochs", **cutoff_columns)


def _find_budget_boundary(rows: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's running token total reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from the rows with that value.
    """
    totals = aggregate(rows, ["leaf", "wanted", order_col], tokens="sum(tokens)")
    preceding_tokens = (
        f"sum(tokens) {over(['leaf'], order_col, CUMULATIVE_FRAME)} - tokens"
    )
    remaining = select(
        totals, "leaf", order_col, "tokens", wanted=f"wanted - ({preceding_tokens})"
    )
    return remaining.filter("wanted BETWEEN 1 AND tokens").drop("tokens")
