"""DataFrame helpers that take SQL expressions as keyword arguments."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from slotcast.errors import MissingColumnError
from slotcast.functions.sql import alias_expressions, over, quote_identifier
from slotcast.settings import Keys


def select(frame: DataFrame, /, *columns: str, **named_exprs: str) -> DataFrame:
    """Select ``columns`` followed by ``named_exprs``, each aliased to its keyword."""
    return frame.selectExpr(*columns, *alias_expressions(named_exprs))


def with_columns(frame: DataFrame, /, **named_exprs: str) -> DataFrame:
    """Add or replace columns."""
    return frame.withColumns({name: F.expr(expr) for name, expr in named_exprs.items()})


def aggregate(frame: DataFrame, by: Iterable[str], /, **agg_exprs: str) -> DataFrame:
    """Group by columns or ``expression AS name`` terms and compute ``agg_exprs``."""
    return frame.groupBy(*map(F.expr, by)).agg(
        *map(F.expr, alias_expressions(agg_exprs))
    )


def with_columns_no_pushdown(frame: DataFrame, /, **named_exprs: str) -> DataFrame:
    """Add expensive columns without letting predicate pushdown re-evaluate them.

    Spark inlines a projected expression into every filter that references it. Generator output
    is not inlined, so the columns are produced by a single-row generator.
    """
    return frame.selectExpr(
        "*", f"inline(array(struct({', '.join(alias_expressions(named_exprs))})))"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe key equality, since null is a valid queue key."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def cogroup(left: DataFrame, right: DataFrame, keys: Keys) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``keys``, avoiding ambiguous columns if they share lineage."""
    aliased_right = select(right, **{name: name for name in right.columns})
    return left.groupBy(*keys).cogroup(aliased_right.groupBy(*keys))


def union_all(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def top_n_per_group(frame: DataFrame, keys: Keys, order_by: str, n: int) -> DataFrame:
    """Return the first ``n`` rows per group by ``order_by``, with a 1-based ``position`` column.

    For ``n`` up to 1,000, Spark applies the limit before the shuffle, so skewed groups are safe.
    """
    ranked_df = select(frame, "*", position=f"row_number() {over(keys, order_by)}")
    return ranked_df.where(f"position <= {n}")


def observe(frame: DataFrame, /, **agg_exprs: str) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that Spark collects during the next action, with no extra scan."""
    observation = Observation()
    return (
        frame.observe(observation, *map(F.expr, alias_expressions(agg_exprs))),
        observation,
    )


def fingerprint_agg(columns: Iterable[str]) -> str:
    """Build an aggregate expression for a checksum of ``columns`` that ignores row order."""
    hash_inputs = (f"{name}, {name} IS NULL" for name in map(quote_identifier, columns))
    return f"concat_ws(':', count(*), sum(xxhash64({', '.join(hash_inputs)}) DIV {1 << 32}))"


def compute_fingerprint(frame: DataFrame) -> str:
    """Evaluate ``fingerprint_agg`` over all columns. Triggers one scan."""
    return aggregate(frame, (), found=fingerprint_agg(frame.columns)).first().found


def require_columns(frame: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnError`` listing any ``required`` columns missing from ``frame``."""
    present = {column.lower() for column in frame.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks required columns: {', '.join(missing)}."
        )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` to executor memory or disk, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
