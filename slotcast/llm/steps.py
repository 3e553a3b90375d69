"""DataFrame helpers shared by the operators: materialization, sampling and joins."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, struct, xxhash64

from slotcast.frames import aggregate, require_columns, select
from slotcast.functions.sql import CUMULATIVE_FRAME, over, quote_identifier
from slotcast.sources.folders import new_folder_path, scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

DOCUMENT_COLUMNS = "doc_id", "text", "lang", "source", "n_chars"

# With a few numeric columns, this many rows take about 30 MB as a broadcast hash table.
BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with temporary columns."""
    require_columns(docs, ["doc_id", "text"], "The documents")
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in the shared folder and reads it back.

    The tables are deleted when the context exits.
    """
    with scratch_folder(spark, purpose) as scratch_dir:
        table_ids = count()
        yield lambda df: _materialize(df, f"{scratch_dir}/{next(table_ids)}")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in the shared folder and retain it so returned results can read it."""
    return _materialize(df, new_folder_path(df.sparkSession, purpose))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has at most ``BROADCAST_ROWS`` rows.

    Larger tables use a shuffle join, where Spark can split skewed keys because both sides are
    materialized.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition input read from a few unsplittable files so that expensive work uses all cores.

    Inputs with at least as many files as there are cores are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 0 < len(df.inputFiles()) < num_cores and df.rdd.getNumPartitions() <= num_cores:
        return df.repartition(num_cores)
    return df


def compute_num_partitions(spark: SparkSession) -> int:
    """Return an explicit partition count, so AQE won't coalesce a small but CPU-heavy shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows with the lowest seeded hash of ``key``, or all rows if there are fewer.

    Rows whose hash is well above the expected cutoff are filtered out before the global sort.
    """
    uniform_hash = pmod(xxhash64(key, lit(seed)), lit(2**53)) / 2**53
    oversample_fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(uniform_hash < oversample_fraction)
        .orderBy(uniform_hash, key)
        .limit(size)
    )


def with_group_positions(
    rows: DataFrame, key: str, order: Sequence[str], store: Materializer
) -> DataFrame:
    """Add each row's zero-based ``position`` within its ``key`` group, for groups of any size.

    A window function would sort an entire group in one task. Instead, rows are range-partitioned
    with a unique id as tiebreaker and sorted in parallel, and only the per-partition counts go
    through a cumulative sum.
    """
    with_id_df = store(select(rows, "*", copy="monotonically_increasing_id()"))
    sort_exprs = [expr(sql) for sql in (key, *order, "copy")]
    partitioned_df = with_id_df.repartitionByRange(
        compute_num_partitions(rows.sparkSession), *sort_exprs
    )
    position_exprs = {
        "sort_range": "spark_partition_id()",
        "place": "monotonically_increasing_id()",
    }
    sorted_df = store(
        select(
            partitioned_df.sortWithinPartitions(*sort_exprs),
            *rows.columns,
            **position_exprs,
        )
    )

    counts_df = aggregate(
        sorted_df, [key, "sort_range"], rows="count(*)", first="min(place)"
    )
    preceding_rows_sql = (
        f"sum(rows) {over([key], 'sort_range', CUMULATIVE_FRAME)} - rows"
    )
    offsets_df = select(
        counts_df, key, "sort_range", shift=f"{preceding_rows_sql} - first"
    )
    return select(
        sorted_df.join(offsets_df, [key, "sort_range"]),
        *rows.columns,
        position="place + shift",
    )


def text_version_hash() -> Column:
    """Return a ``version`` hash that distinguishes rows with the same ``doc_id`` but different text."""
    return F.hash("text").alias("version")


def apply_edits(
    docs: DataFrame, edits: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Left join ``edits`` on ``doc_id`` and ``version``, and rewrite each document with ``edit_fn``.

    ``edit_fn`` takes the text and the matching edit row (null if unmatched) and returns a struct.
    Its fields are added as columns, overwriting any with the same names.
    """
    temp_col = unique_column_name(docs)
    edit_struct = col(temp_col)
    join_condition = (col("doc_id") == edit_struct["doc_id"]) & (
        text_version_hash() == edit_struct["version"]
    )
    joined_df = docs.join(
        edits.select(struct("*").alias(temp_col)), join_condition, "left"
    )
    edited_df = joined_df.withColumn(
        temp_col, edit_fn(col("text").cast("string"), edit_struct)
    )
    fields = edited_df.schema[temp_col].dataType.names
    return edited_df.withColumns({field: edit_struct[field] for field in fields}).drop(
        temp_col
    )


def apply_preserving_columns(
    docs: DataFrame, transform_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform_fn`` and return only the original columns of ``docs``.

    Columns outside ``DOCUMENT_COLUMNS`` are packed into a struct so they can't be overwritten.
    """
    temp_col = unique_column_name(docs)
    document_cols = [column for column in docs.columns if column in DOCUMENT_COLUMNS]
    passthrough_cols = [
        col(quote_identifier(column))
        for column in docs.columns
        if column not in document_cols
    ]
    result_df = transform_fn(
        docs.select(*document_cols, struct(*passthrough_cols).alias(temp_col))
    )
    return result_df.select(
        *(c if c in document_cols else col(temp_col)[c].alias(c) for c in docs.columns)
    )


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    Shuffle files are cleaned up immediately, since they are no longer needed for fault recovery.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
