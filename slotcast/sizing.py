"""Scale partition counts with row counts so that the data per task stays bounded."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Approximate maximum rows sorted or grouped per task. This many fit in memory even as feature rows.
ROWS_PER_TASK = 500_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override the session's configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return the partition count for ``rows`` rows, at least the session's shuffle partitions."""
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), math.ceil(rows / ROWS_PER_TASK)
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a stored table for grouping by high-cardinality ``keys``. Triggers one count.

    Partial aggregation before the shuffle would hold nearly an entire input split in memory.
    """
    return df.repartition(estimate_num_partitions(df.sparkSession, df.count()), *keys)


def scale_parallelism(spark: SparkSession, rows: int) -> AbstractContextManager:
    """Return a context manager that scales scan and shuffle parallelism for ``rows`` rows."""
    num_partitions = estimate_num_partitions(spark, rows)
    overrides = {
        _SHUFFLE_PARTITIONS_KEY: num_partitions,
        "spark.sql.files.minPartitionNum": num_partitions,
        # AQE coalesces partitions by compressed size, but rows are several times larger in memory.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return override_spark_conf(
        spark, overrides if num_partitions > estimate_num_partitions(spark, 0) else {}
    )
