"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_data_dir, table

# Intermediate and output column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "version digest line line_no first key bucket component size path leaf tokens draw epoch score "
    "predicted n_lines n_near removed_bytes piece_ids shard cell rank part states _work0 a.b"
).split()


def make_words(count: int, seed: int) -> list[str]:
    """Return ``count`` random words. Each seed produces a different sequence."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def make_text(count: int, seed: int) -> str:
    """Return a random text of ``count`` words."""
    return " ".join(make_words(count, seed))


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with at most three partitions."""
    return table(spark, "doc_id long, text string", rows).coalesce(3)


def with_conflicting_columns(frame: DataFrame) -> DataFrame:
    """Add a column with the literal value 'mine' for each name in ``CONFLICTING_COLUMNS``."""
    return frame.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def generate_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    """Return the rows of a generated table as dicts."""
    return pq.read_table(f"{get_data_dir(scale)}/{name}.parquet").to_pylist()
