"""Chronological splits. Features are built first, so a row may use values of an earlier split."""

from pyspark.sql import DataFrame

from slotcast.frames import aggregate, select, union_all
from slotcast.functions.sql import literal
from slotcast.settings import DEFAULT_SPLIT, Keys, SplitDates

# Predicates on the ``split`` column. For pushdown on a stored table, use the filter functions below.
IS_FIT = "split = 'fit'"
IS_VALIDATION = "split = 'validation'"
IS_TRAIN = "split IN ('fit', 'validation')"
IS_TEST = "split = 'test'"


def with_split(rows: DataFrame, dates: SplitDates = DEFAULT_SPLIT) -> DataFrame:
    """Add ``split``: 'fit', 'validation', 'test' or 'unused'. Upper bounds are exclusive."""
    split = f"""CASE
        WHEN interval_start < {literal(dates.validation_start)} THEN 'fit'
        WHEN interval_start < {literal(dates.test_start)} THEN 'validation'
        WHEN interval_start < {literal(dates.test_end)} THEN 'test'
        ELSE 'unused' END"""
    return select(rows, "*", split=split)


def filter_train_rows(rows: DataFrame, dates: SplitDates = DEFAULT_SPLIT) -> DataFrame:
    """Return the fit and validation rows that train a final model; the filter is pushed down."""
    return rows.filter(f"interval_start < {literal(dates.test_start)}")


def filter_validation_rows(
    rows: DataFrame, dates: SplitDates = DEFAULT_SPLIT
) -> DataFrame:
    """Return the validation rows used to compare candidates."""
    return filter_train_rows(rows, dates).filter(
        f"interval_start >= {literal(dates.validation_start)}"
    )


def filter_test_rows(rows: DataFrame, dates: SplitDates = DEFAULT_SPLIT) -> DataFrame:
    """Return the rows in the test split."""
    start = literal(dates.test_start)
    end = literal(dates.test_end)
    return rows.filter(f"interval_start >= {start} AND interval_start < {end}")


def filter_train_and_test_rows(
    rows: DataFrame, dates: SplitDates = DEFAULT_SPLIT
) -> DataFrame:
    """Return the rows that train or score a final model, with a ``split`` of 'train' or 'test'."""
    filtered = rows.filter(f"interval_start < {literal(dates.test_end)}")
    split = f"IF(interval_start < {literal(dates.test_start)}, 'train', 'test')"
    return select(filtered, "*", split=split)


def compute_split_sizes(
    rows: DataFrame, keys: Keys, series: DataFrame | None = None
) -> DataFrame:
    """Count rows per split for each group, and flag whether it is ``ready`` for a backtest.

    If the source ``series`` is given, groups with no remaining rows are also included.
    """
    split_labels = select(rows, *keys, "split")
    if series is not None:
        split_labels = union_all(split_labels, select(series, *keys))
    sizes = aggregate(
        split_labels,
        keys,
        fit_rows=f"count_if({IS_FIT})",
        validation_rows=f"count_if({IS_VALIDATION})",
        train_rows=f"count_if({IS_TRAIN})",
        test_rows=f"count_if({IS_TEST})",
        unused_rows="count_if(split = 'unused')",
    )
    return select(sizes, "*", ready="least(fit_rows, validation_rows, test_rows) > 0")
