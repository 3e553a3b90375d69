"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from slotcast.plans import (
    backtests,
    baselines,
    calls,
    features,
    models,
    reports,
    runs,
    series,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        calls,
        series,
        features,
        baselines,
        backtests,
        models,
        runs,
        reports,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
