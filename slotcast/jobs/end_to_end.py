"""End-to-end pipeline from a raw call log to the backtest error metrics."""

import logging

from pyspark.sql import DataFrame

from slotcast.jobs import prepare
from slotcast.jobs.backtest import Backtest

log = logging.getLogger(__name__)


def run_all(
    raw_df: DataFrame, settings_df: DataFrame, backtest: Backtest, resume: bool = True
) -> DataFrame:
    """Clean, aggregate, featurize and backtest in the backtest's workspace; return the metrics.

    Each stage reads the previous stage's stored output. With ``resume``, stages completed by an
    earlier run are skipped unless the log or the search spaces have changed. Change detection
    costs one scan of the log. This is a no-op if none of the requested periods is recognized.
    """
    workspace = backtest.workspace
    stages = {
        "clean": lambda: prepare.clean(raw_df, workspace),
        "aggregate": lambda: prepare.aggregate_calls(workspace.calls(), workspace),
        "featurize": lambda: prepare.featurize(workspace),
    }
    if backtest.periods:
        resume = resume and prepare.is_cleaned(raw_df, workspace)
        for name, run_stage in stages.items():
            if resume and name in workspace.finished_stages():
                log.info("Skipping %s, which is finished.", name)
            else:
                run_stage()
    if not backtest.is_finished(settings_df):
        backtest.run(settings_df)
    return backtest.metrics()
