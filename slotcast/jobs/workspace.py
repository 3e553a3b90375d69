"""The working directory and settings shared by all pipeline stages."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotcast.errors import MissingColumnError, MissingInputError
from slotcast.models.params import TuningConfig
from slotcast.operators.features import get_feature_names, get_feature_schema
from slotcast.settings import (
    BUSINESS_HOURS,
    DEFAULT_SPLIT,
    PERIODS,
    Keys,
    OpeningHours,
    Period,
    SplitDates,
)
from slotcast.sources import schemas
from slotcast.sources.folders import new_folder_path, read_json, write_json
from slotcast.sources.schemas import schema
from slotcast.sources.tables import read_table

log = logging.getLogger(__name__)

STAGES = ("clean", "aggregate", "featurize", "backtest")
_PROGRESS_FILE = "progress.json"


@dataclass(frozen=True)
class Workspace:
    """Table storage and settings for a forecasting project. ``key_schema`` defines the series key.

    By default, all series share one model per period and target. Set ``per_series`` to train
    separate models for each series.
    """

    spark: SparkSession
    root: str
    key_schema: StructType = schemas.QUEUE_KEY_SCHEMA
    periods: Sequence[Period] = PERIODS
    hours: OpeningHours = BUSINESS_HOURS
    dates: SplitDates = DEFAULT_SPLIT
    per_series: bool = False
    tuning: TuningConfig = TuningConfig()

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str, **settings) -> "Workspace":
        """Create a workspace in a new subfolder of the cluster's shared folder."""
        return cls(spark, new_folder_path(spark, purpose), **settings)

    @property
    def keys(self) -> Keys:
        """The key columns that identify a series within a period."""
        return tuple(self.key_schema.names)

    @property
    def model_owner(self) -> StructType:
        """The schema of the series keys stored with models, parameters and metrics."""
        return self.key_schema if self.per_series else schemas.EMPTY_KEY_SCHEMA

    @property
    def model_keys(self) -> Keys:
        """The key columns that identify a training set."""
        return (*self.model_owner.names, "period")

    @property
    def feature_names(self) -> list[str]:
        """The feature column names across all periods."""
        return get_feature_names(self.periods)

    def path(self, table: str) -> str:
        """Return the path of a table in this workspace."""
        return f"{self.root}/{table}"

    def calls(self) -> DataFrame:
        """Read the cleaned calls, raising an error if any series key column is missing."""
        calls_df = self._output("clean", "calls", schemas.CALLS_SCHEMA)
        if missing_keys := set(self.keys) - set(
            self.finished_stages()["clean"]["columns"]
        ):
            raise MissingColumnError(
                f"The stored calls have no {', '.join(sorted(missing_keys))}."
            )
        return calls_df

    def series(self) -> DataFrame:
        """Read the stored series for all periods."""
        return self._output("aggregate", "series", schemas.SERIES_SCHEMA)

    def features(self) -> DataFrame:
        """Read the stored feature tables for all periods."""
        table_schema = schema(schemas.SERIES_SCHEMA, get_feature_schema(self.periods))
        return self._output("featurize", "features", table_schema)

    def finished_stages(self) -> dict[str, dict]:
        """Return the report of each stage that completed with the current settings."""
        return {
            name: entry["report"]
            for name, entry in self._progress().items()
            if entry["settings"] == self._settings_of(name)
        }

    def source_of(self, stage: str) -> str | None:
        """Return the fingerprint of a completed stage's external input, if any."""
        return self._progress().get(stage, {}).get("source")

    @contextmanager
    def stage(self, name: str, adopted: bool = False) -> Iterator[dict]:
        """Track a stage run, yielding a report dict for the caller to populate.

        Starting a stage invalidates all downstream stages. If ``adopted`` is set (the data was
        imported), upstream stages are invalidated too. The stage is marked complete only if the
        block succeeds. A ``source`` entry in the report is stored separately for ``source_of``.
        """
        progress = self._progress()
        valid_stages = () if adopted else STAGES[: STAGES.index(name)]
        upstream_progress = {
            key: progress[key] for key in valid_stages if key in progress
        }
        if upstream_progress != progress:
            write_json(self.spark, self.path(_PROGRESS_FILE), upstream_progress)
        report = {}
        yield report
        source = report.pop("source", None)
        entry = {
            "settings": self._settings_of(name),
            "source": source,
            "report": report,
        }
        write_json(
            self.spark, self.path(_PROGRESS_FILE), {**upstream_progress, name: entry}
        )
        log.info("Finished %s in %s: %s", name, self.root, report)

    def _progress(self) -> dict[str, dict]:
        return read_json(self.spark, self.path(_PROGRESS_FILE)) or {}

    def _settings_of(self, stage: str) -> list[str]:
        """Return the settings a stage's output depends on, including those of upstream stages."""
        settings_by_stage = {
            "aggregate": [
                self.keys,
                self.hours,
                [period.name for period in self.periods],
            ],
            "featurize": self.periods,
            "backtest": [self.dates, self.per_series, self.tuning],
        }
        lineage = STAGES[: STAGES.index(stage) + 1]
        return [
            repr(setting)
            for name in lineage
            for setting in settings_by_stage.get(name, ())
        ]

    def _output(self, stage: str, table: str, table_schema: StructType) -> DataFrame:
        error_hint = f"The {stage} stage must run first, with the same settings."
        if stage not in self.finished_stages():
            raise MissingInputError(
                f"There is no finished table at {self.path(table)}. {error_hint}"
            )
        full_schema = schema(self.key_schema, table_schema)
        stored_df = read_table(self.spark, self.path(table), full_schema, error_hint)
        return stored_df.selectExpr(*full_schema.names)
