"""Restart-safe updates of Parquet tables, for incremental loads and streaming batches.

Each update has an increasing revision number, such as a batch id, and writes its own folder. It is
committed only once its marker exists in ``_applied``. Readers therefore never see a partial update,
an interrupted update is simply rewritten, and a duplicate is ignored. Committed folders are
immutable. Folders not listed in the two latest markers are deleted by the run that wrote them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from heapq import nlargest
from itertools import chain, combinations, pairwise, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotcast.errors import DataCheckError
from slotcast.frames import (
    aggregate,
    cached,
    null_safe_join,
    observe,
    select,
    top_n_per_group,
    union_all,
)
from slotcast.functions.times import to_date, trunc_to_week
from slotcast.settings import Keys
from slotcast.sources.folders import FolderTracker, list_names, read_json, write_json
from slotcast.sources.schemas import LONG, schema
from slotcast.sources.tables import empty_table, write_table

# Number of upsert folders in the same size tier that triggers their compaction into one.
FOLDERS_PER_MERGE = 8
# Maximum number of time ranges in a lookup filter; beyond this, ranges are merged across gaps.
MAX_RANGES_PER_LOOKUP = 16

_WEEK = timedelta(days=7)


@dataclass
class _VersionedTable:
    spark: SparkSession
    path: str
    schema: StructType

    def __post_init__(self):
        self._own = FolderTracker(self.spark)

    def is_applied(self, revision: int) -> bool:
        """Return whether the revision has been committed."""
        return self._marker_of(revision) is not None

    def _marker_of(self, revision: int | None) -> dict | None:
        return read_json(self.spark, f"{self.path}/_applied/{revision}")

    def _marker(self, before: int | None = None) -> dict:
        """Return the latest commit marker, using the ``_latest`` hint to avoid a full listing."""
        hint = read_json(self.spark, f"{self.path}/_latest")
        revisions = (
            hint["revisions"]
            if hint
            else list_names(self.spark, f"{self.path}/_applied")
        )
        markers = map(self._marker_of, sorted(map(int, revisions), reverse=True))
        marker = next(filter(None, markers), None)
        while marker and before is not None and marker["folders"][-1] >= before:
            marker = self._marker_of(marker["previous"])
        return marker or {"folders": []}

    def _scan(self, folders: Sequence[int]) -> DataFrame:
        stored_schema = schema(self.schema, revision=LONG)
        if not folders:
            return empty_table(self.spark, stored_schema)
        reader = self.spark.read.schema(stored_schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, folders))

    def _folder(self, revision: int) -> str:
        return f"{self.path}/revision={revision}"

    def _write(self, revision: int, rows: DataFrame, *partition_by: str) -> None:
        if any(folder > revision for folder in self._marker()["folders"]):
            raise DataCheckError(
                f"{self.path} already holds a revision later than {revision}."
            )
        self._own.claim(self._folder(revision))
        write_table(rows, self._folder(revision), *partition_by)

    def _mark(self, revision: int, **marker) -> None:
        previous_folders = self._marker()["folders"]
        previous = previous_folders[-1:]
        write_json(
            self.spark, f"{self.path}/_latest", {"revisions": [*previous, revision]}
        )
        marker["previous"] = max(previous, default=None)
        write_json(self.spark, f"{self.path}/_applied/{revision}", marker)
        self._own.remove_all_but(
            map(self._folder, [*previous_folders, *marker["folders"]])
        )


class SnapshotTable(_VersionedTable):
    """A table that each revision fully overwrites. Intended for state that doesn't grow over time."""

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or those just before a revision. Empty until the first commit."""
        return self._scan(self._marker(before)["folders"]).drop("revision")

    def note(self, before: int | None = None) -> dict:
        """Return the metadata saved with the revision that ``read`` would return."""
        return self._marker(before).get("note", {})

    def replace(self, revision: int, rows: DataFrame, note: dict | None = None) -> None:
        """Overwrite the table with ``rows``, unless the revision is already committed."""
        if not self.is_applied(revision):
            self._write(revision, select(rows, *self.schema.names))
            self._mark(revision, folders=[revision], note=note or {})


@dataclass
class KeyedTable(_VersionedTable):
    """A merge-on-read table that returns the latest row for each ``keys`` and ``time``.

    An upsert writes only its input rows, sorted by time, and records their date range.
    A lookup reads only the folders, and the Parquet pages within them, that overlap its weeks.
    Set ``distinct_upserts`` if each upsert is unique on keys and time. Reads then deduplicate only
    the dates covered by more than one upsert.
    """

    keys: Keys
    time: str = "interval_start"
    partition_by: Keys = ()
    distinct_upserts: bool = False

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or those just before a revision. Empty until the first commit."""
        marker = self._marker(before)
        versions_df = self._scan(marker["folders"])
        if not self.distinct_upserts:
            return self._newest(versions_df)
        overlap_filters = starmap(self._on_days, _find_overlaps(marker.get("days", ())))
        needs_dedup = " OR ".join([f"{self.time} IS NULL", *overlap_filters])
        unique_df = select(
            versions_df.filter(f"NOT ({needs_dedup})"), *self.schema.names
        )
        return union_all(unique_df, self._newest(versions_df.filter(needs_dedup)))

    def lookup(
        self,
        wanted: DataFrame,
        before: int | None = None,
        span: Callable[[str], str] | None = None,
    ) -> DataFrame:
        """Return the stored rows that match ``wanted`` on keys and time. Cache ``wanted`` first.

        With a ``span`` such as ``to_date`` or ``trunc_to_week``, times are truncated before matching.
        """
        marker = self._marker(before)
        date_ranges = self._stretches(wanted) if marker["folders"] else []
        folders = [
            folder
            for folder, days in zip(marker["folders"], marker.get("days", ()))
            if days
            and any(
                str(start) <= days[1] and days[0] < str(end)
                for start, end in date_ranges
            )
        ]
        if not folders:
            return empty_table(self.spark, self.schema)
        candidates_df = self._scan(folders).filter(
            " OR ".join(starmap(self._between, date_ranges))
        )
        time_key = span(self.time) if span else self.time
        matched_df = null_safe_join(
            select(candidates_df, "*", _when=time_key),
            select(wanted, *self.keys, _when=time_key),
            [*self.keys, "_when"],
            "left_semi",
        )
        return self._newest(matched_df)

    def upsert(self, revision: int, rows: DataFrame) -> None:
        """Insert or replace ``rows`` by keys and time, unless the revision is already committed."""
        if self.is_applied(revision):
            return
        marker = self._marker()
        num_upserts = marker.get("upserts", 0) + 1
        num_retained = len(marker["folders"]) - _num_folders_to_compact(num_upserts)
        rows = select(rows, *self.schema.names)
        if folders_to_compact := marker["folders"][num_retained:]:
            new_df = select(rows, "*", revision=str(revision))
            rows = self._newest(union_all(self._scan(folders_to_compact), new_df))

        day = to_date(self.time)
        observed_df, date_bounds = observe(
            rows, first=f"string(min({day}))", last=f"string(max({day}))"
        )
        sorted_df = observed_df.sortWithinPartitions(*self.partition_by, self.time)
        self._write(revision, sorted_df, *self.partition_by)
        self._mark(
            revision,
            folders=[*marker["folders"][:num_retained], revision],
            days=[
                *marker.get("days", ())[:num_retained],
                list(filter(None, date_bounds.get.values())),
            ],
            upserts=num_upserts,
        )

    def accumulate(
        self, revision: int, increments_df: DataFrame, **derived_columns: str
    ) -> None:
        """Add each non-key column to its stored total, then recompute ``derived_columns``."""
        if self.is_applied(revision):
            return
        group_keys = [*self.keys, self.time]
        sum_exprs = {
            name: f"sum({name})"
            for name in increments_df.columns
            if name not in group_keys
        }
        with cached(increments_df):
            totals_df = aggregate(
                union_all(increments_df, self.lookup(increments_df)),
                group_keys,
                **sum_exprs,
            )
            self.upsert(revision, select(totals_df, "*", **derived_columns))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_df = top_n_per_group(
            versions_df, [*self.keys, self.time], "revision DESC", 1
        )
        return select(latest_df, *self.schema.names)

    def _stretches(self, wanted: DataFrame) -> list[tuple[date, date]]:
        """Return a few date ranges covering the weeks in ``wanted``, split at the largest gaps."""
        weeks = sorted(
            week
            for (week,) in select(wanted, trunc_to_week(self.time)).distinct().collect()
        )
        gaps = [(a + _WEEK, b) for a, b in pairwise(weeks) if b - a > _WEEK]
        largest_gaps = nlargest(
            MAX_RANGES_PER_LOOKUP - 1, gaps, key=lambda gap: gap[1] - gap[0]
        )
        bounds = (
            sorted([weeks[0], *chain(*largest_gaps), weeks[-1] + _WEEK])
            if weeks
            else []
        )
        return list(zip(bounds[::2], bounds[1::2]))

    def _between(self, start: date, end: date) -> str:
        sql_type = self.schema[self.time].dataType.simpleString()
        return f"({self.time} >= {sql_type} '{start}' AND {self.time} < {sql_type} '{end}')"

    def _on_days(self, first: str, last: str) -> str:
        return f"{to_date(self.time)} BETWEEN DATE '{first}' AND DATE '{last}'"


def _find_overlaps(date_ranges: Sequence[Sequence[str]]) -> set[tuple[str, str]]:
    """Return the first and last date of each pairwise intersection of the ranges."""

    def sort_key(day: str) -> tuple[int, str]:
        return int(day[:-6]), day[-5:]

    pairs = combinations(filter(None, date_ranges), 2)
    intersections = {
        (max(a[0], b[0], key=sort_key), min(a[1], b[1], key=sort_key)) for a, b in pairs
    }
    return {
        (first, last)
        for first, last in intersections
        if sort_key(first) <= sort_key(last)
    }


def _num_folders_to_compact(upserts: int) -> int:
    """Return how many of the latest folders the n-th upsert merges under tiered compaction."""
    num_folders = 0
    while upserts % FOLDERS_PER_MERGE == 0:
        num_folders += FOLDERS_PER_MERGE - 1
        upserts //= FOLDERS_PER_MERGE
    return num_folders
