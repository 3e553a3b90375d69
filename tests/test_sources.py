"""Tests for table reads, writes and atomic updates."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from slotcast.errors import ConfigurationError, DataCheckError, MissingInputError
from slotcast.plans import reports, runs
from slotcast.settings import EIGHT_HOURS, HOUR
from slotcast.sources import revisions
from slotcast.sources.folders import make_folder, scratch_folder, get_shared_folder
from slotcast.sources.revisions import KeyedTable, SnapshotTable
from slotcast.sources.schemas import (
    INPUT_SCHEMAS,
    QUEUE_KEY_SCHEMA,
    SERIES_SCHEMA,
    schema,
)
from slotcast.sources.tables import overwrite_period_partitions, write_table
from tests.support import (
    parse_timestamp,
    collect_sorted_rows,
    interrupt_before_commit_marker,
    table,
)

QUEUE_SERIES_SCHEMA = schema(QUEUE_KEY_SCHEMA, SERIES_SCHEMA)
JUNE = parse_timestamp("2023-06-05 09:00")
JULY = parse_timestamp("2023-07-17 09:00")


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "keyed"), INPUT_SCHEMAS["slot_history"], ["queue_id"]
    )


def slots(spark, *rows):
    return table(spark, "slot_history", rows)


def get_scanned_partitions(df):
    return {Path(file).parent.name for file in df.inputFiles()}


def test_overwrite_affects_only_selected_partitions_and_clears_those_without_rows(
    spark, tmp_path
):
    path = str(tmp_path / "results")
    schema_ddl = "period string, run long"
    write_table(
        table(spark, schema_ddl, [("1h", 1), ("4h", 1), ("8h", 1)]), path, "period"
    )
    overwrite_period_partitions(
        table(spark, schema_ddl, [("1h", 2), ("4h", 2)]), path, [HOUR, EIGHT_HOURS]
    )
    assert collect_sorted_rows(spark.read.parquet(path), "period", "run") == [
        ("1h", 2),
        ("4h", 1),
    ]


def test_queries_handle_missing_result_tables(spark, tmp_path):
    runs_df = table(spark, "backtest_runs", [(1, 1, JULY, ["1h"])])
    runs_df.write.parquet(str(tmp_path / "backtest_runs.parquet"))
    assert runs.cached_volume_params(spark, str(tmp_path)).isEmpty()
    assert collect_sorted_rows(runs.result_file_audit(spark, str(tmp_path))) == [
        (1, "1h", 0, 0, 0, "missing")
    ]
    with pytest.raises(MissingInputError, match="backtest must run first"):
        reports.results_summary_report(spark, str(tmp_path))


def test_upsert_replaces_matching_keys_and_is_idempotent(spark, keyed):
    keyed.upsert(1, slots(spark, (None, JUNE, 1, None), (1, JULY, 1, None)))
    keyed.upsert(5, slots(spark, (None, JUNE, 2, None)))
    keyed.upsert(5, slots(spark, (None, JUNE, 3, None)))
    assert collect_sorted_rows(keyed.read(), "queue_id", "volume") == [
        (None, 2),
        (1, 1),
    ]
    assert collect_sorted_rows(keyed.read(before=5), "queue_id", "volume") == [
        (None, 1),
        (1, 1),
    ]
    with pytest.raises(DataCheckError):
        keyed.upsert(3, slots(spark))


def test_uncommitted_update_is_not_visible_and_can_be_retried(spark, keyed):
    increments_df = slots(spark, (1, JULY, 10, None)).drop("aht")
    keyed.accumulate(0, increments_df, aht="volume / 2")
    with interrupt_before_commit_marker(keyed.path):
        keyed.accumulate(1, increments_df, aht="volume / 2")
    Path(keyed.path, "_applied", "1").write_text('{"folders": [0,')
    assert collect_sorted_rows(keyed.read()) == [(1, JULY, 10, 5.0)]

    for file in Path(keyed.path).glob("*_latest*"):
        file.unlink()
    keyed.accumulate(1, increments_df, aht="volume / 2")
    assert collect_sorted_rows(keyed.read()) == [(1, JULY, 20, 10.0)]


def test_lookup_prunes_partitions(spark, keyed):
    keyed.upsert(0, slots(spark, (1, JUNE, 1, None)))
    keyed.upsert(1, slots(spark))
    keyed.upsert(2, slots(spark, (1, JULY, 2, None), (2, JULY, 3, None)))
    matched_df = keyed.lookup(
        slots(spark, (1, JULY), (1, parse_timestamp("2001-01-01")))
    )
    assert collect_sorted_rows(matched_df) == [(1, JULY, 2, None)]
    assert get_scanned_partitions(matched_df) == {"revision=2"}
    assert (
        "GreaterThanOrEqual(interval_start"
        in matched_df._jdf.queryExecution().toString()
    )


def test_lookup_returns_all_matches_across_non_contiguous_weeks(spark, keyed):
    rows = [(1, JUNE + timedelta(days=n * n), n, None) for n in range(60)]
    keyed.upsert(0, slots(spark, *rows))
    assert collect_sorted_rows(keyed.lookup(slots(spark, *rows[::2]))) == rows[::2]


def test_small_upserts_are_compacted(spark, keyed, monkeypatch):
    monkeypatch.setattr(revisions, "FOLDERS_PER_MERGE", 2)
    for revision in range(5):
        keyed.upsert(revision, slots(spark, (revision % 3, JULY, revision, None)))
    assert collect_sorted_rows(keyed.read(), "queue_id", "volume") == [
        (0, 3),
        (1, 4),
        (2, 2),
    ]
    assert get_scanned_partitions(keyed.read()) == {"revision=3", "revision=4"}


def test_snapshot_persists_metadata(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path), INPUT_SCHEMAS["slot_history"])
    assert snapshots.read().isEmpty() and snapshots.note() == {}
    snapshots.replace(-1, slots(spark, (1, JUNE, 1, None)), {"clock": "early"})
    snapshots.replace(0, slots(spark), {"clock": "late"})
    assert snapshots.read().isEmpty() and snapshots.note() == {"clock": "late"}
    assert snapshots.read(before=0).count() == 1


def test_run_deletes_only_its_own_superseded_revisions(spark, tmp_path):
    previous_run, current_run = (
        SnapshotTable(spark, str(tmp_path), INPUT_SCHEMAS["slot_history"])
        for _ in range(2)
    )
    previous_run.replace(0, slots(spark))
    for revision in range(1, 5):
        current_run.replace(revision, slots(spark, (1, JUNE, revision, None)))
    assert sorted(path.name[-1] for path in tmp_path.glob("revision=*")) == [
        "0",
        "3",
        "4",
    ]
    assert collect_sorted_rows(current_run.read(before=4), "volume") == [(3,)]


def test_scratch_folder_is_under_shared_folder_and_removed_on_exit(spark):
    with scratch_folder(spark, "test") as folder:
        make_folder(spark, folder)
        assert folder.startswith(get_shared_folder(spark))
    assert not Path(folder.removeprefix("file:")).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
