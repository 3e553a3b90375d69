"""CSV exports, checked against Python's CSV reader. All file contents here are made up."""

import csv
import io
import random
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq

from slotcast.jobs import prepare
from slotcast.operators import exports
from slotcast.operators.cleaning import filter_valid_calls, parse_calls
from slotcast.plans.calls import call_file_audit, ingest_call_files
from slotcast.sources import exports as landing
from slotcast.sources.exports import DELIVERY_KEY_SCHEMA, write_export_files
from tests.support import assert_same_rows, collect_sorted_rows, table

HEADER = "first_name,last_name,calling_number,time_stamp,talk_time,Answered"
CALL_LINE = "a,b,0,7/17/23 9:00 AM,4,Y"
RAW_CALLS_SCHEMA = (
    "file_id long, queue_id long, time_stamp string, talk_time string, answered string, "
    "agent_note string"
)

EDGE_CASE_FILES = [
    (None, "empty"),
    ("\ufeff\r\n\n", "empty"),
    (HEADER, "ok"),
    (f"\ufeff\r\n{HEADER}\r\n\r\n{CALL_LINE}\r\n{HEADER}\r\n{CALL_LINE}", "ok"),
    (
        f'Unnamed: 0,{HEADER},agent_note\n0,{CALL_LINE},"two\r\n\r\nlines, ""quoted"""\n1,a,b',
        "ok",
    ),
    (
        f'"",{HEADER},"agent_note",talk_time\n0,{CALL_LINE},5" disk,9\n1,{CALL_LINE},""\n""\n \n',
        "ok",
    ),
    (f"{HEADER}\n{CALL_LINE}\r", "ok"),
    (f'{HEADER},agent_note\n{CALL_LINE},"{"long, " * 20_000}"', "ok"),
    (f'{HEADER}\n{CALL_LINE}\n"never closed"",\n{CALL_LINE}', "open_quote"),
    (f'first_name\n{CALL_LINE},"', "open_quote"),
    (f"{HEADER.lower()}\n{CALL_LINE},extra", "missing_column"),
    (f"{HEADER}\n{CALL_LINE},", "long_record"),
]


def parse_csv_with_python(text):
    """A file's status, header and records. A marker line shows whether a quote stayed open."""
    text = (text or "").removeprefix("\ufeff")
    guarded = text.replace("\r\n", "\0").replace("\r", "\1").replace("\0", "\r\n")
    lines = [
        row for row in csv.reader(io.StringIO(guarded + "\nEND", newline="")) if row
    ]
    if lines.pop() != ["END"]:
        return "open_quote", None, []
    if not lines:
        return "empty", None, []
    header, *records = [[field.replace("\1", "\r") for field in line] for line in lines]
    if not set(exports.REQUIRED_HEADERS) <= set(header):
        return "missing_column", None, []
    if any(len(record) > len(header) for record in records):
        return "long_record", None, []
    return "ok", header, records


def compute_expected_results(spark, files):
    raw, audit = [], []
    for file_id, queue_id, _, text in files:
        status, header, records = parse_csv_with_python(text)
        for record in records:
            fields = dict(reversed(list(zip(header, record))))
            raw.append(
                (
                    file_id,
                    queue_id,
                    *(fields.get(n) or None for n in exports.LOADED_HEADERS),
                )
            )
        has_index = header and (header[0] == "" or "Unnamed: 0" in header)
        audit.append((file_id, status, has_index, header and len(records)))
    calls = filter_valid_calls(
        parse_calls(table(spark, RAW_CALLS_SCHEMA, raw))
    ).toArrow()
    loaded = calls["file_id"].to_pylist()
    counted = [
        (*row, loaded.count(row[0]) if row[1] == "ok" else None) for row in audit
    ]
    return calls, sorted(counted)


def test_delivered_files(spark, data_dir):
    files = pq.read_table(f"{data_dir}/call_files.parquet").to_pylist()
    calls, audit = compute_expected_results(spark, [file.values() for file in files])
    assert calls.num_rows > 0
    assert_same_rows(ingest_call_files(spark, data_dir), calls)
    assert collect_sorted_rows(call_file_audit(spark, data_dir)) == audit


def test_awkward_files_survive_the_trip_through_a_folder(spark, workspace):
    files = [(n, 7, "same.csv", text) for n, (text, _) in enumerate(EDGE_CASE_FILES)]
    write_export_files(table(spark, "call_files", files), workspace.path("landing"))
    stored = prepare.ingest_exports(
        workspace.path("landing"), workspace, DELIVERY_KEY_SCHEMA
    )

    assert_same_rows(stored, compute_expected_results(spark, files)[0])
    assert ('two\r\n\r\nlines, "quoted"',) in collect_sorted_rows(stored, "agent_note")
    rejected = [
        (n, status) for n, (_, status) in enumerate(EDGE_CASE_FILES) if status != "ok"
    ]
    listed = spark.read.parquet(workspace.path("rejected_files"))
    assert collect_sorted_rows(listed, "file_id", "status") == rejected
    assert [path.name for path in Path(workspace.path("landing")).glob("*/")] == [
        "_manifest"
    ]
    report = workspace.finished_stages()["clean"]
    assert report == {"rejected_files": 6, "kept_rows": 6, "columns": stored.columns}


def test_only_irregular_files_are_parsed_by_pattern(spark, workspace, monkeypatch):
    generator = random.Random(3)
    letters = ['"', ",", " ", "\t", "x", "\\", "#", "é", "'"]
    notes = [
        "".join(generator.choices(letters, k=generator.randrange(6)))
        for _ in range(1500)
    ]
    fields = ['"' + note.replace('"', '""') + '"' for note in notes]
    fields += [note for note in notes if not {'"', ","} & set(note)]
    regular = [
        f"{HEADER},agent_note"
        + "".join(f"\n{CALL_LINE},{field}" for field in fields)
        + f"\n{CALL_LINE}",
        f'\r\n"agent_note",{HEADER}'
        + "".join(f"\r\n{field},{CALL_LINE}" for field in fields),
        f"{HEADER}\n{CALL_LINE}\n{CALL_LINE}{',' * 30_000}",
    ]
    irregular = [
        f"{HEADER},agent_note\n{CALL_LINE},{note}"
        for note in ('"a\nb"', '"open', '"a"b')
    ]
    files = [(n, 7, "f", text) for n, text in enumerate([*regular, *irregular])]
    write_export_files(table(spark, "call_files", files), workspace.path("landing"))
    by_pattern = []

    def noting_the_files(texts, keys, cut=exports.export_pieces):
        by_pattern.extend(collect_sorted_rows(texts, "file_id"))
        return cut(texts, keys)

    monkeypatch.setattr(exports, "export_pieces", noting_the_files)
    stored = prepare.ingest_exports(
        workspace.path("landing"), workspace, DELIVERY_KEY_SCHEMA
    )
    assert_same_rows(stored, compute_expected_results(spark, files)[0])
    listed = spark.read.parquet(workspace.path("rejected_files"))
    assert collect_sorted_rows(listed, "file_id", "status") == [
        (2, "long_record"),
        (4, "open_quote"),
    ]
    assert by_pattern == [(3,), (4,), (5,)]


def test_an_empty_folder_has_no_calls(workspace, tmp_path):
    (tmp_path / "landing").mkdir()
    assert prepare.ingest_exports(
        str(tmp_path / "landing"), workspace, DELIVERY_KEY_SCHEMA
    ).isEmpty()


def test_random_quoting_in_files_of_many_pieces(spark):
    generator = random.Random(1)
    pieces = [
        '"',
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "x",
        "\\",
        f"\n{CALL_LINE},",
        f"\n{CALL_LINE},",
    ]
    tails = (
        "".join(generator.choices(pieces, k=generator.randrange(9)))
        for _ in range(3000)
    )
    files = [
        (n, 1, "f", f"{HEADER},agent_note,x\n{CALL_LINE},{tail}")
        for n, tail in enumerate(tails)
    ]
    calls, audit = compute_expected_results(spark, files)

    keys = ["file_id", "queue_id"]
    pieces = exports.export_pieces(table(spark, "call_files", files), keys, size=2)
    assert collect_sorted_rows(exports.audit_exports(pieces, ["file_id"])) == audit
    rejected = exports.find_rejected_exports(pieces, keys)
    assert_same_rows(exports.parse_export_calls(pieces, rejected, keys), calls)


def test_files_are_read_in_splits_even_across_quoted_line_breaks(
    spark, workspace, monkeypatch
):
    generator = random.Random(2)
    notes = [
        "plain",
        '5" disk',
        '"a\n\n""b"",\r\nc"',
        f'"\n{CALL_LINE}\n{CALL_LINE}"',
        '""',
        "x\r",
        "\n",
    ]
    bodies = [
        "".join(f"\n{CALL_LINE},{generator.choice(notes)}" for _ in range(60))
        for _ in range(6)
    ]
    texts = [f"{HEADER},agent_note{body}" for body in bodies]
    texts[1:4] = (
        "\n" * 7 + texts[1],
        f'{texts[2]}\n"open{"\nx" * 20}',
        f"{texts[3]}\n{CALL_LINE},a,b",
    )
    files = [(n, 7, "f", text) for n, text in enumerate(texts)]
    folder = workspace.path("landing")
    write_export_files(table(spark, "call_files", files), folder)

    monkeypatch.setattr(landing, "LINES_PER_CHUNK", 3)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        stored = prepare.ingest_exports(folder, workspace, DELIVERY_KEY_SCHEMA)
        chunks = landing.read_chunks(spark, folder, DELIVERY_KEY_SCHEMA)
        splits, longest = chunks.selectExpr(
            "count(DISTINCT split)", "max(length(text))"
        ).first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert splits > 1 and longest < 200
    assert_same_rows(stored, compute_expected_results(spark, files)[0])
    listed = spark.read.parquet(workspace.path("rejected_files"))
    assert collect_sorted_rows(listed, "file_id", "status") == [
        (2, "open_quote"),
        (3, "long_record"),
    ]


def test_small_exports_share_tasks_and_only_irregular_ones_are_reopened(
    spark, workspace
):
    texts = [f"{HEADER}\n{CALL_LINE}"] * 599 + [
        f'{HEADER},agent_note\n{CALL_LINE},"a\nb"'
    ]
    files = [(n, 7, "f", text) for n, text in enumerate(texts)]
    folder = workspace.path("in box")
    write_export_files(table(spark, "call_files", files), folder)
    assert sum(path.is_file() for path in Path(folder).iterdir()) == len(files)
    tasks = []

    def counting(*arguments, read=landing._read_lines):
        tasks.append(read(*arguments).rdd.getNumPartitions())
        return read(*arguments)

    with patch.object(landing, "_read_lines", counting):
        stored = prepare.ingest_exports(folder, workspace, DELIVERY_KEY_SCHEMA)
    assert tasks[0] <= spark.sparkContext.defaultParallelism + 1 and tasks[1:] == [1]
    assert_same_rows(stored, compute_expected_results(spark, files)[0])


def test_a_remote_store_with_very_many_irregular_files_gives_the_same_calls(
    spark, workspace
):
    files = [(n, 7, "f", text) for n, (text, _) in enumerate(EDGE_CASE_FILES)]
    with patch.multiple(landing, NAMED_FILES=1, mounted_path=lambda *_: None):
        write_export_files(table(spark, "call_files", files), workspace.path("landing"))
        stored = prepare.ingest_exports(
            workspace.path("landing"), workspace, DELIVERY_KEY_SCHEMA
        )
    assert_same_rows(stored, compute_expected_results(spark, files)[0])
