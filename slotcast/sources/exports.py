"""A landing folder of CSV exports in which every file has its own header.

Spark's CSV source reads the regular files, in which every line is a well-formed record. It can't
split a file whose quoted fields hold line breaks, or tell that a quote stays open. So the other
files are read as lines, in splits, and gathered into short CSV texts of whole records, which
``operators.exports`` takes apart.
"""

from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from slotcast.errors import MissingInputError
from slotcast.frames import (
    aggregate,
    null_safe_join,
    require_columns,
    select,
    union_all,
)
from slotcast.functions.sql import is_in, over
from slotcast.operators.exports import (
    has_unclosed_quote,
    count_fields,
    extract_first_record,
    is_regular_line,
)
from slotcast.sources.folders import exists, make_folder, mounted_path
from slotcast.sources.schemas import LONG, EMPTY_KEY_SCHEMA, STRING, schema
from slotcast.sources.tables import empty_table, write_table

# What identifies a delivered file.
DELIVERY_KEY_SCHEMA = schema(queue_id=LONG, file_id=LONG)
LINES_PER_CHUNK = 10_000
FILES_PER_TASK = 10_000
# Up to this many wanted files are picked from the listing by name; more are found by a join.
NAMED_FILES = 100_000
# Spark reckons 4 MB for opening a file, and so would start a task for every 32 small exports.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "64k"}

# Readers of a folder skip names that start with an underscore.
_MANIFEST_PATH = "_manifest/files"
_PART_FILE_PATTERN = r"part-(\\d+)-.*c(\\d+)\\.txt$"
# Each text is ended with a line break. CRLF cannot merge with a final carriage return.
_TEXT_TERMINATOR = "\r\n"
# The CSV parser takes a new buffer for every file, of a million characters unless told otherwise.
_CSV_BUFFER_SIZE = 1 << 15


def write_export_files(deliveries: DataFrame, folder: str) -> None:
    """Write each delivered ``csv_text`` to a file of its own, all in one folder.

    A file is named by its task and its turn in that task. A manifest beside the files tells
    which ``DELIVERY`` those two numbers stand for.
    """
    spark = deliveries.sparkSession
    # Creating a file costs more than filling it, so even a small table needs every core.
    tasks = max(
        spark.sparkContext.defaultParallelism, deliveries.count() // FILES_PER_TASK
    )
    task = f"pmod(hash(file_id), {tasks})"
    dealt = deliveries.repartitionById(tasks, expr(task)).sortWithinPartitions(
        "file_id"
    )
    texts = select(dealt, value="coalesce(csv_text, '')")
    if (mounted := mounted_path(spark, folder)) and not exists(spark, folder):
        # On a mounted disk, Hadoop starts processes to set the rights of every file that it
        # creates, and then renames the files one by one. Both cost far more than the writing.
        make_folder(spark, folder)
        select(texts, "binary(value)").foreachPartition(_make_file_writer(mounted))
    else:
        texts.write.mode("overwrite").options(
            lineSep=_TEXT_TERMINATOR, maxRecordsPerFile=1
        ).text(folder)
    turn = f"row_number() {over([task], 'file_id')} - 1"
    write_table(
        select(deliveries, *DELIVERY_KEY_SCHEMA.names, task=task, turn=turn),
        f"{folder}/{_MANIFEST_PATH}",
    )


def describe_files(
    spark: SparkSession, folder: str, levels: StructType = EMPTY_KEY_SCHEMA
) -> DataFrame:
    """A row per file: ``levels``, ``file_path`` and whether it is ``regular``.

    Of a regular file, ``first_line`` is the header and ``most_fields`` the widest record's width.
    ``most_commas`` is the most in one line of any file.
    """
    line = r"regexp_replace(value, '\\r\\z', '')"
    lines = select(_read_lines(spark, folder, levels), "*", line=line)
    files = aggregate(
        lines,
        _file_columns(lines, levels),
        regular=f"bool_and({is_regular_line('line')})",
        first_line="min(IF(line = '', NULL, struct(split, place, line))).line",
        most_fields=f"max({count_fields('line')})",
        most_commas="max(length(line) - length(replace(line, ',')))",
    )
    return _with_partition_columns(files, folder, levels)


def read_fields(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Every line's ``file_path`` and ``fields``, which are right for the regular ``files``.

    Fields are read by position, so one scan serves all headers. ``files`` is ``describe_files``.
    """
    width, commas = aggregate(
        files,
        (),
        width=f"coalesce(max(IF(regular, {count_fields('first_line')}, NULL)), 1)",
        commas="coalesce(max(most_commas), 0)",
    ).first()
    names = [f"_field{n}" for n in range(width)]
    columns = schema(**dict.fromkeys(names, STRING))
    reader = spark.read.option("inputBufferSize", _CSV_BUFFER_SIZE)
    lines = reader.csv(folder, columns, escape='"', maxColumns=commas + 2)
    return select(lines, "_metadata.file_path", fields=f"array({', '.join(names)})")


def read_chunks(
    spark: SparkSession,
    folder: str,
    levels: StructType = EMPTY_KEY_SCHEMA,
    only: DataFrame | None = None,
) -> DataFrame:
    """The files in chunks of lines: ``levels``, ``file_path``, ``split``, ``chunk`` and ``text``.

    ``levels`` come from the manifest if there is one, and else from ``name=value`` folders.
    ``only`` may list the files to take, by ``file_path``.
    """
    lines = _read_lines(spark, folder, levels, only)
    line_no = f"row_number() {over(['file_path', 'split'], 'place')} - 1"
    chunks = aggregate(
        select(lines, "*", chunk=f"({line_no}) DIV {LINES_PER_CHUNK}"),
        [*_file_columns(lines, levels), "split", "chunk"],
        text=r"array_join(sort_array(collect_list(struct(place, value))).value, '\n') || '\n'",
    )
    return _with_partition_columns(chunks, folder, levels)


def align_chunks_to_records(
    chunks: DataFrame, levels: StructType = EMPTY_KEY_SCHEMA
) -> DataFrame:
    """Turn chunks, which are read more than once, into ``csv_text`` that each have their header.

    A chunk that begins within a quoted field is appended to the one before it. Of a file that ends
    within one, only an open quote is left, for which it is rejected.
    """
    file = [*levels.names, "file_path"]
    routed = chunks.join(_assign_chunk_parts(chunks), ["file_path", "split", "chunk"])
    closed = routed.filter("NOT left_open")
    in_order = (
        "array_join(sort_array(collect_list(struct(split, chunk, text))).text, '')"
    )
    joined = aggregate(
        closed.filter("NOT alone"), [*file, "part"], text=in_order, lead="max(lead)"
    )
    return union_all(
        *(
            select(each, *file, csv_text="lead || text")
            for each in (closed.filter("alone"), joined)
        ),
        select(routed.filter("left_open"), *file, csv_text="'\"'").distinct(),
    )


def _make_file_writer(folder: str) -> Callable[[Iterable[Row]], None]:
    """Writes a task's texts. A file appears whole, and a repeated task replaces it by its like."""
    ending = _TEXT_TERMINATOR

    def write(texts: Iterable[Row]) -> None:
        task = TaskContext.get()
        draft = Path(folder, f"_attempt-{task.taskAttemptId()}")
        for turn, (text,) in enumerate(texts):
            draft.write_bytes(bytes(text) + ending.encode())
            draft.replace(
                Path(folder, f"part-{task.partitionId():05d}-c{turn:03d}.txt")
            )

    return write


def _read_lines(
    spark: SparkSession, folder: str, levels: StructType, only: DataFrame | None = None
) -> DataFrame:
    """Each line's ``value`` with its file, and the ``split`` and ``place`` that order it there.

    ``only`` may list the files to take. Unless those are very many, no other file is opened.
    """
    if not exists(spark, folder):
        raise MissingInputError(f"There is no folder of exports at {folder}.")
    paths = [] if only is None else select(only, "file_path").take(NAMED_FILES + 1)
    if len(paths) > NAMED_FILES:
        # After a join on the bare column, Spark would leave all splits of a file in one task.
        wanted = select(only, "file_path")
        return null_safe_join(
            _read_lines(spark, folder, levels), wanted, ["file_path"], "left_semi"
        )
    lines = spark.read.text(folder, lineSep="\n")
    if only is not None:
        lines = lines.filter(
            is_in("_metadata.file_path", [row.file_path for row in paths])
        )
    folders = [name for name in levels.names if name in lines.columns]
    return select(
        lines,
        *(*folders, "value", "_metadata.file_path"),
        split="_metadata.file_block_start",
        place="monotonically_increasing_id()",
    )


def _file_columns(lines: DataFrame, levels: StructType) -> list[str]:
    return [*(name for name in levels.names if name in lines.columns), "file_path"]


def _with_partition_columns(
    rows: DataFrame, folder: str, levels: StructType
) -> DataFrame:
    """Put the typed ``levels`` of each row's file before its other columns."""
    spark = rows.sparkSession
    others = rows.drop(*levels.names).schema
    if exists(spark, f"{folder}/{_MANIFEST_PATH}"):
        task, turn = (
            f"int(regexp_extract(file_path, '{_PART_FILE_PATTERN}', {n}))"
            for n in (1, 2)
        )
        manifest = spark.read.parquet(f"{folder}/{_MANIFEST_PATH}")
        rows = select(rows, "*", task=task, turn=turn).join(manifest, ["task", "turn"])
    elif rows.columns == others.names and spark.read.text(folder).isEmpty():
        return empty_table(
            spark, schema(levels, **{f.name: f.dataType for f in others})
        )
    require_columns(rows, levels.names, f"The folder {folder}")
    typed = (
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in levels
    )
    return select(rows, *typed, *others.names)


def _assign_chunk_parts(chunks: DataFrame) -> DataFrame:
    """Each chunk's ``part`` of its file, and the header to ``lead`` it with unless it has it.

    Every chunk tells whether it ends within quotes, for either way that it may begin. Chaining
    those two bits per chunk finds out which way each does begin.
    """
    summaries = select(
        chunks,
        *("file_path", "split", "chunk"),
        if_outside=has_unclosed_quote("text"),
        if_inside=f"""NOT contains(text, '"') OR {has_unclosed_quote("'\"' || text")}""",
        record=extract_first_record("text"),
    )
    files = aggregate(
        summaries,
        ["file_path"],
        chain="sort_array(collect_list(struct(split, chunk, if_outside, if_inside)))",
        header="min(IF(record = '', NULL, struct(split, chunk, record)))",
    )
    step = "array_append(seen, IF(element_at(seen, -1), own.if_inside, own.if_outside))"
    begins_inside = f"aggregate(chain, array(false), (seen, own) -> {step})"
    has_header = (
        "header IS NULL OR (own.split = header.split AND own.chunk = header.chunk)"
    )
    placed = select(
        select(files, "*", inside=begins_inside),
        "file_path",
        "element_at(inside, -1) AS left_open",
        f"""inline(transform(chain, (own, i) -> struct(
            own.split, own.chunk, inside[i] AS continues, NOT (inside[i] OR inside[i + 1]) AS alone,
            IF(inside[i] OR {has_header}, '', header.record || '\\r\\n') AS lead)))""",
    )
    so_far = over(["file_path"], "split, chunk")
    return select(placed, "*", part=f"count_if(NOT continues) {so_far}")
