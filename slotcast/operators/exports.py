"""Validate CSV exports file by file, and extract calls from the valid files.

The input has one or more rows per file, each with a ``csv_text`` of the header and whole records.
A single task splits each text into records; field parsing is then distributed across the cluster.
Regular files, which Spark's CSV source can read, are validated from one summary row per file.
"""

from pyspark.sql import DataFrame

from slotcast.frames import (
    aggregate,
    with_columns_no_pushdown,
    null_safe_join,
    select,
    top_n_per_group,
)
from slotcast.functions.sql import literal
from slotcast.operators.cleaning import IS_VALID, filter_valid_calls, parse_calls
from slotcast.settings import Keys

# Header names required in every export. They must match exactly, including case.
REQUIRED_HEADERS = (
    "first_name",
    "last_name",
    "calling_number",
    "time_stamp",
    "talk_time",
    "Answered",
)
# The only columns loaded from a file; the index and PII columns are excluded.
LOADED_HEADERS = ("time_stamp", "talk_time", "Answered", "agent_note")
RECORDS_PER_CHUNK = 10_000

# Possessive quantifiers keep matching linear in time and avoid stack overflows on large fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+{_UNQUOTED_TEXT_PATTERN}'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)'
_BOM_PATTERN = r"\A\x{FEFF}"
_REGULAR_FIELD_PATTERN = r'(?>(?:"[^"\r\x00]*+")++|[^,"\r\x00]*+)'
_REGULAR_LINE_PATTERN = (
    rf"\A(?!{_BOM_PATTERN}){_REGULAR_FIELD_PATTERN}(?:,{_REGULAR_FIELD_PATTERN})*+\z"
)


def export_pieces(
    files: DataFrame, keys: Keys, size: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Split the files identified by ``keys`` into chunks: ``header``, raw ``records``, ``status``.

    The status is the first that applies of 'empty', 'open_quote', 'missing_column' and
    'long_record', and otherwise 'ok'. A file is valid only if all its chunks are.
    """
    text = f"regexp_replace(coalesce(csv_text, ''), {literal(_BOM_PATTERN)}, '')"
    lines_df = with_columns_no_pushdown(files, _lines=_split_records(text))
    parse_error = f"""CASE
        WHEN size(_lines) = 0 THEN 'empty'
        WHEN element_at(_lines, -1) RLIKE {literal(_UNCLOSED_QUOTE_PATTERN)} THEN 'open_quote' END"""
    chunk_starts = f"explode(sequence(2, greatest(size(_lines), 2), {size}))"
    chunks_df = select(
        select(
            with_columns_no_pushdown(lines_df, _unreadable=parse_error),
            "*",
            _start=chunk_starts,
        ),
        *keys,
        "_start",
        "_unreadable",
        _header="get(_lines, 0)",
        records=f"slice(_lines, _start, {size})",
    ).repartition(*keys, "_start")

    status = f"""CASE
        WHEN _unreadable IS NOT NULL THEN _unreadable
        WHEN {_is_missing_required_column("header")} THEN 'missing_column'
        WHEN exists(records, line -> size({_fields("line")}) > size(header)) THEN 'long_record'
        ELSE 'ok' END"""
    validated_df = with_columns_no_pushdown(
        with_columns_no_pushdown(chunks_df, header=_parse_header("_header")),
        status=status,
    )
    return select(validated_df, *keys, "header", "records", "status")


def validate_regular_exports(files: DataFrame, keys: Keys) -> DataFrame:
    """Derive ``header`` and ``status``, as in ``export_pieces``, from regular files' summaries."""
    headers_df = with_columns_no_pushdown(
        files.filter("regular"), header=_parse_header("first_line")
    )
    status = f"""CASE
        WHEN first_line IS NULL THEN 'empty'
        WHEN {_is_missing_required_column("header")} THEN 'missing_column'
        WHEN most_fields > size(header) THEN 'long_record'
        ELSE 'ok' END"""
    return select(headers_df, *keys, "header", status=status)


def parse_regular_calls(lines: DataFrame, files: DataFrame, keys: Keys) -> DataFrame:
    """Parse valid calls from the ``fields`` of ``lines``.

    Only files that passed ``validate_regular_exports`` are included. Header lines need no special
    handling because they never parse as valid calls.
    """
    accepted_df = select(files.filter("status = 'ok'"), *keys, **_header_positions())
    field_exprs = {
        name: f"nullif(get(fields, _at_{name}), '')" for name in LOADED_HEADERS
    }
    raw_df = select(
        null_safe_join(lines, accepted_df, ["file_path"]), *keys, **field_exprs
    )
    return filter_valid_calls(parse_calls(raw_df))


def find_rejected_exports(chunks: DataFrame, keys: Keys) -> DataFrame:
    """Return the ``keys`` and ``status`` of the files that failed validation."""
    return select(chunks.filter("status <> 'ok'"), *keys, "status").distinct()


def parse_export_calls(chunks: DataFrame, rejected: DataFrame, keys: Keys) -> DataFrame:
    """Parse valid calls from all files not in ``rejected``, keeping each file's ``keys``."""
    accepted_df = null_safe_join(chunks, select(rejected, *keys), keys, "left_anti")
    return filter_valid_calls(
        parse_calls(_extract_raw_calls(accepted_df, keys, "explode").drop("_line"))
    )


def audit_exports(chunks: DataFrame, keys: Keys) -> DataFrame:
    """Return each file's status and, if valid, its index flag, record and valid call counts."""
    has_index = "get(header, 0) = '' OR array_contains(header, 'Unnamed: 0')"
    flagged_df = with_columns_no_pushdown(chunks, indexed=has_index)
    records_df = parse_calls(
        _extract_raw_calls(flagged_df, [*keys, "status", "indexed"], "explode_outer")
    )
    status_summary_df = aggregate(
        records_df,
        [*keys, "status"],
        has_index="IF(status = 'ok', max(indexed), NULL)",
        records="IF(status = 'ok', count(_line), NULL)",
        valid_calls=f"IF(status = 'ok', count_if({IS_VALID}), NULL)",
    )
    return top_n_per_group(status_summary_df, keys, "status = 'ok'", 1).drop("position")


def extract_first_record(text: str) -> str:
    """Return a SQL expression for the first record of a CSV text, or '' if it has none."""
    return f"regexp_extract({text}, {literal(_RECORD_PATTERN)}, 0)"


def has_unclosed_quote(text: str) -> str:
    """Return a SQL predicate for whether a CSV text ends in an unclosed quoted field."""
    is_unclosed = f"element_at({_split_records(text)}, -1) RLIKE {literal(_UNCLOSED_QUOTE_PATTERN)}"
    return f"""IF(contains({text}, '"'), {is_unclosed}, false)"""


def is_regular_line(line: str) -> str:
    """Return a SQL predicate for whether Spark's CSV source can read a line as is, as one record.

    Quotes must enclose whole fields, with no carriage return, NUL or leading byte order mark.
    """
    return f"{line} RLIKE {literal(_REGULAR_LINE_PATTERN)}"


def count_fields(line: str) -> str:
    """Return a SQL expression for the number of fields in a regular line."""
    return f"""length(regexp_replace({line}, '"[^"]*+"|[^,"]++', '')) + 1"""


def _parse_header(header: str) -> str:
    return f"transform({_fields(header)}, name -> {_unquote('name')})"


def _is_missing_required_column(header_names: str) -> str:
    return f"size(array_except(array({', '.join(map(literal, REQUIRED_HEADERS))}), {header_names})) > 0"


def _header_positions() -> dict[str, str]:
    return {
        f"_at_{name}": f"int(array_position(header, '{name}')) - 1"
        for name in LOADED_HEADERS
    }


def _split_records(text: str) -> str:
    return f"regexp_extract_all({text}, {literal(_RECORD_PATTERN)}, 0)"


def _extract_raw_calls(chunks: DataFrame, keys: Keys, generator: str) -> DataFrame:
    position_exprs = _header_positions()
    lines_df = select(
        with_columns_no_pushdown(chunks, **position_exprs),
        *keys,
        *position_exprs,
        _line=f"{generator}(IF(status = 'ok', records, NULL))",
    )
    fields_df = with_columns_no_pushdown(lines_df, _fields=_fields("_line"))
    unquoted_exprs = {
        name: _unquote(f"get(_fields, _at_{name})") for name in LOADED_HEADERS
    }
    field_exprs = {name: f"nullif({expr}, '')" for name, expr in unquoted_exprs.items()}
    return select(fields_df, *keys, "_line", **field_exprs)


def _fields(record: str) -> str:
    regex_split = f"regexp_extract_all(concat({record}, ','), {literal(f'({_FIELD_PATTERN}),')}, 1)"
    return f"""IF(contains({record}, '"'), {regex_split}, split({record}, ','))"""


def _unquote(field: str) -> str:
    quoted, suffix = (
        f"regexp_extract({field}, {literal(_QUOTED_FIELD_PATTERN)}, {n})"
        for n in (1, 2)
    )
    return f"""IF(startswith({field}, '"'), replace({quoted}, '""', '"') || {suffix}, {field})"""
