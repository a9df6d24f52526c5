"""Read tables from a plain-text PostgreSQL dump without a database.

The dump is scanned in parallel for the lines that start and end its COPY blocks. Only the small DDL script outside
those blocks is collected to the driver. Each table's rows form a contiguous range of lines, which is read in splits
and cast with column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    exists,
    explode,
    get,
    inline,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    replace,
    split,
    substr,
    transform,
    try_to_binary,
    when,
)

from tablewright.sources.file_ranges import (
    Range,
    StoredRanges,
    flat_map_ranges,
    split_into_blocks,
    find_line_start,
    list_files,
    read_chunks,
    read_ranges,
    align_chunks_to_lines,
)
from tablewright.workspace import get_input_bytes, write_with_metrics, stash

# Maps PostgreSQL types, without length modifiers, to Spark types. Unsupported types are read as strings.
POSTGRES_TO_SPARK_TYPES = {
    "smallint": "smallint",
    "integer": "int",
    "bigint": "bigint",
    "real": "float",
    "double precision": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp without time zone": "timestamp_ntz",
    "timestamp with time zone": "timestamp",
    "bytea": "binary",
}
# Backslash escape sequences in COPY data.
ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}
NULL = r"\N"

MAX_SCRIPT_BYTES = 64 << 20
_MAX_DECIMAL_DIGITS = 38

_IDENTIFIER = r'(?:"(?:[^"]|"")+"|[\w$]+)'
_TABLE = rf"(?:(?P<schema>{_IDENTIFIER})\.)?(?P<table>{_IDENTIFIER})"
_CREATE = re.compile(
    rf"^CREATE (?:UNLOGGED )?TABLE (?:IF NOT EXISTS )?{_TABLE}\s*\(", re.MULTILINE
)
_COPY = re.compile(rf"COPY {_TABLE}\s*(?:\((?P<columns>.*)\))?\s*FROM stdin;")
_INSERT = re.compile(rf"^INSERT INTO {_TABLE}", re.MULTILINE)
_MARKER = re.compile(rb"\n(COPY [^\n]* FROM stdin;|\\\.)\r?(?=\n|\Z)")
_CONSTRAINT = re.compile(
    r"(?:CONSTRAINT|PRIMARY|UNIQUE|CHECK|FOREIGN|EXCLUDE)\b", re.IGNORECASE
)
_BLOCK_SCHEMA = """file string, start long, end long, broken_off boolean, damage string,
    markers array<struct<start long, end long, text string>>"""

# A position in the dump: (file path, byte offset).
Position = tuple[str, int]


class MalformedDumpError(ValueError):
    """Raised when the dump, or a row in one of its tables, cannot be restored."""


class _DataBlock(NamedTuple):
    statement: re.Match
    start: Position
    end: Position


@dataclass(frozen=True)
class SqlDump:
    """A dump validated as complete. ``tables`` maps each table to its columns and Spark types, in declaration order."""

    tables: Mapping[str, Mapping[str, str]]
    data: Mapping[str, _DataBlock]
    blocks: DataFrame
    size: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SqlDump:
        """Scan a UTF-8 dump: one optionally compressed file, or parts split on line boundaries and ordered by name.

        Tables outside the ``public`` schema are named ``SCHEMA_TABLE``.
        """
        files_df = list_files(spark, path)
        truncation_metrics = {
            "last": F.max("file"),
            "broken_off": F.min(when(col("broken_off"), col("file"))),
        }
        scanned_df = flat_map_ranges(
            split_into_blocks(files_df), _scan_block, _BLOCK_SCHEMA
        )
        blocks_df, metrics = write_with_metrics(
            scanned_df, stash, damage=F.min("damage"), **truncation_metrics
        )
        if metrics["damage"]:
            raise MalformedDumpError(metrics["damage"])
        if metrics["broken_off"] not in (None, metrics["last"]):
            raise MalformedDumpError(f"{metrics['broken_off']} ends within a line")
        data_blocks = list(
            _iter_data_blocks(
                sorted(blocks_df.select("file", inline("markers")).collect())
            )
        )
        boundaries = [
            ("", 0),
            *(
                boundary
                for block in data_blocks
                for boundary in (block.start, block.end)
            ),
            (f"{metrics['last']}/", 0),
        ]
        script = _read_script(
            _clip_blocks_to_ranges(
                blocks_df, list(zip(boundaries[::2], boundaries[1::2]))
            )
        )

        tables = {
            _get_table_name(match): _columns(script, match.end())
            for match in _CREATE.finditer(script)
        }
        blocks_by_table = {
            _get_table_name(block.statement): block for block in data_blocks
        }
        insert_only_tables = (
            set(map(_get_table_name, _INSERT.finditer(script)))
            & tables.keys() - blocks_by_table.keys()
        )
        error_conditions = {
            "declares no table": not tables,
            "has two data blocks for one table": len(blocks_by_table)
            < len(data_blocks),
            f"does not declare {', '.join(blocks_by_table.keys() - tables.keys())}": blocks_by_table.keys()
            - tables.keys(),
            f"fills {', '.join(sorted(insert_only_tables))} by INSERT instead of COPY": insert_only_tables,
        }
        if errors := [
            message for message, failed in error_conditions.items() if failed
        ]:
            raise MalformedDumpError(f"{path} {errors[0]}")
        return cls(tables, blocks_by_table, blocks_df, get_input_bytes(files_df))

    def read(self, name: str) -> DataFrame:
        """Read a table with typed columns. Validates eagerly and raises ``MalformedDumpError`` on malformed rows."""
        column_types = self.tables[name]
        block = self.data.get(name)
        copy_columns = list(
            map(
                _unquote_identifier,
                re.findall(_IDENTIFIER, block and block.statement["columns"] or ""),
            )
        ) or list(column_types)
        if undeclared_columns := set(copy_columns) - column_types.keys():
            raise MalformedDumpError(
                f"{name} has data for the undeclared {', '.join(sorted(undeclared_columns))}"
            )
        ranges = StoredRanges.of(
            _clip_blocks_to_ranges(
                self.blocks, [(block.start, block.end)] if block else []
            ),
            self.size,
        )
        lines_df = read_ranges(ranges, _read_lines, "line binary").select(
            col("line").cast("string")
        )
        lines_df = lines_df.withColumn("fields", split("line", "\t"))

        values = {}
        is_valid = (F.size("fields") == len(copy_columns)) & is_valid_utf8("line")
        for index, col_name in enumerate(copy_columns):
            field = get("fields", index)
            values[col_name] = when(
                field != NULL, _cast_field(field, column_types[col_name])
            )
            is_valid &= (field == NULL) | values[col_name].isNotNull()
        n_malformed, example = (
            lines_df.filter(~is_valid)
            .agg(count("*"), F.min(make_valid_utf8("line")))
            .first()
        )
        if n_malformed:
            raise MalformedDumpError(
                f"{name} has {n_malformed} malformed rows, such as {example[:200]!r}"
            )
        return lines_df.select(
            [
                values.get(col_name, lit(None)).cast(data_type).alias(col_name)
                for col_name, data_type in column_types.items()
            ]
        )


def _scan_block(block: Range) -> Iterator[dict]:
    try:
        yield _find_markers(block)
    except ValueError as error:
        yield {"file": block.file, "damage": f"{block.file} cannot be read: {error}"}


def _find_markers(block: Range) -> dict:
    """Return the byte range of the lines starting in ``block`` and any candidate COPY start or end markers in it."""
    start, end = (
        find_line_start(block.file, boundary, b"\n")
        for boundary in (block.start, block.end)
    )
    offset, markers, chunk = start, [], b"\n"
    for chunk in align_chunks_to_lines(read_chunks(block.file, start, end), b"\n"):
        for match in _MARKER.finditer(b"\n" + chunk):
            text = match[1].decode(errors="replace")
            # After a COPY line (or a data row that looks like one), another before the end marker must be a data row.
            if not (
                markers
                and markers[-1]["text"].startswith("COPY")
                and text.startswith("COPY")
            ):
                markers.append(
                    {
                        "start": offset + match.start(),
                        "end": offset + match.end(),
                        "text": text,
                    }
                )
        offset += len(chunk)
    return {
        "file": block.file,
        "start": start,
        "end": offset,
        "broken_off": chunk[-1:] != b"\n",
        "markers": markers,
    }


def _iter_data_blocks(
    markers: Sequence[tuple[str, int, int, str]],
) -> Iterator[_DataBlock]:
    statement = None
    for file, start, end, text in markers:
        if statement is None:
            statement = _COPY.fullmatch(text)
            data_start = (file, end)
        elif not text.startswith("COPY"):
            yield _DataBlock(statement, data_start, (file, start))
            statement = None
    if statement:
        raise MalformedDumpError(
            f"The dump ends within the data of {_get_table_name(statement)}"
        )


def _clip_blocks_to_ranges(
    blocks_df: DataFrame, ranges: Sequence[tuple[Position, Position]]
) -> DataFrame:
    """Return the portion of each block that overlaps the given ``ranges`` of the dump."""
    range_literals = lit(
        [
            [start_file, str(start), end_file, str(end)]
            for (start_file, start), (end_file, end) in ranges
        ]
    )
    clipped_df = blocks_df.withColumn(
        "edges", explode(range_literals.cast("array<array<string>>"))
    )
    clipped_df = clipped_df.filter("file BETWEEN edges[0] AND edges[2]").selectExpr(
        "file",
        "IF(file = edges[0], greatest(start, bigint(edges[1])), start) AS start",
        "IF(file = edges[2], least(end, bigint(edges[3])), end) AS end",
    )
    return clipped_df.withColumn("size", col("end") - col("start")).filter("size > 0")


def _read_script(ranges_df: DataFrame) -> str:
    if (ranges_df.agg(F.sum("size")).first()[0] or 0) > MAX_SCRIPT_BYTES:
        raise MalformedDumpError(
            f"The dump has more than {MAX_SCRIPT_BYTES >> 20} MiB outside COPY blocks"
        )

    def read_range_text(part: Range) -> Iterator[dict]:
        yield vars(part) | {
            "text": b"".join(read_chunks(part.file, part.start, part.end)).decode(
                errors="replace"
            )
        }

    parts = flat_map_ranges(
        ranges_df, read_range_text, "file string, start long, text string"
    ).collect()
    return "".join(part.text for part in sorted(parts))


def _unquote_identifier(name: str) -> str:
    return name[1:-1].replace('""', '"') if name.startswith('"') else name.lower()


def _get_table_name(statement: re.Match) -> str:
    schema = _unquote_identifier(statement["schema"] or "public")
    table = _unquote_identifier(statement["table"])
    return table if schema == "public" else f"{schema}_{table}"


def _columns(script: str, start: int) -> dict[str, str]:
    """Parse the column definitions beginning at ``start``, splitting on commas outside parentheses and quotes."""
    columns, depth = {}, 0
    for token in re.compile(r"""'[^']*'|"[^"]*"|[(),]""").finditer(script, start):
        if depth == 0 and token[0] in ",)":
            definition = script[start : token.start()].strip()
            start = token.end()
            if (name := re.match(_IDENTIFIER, definition)) and not _CONSTRAINT.match(
                definition
            ):
                columns[_unquote_identifier(name[0])] = _to_spark_type(
                    definition[name.end() :].strip().lower()
                )
        if (depth := depth + (token[0] == "(") - (token[0] == ")")) < 0:
            break
    return columns


def _to_spark_type(pg_type: str) -> str:
    """Map a PostgreSQL type to Spark. Numerics of unbounded or unsupported precision stay strings to avoid rounding."""
    if decimal_match := re.match(
        r"(?:numeric|decimal)\s*\((\d+)(?:,\s*(\d+))?\)(?!\[)", pg_type
    ):
        return (
            f"decimal({decimal_match[1]},{decimal_match[2] or 0})"
            if int(decimal_match[1]) <= _MAX_DECIMAL_DIGITS
            else "string"
        )
    base_type = re.sub(r"\(\d+\)", "", pg_type)
    return next(
        (
            spark_type
            for name, spark_type in POSTGRES_TO_SPARK_TYPES.items()
            if re.match(rf"{name}(?:\s|$)", base_type)
        ),
        "string",
    )


def _read_lines(own: Range) -> Iterator[pa.RecordBatch]:
    for chunk in align_chunks_to_lines(
        read_chunks(own.file, own.start, own.end), b"\n"
    ):
        yield pa.record_batch(
            {
                "line": pc.split_pattern(
                    [chunk.replace(b"\r\n", b"\n")[:-1]], b"\n"
                ).flatten()
            }
        )


def _cast_field(field: Column, kind: str) -> Column:
    """Cast a COPY field to the Spark type ``kind``, returning null if the value is invalid."""
    if kind == "string":
        return when(field.contains("\\"), _unescape_field(field)).otherwise(field)
    if kind == "binary":
        return when(
            field.startswith(r"\\x"), try_to_binary(substr(field, lit(4)), lit("hex"))
        )
    return when(
        lit(kind != "date") | (length(field) == len("2000-01-01")), field.try_cast(kind)
    )


def _unescape_field(field: Column) -> Column:
    """Decode the backslash escapes in ``field``, returning null if it contains an unknown escape."""

    def replace_escapes(part: Column) -> Column:
        for letter, replacement in ESCAPES.items():
            part = replace(part, lit(f"\\{letter}"), lit(replacement))
        return part

    parts = transform(split(field, r"\\\\"), replace_escapes)
    return when(
        ~exists(parts, lambda part: part.contains("\\")), array_join(parts, "\\")
    )
