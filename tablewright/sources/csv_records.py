"""Splittable CSV reader that supports line breaks in quoted values, even though a split cannot see preceding data.

The first pass validates each block's encoding and finds its record boundaries for both possible initial states: outside
quotes and inside quotes. Chaining these small summaries through each file resolves the actual states and produces byte
ranges aligned to record boundaries. In the second pass, each task parses its assigned ranges with Arrow's CSV parser.
No records are shuffled, and only the requested columns reach the JVM.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.names import deduplicate_names, quoted
from tablewright.sources.file_ranges import (
    Range,
    StoredRanges,
    check_record_size,
    flat_map_ranges,
    split_into_blocks,
    find_line_start,
    list_files,
    read_chunks,
    read_ranges,
    align_chunks_to_lines,
)
from tablewright.workspace import get_input_bytes

UTF8 = "utf-8"

_LINE_ENDS = b"\r\n"
_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
# Encodings in which a byte's meaning depends on a shift sequence that may occur much earlier in the file.
_STATEFUL_ENCODINGS = ("iso2022", "utf-7", "hz")

_BLOCK_SCHEMA = """file string, length long, start long, problem string,
    first_start array<long>, n_records array<long>, ends_inside array<boolean>"""
_RANGE_SCHEMA = "file string, start long, end long, size long, n_records long, header array<string>, problem string"


class UnreadableCsvError(ValueError):
    """A file is not in its encoding, cannot be inflated, or ends within a quoted value."""

    def __init__(self, file: str, reason: str) -> None:
        super().__init__(f"{file} {reason}")
        self.file, self.reason = file, reason


@dataclass(frozen=True)
class CsvRecords:
    """Record ranges of validated CSV files, with their distinct ``headers`` in order of first appearance."""

    ranges: StoredRanges
    headers: Sequence[Sequence[str]]
    encoding: str

    @property
    def names(self) -> list[str]:
        """The column names of all files, in order of first appearance."""
        return list(dict.fromkeys(name for header in self.headers for name in header))

    def rows(self, names: Sequence[str], keep_overlong: bool = False) -> DataFrame:
        """Return each record's ``record_no`` (0-based across all files) and a ``cells`` struct of columns ``names``.

        A cell is null if it is empty and unquoted, or missing from the file or record. ``n_fields`` is the record's
        field count, and ``surplus`` is that count minus the header's. A record with too many fields fails the read,
        unless ``keep_overlong`` is set, which puts its ``file`` and all its ``fields`` in the ``overlong`` struct.
        """
        aliases = [f"cell_{index}" for index in range(len(names))]
        meta = [
            "record_no long",
            "n_fields int",
            "surplus int",
            "overlong struct<file: string, fields: array<string>>",
        ]
        read_fn = partial(
            _read,
            encoding=self.encoding,
            wanted=dict(zip(aliases, names)),
            keep_overlong=keep_overlong,
        )
        scan_df = read_ranges(
            self.ranges,
            read_fn,
            ", ".join(meta + [f"{alias} string" for alias in aliases]),
        )
        cells_sql = ", ".join(
            f"{alias} AS {quoted(name)}" for alias, name in zip(aliases, names)
        )
        return scan_df.selectExpr(
            "record_no",
            "n_fields",
            "surplus",
            "overlong",
            f"struct({cells_sql}) AS cells",
        )


def read_csv_records(
    spark: SparkSession,
    path: str,
    rename: Callable[[str], str] = str,
    encoding: str = UTF8,
) -> CsvRecords:
    """Scan CSV files with headers for record boundaries. ``rename`` is applied to each column name.

    Records end in LF, CRLF or CR; blank lines and a byte-order mark are skipped. Raises ``UnreadableCsvError`` if a
    file has any byte that is invalid in ``encoding`` or ends inside quotes. Compressed files, and files in an encoding
    that is not ASCII-compatible (such as UTF-16), are each streamed by a single task.
    """
    encoding = codecs.lookup(encoding).name.removesuffix("-sig")
    files_df = list_files(spark, path)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RANGE_SCHEMA))

    def resolve_ranges(blocks: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _resolve_record_ranges(
                blocks.sort_by("start").to_pylist(), encoding, rename
            ),
            arrow_schema,
        )

    blocks_df = flat_map_ranges(
        split_into_blocks(files_df, _is_ascii_compatible(encoding)),
        partial(_scan_block, encoding=encoding),
        _BLOCK_SCHEMA,
    )
    ranges = StoredRanges.of(
        blocks_df.groupBy("file").applyInArrow(resolve_ranges, _RANGE_SCHEMA),
        get_input_bytes(files_df),
    )
    header_groups = (
        ranges.rows.groupBy("header")
        .agg(F.min(struct("file", "problem")).alias("first"))
        .collect()
    )
    header_groups.sort(key=lambda group: group.first.file)
    for _, (file, error_message) in header_groups:
        if error_message:
            raise UnreadableCsvError(file, error_message)
    return CsvRecords(ranges, [header for header, _ in header_groups], encoding)


def _is_ascii_compatible(encoding: str) -> bool:
    return '",\r\n'.encode(encoding) == b'",\r\n' and not encoding.startswith(
        _STATEFUL_ENCODINGS
    )


def _read_line_chunks(
    file: str, start: int, end: int | None, encoding: str
) -> tuple[Iterator[bytes], str]:
    """Return line-aligned chunks and their encoding, in which commas, quotes and line terminators are single bytes."""
    chunks = read_chunks(file, start, end)
    if not _is_ascii_compatible(encoding):
        chunks = map(str.encode, codecs.iterdecode(chunks, encoding))
        encoding = UTF8
    if start == 0 and encoding == UTF8:
        first_chunk = next(chunks, b"")
        # Replace the BOM with blank lines to preserve byte offsets.
        chunks = chain(
            [first_chunk.removeprefix(codecs.BOM_UTF8).rjust(len(first_chunk), b"\n")],
            chunks,
        )
    return align_chunks_to_lines(chunks, _LINE_ENDS), encoding


def _compute_quote_states(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether each of ``offsets`` in line-aligned ``data`` is inside quotes.

    Row 0 assumes that ``data`` starts outside quotes, and row 1 that it starts inside. Doubled quotes leave the state
    unchanged. An unpaired quote at the start of a field toggles it. Anywhere else, an unpaired quote either closes a
    value or is a literal character, so the state after it is always outside quotes.
    """
    quote_offsets = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    unpaired = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    resets_state = np.append(
        False, (unpaired > 0) & ~np.isin(data[unpaired - 1], (_COMMA, _CR, _LF))
    )
    quote_counts = np.arange(len(resets_state))
    toggle_counts = quote_counts - np.maximum.accumulate(
        np.where(resets_state, quote_counts, [[0], [-1]]), axis=1
    )
    return (toggle_counts % 2 == 1)[:, np.searchsorted(unpaired, offsets)]


def _compute_line_states(lines: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of non-blank lines and their quote states, with a last column for the final state."""
    data = np.frombuffer(lines, np.uint8)
    is_line_end = (data == _LF) | (data == _CR)
    starts = np.flatnonzero(~is_line_end & np.append(True, is_line_end[:-1]))
    return starts, _compute_quote_states(data, np.append(starts, len(data)))


def _scan_block(block: Range, encoding: str) -> Iterator[dict]:
    """Summarize the lines that start in ``block`` for both initial states: outside quotes and inside quotes."""
    first_start = [None, None]
    n_records = [0, 0]
    ends_inside = [False, True]
    error_message = None
    try:
        offset, end = (
            find_line_start(block.file, boundary, _LINE_ENDS)
            for boundary in (block.start, block.end)
        )
        chunks, chunk_encoding = _read_line_chunks(block.file, offset, end, encoding)
        for lines in chunks:
            lines.decode(chunk_encoding)
            starts, states = _compute_line_states(lines)
            for case, in_quotes in enumerate(states[np.array(ends_inside, int)]):
                record_starts = starts[~in_quotes[:-1]]
                if len(record_starts) and not n_records[case]:
                    first_start[case] = offset + int(record_starts[0])
                n_records[case], ends_inside[case] = n_records[case] + len(
                    record_starts
                ), bool(in_quotes[-1])
            offset += len(lines)
    except UnicodeDecodeError as error:
        location = (
            f" at byte {offset + error.start}" if _is_ascii_compatible(encoding) else ""
        )
        error_message = f"is not {encoding}: {error.reason} 0x{error.object[error.start : error.end].hex()}{location}"
    except ValueError as error:
        error_message = f"cannot be read: {error}"
    yield dict(
        vars(block),
        problem=error_message,
        first_start=first_start,
        n_records=n_records,
        ends_inside=ends_inside,
    )


def _resolve_record_ranges(
    blocks: Sequence[dict], encoding: str, rename: Callable[[str], str]
) -> list[dict]:
    """Resolve one file's ordered blocks into record-aligned ranges, or return a single row describing its error."""
    file = blocks[0]["file"]
    length = blocks[0]["length"]
    in_quotes = False
    starts = []
    counts = []
    for block in blocks:
        if block["problem"]:
            return [{"file": file, "problem": block["problem"]}]
        if block["n_records"][in_quotes]:
            starts.append(block["first_start"][in_quotes] if starts else 0)
            counts.append(block["n_records"][in_quotes] - (not counts))
        in_quotes = block["ends_inside"][in_quotes]
    if in_quotes:
        return [{"file": file, "problem": "ends within a quoted value"}]
    if not starts:
        return []
    ends = [*starts[1:], None]
    header_row = next(_iter_record_batches(file, 0, ends[0], encoding))[:1]
    raw_names = [
        field[0].as_py() or ""
        for field in _parse_records(header_row, _count_fields(header_row)[0]).columns
    ]
    header = deduplicate_names(
        rename(name) or f"_c{index}" for index, name in enumerate(raw_names)
    )
    return [
        {
            "file": file,
            "start": start,
            "end": end,
            "size": (end or length) - start,
            "n_records": n,
            "header": header,
        }
        for start, end, n in zip(starts, ends, counts)
    ]


def _iter_record_batches(
    file: str, start: int, end: int | None, encoding: str
) -> Iterator[pa.Array]:
    """Yield batches of the raw records in a byte range, encoded as UTF-8 and including their line terminators."""
    (chunks, chunk_encoding), remainder = (
        _read_line_chunks(file, start, end, encoding),
        b"",
    )
    for chunk in chunks:
        lines = remainder + (
            chunk if chunk_encoding == UTF8 else chunk.decode(chunk_encoding).encode()
        )
        starts, (in_quotes, _) = _compute_line_states(lines)
        bounds = np.append(starts, len(lines))[~in_quotes]
        remainder = lines[bounds[-1] :]
        check_record_size(len(remainder))
        if len(bounds) > 1:
            yield pa.Array.from_buffers(
                pa.large_binary(),
                len(bounds) - 1,
                [None, *map(pa.py_buffer, (bounds, lines))],
            )


def _get_bytes_and_offsets(records: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of ``records`` and their offsets: the start of each record, then the end of the last."""
    _, offsets, data = records.buffers()
    bounds = np.frombuffer(offsets, np.int64)[records.offset :][: len(records) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _count_fields(records: pa.Array) -> np.ndarray:
    data, bounds = _get_bytes_and_offsets(records)
    comma_offsets = np.flatnonzero(data == _COMMA)
    return (
        np.diff(
            np.searchsorted(
                comma_offsets[~_compute_quote_states(data, comma_offsets)[0]], bounds
            )
        )
        + 1
    )


def _parse_records(
    records: pa.Array, width: int, indices: Sequence[int] = ()
) -> pa.Table:
    """Parse the fields at ``indices`` (all by default) into columns named by index.

    Raises ``ArrowInvalid`` unless every record has ``width`` fields.
    """
    # The leading blank line prevents Arrow from treating the first character as a byte-order mark.
    data = b"".join([b"\n", _get_bytes_and_offsets(records)[0].data, b"\n"])
    names = list(map(str, range(width)))
    convert_opts = arrow_csv.ConvertOptions(
        include_columns=list(map(str, indices)),
        column_types=dict.fromkeys(names, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    read_opts = arrow_csv.ReadOptions(
        column_names=names, block_size=len(data) + 1, use_threads=False
    )
    return arrow_csv.read_csv(
        pa.BufferReader(data),
        read_opts,
        arrow_csv.ParseOptions(newlines_in_values=True),
        convert_opts,
    )


def _read(
    own: Range, encoding: str, wanted: dict[str, str], keep_overlong: bool
) -> Iterator[pa.RecordBatch]:
    index_by_name = {name: index for index, name in enumerate(own.header)}
    overlong_type = pa.struct({"file": pa.string(), "fields": pa.list_(pa.string())})

    def parse_uniform(
        records: pa.Array, record_nos: np.ndarray, width: int
    ) -> pa.Table:
        indices = {
            name: index_by_name[name]
            for name in wanted.values()
            if index_by_name.get(name, width) < width
        }
        surplus = width - len(own.header)
        overlong = pa.nulls(len(records), overlong_type)
        fields = _parse_records(
            records, width, () if surplus > 0 else sorted({0, *indices.values()})
        )
        if surplus > 0:
            overlong_rows = [
                {"file": own.file, "fields": list(record.values())}
                for record in fields.to_pylist()
            ]
            if not keep_overlong:
                raise ValueError(
                    f"Too many fields in {own.file}: {records[0].as_py().decode().rstrip()[:1000]}"
                )
            overlong = pa.array(overlong_rows, overlong_type)
        counts = {
            "n_fields": np.int32(width).repeat(len(records)),
            "surplus": np.int32(surplus).repeat(len(records)),
        }
        nulls = pa.nulls(len(records), pa.string())
        cells = {
            alias: fields[str(indices[name])] if name in indices else nulls
            for alias, name in wanted.items()
        }
        return pa.table(
            {"record_no": record_nos, **counts, "overlong": overlong, **cells}
        )

    def parse_batch(records: pa.Array, record_nos: np.ndarray) -> pa.Table:
        try:
            return parse_uniform(records, record_nos, len(own.header))
        except pa.ArrowInvalid:
            widths = _count_fields(records)
        tables = (
            parse_uniform(records.filter(widths == n), record_nos[widths == n], n)
            for n in np.unique(widths).tolist()
        )
        return pa.concat_tables(tables).sort_by("record_no")

    record_no = own.first_record
    n_header_rows = int(own.start == 0)
    for records in _iter_record_batches(own.file, own.start, own.end, encoding):
        if count := len(records) - n_header_rows:
            yield from parse_batch(
                records[n_header_rows:], np.arange(record_no, record_no + count)
            ).to_batches()
        record_no, n_header_rows = record_no + count, 0
    if record_no != own.first_record + own.n_records:
        raise ValueError(f"{own.file} changed while it was read")
