"""Lossless reading and writing of UTF-8 CSV, with quotes escaped by doubling."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tablewright.functions.cells import MISSING_MARKERS
from tablewright.functions.names import quoted
from tablewright.operators.aggregates import concat_ordered
from tablewright.operators.cleaning import normalize_nulls
from tablewright.operators.columns import require_columns, get_string_columns
from tablewright.operators.inference import infer_numeric_strict
from tablewright.operators.joins import lookup, with_accurate_size
from tablewright.operators.ordering import (
    Order,
    cut_aggregate_into_ranges,
    add_running_totals,
)
from tablewright.sources import filesystem
from tablewright.sources.csv_records import UTF8, CsvRecords, read_csv_records
from tablewright.sources.text_files import write_with_header_footer
from tablewright.workspace import ensure_columnar, stash, run_concurrently

# The column that records the original order of a file's rows.
LINE_NO_COLUMN = "line_no"

# By default Spark escapes quotes with a backslash, trims values, drops NUL characters inside quotes, and treats every
# line break as the end of a record.
READ_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "mode": "FAILFAST",
}
WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Part file numbers are padded to five digits, so lexicographic and numeric order only agree up to this many files.
_MAX_ORDERED_FILES = 100_000


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    columns: Sequence[str] | None = None,
    keep_empty: bool = False,
    rows_per_file: int = 0,
) -> None:
    """Overwrite ``path`` with minimally quoted CSV files: one per task, or more if limited by ``rows_per_file``.

    Nulls are written as empty fields. So are empty strings, unless ``keep_empty`` is set, which writes them as ``""``.
    """
    selected_df = df if columns is None else df.select(*map(quoted, columns))
    writer = selected_df.write.mode("overwrite").options(
        **WRITE_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer.csv(path, header=header, emptyValue='""' if keep_empty else "")


def write_sorted_csv(
    df: DataFrame, path: str, order: Order, columns: Sequence[str] | None = None
) -> None:
    """Write range-partitioned CSV files with headers, globally sorted by ``order`` when read in file name order."""
    if df.sparkSession._jconf.numShufflePartitions() > _MAX_ORDERED_FILES:
        sorted_df = df.repartitionByRange(
            _MAX_ORDERED_FILES, *order
        ).sortWithinPartitions(*order)
    else:
        sorted_df = df.orderBy(*order)
    write_csv(sorted_df, path, columns=columns, keep_empty=True)


def build_sparse_csv_lines(
    cells_df: DataFrame, record_keys: Sequence[str], width: int
) -> DataFrame:
    """Build one CSV line of ``width`` fields per record from cells with a 1-based ``column_no`` and a ``value``.

    The fields never become Spark columns, so there can be any number of them. Cells with a null ``column_no`` are
    ignored.
    """
    cell = when(
        col("column_no").isNotNull(),
        struct("column_no", csv_field(col("value")).alias("text")),
    )
    line_sql = """array_join(transform(cells, (cell, place) ->
        repeat(',', cell.column_no - coalesce(get(cells, place - 1).column_no, 1)) || coalesce(cell.text, '')), '')"""
    padded_sql = f"{line_sql} || repeat(',', {width} - coalesce(try_element_at(cells, -1).column_no, 1)) AS line"
    lines_df = cells_df.groupBy(*record_keys).agg(
        sort_array(collect_list(cell)).alias("cells")
    )
    lines_df = lines_df.sortWithinPartitions(*record_keys).selectExpr(padded_sql)
    # Readers skip blank lines, so a single empty field has to be quoted.
    return lines_df.replace("", '""') if width == 1 else lines_df


def write_csv_lines(
    lines_df: DataFrame, path: str, header_df: DataFrame | None = None
) -> None:
    """Overwrite ``path`` with preformatted CSV lines. ``header_df`` gives each file's header as (name, index) rows."""
    if header_df is None:
        lines_df.write.mode("overwrite").text(path)
    else:
        header = concat_ordered(csv_field(col("title")), ["place"], ",")
        write_with_header_footer(
            lines_df,
            path,
            opening=header_df.toDF("title", "place").agg(header).first()[0],
        )


def csv_field(text: Column) -> Column:
    """Format ``text`` as a CSV field, quoting it only when necessary."""
    quote = lit('"')
    return when(
        text.rlike('[",\\r\\n]'), concat(quote, replace(text, quote, lit('""')), quote)
    ).otherwise(text)


def write_reports(
    spark: SparkSession, folder: str, reports: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Compute independent reports concurrently and write each to ``NAME.csv`` in ``folder``."""

    def write_report(name: str) -> None:
        write_csv(reports[name](), f"{folder}/{name}.csv")

    run_concurrently(spark, *[partial(write_report, name) for name in reports])


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read the output of ``write_csv``. Only empty fields are null, and any header must match ``schema``."""
    filesystem.require_paths(spark, path)
    # A nullValue that never occurs in the data makes Spark distinguish a quoted empty string from an empty field.
    reader = spark.read.schema(schema).options(
        **READ_OPTIONS, nullValue=uuid.uuid4().hex, enforceSchema=not header
    )
    # Without a header line, Spark would infer the line separator from the contents of the first value.
    return reader.csv(path, header=header, lineSep=None if header else "\n")


def read_csv_text(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    strict: bool = True,
    markers: Collection[str] = MISSING_MARKERS,
    rename: Callable[[str], str] = str,
    first_line: int | None = None,
    encoding: str = UTF8,
) -> DataFrame:
    """Read CSV files with headers in splits, with all columns as strings and empty fields and ``markers`` as null.

    Columns are matched across files by name, after applying ``rename``. Any of ``columns`` missing from all files
    raise an error if ``strict`` and are skipped otherwise. Short records are padded with nulls, and a record with too
    many fields fails the read. A file that is not in ``encoding`` fails immediately; see ``read_csv_records``.
    ``first_line`` adds a ``line_no`` column; see ``resolve_line_number``. Pass the result to ``ensure_columnar`` if it
    is used more than once.
    """
    records = read_csv_records(spark, path, rename, encoding)
    line_no_columns = [] if first_line is None else [LINE_NO_COLUMN]
    names = [name for name in records.names if name not in line_no_columns]
    if columns is not None:
        if strict:
            null_exprs = [f"NULL AS {quoted(name)}" for name in line_no_columns + names]
            columns = require_columns(spark.range(0).selectExpr(*null_exprs), *columns)
        names = [name for name in dict.fromkeys(columns) if name in names]
    df = records.rows(line_no_columns + names)
    if line_no_columns:
        df = df.withColumn(LINE_NO_COLUMN, resolve_line_number(records, first_line))
    df = df.selectExpr(*line_no_columns, *[f"cells.{quoted(name)}" for name in names])
    return normalize_nulls(df, markers) if markers else df


def resolve_line_number(records: CsvRecords, first_line: int) -> Column:
    """Return the source ``line_no`` column if every file has one, otherwise number the records from ``first_line``."""
    has_line_no = records.headers and all(
        LINE_NO_COLUMN in header for header in records.headers
    )
    if not has_line_no:
        return (col("record_no") + first_line).alias(LINE_NO_COLUMN)
    line_no = col("cells")[LINE_NO_COLUMN]
    return (
        when(col("surplus") > 0, line_no.try_cast("long"))
        .otherwise(line_no.cast("long"))
        .alias(LINE_NO_COLUMN)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    texts: Collection[str] = (),
    markers: Collection[str] = MISSING_MARKERS,
    encoding: str = UTF8,
) -> DataFrame:
    """Read with ``read_csv_text`` and cast fully numeric columns to double, except those listed in ``texts``."""
    df = ensure_columnar(read_csv_text(spark, path, markers=markers, encoding=encoding))
    return infer_numeric_strict(
        df, [name for name in get_string_columns(df) if name not in texts]
    )


def add_record_numbers(
    scan_df: DataFrame, output_column: str, start: int = 1
) -> DataFrame:
    """Prepend a record number column to a file scan, ordered by file name and then by position in the file.

    The records are not shuffled. Each task numbers the records in its file split, and only the splits are sorted.
    """
    split_key = struct(
        col("_metadata.file_path"), col("_metadata.file_block_start")
    ).alias("_stretch")
    indexed_df = stash(
        scan_df.select("*", split_key, monotonically_increasing_id().alias("_counter")),
        "records",
    )
    counts_df = indexed_df.groupBy("_stretch").agg(
        count("*").alias("n"), F.min("_counter").alias("first")
    )
    totals_df = add_running_totals(
        cut_aggregate_into_ranges(counts_df, ["_stretch"]), ["_stretch"], ["n"]
    )
    offsets_df = with_accurate_size(
        totals_df.selectExpr("_stretch", f"{start} + n_before - first AS _shift")
    )
    record_no = (col("_counter") + col("_shift")).alias(output_column)
    return lookup(indexed_df, offsets_df, "_stretch").select(
        record_no, *map(quoted, scan_df.columns)
    )
