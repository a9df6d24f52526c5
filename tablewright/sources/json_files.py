"""JSON readers and writers. Output has explicit nulls, unescaped non-ASCII text, and decimals and dates as strings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    format_string,
    from_json,
    inline,
    length,
    lit,
    posexplode,
    raise_error,
    regexp_replace,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from tablewright.functions.markup import json_safe
from tablewright.functions.names import column
from tablewright.operators.aggregates import collect_ordered
from tablewright.operators.documents import split_documents
from tablewright.operators.json_stream import JsonRecords
from tablewright.operators.ordering import row_index_in_partition
from tablewright.operators.reshape import union_by_name
from tablewright.sources.file_ranges import read_chunks, align_chunks_to_lines
from tablewright.sources.text_files import (
    BINARY_FILE_SCHEMA,
    UNSPLITTABLE_FILE_BYTES,
    list_documents,
    write_with_header_footer,
    write_text,
)
from tablewright.workspace import make_scratch_path

LAYOUTS = ("lines", "compact", "indented")

# NUL is a safe delimiter because it never appears unescaped in JSON.
_PAGE_DELIMITER = b"\0"


def _build_json_struct(schema: StructType) -> Column:
    return struct(
        *[
            json_safe(column(field.name), field.dataType).alias(field.name)
            for field in schema
        ]
    )


def _to_json(value: Column, indented: bool) -> Column:
    return to_json(value, {"ignoreNullFields": "false", "pretty": str(indented)})


def write_json(df: DataFrame, path: str, layout: str = "lines") -> None:
    """Overwrite ``path`` with JSON part files, preserving row order.

    The ``lines`` layout writes one object per line. ``compact`` and ``indented`` write one JSON array per file.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"The layout must be one of {', '.join(LAYOUTS)}")
    json_df = df.select(
        _to_json(_build_json_struct(df.schema), indented=layout == "indented")
    )
    if layout == "lines":
        json_df.write.mode("overwrite").text(path)
    else:
        write_with_header_footer(json_df, path, "[", "]", ",")


def write_paged_json(
    pages_df: DataFrame, path: str, key: str, layout: str = "lines"
) -> None:
    """Write JSON sorted by ``key``, for records whose last field is an array that may be too large for one row.

    Each record spans rows numbered by ``page`` from 1 to ``n_pages``. Every page repeats the other fields and holds a
    non-empty slice of the array. Pages are concatenated into one object, which is never split across files.
    Multi-page records are sorted and serialized in parallel; the task writing the output file only copies their pages.
    See ``write_json`` for the layouts.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"The layout must be one of {', '.join(LAYOUTS)}")
    schema = pages_df.drop("page", "n_pages").schema
    indented = layout == "indented"
    record = _build_json_struct(schema)
    has_next_page = col("page") < col("n_pages")
    continuation = concat(
        substr(_to_json(record[schema.names[-1]], indented), lit(2)),
        lit("\n}" if indented else "}"),
    )
    fragment = when(col("page") == 1, _to_json(record, indented)).otherwise(
        continuation
    )
    fragment = when(
        has_next_page, regexp_replace(fragment, r" ?\]\s*\}\z", "")
    ).otherwise(fragment)
    sorted_df = _sort_pages(pages_df, key, fragment)
    if layout == "lines":
        # The writer appends lineSep to every row, so use a space for it and put the newline before each new record.
        prefix = when(~col("opens"), ",").when(col("_place") > 0, "\n")
        lines_df = sorted_df.withColumn("_place", row_index_in_partition()).select(
            concat_ws("", prefix, "text")
        )
        lines_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
            path, lineSep=" "
        )
    else:
        write_with_header_footer(
            sorted_df.select("text"), path, "[", "]", ",", UNSPLITTABLE_FILE_BYTES
        )


def _sort_pages(pages_df: DataFrame, key: str, fragment: Column) -> DataFrame:
    """Return sorted page ``text``, keeping each record in one partition. ``opens`` flags a record's first page."""
    multi_page_df = pages_df.filter("n_pages > 1")
    if multi_page_df.isEmpty():
        return pages_df.orderBy(key).select(
            fragment.alias("text"), lit(True).alias("opens")
        )

    spill_dir = make_scratch_path(pages_df.sparkSession, "pages")
    serialized_df = (
        multi_page_df.repartitionByRange(key, "page")
        .sortWithinPartitions(key, "page")
        .select(key, fragment)
    )
    serialized_df.write.partitionBy(key).option("maxRecordsPerFile", 0).text(
        spill_dir, "none", lineSep=_PAGE_DELIMITER.decode()
    )
    listing_schema = StructType.fromDDL(BINARY_FILE_SCHEMA).add(pages_df.schema[key])
    files_df = (
        pages_df.sparkSession.read.format("binaryFile")
        .schema(listing_schema)
        .load(spill_dir)
    )
    spill_paths_df = files_df.select(col("path").alias("_file"), key)
    combined_df = pages_df.filter("n_pages = 1").unionByName(
        spill_paths_df, allowMissingColumns=True
    )
    sorted_df = combined_df.repartitionByRange(key).sortWithinPartitions(
        key, length("_file"), "_file"
    )
    text_df = sorted_df.select(
        column(key).alias("key"),
        when(col("_file").isNull(), fragment).alias("text"),
        "_file",
    )
    return text_df.mapInArrow(_inline_spilled_pages, "text string, opens boolean")


def _inline_spilled_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pass single-page records through and replace each spill file reference with the pages in that file."""
    last_key = object()
    for batch in batches:
        start = 0
        for index in [*np.flatnonzero(batch["_file"].is_valid()), len(batch)]:
            yield pa.record_batch(
                {
                    "text": batch["text"][start:index],
                    "opens": np.ones(index - start, bool),
                }
            )
            start = index + 1
            for spill_row in batch[index:start].to_pylist():
                for chunk in align_chunks_to_lines(
                    read_chunks(spill_row["_file"]), _PAGE_DELIMITER
                ):
                    fragments = pa.array(
                        chunk.split(_PAGE_DELIMITER)[:-1], batch["text"].type
                    )
                    is_first_page = (np.arange(len(fragments)) == 0) & (
                        spill_row["key"] != last_key
                    )
                    last_key = spill_row["key"]
                    yield pa.record_batch({"text": fragments, "opens": is_first_page})


def read_json(
    spark: SparkSession, path: str, schema: StructType | str, layout: str = "lines"
) -> DataFrame:
    """Read JSON files written by ``write_json``."""
    return spark.read.schema(schema).json(
        path, multiLine=layout != "lines", mode="FAILFAST"
    )


def read_json_records(
    spark: SparkSession, path: str, key: str, schema: StructType | str
) -> DataFrame:
    """Read records from JSON files of any size, each with an array of objects at the top level or under ``key``.

    Fails if a file has any other structure or a record does not match ``schema``. Use ``parse_json_files`` to
    quarantine such files instead, or to read without a schema.
    """
    raw_parser = JsonRecords(key, {"text": "string"}, lambda _, text: {"text": text})
    parse_error = raise_error(
        format_string("No array of records in %s: %s", "file_id", "error")
    )
    record = when(
        col("error").isNull(), from_json("text", schema, {"mode": "FAILFAST"})
    ).otherwise(parse_error)
    raw_df = split_documents(list_documents(spark, path), raw_parser).filter(
        "text IS NOT NULL OR error IS NOT NULL"
    )
    return raw_df.select(inline(array(record)))


def parse_json_records(
    text: Column, key: str, schema: StructType | str, mode: str = "PERMISSIVE"
) -> Column:
    """Parse the array of objects at the top level of JSON ``text`` or under ``key``. Return null if there is none."""
    array_type = ArrayType(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    nested_records = from_json(
        text, StructType([StructField(key, array_type)]), {"mode": mode}
    )[key]
    return when(
        text.rlike(r"\A\s*\["), from_json(text, array_type, {"mode": mode})
    ).otherwise(nested_records)


def write_json_report(report_df: DataFrame, path: str) -> None:
    """Overwrite the single file ``path`` with a small report as an indented JSON array, ordered by ``seq``."""
    entries = collect_ordered(_build_json_struct(report_df.drop("seq").schema), ["seq"])
    write_text(
        report_df.agg(_to_json(entries, indented=True).alias("text")), path, "text"
    )


def write_json_reports(reports: Mapping[str, DataFrame], path: str) -> None:
    """Write several reports as one JSON object that maps each name to an array. See ``write_json_report``."""
    entries_df = union_by_name(
        report_df.select(
            "seq", _build_json_struct(report_df.drop("seq").schema).alias(name)
        )
        for name, report_df in reports.items()
    )
    arrays = [
        collect_ordered(column(name), ["seq"], column(name).isNotNull()).alias(name)
        for name in reports
    ]
    write_text(
        entries_df.agg(_to_json(struct(*arrays), indented=True).alias("text")),
        path,
        "text",
    )


def read_json_report(spark: SparkSession, path: str, fields: str) -> DataFrame:
    """Read a report written by ``write_json_report``, adding each row's 1-based position as ``seq``."""
    entries = from_json("value", f"array<struct<{fields}>>", {"mode": "FAILFAST"})
    return (
        spark.read.text(path, wholetext=True)
        .select(posexplode(entries))
        .selectExpr("pos + 1 AS seq", "col.*")
    )
