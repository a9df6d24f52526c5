"""Text output: single files for small reports, and self-contained part files for large exports."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

from tablewright.operators.ordering import Order
from tablewright.sources import filesystem
from tablewright.sources.file_ranges import list_files
from tablewright.workspace import make_scratch_path

# Limit records per file because most JSON and XML readers load the whole document into memory.
RECORDS_PER_FILE = 50_000
UNSPLITTABLE_FILE_BYTES = 2**62

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
DOCUMENT_COLUMNS = ("path AS file_id", "content AS body")


def write_text(df: DataFrame, path: str, text: Column | str, order: Order = ()) -> None:
    """Overwrite the single UTF-8 file ``path`` with one line per row, in ``order``. For human-readable reports."""
    staging_dir = make_scratch_path(df.sparkSession, "text")
    single_partition_df = df.repartition(1)
    sorted_df = (
        single_partition_df.sortWithinPartitions(*order)
        if order
        else single_partition_df
    )
    sorted_df.select(text).write.option("maxRecordsPerFile", 0).text(
        staging_dir, compression="none"
    )
    (part_file,) = filesystem.glob_paths(df.sparkSession, f"{staging_dir}/part-*")
    filesystem.copy_file(df.sparkSession, part_file, path)


def write_with_header_footer(
    df: DataFrame,
    path: str,
    opening: str,
    closing: str | None = None,
    separator: str = "",
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Overwrite ``path`` with a single-column DataFrame, wrapping each part file in ``opening`` and ``closing``.

    Records are streamed in order, each on a new line. All but the last record in a file are followed by ``separator``.
    """

    def to_line_batch(*texts: str | None) -> pa.RecordBatch:
        return pa.record_batch({"line": pa.array(texts, pa.string()).drop_null()})

    def add_header_footer(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Buffer the latest record until we know whether it is the last one in its file.
        pending, n_written = None, 0
        for batch in batches:
            texts = batch.column(0).cast(pa.string())
            while len(texts):
                remaining_capacity = records_per_file - n_written % records_per_file
                chunk = texts[:remaining_capacity]
                texts = texts[remaining_capacity:]
                if pending is None:
                    yield to_line_batch(opening)
                else:
                    yield (
                        to_line_batch(pending, closing, opening)
                        if remaining_capacity == records_per_file
                        else to_line_batch(pending + separator)
                    )
                yield pa.record_batch(
                    {"line": pc.binary_join_element_wise(chunk[:-1], separator, "")}
                )
                pending = chunk[-1].as_py()
                n_written = n_written + len(chunk)
        if pending is not None:
            yield to_line_batch(pending, closing)
        elif TaskContext.get().partitionId() == 0:
            yield to_line_batch(opening, closing)

    output_df = df.toDF("line").mapInArrow(add_header_footer, "line string")
    rows_per_file = records_per_file + to_line_batch(opening, closing).num_rows
    output_df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).text(
        path
    )


def list_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return the path (``file_id``) and ``length`` of every file, including empty ones. See ``list_files``."""
    non_empty_df = list_files(spark, path).toDF("file_id", "length")
    return non_empty_df.union(
        read_empty_documents(spark, path).selectExpr("file_id", "0L")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file, with its path as ``file_id`` and its raw bytes as ``body`` (null for empty files)."""
    filesystem.require_paths(spark, path)
    non_empty_df = (
        spark.read.format("binaryFile").load(path).selectExpr(*DOCUMENT_COLUMNS)
    )
    return non_empty_df.unionByName(read_empty_documents(spark, path))


def read_empty_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``read_documents`` rows for zero-byte files, which Spark lists but never scans."""
    scan_df = spark.read.format("binaryFile").load(path)
    jvm = spark._jvm
    file_uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    listing_df = DataFrame(
        spark._jsparkSession.createDataset(file_uris, string_encoder).toDF(), spark
    )
    decoded_path = url_decode(
        replace(regexp_replace("value", r"\A(\w+):///", "$1:/"), lit("+"), lit("%2B"))
    )
    empty_files_df = listing_df.select(decoded_path.alias("file_id")).subtract(
        scan_df.select("path")
    )
    return empty_files_df.withColumn("body", lit(None).cast("binary"))
