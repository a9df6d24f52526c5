"""Read files by byte range, for formats whose record boundaries cannot be determined from a split alone.

A job splits the files into blocks, scans the blocks in parallel, and uses the results to compute record-aligned ranges.
``read_ranges`` then exposes those ranges as the input partitions of a data source, so each task receives only its own
ranges. Tasks open the files through PyArrow, which supports mounted folders, HDFS, S3, GCS and Azure. Files in any
other storage system are first staged in the shared folder using Spark's own reader.
"""

from __future__ import annotations

import base64
import math
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from types import SimpleNamespace
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    regexp_replace,
    sequence,
    when,
)
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources import filesystem
from tablewright.workspace import MIN_TASK_BYTES, get_input_bytes, make_scratch_path

# The number of bytes a task reads at a time.
CHUNK_BYTES = 4 << 20
# A longer line or record is reported as an error, instead of exhausting the worker's memory.
MAX_RECORD_BYTES = 256 << 20
ROWS_PER_BATCH = 2_000
# Sentinel in a stream of rows that flushes the current batch before it is full.
END_OF_BATCH = None

# Extensions of files that are decompressed on read and therefore not splittable.
COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|zst)$"
# Prefixes of PyArrow error messages that indicate corrupt compressed data rather than a storage failure.
_DECOMPRESSION_ERRORS = (
    "Truncated compressed stream",
    "zlib inflate failed",
    "bz2 decompress failed",
    "ZSTD decompress failed",
)

# One row of a ranges table: ``file``, ``start``, ``end`` (None for end of file), and any job-specific fields.
Range = SimpleNamespace


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else re.sub("^s3[an]:", "s3:", quote(path, safe=":/@"))
    )


@contextmanager
def write_whole(path: str) -> Iterator[pa.NativeFile]:
    """Write a file from a task, renaming it into place once complete so a failed attempt leaves no partial output."""
    fs, fs_path = resolve_file_system(path)
    folder = fs_path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    fs.create_dir(folder)
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20)
    try:
        with stream:
            yield stream
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, fs_path)


def read_chunks(
    file: str, start: int = 0, end: int | None = None, size: int = CHUNK_BYTES
) -> Iterator[bytes]:
    """Yield chunks of ``file`` from ``start`` up to ``end``. Offsets in a compressed file count decompressed bytes.

    A truncated or corrupt compressed file raises ``ValueError``, like any malformed content. ``OSError`` is reserved
    for storage failures, where a task retry may succeed.
    """
    with _opened(file) as stream:
        offset = stream.seek(start) if stream.seekable() else 0
        while offset < start and (skipped := stream.read(min(size, start - offset))):
            offset += len(skipped)
        while chunk := stream.read(
            size if end is None else max(min(size, end - offset), 0)
        ):
            offset += len(chunk)
            yield chunk


@contextmanager
def _opened(file: str) -> Iterator[pa.NativeFile]:
    fs, fs_path = resolve_file_system(file)
    try:
        with (
            fs.open_input_stream(fs_path)
            if re.search(COMPRESSED_FILE_PATTERN, file)
            else fs.open_input_file(fs_path)
        ) as stream:
            yield stream
    except OSError as error:
        if not str(error).startswith(_DECOMPRESSION_ERRORS):
            raise
        raise ValueError(f"the compressed data is damaged: {error}") from error


def find_line_start(file: str, offset: int | None, line_ends: bytes) -> int | None:
    """Return the first position at or after ``offset`` that follows a byte in ``line_ends``, or the end of the file."""
    if not offset:
        return offset
    cursor = offset - 1
    line_end_pattern = re.compile(b"[%s]" % line_ends)
    for chunk in read_chunks(file, cursor, size=1 << 16):
        if match := line_end_pattern.search(chunk):
            return cursor + match.end()
        cursor += len(chunk)
        check_record_size(cursor - offset)
    return cursor


def align_chunks_to_lines(chunks: Iterable[bytes], line_ends: bytes) -> Iterator[bytes]:
    """Rechunk a byte stream so that every chunk, except possibly the last, ends with a byte in ``line_ends``."""
    remainder = b""
    for chunk in chunks:
        if split_at := max(map(chunk.rfind, line_ends)) + 1:
            yield remainder + chunk[:split_at]
            remainder = b""
        remainder += chunk[split_at:]
        check_record_size(len(remainder))
    if remainder:
        yield remainder


def check_record_size(size: int) -> None:
    """Raise ``ValueError`` if a partially read record exceeds ``MAX_RECORD_BYTES``."""
    if size > MAX_RECORD_BYTES:
        raise ValueError(f"a record has more than {MAX_RECORD_BYTES >> 20} MiB")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file`` and ``length`` of all non-empty files in a folder or matching a pattern.

    Files are not opened unless only Hadoop supports their storage system or has its credentials. In that case tasks
    copy them to the shared folder, which requires each file to fit in a task's memory, and the copies are listed
    instead. Each copy's path ends with the original's.
    """
    filesystem.require_paths(spark, path)
    files_df = spark.read.format("binaryFile").load(path)
    if not _is_pyarrow_accessible(filesystem.qualify_path(spark, path)):
        files_df = _stage_files(files_df)
    return files_df.selectExpr("path AS file", "length")


def _is_pyarrow_accessible(path: str) -> bool:
    try:
        fs, fs_path = resolve_file_system(path)
        fs.get_file_info(fs_path)
    except (OSError, pa.ArrowException):
        return False
    return True


def _stage_files(files_df: DataFrame) -> DataFrame:
    spark = files_df.sparkSession
    folder = filesystem.qualify_path(spark, make_scratch_path(spark, "copies"))

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                with write_whole(folder + name.as_py()) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["name"])

    uri_path = regexp_replace("path", r"\A[^/]*(//[^/]*)?", "")
    # File listing would skip folders whose names start with a dot or an underscore.
    staged_path = regexp_replace(uri_path, "/(?=[._])", "/-")
    copied_df = files_df.select(staged_path.alias("name"), "content").mapInArrow(
        copy_files, "name string"
    )
    copied_df.write.text(f"{folder}/_copied")
    return spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)


def compute_bytes_per_task(spark: SparkSession, total: int) -> int:
    """Return how many of ``total`` bytes each task should read to keep all cores busy, capped at Spark's split size."""
    target_bytes = max(
        math.ceil(total / spark.sparkContext.defaultParallelism), MIN_TASK_BYTES
    )
    return min(target_bytes, spark._jconf.filesMaxPartitionBytes())


def split_into_blocks(
    files_df: DataFrame, can_cut: bool = True, total: int | None = None
) -> DataFrame:
    """Split the files from ``list_files`` into blocks from ``start`` to ``end``, which is null in a file's last block.

    ``total`` is the combined size of all files, which cannot be inferred once the listing has been materialized.
    """
    total = get_input_bytes(files_df) if total is None else total
    size = compute_bytes_per_task(files_df.sparkSession, total)
    n_blocks = when(
        lit(can_cut) & ~col("file").rlike(COMPRESSED_FILE_PATTERN),
        F.round(col("length") / size),
    ).cast("long")
    blocks_df = files_df.withColumn("last", (greatest(n_blocks, lit(1)) - 1) * size)
    blocks_df = blocks_df.withColumn(
        "start", explode(sequence(lit(0), "last", lit(size)))
    )
    blocks_df = blocks_df.withColumn(
        "end", when(col("start") < col("last"), col("start") + size)
    ).drop("last")
    return blocks_df.repartition(max(math.ceil(total / size), 1))


def flat_map_ranges(
    ranges_df: DataFrame, map_fn: Callable[[Range], Iterable[dict | None]], schema: str
) -> DataFrame:
    """Apply ``map_fn`` to each range within its partition and flatten the results into rows of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_ranges = (Range(**row) for batch in batches for row in batch.to_pylist())
        return to_record_batches(
            (row for file_range in file_ranges for row in map_fn(file_range)),
            arrow_schema,
        )

    return ranges_df.mapInArrow(map_partition, schema)


def to_record_batches(
    rows: Iterable[dict | None], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Batch ``rows``, flushing at ``ROWS_PER_BATCH`` rows or on ``END_OF_BATCH``. Missing fields are null."""
    buffer = []
    for row in chain(rows, [END_OF_BATCH]):
        if row is not END_OF_BATCH:
            buffer.append(row)
        if buffer and (row is END_OF_BATCH or len(buffer) == ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer = []


@dataclass(frozen=True)
class StoredRanges:
    """A ranges table stored in the shared folder, with the target number of bytes per task."""

    rows: DataFrame
    folder: str
    bytes_per_task: int

    @classmethod
    def of(cls, df: DataFrame, total_bytes: int) -> StoredRanges:
        """Write ranges to Parquet. ``df`` must have ``file``, ``start``, ``end`` and on-disk ``size`` columns."""
        spark = df.sparkSession
        folder = filesystem.qualify_path(spark, make_scratch_path(spark, "ranges"))
        df.write.parquet(folder)
        return cls(
            spark.read.schema(df.schema).parquet(folder),
            folder,
            compute_bytes_per_task(spark, total_bytes),
        )


def read_ranges(
    ranges: StoredRanges,
    read_fn: Callable[[Range], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Read each range into a DataFrame with ``read_fn``. Adjacent small ranges are coalesced into one partition.

    If the ranges have ``n_records``, each also gets ``first_record``: the number of preceding records, ordered by file
    name and offset.
    """
    spark = ranges.rows.sparkSession
    with _registration_lock:
        if spark not in _registered_sessions:
            spark.dataSource.register(_RangeSource)
            _registered_sessions.add(spark)
    reader = _RangeReader(ranges.folder, ranges.bytes_per_task, read_fn)
    serialized_reader = base64.b64encode(cloudpickle.dumps(reader)).decode()
    return (
        spark.read.format(_RangeSource.name())
        .schema(schema)
        .load(reader=serialized_reader)
    )


@dataclass(frozen=True)
class _RangeReader(DataSourceReader):
    """Reader for stored ranges. It is serialized to every task, so it holds their location rather than the ranges."""

    folder: str
    bytes_per_task: int
    read_one: Callable[[Range], Iterator[pa.RecordBatch]]

    def partitions(self) -> list[InputPartition]:
        fs, folder = resolve_file_system(self.folder)
        ranges_table = pq.read_table(folder, filesystem=fs).sort_by(
            [("file", "ascending"), ("start", "ascending")]
        )
        partition_ranges = [[]]
        partition_bytes = 0
        record_offset = 0
        for row in ranges_table.to_pylist():
            if (
                partition_bytes
                and partition_bytes + row["size"] / 2 > self.bytes_per_task
            ):
                partition_ranges.append([])
                partition_bytes = 0
            partition_ranges[-1].append(Range(**row, first_record=record_offset))
            partition_bytes = partition_bytes + row["size"]
            record_offset = record_offset + row.get("n_records", 0)
        return list(map(InputPartition, partition_ranges))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for file_range in partition.value:
            yield from self.read_one(file_range)


class _RangeSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "tablewright_ranges"

    def reader(self, schema: StructType) -> DataSourceReader:
        return cloudpickle.loads(base64.b64decode(self.options["reader"]))


_registered_sessions: WeakSet[SparkSession] = WeakSet()
_registration_lock = threading.Lock()
