"""Recompression and indexing of single-stream gzip WARC archives for random access.

A gzip stream is not splittable, so each archive is streamed once through a single task, one megabyte at a time. The
task writes each record as a separate gzip member, along with a sidecar index of the members. Any number of tasks can
then read an archive in parallel, and filtering the index limits which byte ranges are read.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.llm.arrays import run_start_mask
from tablewright.sources import filesystem
from tablewright.sources.file_ranges import (
    Range,
    flat_map_ranges,
    split_into_blocks,
    resolve_file_system,
    list_files,
    compute_bytes_per_task,
    write_whole,
)
from tablewright.workspace import stash

INDEX_SUFFIX = ".index.jsonl"
MAX_HEADER_BYTES = 16 << 20
# Buffer size for decompression and for coalesced reads of adjacent members.
READ_BUFFER_BYTES = 1 << 20

# Maps index columns to the WARC header fields they are copied from.
INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
}

_BLANK_LINE = b"\r\n\r\n"
# Matches a status or request line and the headers up to a blank line. Some servers send LF instead of CRLF.
_HTTP_HEADER_PATTERN = re.compile(
    rb"\s*+((?:HTTP/|[A-Z]++ \S++ HTTP/).*?)(?:\r?\n\r?\n|\Z)", re.DOTALL
)
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n"
)
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_REPORT_SCHEMA = "source string, file string, n_records long, error string"
_RECORD_SCHEMA = "file string, offset long, headers map<string, string>, http_headers map<string, string>, payload binary"


def normalise_archives(
    spark: SparkSession, source: str, folder: str, level: int = 1
) -> DataFrame:
    """Rewrite the gzip WARC files at ``source`` into ``folder``, with one gzip member per record and a sidecar index.

    Record bytes and order are preserved regardless of type or size. ``level`` is the zlib compression level. Returns
    one row per archive with its ``source``, output ``file`` and ``n_records``. A corrupt or truncated archive produces
    no file and reports the cause in ``error``. Extra blank lines between records and zero-byte files are skipped.
    Output names are deterministic and files appear only once complete, so task retries and reruns are idempotent.
    """
    archives = split_into_blocks(list_files(spark, source), can_cut=False)
    normalise = partial(
        _normalise_archive, folder=filesystem.qualify_path(spark, folder), level=level
    )
    return stash(flat_map_ranges(archives, normalise, _REPORT_SCHEMA), "archives")


def _normalise_archive(archive: Range, folder: str, level: int) -> Iterator[dict]:
    stem = re.sub(r"(\.warc|\.txt)?(\.gz)?$", "", archive.file.rpartition("/")[2])
    name = f"{stem}-{hashlib.sha256(archive.file.encode()).hexdigest()[:16]}.warc.gz"
    fs, path = resolve_file_system(archive.file)
    n_records = 0
    try:
        with (
            fs.open_input_stream(
                path, compression=None, buffer_size=READ_BUFFER_BYTES
            ) as compressed,
            write_whole(f"{folder}/{name}{INDEX_SUFFIX}") as index_file,
            write_whole(f"{folder}/{name}") as output_file,
        ):
            stream = io.BufferedReader(
                gzip.GzipFile(fileobj=compressed, mode="rb"), READ_BUFFER_BYTES
            )
            while header := _read_header(stream):
                fields, offset = _parse_header_fields(header), output_file.tell()
                compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
                output_file.write(compressor.compress(header))
                for chunk in _read_block(stream, fields.get("content-length", "")):
                    output_file.write(compressor.compress(chunk))
                output_file.write(compressor.flush())
                entry = {
                    "file": name,
                    "offset": offset,
                    "length": output_file.tell() - offset,
                }
                entry |= {
                    column: fields.get(field)
                    for column, field in INDEXED_FIELDS.items()
                }
                index_file.write(json.dumps(entry).encode() + b"\n")
                n_records += 1
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"source": archive.file, "error": f"after {n_records} records: {error}"}
    else:
        yield {
            "source": archive.file,
            "file": f"{folder}/{name}",
            "n_records": n_records,
        }


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's version line, fields and trailing blank line. Return empty bytes at EOF."""
    lines = iter(partial(stream.readline, MAX_HEADER_BYTES), b"")
    header = bytearray(next((line for line in lines if not line.isspace()), b""))
    if header and not header.startswith(b"WARC/"):
        raise ValueError("no record starts where one should")
    while header and not header.endswith(_BLANK_LINE):
        if not (line := stream.readline(MAX_HEADER_BYTES - len(header))):
            raise ValueError("the fields of a record do not end")
        header += line
    return bytes(header)


def _read_block(stream: BinaryIO, content_length: str) -> Iterator[bytes]:
    """Yield a record's content in chunks, followed by the blank line that terminates the record."""
    if not content_length.isdecimal():
        raise ValueError("a record has no Content-Length")
    remaining = int(content_length)
    while remaining and (chunk := stream.read(min(remaining, READ_BUFFER_BYTES))):
        remaining -= len(chunk)
        yield chunk
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise ValueError("a record does not end where its Content-Length says")
    yield _BLANK_LINE


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse WARC or HTTP fields, keyed by lower-case name. Skips the first line and unfolds continuation lines."""
    lines = re.sub(
        r"\n[ \t]+", " ", header.decode(errors="replace").replace("\r\n", "\n")
    ).split("\n")[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    }


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the indexes in ``folder``: ``file``, ``offset``, ``length`` and ``INDEXED_FIELDS`` for each record."""
    schema = ", ".join(
        [
            "file string, offset long, length long",
            *[f"{column} string" for column in INDEXED_FIELDS],
        ]
    )
    reader = spark.read.schema(schema).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    index = reader.json(filesystem.glob_paths(spark, folder))
    return index.withColumn(
        "file", concat(lit(f"{filesystem.qualify_path(spark, folder)}/"), "file")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by rows from ``read_index``. Each record must fit in a task's memory.

    Returns ``file``, ``offset`` and ``headers``, keyed by lower-case name. HTTP messages are split into
    ``http_headers`` and ``payload``, with chunked transfer encoding decoded. Any other content, including a response
    without a status line, is returned whole as the payload. The index is range-partitioned evenly across tasks
    regardless of archive size, and reads of adjacent members are coalesced.
    """
    byte_ranges = index.select("file", "offset", "length")
    total_bytes = byte_ranges.agg(F.sum("length")).first()[0] or 0
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, starts, lengths = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            is_read_start = (
                run_start_mask(files)
                | run_start_mask(starts // READ_BUFFER_BYTES)
                | (starts != np.roll(starts + lengths, 1))
            )
            for first, stop in pairwise([*np.flatnonzero(is_read_start), len(batch)]):
                bounds = [
                    *starts[first:stop].tolist(),
                    int(starts[stop - 1] + lengths[stop - 1]),
                ]
                yield pa.RecordBatch.from_pylist(
                    list(_read_gzip_members(files[first], bounds)), schema
                )

    num_partitions = (
        total_bytes // compute_bytes_per_task(index.sparkSession, total_bytes) + 1
    )
    partitioned = byte_ranges.repartitionByRange(
        num_partitions, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    return partitioned.mapInArrow(read_partition, _RECORD_SCHEMA)


def _read_gzip_members(file: str, bounds: list[int]) -> Iterator[dict]:
    fs, path = resolve_file_system(file)
    with fs.open_input_file(path) as archive:
        data = memoryview(archive.read_at(bounds[-1] - bounds[0], bounds[0]))
    for start, end in pairwise(bounds):
        record = zlib.decompress(
            data[start - bounds[0] : end - bounds[0]], _GZIP_FORMAT
        )
        header, _, content = record[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
        fields = _parse_header_fields(header)
        http_fields = None
        if fields.get("content-type", "").lower().startswith("application/http"):
            http_fields, content = _parse_http_message(content)
        yield {
            "file": file,
            "offset": start,
            "headers": fields,
            "http_headers": http_fields,
            "payload": content,
        }


def _parse_http_message(content: bytes) -> tuple[dict[str, str] | None, bytes]:
    if not (header_match := _HTTP_HEADER_PATTERN.match(content)):
        return None, content
    fields = _parse_header_fields(header_match[1])
    body = content[header_match.end() :]
    return fields, (
        _decode_chunked_body(body)
        if fields.get("transfer-encoding", "").lower().endswith("chunked")
        else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it as is if invalid or incomplete: some crawlers dechunk but keep the header."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size
        chunks.append(body[size_match.end() : offset])
    return body
