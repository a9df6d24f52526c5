"""Count tokens per document in flat token files that have separators but no index.

Files are split into blocks that are scanned for separators independently. A prefix sum of the separator counts assigns
document numbers, and the segments of a document that spans blocks are then aggregated by that number.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tablewright.llm.arrays import to_list_array
from tablewright.operators.ordering import cut_into_ranges, add_running_totals
from tablewright.workspace import stash

BLOCKS_PER_TASK = 32


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of each file in a directory or matching a glob, without opening it."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and the path within it."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return each document's ``path``, 0-based ``document_no`` and ``first_token``, ``n_tokens`` and ``terminated``.

    ``files`` come from ``list_token_files`` and contain token IDs of NumPy type ``dtype``. Tasks read byte ranges with
    PyArrow, which supports mounted directories, HDFS, S3, GCS and Azure. Separators are not counted, so consecutive
    ones produce a document with 0 tokens. Tokens after the last separator form a document with ``terminated`` false.
    Trailing bytes that do not form a complete token are ignored. Empty files and rows containing nulls are skipped,
    and files are deduplicated by path.
    """
    scanned = _scan(
        _split_into_blocks(files, np.dtype(dtype).itemsize, block_tokens),
        separator,
        dtype,
    )
    partitioned = cut_into_ranges(
        stash(scanned.withColumn("found", F.size("ends")), "separators"),
        ["start"],
        ["path"],
    )
    blocks = add_running_totals(partitioned, ["start"], ["found"], ["path"])

    # A block with n separators has n + 1 document segments. Only the first and last can extend into other blocks.
    segments_expr = """inline(transform(array_append(ends, size), (stop, place) -> named_struct(
        'document_no', found_before + place,
        'first_token', start + coalesce(get(ends, place - 1) + 1, 0),
        'n_tokens', stop - coalesce(get(ends, place - 1) + 1, 0),
        'terminated', place < found)))"""
    by_document = blocks.selectExpr("path", segments_expr).groupBy(
        "path", "document_no"
    )
    aggregates = [F.min("first_token"), F.sum("n_tokens"), F.max("terminated")]
    token_counts = by_document.agg(*aggregates).toDF(
        "path", "document_no", "first_token", "n_tokens", "terminated"
    )
    return token_counts.filter("terminated OR n_tokens > 0")


def _split_into_blocks(
    files: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return each block's ``path`` and its ``start`` and ``size`` in tokens, evenly repartitioned."""
    file_sizes = files.selectExpr("path", f"length DIV {token_bytes} AS tokens").filter(
        "path IS NOT NULL AND tokens > 0"
    )
    file_sizes = file_sizes.groupBy("path").agg(F.max("tokens").alias("tokens"))
    starts = file_sizes.withColumn(
        "start", explode(sequence(lit(0), col("tokens") - 1, lit(block_tokens)))
    )
    blocks = stash(
        starts.selectExpr(
            "path", "start", f"int(least(tokens - start, {block_tokens})) AS size"
        ),
        "blocks",
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(max(blocks.count() // BLOCKS_PER_TASK, parallelism))


def _scan(blocks: DataFrame, separator: int, dtype: str) -> DataFrame:
    """Add ``ends``, the positions of the separators within each block."""
    token_bytes = np.dtype(dtype).itemsize

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            path, start, size = (column[0].as_py() for column in block.columns)
            file_system, file_path = resolve_file_system(path)
            with file_system.open_input_file(file_path) as file:
                tokens = np.frombuffer(
                    file.read_at(size * token_bytes, start * token_bytes), dtype, size
                )
            ends = np.flatnonzero(tokens == separator).astype(np.int32)
            yield block.append_column(
                "ends", to_list_array(np.array([0, len(ends)]), ends)
            )

    return blocks.mapInArrow(
        find_separators, "path string, start long, size int, ends array<int>"
    )
