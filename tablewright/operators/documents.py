"""Parse documents of any size into records, isolating failures to the malformed document.

Parsing is streamed, so a task holds only a few megabytes regardless of document size. A document is known to be
well-formed only at its end, so records are written as they are parsed and filtered by parse status afterwards.

Large files are also parsed in parallel. Each block guesses the offset of a record boundary, and the *split* between two
offsets is wrapped in opening and closing bytes to form a standalone document. Parsing verifies the guesses: a split is
well-formed only if its end offset is correct, so each split validates the start of the next. A split that fails at its
closing bytes is merged with the following splits and retried.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import count
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    first,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tablewright.operators.joins import lookup
from tablewright.operators.reshape import union_by_name
from tablewright.sources.file_ranges import (
    END_OF_BATCH,
    Range,
    flat_map_ranges,
    split_into_blocks,
    to_record_batches,
    read_chunks,
    compute_bytes_per_task,
)
from tablewright.workspace import write_with_metrics, repartition_for_parallelism, stash

# Bytes read to detect a document's framing or a split offset. Also the chunk size passed to parsers.
LOOKAHEAD_BYTES = 1 << 20
EMPTY_FILE_ERROR = "the file has no content"

_PARSE_STATUS_SCHEMA = "n_records long, n_void long, error string, at_closing boolean"


class SplitFraming(NamedTuple):
    """The prefix and suffix that make a split a standalone document, and a function that guesses a record boundary."""

    opening: bytes
    closing: bytes
    find_cut: Callable[[bytes], int | None]


class DocumentFormat(Protocol):
    """Parser for one document format. ``fields`` maps each record field's name to its data type."""

    fields: Mapping[str, str]

    def records(
        self, chunks: Iterable[bytes | str], framed: bool = False
    ) -> Iterator[dict[str, Any] | None]:
        """Yield a document's records in order. None discards all previous ones; ``ValueError`` rejects the document.

        ``framed`` indicates that the chunks end with the closing bytes of a ``SplitFraming``.
        """

    def frame(self, head: bytes) -> SplitFraming | None:
        """Return the framing for a document that starts with ``head``, or None if it is not splittable."""


def split_documents(files: DataFrame, kind: DocumentFormat) -> DataFrame:
    """Parse each document into rows of ``file_id``, 1-based ``record_no``, ``error`` and the fields of ``kind``.

    ``files`` either holds the document contents, as ``file_id`` and ``body``, or is a file listing from
    ``list_documents``. A document without records produces one row with a null ``record_no``. So does a rejected
    document, even if some of its records are valid, with the reason in ``error``.
    """
    return (
        _split_in_memory_documents(files, kind)
        if "body" in files.columns
        else _split_files(files, kind)
    )


def get_accepted_records(split: DataFrame) -> DataFrame:
    """Return the successfully parsed records from the output of ``split_documents``."""
    return split.where("record_no IS NOT NULL").drop("error")


def get_rejected_files(split: DataFrame) -> DataFrame:
    """Return the ``file_id`` and ``error`` of each document that ``split_documents`` rejected."""
    return split.where("error IS NOT NULL").select("file_id", "error")


def _build_fields_ddl(kind: DocumentFormat) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in kind.fields.items())


def _split_in_memory_documents(files: DataFrame, kind: DocumentFormat) -> DataFrame:
    """Parse bodies already in memory. Records are buffered until parsing ends, so nothing has to be materialized."""
    id_field = StructField("file_id", files.schema["file_id"].dataType)
    schema = StructType(
        [
            id_field,
            *StructType.fromDDL(
                f"record_no int, error string, {_build_fields_ddl(kind)}"
            ),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_body(file_id: Any, body: str | bytes | None) -> list[dict[str, Any]]:
        if body is None:
            return [{"file_id": file_id, "error": EMPTY_FILE_ERROR}]
        rows = []
        try:
            for record in kind.records([body]):
                if record is None:
                    rows.clear()
                else:
                    rows.append(
                        {"file_id": file_id, "record_no": len(rows) + 1, **record}
                    )
        except (ValueError, RecursionError) as exc:
            return [{"file_id": file_id, "error": str(exc)}]
        return rows or [{"file_id": file_id}]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                row
                for file_id, body in zip(*batch.columns)
                for row in parse_body(file_id.as_py(), body.as_py())
            )
            yield from to_record_batches(rows, arrow_schema)

    return repartition_for_parallelism(files.select("file_id", "body")).mapInArrow(
        parse_batches, schema
    )


def _split_files(files: DataFrame, kind: DocumentFormat) -> DataFrame:
    listing, metrics = write_with_metrics(
        files.selectExpr("file_id AS file", "length"), stash, size=F.sum("length")
    )
    total_bytes = metrics["size"] or 1
    n_tasks = math.ceil(
        total_bytes / compute_bytes_per_task(files.sparkSession, total_bytes)
    )
    schema = (
        f"piece long, place long, {_PARSE_STATUS_SCHEMA}, {_build_fields_ddl(kind)}"
    )

    empty = listing.where("length = 0").select(
        col("file").alias("file_id"), lit(EMPTY_FILE_ERROR).alias("error")
    )
    blocks = split_into_blocks(listing.where("length > 0"), total=total_bytes)
    offsets = flat_map_ranges(
        blocks, partial(_guess_split_offset, kind=kind), "file string, start long"
    )
    splits = offsets.withColumn("end", lead("start").over(_file_offset_window()))
    prior_statuses = []
    records = []
    for attempt in count():
        numbered = stash(
            splits.withColumn("piece", monotonically_increasing_id()), "pieces"
        )
        parsed = stash(
            flat_map_ranges(
                numbered.repartition(n_tasks), partial(_parse_split, kind=kind), schema
            ),
            "records",
        )
        parsed = parsed.withColumn("attempt", lit(attempt))
        records.append(
            parsed.where("place IS NOT NULL").select(
                "attempt", "piece", "place", *kind.fields
            )
        )

        # Only a file's first failure is reliable, because all split offsets before it have been validated.
        new_statuses = numbered.join(
            parsed.where("place IS NULL").drop("place", *kind.fields), "piece"
        )
        statuses = union_by_name([*prior_statuses, new_statuses]).withColumn(
            "in_doubt", _first_in_file("at_closing")
        )
        statuses, metrics = write_with_metrics(
            statuses, stash, in_doubt=count_if("in_doubt")
        )
        if not metrics["in_doubt"]:
            return union_by_name(
                [_apply_parse_status(union_by_name(records), statuses), empty]
            )
        splits, retained_statuses = _merge_failed_splits(statuses, following=4**attempt)
        prior_statuses = [retained_statuses.select(new_statuses.columns)]


def _file_offset_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy("start")


def _first_in_file(name: str) -> Column:
    file_window = _file_offset_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return first(name, ignorenulls=True).over(file_window)


def _merge_failed_splits(
    statuses: DataFrame, following: int
) -> tuple[DataFrame, DataFrame]:
    """Merge each failed split of an ``in_doubt`` file with the next ``following`` splits.

    Returns the merged splits to retry and the parse statuses of all other splits.
    """
    flagged = statuses.withColumn(
        "swallowed",
        F.count("error").over(_file_offset_window().rowsBetween(-following, -1)) > 0,
    )
    flagged = flagged.withColumn(
        "run", count_if(~col("swallowed")).over(_file_offset_window())
    )
    needs_retry = expr("(in_doubt AND (swallowed OR error IS NOT NULL)) IS TRUE")
    merged = (
        flagged.where(needs_retry)
        .groupBy("file", "run")
        .agg(F.min("start"), max_by("end", "start"))
    )
    return merged.drop("run").toDF("file", "start", "end"), flagged.where(~needs_retry)


def _apply_parse_status(records: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the records of accepted splits, numbered per file, plus one row for each file without accepted records."""
    file_window = Window.partitionBy("file")
    with_offsets = statuses.withColumn(
        "before", F.sum("n_records").over(_file_offset_window()) - col("n_records")
    )
    n_discarded = coalesce(
        F.max(col("before") + col("n_void")).over(file_window), lit(0)
    )
    final_statuses = with_offsets.select(
        col("file").alias("file_id"),
        "start",
        "attempt",
        "piece",
        _first_in_file("error").alias("error"),
        (col("before") - n_discarded).alias("shift"),
        (F.sum("n_records").over(file_window) - n_discarded).alias("n_records"),
    )
    final_statuses = stash(final_statuses, "verdicts")
    fields = records.drop("attempt", "piece", "place").columns
    accepted = lookup(
        records, final_statuses.where("error IS NULL"), ["attempt", "piece"]
    )
    accepted = accepted.select(
        "file_id", expr("place + shift AS record_no"), "error", *fields
    )
    placeholders = final_statuses.where(
        "start = 0 AND (error IS NOT NULL OR n_records = 0)"
    ).select("file_id", "error")
    return union_by_name([accepted.where("record_no > 0"), placeholders])


def _detect_framing(file: str, kind: DocumentFormat) -> SplitFraming | None:
    return kind.frame(b"".join(read_chunks(file, 0, LOOKAHEAD_BYTES)))


def _guess_split_offset(block: Range, kind: DocumentFormat) -> Iterator[dict]:
    if block.start == 0:
        yield {"file": block.file, "start": 0}
    elif framing := _detect_framing(block.file, kind):
        end = min(block.start + LOOKAHEAD_BYTES, block.end or block.length)
        if (
            offset := framing.find_cut(
                b"".join(read_chunks(block.file, block.start, end))
            )
        ) is not None:
            yield {"file": block.file, "start": block.start + offset}


def _parse_split(piece: Range, kind: DocumentFormat) -> Iterator[dict | None]:
    """Yield one row per record, with its position in the split as ``place``, then a status row without a ``place``.

    The batch is flushed after each chunk so that large records do not accumulate in memory.
    """
    framing = _detect_framing(piece.file, kind) if piece.start or piece.end else None
    status, at_closing, buffered_bytes = (
        {"piece": piece.piece, "n_records": 0},
        False,
        0,
    )

    def read_framed_chunks() -> Iterator[bytes]:
        nonlocal at_closing, buffered_bytes
        if piece.start:
            yield framing.opening
        chunk = None
        for chunk in read_chunks(piece.file, piece.start, piece.end, LOOKAHEAD_BYTES):
            buffered_bytes += len(chunk)
            yield chunk
        if chunk is None:
            raise ValueError(EMPTY_FILE_ERROR)
        if piece.end:
            at_closing = True
            yield framing.closing

    try:
        for record in kind.records(read_framed_chunks(), framed=bool(piece.end)):
            if record is None:
                status["n_void"] = status["n_records"]
            else:
                status["n_records"] += 1
                yield {"piece": piece.piece, "place": status["n_records"], **record}
            if buffered_bytes >= LOOKAHEAD_BYTES:
                buffered_bytes = 0
                yield END_OF_BATCH
    except (ValueError, RecursionError) as exc:
        offset_hint = f", counting from about byte {piece.start}" if piece.start else ""
        status |= {"error": f"{exc}{offset_hint}", "at_closing": at_closing}
    yield status
