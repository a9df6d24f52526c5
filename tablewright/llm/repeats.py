"""Remove long repeated substrings using a sparse suffix array built by a distributed merge sort.

Each task sorts the suffixes of its texts into runs, range-partitions the runs on sampled splitters, and shuffles them
front-coded. The receiving tasks merge the runs with loser trees, which also yield the longest common prefix (LCP) of
adjacent suffixes, and derive the repeats from these lengths. ``suffixes.py`` explains why about one suffix in 190 is
enough. Texts are compared byte by byte; a 128-bit hash is used only to identify their source rows.
"""

from __future__ import annotations

import math
import struct
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    pmod,
    sort_array,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tablewright.llm.columns import (
    ROW,
    let,
    pack_columns,
    limit_arrow_batches,
    unpack_columns,
)
from tablewright.llm.sorted_runs import Entry, decode_run, encode_run, merge_runs
from tablewright.llm.suffixes import AnchorConfig, Suffix
from tablewright.llm.words import chunks, flat_bytes, hash_spans
from tablewright.operators.joins import lookup_sparse_matches
from tablewright.workspace import (
    ensure_columnar,
    eager_shuffle_cleanup,
    materialize_result,
)

# Bytes of suffixes that a task buffers before sorting them.
RUN_BYTES = 48 << 20
SAMPLES_PER_RANGE = 64
MAX_SAMPLED_RANGES = 1_024
# Keep one in this many suffixes from each sampled text.
THINNING = 8
# Hash bytes that represent each word in word-level matching.
WORD_BYTES = 5

# Both 64-bit halves of the hash of a document's id and text, followed by an offset into the document.
_POSITION_FORMAT = "<qqi"
_POSITION_BYTES = struct.calcsize(_POSITION_FORMAT)
# Sentinel location for a suffix whose occurrences are already marked as repeats. It is shuffled only to match others.
_SETTLED = (0, 0, 0)
_SPAN_DTYPE = np.dtype(
    [("doc", "<i8"), ("tag", "<i8"), ("start", "<i4"), ("end", "<i4")]
)


def remove_repeats(
    docs: DataFrame, min_length: int = 400, range_bytes: int = 48 << 20
) -> DataFrame:
    """Add ``kept``, the remaining UTF-8 bytes of ``text``, and ``removed``, the maximal byte ranges removed from it.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also starts elsewhere in any row, including
    its own. All occurrences are removed, overlapping ones count, and substrings never span rows. A removal may split a
    multi-byte character. Null text is treated as empty. Every row is a document regardless of ``doc_id``, so duplicate
    rows count as repeats of each other. Existing ``kept`` and ``removed`` columns are overwritten.

    Each task merges about ``range_bytes`` of suffixes. Identical suffixes in a run are shuffled once, and longer seeds
    spread passages that occur in many different contexts across partitions. Texts without repeats are not shuffled.
    """
    if min_length < 1:
        raise ValueError("A repeat needs at least one byte")
    keyed_docs = _with_document_keys(docs)
    docs_with_runs = lookup_sparse_matches(
        keyed_docs,
        _find_repeated_runs(
            keyed_docs, _RepeatConfig(AnchorConfig(min_length)), range_bytes
        ),
        ["doc", "tag"],
    )
    output_cols = {
        "kept": _remove_byte_ranges(col("data"), col("runs")),
        "removed": coalesce("runs", array()),
    }
    return unpack_columns(docs_with_runs.withColumns(output_cols), *output_cols)


def find_shared_passages(
    docs: DataFrame, min_words: int = 51, range_bytes: int = 48 << 20
) -> DataFrame:
    """Return one row per maximal word span covered by passages of ``min_words`` words shared with another document.

    The output has ``doc_id`` and the zero-based word offsets ``start`` and ``end``. Words are split on ASCII whitespace
    and compared by a 40-bit hash. Passages repeated only within one document are excluded. Rows with the same id and
    text count as one document, null or empty texts have no passages, and other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("A passage needs at least one word")
    keyed_docs = _with_document_keys(docs.select("doc_id", "text"))
    config = _RepeatConfig(
        AnchorConfig(min_words * WORD_BYTES),
        _encode_words,
        WORD_BYTES,
        across_documents=True,
    )
    doc_keys = keyed_docs.select(f"{ROW}.doc_id", "doc", "tag").distinct()
    return doc_keys.join(
        _find_repeated_runs(keyed_docs, config, range_bytes), ["doc", "tag"]
    ).select("doc_id", inline("runs"))


def _with_document_keys(docs: DataFrame) -> DataFrame:
    # Reading from Parquet keeps the row order deterministic, so a retried task produces the same runs.
    data = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return pack_columns(
        ensure_columnar(docs),
        doc=xxhash64("doc_id", data),
        tag=xxhash64(lit(1), "doc_id", data),
        data=data,
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word as ``WORD_BYTES`` bytes of its hash, returning data and offsets like ``flat_bytes``."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
    data, offsets = flat_bytes(tokens.flatten())
    word_indices = np.flatnonzero(np.diff(offsets))
    word_hashes = (
        hash_spans(data, offsets[word_indices], offsets[word_indices + 1])
        .view(np.uint8)
        .reshape(-1, 8)[:, :WORD_BYTES]
    )
    return (
        word_hashes.ravel(),
        np.searchsorted(word_indices, tokens.offsets.to_numpy()) * WORD_BYTES,
    )


@dataclass(frozen=True)
class _RepeatConfig:
    """Repeat detection settings: the window, the encoding into ``symbols`` of ``unit`` bytes, and the match scope."""

    anchoring: AnchorConfig
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]] = flat_bytes
    unit: int = 1
    across_documents: bool = False

    def suffixes(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, int, Suffix]]:
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in chunks(batch["data"])
        ):
            docs = chunk["doc"].to_pylist()
            tags = chunk["tag"].to_pylist()
            for row_idx, suffix in self.anchoring.suffixes(
                *self.symbols(chunk["data"])
            ):
                yield docs[row_idx], tags[row_idx], suffix


def _find_repeated_runs(
    keyed_docs: DataFrame, config: _RepeatConfig, range_bytes: int
) -> DataFrame:
    """Return the maximal ``runs`` of symbols covered by repeated windows, for each ``doc`` and ``tag`` with repeats."""
    texts = keyed_docs.select("doc", "tag", "data")
    unit = config.unit

    def find_runs() -> DataFrame:
        sorter = _SuffixSort.planned(texts, config, range_bytes)
        sorted_runs = texts.mapInArrow(
            sorter.runs, "range int, run binary, settled binary"
        )
        runs_by_range = sorted_runs.repartitionById(sorter.ranges, "range").groupBy(
            "range"
        )
        spans = runs_by_range.applyInArrow(
            lambda partition: sorter.merge(partition),
            "doc long, tag long, start int, end int",
        )
        bound_exprs = (
            f"int((start + {unit - 1}) DIV {unit}) AS start",
            f"int(end DIV {unit}) AS end",
        )
        return _merge_spans(spans.selectExpr("doc", "tag", *bound_exprs))

    with eager_shuffle_cleanup(keyed_docs.sparkSession), limit_arrow_batches(
        keyed_docs.sparkSession
    ):
        return materialize_result(keyed_docs.sparkSession, find_runs, "repeats")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc", "tag").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn("after_gap", col("start") > prev_max_end)
    runs = flagged_spans.withColumn(
        "run", count_if("after_gap").over(doc_window)
    ).groupBy("doc", "tag", "run")
    runs = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return runs.groupBy("doc", "tag").agg(
        sort_array(collect_list("span")).alias("runs")
    )


def _sample_suffixes(
    texts: DataFrame, config: _RepeatConfig, fraction: float, max_samples: int
) -> list[Suffix]:
    """Sample approximately ``fraction`` of all suffixes, up to ``max_samples``."""
    text_fraction = min(fraction * THINNING, 1.0)

    def subsample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = [
            {"draw": sample_hash, "key": key, "before": left_context}
            for doc, tag, (key, left_context, position) in config.suffixes(batches)
            if (
                sample_hash := zlib.crc32(
                    struct.pack(_POSITION_FORMAT, doc, tag, position)
                )
            )
            < fraction / text_fraction * 2**32
        ]
        if records:
            yield pa.RecordBatch.from_pylist(records)

    sampled_texts = texts.filter(
        pmod(xxhash64("doc", "tag"), lit(1 << 40)) < text_fraction * 2**40
    )
    sampled_suffixes = (
        sampled_texts.mapInArrow(subsample, "draw long, key binary, before binary")
        .orderBy("draw")
        .limit(max_samples)
    )
    return [
        (bytes(row.key), bytes(row.before), 0) for row in sampled_suffixes.collect()
    ]


@dataclass(frozen=True)
class _SuffixSort:
    """Map and reduce sides of the sort. If the sample yields too few ranges, seed hashes split them into ``lanes``."""

    reading: _RepeatConfig
    crowded: frozenset[bytes]
    splitters: Sequence[bytes]
    lanes: int

    @classmethod
    def planned(
        cls, texts: DataFrame, config: _RepeatConfig, range_bytes: int
    ) -> _SuffixSort:
        anchor_config = config.anchoring
        anchor_spacing = (anchor_config.reaches[0] + 1) / 2
        estimated_suffixes = max(
            (texts.agg(F.sum(F.length("data"))).first()[0] or 0) / anchor_spacing, 1
        )
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        target_partitions = max(
            math.ceil(
                estimated_suffixes
                * (anchor_config.length + anchor_spacing)
                / range_bytes
            ),
            parallelism,
        )
        num_subpartitions = math.ceil(target_partitions / MAX_SAMPLED_RANGES)
        sample_size = SAMPLES_PER_RANGE * math.ceil(
            target_partitions / num_subpartitions
        )

        sample = _sample_suffixes(
            texts, config, min(2 * sample_size / estimated_suffixes, 1.0), sample_size
        )
        hot_seeds = frozenset(
            anchor_config.crowded_seeds(sample, SAMPLES_PER_RANGE // 8)
        )
        distinct_suffixes = {
            reanchored[:2]
            for suffix in sample
            for reanchored in anchor_config.avoiding(suffix, hot_seeds)
        }
        seeds = sorted(anchor_config.seed(key) for key, _ in distinct_suffixes)
        return cls(
            config,
            hot_seeds,
            seeds[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE],
            num_subpartitions,
        )

    @property
    def ranges(self) -> int:
        return (len(self.splitters) + 1) * self.lanes

    def runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort a task's suffixes into runs using a bounded buffer."""
        anchor_config = self.reading.anchoring
        buffer = []
        buffered_bytes = 0
        for doc, tag, suffix in self.reading.suffixes(batches):
            for key, left_context, position in (
                anchor_config.avoiding(suffix, self.crowded)
                if self.crowded
                else (suffix,)
            ):
                buffer.append(
                    (
                        key,
                        left_context,
                        struct.pack(_POSITION_FORMAT, doc, tag, position),
                    )
                )
                buffered_bytes += len(key) + len(left_context) + 200
            if buffered_bytes >= RUN_BYTES:
                yield self._cut_into_ranges(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield self._cut_into_ranges(buffer)

    def _cut_into_ranges(
        self, suffixes: list[tuple[bytes, bytes, bytes]]
    ) -> pa.RecordBatch:
        """Sort and range-partition suffixes. Repeats within the run are resolved map-side and shuffled only once."""
        runs = defaultdict(list)
        spans = defaultdict(list)
        seed_sizes = self.reading.anchoring.seed_sizes
        suffixes.sort()
        for (key, left_context), occurrences in groupby(suffixes, itemgetter(0, 1)):
            locations = [location for _, _, location in occurrences]
            if len(locations) > 1:
                locations = sorted(set(locations))
                decoded_locations = [
                    struct.unpack(_POSITION_FORMAT, location) for location in locations
                ]
                if (
                    decoded_locations[0][:2] != decoded_locations[-1][:2]
                    or not self.reading.across_documents
                ):
                    for doc, tag, position in decoded_locations:
                        spans[doc % self.ranges].append(
                            (
                                doc,
                                tag,
                                position - len(left_context),
                                position + len(key) - 1,
                            )
                        )
                    locations = [struct.pack(_POSITION_FORMAT, *_SETTLED)]
            seed = key[: seed_sizes[key[0]]]
            run = runs[
                bisect_right(self.splitters, seed) * self.lanes
                + zlib.crc32(seed) % self.lanes
            ]
            for location in locations:
                run.append((key, location + left_context))
        partition_ids = sorted({*runs, *spans})
        columns = {
            "range": pa.array(partition_ids, pa.int32()),
            "run": [encode_run(runs[partition_id]) for partition_id in partition_ids],
            "settled": [
                np.array(spans[partition_id], _SPAN_DTYPE).tobytes()
                for partition_id in partition_ids
            ],
        }
        return pa.RecordBatch.from_pydict(columns)

    def merge(self, partition: pa.Table) -> pa.Table:
        """Merge the runs of one partition and return the repeated spans, including those resolved map-side."""
        merged = merge_runs([decode_run(run.as_py()) for run in partition["run"]])
        new_spans = [
            span for group in self._same_seed(merged) for span in self._repeats(group)
        ]
        resolved_spans = np.frombuffer(
            b"".join(partition["settled"].to_pylist()), _SPAN_DTYPE
        )
        spans = np.concatenate([np.array(new_spans, _SPAN_DTYPE), resolved_spans])
        return pa.table({name: spans[name] for name in _SPAN_DTYPE.names})

    def _repeats(self, group: Sequence[Entry]) -> Iterator[tuple[int, int, int, int]]:
        locations = [
            struct.unpack_from(_POSITION_FORMAT, value) for _, _, value in group
        ]
        left_contexts = [value[_POSITION_BYTES:] for _, _, value in group]
        doc_keys = [location[:2] for location in locations if location != _SETTLED]
        if self.reading.across_documents and len(set(doc_keys)) < len(doc_keys):
            matches = self._between_documents(
                locations, left_contexts, [key for _, key, _ in group]
            )
        else:
            matches = self.reading.anchoring.repeats(
                [lcp - 1 for lcp, _, _ in group], left_contexts
            )
        for entry_idx, left_length, right_length in matches:
            if locations[entry_idx] != _SETTLED:
                doc, tag, position = locations[entry_idx]
                yield doc, tag, position - left_length, position + right_length

    def _between_documents(
        self, locations: Sequence, left_contexts: Sequence, keys: Sequence
    ) -> Iterator[tuple[int, int, int]]:
        """Find repeats like ``AnchorConfig.repeats``, but check each window to exclude a document's self-matches."""
        length = self.reading.anchoring.length
        unit = self.reading.unit
        doc_by_window = {}

        def iter_windows() -> Iterator[tuple[int, int, bytes]]:
            for entry_idx, (location, left_context, key) in enumerate(
                zip(locations, left_contexts, keys)
            ):
                text = left_context + key[1:]
                has_location = location != _SETTLED
                first_start, step = (
                    ((len(left_context) - location[2]) % unit, unit)
                    if has_location
                    else (0, 1)
                )
                for start in range(first_start, len(text) - length + 1, step):
                    yield entry_idx, len(left_context) - start, text[
                        start : start + length
                    ]

        for entry_idx, _, window in iter_windows():
            if (
                doc_by_window.setdefault(window, locations[entry_idx][:2])
                != locations[entry_idx][:2]
            ):
                doc_by_window[window] = None
        return (
            (entry_idx, left_length, length - left_length)
            for entry_idx, left_length, window in iter_windows()
            if doc_by_window[window] is None
        )

    def _same_seed(self, entries: Iterable[Entry]) -> Iterator[list[Entry]]:
        """Yield groups of two or more adjacent entries whose common prefix covers their seed."""
        group = []
        seed_sizes = self.reading.anchoring.seed_sizes
        for entry in entries:
            if entry[0] < seed_sizes[entry[1][0]]:
                if len(group) > 1:
                    yield group
                group = []
            group.append(entry)
        if len(group) > 1:
            yield group


def _remove_byte_ranges(data: Column, byte_ranges: Column) -> Column:
    """Remove sorted, nullable ``byte_ranges`` from ``data``. Spark concatenates the rest without decoding it."""

    def get_remaining_segments(value: Column) -> Column:
        starts = array_prepend(byte_ranges["end"], 0)
        ends = array_append(byte_ranges["start"], F.length(value))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(value, start + 1, end - start).cast("string"),
        )

    return when(byte_ranges.isNull(), data).otherwise(
        array_join(let(data, get_remaining_segments), "").cast("binary")
    )
