"""Exact term and document counts by chunk factorization.

A corpus has far fewer distinct whitespace-delimited chunks than total words. Documents are therefore only split on
whitespace, each distinct chunk is tokenized once, and its terms are joined back to the documents that contain it.

Documents are processed in *blocks*. Each block deduplicates its chunks and stores per-document chunk frequencies in a
compressed postings table of small integers. Chunks, and later terms, are hash-partitioned into *shards*. Data is
shuffled between a block and a shard as a single row of space-delimited chunks or terms. This limits skew: the most
frequent chunk costs no more to shuffle than any other chunk that appears in every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tablewright.functions.names import column
from tablewright.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    explode_indices,
    flatten_list_array,
    to_list_array,
)
from tablewright.llm.columns import limit_arrow_batches, sanitized_text
from tablewright.llm.words import chunks, flat_bytes, hash_spans
from tablewright.workspace import (
    eager_shuffle_cleanup,
    repartition_for_parallelism,
    stash,
    materialize_result,
)

# Terms are delimited by any ASCII character other than a letter.
TERM_SEPARATOR_PATTERN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

COUNT_COLUMNS = ("n_documents", "n_occurrences")
# Number of per-block count rows a task buffers before merging them into its running totals.
AGGREGATION_BATCH_SIZE = 1 << 19

Tokenizer = Callable[[pa.Array], pa.Array]


def letter_terms(texts: pa.Array) -> pa.Array:
    """Split each text into runs of ASCII letters and non-ASCII characters, lowercasing only A-Z."""
    return pc.split_pattern_regex(pc.ascii_lower(texts), TERM_SEPARATOR_PATTERN)


def count_terms(
    docs: DataFrame,
    by: Sequence[str],
    min_documents: int = 1,
    tokenize: Tokenizer = letter_terms,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Compute ``n_documents`` and ``n_occurrences`` per group and ``term``, and materialize the result.

    ``by`` names one or more grouping columns, which are cast to string with nulls replaced by empty strings. Terms
    that appear in fewer than ``min_documents`` documents across all groups are dropped. ``tokenize`` takes an array of
    chunks and returns a list of whitespace-free terms for each; empty terms are skipped.

    Each row is one document, so duplicate rows are counted separately. Null or empty texts contribute nothing, and
    other columns are ignored. A task holds about ``block_bytes`` of text in memory at a time, or one larger document.
    """
    spark = docs.sparkSession
    keys = [f"key_{i}" for i in range(len(by))]
    group_cols = [
        coalesce(column(name).cast("string"), lit("")).alias(key)
        for name, key in zip(by, keys)
    ]
    texts_df = repartition_for_parallelism(
        docs.select(*group_cols, sanitized_text().alias("text"))
    )
    key_fields = [f"{key} string" for key in keys]
    total_bytes = (
        docs.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0
    )
    shards = max(total_bytes // block_bytes, spark.sparkContext.defaultParallelism)

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _aggregate_shard_counts(batches, keys, min_documents).to_batches()

    def compute_totals() -> DataFrame:
        factorize = partial(_factorize, block_bytes=block_bytes, shards=shards)
        blocks_df = stash(
            texts_df.mapInArrow(
                factorize, "block long, shard int, chunks string, postings binary"
            ),
            "blocks",
        )
        chunks_by_shard = (
            blocks_df.filter("shard IS NOT NULL").drop("postings").groupBy("shard")
        )
        terms_df = chunks_by_shard.applyInArrow(
            lambda shard: _tokenize(shard, tokenize),
            "block long, shard int, terms string",
        )
        postings_df = blocks_df.filter("shard IS NULL").select("block", "postings")
        schema = ", ".join(
            [
                *key_fields,
                "shard int, terms string",
                *[f"{name} array<int>" for name in COUNT_COLUMNS],
            ]
        )
        cogrouped = terms_df.groupBy("block").cogroup(postings_df.groupBy("block"))
        block_counts_df = cogrouped.applyInArrow(
            lambda terms, postings: _count_block_terms(terms, postings, shards), schema
        )
        schema = ", ".join(
            [*key_fields, "term string", *[f"{name} long" for name in COUNT_COLUMNS]]
        )
        return block_counts_df.groupBy("shard").applyInArrow(aggregate_shard, schema)

    with eager_shuffle_cleanup(spark), limit_arrow_batches(spark):
        return materialize_result(spark, compute_totals, "term-counts").toDF(
            *by, "term", *COUNT_COLUMNS
        )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch_slice in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunks(batch["text"], block_bytes // 16)
    ):
        buffer.append(batch_slice)
        if (buffered_bytes := buffered_bytes + batch_slice.nbytes) >= block_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _dictionary_encode_by_shard(
    texts: pa.Array, shards: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each text's dictionary index, the dictionary sorted by shard, and each dictionary entry's shard ID."""
    encoded = texts.dictionary_encode()
    data, offsets = flat_bytes(encoded.dictionary)
    shard_ids = (
        hash_spans(data, offsets[:-1], offsets[1:]) % np.uint64(shards)
    ).astype(np.int32)
    order = np.argsort(shard_ids, kind="stable")
    return (
        np.argsort(order)[encoded.indices.to_numpy()],
        encoded.dictionary.take(order),
        shard_ids[order],
    )


def _join_strings(
    texts: pa.Array, offsets: np.ndarray, separator: str = " "
) -> pa.Array:
    return pc.binary_join(to_list_array(offsets, texts.cast(pa.string())), separator)


def _factorize(
    batches: Iterator[pa.RecordBatch], block_bytes: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per block: a row of distinct chunks per shard, then a row of per-document chunk counts."""
    for block_id, block in enumerate(
        _coalesce_batches(batches, block_bytes), TaskContext.get().partitionId() << 32
    ):
        block = block.sort_by([(key, "ascending") for key in block.column_names[:-1]])
        doc_chunks = pc.ascii_split_whitespace(block["text"].combine_chunks())
        chunk_ids, distinct_chunks, shard_ids = _dictionary_encode_by_shard(
            doc_chunks.flatten(), shards
        )
        doc_chunk_pairs, counts = np.unique(
            pc.list_parent_indices(doc_chunks).to_numpy() << 32 | chunk_ids,
            return_counts=True,
        )
        doc_offsets = np.searchsorted(doc_chunk_pairs >> 32, np.arange(len(block) + 1))
        # Delta-encode the sorted chunk IDs, since deltas compress much better than raw IDs.
        deltas = np.diff(doc_chunk_pairs.astype(np.int32), prepend=np.int32(0))
        postings = block.drop_columns("text").append_column(
            "steps", to_list_array(doc_offsets, deltas)
        )
        postings = postings.append_column(
            "counts", to_list_array(doc_offsets, counts.astype(np.int32))
        )

        sink = pa.BufferOutputStream()
        shard_starts = np.flatnonzero(run_start_mask(shard_ids))
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, postings.schema, options=options) as writer:
            writer.write_table(postings)
        columns = {
            "block": np.full(len(shard_starts) + 1, block_id),
            "shard": pa.concat_arrays(
                [pa.array(shard_ids[shard_starts]), pa.nulls(1, pa.int32())]
            ),
            "chunks": pa.concat_arrays(
                [
                    _join_strings(
                        distinct_chunks, np.append(shard_starts, len(shard_ids))
                    ),
                    pa.nulls(1, pa.string()),
                ]
            ),
            "postings": pa.array(
                [None] * len(shard_starts) + [sink.getvalue().to_pybytes()]
            ),
        }
        yield pa.record_batch(columns)


def _tokenize(shard: pa.Table, tokenize: Tokenizer) -> pa.Table:
    """Replace each chunk in a shard with its tab-delimited terms, tokenizing each distinct chunk only once."""
    chunk_lists = pc.split_pattern(shard["chunks"].combine_chunks(), " ")
    encoded = chunk_lists.flatten().dictionary_encode()
    terms = tokenize(encoded.dictionary)
    joined_terms = _join_strings(terms.flatten(), terms.offsets.to_numpy(), "\t").take(
        encoded.indices
    )
    return shard.drop_columns("chunks").append_column(
        "terms", _join_strings(joined_terms, chunk_lists.offsets.to_numpy())
    )


def _count_block_terms(
    tokenized: pa.Table, serialized_postings: pa.Table, shards: int
) -> pa.Table:
    """Join a block's tokenized chunks to its postings and return term counts by shard and group.

    Different chunks in a document can contain the same term, so documents are counted only after the join.
    """
    postings = pa.ipc.open_stream(
        serialized_postings["postings"][0].as_buffer()
    ).read_all()
    (doc_ids, deltas), (_, counts) = flatten_list_array(
        postings["steps"]
    ), flatten_list_array(postings["counts"])
    group_keys = postings.drop_columns(["steps", "counts"])
    chunk_ids = np.cumsum(deltas)
    group_ids = np.cumsum(
        np.any([run_start_mask(key.to_numpy()) for key in group_keys.columns], axis=0)
    )

    joined_terms = pc.split_pattern(
        tokenized.sort_by("shard")["terms"].combine_chunks(), " "
    ).flatten()
    chunk_terms = pc.split_pattern(joined_terms, "\t")
    non_empty = pc.not_equal(chunk_terms.flatten(), "")
    encoded_terms, vocabulary, shard_ids = _dictionary_encode_by_shard(
        chunk_terms.flatten().filter(non_empty), shards
    )
    terms_per_chunk = np.bincount(
        pc.list_parent_indices(chunk_terms).filter(non_empty).to_numpy(),
        minlength=len(chunk_terms),
    )

    posting_indices, term_positions = explode_indices(terms_per_chunk[chunk_ids])
    term_doc_pairs = (
        encoded_terms[
            sizes_to_offsets(terms_per_chunk)[chunk_ids][posting_indices]
            + term_positions
        ]
        << 32
        | doc_ids[posting_indices]
    )
    order = np.argsort(term_doc_pairs)
    term_doc_pairs, posting_indices = term_doc_pairs[order], posting_indices[order]
    run_starts = np.flatnonzero(
        run_start_mask(term_doc_pairs >> 32)
        | run_start_mask(group_ids[doc_ids[posting_indices]])
    )
    sums = [
        np.add.reduceat(weights, run_starts, dtype=np.int32)
        for weights in (run_start_mask(term_doc_pairs), counts[posting_indices])
    ]

    term_ids = term_doc_pairs[run_starts] >> 32
    first_doc_ids = doc_ids[posting_indices[run_starts]]
    order = np.lexsort((group_ids[first_doc_ids], shard_ids[term_ids]))
    term_ids = term_ids[order]
    first_doc_ids = first_doc_ids[order]
    run_starts = np.flatnonzero(
        run_start_mask(shard_ids[term_ids]) | run_start_mask(group_ids[first_doc_ids])
    )
    offsets = np.append(run_starts, len(term_ids))
    columns = [
        shard_ids[term_ids[run_starts]],
        _join_strings(vocabulary.take(term_ids), offsets),
        *[to_list_array(offsets, values[order]) for values in sums],
    ]
    return pa.table(
        [*group_keys.take(first_doc_ids[run_starts]).columns, *columns],
        [*group_keys.column_names, "shard", "terms", *COUNT_COLUMNS],
    )


def _aggregate_shard_counts(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], min_documents: int
) -> pa.Table:
    """Aggregate a shard's counts incrementally, so a term that appears in every block needs no extra memory."""

    def sum_counts(tables: list[pa.Table], by: Sequence[str]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(by, use_threads=False)
            .aggregate([(name, "sum") for name in COUNT_COLUMNS])
        )
        return sums.rename_columns([*by, *COUNT_COLUMNS])

    partial_counts, pending_rows = [], 0
    for batch in batches:
        terms = pc.split_pattern(batch["terms"], " ")
        group_keys = batch.select(keys).take(pc.list_parent_indices(terms))
        count_arrays = [
            batch[name].flatten().cast(pa.int64()) for name in COUNT_COLUMNS
        ]
        partial_counts.append(
            pa.table(
                [*group_keys.columns, terms.flatten(), *count_arrays],
                [*keys, "term", *COUNT_COLUMNS],
            )
        )
        if (pending_rows := pending_rows + len(group_keys)) > AGGREGATION_BATCH_SIZE:
            partial_counts = [sum_counts(partial_counts, [*keys, "term"])]
            pending_rows = 0
    totals = sum_counts(partial_counts, [*keys, "term"])
    frequent_terms = sum_counts([totals], ["term"]).filter(
        pc.field("n_documents") >= min_documents
    )
    return totals.filter(pc.is_in(totals["term"], frequent_terms["term"]))
