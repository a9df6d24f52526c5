"""Detect verbatim or lightly edited benchmark items in documents.

An item-sized window slides over each document one word at a time. Windows whose SimHash is within a Hamming radius of
the item's become candidates and are verified by exact weighted shingle similarity. Words are weighted by inverse
document frequency (IDF) over the items, which downweights boilerplate shared by a benchmark's questions.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)

from tablewright.llm.arrays import (
    sizes_to_offsets,
    explode_indices,
    first_occurrence_mask,
    to_list_array,
)
from tablewright.llm.columns import (
    pack_columns,
    apply_text_udf,
    unpack_columns,
    sanitized_text,
)
from tablewright.llm.simhash import (
    MAX_WEIGHT,
    MultiIndexHashTable,
    WindowHasher,
    expected_distance,
)
from tablewright.llm.words import TokenizedTexts
from tablewright.operators.joins import lookup
from tablewright.operators.reshape import union_by_name
from tablewright.workspace import repartition_for_parallelism, stash

# Number of hash bits that index the word frequency table, regardless of benchmark size.
WEIGHT_TABLE_BITS = 20
# Per-item memory overhead of the Hamming index, in addition to the item's text.
INDEX_BYTES_PER_ITEM = 7_000
# Window start positions fingerprinted per chunk, so that their counters stay in the CPU cache.
STRETCH = 2_048
# A text barely longer than an item has few or no windows that could match. Such texts are also fingerprinted in full,
# and may exceed the expected Hamming distance at the threshold by this many standard deviations.
SPARE_WORDS = 8
WHOLE_TEXT_DEVIATIONS = 2.0


@dataclass(frozen=True)
class ContaminationDetector:
    """Search documents for the items of ``benchmark``, a DataFrame with ``item_id`` and ``text`` columns.

    Similarity is the cosine between the weighted shingle counts of an item and its best window; a text shorter than
    the item is a single window. Case and punctuation are ignored. Verbatim items are always found. Edited items are
    found if their fingerprint differs by at most ``radius`` bits, which defaults to the expected distance at
    ``threshold``. An item shorter than a shingle is treated as one shingle. Items and texts that are null or have no
    words never match. Rows are evaluated independently, regardless of ``doc_id``. Duplicate items count once, and
    result columns replace input columns of the same name.

    The search runs map-side, so it needs no shuffle however many rows are contaminated. A task holds at most about
    ``batch_bytes`` of the benchmark. Each additional batch takes another pass, whose matches are joined to the rows.
    """

    benchmark: DataFrame
    threshold: float = 0.8
    shingle_words: int = 5
    radius: int | None = None
    batch_bytes: int = 160 << 20

    def leaks(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_id``, ``similarity`` and start offset ``word`` for each item found in each row."""
        return unpack_columns(
            self._searched(docs.select("doc_id", "text")), "leaks"
        ).select("doc_id", inline("leaks"))

    def mark_contaminated(self, docs: DataFrame) -> DataFrame:
        """Add ``contaminated``, ``n_items``, and the best match's ``item_id`` and ``similarity`` (null and 0 if none).

        Ties are broken by the smallest item id.
        """
        sort_keys = transform(
            "leaks",
            lambda leak: struct(-leak["similarity"], leak["item_id"].alias("item_id")),
        )
        results = {
            "contaminated": F.size("leaks") > 0,
            "n_items": F.size("leaks").cast("long"),
            "item_id": array_min(sort_keys)["item_id"],
            "similarity": coalesce(array_max("leaks.similarity"), lit(0.0)),
        }
        return unpack_columns(self._searched(docs).withColumns(results), *results)

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that contain no benchmark item, unchanged."""
        return unpack_columns(self._searched(docs).filter(F.size("leaks") == 0))

    def _searched(self, docs: DataFrame) -> DataFrame:
        """Return the packed rows of ``docs`` with a ``leaks`` array of their matches."""
        items = stash(
            self.benchmark.select("item_id", sanitized_text().alias("text")).distinct(),
            "items",
        )
        n_items, total_bytes = items.agg(
            count("*"), F.sum(octet_length("text") + INDEX_BYTES_PER_ITEM)
        ).first()
        weights = _idf_weights(items, n_items)
        n_batches = max(math.ceil((total_bytes or 0) / self.batch_bytes), 1)
        return_type = f"array<struct<item_id: {dict(items.dtypes)['item_id']}, similarity: double, word: long>>"
        radius = (
            expected_distance(self.threshold) if self.radius is None else self.radius
        )

        def search(batch: int) -> Column:
            batch_items = items.filter(
                pmod(xxhash64("item_id", "text"), lit(n_batches)) == batch
            ).toArrow()
            return apply_text_udf(
                partial(
                    _Matcher,
                    batch_items,
                    weights,
                    self.threshold,
                    self.shingle_words,
                    radius,
                ),
                return_type,
            )

        docs, keys = repartition_for_parallelism(docs), {
            "doc_id": col("doc_id"),
            "digest": xxhash64("text"),
        }
        packed = pack_columns(docs, **keys, leaks=search(0))
        leaks = col("leaks")
        if n_batches > 1:
            passes = (
                pack_columns(docs, **keys, leaks=search(batch))
                for batch in range(1, n_batches)
            )
            matches = union_by_name(
                stash(df.select(*keys, explode("leaks").alias("leak")), "leaks")
                for df in passes
            )
            extra_leaks = stash(
                matches.groupBy(*keys).agg(collect_set("leak").alias("further")),
                "leaks",
            )
            packed = lookup(
                packed,
                extra_leaks,
                list(keys),
                "left",
                nulls_match=True,
                keys_from=pack_columns(docs, **keys),
            )
            leaks = concat(leaks, coalesce("further", array()))
        return packed.withColumn("leaks", array_distinct(leaks))


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WEIGHT_TABLE_BITS)).astype(np.int32)


def _idf_weights(items: DataFrame, n_items: int) -> np.ndarray:
    """Return the base-2 IDF of each hash slot over ``items``, rounded and clipped to the range 1 to 8."""

    def distinct_slots(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        row_ids = explode_indices(np.diff(words.bounds))[0]
        hashes = words.hashes()
        is_first = first_occurrence_mask(row_ids, hashes)
        return to_list_array(
            sizes_to_offsets(np.bincount(row_ids[is_first], minlength=len(texts))),
            _hash_slots(hashes[is_first]),
        )

    slots = items.select(
        apply_text_udf(lambda: distinct_slots, "array<int>").alias("slots")
    )
    slot_counts = (
        slots.select(explode("slots").alias("slot")).groupBy("slot").count().toArrow()
    )
    frequencies = np.ones(1 << WEIGHT_TABLE_BITS)
    frequencies[slot_counts["slot"].to_numpy()] = slot_counts["count"].to_numpy()
    return np.clip(np.rint(np.log2((n_items + 1) / frequencies)), 1, MAX_WEIGHT).astype(
        np.uint8
    )


def window_width(n_words: int) -> int:
    """Round an item's length down to four significant bits (by less than a ninth) so that items share window widths."""
    shift = max(n_words.bit_length() - 4, 0)
    return n_words >> shift << shift


class _Matcher:
    def __init__(
        self,
        items: pa.Table,
        weights: np.ndarray,
        threshold: float,
        shingle_words: int,
        radius: int,
    ) -> None:
        self.weights = weights
        self.threshold = threshold
        self.shingle_words = shingle_words
        self.ids = items["item_id"].to_pylist()
        words = TokenizedTexts.of(items["text"].combine_chunks())
        self.items = np.split(words.hashes(), words.bounds[1:-1])
        self.longest = max(map(len, self.items))
        self.item_shingles = lru_cache(maxsize=1_024)(self._item_shingles)

        # An item longer than its window is indexed twice: by its prefix and by its suffix.
        entries_by_width = defaultdict(dict)
        item_fingerprints = {}
        for item, hashes in enumerate(self.items):
            if len(hashes):
                hasher, width = WindowHasher(
                    hashes, weights[_hash_slots(hashes)], len(hashes)
                ), window_width(len(hashes))
                fingerprints, item_fingerprints[item] = (
                    hasher.fingerprints(width),
                    hasher.fingerprints(len(hashes))[0],
                )
                entries_by_width[width] |= {
                    (item, offset): fingerprints[offset]
                    for offset in (0, len(hashes) - width)
                }
        self.entries = {
            width: list(entries) for width, entries in entries_by_width.items()
        }
        self.whole_items = np.array([*item_fingerprints], int)
        self.whole_fingerprints = np.array([*item_fingerprints.values()], np.uint64)
        self.whole_radius = max(
            expected_distance(threshold, WHOLE_TEXT_DEVIATIONS), radius
        )
        # Single-shingle windows can only match exactly, so they use a radius of 0.
        self.indexes = {
            width: MultiIndexHashTable(
                np.array([*entries.values()]), radius * (width > shingle_words)
            )
            for width, entries in entries_by_width.items()
        }

    def __call__(self, texts: pa.Array) -> list[list[dict]]:
        words = TokenizedTexts.of(texts)
        hashes = words.hashes()
        bounds = words.bounds.tolist()
        best = [{} for _ in range(len(texts))]
        next_start = {}
        for row, item, start in sorted(set(self._candidates(hashes, words.bounds))):
            # The nearest fingerprint may not be the best window, so score all windows that overlap it by at least half.
            size = min(len(self.items[item]), bounds[row + 1] - bounds[row])
            last = min(max(start, bounds[row]) + size // 2, bounds[row + 1] - size)
            first = max(
                min(start - size // 2, last), next_start.get((row, item), bounds[row])
            )
            next_start[row, item] = last + 1
            for offset, similarity in self._similarities(
                hashes[first : last + size], size, item
            ):
                if (
                    similarity >= self.threshold
                    and similarity
                    > best[row].get(item, {"similarity": 0})["similarity"]
                ):
                    word_offset = first + offset - bounds[row]
                    best[row][item] = {
                        "item_id": self.ids[item],
                        "similarity": similarity,
                        "word": word_offset,
                    }
        return [list(leaks.values()) for leaks in best]

    def _candidates(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the row index, item index and implied start word of each fingerprint match."""
        max_width = self.longest + SPARE_WORDS
        weights = self.weights[_hash_slots(hashes)]
        short_rows = np.flatnonzero(
            (np.diff(bounds) > 0) & (np.diff(bounds) <= max_width)
        )
        fingerprints = defaultdict(list)
        for chunk_start in range(0, len(hashes), STRETCH):
            chunk = slice(chunk_start, chunk_start + STRETCH + max_width)
            hasher = WindowHasher(hashes[chunk], weights[chunk], max_width)
            for width in self.indexes:
                fingerprints[width].append(hasher.fingerprints(width)[:STRETCH])
            rows = short_rows[
                slice(
                    *np.searchsorted(
                        bounds[short_rows], [chunk_start, chunk_start + STRETCH]
                    )
                )
            ]
            for row, fingerprint in zip(
                rows.tolist(),
                hasher.of_spans(
                    bounds[rows] - chunk_start, bounds[rows + 1] - chunk_start
                ),
            ):
                matches = self.whole_items[
                    np.bitwise_count(self.whole_fingerprints ^ fingerprint)
                    <= self.whole_radius
                ]
                yield from ((row, item, int(bounds[row])) for item in matches.tolist())
        for width, chunks in fingerprints.items():
            for start, entry in self.indexes[width].search(np.concatenate(chunks)):
                row = int(np.searchsorted(bounds, start, "right")) - 1
                if start + width <= bounds[row + 1]:
                    item, offset = self.entries[width][entry]
                    yield row, item, start - offset

    def _similarities(
        self, hashes: np.ndarray, size: int, item: int
    ) -> Iterator[tuple[int, float]]:
        """Yield the offset and exact similarity of every ``size``-word window, or nothing if no shingle matches."""
        width = min(self.shingle_words, len(self.items[item]))
        if not width <= size <= len(hashes):
            return
        item_counts, (shingles, weights) = self.item_shingles(
            item
        ), self._weighted_shingles(hashes, width)
        if item_counts.keys().isdisjoint(shingles):
            return
        window_counts = Counter()
        dot = 0
        norm_sq = 0
        span = size - width + 1
        item_norm_sq = sum(weight**2 for weight in item_counts.values())
        for end in range(len(shingles)):
            for position, sign in (
                ((end, 1), (end - span, -1)) if end >= span else ((end, 1),)
            ):
                shingle = shingles[position]
                delta = sign * weights[position]
                dot = dot + delta * item_counts[shingle]
                norm_sq = norm_sq + delta * (2 * window_counts[shingle] + delta)
                window_counts[shingle] += delta
            if end + 1 >= span:
                yield end + 1 - span, dot / math.sqrt(norm_sq * item_norm_sq)

    def _item_shingles(self, item: int) -> Counter:
        hashes = self.items[item]
        weighted_counts = Counter()
        for shingle, weight in zip(
            *self._weighted_shingles(hashes, min(self.shingle_words, len(hashes)))
        ):
            weighted_counts[shingle] += weight
        return weighted_counts

    def _weighted_shingles(
        self, hashes: np.ndarray, width: int
    ) -> tuple[list[tuple], list[int]]:
        """Return all ``width``-word shingles and the total word weight of each."""
        words = hashes.tolist()
        totals = sizes_to_offsets(self.weights[_hash_slots(hashes)])
        return (
            list(zip(*(words[offset:] for offset in range(width)))),
            (totals[width:] - totals[:-width]).tolist(),
        )
