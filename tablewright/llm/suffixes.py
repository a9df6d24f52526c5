"""Minimizer-based suffix sampling for exact detection of repeated windows. Runs on the executors.

A *window* is any ``length`` consecutive bytes of a text. Its *anchor* (minimizer) is the position with the smallest
hash among its first ``reach`` positions. This depends only on content, so equal windows have the same anchor offset,
and the suffixes there start with the same *seed*: the bytes from the anchor that every such window contains.
Adjacent windows usually share an anchor, so one suffix and its left context represent them all.

Sorting groups equal seeds. A skewed seed, shared by too many distinct suffixes, is lengthened by moving to the next
*level*: windows that start far from the anchor are assigned an earlier one, which halves the reach.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator, Sequence

import numpy as np

from tablewright.llm.arrays import run_start_mask
from tablewright.llm.sorted_runs import common_prefix_length
from tablewright.llm.words import uint64_windows

# (key, left context, anchor position). The key is a one-byte level followed by the bytes from the anchor onwards.
Suffix = tuple[bytes, bytes, int]

SHORTEST_SEED = 32
# Windows per anchor selection batch, sized so that their hashes fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class AnchorConfig:
    """Anchor selection and matching rules for windows of ``length`` bytes."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.reaches = [length - min(SHORTEST_SEED, (length + 1) // 2) + 1]
        while self.reaches[-1] > 1:
            self.reaches.append((self.reaches[-1] + 1) // 2)
        self.seed_sizes = [1 + length - reach + 1 for reach in self.reaches]

    def seed(self, key: bytes) -> bytes:
        """Return the prefix of ``key``, including the level byte, shared by all suffixes with an equal window."""
        return key[: self.seed_sizes[key[0]]]

    def suffixes(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, Suffix]]:
        """Yield the text index and suffix for each run of windows sharing an anchor in the concatenated texts."""
        boundaries = np.sort(np.concatenate([offsets, offsets[1:] - self.length + 1]))
        for base in range(0, len(data) - self.length + 1, _CHUNK_SIZE):
            chunk = data[base : base + _CHUNK_SIZE + self.length - 1]
            anchors = self._anchors(chunk)
            text = chunk.tobytes()
            is_run_start = run_start_mask(anchors)
            is_run_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))
                ]
                - base
            ] = True
            starts = np.flatnonzero(is_run_start)
            ends = np.append(starts[1:], len(anchors)) - 1 + self.length
            rows = np.searchsorted(offsets, base + starts, "right") - 1
            columns = np.stack(
                [
                    rows,
                    starts,
                    anchors[starts],
                    ends,
                    base + anchors[starts] - offsets[rows],
                ]
            )
            for row, start, anchor, end, position in zip(
                *columns[:, base + ends <= offsets[rows + 1]].tolist()
            ):
                yield row, (b"\0" + text[anchor:end], text[start:anchor], position)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Find each window's anchor with a doubling sliding minimum over hashes whose low bits hold the position."""
        hashed_bytes = min(self.seed_sizes[0] - 1, 8)
        hashes = uint64_windows(data)[:-1] << np.uint64(64 - 8 * hashed_bytes)
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes & np.uint64(0xFFFFFFFF << 32)) | np.arange(
            len(data), dtype=np.uint64
        )
        span = 1
        while step := min(span, self.reaches[0] - span):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        return hashes[: len(data) - self.length + 1].astype(np.uint32).astype(np.int64)

    def halves(self, suffix: Suffix) -> Iterator[Suffix]:
        """Split ``suffix`` into one or two next-level suffixes that cover the same windows."""
        key, left_context, position = suffix
        level, text = key[0] + 1, left_context + key[1:]
        reach = self.reaches[level]
        num_windows = len(text) - self.length + 1
        split_index = min(max(len(left_context) - reach + 1, 0), num_windows)
        for start, stop, shift in (
            (0, split_index, reach),
            (split_index, num_windows, 0),
        ):
            if start < stop:
                anchor = len(left_context) - shift
                yield bytes([level]) + text[anchor : stop - 1 + self.length], text[
                    start:anchor
                ], position - shift

    def avoiding(self, suffix: Suffix, skewed_seeds: Container[bytes]) -> list[Suffix]:
        """Split ``suffix`` recursively until no resulting seed is in ``skewed_seeds``."""
        if self.seed(suffix[0]) not in skewed_seeds:
            return [suffix]
        return [
            leaf
            for child in self.halves(suffix)
            for leaf in self.avoiding(child, skewed_seeds)
        ]

    def crowded_seeds(self, sample: Iterable[Suffix], limit: int) -> set[bytes]:
        """Return the seeds, at any level, shared by more than ``limit`` distinct suffixes in ``sample``."""
        suffixes_by_seed = defaultdict(set)
        for key, left_context, _ in sample:
            suffixes_by_seed[self.seed(key)].add((key, left_context, 0))
        skewed_seeds = {
            seed for seed, group in suffixes_by_seed.items() if len(group) > limit
        }
        children = [
            child
            for seed in skewed_seeds
            for suffix in suffixes_by_seed[seed]
            for child in self.halves(suffix)
        ]
        return (
            skewed_seeds | self.crowded_seeds(children, limit)
            if skewed_seeds
            else skewed_seeds
        )

    def repeats(
        self, lcp: Sequence[int], left_contexts: Sequence[bytes]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (index, bytes matched before the anchor, bytes matched from it) per suffix with a repeated window.

        The suffixes must be sorted and share a seed. ``lcp`` holds each one's longest common prefix length with its
        predecessor. Adjacent blocks of suffixes are merged in descending LCP order, each kept sorted by reversed left
        context. An entry from the smaller block only needs comparing with its two neighbours in the larger one: any
        other suffix matches one of those at least as far in both directions.
        """
        max_left = [0] * len(left_contexts)
        max_right = [0] * len(left_contexts)
        blocks = {i: [(context[::-1], i)] for i, context in enumerate(left_contexts)}
        other_end = list(range(len(left_contexts)))
        for boundary in sorted(
            range(1, len(left_contexts)), key=lcp.__getitem__, reverse=True
        ):
            first, last, right_len = (
                other_end[boundary - 1],
                other_end[boundary],
                lcp[boundary],
            )
            smaller, larger = sorted((blocks.pop(first), blocks.pop(boundary)), key=len)
            for entry in smaller:
                insert_index = bisect_left(larger, entry)
                for neighbour in larger[max(insert_index - 1, 0) : insert_index + 1]:
                    if (
                        left_len := common_prefix_length(entry[0], neighbour[0])
                    ) + right_len >= self.length:
                        for _, i in (entry, neighbour):
                            max_left[i], max_right[i] = max(max_left[i], left_len), max(
                                max_right[i], right_len
                            )
                larger.insert(insert_index, entry)
            blocks[first], other_end[first], other_end[last] = larger, last, first
        return (
            (i, max_left[i], right_len)
            for i, right_len in enumerate(max_right)
            if right_len
        )
