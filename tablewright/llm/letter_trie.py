"""A trie keyed by letter counts, used on executors to find word pairs at edit distance 1.

Letters are bucketed into groups, and a word's *count vector* holds its number of letters in each group. Level ``i`` of
the trie branches on count ``i``. An edit adds at most one letter and removes at most one, so a matching word's vector
may be higher by one in one position and lower by one in another, and must be equal everywhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import sizes_to_offsets, run_start_mask, explode_indices
from tablewright.llm.words import flat_bytes

# A count vector is packed into a 64-bit integer, four bits per group. Counts are capped at 14, which never increases
# the distance between words and leaves 15 unused, so decrementing 0 or incrementing 14 matches no node.
GROUPS = 15
COUNT_BITS = 4
MAX_COUNT = 14

# Number of node pairs or word pairs processed per batch.
BATCH_SIZE = 1 << 16

_SURPLUS, _DEFICIT = 1, 2


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``words`` and the length of each word."""
    points = np.frombuffer(
        flat_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return points, pc.utf8_length(words).to_numpy()


def count_vectors(words: pa.Array, group_lookup: np.ndarray) -> np.ndarray:
    """Return each word's packed count vector. ``group_lookup`` is indexed by code point modulo its length."""
    points, lengths = code_points(words)
    bins = (
        np.repeat(np.arange(len(words)) * GROUPS, lengths)
        + group_lookup[points % len(group_lookup)]
    )
    counts = np.minimum(
        np.bincount(bins, minlength=len(words) * GROUPS), MAX_COUNT
    ).reshape(-1, GROUPS)
    return counts @ (1 << COUNT_BITS * np.arange(GROUPS - 1, -1, -1))


class LetterTrie:
    """Words sorted by count vector. Each node is a vector prefix with a contiguous range of children or words."""

    def __init__(self, words: pa.Array, vectors: np.ndarray) -> None:
        self.rows = np.argsort(vectors)
        self.points, self.lengths = code_points(words)
        self.starts = sizes_to_offsets(self.lengths)
        self.prefixes, self.bounds, level_keys = [], [], vectors[self.rows]
        for _ in range(GROUPS + 1):
            run_starts = np.flatnonzero(run_start_mask(level_keys))
            self.prefixes.insert(0, level_keys[run_starts])
            self.bounds.insert(0, np.append(run_starts, len(level_keys)))
            level_keys = level_keys[run_starts] >> COUNT_BITS

    def near_pairs(self, other: LetterTrie) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices in this trie and ``other`` for all pairs at edit distance 1. Neither trie may be empty."""
        for left_leaves, right_leaves in self._near_leaves(other):
            (left_start, left_size), (right_start, right_size) = self._under(
                left_leaves
            ), other._under(right_leaves)
            bounds = sizes_to_offsets(left_size * right_size)
            for start in range(0, bounds[-1], BATCH_SIZE):
                indices = np.arange(start, min(start + BATCH_SIZE, bounds[-1]))
                pair = np.searchsorted(bounds, indices, "right") - 1
                left_offset, right_offset = np.divmod(
                    indices - bounds[pair], right_size[pair]
                )
                left_rows = self.rows[left_start[pair] + left_offset]
                right_rows = other.rows[right_start[pair] + right_offset]
                is_match = self._one_edit_apart(left_rows, other, right_rows)
                yield left_rows[is_match], right_rows[is_match]

    def _under(
        self, nodes: np.ndarray, level: int = GROUPS
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self.bounds[level][nodes]
        return starts, self.bounds[level][nodes + 1] - starts

    def _near_leaves(
        self, other: LetterTrie
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate leaf pairs depth first. Words with a common prefix share its traversal and edit budget."""
        root = np.zeros(1, np.int64)
        stack = [(0, root, root, root)]
        while stack:
            level, left_nodes, right_nodes, used_edits = stack.pop()
            if level == GROUPS:
                yield left_nodes, right_nodes
                continue
            first_child, n_children = self._under(left_nodes, level)
            parent, offset = explode_indices(n_children)
            children = first_child[parent] + offset
            used_edits = used_edits[parent]
            right_prefixes = other.prefixes[level + 1]
            count = self.prefixes[level + 1][children] % (1 << COUNT_BITS)
            base_prefixes = (
                other.prefixes[level][right_nodes[parent]] << COUNT_BITS
            ) + count
            matches = []
            for delta, edit_flag in ((0, 0), (1, _SURPLUS), (-1, _DEFICIT)):
                eligible = np.flatnonzero(used_edits & edit_flag == 0)
                target_prefixes = base_prefixes[eligible] + delta
                node = np.searchsorted(right_prefixes, target_prefixes)
                exists = right_prefixes.take(node, mode="clip") == target_prefixes
                matches.append(
                    [
                        children[eligible[exists]],
                        node[exists],
                        used_edits[eligible[exists]] | edit_flag,
                    ]
                )
            frontier = np.concatenate(matches, axis=1)
            stack += [
                (level + 1, *frontier[:, start : start + BATCH_SIZE])
                for start in range(0, frontier.shape[1], BATCH_SIZE)
            ]

    def _one_edit_apart(
        self, left_rows: np.ndarray, other: LetterTrie, right_rows: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair's common prefix and suffix cover all but one code point of the longer word."""

        def match_length(
            left_start: np.ndarray,
            right_start: np.ndarray,
            direction: int,
            limit: np.ndarray,
        ) -> np.ndarray:
            count = np.zeros(len(left_rows), np.int64)
            active_pairs = np.flatnonzero(limit)
            stride = 1
            while len(active_pairs):
                offsets = count[active_pairs] + np.arange(stride)[:, None]
                left = self.points.take(
                    left_start[active_pairs] + direction * offsets, mode="clip"
                )
                right = other.points.take(
                    right_start[active_pairs] + direction * offsets, mode="clip"
                )
                run_length = np.logical_and.accumulate(
                    (left == right) & (offsets < limit[active_pairs])
                ).sum(axis=0)
                count[active_pairs] += run_length
                active_pairs = active_pairs[run_length == stride]
                stride = min(2 * stride, 4 * BATCH_SIZE // max(len(active_pairs), 1))
            return count

        min_length = np.minimum(self.lengths[left_rows], other.lengths[right_rows])
        prefix_length = match_length(
            self.starts[left_rows], other.starts[right_rows], 1, min_length
        )
        suffix_length = match_length(
            self.starts[left_rows + 1] - 1,
            other.starts[right_rows + 1] - 1,
            -1,
            min_length - prefix_length,
        )
        return prefix_length + suffix_length + 1 == np.maximum(
            self.lengths[left_rows], other.lengths[right_rows]
        )
