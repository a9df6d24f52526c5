"""SimHash fingerprints of sliding windows, and an index that finds every fingerprint within a Hamming radius."""

from __future__ import annotations

import math

import numpy as np

from tablewright.llm.arrays import sizes_to_offsets

MAX_WEIGHT = 8
BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class WindowHasher:
    """Prefix sums of weighted per-word bit votes, used to fingerprint any window with a single subtraction."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, max_width: int) -> None:
        # Offset votes by MAX_WEIGHT to keep them non-negative, so several counters can be packed into a 64-bit integer.
        # The prefix sums carry between counters, but their difference over at most max_width words does not.
        self.counter = np.uint16 if 2 * MAX_WEIGHT * max_width < 1 << 16 else np.uint32
        bits = np.unpackbits(hashes.view(np.uint8))
        weights = np.repeat(weights, 64)
        votes = (
            (2 * bits * weights + MAX_WEIGHT - weights)
            .astype(self.counter)
            .reshape(-1, 64)
            .view(np.uint64)
        )
        self.sums = np.zeros((len(votes) + 1, votes.shape[1]), np.uint64)
        np.cumsum(votes, axis=0, out=self.sums[1:])

    def fingerprints(self, width: int) -> np.ndarray:
        """Return the 64-bit fingerprint of every sliding window of ``width`` words."""
        votes = (self.sums[width:] - self.sums[:-width]).ravel().view(self.counter)
        return np.packbits(votes > width * MAX_WEIGHT).view(np.uint64)

    def of_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the fingerprints of the given word spans. No span may be longer than ``max_width``."""
        votes = (self.sums[ends] - self.sums[starts]).view(self.counter)
        return np.packbits(votes > (ends - starts)[:, None] * MAX_WEIGHT).view(
            np.uint64
        )


def expected_distance(similarity: float, num_stddevs: float = 0.0) -> int:
    """Return the expected Hamming distance at a cosine ``similarity``, plus ``num_stddevs`` standard deviations."""
    flip_prob = math.acos(similarity) / math.pi
    return round(
        64 * flip_prob + num_stddevs * math.sqrt(64 * flip_prob * (1 - flip_prob))
    )


class MultiIndexHashTable:
    """Multi-index hashing: fingerprints within ``radius`` bits are within about ``radius / 4`` in one of four blocks.

    Each fingerprint is indexed under every block value within that block's radius, so a search needs one lookup per
    block. The block radii, each plus one, sum to more than ``radius``, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        for block_idx, block in enumerate(
            fingerprints.view(np.uint16).reshape(-1, BLOCKS).T[: radius + 1]
        ):
            flip_masks = np.flatnonzero(
                np.bitwise_count(np.arange(_BLOCK_VALUES))
                <= (radius - block_idx) // BLOCKS
            )
            bucket_keys = (block[:, None] ^ flip_masks.astype(np.uint16)).ravel()
            bucket_sizes = np.bincount(bucket_keys, minlength=_BLOCK_VALUES)
            entries = (
                np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            ).astype(np.min_scalar_type(len(block)))
            self.tables.append(
                (
                    bucket_sizes > 0,
                    sizes_to_offsets(bucket_sizes).astype(np.int32),
                    entries,
                )
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the Hamming radius."""
        matches = set()
        for block, (occupied, offsets, entries) in zip(
            queries.view(np.uint16).reshape(-1, BLOCKS).T, self.tables
        ):
            query_indices = np.flatnonzero(occupied.take(block))
            bucket_keys = block.take(query_indices).astype(np.intp)
            query_hashes, cursors, ends = (
                queries.take(query_indices),
                offsets.take(bucket_keys),
                offsets.take(bucket_keys + 1),
            )
            # Scan the buckets of all queries in lockstep, dropping each query once its bucket is exhausted.
            while len(query_indices):
                candidates = entries.take(cursors)
                hits = np.flatnonzero(
                    np.bitwise_count(query_hashes ^ self.fingerprints.take(candidates))
                    <= self.radius
                )
                matches.update(
                    zip(query_indices[hits].tolist(), candidates[hits].tolist())
                )
                cursors += 1
                active = np.flatnonzero(cursors < ends)
                query_indices, query_hashes, cursors, ends = (
                    array.take(active)
                    for array in (query_indices, query_hashes, cursors, ends)
                )
        return matches
