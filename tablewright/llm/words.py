"""Vectorized word tokenization and shingling with NumPy. Runs on the executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import explode_indices, mix64

# Small enough that the arrays for one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and their start offsets plus the end offset."""
    has_large_offsets = pa.types.is_large_string(
        texts.type
    ) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if has_large_offsets else np.int32,
        texts.offset + len(texts) + 1,
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``flat_bytes`` with a newline appended to each text, so that no word or line spans two texts."""
    return flat_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
    )


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split ``texts`` into chunks of at most ``max_bytes``. A larger text gets its own chunk."""
    offsets, start = flat_bytes(texts)[1], 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position of ``data`` as a uint64, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    parent_indices, block_indices = explode_indices((lengths[long_spans] - 1) // 8)
    spans = long_spans[parent_indices]
    block_offsets = 8 * (block_indices + 1)
    blocks = (
        windows[starts[spans] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - block_offsets, 8)]
    )
    np.add.at(hashes, spans, mix64(mix64(blocks) + block_offsets.astype(np.uint64)))
    return hashes


def hash_sequences(columns: Sequence[np.ndarray], count: int) -> np.ndarray:
    """Hash each of ``count`` sequences of word hashes. ``columns`` holds one array per sequence position."""
    combined = np.zeros(count, np.uint64)
    for hashes in columns:
        combined = combined * _GOLDEN_RATIO + hashes.astype(np.uint64, copy=False)
    return mix64(combined)


class TokenizedTexts(NamedTuple):
    """A batch of texts tokenized into lower-case words. A word is a run of letters and digits."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ascii_only: bool = False) -> TokenizedTexts:
        """Tokenize ``texts``. Text ``i`` starts at ``data[offsets[i]]`` and has words ``bounds[i]:bounds[i + 1]``.

        Non-ASCII characters count as letters, except Latin-1 symbols and general and CJK punctuation. With
        ``ascii_only``, those count as letters too, and only A to Z are lower-cased, which preserves byte offsets.
        """
        data, offsets = terminated_bytes(
            pc.ascii_lower(texts) if ascii_only else pc.utf8_lower(texts)
        )
        is_word_byte = (
            (data >= 0x80)
            | (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
        )
        if not ascii_only:
            symbols = np.flatnonzero(data == 0xC2)
            lead_offsets = np.flatnonzero((data == 0xE2) | (data == 0xE3))
            punctuation = lead_offsets[data[lead_offsets + 1] == 0x80]
            is_word_byte[
                np.concatenate(
                    [
                        symbols,
                        symbols + 1,
                        punctuation,
                        punctuation + 1,
                        punctuation + 2,
                    ]
                )
            ] = False
        word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Return a 64-bit hash of the first ``prefix_length`` characters of each word, or 0 for shorter words."""
        is_continuation = (self.data & 0xC0) == 0x80
        ends = self.starts
        for _ in range(prefix_length):
            long_enough = ends < self.ends
            ends = np.minimum(ends + 1, self.ends)
            mid_char_indices = np.flatnonzero(is_continuation[ends])
            while len(mid_char_indices):
                ends[mid_char_indices] += 1
                mid_char_indices = mid_char_indices[
                    is_continuation[ends[mid_char_indices]]
                ]
        return hash_spans(self.data, self.starts, ends) * long_enough


def ngram_columns(
    hashes: np.ndarray, positions: np.ndarray, n: int
) -> list[np.ndarray]:
    """Return the n-gram ending at each word as ``n`` hash arrays in text order, zero-padded before a text's start."""
    return [
        np.roll(hashes, lag) * (positions >= lag) for lag in range(n - 1, 0, -1)
    ] + [hashes]


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every ``n``-word shingle. A shorter text with any words is one shingle."""
    words = TokenizedTexts.of(texts)
    word_counts = np.diff(words.bounds)
    text_indices, positions = explode_indices(word_counts)
    is_complete = positions >= np.minimum(word_counts, n)[text_indices] - 1
    return (
        text_indices[is_complete],
        hash_sequences(ngram_columns(words.hashes(), positions, n), len(positions))[
            is_complete
        ],
    )
