"""Encode and merge sorted runs of byte strings, tracking the longest common prefix (LCP) of consecutive keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

# (LCP length with the previous key, key, value)
Entry = tuple[int, bytes, bytes]

_EXHAUSTED = (-1, b"", b"")
_INITIAL_PROBE_BYTES = 8


def common_prefix_length(left: bytes, right: bytes, offset: int = 0) -> int:
    """Return the LCP length of two byte strings, assuming that their first ``offset`` bytes match."""
    # Most strings differ within a few bytes. Otherwise, compare the remainders in one step by XORing them as integers.
    probe_end = offset + _INITIAL_PROBE_BYTES
    try:
        while offset < probe_end:
            if left[offset] != right[offset]:
                return offset
            offset += 1
    except IndexError:
        return offset
    end = min(len(left), len(right))
    return (
        end
        - (
            (
                int.from_bytes(left[offset:end]) ^ int.from_bytes(right[offset:end])
            ).bit_length()
            + 7
        )
        // 8
    )


def encode_run(entries: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Front-code sorted keys, omitting the prefix shared with the previous key, and compress them with their values."""
    sizes, chunks, prev_key = [], [], b""
    for key, value in entries:
        lcp = common_prefix_length(prev_key, key)
        sizes.append((lcp, len(key) - lcp, len(value)))
        chunks += (value, key[lcp:])
        prev_key = key
    return zstandard.compress(
        b"".join([len(sizes).to_bytes(4), np.array(sizes, "<i4").T.tobytes(), *chunks])
    )


def decode_run(run: bytes) -> Iterator[Entry]:
    """Yield the entries of an encoded run in order."""
    data = zstandard.decompress(run)
    count = int.from_bytes(data[:4])
    key, offset = b"", 4 + 12 * count
    for lcp, suffix_length, value_length in zip(
        *np.frombuffer(data, "<i4", 3 * count, 4).reshape(3, count).tolist()
    ):
        value_end = offset + value_length
        key = key[:lcp] + data[value_end : value_end + suffix_length]
        yield lcp, key, data[offset:value_end]
        offset = value_end + suffix_length


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs with an LCP-aware loser tree (Bingmann, Eberle and Sanders, 2017).

    Each node stores the LCP length of its loser and winner. On the path from the last output key to the root, all of
    these lengths are relative to that key, so the key with the longer LCP sorts first. Keys are compared only when the
    lengths are equal, starting from the end of the known prefix.
    """
    num_leaves = len(runs)
    if not num_leaves:
        return
    initial_lcps, keys, values = map(
        list, zip(*[next(run, _EXHAUSTED) for run in runs])
    )
    losers = [0] * num_leaves
    loser_lcps = [0] * num_leaves

    def play_match(node: int, run_idx: int, lcp: int) -> tuple[int, int]:
        other_idx = losers[node]
        other_lcp = loser_lcps[node]
        if other_lcp > lcp:
            losers[node], loser_lcps[node] = run_idx, lcp
            return other_idx, other_lcp
        if other_lcp == lcp >= 0:
            loser_lcps[node] = prefix_end = common_prefix_length(
                keys[run_idx], keys[other_idx], lcp
            )
            if (
                keys[other_idx][prefix_end : prefix_end + 1]
                < keys[run_idx][prefix_end : prefix_end + 1]
            ):
                losers[node] = run_idx
                return other_idx, lcp
        return run_idx, lcp

    winners = dict(enumerate(enumerate(initial_lcps), num_leaves))
    for node in range(num_leaves - 1, 0, -1):
        losers[node], loser_lcps[node] = winners[2 * node + 1]
        winners[node] = play_match(node, *winners[2 * node])

    run_idx, lcp = winners[1]
    while lcp >= 0:
        yield lcp, keys[run_idx], values[run_idx]
        lcp, keys[run_idx], values[run_idx] = next(runs[run_idx], _EXHAUSTED)
        node = num_leaves + run_idx
        while node := node >> 1:
            if loser_lcps[node] >= lcp:
                run_idx, lcp = play_match(node, run_idx, lcp)
