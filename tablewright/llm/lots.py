"""Deterministic hashing of integer pairs in NumPy, consistent with Spark's ``xxhash64`` expression."""

from __future__ import annotations

import numpy as np

# The XXH64 primes and the seed that Spark uses.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_SEED = 42


def unsigned_xxhash64(left: np.ndarray, right: np.ndarray, salt: int) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of two longs and the int ``salt``, offset by 2 ** 63 to make it non-negative."""
    hashes = np.full(len(left), _SEED, np.uint64)
    for values in (left, right):
        hashes = (hashes + _P5 + 8) ^ (
            _rotate_left(values.astype(np.uint64) * _P2, 31) * _P1
        )
        hashes = _avalanche(_rotate_left(hashes, 27) * _P1 + _P4)
    hashes = (hashes + _P5 + 4) ^ (salt * _P1 % 2**64)
    return _avalanche(_rotate_left(hashes, 23) * _P2 + _P3) + 2**63


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def _avalanche(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 33)) * _P2
    values = (values ^ (values >> 29)) * _P3
    return values ^ (values >> 32)
