"""Keyed pseudorandom permutation of an integer range, computed without a lookup table."""

import hashlib

import numpy as np

_ROUNDS = 8


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map `indices` through the permutation of `range(size)` determined by `key`.

    A Feistel network permutes a domain rounded up to the next power of four. Out-of-range values
    are re-encrypted until they are in range (cycle-walking), fewer than four times on average.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(values))
    while pending.size:
        values[pending] = _encrypt(values[pending], half_bits, round_keys)
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _encrypt(values: np.ndarray, half_bits: int, round_keys: np.ndarray) -> np.ndarray:
    mask = (1 << half_bits) - 1
    left, right = values >> half_bits, values & mask
    for round_key in round_keys:
        left, right = right, left ^ (_mix64(right + round_key) & mask)
    return left << half_bits | right


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
