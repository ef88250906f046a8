"""Blocking keys for 64-bit fingerprints: any pair within Hamming distance 4 shares a key.

A fingerprint is split into three segments, each treated as a received word of the perfect
(23, 12) Golay code. A word is within distance 3 of its *nearest* codeword, and within distance 4
of at most five others. Together these are its *nearby* codewords. Words at distance 2 share the
codeword nearest their midpoint. Words at distance 1 share the lower of their two nearest
codewords, whose index therefore exceeds neither word's nearest codeword index.

By the pigeonhole principle, four differing bits are distributed in one of two ways:

- One segment is identical, and another differs in at most two bits. An *anchor* key combines the
  exact value of one segment with a nearby codeword of another.
- One segment differs in at most two bits, and the others in one. A *codeword* key combines a
  nearby codeword of each segment, at most one of which exceeds its segment's nearest codeword.

This yields about 130 keys of 33 to 36 bits, which very rarely collide for unrelated fingerprints.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4

# Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_CHECK_BITS, _INDEX_BITS = 11, 12
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_ANCHORS = tuple(permutations(range(3), 2))


def _compute_remainders(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> _CHECK_BITS + shift & 1) * (_GENERATOR << shift)
    return words


_PARITY_TABLE = _compute_remainders(np.arange(1 << _INDEX_BITS) << _CHECK_BITS)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    return _PARITY_TABLE[words >> _CHECK_BITS] ^ words & (1 << _CHECK_BITS) - 1


def _build_error_patterns() -> np.ndarray:
    """Map each syndrome to its error patterns of weight <= 4, sorted by weight, padded with -1."""
    subsets = (bits for weight in range(5) for bits in combinations(range(23), weight))
    patterns = np.array([sum(1 << bit for bit in bits) for bits in subsets])
    table = [[] for _ in range(1 << _CHECK_BITS)]
    for pattern, syndrome in zip(
        patterns.tolist(), _compute_syndromes(patterns).tolist()
    ):
        table[syndrome].append(pattern)
    return np.array([row + [-1] * (6 - len(row)) for row in table])


_ERROR_PATTERNS = _build_error_patterns()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    return (words ^ _ERROR_PATTERNS[_compute_syndromes(words), 0]) >> _CHECK_BITS


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return each word's nearby codeword indices, nearest first, padded to six with -1."""
    errors = _ERROR_PATTERNS[_compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all blocking keys and, for each key, the index of its fingerprint."""
    segments = _split_segments(fingerprints)
    codewords = [find_nearby_codewords(segment) for segment in segments]
    a, b, c = (np.where(cw < 0, 2, cw > cw[:, :1]).astype(np.int8) for cw in codewords)
    n_above_nearest = a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]
    row_idx, *col_indices = np.nonzero(n_above_nearest <= 1)
    keys = [
        _pack_codeword_key(
            *(cw[row_idx, col_idx] for cw, col_idx in zip(codewords, col_indices))
        )
    ]
    row_indices = [row_idx]
    for exact, fuzzy in _ANCHORS:
        row_idx, col_idx = np.nonzero(codewords[fuzzy] >= 0)
        keys.append(
            _pack_anchor_key(
                exact,
                fuzzy,
                segments[exact][row_idx],
                codewords[fuzzy][row_idx, col_idx],
            )
        )
        row_indices.append(row_idx)
    return np.concatenate(keys), np.concatenate(row_indices)


def canonical_pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return one shared key for each pair within `MAX_DISTANCE`, regardless of argument order."""
    segments = _split_segments(left)
    distances, shared_codewords = [], []
    for a, b in zip(segments, _split_segments(right)):
        diff_bits = a ^ b
        midpoint = np.minimum(a, b) ^ (diff_bits & -diff_bits)
        distances.append(np.bitwise_count(diff_bits))
        min_codeword = np.minimum(decode(a), decode(b))
        shared_codewords.append(
            np.where(distances[-1] < 2, min_codeword, decode(midpoint))
        )
    anchor_conditions = [
        (distances[exact] == 0) & (distances[fuzzy] <= 2) for exact, fuzzy in _ANCHORS
    ]
    anchor_keys = [
        _pack_anchor_key(exact, fuzzy, segments[exact], shared_codewords[fuzzy])
        for exact, fuzzy in _ANCHORS
    ]
    return np.select(
        anchor_conditions, anchor_keys, _pack_codeword_key(*shared_codewords)
    )


def _split_segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [fingerprints >> shift & (1 << width) - 1 for shift, width in _SEGMENTS]


def _pack_codeword_key(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    return (a << _INDEX_BITS | b) << _INDEX_BITS | c


def _pack_anchor_key(
    exact: int, fuzzy: int, segment: np.ndarray, codeword: np.ndarray
) -> np.ndarray:
    return (3 * exact + fuzzy) << 3 * _INDEX_BITS | segment << _INDEX_BITS | codeword
