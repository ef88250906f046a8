"""Vectorized word shingle hashing, with a Bloom filter to select candidate matches."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lowercase ASCII letters and treat non-alphanumeric ASCII characters as word separators.
_NORMALIZATION_TABLE = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_PADDING = b" " * 8
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class TokenizedTexts:
    """The lowercased alphanumeric words of a batch of texts, indexed consecutively across texts."""

    def __init__(self, texts: list[bytes]):
        self._data = b" ".join([_PADDING, *texts, _PADDING]).translate(
            _NORMALIZATION_TABLE
        )
        is_word_byte = np.frombuffer(self._data, np.uint8) != 32
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = word_boundaries[::2]
        self._ends = word_boundaries[1::2]
        text_starts = np.cumsum([len(_PADDING) + 1, *(len(text) + 1 for text in texts)])
        # The index of each text's first word, followed by the total word count.
        self.bounds = np.searchsorted(self._starts, text_starts)

    def between(self, start: int, stop: int) -> list[str]:
        """Return the words in the index range [`start`, `stop`)."""
        if start >= stop:
            return []
        span = self._data[self._starts[start] : self._ends[stop - 1]]
        return [word.decode(errors="replace") for word in span.split()]

    def shingles(self, lengths: Collection[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length and its shingle hashes, including shingles that span multiple texts."""
        rolling_hashes = word_hashes = self._word_hashes()
        for length in range(1, max(lengths, default=0) + 1):
            if length > 1:
                rolling_hashes = rolling_hashes[:-1] * _HASH_MULTIPLIERS[0]
                rolling_hashes += word_hashes[length - 1 :]
            if length in lengths:
                yield length, rolling_hashes

    def sieved(
        self, lengths: Collection[int], bloom_filter: "Sieve"
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, first word index, signed hash) for shingles that pass the filter."""
        for length, hashes in self.shingles(lengths):
            starts = bloom_filter.passing(hashes)
            text_indices = np.searchsorted(self.bounds, starts, side="right") - 1
            candidates = np.column_stack(
                [text_indices, starts, hashes[starts].view(np.int64)]
            )
            yield from candidates[
                starts + length <= self.bounds[text_indices + 1]
            ].tolist()

    def _word_hashes(self) -> np.ndarray:
        """Hash each word's length and first and last eight bytes, enough to find candidates."""
        byte_windows = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lengths = (self._ends - self._starts).astype(np.uint64)
        excess_bits = 64 - 8 * np.minimum(lengths, 8)
        head = byte_windows[self._starts] << excess_bits
        tail = byte_windows[self._ends - 8] >> excess_bits
        mixed = (
            (head ^ head >> 29) * _HASH_MULTIPLIERS[1]
            + tail
            + lengths * _HASH_MULTIPLIERS[0]
        )
        mixed = (mixed ^ mixed >> 31) * _HASH_MULTIPLIERS[2]
        return mixed ^ mixed >> 32


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter of at most 16 MiB, however many hashes it is built from.

    It has no false negatives and few false positives, so only its matches need to be shuffled.
    """

    blocks: np.ndarray

    _MAX_INDEX_BITS = 21
    _BIT_FIELDS = (0, 6, 12)

    @classmethod
    def of(cls, df: DataFrame) -> "Sieve":
        """Build a Bloom filter from the `hash` column."""
        index_bits = min(cls._MAX_INDEX_BITS, df.count().bit_length() + 1)
        mask_sql = " | ".join(
            f"shiftleft(1L, int((hash >> {shift}) & 63))" for shift in cls._BIT_FIELDS
        )
        block_index = F.shiftrightunsigned("hash", 64 - index_bits).alias("block")
        nonempty_blocks = (
            df.groupBy(block_index).agg(F.expr(f"bit_or({mask_sql}) AS bits")).toArrow()
        )
        blocks = np.zeros(1 << index_bits, np.int64)
        blocks[nonempty_blocks["block"].to_numpy()] = nonempty_blocks["bits"].to_numpy()
        return cls(blocks.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        block_indices = hashes >> 65 - len(self.blocks).bit_length()
        blocks = self.blocks[block_indices.view(np.int64)]
        candidates = np.flatnonzero(blocks)
        for shift in self._BIT_FIELDS:
            candidates = candidates[
                blocks[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates
