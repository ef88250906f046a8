"""Load public tokenizer files. The files are only required on the driver."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> Path:
    """Return the path to `filename` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / filename


@dataclass(frozen=True)
class BytePairVocabulary:
    """Merge ranks of a byte-level BPE tokenizer. The end-of-text id follows the highest rank."""

    name: str
    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: Path | str, pattern: str = SPLIT_PATTERN
    ) -> "BytePairVocabulary":
        """Read a `.tiktoken` rank file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            Path(path).name,
            {base64.b64decode(t): int(rank) for t, rank in lines},
            pattern,
        )

    @property
    def end_of_text(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        """The smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        """Build an encoder that treats special-token strings as ordinary text."""
        return tiktoken.Encoding(
            self.name,
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
