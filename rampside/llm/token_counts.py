"""Count unigram tokens without materializing the token sequences.

Aho-Corasick finds every occurrence of a vocabulary piece, and a Viterbi pass tracks only the
best score and its token count at each character. Segmentation follows unigram tokenizer rules:

- Scores are accumulated in double precision.
- Ties between paths ending at the same character go to the path with the longer last piece.
- An out-of-vocabulary character scores 10 below the minimum piece score. With byte fallback it
  counts as one token per UTF-8 byte; otherwise consecutive ones count as one unknown token.
"""

from collections.abc import Mapping
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rampside.llm.batches import iter_chunk_slices, map_texts

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_CODE_POINTS = 0x110000


class UnigramCounter:
    """Token counter for normalised texts, in which every space is replaced by `SPACE`."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self.scores = dict(scores)
        self.byte_fallback = byte_fallback

    @classmethod
    def from_model(cls, model: SentencePieceProcessor) -> "UnigramCounter":
        """Build a counter using a SentencePiece model's pieces and scores as the vocabulary."""
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        return cls(scores, any(map(model.is_byte, ids)))

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text, segmenting each distinct word only once."""
        if self._words_are_independent:
            texts = [
                text.replace(SPACE, f" {SPACE}").replace(f"{SPACE} ", SPACE)
                for text in texts
            ]
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        encoded = words.flatten().dictionary_encode()
        distinct = encoded.dictionary
        counts = np.concatenate(
            [
                self._viterbi(distinct[c].to_pylist())
                for c in iter_chunk_slices(distinct)
            ]
        )
        cumulative_counts = np.concatenate(
            [[0], np.cumsum(counts[encoded.indices.to_numpy()])]
        )
        return np.diff(cumulative_counts[words.offsets.to_numpy()])

    @cached_property
    def _words_are_independent(self) -> bool:
        """Whether every segmentation has a token boundary at the start of each run of spaces."""
        return SPACE in self.scores and not any(
            SPACE in p.lstrip(SPACE) for p in self.scores
        )

    @cached_property
    def _characters(self) -> np.ndarray:
        """Single-character piece scores indexed by code point; NaN if out of vocabulary."""
        table = np.full(_CODE_POINTS, np.nan)
        char_scores = {
            ord(piece): score for piece, score in self.scores.items() if len(piece) == 1
        }
        table[list(char_scores)] = list(char_scores.values())
        return table

    @cached_property
    def _longer_pieces(self) -> tuple[ahocorasick.Automaton, np.ndarray, np.ndarray]:
        """An automaton mapping multi-character pieces to indices, plus their lengths and scores."""
        pieces = [piece for piece in self.scores if len(piece) > 1]
        automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(pieces):
            automaton.add_word(piece, piece_id)
        automaton.make_automaton()
        lengths = np.array([len(piece) for piece in pieces], int)
        return automaton, lengths, np.array([self.scores[piece] for piece in pieces])

    def _viterbi(self, words: list[str]) -> np.ndarray:
        """Count tokens per word with a vectorized Viterbi pass, one character position per step.

        Words are concatenated, each prefixed with a space that holds its initial (empty) path.
        """
        text = " " + " ".join(words)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        separators = np.flatnonzero(code_points == 32)
        sizes = np.diff(separators, append=len(code_points))
        depth = np.arange(len(code_points)) - np.repeat(separators, sizes)
        depth = depth.astype(np.min_scalar_type(sizes.max()))

        char_scores = self._characters[code_points]
        is_unknown = np.isnan(char_scores) & (depth > 0)
        char_scores[is_unknown] = min(self.scores.values()) - _UNKNOWN_PENALTY
        char_tokens = np.ones(len(code_points), np.int64)
        if self.byte_fallback:
            char_tokens[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], code_points[is_unknown], "right"
            )
        extends_unknown = is_unknown & (not self.byte_fallback)

        automaton, lengths, scores = self._longer_pieces
        matches = automaton.iter(text) if len(automaton) else ()
        ends, piece_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )

        best_scores = np.zeros(len(code_points))
        counts = np.zeros(len(code_points), np.int64)
        for pos, match_idx in zip(
            _group_by_depth(depth, sizes.max()),
            _group_by_depth(depth[ends], sizes.max()),
        ):
            best_scores[pos] = best_scores[pos - 1] + char_scores[pos]
            counts[pos] = (
                counts[pos - 1]
                + char_tokens[pos]
                - (extends_unknown[pos] & extends_unknown[pos - 1])
            )
            end = ends[match_idx]
            piece_id = piece_ids[match_idx]
            prev_end = end - lengths[piece_id]
            candidate_scores = best_scores[prev_end] + scores[piece_id]
            np.maximum.at(best_scores, end, candidate_scores)
            # The automaton returns matches with the same end position longest first.
            tied = np.flatnonzero(candidate_scores == best_scores[end])
            selected = tied[np.diff(end[tied], prepend=-1) > 0]
            counts[end[selected]] = counts[prev_end[selected]] + 1
            extends_unknown[end[selected]] = False
        return counts[separators + sizes - 1]


def count_tokens(docs_df: DataFrame, model_path: Path | str) -> DataFrame:
    """Return `n_tokens` per document, using unigram segmentation with a SentencePiece model file.

    Texts are normalised with the model's rules. BOS and EOS tokens are not counted, so null or
    empty texts have zero tokens. A BPE model is also segmented by its piece scores, so its
    counts differ from those produced by applying its merges.
    """
    model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    kernel = partial(_count_batch_tokens, model, UnigramCounter.from_model(model))
    return docs_df.select(
        "doc_id", map_texts(kernel, "bigint", 1 << 23).alias("n_tokens")
    )


def _count_batch_tokens(
    model: SentencePieceProcessor, counter: UnigramCounter, texts: list[bytes]
):
    return counter.count(
        [model.normalize(text.decode(errors="replace")) for text in texts]
    )


def _group_by_depth(depth: np.ndarray, stop: int):
    """Yield the sorted positions at each depth from 1 to `stop` (exclusive)."""
    order = np.argsort(depth, kind="stable")
    return (
        order[a:b] for a, b in pairwise(np.cumsum(np.bincount(depth, minlength=stop)))
    )
