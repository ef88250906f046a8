import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from rampside.llm.queries import COUNTING_VOCABULARY, unigram_token_counts
from rampside.llm.token_counts import UnigramCounter, count_tokens
from rampside.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_table_rows
from tests.support import rows_to_dict


def build_reference_tokenizer(counter: UnigramCounter) -> Tokenizer:
    """Build a full unigram tokenizer with the same vocabulary as `counter`."""
    placeholder_score = max(counter.scores.values())
    fallback_tokens = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256) if counter.byte_fallback),
    ]
    pieces = [
        *((piece, placeholder_score) for piece in fallback_tokens),
        *counter.scores.items(),
    ]
    return Tokenizer(models.Unigram(pieces, 0, counter.byte_fallback))


def test_counts_match_reference_unigram_tokenizer(spark, corpus_folder):
    whitespace_rows = [(500 + n, f"{' ' * n}a{' ' * n}\n{' ' * n}") for n in range(40)]
    rows = [
        *read_table_rows("documents", "doc_id", "text"),
        *whitespace_rows,
        *EDGE_CASE_ROWS,
    ]
    model = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(COUNTING_VOCABULARY))
    )
    tokenizer = build_reference_tokenizer(UnigramCounter.from_model(model))
    expected = [
        (row[0], len(tokenizer.encode(model.normalize(row[1] or "")))) for row in rows
    ]
    actual = map(tuple, unigram_token_counts(spark, corpus_folder(rows)).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_counts_match_sentencepiece_on_unigram_model_file(spark, tmp_path):
    # Patch the model type to unigram. Pieces made of repeated spaces score -1e9, which would swamp
    # all other scores in SentencePiece's float32 arithmetic, so give them a comparable score.
    original_proto = resolve_tokenizer_path(COUNTING_VOCABULARY).read_bytes()
    unigram_proto = original_proto.replace(b"tok_v0\x18\x02", b"tok_v0\x18\x01")
    unigram_proto = unigram_proto.replace(
        struct.pack("<f", -1e9), struct.pack("<f", -40_000)
    )
    (tmp_path / "unigram.model").write_bytes(unigram_proto)
    model = SentencePieceProcessor(model_proto=unigram_proto)
    rows = read_table_rows("documents", "doc_id", "text")
    counts_df = count_tokens(documents(spark, rows), tmp_path / "unigram.model")
    assert rows_to_dict(counts_df, "doc_id", "n_tokens") == {
        i: len(model.encode(t)) for i, t in rows
    }


@pytest.mark.parametrize("byte_fallback", [True, False])
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    scores=st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    texts=st.lists(st.text("aab▁é😀", max_size=25), max_size=8),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, texts, byte_fallback
):
    counter = UnigramCounter(scores, byte_fallback)
    tokenizer = build_reference_tokenizer(counter)
    assert counter.count(texts).tolist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert UnigramCounter(scores, False).count(["abcd"]).tolist() == [3]
