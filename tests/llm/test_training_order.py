import hashlib
from collections import Counter

import numpy as np
import pytest

from rampside.llm.feistel import permute
from rampside.llm.training_order import read_sequences, write_training_shards
from rampside.llm.vocabularies import BytePairVocabulary, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

ROWS = [
    *((i, generate_text(i, 7 * i)) for i in range(40)),
    (40, "a <|endoftext|> b"),
    *EDGE_CASE_ROWS,
]
SMALL_SHARD_OPTIONS = {"sequence_length": 128, "sequences_per_shard": 100}


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairVocabulary.load(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_different_keys_produce_uncorrelated_permutations():
    first, second = (permute(np.arange(5000), 5000, key) for key in "ab")
    assert (
        np.abs(np.corrcoef([np.arange(5000), first, second]) - np.eye(3)).max() < 0.05
    )
    assert permute(np.array([10**12 - 1]), 10**12, "a")[0] < 10**12


def test_inverting_permutation_recovers_all_texts(spark, tmp_path, vocabulary):
    index_df = write_training_shards(
        documents(spark, ROWS, 1), tmp_path, vocabulary, "k", **SMALL_SHARD_OPTIONS
    )
    sequences = np.stack(list(read_sequences(tmp_path)))
    n_tokens = index_df.groupBy().sum("n_tokens").first()[0]
    tokens = sequences[permute(np.arange(len(sequences)), len(sequences), "k")].ravel()
    assert (tokens[n_tokens:] == vocabulary.end_of_text).all()
    doc_tokens = np.split(
        tokens, np.flatnonzero(tokens[:n_tokens] == vocabulary.end_of_text) + 1
    )[:-1]
    encoding = vocabulary.encoding()
    assert [encoding.decode(ids[:-1].tolist()) for ids in doc_tokens] == [
        row[1] or "" for row in ROWS
    ]


def test_shards_match_index_and_reads_resume_from_any_slot(spark, tmp_path, vocabulary):
    docs_df = documents(spark, ROWS)
    index = (
        write_training_shards(
            docs_df, tmp_path / "a", vocabulary, **SMALL_SHARD_OPTIONS
        )
        .sort("slot")
        .collect()
    )
    assert [row.slot for row in index] == list(range(len(index)))
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        row[0] for row in ROWS
    }

    shards = [path.read_bytes() for path in sorted((tmp_path / "a").glob("shard-*"))]
    assert {len(shard) for shard in shards[:-1]} == {100 * 256}
    records = [
        shards[row.shard][row.byte_offset : row.byte_offset + 256] for row in index
    ]
    assert [hashlib.sha256(r).hexdigest() for r in records] == [
        row.sha256 for row in index
    ]
    for slot in (0, 1, 99, 100, 250, len(index), len(index) + 500):
        assert [s.tobytes() for s in read_sequences(tmp_path / "a", slot)] == records[
            slot:
        ]

    encode = vocabulary.encoding().encode_ordinary
    expected_tokens = [
        t for row in ROWS for t in [*encode(row[1] or ""), vocabulary.end_of_text]
    ]
    unpadded = b"".join(
        record[: 2 * row.n_tokens] for record, row in zip(records, index)
    )
    assert Counter(np.frombuffer(unpadded, "<u2").tolist()) == Counter(expected_tokens)

    rerun_index_df = write_training_shards(
        docs_df, tmp_path / "b", vocabulary, **SMALL_SHARD_OPTIONS
    )
    assert rerun_index_df.sort("slot").collect() == index


@pytest.mark.parametrize("filler", ["x", " ", "\n", "7"])
def test_tokenizes_two_million_repeated_characters(spark, tmp_path, vocabulary, filler):
    text = f"a{filler * 2_000_000}b"
    write_training_shards(documents(spark, [(1, text)]), tmp_path, vocabulary, "k")
    sequences = np.stack(list(read_sequences(tmp_path)))
    tokens = sequences[permute(np.arange(len(sequences)), len(sequences), "k")].ravel()
    assert (
        vocabulary.encoding().decode(tokens[tokens != vocabulary.end_of_text].tolist())
        == text
    )
