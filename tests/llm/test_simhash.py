import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rampside.llm import golay
from rampside.llm.queries import near_duplicate_groups
from rampside.llm.simhash import drop_near_duplicates, cluster_by_simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    to_multiset,
    documents,
    generate_text,
    split_on_whitespace,
    read_table_rows,
)
from tests.support import settings


def reference_fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_groups(rows, max_distance=4):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (
            labels[i] != labels[j]
            and (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
        ):
            old_label, new_label = labels[j], labels[i]
            labels = [new_label if label == old_label else label for label in labels]
    for row, fingerprint, row_label in zip(rows, fingerprints, labels):
        ids = [
            other[0]
            for other, label in zip(rows, labels)
            if label == row_label and other[0] is not None
        ]
        yield row[0], f"{fingerprint:016x}", min(ids, default=None)


def generate_near_duplicates(n):
    rng = random.Random(3)
    words = generate_text(3, 300).split()
    for doc_id in range(1000, 1000 + n):
        edited_words = list(words)
        for _ in range(rng.randrange(4)):
            edited_words[rng.randrange(len(words))] = f"edit{doc_id}"
        yield doc_id, " ".join(edited_words)


def test_fuzzy_keys_contain_canonical_pair_key_for_up_to_four_bit_flips():
    subsets = (bits for weight in range(5) for bits in combinations(range(64), weight))
    masks = np.uint64([sum(1 << bit for bit in bits) for bits in subsets]).view(
        np.int64
    )
    for base in np.random.default_rng(0).integers(-(2**63), 2**63, (6, 1)):
        pair_keys = golay.canonical_pair_key(base.repeat(len(masks)), base ^ masks)
        assert np.isin(pair_keys, golay.fuzzy_keys(base)[0]).all()
        assert (
            pair_keys == golay.canonical_pair_key(base ^ masks, base.repeat(len(masks)))
        ).all()


def test_near_duplicate_fingerprints_share_canonical_pair_key():
    rng = np.random.default_rng(1)
    first = rng.integers(-(2**63), 2**63, 20_000)
    second = first ^ np.bitwise_or.reduce(1 << rng.integers(0, 64, (4, 20_000)))
    pair_keys = golay.canonical_pair_key(first, second)
    for keys, row_indices in map(golay.fuzzy_keys, (first, second)):
        assert sorted(row_indices[keys == pair_keys[row_indices]]) == list(
            range(20_000)
        )


def test_groups_match_brute_force(spark, corpus_folder):
    rows = [
        *read_table_rows("documents", "doc_id", "text"),
        *generate_near_duplicates(100),
        *EDGE_CASE_ROWS,
    ]
    assert to_multiset(near_duplicate_groups(spark, corpus_folder(rows))) == Counter(
        reference_simhash_groups(rows)
    )


@pytest.mark.parametrize("max_distance", [2, 4])
def test_splitting_oversized_buckets_preserves_clusters(spark, max_distance):
    rows = list(generate_near_duplicates(250))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        clusters_df = cluster_by_simhash(
            documents(spark, rows), max_distance=max_distance, bucket_rows=4
        )
        actual = to_multiset(clusters_df, "doc_id", "component_id")
    assert actual == Counter(
        (i, root) for i, _, root in reference_simhash_groups(rows, max_distance)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b c d e"),
        *[(2, "A  b c d e")] * 2,
        (2, "other"),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(2, "A  b c d e"), (2, "other"), (5, None)]
    )
