from collections import Counter

import pytest
from pyspark.sql import functions as F

from rampside.llm.mixing import mix_documents, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    split_on_whitespace,
)

SOURCES = ["hot"] * 6 + ["Z", "a", "a", "b", "￿", "😀", None]
ROWS = [(i, generate_text(i, i % 70), SOURCES[i % len(SOURCES)]) for i in range(400)]


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (sizes.total() - sum(capped_targets.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return sizes, capped_targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.mark.parametrize("rows", [ROWS, ROWS + EDGE_CASE_ROWS], ids=["plain", "odd"])
def test_each_source_meets_target_word_count(spark, rows):
    usage = (
        plan_mix(documents(spark, rows), (1, 2, 3), block_words=16).usage().collect()
    )
    sizes, targets = reference_targets(rows)
    assert Counter((u.doc_id, u.size, u.source) for u in usage) == Counter(
        (doc_id, len(split_on_whitespace(text)), source)
        for doc_id, text, source in rows
    )
    sampled_words = Counter()
    for u in usage:
        assert (u.source_size, u.target) == (
            sizes[u.source],
            pytest.approx(targets[u.source]),
        )
        epochs = round(u.target) // max(u.source_size, 1)
        assert epochs * u.size <= u.taken <= min(epochs + 1, 3) * u.size
        sampled_words[u.source] += u.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def collect_usage(rows, n_partitions, seed):
        return to_multiset(
            plan_mix(documents(spark, rows, n_partitions), (1, 2, 3), seed=seed).usage()
        )

    assert (
        collect_usage(ROWS, 1, 0)
        == collect_usage(ROWS[::-1], 5, 0)
        != collect_usage(ROWS, 1, 1)
    )


def test_every_schedule_prefix_approximates_source_weights(spark):
    weights = {"hot": 5, "a": 2, None: 1}
    pieces = plan_mix(
        documents(spark, ROWS), weights, share=0.5, block_words=10
    ).pieces.collect()
    source_by_slot = {piece.slot: ROWS[piece.doc_id][2] for piece in pieces}
    words_per_slot = Counter()
    for piece in pieces:
        assert 0 <= piece.first_word < piece.first_word + piece.n_words <= piece.size
        assert source_by_slot[piece.slot] == ROWS[piece.doc_id][2]
        words_per_slot[piece.slot] += piece.n_words
    assert sum(n_words != 10 for n_words in words_per_slot.values()) <= len(weights)

    slot_counts = Counter()
    for n, slot in enumerate(sorted(source_by_slot), 1):
        slot_counts[source_by_slot[slot]] += 1
        assert all(
            abs(slot_counts[source] - n * weight / 8) < 4
            for source, weight in weights.items()
        )
    assert set(slot_counts) == set(weights)


def test_mix_preserves_whole_documents_and_approximates_targets(spark):
    rows = ROWS + ROWS[:50]
    docs = documents(spark, rows)
    mixed_df = mix_documents(docs, (1, 2, 3))
    assert mixed_df.columns == docs.columns
    output_counts = to_multiset(mixed_df, "doc_id", "text", "source")
    input_counts = Counter(rows)
    word_counts = Counter()
    for row, n in output_counts.items():
        assert n <= 3 * input_counts[row]
        word_counts[row[2]] += n * len(row[1].split())
    assert all(
        abs(word_counts[s] - target) <= 36
        for s, target in reference_targets(rows)[1].items()
    )


def test_output_partitions_are_balanced_and_deterministic(spark):
    def collect_assignments(rows, n_partitions):
        mixed_df = mix_documents(
            documents(spark, rows, n_partitions), (1, 2, 3), block_words=16
        )
        return mixed_df.select(F.spark_partition_id(), "doc_id").collect()

    assignments = collect_assignments(ROWS, 1)
    word_counts = Counter()
    assert assignments == collect_assignments(ROWS[::-1], 5)
    for partition_id, doc_id in assignments:
        word_counts[partition_id] += len(ROWS[doc_id][1].split())
    assert len(word_counts) == 8 and max(word_counts.values()) < 1.3 * min(
        word_counts.values()
    )
