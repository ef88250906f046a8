import hashlib
import math
from collections import Counter, defaultdict

import pytest

from rampside.llm.decontamination import find_contamination
from rampside.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    split_normalized_words,
    generate_text,
    read_table_rows,
)
from tests.support import rows_to_dict, frame

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_overlap(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text, *_ in rows:
        words = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(hit_positions), len(matched_ids), digest, bool(
            hit_positions
        )


def test_overlap_matches_reference(spark, corpus_folder):
    item_words = generate_text(5, 30).split()
    items = [
        *read_table_rows("benchmark", "item_id", "text"),
        *[(100, " ".join(item_words))] * 2,
        (99, ", ".join(item_words[5:20]).upper()),
        (98, "ONE"),
        (97, "same row"),
        (96, "headheadAtailtail"),
        (95, "p q p q p q p q p q"),
        (None, "text without an"),
        (94, None),
        (93, "?!"),
        (92, "K ÄÖ"),
    ]
    texts = [
        " ".join(item_words[:9]),
        " ".join(item_words[9:19]),
        f"{generate_text(6, 20)} {'-'.join(item_words[3:25])}\n{generate_text(7, 20)} {' '.join(item_words[-10:])}",
        " ".join([*item_words[:7], "other", *item_words[8:17]]),
        "headheadBtailtail k äö",
        "q p q p q p q p q p",
    ]
    rows = [
        *read_table_rows("documents", "doc_id", "text"),
        *enumerate(texts, 500),
        *EDGE_CASE_ROWS,
    ]
    assert to_multiset(benchmark_overlap(spark, corpus_folder(rows, items))) == Counter(
        reference_overlap(rows, items)
    )


def test_overlap_matches_reference_with_high_frequency_shingles(spark, corpus_folder):
    rows = [(i, generate_text(i, 5 * i, 2)) for i in range(40)]
    items = [(i, generate_text(100 + i, 6 + i, 2)) for i in range(12)]
    assert to_multiset(benchmark_overlap(spark, corpus_folder(rows, items))) == Counter(
        reference_overlap(rows, items)
    )


def test_empty_benchmark_produces_no_matches(spark, corpus_folder):
    overlap_df = benchmark_overlap(spark, corpus_folder(EDGE_CASE_ROWS))
    assert to_multiset(overlap_df) == Counter(reference_overlap(EDGE_CASE_ROWS, []))


@pytest.mark.parametrize("containment", [0.75, 1.0])
def test_whole_item_matching_respects_containment_threshold(spark, containment):
    items = [(i, generate_text(100 + i, 8 + i, 3)) for i in range(6)]
    rows = [(i, generate_text(i, 3 * i, 3)) for i in range(30)] + [
        (30, f"a b {items[3][1]} c")
    ]

    def meets_containment(window, item):
        offsets = range(len(item) - 2)
        tolerance = len(offsets) - math.ceil(len(offsets) * containment)
        n_missing = sum(
            not any(
                window[j : j + 3] == item[i : i + 3]
                for j in offsets
                if abs(i - j) <= tolerance
            )
            for i in offsets
        )
        return n_missing <= tolerance

    def find_hit_positions(words):
        return {
            start + i
            for item in (text.split() for _, text in items)
            for start in range(len(words) - len(item) + 1)
            if meets_containment(words[start : start + len(item)], item)
            for i in range(len(item))
        }

    benchmark = frame(spark, BENCHMARK_SCHEMA, items)
    overlap_df = find_contamination(
        documents(spark, rows), benchmark, None, containment, 3
    )
    spans = rows_to_dict(overlap_df, "doc_id", "spans")
    hit_positions = {
        i: {pos for span in doc_spans for pos in range(*span)}
        for i, doc_spans in spans.items()
    }
    assert hit_positions == {
        doc_id: find_hit_positions(text.split()) for doc_id, text in rows
    }
    assert hit_positions[30]


@pytest.mark.parametrize("item_id", [1, None])
def test_duplicate_item_matches_with_edit_at_any_position(spark, item_id):
    words = generate_text(8, 14).split()
    rows = [
        (i, " ".join([*words[:i], "edited", *words[i + 1 :]]))
        for i in range(len(words))
    ]
    benchmark = frame(spark, BENCHMARK_SCHEMA, [(item_id, " ".join(words))] * 4)
    overlap_df = find_contamination(documents(spark, rows), benchmark, None, 0.75, 3)
    assert rows_to_dict(overlap_df, "doc_id", "n_hit") == dict.fromkeys(
        range(len(words)), len(words)
    )
