from collections import Counter

import pytest

from rampside.llm.license_templates import TEMPLATES, make_notice_template
from rampside.llm.licenses import find_licenses
from rampside.llm.queries import license_scan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    split_normalized_words,
    generate_text,
    read_table_rows,
)
from tests.support import rows_to_dict

LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def reference_license_scan(doc_id, text, *_):
    words = split_normalized_words(text)
    matches = [
        (start, label)
        for name, label in LICENSE_LABELS.items()
        for start in range(len(words))
        if words[start : start + name.count(" ") + 1] == name.split()
    ]
    starts = [start for start, _ in matches]
    start_bounds = min(starts, default=None), max(starts, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        *start_bounds,
        ",".join(sorted({label for _, label in matches})),
    )


def test_license_name_detection_matches_reference(spark, corpus_folder):
    texts = [
        "MIT License",
        "mit license mit_license,MIT\nLICENSE apache-license general public",
        "admit license; mit licensed; mİt license; mit license; public license",
        "GNU Lesser General Public License and the Apache License",
        "mit license " * 5000,
        *(template.text for template in TEMPLATES),
    ]
    rows = [
        *read_table_rows("documents", "doc_id", "text"),
        *enumerate(texts, 500),
        *EDGE_CASE_ROWS,
    ]
    results = license_scan(spark, corpus_folder(rows)).collect()
    assert Counter(row[:6] for row in results) == Counter(
        reference_license_scan(*row) for row in rows
    )
    for row in results:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.75 <= row.score <= 1 if row.labels else row.score == 0
    labels = {row.doc_id: row.labels for row in results}
    assert labels[503] == "apache,gpl,lgpl"
    assert all(t.label in labels[505 + i].split(",") for i, t in enumerate(TEMPLATES))


def test_edited_notices_are_merged_across_diagonals_and_verified(spark):
    words = [f"term{i}" for i in range(40)]
    variants = {
        "whole": words,
        "inserted": [*words[:10], "x", "y", *words[10:30], "z", *words[30:]],
        "shortened": words[:15] + words[20:],
        "twice": words + words,
        "fragment": words[:25],
        "far apart": [*words[:20], *["x"] * 9, *words[20:]],
        "reordered": [
            w for i in range(0, 40, 8) for w in words[i + 4 : i + 8] + words[i : i + 4]
        ],
    }
    texts = [
        " ".join([generate_text(1, 7), *variant, "end"])
        for variant in variants.values()
    ]
    docs = documents(spark, list(enumerate(texts)))
    spans = rows_to_dict(
        find_licenses(docs, [make_notice_template("own", " ".join(words))]),
        "doc_id",
        "spans",
    )
    matches = [
        [(span.start, span.end, span.score) for span in spans[i]]
        for i in range(len(texts))
    ]
    assert dict(zip(variants, matches)) == {
        "whole": [(7, 47, 1.0)],
        "inserted": [(7, 50, pytest.approx(40 / 43))],
        "shortened": [(7, 42, 35 / 40)],
        "twice": [(7, 47, 1.0), (47, 87, 1.0)],
        "fragment": [],
        "far apart": [],
        "reordered": [],
    }
