from collections import Counter

import pytest

from rampside.llm import screening
from rampside.llm.secret_scan import SecretLedger
from rampside.llm.simhash import drop_near_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text


@pytest.mark.parametrize("n_listed", [0, 1, 20_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, n_listed):
    df = spark.range(100_000).selectExpr("id", "string(nullif(id, 0)) AS key")
    flagged_df = screening.with_bloom_filter_flag(
        df, df.filter(f"id < {n_listed}"), ["key"], "marked"
    )
    count_exprs = (
        f"count_if(marked AND id < {n_listed})",
        "count_if(marked)",
        "count(marked)",
    )
    true_positives, n_flagged, total = flagged_df.selectExpr(*count_exprs).first()
    assert (true_positives, total) == (
        n_listed,
        100_000,
    ) and n_flagged - true_positives < 1000


def test_saturated_bloom_filter_does_not_change_secret_findings(
    spark, tmp_path, monkeypatch
):
    # The passwords are dummy test values.
    duplicates = [
        (i, f"{generate_text(i % 150, 30)} password=madeup{i % 150}")
        for i in range(500)
    ]
    docs = documents(spark, [*duplicates, *EDGE_CASE_ROWS])

    def collect_findings(ledger_dir):
        findings_df = (
            SecretLedger(spark, ledger_dir)
            .scan(docs)
            .selectExpr("doc_id", "string(findings)")
        )
        return to_multiset(findings_df)

    expected = collect_findings(tmp_path / "roomy")
    monkeypatch.setattr(screening, "_MAX_INDEX_BITS", 1)
    assert collect_findings(tmp_path / "full") == expected


def test_saturated_bloom_filter_does_not_drop_unique_documents(spark, monkeypatch):
    originals = [(i, generate_text(i, 30)) for i in range(150)]
    duplicates = [(1000 + i, text) for i, text in originals[:100]]
    monkeypatch.setattr(screening, "_MAX_INDEX_BITS", 1)
    deduped_df = drop_near_duplicates(
        documents(spark, [*originals, *originals[90:110], *duplicates])
    )
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(originals)
