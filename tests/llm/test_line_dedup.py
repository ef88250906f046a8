import hashlib
from collections import Counter

import pytest

from rampside.llm.line_dedup import (
    LineRuns,
    line_hashes,
    remove_common_lines,
    remove_common_lines_keep_columns,
)
from rampside.llm.queries import common_line_removal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    to_multiset,
    documents,
    read_table_rows,
)


def key(line):
    return ascii_lower(line).strip(" \t\n\x0b\x0c\r")


def reference_line_dedup(rows):
    doc_lines = [(row[0], (row[1] or "").split("\n")) for row in rows]
    doc_frequency = Counter(
        k for _, lines in doc_lines for k in set(map(key, lines)) if k
    )
    for doc_id, lines in doc_lines:
        remaining_lines = [line for line in lines if doc_frequency[key(line)] < 10]
        digest = hashlib.sha256("\n".join(remaining_lines).encode()).hexdigest()
        yield doc_id, len(lines), len(lines) - len(remaining_lines), digest


def test_line_dedup_matches_reference(spark, corpus_folder):
    texts = [f"own {i}\n\n Ten\t\r\nnine\nnine\n \nÄ\n" for i in range(9)] + [
        "tEN",
        "ä\nten ",
    ]
    rows = [
        *read_table_rows("documents", "doc_id", "text"),
        *enumerate(texts, 500),
        *EDGE_CASE_ROWS,
    ]
    rows += [(600, "copied row")] * 10 + [
        (None, "ten\nkept"),
        (601, "ten\nx\n" * 50_000),
    ]
    assert to_multiset(common_line_removal(spark, corpus_folder(rows))) == Counter(
        reference_line_dedup(rows)
    )


def test_runs_compact_by_level_and_persist_across_restarts(spark, tmp_path):
    def open_store():
        return LineRuns(spark, tmp_path, min_documents=3, buckets=2, fan_in=2)

    def add_batch(batch_id, *texts):
        hashes_df = documents(spark, list(enumerate(texts))).select(
            line_hashes().alias("lines")
        )
        open_store().add(batch_id, hashes_df)
        return [run[:3] for run in open_store().runs()]

    assert add_batch(0, "early\nslow", "early", "early\ntwice") == [(0, 0, 0)]
    assert add_batch(1, "slow") == [(0, 1, 1)]
    assert add_batch(1, "slow") == [(0, 1, 1)]
    assert open_store().common_lines().count() == 1

    (tmp_path / "runs" / "2-2-0-unfinished").mkdir()
    assert add_batch(2, "early\nslow") == [(0, 1, 1), (2, 2, 0)]
    assert spark.read.parquet(open_store().runs()[-1].folder).count() == 1
    assert open_store().common_lines().count() == 2

    new_docs = documents(spark, [(7, "slow\ntwice\nearly\nnew")])
    cleaned_df = remove_common_lines(new_docs, open_store(), batches=1)
    assert cleaned_df.collect() == [(7, 4, 2, "twice\nnew")]
    assert [run[:3] for run in open_store().runs()] == [(0, 3, 2)]
    assert spark.read.parquet(open_store().runs()[0].folder).count() == 4
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
    with pytest.raises(ValueError, match="counts up to 3"):
        LineRuns(spark, tmp_path, min_documents=5)


def test_named_delivery_is_idempotent_across_crash_and_rerun(spark, tmp_path):
    class FailingStore(LineRuns):
        def add(self, batch, hashed):
            if batch == 1:
                raise InterruptedError
            super().add(batch, hashed)

    def dedup_lines(docs, delivery, store_cls=LineRuns):
        store = store_cls(spark, tmp_path, buckets=2)
        return remove_common_lines_keep_columns(
            docs, store, batches=2, delivery=delivery
        )

    first_df = documents(spark, [*((i, "nine\nten") for i in range(9)), (9, "ten")])
    second_df = documents(spark, [(10, "nine\nnew")])
    with pytest.raises(InterruptedError):
        dedup_lines(first_df, "crawl/2024-01", FailingStore)
    with pytest.raises(ValueError, match="crawl/2024-01"):
        dedup_lines(second_df, "crawl/2024-02")
    expected = to_multiset(
        documents(spark, [*((i, "nine") for i in range(9)), (9, "")])
    )
    assert [to_multiset(dedup_lines(first_df, "crawl/2024-01")) for _ in range(2)] == [
        expected
    ] * 2
    assert to_multiset(dedup_lines(second_df, "crawl/2024-02"), "text") == Counter(
        [("new",)]
    )
