from collections import Counter

import pytest

import corpus_pipeline
from rampside.llm import queries
from rampside.sources.workspace import materialize
from tests.llm import test_decontamination, test_mixing, test_simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    split_on_whitespace,
    read_table_rows,
)
from tests.support import rows_to_dict, data_dir, settings

JOBS = [
    queries.secret_scan,
    queries.training_shards,
    queries.benchmark_overlap,
    queries.source_mix,
    queries.quality_verdicts,
    queries.common_line_removal,
    queries.unigram_token_counts,
    queries.near_duplicate_groups,
    queries.license_scan,
    queries.quality_scores,
    corpus_pipeline.run,
]


def collect_stage_results(spark, corpus_dir):
    """Yield the output rows of each filtering stage, followed by the shard index."""
    docs = queries.read_table(spark, corpus_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        yield list(to_multiset(docs, "doc_id", "text", "source").elements())
    yield corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()


def sorted_ids(rows):
    return sorted(row[0] for row in rows)


def test_each_stage_processes_previous_stage_output(spark):
    corpus_dir = data_dir("sf0.01")
    filtered, deduped, decontaminated, mixed, shard_index = collect_stage_results(
        spark, corpus_dir
    )
    predictions = rows_to_dict(
        queries.quality_scores(spark, corpus_dir), "doc_id", "predicted"
    )
    assert sorted_ids(filtered) == sorted(
        doc_id for doc_id, passed in predictions.items() if passed
    )
    assert sorted_ids(deduped) == sorted(
        {root for _, _, root in test_simhash.reference_simhash_groups(filtered)}
    )
    items = read_table_rows("benchmark", "item_id", "text", scale="sf0.01")
    overlaps = test_decontamination.reference_overlap(deduped, items)
    assert sorted_ids(decontaminated) == sorted_ids(
        row for row in overlaps if not row[-1]
    )
    assert len(predictions) > len(filtered) > len(deduped) > len(decontaminated)

    assert set(mixed) < set(decontaminated) and 1 < max(Counter(mixed).values()) <= 3
    for source, target in test_mixing.reference_targets(decontaminated)[1].items():
        max_doc_words = max(
            len(split_on_whitespace(text))
            for _, text, doc_source in decontaminated
            if doc_source == source
        )
        sampled_words = sum(
            len(split_on_whitespace(text))
            for _, text, doc_source in mixed
            if doc_source == source
        )
        assert abs(sampled_words - target) <= max_doc_words / 2 + 1
    assert {doc_id for sequence in shard_index for doc_id in sequence.doc_ids} == set(
        sorted_ids(mixed)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases(spark, corpus_folder, name, stage):
    corpus_dir = corpus_folder(
        EDGE_CASE_ROWS, [(1, "same row"), (2, "without an id")], [(903, 1), (904, 1)]
    )
    result = stage(spark, queries.read_table(spark, corpus_dir), corpus_dir)
    if name == "token_shards":
        assert {i for row in result.collect() for i in row.doc_ids} == {
            r[0] for r in EDGE_CASE_ROWS
        }
        return
    actual = to_multiset(result, "doc_id", "text", "source")
    if name == "source_mixing":
        assert set(actual) == {
            row for row in EDGE_CASE_ROWS if split_on_whitespace(row[1])
        }
        return
    dropped_indices = {
        "simhash_near_dedup": [0, 1, 2, 6],
        "benchmark_decontamination": [5, 6, 8],
    }
    assert actual == Counter(
        row
        for i, row in enumerate(EDGE_CASE_ROWS)
        if i not in dropped_indices.get(name, [])
    )


def test_dedup_shuffles_only_candidate_duplicates_once(spark):
    corpus_dir = data_dir("sf0.001")
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf | {"spark.sql.adaptive.enabled": "false"}):
        deduped_df = corpus_pipeline.keep_one_per_group(
            spark, queries.read_table(spark, corpus_dir), corpus_dir
        )
        branches = deduped_df._jdf.queryExecution().executedPlan().children()
    passthrough_shuffles, candidate_shuffles = (
        branches.apply(i).toString().count("Exchange hash") for i in range(2)
    )
    assert (passthrough_shuffles, candidate_shuffles) == (0, 2)


def test_interrupted_run_resumes_and_writes_identical_shards(
    spark, tmp_path, monkeypatch
):
    corpus_dir = data_dir("sf0.001")
    stages = corpus_pipeline.STAGES

    def interrupt(*_):
        raise InterruptedError

    def run_pipeline(input_dir, fail_at):
        patched_stages = [
            (name, interrupt if i in fail_at else f)
            for i, (name, f) in enumerate(stages)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)
        return corpus_pipeline.run(spark, input_dir, work_dir=tmp_path)

    expected = to_multiset(corpus_pipeline.run(spark, corpus_dir), "slot", "sha256")
    with pytest.raises(InterruptedError):
        run_pipeline(corpus_dir, fail_at=[2])
    assert (
        to_multiset(run_pipeline(corpus_dir, fail_at=[0, 1]), "slot", "sha256")
        == expected
    )
    with pytest.raises(ValueError, match="was not made from"):
        run_pipeline(data_dir("sf0.01"), fail_at=[])


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_produces_empty_output(spark, corpus_folder, job):
    assert job(spark, corpus_folder([])).collect() == []
