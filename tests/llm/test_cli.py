import numpy as np
import pytest

from rampside.llm.cli import main
from rampside.llm.queries import COUNTING_VOCABULARY, TRAINING_VOCABULARY
from rampside.llm.training_order import read_sequences
from rampside.llm.vocabularies import BytePairVocabulary, resolve_tokenizer_path
from tests.llm.corpus import generate_text
from tests.support import rows_to_dict


def test_commands_chain_from_raw_documents_to_shards(spark, corpus_folder, tmp_path):
    texts = [generate_text(i, 60) for i in range(12)]
    rows = [(i, f"Site menu\n{text}") for i, text in enumerate([*texts, texts[1]])]
    corpus_dir = corpus_folder(rows, benchmark=[(1, texts[0])])
    vocab_path = resolve_tokenizer_path(TRAINING_VOCABULARY)
    steps = [
        ("filter-quality", "--model", f"{tmp_path}/model"),
        ("drop-lines", "--runs", f"{tmp_path}/runs", "--delivery", "first"),
        ("drop-duplicates",),
        ("decontaminate", "--benchmark", f"{corpus_dir}/benchmark.parquet"),
        ("mix", "--weights", '{"a": 1}', "--share", "2"),
        ("write-shards", "--vocabulary", str(vocab_path)),
    ]
    table_path = f"{corpus_dir}/documents.parquet"
    main(
        [
            "fit-quality",
            table_path,
            f"{tmp_path}/model",
            "--labels",
            f"{corpus_dir}/labels.parquet",
        ],
        spark,
    )
    for command, *options in steps:
        input_path = table_path
        table_path = f"{tmp_path}/{command}"
        main([command, input_path, table_path, *options], spark)

    vocabulary = BytePairVocabulary.load(vocab_path)
    encoding = vocabulary.encoding()
    written_tokens = []
    for token_ids in read_sequences(table_path):
        written_tokens.extend(token_ids[token_ids != vocabulary.end_of_text])
    expected = np.concatenate([encoding.encode(text) for text in texts[1:] * 2])
    assert sorted(written_tokens) == sorted(expected)


def test_report_commands_write_per_document_results(spark, corpus_folder, tmp_path):
    # The password is a dummy test value.
    corpus_dir = corpus_folder([(1, "MIT License, password=madeup123"), (2, None)])
    reports = {
        "findings": ("scan-secrets", "--ledger", f"{tmp_path}/ledger"),
        "spans": ("scan-licenses",),
        "n_words": ("check-rules",),
        "n_tokens": (
            "count",
            "--model",
            str(resolve_tokenizer_path(COUNTING_VOCABULARY)),
        ),
    }
    for column, (command, *options) in reports.items():
        main(
            [
                command,
                f"{corpus_dir}/documents.parquet",
                f"{tmp_path}/{command}",
                *options,
            ],
            spark,
        )
        results = rows_to_dict(
            spark.read.parquet(f"{tmp_path}/{command}"), "doc_id", column
        )
        assert results[1] and not results[2]


def test_command_exits_without_side_effects_if_output_exists(spark, tmp_path):
    with pytest.raises(SystemExit):
        main(
            ["scan-secrets", "unread", str(tmp_path), "--ledger", f"{tmp_path}/ledger"],
            spark,
        )
    assert not list(tmp_path.iterdir())
