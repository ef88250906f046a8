import pytest

from tests.llm.corpus import documents
from tests.support import frame


@pytest.fixture
def corpus_folder(spark, tmp_path_factory):
    """Return a factory that writes corpus tables as Parquet to a new temporary directory."""

    def write_corpus(rows, benchmark=(), labels=()) -> str:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        tables = {
            "documents": documents(spark, rows),
            "benchmark": frame(
                spark, "item_id bigint, text string", list(benchmark)
            ).coalesce(1),
            "labels": frame(spark, "doc_id bigint, quality int", list(labels)).coalesce(
                1
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{corpus_dir}/{name}.parquet")
        return str(corpus_dir)

    return write_corpus
