from pathlib import Path

import duckdb
import pytest

from rampside.llm import queries, sql_specs
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows, data_dir

SQL_BY_JOB = {
    queries.benchmark_overlap: sql_specs.BENCHMARK_OVERLAP_SQL,
    queries.quality_verdicts: sql_specs.QUALITY_VERDICTS_SQL,
    queries.common_line_removal: sql_specs.REMAINING_LINES_SQL,
}


def run_sql(corpus_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            path = Path(corpus_dir, f"{name}.parquet")
            conn.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).to_view(name)
        return conn.sql(query).to_arrow_table()


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, job):
    corpus_dir = data_dir("sf0.01")
    assert_same_rows(job(spark, corpus_dir), run_sql(corpus_dir, SQL_BY_JOB[job]))


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql_on_edge_cases(spark, corpus_folder, job):
    texts = [
        *[" Shared\t\r\n\nshared"] * 10,
        "- a\n* b",
        "and so...\r",
        "\rLOUD",
        "1 LOUD",
    ]
    items = [
        (10, "same row"),
        (9, "SAME"),
        (None, "without an"),
        (3, None),
        (4, "w1 w2"),
    ]
    corpus_dir = corpus_folder([*enumerate(texts), *EDGE_CASE_ROWS], items)
    assert_same_rows(job(spark, corpus_dir), run_sql(corpus_dir, SQL_BY_JOB[job]))
