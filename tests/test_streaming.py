"""Streaming jobs match the batch result despite restarts, failures and out-of-order data."""

import random
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from rampside.plans import training
from rampside.session import run_concurrently
from rampside.sources import schemas
from rampside.sql_specs import sql_spec
from rampside.streaming import flights, scoring
from tests.support import airport, assert_same_rows, run_sql, write_source

STREAMED_TABLES = ("flights", "positions", "airline_messages")


@pytest.fixture
def deliver(dirty_dir, tmp_path):
    """Return a function that stages the dirty tables, adding streamed ones in random halves."""

    def write_half(half: int) -> str:
        for name in schemas.SOURCE_TABLES:
            rows = pq.read_table(f"{dirty_dir}/{name}.parquet").to_pylist()
            path = tmp_path / "source" / f"{name}.parquet"
            if name in STREAMED_TABLES:
                random.Random(1).shuffle(rows)
                write_source(path / f"half-{half}.parquet", name, rows[half::2])
            elif half == 0:
                write_source(path, name, rows)
        return str(tmp_path / "source")

    return write_half


def test_single_file_is_processed_exactly_once_across_micro_batches(
    spark, dirty_dir, tmp_path
):
    first_run = flights.stream_first_flight_rows(
        spark, dirty_dir, work_dir=tmp_path
    ).toArrow()
    assert_same_rows(
        flights.stream_first_flight_rows(spark, dirty_dir, work_dir=tmp_path), first_run
    )
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 3


def test_each_prediction_is_appended_once_across_restarts(
    spark, dirty_dir, deliver, tmp_path
):
    store_dir = tmp_path / "store"
    training.train_unimpeded_ramp(
        spark, dirty_dir, regressor="lookup", store_dir=store_dir
    )
    single_run_df = scoring.stream_score_model(spark, dirty_dir, store_dir=store_dir)
    for half in (0, 1):
        resumed_df = scoring.stream_score_model(
            spark, deliver(half), store_dir=store_dir, work_dir=tmp_path
        )
    assert_same_rows(resumed_df, single_run_df)


@pytest.fixture
def send(tmp_path):
    """Return a function that adds a flights file to a source seeded with only one airport."""
    source_dir = tmp_path / "feed"
    for name in schemas.SOURCE_TABLES.keys() - {"flights"}:
        write_source(
            source_dir / f"{name}.parquet",
            name,
            [airport()] if name == "airports" else [],
        )

    def write_flights(rows: list[dict]) -> str:
        write_source(
            source_dir / "flights.parquet" / f"{rows[0]['row_id']}.parquet",
            "flights",
            rows,
        )
        return str(source_dir)

    return write_flights


def train_lookups(spark, source_dir, *jobs):
    run_concurrently(
        spark, *(partial(job, spark, source_dir, regressor="lookup") for job in jobs)
    )


def test_daily_error_reuses_initial_baseline_and_counts_late_rows(
    spark, dirty_dir, deliver, tmp_path
):
    scoring.stream_daily_baseline_error(spark, deliver(0), work_dir=tmp_path)
    initial_manifest = (tmp_path / "baseline" / "manifest.json").read_text()
    daily_error_df = scoring.stream_daily_baseline_error(
        spark, deliver(1), work_dir=tmp_path
    )

    assert (tmp_path / "baseline" / "manifest.json").read_text() == initial_manifest
    columns = ["airport_icao", "landing_date", "scored_rows"]
    expected = run_sql(dirty_dir, sql_spec("daily_baseline_error")).select(columns)
    assert_same_rows(daily_error_df.select(columns), expected)
