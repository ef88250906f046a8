"""Test the extract jobs: boundary cases, reruns, restarts and database reads."""

import json
import uuid
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import duckdb
import pytest

from rampside import columns as c
from rampside.airports import Airport, Airports
from rampside.plans import estimates, extracts, speeds
from rampside.plans.chunks import ChunkedExtract
from rampside.plans.late_detections import DetectedLandings
from rampside.sources import schemas
from rampside.sources.partitioned import AirportTable
from rampside.sources.tables import SourceTables
from tests.dirty_tables import DST_GAP_START
from tests.support import (
    END,
    START,
    make_arrival,
    assert_same_rows,
    at,
    rows_to_dict,
    frame,
)

AIRPORTS = Airports([Airport("XAAA", START, END)])


def create_flights_df(spark, *rows):
    return frame(spark, schemas.FLIGHTS, list(rows))


def create_messages_df(spark, *rows):
    """Create messages for flight F from `(seconds after landing, estimated taxi seconds)` pairs."""
    return frame(
        spark,
        schemas.AIRLINE_MESSAGES,
        [
            (
                message_id,
                "F",
                "MODIFY",
                at(sent_offset),
                at(sent_offset),
                at(0),
                at(taxi_seconds),
            )
            for message_id, (sent_offset, taxi_seconds) in enumerate(rows)
        ],
    )


def test_empty_value_from_higher_priority_source_prevents_fallback(spark):
    source_values = {
        c.STAND: "",
        "arrival_stand_user": "B2",
        c.RUNWAY: None,
        "arrival_runway_airline": "5",
    }
    summary = extracts.flight_summary(
        create_flights_df(spark, make_arrival("F") | source_values), AIRPORTS
    )
    assert rows_to_dict(summary, c.FLIGHT_ID, c.STAND, c.RUNWAY, "isdeparture") == {
        "F": (None, "5", False)
    }


def test_surveillance_is_required_for_landings_but_not_takeoffs(spark):
    landing = {c.DESTINATION_IATA: "AAA", c.LANDING: at(0)}
    takeoff = {c.ORIGIN_IATA: "AAA", c.TAKEOFF: at(0)}
    cases = [
        (landing, True),
        (landing, False),
        (landing, None),
        (takeoff, False),
        (takeoff, None),
    ]
    rows = [
        event | {"detection_id": n, "points_on_runway": on_runway}
        for n, (event, on_runway) in enumerate(cases)
    ]
    actuals = extracts.runway_actuals(
        frame(spark, schemas.RUNWAY_DETECTIONS, rows), AIRPORTS
    )
    assert sorted(row.detection_id for row in actuals.collect()) == [0, 3, 4]


@pytest.mark.parametrize("threshold, share", [(4, 2 / 3), (3, 1.0)])
def test_speed_fraction_counts_only_valid_speeds_after_landing(spark, threshold, share):
    reports = [
        (0, 0.0),
        (10, 4.0),
        (20, 3.9),
        (30, None),
        (35, float("nan")),
        (900, 10.0),
    ]
    positions = frame(
        spark, schemas.POSITIONS, [("F", at(t), None, None, v) for t, v in reports]
    )
    result_df = speeds.speed_fraction(
        create_flights_df(spark, make_arrival("F")), positions, AIRPORTS, threshold
    )
    assert rows_to_dict(result_df, c.FLIGHT_ID, c.SPEED_FRACTION) == {"F": share}


def test_speed_fraction_avoids_join_explosion_on_skewed_flight_id(spark):
    count = 100_000
    time_expr = f"TIMESTAMP_NTZ '{START}' + INTERVAL 1 SECOND * id"
    flights = spark.range(count).selectExpr(
        "'F' AS gufi",
        f"'XAAA' AS {c.DESTINATION}",
        f"{time_expr} {c.LANDING}",
        f"{time_expr} {c.PARKING}",
    )
    positions = spark.range(count).selectExpr(
        "'F' AS gufi",
        f"{time_expr} AS report_time",
        f"if(id < {count // 2}, 9D, 0D) {c.SURFACE_SPEED}",
    )
    actual = rows_to_dict(
        speeds.speed_fraction(flights, positions, AIRPORTS),
        c.FLIGHT_ID,
        c.SPEED_FRACTION,
    )
    assert actual == {"F": sum(range(count // 2)) / sum(range(count))}


def test_airline_estimate_uses_latest_message_before_landing_even_if_estimate_is_null(
    spark,
):
    messages = create_messages_df(spark, (-60, 300), (-1, None), (0, 400))
    result_df = estimates.airline_estimate(
        create_flights_df(spark, make_arrival("F")), messages, AIRPORTS
    )
    assert rows_to_dict(
        result_df, c.FLIGHT_ID, "message_id", "airline_taxi_seconds"
    ) == {"F": (1, None)}


def test_scheduled_estimate_uses_first_message_with_parking_time_even_after_landing(
    spark,
):
    messages = create_messages_df(spark, (-600, None), (30, 420), (60, 500))
    result_df = estimates.scheduled_estimate(
        create_flights_df(spark, make_arrival("F")), messages, AIRPORTS
    )
    assert rows_to_dict(
        result_df, c.FLIGHT_ID, "message_id", "scheduled_taxi_seconds"
    ) == {"F": (1, 420)}


@pytest.mark.parametrize(
    "wrong",
    [{"names": ["flight_summary", "weather"]}, {"airports": ["XAAA", "weather"]}],
)
def test_unknown_extract_or_airport_is_rejected_before_writing(
    spark, dirty_dir, tmp_path, wrong
):
    with pytest.raises(ValueError, match="unknown.*weather"):
        extracts.query_and_save(spark, dirty_dir, output_dir=tmp_path, **wrong)
    assert not list(tmp_path.iterdir())


def test_rerun_with_new_window_overwrites_only_selected_airport(
    spark, dirty_dir, tmp_path
):
    def count_by_airport():
        return rows_to_dict(
            saved["runway_actuals"].groupBy(c.AIRPORT).count(), c.AIRPORT, "count"
        )

    saved = extracts.query_and_save(
        spark, dirty_dir, ["runway_actuals"], output_dir=tmp_path
    )
    initial_counts = count_by_airport()
    rerun_df = extracts.extract_runway_actuals(
        spark, dirty_dir, output_dir=tmp_path, airports=["XBBB"], end_time=DST_GAP_START
    )
    assert 0 < rerun_df.count() < initial_counts["XBBB"]
    assert count_by_airport() == initial_counts | {"XBBB": rerun_df.count()}


def test_extract_is_read_at_pinned_or_latest_version(spark, dirty_dir, tmp_path):
    full_extracts, subset_extracts = (
        extracts.LiveExtracts(SourceTables(spark, dirty_dir, codes))
        for codes in (None, ["XBBB"])
    )
    name = "runway_actuals"
    store = extracts.VersionedExtracts(spark, str(tmp_path), full_extracts.airports)
    first_version = store.save(full_extracts, name)
    store.save(subset_extracts, name)
    assert_same_rows(store[name], subset_extracts[name])
    assert_same_rows(
        replace(store, pinned={name: first_version})[name], full_extracts[name]
    )


def test_estimate_extracts_are_saved_sorted_by_flight_id(spark, dirty_dir, tmp_path):
    extracts.extract_scheduled_estimate(spark, dirty_dir, output_dir=tmp_path)
    table = AirportTable.open(spark, tmp_path / "scheduled_estimate.parquet")
    files = sorted(Path(table.folders()["XAAA"]).glob("*.parquet"))
    flight_ids = [
        row[0]
        for file in files
        for row in duckdb.sql(f"SELECT gufi FROM '{file}'").fetchall()
    ]
    assert len(flight_ids) > 100 and flight_ids == sorted(flight_ids)


def test_restart_skips_completed_chunks_and_reprocesses_incomplete_chunks(
    spark, dirty_dir, tmp_path, monkeypatch
):
    tables = SourceTables(spark, dirty_dir)
    flights = tables["flights"]
    chunk_duration = timedelta(days=9)
    baseline_job = ChunkedExtract(
        spark, str(tmp_path / "unbroken"), tables.airports, chunk_duration
    )
    baseline_job.run(flights)

    job = ChunkedExtract(
        spark, str(tmp_path / "stopped"), tables.airports, chunk_duration, 3
    )
    job.run(flights, stop_after=1)
    completed_files = set(job.read().inputFiles())
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("rampside.sources.files.write_text", None)
        job.run(flights)
    assert job.pending()["XAAA"] == [1, 2, 3, 4, 5]
    job.run(flights)

    assert not any(job.pending().values())
    assert completed_files and completed_files < set(job.read().inputFiles())
    assert_same_rows(job.read(), baseline_job.read())
    with pytest.raises(ValueError, match="in chunks of 9 days"):
        ChunkedExtract(spark, job.folder, tables.airports).run(flights)


def test_late_detection_merge_is_order_independent(spark, tmp_path):
    def make_detection(detection_id, gufi, runway, landing, on_runway=True):
        fields = {
            c.RUNWAY: runway,
            c.LANDING: at(landing),
            "points_on_runway": on_runway,
        }
        return {"detection_id": detection_id, c.FLIGHT_ID: gufi, **fields}

    flights = [
        make_arrival("A", row_id=2, landing=50),
        make_arrival("A"),
        make_arrival("B"),
        make_arrival("C", runway=""),
    ]
    batches = [
        [make_detection(5, "A", "23", -9.5), make_detection(6, "B", "18L", None)],
        [
            make_detection(4, "A", "5", 120.5),
            make_detection(1, "C", "23", 0, on_runway=False),
        ],
        [make_detection(2, "B", "", 7), make_detection(3, "UNKNOWN", "23", 0)],
    ]
    for batch_order in ([0, 1, 2], [2, 1, 1, 0]):
        landings = DetectedLandings(spark, str(tmp_path / str(len(batch_order))))
        landings.add_flights(create_flights_df(spark, *flights))
        for batch_index in batch_order:
            landings.add_detections(
                frame(spark, schemas.RUNWAY_DETECTIONS, batches[batch_index])
            )
        assert rows_to_dict(
            landings.read(), c.FLIGHT_ID, "detection_id", c.RUNWAY, c.AMA_TAXI_TIME
        ) == {
            "A": (4, "5", -1),
            "B": (6, "18L", 120),
            "C": (None, None, 120),
        }
