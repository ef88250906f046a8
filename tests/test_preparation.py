"""Tests for reconciliation, traffic features, filters and splits, using hand-crafted flights."""

from datetime import timedelta

import pytest

from rampside import columns as c
from rampside.plans import audits, congestion, prepare
from rampside.plans.extracts import save_extracts
from rampside.plans.modelling_tables import PreparationConfig
from rampside.sources.partitioned import AirportTable
from rampside.sources.tables import SourceTables
from tests.support import (
    airport,
    make_arrival,
    assert_same_rows,
    at,
    rows_to_dict,
    make_departure,
    write_sources,
)


def sources(source_dir, flights, airport_config=None, **tables):
    flights_with_ids = [
        flight | {"row_id": row_id} for row_id, flight in enumerate(flights)
    ]
    return write_sources(
        source_dir,
        airports=[airport(**airport_config or {})],
        flights=flights_with_ids,
        **tables,
    )


def test_reconcile_flights(spark, tmp_path):
    def make_detection(detection_id, gufi, runway, landing):
        common_fields = {"arrival_aerodrome_iata_name": "AAA", "points_on_runway": True}
        return {
            "detection_id": detection_id,
            c.FLIGHT_ID: gufi,
            c.RUNWAY: runway,
            c.LANDING: at(landing),
            **common_fields,
        }

    flights = [
        make_arrival("repeated"),
        make_arrival("repeated", runway="23"),
        make_arrival("detected"),
        make_arrival("filled") | {c.PARKING: None, c.AIRLINE_PARKING: at(400)},
        make_arrival("round_trip") | {c.ORIGIN: "XAAA"},
    ]
    detections = [
        make_detection(2, "detected", "18L", 0),
        make_detection(1, "detected", "23", 29.1),
        make_detection(3, "round_trip", "23", 0),
    ]
    source_dir = sources(tmp_path, flights, runway_detections=detections)
    reconciled_df = prepare.reconcile_flights(spark, source_dir, output_dir=tmp_path)

    duration_columns = (c.AMA_TAXI_TIME, c.RAMP_TAXI_TIME, c.TOTAL_TAXI_TIME)
    assert rows_to_dict(
        reconciled_df, c.FLIGHT_ID, c.RUNWAY, *duration_columns, "isdeparture"
    ) == {
        "repeated": ("05", 120, 180, 300, False),
        "detected": ("23", 90, 180, 270.9, False),
        "filled": ("05", 120, None, 400, False),
        "round_trip": ("05", 120, 180, 300, False),
    }
    metrics_df = AirportTable.open(spark, f"{tmp_path}/reconciled_figures").read()
    cleared_counts = rows_to_dict(
        metrics_df, c.AIRPORT, "arrival_flags_cleared", "departure_flags_cleared"
    )
    assert cleared_counts == {"XAAA": (0, 1)}


def test_surface_counts_across_midnight_and_at_phase_boundaries(spark, tmp_path):
    flights = [
        make_arrival("earlier", landing=-120, ama=300, ramp=300),
        make_arrival("at_its_ramp_entry", landing=180),
        make_arrival("twin", landing=180),
        make_arrival("untimed")
        | {c.LANDING: None, c.RAMP_ENTRY: at(5000), c.PARKING: at(5100)},
        make_departure("for_days", pushback=-80_000, ramp=300_000),
        make_departure("just_gone", pushback=-20, ramp=100, ama=100),
    ]
    counts_df = congestion.surface_counts(spark, sources(tmp_path, flights))
    assert rows_to_dict(counts_df, c.FLIGHT_ID, *c.TRAFFIC_COUNTS) == {
        "earlier": (0, 0, 1, 0, 1),
        "at_its_ramp_entry": (1, 1, 1, 0, 3),
        "twin": (1, 1, 1, 0, 3),
        "untimed": (None,) * 5,
    }


@pytest.mark.parametrize(
    "minutes, occupied", [(30, {"1", "1800"}), (31, {"1", "1800", "1801"})]
)
def test_stand_is_occupied_if_another_flight_pushes_back_within_horizon(
    spark, tmp_path, minutes, occupied
):
    delays = ("0", "1", "1800", "1801")
    flights = [make_arrival(delay, stand=delay) for delay in delays]
    flights += [
        make_departure(f"leaves {delay}", pushback=int(delay), stand=delay)
        for delay in delays
    ]
    flights.append(
        make_departure("own", pushback=900, stand="Z") | make_arrival("own", stand="Z")
    )
    occupancy_df = congestion.gate_occupied_at_landing(
        spark, sources(tmp_path, flights), horizon=timedelta(minutes=minutes)
    )
    assert rows_to_dict(occupancy_df, c.FLIGHT_ID, c.GATE_OCCUPIED) == {
        gufi: gufi in occupied for gufi in (*delays, "own")
    }


def test_time_split_starts_at_cutoff_and_assigns_null_landings_to_train(
    spark, tmp_path
):
    flights = [
        make_arrival("before", landing=-1),
        make_arrival("at"),
        make_arrival("unknown") | {c.LANDING: None},
    ]
    prepared_df = prepare.prepare_common(
        spark, sources(tmp_path, flights, {"test_set_start_time": at(0)})
    )
    assert rows_to_dict(prepared_df, c.FLIGHT_ID, c.SPLIT) == {
        "before": "train",
        "at": "test",
        "unknown": "train",
    }

    prepared_df = prepare.prepare_common(
        spark, tmp_path, preparation=PreparationConfig(cutoff=at(-1))
    )
    assert rows_to_dict(prepared_df, c.FLIGHT_ID, c.SPLIT) == {
        "before": "test",
        "at": "test",
        "unknown": "train",
    }


def test_random_split_respects_test_fraction_and_seed(spark, tmp_path):
    source_dir = sources(
        tmp_path, [make_arrival(f"F{number}") for number in range(2000)]
    )

    def get_test_ids(**options):
        prepared_df = prepare.prepare_common(
            spark, source_dir, preparation=PreparationConfig(**options)
        )
        return {
            row.gufi for row in prepared_df.filter("split_group = 'test'").collect()
        }

    default_ids = get_test_ids()
    half_split_ids = get_test_ids(test_share=0.5)
    reseeded_ids = get_test_ids(seed=1)
    assert 340 < len(default_ids) < 460 and 920 < len(half_split_ids) < 1080
    assert default_ids < half_split_ids and len(default_ids & reseeded_ids) < 130


def test_impeded_rows_require_only_requested_features(spark, tmp_path):
    flights = [
        make_arrival("whole"),
        make_arrival("untyped") | {"aircraft_type": ""},
        make_arrival("still", ramp=0),
    ]
    source_dir = sources(tmp_path, [*flights, make_departure("leaving")])
    features = ["carrier", c.SURFACE_TOTAL]
    impeded_df = prepare.prepare_impeded(
        spark, source_dir, features=features, output_dir=tmp_path
    )
    assert rows_to_dict(impeded_df, c.FLIGHT_ID, c.SURFACE_TOTAL) == {
        "whole": 3,
        "untyped": 3,
    }
    metrics_df = AirportTable.open(spark, f"{tmp_path}/impeded_figures").read()
    assert rows_to_dict(
        metrics_df, c.AIRPORT, "rows_kept", "percent_kept_by_arrivals"
    ) == {"XAAA": (2, 75)}


def test_preparation_from_saved_csv_extracts_matches_live_extracts(
    spark, dirty_dir, tmp_path
):
    required_extracts = ["flight_summary", "runway_actuals", "speed_fraction"]
    tables = SourceTables(spark, dirty_dir)
    extract_options = {"extracts_dir": tmp_path, "extracts_format": "csv"}
    live_df = prepare.prepare_unimpeded_ama(spark, dirty_dir)

    save_extracts(tables, tmp_path, required_extracts, "csv")
    without_undelayed_df = prepare.prepare_unimpeded_ama(
        spark, dirty_dir, **extract_options
    )
    assert without_undelayed_df.filter(f"{c.UNDELAYED_AMA} IS NOT NULL").isEmpty()
    assert_same_rows(
        without_undelayed_df.drop(c.UNDELAYED_AMA), live_df.drop(c.UNDELAYED_AMA)
    )

    save_extracts(tables, tmp_path, ["undelayed_times"], "csv")
    assert_same_rows(
        prepare.prepare_unimpeded_ama(spark, dirty_dir, **extract_options), live_df
    )


def test_rerun_overwrites_quarantine(spark, tmp_path):
    invalid_dir = sources(
        tmp_path / "broken", [make_arrival("F", stand=None, ama=3600)]
    )
    rejected_df = audits.rejected_arrivals(
        spark, invalid_dir, output_dir=tmp_path / "out"
    )
    assert {row.reason for row in rejected_df.collect()} == {
        "missing_stand",
        "long_ama_time",
    }

    valid_dir = sources(tmp_path / "mended", [make_arrival("F", ama=3599)])
    assert audits.rejected_arrivals(
        spark, valid_dir, output_dir=tmp_path / "out"
    ).isEmpty()


@pytest.mark.parametrize(
    "job", [prepare.prepare_unimpeded_ama, prepare.prepare_impeded]
)
def test_empty_sources_produce_empty_tables(spark, tmp_path, job):
    assert job(spark, sources(tmp_path, [])).isEmpty()
