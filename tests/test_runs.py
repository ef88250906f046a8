"""Tests for run tracking and run selection in the run store."""

import pytest

from rampside.ml.runs import RunStore, UnknownRunError
from tests.support import frame

AIRPORT_CODES = ["XAAA", "XBBB"]


@pytest.fixture
def store(spark, tmp_path):
    return RunStore(spark, str(tmp_path))


def create_stored_run(store, rmse_by_airport, model_name="impeded_ama", failed=()):
    with store.start(
        model_name, {code: {"trees": 5} for code in rmse_by_airport}, job="train"
    ) as run:
        metric_rows = [
            (code, "rmse_test", rmse) for code, rmse in rmse_by_airport.items()
        ]
        schema = "airport_icao string, metric_name string, metric_value double"
        store.log_metrics(run.run_id, frame(store.spark, schema, metric_rows))
        run.failed, run.stored_model = list(failed), True
    return run.run_id


def test_selects_latest_or_best_run_per_airport(store):
    assert store.choose("impeded_ama", AIRPORT_CODES) == {}
    first_id = create_stored_run(store, {"XAAA": 1.0, "XBBB": 9.0})
    second_id = create_stored_run(store, {"XAAA": 5.0, "XBBB": 5.0})
    third_id = create_stored_run(
        store, {"XAAA": float("nan"), "XBBB": 0.0}, failed=["XBBB"]
    )
    create_stored_run(store, {"XAAA": 0.0}, "impeded_ramp")

    assert store.choose("impeded_ama", AIRPORT_CODES) == {
        third_id: ["XAAA"],
        second_id: ["XBBB"],
    }
    assert store.choose("impeded_ama", AIRPORT_CODES, rule="best") == {
        first_id: ["XAAA"],
        second_id: ["XBBB"],
    }
    assert store.choose("impeded_ama", AIRPORT_CODES, run_id=first_id) == {
        first_id: AIRPORT_CODES
    }
    with pytest.raises(UnknownRunError, match=first_id):
        store.choose("impeded_ramp", AIRPORT_CODES, run_id=first_id)
    with pytest.raises(ValueError, match="unknown selection rule"):
        store.choose("impeded_ama", AIRPORT_CODES, rule="newest")


def test_failed_run_is_recorded_and_never_selected(store):
    with pytest.raises(ZeroDivisionError):
        with store.start("impeded_ama", {"XAAA": {"trees": 5}}, job="train") as run:
            run.stored_model = True
            raise ZeroDivisionError

    ((status, params, tags),) = (
        store.runs().select("run_status", "params", "tags").collect()
    )
    assert (status, dict(params), tags) == ("FAILED", {"trees": "5"}, {"job": "train"})
    with pytest.raises(UnknownRunError):
        store.choose("impeded_ama", AIRPORT_CODES, run_id=run.run_id)
