"""Test that jobs serving both the AMA and ramp models run each expensive step only once."""

import pytest

from rampside import columns as c
from rampside.ml import presets
from rampside.plans import modelling_tables as prepared
from rampside.plans import serving
from rampside.plans.prepare import open_extracts
from tests.support import airport, make_arrival, assert_same_rows, write_sources


@pytest.fixture
def reconciliations(monkeypatch):
    """Return a list that records each `reconcile` call, and use lookup models for fast fitting."""
    for name, spec in list(presets.MODELS.items()):
        monkeypatch.setitem(
            presets.MODELS, name, presets.customize_spec(spec, "lookup")
        )
    original_reconcile, calls = prepared.reconcile, []
    monkeypatch.setattr(
        prepared,
        "reconcile",
        lambda extracts: calls.append(extracts) or original_reconcile(extracts),
    )
    return calls


def test_parking_time_prediction_and_both_training_jobs_share_preparation(
    spark, tmp_path, reconciliations
):
    flights = [make_arrival(f"f{n}", row_id=n, landing=100 * n) for n in range(40)]
    source_dir = write_sources(
        tmp_path / "source", airports=[airport()], flights=flights
    )
    rows = serving.predict_parking_time(
        spark, source_dir, store_dir=tmp_path / "store"
    ).collect()
    assert {
        (row.predicted_parking_time - row[c.LANDING]).total_seconds() for row in rows
    } == {300}
    assert len(reconciliations) == 1


def test_time_matrix_reconciles_flights_once(
    spark, dirty_dir, tmp_path, reconciliations
):
    assert not serving.unimpeded_time_matrix(
        spark, dirty_dir, store_dir=tmp_path
    ).isEmpty()
    assert len(reconciliations) == 1


def test_shared_and_standalone_extracts_produce_same_unimpeded_tables(spark, dirty_dir):
    tables = (prepared.UNIMPEDED_RAMP, prepared.UNIMPEDED_AMA)
    config = prepared.PreparationConfig()
    standalone_extracts = open_extracts(spark, dirty_dir)
    shared_extracts = prepared.SharedExtracts(standalone_extracts, tables)
    for table in tables:
        assert_same_rows(
            *(
                table.needed(table.candidates(e, config))
                for e in (shared_extracts, standalone_extracts)
            )
        )
