"""End-to-end CLI tests from extraction to validation, with each step using the previous output."""

import pytest

from rampside.cli import main
from rampside.ml.runs import RunStore, UnknownRunError


def test_daily_workflow(spark, dirty_dir, tmp_path, capsys):
    def run_cli(command):
        main([*command.format(tmp_path).split(), "--source", dirty_dir])
        return capsys.readouterr().out

    common_args = "--airports XAAA XBBB --format csv"
    extract_args = "--names flight_summary runway_actuals"
    assert "flight_summary" in run_cli(
        f"extract {common_args} {extract_args} --output {{}}"
    )
    assert "XBBB" in run_cli(
        f"prepare unimpeded_ramp {common_args} --extracts {{0}} --output {{0}}"
    )
    train_command = "train unimpeded_ramp --prepared {0} --store {0}/store"
    assert "tilted_loss_test" in run_cli(f"{train_command} {common_args} --trees 1")
    assert "XAAA" not in run_cli(
        f"{train_command} --airports XBBB --regressor lookup --tag team night"
    )
    assert "baseline_tilted_loss_test" in run_cli(
        "validate unimpeded_ramp --store {}/store"
    )
    assert "feature_order" in run_cli(
        "check unimpeded_ramp --store {}/store --rule best"
    )

    runs_df = RunStore(spark, f"{tmp_path}/store").runs()
    assert runs_df.filter("tags.team = 'night'").count() == 1
    validation_runs = runs_df.filter("tags.job = 'validate'").collect()
    source_run_ids = {
        run.airport_icao: dict(run.params)["source_run_id"] for run in validation_runs
    }
    assert (
        source_run_ids.keys() == {"XAAA", "XBBB"}
        and source_run_ids["XAAA"] != source_run_ids["XBBB"]
    )


def test_validate_with_empty_store_fails_without_training(spark, dirty_dir, tmp_path):
    with pytest.raises(UnknownRunError, match="holds no unimpeded_ramp model"):
        main(
            [
                "validate",
                "unimpeded_ramp",
                "--source",
                dirty_dir,
                "--store",
                str(tmp_path),
            ]
        )
    assert not list(tmp_path.iterdir())


def test_unknown_airport_is_rejected_before_writing(spark, dirty_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown airports"):
        main(
            [
                "extract",
                "--source",
                dirty_dir,
                "--output",
                str(tmp_path),
                "--airports",
                "XZZZ",
            ]
        )
    assert not list(tmp_path.iterdir())
