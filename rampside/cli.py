"""The command line for the daily work: extract, prepare, train, validate and check."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rampside.airports import MAX_AIRPORTS, Airports
from rampside.columns import AIRPORT, STAND
from rampside.ml import presets
from rampside.ml.checks import OutputRules
from rampside.ml.runs import SELECTION_RULES
from rampside.plans.extracts import EXTRACT_NAMES, describe_extracts, save_extracts
from rampside.plans.modelling_tables import PREPARED_TABLES, PreparationConfig
from rampside.plans.prepare import InputOptions, open_extracts, prepare_table
from rampside.plans.serving import RunSelection
from rampside.plans.speeds import THRESHOLD_KNOTS
from rampside.plans.training import build_evaluation_report, train
from rampside.plans.validation import (
    check_stored_model,
    validate,
    validate_by_airport_rules,
)
from rampside.session import build_session
from rampside.sources import files
from rampside.sources.database import DatabaseTables, JdbcTable
from rampside.sources.partitioned import FILE_FORMATS
from rampside.sources.tables import SourceTables


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its summary, which has a few rows per airport."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rampside").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    airports = SourceTables(spark, args.source, args.airports).airports
    summary_df = args.run(spark, args, airports.with_window(args.start, args.end))
    summary_df.orderBy(summary_df.columns).show(20 * MAX_AIRPORTS, truncate=False)


def _run_extract(
    spark: SparkSession, args: argparse.Namespace, airports: Airports
) -> DataFrame:
    airports = airports.for_validation() if args.validation_window else airports
    tables = SourceTables(spark, args.source, airports)
    if args.databases:
        jdbc_config = json.loads(files.read_text(spark, args.databases))
        jdbc_tables = {
            name: JdbcTable(**options) for name, options in jdbc_config.items()
        }
        tables = DatabaseTables(spark, airports, jdbc_tables)
    extracts = save_extracts(
        tables, args.output, args.names, args.format, args.threshold_knots
    )
    return describe_extracts(extracts, args.names)


def _run_prepare(
    spark: SparkSession, args: argparse.Namespace, airports: Airports
) -> DataFrame:
    preparation = _build_preparation(args)
    extracts = open_extracts(
        spark, args.source, preparation, **_build_input_options(args, airports)
    )
    prepared_df = prepare_table(
        PREPARED_TABLES[args.table], extracts, args.output, preparation
    )
    return prepared_df.groupBy(AIRPORT).count()


def _run_train(
    spark: SparkSession, args: argparse.Namespace, airports: Airports
) -> DataFrame:
    spec = presets.customize_spec(
        presets.MODELS[args.model], args.regressor, args.trees
    )
    run = train(
        spark,
        args.source,
        replace(spec, baseline=None) if args.no_baseline else spec,
        store_dir=args.store,
        prepared_dir=args.prepared,
        preparation=_build_preparation(args),
        exclusions={code: {STAND: args.closed_stands} for code in airports.codes},
        rules=OutputRules(min_valid_share=args.min_valid_share),
        tags=dict(args.tag),
        **_build_input_options(args, airports),
    )
    metrics_df = run.store.metrics().filter(f"run_id = '{run.stored.run_id}'")
    return metrics_df.select("run_id", AIRPORT, "metric_name", "metric_value")


def _run_validate(
    spark: SparkSession, args: argparse.Namespace, airports: Airports
) -> DataFrame:
    spec = presets.MODELS[args.model]
    scored_df = validate(
        spark,
        args.source,
        spec,
        **_build_input_options(args, airports),
        **_build_selection(args),
    )
    return build_evaluation_report(spec, scored_df)


def _run_check(
    spark: SparkSession, args: argparse.Namespace, airports: Airports
) -> DataFrame:
    spec = presets.MODELS[args.model]
    return check_stored_model(
        spark, args.source, spec, airports=airports, **_build_selection(args)
    )


def _run_validate_all(
    spark: SparkSession, args: argparse.Namespace, airports: Airports
) -> DataFrame:
    return validate_by_airport_rules(spark, args.source, args.store, airports)


def _build_input_options(args: argparse.Namespace, airports: Airports) -> InputOptions:
    return {
        "airports": airports,
        "extracts_dir": args.extracts,
        "extracts_format": args.format,
    }


def _build_selection(args: argparse.Namespace) -> RunSelection:
    selection_kwargs = {
        "store_dir": args.store,
        "run_id": args.run_id,
        "rule": args.rule,
    }
    return RunSelection(**selection_kwargs, train_if_missing=False)


def _build_preparation(args: argparse.Namespace) -> PreparationConfig:
    return PreparationConfig(
        args.test_share,
        args.seed,
        args.test_from,
        args.unimpeded_fraction,
        args.threshold_knots,
    )


def _build_parser() -> argparse.ArgumentParser:
    common, inputs, split, model, selection = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    parse_time = datetime.fromisoformat
    common.add_argument("--source", required=True, help="folder of the source tables")
    common.add_argument("--airports", nargs="+", metavar="ICAO", help="default: all")
    common.add_argument(
        "--start", type=parse_time, help="replaces the start of every window (UTC)"
    )
    common.add_argument(
        "--end", type=parse_time, help="replaces the end of every window (UTC)"
    )
    common.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="of the extracts"
    )
    inputs.add_argument(
        "--extracts", help="start from the extracts saved in this folder"
    )
    split.add_argument(
        "--test-from", type=parse_time, help="split by landing time at this instant"
    )
    split.add_argument("--test-share", type=float, default=PreparationConfig.test_share)
    split.add_argument("--seed", type=int, default=PreparationConfig.seed)
    split.add_argument(
        "--unimpeded-fraction", type=float, default=PreparationConfig.unimpeded_fraction
    )
    split.add_argument("--threshold-knots", type=float, default=THRESHOLD_KNOTS)
    model.add_argument("model", choices=presets.MODELS)
    model.add_argument(
        "--store", required=True, help="folder of runs, models and metrics"
    )
    selection.add_argument("--run-id", help="use this run, whatever the rule")
    selection.add_argument("--rule", choices=SELECTION_RULES, default="most_recent")

    parser = argparse.ArgumentParser("rampside", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, parents=[common, *parents]
        )
        subparser.set_defaults(run=handler)
        return subparser

    extract_cmd = add_command("extract", _run_extract, "save the extracts per airport")
    extract_cmd.add_argument("--output", required=True)
    extract_cmd.add_argument(
        "--names", nargs="+", choices=EXTRACT_NAMES, default=EXTRACT_NAMES
    )
    extract_cmd.add_argument(
        "--databases", help="JSON file that locates each source table for JDBC"
    )
    extract_cmd.add_argument("--threshold-knots", type=float, default=THRESHOLD_KNOTS)
    extract_cmd.add_argument("--validation-window", action="store_true")

    prepare_cmd = add_command(
        "prepare", _run_prepare, "build and save a modelling table", inputs, split
    )
    prepare_cmd.add_argument("table", choices=PREPARED_TABLES)
    prepare_cmd.add_argument("--output", required=True)

    train_cmd = add_command(
        "train", _run_train, "fit, store, score, report and check", model, inputs, split
    )
    train_cmd.add_argument(
        "--prepared", help="resume from the table that `prepare` saved in this folder"
    )
    train_cmd.add_argument(
        "--regressor", choices=presets.REGRESSORS, help="default: the model's own"
    )
    train_cmd.add_argument("--trees", type=int, help="default: the full size")
    train_cmd.add_argument(
        "--closed-stands", nargs="+", default=[], help="never fitted or scored"
    )
    train_cmd.add_argument("--no-baseline", action="store_true")
    train_cmd.add_argument(
        "--min-valid-share", type=float, default=OutputRules.min_valid_share
    )
    train_cmd.add_argument(
        "--tag", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    add_command(
        "validate",
        _run_validate,
        "score the validation window",
        model,
        inputs,
        selection,
    )
    add_command(
        "check",
        _run_check,
        "run the eight model checks on a run's own rows",
        model,
        selection,
    )
    validate_all_cmd = add_command(
        "validate-all", _run_validate_all, "validate by each airport's pins and rule"
    )
    validate_all_cmd.add_argument(
        "--store", required=True, help="folder of runs, models and metrics"
    )
    return parser
