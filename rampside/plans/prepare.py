"""Jobs that prepare a table and write it partitioned by airport, along with row-level metrics."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.airports import Airports
from rampside.plans import modelling_tables as prepared
from rampside.plans.extracts import Extracts, LiveExtracts, SavedExtracts
from rampside.plans.modelling_tables import PreparationConfig, PreparedTableSpec
from rampside.session import run_concurrently
from rampside.sources import files
from rampside.sources.partitioned import AirportTable, save_per_airport
from rampside.sources.tables import AirportChoice, SourceTables
from rampside.sources.workspace import materialize, resolve_output_folder


class InputOptions(TypedDict, total=False):
    """Options that select a job's input data; see `open_extracts`."""

    airports: AirportChoice
    extracts_dir: str | None
    extracts_format: str


class PrepareOptions(InputOptions, total=False):
    """`InputOptions` plus the output directory and preparation config."""

    output_dir: str | None
    preparation: PreparationConfig


def open_extracts(
    spark: SparkSession,
    source_dir: str,
    preparation: PreparationConfig = PreparationConfig(),
    *,
    airports: AirportChoice = None,
    extracts_dir: str | None = None,
    extracts_format: str = "parquet",
) -> Extracts:
    """Open the extracts saved in `extracts_dir` if set, or derive them from the source tables.

    `airports` overrides the airports table, to run on a subset of airports or other time windows.
    """
    tables = SourceTables(spark, source_dir, airports)
    threshold_knots = preparation.threshold_knots
    if extracts_dir is None:
        return LiveExtracts(tables, threshold_knots)
    return SavedExtracts(
        spark, extracts_dir, tables.airports, extracts_format, threshold_knots
    )


def prepare_table(
    table: PreparedTableSpec,
    extracts: Extracts,
    output_dir: str | None = None,
    preparation: PreparationConfig = PreparationConfig(),
) -> DataFrame:
    """Overwrite the airports' partitions in `<output_dir>/<table name>` and return their rows.

    Also writes one metrics row per airport with flights to `<table name>_figures`: each filter's
    pass rate, the row count per split, table-specific metrics and the `preparation` config.
    """
    codes = extracts.airports.codes
    folder = resolve_output_folder(extracts.spark, output_dir)
    candidates_df = materialize(table.needed(table.candidates(extracts, preparation)))
    metrics_df = candidates_df.groupBy(c.AIRPORT).agg(
        *(
            F.expr(f"{expr} AS {name}")
            for name, expr in _build_metric_exprs(table).items()
        ),
        F.lit(preparation.to_json()).alias("preparation"),
    )
    prepared_df, _ = run_concurrently(
        extracts.spark,
        lambda: save_per_airport(table.keep(candidates_df), codes, folder, table.name),
        lambda: save_per_airport(metrics_df, codes, folder, f"{table.name}_figures"),
    )
    return prepared_df


def load_prepared(
    spark: SparkSession,
    folder: str,
    name: str,
    airports: Airports,
    preparation: PreparationConfig,
) -> DataFrame:
    """Load `prepare_table` output for `airports`, checking its config matches `preparation`."""
    metrics_df = AirportTable.open(spark, files.join(folder, f"{name}_figures")).read()
    for row in metrics_df.filter(airports.includes()).collect():
        if (
            stored_config := PreparationConfig.from_json(row.preparation)
        ) != preparation:
            raise ValueError(
                f"{name} of {row[c.AIRPORT]} was prepared otherwise: {stored_config}"
            )
    return AirportTable.open(spark, files.join(folder, name)).read_if_present(
        airports.codes
    )


def _build_metric_exprs(table: PreparedTableSpec) -> dict[str, str]:
    funnel = table.funnel
    exprs = {"rows_kept": f"count_if({funnel.condition})", **table.figures}
    for step, (count_before, count_after) in zip(
        funnel.steps, pairwise(funnel.counts())
    ):
        exprs[f"percent_kept_by_{step}"] = (
            f"try_divide(100 * {count_after}, {count_before})"
        )
    if c.SPLIT in table.columns:
        for split in ("train", "test"):
            exprs[f"{split}_rows"] = (
                f"count_if({funnel.condition} AND {c.SPLIT} = '{split}')"
            )
    return exprs


def _prepare(
    spark: SparkSession,
    source_dir: str,
    table: PreparedTableSpec,
    *,
    output_dir: str | None = None,
    preparation: PreparationConfig = PreparationConfig(),
    **inputs: Unpack[InputOptions],
) -> DataFrame:
    extracts = open_extracts(spark, source_dir, preparation, **inputs)
    return prepare_table(table, extracts, output_dir, preparation)


def reconcile_flights(
    spark: SparkSession, source_dir: str, **options: Unpack[PrepareOptions]
) -> DataFrame:
    """Reconcile arrivals and departures into one cleaned row per airport and flight."""
    return _prepare(spark, source_dir, prepared.RECONCILED, **options)


def prepare_common(
    spark: SparkSession, source_dir: str, **options: Unpack[PrepareOptions]
) -> DataFrame:
    """Enrich reconciled flights with the legacy system's undelayed times and a train/test split."""
    return _prepare(spark, source_dir, prepared.COMMON, **options)


def prepare_unimpeded_ramp(
    spark: SparkSession, source_dir: str, **options: Unpack[PrepareOptions]
) -> DataFrame:
    """Prepare the unimpeded ramp table: arrivals with all timestamps and a positive ramp time."""
    return _prepare(spark, source_dir, prepared.UNIMPEDED_RAMP, **options)


def prepare_unimpeded_ama(
    spark: SparkSession, source_dir: str, **options: Unpack[PrepareOptions]
) -> DataFrame:
    """Prepare the unimpeded movement-area table, flagging arrivals that never slowed down."""
    return _prepare(spark, source_dir, prepared.UNIMPEDED_AMA, **options)


def prepare_impeded(
    spark: SparkSession,
    source_dir: str,
    *,
    features: Sequence[str] | None = None,
    **options: Unpack[PrepareOptions],
) -> DataFrame:
    """Prepare the table for both impeded models, dropping arrivals missing any of `features`."""
    table = prepared.IMPEDED
    if features is not None:
        table = replace(table, funnel=prepared.build_impeded_funnel(features))
    return _prepare(spark, source_dir, table, **options)


def prepare_total_taxi(
    spark: SparkSession, source_dir: str, **options: Unpack[PrepareOptions]
) -> DataFrame:
    """Prepare arrivals with a plausible runway-to-stand time, with or without radar tracking."""
    return _prepare(spark, source_dir, prepared.TOTAL_TAXI, **options)
