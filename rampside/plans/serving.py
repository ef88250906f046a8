"""Load stored models and run inference."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.functions.times import add_seconds
from rampside.functions.values import fill_missing_category, extract_terminal
from rampside.ml import presets
from rampside.ml.artifacts import artifact_exists, load_artifact, save_artifact
from rampside.ml.model import ModelSpec, training_rows
from rampside.ml.runs import RunStore, UnknownRunError
from rampside.plans import modelling_tables as prepared
from rampside.plans.extracts import Extracts, LiveExtracts
from rampside.plans.stored_models import StoredModel
from rampside.plans.training import open_store, train
from rampside.session import run_concurrently
from rampside.sources import files
from rampside.sources.partitioned import save_per_airport
from rampside.sources.tables import SourceTables
from rampside.sources.workspace import materialize

log = logging.getLogger(__name__)


class RunSelection(TypedDict, total=False):
    """Options that select a stored run; see `load_deployment`."""

    store_dir: str | None
    run_id: str | None
    rule: str
    train_if_missing: bool


@dataclass(frozen=True)
class Deployment:
    """One of the four models, loaded from the selected run for each airport that has one."""

    spec: ModelSpec
    store: RunStore
    parts: list[StoredModel]

    @classmethod
    def load(
        cls, store: RunStore, spec: ModelSpec, airports_by_run: dict[str, list[str]]
    ) -> Deployment:
        """Load each selected run's model for the airports it serves."""
        loaders = (
            partial(StoredModel.load, store, spec.name, *item)
            for item in airports_by_run.items()
        )
        return cls(spec, store, run_concurrently(store.spark, *loaders))

    @property
    def runs(self) -> dict[str, str]:
        """Mapping from airport code to the ID of the run that serves it."""
        return {
            code: stored.run_id
            for stored in self.parts
            for code in stored.model.airports
        }

    def each(self, func: Callable[[StoredModel], DataFrame]) -> DataFrame:
        """Apply `func` to each selected run's model (usually just one) and union the results."""
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union, map(func, self.parts))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `predicted` and `missing_core_features`, keeping only airports that have a model."""
        return self.each(
            lambda stored: stored.model.transform(stored.model.own_rows(df))
        )


def load_deployment(
    tables: SourceTables,
    spec: ModelSpec,
    *,
    store_dir: str | None = None,
    run_id: str | None = None,
    rule: str = "most_recent",
    train_if_missing: bool = True,
    pin_dir: str | None = None,
    extracts: Extracts | None = None,
) -> Deployment:
    """Load the pinned `run_id` if given, otherwise each airport's 'most_recent' or 'best' run.

    If nothing is pinned and the store has no such model, `spec` is trained first, reusing
    `extracts` if the caller has already opened them for `tables`. Airports without a model are
    logged. With `pin_dir`, the first selection is persisted there and reused on later calls, so a
    restarted stream uses the same models.
    """
    spark, airports = tables.spark, tables.airports
    pin_path = pin_dir and files.join(pin_dir, "models", spec.name)
    if pin_path and artifact_exists(spark, pin_path):
        settings, _ = load_artifact(spark, pin_path)
        store = RunStore(spark, settings["store"])
        airports_by_run = settings["runs"]
        if run_id is not None and run_id not in airports_by_run:
            raise ValueError(
                f"{pin_dir} is served by the runs {list(airports_by_run)}, not by {run_id!r}"
            )
    else:
        store = open_store(spark, tables.folder, store_dir)
        airports_by_run = store.choose(spec.name, airports.codes, run_id, rule)
        if not airports_by_run:
            if not train_if_missing:
                raise UnknownRunError(
                    f"{store.folder} holds no {spec.name} model to choose"
                )
            log.warning("no %s model is stored; training one", spec.name)
            inputs = {"airports": airports, "extracts": extracts}
            result = train(spark, tables.folder, spec, store_dir=store.folder, **inputs)
            airports_by_run = {result.stored.run_id: result.stored.model.airports}
        if pin_path:
            selection = {
                "store": files.qualify_path(spark, store.folder),
                "runs": airports_by_run,
            }
            save_artifact(spark, pin_path, selection)

    deployment = Deployment.load(store, spec, airports_by_run)
    if missing_airports := [
        code for code in airports.codes if code not in deployment.runs
    ]:
        log.warning(
            "there is no %s model for %s", spec.name, ", ".join(missing_airports)
        )
    return deployment


@dataclass(frozen=True)
class LegModels:
    """The movement-area and ramp models that together predict runway-to-stand taxi time."""

    ama: Deployment
    ramp: Deployment

    @classmethod
    def load(
        cls,
        tables: SourceTables,
        impeded: bool,
        extracts: Extracts | None = None,
        **selection,
    ) -> LegModels:
        """Load the impeded or unimpeded models for both legs using `load_deployment`."""
        selection["extracts"] = extracts or _build_shared_extracts(tables, impeded)
        loaders = (
            partial(load_deployment, tables, spec, **selection)
            for spec in _get_leg_specs(impeded)
        )
        return cls(*run_concurrently(tables.spark, *loaders))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `predicted_<leg>` and `baseline_<leg>`, keeping only airports that have both models.

        `missing_core_features` is true if either model flagged the row.
        """
        pairs = list(product(self.ama.parts, self.ramp.parts))
        overlapping = [
            (a, r) for a, r in pairs if set(a.model.airports) & set(r.model.airports)
        ]
        scored_dfs = (
            _score_leg(_score_leg(df, a, "ama"), r, "ramp")
            for a, r in overlapping or pairs[:1]
        )
        combined_df = reduce(DataFrame.unionByName, scored_dfs)
        return combined_df.withColumn(
            c.MISSING_CORE_FEATURES, F.expr("flagged_ama OR flagged_ramp")
        )


def _get_leg_specs(impeded: bool) -> list[ModelSpec]:
    kind = "impeded" if impeded else "unimpeded"
    return [presets.MODELS[f"{kind}_{leg}"] for leg in ("ama", "ramp")]


def _build_shared_extracts(tables: SourceTables, impeded: bool) -> Extracts:
    table_specs = [
        prepared.MODELLING_TABLES[spec.table] for spec in _get_leg_specs(impeded)
    ]
    return prepared.SharedExtracts(LiveExtracts(tables), table_specs)


def _score_leg(df: DataFrame, stored: StoredModel, leg: str) -> DataFrame:
    scored_df = stored.model.transform(stored.model.own_rows(df))
    if stored.baseline:
        scored_df = stored.baseline.transform(scored_df).drop("used_default")
    else:
        scored_df = scored_df.withColumn("predicted_baseline", F.expr("double(NULL)"))
    return scored_df.withColumnsRenamed(
        {
            "predicted": f"predicted_{leg}",
            "predicted_baseline": f"baseline_{leg}",
            c.MISSING_CORE_FEATURES: f"flagged_{leg}",
        }
    )


def with_parking_time(df: DataFrame, models: LegModels) -> DataFrame:
    """Predict both legs and add them to the landing time to get `predicted_parking_time`."""
    parking_time = add_seconds(c.LANDING, F.expr("predicted_ama + predicted_ramp"))
    return models.transform(df).withColumn("predicted_parking_time", parking_time)


def predict_parking_time(
    spark: SparkSession, source_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Predict each test arrival's parking time, alongside the baseline and airline taxi times."""
    tables = SourceTables(spark, source_dir)
    is_test = f"{c.SPLIT} = 'test'"
    extracts = _build_shared_extracts(tables, impeded=True)
    models, test_df = run_concurrently(
        spark,
        lambda: LegModels.load(
            tables, impeded=True, extracts=extracts, store_dir=store_dir
        ),
        lambda: materialize(prepared.IMPEDED.build(extracts).filter(is_test)),
    )
    return with_parking_time(test_df, models).selectExpr(
        *c.AIRPORT_FLIGHT_KEY,
        c.LANDING,
        "predicted_ama",
        "predicted_ramp",
        "predicted_parking_time",
        "baseline_ama + baseline_ramp AS baseline_total",
        c.TOTAL_TAXI_TIME,
        "airline_taxi_seconds",
        c.MISSING_CORE_FEATURES,
    )


def unimpeded_time_matrix(
    spark: SparkSession,
    source_dir: str,
    *,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a lookup table of both unimpeded models' predictions by runway, terminal and carrier.

    The table is the Cartesian product of the values observed at each airport. Free-text stand
    names increase the number of distinct terminals.
    """
    tables = SourceTables(spark, source_dir)
    dimensions = {
        "terminal": extract_terminal(c.STAND),
        "carrier_category": fill_missing_category("carrier"),
    }
    keys = [c.AIRPORT, c.RUNWAY, *dimensions]
    extracts = _build_shared_extracts(tables, impeded=False)

    def count_training_rows() -> DataFrame:
        train_df = training_rows(prepared.UNIMPEDED_RAMP.build(extracts))
        return materialize(train_df.withColumns(dimensions).groupBy(keys).count())

    models, counts_df = run_concurrently(
        spark,
        lambda: LegModels.load(
            tables, impeded=False, extracts=extracts, store_dir=store_dir
        ),
        count_training_rows,
    )
    runways_df, terminals_df, carriers_df = (
        counts_df.select(c.AIRPORT, key).distinct() for key in keys[1:]
    )
    is_excluded = F.array_contains(
        tables.airports.setting("excluded_runways"), F.col(c.RUNWAY)
    )
    grid_df = (
        runways_df.filter(~is_excluded)
        .join(terminals_df, c.AIRPORT)
        .hint("rebalance")
        .join(carriers_df, c.AIRPORT)
        .join(counts_df, keys, "left")
        # A terminal name is also a valid stand name that maps back to the same terminal.
        .withColumns({c.STAND: F.col("terminal"), "carrier": F.col("carrier_category")})
    )
    matrix_df = models.transform(grid_df).selectExpr(
        *keys,
        "coalesce(count, 0) AS training_rows",
        "predicted_ama AS unimpeded_ama_seconds",
        "predicted_ramp AS unimpeded_ramp_seconds",
        "predicted_ama + predicted_ramp AS unimpeded_total_seconds",
    )
    return save_per_airport(
        matrix_df, tables.airports.codes, output_dir, "unimpeded_time_matrix"
    )
