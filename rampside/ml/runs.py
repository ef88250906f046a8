"""Tracking of training and validation runs, and the rules for selecting a run."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from rampside.columns import AIRPORT
from rampside.functions.times import timestamp_literal
from rampside.functions.values import typed_literal, map_lookup
from rampside.operators.dedupe import first_per_key
from rampside.sources import files, schemas

# The test metric used to select each model's best run.
SELECTION_METRICS = {
    "unimpeded_ramp": "tilted_loss_test",
    "unimpeded_ama": "rmse_test",
    "impeded_ramp": "rmse_test",
    "impeded_ama": "rmse_test",
}
SELECTION_RULES = ("most_recent", "best")

# A run in this library covers many airports, so its records and metrics are stored per airport.
RUNS_SCHEMA = StructType(list(schemas.MODEL_RUNS)).add(
    "tags", MapType(schemas.TEXT, schemas.TEXT)
)
METRICS_SCHEMA = StructType(list(schemas.RUN_METRICS)).add(AIRPORT, schemas.TEXT)

_MODEL_KEY = [AIRPORT, "model_name"]


class UnknownRunError(LookupError):
    """Raised when a pinned run is not in the store or does not contain the requested model."""


def get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return each metric's latest non-NaN value, breaking timestamp ties by the largest value."""
    keys = [
        name for name in metrics.columns if name not in ("metric_value", "logged_time")
    ]
    latest_value = F.expr(
        "max(struct(logged_time, metric_value)).metric_value AS metric_value"
    )
    return metrics.filter("NOT isnan(metric_value)").groupBy(keys).agg(latest_value)


def get_most_recent_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently registered finished run for each airport and model."""
    registered_df = runs.filter(
        "run_status = 'FINISHED' AND registered_time IS NOT NULL"
    )
    latest_df = first_per_key(
        registered_df, _MODEL_KEY, F.desc("registered_time"), "run_id"
    )
    return latest_df.select(*_MODEL_KEY, "run_id")


def get_best_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the finished run with the lowest selection metric for each airport and model."""
    selection_metrics = metrics.filter(
        F.col("metric_name").isin(list(SELECTION_METRICS.values()))
    )
    join_keys = [name for name in ("run_id", AIRPORT) if name in metrics.columns]
    scored_df = (
        runs.filter("run_status = 'FINISHED'")
        .join(get_latest_metrics(selection_metrics), join_keys)
        .filter(
            F.col("metric_name")
            == map_lookup(SELECTION_METRICS, "model_name", "string")
        )
    )
    return first_per_key(scored_df, _MODEL_KEY, "metric_value", "run_id").select(
        *_MODEL_KEY, "run_id"
    )


@dataclass
class Run:
    """An active run. The job records its `failed` airports and whether it stored a model.

    A run is registered for serving on completion only if `stored_model` is set.
    """

    run_id: str
    tags: dict[str, str]
    failed: list[str] = field(default_factory=list)
    stored_model: bool = False


@dataclass(frozen=True)
class RunStore:
    """File-based run store: `artifacts/<run id>/` plus append-only `runs` and `metrics` tables."""

    spark: SparkSession
    folder: str

    @contextmanager
    def start(
        self, model_name: str, params: Mapping[str, Mapping[str, Any]], **tags: str
    ) -> Iterator[Run]:
        """Start a run for the airports in `params`.

        The run is recorded as finished or failed only on exit, so a partially written model
        can never be selected.
        """
        run = Run(uuid.uuid4().hex, tags)
        started_time = _utc_now()
        try:
            yield run
        except Exception:
            run.failed = list(params)
            self._record(run, model_name, params, started_time)
            raise
        self._record(run, model_name, params, started_time)

    def artifact(self, run_id: str, *names: str) -> str:
        """Return the path of a run artifact."""
        return files.join(self.folder, "artifacts", run_id, *names)

    def log_metrics(self, run_id: str, metrics: DataFrame) -> None:
        """Append rows of `airport_icao`, `metric_name` and `metric_value` for a run."""
        logged_df = metrics.withColumns(
            {"run_id": F.lit(run_id), "logged_time": timestamp_literal(_utc_now())}
        )
        self._append("metrics", logged_df.select(METRICS_SCHEMA.names))

    def runs(self) -> DataFrame:
        """Return the run records, deduplicated to one row per run and airport."""
        records = self._read("runs", RUNS_SCHEMA)
        return first_per_key(records, ["run_id", AIRPORT], F.desc("registered_time"))

    def register(self, run_id: str, airports: Iterable[str]) -> None:
        """Register a finished run's model for serving at the given airports in a single write."""
        run_df = self.runs().filter(
            (F.col("run_id") == run_id) & F.col(AIRPORT).isin(list(airports))
        )
        finished_df = run_df.filter("run_status = 'FINISHED'").coalesce(1)
        self._append(
            "runs",
            finished_df.withColumn("registered_time", timestamp_literal(_utc_now())),
        )

    def import_history(self, runs: DataFrame, metrics: DataFrame) -> None:
        """Import externally logged runs and their metrics. Each run covers one airport."""
        self._append("metrics", metrics.join(runs.select("run_id", AIRPORT), "run_id"))
        self._append("runs", runs.withColumn("tags", F.expr("map('job', 'import')")))

    def metrics(self) -> DataFrame:
        """Return the full history of logged metrics."""
        return self._read("metrics", METRICS_SCHEMA)

    def choose(
        self,
        model_name: str,
        airports: Iterable[str],
        run_id: str | None = None,
        rule: str = "most_recent",
    ) -> dict[str, list[str]]:
        """Map each selected run to the airports it serves, using a pinned `run_id` or `rule`."""
        if rule not in SELECTION_RULES:
            raise ValueError(
                f"unknown selection rule {rule!r}; choose from {SELECTION_RULES}"
            )
        is_requested = (F.col("model_name") == model_name) & F.col(AIRPORT).isin(
            list(airports)
        )
        registered_df = (
            self.runs().filter(is_requested).filter("registered_time IS NOT NULL")
        )
        if run_id is not None:
            selected_df = registered_df.filter(F.col("run_id") == run_id)
        elif rule == "best":
            selected_df = get_best_runs(registered_df, self.metrics())
        else:
            selected_df = get_most_recent_runs(registered_df)

        airports_by_run: dict[str, list[str]] = {}
        for selected_id, airport in sorted(
            selected_df.select("run_id", AIRPORT).collect()
        ):
            airports_by_run.setdefault(selected_id, []).append(airport)
        if run_id is not None and not airports_by_run:
            raise UnknownRunError(
                f"{self.folder} holds no {model_name} model of run {run_id!r}"
            )
        return airports_by_run

    def _record(
        self,
        run: Run,
        model_name: str,
        params: Mapping[str, Mapping[str, Any]],
        started_time: datetime,
    ) -> None:
        registered_time = _utc_now() if run.stored_model else None
        records = [
            {
                "run_id": run.run_id,
                "model_name": model_name,
                AIRPORT: airport,
                "run_status": "FAILED" if airport in run.failed else "FINISHED",
                "started_time": started_time,
                "registered_time": None if airport in run.failed else registered_time,
                "params": [
                    {"param_name": k, "param_value": str(v)}
                    for k, v in airport_params.items()
                ],
                "tags": run.tags,
            }
            for airport, airport_params in params.items()
        ]
        rows = F.inline(typed_literal(records, f"array<{RUNS_SCHEMA.simpleString()}>"))
        self._append("runs", self.spark.range(0, 1, numPartitions=1).select(rows))

    def _append(self, table: str, df: DataFrame) -> None:
        """Append to a table in a unique subdirectory, so jobs can log concurrently."""
        df.write.parquet(files.join(self.folder, table, uuid.uuid4().hex))

    def _read(self, table: str, schema: StructType) -> DataFrame:
        path = files.join(self.folder, table)
        if not files.exists(self.spark, path):
            return schemas.empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
