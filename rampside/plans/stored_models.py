"""Save and load a run's model artifacts for serving, evaluation and validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rampside.ml.artifacts import artifact_exists, load_artifact, save_artifact
from rampside.ml.baseline import FittedBaseline
from rampside.ml.model import TaxiModel
from rampside.ml.runs import RunStore, UnknownRunError
from rampside.plans.modelling_tables import PreparationConfig
from rampside.session import run_concurrently
from rampside.sources import files
from rampside.sources.partitioned import AirportTable, save_per_airport


def model_folder(store: RunStore, run_id: str, name: str) -> str:
    """Return the artifact directory for a run's model, baseline, settings and scored table."""
    return store.artifact(run_id, "models", name)


@dataclass(frozen=True)
class StoredModel:
    """A run's model, optional baseline and the preparation config of their training data."""

    run_id: str
    model: TaxiModel
    baseline: FittedBaseline | None
    preparation: PreparationConfig

    def save(self, store: RunStore, name: str, scored_df: DataFrame) -> DataFrame:
        """Save all model artifacts and return the scored table as written."""
        spark = store.spark
        folder = model_folder(store, self.run_id, name)
        save_tasks = [
            lambda: save_per_airport(scored_df, self.model.airports, folder, "scored"),
            lambda: self.model.save(spark, files.join(folder, "model")),
        ]
        if self.baseline:
            save_tasks.append(
                lambda: self.baseline.save(spark, files.join(folder, "baseline"))
            )
        saved_df, *_ = run_concurrently(spark, *save_tasks)
        settings = {
            "preparation": self.preparation.to_json(),
            "has_baseline": self.baseline is not None,
            "scored": scored_df.schema.jsonValue(),
        }
        save_artifact(spark, folder, settings)
        return saved_df

    @classmethod
    def load(
        cls, store: RunStore, name: str, run_id: str, airports: list[str]
    ) -> StoredModel:
        """Load a run's model, restricted to the requested `airports` that it covers."""
        spark = store.spark
        folder = model_folder(store, run_id, name)
        if not artifact_exists(spark, folder):
            raise UnknownRunError(
                f"{store.folder} holds no {name} model of run {run_id!r}"
            )
        settings, _ = load_artifact(spark, folder)
        model = TaxiModel.load(spark, files.join(folder, "model"))
        baseline = None
        if settings["has_baseline"]:
            baseline = FittedBaseline.load(spark, files.join(folder, "baseline"))
        preparation = PreparationConfig.from_json(settings["preparation"])
        return cls(run_id, model.only(airports), baseline, preparation)

    def scored_rows(self, store: RunStore, name: str) -> DataFrame:
        """Read the run's modelling table with its original train/test split and predictions."""
        folder = model_folder(store, self.run_id, name)
        schema = StructType.fromJson(load_artifact(store.spark, folder)[0]["scored"])
        table = AirportTable(store.spark, files.join(folder, "scored"), schema)
        return table.read_if_present(self.model.airports)
