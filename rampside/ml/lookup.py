"""A lookup-table regressor that predicts a target quantile by runway and terminal."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession

from rampside.columns import AIRPORT, RUNWAY, STAND
from rampside.functions.values import extract_terminal
from rampside.ml.artifacts import load_artifact, save_artifact
from rampside.ml.baseline import Baseline
from rampside.operators.joins import lookup_join
from rampside.sources.workspace import materialize

_KEYS = (RUNWAY, "_terminal")


@dataclass(frozen=True)
class LookupRegressor:
    """An exact, fast-to-fit regressor used as a reference for the tree models and reports."""

    quantile: float

    def with_trees(self, trees: int) -> LookupRegressor:
        """Return `self` unchanged, since this regressor has no trees."""
        return self

    def fit(
        self, df: DataFrame, target: str, encoder: None = None
    ) -> FittedLookupRegressor:
        """Fit each airport in `df` directly from the runway and stand columns."""
        keyed_df = df.withColumn("_terminal", extract_terminal(STAND))
        return FittedLookupRegressor(
            materialize(Baseline(_KEYS, self.quantile).values(keyed_df, target))
        )


@dataclass(frozen=True)
class FittedLookupRegressor:
    """A lookup table of predictions keyed by airport, runway and terminal."""

    kind: ClassVar[str] = "lookup"

    values: DataFrame

    def transform(self, df: DataFrame, wanted: Column | None = None) -> DataFrame:
        """Add `raw_prediction`, which is null for keys unseen in training. `wanted` is ignored."""
        keyed_df = df.withColumn("_terminal", extract_terminal(STAND))
        lookup_df = self.values.withColumnRenamed("value", "raw_prediction")
        return lookup_join(keyed_df, lookup_df, [AIRPORT, *_KEYS]).drop("_terminal")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the lookup table to a new directory."""
        save_artifact(spark, path, {}, values=self.values)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedLookupRegressor:
        """Load a saved lookup regressor from `path`."""
        return cls(**load_artifact(spark, path)[1])
