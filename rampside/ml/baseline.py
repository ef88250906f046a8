"""Baseline models that predict the mean or a quantile of the target per airport and group."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside.columns import AIRPORT
from rampside.functions.values import map_lookup
from rampside.ml.artifacts import load_artifact, save_artifact
from rampside.operators.joins import lookup_join
from rampside.operators.quantiles import exact_quantiles
from rampside.sources.workspace import materialize


@dataclass(frozen=True)
class Baseline:
    """Estimator for the target's exact `quantile` (or mean, if None) per airport and `keys`."""

    keys: tuple[str, ...] = ()
    quantile: float | None = None

    def values(self, df: DataFrame, target: str) -> DataFrame:
        """Compute the statistic (`value`) per airport and group, excluding rows with null keys."""
        keys = [AIRPORT, *self.keys]
        if self.quantile is None:
            non_null_df = df.dropna(subset=[*keys, target])
            return non_null_df.groupBy(keys).agg(F.expr(f"avg({target}) AS value"))
        return exact_quantiles(df, keys, target, {"value": self.quantile}).select(
            *keys, "value"
        )

    def fit(self, df: DataFrame, target: str) -> FittedBaseline:
        """Fit each airport, using the unweighted median of its group values as the default."""
        values_df = materialize(self.values(df, target))
        return FittedBaseline(
            self.keys, values_df, compute_airport_statistic(values_df, "value", 0.5)
        )


@dataclass(frozen=True)
class FittedBaseline:
    """Fitted group values, kept in a DataFrame as free-text stands have unbounded cardinality."""

    keys: tuple[str, ...]
    values: DataFrame
    defaults: dict[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `predicted_baseline` and a `used_default` flag for groups unseen in training."""
        lookup_df = self.values.withColumnRenamed("value", "_fitted")
        output_cols = {
            "predicted_baseline": F.coalesce(
                "_fitted", map_lookup(self.defaults, AIRPORT, "double")
            ),
            "used_default": F.isnull("_fitted"),
        }
        return (
            lookup_join(df, lookup_df, [AIRPORT, *self.keys])
            .withColumns(output_cols)
            .drop("_fitted")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the baseline to a new folder."""
        settings = {"keys": self.keys, "defaults": self.defaults}
        save_artifact(spark, path, settings, values=self.values)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedBaseline:
        """Load a saved baseline."""
        settings, tables = load_artifact(spark, path)
        return cls(tuple(settings["keys"]), tables["values"], settings["defaults"])


def compute_airport_statistic(
    df: DataFrame, target: str, quantile: float | None
) -> dict[str, float]:
    """Return the target's `quantile` (or mean, if None) for each airport with data."""
    return dict(Baseline(quantile=quantile).values(df, target).collect())
