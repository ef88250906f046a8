"""Runway and stand validation that flags arrivals a model must not score."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside.airports import Airports, Exclusions
from rampside.columns import AIRPORT, RUNWAY, STAND
from rampside.functions.values import empty_to_null, map_lookup
from rampside.ml.artifacts import load_artifact, save_artifact
from rampside.operators.joins import lookup_join
from rampside.session import run_concurrently
from rampside.sources.workspace import materialize

CORE_FEATURES = {"runway": RUNWAY, "stand": STAND}


def has_missing_core_features(unknown_stands_ok: bool = False) -> Column:
    """Return whether the statuses added by `CoreFeatureValidator` prevent scoring the row."""
    accepted_statuses = "('ok', 'unknown')" if unknown_stands_ok else "('ok')"
    return F.expr(f"runway_status != 'ok' OR stand_status NOT IN {accepted_statuses}")


def is_excluded(exclusions: Exclusions, column: str) -> Column:
    """Return whether the value of `column` is on the exclusion list for the row's airport."""
    excluded_values = {
        airport: by_column.get(column, ()) for airport, by_column in exclusions.items()
    }
    return F.array_contains(
        map_lookup(excluded_values, AIRPORT, "array<string>"), F.col(column)
    )


@dataclass(frozen=True)
class CoreFeatureValidator:
    """Validates core features against exclusion lists and, optionally, values seen in training.

    Each feature has its own lookup table, so the small runway table can be broadcast regardless
    of the number of stands.
    """

    exclusions: Exclusions
    known: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        airports: Airports,
        features: Sequence[str] = tuple(CORE_FEATURES),
    ) -> CoreFeatureValidator:
        """Record each airport's distinct values of `features`, including those in flagged rows."""
        distinct_dfs = (
            train_df.select(AIRPORT, CORE_FEATURES[name]).distinct()
            for name in features
        )
        known_dfs = run_concurrently(
            train_df.sparkSession, *(partial(materialize, df) for df in distinct_dfs)
        )
        return cls(airports.exclusions(), dict(zip(features, known_dfs)))

    def transform(self, df: DataFrame, probe: DataFrame | None = None) -> DataFrame:
        """Add `runway_status` and `stand_status`: 'missing', 'excluded', 'unknown' or 'ok'.

        `probe` is passed through to `lookup_join`.
        """
        for name, column in CORE_FEATURES.items():
            status = F.when(F.isnull(empty_to_null(column)), "missing")
            status = status.when(is_excluded(self.exclusions, column), "excluded")
            if name in self.known:
                known_df = self.known[name].withColumn("_known", F.lit(True))
                df = lookup_join(df, known_df, [AIRPORT, column], probe)
                status = status.when(F.isnull("_known"), "unknown")
            df = df.withColumn(f"{name}_status", status.otherwise("ok")).drop("_known")
        return df

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the validator to a new directory."""
        save_artifact(spark, path, {"exclusions": self.exclusions}, **self.known)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CoreFeatureValidator:
        """Load a saved validator from `path`."""
        settings, tables = load_artifact(spark, path)
        return cls(settings["exclusions"], tables)
