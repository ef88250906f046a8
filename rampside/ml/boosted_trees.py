"""Scoring and persistence for fitted gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside.columns import AIRPORT
from rampside.functions.values import map_lookup
from rampside.ml.artifacts import load_artifact, save_artifact
from rampside.ml.encoding import Encoder
from rampside.ml.tree_arrays import (
    to_matrix,
    full_tree_total,
    iter_leaf_values,
    link_trees,
    score_distinct_rows,
)
from rampside.ml.tree_rows import (
    airport_index,
    apply_scoring_kernel,
    with_encoded_features,
)
from rampside.sources import files


@dataclass(frozen=True)
class BoostedTrees:
    """Per-airport initial predictions and additive tree ensembles, indexed in `start` order."""

    kind: ClassVar[str] = "boosted_trees"

    encoder: Encoder
    start: dict[str, float]
    splits: np.ndarray
    values: np.ndarray

    def transform(self, df: DataFrame, wanted: Column | None = None) -> DataFrame:
        """Add `raw_prediction`, which is null for unseen airports and rows excluded by `wanted`."""
        kernel = partial(full_tree_total, self.splits, self.values)
        tree_sum = apply_scoring_kernel(kernel, list(self.start), wanted)
        prediction = map_lookup(self.start, AIRPORT, "double") + tree_sum
        return with_encoded_features(self.encoder, df).withColumn(
            "raw_prediction", prediction
        )

    def transform_staged(
        self, df: DataFrame, tree_counts: Iterable[int] | None = None
    ) -> DataFrame:
        """Return a staged `raw_prediction` per input row and `tree_count` (default: all counts)."""
        trees = self._linked()
        n_trees = self.splits.shape[1]
        tree_counts = list(range(n_trees + 1) if tree_counts is None else tree_counts)

        def compute_staged_sums(airport: int, features: np.ndarray) -> np.ndarray:
            outputs = np.zeros((len(features), n_trees + 1))
            for row_idx, tree_idx, leaf_values in iter_leaf_values(
                trees, airport, features
            ):
                outputs[:, 1:][row_idx, tree_idx] = leaf_values
            return outputs.cumsum(axis=1)[:, tree_counts]

        @F.arrow_udf("array<double>")
        def staged_sums_udf(airports: pa.Array, features: pa.Array) -> pa.Array:
            sums = np.zeros((len(airports), len(tree_counts)))
            score_distinct_rows(
                compute_staged_sums, airports.to_numpy(), to_matrix(features), sums
            )
            return pa.ListArray.from_arrays(
                np.arange(0, sums.size + 1, len(tree_counts)), sums.ravel()
            )

        encoded_df = with_encoded_features(
            self.encoder, df.filter(F.col(AIRPORT).isin(list(self.start)))
        )
        stages = F.posexplode(staged_sums_udf(airport_index(self.start), "cells"))
        return encoded_df.select(*df.columns, stages.alias("_stage", "_added")).select(
            *df.columns,
            F.lit(tree_counts)[F.col("_stage")].alias("tree_count"),
            (map_lookup(self.start, AIRPORT, "double") + F.col("_added")).alias(
                "raw_prediction"
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder and the trees to a new folder."""
        self.encoder.save(spark, files.join(path, "encoder"))
        trees = {"splits": self.splits.tolist(), "values": self.values.tolist()}
        save_artifact(
            spark, path, {"start": self.start, "shape": self.splits.shape, **trees}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        """Load a saved model."""
        settings, _ = load_artifact(spark, path)
        return cls(
            Encoder.load(spark, files.join(path, "encoder")),
            settings["start"],
            np.array(settings["splits"], np.int32).reshape(settings["shape"]),
            np.array(settings["values"], float).reshape(settings["shape"]),
        )

    def _linked(self) -> dict[str, np.ndarray]:
        n_nodes = self.splits.shape[2]
        nodes = np.arange(self.splits.size, dtype=np.int32).reshape(self.splits.shape)
        # Unsplit internal nodes are not leaves: give them a dummy split that routes every row left.
        splits = np.maximum(self.splits, np.arange(n_nodes) < n_nodes // 2)
        children = nodes + np.arange(1, n_nodes + 1, dtype=np.int32)
        return link_trees(
            nodes[:, :, 0], splits.ravel(), children.ravel(), self.values.ravel()
        )
