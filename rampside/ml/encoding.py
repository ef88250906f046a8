"""Feature encoding for flights: one-hot indicators, mean taxi times and counts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rampside.columns import AIRPORT, RUNWAY, STAND
from rampside.functions.values import (
    empty_to_null,
    map_lookup,
    fill_missing_category,
    extract_terminal,
)
from rampside.ml.artifacts import load_artifact, save_artifact
from rampside.ml.baseline import Baseline
from rampside.operators.joins import lookup_join
from rampside.operators.running import with_preceding_count
from rampside.session import run_concurrently
from rampside.sources.workspace import materialize

AIRCRAFT_CLASSES = ("NB", "RJ", "WB", "OTHER")

# Maps each indicator block to its input column and a factory for its category expression.
_INDICATOR_BLOCKS = {
    "runway": (RUNWAY, lambda: empty_to_null(RUNWAY)),
    "stand": (STAND, lambda: empty_to_null(STAND)),
    "terminal": (STAND, lambda: extract_terminal(STAND)),
    "carrier": ("carrier", lambda: fill_missing_category("carrier")),
    "class": ("aircraft_type", lambda: F.col("aircraft_category")),
}


def with_aircraft_class(df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Add `aircraft_category`, defaulting to 'OTHER' for missing or unmatched aircraft types."""
    lookup_df = classes_df.filter("aircraft_type != ''").withColumnRenamed(
        "category", "_listed"
    )
    joined_df = df.join(lookup_df, "aircraft_type", "left")
    category = F.coalesce("_listed", F.lit("OTHER"))
    return joined_df.withColumn("aircraft_category", category).drop("_listed")


def count_categories(df: DataFrame, features: Mapping[str, Column | str]) -> DataFrame:
    """Count `training_rows` per airport, `feature` and non-null `category`."""
    feature_map = F.create_map(
        [part for name in features for part in (F.lit(name), features[name])]
    )
    return (
        df.select(AIRPORT, F.explode(feature_map).alias("feature", "category"))
        .filter("category IS NOT NULL")
        .groupBy(AIRPORT, "feature", "category")
        .agg(F.expr("count(*) AS training_rows"))
    )


def to_vector(features_col: str, size: Column | int) -> Column:
    """Convert an encoder's `features` column to a sparse MLlib vector.

    Spark cannot cast a struct to a vector, but it can parse one from JSON without leaving the JVM.
    """
    sparse_struct = (
        F.col(features_col).withField("type", F.lit(0)).withField("size", F.lit(size))
    )
    vector_json = F.to_json(F.struct(sparse_struct.alias("vector")))
    return F.from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ]


@dataclass(frozen=True)
class FeatureSet:
    """A model's features, in slot order: numeric columns, target means, then indicator blocks.

    `means` maps each target-encoded feature to the grouping columns for its training target mean.
    Each block one-hot encodes the values seen in training; unseen values encode as all zeros.
    """

    indicators: tuple[str, ...]
    means: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    numbers: tuple[str, ...] = ()

    @property
    def inputs(self) -> list[str]:
        """The input columns required to compute the features."""
        indicator_cols = [_INDICATOR_BLOCKS[name][0] for name in self.indicators]
        mean_keys = [key for keys in self.means.values() for key in keys]
        return list(dict.fromkeys([*indicator_cols, *mean_keys, *self.numbers]))

    @property
    def numeric(self) -> list[str]:
        """The names of the numeric features, which precede the indicators, in slot order."""
        return [*self.numbers, *self.means]

    @property
    def numeric_values(self) -> list[str]:
        """SQL expressions for the `numeric` features, with missing values filled with zero."""
        return [f"coalesce(nanvl(double({name}), 0), 0)" for name in self.numeric]

    def fit(
        self, df: DataFrame, target: str, classes_df: DataFrame | None = None
    ) -> Encoder:
        """Fit each airport's slot indices and target means on its training rows."""
        tables = {}
        if "class" in self.indicators:
            if classes_df is None:
                raise ValueError("the class indicators need the aircraft classes table")
            tables["classes"] = classes_df
            df = with_aircraft_class(df, classes_df)
        mean_dfs = {
            name: Baseline(keys).values(df, target) for name, keys in self.means.items()
        }
        tables |= _materialize_all(mean_dfs | {"slots": self._slots(df)})
        # Use one table per block so the small ones can be broadcast regardless of stand cardinality.
        slots_df = tables.pop("slots")
        tables |= _materialize_all(
            {
                block: slots_df.filter(f"feature = '{block}'").selectExpr(
                    AIRPORT, f"category AS {block}_category", f"slot AS {block}_slot"
                )
                for block in self.indicators
            }
        )
        sizes_df = slots_df.groupBy(AIRPORT).agg(F.expr("max(slot) + 1"))
        return Encoder(self, dict(sizes_df.collect()), tables)

    def _slots(self, df: DataFrame) -> DataFrame:
        categories_df = count_categories(
            df, {name: _INDICATOR_BLOCKS[name][1]() for name in self.indicators}
        )
        block_indices = {name: i for i, name in enumerate(self.indicators)}
        categories_df = categories_df.withColumn(
            "block", map_lookup(block_indices, "feature", "int")
        )
        indexed_df = with_preceding_count(
            categories_df, [AIRPORT], ["block", "category"], "earlier"
        )
        slot_sql = f"int(earlier + {len(self.numeric)}) AS slot"
        return indexed_df.selectExpr(AIRPORT, "feature", "category", slot_sql)


def _materialize_all(dfs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    spark = next(iter(dfs.values())).sparkSession
    return dict(
        zip(
            dfs,
            run_concurrently(spark, *(partial(materialize, df) for df in dfs.values())),
        )
    )


@dataclass(frozen=True)
class Encoder:
    """A fitted `FeatureSet`. Encoding is stateless and handles missing and unseen values."""

    features: FeatureSet
    sizes: dict[str, int]
    tables: dict[str, DataFrame]

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add `<block>_category` and `<block>_slot` for each block, and a column for each mean."""
        features = self.features
        if "classes" in self.tables:
            df = with_aircraft_class(df, self.tables["classes"])
        df = df.withColumns(
            {f"{b}_category": _INDICATOR_BLOCKS[b][1]() for b in features.indicators}
        )
        probe_df = df
        for block in features.indicators:
            df = lookup_join(
                df, self.tables[block], [AIRPORT, f"{block}_category"], probe_df
            )
        for name, keys in features.means.items():
            df = with_group_mean(df, self.tables[name], keys, name, probe_df)
        return df

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply `look_up`, then add `features` (non-zero `indices`, `values`) and `vector_size`."""
        features = self.features
        entries = [
            *enumerate(features.numeric_values),
            *(
                (f"{b}_slot", f"if({b}_slot IS NULL, 0D, 1D)")
                for b in features.indicators
            ),
        ]
        # Unlike `filter`, `array_remove` supports whole-stage codegen.
        indices = ", ".join(f"if({value} = 0, -1, {slot})" for slot, value in entries)
        values = ", ".join(value for _, value in entries)
        sparse_struct = F.expr(
            f"struct(array_remove(array({indices}), -1) AS indices,"
            f" array_remove(array({values}), 0D) AS `values`)"
        )
        size = F.coalesce(
            map_lookup(self.sizes, AIRPORT, "int"), F.lit(len(features.numeric))
        )
        return self.look_up(df).withColumns(
            {"features": sparse_struct, "vector_size": size}
        )

    def vectors(self, df: DataFrame) -> DataFrame:
        """Apply `transform`, then add the features as a sparse MLlib `vector` column."""
        vector = to_vector("features", F.col("vector_size"))
        return self.transform(df).withColumn("vector", vector)

    def slot_name(self, slot: str) -> Column:
        """Return the feature name, such as 'runway=05', of an active slot in a transformed row."""
        when_clauses = [
            *(
                f"WHEN {i} THEN '{name}'"
                for i, name in enumerate(self.features.numeric)
            ),
            *(
                f"WHEN {b}_slot THEN '{b}=' || {b}_category"
                for b in self.features.indicators
            ),
        ]
        return F.expr(f"CASE {slot} {' '.join(when_clauses)} END")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder to a new directory."""
        settings = {"features": asdict(self.features), "sizes": self.sizes}
        save_artifact(spark, path, settings, **self.tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoder:
        """Load a saved encoder."""
        settings, tables = load_artifact(spark, path)
        return cls(FeatureSet(**settings["features"]), settings["sizes"], tables)


def with_group_mean(
    df: DataFrame,
    means_df: DataFrame,
    join_keys: tuple[str, ...],
    output_col: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add `value` from `means_df` as `output_col`, joined on airport and keys (0 if unmatched)."""
    joined_df = lookup_join(
        df,
        means_df.withColumnRenamed("value", output_col),
        [AIRPORT, *join_keys],
        probe,
    )
    return joined_df.fillna({output_col: 0.0})
