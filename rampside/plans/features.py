"""Feature engineering stages, run standalone so their output can be inspected or shared."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.functions.values import empty_to_null
from rampside.ml import presets
from rampside.ml.baseline import Baseline
from rampside.ml.encoding import (
    AIRCRAFT_CLASSES,
    Encoder,
    count_categories,
    with_aircraft_class,
    with_group_mean,
)
from rampside.ml.guard import CoreFeatureValidator, has_missing_core_features
from rampside.ml.model import training_rows
from rampside.ml.samples import SAMPLE_SEED, SAMPLE_SIZE, export_sample
from rampside.operators.running import with_preceding_count
from rampside.plans.extracts import LiveExtracts
from rampside.plans.flights import (
    CATEGORICAL_COLUMNS,
    deduplicate_flights,
    ramp_arrivals,
    load_recorded_arrivals,
)
from rampside.plans.modelling_tables import IN_TRAFFIC
from rampside.sources.tables import SourceTables
from rampside.sources.workspace import materialize, resolve_output_folder

_BASIC_FEATURES = (c.STAND, c.RUNWAY, "carrier")

# Mean-encoded feature name -> (taxi leg to average, grouping keys).
_MEAN_TIME_FEATURES = {
    "runway_mean_ama": ("ama", (c.RUNWAY,)),
    "stand_mean_ama": ("ama", (c.RUNWAY, c.STAND)),
    "stand_mean_ramp": ("ramp", (c.RUNWAY, c.STAND)),
}


def category_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index the runways, stands and carriers in each airport's training set lexicographically."""
    train_df = load_recorded_arrivals(SourceTables(spark, source_dir)).filter(
        "is_training AND ramp > 0"
    )
    category_counts = count_categories(
        train_df, {name: name for name in _BASIC_FEATURES}
    )
    return with_preceding_count(
        category_counts, [c.AIRPORT, "feature"], ["category"], "earlier"
    ).selectExpr(
        c.AIRPORT,
        "feature",
        "category",
        "int(earlier) AS category_index",
        "training_rows",
    )


def encode_unimpeded_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the one-hot vector indices of each arrival's terminal, runway and carrier."""
    arrivals = ramp_arrivals(SourceTables(spark, source_dir), *_BASIC_FEATURES)
    features = presets.UNIMPEDED_FEATURES
    encoded_df = features.fit(arrivals.filter("is_training"), "ramp").transform(
        arrivals
    )
    return encoded_df.selectExpr(
        c.FLIGHT_ID,
        c.AIRPORT,
        "terminal_category AS terminal",
        "carrier_category",
        "terminal_slot",
        "runway_slot",
        "carrier_slot",
        "vector_size",
    )


def encode_aircraft_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each flight's aircraft class as a label and as one-hot indicator columns."""
    tables = SourceTables(spark, source_dir)
    flights = deduplicate_flights(tables["flights"])
    flights = flights.withColumn("aircraft_type", empty_to_null("aircraft_type"))
    indicators = [
        f"int(aircraft_category = '{n}') AS class_{n.lower()}" for n in AIRCRAFT_CLASSES
    ]
    classified_df = with_aircraft_class(flights, tables["aircraft_classes"])
    return classified_df.selectExpr(
        c.FLIGHT_ID, "aircraft_type", "aircraft_category", *indicators
    )


def encode_mean_taxi_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target-encode each arrival's runway and runway-stand pair with mean training taxi times."""
    valid_arrivals = load_recorded_arrivals(SourceTables(spark, source_dir)).filter(
        "ama > 0 AND ramp > 0"
    )
    arrivals = materialize(
        valid_arrivals.select(
            *c.AIRPORT_FLIGHT_KEY, c.RUNWAY, c.STAND, "ama", "ramp", "is_training"
        )
    )
    encoded_df = arrivals
    for name, (leg, keys) in _MEAN_TIME_FEATURES.items():
        means = materialize(Baseline(keys).values(arrivals.filter("is_training"), leg))
        encoded_df = with_group_mean(encoded_df, means, keys, name)
    return encoded_df.select(c.FLIGHT_ID, c.AIRPORT, *_MEAN_TIME_FEATURES)


def build_impeded_feature_matrix(tables: SourceTables) -> tuple[DataFrame, Encoder]:
    """Return the in-traffic table with movement-area feature vectors, and the fitted encoder."""
    spec = presets.IMPEDED_AMA
    features = spec.features
    df = IN_TRAFFIC.build(LiveExtracts(tables))
    df = materialize(
        df.select(*c.AIRPORT_FLIGHT_KEY, c.SPLIT, spec.target, *features.inputs)
    )
    encoder = features.fit(training_rows(df), spec.target, tables["aircraft_classes"])
    return encoder.vectors(df), encoder


def assemble_impeded_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the non-zero entries of `build_impeded_feature_matrix` with their feature names."""
    matrix, encoder = build_impeded_feature_matrix(SourceTables(spark, source_dir))
    explode_expr = (
        "inline(arrays_zip(features.indices, features.values)) AS (slot, feature_value)"
    )
    feature_name = encoder.slot_name("slot").alias("feature_name")
    return matrix.selectExpr("*", explode_expr).select(
        *c.AIRPORT_FLIGHT_KEY, feature_name, "feature_value"
    )


def guard_core_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return runway and stand validation statuses, flagging arrivals that must not be scored."""
    tables = SourceTables(spark, source_dir)
    arrivals = ramp_arrivals(tables, c.RUNWAY, c.STAND)
    validator = CoreFeatureValidator.fit(
        arrivals.filter("is_training"), tables.airports
    )
    return validator.transform(arrivals).select(
        c.FLIGHT_ID,
        c.AIRPORT,
        "runway_status",
        "stand_status",
        has_missing_core_features(unknown_stands_ok=True).alias("flagged_unimpeded"),
        has_missing_core_features().alias("flagged_impeded"),
    )


def export_model_sample(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Write a sample of features and ramp times for each airport, then read it back."""
    tables = SourceTables(spark, source_dir)
    arrivals = load_recorded_arrivals(tables).filter("ramp > 0")
    folder = resolve_output_folder(spark, output_dir)
    return export_sample(
        arrivals, _BASIC_FEATURES, "ramp", folder, tables.airports.codes, size, seed
    )


def validation_category_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure drift in each categorical feature between the training and validation windows.

    `share_distance` is the total variation distance: 0 for identical distributions, 1 for disjoint.
    """
    tables = SourceTables(spark, source_dir)
    feature_key = [c.AIRPORT, "feature"]
    counts = (
        load_recorded_arrivals(tables)
        .withColumn(
            "is_validation", tables.airports.for_validation().in_window(c.LANDING)
        )
        .filter("is_training OR is_validation")
        .unpivot(
            [c.AIRPORT, "is_training", "is_validation"],
            CATEGORICAL_COLUMNS,
            "feature",
            "category",
        )
        .groupBy(*feature_key, "category")
        .agg(
            F.expr("count_if(is_training) AS trained"),
            F.expr("count_if(is_validation) AS validated"),
        )
    )
    totals = counts.groupBy(feature_key).agg(
        F.expr("sum(trained) AS training_rows"),
        F.expr("sum(validated) AS validation_rows"),
    )
    distance_expr = (
        "sum(abs(trained / training_rows - validated / validation_rows)) / 2"
    )
    nonzero_totals = totals.filter("training_rows > 0 AND validation_rows > 0")
    return (
        counts.join(nonzero_totals, feature_key)
        .groupBy(totals.columns)
        .agg(
            F.expr(
                "sum(if(trained = 0 AND category IS NOT NULL, validated, 0)) AS unseen_rows"
            ),
            F.expr("count(category) FILTER (WHERE trained = 0) AS unseen_categories"),
            F.expr(f"least({distance_expr}, 1) AS share_distance"),
        )
    )
