"""Audit reports on the records that data preparation retains, drops, matches and overrides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.functions.times import seconds_between
from rampside.operators.funnel import compute_retention
from rampside.plans import modelling_tables as prepared
from rampside.plans.modelling_tables import MODELLING_TABLES, PreparationConfig
from rampside.plans.prepare import open_extracts
from rampside.plans.reconcile import reconcile
from rampside.sources.partitioned import save_per_airport
from rampside.sources.tables import SourceTables

REJECTION_RULES = {
    "missing_time": f"NOT ({prepared.all_not_null(*c.ARRIVAL_TIMES)})",
    "missing_stand": f"{c.STAND} IS NULL",
    "missing_runway": f"{c.RUNWAY} IS NULL",
    "missing_carrier": "carrier IS NULL",
    "missing_aircraft_type": "aircraft_type IS NULL",
    "bad_ramp_time": f"({c.RAMP_TAXI_TIME} > 0) IS NOT TRUE",
    "bad_ama_time": f"({c.AMA_TAXI_TIME} > 0) IS NOT TRUE",
    "long_ama_time": f"{c.AMA_TAXI_TIME} >= {prepared.MAX_TAXI_SECONDS}",
}

COVERAGE_METRICS = (
    "percent_detected",
    "percent_undelayed",
    "arrival_flags_cleared",
    "departure_flags_cleared",
    "percent_with_speed",
    "percent_unimpeded",
)


def split_counts(
    spark: SparkSession,
    source_dir: str,
    *,
    preparation: PreparationConfig = PreparationConfig(),
) -> DataFrame:
    """Count the training and test rows of all three modelling tables in a single pass."""
    extracts = open_extracts(spark, source_dir)
    airports = extracts.airports
    table_filters = {
        name: table.funnel.condition for name, table in MODELLING_TABLES.items()
    }
    flights = prepared.flights_with_speeds(extracts, preparation)
    table_rows = flights.selectExpr(
        c.AIRPORT,
        c.SPLIT,
        f"{_explode_matching_conditions(table_filters)} AS table_name",
    )
    airport_table_pairs = airports.frame(spark).withColumn(
        "table_name", F.explode(F.lit(list(table_filters)))
    )
    split_method = F.when(
        F.isnull(preparation.test_start(airports)), "random"
    ).otherwise("time")
    return (
        table_rows.unionByName(airport_table_pairs, allowMissingColumns=True)
        .groupBy(c.AIRPORT, "table_name")
        .agg(
            split_method.alias("split_method"),
            *(
                F.expr(f"count_if({c.SPLIT} = '{s}') AS {s}_rows")
                for s in ("train", "test")
            ),
        )
        .withColumn(
            "test_share", F.expr("try_divide(test_rows, train_rows + test_rows)")
        )
    )


def filter_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each modelling table's flight retention per filter, relative to the previous step."""
    flights = prepared.flights_with_speeds(
        open_extracts(spark, source_dir), PreparationConfig()
    )
    funnels = {name: table.funnel for name, table in MODELLING_TABLES.items()}
    return compute_retention(flights, [c.AIRPORT], funnels)


def coverage_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report flight coverage by the other sources and cleared flag counts per airport."""
    table = prepared.UNIMPEDED_AMA
    metric_exprs = [
        F.expr(f"{table.figures[name]} AS {name}") for name in COVERAGE_METRICS
    ]
    flights = table.candidates(open_extracts(spark, source_dir), PreparationConfig())
    return flights.groupBy(c.AIRPORT).agg(
        F.expr("count(*) AS flight_count"), *metric_exprs
    )


def rejected_arrivals(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine arrivals that any preparation would drop, with one row per rejection reason."""
    extracts = open_extracts(spark, source_dir)
    reasons = f"{_explode_matching_conditions(REJECTION_RULES)} AS reason"
    arrivals = reconcile(extracts).filter("isarrival")
    rejected = arrivals.selectExpr(*c.AIRPORT_FLIGHT_KEY, reasons, "row_id")
    return save_per_airport(rejected, extracts.airports.codes, output_dir, "quarantine")


def runway_override_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize recorded versus detected arrival runways and the shift in landing times."""
    audit_cols = {
        "recorded_runway": F.expr(f"coalesce({c.RUNWAY}_orig, '')"),
        "detected_runway": F.col(c.RUNWAY),
        "shift": F.abs(seconds_between(f"{c.LANDING}_orig", c.LANDING)),
    }
    return (
        reconcile(open_extracts(spark, source_dir))
        .filter("detection_id IS NOT NULL AND isarrival_orig")
        .withColumns(audit_cols)
        .groupBy(c.AIRPORT, "recorded_runway", "detected_runway")
        .agg(
            F.expr("count(*) AS arrivals"),
            F.expr("count_if(shift > 0) AS landings_moved"),
            F.expr("avg(shift) AS mean_shift_seconds"),
        )
    )


def duplicate_flight_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights that were loaded more than once, and what keeping the first row throws away."""
    flights = SourceTables(spark, source_dir)["flights"]
    versions = flights.groupBy(flights.drop("row_id").columns).agg(
        F.expr("count(*) AS copies"), F.expr("min(row_id) AS row_id")
    )

    def has_conflict(column: str) -> str:
        return f"(min(nullif({column}, '')) != max(nullif({column}, ''))) IS TRUE"

    filled_later = " OR ".join(
        f"min(row_id) FILTER (WHERE {time} IS NOT NULL) > min(row_id)"
        for time in c.ARRIVAL_TIMES
    )
    return (
        versions.groupBy(c.FLIGHT_ID)
        .agg(
            F.expr("sum(copies) AS versions"),
            F.expr("min(row_id) AS kept_row_id"),
            F.expr("count(*) AS distinct_versions"),
            F.expr(f"{has_conflict(c.STAND)} AS stand_differs"),
            F.expr(f"{has_conflict(c.RUNWAY)} AS runway_differs"),
            F.expr(f"({filled_later}) IS TRUE AS later_fills_time"),
        )
        .filter("versions > 1")
    )


def _explode_matching_conditions(conditions: dict[str, str]) -> str:
    """Build a SQL expression that explodes the names of all true conditions into rows."""
    names = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"explode(array_compact(array({names})))"
