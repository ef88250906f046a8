"""Airport surface statistics: congestion, speeds and stand conflicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.operators.components import (
    connected_components,
    symmetrize_edges,
    to_undirected_edges,
)
from rampside.operators.joins import salted_join
from rampside.operators.quantiles import approximate_quantiles, exact_quantiles
from rampside.plans.flights import unpivot_legs, load_recorded_arrivals
from rampside.plans.modelling_tables import IN_TRAFFIC
from rampside.plans.prepare import open_extracts
from rampside.plans.speeds import join_reports_after_landing
from rampside.sources.tables import SourceTables
from rampside.sources.workspace import materialize

# A HyperLogLog sketch with 2^14 registers counts distinct flights with a standard error under 1%.
_SKETCH_BITS = 14


def taxi_time_by_congestion(
    spark: SparkSession, source_dir: str, *, band_width: int = 5
) -> DataFrame:
    """Compute each leg's mean and median time by traffic band at landing and stand occupancy."""
    band_expr = f"{c.SURFACE_TOTAL} DIV {band_width} * {band_width} AS traffic_band"
    keys = [c.AIRPORT, "traffic_band", c.GATE_OCCUPIED]
    time_exprs = (f"{c.AMA_TAXI_TIME} AS ama", f"{c.RAMP_TAXI_TIME} AS ramp")
    arrivals_df = IN_TRAFFIC.build(open_extracts(spark, source_dir))
    arrivals_df = materialize(
        arrivals_df.selectExpr(c.AIRPORT, band_expr, c.GATE_OCCUPIED, *time_exprs)
    )
    stats_df = exact_quantiles(
        unpivot_legs(arrivals_df, *keys), [*keys, "leg"], "seconds", {"median": 0.5}
    )
    agg_exprs = [
        F.expr(f"max({statistic}) FILTER (WHERE leg = '{leg}') AS {statistic}_{leg}")
        for statistic in ("mean", "median")
        for leg in ("ama", "ramp")
    ]
    return stats_df.groupBy(keys).agg(F.expr("max(n) AS arrivals"), *agg_exprs)


def approx_taxi_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p20 (unimpeded), p50 and p95 taxi times per runway and leg over the full history."""
    arrivals_df = load_recorded_arrivals(SourceTables(spark, source_dir)).filter(
        f"{c.RUNWAY} IS NOT NULL"
    )
    quantiles = approximate_quantiles("seconds", {"p20": 0.2, "p50": 0.5, "p95": 0.95})
    legs_df = unpivot_legs(arrivals_df, c.AIRPORT, c.RUNWAY)
    return legs_df.groupBy(c.AIRPORT, c.RUNWAY, "leg").agg(
        F.expr("count(*) AS arrivals"), *quantiles
    )


def approx_speed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct count of tracked arrivals and speed quantiles per airport and day."""
    tables = SourceTables(spark, source_dir)
    distinct_flights = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(c.FLIGHT_ID), _SKETCH_BITS)
    )
    return (
        join_reports_after_landing(load_recorded_arrivals(tables), tables["positions"])
        .groupBy(c.AIRPORT, F.expr("date(report_time) AS report_date"))
        .agg(
            F.expr("count(*) AS reports"),
            distinct_flights.alias("tracked_flights"),
            *approximate_quantiles("knots", {"p10": 0.1, "p50": 0.5, "p90": 0.9}),
        )
    )


def find_conflict_groups(summaries_df: DataFrame) -> DataFrame:
    """Assign each flight with a stand conflict to its connected component in the conflict graph."""
    airport_key = [c.AIRPORT]
    conflicts_df = summaries_df.selectExpr(
        c.AIRPORT, f"{c.FLIGHT_ID} a", "associated_gate_conflict_gufi b"
    )
    flights_df = summaries_df.selectExpr(c.AIRPORT, f"{c.FLIGHT_ID} AS b").distinct()
    matched_df = salted_join(
        conflicts_df.filter("b != ''"), flights_df, ["b", c.AIRPORT], "left_semi"
    )
    edges_df = materialize(to_undirected_edges(matched_df, airport_key))

    components_df = connected_components(edges_df, airport_key)
    sizes_df = components_df.groupBy("root", c.AIRPORT).agg(
        F.expr("count(*) AS group_size")
    )
    degrees_df = (
        symmetrize_edges(edges_df, airport_key).groupBy("node", c.AIRPORT).count()
    )
    nodes_df = salted_join(components_df, sizes_df, ["root", c.AIRPORT])
    return nodes_df.join(degrees_df, ["node", c.AIRPORT]).selectExpr(
        c.AIRPORT,
        f"node AS {c.FLIGHT_ID}",
        "root AS group_gufi",
        "group_size",
        "count AS direct_conflicts",
    )


def gate_conflict_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find groups of flights linked directly or transitively by stand conflicts."""
    return find_conflict_groups(SourceTables(spark, source_dir)["undelayed_times"])
