"""CSV exports of source tables for downstream consumers that cannot read Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.functions.values import nan_to_null
from rampside.sources import files, schemas
from rampside.sources.csv import csv_reader, csv_writer
from rampside.sources.partitioned import AirportTable
from rampside.sources.tables import SourceTables
from rampside.sources.workspace import resolve_output_folder

# Flight columns prone to corruption in a CSV round trip: free text, runways and timestamps.
CSV_SENSITIVE_COLUMNS = (
    "row_id",
    c.FLIGHT_ID,
    "carrier",
    c.STAND,
    "arrival_stand_user",
    "departure_stand_user",
    c.RUNWAY,
    c.DEPARTURE_RUNWAY,
    *c.ARRIVAL_TIMES,
    c.PLANNED_PUSHBACK,
)


def read_typed_csv(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the full flights table as CSV and read back `CSV_SENSITIVE_COLUMNS`."""
    path = files.join(resolve_output_folder(spark, output_dir), "flights.csv")
    csv_writer(SourceTables(spark, source_dir)["flights"]).save(path)
    return csv_reader(spark, schemas.FLIGHTS).load(path).select(*CSV_SENSITIVE_COLUMNS)


def read_optional_extract(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the available undelayed times as CSV, then read them back and summarize per airport.

    Airports without data have no file but still appear in the summary.
    """
    tables = SourceTables(spark, source_dir)
    airports = tables.airports
    path = files.join(resolve_output_folder(spark, output_dir), "surface_system.csv")
    table = AirportTable(spark, path, schemas.UNDELAYED_TIMES, "csv")
    table.replace(tables["undelayed_times"].filter(airports.includes()), airports.codes)

    ramp_time = nan_to_null(c.UNDELAYED_RAMP)
    airport_stats = (
        table.read_if_present(airports.codes)
        .groupBy(c.AIRPORT)
        .agg(
            F.expr("count(*) AS loaded_rows"),
            F.expr("count_if(isarrival) AS arrival_rows"),
            F.count(ramp_time).alias("ramp_values"),
            F.avg(ramp_time).alias("mean_undelayed_ramp"),
        )
    )
    return (
        airports.frame(spark)
        .withColumn("file_found", F.col(c.AIRPORT).isin(table.stored_airports()))
        .join(airport_stats, c.AIRPORT, "left")
        .fillna(0, ["loaded_rows", "arrival_rows", "ramp_values"])
    )
