"""Helpers for building small tables and for comparing results with DuckDB."""

import math
import os
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import accumulate
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rampside import columns as c
from rampside.sources import schemas

START = datetime(2024, 8, 1)
END = datetime(2024, 8, 31)


def data_dir(name: str) -> str:
    """Return the path of the named source table directory under `TEST_DATA_DIR`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(seconds: float | None = 0, days: float = 1) -> datetime | None:
    """Return `START` offset by `days` and `seconds`, or None if `seconds` is None."""
    return None if seconds is None else START + timedelta(days=days, seconds=seconds)


def airport(code: str = "XAAA", **changes) -> dict:
    """Build an airports row for the test window, with `changes` overriding the defaults."""
    defaults = {
        "start_time": START,
        "end_time": END,
        "surface_surveillance_available": True,
    }
    return {c.AIRPORT: code, **defaults, **changes}


def make_arrival(
    gufi, *, row_id=1, landing=0, ama=120, ramp=180, runway="05", stand="A1"
) -> dict:
    """Build a flights row arriving at XAAA from a landing offset and taxi times in seconds."""
    times = map(at, accumulate([landing, ama, ramp]))
    identifiers = {
        "row_id": row_id,
        c.FLIGHT_ID: gufi,
        "carrier": "AA",
        "aircraft_type": "T1",
    }
    location = {c.DESTINATION: "XAAA", c.RUNWAY: runway, c.STAND: stand}
    return identifiers | location | dict(zip(c.ARRIVAL_TIMES, times))


def make_departure(
    gufi, *, row_id=1, pushback=0, ramp=180, ama=120, stand="B1"
) -> dict:
    """Build a flights row departing XAAA from a pushback offset and taxi times in seconds."""
    times = map(at, accumulate([pushback, ramp, ama]))
    location = {c.ORIGIN: "XAAA", c.DEPARTURE_STAND: stand}
    return (
        {"row_id": row_id, c.FLIGHT_ID: gufi}
        | location
        | dict(zip(c.DEPARTURE_TIMES, times))
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def frame(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, filling missing columns with null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_source(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows of a source table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schemas.SOURCE_TABLES[table_name], rows), path)


def write_sources(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to `folder`; omitted tables are written empty."""
    for name in schemas.SOURCE_TABLES:
        write_source(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def rows_to_dict(df: DataFrame, key: str | tuple[str, ...], *values: str) -> dict:
    """Collect a DataFrame into a dictionary mapping a unique key to a value or tuple of values."""

    def get_fields(row, names):
        return row[names[0]] if len(names) == 1 else tuple(row[name] for name in names)

    key_cols = (key,) if isinstance(key, str) else key
    rows = df.collect()
    values_by_key = {get_fields(row, key_cols): get_fields(row, values) for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the source tables in `source_dir`."""
    with duckdb.connect() as connection:
        for name in schemas.SOURCE_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(_get_sorted_rows(actual), _get_sorted_rows(expected)):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def _to_arrow_table(schema: StructType, rows: list) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    unknown_cols = {name for record in records for name in record}.difference(
        schema.names
    )
    assert not unknown_cols, f"unknown columns {unknown_cols}"
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
