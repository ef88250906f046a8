"""Column expressions for missing values, categories, numbers and literals."""

import json
import operator
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_CATEGORY = "missing_value"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a `Column`; return an existing `Column` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given SQL type."""
    return F.from_json(F.lit(json.dumps(value, default=datetime.isoformat)), data_type)


def map_lookup(
    mapping: Mapping[str, Any], key: Column | str, value_type: str
) -> Column:
    """Look up `key` in a small dictionary, returning null if it is missing."""
    return F.try_element_at(
        typed_literal(dict(mapping), f"map<string,{value_type}>"), key
    )


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved as valid values."""
    return F.nullif(text, F.lit(""))


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(number, F.lit(None))


def normalize_missing(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Replace empty strings and NaN with null in all columns except those in `keep`."""
    normalizers = {"string": empty_to_null, "double": nan_to_null, "float": nan_to_null}
    excluded_cols = set(keep)
    return df.withColumns(
        {
            name: normalizers[data_type](name)
            for name, data_type in df.dtypes
            if data_type in normalizers and name not in excluded_cols
        }
    )


def fill_missing_category(text: Column | str) -> Column:
    """Replace nulls and empty strings with `MISSING_CATEGORY`."""
    return F.coalesce(empty_to_null(text), F.lit(MISSING_CATEGORY))


def extract_terminal(stand: Column | str) -> Column:
    """Extract the leading ASCII letters, or else the first character: 'AB12' -> 'AB', '12' -> '1'."""
    return F.regexp_extract(empty_to_null(stand), r"(?s)^([A-Za-z]+|.)", 1)


def is_close(left: Column, right: Column, rel_tol: float = 0.01) -> Column:
    """Check whether two numbers differ by at most `rel_tol` times the larger magnitude."""
    return F.abs(left - right) <= F.greatest(F.abs(left), F.abs(right)) * rel_tol


def magnitude_bucket(number: Column | str, resolution: int) -> Column:
    """Return an order-preserving bucket index on a log scale, symmetric around zero.

    Each bucket has a relative width of about 1/`resolution`, so the bucket count depends on the
    value range rather than the row count.
    """
    bucket = F.floor(F.log1p(F.abs(number)) * resolution)
    return F.when(as_column(number) < 0, F.negative(bucket)).otherwise(bucket)
