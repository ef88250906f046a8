"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in a new `rank_column`.

    Spark applies the limit within each input partition before the shuffle (for `n` up to 1000
    by default), so only a few rows of a skewed key are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key. Rows that tie on `order_by` must be interchangeable."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
