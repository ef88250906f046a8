"""Running totals and ranks over groups of any size.

A standard window function processes each group in one task. These operators split each group
into ordered buckets and sum them in parallel, so only the bucket totals go through one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rampside.sources.workspace import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    totals: Mapping[str, str],
    wanted: str = "true",
) -> DataFrame:
    """Add a running total, including the current row, for each `{name: column}` in `totals`.

    `keys` and `order_by` must be non-null and together uniquely identify a row. `bucket` must be
    non-decreasing in `order_by`. Only rows matching the `wanted` predicate are returned, and only
    buckets containing such rows are sorted.
    """
    # A non-nullable key stops the join below from inferring a not-null filter, so both subplans
    # that read `df` stay identical and Spark computes them only once.
    bucketed = df.withColumn("_bucket", F.coalesce(bucket, F.lit(0)))
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = running_window.partitionBy(*keys).orderBy("_bucket")
    bucket_window = running_window.partitionBy("_bucket", *keys).orderBy(*order_by)

    offset_cols = {column: f"_carry_{column}" for column in totals.values()}
    bucket_sums = [
        F.expr(f"sum({column}) AS {alias}") for column, alias in offset_cols.items()
    ]
    bucket_offsets = (
        bucketed.groupBy("_bucket", *keys)
        .agg(F.expr(f"bool_or({wanted}) AS _wanted"), *bucket_sums)
        .withColumns(
            {
                name: F.sum(name).over(group_window) - F.col(name)
                for name in offset_cols.values()
            }
        )
        .filter("_wanted")
    )
    running_totals = {
        name: F.sum(column).over(bucket_window) + F.col(offset_cols[column])
        for name, column in totals.items()
    }
    totals_df = bucketed.join(bucket_offsets, ["_bucket", *keys]).withColumns(
        running_totals
    )
    return totals_df.filter(wanted).drop("_bucket", "_wanted", *offset_cols.values())


def with_preceding_count(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Add `output_col` with the count, or `weight_col` sum, of the preceding rows in the group.

    Range partitioning produces balanced buckets for any sort key, including strings. The buckets
    are materialized so that both passes of the running total use the same boundaries.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumns(
        {
            "_range": F.spark_partition_id(),
            "_weight": F.col(weight_col) if weight_col else F.lit(1),
        }
    )
    totals_df = with_running_totals(
        materialize(partitioned),
        keys,
        order_by,
        F.col("_range"),
        {output_col: "_weight"},
    )
    return totals_df.withColumn(output_col, F.expr(f"{output_col} - _weight")).drop(
        "_range", "_weight"
    )
