"""Quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rampside.functions.values import any_of, as_column, magnitude_bucket

_BUCKET_RESOLUTION = 1024


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    quantiles: Mapping[str, float],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute `n`, `mean` and each `{name: quantile}` of `value` per group.

    Quantiles use linear interpolation. Rows with a null key or a null or NaN value are ignored.
    `weight_col` names an optional column of frequency weights.

    `F.percentile` holds all of a group's distinct values in one task's memory. To avoid that, a
    histogram first locates the narrow buckets containing the target ranks, and only the distinct
    values in those buckets are shuffled together and sorted.
    """
    if not all(0 <= quantile <= 1 for quantile in quantiles.values()):
        raise ValueError(f"quantiles must lie from 0 to 1, got {dict(quantiles)}")
    positions = {
        name: f"((n - 1) * {quantile}D)" for name, quantile in quantiles.items()
    }
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in [*keys, "_value"])
    bucketed = (
        df.withColumn("_value", as_column(value).cast("double"))
        .filter(f"{not_null} AND NOT isnan(_value)")
        .withColumn("_copies", F.expr(weight_col or "1"))
        .withColumn("_bucket", magnitude_bucket("_value", _BUCKET_RESOLUTION))
    )
    contains_target_rank = any_of(
        F.expr(f"_before <= ceil({position}) AND floor({position}) < _before + _size")
        for position in positions.values()
    )
    target_buckets = _build_histogram(bucketed, keys).filter(contains_target_rank)

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("_value")
    ranked = (
        bucketed.groupBy(*keys, "_bucket", "_value")
        .agg(F.expr("sum(_copies) AS _copies"))
        .join(target_buckets, [*keys, "_bucket"])
        .repartition(*keys)
        .withColumn("_through", F.col("_before") + F.sum("_copies").over(bucket_window))
    )
    return ranked.groupBy(*keys, "n").agg(
        F.expr("max(mean) AS mean"),
        *(
            F.expr(f"{_interpolate_at(position)} AS {name}")
            for name, position in positions.items()
        ),
    )


def approximate_quantiles(
    value: str, quantiles: Mapping[str, float], accuracy: int = 1000
) -> list[Column]:
    """Return an aggregate per `{name: quantile}`, with relative rank error at most 1/`accuracy`.

    The aggregates share one mergeable sketch, so they take one pass and are mutually consistent.
    """
    quantiles_sql = ", ".join(map(str, quantiles.values()))
    sketch = f"percentile_approx({value}, array({quantiles_sql}), {accuracy})"
    return [
        F.expr(f"{sketch}[{index}] AS {name}") for index, name in enumerate(quantiles)
    ]


def _build_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each bucket's size and preceding row count, plus its group's count and mean."""
    running_window = Window.partitionBy(*keys).orderBy("_bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = df.groupBy(*keys, "_bucket").agg(
        F.expr("sum(_copies) AS _size"), F.expr("sum(_copies * _value) AS _sum")
    )
    group_count = F.sum("_size").over(group_window)
    return buckets.withColumns(
        {
            "_before": F.sum("_size").over(running_window) - F.col("_size"),
            "n": group_count,
            "mean": F.sum("_sum").over(group_window) / group_count,
        }
    )


def _interpolate_at(position: str) -> str:
    """Build a SQL aggregate for the value at a fractional, zero-based rank in the group."""
    lower = f"min(_value) FILTER (WHERE _through > floor({position}))"
    upper = f"min(_value) FILTER (WHERE _through > ceil({position}))"
    interpolated = f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
    return f"if({lower} = {upper}, {lower}, {interpolated})"
