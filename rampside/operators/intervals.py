"""Point-in-interval aggregations that use running totals instead of pairwise range joins.

The cost is that of a sort, regardless of interval length or overlap.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampside.functions.times import time_bucket
from rampside.operators.joins import find_hot_keys, salted_join
from rampside.operators.running import with_running_totals
from rampside.session import run_concurrently

BUCKET_WIDTH = timedelta(minutes=10)
MAX_PAIRED_INTERVALS = 16


def with_cumulative_sums_asof(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    instant: str,
    values: Sequence[str],
    bucket_width: timedelta = BUCKET_WIDTH,
    points: DataFrame | None = None,
) -> DataFrame:
    """Add to each row the cumulative sums of `values` over its key's events as of its `instant`.

    Events at exactly that timestamp are included. Rows with a null key or timestamp get nulls.
    `points` may supply the same keys and timestamps from a cheaper plan, so that the sums can be
    computed without waiting for `df`.
    """
    join_keys = [instant, *keys]
    event_rows = events.selectExpr(*join_keys, "false AS _probed", *values)
    points = df if points is None else points
    probe_rows = points.selectExpr(
        *join_keys, "true AS _probed", *(f"0 AS {name}" for name in values)
    )
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in values]
    timeline_df = (
        event_rows.unionByName(probe_rows)
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in join_keys))
        .groupBy(join_keys)
        .agg(F.expr("max(_probed) AS _probed"), *sum_exprs)
    )
    bucket = time_bucket(instant, bucket_width)
    output_columns = {name: name for name in values}
    totals_df = with_running_totals(
        timeline_df, keys, [instant], bucket, output_columns, wanted="_probed"
    )
    return df.join(totals_df.drop("_probed"), join_keys, "left")


def count_open_intervals(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    instant: str,
    kinds: Sequence[str],
    bucket_width: timedelta = BUCKET_WIDTH,
    points: DataFrame | None = None,
) -> DataFrame:
    """Add to each row, per kind, the number of its key's intervals that contain its `instant`.

    `intervals` has the key columns plus `kind`, `start` and `end`. Intervals are half-open,
    [start, end), and those with a null bound or non-positive length are ignored.
    See `with_cumulative_sums_asof` for `points`.
    """
    endpoints = intervals.filter("start < `end`").selectExpr(
        *keys, "kind", f"stack(2, start, 1, `end`, -1) AS ({instant}, step)"
    )
    deltas = endpoints.withColumns(
        {kind: F.expr(f"if(kind = '{kind}', step, 0)") for kind in kinds}
    )
    return with_cumulative_sums_asof(
        df, deltas, keys, instant, kinds, bucket_width, points
    )


def sum_within_intervals(
    intervals: DataFrame,
    events: DataFrame,
    key: str,
    instant: str,
    values: Sequence[str],
    max_paired: int = MAX_PAIRED_INTERVALS,
    hot: list | None = None,
) -> DataFrame:
    """Sum `values` over the events with a matching key that fall strictly inside each interval.

    The sums are grouped by all columns of `intervals` except `start` and `end`. A group with no
    matches is either absent or all zeros. See `salted_join` for `hot`.

    Most keys have one or two intervals, so a join is cheapest. For keys with more than
    `max_paired` intervals the join would be quadratic, so each sum is instead computed as the
    difference between the running totals at the interval's endpoints.
    """
    group_columns = intervals.drop("start", "end").columns
    intervals = intervals.filter("start < `end`")
    dense_keys = (
        intervals.groupBy(key).count().filter(f"count > {max_paired}").select(key)
    )
    skew_checks = (
        dense_keys.isEmpty,
        lambda: find_hot_keys(events, key) if hot is None else hot,
    )
    no_dense_keys, hot = run_concurrently(events.sparkSession, *skew_checks)

    def get_terms_by_join(sparse_df: DataFrame) -> DataFrame:
        weighted_df = sparse_df.groupBy(sparse_df.columns).agg(
            F.expr("count(*) AS _weight")
        )
        joined_df = salted_join(events, weighted_df, [key], hot=hot)
        return joined_df.filter(f"start < {instant} AND {instant} < `end`").drop(
            "start", "end"
        )

    def get_terms_by_running_totals(dense_df: DataFrame) -> DataFrame:
        endpoints_expr = f"stack(2, start, -1, `end` - INTERVAL 1 MICROSECOND, 1) AS ({instant}, sign)"
        endpoints = dense_df.selectExpr(*group_columns, endpoints_expr).groupBy(
            *group_columns, instant
        )
        weighted_df = endpoints.agg(F.expr("sum(sign) AS _weight"))
        dense_events = salted_join(events, dense_keys, [key], hot=hot)
        return with_cumulative_sums_asof(
            weighted_df, dense_events, [key], instant, values
        )

    if no_dense_keys:
        terms = get_terms_by_join(intervals)
    else:
        sparse_terms = get_terms_by_join(intervals.join(dense_keys, key, "left_anti"))
        dense_terms = get_terms_by_running_totals(
            salted_join(intervals, dense_keys, [key])
        )
        terms = sparse_terms.select(dense_terms.columns).union(dense_terms)
    return terms.groupBy(group_columns).agg(
        *(F.expr(f"sum(_weight * {v}) AS {v}") for v in values)
    )
