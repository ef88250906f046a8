"""Salted, lookup, as-of and null-safe joins."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampside.functions.values import all_of
from rampside.operators.dedupe import first_per_key
from rampside.session import shuffle_partitions

HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.01


def find_hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Return the most frequent keys with at least `min_rows` rows, estimated from a sample.

    The estimate only affects how a join is partitioned, never its result.
    """
    counts = (
        df.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    frequent = counts.filter(f"count >= {min_rows * _SAMPLE_FRACTION}").orderBy(
        F.desc("count")
    )
    return [row[key] for row in frequent.take(MAX_HOT_KEYS)]


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi"] = "inner",
    hot: list | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to one with few rows per key, salting the hot keys.

    `hot` lists skewed values of the first join key, such as a stuck radar track. Their rows in
    `skewed_df` are spread across all shuffle partitions, and their rows in `other_df` are
    replicated for each salt. Other keys are joined as usual. If `hot` is omitted, it is
    estimated by sampling `skewed_df`.
    """
    hot = find_hot_keys(skewed_df, keys[0]) if hot is None else hot
    if not hot:
        return skewed_df.join(other_df, list(keys), how)
    num_partitions = shuffle_partitions(skewed_df.sparkSession)
    num_salts = F.when(F.col(keys[0]).isin(hot), 4 * num_partitions).otherwise(1)
    # Hashing the partition ID also spreads exact duplicates. Unlike rand(), it is stable on retry.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *skewed_df.columns), num_salts)
    replicated = other_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        skewed_df.withColumn("_salt", salt)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Left-join a stored lookup table with one row per key, handling key skew in `df`.

    Spark broadcasts the lookup table if it fits the session's broadcast threshold. Otherwise hot
    keys are salted, including null and unmatched ones. Pass `probe` to detect them from a cheaper
    plan with the same keys as `df`. A streaming DataFrame cannot be sampled, so it is not salted.
    """
    if df.isStreaming or _is_broadcastable(lookup_df):
        return df.join(lookup_df, list(keys), "left")
    hashed_key = {"_key": F.xxhash64(*keys)}
    hot_keys = find_hot_keys(
        (df if probe is None else probe).withColumns(hashed_key), "_key"
    )
    keyed_dfs = df.withColumns(hashed_key), lookup_df.withColumns(hashed_key)
    return salted_join(*keyed_dfs, ["_key", *keys], "left", hot_keys).drop("_key")


def _is_broadcastable(df: DataFrame) -> bool:
    """Apply the planner's broadcast size check, which is only available via the JVM gateway."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    *,
    on: str,
    probe_keys: Sequence[str],
    instant: str,
    event_time: str,
    tie_break: str,
    condition: Column | None = None,
    hot: list | None = None,
) -> DataFrame:
    """Join each probe row to the latest event with the same key strictly before its `instant`.

    `probe_keys` must uniquely identify a probe row, and each join key should have few probe rows.
    Events that fail `condition` are ignored, ties are resolved by the highest `tie_break`, and
    unmatched probe rows are dropped. See `salted_join` for `hot`.
    """
    matches = salted_join(events, probes, [on], hot=hot).filter(
        f"{event_time} < {instant}"
    )
    if condition is not None:
        matches = matches.filter(condition)
    return first_per_key(matches, probe_keys, F.desc(event_time), F.desc(tie_break))


def left_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join using null-safe equality, so null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.equal_null(key, right_key) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, "left").drop(
        *right_keys.values()
    )
