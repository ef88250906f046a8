"""Deterministic sampling based on a seed and a row's key, independent of row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampside.operators.dedupe import top_n_per_key


def uniform_hash(key: str, seed: int) -> Column:
    """Hash `key` to a value in [0, 1) using the first 32 bits of the MD5 of `<seed>:<key>`."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / 2**32


def sample_per_group(
    df: DataFrame, group_keys: Sequence[str], key: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` rows per group, numbered from 1 in `sample_number`."""
    order_by = [F.xxhash64(F.lit(seed), key), key]
    return top_n_per_key(df, group_keys, order_by, sample_size, "sample_number")
