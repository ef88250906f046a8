"""Feature encoding and partitioning for training and scoring tree models."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampside.columns import AIRPORT
from rampside.functions.values import map_lookup
from rampside.ml.encoding import Encoder
from rampside.ml.tree_arrays import (
    COLUMN_SHIFT,
    ORDERED_SPLIT_FLAG,
    TICKS_PER_SECOND,
    ZERO_BIN,
    to_matrix,
    pack_batches,
    score_distinct_rows,
    unpack_blocks,
)
from rampside.sources.workspace import materialize

# Per-node feature sampling probability; "sqrt" samples the square root of the feature count.
FeatureFraction = float | Literal["sqrt"]

# Numeric features use logarithmic bins with a relative width of about 1/32.
_FEATURE_RESOLUTION = 32
_MAX_ROWS_PER_TASK = 500_000


def with_encoded_features(encoder: Encoder, df: DataFrame) -> DataFrame:
    """Add a `cells` array with one encoded value per numeric feature and per one-hot block."""
    bin_exprs = [
        f"{ORDERED_SPLIT_FLAG + ZERO_BIN} + int(signum({value}) * log1p(abs({value})) * {_FEATURE_RESOLUTION})"
        for value in encoder.features.numeric_values
    ]
    values = [
        *bin_exprs,
        *(f"coalesce({b}_slot + 1, 0)" for b in encoder.features.indicators),
    ]
    if (
        len(values) >= 1 << 31 - COLUMN_SHIFT
        or max(encoder.sizes.values(), default=0) >= ORDERED_SPLIT_FLAG
    ):
        raise ValueError(
            "there are too many features or categories to number in 32 bits"
        )
    cells = (
        f"{column << COLUMN_SHIFT} + {value}"
        for column, value in enumerate(values, start=1)
    )
    return encoder.look_up(df).withColumn("cells", F.expr(f"array({', '.join(cells)})"))


def repartition_for_scoring(
    df: DataFrame, features: Sequence[str], n_partitions: int
) -> DataFrame:
    """Range-partition and sort the rows, since scoring costs more than their size suggests.

    Similar rows take the same branches, so they score faster when adjacent.
    """
    sort_columns = [AIRPORT, *features]
    return df.repartitionByRange(n_partitions, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def airport_index(airports: Iterable[str]) -> Column:
    """Return the index of the row's airport in `airports`, or null if absent."""
    return map_lookup(
        {code: index for index, code in enumerate(airports)}, AIRPORT, "int"
    )


def apply_scoring_kernel(
    kernel: Callable[[int, np.ndarray], np.ndarray],
    airports: list[str],
    wanted: Column | None,
) -> Column:
    """Score rows with `kernel(airport index, cells)`.

    Rows outside `airports`, or not matching the optional `wanted` predicate, get null.
    """
    if not airports:
        return F.expr("double(NULL)")

    @F.arrow_udf("double")
    def predict(airport: pa.Array, cells: pa.Array) -> pa.Array:
        indices = airport.fill_null(-1).to_numpy()
        predictions = score_distinct_rows(
            kernel, indices, to_matrix(cells), np.zeros(len(indices))
        )
        return pa.array(predictions, mask=indices < 0)

    index = airport_index(airports)
    return predict(index if wanted is None else F.when(wanted, index), "cells")


@dataclass(frozen=True)
class TrainingDataset:
    """Encoded rows, with row `counts` and feature sampling fractions (`shares`) by airport index.

    Training makes hundreds of short passes, so it uses an RDD of NumPy blocks to avoid query
    planning overhead on each one.
    """

    table: DataFrame
    counts: dict[int, int]
    total_weight: int
    shares: np.ndarray

    @classmethod
    def encode(
        cls,
        df: DataFrame,
        target: Column,
        encoder: Encoder,
        share: FeatureFraction,
        merge: bool,
        tally: bool = False,
    ) -> TrainingDataset:
        """Encode the training data, optionally aggregating duplicates into weighted rows.

        `merge` groups rows with equal cells and averages their target, which suits squared error.
        Otherwise, `tally` groups rows with equal cells and target, which suits any loss.
        """
        airports = sorted(encoder.sizes)
        encoded_df = with_encoded_features(encoder, df).select(
            airport_index(airports).alias("airport"),
            "cells",
            F.lit(1.0).alias("weight"),
            F.rint(target * TICKS_PER_SECOND).alias("ticks"),
        )
        if merge:
            encoded_df = encoded_df.groupBy("airport", "cells").agg(
                F.expr("sum(weight) AS weight"), F.expr("rint(avg(ticks)) AS ticks")
            )
        elif tally:
            grouped = encoded_df.groupBy("airport", "cells", "ticks")
            encoded_df = grouped.agg(F.expr("sum(weight) AS weight"))
        table = materialize(
            encoded_df.selectExpr(
                *(
                    "airport",
                    "cells",
                    "weight",
                    f"ticks / {TICKS_PER_SECOND} AS target",
                ),
                "monotonically_increasing_id() AS serial",
            )
        )
        airport_stats = sorted(
            table.groupBy("airport").agg(F.count("*"), F.sum("weight")).collect()
        )
        fractions = [
            encoder.sizes[a] ** -0.5 if share == "sqrt" else share for a in airports
        ]
        counts = {airport: count for airport, count, _ in airport_stats}
        return cls(
            table,
            counts,
            int(sum(row[-1] for row in airport_stats)),
            np.array(fractions),
        )

    def spread(self, airports: list[int], worth_a_task: int) -> tuple[RDD, int]:
        """Return evenly partitioned blocks for these airports, and the row count per partition.

        `worth_a_task` is the target row count per task; cores stay idle rather than run much
        smaller tasks. Each airport occupies contiguous partitions, so a task returns partial
        aggregates for only a few airports.
        """
        counts = {airport: self.counts[airport] for airport in airports}
        n_rows = sum(counts.values())
        n_cores = self.table.sparkSession.sparkContext.defaultParallelism
        active_cores = min(math.ceil(n_rows / worth_a_task), n_cores)
        n_partitions = max(2, active_cores, math.ceil(n_rows / _MAX_ROWS_PER_TASK))
        offsets = dict(zip(counts, accumulate(counts.values(), initial=0)))
        position = _lookup_by_airport(offsets) + F.pmod(
            F.xxhash64("serial"), _lookup_by_airport(counts)
        )
        return self._deal(
            airports, n_partitions, position * n_partitions / n_rows
        ), math.ceil(n_rows / n_partitions)

    def one_block_each(self, airports: list[int]) -> RDD:
        """Return one block per airport, each in its own partition. The airports must be small."""
        partition_id = _lookup_by_airport(
            {airport: index for index, airport in enumerate(airports)}
        )
        return self._deal(airports, len(airports), partition_id)

    def _deal(
        self, airports: list[int], n_partitions: int, partition_id: Column
    ) -> RDD:
        df = self.table.filter(F.col("airport").isin(airports))
        partitioned_df = df.repartitionById(
            n_partitions, partition_id.cast("int")
        ).drop("serial")
        packed_df = partitioned_df.mapInArrow(pack_batches, "batch binary")
        return packed_df.rdd.mapPartitions(partial(unpack_blocks, self.shares))


def _lookup_by_airport(numbers: dict[int, int]) -> Column:
    map_entries = ", ".join(
        f"{airport}, {number}L" for airport, number in numbers.items()
    )
    return F.expr(f"map({map_entries})[airport]")
