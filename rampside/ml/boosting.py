"""Gradient-boosted trees for quantile or mean regression, fitted for all airports at once.

MLlib's boosting has no quantile loss and fits one model at a time, so this implements Friedman's
algorithm ("Greedy Function Approximation", 2001) as a loop of Spark aggregations. Each pass builds
histograms of row counts and gradients per airport, tree node, feature and bin, regardless of how
rows are partitioned, and each node's best split is chosen from those histograms.

Level-wise growth would need one pass per level plus one for the leaves. Instead, the next few
trees are built speculatively as complete drafts, including leaf values, and every pass updates
each draft on the residuals of the preceding trees. A draft is finalized only after a pass over its
true residuals, so it is identical to the level-wise result. One pass may finalize several trees.

Each pass is a Spark job whose startup overhead exceeds the time to aggregate a full task's rows.
An airport is therefore split across partitions only if its encoded rows exceed the per-task limit;
otherwise it is aggregated locally in one task. In both cases, the rows per task are bounded.
"""

from __future__ import annotations

import logging
import pickle
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import compress

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampside.columns import AIRPORT
from rampside.functions.values import map_lookup
from rampside.ml import boosting_arrays as arrays
from rampside.ml.baseline import compute_airport_statistic
from rampside.ml.boosted_trees import BoostedTrees
from rampside.ml.encoding import Encoder
from rampside.ml.tree_rows import _MAX_ROWS_PER_TASK, FeatureFraction, TrainingDataset
from rampside.session import run_concurrently
from rampside.sources.workspace import get_shared_folder

log = logging.getLogger(__name__)

# Update the cached residuals after this many finalized trees to limit recomputation in each pass.
_TREES_PER_UPDATE = 16
_UPDATES_PER_CHECKPOINT = 8
# Speculative drafts are worthwhile while a task's work is small relative to its startup overhead.
_CHEAP_NODE_VISITS = 1_800_000
# Leaf means never converge before the preceding trees do; binned quantiles often do.
_MAX_MEAN_DRAFTS, _MAX_QUANTILE_DRAFTS = 4, 5
_MAX_ROWS_UNCUT = _MAX_ROWS_PER_TASK
_MIN_ROWS_PER_TASK = 20_000
# Above either limit, histograms are shuffled by airport and the driver collects only the splits.
_MAX_TASKS_SUMMED_AT_ONCE = 16
_MAX_BYTES_SUMMED_AT_ONCE = 200_000


class _PickledOnce:
    """Callable wrapper that pickles a function once and reuses the bytes for every task."""

    def __init__(self, func: Callable):
        self._function = func
        self._pickled = cloudpickle.dumps(func)

    def __call__(self, *args):
        return self._function(*args)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


_sum_pass = _PickledOnce(arrays.sum_pass)
_merge_compressed = _PickledOnce(arrays.merge_compressed)
_update_merged = _PickledOnce(arrays.review_merged)


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting estimator using pinball loss for `quantile`, or squared error if None.

    Each split considers `feature_share` of the features. With squared error, `l1` shrinks each
    leaf's residual sum towards zero. Increasing `trees` does not change the earlier trees.
    """

    quantile: float | None = None
    trees: int = 100
    depth: int = 3
    rate: float = 0.1
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    feature_share: FeatureFraction = 1.0
    l1: float = 0.0
    seed: int = 0

    def __post_init__(self):
        if self.quantile is not None and not 0 < self.quantile < 1:
            raise ValueError(
                f"the quantile must lie between 0 and 1, got {self.quantile}"
            )
        if self.trees < 0 or self.depth < 1 or not 0 < self.rate <= 1:
            raise ValueError(
                "boosting needs trees >= 0, depth >= 1 and a rate above 0, up to 1"
            )

    def with_trees(self, trees: int) -> Boosting:
        """Return a copy of this estimator with the given number of trees."""
        return replace(self, trees=trees)

    def fit(self, df: DataFrame, target: str, encoder: Encoder) -> BoostedTrees:
        """Fit one model per airport in `df`. `encoder` must have been fitted on the same data."""
        spark = df.sparkSession
        base_scores = dict(
            sorted(compute_airport_statistic(df, target, self.quantile).items())
        )
        shape = (len(base_scores), self.trees, 2 ** (self.depth + 1) - 1)
        splits = np.zeros(shape, np.int32)
        values = np.zeros(shape)
        if not splits.size:
            return BoostedTrees(encoder, base_scores, splits, values)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
        residual = F.col(target) - map_lookup(base_scores, AIRPORT, "double")
        # Categorical and time values repeat, whereas numeric features make most rows unique.
        merge_rows = self.quantile is None
        count_duplicates = not encoder.features.numeric
        dataset = TrainingDataset.encode(
            df, residual, encoder, self.feature_share, merge_rows, count_duplicates
        )
        settings = arrays.Settings(**asdict(self))
        prepare = partial(arrays.prepare, settings)
        small_airports = [
            airport
            for airport, count in dataset.counts.items()
            if count <= _MAX_ROWS_UNCUT
        ]
        large_airports = [
            airport
            for airport, count in dataset.counts.items()
            if count > _MAX_ROWS_UNCUT
        ]

        def fit_single_task() -> None:
            blocks = dataset.one_block_each(small_airports).map(prepare)
            for airport, trees in blocks.map(
                partial(arrays.grow_alone, settings)
            ).collect():
                splits[airport], values[airport] = trees

        def fit_distributed() -> None:
            blocks, rows_per_task = dataset.spread(large_airports, _MIN_ROWS_PER_TASK)
            max_drafts = (
                _MAX_MEAN_DRAFTS if self.quantile is None else _MAX_QUANTILE_DRAFTS
            )
            n_drafts = np.clip(
                _CHEAP_NODE_VISITS // (rows_per_task * self.depth), 1, max_drafts
            )
            drafts = dict.fromkeys(
                large_airports, arrays.init_drafts(settings, n_drafts)
            )
            _grow(settings, blocks.map(prepare), drafts, splits, values)

        run_concurrently(
            spark,
            *compress(
                (fit_single_task, fit_distributed), (small_airports, large_airports)
            ),
        )
        return BoostedTrees(encoder, base_scores, splits, values)


def _grow(
    settings: arrays.Settings,
    blocks: RDD,
    drafts: dict[int, arrays.DraftTrees],
    splits: np.ndarray,
    values: np.ndarray,
) -> None:
    """Fit each airport in `drafts` independently, updating `splits` and `values` in place."""
    n_applied = dict.fromkeys(drafts, 0)

    def get_unapplied_trees() -> dict[int, arrays.Trees]:
        spans = {
            a: slice(n_applied[a], n_finalized)
            for a, (n_finalized, *_) in drafts.items()
        }
        return {
            a: (splits[a, span].copy(), values[a, span].copy())
            for a, span in spans.items()
        }

    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    n_passes = 0
    n_updates = 0
    bytes_collected = 0
    within_task_limit = blocks.getNumPartitions() <= _MAX_TASKS_SUMMED_AT_ONCE
    while drafts:
        n_passes += 1
        if any(
            draft[0] - n_applied[a] >= _TREES_PER_UPDATE for a, draft in drafts.items()
        ):
            updated_rdd = cached_rdds[-1].map(
                partial(arrays.subtract_trees, get_unapplied_trees())
            )
            cached_rdds.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK))
            n_applied = {
                airport: n_finalized for airport, (n_finalized, *_) in drafts.items()
            }
            if (n_updates := n_updates + 1) % _UPDATES_PER_CHECKPOINT == 0:
                cached_rdds[-1].checkpoint()

        sums = cached_rdds[-1].mapPartitions(
            partial(_sum_pass, settings, get_unapplied_trees(), drafts)
        )
        if (
            within_task_limit
            and bytes_collected <= n_passes * _MAX_BYTES_SUMMED_AT_ONCE
        ):
            results, n_bytes = _review_collected(settings, drafts, sums)
            bytes_collected += n_bytes
        else:
            merged_rdd = sums.reduceByKey(
                _merge_compressed, min(len(drafts), sums.getNumPartitions())
            )
            results = merged_rdd.map(
                partial(_update_merged, settings, drafts)
            ).collectAsMap()
        for airport, ((n_finalized, *_), trees) in results.items():
            new_span = slice(drafts[airport][0], n_finalized)
            splits[airport, new_span], values[airport, new_span] = trees
        drafts = {
            airport: draft
            for airport, (draft, _) in results.items()
            if draft[0] < settings.trees
        }
        if len(cached_rdds) > 1:
            cached_rdds.pop(0).unpersist()
    cached_rdds.pop().unpersist()
    log.info("boosted %d trees in %d passes", settings.trees, n_passes)


def _review_collected(
    settings: arrays.Settings, drafts: dict[int, arrays.DraftTrees], sums: RDD
) -> tuple[dict[int, tuple], int]:
    """Update drafts on the driver to avoid a shuffle; return the results and bytes collected."""
    partial_stats, n_bytes = {}, 0
    for airport, compressed in sums.collect():
        partial_stats.setdefault(airport, []).append(compressed)
        n_bytes += sum(len(data) for _, data in compressed)
    totals = {
        airport: arrays.sum_compressed_stats(*stats)
        for airport, stats in partial_stats.items()
    }
    return {
        a: arrays.update_drafts(settings, drafts[a], total)
        for a, total in totals.items()
    }, n_bytes
