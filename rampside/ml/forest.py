"""Random forests trained level by level, for many trees and all airports at once.

Each pass builds partition-local histograms for every active node, by sampled feature and bin,
and shuffles them by node to the tasks that select the splits. An airport whose encoded rows fit
in one task skips these passes: its data is replicated to tasks that each train different trees.

Trees are trained in batches ("waves") with a bounded node count. Each batch is materialized as a
table, so no process has to hold a whole forest in memory for training or scoring.
"""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import accumulate, batched, groupby, pairwise, starmap
from threading import Lock
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, SparkContext, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside.columns import AIRPORT
from rampside.functions.values import map_lookup
from rampside.ml import forest_arrays
from rampside.ml import tree_arrays as arrays
from rampside.ml.artifacts import load_artifact, save_artifact
from rampside.ml.encoding import Encoder
from rampside.ml.forest_arrays import Level
from rampside.ml.tree_rows import (
    _MAX_ROWS_PER_TASK,
    FeatureFraction,
    TrainingDataset,
    apply_scoring_kernel,
    with_encoded_features,
)
from rampside.session import run_concurrently
from rampside.sources import files
from rampside.sources.workspace import materialize

_TREES_PER_GROVE, _MAX_TREES_PER_WAVE = 10, 250
_MAX_ROWS_UNCUT = _MAX_ROWS_PER_TASK
_MIN_ROWS_PER_TASK = 50_000
_TASKS_PER_CORE = 2
# Maximum number of (row, tree) pairs processed at once per partition of the training data.
_PAIRS_PER_WAVE = 25_000_000
_PIECE_BYTES = 1 << 22
_ARRAY_TYPES = {"roots": "<i4", "splits": "<i4", "children": "<i4", "values": "<f8"}
# Prevents concurrent scoring steps from each loading and broadcasting a copy of the forest.
_BROADCAST_LOCK = Lock()

# The tree levels of one batch, keyed by (airport, tree group).
TreeGroups = dict[tuple[int, int], list[Level]]


class ForestTooLargeError(ValueError):
    """Raised when a streaming query needs more nodes than fit in a single broadcast."""


@dataclass(frozen=True)
class Forest:
    """Random forest regressor with per-split feature sampling and no row bootstrapping.

    A process holds at most `max_nodes` 16-byte nodes, or one tree per airport if that is larger.
    The limit sets the batch size for training and scoring; it does not affect the fitted trees.
    """

    trees: int = 100
    depth: int = 20
    min_leaf_rows: int = 7
    feature_share: FeatureFraction = "sqrt"
    seed: int = 0
    max_nodes: int = 32_000_000

    def __post_init__(self):
        if self.trees < 1 or self.depth < 0:
            raise ValueError("a forest needs trees >= 1 and depth >= 0")

    def with_trees(self, trees: int) -> Forest:
        """Return a copy with the given number of trees."""
        return replace(self, trees=trees)

    def fit(self, df: DataFrame, target: str, encoder: Encoder) -> FittedForests:
        """Fit one forest per airport in `df`. `encoder` must have been fitted on the same rows."""
        n_airports = len(encoder.sizes)
        if not n_airports:
            return FittedForests(encoder, self.trees, [], True)
        dataset = TrainingDataset.encode(
            df, df[target], encoder, self.feature_share, merge=True
        )
        max_leaves = dataset.total_weight // max(self.min_leaf_rows, 1) + n_airports
        max_leaves = min(
            max_leaves, sum(dataset.counts.values()), n_airports << self.depth
        )
        max_trees = min(_MAX_TREES_PER_WAVE, self.max_nodes // (2 * max_leaves))
        trainers = []
        if small := [
            a for a, count in dataset.counts.items() if count <= _MAX_ROWS_UNCUT
        ]:
            trainers.append(
                (self._grow_uncut, _replicate_blocks(dataset, small, self.trees))
            )
        if large := [
            a for a, count in dataset.counts.items() if count > _MAX_ROWS_UNCUT
        ]:
            blocks, rows_per_task = dataset.spread(large, _MIN_ROWS_PER_TASK)
            max_trees = min(max_trees, _PAIRS_PER_WAVE // rows_per_task)
            trainers.append((partial(self._grow, large), blocks))
        for _, blocks in trainers:
            blocks.persist(StorageLevel.MEMORY_AND_DISK)
        batch_size = math.ceil(self.trees / math.ceil(self.trees / max(1, max_trees)))

        batch_dfs, pass_starts, n_nodes = [], [0], 0
        for tree_ids in batched(range(self.trees), batch_size):
            id_groups = map(np.array, batched(tree_ids, _TREES_PER_GROVE))
            root_seeds = [arrays.hash32((self.seed << 32) + ids) for ids in id_groups]
            jobs = (partial(train, blocks, root_seeds) for train, blocks in trainers)
            levels = dict(ChainMap(*run_concurrently(df.sparkSession, *jobs)))
            nodes = _flatten_trees(
                [levels.pop(key) for key in sorted(levels)], n_airports
            )
            n_nodes += len(nodes["splits"])
            if batch_dfs and n_nodes > self.max_nodes:
                pass_starts.append(len(batch_dfs))
                n_nodes = len(nodes["splits"])
            batch_dfs.append(_serialize_nodes(df.sparkSession, nodes))
        for _, blocks in trainers:
            blocks.unpersist()
        fits_one_broadcast = len(pass_starts) == 1 and n_nodes <= self.max_nodes
        return FittedForests(
            encoder, self.trees, batch_dfs, fits_one_broadcast, pass_starts
        )

    def _grow_uncut(self, tree_tasks: RDD, root_seeds: list[np.ndarray]) -> TreeGroups:
        """Train one tree group per array of `root_seeds` on replicated blocks, in a single job."""
        constraints = arrays.SplitConstraints(2, self.min_leaf_rows)
        train = partial(forest_arrays.grow_alone, constraints, self.depth, root_seeds)
        return tree_tasks.flatMap(train).collectAsMap()

    def _grow(
        self, airports: list[int], blocks: RDD, root_seeds: list[np.ndarray]
    ) -> TreeGroups:
        """Train one tree group per array of `root_seeds`, with one distributed pass per level."""
        sc = blocks.context
        # With fewer partitions than cores, also parallelize across tree groups.
        n_shards = max(1, sc.defaultParallelism // blocks.getNumPartitions())
        sizes = list(enumerate(map(len, root_seeds)))
        shards = (dict(sizes[i::n_shards]) for i in range(min(n_shards, len(sizes))))
        frontiers = sc.union(
            [blocks.map(partial(forest_arrays.plant, shard)) for shard in shards]
        )
        node_seeds = {
            (airport, group): seeds
            for airport in airports
            for group, seeds in enumerate(root_seeds)
        }
        levels = {key: [] for key in node_seeds}
        cached = []
        for depth in range(self.depth + 1):
            cached.append(frontiers.persist(StorageLevel.MEMORY_AND_DISK))
            constraints = arrays.SplitConstraints(
                2 if depth < self.depth else math.inf, self.min_leaf_rows
            )
            histograms = frontiers.flatMap(
                partial(forest_arrays.sum_frontier, sc.broadcast(node_seeds))
            )
            best_splits = histograms.reduceByKey(
                arrays.add_up, histograms.getNumPartitions()
            ).mapValues(partial(forest_arrays.decide, constraints))
            splits = {}
            for key, parts in groupby(
                sorted(best_splits.collect()), lambda part: part[0][0]
            ):
                means, splits[key] = map(
                    np.concatenate, zip(*(part for _, part in parts))
                )
                levels[key].append((means, splits[key]))
                node_seeds[key] = forest_arrays.derive_child_seeds(
                    node_seeds[key][splits[key] > 0]
                )
            if len(cached) > 1:
                cached.pop(0).unpersist()
            if not any(level.any() for level in splits.values()):
                break
            frontiers = frontiers.map(
                partial(forest_arrays.advance, sc.broadcast(splits))
            )
        cached.pop().unpersist()
        return levels


def _replicate_blocks(
    dataset: TrainingDataset, airports: list[int], n_trees: int
) -> RDD:
    """Replicate each small airport's block in proportion to its row count, one copy per task."""
    blocks = dataset.one_block_each(airports)
    counts = {
        a: dataset.counts[a] for a in sorted(airports, key=dataset.counts.get)[::-1]
    }
    tasks_per_row = (
        _TASKS_PER_CORE * blocks.context.defaultParallelism / sum(counts.values())
    )
    replica_counts = [
        math.ceil(min(tasks_per_row * n, n_trees / _TREES_PER_GROVE))
        for n in counts.values()
    ]
    task_ids = dict(
        zip(counts, starmap(range, pairwise(accumulate(replica_counts, initial=0))))
    )
    replicas = blocks.flatMap(partial(forest_arrays.copy_to_lanes, task_ids))
    return replicas.partitionBy(sum(replica_counts), int).values()


def _flatten_trees(
    tree_groups: list[list[Level]], n_airports: int
) -> dict[str, np.ndarray]:
    """Flatten trees into node arrays ordered by airport. A right child follows its left sibling."""
    roots, nodes, offset = [], [], 0
    for levels in tree_groups:
        roots.append(offset + np.arange(len(levels[0][1])))
        for means, splits in levels:
            offset += len(splits)
            values = np.zeros(len(splits))
            values[splits == 0] = means
            nodes.append(
                (splits, offset + 2 * np.cumsum(splits > 0, dtype=np.int32) - 2, values)
            )
    columns = [
        np.concatenate(roots).reshape(n_airports, -1),
        *map(np.concatenate, zip(*nodes)),
    ]
    fields = zip(_ARRAY_TYPES.items(), columns)
    return {name: array.astype(dtype, copy=False) for (name, dtype), array in fields}


def _serialize_nodes(spark: SparkSession, nodes: dict[str, np.ndarray]) -> DataFrame:
    """Serialize node arrays to a table of binary chunks small enough to send with a task."""
    chunks = [
        pa.record_batch(
            {"name": [name], "offset": [i], "bytes": [data[i : i + _PIECE_BYTES]]}
        )
        for name, data in ((name, array.tobytes()) for name, array in nodes.items())
        for i in range(0, len(data), _PIECE_BYTES)
    ]
    return materialize(spark.createDataFrame(pa.Table.from_batches(chunks)))


def _deserialize_nodes(chunks_df: DataFrame) -> dict[str, np.ndarray]:
    return {
        name: np.frombuffer(
            b"".join(chunk.bytes for chunk in chunks), _ARRAY_TYPES[name]
        )
        for name, chunks in groupby(
            sorted(chunks_df.collect()), lambda chunk: chunk.name
        )
    }


def _slice_node_chunks(chunks_df: DataFrame, spans: list[list[int]]) -> DataFrame:
    """Slice the binary chunks to the [start, stop) node index ranges in `spans`."""
    item_sizes = {
        name: np.dtype(dtype).itemsize for name, dtype in _ARRAY_TYPES.items()
    }
    start, stop = (
        F.col("span")[i] * map_lookup(item_sizes, "name", "bigint") for i in (0, 1)
    )
    slice_start = F.greatest(start - F.col("offset"), F.lit(0))
    length = F.least(stop - F.col("offset"), F.length("bytes")) - slice_start
    sliced_bytes = F.substring(
        "bytes", (slice_start + 1).cast("int"), length.cast("int")
    )
    overlapping_df = chunks_df.withColumn("span", F.explode(F.lit(spans))).filter(
        length > 0
    )
    return overlapping_df.select(
        "name", F.col("offset") + slice_start, sliced_bytes.alias("bytes")
    )


def _load_airport_trees(
    batch_df: DataFrame, airport_mask: np.ndarray
) -> dict[str, np.ndarray]:
    """Load the trees of the airports selected by `airport_mask`, without collecting other nodes."""
    if airport_mask.all():
        nodes = _deserialize_nodes(batch_df)
        return arrays.link_trees(
            **nodes | {"roots": nodes["roots"].reshape(len(airport_mask), -1)}
        )
    roots = _deserialize_nodes(batch_df.filter("name = 'roots'"))["roots"].reshape(
        len(airport_mask), -1
    )
    spans = np.array(list(pairwise([*roots[:, 0].tolist(), np.iinfo(np.int32).max])))[
        airport_mask
    ]
    nodes = _deserialize_nodes(
        _slice_node_chunks(batch_df.filter("name != 'roots'"), spans.tolist())
    )
    starts = np.append(0, np.diff(spans).cumsum()[:-1])
    offsets = spans[:, 0] - starts
    sizes = np.diff(starts, append=len(nodes["splits"]))
    nodes["children"] = nodes["children"] - offsets.repeat(sizes)
    return arrays.link_trees(roots[airport_mask] - offsets[:, None], **nodes)


@dataclass(frozen=True)
class FittedForests:
    """Fitted forests for the encoder's airports, stored in `waves` as one table per tree batch.

    `pass_starts` holds the first batch index of each scoring pass, whose batches fit in one
    broadcast. If it is empty, each batch gets its own pass. If `served` is set, all other
    airports are treated as unfitted and their trees are not loaded.
    """

    kind: ClassVar[str] = "forests"

    encoder: Encoder
    trees: int
    waves: list[DataFrame]
    fits_one_broadcast: bool
    pass_starts: Sequence[int] = ()
    served: Sequence[str] | None = None

    def transform(self, df: DataFrame, wanted: Column | None = None) -> DataFrame:
        """Add `raw_prediction`, which is null for unfitted airports and rows not matching `wanted`.

        Forests too large for one broadcast are scored eagerly in multiple passes, so streaming
        queries can only use them inside `foreachBatch`.
        """
        encoded_df = with_encoded_features(self.encoder, df)
        if self.fits_one_broadcast:
            with _BROADCAST_LOCK:
                total = self._total(self._all_waves, wanted)
            return encoded_df.withColumn("raw_prediction", total / self.trees)
        if df.isStreaming:
            raise ForestTooLargeError(
                "apply forests of this size to a stream within foreachBatch"
            )

        indexed_df = materialize(
            encoded_df.withColumn("_scored_row", F.monotonically_increasing_id())
        )
        zero = F.lit(0.0) if wanted is None else F.when(wanted, 0.0)
        totals_df = indexed_df.select(
            "_scored_row", AIRPORT, "cells", zero.alias("total")
        )
        starts = self.pass_starts or range(len(self.waves))
        for start, stop in pairwise([*starts, len(self.waves)]):
            with _BROADCAST_LOCK:
                broadcast_trees = self._broadcast(self.waves[start:stop])
                pass_total = self._total(broadcast_trees, F.isnotnull("total"))
                totals_df = materialize(
                    totals_df.withColumn("total", F.col("total") + pass_total)
                )
                broadcast_trees.destroy()
        predictions_df = totals_df.selectExpr(
            "_scored_row", f"total / {self.trees} AS raw_prediction"
        )
        return indexed_df.join(predictions_df, "_scored_row").drop("_scored_row")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder and tree batches to a new directory."""
        self.encoder.save(spark, files.join(path, "encoder"))
        settings = {"trees": self.trees, "fits_one_broadcast": self.fits_one_broadcast}
        settings["pass_starts"] = list(self.pass_starts)
        tables = {f"wave_{i}": batch_df for i, batch_df in enumerate(self.waves)}
        save_artifact(spark, path, settings, **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedForests:
        """Load saved forests from `path`."""
        encoder = Encoder.load(spark, files.join(path, "encoder"))
        settings, tables = load_artifact(spark, path)
        return cls(encoder, waves=list(tables.values()), **settings)

    @property
    def _airports(self) -> list[str]:
        return sorted(
            a for a in self.encoder.sizes if self.served is None or a in self.served
        )

    def _total(self, broadcast_trees: Broadcast, wanted: Column | None) -> Column:
        sum_leaves = arrays.leaf_total
        airports = self._airports
        return apply_scoring_kernel(
            lambda *batch: sum_leaves(broadcast_trees.value, *batch), airports, wanted
        )

    def _broadcast(self, batch_dfs: Sequence[DataFrame]) -> Broadcast:
        airport_mask = np.isin(sorted(self.encoder.sizes), self._airports)
        nodes = [
            _load_airport_trees(df, airport_mask)
            for df in batch_dfs
            if airport_mask.any()
        ]
        return SparkContext.getOrCreate().broadcast(nodes)

    @cached_property
    def _all_waves(self) -> Broadcast:
        return self._broadcast(self.waves)
