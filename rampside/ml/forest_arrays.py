"""Executor-side NumPy kernels that train an airport's forest in small tree groups ("groves")."""

import sys
from collections.abc import Callable, Iterator
from itertools import zip_longest

import numpy as np
from pyspark import Broadcast, cloudpickle

from rampside.ml.tree_arrays import (
    COLUMN_SHIFT,
    NODE_SHIFT,
    PAIRS_PER_STEP,
    Block,
    Histogram,
    SplitConstraints,
    find_best_splits,
    make_histogram_builder,
    get_split_code_ranges,
    is_drawn,
    make_split_evaluator,
    hash32,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODES_PER_REDUCER = 1 << 14
_PAIRS_GROWN_AT_ONCE = 1 << 17
_MAX_KEPT_SUMS = 1 << 22

# One level of an airport's tree group: the mean target of each leaf and the split of each node.
Level = tuple[np.ndarray, np.ndarray]
# A block and, for each tree group, the current level's node IDs indexed by (tree, row). Rows that
# have reached a leaf get a sentinel ID one past the level's last node.
Frontier = tuple[Block, dict[int, np.ndarray]]
# A replica of an airport's only block, and the slice of a batch's tree groups to train on it.
TreeTask = tuple[Block, slice]


def plant(grove_sizes: dict[int, int], block: Block) -> Frontier:
    """Initialize the frontier by assigning every row to the root of each tree in each group."""
    return block, {
        group: np.arange(size, dtype=np.uint8)[:, None].repeat(
            len(block["target"]), axis=1
        )
        for group, size in grove_sizes.items()
    }


def derive_child_seeds(lots: np.ndarray) -> np.ndarray:
    """Derive the left and right child seeds from each parent seed in `lots`."""
    return hash32((2 * lots.astype(np.int64)[:, None] + [0, 1]).ravel())


def _batch_nodes(nodes: np.ndarray) -> Iterator[np.ndarray]:
    batch_size = max(1, PAIRS_PER_STEP // nodes.shape[1])
    return (
        nodes[start : start + batch_size] for start in range(0, len(nodes), batch_size)
    )


def sum_frontier(
    lots: Broadcast, frontier: Frontier
) -> Iterator[tuple[tuple, Histogram]]:
    """Yield the frontier's histograms, keyed by airport, tree group and node range."""
    block, nodes_by_group = frontier
    build_histogram = make_histogram_builder(block, block["weight"] * block["target"])
    for group, nodes in nodes_by_group.items():
        key = block["airport"], group
        partials = (
            build_histogram(batch, lots.value[key]) for batch in _batch_nodes(nodes)
        )
        histogram = list(map(np.concatenate, zip(*partials)))
        buckets = (histogram[0] >> NODE_SHIFT) // _NODES_PER_REDUCER
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        parts = zip(*(np.split(array, starts[1:]) for array in histogram))
        yield from (
            ((key, bucket), part)
            for bucket, part in zip(buckets[starts].tolist(), parts)
        )


def decide(rules: SplitConstraints, sums: Histogram) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's mean target and each node's best split from the merged histogram."""
    _, splits, counts, target_sums = find_best_splits(sums, rules)
    return target_sums[splits == 0, 0] / counts[splits == 0, 0], splits


def advance(level: Broadcast, frontier: Frontier) -> Frontier:
    """Route rows to the next level, where the k-th split node has children 2k and 2k + 1."""
    (block, nodes_by_group), next_nodes = frontier, {}
    for group, nodes in nodes_by_group.items():
        splits = np.append(level.value[block["airport"], group], 0)
        if n_children := 2 * np.count_nonzero(splits):
            left = np.where(splits, 2 * np.cumsum(splits > 0) - 2, n_children)
            left, is_right = left.astype(
                np.min_scalar_type(n_children)
            ), make_split_evaluator(block, splits)
            batches = (batch.astype(np.intp) for batch in _batch_nodes(nodes))
            next_nodes[group] = np.vstack(
                [left.take(batch) + is_right(batch) for batch in batches]
            )
    return block, next_nodes


def _route_rows(
    block: Block, row_slots: np.ndarray, splits: np.ndarray, move_left: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (tree, row indices) for rows their slot's split sends right, or left if `move_left`."""
    codes = block["codes"]
    lower, width = (
        array.astype(codes.dtype) for array in get_split_code_ranges(block, splits)
    )
    # Codes are unsigned, so the complement of a range is another range that wraps around.
    lower = np.where(move_left, lower + width, lower)
    width = np.where(move_left, -width, width)
    offsets = (
        np.maximum((splits >> COLUMN_SHIFT) - 1, 0).astype(np.intp) * codes.shape[1]
    )
    for start in range(0, codes.shape[1], PAIRS_PER_STEP):
        batch = row_slots[:, start : start + PAIRS_PER_STEP]
        row_ids = np.arange(start, start + batch.shape[1])
        for tree, slots in enumerate(batch):
            mask = codes.take(offsets.take(slots) + row_ids) - lower.take(
                slots
            ) < width.take(slots)
            yield tree, mask.nonzero()[0] + start


def _make_tree_builder(
    rules: SplitConstraints, depth: int, block: Block
) -> Callable[[np.ndarray], Iterator[Level]]:
    """Return a function that takes root seeds and yields the levels of trees fit on the block.

    Uses histogram subtraction. Each node has a slot in a histogram cache. The larger child reuses
    its parent's slot and subtracts the smaller child's histogram, so only the smaller child's rows
    are aggregated. Once the cache is full, each remaining level aggregates all rows.
    """
    codes = block["codes"]
    bins = np.append(0, block["cells"])
    row_stats = block["weight"] * (1 + 1j * block["target"])
    cache = np.empty((_MAX_KEPT_SUMS // len(bins), len(bins)), complex)
    root_histogram = np.zeros(len(bins), complex)
    build_histogram = make_histogram_builder(block, row_stats.imag)
    for column in codes:
        np.add.at(root_histogram[1:], column, row_stats)
    min_rows = max(rules.min_split_rows, 2 * rules.min_leaf_rows)

    def get_cached_histogram(
        node_slots: np.ndarray, lots: np.ndarray, totals: np.ndarray
    ) -> Histogram:
        cache[node_slots, 0] = totals
        is_sampled = np.ones((len(node_slots), len(bins)), bool)
        is_sampled[:, 1:] = is_drawn(block["lots"], lots[:, None], block["odds"])
        node, code = np.divmod(np.flatnonzero(is_sampled), len(bins))
        sums = cache.take(node_slots.take(node) * len(bins) + code)
        nonempty = np.flatnonzero(sums.real > 0)
        keys = (node << NODE_SHIFT | bins.take(code)).take(nonempty)
        sums = sums.take(nonempty)
        return keys, sums.real, sums.imag

    def reassign_rows(
        row_slots: np.ndarray,
        moved_rows: list[tuple],
        old_slots: np.ndarray,
        new_slots: np.ndarray,
    ) -> None:
        row_ids = np.concatenate([ids for _, ids in moved_rows])
        flat_indices = np.concatenate(
            [ids + tree * len(row_stats) for tree, ids in moved_rows]
        )
        slot_map = np.empty(new_slots[0], np.intp)
        slot_map[old_slots] = new_slots
        row_slots.put(
            flat_indices, dest_slots := slot_map.take(row_slots.take(flat_indices))
        )
        if new_slots[-1] < len(cache):
            child_histograms = cache[new_slots[0] : new_slots[-1] + 1]
            offsets = dest_slots * len(bins) + 1
            child_histograms[:], values = 0, row_stats.take(row_ids)
            for column in codes:
                np.add.at(cache.ravel(), offsets + column.take(row_ids), values)
            cache[old_slots] -= child_histograms

    def build_trees(lots: np.ndarray) -> Iterator[Level]:
        n_slots = len(lots)
        node_slots = np.arange(len(lots))
        totals = np.full(len(lots), row_stats.sum())
        row_slots, cache[:n_slots] = (
            node_slots[:, None].repeat(len(row_stats), axis=1),
            root_histogram,
        )
        for remaining_depth in range(depth, -1, -1):
            splits = np.zeros(len(lots), np.int32)
            candidates = np.flatnonzero(
                (totals.real >= min_rows) & (remaining_depth > 0)
            )
            if len(candidates):
                if n_slots <= len(cache):
                    histogram = get_cached_histogram(
                        node_slots[candidates], lots[candidates], totals[candidates]
                    )
                else:
                    slot_to_node = np.full(n_slots, len(candidates))
                    slot_to_node[node_slots[candidates]] = np.arange(len(candidates))
                    histogram = build_histogram(
                        slot_to_node.take(row_slots), lots[candidates]
                    )
                _, splits[candidates], counts, target_sums = find_best_splits(
                    histogram, rules
                )
            yield totals.imag[splits == 0] / totals.real[splits == 0], splits
            if not splits.any():
                return

            parents = np.flatnonzero(splits)
            child_totals = (counts + 1j * target_sums)[splits[candidates] > 0]
            old_slots = node_slots[parents]
            new_slots = n_slots + np.arange(len(parents))
            slot_splits = np.zeros(n_slots, np.int32)
            move_left = np.zeros(n_slots, bool)
            slot_splits[old_slots], move_left[old_slots] = (
                splits[parents],
                child_totals.real[:, 0] < child_totals.real[:, 1],
            )
            if remaining_depth > 1:
                reassign_rows(
                    row_slots,
                    list(_route_rows(block, row_slots, slot_splits, move_left)),
                    old_slots,
                    new_slots,
                )
            node_slots = np.where(
                move_left[old_slots], [new_slots, old_slots], [old_slots, new_slots]
            ).T.ravel()
            n_slots = n_slots + len(new_slots)
            lots = derive_child_seeds(lots[parents])
            totals = child_totals.ravel()

    return build_trees


def copy_to_lanes(tasks: dict[int, range], block: Block) -> list[tuple[int, TreeTask]]:
    """Replicate the block for each task assigned to its airport, keyed by task ID."""
    task_ids = tasks[block["airport"]]
    return [
        (task_id, (block, slice(i, None, len(task_ids))))
        for i, task_id in enumerate(task_ids)
    ]


def grow_alone(
    rules: SplitConstraints, depth: int, groves: list[np.ndarray], lane: TreeTask
) -> Iterator[tuple[tuple[int, int], list[Level]]]:
    """Train one task's tree groups locally and yield their levels, keyed by (airport, group).

    `groves` holds each group's root seeds; `lane` holds the block and the slice of groups to train.
    """
    block, group_slice = lane
    build_trees = _make_tree_builder(rules, depth, block)
    batch_size = max(1, _PAIRS_GROWN_AT_ONCE // len(block["target"]))
    for group, seeds in list(enumerate(groves))[group_slice]:
        # All batches share one histogram cache, so each must finish before the next starts.
        batch_levels = [
            list(build_trees(batch))
            for batch in np.array_split(seeds, -(-len(seeds) // batch_size))
        ]
        levels = (zip(*filter(None, parts)) for parts in zip_longest(*batch_levels))
        yield (block["airport"], group), [
            tuple(map(np.concatenate, level)) for level in levels
        ]
