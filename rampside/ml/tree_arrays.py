"""NumPy kernels used by tasks and their coordinator to train and score regression trees.

A row is encoded as one *cell* per numeric feature and per one-hot block, regardless of
cardinality. A cell packs its 1-based column index into the high bits and the numeric bin or
indicator slot into the low bits. Splits use the same encoding: a row goes right if it has that
indicator, or at least that bin. Cell 0 represents a node's totals and, as a split, sends every
row left.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMN_SHIFT = 26
ORDERED_SPLIT_FLAG = 1 << 25
ZERO_BIN = 1 << 16
NODE_SHIFT = 32
# Fixed-point scale for seconds, so that sums are exact and independent of row order.
TICKS_PER_SECOND = 1 << 16
# Number of (row, tree) pairs that fit in the CPU cache.
PAIRS_PER_STEP = 1 << 15

_MAX_TABLE_SIZE = 1 << 23
_WORDS_PER_WALK, _ROOT_WORDS_PER_WALK = 32, 1024

# Sorted, distinct (node, cell) keys, with the row count and gradient sum for each.
Histogram = tuple[np.ndarray, np.ndarray, np.ndarray]
# A batch of training rows for one `airport`, with their `weight` and `target`. `codes` has shape
# (column, row) and indexes the sorted, distinct `cells`. For per-node feature subsampling, `lots`
# holds each cell's feature hash and `odds` the sampling probability scaled to uint32.
Block = dict[str, np.ndarray]


class SplitConstraints(NamedTuple):
    """Minimum row counts for a node to be split and for each resulting child."""

    min_split_rows: int
    min_leaf_rows: int


def hash32(values: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each integer."""
    values = (values.astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    return ((values ^ values >> 29) * 0xBF58476D1CE4E5B9 >> 32).astype(np.uint32)


def to_matrix(cells: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a (row, column) matrix."""
    return cells.flatten().to_numpy().reshape(len(cells), -1)


def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to one binary value to avoid per-row transfer overhead into Python."""
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write(batch)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def unpack_blocks(
    shares: np.ndarray, packed: Iterable[tuple[bytes]]
) -> Iterator[Block]:
    """Deserialize a partition into one block per airport.

    `shares` holds each airport's per-node feature sampling probability.
    """
    batches = [pa.ipc.open_stream(payload).read_next_batch() for (payload,) in packed]
    if not batches:
        return
    batch = pa.concat_batches(batches)
    airports, weight, target = (
        batch[name].to_numpy() for name in ("airport", "weight", "target")
    )
    for airport in np.unique(airports).tolist():
        mask = airports == airport
        cells, codes = np.unique(to_matrix(batch["cells"])[mask].T, return_inverse=True)
        yield {
            "airport": airport,
            "weight": weight[mask],
            "target": target[mask],
            "cells": cells,
            "codes": codes.reshape(-1, mask.sum()).astype(
                np.min_scalar_type(len(cells))
            ),
            "lots": hash32(
                np.where(cells & ORDERED_SPLIT_FLAG, cells >> COLUMN_SHIFT, cells)
            ),
            "odds": np.uint32(shares[airport] * np.iinfo(np.uint32).max),
        }


def get_split_code_ranges(
    block: Block, splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of the range of block codes that each split sends right."""
    last = np.where(
        splits & ORDERED_SPLIT_FLAG, splits | (1 << COLUMN_SHIFT) - 1, splits
    )
    first = np.searchsorted(block["cells"], splits)
    return first, np.searchsorted(block["cells"], last, side="right") - first


def make_split_evaluator(
    block: Block, splits: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping a (tree, row) array of nodes to whether each row goes right."""
    codes = block["codes"]
    first, count = (
        array.astype(codes.dtype) for array in get_split_code_ranges(block, splits)
    )
    rows = np.arange(codes.shape[1])
    offsets = np.maximum((splits >> COLUMN_SHIFT) - 1, 0).astype(np.intp) * len(rows)
    # Codes are unsigned, so a code below the range wraps around and fails the upper bound check.
    return lambda nodes: codes.take(offsets.take(nodes) + rows) - first.take(
        nodes
    ) < count.take(nodes)


def is_drawn(
    cell_lots: np.ndarray, node_lots: np.ndarray, odds: np.uint32
) -> np.ndarray:
    """Return whether each node samples the corresponding cell's feature, given their hashes."""
    return (cell_lots ^ node_lots) * np.uint32(0x9E3779B1) <= odds


def add_up(*parts: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Merge partial histograms by summing their values per key."""
    if len(parts) == 1:
        return parts[0]
    keys, *sums = map(np.concatenate, zip(*parts))
    order = keys.argsort(kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[starts]], *(
        np.add.reduceat(values[order], starts) for values in sums
    )


def _sum_by_key(
    parts: list[tuple[np.ndarray, np.ndarray]], key_bound: int
) -> tuple[np.ndarray, ...]:
    """Sum complex values by key, dropping zero-weight keys. Keys must be below `key_bound`."""
    if key_bound > _MAX_TABLE_SIZE:
        unique_keys = np.unique(np.concatenate([keys for keys, _ in parts]))
        get_positions = unique_keys.searchsorted
    else:
        seen = np.zeros(key_bound, bool)
        positions = np.empty(key_bound, np.intp)
        for keys, _ in parts:
            seen[keys] = True
        unique_keys = np.flatnonzero(seen)
        get_positions = positions.take
        positions[unique_keys] = np.arange(len(unique_keys))
    sums = np.zeros(len(unique_keys), complex)
    for keys, values in parts:
        np.add.at(sums, get_positions(keys), values)
    return unique_keys[sums.real > 0], sums[sums.real > 0]


def make_histogram_builder(
    block: Block, gradient: np.ndarray
) -> Callable[..., Histogram]:
    """Return a function that aggregates the block's rows per node, overall and by sampled feature.

    It takes a (tree, row) array of nodes and the node hashes. Nodes past the end of the hash
    array are skipped.
    """
    cells = block["cells"]
    codes = block["codes"]
    threshold = block["odds"]
    stride = len(cells) + 1
    # Pack weight and gradient into a complex number to accumulate both in one operation.
    row_stats = block["weight"] + 1j * gradient
    is_numeric = cells[codes[:, 0]] & ORDERED_SPLIT_FLAG > 0
    numeric_hashes = block["lots"][codes[is_numeric, 0]]
    numeric_codes = codes[is_numeric]
    indicator_hashes = block["lots"].take(codes[~is_numeric])
    indicator_codes = codes[~is_numeric]

    @cache
    def tile_for_trees(trees: int) -> list[np.ndarray]:
        return [
            np.tile(array, trees)
            for array in (row_stats, numeric_codes, indicator_codes)
        ]

    def iter_sampled_codes(
        nodes: np.ndarray, node_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (row indices, nodes, codes) for the features that each node samples."""
        _, numeric_codes, indicator_codes = tile_for_trees(len(nodes))
        row_node_hashes = node_hashes.take(nodes)
        for column, column_hashes in zip(indicator_codes, indicator_hashes):
            rows = np.flatnonzero(is_drawn(column_hashes, row_node_hashes, threshold))
            yield rows, nodes.take(rows), column.take(rows)
        # A numeric feature is sampled for all of a node's rows, so iterate directly over each
        # node's sampled features by rank.
        is_sampled = is_drawn(numeric_hashes, node_hashes[:, None], threshold)
        is_sampled[-1] = False
        counts = is_sampled.sum(axis=1)
        offsets = np.argsort(~is_sampled, axis=1).T * nodes.size
        rows, row_nodes = None, nodes.ravel()
        for rank in range(counts.max()):
            active = np.flatnonzero((counts > rank).take(row_nodes))
            rows = rows.take(active) if rank else active
            row_nodes = row_nodes.take(active)
            yield rows, row_nodes, numeric_codes.take(
                offsets[rank].take(row_nodes) + rows
            )

    def build_histogram(nodes: np.ndarray, node_lots: np.ndarray) -> Histogram:
        min_node = int(nodes.min())
        if min_node >= len(node_lots):
            return np.zeros(0, np.int64), np.zeros(0), np.zeros(0)
        # Route skipped rows to a sentinel node after the last real one.
        sentinel = int((nodes * (nodes < len(node_lots))).max()) + 1 - min_node
        nodes = (nodes - min_node).clip(max=sentinel).astype(np.intp)
        values = tile_for_trees(len(nodes))[0]
        totals = np.zeros(sentinel + 1, complex)
        np.add.at(totals, nodes.ravel(), values)
        parts = [(np.arange(sentinel + 1) * stride, totals)] + [
            (row_nodes * stride + 1 + code, values.take(rows))
            for rows, row_nodes, code in iter_sampled_codes(
                nodes, np.resize(node_lots[min_node:], sentinel + 1)
            )
        ]
        keys, sums = _sum_by_key(parts, (sentinel + 1) * stride)
        node, code = np.divmod(keys[keys < sentinel * stride], stride)
        keys = node + min_node << NODE_SHIFT | np.append(0, cells)[code]
        sums = sums[: len(node)]
        return keys, sums.real, sums.imag

    return build_histogram


def find_best_splits(
    histogram: Histogram, rules: SplitConstraints
) -> tuple[np.ndarray, ...]:
    """Find the split that most reduces the gradient variance at each node.

    Return the nodes, their splits, and the child row counts and gradient sums. The last two
    arrays have shape (node, side).
    """
    keys, row_counts, gradient = histogram
    cells = keys.astype(np.int32)
    columns = keys >> COLUMN_SHIFT
    node_starts = np.flatnonzero(cells == 0)
    node_sizes = np.diff(node_starts, append=len(keys))
    column_ends = np.append(np.flatnonzero(columns[1:] != columns[:-1]), len(keys) - 1)
    column_sizes = np.diff(column_ends, prepend=-1)
    is_numeric = cells & ORDERED_SPLIT_FLAG > 0

    def sum_by_side(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cumulative = values.cumsum()
        right = values + is_numeric * (
            cumulative[column_ends].repeat(column_sizes) - cumulative
        )
        right[node_starts] = 0
        return values[node_starts].repeat(node_sizes) - right, right

    (n_left, n_right), (left_sum, right_sum) = sum_by_side(row_counts), sum_by_side(
        gradient
    )
    is_valid = np.minimum(n_left, n_right) >= max(rules.min_leaf_rows, 1)
    is_valid &= (n_left + n_right >= rules.min_split_rows) & (
        cells & ORDERED_SPLIT_FLAG - 1 > 0
    )
    mean_diff = right_sum / np.maximum(n_right, 1) - left_sum / np.maximum(n_left, 1)
    gain = is_valid * mean_diff**2 * (n_left * n_right) / (n_left + n_right)
    best = np.flatnonzero(
        gain == np.maximum.reduceat(gain, node_starts).repeat(node_sizes)
    )
    best = best[np.searchsorted(best, node_starts)]
    return (
        keys[node_starts] >> NODE_SHIFT,
        cells[best],
        np.column_stack([n_left[best], n_right[best]]),
        np.column_stack([left_sum[best], right_sum[best]]),
    )


def link_trees(
    roots: np.ndarray, splits: np.ndarray, children: np.ndarray, values: np.ndarray
) -> dict[str, np.ndarray]:
    """Pack trees for traversal. `roots` has shape (airport, tree); other inputs are per node.

    A node's link packs its left child (the right child is the next node) and the index of its
    split in the distinct `tests`. A leaf links to itself and uses test 0, which no row passes.
    """
    tests = np.union1d(np.unique(splits), np.int32(0))
    links = np.arange(len(splits))
    np.copyto(links, children, where=splits > 0)
    for start in range(0, len(splits), PAIRS_PER_STEP):
        chunk = slice(start, start + PAIRS_PER_STEP)
        links[chunk] = links[chunk] << NODE_SHIFT | np.searchsorted(
            tests, splits[chunk]
        )
    return {"roots": roots, "tests": tests, "links": links, "values": values}


def _evaluate_split_bitmaps(tests: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return a bitmap of the rows that pass each of the sorted `tests`, at 64 rows per word."""
    passes = np.zeros((len(tests), -(-len(cells) // 64) * 64), bool)
    starts = np.searchsorted(tests >> COLUMN_SHIFT, np.arange(cells.shape[1] + 1) + 1)
    for column, start, stop in zip(cells.T.copy(), starts, starts[1:]):
        if start < stop:
            compare = (
                np.greater_equal if tests[start] & ORDERED_SPLIT_FLAG else np.equal
            )
            compare(
                column, tests[start:stop, None], out=passes[start:stop, : len(cells)]
            )
    return np.packbits(passes, axis=1, bitorder="little").view("<u8")


def _walk(
    links: np.ndarray, roots: np.ndarray, split_bitmaps: np.ndarray
) -> np.ndarray:
    """Traverse the trees and return the leaves reached, with shape (tree, row).

    `split_bitmaps` holds a bitmap of passing rows per test. Traversal is breadth-first and
    partitions a bitmap of rows at each split, so a node is visited once for all rows reaching it.
    """
    nodes = roots
    trees = np.arange(len(roots))
    leaf_batches = []
    row_bitmaps = np.full((len(roots), split_bitmaps.shape[1]), ~np.uint64(0))
    active = trees
    while len(nodes):
        node_links = links.take(nodes)
        tests = node_links & (1 << NODE_SHIFT) - 1
        (leaves,), (internal,) = (tests == 0).nonzero(), (tests > 0).nonzero()
        leaf_batches.append(
            (trees[leaves], nodes[leaves], row_bitmaps.take(active[leaves], axis=0))
        )
        parent_bitmaps = row_bitmaps.take(active[internal], axis=0)
        row_bitmaps = np.empty((2 * len(internal), split_bitmaps.shape[1]), np.uint64)
        right_bitmaps = np.bitwise_and(
            parent_bitmaps,
            split_bitmaps.take(tests[internal], axis=0),
            row_bitmaps[len(internal) :],
        )
        np.bitwise_xor(parent_bitmaps, right_bitmaps, row_bitmaps[: len(internal)])
        (active,) = (np.bitwise_or.reduce(row_bitmaps, axis=1) > 0).nonzero()
        left_children = node_links[internal] >> NODE_SHIFT
        nodes = np.concatenate([left_children, left_children + 1])[active]
        trees = trees[internal].take(active, mode="wrap")
    return _decode_leaf_bitmaps(leaf_batches, len(roots))


def _decode_leaf_bitmaps(
    leaf_batches: list[tuple[np.ndarray, ...]], n_trees: int
) -> np.ndarray:
    """Decode batches of (trees, leaves, row bitmaps) into a (tree, row) array of leaves."""
    trees, nodes, bitmaps = zip(*leaf_batches)
    trees = np.concatenate(trees)
    nodes = np.concatenate(nodes)
    counts = np.bincount(trees)
    order = trees.argsort(kind="stable")
    tree_offsets = counts.cumsum() - counts
    ranks = np.empty(len(trees), np.intp)
    ranks[order] = np.arange(len(trees)) - tree_offsets.repeat(counts)
    by_rank = np.zeros((counts.max(), n_trees, bitmaps[0].shape[1]), np.uint64)
    start = 0
    for batch in bitmaps:
        batch_slice = slice(start, start + len(batch))
        start = start + len(batch)
        by_rank[ranks[batch_slice], trees[batch_slice]] = batch

    # Recover each row's leaf rank bit by bit, ORing the upper half of the ranks into the lower.
    row_ranks = np.zeros(
        (n_trees, 64 * by_rank.shape[2]), np.min_scalar_type(len(by_rank))
    )
    for bit in reversed(range((len(by_rank) - 1).bit_length())):
        by_rank, upper = by_rank[: 1 << bit], by_rank[1 << bit :]
        by_rank[: len(upper)] |= upper
        is_set = np.bitwise_or.reduce(upper).view(np.uint8)
        row_ranks += row_ranks
        row_ranks += np.unpackbits(is_set, axis=1, bitorder="little")
    return nodes[order].take(tree_offsets[:, None] + row_ranks)


def iter_leaf_values(
    trees: dict[str, np.ndarray], airport: int, cells: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the airport's per-tree predictions in batches of (row slice, tree slice, values)."""
    roots = trees["roots"][airport].astype(np.intp)
    tests = trees["tests"]
    rows_per_batch = 64 * np.clip(
        _MAX_TABLE_SIZE // 64 // len(tests), 1, _WORDS_PER_WALK
    )
    for row_start in range(0, len(cells), rows_per_batch):
        row_slice = slice(row_start, row_start + rows_per_batch)
        split_bitmaps = _evaluate_split_bitmaps(tests, cells[row_slice])
        trees_per_batch = _ROOT_WORDS_PER_WALK // split_bitmaps.shape[1]
        for tree_start in range(0, len(roots), trees_per_batch):
            tree_slice = slice(tree_start, tree_start + trees_per_batch)
            values = trees["values"].take(
                _walk(trees["links"], roots[tree_slice], split_bitmaps)
            )
            yield row_slice, tree_slice, values[:, : len(cells[row_slice])].T


def leaf_total(
    groups: list[dict[str, np.ndarray]], airport: int, cells: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf values over the airport's trees in all groups."""
    total = np.zeros(len(cells))
    for trees in groups:
        for row_slice, _, values in iter_leaf_values(trees, airport, cells):
            # Accumulate one tree at a time so that a row's total is independent of batch size.
            for tree_values in values.T:
                total[row_slice] += tree_values
    return total


def _get_full_tree_leaf_indices(split_bitmaps: np.ndarray) -> np.ndarray:
    """Map (tree, node, word) split bitmaps to a (tree, row) array of left-to-right leaf indices."""
    n_trees, n_internal, n_words = split_bitmaps.shape
    leaves = np.zeros((n_trees, 64 * n_words), np.min_scalar_type(n_internal))
    decisions = []
    for level in range(n_internal.bit_length()):
        right = split_bitmaps[:, (1 << level) - 1 : (2 << level) - 1]
        # Each earlier branch decision halves the row's candidate nodes at this level.
        for decision in reversed(decisions):
            right = right[:, ::2] & ~decision | right[:, 1::2] & decision
        decisions.append(right)
        leaves += leaves
        leaves += np.unpackbits(
            right[:, 0].copy().view(np.uint8), axis=1, bitorder="little"
        )
    return leaves


def full_tree_total(
    splits: np.ndarray, values: np.ndarray, airport: int, cells: np.ndarray
) -> np.ndarray:
    """Compute `leaf_total` for full binary trees stored as (airport, tree, node) arrays.

    These trees are shallow, so every split is evaluated, 64 rows at a time, without traversal.
    """
    n_internal = splits.shape[2] // 2
    is_nonzero = values[airport].any(axis=1)
    splits = splits[airport, is_nonzero, :n_internal]
    values = values[airport, is_nonzero, n_internal:]
    tests = np.union1d(splits, np.int32(0))
    total = np.zeros(len(cells))
    test_indices = np.searchsorted(tests, splits)
    rows_per_batch = 64 * np.clip(
        _MAX_TABLE_SIZE // 64 // len(tests), 1, PAIRS_PER_STEP // 64
    )
    for row_start in range(0, len(cells), rows_per_batch):
        sums = total[row_start : row_start + rows_per_batch]
        split_bitmaps = _evaluate_split_bitmaps(
            tests, cells[row_start : row_start + rows_per_batch]
        )
        trees_per_batch = max(
            1, PAIRS_PER_STEP // (n_internal * split_bitmaps.shape[1])
        )
        for tree_start in range(0, len(test_indices), trees_per_batch):
            leaves = _get_full_tree_leaf_indices(
                split_bitmaps[test_indices[tree_start : tree_start + trees_per_batch]]
            )
            for tree_values, tree_leaves in zip(
                values[tree_start:], leaves[:, : len(sums)]
            ):
                sums += tree_values.take(tree_leaves)
    return total


def score_distinct_rows(
    kernel: Callable[[int, np.ndarray], np.ndarray],
    airports: np.ndarray,
    cells: np.ndarray,
    predictions: np.ndarray,
) -> np.ndarray:
    """Fill `predictions` using `kernel(airport, cells)`.

    Duplicate rows are scored once, and rows with airport -1 are skipped.
    """
    for airport in np.unique(airports[airports >= 0]).tolist():
        airport_rows = np.flatnonzero(airports == airport)
        row_bytes = (
            cells[airport_rows].view(f"V{cells.shape[1] * cells.itemsize}").ravel()
        )
        _, first_indices, inverse = np.unique(
            row_bytes, return_index=True, return_inverse=True
        )
        # Preserve row order, since adjacent rows are often similar and share traversal paths.
        distinct_rows = airport_rows[np.sort(first_indices)]
        predictions[distinct_rows] = kernel(airport, cells[distinct_rows])
        predictions[airport_rows] = predictions[airport_rows[first_indices[inverse]]]
    return predictions
