"""NumPy kernels for a boosting pass: aggregate block statistics and refit the draft trees.

Boosted trees are stored as full binary trees in two arrays, `splits` and `values`, each indexed by
tree and node. Node i has the children 2i + 1 and 2i + 2, and only leaves have values.
"""

import gc
import sys
import zlib
from collections.abc import Iterable, Iterator
from types import SimpleNamespace

import numpy as np
from pyspark import cloudpickle

from rampside.ml.tree_arrays import (
    COLUMN_SHIFT,
    NODE_SHIFT,
    ORDERED_SPLIT_FLAG,
    PAIRS_PER_STEP,
    TICKS_PER_SECOND,
    ZERO_BIN,
    Block,
    Histogram,
    add_up,
    find_best_splits,
    make_histogram_builder,
    get_split_code_ranges,
    is_drawn,
    make_split_evaluator,
    hash32,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESIDUAL_RESOLUTION = 64
_MAX_BITMAPS = 2000
_MAX_DENSE_SUMS = 1 << 17
_MAX_UNFROZEN_OBJECTS = 10_000
# Sending a smaller block to a Python worker stalls for 40 ms on a TCP delayed ACK.
_MIN_BLOCK_BYTES = 300_000

# The `BoostingParams` fields as a plain namespace, since executors may not have the class.
Settings = SimpleNamespace
Trees = tuple[np.ndarray, np.ndarray]
# An airport's speculative next trees: the index of the first, their provisional splits and values,
# and a mask of the open nodes, i.e. those whose statistics need to be aggregated.
DraftTrees = tuple[int, np.ndarray, np.ndarray, np.ndarray]
# Gradient histograms of the open internal nodes and, for quantile loss, leaf residual histograms.
NodeStats = tuple[Histogram, tuple[np.ndarray, ...]]


def _pack_bitmap(mask: np.ndarray) -> np.ndarray:
    packed = np.zeros(-(-len(mask) // 64) * 8, np.uint8)
    packed[: -(-len(mask) // 8)] = np.packbits(mask)
    return packed.view(np.uint64)


def prepare(settings: Settings, block: Block) -> Block:
    """Convert a block to the layout used by boosting passes.

    The quantile loss gradient is one bit per row. Unless there are too many cells, each gets a
    bitmap of the rows it routes right, so a pass counts 64 rows at a time. The weights are stored
    as bit planes; sorting rows by descending weight keeps the high-order planes short.
    """
    cells = block["cells"]
    if settings.quantile is not None and len(cells) <= _MAX_BITMAPS:
        order = np.argsort(-block["weight"], kind="stable")
        codes, weight, target = (
            block[n].take(order, -1) for n in ("codes", "weight", "target")
        )
        columns = (codes[column - 1] for column in cells >> COLUMN_SHIFT)
        bitmaps = [
            _pack_bitmap(
                column >= code if cells[code] & ORDERED_SPLIT_FLAG else column == code
            )
            for code, column in enumerate(columns)
        ]
        powers = (1 << bit for bit in range(int(weight[0]).bit_length()))
        bit_planes = [
            _pack_bitmap(weight[weight >= power] // power % 2 > 0) for power in powers
        ]
        block = {name: block[name] for name in block.keys() - {"codes"}}
        block |= {"weight": weight, "target": target, "digits": bit_planes}
        block["bitmaps"] = np.vstack([*bitmaps, np.zeros_like(bitmaps[0])])
    pad_bytes = _MIN_BLOCK_BYTES - sum(
        getattr(array, "nbytes", 0) for array in block.values()
    )
    return block | {"padding": np.zeros(max(pad_bytes, 0), np.uint8)}


def _compute_node_bitmaps(block: Block, splits: np.ndarray) -> np.ndarray:
    """Return bitmaps of the rows that reach each node, indexed by tree and node."""
    first_code, num_codes = get_split_code_ranges(block, splits)
    bitmap_idx = np.where(num_codes, first_code, -1)
    node_bitmaps = np.empty((*splits.shape, block["bitmaps"].shape[1]), np.uint64)
    node_bitmaps[:, 0] = _pack_bitmap(np.ones(len(block["target"]), bool))
    for level in range(splits.shape[1].bit_length() - 1):
        start, stop = (1 << level) - 1, (2 << level) - 1
        right = (
            node_bitmaps[:, start:stop] & block["bitmaps"][bitmap_idx[:, start:stop]]
        )
        node_bitmaps[:, stop : 2 * stop + 1 : 2] = node_bitmaps[:, start:stop] ^ right
        node_bitmaps[:, stop + 1 : 2 * stop + 1 : 2] = right
    return node_bitmaps


def _traverse_tree(block: Block, splits: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each row's node index at every level of one tree."""
    is_right = make_split_evaluator(block, splits)
    nodes = np.zeros(len(block["target"]), np.intp)
    for _ in range(len(splits).bit_length() - 1):
        yield nodes
        nodes = 2 * nodes + 1 + is_right(nodes)
    yield nodes


def _assign_leaves(
    block: Block, splits: np.ndarray, node_bitmaps: np.ndarray | None = None
) -> np.ndarray:
    """Return each row's leaf index in one tree, reusing `node_bitmaps` if provided."""
    if "bitmaps" not in block:
        *_, nodes = _traverse_tree(block, splits)
        return nodes
    node_bitmaps = (
        _compute_node_bitmaps(block, splits[None])[0]
        if node_bitmaps is None
        else node_bitmaps
    )
    nodes = np.zeros(len(block["target"]), np.min_scalar_type(len(splits)))
    for level in range(1, len(splits).bit_length()):
        right = np.bitwise_or.reduce(node_bitmaps[1 << level : (2 << level) - 1 : 2])
        nodes = (
            nodes + nodes + 1 + np.unpackbits(right.view(np.uint8), count=len(nodes))
        )
    return nodes.astype(np.intp)


def subtract_trees(trees: dict[int, Trees], block: Block) -> Block:
    """Return the block with its target replaced by the residuals of its airport's trees."""
    residual = block["target"].copy()
    for splits, values in zip(*trees.get(block["airport"], ())):
        if values.any():
            residual -= values.take(_assign_leaves(block, splits))
    return block | {"target": residual}


def _build_bitmap_histogram(
    block: Block,
    node_bitmaps: np.ndarray,
    positive: np.ndarray,
    is_open: np.ndarray,
    lots: np.ndarray,
) -> Histogram:
    """Build a histogram of weighted row counts and positive-residual counts for the open nodes.

    `positive` holds one bitmap per tree, marking the rows with a positive residual.
    `lots` holds the per-node hashes used for feature subsampling.
    """
    node_bitmaps = node_bitmaps.reshape(is_open.size, -1)
    nodes = np.flatnonzero(is_open)
    nodes = nodes[node_bitmaps[nodes].max(axis=1) > 0]
    masks = np.stack(
        [
            node_bitmaps[nodes],
            node_bitmaps[nodes] & positive[nodes // is_open.shape[1]],
        ],
        axis=1,
    )

    def weighted_popcount(words: np.ndarray) -> np.ndarray:
        popcounts = (
            np.bitwise_count(words[..., : len(plane)] & plane)
            for plane in block["digits"]
        )
        return sum(
            counts.sum(axis=2, dtype=np.uint32).T * 2.0**bit
            for bit, counts in enumerate(popcounts)
        )

    node_idx, code = np.nonzero(
        is_drawn(block["lots"], lots.take(nodes)[:, None], block["odds"])
    )
    sums = np.zeros((2, len(code)))
    batch_size = max(1, PAIRS_PER_STEP // (2 * node_bitmaps.shape[1]))
    for start in range(0, len(code), batch_size):
        batch = slice(start, start + batch_size)
        words = masks[node_idx[batch]]
        words &= block["bitmaps"][code[batch], None]
        sums[:, batch] = weighted_popcount(words)
    keys = nodes[node_idx] << NODE_SHIFT | block["cells"][code]
    # Numeric bin bitmaps are cumulative: each includes the higher bins.
    sums[:, :-1] -= sums[:, 1:] * (
        (np.diff(keys >> COLUMN_SHIFT) == 0) & (keys[1:] & ORDERED_SPLIT_FLAG > 0)
    )
    nonempty = sums[0] > 0
    return add_up(
        (nodes << NODE_SHIFT, *weighted_popcount(masks)),
        (keys[nonempty], *sums[:, nonempty]),
    )


def _build_gradient_histogram(
    block: Block,
    leaves: np.ndarray,
    gradient: np.ndarray,
    is_open: np.ndarray,
    lots: np.ndarray,
) -> Histogram:
    """Build a weight and gradient histogram for one tree's open nodes from the block's codes.

    If a dense node-by-cell table is small enough, rows are scanned only for the deepest open level.
    Each node above that level is computed as the sum of its children.
    """
    depth = len(is_open).bit_length() - 1
    width = len(block["cells"]) + 1
    max_open_level = int(np.flatnonzero(is_open)[-1] + 1).bit_length() - 1
    weight = block["weight"]
    num_nodes = (2 << max_open_level) - 1

    def get_ancestors(level: int) -> np.ndarray:
        return np.maximum((np.arange(1, len(is_open) + 1) >> depth - level) - 1, 0)

    if num_nodes * width > _MAX_DENSE_SUMS:
        build_histogram = make_histogram_builder(block, weight * gradient)
        node_slots = np.where(is_open, np.arange(len(lots)), len(lots))
        nodes_by_level = (
            node_slots[get_ancestors(level)].take(leaves)
            for level in range(max_open_level + 1)
        )
        return add_up(*(build_histogram(nodes[None], lots) for nodes in nodes_by_level))

    # Pack each row's weight and gradient into a complex number to accumulate both in one step.
    table = np.zeros((num_nodes, width), complex)
    row_stats = np.empty(len(weight), complex)
    row_stats.real, row_stats.imag = weight, weight * gradient
    offsets = (get_ancestors(max_open_level) * width + 1).take(leaves)
    for column_idx, column in enumerate(block["codes"]):
        np.add.at(table.ravel(), offsets + column, row_stats)
        if not column_idx:
            table[:, 0] = table.sum(axis=1)
    for level in reversed(range(max_open_level)):
        start, stop = (1 << level) - 1, (2 << level) - 1
        table[start:stop] = (
            table[stop : 2 * stop : 2] + table[stop + 1 : 2 * stop + 1 : 2]
        )
    mask = (table.real > 0) & is_open[:num_nodes, None]
    mask[:, 1:] &= is_drawn(block["lots"], lots[:num_nodes, None], block["odds"])
    node, code = np.nonzero(mask)
    keys = node << NODE_SHIFT | np.append(0, block["cells"])[code]
    return keys, table.real[mask], table.imag[mask]


def _count_residuals(
    leaves: np.ndarray, residual: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return weighted row counts by leaf and log-scale residual bin."""
    bins = np.copysign(
        np.log1p(np.abs(residual)) * _RESIDUAL_RESOLUTION, residual
    ).astype(np.intp)
    bins -= (min_bin := bins.min())
    bins += leaves * (num_bins := bins.max() + 1)
    counts = np.bincount(bins, weight)
    nonempty = np.flatnonzero(counts > 0)
    return (
        nonempty // num_bins << NODE_SHIFT | nonempty % num_bins + min_bin + ZERO_BIN,
        counts[nonempty],
    )


def _concat_tree_stats(
    parts: dict[int, tuple[np.ndarray, ...]], num_stats: int
) -> tuple[np.ndarray, ...]:
    """Concatenate per-tree statistics, offsetting each tree's node keys by its root index."""
    empty = np.zeros(0, np.int64), *np.zeros((num_stats, 0))
    shifted = (
        (keys + (root << NODE_SHIFT), *sums) for root, (keys, *sums) in parts.items()
    )
    return tuple(map(np.concatenate, zip(empty, *shifted)))


def compute_draft_stats(
    settings: Settings, drafts: DraftTrees, block: Block
) -> NodeStats:
    """Aggregate statistics for each draft's open nodes from the residuals of the preceding drafts.

    For quantile loss, the gradient indicates a positive residual, and leaves count residuals by bin.
    """
    (first_tree, splits, values, is_open), residual = drafts, block["target"]
    num_nodes = splits.shape[1]
    has_bitmaps = "bitmaps" in block
    node_hashes = hash32(
        ((settings.seed << 24) + first_tree) * num_nodes + np.arange(splits.size)
    )
    node_hashes = node_hashes.reshape(splits.shape)
    open_internal = is_open & (np.arange(num_nodes) < num_nodes // 2)
    node_bitmaps = (
        _compute_node_bitmaps(block, splits) if has_bitmaps else [None] * len(splits)
    )
    node_stats, leaf_stats, positive = {}, {}, []
    for i, root in enumerate(range(0, splits.size, num_nodes)):
        has_open_leaves = is_open[i, -1]
        has_values = values[i].any()
        if has_open_leaves or has_values or not has_bitmaps:
            leaves = _assign_leaves(block, splits[i], node_bitmaps[i])
        if has_bitmaps:
            positive.append(_pack_bitmap(residual > 0))
        elif open_internal[i].any():
            gradient = residual if settings.quantile is None else residual > 0
            node_stats[root] = _build_gradient_histogram(
                block, leaves, gradient, open_internal[i], node_hashes[i]
            )
        if has_open_leaves:
            leaf_stats[root] = _count_residuals(leaves, residual, block["weight"])
        if has_values:
            residual = residual - values[i].take(leaves)
    if has_bitmaps and open_internal.any():
        node_stats[0] = _build_bitmap_histogram(
            block, node_bitmaps, np.array(positive), open_internal, node_hashes
        )
    return _concat_tree_stats(node_stats, 2), _concat_tree_stats(leaf_stats, 1)


def _compute_leaf_quantiles(
    quantile: float, keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the non-empty leaves and the residual quantile of each."""
    starts = np.flatnonzero(np.diff(keys >> NODE_SHIFT, prepend=-1) > 0)
    cum_counts = counts.cumsum()
    ranks = np.ceil(quantile * np.add.reduceat(counts, starts))
    quantile_idx = np.searchsorted(
        cum_counts, cum_counts[starts] - counts[starts] + ranks
    )
    bins = keys[quantile_idx].astype(np.int32) - ZERO_BIN
    # Use the bin edge closest to zero so the estimate cannot overshoot the quantile.
    return keys[starts] >> NODE_SHIFT, np.sign(bins) * np.expm1(
        np.abs(bins) / _RESIDUAL_RESOLUTION
    )


def _estimate_quantiles(
    quantile: float, positive: np.ndarray, leaf_stats: tuple
) -> np.ndarray:
    """Estimate quantiles with a Newton step from each fraction of `positive` residuals.

    The slope comes from the residual histogram of the largest leaf in `leaf_stats`.
    """
    keys, counts = leaf_stats
    if not len(keys):
        return np.zeros(positive.shape)
    leaves = keys >> NODE_SHIFT
    bandwidth = min(quantile, 1 - quantile) / 8
    in_largest = leaves == np.bincount(leaves, counts).argmax()
    (_, low), (_, high) = (
        _compute_leaf_quantiles(quantile + shift, keys[in_largest], counts[in_largest])
        for shift in (-bandwidth, bandwidth)
    )
    return (positive + quantile - 1) * (high - low) / (2 * bandwidth)


def init_drafts(settings: Settings, count: int) -> DraftTrees:
    """Initialize the first `count` draft trees with no splits."""
    splits = np.zeros((count, 2 ** (settings.depth + 1) - 1), np.int32)
    return (
        0,
        splits,
        np.zeros(splits.shape),
        np.indices(splits.shape)[1] < splits.shape[1] // 2,
    )


def _refit_drafts(
    settings: Settings, drafts: DraftTrees, stats: NodeStats
) -> tuple[np.ndarray, ...]:
    """Return the refitted splits and values, and a mask of the nodes whose rows changed."""
    (_, old_splits, old_values, is_open), (node_stats, leaf_stats) = drafts, stats
    num_nodes = old_splits.shape[1]
    first_leaf = old_splits.shape[1] // 2
    splits = np.where(is_open, 0, old_splits)
    steps = np.zeros(old_splits.shape)
    if len(node_stats[0]):
        nodes, best_splits, counts, grad_sums = find_best_splits(node_stats, settings)
        splits.put(nodes, best_splits)
        if settings.quantile is None:
            thresholded = np.sign(grad_sums) * np.maximum(
                np.abs(grad_sums) - settings.l1, 0
            )
            child_steps = thresholded / np.maximum(counts, 1)
        else:
            child_steps = _estimate_quantiles(
                settings.quantile, grad_sums / np.maximum(counts, 1), leaf_stats
            )
        steps.put(
            (nodes + nodes % num_nodes)[:, None] + [1, 2],
            np.where(counts, child_steps, 0),
        )

    is_stale = np.zeros(old_splits.shape, bool)
    for level in range(settings.depth):
        parents, children = (
            slice((1 << depth) - 1, (2 << depth) - 1) for depth in (level, level + 1)
        )
        is_stale[:, children] = (is_stale | (splits != old_splits))[:, parents].repeat(
            2, axis=1
        )
        # When a node's statistics are stale, its own step is the best estimate for its children.
        parent_stale = is_stale[:, parents].repeat(2, axis=1)
        np.copyto(
            steps[:, children], steps[:, parents].repeat(2, axis=1), where=parent_stale
        )
    if len(leaf_stats[0]):
        leaves, quantiles = _compute_leaf_quantiles(settings.quantile, *leaf_stats)
        steps.put(
            leaves, np.where(is_stale.take(leaves), steps.take(leaves), quantiles)
        )
    has_stats = (
        is_open[:, first_leaf // 2 : first_leaf].repeat(2, axis=1)
        | is_open[:, first_leaf:]
    )
    values = old_values.copy()
    ticks = np.trunc(settings.rate * steps[:, first_leaf:] * TICKS_PER_SECOND)
    np.copyto(values[:, first_leaf:], ticks / TICKS_PER_SECOND, where=has_stats)
    return splits, values, is_stale


def update_drafts(
    settings: Settings, drafts: DraftTrees, stats: NodeStats
) -> tuple[DraftTrees, Trees]:
    """Refit the drafts; return the remaining ones, padded with new drafts, and the finished trees.

    A draft's residuals were exact if all preceding drafts are unchanged. It is then finished,
    unless its values depend on a node whose statistics are stale or were not aggregated.
    """
    first_tree, old_splits, old_values, was_open = drafts
    splits, values, is_stale = _refit_drafts(settings, drafts, stats)
    _, *empty_drafts = init_drafts(settings, len(splits))
    first_leaf = splits.shape[1] // 2
    is_open = empty_drafts[-1].copy()
    is_complete = is_stable = ~is_stale[:, :first_leaf].any(axis=1)
    if settings.quantile is not None:
        is_complete = was_open[:, -1] & ~is_stale.any(axis=1)
        is_open[:, first_leaf:] = is_stable[:, None]

    is_unchanged = is_complete & ((splits == old_splits) & (values == old_values)).all(
        axis=1
    )
    num_done = int(np.logical_and.accumulate(is_unchanged).sum())
    if num_done < len(splits):
        is_open[num_done, :first_leaf] = is_stale[num_done, :first_leaf]
        num_done += int(is_complete[num_done])
    if settings.quantile is not None and len(splits) > 1:
        # When passes are expensive, aggregate the next tree's leaves even if the work may be wasted.
        is_open[num_done : num_done + 1, first_leaf:] = True
    num_done = min(num_done, settings.trees - first_tree)
    pairs = zip((splits, values, is_open), empty_drafts)
    next_drafts = (np.vstack([old[num_done:], new[:num_done]]) for old, new in pairs)
    return (first_tree + num_done, *next_drafts), (splits[:num_done], values[:num_done])


def grow_alone(settings: Settings, block: Block) -> tuple[int, Trees]:
    """Train all trees locally for a single-block airport, which has no statistics to shuffle."""
    airport = block["airport"]
    drafts = init_drafts(settings, 1)
    finished = []
    while drafts[0] < settings.trees:
        drafts, trees = update_drafts(
            settings, drafts, compute_draft_stats(settings, drafts, block)
        )
        finished.append(trees)
        block = subtract_trees({airport: trees}, block)
    return airport, tuple(map(np.vstack, zip(*finished)))


def _compress(stats: NodeStats) -> list[tuple[int, bytes]]:
    """Compress statistics as integers split into byte planes, most of which are all zeros."""
    compressed = []
    for keys, counts, *gradient in stats:
        columns = [
            keys ^ np.append(0, keys)[:-1],
            counts,
            *(g * TICKS_PER_SECOND for g in gradient),
        ]
        planes = np.array([column.astype("<i8") for column in columns]).view(np.uint8)
        planes = planes.reshape(len(columns), len(keys), 8).transpose(0, 2, 1)
        compressor = zlib.compressobj(1, strategy=zlib.Z_RLE)
        compressed.append(
            (len(columns), compressor.compress(planes.tobytes()) + compressor.flush())
        )
    return compressed


def _decompress(num_columns: int, data: bytes) -> tuple[np.ndarray, ...]:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(num_columns, 8, -1)
    key_deltas, counts, *ticks = planes.transpose(0, 2, 1).copy().view("<i8")[:, :, 0]
    gradient = (values / TICKS_PER_SECOND for values in ticks)
    return np.bitwise_xor.accumulate(key_deltas), counts.astype(float), *gradient


def sum_pass(
    settings: Settings,
    recent: dict[int, Trees],
    drafts: dict[int, DraftTrees],
    blocks: Iterable[Block],
) -> list[tuple[int, list]]:
    """Return compressed draft statistics for each block of an airport that is still training.

    The predictions of the `recent` trees are subtracted from the target first.
    """
    # Workers run GC after each task, and scanning their modules would take longer than the task.
    if len(gc.get_objects()) > _MAX_UNFROZEN_OBJECTS:
        gc.freeze()
    return [
        (
            airport,
            _compress(
                compute_draft_stats(
                    settings, drafts[airport], subtract_trees(recent, block)
                )
            ),
        )
        for block in blocks
        if (airport := block["airport"]) in drafts
    ]


def sum_compressed_stats(*parts: list) -> NodeStats:
    """Decompress and sum an airport's partial statistics."""
    return tuple(
        add_up(*(_decompress(*part) for part in histograms))
        for histograms in zip(*parts)
    )


def merge_compressed(*parts: list) -> list:
    """Merge partial statistics with `sum_compressed_stats` and recompress the result."""
    return _compress(sum_compressed_stats(*parts))


def review_merged(
    settings: Settings, drafts: dict[int, DraftTrees], merged: tuple[int, list]
) -> tuple:
    """Run `update_drafts` on an airport's merged statistics and return `(airport, result)`."""
    airport, stats = merged
    return airport, update_drafts(
        settings, drafts[airport], sum_compressed_stats(stats)
    )
