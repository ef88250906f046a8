"""Cost and exactness tests for the tree kernels that tasks run on each block of rows."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from rampside.ml import boosting_arrays, presets, tree_arrays
from rampside.ml.tree_arrays import COLUMN_SHIFT, ORDERED_SPLIT_FLAG, ZERO_BIN

N_ROWS = 6000


@pytest.fixture(scope="module")
def block():
    """Synthetic residuals for one airport, with three numeric and two categorical features."""
    rng = np.random.default_rng(5)
    features = rng.integers(0, [30, 12, 5, 4, 40], (N_ROWS, 5))
    cells = (
        features
        + [*[ORDERED_SPLIT_FLAG + ZERO_BIN] * 3, 1, 5]
        + (np.arange(1, 6) << COLUMN_SHIFT)
    )
    seconds = features @ [2, 3, 9, 20, 1] + rng.exponential(40, N_ROWS) - 150
    columns = {
        "airport": np.zeros(N_ROWS, int),
        "cells": list(cells.astype(np.int32)),
        "weight": np.ones(N_ROWS),
        "target": np.rint(seconds * 64) / 64,
    }
    (packed,) = tree_arrays.pack_batches([pa.record_batch(columns)])
    (airport_block,) = tree_arrays.unpack_blocks(
        np.array([0.3]), [packed["batch"].to_pylist()]
    )
    return airport_block


def count_trees_per_pass(booster, block, n_drafts):
    """Count the trees completed in each pass, asserting they match sequentially grown trees."""
    settings = boosting_arrays.Settings(**vars(booster))
    _, expected = boosting_arrays.grow_alone(settings, block)
    drafts = boosting_arrays.init_drafts(settings, n_drafts)
    trees_by_pass = []
    while drafts[0] < booster.trees:
        stats = boosting_arrays.compute_draft_stats(settings, drafts, block)
        drafts, trees = boosting_arrays.update_drafts(settings, drafts, stats)
        block = boosting_arrays.subtract_trees({0: trees}, block)
        trees_by_pass.append(trees)
    actual = map(np.vstack, zip(*trees_by_pass))
    assert all(map(np.array_equal, actual, expected))
    return [len(splits) for splits, _ in trees_by_pass]


def test_deep_squared_error_trees_take_few_passes(block):
    assert (
        len(count_trees_per_pass(presets.SQUARED_BOOSTING.with_trees(30), block, 4))
        < 2.5 * 30
    )


def test_dense_and_sparse_histograms_produce_same_trees(block, monkeypatch):
    settings = boosting_arrays.Settings(
        **vars(replace(presets.SQUARED_BOOSTING, trees=5))
    )
    weighted = block | {"weight": np.arange(N_ROWS) % 3 + 1.0}
    _, dense = boosting_arrays.grow_alone(settings, weighted)
    monkeypatch.setattr(boosting_arrays, "_MAX_DENSE_SUMS", 0)
    _, sparse = boosting_arrays.grow_alone(settings, weighted)
    assert dense[0].any() and all(map(np.array_equal, dense, sparse))


@pytest.mark.parametrize("quantile", [0.2, 0.5])
def test_single_pass_can_complete_multiple_quantile_trees(block, quantile):
    booster = replace(presets.QUANTILE_BOOSTING, quantile=quantile, trees=40, depth=2)
    assert max(count_trees_per_pass(booster, block, 5)) > 1


@pytest.mark.parametrize("table_size", [0, 1 << 20])
def test_features_are_sampled_per_node_not_per_row(block, monkeypatch, table_size):
    nodes = np.array([np.arange(N_ROWS) % 7 + 2, np.arange(N_ROWS) % 12 + 9], np.uint8)
    node_hashes = tree_arrays.hash32(np.arange(20))
    is_drawn = tree_arrays.is_drawn
    masks = []
    expected = []
    for node in range(2, 20):
        in_node = (nodes == node).any(axis=0)
        expected.append((node << 32, in_node.sum(), block["target"][in_node].sum()))
        for code in np.flatnonzero(
            is_drawn(block["lots"], node_hashes[node], block["odds"])
        ):
            if (in_bin := in_node & (block["codes"] == code).any(axis=0)).any():
                key = node << 32 | int(block["cells"][code])
                expected.append((key, in_bin.sum(), block["target"][in_bin].sum()))

    monkeypatch.setattr(tree_arrays, "_MAX_TABLE_SIZE", table_size)
    monkeypatch.setattr(
        tree_arrays, "is_drawn", lambda *a: masks.append(is_drawn(*a)) or masks[-1]
    )
    assert (
        list(
            zip(
                *tree_arrays.make_histogram_builder(block, block["target"])(
                    nodes, node_hashes
                )
            )
        )
        == expected
    )
    assert sum(mask.size for mask in masks) < 3 * nodes.size


def test_similar_rows_share_tree_traversal_steps(block):
    settings = boosting_arrays.Settings(**vars(presets.SQUARED_BOOSTING.with_trees(3)))
    _, (splits, values) = boosting_arrays.grow_alone(settings, block)
    residuals = boosting_arrays.subtract_trees({0: (splits, values)}, block)["target"]
    nodes = np.arange(splits.size).reshape(splits.shape)
    lookup_sizes = []
    conditions = np.maximum(splits, nodes[0] < 31)
    children = nodes + nodes[0] + 1
    trees = tree_arrays.link_trees(
        nodes[None, :, 0], *map(np.ravel, (conditions, children, values))
    )

    class SpyArray(np.ndarray):
        def take(self, indices, **_):
            lookup_sizes.append(indices.size)
            return np.asarray(self)[indices]

    cells = block["cells"][block["codes"].T]
    order = np.lexsort(cells.T[::-1])
    spy_trees = trees | {"links": trees["links"].view(SpyArray)}
    total = tree_arrays.leaf_total([spy_trees], 0, cells[order])
    assert np.array_equal(total, (block["target"] - residuals)[order])
    assert sum(lookup_sizes) < N_ROWS * settings.trees


def test_distinct_rows_are_scored_in_first_occurrence_order():
    seen = []

    def kernel(_, cells):
        seen.extend(cells[:, 0])
        return cells[:, 0] * 2

    cells = np.array([[9], [3], [9], [7], [3]], np.int32)
    scores = tree_arrays.score_distinct_rows(
        kernel, np.zeros(5, int), cells, np.zeros(5)
    )
    assert seen == [9, 3, 7] and list(scores) == [18, 6, 18, 14, 6]


@pytest.mark.parametrize("max_bitmaps", [0, 2000])
def test_weighted_and_repeated_rows_produce_same_quantile_trees(
    block, monkeypatch, max_bitmaps
):
    monkeypatch.setattr(boosting_arrays, "_MAX_BITMAPS", max_bitmaps)
    settings = boosting_arrays.Settings(
        **vars(presets.QUANTILE_BOOSTING.with_trees(15))
    )
    copies = 1 + np.arange(N_ROWS) % 3 + 300 * (np.arange(N_ROWS) % 500 == 7)
    weighted = block | {"weight": copies.astype(float)}
    repeated = block | {
        k: block[k].repeat(copies, -1) for k in ("codes", "weight", "target")
    }
    prepared = (
        boosting_arrays.prepare(settings, variant) for variant in (weighted, repeated)
    )
    actual, expected = (
        boosting_arrays.grow_alone(settings, variant)[1] for variant in prepared
    )
    assert actual[0].any() and all(map(np.array_equal, actual, expected))


@pytest.mark.parametrize(("depth", "n_rows"), [(1, 1), (3, N_ROWS), (5, 65), (9, 700)])
def test_boosted_trees_are_evaluated_without_traversal(
    block, monkeypatch, depth, n_rows
):
    booster = replace(presets.SQUARED_BOOSTING, trees=8, depth=depth)
    settings = boosting_arrays.Settings(**vars(booster))
    _, (splits, values) = boosting_arrays.grow_alone(settings, block)
    values[2] = 0
    residuals = boosting_arrays.subtract_trees({0: (splits, values)}, block)["target"]
    cells = block["cells"][block["codes"].T][:n_rows]
    monkeypatch.setattr(tree_arrays, "_walk", lambda *_: pytest.fail("rows walked"))
    monkeypatch.setattr(tree_arrays, "PAIRS_PER_STEP", 512)
    total = tree_arrays.full_tree_total(splits[None], values[None], 0, cells)
    assert total.any() and np.array_equal(total, (block["target"] - residuals)[:n_rows])
    assert not tree_arrays.full_tree_total(
        splits[None, :0], values[None, :0], 0, cells
    ).any()
