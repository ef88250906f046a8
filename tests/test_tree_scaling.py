"""Training and scoring optimizations reduce cost on large tables without changing the trees."""

import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.ml import boosting, boosting_arrays, presets, tree_arrays, tree_rows
from rampside.ml.encoding import FeatureSet
from rampside.ml.forest import FittedForests, Forest
from rampside.session import run_concurrently
from tests.support import assert_same_rows, rows_to_dict, settings

FEATURES = FeatureSet(indicators=("runway", "carrier"), numbers=("traffic",))
CATEGORICAL_FEATURES = replace(FEATURES, numbers=())
MEDIAN_BOOSTER = replace(presets.QUANTILE_BOOSTING, trees=12, feature_share=0.6)
SQUARED_LOSS_BOOSTER = presets.SQUARED_BOOSTING.with_trees(5)


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic taxi times at four airports."""
    return spark.range(2000).selectExpr(
        "id",
        f"'XAA' || id % 4 AS {c.AIRPORT}",
        f"string(id % 3) AS {c.RUNWAY}",
        "'C' || pmod(hash(id), 9) AS carrier",
        "pmod(hash(id, 1), 30) AS traffic",
        "100 + 50 * (id % 3) + 4 * traffic + pmod(hash(id, 2), 997) / 10D AS y",
    )


@pytest.fixture(scope="module")
def encoder(rows):
    return FEATURES.fit(rows, "y")


def assert_same_trees(actual, expected):
    assert actual.splits.any() and (actual.splits == expected.splits).all()
    assert (actual.values == expected.values).all()


def test_forest_uses_largest_tree_batch_allowed_by_leaf_size(rows, encoder):
    assert len(Forest(trees=8, max_nodes=5000).fit(rows, "y", encoder).waves) == 1


@pytest.mark.parametrize(
    "regressor",
    [MEDIAN_BOOSTER, Forest(trees=2, depth=1), Forest(trees=2, depth=1, max_nodes=1)],
)
def test_transform_scores_only_rows_matching_predicate(rows, encoder, regressor):
    model = regressor.fit(rows, "y", encoder)
    all_scores = rows_to_dict(model.transform(rows), "id", "raw_prediction")
    scores = rows_to_dict(
        model.transform(rows, wanted=F.expr("id < 50")), "id", "raw_prediction"
    )
    assert scores == {
        key: value if key < 50 else None for key, value in all_scores.items()
    }


def test_duplicate_rows_are_scored_once():
    batch_sizes = []

    def kernel(airport, cells):
        batch_sizes.append(len(cells))
        return cells.sum(axis=1) + 100 * airport

    cells = np.array([[1, 2], [1, 2], [3, 4], [1, 2], [5, 6]], np.int32)
    scores = tree_arrays.score_distinct_rows(
        kernel, np.array([0, 0, 0, 1, -1]), cells, np.zeros(5)
    )
    assert list(scores) == [3, 3, 7, 103, 0] and batch_sizes == [2, 1]


def test_bitmap_counts_and_row_sums_produce_same_trees(rows, encoder):
    dataset = tree_rows.TrainingDataset.encode(
        rows, rows.y - 250, encoder, 0.6, merge=False
    )
    (block,) = dataset.one_block_each([0]).collect()
    params = boosting_arrays.Settings(**vars(MEDIAN_BOOSTER))
    with_bitmaps = boosting_arrays.prepare(params, block)
    assert "bitmaps" in with_bitmaps
    actual, expected = (
        boosting_arrays.grow_alone(params, variant)[1]
        for variant in (with_bitmaps, block)
    )
    assert all(map(np.array_equal, actual, expected))


@pytest.mark.parametrize("booster", [MEDIAN_BOOSTER, SQUARED_LOSS_BOOSTER])
def test_partitioning_airports_across_tasks_produces_same_trees(
    rows, encoder, monkeypatch, booster
):
    single_task_model = booster.fit(rows, "y", encoder)
    monkeypatch.setattr(boosting, "_MAX_ROWS_UNCUT", 0)
    monkeypatch.setattr(tree_rows, "_MAX_ROWS_PER_TASK", 300)
    assert_same_trees(booster.fit(rows, "y", encoder), single_task_model)
    monkeypatch.setattr(boosting, "_CHEAP_NODE_VISITS", 0)
    assert_same_trees(booster.fit(rows, "y", encoder), single_task_model)


def test_partition_and_block_counts_are_bounded_by_parallelism(spark, rows, encoder):
    dataset = tree_rows.TrainingDataset.encode(rows, rows.y, encoder, 1.0, merge=False)
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        blocks, _ = dataset.spread([0, 1, 2, 3], worth_a_task=1)
    sizes = blocks.map(lambda block: len(block["target"])).collect()
    assert blocks.getNumPartitions() == max(2, spark.sparkContext.defaultParallelism)
    assert sum(sizes) == 2000 and len(sizes) < blocks.getNumPartitions() + 4


def test_small_tree_batches_share_a_scoring_pass(rows, encoder):
    forest = Forest(trees=8, depth=2, feature_share=0.05)
    batched = replace(forest, max_nodes=32).fit(rows, "y", encoder)
    assert 1 < len(batched.pass_starts) < len(batched.waves)
    unbatched = forest.fit(rows, "y", encoder)
    assert_same_rows(
        *(model.transform(rows).drop("cells") for model in (batched, unbatched))
    )


def test_concurrent_transforms_share_one_broadcast(spark, rows, encoder, monkeypatch):
    model = Forest(trees=2, depth=1).fit(rows, "y", encoder)
    calls = []
    broadcast = FittedForests._broadcast
    monkeypatch.setattr(
        FittedForests, "_broadcast", lambda *a: calls.append(a) or broadcast(*a)
    )
    run_concurrently(spark, *[lambda: model.transform(rows)] * 4)
    assert len(calls) == 1


def test_stats_exceeding_byte_limit_stay_on_executors(rows, encoder, monkeypatch):
    booster, calls = MEDIAN_BOOSTER.with_trees(3), []
    single_task_model = booster.fit(rows, "y", encoder)
    original = boosting._review_collected
    monkeypatch.setattr(
        boosting, "_review_collected", lambda *a: calls.append(a) or original(*a)
    )
    monkeypatch.setattr(boosting, "_MAX_ROWS_UNCUT", 0)
    monkeypatch.setattr(boosting, "_MAX_BYTES_SUMMED_AT_ONCE", 1)
    monkeypatch.setattr(tree_rows, "_MAX_ROWS_PER_TASK", 300)
    assert_same_trees(booster.fit(rows, "y", encoder), single_task_model)
    assert len(calls) == 1


def test_squared_error_on_few_distinct_rows_avoids_stats_exchange(
    spark, rows, encoder, monkeypatch
):
    monkeypatch.setattr(
        boosting, "_grow", lambda *_: pytest.fail("sums were exchanged")
    )
    duplicated_df = rows.crossJoin(spark.range(20).select())
    assert SQUARED_LOSS_BOOSTER.fit(duplicated_df, "y", encoder).splits.any()


def test_stats_compression_is_lossless_and_reduces_size():
    keys = np.arange(3000) + (7 << tree_arrays.NODE_SHIFT)
    counts = np.arange(3000) % 40 + 1.0
    stats = (keys[:9], counts[:9], counts[:9] / -tree_arrays.TICKS_PER_SECOND), (
        keys,
        counts,
    )
    compressed = boosting_arrays._compress(stats)
    assert sum(len(data) for _, data in compressed) < 2 * len(keys)
    for restored, original in zip(
        boosting_arrays.sum_compressed_stats(compressed), stats
    ):
        assert all(map(np.array_equal, restored, original))


def test_single_task_boosting_avoids_per_tree_jobs(spark, rows, encoder, monkeypatch):
    copies_df = spark.range(40).toDF("copy")
    large_df = rows.crossJoin(copies_df).withColumn("y", F.expr("y + copy / 512"))
    with monkeypatch.context() as patch:
        patch.setattr(boosting, "_grow", lambda *_: pytest.fail("sums were exchanged"))
        single_task_model = MEDIAN_BOOSTER.fit(large_df, "y", encoder)
    monkeypatch.setattr(boosting, "_MAX_ROWS_UNCUT", 0)
    assert_same_trees(MEDIAN_BOOSTER.fit(large_df, "y", encoder), single_task_model)


@pytest.fixture(scope="module")
def recurring(spark):
    """Synthetic whole-second taxi times at two airports, with many duplicate rows."""
    return spark.range(30_000).selectExpr(
        f"'XAA' || id % 2 AS {c.AIRPORT}",
        f"string(id % 3) AS {c.RUNWAY}",
        "nullif('C' || int(sqrt(pmod(hash(id), 16))), 'C0') AS carrier",
        "100D + 50 * (id % 3) + int(sqrt(pmod(hash(id, 2), 900))) AS y",
    )


def test_quantile_fit_on_categorical_features_aggregates_duplicates(
    recurring, monkeypatch
):
    encoder = CATEGORICAL_FEATURES.fit(recurring, "y")
    with monkeypatch.context() as patch:
        patch.setattr(boosting, "_MAX_ROWS_UNCUT", 3 * 4 * 30)
        patch.setattr(boosting, "_grow", lambda *_: pytest.fail("sums were exchanged"))
        aggregated_model = MEDIAN_BOOSTER.fit(recurring, "y", encoder)
    encode = tree_rows.TrainingDataset.encode
    monkeypatch.setattr(
        tree_rows.TrainingDataset, "encode", lambda *a: encode(*a[:4], merge=False)
    )
    assert_same_trees(MEDIAN_BOOSTER.fit(recurring, "y", encoder), aggregated_model)


@pytest.mark.parametrize("max_nodes", [10_000, 100])
def test_forest_fetches_trees_only_for_served_airports(
    rows, encoder, monkeypatch, max_nodes
):
    monkeypatch.setattr("rampside.ml.forest._PIECE_BYTES", 56)
    model = Forest(trees=2, depth=3, feature_share=1.0, max_nodes=max_nodes).fit(
        rows, "y", encoder
    )
    link, node_counts = tree_arrays.link_trees, []
    monkeypatch.setattr(
        tree_arrays,
        "link_trees",
        lambda *a, **k: node_counts.append(len(k["splits"])) or link(*a, **k),
    )
    all_scores = rows_to_dict(model.transform(rows), "id", "raw_prediction")
    for served in (["XAA1"], ["XAA3", "XAA0", "XZZZ"], []):
        node_counts.clear()
        scores = rows_to_dict(
            replace(model, served=served).transform(rows), "id", "raw_prediction"
        )
        assert scores == {
            key: all_scores[key] if f"XAA{key % 4}" in served else None
            for key in all_scores
        }
        assert sum(node_counts) <= 2 * 15 * len(encoder.sizes.keys() & served)


@pytest.fixture(scope="module")
def busy(spark):
    """Synthetic taxi times at one airport, with mostly unique category combinations."""
    return spark.range(12_000).selectExpr(
        f"'XAAA' AS {c.AIRPORT}",
        f"string(id % 100) AS {c.RUNWAY}",
        "'C' || id % 111 AS carrier",
        "pmod(hash(id, 1), 30) AS traffic",
        "100D + id % 100 + 4 * traffic + pmod(hash(id, 2), 97) AS y",
    )


def count_fit_jobs(booster, rows, encoder):
    sc = rows.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert booster.fit(rows, "y", encoder).splits.any()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_median_fit_with_numeric_feature_runs_fewer_jobs_than_trees(busy):
    assert (
        0
        < count_fit_jobs(MEDIAN_BOOSTER.with_trees(100), busy, FEATURES.fit(busy, "y"))
        < 50
    )


def test_transform_does_not_relink_boosted_trees(rows, encoder, monkeypatch):
    model = MEDIAN_BOOSTER.fit(rows, "y", encoder)
    expected = rows_to_dict(
        model.transform_staged(rows, [MEDIAN_BOOSTER.trees]), "id", "raw_prediction"
    )
    monkeypatch.setattr(
        type(model), "_linked", lambda _: pytest.fail("the trees were linked")
    )
    assert rows_to_dict(model.transform(rows), "id", "raw_prediction") == expected


def test_squared_error_on_high_cardinality_features_runs_fewer_jobs_than_trees(busy):
    assert (
        0
        < count_fit_jobs(
            SQUARED_LOSS_BOOSTER.with_trees(50),
            busy,
            CATEGORICAL_FEATURES.fit(busy, "y"),
        )
        < 50
    )


def test_aggregated_rows_can_be_partitioned_across_tasks(recurring, monkeypatch):
    encoder = CATEGORICAL_FEATURES.fit(recurring, "y")
    booster = replace(MEDIAN_BOOSTER, quantile=0.2, trees=5)
    dataset = tree_rows.TrainingDataset.encode(
        recurring, recurring.y, encoder, 1.0, False, tally=True
    )
    assert dataset.total_weight == 30_000 and max(dataset.counts.values()) <= 3 * 4 * 30
    single_task_model = booster.fit(recurring, "y", encoder)
    monkeypatch.setattr(boosting, "_MAX_ROWS_UNCUT", 0)
    monkeypatch.setattr(tree_rows, "_MAX_ROWS_PER_TASK", 100)
    assert_same_trees(booster.fit(recurring, "y", encoder), single_task_model)


@pytest.mark.parametrize(("depth", "min_leaf_rows"), [(0, 7), (7, 1), (20, 40)])
def test_forest_is_identical_across_fit_strategies(
    rows, encoder, monkeypatch, depth, min_leaf_rows
):
    skewed_df = rows.filter("id % 4 = 1 OR id < 800")

    def fit_and_collect_nodes(max_single_task_rows):
        monkeypatch.setattr("rampside.ml.forest._MAX_ROWS_UNCUT", max_single_task_rows)
        (tree_batch,) = (
            Forest(23, depth, min_leaf_rows, 0.4).fit(skewed_df, "y", encoder).waves
        )
        return sorted(tree_batch.collect())

    distributed_nodes = fit_and_collect_nodes(0)
    assert fit_and_collect_nodes(500) == distributed_nodes
    monkeypatch.setattr("rampside.ml.forest_arrays._MAX_KEPT_SUMS", 400)
    monkeypatch.setattr("rampside.ml.forest_arrays._PAIRS_GROWN_AT_ONCE", 600)
    assert fit_and_collect_nodes(200) == distributed_nodes


def test_single_task_forest_avoids_per_level_jobs(spark, rows, encoder):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        Forest(trees=20, min_leaf_rows=1, feature_share=0.8).fit(rows, "y", encoder)
        deep_job_count = len(sc.statusTracker().getJobIdsForGroup(job_group))
        Forest(trees=20, depth=1).fit(rows, "y", encoder)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    shallow_job_count = (
        len(sc.statusTracker().getJobIdsForGroup(job_group)) - deep_job_count
    )
    assert 0 < deep_job_count < shallow_job_count + 4
