"""Test the generic operators against brute force on random rows with many ties and one hot key."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rampside.operators.components import connected_components, to_undirected_edges
from rampside.operators.funnel import FilterFunnel, compute_retention
from rampside.operators.intervals import count_open_intervals, sum_within_intervals
from rampside.operators.joins import (
    asof_join,
    find_hot_keys,
    left_join_null_safe,
    salted_join,
)
from rampside.operators.quantiles import exact_quantiles
from rampside.operators.running import with_preceding_count
from rampside.operators.sampling import sample_per_group
from tests.support import assert_same_rows, at, rows_to_dict, frame, settings

QUANTILES = {"low": 0.0, "p20": 0.2, "half": 0.5, "p99": 0.99, "high": 1.0}


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.mark.parametrize("weighted", [False, True])
def test_exact_quantiles_match_numpy(spark, draw, weighted):
    samplers = {
        "ties": lambda: float(draw.randrange(4)),
        "one_bucket": lambda: 300 + draw.random() / 100,
        "wide": lambda: draw.choice([-1, 1]) * draw.lognormvariate(0, 6),
    }
    rows = [
        (key, sampler(), draw.randrange(1, 5))
        for key, sampler in samplers.items()
        for _ in range(401)
    ]
    rows += [("single", 7.5, 1), ("pair", 1.0, 1), ("pair", 1e6, 1)]
    ignored_rows = [
        (None, 1.0, 1),
        ("ties", None, 1),
        ("ties", float("nan"), 1),
        ("no_values", None, 1),
    ]
    df = frame(spark, "k string, v double, w long", rows + ignored_rows).repartition(5)

    values_by_key = defaultdict(list)
    for key, value, weight in rows:
        values_by_key[key] += [value] * (weight if weighted else 1)
    result_df = exact_quantiles(df, ["k"], "v", QUANTILES, "w" if weighted else None)
    actual = rows_to_dict(result_df, "k", "n", "mean", *QUANTILES)
    assert actual.keys() == values_by_key.keys()
    for key, values in values_by_key.items():
        expected = (
            len(values),
            np.mean(values),
            *np.quantile(values, list(QUANTILES.values())),
        )
        assert actual[key] == pytest.approx(expected, rel=1e-11)


def test_out_of_range_quantile_is_rejected(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        exact_quantiles(spark.range(1), ["id"], "id", {"q": 20})


@pytest.mark.parametrize("width", [timedelta(seconds=7), timedelta(days=30)])
def test_count_open_intervals_matches_brute_force(spark, draw, width):
    def sample_timestamp():
        return draw.choice(
            [at(draw.randrange(-20, 20) * 5)] * 12 + [None, at(0, days=900)]
        )

    def sample_key():
        return draw.choice(["hot"] * 6 + ["cold", "other", None])

    intervals = [
        (sample_key(), draw.choice("xy"), sample_timestamp(), sample_timestamp())
        for _ in range(400)
    ]
    probes = [
        (probe_id, sample_key(), sample_timestamp()) for probe_id in range(300)
    ] + [(300, "alone", at(0))]

    def count_brute_force(kind, key, timestamp):
        if key is None or timestamp is None:
            return None
        group_intervals = [
            (start, end)
            for *group_key, start, end in intervals
            if group_key == [key, kind]
        ]
        return sum(
            start <= timestamp < end for start, end in group_intervals if start and end
        )

    counts_df = count_open_intervals(
        frame(spark, "id int, k string, t timestamp_ntz", probes),
        frame(
            spark,
            "k string, kind string, start timestamp_ntz, `end` timestamp_ntz",
            intervals,
        ),
        ["k"],
        "t",
        ["x", "y"],
        width,
    )
    expected = {
        probe_id: (count_brute_force("x", *probe), count_brute_force("y", *probe))
        for probe_id, *probe in probes
    }
    assert rows_to_dict(counts_df, "id", "x", "y") == expected


@pytest.mark.parametrize("max_paired", [0, 20, 1000], ids=["totals", "both", "pairs"])
def test_sum_within_intervals_matches_brute_force(spark, draw, max_paired):
    def sample_timestamp():
        return draw.choice([at(draw.randrange(30) / 1e6)] * 9 + [None, at(0, days=900)])

    keys = ["hot"] * 100 + ["cold"] * 4 + ["unseen"]
    intervals = [
        (draw.choice("ab"), key, sample_timestamp(), sample_timestamp()) for key in keys
    ] * 2
    events = [
        (
            draw.choice(["hot", "cold", "stray"]),
            sample_timestamp(),
            draw.randrange(1, 9),
        )
        for _ in range(300)
    ]
    expected = Counter()
    for side, key, start, end in intervals:
        values_in_interval = (
            v
            for k, t, v in events
            if k == key and start and end and t and start < t < end
        )
        expected[side, key] += sum(values_in_interval)

    sums_df = sum_within_intervals(
        frame(
            spark,
            "side string, k string, start timestamp_ntz, `end` timestamp_ntz",
            intervals,
        ),
        frame(spark, "k string, t timestamp_ntz, v int", events),
        key="k",
        instant="t",
        values=["v"],
        max_paired=max_paired,
    )
    assert Counter(rows_to_dict(sums_df, ("side", "k"), "v")) == expected


def test_preceding_count_uses_code_point_order_across_range_partitions(spark, draw):
    texts = {
        "".join(draw.choices("aB 0é😀￮", k=draw.randrange(1, 5))) for _ in range(600)
    }
    rows = [
        (key, text)
        for key in ("hot", "cold")
        for text in texts
        if key == "hot" or len(text) < 2
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_preceding_count(
            frame(spark, "k string, text string", rows), ["k"], ["text"], "n"
        )
    expected = {
        row: sum(other < row for other in rows if other[0] == row[0]) for row in rows
    }
    assert rows_to_dict(numbered_df, ("k", "text"), "n") == expected


def test_salted_join_matches_plain_join_and_distributes_duplicate_rows(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "if(id % 3 > 0, -1, id % 500) AS k"
    )
    small_df = spark.range(-1, 400).selectExpr(
        "id AS k", "explode(array('a', 'b')) AS side"
    )
    assert find_hot_keys(skewed_df, "k") == [-1]

    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_join(skewed_df, small_df, ["k"])
        assert_same_rows(joined_df, skewed_df.join(small_df, "k"))
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_asof_join_is_strict_and_breaks_ties(spark):
    probes_df = frame(
        spark, "id int, k string, t int", [(1, "a", 10), (2, "a", 5), (3, "a", None)]
    )
    events = [
        ("a", 5, 1),
        ("a", 9, 3),
        ("a", 9, 2),
        ("a", 10, 4),
        ("a", None, 5),
        ("b", 1, 6),
    ]
    matched_df = asof_join(
        probes_df,
        frame(spark, "k string, seen int, event int", events),
        on="k",
        probe_keys=["id"],
        instant="t",
        event_time="seen",
        tie_break="event",
    )
    assert rows_to_dict(matched_df, "id", "event") == {1: 3}


def test_null_safe_join_matches_null_keys(spark):
    left_df = frame(
        spark, "id int, a string, b int", [(1, None, 1), (2, "", 1), (3, "x", None)]
    )
    right_df = frame(
        spark, "a string, b int, v string", [(None, 1, "first"), ("x", 0, "second")]
    )
    joined_df = left_join_null_safe(left_df, right_df, ["a", "b"])
    assert rows_to_dict(joined_df, "id", "v") == {1: "first", 2: None, 3: None}


def test_connected_components_handles_long_chains_stars_and_cycles(spark, draw):
    nodes = [f"n{number}" for number in draw.sample(range(10_000), 700)]
    chain = nodes[:200]
    star = nodes[200:500]
    random_nodes = nodes[500:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star)]
    edges += [tuple(draw.choices(random_nodes, k=2)) for _ in range(130)]
    rows = [("g", a, b) for a, b in edges + edges[:9]] + [("h", chain[0], star[0])]

    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = {
        ("g", node): min(component)
        for node, component in component_by_node.items()
        if len(component) > 1
    }
    expected |= {("h", node): min(chain[0], star[0]) for node in (chain[0], star[0])}

    edges_df = to_undirected_edges(
        frame(spark, "k string, a string, b string", rows), ["k"]
    )
    assert (
        rows_to_dict(connected_components(edges_df, ["k"]), ("k", "node"), "root")
        == expected
    )


def test_sample_depends_on_seed_and_not_on_partitioning(spark):
    input_df = spark.range(403).selectExpr(
        "if(id < 3, 'small', 'large') AS k", "string(id) AS name"
    )

    def collect_sample(df, seed):
        return rows_to_dict(
            sample_per_group(df, ["k"], "name", 10, seed),
            ("k", "sample_number"),
            "name",
        )

    first_sample = collect_sample(input_df, 1)
    assert Counter(key for key, _ in first_sample) == {"small": 3, "large": 10}
    assert len(set(first_sample.values())) == 13
    assert (
        collect_sample(input_df.orderBy(F.desc("name")).repartition(7), 1)
        == first_sample
    )
    assert collect_sample(input_df, 2) != first_sample


def test_retention_is_relative_to_previous_step(spark):
    df = frame(
        spark, "k string, v int", [("g", v) for v in (1, 2, 3, None)] + [("h", 0)]
    )
    funnel = FilterFunnel(positive="v > 0").then(edge="v = 0 OR v = 3")
    retention_df = compute_retention(df, ["k"], {"job": funnel})
    assert rows_to_dict(
        retention_df, ("k", "step_name"), "rows_in", "rows_out", "percent_kept"
    ) == {
        ("g", "positive"): (4, 3, 75.0),
        ("g", "edge"): (3, 1, 100 / 3),
        ("h", "positive"): (1, 0, 0.0),
        ("h", "edge"): (0, 0, None),
    }
