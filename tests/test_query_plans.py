"""Tests for physical plan structure, simulating tables that are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.airports import Airport, Airports
from rampside.ml.encoding import FeatureSet
from rampside.ml.guard import CoreFeatureValidator
from rampside.operators.joins import lookup_join
from rampside.plans import congestion, features
from rampside.plans.extracts import EXTRACT_NAMES, LiveExtracts
from rampside.plans.modelling_tables import COMMON, IN_TRAFFIC
from rampside.plans.reconcile import reconcile
from rampside.sources.tables import SourceTables
from rampside.sources.workspace import materialize
from tests.support import (
    airport,
    make_arrival,
    assert_same_rows,
    at,
    data_dir,
    settings,
    write_sources,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with settings(spark, no_broadcast_conf):
        yield explain


@pytest.fixture
def extracts(spark):
    return LiveExtracts(SourceTables(spark, data_dir("sf0.1")))


@pytest.mark.parametrize("name", EXTRACT_NAMES)
def test_time_window_filters_are_pushed_down_to_every_extract_scan(
    plan_of, extracts, name
):
    pushed_filters = re.findall(
        r"PushedFilters: (.*), ReadSchema", plan_of(extracts[name])
    )
    assert pushed_filters and all(
        "GreaterThanOrEqual(" in f and "LessThanOrEqual(" in f for f in pushed_filters
    )


def test_speed_fraction_prunes_report_columns_and_salts_skewed_join(plan_of, extracts):
    plan = plan_of(extracts["speed_fraction"])
    assert (
        "struct<gufi:string,report_time:timestamp_ntz,last_asdex_position_speed:double>"
        in plan
    )
    assert re.search(r"SortMergeJoin \[gufi#\d+, _salt", plan)


def test_reconcile_shuffles_each_source_once_after_map_side_deduplication(
    plan_of, extracts
):
    plan = plan_of(reconcile(extracts))
    assert plan.count("Exchange") == 2
    assert "row_number(), 1, Partial" in plan


def test_runways_are_broadcast_even_when_stands_exceed_broadcast_threshold(
    spark, plan_of
):
    df = spark.range(50_000).selectExpr(
        f"if(id > 9, 'XAAA', 'XBBB') {c.AIRPORT}",
        f"string(id % 3) {c.RUNWAY}",
        f"md5(string(id)) {c.STAND}",
    )
    validator = CoreFeatureValidator.fit(df, Airports([Airport("XAAA", at(0), at(1))]))
    encoder = FeatureSet(("runway", "stand")).fit(df, c.RAMP_TAXI_TIME)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        plan = plan_of(encoder.transform(validator.transform(df)))
    shuffles = re.findall(r"Exchange hashpartitioning.*", plan)
    assert shuffles and all(
        "stand" in shuffle and "runway" not in shuffle for shuffle in shuffles
    )


@pytest.mark.parametrize("busy", ["'7'", "'unseen'", "NULL"])
def test_lookup_join_distributes_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, busy
):
    skewed_df = spark.range(200_000).selectExpr(
        "id", f"if(id % 2 = 0, {busy}, string(id)) AS stand"
    )
    lookup_df = materialize(
        spark.range(50_000).selectExpr("string(id) AS stand", "id AS slot")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = lookup_join(skewed_df, lookup_df, ["stand"])
        partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 50_000
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "stand", "left"))


def test_surface_counts_reuses_timeline_exchange(spark, plan_of):
    counts_df = congestion.surface_counts(spark, data_dir("sf0.001"))
    counts_df.collect()
    assert "ReusedExchange" in plan_of(counts_df)


@pytest.mark.parametrize(
    "table, joins", [(COMMON, 1), (IN_TRAFFIC, 2)], ids=["links", "traffic"]
)
def test_aqe_splits_joins_skewed_on_link_stand_or_timestamp(
    spark, plan_of, tmp_path, table, joins
):
    hot_key_flights = [make_arrival(f"alike{number}") for number in range(20_000)]
    other_flights = [
        make_arrival(f"other{n}", landing=n) | {"acid": f"N{n}"} for n in range(2000)
    ]
    summary = {"summary_id": 1, c.AIRPORT: "XAAA", "isarrival": True, c.PARKING: at(0)}
    source_dir = write_sources(
        tmp_path,
        airports=[airport()],
        flights=hot_key_flights + other_flights,
        undelayed_times=[summary],
    )
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        result_df = table.build(LiveExtracts(SourceTables(spark, source_dir)))
        assert len(result_df.collect()) == 22_000
        assert plan_of(result_df).count("SortMergeJoin(skew=true)") == joins
