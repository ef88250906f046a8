"""CSV, per-airport, versioned and keyed tables: round trips, reruns and interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rampside.sources.csv import csv_reader, csv_writer
from rampside.sources.partitioned import AirportTable
from rampside.sources.versions import UnknownVersionError, VersionedTable
from rampside.sources.workspace import materialize, get_shared_folder
from tests.dirty_tables import EDGE_CASE_STRINGS, DST_GAP_START
from tests.support import assert_same_rows, at, rows_to_dict, frame

PER_AIRPORT_SCHEMA = "airport_icao string, id int"


def make_failing_df(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.repartition(2).filter(
        "assert_true(rand() < 0, 'made-up failure') IS NULL"
    )


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_csv_round_trip_preserves_edge_case_strings_and_microseconds(spark, tmp_path):
    texts = [
        *EDGE_CASE_STRINGS,
        "05",
        "5",
        " padded ",
        '"',
        '""',
        "\\",
        "x" * 5000,
        "﻿a",
        None,
    ]
    timestamps = [at(0.000001), DST_GAP_START, None]
    rows = [(text, timestamp, 0.1 + 0.2) for text in texts for timestamp in timestamps]
    df = frame(spark, "text string, time timestamp_ntz, number double", rows)
    csv_writer(df).save(str(tmp_path / "t"))
    assert_same_rows(csv_reader(spark, df.schema).load(str(tmp_path / "t")), df)


# Synthetic, deliberately malformed CSV files.
@pytest.mark.parametrize(
    "content, complaint",
    [
        ("id,label\n1,a\n", "header does not conform"),
        ("id,name\none,a\n", "MALFORMED_RECORD"),
    ],
)
def test_csv_reader_rejects_invalid_header_or_value(
    spark, tmp_path, content, complaint
):
    (tmp_path / "bad.csv").write_text(content)
    reader = csv_reader(spark, StructType.fromDDL("id int, name string"))
    with pytest.raises(Exception, match=complaint):
        reader.load(str(tmp_path / "bad.csv")).collect()


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_replace_overwrites_only_specified_airports(spark, tmp_path, file_format):
    initial_df = frame(
        spark, PER_AIRPORT_SCHEMA, [("XAAA", 1), ("X/B B", 2), ("0123", 3)]
    )
    table = AirportTable(spark, str(tmp_path / "t"), initial_df.schema, file_format)
    table.replace(initial_df, ["XAAA", "X/B B", "0123"])
    table.replace(
        frame(spark, PER_AIRPORT_SCHEMA, [("XAAA", 4)]), ["XAAA", "X/B B", "XNEW"]
    )

    assert rows_to_dict(table.read(), "airport_icao", "id") == {"XAAA": 4, "0123": 3}
    assert rows_to_dict(
        table.read_if_present(["0123", "XNEW"]), "airport_icao", "id"
    ) == {"0123": 3}
    assert sorted(table.stored_airports()) == ["0123", "XAAA"]
    assert AirportTable.open(spark, table.path) == table


def test_replace_retains_old_files_for_active_readers(spark, tmp_path):
    table = AirportTable(spark, str(tmp_path), StructType.fromDDL(PER_AIRPORT_SCHEMA))
    table.replace(
        frame(spark, PER_AIRPORT_SCHEMA, [("XAAA", 1), ("XBBB", 2)]), ["XAAA", "XBBB"]
    )
    snapshot_df = table.read()
    paths_before = set(tmp_path.rglob("*"))
    table.replace(
        snapshot_df.filter("id = 1").withColumn("id", F.lit(3)), ["XAAA", "XBBB"]
    )
    assert paths_before < set(tmp_path.rglob("*"))
    assert (collect_sorted_ids(snapshot_df), collect_sorted_ids(table.read())) == (
        [1, 2],
        [3],
    )


def test_concurrent_writes_to_different_airports_both_persist(
    spark, tmp_path, monkeypatch
):
    table = AirportTable(spark, str(tmp_path), StructType.fromDDL(PER_AIRPORT_SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "versions", lambda _: [])
        for row in [("XAAA", 1), ("XBBB", 2)]:
            table.replace(frame(spark, PER_AIRPORT_SCHEMA, [row]), row[:1])
    assert collect_sorted_ids(table.read()) == [1, 2]


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    df = frame(spark, PER_AIRPORT_SCHEMA, [("XAAA", 1)])
    table = AirportTable(spark, str(tmp_path / "t"), df.schema)
    table.replace(df, ["XAAA"])
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(make_failing_df(df), ["XAAA"])
    assert collect_sorted_ids(table.read()) == [1]


def test_read_if_present_returns_empty_if_missing_and_raises_if_corrupt(
    spark, tmp_path
):
    table = AirportTable(
        spark, str(tmp_path / "t"), StructType.fromDDL(PER_AIRPORT_SCHEMA), "csv"
    )
    empty_df = table.read_if_present(["XAAA"])
    assert empty_df.isEmpty() and empty_df.schema == table.schema
    for load_table in (table.read, lambda: AirportTable.open(spark, table.path)):
        with pytest.raises(UnknownVersionError, match="never saved"):
            load_table()

    table.replace(frame(spark, PER_AIRPORT_SCHEMA, [("XAAA", 1)]), ["XAAA"])
    # Add a deliberately malformed file to the partition.
    Path(table.folders()["XAAA"], "part.csv").write_text("id\nnot a number\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        table.read_if_present(["XAAA"]).collect()


def test_versions_are_isolated_and_latest_ignores_incomplete_writes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), spark.range(0).schema)
    with pytest.raises(UnknownVersionError, match="no complete version"):
        table.load()
    assert [table.save(spark.range(size)) for size in (1, 2)] == [1, 2]
    with pytest.raises(Exception, match="made-up failure"):
        table.save(make_failing_df(spark.range(9)))

    assert (collect_sorted_ids(table.load(1)), collect_sorted_ids(table.load())) == (
        [0],
        [0, 1],
    )
    with pytest.raises(UnknownVersionError, match="no version 3"):
        table.load(3)
    with pytest.raises(ValueError, match="already saved"):
        table.save(spark.range(5), version=2)
    assert table.save(spark.range(0)) == 3
    assert collect_sorted_ids(table.load()) == []


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(root.removeprefix("file:") in file for file in files)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
