"""Tables partitioned by airport, so that each airport can be reprocessed independently."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from rampside.columns import AIRPORT
from rampside.sources import files
from rampside.sources.csv import csv_reader, csv_writer
from rampside.sources.schemas import empty_table
from rampside.sources.versions import UnknownVersionError, VersionedTable
from rampside.sources.workspace import resolve_output_folder

FILE_FORMATS = ("parquet", "csv")


@dataclass(frozen=True)
class AirportTable:
    """A Parquet or CSV table that reads each airport from the latest version that lists it.

    Each write creates a directory in `data/`, with an `airport_icao=<code>` partition for each
    airport that has rows. Files are never overwritten, so a rerun does not affect active readers
    or reruns of other airports, and a failed write leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"

    def __post_init__(self):
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"unknown format {self.file_format!r}; choose from {FILE_FORMATS}"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> AirportTable:
        """Open an existing table using the schema and format of its latest version."""
        notes = VersionedTable(spark, str(path), StructType()).notes()
        if not notes:
            raise UnknownVersionError(f"{path} was never saved")
        metadata = json.loads(notes.popitem()[1])
        return cls(
            spark,
            str(path),
            StructType.fromJson(metadata["schema"]),
            metadata["format"],
        )

    def replace(self, df: DataFrame, airports: Iterable[str]) -> None:
        """Replace the partitions for `airports` with `df`, leaving other partitions unchanged."""
        df = df.select(self.schema.names)
        writer = (
            csv_writer(df) if self.file_format == "csv" else df.write.format("parquet")
        )
        metadata = {"format": self.file_format, "schema": self.schema.jsonValue()}
        self._saves.publish(
            writer, note=json.dumps({"airports": list(airports), **metadata})
        )

    def read(self) -> DataFrame:
        """Read all current rows. Raise `UnknownVersionError` if the table was never saved."""
        if not self._saves.versions():
            raise UnknownVersionError(f"{self.path} was never saved")
        return self._scan(self.folders().values())

    def read_if_present(self, airports: Iterable[str]) -> DataFrame:
        """Read the given airports, skipping missing partitions. Corrupt files still fail."""
        partition_dirs = self.folders()
        return self._scan(
            partition_dirs[code] for code in airports if code in partition_dirs
        )

    def stored_airports(self) -> list[str]:
        """Return the codes of the airports that have rows."""
        return list(self.folders())

    def folders(self) -> dict[str, str]:
        """Map each airport with rows to its current partition directory, for non-Spark tools."""
        notes = self._saves.notes().items()
        latest_dirs = {
            code: path for path, note in notes for code in json.loads(note)["airports"]
        }
        return {
            code: files.join(path, entry.name)
            for path in dict.fromkeys(latest_dirs.values())
            for entry in files.list_folder(self.spark, path)
            if latest_dirs.get(code := unquote(entry.name.removeprefix(f"{AIRPORT}=")))
            == path
        }

    @property
    def _saves(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path, self.schema, (AIRPORT,))

    def _scan(self, partition_dirs: Iterable[str]) -> DataFrame:
        """Read and union the given partitions, using one scan per version directory."""
        by_base: dict[str, list[str]] = {}
        for partition_dir in partition_dirs:
            by_base.setdefault(partition_dir.rpartition("/")[0], []).append(
                partition_dir
            )
        if not by_base:
            return empty_table(self.spark, self.schema)
        dfs = (
            self._reader().option("basePath", base).load(dirs)
            for base, dirs in by_base.items()
        )
        return reduce(DataFrame.union, dfs).select(self.schema.names)

    def _reader(self) -> DataFrameReader:
        if self.file_format == "csv":
            return csv_reader(self.spark, self.schema)
        return self.spark.read.format("parquet").schema(self.schema)


def save_per_airport(
    df: DataFrame, airports: Iterable[str], output_dir: str | None, name: str
) -> DataFrame:
    """Replace the airports' partitions in Parquet table `<output_dir>/<name>` and read them back."""
    spark, codes = df.sparkSession, list(airports)
    table = AirportTable(
        spark, files.join(resolve_output_folder(spark, output_dir), name), df.schema
    )
    table.replace(df, codes)
    return table.read_if_present(codes)
