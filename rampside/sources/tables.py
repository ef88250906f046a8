"""Access to source tables stored in a directory of Parquet files."""

from collections.abc import Collection
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from rampside.airports import Airports
from rampside.sources import files, schemas

# Settings that override the airports table, codes to filter it by, or None for all airports.
AirportChoice = Airports | Collection[str] | None


class Tables(Protocol):
    """Storage-independent access to source tables by name and to the airports to process."""

    spark: SparkSession
    airports: Airports

    def __getitem__(self, name: str) -> DataFrame: ...


class SourceTables:
    """Source tables stored under `folder`, as one `<table>.parquet` file or directory each."""

    def __init__(
        self, spark: SparkSession, folder: str, airports: AirportChoice = None
    ):
        self.spark = spark
        self.folder = str(folder)
        self._choice = airports

    @cached_property
    def airports(self) -> Airports:
        """The airports to process. Raises if a requested code is not in the airports table."""
        if isinstance(self._choice, Airports):
            return self._choice
        all_airports = Airports.from_table(self["airports"])
        return all_airports if self._choice is None else all_airports.only(self._choice)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return files.join(self.folder, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.SOURCE_TABLES[name]).parquet(
            self.path(name)
        )
