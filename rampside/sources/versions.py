"""Tables that store each write as an immutable, numbered version."""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from rampside.sources import files
from rampside.sources.schemas import empty_table


class UnknownVersionError(LookupError):
    """The requested version does not exist or was never committed."""


@dataclass(frozen=True)
class VersionedTable:
    """Parquet versions in `data/`, each committed by an empty marker file in `complete/`.

    Each write attempt uses a unique directory and creates its marker last, so partial writes
    are never visible and versions are immutable. Assumes a single writer at a time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    _own_attempts: dict[int, str] = field(
        default_factory=dict, init=False, compare=False
    )

    def save(
        self,
        df: DataFrame,
        version: int | None = None,
        rows_per_file: int = 0,
        note: str = "",
    ) -> int:
        """Save `df` and `note` as `version` (default: the next one) and return its number."""
        writer = df.select(self.schema.names).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        return self.publish(writer.format("parquet"), version, note)

    def publish(
        self, writer: DataFrameWriter, version: int | None = None, note: str = ""
    ) -> int:
        """Write and commit a version like `save`, using a writer configured by the caller."""
        versions = self.versions()
        if version is None:
            version = max(versions, default=0) + 1
        elif version in versions:
            raise ValueError(f"version {version} of {self.path} is already saved")
        attempt_id = f"{version:010d}-{uuid.uuid4().hex}"
        writer.save(
            files.join(self.path, "data", attempt_id),
            partitionBy=list(self.partition_by),
        )
        if note:
            files.write_text(
                self.spark, files.join(self.path, "data", attempt_id, "_note"), note
            )
        files.write_text(self.spark, files.join(self.path, "complete", attempt_id), "")
        self._own_attempts[version] = attempt_id
        return version

    def note(self, version: int) -> str:
        """Return the note saved with a version."""
        return files.read_text(self.spark, files.join(self.folders()[version], "_note"))

    def notes(self) -> dict[str, str]:
        """Return the note of every committed write, keyed by directory, oldest first.

        Concurrent writes that were assigned the same version number are all included.
        """
        return {
            version_dir: files.read_text(self.spark, files.join(version_dir, "_note"))
            for _, version_dir in self._complete()
        }

    def discard_own(self, max_version: int) -> None:
        """Delete the versions written by this instance, up to and including `max_version`."""
        for version in [
            version for version in self._own_attempts if version <= max_version
        ]:
            attempt_id = self._own_attempts.pop(version)
            for subdir in ("complete", "data"):
                files.remove_owned_folder(
                    self.spark, files.join(self.path, subdir, attempt_id)
                )

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return sorted(self.folders())

    def load(self, version: int | None = None) -> DataFrame:
        """Read one version, by default the latest."""
        if version is None:
            versions = self.versions()
            if not versions:
                raise UnknownVersionError(f"{self.path} has no complete version")
            version = versions[-1]
        return self.load_many([version])

    def load_many(self, versions: list[int]) -> DataFrame:
        """Read the given versions in one scan, or return an empty DataFrame if none are given."""
        paths = self.folders()
        if missing_versions := [
            version for version in versions if version not in paths
        ]:
            raise UnknownVersionError(
                f"{self.path} has no version {missing_versions[0]}; it has {sorted(paths)}"
            )
        if not versions:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(paths[v] for v in versions)
        )

    def folders(self) -> dict[int, str]:
        """Map each committed version to its data directory."""
        return dict(self._complete())

    def _complete(self) -> list[tuple[int, str]]:
        return [
            (
                int(marker.name.partition("-")[0]),
                files.join(self.path, "data", marker.name),
            )
            for marker in files.list_folder(
                self.spark, files.join(self.path, "complete")
            )
        ]
