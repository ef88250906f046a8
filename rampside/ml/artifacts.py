"""Save and load fitted stages as human-readable JSON settings and Parquet tables, without pickle."""

import json
import uuid
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rampside.session import run_concurrently
from rampside.sources import files

_MANIFEST = "manifest.json"


def save_artifact(
    spark: SparkSession, path: str, settings: dict[str, Any], **tables: DataFrame
) -> None:
    """Write the tables and then the manifest, whose presence marks the artifact as complete.

    An interrupted save can be retried; a complete artifact is never overwritten.
    """
    table_metadata = {
        name: {"folder": f"{name}-{uuid.uuid4().hex}", "schema": df.schema.jsonValue()}
        for name, df in tables.items()
    }
    paths = {
        name: files.join(path, entry["folder"])
        for name, entry in table_metadata.items()
    }
    run_concurrently(
        spark, *(partial(tables[name].write.parquet, paths[name]) for name in tables)
    )
    manifest = json.dumps({"settings": settings, "tables": table_metadata})
    files.write_text(spark, files.join(path, _MANIFEST), manifest)


def artifact_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a complete artifact exists at `path`."""
    return files.exists(spark, files.join(path, _MANIFEST))


def load_artifact(
    spark: SparkSession, path: str
) -> tuple[dict[str, Any], dict[str, DataFrame]]:
    """Load the settings and tables written by `save_artifact`."""
    manifest = json.loads(files.read_text(spark, files.join(path, _MANIFEST)))
    tables = {}
    for name, entry in manifest["tables"].items():
        reader = spark.read.schema(StructType.fromJson(entry["schema"]))
        tables[name] = reader.parquet(files.join(path, entry["folder"]))
    return manifest["settings"], tables
