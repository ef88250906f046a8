"""Where jobs write when the caller names no folder: below `spark.checkpoint.dir`.

That folder is shared by the whole cluster, so what is written there outlives any executor.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from rampside.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """Return the library's subdirectory of the session's checkpoint directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rampside-"))
        checkpoint_dir = sc.getCheckpointDir()
    return files.join(checkpoint_dir, "rampside")


def resolve_output_folder(spark: SparkSession, path: str | None) -> str:
    """Return `path` if given, otherwise a unique output path in the shared directory."""
    return (
        str(path)
        if path
        else files.join(get_shared_folder(spark), "output", uuid.uuid4().hex)
    )


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage like a checkpoint. Parquet also allows column pruning and gives
    the planner accurate size statistics, so the table is broadcast only if it is below the
    broadcast threshold. If checkpoint cleanup is enabled for the session, the table is deleted
    when the application exits.
    """
    spark = rows.sparkSession
    path = files.join(get_shared_folder(spark), "scratch", uuid.uuid4().hex)
    rows.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    if (
        spark.conf.get("spark.cleaner.referenceTracking.cleanCheckpoints", "false")
        == "true"
    ):
        files.remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)
