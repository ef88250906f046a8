"""Remove lines shared by many documents, tracking counts in LSM-style sorted runs.

A run is a table of line hashes and their document counts, bucketed and sorted by hash. For each
new batch, a sort-merge anti join drops the hashes already known to be common, and the rest are
written as a level 0 run. Once a level has `fan_in` runs, they are compacted into one run at the
next level. All runs use the same bucketing, so only the incoming batch is shuffled.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside.llm.batches import map_texts
from rampside.llm.text import document_key, let, text_or_empty
from rampside.operators.joins import salted_join
from rampside.session import shuffle_partitions
from rampside.sources import files
from rampside.sources.workspace import materialize


class LineCountRun(NamedTuple):
    """A sorted run of line counts covering batches `first` to `last`, inclusive."""

    first: int
    last: int
    level: int
    folder: str


class LineRuns:
    """Persistent store of the document frequency of each line, accumulated across batches.

    A line's count stops growing once it reaches `min_documents` in a run. That threshold and the
    number of `buckets` are fixed when the store is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        buckets: int | None = None,
        fan_in: int = 4,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        settings_path = files.join(folder, "settings.json")
        if not files.exists(spark, settings_path):
            initial_settings = {
                "min_documents": min_documents,
                "buckets": buckets or shuffle_partitions(spark),
            }
            files.write_text(spark, settings_path, json.dumps(initial_settings))
        settings = json.loads(files.read_text(spark, settings_path))
        if settings["min_documents"] != min_documents:
            raise ValueError(
                f"{folder} counts up to {settings['min_documents']} documents"
            )
        self.spark = spark
        self.min_documents = min_documents
        self._folder = files.join(folder, "runs")
        self._deliveries = files.join(folder, "deliveries")
        self._buckets = settings["buckets"]
        self._fan_in = fan_in
        self._own_folders: set[str] = set()

    def runs(self) -> list[LineCountRun]:
        """List committed runs that have not been superseded by compaction, oldest first."""
        all_runs = [
            LineCountRun(
                *map(int, entry.name.split("-")[:3]),
                files.join(self._folder, entry.name),
            )
            for entry in files.list_folder(self.spark, self._folder)
        ]
        active_runs: list[LineCountRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last)):
            is_superseded = active_runs and run.last <= active_runs[-1].last
            if not is_superseded and files.exists(
                self.spark, files.join(run.folder, "_DONE")
            ):
                active_runs.append(run)
        return active_runs

    def next_batch(self) -> int:
        """Return the lowest batch id that `add` would not skip."""
        return max((run.last + 1 for run in self.runs()), default=0)

    def reserve(self, delivery: str | None, batches: int) -> range:
        """Reserve the next batch ids for a delivery, or return its existing reservation.

        An interrupted named delivery must finish first, or its remaining batches would be skipped.
        """
        reservations = {}
        for entry in files.list_folder(self.spark, self._deliveries):
            start, stop, name = entry.name.split("-")
            reservations[bytes.fromhex(name).decode()] = range(int(start), int(stop))
        if delivery in reservations:
            return reservations[delivery]
        start = self.next_batch()
        if unfinished := [
            name for name, batch_ids in reservations.items() if batch_ids.stop > start
        ]:
            raise ValueError(f"the delivery {unfinished[0]!r} must be finished first")
        if delivery is not None:
            marker = f"{start}-{start + batches}-{delivery.encode().hex()}"
            files.make_folder(self.spark, files.join(self._deliveries, marker))
        return range(start, start + batches)

    def add(self, batch_id: int, hashed_docs: DataFrame) -> None:
        """Add line counts for a batch of documents whose `lines` column holds `line_hashes()`.

        Batch ids must be increasing. A batch that has already been counted is skipped.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            doc_lines = hashed_docs.select(
                F.explode(F.array_distinct("lines")).alias("line")
            ).dropna()
            counts = doc_lines.groupBy("line").agg(F.count("*").alias("n_documents"))
            counts = counts.repartition(self._buckets, "line")
            with self._opened(runs) as stored_counts:
                saturated_counts = stored_counts.filter(
                    F.col("n_documents") >= self.min_documents
                )
                new_counts = counts.join(
                    saturated_counts.hint("merge"), "line", "left_anti"
                )
                runs.append(self._write(new_counts, batch_id, batch_id, level=0))
        while len(runs) >= self._fan_in and runs[-self._fan_in].level == runs[-1].level:
            runs[-self._fan_in :] = [self._compact(runs[-self._fan_in :])]

    def common_lines(self) -> DataFrame:
        """Return the `line` hashes seen in at least `min_documents` documents so far."""
        with self._opened(self.runs()) as stored_counts:
            common_counts = _sum_line_counts(stored_counts).filter(
                F.col("n_documents") >= self.min_documents
            )
            return materialize(common_counts.select("line"))

    def _compact(self, runs: Sequence[LineCountRun]) -> LineCountRun:
        """Merge runs into one. Runs written by an earlier process stay on disk but are ignored."""
        with self._opened(runs) as stored_counts:
            merged_run = self._write(
                _sum_line_counts(stored_counts),
                runs[0].first,
                runs[-1].last,
                runs[0].level + 1,
            )
        for folder in self._own_folders.intersection(run.folder for run in runs):
            files.remove_owned_folder(self.spark, folder)
        return merged_run

    def _write(
        self, counts: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> LineCountRun:
        folder = files.join(
            self._folder, f"{first_batch}-{last_batch}-{level}-{uuid.uuid4().hex}"
        )
        with self._table_name() as table_name:
            writer = counts.write.bucketBy(self._buckets, "line").sortBy("line")
            writer.saveAsTable(
                table_name, "parquet", path=files.qualify_path(self.spark, folder)
            )
        files.write_text(self.spark, files.join(folder, "_DONE"), "")
        self._own_folders.add(folder)
        return LineCountRun(first_batch, last_batch, level, folder)

    @contextmanager
    def _opened(self, runs: Sequence[LineCountRun]) -> Iterator[DataFrame]:
        """Expose runs as partitions of one bucketed table, so a task reads one bucket of each run.

        A union of bucketed scans is unsafe: Spark plans it as if the buckets stayed co-located.
        """
        with self._table_name() as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} (line binary, n_documents bigint) USING parquet
                PARTITIONED BY (run bigint)
                CLUSTERED BY (line) SORTED BY (line) INTO {self._buckets} BUCKETS
                {self._location(self._folder)}"""
            )
            for run in runs:
                partition_spec = (
                    f"PARTITION (run = {run.first}) {self._location(run.folder)}"
                )
                self.spark.sql(f"ALTER TABLE {table_name} ADD {partition_spec}")
            yield self.spark.table(table_name).drop("run")

    def _location(self, folder: str) -> str:
        return "LOCATION '{}'".format(
            files.qualify_path(self.spark, folder).replace("'", r"\'")
        )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. Dropping an external table keeps
        its files.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def line_hashes() -> Column:
    """Return a 128-bit hash for each line of `text`, or null for a blank line.

    Leading and trailing ASCII whitespace is stripped and A-Z is lower-cased before hashing.
    """
    return map_texts(_hash_lines, "array<binary>")


def remove_common_lines(
    docs: DataFrame, store: LineRuns, batches: int = 4, delivery: str | None = None
) -> DataFrame:
    """Add the documents' line counts to `store`, then remove all common lines from them.

    Returns `doc_id`, the original `n_lines`, `n_dropped` and the cleaned `text`. `batches` bounds
    the size of each shuffle without affecting the result. Null or empty text is one blank line,
    and blank lines are always kept. Duplicate rows count as separate documents.

    `delivery` is a short idempotency key: its documents are counted exactly once across retries,
    even after a partial failure. Without it, every call counts the documents again.
    """
    cleaned_docs = _count_and_remove_lines(
        docs.select("doc_id", "text"), store, batches, delivery
    )
    return cleaned_docs.select("others.doc_id", "n_lines", "n_dropped", "text")


def remove_common_lines_keep_columns(
    docs: DataFrame, store: LineRuns, batches: int = 4, delivery: str | None = None
) -> DataFrame:
    """Clean `text` as in `remove_common_lines`, preserving all input columns."""
    columns = (
        F.col("text") if name == "text" else F.col("others")[name]
        for name in docs.columns
    )
    return (
        _count_and_remove_lines(docs, store, batches, delivery)
        .select(*columns)
        .toDF(*docs.columns)
    )


def _count_and_remove_lines(
    docs: DataFrame, store: LineRuns, batches: int, delivery: str | None
) -> DataFrame:
    """Update `store` and remove common lines from each document.

    Returns `n_lines`, `n_dropped`, the cleaned `text` and an `others` struct of the other columns.
    """
    batch_ids = store.reserve(delivery, batches)
    hashed_docs = materialize(
        docs.select(
            document_key().alias("key"),
            line_hashes().alias("lines"),
            F.pmod(F.hash("doc_id"), F.lit(len(batch_ids))).alias("batch"),
        ),
        "batch",
    )
    for i, batch_id in enumerate(batch_ids):
        store.add(batch_id, hashed_docs.filter(F.col("batch") == i))

    lines = hashed_docs.selectExpr(
        "key", "posexplode(lines) AS (position, line)"
    ).dropna()
    common_lines = salted_join(lines, store.common_lines(), ["line"], "left_semi")
    positions_by_doc = common_lines.groupBy("key").agg(
        F.collect_set("position").alias("dropped")
    )
    passthrough_columns = F.struct(
        *(f"`{name}`" for name in docs.columns if name != "text")
    ).alias("others")
    texts = docs.select(
        document_key().alias("key"), passthrough_columns, text_or_empty().alias("text")
    )
    dropped_positions = F.coalesce("dropped", F.array())

    def drop_lines(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.size(dropped_positions).cast("long").alias("n_dropped"),
            F.array_join(
                F.transform(retained_positions, lambda position: lines[position]), "\n"
            ).alias("text"),
        )

    return texts.join(positions_by_doc, "key", "left").select(
        "others", F.inline(F.array(let(F.split("text", "\n"), drop_lines)))
    )


def _sum_line_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("line").agg(F.sum("n_documents").alias("n_documents"))


def _hash_lines(texts: list[bytes]) -> list[list[bytes | None]]:
    lines_by_doc = (map(bytes.strip, text.lower().split(b"\n")) for text in texts)
    return [
        [xxhash.xxh3_128_digest(line) if line else None for line in lines]
        for lines in lines_by_doc
    ]
