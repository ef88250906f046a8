"""Corpus pipeline: filter, deduplicate, decontaminate, mix and pack into shuffled token shards.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rampside.llm.decontamination import drop_contaminated
from rampside.llm.mixing import mix_documents
from rampside.llm.quality_classifier import QualityClassifier, text_features
from rampside.llm.queries import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    TRAINING_VOCABULARY,
    held_out,
    read_table,
)
from rampside.llm.simhash import drop_near_duplicates
from rampside.llm.training_order import write_training_shards
from rampside.llm.vocabularies import BytePairVocabulary, resolve_tokenizer_path
from rampside.sources import files
from rampside.sources.versions import VersionedTable
from rampside.sources.workspace import materialize, resolve_output_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Keep all rows if no training labels exist."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    classifier = QualityClassifier.fit(docs, labels, features=text_features())
    return docs.filter(classifier.score(text_features()) >= MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. All texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, dropping empty texts."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def write_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenize all rows, write the shards in training order, and return the sequence index."""
    vocabulary = BytePairVocabulary.load(resolve_tokenizer_path(TRAINING_VOCABULARY))
    return write_training_shards(
        docs, resolve_output_folder(spark, output_dir), vocabulary
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_shards", write_shards),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet.

    Shards are written to `output_dir`, which defaults to a new directory under
    `spark.checkpoint.dir`. If `work_dir` is set, each filter's output is checkpointed there and a
    rerun resumes after the last completed one. Use a new `work_dir` when the input tables change.
    """
    *filter_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir)
    for name, stage in filter_stages:
        if work_dir is None:
            docs = materialize(stage(spark, docs, sf_dir))
        else:
            docs = _load_or_run_stage(stage, docs, sf_dir, files.join(work_dir, name))
    return write_stage(spark, docs, sf_dir, output_dir)


def _load_or_run_stage(
    stage: Callable, docs: DataFrame, sf_dir: str, folder: str
) -> DataFrame:
    """Load the stage's checkpoint from `folder`, running the stage first if none is complete."""
    spark = docs.sparkSession
    table = VersionedTable(spark, folder, docs.schema)
    source = files.qualify_path(spark, sf_dir)
    if not table.versions():
        writer = (
            stage(spark, docs, sf_dir)
            .write.format("parquet")
            .option("compression", "zstd")
        )
        table.publish(writer, note=source)
    if set(table.notes().values()) != {source}:
        raise ValueError(f"{folder} was not made from {source}")
    return table.load()
