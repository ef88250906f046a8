"""Queries that run each operator with production settings on the corpus tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside.llm.decontamination import find_contamination
from rampside.llm.license_templates import BASE_TEMPLATES
from rampside.llm.licenses import find_licenses
from rampside.llm.line_dedup import LineRuns, remove_common_lines
from rampside.llm.mixing import plan_mix
from rampside.llm.quality_classifier import QualityClassifier, text_features
from rampside.llm.quality_rules import BASE_THRESHOLDS, apply_quality_rules
from rampside.llm.secret_scan import BASE_RULES, SecretLedger
from rampside.llm.simhash import cluster_by_simhash
from rampside.llm.text import joined_sha256
from rampside.llm.token_counts import count_tokens
from rampside.llm.training_order import write_training_shards
from rampside.llm.vocabularies import BytePairVocabulary, resolve_tokenizer_path
from rampside.sources import files
from rampside.sources.workspace import materialize, resolve_output_folder

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
TRAINING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `benchmark` or `labels` table."""
    return spark.read.parquet(files.join(source_dir, f"{name}.parquet"))


def held_out() -> Column:
    """Flag the 20% of documents whose labels are held out from classifier training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def secret_scan(
    spark: SparkSession, source_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest for base rules.

    Reuse the same `ledger_dir` to scan incrementally.
    """
    ledger = SecretLedger(spark, resolve_output_folder(spark, ledger_dir))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end))

    return ledger.scan(read_table(spark, source_dir)).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        joined_sha256(format_findings(filter_findings(*base_kinds))).alias(
            "base_sha256"
        ),
        F.array_join(format_findings(F.col("findings")), ",").alias("spans"),
    )


def training_shards(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token shards, and return the sequence index."""
    vocabulary = BytePairVocabulary.load(
        resolve_tokenizer_path(TRAINING_VOCABULARY, tokenizer_dir)
    )
    folder = resolve_output_folder(spark, output_dir)
    return write_training_shards(read_table(spark, source_dir), folder, vocabulary)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize matched items."""
    benchmark = read_table(spark, source_dir, "benchmark")
    return find_contamination(read_table(spark, source_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        joined_sha256(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    return plan_mix(read_table(spark, source_dir), SOURCE_WEIGHTS).usage()


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's main counts, `kept` flag and failed quality rules."""
    base_measures = F.lit([threshold.measure for threshold in BASE_THRESHOLDS])
    return apply_quality_rules(read_table(spark, source_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed", base_measures).alias("base_failed"),
        "kept",
        F.array_join("failed", ",").alias("failed_rules"),
    )


def common_line_removal(
    spark: SparkSession, source_dir: str, runs_dir: str | None = None
) -> DataFrame:
    """Remove lines found in ten or more documents, and return line counts and a text digest.

    Reusing a `runs_dir` includes documents from earlier runs in the document frequencies.
    """
    count_store = LineRuns(spark, resolve_output_folder(spark, runs_dir))
    return remove_common_lines(read_table(spark, source_dir), count_store).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def unigram_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    model_path = resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    return count_tokens(read_table(spark, source_dir), model_path)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, source_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with base template match positions."""
    base_names = [template.name for template in BASE_TEMPLATES]

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")

    return (
        find_licenses(read_table(spark, source_dir))
        .withColumn(
            "base", F.filter("spans", lambda span: span.template.isin(base_names))
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").cast("long").alias("first_word"),
            F.array_max("base.start").cast("long").alias("last_word"),
            format_labels("base.label").alias("base_labels"),
            format_labels("spans.label").alias("labels"),
            F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
        )
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the held-out labels."""
    docs = read_table(spark, source_dir)
    labels = read_table(spark, source_dir, "labels")
    features = materialize(docs.select("doc_id", text_features().alias("features")))
    classifier = QualityClassifier.fit(features, labels.filter(~held_out()))
    return features.select(
        "doc_id",
        held_out().alias("held_out"),
        classifier.score(F.col("features")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))
