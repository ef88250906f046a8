"""Run one corpus operator from a Parquet table of documents to a new folder.

A command that filters or rewrites documents gives a table that the next command can read.
"""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rampside.llm.decontamination import drop_contaminated
from rampside.llm.licenses import find_licenses
from rampside.llm.line_dedup import LineRuns, remove_common_lines_keep_columns
from rampside.llm.mixing import mix_documents
from rampside.llm.quality_classifier import QualityClassifier, text_features
from rampside.llm.quality_rules import apply_quality_rules
from rampside.llm.queries import MIN_QUALITY
from rampside.llm.secret_scan import SecretLedger
from rampside.llm.simhash import drop_near_duplicates
from rampside.llm.token_counts import count_tokens
from rampside.llm.training_order import write_training_shards
from rampside.llm.vocabularies import BytePairVocabulary
from rampside.session import build_session
from rampside.sources import files


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a command. One whose output exists stops before it adds to a ledger or to line counts."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    spark = spark or build_session()
    if files.exists(spark, options.output):
        parser.error(f"{options.output} already exists")
    options.run(spark.read.parquet(options.documents), options)


def scan_secrets(docs: DataFrame, options: Namespace) -> None:
    """List where each text holds a credential, scanning only what the ledger has not seen."""
    ledger = SecretLedger(docs.sparkSession, options.ledger)
    ledger.scan(docs, options.path_columns).write.parquet(options.output)


def scan_licenses(docs: DataFrame, options: Namespace) -> None:
    """List the license names and notices in each document."""
    find_licenses(docs).write.parquet(options.output)


def check_rules(docs: DataFrame, options: Namespace) -> None:
    """List each document's quality measures and the rules that it fails."""
    apply_quality_rules(docs).write.parquet(options.output)


def fit_quality(docs: DataFrame, options: Namespace) -> None:
    """Fit the quality classifier on the labelled documents, and store it."""
    labels = docs.sparkSession.read.parquet(options.labels)
    classifier = QualityClassifier.fit(
        docs, labels, options.max_rows, features=text_features()
    )
    classifier.save(docs.sparkSession, options.output)


def filter_quality(docs: DataFrame, options: Namespace) -> None:
    """Keep the documents that a stored quality classifier accepts."""
    score = QualityClassifier.load(docs.sparkSession, options.model).score(
        text_features()
    )
    docs.filter(score >= options.min_score).write.parquet(options.output)


def drop_lines(docs: DataFrame, options: Namespace) -> None:
    """Count a new delivery's lines, and take out those that many documents have held."""
    runs = LineRuns(docs.sparkSession, options.runs, options.min_documents)
    remove_common_lines_keep_columns(
        docs, runs, delivery=options.delivery
    ).write.parquet(options.output)


def drop_duplicates(docs: DataFrame, options: Namespace) -> None:
    """Keep one document of each group of near duplicates."""
    drop_near_duplicates(docs, max_distance=options.max_distance).write.parquet(
        options.output
    )


def decontaminate(docs: DataFrame, options: Namespace) -> None:
    """Keep the documents that hold no passage of the benchmark."""
    benchmark = docs.sparkSession.read.parquet(options.benchmark)
    settings = {
        "window_words": options.window_words,
        "containment": options.containment,
    }
    drop_contaminated(docs, benchmark, **settings).write.parquet(options.output)


def mix(docs: DataFrame, options: Namespace) -> None:
    """Repeat or leave out documents until each source has its weight."""
    settings = {
        "share": options.share,
        "max_epochs": options.max_epochs,
        "seed": options.seed,
    }
    mix_documents(docs, options.weights, **settings).write.parquet(options.output)


def count(docs: DataFrame, options: Namespace) -> None:
    """Count each document's unigram tokens."""
    count_tokens(docs, options.model).write.parquet(options.output)


def write_shards(docs: DataFrame, options: Namespace) -> None:
    """Write token ids as binary shards in training order."""
    vocabulary = BytePairVocabulary.load(options.vocabulary)
    write_training_shards(
        docs, options.output, vocabulary, options.key, options.sequence_length
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m rampside.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable[[DataFrame, Namespace], None]) -> Callable:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        command.add_argument("documents", help="Parquet table with doc_id and text")
        command.add_argument("output", help="folder to write, which must not exist")
        return command.add_argument

    option = add(scan_secrets)
    option("--ledger", required=True, help="folder that remembers earlier scans")
    option(
        "--path-columns",
        nargs="+",
        default=["doc_id"],
        help="what names a version of a file",
    )
    add(scan_licenses)
    add(check_rules)
    option = add(fit_quality)
    option(
        "--labels", required=True, help="Parquet table with doc_id and quality, 0 or 1"
    )
    option("--max-rows", type=int, default=100_000, help="most labelled rows to fit on")
    option = add(filter_quality)
    option("--model", required=True, help="folder that fit-quality wrote")
    option("--min-score", type=float, default=MIN_QUALITY)
    option = add(drop_lines)
    option(
        "--runs",
        required=True,
        help="folder with the line counts of earlier deliveries",
    )
    option(
        "--delivery",
        required=True,
        help="a name for these documents, which count only once",
    )
    option("--min-documents", type=int, default=10)
    option = add(drop_duplicates)
    option(
        "--max-distance",
        type=int,
        default=4,
        help="bits in which fingerprints may differ",
    )
    option = add(decontaminate)
    option("--benchmark", required=True, help="Parquet table with item_id and text")
    option("--window-words", type=int, default=10)
    option(
        "--containment",
        type=float,
        default=1.0,
        help="below 1, edited passages count too",
    )
    option = add(mix)
    option(
        "--weights", required=True, type=json.loads, help='like {"web": 3, "books": 1}'
    )
    option(
        "--share", type=float, default=1.0, help="size of the mix against the corpus"
    )
    option("--max-epochs", type=int, default=3)
    option("--seed", type=int, default=0)
    option = add(count)
    option("--model", required=True, help="SentencePiece model file")
    option = add(write_shards)
    option("--vocabulary", required=True, help=".tiktoken rank file")
    option("--key", default="epoch-0", help="selects the order")
    option("--sequence-length", type=int, default=4096)
    return parser
