"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row key words lines hash size rank score document node blob path batch slot".split()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\n\r\x0b\x0c ", ""),
    (903, "One", "b"),
    (904, "İstanbul K ÄÖ ſ x   😀\x00y\x1cz\u0085 [a]_b", "é"),
    (905, "the same row twice\nthe same row twice", "a"),
    (905, "the same row twice\nthe same row twice", "a"),
    (905, "the same id with another text", "b"),
    (None, "a text without an id", None),
    (None, None, None),
    (-7, "x" * 20_000, "b"),
    (906, generate_text(1, 70_000, 60), "a"),
]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding columns with conflicting names."""
    df = frame(spark, DOCUMENTS_SCHEMA, [(*row, "a")[:3] for row in rows]).coalesce(
        n_partitions
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def read_table_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    """Read the selected columns of a test data table as row tuples."""
    table = pq.read_table(f"{data_dir(scale)}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns (all by default) for order-insensitive row comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
