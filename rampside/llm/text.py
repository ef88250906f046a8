"""Column expressions and word lists that several operators share."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have not or
    der die und in den von zu das mit sich des auf für ist im dem nicht eine ein als
    de la le et les des en un du une que pour est dans qui par au sur pas avec
    de la que el en y los se las del un por con no una su para al es lo
    """.split())


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def document_key(*columns: str) -> Column:
    """Build a non-null key that sorts by `doc_id` and distinguishes duplicate ids by content hash.

    The cast matches the exact type the key has when read back from a table. Otherwise a join with
    such a table would add an implicit cast and reshuffle rows already partitioned by this key.
    """
    key = F.struct("doc_id", F.xxhash64("text", *columns))
    return key.cast("struct<id: bigint, content: bigint>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for every array element in a lambda that references it.
    """
    return F.transform(F.array(value), body)[0]


def joined_sha256(strings: Column) -> Column:
    """Return the SHA-256 of the comma-joined strings, in lowercase hexadecimal."""
    return F.sha2(F.array_join(strings, ","), 256)
