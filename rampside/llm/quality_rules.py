"""Quality rules: a table of thresholds, compiled into one shuffle-free Spark projection."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampside.functions.values import all_of
from rampside.llm.text import NON_WHITESPACE_PATTERN, STOP_WORDS, text_or_empty


class Threshold(NamedTuple):
    """Inclusive bounds that a document's `measure` must fall within to pass."""

    measure: str
    low: float = 0.0
    high: float = float("inf")


# Maps each ratio to its (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    "shouted_line_ratio": ("n_shouted_lines", "n_lines"),
}

BASE_THRESHOLDS = (
    Threshold("n_words", low=50),
    Threshold("repeat_word_ratio", high=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", low=3, high=10),
    Threshold("symbol_ratio", high=0.1),
    Threshold("stop_word_ratio", low=0.05),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3),
    Threshold("shouted_line_ratio", high=0.5),
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_LINE_PATTERNS = {
    "n_bullet_lines": r"\A\s*[-*•‣◦]\s",
    "n_ellipsis_lines": r"(?s)\A.*+(?<=(\.\.\.|…)\s{0,3})",
    "n_shouted_lines": r"(?s)\A(?=\P{Ll}*+\z).*?\p{Lu}{2}",
}


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each document's counts, ratios, `failed` measures and `kept` flag.

    Words are split on ASCII whitespace, and blank lines are not counted. All counts are zero for
    null or empty text, and a ratio with a zero denominator is 0.
    """
    ratios = {
        name: F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
        for name, (numerator, denominator) in RATIOS.items()
    }
    failures = [
        F.when(~F.col(name).between(low, high), name) for name, low, high in thresholds
    ]
    return (
        _compute_text_counts(docs, stop_words)
        .withColumns(ratios)
        .withColumn("failed", F.array_compact(F.array(*failures).cast("array<string>")))
        .withColumn("kept", F.size("failed") == 0)
    )


def _compute_text_counts(docs: DataFrame, stop_words: Collection[str]) -> DataFrame:
    words, lines = F.col("words"), F.col("lines")
    stop_word_variants = sorted(
        {form for w in stop_words for form in (w, w.capitalize(), w.upper())}
    )

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": F.size(lines),
        **{
            name: count_matching_lines(pattern)
            for name, pattern in _LINE_PATTERNS.items()
        },
    }
    # The last two trigrams are padded with nulls, so they never match another trigram.
    trigrams = F.arrays_zip(
        words.alias("first"),
        F.slice(words, 2, F.size(words)).alias("second"),
        F.slice(words, 3, F.size(words)).alias("third"),
        F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))).alias("start"),
    )
    counts_struct = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn(
            "words", F.regexp_extract_all("text", F.lit(NON_WHITESPACE_PATTERN), 0)
        )
        .withColumn(
            "lines",
            F.filter(
                F.split("text", "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
            ),
        )
        .withColumn("windows", F.sort_array(trigrams))
        # `inline` blocks predicate pushdown. Without it, the sort above would be copied into a
        # downstream filter and re-evaluated for every word.
        .select("doc_id", F.inline(F.array(counts_struct)))
    )


def _count_repeated_words(trigrams: Column) -> Column:
    """Count words covered by repeated trigrams. Expects sorted input so duplicates are adjacent."""

    def trigrams_equal(a: Column, b: Column) -> Column:
        return all_of(a[field] == b[field] for field in ("third", "second", "first"))

    def get_duplicate_starts(trigram: Column, i: Column) -> Column:
        next_trigram = F.get(trigrams, i + 1)
        return F.when(
            trigrams_equal(trigram, next_trigram),
            F.array(trigram["start"], next_trigram["start"]),
        )

    def add_covered_words(acc: Column, start: Column) -> Column:
        n_added = F.least(F.lit(3), start - acc["start"])
        return F.struct(start.alias("start"), (acc["words"] + n_added).alias("words"))

    starts = F.sort_array(
        F.flatten(F.array_compact(F.transform(trigrams, get_duplicate_starts)))
    )
    initial = F.struct(F.lit(-3).alias("start"), F.lit(0).alias("words"))
    return F.aggregate(starts, initial, add_covered_words)["words"]
