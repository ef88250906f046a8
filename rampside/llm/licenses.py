"""Detect license names and notices using n-gram matching and diagonal voting.

Each document's word n-grams are joined to the template n-grams. Every match votes for a
diagonal: its document position minus its template offset. An exact copy falls on one diagonal,
while an edited copy spans a few neighbouring diagonals, which are merged into a band. Each band
is verified by an ordered, one-to-one alignment of its words with the template.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rampside.llm.license_templates import TEMPLATES, Template
from rampside.llm.text import text_or_empty
from rampside.sources.workspace import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_MAX_BROADCAST_WORDS = 500_000


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return each document's `n_words` and verified license `spans`, sorted by start offset.

    A span has `start` and `end` word offsets (zero-based, end-exclusive), the `template` name and
    `label`, and a `score`: the aligned word count divided by the template or span length,
    whichever is greater. Words are runs of ASCII letters, digits and non-ASCII characters, and
    matching is case-insensitive for A-Z. Null or empty text has no words and no spans.
    """
    template_sizes = [
        len(re.findall(_WORD_PATTERN, template.text)) for template in templates
    ]
    if not template_sizes or not all(template_sizes):
        raise ValueError("there must be templates, and each must have a word")
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, ngram_size)
    if sum(template_sizes) <= _MAX_BROADCAST_WORDS:
        template_ngrams = F.broadcast(template_ngrams)
    lengths = sorted({min(size, ngram_size) for size in template_sizes})
    matches = materialize(_match_ngrams(docs, template_ngrams, lengths))

    span = F.struct("start", "end", F.col("name").alias("template"), "label", "score")
    spans = (
        _verify_bands(_group_diagonal_bands(matches))
        .groupBy("row")
        .agg(F.collect_list(span).alias("spans"))
    )
    documents = (
        matches.filter("position = 0").select("row", "doc_id", "n_words").distinct()
    )
    return documents.join(spans, "row", "left").select(
        "doc_id", "n_words", F.sort_array(F.coalesce("spans", F.array())).alias("spans")
    )


def _extract_words(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return each template n-gram and its `offset`. An undersized template yields one n-gram."""
    template_structs = [
        F.struct(
            F.lit(template_idx).alias("number"),
            *(F.lit(value).alias(field) for field, value in template._asdict().items()),
        )
        for template_idx, template in enumerate(templates)
    ]
    ngram_words = [F.get("gram", i) for i in range(ngram_size)]
    return (
        spark.range(0, 1, numPartitions=1)
        .select(F.inline(F.array(*template_structs)))
        .withColumn("words", _extract_words(F.col("text")))
        .selectExpr(
            "*", "size(words) AS size", f"least(size(words), {ngram_size}) AS k"
        )
        .selectExpr(
            "struct(number, name, label, min_score, max_drift, size, k) AS template",
            """posexplode(transform(sequence(1, size - k + 1), i -> slice(words, i, k)))
                AS (offset, gram)""",
        )
        .withColumn("gram_hash", F.xxhash64(F.size("gram"), *ngram_words))
    )


def _match_ngrams(
    docs: DataFrame, template_ngrams: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return exact n-gram matches, always keeping position 0 to retain unmatched documents."""
    words = F.col("words")
    shifted_words = [
        F.slice(words, i + 1, F.size(words)).alias(f"w{i}")
        for i in range(1, lengths[-1])
    ]
    ngram_words = [F.col(f"ahead.w{i}") for i in range(lengths[-1])]
    hashes = F.array(
        *(F.xxhash64(F.lit(length), *ngram_words[:length]) for length in lengths)
    )
    is_exact_match = F.slice(F.array(*ngram_words), 1, F.size("gram")) == F.col("gram")
    return (
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            _extract_words(text_or_empty()).alias("words"),
        )
        .withColumn("n_words", F.size(words).cast("long"))
        .select(
            *("row", "doc_id", "n_words"),
            F.posexplode_outer(F.arrays_zip(words.alias("w0"), *shifted_words)).alias(
                "at", "ahead"
            ),
        )
        .withColumn("hash", F.explode(hashes))
        .join(
            template_ngrams,
            (F.col("hash") == F.col("gram_hash")) & is_exact_match,
            "left",
        )
        .selectExpr(
            "row",
            "doc_id",
            "n_words",
            "coalesce(at, 0) AS position",
            "template",
            "offset",
        )
        .filter("offset IS NOT NULL OR position = 0")
    )


def _group_diagonal_bands(matches: DataFrame) -> DataFrame:
    """Group matches on neighbouring diagonals into bands, using a single shuffle by document.

    A diagonal with only one match is dropped as noise, unless the template is a single n-gram.
    """
    diagonal_window = Window.partitionBy("row", "template").orderBy("diagonal")
    within_max_drift = F.col("diagonal") - F.lag("diagonal").over(
        diagonal_window
    ) <= F.col("template.max_drift")
    return (
        matches.filter("offset IS NOT NULL")
        .select("row", "template", "position", "offset")
        .repartition("row")
        .groupBy("row", "template", F.expr("position - offset AS diagonal"))
        .agg(F.collect_list(F.struct("position", "offset")).alias("votes"))
        .filter("size(votes) > 1 OR template.size = template.k")
        .withColumn("opens_band", F.when(within_max_drift, 0).otherwise(1))
        .withColumn("band", F.sum("opens_band").over(diagonal_window))
        .groupBy("row", "template", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Score bands by greedy one-to-one word alignment and keep those that reach `min_score`."""
    alignment_sql = """aggregate(votes, named_struct('end', 0, 'template_end', 0, 'aligned', 0),
        (so_far, vote) -> if(
            vote.position + k > so_far.end AND vote.offset + k > so_far.template_end,
            named_struct(
                'end', vote.position + k,
                'template_end', vote.offset + k,
                'aligned', so_far.aligned + k
                    - greatest(0, so_far.end - vote.position, so_far.template_end - vote.offset)),
            so_far))"""
    return (
        bands.select("row", "template.*", "votes")
        .selectExpr(
            "*", "votes[0].position AS start", f"inline(array({alignment_sql}))"
        )
        .selectExpr("*", "aligned / greatest(size, end - start) AS score")
        .filter("score >= min_score")
    )
