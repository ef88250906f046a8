"""Detect benchmark contamination with a prefix-filtered set similarity join.

A passage of m shingles matches a document window of the same length if at least t of its
shingles occur in the window, each within m - t words of its expected position, where
t = ceil(m * containment). Any matching window must contain one of the passage's m - t + 1 rarest
shingles, so only that prefix is joined. Length and position filters then bound the window's
start offset, and candidates are verified by exact word comparison.

Texts are scanned twice and never shuffled: once to compute the document frequency of the
benchmark shingles, and once to extract the prefix shingles with their surrounding context.
"""

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rampside.llm.batches import map_texts
from rampside.llm.shingles import Sieve, TokenizedTexts
from rampside.llm.text import document_key, let
from rampside.operators.joins import salted_join
from rampside.sources.workspace import materialize

_ITEM_SCHEMA = "struct<words: array<string>, hashes: array<bigint>>"
_PROBE_RESULT_SCHEMA = (
    "struct<n_words: bigint, probes: array<struct<"
    "hash: bigint, position: int, context_start: int, context: array<string>>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = 10,
    containment: float = 1.0,
    shingle_words: int = 5,
) -> DataFrame:
    """Return `n_words`, `n_hit`, contaminated word `spans` and matched `item_ids` per document.

    Passages are sliding windows of `window_words` words over the benchmark's (`item_id`, `text`)
    rows. A shorter item is a single passage, as is every item if `window_words` is None. A
    `containment` of 1 requires an exact match; lower values tolerate edits.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Null
    text has no words, and an item without words matches nothing. Item ids are returned as sorted,
    distinct strings; an item with a null id still matches but is omitted from `item_ids`.
    Duplicate items count once.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    shingle_words = min(shingle_words, window_words or shingle_words)
    shingles = materialize(
        _build_passage_shingles(benchmark, window_words, containment, shingle_words)
    )
    lengths, reach = shingles.selectExpr(
        "collect_set(shingle_words)", "max(size(words))"
    ).first()
    prefixes = materialize(_select_prefix_shingles(shingles, docs, lengths))

    probe_result = map_texts(
        partial(_extract_probes, lengths, reach, Sieve.of(prefixes)),
        _PROBE_RESULT_SCHEMA,
    )
    doc_probes = materialize(
        docs.select("doc_id", probe_result.alias("probed")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "probed.*"
        )
    )
    matches = (
        _find_passage_matches(doc_probes, prefixes)
        .groupBy("row")
        .agg(
            F.expr(
                "flatten(collect_set(sequence(start, start + size(words) - 1))) AS hit"
            ),
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
        .withColumn("hit", F.sort_array(F.array_distinct("hit")))
    )
    matched_positions = F.coalesce("hit", F.array())
    return doc_probes.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.size(matched_positions).cast("long").alias("n_hit"),
        let(matched_positions, _positions_to_spans).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents flagged by `find_contamination`, preserving all input columns."""
    keyed_docs = docs.select(document_key().alias("doc_id"), "text")
    contaminated_ids = (
        find_contamination(keyed_docs, benchmark, **options)
        .filter("n_hit > 0")
        .select("doc_id")
    )
    rows = docs.select(document_key().alias("doc_id"), F.struct("*").alias("document"))
    return rows.join(materialize(contaminated_ids), "doc_id", "left_anti").select(
        "document.*"
    )


def _build_passage_shingles(
    benchmark: DataFrame,
    window_words: int | None,
    containment: float,
    shingle_words: int,
) -> DataFrame:
    """Return one row per passage shingle, with its `offset`, `hash` and the passage's `words`."""
    shingled_item = map_texts(partial(_shingle_items, shingle_words), _ITEM_SCHEMA)
    length_sql = (
        f"least(size(words), {window_words})" if window_words else "size(words)"
    )
    return (
        benchmark.select(F.col("item_id").cast("string"), shingled_item.alias("item"))
        .selectExpr("item_id", "inline(array(item))")
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"{length_sql} AS length",
            f"least({length_sql}, {shingle_words}) shingle_words",
        )
        .selectExpr(
            "item_id",
            "shingle_words",
            """inline(array_distinct(transform(sequence(1, size(words) - length + 1), i -> struct(
                slice(words, i, length) AS words,
                slice(hashes, i, length - shingle_words + 1) AS hashes))))""",
        )
        .selectExpr(
            "item_id",
            "words",
            "shingle_words",
            f"int(size(hashes) - ceil(size(hashes) * {containment})) AS slack",
            "posexplode(hashes) AS (offset, hash)",
        )
    )


def _select_prefix_shingles(
    shingles: DataFrame, docs: DataFrame, lengths: list[int]
) -> DataFrame:
    """Select each passage's prefix: its `slack + 1` shingles with the lowest document frequency."""
    candidate_hashes = map_texts(
        partial(_find_candidate_hashes, lengths, Sieve.of(shingles)), "array<bigint>"
    )
    doc_frequencies = (
        docs.select(F.explode(candidate_hashes).alias("hash")).groupBy("hash").count()
    )
    frequency_window = Window.partitionBy("words", "item_id").orderBy(
        "count", "hash", "offset"
    )
    return (
        shingles.join(doc_frequencies, "hash", "left")
        .withColumn("rank", F.dense_rank().over(frequency_window))
        .filter("rank <= slack + 1")
        .drop("rank", "count")
    )


def _find_passage_matches(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the document `row` and `start` offset of every verified passage match."""
    probes = doc_probes.select("row", "n_words", F.inline("probes"))
    candidates = (
        salted_join(probes, prefixes, ["hash"])
        .filter("n_words >= size(words)")
        .selectExpr(
            "*",
            "greatest(0, position - least(offset + slack, size(words) - shingle_words)) earliest",
            "least(int(n_words) - size(words), position - greatest(offset - slack, 0)) latest",
        )
        .filter("earliest <= latest")
        .selectExpr("*", "explode(sequence(earliest, latest)) AS start")
    )
    missing_shingles_sql = """filter(sequence(1, size(words) - shingle_words + 1), i -> NOT exists(
        sequence(greatest(1, i - slack), least(size(words) - shingle_words + 1, i + slack)),
        j -> slice(context, start - context_start + j, shingle_words)
            = slice(words, i, shingle_words)))"""
    return candidates.filter(f"size({missing_shingles_sql}) <= slack")


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal contiguous [start, end) spans."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")),
    )


def _shingle_items(shingle_words: int, texts: list[bytes]) -> list[tuple]:
    """Return each item's words and shingle hashes. An undersized item yields one short shingle."""
    tokens = TokenizedTexts(texts)
    hashes_by_length = dict(tokens.shingles(range(1, shingle_words + 1)))
    items = []
    for start, stop in pairwise(tokens.bounds.tolist()):
        length = max(1, min(shingle_words, stop - start))
        item_hashes = hashes_by_length[length][start : stop - length + 1]
        items.append((tokens.between(start, stop), item_hashes.view("int64").tolist()))
    return items


def _find_candidate_hashes(
    lengths: list[int], sieve: Sieve, texts: list[bytes]
) -> list[set[int]]:
    candidate_hashes = [set() for _ in texts]
    for text_idx, _, shingle_hash in TokenizedTexts(texts).sieved(lengths, sieve):
        candidate_hashes[text_idx].add(shingle_hash)
    return candidate_hashes


def _extract_probes(
    lengths: list[int], reach: int, sieve: Sieve, texts: list[bytes]
) -> list[tuple]:
    """Return each text's word count and candidate shingles, with context within `reach` words."""
    tokens = TokenizedTexts(texts)
    bounds = tokens.bounds.tolist()
    results = [(stop - start, []) for start, stop in pairwise(bounds)]
    for text_idx, word_idx, shingle_hash in tokens.sieved(lengths, sieve):
        text_start = bounds[text_idx]
        start, stop = max(text_start, word_idx - reach + 1), min(
            bounds[text_idx + 1], word_idx + reach
        )
        results[text_idx][1].append(
            (
                shingle_hash,
                word_idx - text_start,
                start - text_start,
                tokens.between(start, stop),
            )
        )
    return results
