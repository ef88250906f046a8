"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, and their words are split into fixed-size
blocks. Slot i of the mix is assigned to the source whose interval of the cumulative targets
contains the i-th van der Corput point. A source's k-th slot receives its k-th block. As a result,
any contiguous range of slots approximates the target proportions, and the full mix meets each
source's target word count exactly.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampside.llm.text import NON_WHITESPACE_PATTERN, document_key, text_or_empty
from rampside.operators.joins import salted_join
from rampside.operators.running import with_preceding_count, with_running_totals
from rampside.session import shuffle_partitions
from rampside.sources.workspace import materialize

# Either a mapping from source name to weight (unlisted sources get 0), or a sequence assigned
# round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_POINTS_PER_CELL = 1024


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. Contains no document text.

    `documents` has a `row` for each input row, with `doc_id`, `size`, `source_size` and `target`.
    `pieces` maps word ranges (`row`, `first_word`, `n_words`) to their output `slot`.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return every document with its sampled word count (`taken`), including repeats."""
        sampled_counts = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(sampled_counts, "row", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix weighted by `source`, with a budget of `share` times the corpus word count.

    Each source is capped at `max_epochs` epochs, and any shortfall is redistributed to the other
    sources by weight. Null is treated as a regular source. Documents without words are never
    sampled, and a source's last sampled document may be truncated. The plan depends on the seed,
    but not on row order or partitioning. Duplicate rows count separately.
    """
    doc_sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            F.expr("coalesce(concat('0', source), '1') AS source_key"),
            F.regexp_count(text_or_empty(), F.lit(NON_WHITESPACE_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources = materialize(
        _with_block_counts(
            _compute_source_targets(doc_sizes, weights, share, max_epochs), block_words
        )
    )
    documents = salted_join(doc_sizes, sources, ["source_key"])
    pieces = _split_into_blocks(documents, block_words, seed).join(
        _schedule_blocks(sources), ["block", "rank"]
    )
    return MixPlan(documents, pieces.drop("block", "rank"))


def mix_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Sample, repeat and order documents according to `plan_mix`, preserving all input columns.

    Text is never truncated: a document that crosses its source's target is included if at least
    half of it fits. Each partition holds a fixed range of slots, so a rerun produces the same
    rows in the same files.
    """
    join_key = document_key("source").alias("doc_id")
    plan = plan_mix(docs.select(join_key, "source", "text"), weights, **options)
    slot_assignments = materialize(
        plan.pieces.groupBy("row", "epoch", "doc_id", "size")
        .agg(F.min("slot").alias("slot"), F.sum("n_words").alias("taken"))
        .filter("2 * taken >= size")
        .select("doc_id", "slot", F.xxhash64("doc_id", "epoch").alias("place"))
    )
    unique_docs = docs.select(join_key, F.struct("*").alias("document")).dropDuplicates(
        ["doc_id"]
    )
    n_slots = (slot_assignments.agg(F.max("slot")).first()[0] or 0) + 1
    n_partitions = min(n_slots, shuffle_partitions(docs.sparkSession))
    return (
        unique_docs.join(slot_assignments, "doc_id")
        .repartitionById(
            n_partitions, F.expr(f"int(slot * {n_partitions} DIV {n_slots})")
        )
        .sortWithinPartitions("slot", "place")
        .select("document.*")
    )


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("rank") % len(weights)
        ]
    weight_cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return F.coalesce(*weight_cases, F.lit(0.0))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Return each source with its `rank` by name and its `target` word count."""
    source_totals = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    ranked_sources = with_preceding_count(source_totals, [], ["source_key"], "rank")
    allocation_columns = {
        "weight": _source_weight(weights),
        "most": F.col("source_size") * max_epochs,
    }
    sources = materialize(ranked_sources.withColumns(allocation_columns).drop("source"))

    # Water-filling allocation: `level` is the word count per unit of weight. Redistributing the
    # excess from capped sources raises it, which may cap further sources.
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("most") <= F.col("weight") * level
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, F.col("most")).otherwise(0)
        )
        words_per_weight = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, F.col("weight")))
        )
        n_capped, next_level = sources.agg(
            F.count_if(is_capped), words_per_weight
        ).first()
        if next_level is None or n_capped == prev_n_capped:
            target = F.least(F.col("most").cast("double"), F.col("weight") * level)
            return sources.withColumn("target", target).drop("weight", "most")
        level = max(level, next_level)
        prev_n_capped = n_capped


def _with_block_counts(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's rounded word `quota`, its `n_blocks` and the running total of blocks."""
    block_counts = sources.selectExpr(
        "*",
        "bigint(round(target)) AS quota",
        f"(quota + {block_words - 1}) DIV {block_words} AS n_blocks",
    )
    bucket = F.expr("rank DIV 65536")
    return with_running_totals(
        block_counts, [], ["rank"], bucket, {"end_point": "n_blocks"}
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign each `slot` a source `rank` and a `block` index within that source.

    The first 2^k van der Corput points, scaled by 2^k, are a permutation of range(2^k), so every
    source gets exactly its number of blocks. Points beyond the last source leave their slot empty.
    """
    total_blocks = sources.agg(F.max("end_point")).first()[0] or 0
    n_bits = max(1, (total_blocks - 1).bit_length())
    points = (
        sources.sparkSession.range(1 << n_bits)
        .selectExpr(
            "id AS slot",
            f"bigint(conv(reverse(lpad(bin(id), {n_bits}, '0')), 2, 10)) point",
        )
        .filter(f"point < {total_blocks}")
        .selectExpr("*", f"point DIV {_POINTS_PER_CELL} AS cell")
    )
    source_intervals = sources.filter("n_blocks > 0").selectExpr(
        "rank",
        "end_point - n_blocks AS first_point",
        "end_point",
        f"""explode(sequence((end_point - n_blocks) DIV {_POINTS_PER_CELL},
            (end_point - 1) DIV {_POINTS_PER_CELL})) AS cell""",
    )
    slot_assignments = (
        points.join(source_intervals, "cell")
        .filter("first_point <= point AND point < end_point")
        .selectExpr("slot", "rank", "1 AS one")
    )
    bucket = F.shiftright("slot", n_bits // 2)
    numbered_slots = with_running_totals(
        slot_assignments, ["rank"], ["slot"], bucket, {"drawn": "one"}
    )
    return numbered_slots.selectExpr("slot", "rank", "drawn - 1 AS block")


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota and split them into blocks."""
    epoch_docs = (
        documents.filter("size > 0 AND quota > 0")
        .selectExpr(
            "*",
            "explode(sequence(0L, (quota - 1) DIV greatest(source_size, 1))) AS epoch",
        )
        .selectExpr(
            *("row", "doc_id", "size", "rank", "quota", "epoch"),
            f"shiftrightunsigned(xxhash64({seed}, epoch, doc_id), 32) AS draw",
            "ceil(sqrt(n_documents)) AS n_buckets",
        )
    )
    # Use sqrt(n) buckets of about sqrt(n) documents to bound task size, even for the largest source.
    bucket = F.expr("epoch * n_buckets + shiftright(draw * n_buckets, 32)")
    sort_columns = ["epoch", "draw", "doc_id", "size", "row"]
    return (
        with_running_totals(epoch_docs, ["rank"], sort_columns, bucket, {"end": "size"})
        .selectExpr("*", "end - size AS start", "least(end, quota) AS stop")
        .filter("start < stop")
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words})) block",
        )
        .selectExpr(
            *("row", "doc_id", "size", "epoch", "rank", "block"),
            f"greatest(block * {block_words} - start, 0) AS first_word",
            f"least(stop, (block + 1) * {block_words}) - start - first_word AS n_words",
        )
    )
