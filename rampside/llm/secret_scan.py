"""Incremental secret scanning over a ledger of content-addressed blobs.

Every version of every file is addressed by the SHA-256 of its text. The ledger records which
rule versions each blob has been scanned with, and their findings. A scan therefore processes only
new blobs and new or edited rules, however many paths and versions share a text. The ledger
stores match offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside.llm.screening import with_bloom_filter_flag
from rampside.llm.text import text_or_empty
from rampside.operators.joins import salted_join
from rampside.sources import files
from rampside.sources.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. Its pattern must be valid in both Python and RE2.

    Matches are leftmost and non-overlapping. Those whose `secret_group` is shorter than
    `min_length` are then dropped.
    """

    kind: str
    pattern: str
    min_length: int = 1
    secret_group: int = 0

    @property
    def version(self) -> int:
        """A digest that changes with any part of the rule."""
        definition = repr((self.kind, self.pattern, self.min_length, self.secret_group))
        return int.from_bytes(
            hashlib.sha256(definition.encode()).digest()[:8], signed=True
        )

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the (start, end) code point offsets of each match, with `end` exclusive."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            m.span() for m in matches if len(m[self.secret_group]) >= self.min_length
        ]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        secret_group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of common credentials.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github_token", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"\beyJ[\w-]{8,200}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)

_LEDGER_SCHEMA = (
    "blob binary, scanned array<bigint>, "
    "findings array<struct<version: bigint, start: bigint, end: bigint>>"
)
_FINDINGS_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("version", "start", "end")])
)


class SecretLedger:
    """An append-only Parquet table of completed scans.

    Each row records both what was scanned and its findings, and duplicate rows are harmless, so
    an interrupted scan is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        files.make_folder(spark, self.folder)

    def entries(self) -> DataFrame:
        """Return one row per `blob` scan, with the `scanned` rule versions and their `findings`."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder)

    def scan(
        self,
        docs: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Scan for secrets and return each row's `path_cols` (e.g. file, commit) and `findings`.

        Findings are (start, end, kind), sorted by start and then by rule order. Null text is
        treated as empty and has no findings. Null and duplicate paths are preserved, and other
        columns are ignored.
        """
        blobs = docs.select(
            F.struct(*path_cols).alias("path"),
            F.xxhash64(*path_cols).alias("holder"),
            F.unhex(F.sha2(text_or_empty(), 256)).alias("blob"),
            text_or_empty().alias("text"),
        )
        blob_refs = materialize(blobs.drop("text"))
        pending = materialize(self._unseen(blob_refs, rules))
        if not pending.isEmpty():
            new_entries = _with_texts(pending, blobs, blob_refs).mapInArrow(
                partial(_scan, rules), _LEDGER_SCHEMA
            )
            new_entries.write.mode("append").parquet(self.folder)

        results = salted_join(
            blob_refs.drop("holder"), self._findings(rules), ["blob"], "left"
        )
        return results.select(
            "path.*", F.coalesce("findings", F.array()).alias("findings")
        )

    def _unseen(self, blob_refs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return blobs to scan, with one path hash (`holder`) and pending rule versions (`wanted`).

        Reading each text from a single path keeps a heavily duplicated blob from becoming a hot key.
        """
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.expr("flatten(collect_set(scanned)) AS seen"))
        )
        rule_versions = F.lit([rule.version for rule in rules]).cast("array<bigint>")
        return (
            blob_refs.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scanned, "blob", "left")
            .withColumn(
                "wanted", F.array_except(rule_versions, F.coalesce("seen", F.array()))
            )
            .filter("size(wanted) > 0")
            .drop("seen")
        )

    def _findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return each blob's findings for the current rule versions, omitting blobs with none."""
        rule_versions = F.lit([rule.version for rule in rules]).cast("array<bigint>")
        kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
        sorted_findings = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
        labelled_findings = F.transform(
            sorted_findings,
            lambda f: F.struct(
                f.start.alias("start"),
                f.end.alias("end"),
                kinds[f.rule - 1].alias("kind"),
            ),
        )
        return (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn("rule", F.array_position(rule_versions, F.col("version")))
            .filter("rule > 0")
            .groupBy("blob")
            .agg(labelled_findings.alias("findings"))
        )


def _with_texts(
    pending: DataFrame, blobs: DataFrame, blob_refs: DataFrame
) -> DataFrame:
    """Return `blob`, `wanted` and `text` for pending blobs, shuffling as little text as possible.

    Most pending blobs need the same rules: all of them for new blobs, or just an edited one. Bloom
    filters identify texts that definitely need that rule set, which are scanned without a shuffle,
    and texts that definitely need no scan, which are filtered out. Only the rest are joined.
    """
    join_keys = ["holder", "blob"]
    most_common = pending.groupBy("wanted").count().orderBy(F.desc("count")).first()
    common_versions = F.lit(most_common.wanted).cast("array<bigint>")
    other_refs = blob_refs.select(join_keys).join(
        pending.filter(F.col("wanted") == common_versions), join_keys, "left_anti"
    )
    flagged = with_bloom_filter_flag(
        blobs, materialize(other_refs), join_keys, "doubtful"
    )
    candidates = with_bloom_filter_flag(
        flagged.filter("doubtful"), pending, join_keys, "asked"
    ).filter("asked")
    unshuffled = flagged.filter("NOT doubtful").select(
        "blob", common_versions.alias("wanted"), "text"
    )
    return unshuffled.union(
        candidates.join(pending, join_keys).select(unshuffled.columns)
    )


def _scan(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ledger rows for blobs. A linear RE2 pre-filter skips span extraction for most texts."""
    rules_by_version = {rule.version: rule for rule in rules}
    for batch in batches:
        pending_versions = pc.unique(batch["wanted"].flatten()).to_pylist()
        combined_pattern = "|".join(
            f"(?:{rules_by_version[version].pattern})" for version in pending_versions
        )
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], combined_pattern)
        )
        findings = [[]] * len(batch)
        for row in candidate_rows.to_pylist():
            text = batch["text"][row].as_py()
            findings[row] = [
                (version, *span)
                for version in batch["wanted"][row].as_py()
                for span in rules_by_version[version].spans(text)
            ]
        columns = [batch["blob"], batch["wanted"], pa.array(findings, _FINDINGS_TYPE)]
        yield pa.record_batch(columns, ["blob", "scanned", "findings"])
