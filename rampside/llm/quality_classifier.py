"""A quality classifier: an additive model over document-level surface features."""

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside.llm.additive_model import AdditiveModel, BoostingParams
from rampside.llm.batches import map_texts
from rampside.llm.text import STOP_WORDS
from rampside.sources import files
from rampside.sources.workspace import materialize

_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "symbol_share": b"#*$%&|<>",
    "exclamation_share": b"!?",
    "punctuation_share": b".,;:",
    "line_break_share": b"\n",
    "non_ascii_share": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[b in c for c in _BYTE_CLASSES.values()] for b in range(256)], np.int64
)
_STOP_WORDS = tuple(word.encode() for word in sorted(STOP_WORDS))

FEATURES = (
    "n_words",
    "bytes_per_word",
    "stop_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_line_share",
    "repeated_line_byte_share",
    *_BYTE_CLASSES,
)


def text_features() -> Column:
    """Compute `FEATURES` from the `text` column, treating null text as empty."""
    return map_texts(lambda texts: list(map(_extract_features, texts)), "array<float>")


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents from `text_features`, so scores depend only on the text."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 100_000,
        boosting_params: BoostingParams = BoostingParams(),
        features: Column | str = "features",
    ) -> "QualityClassifier":
        """Train on (`doc_id`, `quality`) labels and a `features` column or expression of `docs`.

        At most `max_rows` labelled rows are sampled by a hash of their id. Labels other than 0
        and 1, null ids and duplicate labels are ignored. With no labels, every document scores
        0.5. A feature expression is evaluated only for the sampled rows.
        """
        valid_labels = (
            labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
        )
        matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
        # Downsample first so that each partition does not contribute `max_rows` rows to the limit.
        downsampled = matched_labels.filter(
            sample_key < 1.1 * max_rows / max(matched_labels.count(), 1)
        )
        sampled_labels = F.broadcast(
            materialize(downsampled.orderBy(sample_key, "quality").limit(max_rows))
        )
        sampled_docs = docs.join(sampled_labels, "doc_id", "left_semi").select(
            "doc_id", features
        )
        examples = sampled_docs.toDF("doc_id", "features").join(
            sampled_labels, "doc_id"
        )
        sample = (
            examples.orderBy(sample_key, "quality", "features")
            .limit(max_rows)
            .toArrow()
        )
        feature_matrix = _to_feature_matrix(sample["features"].combine_chunks())
        return cls(
            AdditiveModel.fit(
                feature_matrix, sample["quality"].to_numpy(), boosting_params
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its feature names to a new folder."""
        files.write_text(spark, files.join(folder, "features.txt"), "\n".join(FEATURES))
        files.write_text(spark, files.join(folder, "model.json"), self.model.to_json())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityClassifier":
        """Load a saved classifier so that later batches are scored with the same model."""
        if (
            tuple(files.read_text(spark, files.join(folder, "features.txt")).split())
            != FEATURES
        ):
            raise ValueError(f"the model in {folder} was fitted on other features")
        model_json = files.read_text(spark, files.join(folder, "model.json"))
        return cls(AdditiveModel.from_json(model_json))

    def score(self, features: Column) -> Column:
        """Return the probability, from 0 to 1, that a document is of good quality."""

        def predict_batch(batch: pa.Array) -> pa.Array:
            return pa.array(self.model.probabilities(_to_feature_matrix(batch)))

        return F.arrow_udf(predict_batch, "double")(features)


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _extract_features(text: bytes) -> list[float]:
    words, lines = text.split(), text.split(b"\n")
    word_counts = Counter(words)
    distinct_lines = set(lines)
    n_words = max(len(words), 1)
    n_bytes = max(len(text), 1)
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_MATRIX
    )
    return [
        len(words),
        len(text) / n_words,
        sum(filter(None, map(word_counts.get, _STOP_WORDS))) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        len(distinct_lines) / len(lines),
        (sum(map(len, lines)) - sum(map(len, distinct_lines))) / n_bytes,
        *(class_counts / n_bytes).tolist(),
    ]
