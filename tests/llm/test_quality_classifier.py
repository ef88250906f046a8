import zlib

import numpy as np
import pytest

from rampside.llm.additive_model import AdditiveModel, BoostingParams
from rampside.llm.batches import map_texts
from rampside.llm.quality_classifier import FEATURES, QualityClassifier, text_features
from rampside.llm.queries import quality_scores, read_table
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, read_table_rows
from tests.support import rows_to_dict, data_dir, frame


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = ((features[:, 1] > 0.25) != (features[:, 3] > 0)).astype(int)

    def accuracy(model):
        return ((model.probabilities(features[5000:]) > 0.5) == labels[5000:]).mean()

    pairwise_model = AdditiveModel.fit(
        features[:5000], labels[:5000], BoostingParams(pairs=1)
    )
    assert (
        pairwise_model.terms[-1].features == (1, 3) and accuracy(pairwise_model) > 0.97
    )
    assert (
        accuracy(
            AdditiveModel.fit(features[:5000], labels[:5000], BoostingParams(pairs=0))
        )
        < 0.7
    )


def test_classifier_is_accurate_on_held_out_documents(spark):
    scores = rows_to_dict(
        quality_scores(spark, data_dir("sf0.1")), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == is_held_out(doc_id) for doc_id, (held_out, _) in scores.items()
    )
    labels = read_table_rows("labels", "doc_id", "quality", scale="sf0.1")
    y_true, y_pred = np.array(
        [(q, scores[i][1]) for i, q in labels if is_held_out(i)]
    ).T
    assert (y_true == y_pred).mean() > 0.95
    assert y_pred[y_true == 1].mean() > 0.98 and y_pred[y_true == 0].mean() < 0.25


def test_scores_ignore_held_out_labels_and_non_feature_columns(spark, corpus_folder):
    rows = read_table_rows("documents", "doc_id", "text", "source") + EDGE_CASE_ROWS
    labels = read_table_rows("labels", "doc_id", "quality")
    scores = to_multiset(quality_scores(spark, corpus_folder(rows, labels=labels)))
    assert scores.total() == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scores
    )

    modified_labels = [(i, 1 - q if is_held_out(i) else q) for i, q in labels]
    modified_labels += [
        *modified_labels[:20],
        (None, 1),
        (903, None),
        (904, 7),
        (12345, 0),
    ]
    modified_rows = [(doc_id, text, "other") for doc_id, text, _ in reversed(rows)]
    assert (
        to_multiset(
            quality_scores(spark, corpus_folder(modified_rows, labels=modified_labels))
        )
        == scores
    )


def test_scores_default_to_one_half_without_labels(spark, corpus_folder):
    assert to_multiset(
        quality_scores(spark, corpus_folder(EDGE_CASE_ROWS)), "score"
    ) == {(0.5,): len(EDGE_CASE_ROWS)}


def test_fit_respects_max_rows(spark):
    docs = documents(spark, [(i, "a text") for i in range(2000)])
    labels = frame(spark, "doc_id bigint, quality int", [(i, 1) for i in range(2000)])
    features = docs.select("doc_id", text_features().alias("features"))
    prior_odds = np.exp(
        QualityClassifier.fit(features, labels, max_rows=500).model.intercept
    )
    assert 450 < prior_odds < 501.5


def test_save_load_round_trip_preserves_scores(spark, tmp_path):
    docs, labels = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    classifier = QualityClassifier.fit(
        docs.select("doc_id", text_features().alias("features")), labels
    )
    classifier.save(spark, tmp_path)
    score_columns = (
        model.score(text_features())
        for model in (classifier, classifier.load(spark, tmp_path))
    )
    before, after = zip(*docs.select(*score_columns).collect())
    assert before == after and len(set(before)) > 1

    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "features.txt").write_text("n_words")
    with pytest.raises(ValueError, match="other features"):
        QualityClassifier.load(spark, tmp_path / "old")


def test_fit_computes_features_only_for_sampled_rows(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def extract_stub_features(texts):
        row_counter.add(len(texts))
        return [[0.0] * len(FEATURES) for _ in texts]

    docs = spark.range(2000).selectExpr("id AS doc_id", "string(id) AS text")
    features = map_texts(extract_stub_features, "array<float>")
    labels = spark.range(1000, 9000).selectExpr(
        "id AS doc_id", "int(id % 2) AS quality"
    )
    QualityClassifier.fit(docs, labels, max_rows=400, features=features)
    assert 380 <= row_counter.value <= 400
