"""Tests for the quality classifier's optimiser, accuracy and training data selection."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyvane.llm import classifier, jobs
from tallyvane.llm.classifier import (
    drop_low_quality,
    score_documents,
    train_quality_model,
)
from tallyvane.llm.ngrams import hashed_ngrams, deduplicate_features
from tallyvane.sources.tables import read_table
from tests.comparing import as_tuples, assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    numbered,
    generate_prose,
)

LABEL_SCHEMA = "doc_id long, label int"


def generate_corrupted_text(seed: int) -> str:
    """Generate synthetic low-quality text by inserting separators or repeating words."""
    words = generate_prose(seed, 40).split()
    return (
        " | ".join(words)
        if seed % 2
        else " ".join(word for word in words for _ in range(5))
    )


TRAINING_DOCUMENTS = [
    (n, generate_corrupted_text(n) if n % 3 == 0 else generate_prose(n, 80))
    for n in range(120)
]
TRAINING_LABELS = [(n, int(n % 3 > 0)) for n in range(120)]


@pytest.fixture(scope="module")
def model(corpus, frame):
    return train_quality_model(
        corpus(TRAINING_DOCUMENTS), frame(TRAINING_LABELS, LABEL_SCHEMA)
    )


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    scores_df = jobs.quality_scores(spark, sample_dir)
    rows = scores_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == read_table(spark, sample_dir, "documents").count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(correct) >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = when(jobs.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = read_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    base_df, flipped_df = (
        jobs.quality_scores(spark, str(path)) for path in (small_dir, tmp_path)
    )
    assert sorted(as_tuples(base_df)) == sorted(as_tuples(flipped_df))


def test_coordinate_descent_minimises_hinge_loss(monkeypatch):
    monkeypatch.setattr(classifier, "_TOLERANCE", 1e-7)
    monkeypatch.setattr(classifier, "_MAX_EPOCHS", 5000)
    rng = np.random.default_rng(1)
    feature_mask = rng.random((40, 6)) < 0.5
    scales = rng.normal(size=6)
    vectors = feature_mask * scales
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    labels = np.where(vectors[:, 0] + rng.normal(0, 0.3, 40) > 0, 1, -1)

    def objective(params: np.ndarray) -> float:
        losses = np.maximum(0, 1 - labels * (vectors @ params[:-1] + params[-1]))
        return params @ params / 2 + 2.0 * losses.sum()

    examples = [np.flatnonzero(row) for row in feature_mask]
    best = np.append(*classifier.dual_coordinate_descent(examples, labels, scales, 2.0))
    assert (
        objective(best)
        <= min(map(objective, best + rng.normal(0, 0.01, (2000, 7)))) + 1e-6
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [b"a b b", b"b", b"", b"B c d e f.", b" "]
    rows, features = deduplicate_features(*hashed_ngrams(texts))
    for index, text in enumerate(texts):
        assert list(features[rows == index]) == list(
            deduplicate_features(*hashed_ngrams([text]))[1]
        )


def test_drops_low_quality_and_blank_texts_and_preserves_columns(corpus, model):
    good_rows = [
        (1, generate_prose(500, 90)),
        (1, generate_prose(500, 90)),
        (None, generate_prose(501, 30_000)),
    ]
    bad_rows = [
        (2, generate_corrupted_text(502)),
        (3, generate_corrupted_text(503)),
        (4, None),
        (5, " \n"),
    ]
    assert_rows(
        drop_low_quality(corpus(good_rows + bad_rows), model),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in good_rows],
    )


def test_training_ignores_invalid_labels_and_duplicates(frame, model):
    docs = [
        *TRAINING_DOCUMENTS,
        *TRAINING_DOCUMENTS[:9],
        (200, "a"),
        (201, "b"),
        (202, None),
        (None, "c"),
        (203, "d"),
    ]
    labels = [
        *TRAINING_LABELS,
        *TRAINING_LABELS[:9],
        (200, None),
        (201, 0),
        (201, 1),
        (202, 0),
        (None, 1),
        (203, 7),
    ]
    retrained = train_quality_model(
        frame(docs, DOCUMENT_SCHEMA), frame([*labels, (999, 1)], LABEL_SCHEMA)
    )
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.slope == model.slope
    )


def test_training_sample_respects_size_limits(frame):
    tables = frame(TRAINING_DOCUMENTS, DOCUMENT_SCHEMA), frame(
        TRAINING_LABELS, LABEL_SCHEMA
    )
    assert len(classifier._collect_training_sample(*tables, 30, 10**9)[0]) == 30
    assert (
        700
        < sum(map(len, classifier._collect_training_sample(*tables, 30, 1000)[0]))
        <= 1000
    )


@pytest.mark.parametrize(
    "marks, least, most", [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.5, 1)]
)
def test_scoring_handles_empty_or_single_class_labels(
    corpus, frame, marks, least, most
):
    model = train_quality_model(
        frame(TRAINING_DOCUMENTS, DOCUMENT_SCHEMA), frame(marks, LABEL_SCHEMA)
    )
    texts = dict(numbered(EDGE_CASE_TEXTS))
    for doc_id, score, _ in as_tuples(
        score_documents(corpus(list(texts.items())), model)
    ):
        low, high = (least, most) if (texts[doc_id] or "").strip() else (0, 0)
        assert low - 1e-9 <= score <= high
