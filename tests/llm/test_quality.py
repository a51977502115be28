"""Test the quality classifier's held-out accuracy and check its components against reference results."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from linekeeper.llm import quality
from linekeeper.llm.queries import quality_scores, training_labels
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_df,
    sorted_rows,
    read_sample_columns,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
PROSE = "The river rose in the night, and by morning the lower field lay under water."
# Synthetic low-quality text.
JUNK = "BUY!!! BUY!!! NOW$$$ "


def test_predicts_held_out_labels_with_calibrated_probabilities(spark, sample):
    labels = dict(read_sample_columns(sample, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, str(sample)).collect()
    held_out_rows = [
        row for row in rows if row.held_out and labels.get(row.doc_id) is not None
    ]
    y_true = np.array([labels[row.doc_id] for row in held_out_rows])
    scores = np.array([row.score for row in held_out_rows])

    assert len(rows) == len(read_sample_columns(sample, "documents", "doc_id"))
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert np.mean((scores >= 0.3) == y_true) >= 0.93
    assert np.mean((scores - y_true) ** 2) <= 0.5 * y_true.var()


def test_training_excludes_held_out_labels(spark, sample):
    training_ids = [row.doc_id for row in training_labels(spark, str(sample)).collect()]
    assert training_ids and all(
        crc32(str(doc_id).encode()) % 5 for doc_id in training_ids
    )


def test_handles_edge_cases_and_matches_ridge_solution(strained):
    training_rows = [
        (i, (JUNK if i % 2 else PROSE + "\n") * (1 + i // 2)) for i in range(24)
    ]
    rows = [*training_rows, *EDGE_CASE_ROWS, (800, PROSE * 30_000)]
    labels = [(i, 1 - i % 2) for i, _ in training_rows] + [
        (0, 1),
        (None, 0),
        (905, None),
        (777, 0),
    ]
    docs = make_documents(strained, rows)
    model = quality.fit_quality(docs, make_df(strained, labels, LABEL_SCHEMA))
    scored = quality.score_quality(docs, model).collect()
    scores_by_id = dict(scored)

    assert sorted_rows([row.doc_id for row in scored]) == sorted_rows(
        [doc_id for doc_id, _ in rows]
    )
    assert all(0 <= score <= 1 for _, score in scored)
    assert [scores_by_id[doc_id] for doc_id in (901, 902, 903)] == [0, 0, 0]
    assert all(round(scores_by_id[i]) == 1 - i % 2 for i, _ in training_rows)

    stats_rows = sorted(
        quality.compute_document_statistics(
            make_documents(strained, training_rows)
        ).collect()
    )
    design = model.features(np.array([row.statistics for row in stats_rows]))
    dual = np.linalg.solve(
        design @ design.T + 0.1 * np.eye(24), [1 - i % 2 for i in range(24)]
    )
    assert model.weights == pytest.approx(dual @ design, abs=1e-8)


def test_fit_skips_statistics_for_unlabelled_documents(strained):
    text = when(col("id") < 2, lit([PROSE, JUNK])[col("id")])
    error_expr = raise_error(lit("An unlabelled text was measured."))
    docs = (
        strained.range(500)
        .select("id", text.otherwise(error_expr))
        .toDF("doc_id", "text")
    )
    labels = make_df(strained, [(0, 1), (1, 0)], LABEL_SCHEMA)

    baseline_model = quality.fit_quality(
        make_documents(strained, [(0, PROSE), (1, JUNK)]), labels
    )
    assert quality.fit_quality(docs, labels).weights == pytest.approx(
        baseline_model.weights
    )


def test_score_defaults_to_one_half_without_training_data(spark):
    model = quality.fit_quality(
        make_documents(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )

    assert quality.score_quality(make_documents(spark, []), model).isEmpty()
    assert (
        quality.score_quality(make_documents(spark, [(1, PROSE)]), model).first().score
        == 0.5
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(5, 2, (8, 4))
    features = quality.FourierFeatures.draw(np.full(4, 5.0), np.full(4, 2.0), 4000, 0)(
        points
    )[:, :-1]
    sq_distances = (((points[:, None] - points) / 2) ** 2).sum(axis=2)

    assert (features[:, None] * features).sum(axis=2) == pytest.approx(
        np.exp(-sq_distances / 8), abs=0.06
    )


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = quality.fit_isotonic(
        [(0.9, 2, 2), (0.1, 0, 1), (0.4, 1, 1), (0.6, 1, 3)]
    )
    assert (list(knots), list(probabilities)) == (
        [0.1, 0.4, 0.6, 0.9],
        [0, 0.5, 0.5, 1],
    )
