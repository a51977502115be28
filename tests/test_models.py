"""Tests that compare models to simple baselines on held-out data and check for label leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from linekeeper.models import DEFAULT_CUTOFF
from linekeeper.models.contact_success import contact_success_model
from linekeeper.models.load_duration import load_duration_model
from linekeeper.models.next_status import next_status_model
from linekeeper.models.segments import debtor_segments
from linekeeper.plans.common_sql import KEY, REPORTS_CTE
from linekeeper.plans.debtors_sql import DEBTOR_OVERVIEW
from linekeeper.sources.tables import Tables
from linekeeper.sources.versions import Store
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.tables import (
    make_action,
    make_partner_file,
    read_table,
    make_report,
    run,
    run_sql,
)

STATUS_EXAMPLES = f"""
WITH {REPORTS_CTE}
SELECT line_id, lag(cod_estado) OVER (PARTITION BY {KEY} ORDER BY file_date) AS previous,
       cod_estado, file_date < DATE '{DEFAULT_CUTOFF}' AS is_past
FROM (
    FROM valid WHERE cod_estado IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY {KEY}, file_date)
)
QUALIFY previous IS NOT NULL
"""


def test_contact_model_brier_score_is_within_tolerance_of_record_type_baseline(
    spark, data_dir
):
    records = read_table(data_dir, "detalle_moroso")
    record_types = defaultdict(
        lambda: (None, None),
        {r.id_detalle: (r.tipo_detalle, r.tipo_estado) for r in records},
    )
    attempts = {row.id_gestion: row for row in read_table(data_dir, "gestion")}
    holdout = [
        row for row in attempts.values() if row.recorded_at.date() >= DEFAULT_CUTOFF
    ]
    labels_by_type = defaultdict(list)
    for row in attempts.values():
        if row.recorded_at.date() < DEFAULT_CUTOFF and row.contacto is not None:
            labels_by_type[record_types[row.id_detalle]].append(row.contacto)
            labels_by_type["all"].append(row.contacto)
    rates = {
        record_type: fmean(labels) for record_type, labels in labels_by_type.items()
    }

    predictions = to_sorted_rows(contact_success_model(spark, data_dir))

    assert_same_rows(
        [row[:2] for row in predictions],
        [(row.id_gestion, row.contacto) for row in holdout],
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    labelled = [row for row in predictions if row[1] is not None]
    if len(labelled) >= 1000:
        baseline_brier = fmean(
            (label - rates.get(record_types[attempts[id_].id_detalle], rates["all"]))
            ** 2
            for id_, label, _ in labelled
        )
        assert (
            fmean((label - probability) ** 2 for _, label, probability in labelled)
            <= 1.05 * baseline_brier
        )


def test_contact_model_has_no_label_leakage(spark, samples):
    data_dir = str(samples / "sf0.001")
    is_training = col("recorded_at").cast("date") < DEFAULT_CUTOFF
    flipped_df = Tables(spark, data_dir).actions.withColumn(
        "contacto", col("contacto") == is_training
    )

    assert_same_rows(
        contact_success_model(spark, [{"gestion": flipped_df}, data_dir]).drop(
            "contacto"
        ),
        contact_success_model(spark, data_dir).drop("contacto"),
    )


def test_contact_model_predicts_fifty_percent_without_training_data(spark, tables):
    predictions_df = contact_success_model(
        spark, tables(gestion=[make_action(1, "2025-01-05")])
    )
    assert_same_rows(predictions_df, [(1, None, 0.5)])


def test_next_status_accuracy_is_within_tolerance_of_most_frequent_transition_baseline(
    spark, data_dir
):
    examples = to_sorted_rows(run_sql(data_dir, STATUS_EXAMPLES))
    transition_counts = defaultdict(Counter)
    for _, previous, actual, is_training in examples:
        if is_training:
            transition_counts[previous][actual] += 1
            transition_counts["all"][actual] += 1

    def predict_baseline(previous):
        counts = transition_counts[previous] or transition_counts["all"]
        return max(sorted(counts), key=counts.get)

    predictions = to_sorted_rows(next_status_model(spark, data_dir))

    assert [row[:3] for row in predictions] == [
        row[:3] for row in examples if not row[3]
    ]
    assert {pred for *_, pred in predictions} <= transition_counts["all"].keys()
    n_correct_delta = sum(
        (pred == label) - (predict_baseline(prev) == label)
        for _, prev, label, pred in predictions
    )
    assert n_correct_delta >= -0.02 * len(predictions)


def test_next_status_learns_second_order_transitions(spark, tables):
    days = (date(2024, 9, 1) + timedelta(offset) for offset in range(140))
    reports = [
        make_report(n, str(day), "s", [10, 20, 10, 30][n % 4])
        for n, day in enumerate(days)
    ]

    predictions = to_sorted_rows(
        next_status_model(spark, tables(master_servicio_delta=reports))
    )

    assert predictions and all(pred == actual for *_, actual, pred in predictions)


def test_load_duration_model_predicts_mean_for_equal_sized_loads(spark, tables):
    def make_run_with_duration(secs):
        row = run(secs, "2025-01-01 06:00", "a")
        start = row["started_at"]
        return row | {
            "download_start": start,
            "sql2_end": start + timedelta(seconds=secs),
        }

    data_dir = tables(
        load_runs=map(make_run_with_duration, (10, 20, 60)),
        partner_files=[make_partner_file(1, "/in/a", "2025-01-01", b"abc")],
    )
    assert_same_rows(
        load_duration_model(spark, data_dir),
        [(secs, 3, float(secs), 30.0, secs == 60) for secs in (10, 20, 60)],
    )


def test_segments_converge_with_low_within_cluster_variance(spark, data_dir, out_dir):
    overview = to_sorted_rows(run_sql(data_dir, DEBTOR_OVERVIEW))

    result = to_sorted_rows(debtor_segments(spark, data_dir, out_dir))

    assert [row[0] for row in result] == [row[0] for row in overview]
    if not result:
        return
    features = np.log1p([row[2:6] for row in overview])
    segment_ids, assignments = np.unique(
        [row[1] for row in result], return_inverse=True
    )
    centroids = np.array(
        [features[assignments == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(features)), assignments]
    assert set(segment_ids) <= set(range(6))
    assert [row[2] for row in result] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (
        np.sum(assigned_distances**2)
        <= np.sum((features - features.mean(axis=0)) ** 2) / 2
    )
    saved_centroids = to_sorted_rows(
        Store(spark, out_dir).latest().read("segment_centres")
    )
    assert np.allclose([row[2:] for row in saved_centroids], centroids)
