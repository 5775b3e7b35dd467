"""Evaluate the machine learning models on held-out data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from somnolake.functions.clinical import NOTE_TYPES, SCORE_COLUMNS
from somnolake.learning import queries as learning
from somnolake.learning.regression import estimate_missing_ahi
from somnolake.learning.segments import segment_studies
from somnolake.plain_sql import prepend_input_ctes
from tests.support.compare import assert_same_rows, open_duckdb
from tests.support.files import extract_of, write_data_folder

CUTOFF = learning.TRAINING_CUTOFF

# Training and scoring rows for each risk model, with a baseline whose performance it must match.
RISK_CASES = {
    "no_show_risk": """-- inputs: stg_appointments
        SELECT appointment_id AS id, appointment_date AS day,
               nullif(status, 'scheduled') = 'no_show' AS outcome,
               ifnull(appointment_date - created_at::DATE, 0) AS baseline
        FROM stg_appointments WHERE status IN ('completed', 'no_show', 'scheduled')
    """,
    "claim_denial_risk": f"""-- inputs: stg_billing
        SELECT billing_id AS id, service_date AS day,
               nullif(billing_status, 'pending') = 'denied' AS outcome,
               if(day < '{CUTOFF}', outcome::INTEGER, NULL) AS known,
               ifnull(avg(known) OVER (PARTITION BY insurance_provider), avg(known) OVER ())
                   AS baseline
        FROM stg_billing WHERE billing_status IN ('paid', 'approved', 'denied', 'pending')
    """,
}


def area_under_curve(labels_and_scores):
    labels, scores = zip(*labels_and_scores, strict=True)
    pos_ranks = pd.Series(scores).rank()[list(labels)]
    n_pos = sum(labels)
    return (pos_ranks.sum() - n_pos * (n_pos + 1) / 2) / (n_pos * (len(labels) - n_pos))


def make_studies_df(spark, *scores):
    study = {"study_id": "S", "status": "completed"}
    records = [
        study | dict(zip(SCORE_COLUMNS, values, strict=True)) for values in scores
    ]
    return extract_of(spark, "sleep_studies", *records)


@pytest.mark.parametrize("name", RISK_CASES)
def test_risk_model_matches_baseline_auc_and_is_calibrated(spark, sample_dir, name):
    database = open_duckdb(sample_dir)
    labeled = database.sql(prepend_input_ctes(RISK_CASES[name])).filter(
        "outcome NOT NULL"
    )
    baseline = (
        labeled.filter(f"day >= '{CUTOFF}'").select("outcome, baseline").fetchall()
    )
    [(base_rate,)] = (
        labeled.filter(f"day < '{CUTOFF}'")
        .aggregate("avg(outcome::INTEGER)")
        .fetchall()
    )

    predictions = [
        row[2:] for row in getattr(learning, name)(spark, sample_dir).dropna().collect()
    ]

    assert len(predictions) == len(baseline)
    assert area_under_curve(predictions) >= area_under_curve(baseline) - 0.02
    assert np.mean([risk for _, risk in predictions]) == pytest.approx(
        base_rate, abs=0.04
    )


@pytest.mark.parametrize("name", RISK_CASES)
def test_risk_model_scores_every_holdout_row_in_edge_case_data(spark, odd_dir, name):
    database = open_duckdb(odd_dir)
    holdout = database.sql(prepend_input_ctes(RISK_CASES[name])).filter(
        f"day >= '{CUTOFF}'"
    )
    predictions = getattr(learning, name)(spark, odd_dir).collect()
    assert_same_rows(
        [row[:3] for row in predictions], holdout.select("id, day, outcome").fetchall()
    )
    assert all(0 <= row.risk <= 1 for row in predictions)


def test_holdout_labels_do_not_leak_into_risk_scores(spark, tmp_path):
    def predict_risk(holdout_status):
        training_rows = [
            (date(2024, 6, 30), status) for status in ("completed", "no_show") * 5
        ]
        appointments = [
            {"appointment_id": "A", "appointment_date": day, "status": status}
            for day, status in [*training_rows, (CUTOFF, holdout_status)]
        ]
        input_dir = write_data_folder(
            tmp_path / holdout_status, appointments=appointments
        )
        return learning.no_show_risk(spark, input_dir).select("risk")

    assert_same_rows(predict_risk("completed"), predict_risk("no_show"))


def test_suggested_note_types(spark, data_dir, sample_dir, database):
    holdout_sql = f"""-- inputs: stg_clinician_notes
        SELECT note_id, note_type FROM stg_clinician_notes
        WHERE content <> '' AND (note_type IN {NOTE_TYPES} AND created_at < '{CUTOFF}') IS NOT TRUE
    """
    rows = learning.note_type_suggestion(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        database.sql(prepend_input_ctes(holdout_sql)).fetchall(),
    )
    assert {row.suggested_type for row in rows} <= set(NOTE_TYPES)
    # Note types in the edge-case data are random, so only check accuracy on the sample data.
    if data_dir == sample_dir:
        labeled = [row for row in rows if row.note_type in NOTE_TYPES]
        assert np.mean([row.suggested_type == row.note_type for row in labeled]) >= 0.7


def test_segments_converge_and_are_as_compact_as_severity_categories(
    spark, data_dir, database
):
    valid_studies_sql = """-- inputs: stg_sleep_studies
        SELECT study_id, ahi_score, odi_score, spo2_nadir FROM stg_sleep_studies
        WHERE status = 'completed' AND ahi_score BETWEEN 0 AND 200 AND odi_score BETWEEN 0 AND 200
          AND spo2_nadir BETWEEN 50 AND 100
    """
    rows = learning.study_segments(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        database.sql(prepend_input_ctes(valid_studies_sql)).fetchall(),
    )

    scores = np.array([row[1:4] for row in rows])
    segments = np.array([row[4] for row in rows])
    features = pd.DataFrame(scores / scores.std(axis=0))

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2).sum().sum()
        )

    centroids = features.groupby(segments).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.sort_values(0).index) == [1, 2, 3, 4]
    assert np.mean(distances.argmin(axis=1) + 1 == segments) >= 0.97
    assert compute_inertia(segments) <= compute_inertia(
        np.digitize(scores[:, 0], [5, 15, 30])
    )


def test_four_distinct_studies_of_same_severity_form_four_segments(spark):
    studies_df = make_studies_df(
        spark, *((ahi, 3.0, 90.0) for ahi in (1.0, 1.0, 1.5, 2.0, 4.0))
    )
    segmented_df = segment_studies(studies_df).orderBy("ahi_score")
    assert [row.segment for row in segmented_df.collect()] == [1, 1, 2, 3, 4]


def test_ahi_estimate_is_null_for_collinear_features(spark):
    collinear_scores = [(odi * 1.1, odi, 99 - odi / 3) for odi in (1.0, 2.2, 7.7, 30.1)]
    studies_df = make_studies_df(spark, *collinear_scores, (None, 5.0, 90.0))
    assert estimate_missing_ahi(studies_df).collect() == [("S", 5.0, 90.0, None)]
