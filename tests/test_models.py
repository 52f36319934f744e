"""Tests for model accuracy on held-out data and for data leakage."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import chain

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from draftwatch import Vault
from draftwatch.models import corrections, ridge
from draftwatch.models.designers import suggest_designer
from draftwatch.models.effects import estimate_correction_delay_effects
from draftwatch.models.forecast import forecast_correction_inflow
from draftwatch.models.unusual import unusual_histories
from draftwatch.queries.estimates import FORECAST_ORIGIN, TRAINING_CUTOFF
from tests.golden import GOLDEN_TABLES
from tests.support import (
    assert_rows,
    make_df,
    make_vault,
    run_sql,
    sample_vault_path,
    sql_rows,
)


@pytest.fixture(scope="module")
def location():
    return sample_vault_path("sf0.01")


@pytest.fixture(scope="module")
def sample(spark, location):
    return Vault.from_folder(spark, location)


def make_drawing_and_model_history(spark, holdout_days):
    """Build a vault in which drawings and models have distinct correction histories.

    In the training data, drawings enter correction after 5 days and stay for 20; models
    enter after 100 days and stay for 2. Documents 1 (a drawing) and 2 (a model) are held out:
    they start at the cutoff and use ``holdout_days`` for both the wait and the duration.
    """
    documents, transitions = [], []
    for document_id in range(1, 203):
        wait_days, correction_days = (5, 20) if document_id % 2 else (100, 2)
        start = datetime(2022, 1, 1)
        if document_id <= 2:
            start = TRAINING_CUTOFF
            wait_days = holdout_days
            correction_days = holdout_days
        documents.append(
            (document_id, "а.slddrw" if document_id % 2 else "а.sldprt", 4, 0)
        )
        for step, (offset, status) in enumerate(
            [(0, 4), (wait_days, 1), (wait_days + correction_days, 4)]
        ):
            transitions.append(
                (document_id, step, start + timedelta(days=offset), status)
            )
    tables = {"vault_documents": documents, "transitions": transitions}
    return make_vault(spark, {"statuses": GOLDEN_TABLES["statuses"], **tables})


def compute_optimal_and_actual_loss(feature_sets, targets, effects, penalty=10):
    """Return the ridge loss of the closed-form solution and of the given effects."""
    design_matrix = np.array(
        [[key in row for key in effects] for row in feature_sets], dtype=float
    )
    centred = np.array(targets) - np.mean(targets)
    optimal_weights = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty * np.eye(len(effects)),
        design_matrix.T @ centred,
    )
    return [
        np.sum((centred - design_matrix @ weights) ** 2) + penalty * weights @ weights
        for weights in (optimal_weights, np.array(list(effects.values())))
    ]


def test_predicted_days_outperform_training_median_baseline(sample, location):
    episodes = sql_rows(location, "correction_episodes")
    predictions_df = corrections.predict_correction_days(sample, TRAINING_CUTOFF)
    holdout_rows = [
        (*row[:2], row[-1]) for row in episodes if row[3] >= TRAINING_CUTOFF
    ]
    assert_rows(predictions_df.drop("predicted_days"), holdout_rows)

    completed_episodes = [
        row for row in episodes if row[4] is not None and row[-1] >= 0
    ]
    training_median = np.median(
        [row[-1] for row in completed_episodes if max(row[3:5]) < TRAINING_CUTOFF]
    )
    scored_pdf = predictions_df.toPandas()
    assert scored_pdf.predicted_days.between(0, 10_000).all()
    log_days_pdf = np.log1p(
        scored_pdf[scored_pdf.actual_days >= 0][["actual_days", "predicted_days"]]
    )
    log_mae = (log_days_pdf.predicted_days - log_days_pdf.actual_days).abs().mean()
    assert (
        log_mae
        < 0.8 * (np.log1p(training_median) - log_days_pdf.actual_days).abs().mean()
    )


def test_predicted_days_fit_training_data_without_target_leakage(spark):
    short_predictions, long_predictions = (
        corrections.predict_correction_days(
            make_drawing_and_model_history(spark, days), TRAINING_CUTOFF
        )
        .select("document_id", "predicted_days")
        .collect()
        for days in (1, 90)
    )
    assert dict(short_predictions) == pytest.approx(dict(long_predictions))
    assert dict(short_predictions) == pytest.approx({1: 20, 2: 2}, rel=0.15)


def test_risk_scores_rank_reworked_documents_higher(sample, location):
    scored_pdf = corrections.predict_rework(sample, TRAINING_CUTOFF).toPandas()
    start_times = {
        row[0]: row[3] for row in sorted(sql_rows(location, "status_intervals"))[::-1]
    }
    reworked_ids = {
        row[0]
        for row in sql_rows(location, "correction_episodes")
        if 0 <= (row[3].date() - start_times[row[0]].date()).days <= 60
    }
    active_ids = {row[0] for row in sql_rows(location, "filter_equals")}
    holdout_ids = [
        key
        for key in active_ids & start_times.keys()
        if start_times[key] >= TRAINING_CUTOFF
    ]
    labels = zip(scored_pdf.document_id, scored_pdf.reworked, strict=True)
    assert sorted(labels) == sorted((key, key in reworked_ids) for key in holdout_ids)

    assert scored_pdf.risk.between(0, 1).all()
    positives = scored_pdf.reworked.sum()
    negatives = (~scored_pdf.reworked).sum()
    roc_auc = (
        scored_pdf.risk.rank()[scored_pdf.reworked].mean() - (positives + 1) / 2
    ) / negatives
    assert roc_auc > 0.65


def test_risk_scores_fit_training_data_without_target_leakage(spark):
    early_predictions, late_predictions = (
        corrections.predict_rework(
            make_drawing_and_model_history(spark, days), TRAINING_CUTOFF
        )
        .select("document_id", "risk")
        .collect()
        for days in (1, 90)
    )
    assert dict(early_predictions) == pytest.approx(dict(late_predictions))
    assert dict(early_predictions) == pytest.approx({1: 1, 2: 0}, abs=0.05)


def test_predicts_most_holdout_designers_without_target_leakage(sample):
    suggestions_pdf = suggest_designer(sample, TRAINING_CUTOFF).toPandas()
    holdout_pdf = suggestions_pdf.dropna(subset="known_designer")
    assert suggestions_pdf.confidence.between(0, 1).all()
    assert (holdout_pdf.suggested_designer == holdout_pdf.known_designer).mean() > 0.6

    is_held_out = col("document_id").isin(holdout_pdf.document_id.tolist())
    masked_value = when(is_held_out, "никто").otherwise(col("value"))
    masked_vault = sample.with_tables(
        attribute_values=sample.attribute_values.withColumn("value", masked_value)
    )
    assert_rows(
        suggest_designer(masked_vault, TRAINING_CUTOFF).drop("known_designer"),
        suggestions_pdf.drop(columns="known_designer").values.tolist(),
    )


def test_document_without_features_gets_most_frequent_designer(spark):
    tables = {
        "vault_attributes": GOLDEN_TABLES["vault_attributes"],
        "vault_documents": [
            (document_id, None, None, 0) for document_id in range(1, 6)
        ],
        "attribute_values": [
            (document_id, 47, 1, value)
            for document_id, value in enumerate([" Ян ", "ЯН", "Ли", " "], 1)
        ],
        "revisions": [(3, 1, 7), (5, 1, 7), (3, 2, None), (4, 1, None)],
    }
    suggestions_df = suggest_designer(make_vault(spark, tables)).drop("confidence")
    assert_rows(suggestions_df, [(4, None, "ян"), (5, None, "ли")])


def test_forecast_outperforms_trailing_mean_baseline(spark):
    location = sample_vault_path("sf0.1")
    status_ids = ", ".join(
        str(row[0]) for row in sql_rows(location, "correction_statuses")
    )
    inflow_sql = (
        f"SELECT DISTINCT * FROM transitions WHERE to_status_id IN ({status_ids})"
    )
    counts_by_date = dict(
        run_sql(location, f"SELECT ts::DATE, count(*) FROM ({inflow_sql}) GROUP BY 1")[
            1
        ]
    )
    counts = [
        counts_by_date.get(FORECAST_ORIGIN + timedelta(days=day), 0)
        for day in range(-27, 29)
    ]

    vault = Vault.from_folder(spark, location)
    forecast_pdf = (
        forecast_correction_inflow(vault, FORECAST_ORIGIN)
        .orderBy("forecast_date")
        .toPandas()
    )
    assert forecast_pdf.actual.tolist() == counts[28:]
    mae = (forecast_pdf.forecast - forecast_pdf.actual).abs().mean()
    assert mae < 0.5 * (np.mean(counts[:28]) - forecast_pdf.actual).abs().mean()


def test_forecast_repeats_weekly_pattern_and_ignores_future_data(spark):
    mondays = [datetime(2024, 1, 1) + timedelta(weeks=week) for week in range(4)]
    transitions = [
        (document_id, 1, monday, 1)
        for monday in mondays
        for document_id in (1, 2, 3, 3)
    ]
    vault = make_vault(
        spark, GOLDEN_TABLES | {"transitions": [*transitions, (1, 2, "2024-01-30", 1)]}
    )
    assert_rows(
        forecast_correction_inflow(vault, date(2024, 1, 28), days=2),
        [(date(2024, 1, 29), 0, 3.0), (date(2024, 1, 30), 1, 0.0)],
    )


def test_delay_effects_achieve_near_optimal_loss(sample, location):
    active_ids = {row[0] for row in sql_rows(location, "filter_equals")}
    designers = dict(sql_rows(location, "document_designers"))
    project_rows = sorted(
        sql_rows(location, "document_projects"), key=lambda row: -row[2]
    )
    projects = {row[0]: str(row[2]) for row in project_rows}
    completed_episodes = [
        (key, str(status), days)
        for key, _, status, *_, days in sql_rows(location, "correction_episodes")
        if key in active_ids and days is not None and days >= 0
    ]
    feature_sets = [
        {
            ("status", status),
            ("designer", designers[key]),
            ("project", projects.get(key)),
        }
        for key, status, _ in completed_episodes
    ]

    rows = estimate_correction_delay_effects(sample).collect()
    assert {row[:2]: row.episodes for row in rows} == Counter(
        chain.from_iterable(feature_sets)
    )
    targets = np.log1p([days for *_, days in completed_episodes])
    optimal_loss, loss = compute_optimal_and_actual_loss(
        feature_sets, targets, {row[:2]: row.effect for row in rows}
    )
    assert loss <= 1.001 * optimal_loss


def test_effects_converge_to_tight_tolerance_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(ridge, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)
    pairs = [
        rng.choice([("a", "x"), ("a", None), (None, "x"), ("", "a")])
        for _ in range(200)
    ]
    targets = [
        rng.gauss(3 * (f_level == "a") - (g_level is None), 1)
        for f_level, g_level in pairs
    ]
    observations = [
        (*pair, target) for pair, target in zip(pairs, targets, strict=True)
    ]
    rows = ridge.fit_effects(
        make_df(spark, observations, f="string", g="string", target="double"),
        ["f", "g"],
        10,
        1e-9,
    ).collect()
    feature_sets = [{("f", f_level), ("g", g_level)} for f_level, g_level in pairs]
    optimal_loss, loss = compute_optimal_and_actual_loss(
        feature_sets, targets, {row[:2]: row.effect for row in rows}
    )
    assert loss == pytest.approx(optimal_loss, rel=1e-8)


def test_constant_target_yields_zero_effects(spark):
    observations_df = make_df(
        spark, [("a", 0.1), ("b", 0.1), ("b", 0.1)], f="string", target="double"
    )
    effects_df = ridge.fit_effects(observations_df, ["f"], 10)
    assert_rows(effects_df, [("f", "a", 1, 0.0), ("f", "b", 2, 0.0)])


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    rng = random.Random(0)
    monday = datetime(2023, 1, 2, 10)
    transitions, saves = [], []
    for document_id in range(1, 201):
        status_sequence = [3, 2, 4] if document_id == 1 else [3, 1, 4]
        day_offsets = [
            0,
            rng.randint(2, 5),
            900 if document_id == 2 else rng.randint(8, 11),
        ]
        for step in range(3):
            transitions.append(
                (
                    document_id,
                    step,
                    monday + timedelta(days=day_offsets[step]),
                    status_sequence[step],
                )
            )
        saves += [
            (document_id, monday + timedelta(weeks=week))
            for week in range(rng.randint(1, 3))
        ]
    saves += [(3, datetime(2023, 1, 8, 3)), (5, None)]
    saves += [(4, monday + timedelta(seconds=second)) for second in range(500)]
    documents = [(document_id, None, 4, 0) for document_id in range(1, 201)]
    tables = {
        "vault_documents": documents,
        "transitions": transitions,
        "user_revisions": saves,
    }

    ranked = unusual_histories(make_vault(spark, tables)).orderBy("place").collect()
    assert [row.place for row in ranked] == list(range(1, 201))
    reasons = {row.document_id: row.reason for row in ranked[:4]}
    assert reasons == {1: "rare_route", 2: "odd_wait", 3: "odd_hours", 4: "save_burst"}
