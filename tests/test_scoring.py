"""Test scoring with fixed models against worked examples and brute-force reference detectors."""

import math
from dataclasses import replace
from itertools import product
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.builders import make_readings
from tests.compare import assert_same_rows, assert_same_table, collect_rows
from voltwarden.functions.times import MINUTE, to_micros
from voltwarden.models.forest import Forest, score_isolation_forest
from voltwarden.models.lstm import Autoencoder, LstmSettings, score_lstm
from voltwarden.models.scaler import Scaler
from voltwarden.models.svm import OneClassSvm, score_one_class_svm
from voltwarden.queries import scoring
from voltwarden.sources import stores
from voltwarden.sources.inputs import create_small_df

CENTRING_SCALER = Scaler((0.0, 50.0, 15.0), (1.0, 1.0, 1.0))
IDENTITY_SCALER = Scaler((0.0, 0.0, 0.0), (1.0, 1.0, 1.0))


@pytest.fixture(scope="module")
def models(awkward_dir):
    return brute_force.ReferenceModels(awkward_dir)


@pytest.fixture(scope="module")
def judged_messages(awkward_dir, models):
    rows = brute_force.load_live_rows(awkward_dir)
    windows = brute_force.build_event_time_windows(rows)
    return [(row, models.verdict(row, windows.get(row["seq"]))) for row in rows]


@pytest.fixture(scope="module")
def scored_windows(awkward_dir, models):
    windows = brute_force.build_event_time_windows(
        brute_force.load_baseline_rows(awkward_dir)
    )
    return [(window, models.error(window)) for window in windows.values()]


def test_isolation_forest_scores_with_single_split(spark):
    nodes = {
        "node_id": [30, 10, 20],
        "tree_id": [5, 5, 5],
        "depth": [0, 1, 1],
        "size": [4, 3, 1],
        "feature": [0, -1, -1],
        "split": [2.0, 0.0, 0.0],
        "left_id": [10, 10, 20],
        "right_id": [20, 10, 20],
    }
    forest = Forest.from_table(pa.table(nodes), sample_size=4)
    readings_df = make_readings(spark, [("A", 0, 0, voltage) for voltage in (0, 2, 3)])
    scored_df = score_isolation_forest(readings_df, forest, CENTRING_SCALER).select(
        "score", "anomaly_iforest"
    )
    assert [
        (round(score, 6), is_anomaly) for score, is_anomaly in collect_rows(scored_df)
    ] == [
        (0.437660, False),
        (0.437660, False),
        (0.687744, True),
    ]


def test_svm_scores_with_single_landmark(spark):
    svm = OneClassSvm(np.zeros((1, 3)), np.ones(1))
    readings_df = make_readings(
        spark, [("A", 0, 0, voltage) for voltage in (0, 3, 1e200)]
    )
    scored_df = score_one_class_svm(readings_df, svm, CENTRING_SCALER).select(
        "decision", "anomaly_svm"
    )
    assert_same_rows(
        scored_df, [(0.5, False), (math.exp(-0.9) - 0.5, True), (-0.5, True)]
    )


def test_autoencoder_scores_with_zero_weights(spark):
    untrained_model = Autoencoder.fresh(LstmSettings())
    zero_weight_model = replace(
        untrained_model, weights=np.zeros_like(untrained_model.weights)
    )
    sequences = [([0.75] * 30,), ([1.0] * 30,), ([30.0] + [0.0] * 29,), (None,)]
    windows_df = create_small_df(spark, sequences, "sequence ARRAY<DOUBLE>")
    scored_df = score_lstm(windows_df, zero_weight_model, IDENTITY_SCALER).drop(
        "sequence"
    )
    assert collect_rows(scored_df) == [
        (0.75, False),
        (1.0, True),
        (1.0, True),
        (None, False),
    ]
    assert (
        collect_rows(
            score_lstm(windows_df, None, IDENTITY_SCALER).select("anomaly_lstm")
        )
        == [(False,)] * 4
    )


def test_reconstruction_error_overflow_is_not_flagged_as_anomaly(spark):
    windows_df = create_small_df(
        spark, [([1e308, -1e308, 1e308] * 10,)], "sequence ARRAY<DOUBLE>"
    )
    amplifying_scaler = Scaler((0.0, 0.0, 0.0), (0.01, 0.01, 0.01))
    scored_df = score_lstm(
        windows_df, Autoencoder.fresh(LstmSettings()), amplifying_scaler
    )
    ((error, is_anomaly),) = collect_rows(scored_df.drop("sequence"))
    assert math.isnan(error) and is_anomaly is False


def test_lstm_window_errors_match_reference(
    spark, awkward_dir, finely_sliced, scored_windows
):
    expected = [
        (
            window[-1]["sensor_id"],
            window[-1]["event_time"],
            window[-1]["seq"],
            error,
            error > 0.75,
        )
        for window, error in scored_windows
    ]
    assert_same_rows(scoring.score_lstm_windows(spark, awkward_dir), expected)


def test_detect_readings_matches_reference(
    spark, awkward_dir, finely_sliced, judged_messages
):
    columns = ("seq", "sensor_id", "event_time", *brute_force.FEATURES)
    expected = [
        (*map(row.get, columns), *prediction) for row, prediction in judged_messages
    ]
    assert {row[-1] for row in expected} == {"NORMAL", "WARNING", "CRITICAL"}
    assert_same_rows(scoring.detect_readings(spark, awkward_dir), expected)


def test_detector_quality_matches_reference(spark, awkward_dir, judged_messages):
    rules = {name: attrgetter(name) for name in ("iforest", "svm", "lstm")}
    rules["any_vote"] = lambda prediction: prediction.votes >= 1
    rules["critical"] = lambda prediction: prediction.votes >= 2
    expected = []
    for name, predicts_fault in rules.items():
        outcomes = [
            (predicts_fault(prediction), row["status"])
            for row, prediction in judged_messages
        ]
        confusion_counts = list(
            map(outcomes.count, product([True, False], ["FAULT", "NORMAL"]))
        )
        tp, fp, fn, _ = confusion_counts
        expected.append((name, *confusion_counts, tp / (tp + fp), tp / (tp + fn)))
    assert_same_rows(scoring.detector_quality(spark, awkward_dir), expected)


def test_fault_episodes_match_reference(spark, awkward_dir, judged_messages):
    faults = [
        (row["sensor_id"], row["event_time"], prediction)
        for row, prediction in judged_messages
        if row["status"] == "FAULT"
    ]
    episodes = []
    for sensor_id, event_time, prediction in sorted(faults):
        previous_fault = episodes[-1][-1] if episodes else None
        if (
            previous_fault is None
            or previous_fault[0] != sensor_id
            or event_time - previous_fault[1] > MINUTE
        ):
            episodes.append([])
        episodes[-1].append((sensor_id, event_time, prediction))
    expected = []
    for episode in episodes:
        sensor_id, start, _ = episode[0]
        delays = [
            to_micros(event_time - start)
            for _, event_time, prediction in episode
            if prediction.votes
        ]
        max_severity = max(
            (prediction for *_, prediction in episode), key=attrgetter("votes")
        ).severity
        detection_delay = min(delays, default=None)
        expected.append(
            (
                sensor_id,
                start,
                episode[-1][1],
                len(episode),
                max_severity,
                detection_delay,
            )
        )
    assert_same_rows(scoring.fault_episodes(spark, awkward_dir), expected)


def test_threshold_sweep_matches_reference(
    spark, awkward_dir, finely_sliced, scored_windows
):
    fault_errors, normal_errors = [], []
    for window, error in scored_windows:
        (
            fault_errors
            if any(row["status"] == "FAULT" for row in window)
            else normal_errors
        ).append(error)
    expected = [
        (threshold_pct, len(fault_errors), len(normal_errors))
        + tuple(
            sum(error > threshold_pct / 100 for error in errors)
            for errors in (fault_errors, normal_errors)
        )
        for threshold_pct in range(50, 201, 5)
    ]
    assert_same_rows(scoring.lstm_threshold_sweep(spark, awkward_dir), expected)


def test_approx_cutoffs_are_within_rank_error_bound(
    spark, awkward_dir, models, scored_windows
):
    rows = brute_force.load_baseline_rows(awkward_dir)
    scores = {
        "iforest": sorted(map(models.score, rows)),
        "svm": sorted(map(models.decision, rows)),
        "lstm": sorted(error for _, error in scored_windows),
    }
    estimates = collect_rows(scoring.approx_detector_cutoffs(spark, awkward_dir))
    assert {row[:2] for row in estimates} == {
        (d, p) for d in scores for p in (5, 10, 20, 50)
    }
    for detector, per_mille, count, cutoff in estimates:
        probability = per_mille / 1000 if detector == "svm" else 1 - per_mille / 1000
        min_rank = max(math.floor((probability - 0.001) * count), 1)
        max_rank = min(math.ceil((probability + 0.001) * count) + 1, count)
        assert count == len(scores[detector])
        assert (
            scores[detector][min_rank - 1] - 1e-9
            <= cutoff
            <= scores[detector][max_rank - 1] + 1e-9
        )


def test_explain_alerts_selects_measurement_with_largest_absolute_z_score(
    spark, awkward_dir, finely_sliced, models, judged_messages
):
    windows = brute_force.build_event_time_windows([row for row, _ in judged_messages])
    expected = []
    for row, prediction in judged_messages:
        candidate_readings = (
            windows[row["seq"]] if prediction.lstm and prediction.votes == 1 else [row]
        )
        causes = [
            (
                reading["seq"],
                feature,
                reading[feature],
                (reading[feature] - stats["mean"]) / stats["scale"],
            )
            for reading in reversed(candidate_readings)
            for feature, stats in (
                (feature, models.scaler[feature]) for feature in brute_force.FEATURES
            )
        ]
        top_cause = max(causes, key=lambda cause: abs(cause[-1]))
        if prediction.votes:
            alert = row["seq"], row["sensor_id"], row["event_time"], prediction.severity
            expected.append((*alert, *top_cause, top_cause[0] != row["seq"]))
    assert {row[-1] for row in expected} == {False, True}
    assert_same_rows(scoring.explain_alerts(spark, awkward_dir), expected)


def test_rescoring_replaces_predictions_and_is_idempotent(
    spark, awkward_dir, models, tmp_path
):
    points = brute_force.load_point_rows(awkward_dir)
    scorable_rows = [
        row for row in points if None not in map(row.get, brute_force.FEATURES)
    ]
    windows = brute_force.build_event_time_windows(scorable_rows)
    predictions = {
        row["seq"]: models.verdict(row, windows.get(row["seq"]))
        for row in scorable_rows
    }
    prediction_columns = (
        "anomaly_iforest",
        "anomaly_svm",
        "anomaly_lstm",
        "alert_votes",
        "severity",
    )
    expected = [
        (
            row["sensor_id"],
            row["event_time"],
            row["seq"] in predictions,
            row["severity"],
        )
        + predictions.get(row["seq"], tuple(map(row.get, prediction_columns)))
        for row in points
    ]
    first_result = scoring.rescore_metric_history(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    assert_same_rows(first_result, expected)

    files_before_rerun = sorted(tmp_path.rglob("*"))
    assert_same_table(
        scoring.rescore_metric_history(spark, awkward_dir, str(tmp_path)), first_result
    )
    assert sorted(tmp_path.rglob("*")) == files_before_rerun
    alerts_df = (
        stores.alert_table(spark, f"{tmp_path}/alerts").read().select("seq", "severity")
    )
    expected_alerts = [
        (seq, prediction.severity)
        for seq, prediction in predictions.items()
        if prediction.votes
    ]
    assert_same_rows(alerts_df, expected_alerts)
