"""Queries that score stored readings with the deployed models and evaluate those models.

Models are loaded from the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwarden.jobs.maintenance import rescore_history, upsert_points
from voltwarden.models import ensemble, evaluation, forest, lstm, svm
from voltwarden.models.ensemble import detect, with_scores
from voltwarden.models.scaler import standardize
from voltwarden.models.store import ModelBundle, load_models, load_components
from voltwarden.operators.ingest import dedup_by_seq
from voltwarden.operators.sequences import attach_windows, sliding_sequences
from voltwarden.plans.parallelism import run_concurrently
from voltwarden.plans.reuse import new_temp_path, materialize
from voltwarden.queries.common import WITH_BASELINE, read_baseline, read_live
from voltwarden.schemas import MEASUREMENTS, POINT_KEY, READING_COLUMNS, VERDICT
from voltwarden.sources import stores
from voltwarden.sources.inputs import read_input

_IDENTITY = ("seq", *POINT_KEY)

_WITH_VECTORS = f"""{WITH_BASELINE}, vectors AS (
    SELECT DISTINCT seq, sensor_id, event_time,
        list_transform(
            (SELECT list({{'mean': mean, 'scale': scale}} ORDER BY position) FROM model_scaler),
            lambda s, i: ([voltage, frequency, current][i] - s.mean) / s.scale) AS z
    FROM baseline)"""


def _read_deduped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_by_seq(
        read_baseline(spark, data_dir).select(*_IDENTITY, *MEASUREMENTS)
    )


def _load_readings_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ModelBundle]:
    readings_df, bundle = run_concurrently(
        spark,
        lambda: materialize(read_live(spark, data_dir).select(*READING_COLUMNS)),
        lambda: load_models(spark, data_dir),
    )
    return readings_df, bundle


def _score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect(*_load_readings_and_models(spark, data_dir))


def standardize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each valid baseline reading into the feature vector used by all detectors."""
    (scaler,) = load_components(spark, data_dir, "scaler")
    return standardize(_read_deduped_baseline(spark, data_dir), scaler).drop(
        *MEASUREMENTS
    )


STANDARDIZE_READINGS_SQL = f"""
WITH {_WITH_VECTORS}
SELECT seq, sensor_id, event_time, z[1] AS z_voltage, z[2] AS z_frequency, z[3] AS z_current
FROM vectors
"""


def score_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid baseline readings with the deployed isolation forest and flag anomalies."""
    models = load_components(spark, data_dir, "forest", "scaler")
    scored_df = forest.score_isolation_forest(
        _read_deduped_baseline(spark, data_dir), *models
    )
    return scored_df.drop(*MEASUREMENTS)


SCORE_ISOLATION_FOREST_SQL = f"""
WITH RECURSIVE {_WITH_VECTORS}, walk AS (
    SELECT seq, z, unnest((SELECT list(node_id) FROM model_forest WHERE depth = 0)) AS node_id
    FROM vectors
    UNION ALL
    SELECT seq, z, CASE WHEN z[feature + 1] <= split THEN left_id ELSE right_id END
    FROM walk JOIN model_forest USING (node_id) WHERE feature >= 0),
paths AS (
    SELECT seq, avg(depth + CASE WHEN size <= 2 THEN size - 1
        ELSE 2 * (ln(size - 1) + 0.5772156649) - 2 * (size - 1) / size END) AS length
    FROM walk JOIN model_forest USING (node_id) WHERE feature = -1 GROUP BY seq)
SELECT seq, sensor_id, event_time,
    pow(2, -length / (2 * (ln(255) + 0.5772156649) - 2 * 255 / 256)) AS score,
    score > 0.6 AS anomaly_iforest
FROM vectors JOIN paths USING (seq)
"""


def score_one_class_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed SVM's decision value and anomaly flag for each valid baseline reading."""
    models = load_components(spark, data_dir, "svm", "scaler")
    return svm.score_one_class_svm(
        _read_deduped_baseline(spark, data_dir), *models
    ).drop(*MEASUREMENTS)


SCORE_ONE_CLASS_SVM_SQL = f"""
WITH {_WITH_VECTORS}
SELECT *, decision <= 0 AS anomaly_svm FROM (
    SELECT seq, sensor_id, event_time,
        (SELECT sum(alpha * exp(-0.1 * list_distance(z, vector) ** 2)) FROM model_svm) - 0.5
            AS decision
    FROM vectors)
"""


def score_lstm_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed autoencoder's reconstruction error for each baseline window."""
    model, scaler = load_components(spark, data_dir, "lstm", "scaler")
    windows_df = sliding_sequences(read_baseline(spark, data_dir), model.window)
    scored_df = lstm.score_lstm(windows_df, model, scaler)
    return scored_df.select(*POINT_KEY, "seq", "error", "anomaly_lstm")


def detect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run anomaly detection on valid archived messages, ordering late readings by event time."""
    return _score_messages(spark, data_dir).select(*_IDENTITY, *MEASUREMENTS, *VERDICT)


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each alert to a measurement and flag alerts caused only by an earlier spike."""
    return ensemble.explain_alerts(*_load_readings_and_models(spark, data_dir))


def detector_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each detector and the ensemble vote against sensor-reported fault labels."""
    return evaluation.detector_quality(_score_messages(spark, data_dir))


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensor-reported faults into episodes with their max severity and detection latency."""
    return evaluation.fault_episodes(_score_messages(spark, data_dir))


def lstm_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the LSTM threshold to show the trade-off between false negatives and false positives."""
    models = load_components(spark, data_dir, "lstm", "scaler")
    return evaluation.threshold_sweep(read_baseline(spark, data_dir), *models)


def approx_detector_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each deployed detector's thresholds for target anomaly rates on the baseline."""
    readings_df, bundle = run_concurrently(
        spark,
        lambda: materialize(_read_deduped_baseline(spark, data_dir)),
        lambda: load_models(spark, data_dir),
    )
    return evaluation.estimate_cutoffs(
        with_scores(attach_windows(readings_df, bundle.window), bundle)
    )


def rescore_metric_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rescore a stored copy of the metrics after a model change and return the updated table.

    The resulting alerts are written to a separate table in the same output directory.
    """
    output = output or new_temp_path(spark, "rescored")
    metrics_table = stores.metrics_table(spark, f"{output}/metrics")
    _, bundle = run_concurrently(
        spark,
        lambda: upsert_points(
            metrics_table, read_input(spark, data_dir, "metric_points"), "import"
        ),
        lambda: load_models(spark, data_dir),
    )
    rescore_history(
        metrics_table, stores.alert_table(spark, f"{output}/alerts"), bundle
    )
    return metrics_table.read().select(
        *POINT_KEY,
        F.col("old_severity").isNotNull().alias("rescored"),
        F.coalesce("old_severity", "severity").alias("old_severity"),
        *VERDICT,
    )
