"""Tests for model training. Status is never used for fitting, so it serves as held-out ground truth."""

import math
import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import make_gaussian_baseline, make_readings
from tests.compare import assert_same_rows, collect_rows, run_sql
from voltwarden.models import lstm, sensor_forests, svm
from voltwarden.models.batches import sum_vectors, partial_sum_batches
from voltwarden.models.forest import (
    Forest,
    ForestSettings,
    build_sensor_forests,
    compact_forest_columns,
)
from voltwarden.models.scaler import (
    clipped_scaler_statistics,
    fit_scaler,
    standardize,
    drop_extreme_outliers,
)
from voltwarden.models.store import load_components
from voltwarden.models.training_set import (
    sample_pool,
    prepare_training_set,
)
from voltwarden.operators.ingest import valid_readings
from voltwarden.plans.reuse import SHUFFLE_CLEANUP_SETTING
from voltwarden.queries.common import SQL_FINITE


def training_rows(data_dir):
    return run_sql(f"FROM baseline_readings WHERE {SQL_FINITE}", data_dir).to_pylist()


def window_end_key(window):
    return window[-1]["event_time"], window[-1]["sensor_id"]


def pairwise_auc(positive_scores, negative_scores):
    return (np.asarray(positive_scores)[:, None] > np.asarray(negative_scores)).mean()


def test_scaler_uses_population_stddev_and_unit_scale_for_constants(spark):
    readings_df = make_readings(spark, [("A", 0, 0, voltage) for voltage in (1, 2, 3)])
    scaler = fit_scaler(readings_df)
    assert scaler.means == (2.0, 50.0, 15.0)
    assert scaler.scales == pytest.approx((0.816497, 1.0, 1.0), abs=1e-6)
    expected = [(-math.sqrt(1.5), 0.0), (0.0, 0.0), (math.sqrt(1.5), 0.0)]
    assert_same_rows(
        standardize(readings_df, scaler).select("z_voltage", "z_current"), expected
    )


def reference_clipped_stats(feature, values):
    inliers, iterations = np.array(values), 0
    while (
        np.ptp(inliers)
        and (is_outlier := np.abs(inliers - inliers.mean()) > 4 * inliers.std()).any()
    ):
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    scale = inliers.std() if np.ptp(inliers) else 1.0
    return (
        feature,
        iterations,
        len(inliers),
        len(values) - len(inliers),
        float(inliers.mean()),
        float(scale),
    )


def test_clipping_preserves_precision_with_extreme_outlier(spark):
    voltages = [1e6 + step / 1000 for step in range(100)] + [1e18]
    readings_df = make_readings(spark, [("A", 0, 0, voltage) for voltage in voltages])
    constant_stats = [
        ("frequency", 0, 101, 0, 50.0, 1.0),
        ("current", 0, 101, 0, 15.0, 1.0),
    ]
    assert_same_rows(
        clipped_scaler_statistics(readings_df),
        [reference_clipped_stats("voltage", voltages), *constant_stats],
    )


def test_sampling_is_weighted_by_copy_count(spark):
    copies = F.when(F.col("seq") == 0, 10_000).otherwise(1)
    pool_df = sample_pool(
        spark.range(20_001).toDF("seq").withColumn("copies", copies), 0.05, seed=1
    )
    count_exprs = (
        F.count_if(F.col("seq") == 0),
        F.count("*"),
        F.count_distinct("draw"),
    )
    hot_key_count, total, distinct_draws = pool_df.agg(*count_exprs).first()
    assert hot_key_count == 500 and 1400 < total < 1600 and distinct_draws == total


def test_svm_converges_to_exact_solution_from_small_sample(spark):
    data = prepare_training_set(make_gaussian_baseline(spark, 2000))
    model = svm.fit_one_class_svm(data, svm.SvmSettings(nu=0.05, start_rows=500))
    z = np.array(data.vectors().toArrow()["z"].to_pylist())
    exact_scores = brute_force.compute_exact_svm_scores(z, nu=0.05, gamma=0.1)
    assert model.decision(z) + model.offset == pytest.approx(exact_scores, abs=0.002)
    assert (
        (model.decision(z) <= 0) == (exact_scores <= np.quantile(exact_scores, 0.05))
    ).mean() >= 0.995


def test_validation_split_breaks_end_time_ties_by_sensor_id(spark):
    readings_df = make_readings(
        spark, [(f"S{n:02d}", t, t, 230) for n in range(25) for t in range(10)]
    )
    data = lstm.prepare_windows(readings_df)
    assert (data.training, data.validation) == (22, 3)
    assert_same_rows(
        data.windows.where("held_out").select("sensor_id"), zip(["S22", "S23", "S24"])
    )


def test_threshold_can_be_calibrated_on_validation_windows(spark):
    baseline_df = valid_readings(make_gaussian_baseline(spark, 1027))
    settings = lstm.LstmSettings(epochs=1, flagged_share=0.05)
    data = lstm.prepare_windows(baseline_df)
    scaler = fit_scaler(baseline_df)
    model = lstm.fit_lstm_autoencoder(data, scaler, settings)
    flagged_df = lstm.score_lstm(data.windows.where("held_out"), model, scaler).where(
        "anomaly_lstm"
    )
    assert (data.validation, flagged_df.count()) == (100, 5)


def test_training_errors_stay_finite_with_extreme_reading(spark):
    voltage = F.when(F.col("seq") == 100, 3.4e38).otherwise(F.col("voltage"))
    baseline_df = make_gaussian_baseline(spark, 400)
    settings = lstm.LstmSettings(epochs=1)
    data = lstm.prepare_windows(
        valid_readings(baseline_df.withColumn("voltage", voltage)), settings
    )
    scaler = fit_scaler(baseline_df)
    for remeasure in (False, True):
        model = lstm.fit_lstm_autoencoder(data, scaler, settings, remeasure=remeasure)
        assert all(1e30 < epoch.training_error < math.inf for epoch in model.history)
        assert np.isfinite(model.weights).all()


def test_trees_train_on_disjoint_samples(spark):
    settings = ForestSettings(trees=200, sample_size=2)
    features = F.array(F.pow(F.lit(2.0), F.col("id")), F.lit(0.0), F.lit(0.0)).alias(
        "z"
    )
    pool_df = spark.range(400).select(
        F.lit("A").alias("sensor_id"), F.col("id").alias("draw"), features
    )
    nodes = Forest.from_grown(
        build_sensor_forests(pool_df, settings).toArrow()
    ).nodes.to_pandas()
    # Each tree splits below its larger sample, so the k-th highest split is below the k-th highest value.
    splits = np.sort(nodes.split[nodes.depth == 0])[::-1]
    assert len(splits) == 200 and (splits < 2.0 ** np.arange(399, 199, -1)).all()
    assert ForestSettings().pool_rows > 100 * 256


def test_svm_adds_landmark_for_rare_region_outside_initial_sample(spark, caplog):
    is_rare = F.col("seq") % 1000 == 7
    baseline_df = make_gaussian_baseline(spark, 3000)
    shifted_df = baseline_df.withColumn(
        "voltage", F.when(is_rare, 260.0).otherwise(F.col("voltage"))
    )
    data = prepare_training_set(shifted_df)
    settings = svm.SvmSettings(start_rows=100)
    assert (
        sample_pool(data.vectors(), 100 / 3000, settings.seed).where(is_rare).isEmpty()
    )
    assert svm.fit_one_class_svm(data, settings).landmarks[:, 0].max() > 20

    svm.fit_one_class_svm(data, replace(settings, max_landmarks=6, max_passes=1))
    assert "max_landmarks = 6" in caplog.text and "max_passes = 1" in caplog.text


def test_dropping_extreme_outliers_is_logged(spark, caplog):
    caplog.set_level("INFO", "voltwarden")
    voltage = F.when(F.col("seq") < 3, 999.0).otherwise(F.col("voltage"))
    baseline_df = make_gaussian_baseline(spark, 300).withColumn("voltage", voltage)
    assert drop_extreme_outliers(baseline_df, scales=8).count() == 297
    assert "leaving out 3 of 300 rows, which lie beyond 8 scales" in caplog.messages


def test_forests_are_stored_in_small_row_groups(spark, tmp_path):
    baseline_df = valid_readings(make_gaussian_baseline(spark, 800, sensors=80))
    settings = ForestSettings(trees=2, sample_size=4)
    model = sensor_forests.fit_sensor_forests(
        baseline_df, 10, settings, f"{tmp_path}/fit"
    )
    assert (
        sensor_forests.store_sensor_forests(
            model.forests, f"{tmp_path}/forests"
        ).count()
        == 81
    )
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("forests/*.parquet")]
    row_group_sizes = [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert sum(row_group_sizes) == 2 * 81 and max(row_group_sizes) <= 8


def test_compact_forest_encoding_is_lossless(spark):
    z = F.array("voltage", "frequency", "current").alias("z")
    pool_df = make_gaussian_baseline(spark, 300, sensors=1).select(
        "*", F.col("seq").alias("draw"), z
    )
    forest_table = (
        build_sensor_forests(pool_df, ForestSettings(trees=7))
        .select("nodes", *compact_forest_columns())
        .toArrow()
    )
    assert Forest.from_outline(forest_table).nodes.equals(
        Forest.from_grown(forest_table).nodes
    )


def test_shuffled_states_per_epoch_are_bounded_regardless_of_shard_count(
    spark, monkeypatch
):
    baseline_df = valid_readings(make_gaussian_baseline(spark, 300))
    state_counts = []

    def sum_vectors_spy(df, task):
        states_df = df.mapInArrow(task, "position BIGINT, value DOUBLE").where(
            "position = 0"
        )
        state_counts.append(states_df.count())
        return sum_vectors(df, task)

    monkeypatch.setattr(lstm, "sum_vectors", sum_vectors_spy)
    sixty_shard_settings = lstm.LstmSettings(
        hidden=2, epochs=1, batch_size=4, steps_per_average=1
    )
    lstm.fit_lstm_autoencoder(
        lstm.prepare_windows(baseline_df), fit_scaler(baseline_df), sixty_shard_settings
    )
    assert 0 < max(state_counts) <= 16


def test_epoch_workload_is_balanced_across_cores(spark, monkeypatch):
    baseline_df = valid_readings(make_gaussian_baseline(spark, 720))
    shards_per_task = []

    def sum_vectors_spy(df, task):
        partition_counts_df = df.groupBy(F.spark_partition_id()).count()
        shards_per_task[:] = [
            count for _, count in sorted(collect_rows(partition_counts_df))
        ]
        return sum_vectors(df, task)

    monkeypatch.setattr(lstm, "sum_vectors", sum_vectors_spy)
    eighty_shard_settings = lstm.LstmSettings(
        hidden=2, epochs=1, batch_size=8, steps_per_average=1
    )
    lstm.fit_lstm_autoencoder(
        lstm.prepare_windows(baseline_df),
        fit_scaler(baseline_df),
        eighty_shard_settings,
    )
    core_loads = np.zeros(spark.sparkContext.defaultParallelism)
    for shard_count in shards_per_task:
        core_loads[core_loads.argmin()] += shard_count
    assert core_loads.sum() > 70 and core_loads.max() <= 1.1 * core_loads.mean()


def test_vector_sum_is_independent_of_partitioning(spark):
    vectors = np.random.default_rng(0).normal(size=(60, 5)) * [
        1e-9,
        1e-3,
        1,
        300,
        np.nan,
    ]

    def sum_partition(batches):
        return partial_sum_batches(
            vectors[i] for batch in batches for i in batch["id"].to_pylist()
        )

    single_partition_sum, multi_partition_sum = (
        sum_vectors(spark.range(60, numPartitions=count), sum_partition)
        for count in (1, 7)
    )
    assert np.array_equal(single_partition_sum, multi_partition_sum, equal_nan=True)
    assert single_partition_sum == pytest.approx(
        vectors.sum(axis=0), rel=1e-13, abs=1e-18, nan_ok=True
    )


def test_training_enables_shuffle_cleanup_and_shard_batching_preserves_weights(
    spark, monkeypatch
):
    baseline_df = valid_readings(make_gaussian_baseline(spark, 300))
    cleanup_values = set()

    def sum_vectors_spy(df, task):
        cleanup_values.add(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        return sum_vectors(df, task)

    monkeypatch.setattr(lstm, "sum_vectors", sum_vectors_spy)
    settings = lstm.LstmSettings(hidden=2, epochs=1, steps_per_average=2)
    data = lstm.prepare_windows(baseline_df)
    scaler = fit_scaler(baseline_df)
    unbatched_model = lstm.fit_lstm_autoencoder(data, scaler, settings)
    monkeypatch.setattr(lstm, "SHARDS_PER_SORT", 1)
    batched_model = lstm.fit_lstm_autoencoder(data, scaler, settings)
    assert np.array_equal(batched_model.weights, unbatched_model.weights)
    assert (
        cleanup_values == {"true"}
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
    )
