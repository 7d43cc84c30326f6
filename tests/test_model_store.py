from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from voltwarden.models import store
from voltwarden.models.store import (
    ModelError,
    load_models,
    save_models,
    save_components,
)


@pytest.fixture(scope="module")
def bundle(spark, small_dir):
    return load_models(spark, small_dir)


def copy_model_tables(small_dir, target_dir, *names):
    for name in names:
        table = pq.read_table(f"{small_dir}/model_{name}.parquet")
        pq.write_table(table, target_dir / f"model_{name}.parquet")


def test_load_uses_default_thresholds_without_manifest(bundle):
    assert (bundle.forest.cutoff, bundle.svm.offset, bundle.lstm.threshold) == (
        0.6,
        0.5,
        0.75,
    )


def test_bundle_round_trips_and_latest_version_loads_by_default(
    spark, bundle, tmp_path
):
    updated_bundle = replace(
        bundle,
        forest=replace(bundle.forest, cutoff=0.1 + 0.2),
        svm=replace(bundle.svm, gamma=0.3, offset=1 / 3),
        lstm=replace(bundle.lstm, window=7, threshold=2.5),
    )
    save_models(spark, str(tmp_path), replace(bundle, lstm=None))
    save_models(spark, str(tmp_path), updated_bundle)
    loaded = load_models(spark, str(tmp_path))
    assert (loaded.version, loaded.scaler, loaded.window) == (2, bundle.scaler, 7)
    assert (
        loaded.forest.nodes.equals(bundle.forest.nodes)
        and loaded.forest.cutoff == 0.1 + 0.2
    )
    assert np.array_equal(
        loaded.svm.decision(np.eye(3)), updated_bundle.svm.decision(np.eye(3))
    )
    assert (
        np.array_equal(loaded.lstm.weights, bundle.lstm.weights)
        and loaded.lstm.threshold == 2.5
    )
    assert load_models(spark, str(tmp_path), version=1).lstm is None


@pytest.mark.parametrize("missing", ["scaler", "forest", "svm"])
def test_load_requires_all_components_except_lstm(spark, small_dir, tmp_path, missing):
    copy_model_tables(small_dir, tmp_path, *({"scaler", "forest", "svm"} - {missing}))
    with pytest.raises(ModelError, match=f"holds no {missing}"):
        load_models(spark, str(tmp_path))


def test_load_rejects_corrupt_lstm(spark, small_dir, tmp_path):
    copy_model_tables(small_dir, tmp_path, "scaler", "forest", "svm")
    weights_path = tmp_path / "model_lstm.parquet"
    pq.write_table(
        pq.read_table(f"{small_dir}/model_lstm.parquet").slice(1), weights_path
    )
    with pytest.raises(ModelError, match="damaged"):
        load_models(spark, str(tmp_path))
    weights_path.write_text("deliberately corrupted for the test")
    with pytest.raises(ModelError, match="damaged"):
        load_models(spark, str(tmp_path))


def test_load_requires_lstm_when_listed_in_manifest(spark, small_dir, tmp_path):
    copy_model_tables(small_dir, tmp_path, "scaler", "forest", "svm")
    (tmp_path / "manifest.json").write_text('{"lstm": {"window": 10}}')
    with pytest.raises(ModelError, match="holds no lstm"):
        load_models(spark, str(tmp_path))


def test_load_rejects_forest_with_missing_node(spark, bundle, tmp_path):
    truncated_forest = replace(bundle.forest, nodes=bundle.forest.nodes.slice(0, 1000))
    save_components(spark, str(tmp_path), forest=truncated_forest)
    with pytest.raises(ModelError, match="every child"):
        store.load_components(spark, str(tmp_path), "forest")


def test_load_rejects_oversized_model(spark, small_dir, monkeypatch):
    monkeypatch.setattr(store, "MAX_MODEL_BYTES", 10_000)
    with pytest.raises(ModelError, match="larger than"):
        load_models(spark, small_dir)
