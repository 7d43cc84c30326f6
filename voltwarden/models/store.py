"""Store models as Parquet tables with a JSON manifest. Nothing is pickled, so loading runs no code.

A model folder contains `version=N` subfolders, and the latest version is the deployed one. Each has
a `model_<component>.parquet` table per component, and a `manifest.json` with the feature order,
thresholds, training schedule and per-epoch errors. A folder containing only the tables can also be
loaded, using the default thresholds.
"""

import hashlib
import json
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from voltwarden import schemas
from voltwarden.models.forest import Forest
from voltwarden.models.lstm import Autoencoder
from voltwarden.models.scaler import Scaler
from voltwarden.models.svm import OneClassSvm
from voltwarden.operators.sequences import WINDOW_SIZE
from voltwarden.plans.parallelism import run_concurrently
from voltwarden.sources import files

# Models are collected to the driver and sent to every task, so larger tables are rejected.
MAX_MODEL_BYTES = 32 * 2**20


class ModelError(ValueError):
    """A stored model is missing, corrupt or too large."""


class _ComponentSpec(NamedTuple):
    kind: type
    schema: str
    settings: tuple[str, ...]


_LSTM_SETTINGS = ("window", "threshold", "steps_per_average", "history")
_PARTS = {
    "scaler": _ComponentSpec(Scaler, schemas.MODEL_SCALER_SCHEMA, ()),
    "forest": _ComponentSpec(
        Forest, schemas.MODEL_FOREST_SCHEMA, ("sample_size", "cutoff")
    ),
    "svm": _ComponentSpec(OneClassSvm, schemas.MODEL_SVM_SCHEMA, ("gamma", "offset")),
    "lstm": _ComponentSpec(Autoencoder, schemas.MODEL_LSTM_SCHEMA, _LSTM_SETTINGS),
}


@dataclass(frozen=True)
class ModelBundle:
    """All models needed to score a reading. Only the LSTM is optional."""

    scaler: Scaler
    forest: Forest
    svm: OneClassSvm
    lstm: Autoencoder | None = None
    version: int = 1

    @property
    def window(self) -> int:
        """The number of readings in a window."""
        return self.lstm.window if self.lstm else WINDOW_SIZE

    @cached_property
    def content_id(self) -> str:
        """A content hash of the models. Unlike `version`, it does not depend on their folder."""
        digest = hashlib.sha256()
        for name, spec in _PARTS.items():
            if model := getattr(self, name):
                settings = [getattr(model, setting) for setting in spec.settings]
                digest.update(
                    json.dumps([name, model.to_table().to_pydict(), settings]).encode()
                )
        return digest.hexdigest()[:16]


def save_models(
    spark: SparkSession, folder: str, bundle: ModelBundle, training_rows: int = 0
) -> int:
    """Save a bundle as the folder's next version and return the version number."""
    models = {name: getattr(bundle, name) for name in _PARTS if getattr(bundle, name)}
    return save_components(spark, folder, training_rows, **models)


def save_components(
    spark: SparkSession, folder: str, training_rows: int = 0, **models: Any
) -> int:
    """Save any of `scaler`, `forest`, `svm` and `lstm` as the folder's next version."""

    def write_component(name: str, path: str) -> None:
        df = spark.createDataFrame(models[name].to_table(), _PARTS[name].schema)
        df.coalesce(1).write.parquet(_table_path(path, name))

    settings = {
        name: {setting: getattr(model, setting) for setting in _PARTS[name].settings}
        for name, model in models.items()
    }
    manifest = {
        "features": schemas.MEASUREMENTS,
        "training_rows": training_rows,
        **settings,
    }
    model_dir = files.VersionedDirectory(spark, folder)
    version = model_dir.next_version()
    with model_dir.publishing(version) as path:
        run_concurrently(
            spark, *(partial(write_component, name, path) for name in models)
        )
        files.write_json(spark, f"{path}/manifest.json", manifest)
    return version


def deployed_version(spark: SparkSession, folder: str) -> int | None:
    """Return the latest version in a model folder, or None if it has no versions."""
    return max(files.VersionedDirectory(spark, folder).versions(), default=None)


def get_training_row_count(spark: SparkSession, folder: str) -> int:
    """Return the latest version's training row count, or 0 if the model or count is missing."""
    return _read_manifest(spark, _resolve_version(spark, folder)[0]).get(
        "training_rows", 0
    )


def load_models(
    spark: SparkSession, folder: str, version: int | None = None
) -> ModelBundle:
    """Load the given version of a bundle, defaulting to the latest.

    The LSTM is optional. If it is corrupt, or listed in the manifest but missing, loading fails so
    that its ensemble vote is never silently dropped.
    """
    path, version = _resolve_version(spark, folder, version)
    has_lstm = "lstm" in _read_manifest(spark, path) or files.exists(
        spark, _table_path(path, "lstm")
    )
    names = [name for name in _PARTS if name != "lstm" or has_lstm]
    return ModelBundle(*load_components(spark, path, *names), version=version)


def load_components(spark: SparkSession, folder: str, *names: str) -> list[Any]:
    """Load the named components of the latest version, in the order given."""
    path, _ = _resolve_version(spark, folder)
    manifest = _read_manifest(spark, path)

    def read_component(name: str) -> Any:
        spec = _PARTS[name]
        table_path = _table_path(path, name)
        if not files.exists(spark, table_path):
            raise ModelError(f"{path} holds no {name}")
        if files.size(spark, table_path) > MAX_MODEL_BYTES:
            raise ModelError(f"{table_path} is larger than {MAX_MODEL_BYTES:,} bytes")
        try:
            table = spark.read.schema(spec.schema).parquet(table_path).toArrow()
            if any(column.null_count for column in table.columns):
                raise ValueError("it has nulls or lacks a column")
            return spec.kind.from_table(table, **manifest.get(name, {}))
        except Exception as error:
            raise ModelError(f"{table_path} is damaged: {error}") from error

    return run_concurrently(spark, *(partial(read_component, name) for name in names))


def _resolve_version(
    spark: SparkSession, folder: str, version: int | None = None
) -> tuple[str, int]:
    deployed = deployed_version(spark, folder)
    if deployed is None:
        return folder, 1
    version = deployed if version is None else version
    return files.VersionedDirectory(spark, folder).path_of(version), version


def _read_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    manifest_path = f"{path}/manifest.json"
    return (
        files.read_json(spark, manifest_path)
        if files.exists(spark, manifest_path)
        else {}
    )


def _table_path(path: str, name: str) -> str:
    return f"{path}/model_{name}.parquet"
