"""Naive reference implementations of the anomaly detectors and windowing logic, without Spark."""

import json
import math
from collections import defaultdict
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

from tests.compare import run_sql
from voltwarden.queries.common import WITH_BASELINE, WITH_LIVE, WITH_POINTS

FEATURES = ("voltage", "frequency", "current")


class ScoringResult(NamedTuple):
    iforest: bool
    svm: bool
    lstm: bool
    votes: int
    severity: str


def load_live_rows(data_dir: str) -> list[dict]:
    return run_sql(f"WITH {WITH_LIVE} FROM live ORDER BY seq", data_dir).to_pylist()


def load_baseline_rows(data_dir: str) -> list[dict]:
    return run_sql(
        f"WITH {WITH_BASELINE} SELECT DISTINCT * FROM baseline", data_dir
    ).to_pylist()


def load_point_rows(data_dir: str) -> list[dict]:
    return run_sql(f"WITH {WITH_POINTS} FROM points", data_dir).to_pylist()


def build_event_time_windows(rows: list[dict]) -> dict[int, list[dict]]:
    """Return windows keyed by last-row `seq`, keeping the latest arrival per sensor and event time."""
    latest_by_key = {
        (row["sensor_id"], row["event_time"]): row for row in _sort_by_arrival(rows)
    }
    return _build_windows([latest_by_key[key] for key in sorted(latest_by_key)])


def build_arrival_order_windows(rows: list[dict]) -> dict[int, list[dict]]:
    """Return windows keyed by last-row `seq`, skipping late-arriving rows."""
    return _build_windows(_sort_by_arrival(rows))


def _sort_by_arrival(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: row["seq"])


def _build_windows(rows: list[dict]) -> dict[int, list[dict]]:
    windows, history_by_sensor = {}, defaultdict(list)
    for row in rows:
        history = history_by_sensor[row["sensor_id"]]
        if not history or row["event_time"] > history[-1]["event_time"]:
            history.append(row)
            if len(history) >= 10:
                windows[row["seq"]] = history[-10:]
    return windows


def average_path_length(size: int) -> float:
    if size <= 2:
        return size - 1
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


def lstm_reconstruction_error(
    weights: dict[str, np.ndarray], window: np.ndarray
) -> float:
    def sigmoid(x: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(x / 2)) / 2

    def apply_layer(name: str, inputs: list[np.ndarray]) -> list[np.ndarray]:
        h = c = np.zeros(len(weights["dense_kernel"]))
        outputs = []
        for x in inputs:
            gate_inputs = (
                x @ weights[f"{name}_kernel"] + h @ weights[f"{name}_recurrent"]
            )
            i, f, g, o = (gate_inputs + weights[f"{name}_bias"]).reshape(4, -1)
            c = sigmoid(f) * c + sigmoid(i) * np.maximum(g, 0)
            h = sigmoid(o) * np.maximum(c, 0)
            outputs.append(h)
        return outputs

    encoded = apply_layer("encoder", list(window))[-1]
    decoded = np.array(apply_layer("decoder", [encoded] * len(window)))
    return float(
        np.abs(
            decoded @ weights["dense_kernel"] + weights["dense_bias"] - window
        ).mean()
    )


def compute_exact_svm_scores(z: np.ndarray, nu: float, gamma: float) -> np.ndarray:
    """Solve the exact one-class SVM dual with SMO and return each vector's weighted kernel sum."""
    kernel = np.exp(-gamma * np.square(z[:, None] - z).sum(axis=2))
    alphas = np.full(len(z), 1 / len(z))
    max_alpha = 1 / (nu * len(z))
    scores = kernel @ alphas
    while True:
        down_idx = np.where(alphas > 1e-15, scores, -np.inf).argmax()
        up_idx = np.where(alphas < max_alpha - 1e-15, scores, np.inf).argmin()
        gap = scores[down_idx] - scores[up_idx]
        if gap < 1e-7:
            return scores
        step = min(
            gap / (2 - 2 * kernel[down_idx, up_idx]),
            alphas[down_idx],
            max_alpha - alphas[up_idx],
        )
        alphas[[down_idx, up_idx]] += [-step, step]
        scores += step * (kernel[up_idx] - kernel[down_idx])


class ReferenceModels:
    """Load the model tables available in a directory and score readings one at a time."""

    def __init__(self, folder: str | Path) -> None:
        def read_model_table(name: str) -> list[dict]:
            path = Path(folder) / f"model_{name}.parquet"
            return pq.read_table(path).to_pylist() if path.exists() else []

        manifest = Path(folder) / "manifest.json"
        settings = json.loads(manifest.read_text()) if manifest.exists() else {}
        self.cutoff = settings.get("forest", {}).get("cutoff", 0.6)
        self.offset = settings.get("svm", {}).get("offset", 0.5)
        self.scaler = {row["feature"]: row for row in read_model_table("scaler")}
        self.nodes = {row["node_id"]: row for row in read_model_table("forest")}
        self.roots = [node for node in self.nodes.values() if node["depth"] == 0]
        self.landmarks = read_model_table("svm")
        self.lstm = {
            row["name"]: np.reshape(row["weights"], row["shape"])
            for row in read_model_table("lstm")
        }

    def z(self, row: dict) -> list[float]:
        return [
            (row[x] - self.scaler[x]["mean"]) / self.scaler[x]["scale"]
            for x in FEATURES
        ]

    def score(self, row: dict) -> float:
        z, total_path_length = self.z(row), 0.0
        for node in self.roots:
            while node["feature"] != -1:
                goes_left = z[node["feature"]] <= node["split"]
                node = self.nodes[node["left_id" if goes_left else "right_id"]]
            total_path_length += node["depth"] + average_path_length(node["size"])
        return 2 ** (-total_path_length / len(self.roots) / average_path_length(256))

    def decision(self, row: dict) -> float:
        z = self.z(row)
        terms = (
            landmark["alpha"] * math.exp(-0.1 * math.dist(z, landmark["vector"]) ** 2)
            for landmark in self.landmarks
        )
        return sum(terms) - self.offset

    def error(self, window: list[dict]) -> float:
        return lstm_reconstruction_error(
            self.lstm, np.array([self.z(row) for row in window])
        )

    def verdict(self, row: dict, window: list[dict] | None) -> ScoringResult:
        flags = (
            self.score(row) > self.cutoff,
            self.decision(row) <= 0,
            window is not None and self.error(window) > 0.75,
        )
        votes = sum(flags)
        return ScoringResult(
            *flags, votes, ["NORMAL", "WARNING", "CRITICAL", "CRITICAL"][votes]
        )
