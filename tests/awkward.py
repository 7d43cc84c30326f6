"""Generate a small dataset of edge cases that still conform to the input schemas.

All data is synthetic, including the operator notes and the deliberately corrupted messages. The
data is skewed so that one sensor has a third of the rows, many rows are duplicates or share a
timestamp, and timestamps fall on and around every time boundary used by the queries.
"""

import json
import math
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOW_MICROS = 1_741_566_600 * 10**6
SECOND = 10**6
MINUTE = 60 * SECOND
HOT_SENSOR = "RECORDER_ALPHA_0000000"
SENSOR_IDS = [
    "FEEDER_BETA_1",
    "feeder_beta_1",
    "FEEDER_BETA_1 ",
    "TIE_GAMMA_ALPHA_2",
    "BUSBAR KAPPA,bay=3\t\n",
    "ÜBERGABE_GAMMA_\U0001f50c",
    "ÜBERGABE_GAMMA_～",
    "",
]
SPANS = [
    0,
    5 * MINUTE,
    15 * MINUTE,
    30 * MINUTE,
    60 * MINUTE,
    1440 * MINUTE,
    7 * 1440 * MINUTE,
]
STATUSES = ["NORMAL"] * 8 + ["FAULT", "ok", "Warning", "anomaly", " NORMAL", "", None]
TEXTS = ["", "Breaker checked", "100 %s {0}", "two\nlines", "点検済み", None]
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


class _EdgeCaseGenerator:
    def __init__(self) -> None:
        self.random = random.Random(7)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def sensor(self) -> str | None:
        if self.chance(0.03):
            return None
        return HOT_SENSOR if self.chance(0.35) else self.pick(SENSOR_IDS)

    def time(self) -> int:
        if self.chance(0.02):
            return self.pick([0, 61 * SECOND, NOW_MICROS + 190_000_000 * SECOND])
        if self.chance(0.15):
            return NOW_MICROS - 7 * MINUTE
        if self.chance(0.2):
            return NOW_MICROS - self.pick(SPANS) + self.pick([-1, 0, 0, 1])
        return (
            NOW_MICROS
            - self.random.randrange(-4, 160) * 15 * SECOND
            + self.pick([0, 0, 1, 250_000])
        )

    def value(self, mean: float, stddev: float) -> float | None:
        if self.chance(0.03):
            return self.pick([None, math.nan, math.inf, -math.inf])
        if self.chance(0.03):
            return self.pick([0.0, -999.0, 240.0, 259.99, 260.0, 1.005, 230.25])
        return round(self.random.gauss(mean, stddev), 3)

    def measurements(self) -> dict[str, float | None]:
        return {
            "voltage": self.value(230, 0.5),
            "frequency": self.value(50, 0.02),
            "current": self.value(15, 0.2),
        }

    def seconds(self, epoch_micros: int) -> float | None:
        if self.chance(0.04):
            return self.pick(
                [None, math.nan, -1.0, math.inf, epoch_micros / 1000, 4_102_444_800.0]
            )
        return epoch_micros / SECOND

    def baseline_row(self, seq: int) -> dict:
        key_fields = {
            "seq": seq,
            "sensor_id": self.sensor(),
            "timestamp": self.seconds(self.time()),
        }
        return {**key_fields, **self.measurements(), "status": self.pick(STATUSES)}

    def message(self, seq: int, arrived_at: int, payload: dict) -> dict:
        text = json.dumps(
            {key: value for key, value in payload.items() if self.chance(0.99)}
        )
        if self.chance(0.04):
            text = self.pick(
                [None, "", "null", "[]", "{}", "link up", text[: len(text) * 2 // 3]]
            )
        return {"seq": seq, "arrived_at": arrived_at, "value": text}

    def sensor_message(self, index: int) -> dict:
        arrived_at = NOW_MICROS - 40 * MINUTE + 3 * index * SECOND
        metrics = self.measurements() | (
            {"current": "n/a"} if self.chance(0.01) else {}
        )
        timestamp = self.seconds(
            min(self.time(), arrived_at) if self.chance(0.3) else arrived_at
        )
        sensor_id = self.sensor()
        if index == 700:
            sensor_id = SENSOR_IDS[0]
            timestamp = NOW_MICROS / SECOND + 190_000_000
        payload = {"sensor_id": sensor_id, "timestamp": timestamp, "metrics": metrics}
        return self.message(
            5 * index, arrived_at, {**payload, "status": self.pick(STATUSES)}
        )

    def operator_message(self, index: int) -> dict:
        payload = {
            "operator_id": self.pick(["DESK_1", None]),
            "timestamp": self.seconds(self.time()),
            "log_message": self.pick([*TEXTS, f"note {index}", f"note {index}"]),
            "type": "MANUAL_ENTRY",
        }
        return self.message(3 * index, NOW_MICROS + index, payload)

    def point(self, index: int) -> dict:
        flags = {
            f"anomaly_{name}": self.chance(0.2) for name in ("iforest", "svm", "lstm")
        }
        votes = sum(flags.values())
        in_order_time = NOW_MICROS - 45 * MINUTE + 3 * index * SECOND
        out_of_order_time = (
            self.time() if index > 700 else min(self.time(), in_order_time)
        )
        return {
            "seq": 7 * index - 1000,
            "event_time": (
                in_order_time
                if self.chance(0.4)
                else (-SECOND - 1 if index == 5 else out_of_order_time)
            ),
            "sensor_id": self.sensor(),
            "severity": ["NORMAL", "WARNING", "CRITICAL", "CRITICAL"][votes],
            **self.measurements(),
            **flags,
            "alert_votes": votes,
            "has_manual_correlation": 0,
        }

    def field(self, seq: int) -> dict:
        field_names = [
            "voltage",
            "current",
            "frequency",
            "anomaly_svm",
            "alert_votes",
            "Voltage",
        ]
        return {
            "seq": seq,
            "event_time": self.time(),
            "measurement": "other" if self.chance(0.1) else "grid_metrics",
            "sensor_id": self.sensor(),
            "severity": self.pick(["NORMAL", "WARNING"]),
            "field": self.pick(field_names),
            "value": self.pick([0.0, 1.0, -2.7, 0.5, 230.25, 3e9, math.nan, -math.inf]),
        }

    def alert(self) -> dict:
        return {
            "sensor_id": "MANUAL_LOG" if self.chance(0.15) else self.sensor(),
            "event_time": None if self.chance(0.03) else self.time(),
            **dict(
                zip(
                    ["voltage_val", "freq_val", "curr_val"],
                    self.measurements().values(),
                )
            ),
            "severity": self.pick(
                ["WARNING", "CRITICAL", "critical", "CRITICAL ", "INFO", None]
            ),
            "correlated_log": self.pick(TEXTS),
        }

    def request(self, seq: int) -> dict:
        text_fields = {
            "severity": self.pick(["WARNING", ""]),
            "message": self.pick(TEXTS[:-1]),
        }
        return {"seq": seq, "sensor_id": self.pick(SENSOR_IDS), **text_fields}


def write_edge_case_tables(output_dir: Path, models_from: str) -> None:
    """Write all input tables in random row order and copy the model tables to the same directory."""
    generator = _EdgeCaseGenerator()
    baseline = [generator.baseline_row(2 * index) for index in range(900)]
    flatline_fields = {
        "sensor_id": "FROZEN",
        "voltage": 230.0,
        "frequency": 50.0,
        "status": "NORMAL",
    }
    for step, current in enumerate([15.0] * 40 + [15.1] * 9 + [15.0] * 10):
        key_fields = {"seq": 2 * step + 1, "timestamp": 1e9 + step}
        baseline.append({**flatline_fields, **key_fields, "current": current})
    alerts = [generator.alert() for _ in range(400)]
    tables = {
        "baseline_readings": baseline + baseline[:40] + [baseline[1]] * 400,
        "sensor_messages": [generator.sensor_message(index) for index in range(900)],
        "operator_messages": [generator.operator_message(index) for index in range(40)],
        "metric_points": [generator.point(index) for index in range(1000)],
        "metric_fields": [generator.field(seq) for seq in range(900)],
        "alert_rows": alerts + alerts[:30] + [alerts[2]] * 100,
        "notify_requests": [generator.request(seq) for seq in range(30)],
        "sensor_roster": [
            {"sensor_id": name} for name in [*SENSOR_IDS[1:], "GONE", "GONE"]
        ],
    }
    type_overrides = {
        "event_time": TIMESTAMP_TYPE,
        "arrived_at": TIMESTAMP_TYPE,
        "alert_votes": pa.int32(),
        "has_manual_correlation": pa.int32(),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows).take(
            generator.random.sample(range(len(rows)), len(rows))
        )
        schema = pa.schema(
            (f.name, type_overrides.get(f.name, f.type)) for f in table.schema
        )
        pq.write_table(table.cast(schema), output_dir / f"{name}.parquet")
    for model_path in Path(models_from).glob("model_*.parquet"):
        shutil.copyfile(model_path, output_dir / model_path.name)
