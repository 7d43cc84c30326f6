"""Column names and schemas shared by messages, tables and models."""

# Models expect their input features in exactly this order.
MEASUREMENTS = ("voltage", "frequency", "current")
FLAGS = ("anomaly_iforest", "anomaly_svm", "anomaly_lstm")
VERDICT = (*FLAGS, "alert_votes", "severity")

POINT_KEY = ("sensor_id", "event_time")
READING_COLUMNS = (*POINT_KEY, "seq", *MEASUREMENTS, "status")
BASELINE_COLUMNS = ("seq", "sensor_id", "timestamp", *MEASUREMENTS, "status")
NOTE_COLUMNS = ("seq", "operator_id", "event_time", "log_message", "type")

# Maps each measurement to its column name in the alert table.
ALERT_VALUES = {
    "voltage": "voltage_val",
    "frequency": "freq_val",
    "current": "curr_val",
}
ALERT_COLUMNS = (*POINT_KEY, *ALERT_VALUES.values(), "severity", "correlated_log")

# Sentinel sensor ID for operator notes in the alert table.
NOTE_SENSOR_ID = "MANUAL_LOG"
# Status value for sensor-reported faults.
FAULT_STATUS = "FAULT"

# Name, tags and field types of the scored series in a time-series store.
SERIES_NAME = "grid_metrics"
SERIES_TAGS = ("sensor_id", "severity")
SERIES_FIELDS = {
    "voltage": "double",
    "frequency": "double",
    "current": "double",
    "anomaly_iforest": "boolean",
    "anomaly_svm": "boolean",
    "anomaly_lstm": "boolean",
    "alert_votes": "int",
    "has_manual_correlation": "int",
}

# A raw feed message. `value` holds the JSON payload and `seq` is the arrival order.
RAW_MESSAGE_SCHEMA = "seq BIGINT, arrived_at TIMESTAMP, value STRING"
# Records from a multi-partition topic, and the sort key for broker arrival order.
TOPIC_POSITION_SCHEMA = (
    "arrived_at TIMESTAMP, partition_id BIGINT, record_offset BIGINT, record_id BIGINT"
)
TOPIC_RECORD_SCHEMA = f"{TOPIC_POSITION_SCHEMA}, value STRING"
BROKER_ORDER = ("arrived_at", "partition_id", "record_offset", "record_id")
SENSOR_MESSAGE_SCHEMA = (
    "sensor_id STRING, timestamp DOUBLE, "
    "metrics STRUCT<voltage: DOUBLE, frequency: DOUBLE, current: DOUBLE>, status STRING"
)
OPERATOR_MESSAGE_SCHEMA = (
    "operator_id STRING, timestamp DOUBLE, log_message STRING, type STRING"
)

BASELINE_SCHEMA = (
    "seq BIGINT, sensor_id STRING, timestamp DOUBLE, "
    "voltage DOUBLE, frequency DOUBLE, current DOUBLE, status STRING"
)
READING_SCHEMA = (
    "sensor_id STRING, event_time TIMESTAMP, seq BIGINT, "
    "voltage DOUBLE, frequency DOUBLE, current DOUBLE, status STRING"
)
NOTE_SCHEMA = "seq BIGINT, operator_id STRING, event_time TIMESTAMP, log_message STRING, type STRING"
VERDICT_SCHEMA = (
    "anomaly_iforest BOOLEAN, anomaly_svm BOOLEAN, anomaly_lstm BOOLEAN, "
    "alert_votes INT, severity STRING"
)
METRIC_POINT_SCHEMA = (
    "seq BIGINT, event_time TIMESTAMP, sensor_id STRING, severity STRING, "
    "voltage DOUBLE, frequency DOUBLE, current DOUBLE, "
    "anomaly_iforest BOOLEAN, anomaly_svm BOOLEAN, anomaly_lstm BOOLEAN, "
    "alert_votes INT, has_manual_correlation INT"
)
METRIC_FIELD_SCHEMA = (
    "seq BIGINT, event_time TIMESTAMP, measurement STRING, sensor_id STRING, severity STRING, "
    "field STRING, value DOUBLE"
)
ALERT_SCHEMA = (
    "sensor_id STRING, event_time TIMESTAMP, voltage_val DOUBLE, freq_val DOUBLE, "
    "curr_val DOUBLE, severity STRING, correlated_log STRING"
)
NOTIFY_REQUEST_SCHEMA = "seq BIGINT, sensor_id STRING, severity STRING, message STRING"
ROSTER_SCHEMA = "sensor_id STRING"

MODEL_SCALER_SCHEMA = "feature STRING, position INT, mean DOUBLE, scale DOUBLE"
MODEL_FOREST_SCHEMA = (
    "node_id BIGINT, tree_id BIGINT, depth INT, size INT, feature INT, split DOUBLE, "
    "left_id BIGINT, right_id BIGINT"
)
MODEL_SVM_SCHEMA = "landmark_id BIGINT, vector ARRAY<DOUBLE>, alpha DOUBLE"
MODEL_LSTM_SCHEMA = "name STRING, shape ARRAY<INT>, weights ARRAY<DOUBLE>"
