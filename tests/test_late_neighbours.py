"""Test the metrics table lookup for the neighbours of very late-arriving readings."""

import pytest
from pyspark.sql import functions as F

from tests.builders import make_readings
from voltwarden.schemas import POINT_KEY
from voltwarden.sources import stores
from voltwarden.streaming import unordered


@pytest.mark.parametrize(
    ("stored", "late_at", "read"), [(200, 0.5, 200), (2000, 100.5, 221)]
)
def test_lookup_uses_single_full_scan_only_when_range_spans_most_of_table(
    spark, tmp_path, monkeypatch, stored, late_at, read
):
    monkeypatch.setattr(unordered, "WIDE_SEARCH_ROWS", 100)
    metrics_table = stores.topic_metrics_table(spark, f"{tmp_path}/metrics")
    history_df = make_readings(
        spark, [(sensor_id, t, t, 230) for sensor_id in "AB" for t in range(stored)]
    )
    metrics_table.write(history_df.withColumn("record_id", F.col("seq")))
    late_df = make_readings(spark, [("A", late_at, stored, 230)])
    (neighbours_df,) = unordered._read_neighbouring_readings(
        late_df.select(*POINT_KEY), metrics_table, 9, f"{tmp_path}/scratch"
    )
    rows = sorted(map(tuple, neighbours_df.select("sensor_id", "record_id").collect()))
    assert rows == [("A", t) for t in range(read)]
