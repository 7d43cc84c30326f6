"""Check that approximate reports stay within their error bounds of the exact results."""

import math

from pyspark.sql import functions as F

from tests.builders import at
from tests.compare import assert_same_table, collect_rows, run_sql
from voltwarden.operators.health import reporting_sensors
from voltwarden.queries import reports
from voltwarden.queries.common import WITH_BASELINE


def test_approx_sensor_ranges_are_within_rank_error_bound(spark, medium_dir):
    sql = f"""WITH {WITH_BASELINE} SELECT sensor_id, feature, list(x ORDER BY x)
        FROM baseline UNPIVOT (x FOR feature IN (voltage, frequency, current)) GROUP BY ALL"""
    exact_values = {row[:2]: row[2] for row in collect_rows(run_sql(sql, medium_dir))}
    estimates = collect_rows(reports.approx_sensor_ranges(spark, medium_dir))
    assert sorted(row[:2] for row in estimates) == sorted(exact_values)
    for sensor_id, feature, count, *quantiles in estimates:
        values = exact_values[sensor_id, feature]
        assert count == len(values)
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.002) * count), 1)
            max_rank = min(math.ceil((probability + 0.002) * count) + 1, count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_low_cardinality_sensor_count_is_exact_including_empty_id(spark, awkward_dir):
    sql = """SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, count(*) AS writes,
            count(DISTINCT sensor_id) AS reporting_sensors,
            count(DISTINCT sensor_id) FILTER (severity <> 'NORMAL') AS alerting_sensors
        FROM metric_points WHERE sensor_id IS NOT NULL GROUP BY ALL"""
    estimates_df = reports.approx_reporting_sensors(spark, awkward_dir)
    assert_same_table(estimates_df, run_sql(sql, awkward_dir))


def test_high_cardinality_sensor_count_is_within_five_percent(spark):
    writes_df = spark.range(200_000).select(
        (F.col("id") % 100_000).cast("string").alias("sensor_id"),
        F.lit(at(0)).alias("event_time"),
        F.lit("NORMAL").alias("severity"),
    )
    ((_, write_count, reporting_count, alerting_count),) = collect_rows(
        reporting_sensors(writes_df)
    )
    assert (write_count, alerting_count) == (200_000, 0) and abs(
        reporting_count - 100_000
    ) <= 5000
