"""Check the physical plan properties that keep queries fast on large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from voltwarden.plans import parallelism
from voltwarden.plans.slices import Slices
from voltwarden.queries import (
    dashboard,
    operator_app,
    reports,
    scoring,
    series,
    services,
)
from voltwarden.queries.catalog import all_queries

NATIVE_MODULES = [module.__name__ for module in (operator_app, reports, series)]
NATIVE_QUERIES = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if query.__module__ in NATIVE_MODULES
]


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_plan_field(plan, name):
    return " ".join(re.findall(rf"^{name}: (.*)$", plan, re.MULTILINE))


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_avoid_python_udfs_and_cross_joins(
    spark, small_dir, finely_sliced, query
):
    forbidden = re.compile("Python|Arrow|Pandas|Cartesian|NestedLoop")
    assert not list(
        filter(forbidden.search, nodes(get_physical_plan(query(spark, small_dir))))
    )


def test_panel_pushes_down_time_filter_and_prunes_columns(spark, small_dir):
    plan = get_physical_plan(dashboard.current_severity(spark, small_dir))
    assert "GreaterThanOrEqual(event_time" in get_plan_field(plan, "PushedFilters")
    assert "voltage" not in get_plan_field(plan, "ReadSchema")
    assert "SortAggregate" not in nodes(plan)


def test_history_filters_are_pushed_down(spark, small_dir):
    pushed_filters = get_plan_field(
        get_physical_plan(services.sensor_history(spark, small_dir)), "PushedFilters"
    )
    assert (
        "EqualTo(sensor_id" in pushed_filters
        and "LessThan(event_time" in pushed_filters
    )
    plan = get_physical_plan(services.recent_history(spark, small_dir))
    assert "GreaterThanOrEqual(timestamp,1.74" in get_plan_field(plan, "PushedFilters")


@pytest.mark.parametrize(
    "query",
    [
        services.recent_history,
        dashboard.recent_anomalies,
        dashboard.operator_annotations,
    ],
)
def test_top_n_queries_do_not_shuffle(spark, small_dir, query):
    plan_nodes = nodes(get_physical_plan(query(spark, small_dir)))
    assert "TakeOrderedAndProject" in plan_nodes and "Exchange" not in plan_nodes


def test_rolling_buffer_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(operator_app.rolling_buffer(spark, small_dir))
    assert re.search(r"row_number\(\), 1000, Partial", plan)


def test_gap_filled_grid_is_not_shuffled(spark, small_dir):
    plan_nodes = nodes(
        get_physical_plan(dashboard.voltage_trend_filled(spark, small_dir))
    )
    assert "Exchange" not in plan_nodes[plan_nodes.index("Generate") :]


def test_json_is_parsed_once_for_all_field_checks(spark, small_dir):
    plan = get_physical_plan(series.unseen_readings(spark, small_dir))
    assert plan.count("from_json(StructField(sensor_id") == 1


@pytest.mark.parametrize("query", [scoring.detect_readings, scoring.detector_quality])
def test_detectors_share_one_arrow_eval_python_node(spark, small_dir, query):
    assert (
        nodes(get_physical_plan(query(spark, small_dir))).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize(
    "query", [scoring.detect_readings, reports.stuck_sensors, reports.time_in_severity]
)
def test_chained_windows_over_slices_scan_once(spark, small_dir, finely_sliced, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert "xxhash64(sensor_id" in plan
    assert nodes(plan).count("Scan") == 1 and nodes(plan).count("Exchange") <= 4


def test_slice_lookup_avoids_codegen_fallback(spark, finely_sliced):
    df = spark.range(500)
    slices = Slices.plan(df, [], ["id"])
    plan = get_physical_plan(slices.running(df, {"total": (F.sum, "id")}))
    assert (
        len(slices.cuts) > 10
        and "lambdafunction" not in plan
        and "from_json" not in plan
    )


def test_notes_are_decoded_before_correlation(spark, small_dir):
    assert "from_json" not in get_physical_plan(
        series.correlate_operator_notes(spark, small_dir)
    )


def test_only_small_scans_are_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    spark.range(100, numPartitions=1).write.parquet(f"{tmp_path}/name with blanks")
    df = spark.read.parquet(f"{tmp_path}/name with blanks")
    assert "Exchange" in nodes(
        get_physical_plan(parallelism.repartition_small_scan(df))
    )
    monkeypatch.setattr(parallelism, "MIN_SPLIT_BYTES", 10)
    assert "Exchange" not in nodes(
        get_physical_plan(parallelism.repartition_small_scan(df))
    )
