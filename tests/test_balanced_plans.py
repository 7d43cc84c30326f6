"""Test that skew-resistant query plans match the standard windows and joins they replace."""

import random
from itertools import groupby
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import make_readings
from tests.compare import assert_same_rows, assert_same_table, collect_rows
from voltwarden.operators.sequences import attach_windows, sliding_sequences
from voltwarden.plans import lanes, picks
from voltwarden.plans.parallelism import run_concurrently
from voltwarden.plans.slices import Slices
from voltwarden.sources.inputs import create_small_df


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    keys = ["hot"] * 5 + [None] * 2 + ["a", "b", "c"]
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, 7, 7, rng.randrange(99)]),
            seq,
            seq % 9 == 0,
        )
        + (rng.choice([None, *range(-5, 20)]),)
        for seq in range(300)
    ]
    return create_small_df(
        spark, rows, "key STRING, time BIGINT, seq BIGINT, rare BOOLEAN, value INT"
    )


@pytest.mark.parametrize(
    ("key", "among", "descending"),
    [
        (["key"], [], False),
        (["key"], ["rare"], False),
        (["key"], [], True),
        ([], ["rare"], True),
    ],
)
def test_lag_across_slices(skewed, finely_sliced, key, among, descending):
    def build_lag_columns(window):
        return {
            f"back_{offset}": F.lag("seq", offset).over(window) for offset in (1, 12)
        }

    slices = Slices.plan(skewed, key, ["time", "seq"])
    assert len(slices.cuts) > 10
    order = [F.desc(name) if descending else F.asc(name) for name in ("time", "seq")]
    expected = skewed.withColumns(
        build_lag_columns(Window.partitionBy(*key, *among).orderBy(*order))
    )
    assert_same_table(
        slices.look_back(
            skewed, 12, build_lag_columns, among=among, descending=descending
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("key", "include_current"), [(["key"], True), (["key"], False), ([], True)]
)
def test_running_totals_across_slices(skewed, finely_sliced, key, include_current):
    frame = (Window.unboundedPreceding, 0 if include_current else -1)
    window = Window.partitionBy(*key).orderBy("time", "seq").rowsBetween(*frame)
    expected = skewed.withColumn("sum", F.sum("value").over(window))
    expected = expected.withColumn("top", F.max("seq").over(window))
    aggregates = {"sum": (F.sum, "value"), "top": (F.max, "seq")}
    slices = Slices.plan(skewed, key, ["time", "seq"])
    assert_same_table(
        slices.running(skewed, aggregates, include_current=include_current), expected
    )


def test_lag_handles_empty_slices_planned_from_other_rows(skewed, finely_sliced):
    def build_lag_column(window):
        return {"back": F.lag("seq", 3).over(window)}

    subset_df = skewed.filter("rare")
    actual = Slices.plan(skewed, ["key"], ["seq"]).look_back(
        subset_df, 3, build_lag_column
    )
    assert_same_table(
        actual, Slices(["key"], ["seq"]).look_back(subset_df, 3, build_lag_column)
    )


def test_hot_key_with_single_timestamp_is_split_evenly(spark, finely_sliced):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000).alias("key"),
        F.lit(0).alias("time"),
        "id",
    )

    def count_partition_rows(window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {"size": F.count("*").over(unbounded_window)}

    sizes_df = Slices.plan(df, ["key"], ["time", "id"]).look_back(
        df, 1, count_partition_rows
    )
    assert sizes_df.agg(F.max("size")).first()[0] < 3000


def test_small_inputs_are_not_sliced(skewed):
    assert not Slices.plan(skewed, ["key"], ["seq"]).cuts


@pytest.mark.parametrize("in_heats", [False, True])
def test_top_per_key(skewed, monkeypatch, in_heats):
    if in_heats:
        monkeypatch.setattr(picks, "MAX_RANKED_ROWS", 1)
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("seq")))
    expected = skewed.withColumn("position", row_number).filter("position <= 25")
    assert_same_table(picks.top_per_key(skewed, ["key"], [F.desc("seq")], 25), expected)


@pytest.mark.parametrize("order", [["seq"], ["rare", "seq"]])
def test_last_per_key_returns_entire_row_including_nulls(skewed, order):
    row_number = F.row_number().over(
        Window.partitionBy("time").orderBy(*map(F.desc, order))
    )
    expected = (
        skewed.withColumn("position", row_number)
        .filter("position = 1")
        .drop("position")
    )
    assert_same_table(
        picks.last_per_key(skewed, ["time"], order).select(*expected.columns), expected
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]


@pytest.mark.parametrize("min_rows", [1, 3])
def test_run_detection_across_slices(skewed, finely_sliced, min_rows):
    df = skewed.select("key", "seq", (F.col("value") > -3).alias("high"))
    expected = []
    for key, key_rows in groupby(collect_rows(df.orderBy("key", "seq")), itemgetter(0)):
        runs = [list(run) for _, run in groupby(key_rows, itemgetter(2))]
        for run, next_start in zip(runs, [*(run[0][1] for run in runs[1:]), None]):
            expected.append(
                (key, "high", run[0][2], len(run), run[0][1], run[-1][1], next_start)
            )
    actual = Slices.plan(df, ["key"], ["seq"]).runs(df, ["high"], min_rows)
    assert_same_rows(actual, [run for run in expected if run[3] >= min_rows])


def test_salted_aggregate_and_join_match_unsalted(spark, skewed):
    non_null_df = skewed.dropna(subset="key")
    actual_totals = lanes.with_group_aggregate(
        non_null_df, ["key"], "total", F.col("value"), spread_by=["seq"]
    )
    expected_totals = non_null_df.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_table(actual_totals, expected_totals)
    lookup_df = create_small_df(
        spark, [("hot", 1), ("a", 2), ("absent", 3)], "key STRING, _lane INT"
    )
    joined_df = lanes.join_lookup(skewed, lookup_df, "key", spread_by=["seq"])
    assert_same_table(joined_df, skewed.join(lookup_df, "key", "left"))


@pytest.fixture
def small_tasks(finely_sliced, monkeypatch):
    monkeypatch.setattr("voltwarden.plans.slices.ROWS_PER_TASK", 200)


def max_partition_rows(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("count", [1000, 4000])
def test_run_detection_partition_size_is_bounded(spark, small_tasks, count):
    df = spark.range(count).withColumn("key", F.floor(F.col("id") / 2))
    runs_df = Slices.plan(df, ["key"], ["id"]).runs(df, ["id"])
    assert runs_df.count() == count and max_partition_rows(runs_df) < 300


@pytest.mark.parametrize("flood", [0, 900])
@pytest.mark.parametrize("windows_of", [attach_windows, sliding_sequences])
def test_sliding_window_partition_size_is_bounded(
    spark, small_tasks, windows_of, flood
):
    sensors = ["hot" if t < flood else f"S{t // 3}" for t in range(3000)]
    windows_df = windows_of(
        make_readings(spark, [(name, t, t, t) for t, name in enumerate(sensors)]), 2
    )
    complete_windows_df = windows_df.filter("sequence IS NOT NULL").select(
        "seq", F.col("sequence")[0]
    )
    expected = [(t, t - 1.0) for t in range(1, 3000) if sensors[t] == sensors[t - 1]]
    assert_same_rows(complete_windows_df, expected)
    assert max_partition_rows(complete_windows_df) < 400
