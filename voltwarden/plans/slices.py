"""Ordered window functions that tolerate key skew.

`Window.partitionBy(sensor)` sends all of a sensor's rows to one task, and fixed time buckets do
not help when those rows are concentrated in one bucket. `Slices` instead range-partitions hot keys
at sampled boundaries, evaluates the window per slice, and gives each slice the minimal state it
needs from preceding slices. Boundaries affect only load balancing, never the result. Small keys
are not split, and without hot keys the plan is a regular window.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from voltwarden.plans.parallelism import get_shuffle_partitions
from voltwarden.plans.reuse import cached

# Session config for the row count below which splitting a key costs more than it saves.
MIN_ROWS_SETTING = "spark.voltwarden.minSliceRows"
DEFAULT_MIN_ROWS = 50_000

# A key is hot if its row count reaches this fraction of the average shuffle partition.
HOT_KEY_TASK_FRACTION = 1 / 8
# For any input size, these cap the boundaries at 65,536 and the collected sample at 524,288 rows.
MAX_HOT_KEYS = 16_384
MIN_SLICES_PER_KEY = 4
SAMPLES_PER_SLICE = 8
# Approximate maximum number of rows sorted per task. Spark sizes tasks by compressed shuffle bytes,
# which greatly underestimates the memory used by a chain of sorts.
ROWS_PER_TASK = 250_000

_SLICE = "_slice"
_IS_OVERLAP = "_handed_over"

Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class Slices:
    """A plan for splitting the rows of each `key` into ranges of the `order` columns.

    `cuts` holds the slice boundaries. `tasks` is the required number of tasks when the input is
    too large for one task per core.
    """

    key: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[Mapping[str, Any]] = field(default=(), repr=False)
    tasks: int | None = None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> Self:
        """Choose slice boundaries from a sample of `df`. An empty `key` means a global ordering.

        `df` only needs the same distribution as the data to be sliced, so a cheap scan can replace
        an expensive result. It is scanned once, or not at all if `row_count` is known and small.
        Rows that tie on `order` share a slice.
        """
        spark = df.sparkSession
        min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
        if row_count is not None and row_count <= min_rows:
            return cls(key, order)

        # Cache an initial sample, dense enough for the smallest slices, on the executors. Its size
        # determines the downsampling rate. All sizes below are measured in sampled rows.
        rate = min(MIN_SLICES_PER_KEY * SAMPLES_PER_SLICE / min_rows, 1.0)
        hot_fraction = max(
            HOT_KEY_TASK_FRACTION / get_shuffle_partitions(spark), 1 / MAX_HOT_KEYS
        )
        with cached(
            df.select(*_sort_position_columns(df, key, order)).sample(rate, seed=1)
        ) as presample:
            total = presample.count()
            task_capacity = max(rate * ROWS_PER_TASK, total / MAX_HOT_KEYS)
            hot_threshold = max(
                min(hot_fraction * total, task_capacity), round(rate * min_rows)
            )
            if total <= hot_threshold:
                return cls(key, order)
            slice_size = max(hot_threshold / MIN_SLICES_PER_KEY, 1)
            step = min(SAMPLES_PER_SLICE, int(slice_size))
            sample = presample.sample(step / slice_size, seed=2**20).toArrow()

        sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
        candidates = sample[::step].to_pylist() if sample.num_rows else []
        key_counts = Counter(row["_key"] for row in candidates)
        boundaries = [
            row for row in candidates if key_counts[row["_key"]] > MIN_SLICES_PER_KEY
        ]
        num_cores = spark.sparkContext.defaultParallelism
        num_waves = math.ceil(total / rate / (num_cores * ROWS_PER_TASK))
        return cls(
            key, order, boundaries, num_waves * num_cores if num_waves > 1 else None
        )

    def look_back(
        self,
        df: DataFrame,
        max_lag: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        *,
        among: Sequence[str] = (),
        descending: bool = False,
    ) -> DataFrame:
        """Add window columns, such as `lag`, that read at most `max_lag` preceding rows.

        `build_columns` creates them from the ordered window spec. `among` lists additional
        partition columns. `descending` reverses the sort order, so `lag` acts like `lead`.
        """
        keys = [*self.key, *among]
        order = _sort_columns(self.order, descending)
        if not self.cuts or max_lag == 0:
            key_window = Window.partitionBy(*keys).orderBy(*order)
            return self._dealt(df, keys).withColumns(dict(build_columns(key_window)))

        sliced = self._with_slice(df)
        slice_window = Window.partitionBy(*keys, _SLICE)
        reverse_rank = F.row_number().over(
            slice_window.orderBy(*_sort_columns(self.order, not descending))
        )
        tail_rows = (
            sliced.filter(self._is_cut())
            .withColumn("_from_the_end", reverse_rank)
            .filter(F.col("_from_the_end") <= max_lag)
        )
        # Copy each row to the slices of the next `max_lag` rows, which may span several short ones.
        lookahead_window = (
            Window.partitionBy(*keys).orderBy(*order).rowsBetween(1, max_lag)
        )
        target_slices = F.array_remove(
            F.collect_set(_SLICE).over(lookahead_window), F.col(_SLICE)
        )
        overlap = tail_rows.withColumn("_receivers", target_slices).select(
            *df.columns, F.explode("_receivers").alias(_SLICE)
        )
        combined = self._dealt(_with_overlap_rows(sliced, overlap), [*keys, _SLICE])
        return _apply_window_with_overlap(
            combined, build_columns(slice_window.orderBy(*order))
        )

    def running(
        self,
        df: DataFrame,
        aggs: Mapping[str, tuple[Aggregate, str]],
        *,
        include_current: bool = True,
    ) -> DataFrame:
        """Add cumulative aggregates over all preceding rows of each key.

        `aggs` maps each output column to an aggregate function and its source column. The function
        must give the same result when applied to its own partial results, as `F.sum`, `F.min` and
        `F.max` do.
        """

        def agg_over(window: WindowSpec, inclusive: bool) -> dict[str, Column]:
            frame = window.rowsBetween(
                Window.unboundedPreceding, 0 if inclusive else -1
            )
            return {
                name: agg_fn(name).over(frame) for name, (agg_fn, _) in aggs.items()
            }

        df = df.withColumns({name: F.col(source) for name, (_, source) in aggs.items()})
        if not self.cuts:
            key_window = Window.partitionBy(*self.key).orderBy(*self.order)
            return df.withColumns(agg_over(key_window, include_current))

        sliced = self._with_slice(df)
        prefix_aggs = (
            sliced.filter(self._is_cut())
            .groupBy(*self.key, _SLICE)
            .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()))
            .withColumns(
                agg_over(Window.partitionBy(*self.key).orderBy(_SLICE), inclusive=False)
            )
        )
        slice_window = Window.partitionBy(*self.key, _SLICE).orderBy(
            F.desc(_IS_OVERLAP), *self.order
        )
        return _apply_window_with_overlap(
            _with_overlap_rows(sliced, prefix_aggs),
            agg_over(slice_window, include_current),
        )

    def apply(
        self,
        df: DataFrame,
        max_lag: int,
        is_excluded: Callable[[WindowSpec], Column],
        transform: Callable[[DataFrame, Self], DataFrame],
    ) -> DataFrame:
        """Apply a chain of window operations in a single scan of `df`.

        `transform` receives a `Slices` plan without boundaries. It may read one following row and
        up to `max_lag` preceding non-excluded rows. `is_excluded` flags the rows to exclude and
        may look at most one row ahead in the ordered window.

        The few rows near slice boundaries are processed together in an additional group.
        """
        if not self.cuts:
            return transform(
                self._dealt(df, self.key), type(self)(self.key, self.order)
            )
        slice_window = Window.partitionBy(*self.key, _SLICE).orderBy(*self.order)
        included_count = F.count_if(~F.col("_out"))
        running_count = included_count.over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        total_count = included_count.over(_unbounded_window(slice_window))
        indexed = (
            self._dealt(self._with_slice(df), [*self.key, _SLICE])
            .withColumn("_out", is_excluded(slice_window) | ~self._is_cut())
            .withColumns(
                {"_before": running_count - 1, "_after": total_count - running_count}
            )
        )
        at_edge = ~F.col("_out") & (
            (F.col("_before") < max_lag) | (F.col("_after") == 0)
        )
        near_edge = at_edge | ~F.col("_out") & (
            F.least("_before", F.col("_after") - max_lag) <= 0
        )
        own_group = F.struct(F.col(_SLICE), at_edge.alias(_IS_OVERLAP))
        boundary_group = F.struct(
            F.lit(-1).alias(_SLICE), (~at_edge).alias(_IS_OVERLAP)
        )
        groups = F.when(near_edge, F.array(own_group, boundary_group)).otherwise(
            F.array(own_group)
        )
        regrouped = self._dealt(
            indexed.select(*df.columns, F.inline(groups)), [*self.key, _SLICE]
        )
        transformed = transform(regrouped, type(self)([*self.key, _SLICE], self.order))
        return transformed.filter(~F.col(_IS_OVERLAP)).drop(_SLICE, _IS_OVERLAP)

    def runs(
        self, df: DataFrame, columns: Sequence[str], min_rows: int = 1
    ) -> DataFrame:
        """Find runs of at least `min_rows` consecutive equal values per column, in a single scan.

        `order` must be a single column that is unique within each key. Each output row contains
        the key, `column`, `value`, the run length in `rows`, and the order values of the run's
        `first` and `last` rows and of the `next` row, if any.
        """
        (order_col,), series_key = self.order, [*self.key, "column"]
        sliced = self._with_slice(df) if self.cuts else df.withColumn(_SLICE, F.lit(0))
        value_structs = (
            F.struct(F.lit(name).alias("column"), F.col(name).alias("value"))
            for name in columns
        )
        partition_args = [self.tasks] if self.tasks else []
        # Also partitioning by a constant slice ID would cause a second shuffle for the window.
        partition_cols = self.key if self.key and not self.cuts else [*self.key, _SLICE]
        long_df = sliced.repartition(*partition_args, *partition_cols).select(
            *self.key,
            _SLICE,
            F.col(order_col).alias("first"),
            F.inline(F.array(*value_structs)),
        )
        slice_window = Window.partitionBy(*series_key, _SLICE).orderBy("first")
        run_starts = long_df.withColumns(
            {
                "_number": F.row_number().over(slice_window),
                "_repeats": F.col("value").eqNullSafe(
                    F.lag("value").over(slice_window)
                ),
                "_previous": F.lag("first").over(slice_window),
                "_count": F.count("*").over(_unbounded_window(slice_window)),
                "_final": F.max("first").over(_unbounded_window(slice_window)),
            }
        ).filter((F.col("_number") == 1) | ~F.col("_repeats"))
        next_run_start = F.coalesce(
            F.lead("_number").over(slice_window), F.col("_count") + 1
        )
        runs = run_starts.withColumns(
            {
                "rows": next_run_start - F.col("_number"),
                "last": F.coalesce(F.lead("_previous").over(slice_window), "_final"),
                "next": F.lead("first").over(slice_window),
            }
        )
        has_min_rows = F.col("rows") >= min_rows
        if self.cuts:
            at_edge = (F.col("_number") == 1) | F.isnull("next")
            grouped = runs.withColumn(
                _SLICE, F.when(at_edge, -1).otherwise(F.col(_SLICE))
            )
            runs = _merge_boundary_runs(
                grouped.filter(at_edge | has_min_rows), series_key
            )
        return runs.filter(has_min_rows).select(
            *series_key, "value", "rows", "first", "last", "next"
        )

    def _dealt(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by `keys` to bound task size. A window over `keys` reuses this shuffle."""
        return df.repartition(self.tasks, *keys) if self.tasks and keys else df

    def _is_cut(self) -> Column:
        return _key_hash(self.key).isin(
            sorted({boundary["_key"] for boundary in self.cuts})
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice ID by binary search over the boundaries, or 0 for unsplit keys.

        Each search level is a projection that adds one bit, so the whole search uses codegen.
        """
        position_cols = _sort_position_columns(df, self.key, self.order)
        position_type = df.select(*position_cols).schema.toNullable()
        search_key = F.when(
            self._is_cut(), F.struct(*position_cols).cast(position_type)
        )
        sliced = df.withColumns({"_sought": search_key, _SLICE: F.lit(0)})
        for power in reversed(range(len(self.cuts).bit_length())):
            level = json.dumps(self.cuts[2**power - 1 :: 2 ** (power + 1)])
            midpoint = F.get(
                F.from_json(F.lit(level), ArrayType(position_type)), F.col(_SLICE)
            )
            bit = F.when(F.col("_sought") >= midpoint, 1).otherwise(0)
            sliced = sliced.withColumn(_SLICE, 2 * F.col(_SLICE) + bit)
        return sliced.drop("_sought")


def _key_hash(key: Sequence[str]) -> Column:
    """Hash the key for use in slice boundaries. A collision only causes an unnecessary split."""
    return F.xxhash64(*key) if key else F.lit(0)


def _sort_position_columns(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> list[Column]:
    """Return the key hash and order columns in a form that serializes to JSON losslessly."""

    def to_json_safe(name: str) -> Column:
        is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
        return F.unix_micros(name).alias(name) if is_timestamp else F.col(name)

    return [_key_hash(key).alias("_key"), *map(to_json_safe, order)]


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _merge_boundary_runs(runs: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Merge adjacent runs of the same value across slice boundaries."""
    window = Window.partitionBy(*series_key, _SLICE).orderBy("first")
    value = F.struct("value")
    is_continuation = (F.col("_number") == 1) & (F.lag(value).over(window) == value)
    linked = runs.withColumns(
        {
            "_start": F.when(is_continuation, None).otherwise(F.col("first")),
            "next": F.coalesce("next", F.lead("first").over(window)),
        }
    )
    return (
        linked.withColumn("first", F.max("_start").over(window))
        .groupBy(*series_key, _SLICE, "value", "first")
        .agg(
            F.sum("rows").alias("rows"),
            F.max("last").alias("last"),
            F.max_by("next", "last").alias("next"),
        )
    )


def _sort_columns(names: Sequence[str], descending: bool) -> list[Column]:
    return [F.desc(name) if descending else F.asc(name) for name in names]


def _with_overlap_rows(sliced: DataFrame, overlap: DataFrame) -> DataFrame:
    """Union each slice's own rows with its overlap rows, flagging the latter."""
    base = sliced.withColumn(_IS_OVERLAP, F.lit(False))
    return base.unionByName(
        overlap.withColumn(_IS_OVERLAP, F.lit(True)), allowMissingColumns=True
    )


def _apply_window_with_overlap(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Compute window columns over each slice and its overlap rows, then drop the overlap rows."""
    return (
        df.withColumns(dict(columns))
        .filter(~F.col(_IS_OVERLAP))
        .drop(_SLICE, _IS_OVERLAP)
    )
