"""Select the first, last or top N rows per group, reducing the data before the shuffle."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwarden.plans.parallelism import get_shuffle_partitions

# Maximum number of candidate rows per group to rank in a single task.
MAX_RANKED_ROWS = 1_000_000


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *also: Column
) -> DataFrame:
    """Return the last row per key by `order`, plus any extra aggregates in `also`.

    Rows that tie on `order` must be exact duplicates. This uses an aggregation rather than a
    ranking window, so each map task emits only one row per key.
    """
    return _select_row_per_key(rows, key, order, F.max_by, also)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *also: Column
) -> DataFrame:
    """Return the first row per key by `order`; see `last_per_key`."""
    return _select_row_per_key(rows, key, order, F.min_by, also)


def _select_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[..., Column],
    also: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in key]
    grouped = rows.groupBy(*key)
    if len(order) == 1:
        # Per-column aggregates allow column pruning and avoid a sort for numeric columns.
        return grouped.agg(
            *(agg_fn(name, order[0]).alias(name) for name in value_cols), *also
        )
    selected = grouped.agg(
        agg_fn(F.struct(*value_cols), F.struct(*order)).alias("_row"), *also
    )
    return selected.select(
        *("_row.*" if name == "_row" else name for name in selected.columns)
    )


def top_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, with a 1-based rank in `position`.

    For small limits, Spark applies a window group limit in each map task before the shuffle. If
    the limit is too large for that, or the combined map output would still overload one task, rows
    are ranked within salt buckets before the final ranking.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    group_limit_threshold = int(
        spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > group_limit_threshold or limit * num_partitions > MAX_RANKED_ROWS:
        num_buckets = (
            num_partitions
            if limit > group_limit_threshold
            else math.isqrt(num_partitions)
        )
        salted = rows.withColumn(
            "_heat", F.pmod(F.xxhash64(*rows.columns), F.lit(num_buckets))
        )
        rows = _rank_and_limit(salted, [*key, "_heat"], order, limit).drop(
            "_heat", "position"
        )
    return _rank_and_limit(rows, key, order, limit)


def _rank_and_limit(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    position = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def top(rows: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first `limit` rows by `order`, with a 1-based rank in `position`.

    The limit is applied first, so the unpartitioned window processes only those rows.
    """
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).select(position.alias("position"), "*")
