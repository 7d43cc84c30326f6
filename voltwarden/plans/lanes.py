"""Salted joins and group aggregations that avoid sending all rows of a key to one task.

Each key's rows are spread over as many salt buckets as there are shuffle partitions. Regardless of
a key's size, only one row per key and salt is ever grouped by the unsalted key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwarden.plans.parallelism import get_shuffle_partitions


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used in any of the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    value: Column,
    *,
    spread_by: Sequence[str | Column],
    combine: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Add the per-key sum (or `F.min`, `F.max`) of `value` to each row. Keys must be non-null."""
    salt_col = unique_column_name("lane", df)
    salted = df.withColumn(salt_col, _salt_column(df, spread_by))
    partial_aggs = salted.groupBy(*keys, salt_col).agg(combine(value).alias(name))
    totals = partial_aggs.withColumn(
        name, combine(F.col(name)).over(Window.partitionBy(*keys))
    )
    return salted.join(totals, [*keys, salt_col]).drop(salt_col)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    spread_by: Sequence[str | Column],
    is_small: bool = False,
) -> DataFrame:
    """Left-join a lookup table that has at most one row per join key.

    The lookup is broadcast if the caller has verified that it `is_small`. Otherwise a salted join
    reads `df` twice, so it should be materialized or cheap to recompute.
    """
    if is_small:
        return df.join(F.broadcast(lookup), key, "left")
    salt_col = unique_column_name("lane", df, lookup)
    salted = df.withColumn(salt_col, _salt_column(df, spread_by))
    salted_lookup = salted.select(key, salt_col).distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, salt_col], "left").drop(salt_col)


def _salt_column(df: DataFrame, spread_by: Sequence[str | Column]) -> Column:
    return F.pmod(F.hash(*spread_by), F.lit(get_shuffle_partitions(df.sparkSession)))
