"""Per-sensor isolation forests, which score each sensor against its own baseline.

The number of forests scales with the fleet, so they stay in a table and are cogrouped with their
readings. Splits are drawn within each feature's own range, which makes a forest scale-invariant,
so these forests use the unscaled measurements.
"""

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwarden.functions.numbers import exceeds_threshold
from voltwarden.models.batches import score_column, to_matrix
from voltwarden.models.forest import (
    Forest,
    ForestSettings,
    build_sensor_forests,
    compact_forest_columns,
)
from voltwarden.models.training_set import (
    MIN_TRAINING_ROWS,
    NotEnoughDataError,
    sample_pool,
)
from voltwarden.operators.ingest import dedup_by_seq
from voltwarden.operators.sequences import feature_vector
from voltwarden.plans.lanes import join_lookup
from voltwarden.plans.parallelism import run_concurrently, get_shuffle_partitions
from voltwarden.plans.ranks import percentile, percentile_per_key
from voltwarden.plans.reuse import new_temp_path, materialize, scratch_folder
from voltwarden.schemas import MEASUREMENTS
from voltwarden.sources.exports import export_table

# Target readings per salted scoring group. Each group gets a copy of its sensor's forest.
GROUP_ROWS = 20_000
# Keep row groups small: a forest is about 1 MB, and a scan decodes thousands of rows at once.
FOREST_WRITE_OPTIONS = {"parquet.block.row.count.limit": "8"}
# Broadcast up to this many cutoffs to avoid shuffling whole forests in the join.
MAX_BROADCAST_CUTOFFS = 250_000


@dataclass(frozen=True)
class SensorForests:
    """The result of `fit_sensor_forests`.

    `forests` has one row per forest, with its `sensor_id` (null for the shared one), `cutoff`,
    `sample_size` and `nodes`. `scores` has one row per training reading.
    """

    forests: DataFrame
    scores: DataFrame


def fit_sensor_forests(
    readings: DataFrame,
    min_rows: int = MIN_TRAINING_ROWS,
    settings: ForestSettings = ForestSettings(),
    folder: str | None = None,
) -> SensorForests:
    """Fit a forest for each sensor with at least `min_rows` valid readings.

    Other sensors fall back to a shared forest fitted on all readings. The result is backed by
    tables in `folder`, a new directory that defaults to a path under the shared folder.
    """
    spark = readings.sparkSession
    folder = folder or new_temp_path(spark, "sensor-forests")
    with scratch_folder(spark, "sensor-forests") as scratch:
        deduplicated = dedup_by_seq(readings.select("seq", "sensor_id", *MEASUREMENTS))
        df = materialize(deduplicated, f"{scratch}/rows")
        total_rows = df.count()
        if total_rows == 0:
            raise NotEnoughDataError("there are no valid readings")
        eligible = materialize(
            _count_by_sensor(df).filter(F.col("readings") >= min_rows),
            f"{scratch}/large",
        )
        vectors = materialize(
            _join_by_sensor(_select_feature_vectors(df), eligible), f"{scratch}/vectors"
        )
        fitted = build_sensor_forests(
            _sample_sensor_pools(vectors, total_rows, settings), settings
        )
        forests = materialize(fitted, f"{folder}/forests", FOREST_WRITE_OPTIONS)

        # The shared forest's cutoff needs its score for every reading, not just the fallback ones.
        shared_score = score_column(_load_shared_forest(forests).score, F.col("z"))
        scored = _with_sensor_scores(vectors, forests, eligible)
        scores = materialize(
            scored.withColumn("shared_score", shared_score).drop("z"),
            f"{folder}/scores",
        )
    quantile = 1 - settings.contamination
    sensor_scores = scores.filter(_has_own_forest())
    shared_cutoff, cutoffs = run_concurrently(
        spark,
        lambda: percentile(scores, "shared_score", quantile, total_rows, bounds=(0, 1)),
        lambda: materialize(
            percentile_per_key(
                sensor_scores, ["sensor_id"], "own_score", quantile, "readings"
            ),
            f"{folder}/cutoffs",
        ),
    )

    def with_cutoff(joined: DataFrame) -> DataFrame:
        return joined.withColumnRenamed("percentile", "cutoff").fillna(
            shared_cutoff, "cutoff"
        )

    lookup = (
        F.broadcast(cutoffs)
        if total_rows <= min_rows * MAX_BROADCAST_CUTOFFS
        else cutoffs
    )
    return SensorForests(
        with_cutoff(forests.join(lookup, "sensor_id", "left")),
        _flag_anomalies(with_cutoff(_join_by_sensor(scores, cutoffs))),
    )


def store_sensor_forests(forests: DataFrame, path: str) -> DataFrame:
    """Write forests in small row groups to limit reader memory, and return the written table."""
    return export_table(forests, path, options=FOREST_WRITE_OPTIONS)


def score_with_sensor_forests(readings: DataFrame, forests: DataFrame) -> DataFrame:
    """Score materialised readings with each sensor's forest, falling back to the shared forest."""
    counts = _count_by_sensor(readings)
    cutoffs = forests.select("sensor_id", "cutoff").join(counts, "sensor_id")
    shared_forest = _load_shared_forest(forests)
    vectors = _join_by_sensor(_select_feature_vectors(readings), cutoffs)
    shared_score = score_column(
        shared_forest.score, F.when(~_has_own_forest(), F.col("z"))
    )
    scores = _with_sensor_scores(vectors, forests, counts).withColumn(
        "shared_score", shared_score
    )
    return _flag_anomalies(scores.fillna(shared_forest.cutoff, "cutoff"))


def _join_by_sensor(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    return join_lookup(readings, lookup, "sensor_id", spread_by=["seq"])


def _count_by_sensor(readings: DataFrame) -> DataFrame:
    return readings.groupBy("sensor_id").agg(F.count("*").alias("readings"))


def _select_feature_vectors(readings: DataFrame) -> DataFrame:
    return readings.select("seq", "sensor_id", feature_vector().alias("z"))


def _has_own_forest() -> Column:
    """Check for a per-sensor forest. The `readings` count is null for sensors without one."""
    return F.col("readings").isNotNull()


def _sample_sensor_pools(
    df: DataFrame, total_rows: int, settings: ForestSettings
) -> DataFrame:
    weighted = df.withColumn("copies", F.lit(1))
    sensor_fraction = settings.pool_rows / F.col("readings")
    per_sensor = sample_pool(
        weighted.filter(_has_own_forest()), sensor_fraction, settings.seed
    )
    shared = sample_pool(
        weighted.drop("sensor_id"), settings.pool_rows / total_rows, settings.seed
    )
    pools = per_sensor.unionByName(shared, allowMissingColumns=True)
    return pools.repartition(get_shuffle_partitions(df.sparkSession), "sensor_id")


def _load_shared_forest(forests: DataFrame) -> Forest:
    row = forests.filter(F.col("sensor_id").isNull()).toArrow()
    forest = Forest.from_grown(row)
    has_cutoff = "cutoff" in forests.columns
    return replace(forest, cutoff=row["cutoff"][0].as_py()) if has_cutoff else forest


def _with_sensor_scores(
    vectors: DataFrame, forests: DataFrame, counts: DataFrame
) -> DataFrame:
    """Add `own_score` via a salted cogroup. Both sides derive the salt count from `readings`."""

    def score_group(group: pa.Table, forest: pa.Table) -> pa.Table:
        scores = (
            Forest.from_outline(forest).score(to_matrix(group["z"]))
            if group.num_rows
            else []
        )
        return group.drop_columns("salt").append_column(
            "own_score", pa.array(scores, pa.float64())
        )

    buckets = F.ceil(F.col("readings") / GROUP_ROWS)
    salted = vectors.filter(_has_own_forest()).withColumn(
        "salt", F.pmod(F.xxhash64("seq"), buckets)
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), buckets - 1)).alias("salt")
    compact_df = forests.select("sensor_id", *compact_forest_columns())
    replicated = compact_df.join(counts, "sensor_id").select(
        *compact_df.columns, exploded_salt
    )
    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    left, right = (
        df.repartition(num_partitions, "sensor_id", "salt").groupBy("sensor_id", "salt")
        for df in (salted, replicated)
    )
    schema = vectors.schema.toNullable().add("own_score", "double")
    scored = left.cogroup(right).applyInArrow(score_group, schema)
    return scored.unionByName(
        vectors.filter(~_has_own_forest()), allowMissingColumns=True
    )


def _flag_anomalies(scores: DataFrame) -> DataFrame:
    score = F.coalesce("own_score", "shared_score")
    return scores.select(
        "seq",
        "sensor_id",
        _has_own_forest().alias("own_model"),
        score.alias("score"),
        "cutoff",
        exceeds_threshold(score, F.col("cutoff")).alias("anomaly_iforest"),
    )
