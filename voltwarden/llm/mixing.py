"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012), in pure Spark SQL.

A document's sampling rate is its expected number of copies. Among the rates that meet each source's
target word count, entropy balancing picks those closest to a uniform rate in relative entropy. They
have the form min(cap, uniform * exp(tilt * size)), and the tilts, one per source, minimise a convex
dual. Newton's method solves it with one aggregation over a size histogram per iteration.

Rates are then rounded to integer copy counts by Pareto sampling. The sampling plan has one row per
source, so applying it takes only a lookup join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltwarden.llm.staging import Materializer, doc_id, staging
from voltwarden.plans.lanes import join_lookup, unique_column_name
from voltwarden.plans.reuse import materialize

WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 200
# Rate exponents are clamped to this magnitude; beyond it the rate is effectively zero or capped.
MAX_EXPONENT = 200.0
PRIORITY_BANDS = 4096
MAX_BROADCAST_BYTES = 16 * 2**20


@dataclass(frozen=True)
class MixSettings:
    """The word budget as a multiple of the corpus size, and the maximum copies per document."""

    budget: float = 1.5
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget <= 0 or self.max_copies < 1:
            raise ValueError(f"out of range: {self}")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies` for each row.

    Sizes are word counts. `weights` is a table of `source` and `weight`, or a list that is cycled
    over the sources in code-point order. The budget is split by weight, and whatever a source
    cannot supply within `max_copies` is redistributed to the others. A source without a positive
    weight gets no copies. A source misses its target by at most half a document or, if it is large,
    about 0.02 %. The result does not depend on partitioning.

    Null sources form one group, sorted last. Null and empty texts have size 0 and no copies; long
    texts are not truncated. Rows with the same id (including null), source and size get the same
    number of copies. Other columns are ignored, and an empty corpus returns no rows.
    """
    sizes_df = materialize(_document_sizes(docs))
    plan_df = _build_sampling_plan(sizes_df, weights, settings)
    joined_df = _join_sources(
        sizes_df, plan_df, "plan", _fits_broadcast(plan_df), spread_by=["doc_id"]
    )
    size, plan = F.col("size"), F.col("plan")
    return joined_df.select(
        "doc_id",
        "source",
        "size",
        "plan.source_size",
        "plan.target",
        _rate(size, plan, settings).alias("rate"),
        _copy_count(size, plan, settings).alias("copies"),
    )


def resample_by_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Replicate each row, with all its columns, by the copy count that `mix_sources` assigns it."""
    with staging(docs.sparkSession, "sizes") as stage:
        plan_df = _build_sampling_plan(stage(_document_sizes(docs)), weights, settings)
    size_col, plan_col, copy_col = (
        unique_column_name(name, docs) for name in ("size", "plan", "copy")
    )
    sized_df = docs.withColumn(size_col, _word_count())
    joined_df = _join_sources(
        sized_df, plan_df, plan_col, _fits_broadcast(plan_df), spread_by=["doc_id"]
    )
    copies = F.array_repeat(
        F.lit(0), _copy_count(F.col(size_col), F.col(plan_col), settings)
    )
    return joined_df.withColumn(copy_col, F.explode(copies)).drop(
        size_col, plan_col, copy_col
    )


def _word_count() -> Column:
    num_words = F.regexp_count(F.col("text").cast("string"), F.lit(WORD))
    return F.coalesce(num_words, F.lit(0)).cast("long")


def _document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select(
        doc_id(), F.col("source").cast("string"), _word_count().alias("size")
    )


def _build_sampling_plan(
    sizes_df: DataFrame, weights: DataFrame | Sequence[float], settings: MixSettings
) -> DataFrame:
    """Return one row per source with its size, target, tilt and the priority bands to round up."""
    with staging(sizes_df.sparkSession, "mix") as stage:
        histogram_df = stage(sizes_df.groupBy("source", "size").count())
        sources_df = stage(
            _allocate_targets(
                _with_weights(_summarise_sources(histogram_df), weights), settings
            )
        )
        can_broadcast = _fits_broadcast(sources_df)
        tilts_df = _solve_dual(histogram_df, sources_df, can_broadcast, settings, stage)
        plan_df = _plan_rounding(
            _join_sources(
                sizes_df, tilts_df, "plan", can_broadcast, spread_by=["doc_id"]
            ),
            settings,
        )
        return materialize(plan_df)


def _summarise_sources(histogram_df: DataFrame) -> DataFrame:
    return histogram_df.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size"),
        F.coalesce(F.min(F.nullif("size", F.lit(0))), F.lit(1)).alias("shortest"),
        F.greatest(F.max("size"), F.lit(1)).alias("longest"),
    )


def _with_weights(
    sources_df: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weights_df = weights.groupBy(F.col("source").alias("named")).agg(
            F.sum("weight").alias("weight")
        )
        sources_df = sources_df.join(
            weights_df, F.col("source").eqNullSafe(F.col("named")), "left"
        )
        weight = F.col("weight").cast("double")
    else:
        source_index = (
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        )
        weight = F.lit([float(value) for value in weights])[source_index % len(weights)]
    return sources_df.withColumn("weight", F.greatest(weight, F.lit(0.0))).drop("named")


def _allocate_targets(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate targets by water-filling: equal words per unit weight, up to each source's capacity.

    Assuming the first k sources are saturated gives a level that never exceeds the true one and
    equals it for the correct k, so the true level is the maximum over all k.
    """
    weight = F.col("weight")
    global_window = Window.partitionBy()
    capacity = F.when(weight > 0, F.col("source_size") * settings.max_copies).otherwise(
        0
    )
    saturation_level = F.try_divide(capacity, weight)
    saturated_words = (
        F.sum(capacity).over(Window.orderBy(saturation_level, "source")) - capacity
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(saturation_level.desc(), F.desc("source"))
    )
    budget = F.sum("source_size").over(global_window) * float(settings.budget)
    levels_df = sources_df.withColumn(
        "level", F.try_divide(budget - saturated_words, remaining_weight)
    )
    target = F.least(
        capacity.cast("double"), weight * F.max("level").over(global_window)
    )
    return levels_df.withColumn("target", target).drop("level", "weight")


def _solve_dual(
    histogram_df: DataFrame,
    sources_df: DataFrame,
    can_broadcast: bool,
    settings: MixSettings,
    stage: Materializer,
) -> DataFrame:
    """Solve for each source's `tilt`. Sources share no documents, so the Hessian is diagonal."""
    target, tilt = F.col("target"), F.col("tilt")
    # Bracket the tilt by assuming that all documents have the minimum or the maximum size.
    log_ratio = F.log(
        F.try_divide(target, F.col("source_size") * float(settings.budget))
    )
    bounds = log_ratio / F.col("shortest"), log_ratio / F.col("longest")
    needs_solving = (target > 0) & (target < F.col("source_size") * settings.max_copies)
    state_df = sources_df.select(
        "source",
        "source_size",
        "target",
        F.coalesce(bounds[1], F.lit(0.0)).alias("tilt"),
        F.least(*bounds).alias("low"),
        F.greatest(*bounds).alias("high"),
        needs_solving.alias("moving"),
    )
    for _ in range(MAX_NEWTON_STEPS):
        if state_df.filter("moving").isEmpty():
            return state_df.select("source", "source_size", "target", "tilt")
        joined_df = _join_sources(
            histogram_df, state_df, "plan", can_broadcast, spread_by=["size"]
        )
        size = F.col("size")
        rate = _rate(F.col("size"), F.col("plan"), settings)
        expected_words = rate * F.col("count") * size
        totals_df = joined_df.groupBy("source", "plan").agg(
            _exact_sum(expected_words).alias("words"),
            _exact_sum(F.when(rate < settings.max_copies, expected_words * size)).alias(
                "curvature"
            ),
        )
        gradient = F.col("words") - target
        unconverged = F.col("moving") & (F.abs(gradient) > TOLERANCE * target)
        low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
        high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
        # Take the Newton step on the log of the constraint, which is nearly linear in the tilt.
        residual = F.log(F.try_divide("words", target)) * F.col("words")
        newton_tilt = tilt - F.try_divide(residual, "curvature")
        geometric_midpoint = F.signum(low + high) * F.sqrt(low * high)
        next_tilt = F.when(
            (low < newton_tilt) & (newton_tilt < high), newton_tilt
        ).otherwise(geometric_midpoint)
        updates = {
            "tilt": F.when(unconverged, next_tilt).otherwise(tilt),
            "low": low,
            "high": high,
            "moving": unconverged,
        }
        state_df = stage(
            totals_df.select("*", "plan.*")
            .withColumns(updates)
            .select(state_df.columns)
        )
    raise ArithmeticError(f"the tilts did not settle in {MAX_NEWTON_STEPS} steps")


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _rate(size: Column, plan: Column, settings: MixSettings) -> Column:
    exponent = F.greatest(
        F.least(plan["tilt"] * size, F.lit(MAX_EXPONENT)), F.lit(-MAX_EXPONENT)
    )
    cap = F.lit(float(settings.max_copies))
    return (
        F.when((size == 0) | (plan["target"] <= 0), 0.0)
        .when(plan["target"] >= plan["source_size"] * settings.max_copies, cap)
        .otherwise(F.least(cap, settings.budget * F.exp(exponent)))
    )


def _rounding_band(rate: Column, settings: MixSettings) -> Column:
    """Return a document's priority band for rounding up, or null if its rate is an integer.

    The band falls in the first half with probability equal to the rate's fractional part.
    """
    doc_hash = F.xxhash64(F.col("doc_id").cast("long"), F.lit(settings.seed))
    uniform = (F.shiftrightunsigned(doc_hash, 12) + 0.5) / 2**52
    fraction = rate - F.floor(rate)
    down_weight = uniform * (1 - fraction)
    up_weight = fraction * (1 - uniform)
    return F.when(
        fraction > 0, F.floor(PRIORITY_BANDS * down_weight / (down_weight + up_weight))
    )


def _plan_rounding(joined_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Select the bands to round up: all before `cutoff`, plus `extra_bands` for the shortfall."""
    rates_df = joined_df.withColumn(
        "rate", _rate(F.col("size"), F.col("plan"), settings)
    )
    bands_df = rates_df.groupBy(
        "source", "plan", _rounding_band(F.col("rate"), settings).alias("band")
    ).agg(
        F.sum("size").alias("words"),
        F.sum(F.floor("rate") * F.col("size")).alias("certain"),
    )
    candidate_bands = F.collect_list(
        F.when(F.isnotnull("band"), F.struct("band", "words"))
    )
    sources_df = bands_df.groupBy("source", "plan").agg(
        F.sum("certain").alias("certain"), F.sort_array(candidate_bands).alias("queue")
    )
    initial_state = F.struct(
        (F.col("plan.target") - F.col("certain")).alias("gap"),
        F.lit(0).cast("long").alias("cutoff"),
        F.array().cast("array<long>").alias("extra"),
        F.lit(None).cast("struct<band: long, words: long>").alias("smallest_left"),
    )
    selection_df = sources_df.withColumn(
        "walk", F.aggregate("queue", initial_state, _add_band_if_fits)
    )
    smallest_skipped = F.col("walk.smallest_left")
    extra_bands = F.col("walk.extra")
    overshoot_is_closer = smallest_skipped["words"] < 2 * F.col("walk.gap")
    extra_bands = F.when(
        overshoot_is_closer, F.array_append(extra_bands, smallest_skipped["band"])
    ).otherwise(extra_bands)
    return selection_df.select(
        "source", "plan.*", "walk.cutoff", extra_bands.alias("extra_bands")
    )


def _add_band_if_fits(walk: Column, band: Column) -> Column:
    """Add `band` to the accumulator `walk` if its word count fits the remaining budget."""
    smallest_skipped = walk["smallest_left"]
    updated_state = walk.withField("gap", walk["gap"] - band["words"])
    new_smallest = F.when(
        smallest_skipped["words"] <= band["words"], smallest_skipped
    ).otherwise(band)
    return (
        F.when(
            band["words"] > walk["gap"], walk.withField("smallest_left", new_smallest)
        )
        .when(
            smallest_skipped.isNull(),
            updated_state.withField("cutoff", band["band"] + 1),
        )
        .otherwise(
            updated_state.withField(
                "extra", F.array_append(walk["extra"], band["band"])
            )
        )
    )


def _copy_count(size: Column, plan: Column, settings: MixSettings) -> Column:
    rate = _rate(size, plan, settings)
    band = _rounding_band(rate, settings)
    should_round_up = (band < plan["cutoff"]) | F.array_contains(
        plan["extra_bands"], band
    )
    return (F.floor(rate) + F.when(should_round_up, 1).otherwise(0)).cast("int")


def _fits_broadcast(sources_df: DataFrame) -> bool:
    json_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    return (sources_df.agg(json_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _join_sources(
    rows: DataFrame,
    sources_df: DataFrame,
    name: str,
    can_broadcast: bool,
    spread_by: list[str],
) -> DataFrame:
    """Attach each row's source record as a struct. A large lookup table uses a salted join."""
    key_col = unique_column_name("source", rows)
    join_key = F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    )
    lookup_df = sources_df.select(
        join_key.alias(key_col), F.struct(*sources_df.drop("source")).alias(name)
    )
    keyed_df = rows.withColumn(key_col, join_key)
    return join_lookup(
        keyed_df, lookup_df, key_col, spread_by=spread_by, is_small=can_broadcast
    ).drop(key_col)
