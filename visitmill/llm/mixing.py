"""Mix data sources according to target weights that change over the course of training.

A source's schedule gives its weight at evenly spaced points from the start of training (0) to the end (1), with linear
interpolation in between. The schedule's integral determines how many words the source supplies. Its running integral
is the cumulative demand, and each document is positioned where that demand reaches its midpoint.

Only aggregate totals are collected to the driver. Each source is spread across many tasks, regardless of its size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    transform,
    when,
    xxhash64,
)

from visitmill.llm.expressions import (
    let,
    pack_row,
    map_sliding_windows,
    unpack_row,
    sanitize_text,
    split_words,
)
from visitmill.llm.running_totals import compute_block_offsets, with_running_total
from visitmill.operators.ordering import with_position
from visitmill.runtime import checkpoint

# Mean weights of 5, 2 and 1: high-weight sources peak at the start of training and low-weight sources at the end.
CURRICULUM = ((7.0, 5.0, 3.0), (1.0, 3.0, 1.0), (0.0, 0.5, 3.0))

MIN_BLOCKS_PER_SOURCE = 256


def assign_round_robin_schedules(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = CURRICULUM
) -> DataFrame:
    """Return ``source`` and ``weights``, assigning ``schedules`` round-robin in code point order (nulls last)."""
    sources = docs.select(col("source").cast("string")).distinct()
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    index = (col("position") % len(schedules)).cast("int")
    return with_position(sources, [asc_nulls_last("source")]).rows.select(
        "source", schedule_array[index].alias("weights")
    )


def assign_positions(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``positions``, the points in training where a document is sampled.

    The budget, ``budget_share`` of the total size, is allocated to sources in proportion to their mean weight. Each
    source is capped at ``max_epochs`` times its size, and the excess is redistributed. Every epoch of a source uses
    the same shuffled order, which maximises the distance between repeats. Each source ends within half a document of
    its target.

    ``size`` defaults to the word count. Null texts and texts without words are never sampled. A null source is treated
    like any other. Sources without a schedule are skipped, and those with several use the greatest. Null and negative
    weights are treated as 0. Duplicate rows and rows without a ``doc_id`` count as separate documents. The added
    columns overwrite input columns of the same name. The result is deterministic for a given input and seed,
    regardless of partitioning.
    """
    with_positions = _compute_positions(
        docs, schedules, budget_share, max_epochs, size, seed
    )
    return unpack_row(with_positions, "size", "source_size", "target", "positions")


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Build the training mix: each row of ``docs`` once per time it is sampled, globally sorted by position.

    See ``assign_positions`` for the sampling rules. Empty input returns no rows.
    """
    with_positions = _compute_positions(
        docs, schedules, budget_share, max_epochs, size, seed
    )
    samples = with_positions.select(
        "row", "doc_id", explode("positions").alias("position")
    )
    return unpack_row(samples.orderBy("position", "doc_id"))


def _compute_positions(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float,
    max_epochs: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    if max_epochs < 1 or budget_share < 0:
        raise ValueError("max_epochs must be at least 1 and budget_share at least 0")
    n_blocks = max(
        MIN_BLOCKS_PER_SOURCE,
        4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    size = coalesce(
        F.size(split_words(sanitize_text())) if size is None else size, lit(0)
    )
    bucketed = (
        docs.select(
            pack_row(docs), _source_key(), "doc_id", size.cast("bigint").alias("size")
        )
        .withColumn(
            "lot", shiftrightunsigned(xxhash64(lit(seed), "doc_id", "size"), 32)
        )
        .withColumn("block", shiftright(col("lot") * n_blocks, 32))
    )

    blocks = checkpoint(compute_block_offsets(bucketed, ["source_key"], col("size")))
    blocks = blocks.join(
        _compute_source_targets(blocks, schedules, budget_share, max_epochs),
        "source_key",
    )
    with_offsets = with_running_total(
        bucketed, blocks, ["source_key"], ["lot", "doc_id", "size"], col("size")
    )

    target = col("target")
    epochs = sequence(lit(0), lit(max_epochs - 1))
    midpoints = transform(
        epochs, lambda epoch: epoch * col("total") + col("before") + col("size") / 2
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (col("size") > 0) & (midpoint <= target)
    )
    positions = transform(
        sampled_midpoints,
        lambda midpoint: _invert_cumulative_demand(
            midpoint / target, col("weights"), col("demand")
        ),
    )
    return with_offsets.withColumns(
        {"source_size": col("total"), "positions": positions}
    )


def _source_key() -> Column:
    """Encode the source as a non-null key so joins and windows can share the same partitioning."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _compute_source_targets(
    blocks: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``weights``, their running integral ``demand``, and its ``target`` word count."""
    clipped_weights = transform(
        col("weights").cast("array<double>"), lambda weight: greatest(weight, lit(0.0))
    )
    constant_weights = array_repeat(coalesce(get(clipped_weights, 0), lit(0.0)), 2)
    areas = map_sliding_windows(col("weights"), 2, lambda start, end: (start + end) / 2)
    demand = aggregate(
        areas,
        lit([0.0]),
        lambda acc, area: array_append(acc, element_at(acc, -1) + area),
    )
    sources = checkpoint(
        blocks.select("source_key", "total")
        .distinct()
        .join(
            schedules.groupBy(_source_key()).agg(F.max("weights").alias("weights")),
            "source_key",
            "left",
        )
        .withColumn(
            "weights",
            when(F.size(clipped_weights) > 1, clipped_weights).otherwise(
                constant_weights
            ),
        )
        .withColumn("demand", demand)
    )

    mean_weight = element_at("demand", -1) / (F.size("demand") - 1)
    cap = col("total") * max_epochs
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (mean_weight > 0) & (mean_weight * words_per_weight < cap)
        n_uncapped, uncapped_weight, capped_size, total_size = sources.agg(
            count_if(is_uncapped),
            # Sum as decimals so the result does not depend on aggregation order.
            F.sum(when(is_uncapped, mean_weight.cast("decimal(38, 18)"))),
            F.sum(when((mean_weight > 0) & ~is_uncapped, cap).otherwise(0)),
            F.sum("total"),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            target = least(mean_weight * words_per_weight, cap.cast("double"))
            return sources.select(
                "source_key", "weights", "demand", target.alias("target")
            )
        words_per_weight = max(
            words_per_weight,
            (budget_share * total_size - capped_size) / float(uncapped_weight),
        )
        prev_n_uncapped = n_uncapped


def _invert_cumulative_demand(
    fraction: Column, weights: Column, demand: Column
) -> Column:
    """Return the position at which a source has supplied ``fraction`` of its target. Demand is piecewise quadratic."""
    target_demand = fraction * element_at(demand, -1)

    def solve_position(segment: Column) -> Column:
        remainder = target_demand - demand[segment]
        start = weights[segment]
        end = weights[segment + 1]
        interpolated_weight = sqrt(
            greatest(start * start + 2 * (end - start) * remainder, lit(0.0))
        )
        return (
            segment + least(2 * remainder / (start + interpolated_weight), lit(1.0))
        ) / (F.size(weights) - 1)

    return let(
        F.size(F.filter(demand, lambda value: value < target_demand)) - 1,
        solve_position,
    )
